"""Code books: raw vendor and payment text to integer codes, codes to labels.

Each mapping is a literal map column, looked up with ``try_element_at`` so a
miss is NULL and the lookup stays inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw vendor text to vendor code; matched exactly (case and blanks matter).
VENDOR_CODES = {"CMT": 1, "VTS": 2, "DDS": 4}

# Lower-cased payment text to payment code; not trimmed.
PAYMENT_ALIASES = {
    "credit": 1, "cre": 1, "crd": 1, "1": 1,
    "cash": 2, "csh": 2, "cas": 2, "2": 2,
    "no": 3, "no charge": 3, "noc": 3, "3": 3,
    "disput": 4, "dis": 4, "4": 4,
    "unknown": 5, "unk": 5, "5": 5,
    "voided trip": 6, "voi": 6, "voided": 6, "6": 6,
}

# Payment code to label.
PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute",
                  5: "Unknown", 6: "Voided Trip"}

# Vendor code to vendor name.
VENDOR_NAMES = {1: "CMT", 2: "VTS", 4: "DDS"}

# Rate code to description.
RATE_CODE_LABELS = {1: "Standard rate", 2: "JFK", 3: "Newark",
                    4: "Nassau or Westchester", 5: "Negotiated fare", 6: "Group ride"}

# Trimmed text that reads as an integer part: optional sign, digits, and an
# optional fraction after a decimal point.
_LENIENT_INT = r"^([+-]?[0-9]+)([.][0-9]*)?$"
# Trimmed text that reads as a decimal number, with an optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def map_literal(mapping: dict) -> Column:
    """A literal MapType column holding ``mapping``."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key: Column) -> Column:
    """``mapping[key]``, NULL when the key is absent or NULL."""
    return F.try_element_at(map_literal(mapping), key)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Integer part of text that is a signed integer or decimal, else NULL.

    ``' 7 '`` gives 7, ``'1.9'`` gives 1, ``'-3.'`` gives -3; ``'.5'``,
    ``'abc'`` and values outside the int range give NULL.
    """
    t = F.trim(_col(c).cast("string"))
    digits = F.regexp_extract(t, _LENIENT_INT, 1)
    return F.when(t.rlike(_LENIENT_INT), digits.try_cast("int"))


def is_decimal_text(c) -> Column:
    """True when trimmed text is a decimal number (sign, digits, one point, exponent)."""
    return F.trim(_col(c)).rlike(_DECIMAL_TEXT)


def parse_decimal(c) -> Column:
    """Text to double, blanks around it ignored; anything not a number is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def encode_vendor(c) -> Column:
    """Raw vendor text to code: exact CMT/VTS/DDS, else its lenient integer."""
    c = _col(c)
    return F.coalesce(lookup(VENDOR_CODES, c), lenient_int(c))


def encode_payment(c) -> Column:
    """Raw payment text to code: lower-cased alias, else its lenient integer."""
    c = _col(c)
    return F.coalesce(lookup(PAYMENT_ALIASES, F.lower(c)), lenient_int(c))


def sum_null_as_zero(*cols) -> Column:
    """Sum of the columns with NULL counted as 0.0, so all-NULL gives 0.0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return total


def label_payment(c) -> Column:
    """Payment code (or alias text) to label; any other value gives NULL."""
    text = F.lower(_col(c).cast("string"))
    code = lookup(PAYMENT_ALIASES, text)
    return lookup(PAYMENT_LABELS, code)


def label_vendor(c) -> Column:
    """Vendor code to name; a code without a name gives the code as text."""
    c = _col(c)
    return F.coalesce(lookup(VENDOR_NAMES, c), c.cast("string"))


def label_rate_code(c) -> Column:
    """Rate code to description; any other code gives NULL."""
    return lookup(RATE_CODE_LABELS, _col(c))
