"""Fingerprints that follow a text's edit distance, as plain column expressions.

A text is seen as its runs of three words, each numbered by how often it occurred before.
Their hashes lie on a ring.  Each of 64 hash orders starts at another point of the
ring and selects its two minimal numbered runs; these are hashed together in the
order in which the text has them.  Two texts therefore agree in such a value
if they share both runs and have them in the same order.  The share of equal
values estimates how much of the texts is alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDERS = 64
LOW = (1 << 32) - 1
SPACES = " \t\n\x0b\f\r"


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once although ``body`` uses it in lambdas."""
    return F.transform(F.array(value), body)[0]


def _packed(high: Column, low: Column) -> Column:
    """Two whole numbers of 32 bits in one that sorts by the first."""
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long"))


def _high(x: Column) -> Column:
    return F.shiftright(x, 32)


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(LOW))


def _numbered(placed: Column) -> Column:
    """For sorted hashes with positions, the sorted hashes of each with its number among equal ones."""
    numbered = lambda x, before: _packed(F.hash(_high(x), before), _low(x))

    def group(first: Column, start: Column, i: Column) -> Column:
        end = F.coalesce(F.get(first, i + 1), F.size(placed))
        return F.transform(F.slice(placed, start + 1, end - start), numbered)

    firsts = F.filter(F.sequence(F.lit(0), F.size(placed) - 1),
                      lambda i: (i == 0) | (_high(F.get(placed, i).bitwiseXOR(F.get(placed, i - 1))) != 0))
    repeated = _let(firsts, lambda first: F.flatten(F.transform(first, lambda start, i: group(first, start, i))))
    alone = F.size(F.array_distinct(F.transform(placed, _high))) == F.size(placed)
    return F.sort_array(F.when(alone, F.transform(placed, lambda x: numbered(x, F.lit(0)))).otherwise(repeated))


def _signature(ring: Column) -> Column:
    """For every order, the hash of the two numbered runs that follow its start on the ring, as the text has them."""
    halves = F.transform(F.sequence(F.length(F.bin(F.size(ring))) - 1, F.lit(0)), lambda bits: F.pow(F.lit(2), bits).cast("int"))

    def before(start: Column, steps: Column) -> Column:
        """How many entries of the ring lie before ``start``, found by halving."""
        return F.aggregate(steps, F.lit(0), lambda low, half: F.when(F.get(ring, low + half - 1) < start, low + half).otherwise(low))

    def both(a: Column, b: Column) -> Column:
        return F.when(_low(a) <= _low(b), F.hash(_high(a), _high(b))).otherwise(F.hash(_high(b), _high(a), F.lit(1)))

    starts = F.array(*(F.lit((order - ORDERS // 2) * (1 << 64) // ORDERS) for order in range(ORDERS)))
    first = _let(halves, lambda steps: F.transform(starts, lambda start: before(start, steps)))
    return F.transform(first, lambda i: both(F.get(ring, i % F.size(ring)), F.get(ring, (i + 1) % F.size(ring))))


def fingerprint(text: Column) -> Column:
    """64 whole numbers that equal texts share, and similar texts in part.

    Words end at spaces and the control characters 9 to 13.  The runs of the last two
    words are cut short by the end of the text.  A null text and one without words have an empty fingerprint.
    """
    inner = F.btrim(text.cast("string"), F.lit(SPACES))
    words = F.split(inner, f"[{SPACES}]+")
    placed = _let(words, lambda w: F.sort_array(F.transform(w, lambda x, i: _packed(F.hash(x, F.get(w, i + 1), F.get(w, i + 2)), i))))
    found = _let(_let(placed, _numbered), _signature)
    return F.when(F.length(inner) > 0, found).otherwise(F.array().cast("array<int>"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal values of two fingerprints, 0 to 1; two empty ones are alike, an empty one and another are not."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(F.greatest(F.size(a), F.size(b)) <= 0, 1.0).otherwise(equal / F.greatest(F.size(a), F.size(b)))


def as_text(found: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits a value."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(LOW))), 8, "0"))), "")
