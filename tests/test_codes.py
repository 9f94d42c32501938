"""Code books and lenient parsing, one case per alias, fallback and boundary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.functions import codes


def _eval(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_encode_vendor_is_exact_then_lenient(spark):
    got = _eval(spark, codes.encode_vendor, ["CMT", "VTS", "DDS", "3", "cmt", "XYZ", None, "VTS ", "", " 7 "])
    assert got == [1, 2, 4, 3, None, None, None, None, None, 7]


def test_encode_payment_aliases_lowercase_untrimmed(spark):
    values = ["Credit", "CRE", "CRD", "1", "Cash", "CSH", "CAS", "2", "No", "No Charge", "NOC", "3",
              "Disput", "DIS", "4", "Unknown", "UNK", "5", "Voided Trip", "VOI", "Voided", "6"]
    assert _eval(spark, codes.encode_payment, values) == [1] * 4 + [2] * 4 + [3] * 4 + [4] * 3 + [5] * 3 + [6] * 4


def test_encode_payment_misses(spark):
    got = _eval(spark, codes.encode_payment, ["Dispute", "No ", "NA", "Credit card", "CSH ", "7", "1.0", None])
    assert got == [None, None, None, None, None, 7, 1, None]


def test_lenient_int(spark):
    got = _eval(spark, codes.lenient_int, ["12", " 12 ", "+5", "-3", "1.9", "7.", ".5", "1e3", "abc", "",
                                           "99999999999", None])
    assert got == [12, 12, 5, -3, 1, 7, None, None, None, None, None, None]


def test_parse_decimal(spark):
    got = _eval(spark, codes.parse_decimal, ["12.5", " 7.4 ", "7.40", "-", "N/A", "abc", "", ".5", "1e2",
                                             "45", None])
    assert got == [12.5, 7.4, 7.4, None, None, None, None, 0.5, 100.0, 45.0, None]


def test_sum_null_as_zero(spark):
    df = spark.createDataFrame([(2.5, 0.25), (None, 0.25), (None, None)], "a double, b double")
    got = [r[0] for r in df.select(codes.sum_null_as_zero("a", "b")).collect()]
    assert got == [2.75, 0.25, 0.0]


@pytest.mark.parametrize("fn,values,want", [
    (codes.label_payment, [1, 6, 7, None], ["Credit card", "Voided Trip", None, None]),
    (codes.label_vendor, [4, 5, None, 1], ["DDS", "5", None, "CMT"]),
    (codes.label_rate_code, [2, 0, 99, None], ["JFK", None, None, None]),
])
def test_labels(spark, fn, values, want):
    assert _eval(spark, fn, values, "int") == want


def test_label_payment_accepts_alias_text(spark):
    assert _eval(spark, codes.label_payment, ["crd", "CASH", "x"]) == ["Credit card", "Cash", None]
