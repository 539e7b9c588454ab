"""Exact half-away-from-zero rounding of quotients."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tradelake.functions.numeric import rounded_quotient

CASES = [
    ("1.00", "8"), ("-1.00", "8"), ("1.00", "-8"), ("-1.00", "-8"),
    ("0.05", "2"), ("-0.05", "2"), ("10.00", "3"), ("2.00", "3"),
    ("123456789012.34", "7"), ("0.01", "1000000007"), ("5.00", "0"), ("0.00", "5"),
]


@pytest.mark.parametrize("scale", [2, 3])
def test_matches_decimal_rounding(spark, scale):
    rows = [(Decimal(a), int(b)) for a, b in CASES]
    df = spark.createDataFrame(rows, "a decimal(20,2), b bigint")
    got = [r.q for r in df.select(rounded_quotient(F.col("a"), F.col("b"), scale).alias("q")).collect()]
    unit = Decimal(1).scaleb(-scale)
    for (a, b), q in zip(rows, got):
        if b == 0:
            assert q is None
        else:
            assert q == (a / Decimal(b)).quantize(unit, rounding=ROUND_HALF_UP), (a, b, q)


def test_null_operands_give_null(spark):
    df = spark.createDataFrame([(None, 2), (Decimal("1.00"), None)], "a decimal(20,2), b bigint")
    assert [r.q for r in df.select(rounded_quotient(F.col("a"), F.col("b")).alias("q")).collect()] == [None, None]


def test_quotients_beside_a_half_and_huge_ones_are_exact(spark):
    """Doubles alone would put these on the wrong side or lose their last digits."""
    rows = [
        (sign * Decimal(a), b)
        for sign in (1, -1)
        for a, b in [("1234567890.05", 10), ("1234567890.04", 10), ("99999999999999.99", 3), ("70368744177664.01", 2),
                     ("5000000000000.00", 999999999999), ("0.50", 100), ("4999999999.99", 1000000000000), ("5000000000.01", 1000000000000)]
    ]
    df = spark.createDataFrame(rows, "a decimal(20,2), b bigint")
    got = [r.q for r in df.select(rounded_quotient(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [(a / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for a, b in rows]


def test_most_quotients_need_no_division_of_decimals(spark):
    """Spark's exact division of decimals takes microseconds a row."""
    df = spark.range(2_000_000).selectExpr("cast(id as decimal(33,2)) a", "id % 977 + 1 b").cache()
    df.count()

    def seconds(column):
        import time

        start = time.perf_counter()
        df.agg(F.max(column)).collect()
        return time.perf_counter() - start

    exact = F.call_function("div", F.col("a") * 200 + F.col("b"), F.col("b") * 2)
    quotient = rounded_quotient(F.col("a"), F.col("b"))
    assert min(seconds(quotient) for _ in range(3)) < min(seconds(exact) for _ in range(3))
