"""Exact half-up rounding helpers against Python's decimal module."""

from __future__ import annotations

from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwright.functions.columns import floor_ratio, mean_half_up, pct_change_half_up, round_half_up_ratio

ints = st.integers(min_value=-(10 ** 24), max_value=10 ** 24)
dens = st.integers(min_value=1, max_value=10 ** 12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ints, dens), min_size=1, max_size=40))
def test_ratio_helpers_are_exact(spark, pairs):
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string")
    got = df.select(round_half_up_ratio(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)")).alias("r"),
                    floor_ratio(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)")).alias("f")).collect()
    for (n, d), row in zip(pairs, got):
        q = Decimal(n) / Decimal(d)
        assert row["r"] == q.quantize(Decimal(1), rounding=ROUND_HALF_UP) if q == q else True
        assert row["f"] == (Decimal(n) / Decimal(d)).to_integral_value(rounding=ROUND_FLOOR) or \
            row["f"] == (Decimal(n) // Decimal(d) - (1 if (n % d and n < 0) else 0))


def test_exact_floor_and_half_up_on_ties(spark):
    rows = [("7", "2"), ("-7", "2"), ("5", "10"), ("-5", "10"), ("4999999999999999999", "10000000000000000000"),
            ("99999999999999999999999999", "100000000000000000000000000")]
    df = spark.createDataFrame(rows, "n string, d string")
    out = df.select(round_half_up_ratio(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)")).alias("r"),
                    floor_ratio(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)")).alias("f")).collect()
    assert [int(r["r"]) for r in out] == [4, -4, 1, -1, 0, 1]
    assert [int(r["f"]) for r in out] == [3, -4, 0, -1, 0, 0]


def test_mean_of_large_group_is_not_double_rounded(spark):
    # 20,001 prices whose exact mean is 1.000000004999... : rounding to 12
    # places first would give ...005000 and then round up.
    n = 20_001
    total = Decimal("1.00000000499990") * n
    df = spark.createDataFrame([(str(total), n)], "s string, n bigint")
    got = df.select(mean_half_up(F.col("s").cast("decimal(30,8)"), F.col("n")).alias("m")).first()["m"]
    exact = (Decimal(str(total)).quantize(Decimal("0.00000001")) / n).quantize(Decimal("0.00000001"), ROUND_HALF_UP)
    assert got == exact


def test_percent_change(spark):
    df = spark.createDataFrame([("110", "90"), ("0", "0"), ("90", "110"), ("1.005", "1")],
                               "c string, o string")
    out = df.select(pct_change_half_up(F.col("c").cast("decimal(20,8)"), F.col("o").cast("decimal(20,8)")).alias("p"))
    assert [r["p"] for r in out.collect()] == [22.22, None, -18.18, 0.5]
