"""Candles, latest prices and changes on hand-built ticks with ties, nulls,
out-of-order arrivals and window edges, plus candle laws on real data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwright.operators import analytics, candles as C, latest as L

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def at(h, m, s=0, ms=0):
    return dt.datetime(2024, 1, 1, h, m, s, ms * 1000)


# (id, symbol, price, event_time, volume): made-up ticks for the test.
EDGE = [
    (1, "AAA", "100", at(10, 0), "1"),
    (2, "AAA", "105", at(10, 0, 30), "2"),
    (3, "AAA", "99", at(10, 0, 59, 999), None),
    (4, "AAA", "101", at(10, 1), "4"),
    (5, "AAA", "98", at(10, 0, 10), "3"),
    (6, "AAA", "102", at(10, 1), "5"),
    (7, "AAA", "110", at(10, 5), "6"),
    (8, "BBB", "0", at(9, 5), None),
    (9, "BBB", "20", at(10, 4, 59), "1"),
    (10, "AAA", "90", at(9, 0), "1"),
    (11, "CCC", "7", at(10, 2), "2"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, s, Decimal(p), int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), t,
             Decimal(v) if v else None, t) for i, s, p, t, v in EDGE]
    # Shuffle arrival order across partitions: order must not matter.
    return spark.createDataFrame(rows[::-1], "id bigint, symbol string, price decimal(20,8), timestamp bigint, "
                                 "event_time timestamp, volume decimal(20,8), created_at timestamp").repartition(3)


def _key(r):
    return (r["symbol"], r["window_start"])


def test_edge_candles(spark, edge):
    one = {_key(r): r for r in C.candles(edge, 1).collect()}
    five = {_key(r): r for r in C.candles(edge, 5).collect()}
    want_one = {("AAA", at(9, 0)): ("90", "90", "90", "90", "90", "1", 1),
                ("AAA", at(10, 0)): ("100", "99", "105", "98", "100.5", "6", 4),
                ("AAA", at(10, 1)): ("101", "102", "102", "101", "101.5", "9", 2),
                ("AAA", at(10, 5)): ("110", "110", "110", "110", "110", "6", 1),
                ("BBB", at(9, 5)): ("0", "0", "0", "0", "0", None, 1),
                ("BBB", at(10, 4)): ("20", "20", "20", "20", "20", "1", 1),
                ("CCC", at(10, 2)): ("7", "7", "7", "7", "7", "2", 1)}
    want_five = {("AAA", at(9, 0)): ("90", "90", "90", "90", "90", "1", 1),
                 ("AAA", at(10, 0)): ("100", "102", "105", "98", "100.83333333", "15", 6),
                 ("AAA", at(10, 5)): ("110", "110", "110", "110", "110", "6", 1),
                 ("BBB", at(9, 5)): ("0", "0", "0", "0", "0", None, 1),
                 ("BBB", at(10, 0)): ("20", "20", "20", "20", "20", "1", 1),
                 ("CCC", at(10, 0)): ("7", "7", "7", "7", "7", "2", 1)}
    for got, want in ((one, want_one), (five, want_five)):
        assert set(got) == set(want)
        for k, w in want.items():
            r = got[k]
            vals = (r["open_price"], r["close_price"], r["high_price"], r["low_price"], r["avg_price"],
                    r["total_volume"], r["trade_count"])
            assert vals == tuple(Decimal(x) if isinstance(x, str) else x for x in w), k


def test_multi_width_equals_single_widths(spark, edge):
    multi = C.multi_width_candles(edge, [1, 5])
    for w in (1, 5):
        a = sorted(tuple(r) for r in multi.where(F.col("width_minutes") == w).drop("width_minutes").collect())
        b = sorted(tuple(r) for r in C.candles(edge, w).collect())
        assert a == b


def test_latest_and_change(spark, edge):
    latest = {r["symbol"]: r["price"] for r in L.latest_ticks(edge).collect()}
    assert latest == {"AAA": Decimal("110"), "BBB": Decimal("20"), "CCC": Decimal("7")}
    change = [(r["symbol"], r["change_percent"]) for r in L.price_change(edge, at(9, 5)).collect()]
    assert change == [("AAA", 22.22), ("BBB", None)]
    stats = {r["symbol"]: (r["trade_count"], r["min_price"], r["max_price"], r["avg_price"])
             for r in analytics.price_stats(edge.where(F.col("event_time") >= at(9, 5))).collect()}
    assert stats["AAA"] == (7, Decimal("98"), Decimal("110"), Decimal("102.14285714"))
    assert stats["BBB"] == (2, Decimal("0"), Decimal("20"), Decimal("10"))


def test_price_series_averages_means(spark, edge):
    cur = C.candles(edge, 1)
    s = {(r["symbol"], r["bucket_start"]): r["avg_price"]
         for r in analytics.price_series(cur, dt.timedelta(minutes=5)).collect()}
    assert s[("AAA", at(10, 0))] == Decimal("101")


def test_candle_laws_on_store(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    c = C.multi_width_candles(ticks, [1, 5, 60])
    bad = c.where((F.col("low_price") > F.col("open_price")) | (F.col("low_price") > F.col("close_price"))
                  | (F.col("low_price") > F.col("avg_price")) | (F.col("high_price") < F.col("open_price"))
                  | (F.col("high_price") < F.col("close_price")) | (F.col("high_price") < F.col("avg_price")))
    assert bad.count() == 0
    n = ticks.count()
    totals = {r["width_minutes"]: r["n"] for r in c.groupBy("width_minutes").agg(F.sum("trade_count").alias("n")).collect()}
    assert totals == {1: n, 5: n, 60: n}


def test_current_candles_prefers_later_writes(spark):
    # Made-up candle log: key (X, 10:00) written three times, one with no time.
    rows = [(1, "X", at(10, 0), at(10, 1), *[Decimal(1)] * 6, 1, at(10, 2)),
            (2, "X", at(10, 0), at(10, 1), *[Decimal(2)] * 6, 2, at(10, 3)),
            (3, "X", at(10, 0), at(10, 1), *[Decimal(3)] * 6, 3, None),
            (4, "X", at(10, 1), at(10, 2), *[Decimal(4)] * 6, 4, None),
            (5, "X", at(10, 1), at(10, 2), *[Decimal(5)] * 6, 5, None)]
    df = spark.createDataFrame(rows, "id bigint, symbol string, window_start timestamp, window_end timestamp, "
                               "open_price decimal(20,8), close_price decimal(20,8), high_price decimal(20,8), "
                               "low_price decimal(20,8), avg_price decimal(20,8), total_volume decimal(20,8), "
                               "trade_count bigint, created_at timestamp")
    got = {r["window_start"]: r["id"] for r in C.current_candles(df).collect()}
    assert got == {at(10, 0): 2, at(10, 1): 5}
