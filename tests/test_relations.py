"""Symbols' price changes side by side, and ticks of selected cells, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from tickwright.operators import relations
from tickwright.sources.by_day import DayTable

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_steady_symbols_have_no_correlation(spark):
    prices = {"UP": [1, 2, 3, 5], "ALSO": [10, 20, 30, 50], "FLAT": [7, 7, 7, 7], "NEW": [None, None, 4, 5], "ZERO": [0, 0, 1, 2]}
    rows = [(symbol, START + dt.timedelta(hours=i, minutes=5), float(price))
            for symbol, own in prices.items() for i, price in enumerate(own) if price is not None]
    candles = spark.createDataFrame(rows, "symbol string, window_start timestamp, close_price double")
    found = relations.symbol_correlations(candles, START + dt.timedelta(hours=4), dt.timedelta(hours=4)).collect()
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation and round(r.correlation, 9)) for r in found}
    assert got == {("ALSO", "FLAT"): (3, None), ("ALSO", "UP"): (3, 1.0), ("FLAT", "UP"): (3, None)}


def test_selected_cells_choose_the_days_that_are_read(spark, tmp_path):
    """The cells come from another table, so only a filter made at run time can keep other days' files unread."""
    start = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)
    ticks = spark.createDataFrame([(i, "A", i, start + dt.timedelta(days=i)) for i in range(6)],
                                  "id long, symbol string, price long, event_time timestamp")
    table = DayTable(spark, str(tmp_path / "ticks"))
    table.append(ticks, 0)
    spark.createDataFrame([("A", start + dt.timedelta(days=2), 5)], "symbol string, hour_start timestamp, trade_count long").write.parquet(
        str(tmp_path / "cells"))
    cells = spark.read.parquet(str(tmp_path / "cells")).where("trade_count > 1")
    found = relations.ticks_of_cells(table.read(), cells)
    assert [r.id for r in found.collect()] == [2]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
