"""The tick table kept by event day: batches, repeats after a failure, merging and pruning."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwright.operators import relations
from tickwright.sources import by_day
from tickwright.sources.by_day import DayTable


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(df):
    return {f.split("event_date=")[1][:10] for f in df.inputFiles()}


def test_batches_repeats_and_merging_keep_every_row_once(spark, odd, monkeypatch):
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    table = DayTable(spark, tempfile.mkdtemp(prefix="by-day-") + "/ticks")
    assert table.read() is None and table.last_batch == -1
    for batch in range(3):
        own = ticks.where(F.col("id") % 3 == batch)
        assert table.append(own, batch)
        assert not table.append(own, batch)  # stored again after a failure
    want = _rows(ticks.withColumn("event_date", F.to_date("event_time")))
    assert _rows(table.read()) == want
    before = table.folders()
    monkeypatch.setattr(by_day, "swap_pointer", lambda *_: (_ for _ in ()).throw(OSError("made for the test")))
    with pytest.raises(OSError):
        table.merge()
    monkeypatch.undo()
    assert table.folders() == before and _rows(table.read()) == want
    merged = table.merge()
    assert merged == {day for day, folders in before.items() if len(folders) > 1}
    assert all(len(folders) == 1 for folders in table.folders().values())
    assert _rows(table.read()) == want and table.merge() == set()
    # An empty batch counts as stored.
    assert table.append(ticks.limit(0), 3) and table.last_batch == 3


def test_a_query_for_one_day_reads_that_day_only(spark, odd):
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    table = DayTable(spark, tempfile.mkdtemp(prefix="by-day-") + "/ticks")
    table.append(ticks, 0)
    assert len(table.folders()) > 3
    day = dt.date(2024, 3, 10)
    assert _files(table.read({day})) == {"2024-03-10"}
    one = table.read().where(F.col("event_date") == F.lit(day))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert one.count() == ticks.where(F.to_date("event_time") == F.lit(day)).count()


def test_selected_cells_reach_the_scan(spark, odd):
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    table = DayTable(spark, tempfile.mkdtemp(prefix="by-day-") + "/ticks")
    table.append(ticks, 0)
    late = spark.read.parquet(f"{odd}/candles_1m.parquet").where("window_start >= '2024-03-10'")
    cells = late.select("symbol", F.date_trunc("hour", "window_start").alias("hour_start"))
    found = relations.ticks_of_cells(table.read(), cells)
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() > 0
