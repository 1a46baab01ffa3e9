"""Store jobs: upserts, backfills, the aggregation cycle run minute by
minute against its one-pass form, and resumable day-by-day rebuilds."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tickwright.operators import candles as C, latest as L
from tickwright.plans import jobs, loading
from tickwright.schemas import TICKS
from tickwright.sources import versioned
from tickwright.sources.by_day import DayTable

UTC = dt.timezone.utc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent(spark, odd):
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    stored = C.stored_as_candles(C.current_candles(spark.read.parquet(f"{odd}/candles_1m.parquet")))
    fresh = C.candles(jobs.in_range(ticks, "event_time", dt.datetime(2024, 3, 10, 23, 0, tzinfo=UTC),
                                    dt.datetime(2024, 3, 11, tzinfo=UTC)), 1)
    once = jobs.upsert(stored, fresh)
    twice = jobs.upsert(once, fresh)
    assert _rows(once) == _rows(twice)
    assert once.groupBy("symbol", "window_start").count().where("count > 1").count() == 0


def test_versioned_write_publishes_whole_versions(spark):
    table = tempfile.mkdtemp(prefix="versioned-") + "/t"
    a = jobs.write_version(spark.range(5), table)
    b = jobs.write_version(spark.range(7), table)
    assert a.count() == 5 and b.count() == 7
    assert jobs.read_current(spark, table).count() == 7


def test_repeated_cycles_match_minute_by_minute_runs(spark, odd):
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    first = dt.datetime(2024, 3, 10, 23, 40, tzinfo=UTC)
    last = dt.datetime(2024, 3, 11, 0, 0, tzinfo=UTC)
    base = tempfile.mkdtemp(prefix="cycles-")
    tables = {n: f"{base}/{n}" for n in ("candles_1m", "candles_5m", "price_snapshot")}
    empty = spark.createDataFrame([], spark.read.parquet(f"{odd}/candles_1m.parquet").schema)
    seeds = {"candles_1m": empty, "candles_5m": empty,
             "price_snapshot": spark.createDataFrame([], L.latest_ticks(ticks).schema)}
    c = first
    while c <= last:
        seen = ticks.where(F.coalesce("created_at", "event_time") <= F.lit(c))
        jobs.candle_cycle(spark, seen, tables, seeds, c)
        c += dt.timedelta(minutes=1)
    ran = {1: versioned.read_days(spark, tables["candles_1m"]), 5: versioned.read_days(spark, tables["candles_5m"])}
    closed = jobs.repeated_cycle_candles(ticks, first, last)
    for w in (1, 5):
        want = closed.where(F.col("width_minutes") == w).drop("width_minutes")
        assert _rows(ran[w].select(*want.columns)) == _rows(want)


def test_empty_cycle_writes_nothing(spark, odd):
    base = tempfile.mkdtemp(prefix="cycle-empty-")
    tables = {n: f"{base}/{n}" for n in ("candles_1m", "candles_5m", "price_snapshot")}
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    out = jobs.candle_cycle(spark, ticks, tables, {}, dt.datetime(2030, 1, 1, tzinfo=UTC))
    assert out.count() == 0
    assert all(jobs.read_current(spark, t) is None for t in tables.values())


def test_chunked_backfill_resumes_and_equals_one_pass(spark, odd):
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    log = spark.read.parquet(f"{odd}/candles_1m.parquet")
    table = tempfile.mkdtemp(prefix="chunked-") + "/candles"
    days = sorted(r["d"] for r in ticks.select(F.to_date("event_time").alias("d")).distinct().collect())
    # Stop after the first two days, then resume with every day.
    stored = DayTable(spark, f"{table}/ticks")
    stored.append(ticks.where(F.to_date("event_time").isin(days[:2])), 0)
    jobs.chunked_backfill(spark, log, stored, table)
    stored.append(ticks.where(~F.to_date("event_time").isin(days[:2])), 1)
    got = jobs.chunked_backfill(spark, log, stored, table)
    done = {r["day"] for r in spark.read.parquet(f"{table}/_done").collect()}
    assert done == set(days)
    stored = C.stored_as_candles(C.current_candles(log))
    tick_days = ticks.select(F.to_date("event_time").alias("d")).distinct()
    kept = stored.join(tick_days, F.to_date("window_start") == F.col("d"), "left_anti")
    want = kept.unionByName(C.candles(ticks, 1))
    assert _rows(got) == _rows(want)


def test_backfill_twice_is_stable(spark, odd):
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    stored = C.stored_as_candles(C.current_candles(spark.read.parquet(f"{odd}/candles_1m.parquet")))
    start, end = dt.datetime(2024, 3, 10, tzinfo=UTC), dt.datetime(2024, 3, 11, tzinfo=UTC)
    once = jobs.backfill(stored, ticks, start, end)
    assert _rows(jobs.backfill(once, ticks, start, end)) == _rows(once)


def test_cycle_leaves_other_days_alone(spark, odd):
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    base = tempfile.mkdtemp(prefix="days-")
    tables = {n: f"{base}/{n}" for n in ("candles_1m", "candles_5m", "price_snapshot")}
    seeds = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in tables}
    as_of = dt.datetime(2024, 3, 10, 23, 50, tzinfo=UTC)
    jobs.candle_cycle(spark, ticks, tables, seeds, as_of)
    before = versioned.current_days(spark, tables["candles_1m"])
    jobs.candle_cycle(spark, ticks, tables, seeds, as_of + dt.timedelta(minutes=5))
    after = versioned.current_days(spark, tables["candles_1m"])
    assert len(before) > 5 and {d for d in after if after[d] != before.get(d)} == {dt.date(2024, 3, 10)}
    table = tables["candles_1m"]
    assert before[dt.date(2024, 3, 10)] in versioned.retired_versions(spark, table, dt.timedelta(0))
    assert not set(after.values()) & set(versioned.retired_versions(spark, table, dt.timedelta(0)))
    assert versioned.retired_versions(spark, table, dt.timedelta(days=1)) == []


def test_loading_again_changes_nothing_and_sets_long_symbols_aside(spark, odd):
    store = tempfile.mkdtemp(prefix="loading-") + "/store"
    sources = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ("ticks", "candles_1m", "candles_5m")}
    # A symbol made up for the test, one character too long.
    long = sources["ticks"].limit(1).withColumn("symbol", F.lit("S" * 21))
    sources["ticks"] = sources["ticks"].unionByName(long)
    loading.create_tables(spark, store)
    assert jobs.read_current(spark, f"{store}/candles_5m").count() == 0
    first = _rows(loading.load_tables(spark, sources, store))
    tables = {n: _rows(jobs.read_current(spark, f"{store}/{n}").select("id", "symbol")) for n in loading.TABLES}
    assert _rows(loading.load_tables(spark, sources, store)) == first
    assert tables == {n: _rows(jobs.read_current(spark, f"{store}/{n}").select("id", "symbol")) for n in tables}
    assert {r[0]: r[4] for r in first} == {"ticks": 1, "latest_prices": 0, "candles_1m": 0, "candles_5m": 0}
    assert [tuple(r)[::3] for r in jobs.read_current(spark, f"{store}/rejects").collect()] == [("ticks", "symbol_too_long")]


def test_loading_casts_to_the_declared_types(spark, odd):
    store = tempfile.mkdtemp(prefix="typed-") + "/store"
    sources = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ("ticks", "candles_1m", "candles_5m")}
    # Prices and times as other systems may hand them over, with two values made up for the test.
    ticks = sources["ticks"].withColumns({"price": F.col("price").cast("string"), "event_time": F.col("event_time").cast("string")})
    first, second = (r.id for r in ticks.select("id").orderBy("id").limit(2).collect())
    bad = ticks.withColumn("price", F.when(F.col("id") == first, F.lit("ten")).otherwise(F.col("price")))
    bad = bad.withColumn("event_time", F.when(F.col("id") != second, F.col("event_time")))
    report = {r.table_name: r for r in loading.load_tables(spark, sources | {"ticks": bad}, store).collect()}
    loaded = jobs.read_current(spark, f"{store}/ticks")
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in TICKS]
    assert _rows(loaded) == _rows(sources["ticks"].where(~F.col("id").isin(first, second)).select(*TICKS.names))
    rejects = jobs.read_current(spark, f"{store}/rejects").collect()
    assert sorted((r.id, r.reason) for r in rejects) == [(first, "wrong_type"), (second, "missing_value")]
    assert report["ticks"].rejected_rows == 2
    loading.name_tables(spark, store, "typed_store")
    assert spark.sql("SELECT count(*) FROM typed_store.ticks").first()[0] == loaded.count()
    spark.sql("DROP DATABASE typed_store CASCADE")
