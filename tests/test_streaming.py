"""Streaming jobs against their batch equivalents, across several
micro-batches and restarts from the same checkpoint."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwright import queries
from tickwright.operators import candles as C, latest as L, messages as M, quality as Q
from tickwright.sources import streams, versioned
from tickwright.sources.streams import BatchStore, file_stream
from tickwright.streaming import jobs as S


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order``, returning the file folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(1, parts + 1)]


def _copy_in(spark, src, dest):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dest)


def test_ingest_resumes_without_loss_or_repeats(spark, odd):
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    records = spark.read.parquet(f"{odd}/topic_records.parquet")
    parts = _land(records, f"{scratch}/land", 3, ["offset", "partition"])
    inbox = f"{scratch}/inbox"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for p in parts:
        # A stop after every landing; each restart resumes from the checkpoint.
        _copy_in(spark, p, inbox)
        S.ingest_job(file_stream(spark, inbox, max_files_per_trigger=1), out, ck)
    S.ingest_job(file_stream(spark, inbox, max_files_per_trigger=1), out, ck)
    got = S.read_ingested(spark, out)
    want = M.decode_messages(records)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = BatchStore(out).read(spark, "rejects")
    assert rejects.count() == M.message_rejects(records).count()


def test_stream_latest_and_dedup_equal_batch(spark, odd):
    scratch = tempfile.mkdtemp(prefix="latest-test-")
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    inbox = f"{scratch}/inbox"
    for p in _land(ticks, f"{scratch}/land", 3, ["id"]):
        _copy_in(spark, p, inbox)
        S.latest_stream_job(file_stream(spark, inbox, 1), f"{scratch}/snapshot", f"{scratch}/ck_latest")
        S.dedup_stream_job(file_stream(spark, inbox, 1), f"{scratch}/dedup", f"{scratch}/ck_dedup")
    snap = S.read_current(spark, f"{scratch}/snapshot").select(*L.SNAPSHOT_COLUMNS)
    want = L.latest_ticks(ticks)
    assert sorted(snap.collect()) == sorted(want.collect())
    published = BatchStore(f"{scratch}/dedup").read(spark, "ticks").select(*ticks.columns)
    assert sorted(published.collect()) == sorted(Q.dedup_ticks(ticks).collect())


def test_stream_candles_equal_batch_when_on_time(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="candles-test-")
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    # Keep ticks that are on time in event order, so no window loses a tick.
    ordered = ticks.where(F.col("event_time") >= "2024-03-10 00:00:00")
    inbox = f"{scratch}/inbox"
    for p in _land(ordered, f"{scratch}/land", 2, ["event_time", "id"]):
        _copy_in(spark, p, inbox)
        S.candle_stream_job(file_stream(spark, inbox, 1), f"{scratch}/out", f"{scratch}/ck")
    got = S.current_stream_candles(spark, f"{scratch}/out")
    want = C.multi_width_candles(ordered, [1, 5])
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    for width in (1, 5):  # the files themselves hold one row per key
        stored = versioned.read_days(spark, f"{scratch}/out/candles_{width}m")
        assert stored.groupBy("symbol", "window_start").count().where("count > 1").count() == 0


def test_late_tick_is_left_out_of_stream_candles(spark):
    scratch = tempfile.mkdtemp(prefix="late-test-")
    schema = ("id bigint, symbol string, price decimal(20,8), timestamp bigint, event_time timestamp, "
              "volume decimal(20,8), created_at timestamp")

    def tick(i, price, when):
        return [(i, "AAA", Decimal(price), 0, when, Decimal(1), when)]
    # Made-up ticks: id 2 moves event time on by an hour, id 3 is then too late.
    batches = [tick(1, "10", dt.datetime(2024, 1, 1, 10, 0)), tick(2, "11", dt.datetime(2024, 1, 1, 11, 0)),
               tick(3, "12", dt.datetime(2024, 1, 1, 10, 0, 30))]
    inbox = f"{scratch}/inbox"
    for b in batches:
        spark.createDataFrame(b, schema).coalesce(1).write.mode("append").parquet(inbox)
        S.candle_stream_job(file_stream(spark, inbox, 1), f"{scratch}/out", f"{scratch}/ck", widths=(1,))
    got = {r["window_start"]: r["trade_count"] for r in S.current_stream_candles(spark, f"{scratch}/out", (1,)).collect()}
    assert got == {dt.datetime(2024, 1, 1, 10, 0): 1, dt.datetime(2024, 1, 1, 11, 0): 1}


def test_catalogue_streams_equal_batch(spark, odd):
    got = S.stream_normalize_frames(spark, odd)
    assert sorted(got.collect()) == sorted(queries.normalize_frames(spark, odd).collect())
    got = S.stream_price_alerts(spark, odd).select("rule_id", "symbol", "threshold", "price", "event_time")
    assert sorted(got.collect()) == sorted(queries.price_alerts(spark, odd).collect())
    got = S.resume_ingest_after_stop(spark, odd)
    assert sorted(got.collect()) == sorted(queries.ingest_messages(spark, odd).collect())


@pytest.mark.parametrize("count", [400, 3, 0])
def test_all_cores_decode_each_batch_of_a_resumed_ingest(spark, count):
    root = tempfile.mkdtemp(prefix="resume-test-")
    # Made-up messages, one per offset.
    message = F.format_string('{"symbol": "AAA", "price": %d, "timestamp": 0, "event_time": "2024-01-01", "volume": null}', "id")
    spark.range(count).select(F.lit("ticks").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                              F.lit(dt.datetime(2024, 1, 1)).alias("record_ts"), F.lit(None).cast("binary").alias("key"),
                              message.cast("binary").alias("value")).write.parquet(f"{root}/topic_records.parquet")
    got = S.resume_ingest_after_stop(spark, root)
    assert sorted((r.offset, int(r.price)) for r in got.collect()) == [(i, i) for i in range(count)]
    writers = Counter(f.split("/batch=")[1].split("/")[0] for f in got.inputFiles())
    assert sorted(writers.values()) == {400: [4] * 4, 3: [1] * 3, 0: [1]}[count]  # the session has four cores


class Stopped(Exception):
    """A failure made for the test."""


@pytest.mark.parametrize("step", ["first write", "rename"])
def test_failure_inside_a_batch_shows_nothing_and_loses_nothing(spark, odd, monkeypatch, step):
    scratch = tempfile.mkdtemp(prefix="failure-test-")
    ticks, rules = spark.read.parquet(f"{odd}/ticks.parquet"), spark.read.parquet(f"{odd}/alert_rules.parquet")
    _land(ticks, f"{scratch}/land", 3, ["id"])
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def job():
        S.alert_stream_job(file_stream(spark, f"{scratch}/land/*", 1, schema=ticks.schema), rules, out, ck)

    write, calls = BatchStore.publish, []

    def failing(self, batch, batch_id, outputs, *rest, **named):
        if batch_id == 1 and not calls:
            calls.append(batch_id)
            if step == "first write":
                def outputs(df, plain=outputs):
                    made = plain(df)
                    return {"snapshot": made["snapshot"],
                            "firing": lambda stored: made["firing"](stored).select(F.raise_error(F.lit("stop")))}
            else:
                monkeypatch.setattr(streams.time, "monotonic", _fail_at_second_call(streams.time.monotonic))
        return write(self, batch, batch_id, outputs, *rest, **named)

    monkeypatch.setattr(BatchStore, "publish", failing)
    with pytest.raises(Exception):
        job()
    monkeypatch.undo()
    assert BatchStore(out).batches(spark) == [0]
    job()
    store = BatchStore(out)
    assert store.batches(spark) == [0, 1, 2]
    changes = store.read(spark, "changes").groupBy("rule_id").agg(
        F.sum(F.when(F.col("change") == "start", 1).otherwise(-1)).alias("on")).where("on = 1")
    firing = store.read(spark, "firing", 2)
    assert sorted(r.rule_id for r in changes.collect()) == sorted(r.rule_id for r in firing.collect())
    assert sorted(r.rule_id for r in firing.collect()) == sorted(
        r.rule_id for r in queries.price_alerts(spark, odd).collect())
    with pytest.raises(ValueError):
        S.alert_stream_job(file_stream(spark, f"{scratch}/land/*", 1, schema=ticks.schema), rules, out, f"{ck}-new")


def _fail_at_second_call(clock):
    """The clock is read again just before a batch's metrics are written and the batch is published."""
    seen = []

    def read():
        seen.append(1)
        if len(seen) == 2:
            raise Stopped
        return clock()
    return read


def test_metrics_cover_more_batches_than_spark_reports(spark, odd):
    scratch = tempfile.mkdtemp(prefix="metrics-test-")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        records = spark.read.parquet(f"{odd}/topic_records.parquet")
        _land(records, f"{scratch}/land", 4, ["offset", "partition"])
        S.ingest_job(file_stream(spark, f"{scratch}/land/*", 1, schema=records.schema), f"{scratch}/out", f"{scratch}/ck")
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    found = S.batch_metrics(spark, {"ingest": f"{scratch}/out"}).collect()
    assert sorted(r.batch_id for r in found) == [0, 1, 2, 3]
    assert sum(r.input_rows for r in found) == records.count()
    assert sum(r.rows_written for r in found) == M.decode_messages(records).count()
    assert sum(r.rejects for r in found) == M.message_rejects(records).count()


def test_outputs_of_a_batch_are_written_in_one_pass(spark):
    """Rows are split over the outputs and counted while the batch is read once; an output without rows stays readable."""
    store, reads = BatchStore(tempfile.mkdtemp(prefix="split-test-")), spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(1, "a", None, "good"), (2, None, "bad", "rejects"), (3, None, None, None)],
                                 "n long, x string, reason string, output string").coalesce(1)
    columns = {"good": ["n", "x"], "rejects": ["n", "reason"], "none": ["x"]}
    for _ in range(2):  # the second attempt is skipped
        store.publish_rows(rows.mapInArrow(count_reads, rows.schema), 0, columns)
    assert reads.value == 3
    assert [tuple(r) for r in store.read(spark, "good", 0).select("n", "x", "reason").collect()] == [(1, "a", None)]
    assert [tuple(r) for r in store.read(spark, "rejects", 0).select("n", "reason").collect()] == [(2, "bad")]
    assert store.read(spark, "none", 0).count() == 0
    metrics = store.read(spark, "metrics", 0).first()
    assert (metrics.input_rows, metrics.rows_written, metrics.rejects) == (3, 1, 1)
    store.publish_rows(rows.limit(0), 1, columns)
    store.publish(rows.limit(0), 2, lambda df: {"copy": df, "again": lambda stored: stored("copy")})
    assert [r.input_rows for r in store.read(spark, "metrics").orderBy("batch").collect()] == [3, 0, 0]
