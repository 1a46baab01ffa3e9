"""Streaming jobs.

Each job reads a table as a stream, does its work per micro-batch with the
same operators as the batch queries, and records progress in a checkpoint so
that a restart resumes after the last committed batch.  Sinks are written
from ``foreachBatch`` through a ``BatchStore``, which publishes all outputs of
a batch at once and skips a batch that Spark repeats after a failure.

Each catalogue function (``stream_*``) runs its job to the end of the
available input (``availableNow``) into a fresh folder under the session's
``spark.checkpoint.dir`` and returns the final sink contents.  Production
callers pass a ``trigger`` such as ``{"processingTime": "60 seconds"}`` and
keep the job running.
"""

from __future__ import annotations

import math
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.columns import bucket_start
from tickwright.operators import analytics, frames as FR, latest as L, messages as M, quality as Q
from tickwright.operators.candles import MINUTE_MICROS, candles, candles_of_states, state_measures
from tickwright.plans.jobs import read_current, upsert_days, write_version
from tickwright.session import fresh_folder
from tickwright.schemas import CANDLES, TICKER_FRAMES, TOPIC_RECORDS
from tickwright.sources.streams import BatchStore, file_stream, file_system, publish_kafka
from tickwright.sources.tables import read_table, table_path
from tickwright.sources.versioned import read_days

AVAILABLE_NOW = {"availableNow": True}
WATERMARK = "10 minutes"


def require_own_store(spark: SparkSession, store: BatchStore, checkpoint: str) -> None:
    """A new checkpoint counts batches from 0, so it needs an unused store."""
    fs, jvm = file_system(spark, checkpoint)
    if store.batches(spark) and not fs.exists(jvm.org.apache.hadoop.fs.Path(checkpoint)):
        raise ValueError(f"{store.path} holds batches of another checkpoint")


def store_batches(stream: DataFrame, store: BatchStore, outputs, checkpoint: str, trigger: dict | None = None,
                  partition_by: dict[str, str] | None = None):
    """Publish what ``outputs(batch, batch_id)`` makes of each micro-batch."""
    require_own_store(stream.sparkSession, store, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch, batch_id, lambda df: outputs(df, batch_id), partition_by)

    return run(stream, handle, checkpoint, trigger)


def store_rows(rows: DataFrame, store: BatchStore, columns: dict[str, list[str]], checkpoint: str,
               trigger: dict | None = None, deliver=None):
    """Publish each row of each micro-batch in the output that its column ``output`` names."""
    require_own_store(rows.sparkSession, store, checkpoint)
    return run(rows, lambda batch, batch_id: store.publish_rows(batch, batch_id, columns, deliver), checkpoint, trigger)


def run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
        output_mode: str = "append", name: str | None = None):
    """Start a ``foreachBatch`` query and, for ``availableNow``, wait for it."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))
    return query


# Feed normalisation -------------------------------------------------------------

def normalize_frames_job(frames: DataFrame, out: str, checkpoint: str, trigger=None, kafka: tuple[str, str] | None = None):
    """Frames to tick messages: accepted ones as output ``topic`` (JSON ``value``
    plus the message columns), rejects with reasons as ``rejects``.  Stateless; the
    fallback time is each frame's receive time, so a replayed batch yields the
    same messages.  With ``kafka`` (servers, topic) the messages also go to the
    broker, at least once, before the batch is published."""

    def send(stored) -> None:
        publish_kafka(FR.tick_message_json(stored("topic")), *kafka)

    return store_rows(FR.published_messages(frames, "topic"), BatchStore(out),
                      {"topic": [*FR.MESSAGE_COLUMNS, "value"], "rejects": ["frame_id", "reason"]},
                      checkpoint, trigger, send if kafka else None)


def stream_normalize_frames(spark: SparkSession, root: str) -> DataFrame:
    """Continuously normalise ticker frames into published tick messages."""
    out = fresh_folder(spark, "normalize_frames")
    frames = file_stream(spark, table_path(root, "ticker_frames"), schema=TICKER_FRAMES)
    normalize_frames_job(frames, out, f"{out}-checkpoint")
    return BatchStore(out).read(spark, "topic").select(*FR.MESSAGE_COLUMNS)


# Ingest ----------------------------------------------------------------------------

def ingest_job(records: DataFrame, out: str, checkpoint: str, trigger=None):
    """Topic records to stored ticks.  Each micro-batch publishes its accepted
    ticks (output ``ticks``, with ids made of partition and offset) together
    with its ``rejects``."""

    return store_rows(M.stored_ticks(records), BatchStore(out), M.STORED_COLUMNS, checkpoint, trigger)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return BatchStore(out).read(spark, "ticks").select(*M.ACCEPTED_COLUMNS)


def stream_ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Continuously ingest topic messages into the tick table."""
    out = fresh_folder(spark, "ingest")
    ingest_job(file_stream(spark, table_path(root, "topic_records"), schema=TOPIC_RECORDS), out, f"{out}-checkpoint")
    return read_ingested(spark, out)


def resume_ingest_after_stop(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Stop a running ingest after its first micro-batch, then resume it until drained.

    The topic is first landed in offset ranges, one file per core and micro-batch, so that all
    cores decode each micro-batch.  The stop may well fall inside the second one.
    """
    out = fresh_folder(spark, "ingest_resume")
    ranges = batches * spark.sparkContext.defaultParallelism
    read_table(spark, root, "topic_records").repartitionByRange(ranges, "offset").write.parquet(f"{out}-landed")
    landed = len(spark.read.schema(TOPIC_RECORDS).parquet(f"{out}-landed").inputFiles())  # a short topic fills fewer ranges

    def records() -> DataFrame:
        return file_stream(spark, f"{out}-landed", max_files_per_trigger=math.ceil(landed / batches), schema=TOPIC_RECORDS)

    running = ingest_job(records(), out, f"{out}-checkpoint", trigger={"processingTime": "0 seconds"})
    while running.isActive and not BatchStore(out).batches(spark):
        time.sleep(0.05)
    running.stop()
    ingest_job(records(), out, f"{out}-checkpoint")
    return read_ingested(spark, out)


# Candles ----------------------------------------------------------------------------

def candle_stream_job(ticks: DataFrame, out: str, checkpoint: str, widths: tuple[int, ...] = (1, 5), trigger=None):
    """Tumbling candles of all widths kept current from one reading of the tick stream.

    The stream keeps one state per symbol and minute, and drops it when the 10-minute watermark has
    passed.  Every micro-batch publishes the states that it changed under ``out/changes`` and upserts
    them into ``out/states``; the candles around them are then rolled up and upserted into
    ``out/candles_<width>m``.  All these tables are kept by day and hold one row per key.  A repeated batch
    upserts the same rows again.  A tick later than the watermark is left out of its candle; it stays
    in the tick table for backfill.
    """
    minute = F.window("event_time", "1 minute")
    states = (ticks.withWatermark("event_time", WATERMARK).groupBy("symbol", minute.alias("w")).agg(*state_measures())
              .withColumn("window_start", F.col("w.start")).drop("w"))
    changes = BatchStore(f"{out}/changes")
    require_own_store(ticks.sparkSession, changes, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes.publish(batch, batch_id, lambda df: {"states": df}, updates=True)
        changed = changes.read(spark, "states", batch_id)
        days = {r.day for r in changed.select(F.to_date("window_start").alias("day")).distinct().collect()}  # calendar days
        upsert_days(changed, f"{out}/states")
        stored = read_days(spark, f"{out}/states", days)
        if stored is None:
            return
        near = bucket_start(F.col("window_start"), max(widths) * MINUTE_MICROS)
        around = stored.withColumn("near", near).join(changed.select("symbol", near.alias("near")).distinct(), ["symbol", "near"], "left_semi")
        fresh = candles_of_states(around.drop("near"), list(widths))
        for width in widths:
            upsert_days(fresh.where(F.col("width_minutes") == width).drop("width_minutes"), f"{out}/candles_{width}m")

    return run(states, handle, checkpoint, trigger, output_mode="update")


def current_stream_candles(spark: SparkSession, out: str, widths: tuple[int, ...] = (1, 5)) -> DataFrame:
    """The stored candle tables of all widths."""
    found = spark.createDataFrame([], CANDLES).withColumn("width_minutes", F.lit(0))
    for width in widths:
        stored = read_days(spark, f"{out}/candles_{width}m")
        if stored is not None:
            found = found.unionByName(stored.withColumn("width_minutes", F.lit(width)))
    return found.select("width_minutes", *CANDLES.names)


def stream_candles(spark: SparkSession, root: str) -> DataFrame:
    """Keep 1- and 5-minute candles current from the tick stream."""
    out = fresh_folder(spark, "stream_candles")
    candle_stream_job(file_stream(spark, table_path(root, "ticks")), out, f"{out}/_checkpoint")
    return current_stream_candles(spark, out)


# Latest prices, de-duplication and alerts -----------------------------------------

def latest_stream_job(ticks: DataFrame, snapshot_table: str, checkpoint: str, trigger=None):
    """Keep the latest-price snapshot current: each micro-batch folds its ticks
    into the previous snapshot and replaces it atomically.  No tick is dropped
    as late, because the snapshot compares event times itself."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_current(spark, snapshot_table)
        fresh = L.latest_ticks(batch)
        snap = fresh if previous is None else L.refresh_snapshot(previous, fresh)
        write_version(snap, snapshot_table)

    return run(ticks, handle, checkpoint, trigger)


def stream_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Keep each symbol's latest tick current from the tick stream."""
    out = fresh_folder(spark, "stream_latest")
    latest_stream_job(file_stream(spark, table_path(root, "ticks")), f"{out}/snapshot", f"{out}/_checkpoint")
    return read_current(spark, f"{out}/snapshot").select(*L.SNAPSHOT_COLUMNS)


TICK_COLUMNS = ["id", "symbol", "price", "timestamp", "event_time", "volume", "created_at"]


def dedup_stream_job(ticks: DataFrame, out: str, checkpoint: str, trigger=None):
    """Drop redelivered ticks: of each symbol and millisecond only the first copy
    is published, once, however late a repeat arrives.

    A batch is reduced to the smallest id per key and compared with the keys
    already stored for the same days, so no state grows with the history.
    """
    store = BatchStore(out)

    def outputs(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        spark = batch.sparkSession
        day = F.to_date(F.timestamp_millis("timestamp"))
        first = Q.dedup_ticks(batch).select(*TICK_COLUMNS).withColumn("day", day)
        stored = store.read(spark, "ticks")
        if stored is not None:
            days = [r.day for r in first.select("day").distinct().collect()]  # one row per calendar day
            known = stored.where(F.col("day").isin(days)).select("day", "symbol", "timestamp")
            first = first.join(known, ["day", "symbol", "timestamp"], "left_anti")
        return {"ticks": first}

    return store_batches(ticks, store, outputs, checkpoint, trigger, partition_by={"ticks": "day"})


def stream_dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Drop redelivered ticks from the tick stream, keeping the first copy."""
    out = fresh_folder(spark, "stream_dedup")
    dedup_stream_job(file_stream(spark, table_path(root, "ticks")), out, f"{out}-checkpoint")
    return BatchStore(out).read(spark, "ticks").select(*TICK_COLUMNS)


def alert_stream_job(ticks: DataFrame, rules: DataFrame, out: str, checkpoint: str, trigger=None):
    """Keep the firing alert set current.  Each micro-batch publishes the
    latest-price ``snapshot``, the ``firing`` set and the ``changes`` since the batch
    before it, together: a repeated batch compares with the same earlier set."""
    store = BatchStore(out)

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        spark = batch.sparkSession
        snapshot = L.latest_ticks(batch)
        earlier = [b for b in store.batches(spark) if b < batch_id]
        if earlier:
            snapshot = L.refresh_snapshot(store.read(spark, "snapshot", earlier[-1]), snapshot)

        def changes(stored) -> DataFrame:
            firing = stored("firing")
            before = store.read(spark, "firing", earlier[-1]) if earlier else firing.limit(0)
            started = firing.join(before.select("rule_id"), "rule_id", "left_anti").withColumn("change", F.lit("start"))
            stopped = before.join(firing.select("rule_id"), "rule_id", "left_anti").withColumn("change", F.lit("stop"))
            return started.unionByName(stopped)

        return {"snapshot": snapshot, "firing": lambda stored: analytics.price_alerts(stored("snapshot"), rules),
                "changes": changes}

    return store_batches(ticks, store, outputs, checkpoint, trigger)


def stream_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Keep the set of firing price alerts current as ticks stream in."""
    out = fresh_folder(spark, "stream_alerts")
    rules = read_table(spark, root, "alert_rules")
    alert_stream_job(file_stream(spark, table_path(root, "ticks")), rules, out, f"{out}-checkpoint")
    return BatchStore(out).read(spark, "firing", BatchStore(out).batches(spark)[-1])


# Metrics ------------------------------------------------------------------------------

def batch_metrics(spark: SparkSession, stores: dict[str, str]) -> DataFrame:
    """Input, written and rejected rows and duration of every published batch, by job name."""
    found = [(job, BatchStore(path).read(spark, "metrics")) for job, path in stores.items()]
    return reduce(DataFrame.unionByName, [df.drop("batch").select(F.lit(job).alias("job"), "*")
                                          for job, df in found if df is not None])


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows and duration of the candle streams and the ingest per micro-batch, and of a batch candle job."""
    out, ticks = fresh_folder(spark, "metrics"), table_path(root, "ticks")
    candle_stream_job(file_stream(spark, ticks), f"{out}/candles", f"{out}/candles-checkpoint")
    ingest_job(file_stream(spark, table_path(root, "topic_records")), f"{out}/ingest", f"{out}/ingest-checkpoint")
    BatchStore(f"{out}/batch").publish(read_table(spark, root, "ticks"), 0, lambda df: {"candles": candles(df, 1)})
    return batch_metrics(spark, {
        "stream_candles": f"{out}/candles/changes",
        "stream_ingest": f"{out}/ingest", "batch_candles_1m": f"{out}/batch"})
