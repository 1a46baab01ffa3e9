"""Data-quality and monitoring reports over the stored tables and the topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import bucket_start

MICROS = 1_000_000


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0))


def _interval(span: dt.timedelta):
    return F.expr(f"INTERVAL {int(span.total_seconds() * MICROS)} MICROSECONDS")


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One tick per ``(symbol, timestamp)``: the one with the smallest id.

    Redelivered ticks repeat symbol and millisecond; so do distinct ticks of
    one millisecond, which the rule also collapses.  One aggregation with
    partial merging, so a hot symbol is never gathered into one task.
    """
    keys = ["symbol", "timestamp"]
    cols = ticks.columns
    first = F.min_by(F.struct(*[c for c in cols if c not in keys]), F.col("id"))
    return ticks.groupBy(*keys).agg(first.alias("row")).select(
        *[F.col(c) if c in keys else F.col(f"row.{c}").alias(c) for c in cols])


def tick_quality_report(ticks: DataFrame, late_after: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Per-symbol counts of the tick table's known defects.

    ``repeated_ticks`` is the row count minus the number of distinct
    ``(price, timestamp, event_time, volume)`` combinations (nulls equal).
    Rows are first grouped by that combination, which also carries the
    per-row counts, then summed per symbol: two partial aggregations.
    """
    late = F.col("created_at") > F.col("event_time") + _interval(late_after)
    combos = ticks.groupBy("symbol", "price", "timestamp", "event_time", "volume").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(F.col("created_at").isNull()).alias("null_created_at"),
        _count_if(late).alias("late_ticks"))
    mismatch = F.col("event_time") != F.timestamp_millis("timestamp")
    per = combos.select(
        "symbol", "n", "null_created_at", "late_ticks",
        F.when(F.col("price") == 0, F.col("n")).otherwise(0).alias("zero_prices"),
        F.when(F.col("volume").isNull(), F.col("n")).otherwise(0).alias("null_volumes"),
        F.when(mismatch, F.col("n")).otherwise(0).alias("clock_mismatch"))
    agg = per.groupBy("symbol").agg(
        F.sum("n").alias("ticks"), F.sum("zero_prices").alias("zero_prices"),
        F.sum("null_volumes").alias("null_volumes"), F.sum("null_created_at").alias("null_created_at"),
        F.count(F.lit(1)).alias("distinct_rows"), F.sum("clock_mismatch").alias("clock_mismatch"),
        F.sum("late_ticks").alias("late_ticks"))
    return agg.select("symbol", F.col("ticks").cast("bigint").alias("ticks"),
                      *[F.col(c).cast("bigint").alias(c) for c in ("zero_prices", "null_volumes", "null_created_at")],
                      (F.col("ticks") - F.col("distinct_rows")).cast("bigint").alias("repeated_ticks"),
                      F.col("clock_mismatch").cast("bigint").alias("clock_mismatch"),
                      F.col("late_ticks").cast("bigint").alias("late_ticks"))


def late_ticks(ticks: DataFrame, lookback: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Ticks stored more than ``lookback`` after their event, which an
    aggregation cycle with that lookback never counted."""
    delay_us = F.unix_micros("created_at") - F.unix_micros("event_time")
    return (ticks.where(F.col("created_at").isNotNull() & (delay_us > F.lit(int(lookback.total_seconds() * MICROS))))
            .select("id", "symbol", "event_time", "created_at",
                    F.floor(delay_us / F.lit(MICROS)).cast("bigint").alias("delay_seconds")))


def ingest_rate(ticks: DataFrame, grain: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """Ticks stored per second, per epoch-aligned window of insertion time."""
    g = int(grain.total_seconds() * MICROS)
    return (ticks.where(F.col("created_at").isNotNull())
            .select(bucket_start(F.col("created_at"), g).alias("window_start"))
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("ticks"))
            .select("window_start", "ticks", (F.col("ticks") / F.lit(grain.total_seconds())).alias("per_second")))


def ingest_lag(ticks: DataFrame) -> DataFrame:
    """Stored time minus event time (ms) per symbol: count, mean and max."""
    lag = F.unix_millis("created_at") - F.col("timestamp")
    return (ticks.where(F.col("created_at").isNotNull()).select("symbol", lag.alias("lag_ms"))
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"),
                                   F.avg(F.col("lag_ms").cast("double")).alias("avg_lag_ms"),
                                   F.max("lag_ms").alias("max_lag_ms")))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and ``name: count`` label of each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count",
                      F.concat_ws(": ", "table_name", F.col("row_count").cast("string")).alias("label"))


def topic_counts(records: DataFrame) -> DataFrame:
    """Lifetime message count from partition end offsets, with rows held."""
    per = records.groupBy("partition").agg((F.max("offset") + 1).alias("end"), F.count(F.lit(1)).alias("n"))
    return per.agg(F.sum("end").cast("bigint").alias("end_offsets"),
                   F.sum("n").cast("bigint").alias("records_held"),
                   F.count(F.lit(1)).cast("bigint").alias("partitions"))


def peek_messages(records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records by ``(partition, offset)``, bytes as stored."""
    return (records.select("partition", "offset", "record_ts", "value")
            .orderBy("partition", "offset").limit(int(n)))
