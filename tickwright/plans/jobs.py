"""Jobs that maintain the stored tables: upserts, backfills, the aggregation
cycle and the latest-price snapshot.

Tables written here are versioned (see ``tickwright.sources.versioned``): a
new version is written in full and then published by swapping a pointer, so
readers never see a half-applied merge and a failed write raises and leaves
the old version current.  The candle log keeps ``(symbol, window_start)``
unique by upserting instead of appending, so overlapping cycles are harmless.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.functions.columns import bucket_start
from tickwright.operators.candles import (
    candles, current_candles, multi_width_candles, stored_as_candles,
)
from tickwright.operators.latest import SNAPSHOT_COLUMNS, refresh_snapshot
from tickwright.schemas import CANDLE_COLUMNS
from tickwright.sources import versioned
from tickwright.sources.by_day import DayTable

KEY = ["symbol", "window_start"]
FIVE_MINUTES = 5 * 60 * 1_000_000


def _ts(value):
    return F.lit(value).cast("timestamp")


def upsert(stored: DataFrame, fresh: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Stored rows whose key has no fresh row, plus every fresh row.

    Repeating the upsert with the same fresh rows changes nothing.  The anti
    join and the union are both keyed, so Spark shuffles each side once on
    the key; the fresh side is usually small and adaptive execution
    broadcasts it when it is.
    """
    kept = stored.join(fresh.select(*key), key, "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def in_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``."""
    return df.where((F.col(column) >= _ts(start)) & (F.col(column) < _ts(end)))


def backfill(stored: DataFrame, ticks: DataFrame, start, end, width_minutes: int = 1) -> DataFrame:
    """The candle table after rebuilding ``[start, end)`` from ticks.

    Inside the range the table holds exactly the candles over the range's
    ticks (stored rows there go, even where no ticks fall); outside it the
    stored rows are unchanged.  ``start`` and ``end`` must be aligned to the
    width so that no candle is cut in two.
    """
    w = dt.timedelta(minutes=width_minutes)
    for bound in (start, end):
        if isinstance(bound, dt.datetime) and (bound - dt.datetime(1970, 1, 1, tzinfo=bound.tzinfo)) % w:
            raise ValueError("backfill range must be aligned to the candle width")
    fresh = candles(in_range(ticks, "event_time", start, end), width_minutes)
    outside = stored.where((F.col("window_start") < _ts(start)) | (F.col("window_start") >= _ts(end)))
    return outside.unionByName(fresh)


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Publish ``df`` as the new version of ``table`` and return it read back."""
    folder = versioned.replace(df, table)
    return df.sparkSession.read.parquet(folder)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of a versioned table, or None if it has none yet."""
    folder = versioned.current_path(spark, table)
    return spark.read.parquet(folder) if folder else None


def store_classified(rows: DataFrame, folder: str, ignore: str | None = None) -> DataFrame:
    """Write decoded rows to two tables in one pass, and read the accepted ones back.

    Rows with a ``reason`` go to ``folder/table=rejects``, the others to ``folder/table=accepted``.  Rows
    with the reason ``ignore`` are dropped without a trace.
    """
    kept = rows.where(F.col("reason").isNull() | (F.col("reason") != ignore)) if ignore else rows
    table = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejects"))
    kept.withColumn("table", table).write.partitionBy("table").parquet(folder)
    # The schema is given because a table without rows has no files.
    stored = rows.sparkSession.read.schema(rows.withColumn("table", F.lit("")).schema).parquet(folder)
    return stored.where(F.col("table") == "accepted").drop("table", "reason")


SECONDS_BELOW = 100_000_000_000  # smaller epoch times are in seconds


def repair_ticks(ticks: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Store the ticks with correct clocks, and set aside missing prices and repeats.

    Ticks equal in symbol, price, time and volume are one tick delivered again; the
    smallest id stays.  Both tables are published whole.
    """
    millis = F.when(F.col("timestamp") < SECONDS_BELOW, F.col("timestamp") * 1000).otherwise(F.col("timestamp"))
    fixed = ticks.withColumn("timestamp", millis).withColumn("event_time", F.timestamp_millis("timestamp"))
    copies = Window.partitionBy("symbol", "price", "timestamp", "volume").orderBy("id")
    reason = (F.when(F.col("price") == 0, F.lit("zero_price"))
              .when(F.row_number().over(copies) > 1, F.lit("repeat")))
    staged = write_version(fixed.withColumn("reason", reason), f"{table}-staged")
    write_version(staged.where(F.col("reason").isNotNull()), quarantine)
    return write_version(staged.where(F.col("reason").isNull()).select(*ticks.columns), table)


def upsert_days(fresh: DataFrame, table: str) -> DataFrame | None:
    """Upsert candles into a table kept by day, rewriting only the days they fall on; returns the table."""
    spark = fresh.sparkSession
    days = {r.day for r in fresh.select(F.to_date("window_start").alias("day")).distinct().collect()}
    stored = versioned.read_days(spark, table, days)
    if days:
        versioned.replace_days(fresh if stored is None else upsert(stored, fresh), table, "window_start", days)
    return versioned.read_days(spark, table)


def backfill_days(ticks: DataFrame, table: str, start: dt.datetime, end: dt.datetime) -> DataFrame | None:
    """Rebuild ``[start, end)`` of a candle table kept by day, rewriting only the days it touches."""
    spark, last = ticks.sparkSession, (end - dt.timedelta(microseconds=1)).date()
    days = {start.date() + dt.timedelta(days=n) for n in range((last - start.date()).days + 1)}
    stored = versioned.read_days(spark, table, days)
    if stored is None:
        stored = candles(ticks.limit(0), 1)
    versioned.replace_days(backfill(stored, ticks, start, end), table, "window_start", days)
    return versioned.read_days(spark, table)


def chunked_backfill(spark: SparkSession, stored_log: DataFrame, ticks: DayTable, table: str) -> DataFrame:
    """Rebuild all 1-minute candle history one UTC day at a time, reading each day's ticks only.

    The candle table at ``table`` is Parquet partitioned by ``day``.  Each
    day with ticks overwrites only its own partition (dynamic partition
    overwrite), then records the day in ``table/_done``; a restarted run
    skips recorded days, so stops between days lose nothing and the order of
    days does not matter.
    """
    data = f"{table}/data"
    done_path = f"{table}/_done"
    if not _exists(spark, f"{data}/_SUCCESS"):
        # A folder left without its success marker is refused rather than cleared.
        seed = stored_as_candles(current_candles(stored_log)).withColumn("day", F.to_date("window_start"))
        seed.write.mode("errorifexists").partitionBy("day").parquet(data)
    done = set()
    if _exists(spark, done_path):
        done = {r["day"] for r in spark.read.parquet(done_path).collect()}
    for day in sorted(ticks.folders()):
        if day in done:
            continue
        fresh = candles(ticks.read({day}), 1).withColumn("day", F.lit(day))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(data))
        spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(done_path)
    return spark.read.parquet(data).select(*CANDLE_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def cycle_range(as_of: dt.datetime, lookback: dt.timedelta = dt.timedelta(minutes=10)):
    """The cycle's half-open range: ``as_of - lookback`` rounded down to a
    multiple of 5 minutes, up to ``as_of``.  Rounding keeps every candle the
    cycle writes whole for both widths."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=as_of.tzinfo)
    start = as_of - lookback
    start = start - (start - epoch) % dt.timedelta(minutes=5)
    return start, as_of


def candle_cycle(spark: SparkSession, ticks: DataFrame, tables: dict[str, str],
                 seeds: dict[str, DataFrame], as_of: dt.datetime,
                 lookback: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """One aggregation cycle; returns the fresh 1- and 5-minute candles.

    Reads the ticks of the cycle range, and if there are none writes nothing.
    Otherwise builds both widths in one job (one scan, one shuffle of
    states), stages them, upserts each width into the days of its candle table and folds
    the range's ticks into the latest-price snapshot.  ``tables`` names the
    versioned table folders (``candles_1m``, ``candles_5m``,
    ``price_snapshot``); ``seeds`` gives their starting content when a table
    has no version yet.  Any write error propagates and fails the job.
    """
    start, end = cycle_range(as_of, lookback)
    window = in_range(ticks, "event_time", start, end)
    if window.isEmpty():
        return spark.createDataFrame([], multi_width_candles(window, [1, 5]).schema)
    fresh = multi_width_candles(window, [1, 5])
    staged_path = f"{tables['candles_1m']}/_staged/{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    fresh.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    for width, name in ((1, "candles_1m"), (5, "candles_5m")):
        if not versioned.current_days(spark, tables[name]):
            versioned.replace_days(stored_as_candles(current_candles(seeds[name])), tables[name], "window_start")
        upsert_days(staged.where(F.col("width_minutes") == width).drop("width_minutes"), tables[name])
    snap = read_current(spark, tables["price_snapshot"])
    if snap is None:
        snap = seeds["price_snapshot"]
    write_version(refresh_snapshot(snap.select(*SNAPSHOT_COLUMNS), window), tables["price_snapshot"])
    return staged


def repeated_cycle_candles(ticks: DataFrame, first_cycle: dt.datetime, last_cycle: dt.datetime,
                           lookback: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """The candle tables left by once-a-minute cycles from ``first_cycle`` to
    ``last_cycle`` (inclusive), computed in one pass.

    A cycle at minute ``c`` sees ticks stored by ``c`` (a null ``created_at``
    counts as the event time) with event time in ``[floor5(c - lookback), c)``
    and upserts their candles.  The row a window ends with is the one written
    by the last cycle whose range holds its start, ``c* = min(last_cycle,
    floor5(start) + lookback + 4 min)``; since ``floor5`` of a 1-minute window
    equals its 5-minute window, ``c*`` is the same for both widths.  Each tick
    is kept if its window's ``c*`` is a real cycle, it happened before ``c*``
    and was stored by then; candles over the kept ticks are the final tables.
    Late ticks thus appear exactly as far as a cycle could still see them.
    """
    lookback_us = int(lookback.total_seconds() * 1_000_000)
    minute = 60_000_000
    if lookback_us % minute:
        raise ValueError("lookback must be whole minutes")
    base = bucket_start(F.col("event_time"), FIVE_MINUTES)
    # Largest whole minute c with floor5(c - lookback) <= window start.
    c_star_us = F.least(F.unix_micros(base) + F.lit(lookback_us + FIVE_MINUTES - minute),
                        F.unix_micros(_ts(last_cycle)))
    c_star = F.timestamp_micros(c_star_us)
    seen = F.coalesce(F.col("created_at"), F.col("event_time"))
    kept = ticks.where((c_star >= _ts(first_cycle)) & (F.col("event_time") < c_star) & (seen <= c_star))
    return multi_width_candles(kept, [1, 5])
