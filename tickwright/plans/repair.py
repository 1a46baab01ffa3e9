"""Rebuild single candles from stored ticks, and leave the rest of history alone.

A list of touched minutes (symbol, minute) says what may have changed.  Only the days that it
names are read, and only the candles whose windows hold a touched minute are built anew, from
all their ticks.  Doing it twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import bucket_start
from tickwright.operators.candles import MINUTE_MICROS, current_candles, multi_width_candles, stored_as_candles
from tickwright.operators.quality import late_ticks
from tickwright.plans.jobs import upsert_days
from tickwright.schemas import TICKS
from tickwright.sources import versioned
from tickwright.sources.by_day import DayTable

WIDTHS = (1, 5)


def touched_minutes(ticks: DataFrame) -> DataFrame:
    """The minutes of each symbol that the ticks fall into."""
    return ticks.select("symbol", bucket_start(F.col("event_time"), MINUTE_MICROS).alias("minute")).distinct()


def rebuild_windows(ticks: DataFrame, minutes: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """Candles of the windows that hold one of ``minutes`` (symbol, minute), over all of ``ticks``."""
    widest = max(widths)
    if any(widest % width for width in widths):
        raise ValueError("the widest candles must hold whole ones of every other width")
    width = F.explode(F.array(*map(F.lit, widths)))
    windows = (minutes.select("symbol", "minute", width.alias("width_minutes"))
               .select("width_minutes", "symbol",
                       bucket_start(F.col("minute"), F.col("width_minutes").cast("bigint") * MINUTE_MICROS).alias("window_start"))
               .distinct())
    near = windows.where(F.col("width_minutes") == widest).select("symbol", F.col("window_start").alias("near"))
    own = ticks.withColumn("near", bucket_start(F.col("event_time"), widest * MINUTE_MICROS)).join(near, ["symbol", "near"], "left_semi")
    return multi_width_candles(own, list(widths)).join(windows, ["width_minutes", "symbol", "window_start"], "left_semi")


def rebuild_touched(ticks: DayTable, minutes: DataFrame, candles: dict[int, str], staged: str) -> DataFrame:
    """Rebuild the candles around ``minutes`` in the stored tables, and return them with ``replaced``.

    ``candles`` names the table of each width, kept by day.  The rebuilt candles are stored in the
    new folder ``staged`` first, so that both tables get the same ones.
    """
    spark = minutes.sparkSession
    days = {r.day for r in minutes.select(F.to_date("minute").alias("day")).distinct().collect()}  # one row per calendar day
    # A wide window belongs to one day, because a day holds a whole number of windows.
    own = ticks.read(days)
    if own is None:
        own = spark.createDataFrame([], TICKS)
    fresh = rebuild_windows(own, minutes, tuple(candles))
    known = None
    for width, table in candles.items():
        stored = versioned.read_days(spark, table, days)
        if stored is not None:
            own = stored.select(F.lit(width).alias("width_minutes"), "symbol", "window_start", F.lit(True).alias("known"))
            known = own if known is None else known.union(own)
    fresh = (fresh.withColumn("replaced", F.lit(False)) if known is None else
             fresh.join(known, ["width_minutes", "symbol", "window_start"], "left")
             .withColumn("replaced", F.coalesce("known", F.lit(False))).drop("known"))
    fresh.write.parquet(staged)
    built = spark.read.parquet(staged)
    for width, table in candles.items():
        upsert_days(built.where(F.col("width_minutes") == width).drop("width_minutes", "replaced"), table)
    return built


def repair_late_candles(ticks: DataFrame, logs: dict[int, DataFrame], store: str,
                        lookback: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Rebuild the candles that ticks stored more than ``lookback`` after their event fell into.

    ``logs`` holds the candle log of each width.  The repaired tables stay under ``store``, kept by day.
    """
    spark, table = ticks.sparkSession, DayTable(ticks.sparkSession, f"{store}/ticks")
    table.append(ticks.select("id", "symbol", "price", "event_time", "volume", "created_at"), 0)
    candles = {width: f"{store}/candles_{width}m" for width in logs}
    for width, log in logs.items():
        versioned.replace_days(stored_as_candles(current_candles(log)), candles[width], "window_start")
    stored = table.read()
    late = touched_minutes(late_ticks(ticks.limit(0) if stored is None else stored, lookback))
    late.write.parquet(f"{store}/late_minutes")
    return rebuild_touched(table, spark.read.parquet(f"{store}/late_minutes"), candles, f"{store}/rebuilt")
