"""Open-high-low-close candles.

A candle summarises a symbol's ticks in one epoch-aligned window
``[window_start, window_start + width)`` of event time:

* ``open_price`` / ``close_price``: price of the tick with the least / greatest
  ``(event_time, id)``, so arrival order never decides them;
* ``high_price`` / ``low_price``: max / min tick price;
* ``avg_price``: plain mean of tick prices, rounded half-up to 8 places;
* ``total_volume``: sum of the non-null volumes (null if none).  The feed's
  volume is a rolling 24-hour total, so this is a sum of rolling totals, kept
  for compatibility with stored candles; it is right for a per-trade feed;
* ``trade_count``: number of ticks, repeats included.

All measures are built from mergeable partial states (min/max of ordering
structs, sums and counts).  Spark therefore aggregates each input partition
before the shuffle, so a symbol holding a large share of all ticks costs no
more than one state row per window per partition, and coarse widths are
rolled up from fine states without rereading ticks.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import (
    bucket_start, current_row_key, from_units, mean_half_up, pct_change_half_up, round_half_up_ratio, units,
)
from tickwright.schemas import CANDLE_COLUMNS

MINUTE_MICROS = 60_000_000


def _width_micros(width_minutes: int) -> int:
    if int(width_minutes) <= 0:
        raise ValueError("candle width must be a positive number of minutes")
    return int(width_minutes) * MINUTE_MICROS


def state_measures() -> list[Column]:
    """The aggregates over ticks that make up a candle's mergeable state."""
    point = F.struct("event_time", "id", "price")
    return [
        F.min(point).alias("first_tick"),
        F.max(point).alias("last_tick"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("price").alias("price_sum"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("volume").alias("volume_sum"),
    ]


def _merge_aggs() -> list[Column]:
    """Aggregates that merge partial states into coarser ones."""
    return [
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("volume_sum").alias("volume_sum"),
    ]


def candle_states(ticks: DataFrame, width_minutes: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable per-(symbol, window) states of the ticks at one width.

    ``keys`` adds grouping columns ahead of the symbol (for example a cycle id).
    """
    start = bucket_start(F.col("event_time"), _width_micros(width_minutes))
    return (ticks.select(*keys, "symbol", "id", "price", "event_time", "volume",
                         start.alias("window_start"))
            .groupBy(*keys, "symbol", "window_start").agg(*state_measures()))


def _finish(states: DataFrame, width: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    end = F.timestamp_micros(F.unix_micros("window_start") + width.cast("bigint") * F.lit(MINUTE_MICROS))
    return states.select(
        *keep,
        "symbol", "window_start", end.alias("window_end"),
        F.col("first_tick.price").alias("open_price"),
        F.col("last_tick.price").alias("close_price"),
        "high_price", "low_price",
        mean_half_up(F.col("price_sum"), F.col("trade_count")).alias("avg_price"),
        F.col("volume_sum").cast("decimal(30,8)").alias("total_volume"),
        F.col("trade_count").cast("bigint").alias("trade_count"),
    )


def candles(ticks: DataFrame, width_minutes: int = 1) -> DataFrame:
    """Candles of one width over ``ticks`` (any number of symbols and days)."""
    return _finish(candle_states(ticks, width_minutes), F.lit(int(width_minutes)))


def rollup_states(states: DataFrame, widths: list[int], keys: tuple[str, ...] = ()) -> DataFrame:
    """Merge fine states into each of ``widths``, keyed by ``width_minutes``.

    Every state row is fanned out once per width and all widths are merged in
    one aggregation, so the job has a single shuffle of the (small) states.
    """
    width = F.explode(F.array(*[F.lit(int(w)) for w in sorted(set(widths))]))
    fanned = states.select("*", width.alias("width_minutes"))
    rebucketed = fanned.withColumn(
        "window_start",
        bucket_start(F.col("window_start"), F.col("width_minutes").cast("bigint") * F.lit(MINUTE_MICROS)))
    return rebucketed.groupBy(*keys, "width_minutes", "symbol", "window_start").agg(*_merge_aggs())


def multi_width_candles(ticks: DataFrame, widths: list[int], keys: tuple[str, ...] = ()) -> DataFrame:
    """Candles of several widths from one scan of ``ticks``.

    Ticks are reduced once to states at the greatest common width, then the
    states are rolled up to every requested width.  A coarse window is thus
    built from exactly the fine windows it contains, and its high, low and
    count agree with them by construction.
    """
    if not widths:
        raise ValueError("at least one width is needed")
    base = reduce(gcd, [int(w) for w in widths])
    return candles_of_states(candle_states(ticks, base, keys), widths, keys)


def candles_of_states(states: DataFrame, widths: list[int], keys: tuple[str, ...] = ()) -> DataFrame:
    """Candles of several widths from states of a width that divides them all."""
    merged = rollup_states(states, widths, keys)
    out = _finish(merged, F.col("width_minutes"), keep=(*keys, "width_minutes"))
    return out.withColumn("width_minutes", F.col("width_minutes").cast("int"))


def current_candles(log: DataFrame) -> DataFrame:
    """Resolve an append log of candle writes into the current candle per key.

    For each ``(symbol, window_start)`` the write with the greatest
    ``created_at`` wins (a null ``created_at`` is older than any time), ties
    going to the greatest ``id``.  All columns of the winning row are kept.
    This is one aggregation with map-side partial merging, not a window over
    whole symbols, so a hot symbol is never gathered into one task.
    """
    keys = ["symbol", "window_start"]
    cols = log.columns
    winner = F.max_by(F.struct(*[c for c in cols if c not in keys]), current_row_key())
    # Key columns come from the grouping itself, so the result keeps the
    # aggregate's hash partitioning and a join on the key needs no new shuffle.
    return (log.groupBy(*keys).agg(winner.alias("row"))
            .select(*[F.col(c) if c in keys else F.col(f"row.{c}").alias(c) for c in cols]))


def stored_as_candles(stored: DataFrame) -> DataFrame:
    """Stored candle rows in the candle column layout, total_volume widened."""
    return stored.select(*[F.col(c).cast("decimal(30,8)").alias(c) if c == "total_volume" else F.col(c)
                           for c in CANDLE_COLUMNS])


def rollup_candles(stored_current: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Roll current stored candles up into wider candles without rereading ticks.

    ``avg_price`` becomes the tick-weighted mean ``sum(avg * count) / sum(count)``
    over candles with a positive count, rounded half-up to 8 places exactly.
    ``total_volume`` and ``trade_count`` are sums of the non-null values.
    """
    w = _width_micros(width_minutes)
    c = stored_current
    weighted = F.when(F.col("trade_count") > 0, units(F.col("avg_price")) * F.col("trade_count"))
    counted = F.when(F.col("trade_count") > 0, F.col("trade_count"))
    agg = (c.select("symbol", bucket_start(F.col("window_start"), w).alias("bucket"),
                    "window_start", "open_price", "close_price", "high_price", "low_price",
                    "total_volume", "trade_count", weighted.alias("weighted"), counted.alias("counted"))
           .groupBy("symbol", "bucket")
           .agg(F.min_by("open_price", "window_start").alias("open_price"),
                F.max_by("close_price", "window_start").alias("close_price"),
                F.max("high_price").alias("high_price"),
                F.min("low_price").alias("low_price"),
                F.sum("weighted").alias("weighted"),
                F.sum("counted").alias("counted"),
                F.sum("total_volume").alias("total_volume"),
                F.sum("trade_count").alias("trade_count")))
    avg = F.when(F.col("counted") > 0,
                 from_units(round_half_up_ratio(F.col("weighted"), F.col("counted"))))
    return agg.select(
        "symbol", F.col("bucket").alias("window_start"),
        F.timestamp_micros(F.unix_micros("bucket") + F.lit(w)).alias("window_end"),
        "open_price", "close_price", "high_price", "low_price",
        avg.alias("avg_price"),
        F.col("total_volume").cast("decimal(30,8)").alias("total_volume"),
        F.col("trade_count").cast("bigint").alias("trade_count"))


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Each symbol's UTC trading day: open, high, low, close, count and change.

    ``change_percent`` is ``(close - open) / open * 100`` rounded half-up to 2
    places (null for a zero open); ``last_volume`` is the closing tick's
    rolling 24-hour volume.
    """
    point = F.struct("event_time", "id", "price", "volume")
    day = ticks.select("symbol", F.to_date("event_time").alias("day"), "event_time", "id", "price",
                       "volume", point.alias("point"))
    agg = day.groupBy("symbol", "day").agg(
        F.min("point").alias("first_tick"), F.max("point").alias("last_tick"),
        F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.count(F.lit(1)).alias("trade_count"))
    return agg.select(
        "symbol", "day",
        F.col("first_tick.price").alias("open_price"),
        F.col("last_tick.price").alias("close_price"),
        "high_price", "low_price", "trade_count",
        pct_change_half_up(F.col("last_tick.price"), F.col("first_tick.price")).alias("change_percent"),
        F.col("last_tick.volume").alias("last_volume"))


MEASURES = ["open_price", "close_price", "high_price", "low_price", "avg_price",
            "total_volume", "trade_count"]


def candle_differences(stored_current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys where stored candles and rebuilt candles disagree.

    ``status`` is ``missing`` (only rebuilt), ``extra`` (only stored) or
    ``different`` (any measure differs; decimals compare by value and two
    nulls are equal).  One full outer join on the candle key.
    """
    s = stored_as_candles(stored_current).select(
        "symbol", "window_start", *[F.col(m).alias(f"s_{m}") for m in MEASURES],
        F.lit(True).alias("s_present"))
    r = rebuilt.select("symbol", "window_start", *[F.col(m).alias(f"r_{m}") for m in MEASURES],
                       F.lit(True).alias("r_present"))
    j = s.join(r, ["symbol", "window_start"], "full_outer")
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"s_{m}").eqNullSafe(F.col(f"r_{m}")) for m in MEASURES])
    status = (F.when(F.col("s_present").isNull(), F.lit("missing"))
              .when(F.col("r_present").isNull(), F.lit("extra"))
              .when(differs, F.lit("different")))
    return (j.select("symbol", "window_start", status.alias("status"),
                     F.col("s_trade_count").alias("stored_count"),
                     F.col("r_trade_count").alias("rebuilt_count"))
            .where(F.col("status").isNotNull()))
