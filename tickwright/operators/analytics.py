"""Dashboard queries over ticks, current candles and the latest-price snapshot.

Time filters are plain comparisons on the stored timestamp columns, so they
reach the Parquet scan as pushed filters.  Trailing ranges follow the
dashboard's convention: ``>= as_of - span`` with no upper bound.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.columns import (
    bucket_start, currency_text, floor_ratio, mean_half_up, normalize_symbol, tick_key, units,
)
from tickwright.operators.latest import latest_ticks


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _since(as_of, span: dt.timedelta) -> Column:
    return _ts(as_of) - F.expr(f"INTERVAL {int(span.total_seconds())} SECONDS")


def trailing_range(df: DataFrame, as_of, span: dt.timedelta, column: str = "event_time") -> DataFrame:
    """Rows with ``column >= as_of - span``; later rows are kept too."""
    return df.where(F.col(column) >= _since(as_of, span))


def dashboard_filter(ticks: DataFrame, symbols: list[str], start, end) -> DataFrame:
    """One symbol selection and half-open time range applied to ticks."""
    return ticks.where(F.col("symbol").isin(list(symbols))
                       & (F.col("event_time") >= _ts(start)) & (F.col("event_time") < _ts(end)))


def price_stats(ticks: DataFrame) -> DataFrame:
    """Tick count, min, max and exact half-up mean price per symbol."""
    agg = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"),
                                      F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                                      F.sum("price").alias("price_sum"))
    return agg.select("symbol", "trade_count", "min_price", "max_price",
                      mean_half_up(F.col("price_sum"), F.col("trade_count")).alias("avg_price"))


def current_price(ticks: DataFrame, symbol: str) -> DataFrame:
    """One row: the symbol's latest price and its dollar text (null if no ticks)."""
    agg = ticks.where(F.col("symbol") == F.lit(symbol)).agg(F.max_by("price", tick_key()).alias("price"))
    return agg.select(F.lit(symbol).alias("symbol"), "price", currency_text(F.col("price")).alias("price_text"))


def _grain_micros(grain: dt.timedelta) -> int:
    return int(grain.total_seconds() * 1_000_000)


def price_series(candles: DataFrame, grain: dt.timedelta) -> DataFrame:
    """Unweighted mean of candle ``avg_price`` per symbol and time bucket."""
    b = bucket_start(F.col("window_start"), _grain_micros(grain))
    agg = (candles.select("symbol", b.alias("bucket_start"), "avg_price")
           .groupBy("symbol", "bucket_start")
           .agg(F.sum("avg_price").alias("s"), F.count("avg_price").alias("n")))
    return agg.select("symbol", "bucket_start", mean_half_up(F.col("s"), F.col("n")).alias("avg_price"))


def candlestick_series(candles: DataFrame, grain: dt.timedelta) -> DataFrame:
    """Chart series: max high, min low, and plain means of opens and closes."""
    b = bucket_start(F.col("window_start"), _grain_micros(grain))
    agg = (candles.select(b.alias("bucket_start"), "open_price", "high_price", "low_price", "close_price")
           .groupBy("bucket_start")
           .agg(F.sum("open_price").alias("o"), F.count("open_price").alias("no"),
                F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
                F.sum("close_price").alias("c"), F.count("close_price").alias("nc")))
    return agg.select("bucket_start", mean_half_up(F.col("o"), F.col("no")).alias("open_price"),
                      "high_price", "low_price", mean_half_up(F.col("c"), F.col("nc")).alias("close_price"))


def volume_series(candles: DataFrame, grain: dt.timedelta) -> DataFrame:
    """Summed candle volume per symbol and time bucket (rolling totals as stored)."""
    b = bucket_start(F.col("window_start"), _grain_micros(grain))
    return (candles.select("symbol", b.alias("bucket_start"), "total_volume")
            .groupBy("symbol", "bucket_start")
            .agg(F.sum("total_volume").cast("decimal(30,8)").alias("total_volume")))


def price_histogram(ticks: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the prices in ``ticks`` (normally one symbol).

    ``lo``/``hi`` are the min and max price; a price's bin is
    ``min(floor((price - lo) * bins / (hi - lo)) + 1, bins)`` computed exactly
    on decimals, so ``hi`` lands in the last bin; all prices share bin 1 when
    ``lo = hi``.  The bounds come from a per-symbol aggregate joined back on
    the symbol; it holds one row per listed symbol, few enough to broadcast.
    """
    bounds = ticks.groupBy("symbol").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    j = ticks.select("symbol", "price").join(F.broadcast(bounds), "symbol")
    span = F.col("hi") - F.col("lo")
    raw_bin = floor_ratio(units(F.col("price") - F.col("lo")) * F.lit(bins), units(span)) + 1
    b = F.when(span == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = j.select(b.alias("bin"), "lo", "hi").groupBy("bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    lo = F.col("lo").cast("double")
    lower = F.when(span == 0, lo).otherwise(
        (F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("bin") - 1) / F.lit(bins)).cast("double"))
    upper = F.when(span == 0, lo).otherwise(
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("bin") / F.lit(bins)).cast("double"))
    return counted.select("bin", lower.alias("lower"), upper.alias("upper"), "count")


def activity_heatmap(candles: DataFrame) -> DataFrame:
    """Summed candle ``trade_count`` per symbol and UTC hour."""
    return (candles.select("symbol", F.date_trunc("hour", "window_start").alias("hour_start"), "trade_count")
            .groupBy("symbol", "hour_start").agg(F.sum("trade_count").alias("trade_count")))


def activity_heatmap_wide(candles: DataFrame) -> DataFrame:
    """The heatmap pivoted wide: one row per symbol, columns ``h00``..``h23``.

    The pivot values are listed up front, so Spark plans one aggregation with
    no extra job to discover them, and all 24 columns exist even when empty.
    """
    hours = list(range(24))
    wide = (candles.select("symbol", F.hour("window_start").alias("hour"), "trade_count")
            .groupBy("symbol").pivot("hour", hours).agg(F.sum("trade_count")))
    return wide.select("symbol", *[F.col(str(h)).cast("bigint").alias(f"h{h:02d}") for h in hours])


def top_rows(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-k, taken per partition then merged."""
    return df.orderBy(*order).limit(int(n))


def last_ticks(ticks: DataFrame, symbol: str, n: int = 100) -> DataFrame:
    """A symbol's ``n`` newest ticks by ``(event_time, id)``, newest first."""
    return top_rows(ticks.where(F.col("symbol") == F.lit(symbol)), n,
                    F.col("event_time").desc(), F.col("id").desc())


def newest_ticks(ticks: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest ticks across symbols."""
    return top_rows(ticks.select("id", "symbol", "price", "event_time"), n,
                    F.col("event_time").desc(), F.col("id").desc())


def newest_candles(candles: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest candles across symbols, ties by symbol."""
    return top_rows(candles.select("symbol", "window_start", "open_price", "close_price"), n,
                    F.col("window_start").desc(), F.col("symbol").asc())


def price_summary_page(ticks: DataFrame, page: int = 0, page_size: int = 10) -> DataFrame:
    """A page of the latest-price table by price descending, then symbol.

    Only the first ``(page + 1) * page_size`` rows are kept (a top-k), and the
    1-based ``position`` is numbered on that bounded set.
    """
    snap = latest_ticks(ticks, ["symbol", "price", "volume", "event_time"])
    order = [F.col("price").desc(), F.col("symbol").asc()]
    head = top_rows(snap, (page + 1) * page_size, *order)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    numbered = head.select(pos.alias("position"), "symbol", "price", "volume", "event_time")
    return numbered.where(F.col("position") > page * page_size).orderBy("position")


def price_alerts(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules whose symbol's latest price is strictly above the threshold.

    Rule symbols are trimmed and upper-cased before matching.  The latest
    prices have one row per symbol; the join strategy is left to adaptive
    execution, which broadcasts whichever side turns out small.
    """
    latest = latest_ticks(ticks, ["symbol", "price", "event_time"])
    r = rules.where(F.col("threshold").isNotNull()).select(
        "rule_id", normalize_symbol(F.col("symbol")).alias("symbol"), "threshold")
    return (r.join(latest, "symbol").where(F.col("price") > F.col("threshold"))
            .select("rule_id", "symbol", "threshold", "price", "event_time"))


def alert_first_crossings(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule, the first tick priced above its threshold and how many were.

    A symbol's thresholds cut its prices into steps.  Ticks are summed up per step, in
    partial aggregates that split a hot symbol across tasks, and a rule adds up the
    steps above its threshold: as many rows per symbol as it has rules, whatever the
    number of ticks or prices.
    """
    rules = rules.where(F.col("threshold").isNotNull()).select(
        "rule_id", normalize_symbol(F.col("symbol")).alias("symbol"), "threshold")
    cuts = rules.groupBy("symbol").agg(F.array_sort(F.collect_set("threshold")).alias("cuts"))
    step = F.size(F.filter("cuts", lambda cut: cut < F.col("price")))
    steps = (ticks.select("symbol", "price", "event_time", "id").join(cuts, "symbol")
             .groupBy("symbol", step.alias("step"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("event_time", "id", "price")).alias("first")))
    own = (rules.join(cuts, "symbol")
           .select("symbol", F.array_position("cuts", F.col("threshold")).cast("int").alias("step"),
                   F.struct("rule_id", "threshold").alias("rule")))
    both = steps.unionByName(own, allowMissingColumns=True)
    # Highest step first, and ticks of a step before the rules whose threshold it has just passed.
    above = (Window.partitionBy("symbol").orderBy(F.desc("step"), F.col("rule").isNotNull())
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    totals = both.select("symbol", "rule", F.sum("n").over(above).alias("breach_ticks"), F.min("first").over(above).alias("f"))
    return totals.where(F.col("rule").isNotNull() & (F.col("breach_ticks") > 0)).select(
        "rule.rule_id", "symbol", "rule.threshold", F.col("f.id").alias("tick_id"),
        F.col("f.event_time").alias("event_time"), F.col("f.price").alias("price"), "breach_ticks")


def stale_symbols(ticks: DataFrame, snapshot: DataFrame, as_of, max_age: dt.timedelta) -> DataFrame:
    """Symbols whose newest event time (snapshot or ticks) is older than ``max_age``."""
    both = ticks.select("symbol", "event_time").unionByName(snapshot.select("symbol", "event_time"))
    last = both.groupBy("symbol").agg(F.max("event_time").alias("last_event_time"))
    age = F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros("last_event_time")) / F.lit(1_000_000)).cast("bigint")
    return (last.where(F.col("last_event_time") < _since(as_of, max_age))
            .select("symbol", "last_event_time", age.alias("age_seconds")))


def symbol_activity_rank(ticks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the most ticks, ties by symbol, ranked from 1."""
    counts = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
    order = [F.col("ticks").desc(), F.col("symbol").asc()]
    head = top_rows(counts, n, *order)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "symbol", "ticks").orderBy("rank")


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of each symbol's prices.

    ``percentile_approx`` keeps a mergeable sketch per partition, so its rank
    error is at most ``n / accuracy`` (0.01 % by default) whatever the skew.
    """
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.95, 0.99], accuracy)
    agg = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"), q.alias("q"))
    return agg.select("symbol", "ticks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def approx_unique_ticks_per_day(ticks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ``(timestamp, price)`` pairs per symbol and UTC day.

    Uses Spark's DataSketches HLL sketch: each task builds a sketch per group
    and only sketches cross the shuffle, so a hot symbol costs no more than a
    quiet one.  Small groups stay in the sketch's exact list mode; large ones
    have a relative standard error of about 1.04 / sqrt(2^lg_config_k) (0.8 %
    by default).  The estimate is capped at the exact row count.
    """
    pair = F.concat_ws("|", F.col("timestamp").cast("string"), F.col("price").cast("string"))
    agg = (ticks.select("symbol", F.to_date("event_time").alias("day"), pair.alias("pair"))
           .groupBy("symbol", "day")
           .agg(F.count(F.lit(1)).alias("ticks"),
                F.hll_sketch_estimate(F.hll_sketch_agg("pair", lg_config_k)).alias("est")))
    return agg.select("symbol", "day", "ticks", F.least("est", "ticks").cast("bigint").alias("unique_estimate"))
