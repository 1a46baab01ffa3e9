"""Series per symbol: candle gaps, unbroken series, chart indicators, candles from single trades, sudden moves.

Windows over candles run over one symbol.  There is at most one candle per minute, about
half a million a year, whatever the number of ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions.columns import bucket_start, from_units, pct_change_half_up, round_half_up_ratio, units

MINUTE = 60_000_000
RUN = 1440  # windows of a gap that are filled at a time


def _by_time() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("window_start")


def _minutes_to(later: Column, width_minutes: int) -> Column:
    """Windows of this width from ``window_start`` up to a later window."""
    return ((F.unix_micros(later) - F.unix_micros("window_start")) / (width_minutes * MINUTE)).cast("bigint")


def candle_gaps(log: DataFrame, width_minutes: int = 1) -> DataFrame:
    """Runs of windows without a candle between two candles of a symbol."""
    present = log.select("symbol", "window_start").distinct().withColumn("next", F.lead("window_start").over(_by_time()))
    missing = _minutes_to(F.col("next"), width_minutes) - 1
    start = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_minutes * MINUTE))
    return (present.where(missing > 0)
            .select("symbol", start.alias("gap_start"), F.col("next").alias("gap_end"), missing.alias("missing_windows")))


def filled_candles(current: DataFrame, width_minutes: int = 1) -> DataFrame:
    """One candle per window from a symbol's first to its last; quiet windows repeat the last close."""
    follows = F.coalesce(_minutes_to(F.lead("window_start").over(_by_time()), width_minutes), F.lit(1))
    # Long gaps are filled in runs, so that no row holds all windows of many years.
    runs = current.withColumn("steps", follows).withColumn(
        "run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("steps") - 1) / RUN))))
    first = F.col("run") * RUN
    steps = runs.select("*", F.explode(F.sequence(first, F.least(first + RUN, F.col("steps")) - 1)).alias("step"))
    filled, width = F.col("step") > 0, F.lit(width_minutes * MINUTE)
    start = F.timestamp_micros(F.unix_micros("window_start") + F.col("step") * width)
    prices = [F.when(filled, F.col("close_price")).otherwise(F.col(c)).alias(c)
              for c in ("open_price", "close_price", "high_price", "low_price", "avg_price")]
    return steps.select("symbol", start.alias("window_start"),
                        F.timestamp_micros(F.unix_micros(start) + width).alias("window_end"), *prices,
                        F.when(~filled, F.col("total_volume")).alias("total_volume"),
                        F.when(filled, F.lit(0)).otherwise(F.col("trade_count")).cast("bigint").alias("trade_count"),
                        filled.alias("filled"))


def price_indicators(current: DataFrame, average_over: int = 20, strength_over: int = 14) -> DataFrame:
    """Moving average, Bollinger bands and relative strength of each candle's close."""
    closes, changes = _by_time().rowsBetween(1 - average_over, 0), _by_time().rowsBetween(1 - strength_over, 0)
    df = current.select("symbol", "window_start", "close_price", F.row_number().over(_by_time()).alias("place"),
                        (F.col("close_price") - F.lag("close_price").over(_by_time())).alias("change"))
    close = F.col("close_price").cast("double")
    df = df.select("*", (F.sum("close_price").over(closes).cast("double") / average_over).alias("mean"),
                   F.stddev_pop(close).over(closes).alias("spread"),
                   F.sum(F.greatest("change", F.lit(0))).over(changes).cast("double").alias("rises"),
                   F.sum(F.abs(F.least("change", F.lit(0)))).over(changes).cast("double").alias("falls"))
    full, moved = F.col("place") >= average_over, F.col("rises") + F.col("falls")
    return df.select(
        "symbol", "window_start", "close_price", F.when(full, F.col("mean")).alias("sma_20"),
        F.when(full, F.col("mean") + 2 * F.col("spread")).alias("upper_band"),
        F.when(full, F.col("mean") - 2 * F.col("spread")).alias("lower_band"),
        F.when((F.col("place") > strength_over) & (moved > 0), 100 * F.col("rises") / moved).alias("rsi_14"))


def trade_candles(trades: DataFrame, widths: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Candles with volume-weighted average prices; a trade delivered again counts once.

    The weighted sum is kept in whole units of both factors, so the average is exact.
    """
    columns = ("id", "price", "quantity", "event_time")
    once = (trades.groupBy("symbol", "trade_no").agg(F.min_by(F.struct(*columns), "id").alias("t"))
            .select("symbol", "trade_no", "t.*"))
    point = F.struct("event_time", "trade_no", "price")
    size = F.when(F.col("quantity") > 0, units(F.col("quantity")))
    start = bucket_start(F.col("event_time"), F.col("width_minutes") * F.lit(MINUTE))
    states = (once.withColumn("width_minutes", F.explode(F.array(*[F.lit(w) for w in widths])))
              .groupBy("width_minutes", "symbol", start.alias("window_start"))
              .agg(F.min(point).alias("first"), F.max(point).alias("last"), F.max("price").alias("high_price"),
                   F.min("price").alias("low_price"), F.sum((units(F.col("price")) * size).cast("decimal(38,0)")).alias("paid"),
                   F.sum(size).cast("decimal(38,0)").alias("size"), F.count(F.lit(1)).alias("trade_count")))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.col("width_minutes") * F.lit(MINUTE))
    return states.select(
        "width_minutes", "symbol", "window_start", end.alias("window_end"), F.col("first.price").alias("open_price"),
        F.col("last.price").alias("close_price"), "high_price", "low_price",
        from_units(round_half_up_ratio(F.col("paid"), F.col("size"))).alias("vwap"),
        from_units(F.col("size"), precision=30).alias("volume"), "trade_count")


def rapid_moves(ticks: DataFrame, span_minutes: int = 5, limit_percent: int = 1) -> DataFrame:
    """Ticks whose price had risen or fallen by at least the limit within the span before them.

    Time is cut into stretches as long as the span, so a busy symbol is spread over many tasks.  What a tick
    sees is the part of its own stretch up to it, and the part of the one before that is still in reach.
    Both grow as the window runs on, forwards and backwards, so no tick is compared twice.
    """
    span = span_minutes * MINUTE
    own = F.unix_micros(bucket_start(F.col("event_time"), span))
    # A tick is in reach of the next stretch until ``at``, a span after its own time.
    spread = (ticks.where(F.col("price") != 0).select("id", "symbol", "event_time", "price")
              .withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
              .withColumn("stretch", own + F.col("later") * F.lit(span))
              .withColumn("at", F.unix_micros("event_time") + F.col("later") * F.lit(span)))
    stretch, ends = Window.partitionBy("symbol", "stretch"), (Window.unboundedPreceding, Window.currentRow)
    so_far, in_reach = stretch.orderBy("at").rangeBetween(*ends), stretch.orderBy(F.desc("at")).rangeBetween(*ends)
    here, before = F.when(F.col("later") == 0, F.col("price")), F.when(F.col("later") == 1, F.col("price"))
    seen = (spread.select("*", F.min(here).over(so_far).alias("low_here"), F.max(here).over(so_far).alias("high_here"),
                          F.min(before).over(in_reach).alias("low_before"), F.max(before).over(in_reach).alias("high_before"))
            .where(F.col("later") == 0)
            .withColumns({"low": F.least("low_here", "low_before"), "high": F.greatest("high_here", "high_before")}))
    rise, fall = F.col("price") - F.col("low"), F.col("high") - F.col("price")
    return (seen.where((rise * 100 >= F.col("low") * limit_percent) | (fall * 100 >= F.col("high") * limit_percent))
            .select("id", "symbol", "event_time", "price", pct_change_half_up(F.col("price"), F.col("low")).alias("rise_percent"),
                    F.abs(pct_change_half_up(F.col("price"), F.col("high"))).alias("fall_percent")))
