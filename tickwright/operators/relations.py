"""What ties ticks to other data: selected chart cells, single trades, and other symbols."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.columns import bucket_start, pct_change_half_up

HOUR = 3_600_000_000


def busiest_cells(heatmap: DataFrame) -> DataFrame:
    """Each symbol's heatmap cell with the greatest count, the earliest of equal ones."""
    order = F.struct("trade_count", -F.unix_micros("hour_start"))  # a null count sorts lowest
    return heatmap.groupBy("symbol").agg(F.max_by("hour_start", order).alias("hour_start"))


def ticks_of_cells(ticks: DataFrame, cells: DataFrame) -> DataFrame:
    """The ticks (by ``event_date``) that lie in one of ``cells`` (symbol, hour_start).

    The date is part of the join key, so Spark hands the cells' days to the scan at run time
    and reads no other day's files.
    """
    chosen = cells.select("symbol", "hour_start", F.to_date("hour_start").alias("event_date")).distinct()
    return (ticks.withColumn("hour_start", bucket_start(F.col("event_time"), HOUR))
            .join(chosen, ["event_date", "symbol", "hour_start"], "left_semi")
            .select("id", "symbol", "price", "event_time"))


def with_last_trade(ticks: DataFrame, trades: DataFrame) -> DataFrame:
    """Each tick with the last trade of its symbol at or before it, and how far their prices are apart.

    Ticks and trades are merged by time within each symbol and hour, so that a busy symbol is
    spread over many tasks.  What an hour must know of the ones before is one trade, which joins it at its start.
    """
    once = (trades.groupBy("symbol", "trade_no").agg(F.min_by(F.struct("event_time", "price"), "id").alias("t"))
            .select("symbol", bucket_start(F.col("t.event_time"), HOUR).alias("hour"), F.col("t.event_time").alias("at"),
                    F.struct("t.event_time", "trade_no", "t.price").alias("trade")))
    own = ticks.select("symbol", bucket_start(F.col("event_time"), HOUR).alias("hour"), F.col("event_time").alias("at"),
                       F.struct("id", "price").alias("tick"))
    hours = (once.select("symbol", "hour", "trade").unionByName(own.select("symbol", "hour"), allowMissingColumns=True)
             .groupBy("symbol", "hour").agg(F.max("trade").alias("trade")))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hours.select("symbol", "hour", F.col("hour").alias("at"), F.max("trade").over(earlier).alias("trade"))
               .where("trade is not null"))
    so_far = Window.partitionBy("symbol", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = (own.unionByName(once, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
              .withColumn("last", F.max("trade").over(so_far)).where("tick is not null"))
    age = F.floor((F.unix_micros("at") - F.unix_micros("last.event_time")) / 1000).cast("bigint")
    return merged.select(F.col("tick.id").alias("id"), "symbol", F.col("at").alias("event_time"), F.col("tick.price").alias("price"),
                         F.col("last.trade_no").alias("trade_no"), F.col("last.price").alias("trade_price"),
                         age.alias("trade_age_ms"),
                         pct_change_half_up(F.col("tick.price"), F.col("last.price")).alias("deviation_percent"))


def symbol_correlations(current: DataFrame, as_of: dt.datetime, span: dt.timedelta) -> DataFrame:
    """How closely the hourly price changes of every two symbols move together, over the hours that both have.

    A symbol's price at a full hour is its last close before it.  Candles are first reduced to one price
    per symbol and hour, so the pairs are made of hours, not of candles.
    """
    hours = int(span / dt.timedelta(hours=1))
    last = int(as_of.timestamp()) // 3600  # full hours are numbered from 1970
    ends = F.floor(F.unix_micros("window_start") / HOUR) + 1
    closes = (current.select("symbol", "window_start", "close_price", F.greatest(ends, F.lit(last - hours)).alias("t"))
              .where(F.col("t") <= last).groupBy("symbol", "t").agg(F.max_by("close_price", "window_start").alias("close")))
    marks = closes.select("symbol").distinct().select("symbol", F.explode(F.sequence(F.lit(last - hours), F.lit(last))).alias("t"))
    by_time = Window.partitionBy("symbol").orderBy("t")
    prices = (marks.join(closes, ["symbol", "t"], "left")
              .select("symbol", "t", F.last("close", ignorenulls=True).over(by_time).cast("double").alias("price"))
              .withColumn("before", F.lag("price").over(by_time)))
    changes = (prices.where("price is not null and before <> 0")
               .select("symbol", "t", (F.col("price") / F.col("before") - 1).alias("change")))
    other = changes.select("t", F.col("symbol").alias("symbol_b"), F.col("change").alias("change_b"))
    moved = [F.min(c) < F.max(c) for c in ("change", "change_b")]
    # Spark's own correlation fails where one side never changes.
    together = F.try_divide(F.covar_pop("change", "change_b"), F.stddev_pop("change") * F.stddev_pop("change_b"))
    return (changes.withColumnRenamed("symbol", "symbol_a").join(other, "t").where("symbol_a < symbol_b")
            .groupBy("symbol_a", "symbol_b")
            .agg(F.count("*").alias("hours"), F.when(moved[0] & moved[1], together).alias("correlation"))
            .where("hours >= 2"))
