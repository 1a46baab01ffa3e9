"""Latest price per symbol, price as of a cutoff, and price change.

"Latest" is the tick with the greatest ``(event_time, id)``: event time as
stored, ties broken by the greater id.  Each is one aggregation keyed by
symbol using ``max_by`` with a struct ordering key.  Spark merges partial
results per input partition before the shuffle, so a symbol carrying a third
of all ticks still sends one row per partition, unlike a ranking window that
would gather every tick of the symbol into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import pct_change_half_up, tick_key

SNAPSHOT_COLUMNS = ["symbol", "id", "price", "timestamp", "event_time", "volume"]


def latest_ticks(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each symbol's newest tick, with ``columns`` (default: snapshot columns)."""
    cols = columns or SNAPSHOT_COLUMNS
    row = F.max_by(F.struct(*[c for c in cols if c != "symbol"]), tick_key())
    return ticks.groupBy("symbol").agg(row.alias("row")).select(
        *[F.col(c) if c == "symbol" else F.col(f"row.{c}").alias(c) for c in cols])


def refresh_snapshot(snapshot: DataFrame, ticks: DataFrame) -> DataFrame:
    """Fold new ticks into a previous latest-price snapshot.

    For every symbol in either input the row with the greatest
    ``(event_time, id)`` wins; symbols found only in the snapshot (delisted
    ones) keep their row.  The snapshot has one row per symbol, so this is an
    incremental refresh that never needs the whole tick history again.
    """
    both = snapshot.select(*SNAPSHOT_COLUMNS).unionByName(ticks.select(*SNAPSHOT_COLUMNS))
    return latest_ticks(both)


def price_as_of(ticks: DataFrame, cutoff) -> DataFrame:
    """Each symbol's last price at or before ``cutoff`` (inclusive), however old."""
    older = ticks.where(F.col("event_time") <= F.lit(cutoff).cast("timestamp"))
    return (older.groupBy("symbol").agg(F.max_by("price", tick_key()).alias("hour_ago_price")))


def price_change(ticks: DataFrame, cutoff, old_name: str = "hour_ago_price") -> DataFrame:
    """Current price against the price as of ``cutoff``, ranked by change.

    Both prices come from one aggregation: ``max_by`` ignores rows whose
    ordering key is null, so the old price only sees ticks at or before the
    cutoff.  No join is needed.  ``change_percent`` is exact and rounded
    half-up to 2 places, null when the old price is 0; rows are ordered by it
    descending with nulls last, then by symbol.
    """
    cut = F.lit(cutoff).cast("timestamp")
    old_key = F.when(F.col("event_time") <= cut, tick_key())
    agg = ticks.groupBy("symbol").agg(
        F.max_by("price", tick_key()).alias("current_price"),
        F.max_by("price", old_key).alias(old_name),
        F.max(old_key).alias("old_key"))
    out = (agg.where(F.col("old_key").isNotNull())
           .select("symbol", "current_price", old_name,
                   pct_change_half_up(F.col("current_price"), F.col(old_name)).alias("change_percent")))
    return out.orderBy(F.col("change_percent").desc_nulls_last(), F.col("symbol").asc())
