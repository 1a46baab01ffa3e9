"""The query catalogue: each function takes a session and a store folder and
returns the query's DataFrame.

A store folder holds the Parquet tables ``ticks``, ``candles_1m``,
``candles_5m``, ``price_snapshot``, ``alert_rules``, ``ticker_frames`` and
``topic_records``.  Parameters default to the dashboard's usual settings; the
reporting instant ``AS_OF`` replaces the wall clock so that every result is
repeatable (pass another instant to report on live data).  Queries that write
(upserts, backfills, cycles, streams) write under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import analytics, candles as C, frames as FR, latest as L, messages as M, quality as Q, relations, series
from tickwright.plans import console, jobs, loading, repair
from tickwright.session import fresh_folder
from tickwright.sources import versioned
from tickwright.sources.by_day import DayTable
from tickwright.sources.tables import read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 11, 0, 0, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
DEFAULT_SYMBOL = "ZARUSDT"

TICK_COLUMNS = ["id", "symbol", "price", "timestamp", "event_time", "volume", "created_at"]


def _ticks(spark, root, *cols):
    return read_table(spark, root, "ticks", list(cols) if cols else None)


def _current(spark, root, name="candles_1m"):
    return C.current_candles(read_table(spark, root, name))


def _since(df, col, start):
    return df.where(F.col(col) >= F.lit(start).cast("timestamp"))


# Candles -------------------------------------------------------------------

def candles_1min(spark: SparkSession, root: str) -> DataFrame:
    """1-minute candles per symbol over all stored ticks."""
    return C.candles(_ticks(spark, root), 1)


def candles_5min(spark: SparkSession, root: str) -> DataFrame:
    """Epoch-aligned 5-minute candles built directly from ticks."""
    return C.candles(_ticks(spark, root), 5)


def candles_any_width(spark: SparkSession, root: str, width_minutes: int = 15) -> DataFrame:
    """Candles of any width (15 minutes by default)."""
    return C.candles(_ticks(spark, root), width_minutes)


CHART_WIDTHS = [1, 5, 15, 60, 240, 1440]


def multi_width_candles(spark: SparkSession, root: str, widths: list[int] | None = None) -> DataFrame:
    """The usual chart widths in one job: 1, 5, 15, 60, 240 and 1440 minutes."""
    return C.multi_width_candles(_ticks(spark, root), widths or CHART_WIDTHS)


def rollup_candles(spark: SparkSession, root: str, width_minutes: int = 60) -> DataFrame:
    """Hourly candles rolled up from the current stored 1-minute candles."""
    return C.rollup_candles(_current(spark, root), width_minutes)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's UTC trading day with its change."""
    return C.daily_summary(_ticks(spark, root))


def candle_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored 1-minute candles missing, extra or different against a rebuild."""
    return C.candle_differences(_current(spark, root), C.candles(_ticks(spark, root), 1))


def current_candles(spark: SparkSession, root: str) -> DataFrame:
    """The appended 1-minute candle log resolved to one current row per key."""
    return _current(spark, root)


def ohlc_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes without a candle between earlier and later activity of a symbol: feed outages."""
    return series.candle_gaps(read_table(spark, root, "candles_1m", ["symbol", "window_start"]))


def fill_candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """An unbroken series of 1-minute candles per symbol."""
    return series.filled_candles(_current(spark, root))


def price_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving average, Bollinger bands and relative strength over 5-minute candles."""
    return series.price_indicators(_current(spark, root, "candles_5m"))


def vwap_candles(spark: SparkSession, root: str) -> DataFrame:
    """1- and 5-minute candles with volume-weighted prices from single trades."""
    return series.trade_candles(read_table(spark, root, "trades"))


def rapid_moves(spark: SparkSession, root: str) -> DataFrame:
    """Ticks after a rise or fall of at least one percent within five minutes."""
    return series.rapid_moves(_ticks(spark, root, "id", "symbol", "event_time", "price"))


# Latest prices and changes ---------------------------------------------------

def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest tick: the latest-price snapshot."""
    return L.latest_ticks(_ticks(spark, root))


def price_as_of(spark: SparkSession, root: str, cutoff: dt.datetime = AS_OF - HOUR) -> DataFrame:
    """Each symbol's last price at or before the cutoff."""
    return L.price_as_of(_ticks(spark, root), cutoff)


def price_change_hour(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Symbols ranked by price change over the last hour."""
    return L.price_change(_ticks(spark, root), as_of - HOUR, "hour_ago_price")


def price_change_24h(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Symbols ranked by price change over the last 24 hours."""
    return L.price_change(_ticks(spark, root), as_of - DAY, "day_ago_price")


def price_stats_last_hour(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Count, min, max and mean price per symbol over the last hour."""
    return analytics.price_stats(_since(_ticks(spark, root), "event_time", as_of - HOUR))


def current_price(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """One symbol's current price as a number and as dollar text."""
    return analytics.current_price(_ticks(spark, root), symbol)


def price_summary_page(spark: SparkSession, root: str, page: int = 0) -> DataFrame:
    """A ten-row page of the latest-price table, highest price first."""
    return analytics.price_summary_page(_ticks(spark, root), page)


def refresh_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Fold the stored ticks into the previous snapshot and publish it."""
    snap = L.refresh_snapshot(read_table(spark, root, "price_snapshot"), _ticks(spark, root))
    table = fresh_folder(spark, "price_snapshot")
    return jobs.write_version(snap, table).select("id", "symbol", "price", "timestamp", "event_time", "volume")


def stale_symbols(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                  max_age: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Symbols whose feed has been quiet for longer than ``max_age``."""
    return analytics.stale_symbols(_ticks(spark, root), read_table(spark, root, "price_snapshot"), as_of, max_age)


# Charts -----------------------------------------------------------------------

def price_series(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                 grain: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """Mean candle price per symbol and bucket over the last hour."""
    return analytics.price_series(_since(_current(spark, root), "window_start", as_of - HOUR), grain)


def candlestick_series(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL,
                       as_of: dt.datetime = AS_OF, grain: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """One symbol's candlestick series over six hours of 5-minute candles."""
    log = read_table(spark, root, "candles_5m").where(F.col("symbol") == F.lit(symbol))
    cur = _since(C.current_candles(log), "window_start", as_of - 6 * HOUR)
    return analytics.candlestick_series(cur, grain)


def volume_series(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                  grain: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """Summed candle volume per symbol and bucket over the last hour."""
    return analytics.volume_series(_since(_current(spark, root), "window_start", as_of - HOUR), grain)


def price_histogram(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL,
                    as_of: dt.datetime = AS_OF, bins: int = 20) -> DataFrame:
    """One symbol's last-hour tick prices in equal-width bins."""
    t = _since(_ticks(spark, root, "symbol", "price", "event_time"), "event_time", as_of - HOUR)
    return analytics.price_histogram(t.where(F.col("symbol") == F.lit(symbol)), bins)


def activity_heatmap(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Ticks per symbol and hour over the last day, from 1-minute candles."""
    return analytics.activity_heatmap(_since(_current(spark, root), "window_start", as_of - DAY))


def activity_heatmap_wide(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The activity heatmap with one column per UTC hour."""
    cur = jobs.in_range(_current(spark, root), "window_start", as_of - DAY, as_of)
    return analytics.activity_heatmap_wide(cur)


def heatmap_drilldown(spark: SparkSession, root: str, cells: DataFrame | None = None) -> DataFrame:
    """The ticks behind selected cells (symbol, hour_start) of the heatmap, by default each symbol's busiest."""
    table = DayTable(spark, fresh_folder(spark, "ticks_by_day"))
    table.append(_ticks(spark, root, "id", "symbol", "price", "event_time"), 0)
    ticks = table.read()
    if ticks is None:
        return _ticks(spark, root, "id", "symbol", "price", "event_time")
    return relations.ticks_of_cells(ticks, relations.busiest_cells(activity_heatmap(spark, root)) if cells is None else cells)


def sql_console(spark: SparkSession, root: str, query: str = console.PRICES_AND_CANDLES) -> DataFrame:
    """The answer to any SQL text over the store's tables and candles of any width."""
    logs = {name: read_table(spark, root, name) for name in ("candles_1m", "candles_5m")}
    return console.open_console(_ticks(spark, root), logs).sql(query)


# Lists and filters ------------------------------------------------------------

def last_ticks(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL, n: int = 100) -> DataFrame:
    """One symbol's newest ticks."""
    return analytics.last_ticks(_ticks(spark, root), symbol, n).select(*TICK_COLUMNS)


def recent_candles(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL,
                   as_of: dt.datetime = AS_OF) -> DataFrame:
    """One symbol's 1-minute candles from the last hour, newest first."""
    log = read_table(spark, root, "candles_1m").where(F.col("symbol") == F.lit(symbol))
    return _since(C.current_candles(log), "window_start", as_of - HOUR).orderBy(F.col("window_start").desc())


def newest_ticks(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest ticks across symbols."""
    return analytics.newest_ticks(_ticks(spark, root), n)


def newest_candles(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest current 1-minute candles across symbols."""
    return analytics.newest_candles(_current(spark, root), n)


def trailing_range_ticks(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                         span: dt.timedelta = DAY) -> DataFrame:
    """Ticks from a trailing window before ``as_of`` (no upper bound)."""
    return analytics.trailing_range(_ticks(spark, root, "id", "symbol", "price", "event_time"), as_of, span)


def dashboard_filter(spark: SparkSession, root: str, symbols: tuple[str, ...] = ("ZARUSDT", "MIRBTC"),
                     start: dt.datetime = AS_OF - 6 * HOUR, end: dt.datetime = AS_OF) -> DataFrame:
    """One dashboard-wide symbol selection and time range."""
    return analytics.dashboard_filter(_ticks(spark, root, "id", "symbol", "price", "event_time"),
                                      list(symbols), start, end)


def scan_ticks(spark: SparkSession, root: str, start: dt.datetime = AS_OF - HOUR,
               end: dt.datetime = AS_OF) -> DataFrame:
    """Ticks of a half-open event-time range, as the aggregation cycle reads them."""
    return jobs.in_range(_ticks(spark, root, "id", "symbol", "price", "timestamp", "event_time", "volume"),
                         "event_time", start, end)


def symbol_activity_rank(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, n: int = 10) -> DataFrame:
    """The most active symbols of the last 24 hours."""
    t = jobs.in_range(_ticks(spark, root, "symbol", "event_time"), "event_time", as_of - DAY, as_of)
    return analytics.symbol_activity_rank(t, n)


def ticks_with_last_trade(spark: SparkSession, root: str) -> DataFrame:
    """Every tick beside the last single trade before it."""
    return relations.with_last_trade(_ticks(spark, root, "id", "symbol", "price", "event_time"), read_table(spark, root, "trades"))


def symbol_correlations(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, span: dt.timedelta = 7 * DAY) -> DataFrame:
    """The correlation of every two symbols' hourly price changes over a week."""
    return relations.symbol_correlations(_current(spark, root), as_of, span)


# Alerts -------------------------------------------------------------------------

def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rules whose symbol's latest price is above the threshold."""
    return analytics.price_alerts(_ticks(spark, root), read_table(spark, root, "alert_rules"))


def alert_first_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's first crossing tick and the number of crossing ticks."""
    return analytics.alert_first_crossings(_ticks(spark, root), read_table(spark, root, "alert_rules"))


# Statistics and quality -----------------------------------------------------------

def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p95 and p99 price per symbol."""
    return analytics.approx_price_quantiles(_ticks(spark, root, "symbol", "price"))


def approx_unique_ticks_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ticks per symbol and day."""
    return analytics.approx_unique_ticks_per_day(_ticks(spark, root))


def tick_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol counts of the tick table's known defects."""
    return Q.tick_quality_report(_ticks(spark, root))


def late_ticks(spark: SparkSession, root: str, lookback: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Ticks stored after the aggregation lookback had passed them."""
    return Q.late_ticks(_ticks(spark, root), lookback)


def ingest_rate(spark: SparkSession, root: str, grain: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """Ticks stored per second, per minute of insertion time."""
    return Q.ingest_rate(_ticks(spark, root, "created_at"), grain)


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Stored time minus event time per symbol."""
    return Q.ingest_lag(_ticks(spark, root, "symbol", "timestamp", "created_at"))


def dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One tick per symbol and millisecond, the one with the smallest id."""
    return Q.dedup_ticks(_ticks(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each base table of the store."""
    return Q.table_counts({n: read_table(spark, root, n) for n in ("ticks", "candles_1m", "candles_5m")})


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """The topic's lifetime message count and the rows held."""
    return Q.topic_counts(read_table(spark, root, "topic_records", ["partition", "offset"]))


def peek_messages(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first messages of the topic."""
    return Q.peek_messages(read_table(spark, root, "topic_records"), n)


# Feed ---------------------------------------------------------------------------------

def unwrap_frames(spark: SparkSession, root: str) -> DataFrame:
    """Parsed frames with the stream envelope removed."""
    return FR.unwrap_frames(read_table(spark, root, "ticker_frames"))


def select_symbols(spark: SparkSession, root: str, symbols: str = "zarusdt,QolUsdt,MIRBTC") -> DataFrame:
    """Frames of the configured symbols, in whatever case they are configured."""
    return FR.select_symbols(read_table(spark, root, "ticker_frames"), symbols)


def normalize_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames normalised into flat tick messages, published with their JSON; rejects are stored too."""
    frames = FR.classify_frames(read_table(spark, root, "ticker_frames"))
    return jobs.store_classified(frames.withColumn("value", FR.message_value()), fresh_folder(spark, "messages"),
                                 ignore="skipped").select(*FR.MESSAGE_COLUMNS)


def frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Frames the producer drops, with reasons."""
    return FR.frame_rejects(read_table(spark, root, "ticker_frames"))


def ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records decoded, validated and stored as ticks; rejects are stored too."""
    stored = jobs.store_classified(M.stamp_ticks(M.classify_messages(read_table(spark, root, "topic_records"))),
                                   fresh_folder(spark, "ingested"))
    return stored.select(*M.ACCEPTED_COLUMNS)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Topic records the ingest does not store, with reasons."""
    return M.message_rejects(read_table(spark, root, "topic_records"))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected frames and messages counted by source and reason."""
    f = frame_rejects(spark, root).select(F.lit("frames").alias("source"), "reason")
    m = message_rejects(spark, root).select(F.lit("messages").alias("source"), "reason")
    return f.unionByName(m).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def replay_frames_to_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Landed frames bulk-loaded straight into stored ticks; rejects are stored too."""
    frames = FR.classify_as_ticks(read_table(spark, root, "ticker_frames"))
    ticks = frames.withColumns({"id": M.tick_id("frame_id", F.lit(0)), "created_at": F.current_timestamp()})
    return (jobs.store_classified(ticks, fresh_folder(spark, "replayed"), ignore="skipped")
            .select("frame_id", "symbol", "price", "timestamp", "event_time", "volume"))


def store_ticks_by_day(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """The stored ticks added batch by batch, in id order, to a table kept by event day, with small files merged."""
    ticks, table = _ticks(spark, root), DayTable(spark, fresh_folder(spark, "ticks_by_day"))
    bounds = ticks.approxQuantile("id", [n / batches for n in range(1, batches)], 0.01)
    number = sum([(F.col("id") > bound).cast("int") for bound in bounds], F.lit(0))
    for batch in range(batches):
        table.append(ticks.where(number == batch), batch)
    table.merge()
    stored = table.read()
    return ticks.limit(0).withColumn("event_date", F.to_date("event_time")) if stored is None else stored


def repair_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The tick history with clocks corrected, and missing prices and repeats set aside."""
    return jobs.repair_ticks(_ticks(spark, root), fresh_folder(spark, "ticks"), fresh_folder(spark, "quarantine"))


# Jobs that write ------------------------------------------------------------------------

def load_store(spark: SparkSession, root: str, database: str = "market_store") -> DataFrame:
    """The stored ticks and candles loaded into new typed tables of a database, with a report of each table's rows."""
    sources, store = {name: read_table(spark, root, name) for name in ("ticks", "candles_1m", "candles_5m")}, fresh_folder(spark, "loaded")
    report = loading.load_tables(spark, sources, store)
    loading.name_tables(spark, store, database)
    return report


def upsert_candles(spark: SparkSession, root: str, start: dt.datetime = AS_OF - dt.timedelta(minutes=10),
                   end: dt.datetime = AS_OF) -> DataFrame:
    """Fresh 1-minute candles of a range merged into the stored table."""
    fresh = C.candles(jobs.in_range(_ticks(spark, root), "event_time", start, end), 1)
    return jobs.upsert_days(fresh, _stored_by_day(spark, root))


def _stored_by_day(spark, root):
    """The store's current 1-minute candles, copied to a table kept by day."""
    table = fresh_folder(spark, "candles_1m")
    versioned.replace_days(C.stored_as_candles(_current(spark, root)), table, "window_start")
    return table


def backfill_candles(spark: SparkSession, root: str, start: dt.datetime = AS_OF - DAY,
                     end: dt.datetime = AS_OF) -> DataFrame:
    """1-minute candles of a range rebuilt from ticks, replacing what it held."""
    return jobs.backfill_days(_ticks(spark, root), _stored_by_day(spark, root), start, end)


def chunked_backfill(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """All 1-minute candle history rebuilt one UTC day at a time.

    Called again with the same ``table``, it goes on with the days not yet done.
    """
    table = table or fresh_folder(spark, "candles_1m_by_day")
    ticks = DayTable(spark, f"{table}/ticks")
    ticks.append(_ticks(spark, root), 0)
    return jobs.chunked_backfill(spark, read_table(spark, root, "candles_1m"), ticks, table)


def repair_late_candles(spark: SparkSession, root: str) -> DataFrame:
    """The candles of both stored tables that late ticks fell into, rebuilt; all others stay."""
    logs = {width: read_table(spark, root, f"candles_{width}m") for width in repair.WIDTHS}
    return repair.repair_late_candles(_ticks(spark, root), logs, fresh_folder(spark, "repaired"))


def candle_cycle(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                 lookback: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """One aggregation cycle: 1- and 5-minute candles of the last ten minutes,
    upserted, with the snapshot refreshed."""
    base = fresh_folder(spark, "store")
    tables = {n: f"{base}/{n}" for n in ("candles_1m", "candles_5m", "price_snapshot")}
    seeds = {n: read_table(spark, root, n) for n in tables}
    return jobs.candle_cycle(spark, _ticks(spark, root), tables, seeds, as_of, lookback)


def repeated_candle_cycles(spark: SparkSession, root: str, first: dt.datetime = AS_OF - HOUR,
                           last: dt.datetime = AS_OF) -> DataFrame:
    """The candle tables an hour of once-a-minute cycles leaves behind, stored by day."""
    built, base = jobs.repeated_cycle_candles(_ticks(spark, root), first, last), fresh_folder(spark, "cycles")
    built.write.parquet(f"{base}/built")
    for width in (1, 5):
        jobs.upsert_days(spark.read.parquet(f"{base}/built").where(F.col("width_minutes") == width), f"{base}/{width}m")
    stored = [versioned.read_days(spark, f"{base}/{width}m") for width in (1, 5)]
    stored = [df for df in stored if df is not None]
    return stored[0].unionByName(stored[1]) if stored else built.limit(0)
