"""The store's tables and candles of any width for users' own SQL.

``open_console`` names four relations in the session: ``ticks``, ``candles_1m`` and ``candles_5m``
with one current row per symbol and window, and ``latest_prices``.  ``candles(minutes)`` is a table
function; Spark plans its query into the one that calls it, so filters reach the scan.

    SELECT * FROM candles(15) WHERE symbol = 'ZARUSDT'
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.candles import current_candles
from tickwright.operators.latest import latest_ticks

# Mean prices are rounded half-up from whole units of 1e-8, which is exact for any number of ticks.
CANDLES = """
CREATE OR REPLACE TEMPORARY FUNCTION candles(minutes INT)
RETURNS TABLE (symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, open_price DECIMAL(20,8),
               close_price DECIMAL(20,8), high_price DECIMAL(20,8), low_price DECIMAL(20,8), avg_price DECIMAL(20,8),
               total_volume DECIMAL(30,8), trade_count BIGINT)
RETURN
WITH placed AS (
    SELECT *, unix_micros(event_time) - pmod(unix_micros(event_time), candles.minutes * 60000000L) AS start FROM ticks),
summed AS (
    SELECT symbol, start, min_by(price, struct(event_time, id)) AS open_price, max_by(price, struct(event_time, id)) AS close_price,
           max(price) AS high_price, min(price) AS low_price, sum(volume) AS total_volume, count(*) AS trade_count,
           2 * CAST(sum(price) * 100000000 AS DECIMAL(36,0)) + count(*) AS doubled
    FROM placed GROUP BY symbol, start)
SELECT symbol, timestamp_micros(start), timestamp_micros(start + candles.minutes * 60000000L), open_price, close_price,
       high_price, low_price,
       CAST(CAST((doubled - pmod(doubled, 2 * trade_count)) / (2 * trade_count) AS DECIMAL(28,0)) * 0.00000001BD AS DECIMAL(20,8)),
       CAST(total_volume AS DECIMAL(30,8)), trade_count
FROM summed"""

# Each symbol's latest price beside the newest candles of three widths.
PRICES_AND_CANDLES = """
SELECT l.symbol, l.price, m.close_1m, f.close_5m, h.hour_open
FROM latest_prices l
LEFT JOIN (SELECT symbol, max_by(close_price, window_start) AS close_1m FROM candles_1m GROUP BY symbol) m ON l.symbol = m.symbol
LEFT JOIN (SELECT symbol, max_by(close_price, window_start) AS close_5m FROM candles_5m GROUP BY symbol) f ON l.symbol = f.symbol
LEFT JOIN (SELECT symbol, max_by(open_price, window_start) AS hour_open FROM candles(60) GROUP BY symbol) h ON l.symbol = h.symbol"""


def open_console(ticks: DataFrame, candle_logs: dict[str, DataFrame]) -> SparkSession:
    """Name the relations and the table function in the session, which then answers any SQL over them."""
    spark = ticks.sparkSession
    ticks.createOrReplaceTempView("ticks")
    latest_ticks(ticks).createOrReplaceTempView("latest_prices")
    for name, log in candle_logs.items():
        current_candles(log).createOrReplaceTempView(name)
    spark.sql(CANDLES)
    return spark
