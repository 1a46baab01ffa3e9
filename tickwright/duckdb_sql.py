"""DuckDB SQL stating what catalogue queries return.

Each constant is a self-contained DuckDB query over the store's tables
registered as views under their own names (``ticks``, ``candles_1m`` ...).
The test suite runs them beside the Spark queries and compares the rows.
They favour obviousness over speed: ranking windows instead of partial
aggregation, integer arithmetic for exact half-up rounding (DuckDB's decimal
division returns doubles), and a brute-force cross join of cycles for the
repeated aggregation cycle.

Half-up rounding of a non-negative ratio ``a / b`` to an integer is written
``(2 * a + b) // (2 * b)``; prices are non-negative in the store.
"""

from __future__ import annotations

# Mean price in integer units of 1e-8, rounded half-up, back to decimal(20,8).
_MEAN = ("(((2 * (sum({c}) * 100000000)::HUGEINT + count({c})) // (2 * count({c})))::DECIMAL(38,0)"
         " * 0.00000001)::DECIMAL(20,8)")

# Window start in microseconds since the epoch for a width in microseconds.
_BUCKET = "make_timestamp(epoch_us({t}) - (epoch_us({t}) % {w}))"

# Current stored candle per (symbol, window_start) of a candle log.
_CURRENT = """(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start
        ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM {log}) WHERE rn = 1)"""


def _candles(width_us: int, source: str = "ticks", extra_key: str = "") -> str:
    key = f"{extra_key}, " if extra_key else ""
    return f"""
SELECT {key}symbol, ws AS window_start, ws + to_microseconds({width_us}) AS window_end,
       arg_min(price, (epoch_us(event_time), id)) AS open_price,
       arg_max(price, (epoch_us(event_time), id)) AS close_price,
       max(price) AS high_price, min(price) AS low_price,
       {_MEAN.format(c="price")} AS avg_price,
       sum(volume)::DECIMAL(30,8) AS total_volume,
       count(*) AS trade_count
FROM (SELECT *, {_BUCKET.format(t="event_time", w=width_us)} AS ws FROM {source})
GROUP BY ALL"""


MINUTE_US = 60_000_000

CANDLES_1MIN = _candles(MINUTE_US)
CANDLES_5MIN = _candles(5 * MINUTE_US)
CANDLES_15MIN = _candles(15 * MINUTE_US)

MULTI_WIDTH_CANDLES = " UNION ALL ".join(
    f"SELECT {w}::INTEGER AS width_minutes, * FROM ({_candles(w * MINUTE_US)})"
    for w in (1, 5, 15, 60, 240, 1440))

LATEST_PRICES = """
SELECT symbol, id, price, "timestamp", event_time, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC) AS rn FROM ticks)
WHERE rn = 1"""

PRICE_AS_OF = """
SELECT symbol, price AS hour_ago_price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC) AS rn
    FROM ticks WHERE event_time <= TIMESTAMPTZ '2024-03-10 23:00:00+00')
WHERE rn = 1"""


def _change(cutoff: str, name: str) -> str:
    return f"""
WITH cur AS ({LATEST_PRICES}),
old AS (SELECT symbol, price AS {name} FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC) AS rn
    FROM ticks WHERE event_time <= TIMESTAMPTZ '{cutoff}') WHERE rn = 1),
u AS (SELECT cur.symbol, cur.price AS current_price, old.{name},
             ((cur.price - old.{name}) * 100000000)::HUGEINT * 10000 AS num,
             (old.{name} * 100000000)::HUGEINT AS den
      FROM cur JOIN old USING (symbol))
SELECT symbol, current_price, {name},
       CASE WHEN den = 0 THEN NULL
            ELSE (sign(num) * ((2 * abs(num) + den) // (2 * den)))::DOUBLE / 100 END AS change_percent
FROM u ORDER BY change_percent DESC NULLS LAST, symbol"""


PRICE_CHANGE_HOUR = _change("2024-03-10 23:00:00+00", "hour_ago_price")
PRICE_CHANGE_24H = _change("2024-03-10 00:00:00+00", "day_ago_price")

PRICE_STATS_LAST_HOUR = f"""
SELECT symbol, count(*) AS trade_count, min(price) AS min_price, max(price) AS max_price,
       {_MEAN.format(c="price")} AS avg_price
FROM ticks WHERE event_time >= TIMESTAMPTZ '2024-03-10 23:00:00+00' GROUP BY symbol"""

CURRENT_PRICE = """
WITH p AS (SELECT arg_max(price, (epoch_us(event_time), id)) AS price FROM ticks WHERE symbol = 'ZARUSDT')
SELECT 'ZARUSDT' AS symbol, price,
       CASE WHEN price IS NULL THEN NULL ELSE '$' || format('{:,.2f}', round(price, 2)) END AS price_text
FROM p"""

DAILY_SUMMARY = """
WITH d AS (
  SELECT symbol, (event_time AT TIME ZONE 'UTC')::DATE AS day,
         arg_min(price, (epoch_us(event_time), id)) AS open_price,
         arg_max(price, (epoch_us(event_time), id)) AS close_price,
         max(price) AS high_price, min(price) AS low_price, count(*) AS trade_count,
         arg_max(volume, (epoch_us(event_time), id)) AS last_volume_raw,
         arg_max(id, (epoch_us(event_time), id)) AS last_id
  FROM ticks GROUP BY ALL),
u AS (SELECT *, ((close_price - open_price) * 100000000)::HUGEINT * 10000 AS num,
             (open_price * 100000000)::HUGEINT AS den FROM d)
SELECT symbol, day, open_price, close_price, high_price, low_price, trade_count,
       CASE WHEN den = 0 THEN NULL
            ELSE (sign(num) * ((2 * abs(num) + den) // (2 * den)))::DOUBLE / 100 END AS change_percent,
       (SELECT volume FROM ticks t WHERE t.id = u.last_id) AS last_volume
FROM u"""

DEDUP_TICKS = """
SELECT id, symbol, price, "timestamp", event_time, volume, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY id) AS rn FROM ticks)
WHERE rn = 1"""

SCAN_TICKS = """
SELECT id, symbol, price, "timestamp", event_time, volume FROM ticks
WHERE event_time >= TIMESTAMPTZ '2024-03-10 23:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-11 00:00:00+00'"""

TRAILING_RANGE_TICKS = """
SELECT id, symbol, price, event_time FROM ticks WHERE event_time >= TIMESTAMPTZ '2024-03-10 00:00:00+00'"""

DASHBOARD_FILTER = """
SELECT id, symbol, price, event_time FROM ticks
WHERE symbol IN ('ZARUSDT', 'MIRBTC')
  AND event_time >= TIMESTAMPTZ '2024-03-10 18:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-11 00:00:00+00'"""

LAST_TICKS = """
SELECT id, symbol, price, "timestamp", event_time, volume, created_at FROM ticks
WHERE symbol = 'ZARUSDT' ORDER BY event_time DESC, id DESC LIMIT 100"""

NEWEST_TICKS = """
SELECT id, symbol, price, event_time FROM ticks ORDER BY event_time DESC, id DESC LIMIT 5"""

CURRENT_CANDLES = f"SELECT * FROM {_CURRENT.format(log='candles_1m')}"

NEWEST_CANDLES = f"""
SELECT symbol, window_start, open_price, close_price FROM {_CURRENT.format(log='candles_1m')}
ORDER BY window_start DESC, symbol LIMIT 5"""

RECENT_CANDLES = f"""
SELECT * FROM {_CURRENT.format(log='candles_1m')}
WHERE symbol = 'ZARUSDT' AND window_start >= TIMESTAMPTZ '2024-03-10 23:00:00+00'
ORDER BY window_start DESC"""

PRICE_SERIES = f"""
SELECT symbol, window_start AS bucket_start, {_MEAN.format(c="avg_price")} AS avg_price
FROM {_CURRENT.format(log='candles_1m')}
WHERE window_start >= TIMESTAMPTZ '2024-03-10 23:00:00+00' GROUP BY ALL"""

VOLUME_SERIES = f"""
SELECT symbol, window_start AS bucket_start, sum(total_volume)::DECIMAL(30,8) AS total_volume
FROM {_CURRENT.format(log='candles_1m')}
WHERE window_start >= TIMESTAMPTZ '2024-03-10 23:00:00+00' GROUP BY ALL"""

CANDLESTICK_SERIES = f"""
SELECT window_start AS bucket_start, {_MEAN.format(c="open_price")} AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       {_MEAN.format(c="close_price")} AS close_price
FROM {_CURRENT.format(log='candles_5m')}
WHERE symbol = 'ZARUSDT' AND window_start >= TIMESTAMPTZ '2024-03-10 18:00:00+00' GROUP BY ALL"""

ACTIVITY_HEATMAP = f"""
SELECT symbol, make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 3600000000) AS hour_start,
       sum(trade_count) AS trade_count
FROM {_CURRENT.format(log='candles_1m')}
WHERE window_start >= TIMESTAMPTZ '2024-03-10 00:00:00+00' GROUP BY ALL"""

ACTIVITY_HEATMAP_WIDE = "SELECT symbol, " + ", ".join(
    f"sum(trade_count) FILTER (WHERE hour(window_start AT TIME ZONE 'UTC') = {h}) AS h{h:02d}" for h in range(24)
) + f"""
FROM {_CURRENT.format(log='candles_1m')}
WHERE window_start >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND window_start < TIMESTAMPTZ '2024-03-11 00:00:00+00'
GROUP BY symbol"""

SYMBOL_ACTIVITY_RANK = """
SELECT row_number() OVER (ORDER BY ticks DESC, symbol)::INTEGER AS rank, symbol, ticks FROM (
    SELECT symbol, count(*) AS ticks FROM ticks
    WHERE event_time >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-11 00:00:00+00'
    GROUP BY symbol)
QUALIFY rank <= 10"""

STALE_SYMBOLS = """
SELECT symbol, max(event_time) AS last_event_time,
       (epoch_us(TIMESTAMPTZ '2024-03-11 00:00:00+00') - epoch_us(max(event_time))) // 1000000 AS age_seconds
FROM (SELECT symbol, event_time FROM ticks UNION ALL SELECT symbol, event_time FROM price_snapshot)
GROUP BY symbol HAVING max(event_time) < TIMESTAMPTZ '2024-03-10 23:45:00+00'"""

LATE_TICKS = """
SELECT id, symbol, event_time, created_at, (epoch_us(created_at) - epoch_us(event_time)) // 1000000 AS delay_seconds
FROM ticks WHERE created_at IS NOT NULL AND epoch_us(created_at) - epoch_us(event_time) > 600000000"""

INGEST_RATE = """
SELECT make_timestamp(epoch_us(created_at) - epoch_us(created_at) % 60000000) AS window_start,
       count(*) AS ticks, count(*) / 60.0 AS per_second
FROM ticks WHERE created_at IS NOT NULL GROUP BY 1"""

INGEST_LAG = """
SELECT symbol, count(*) AS ticks, avg(epoch_us(created_at) // 1000 - "timestamp")::DOUBLE AS avg_lag_ms,
       max(epoch_us(created_at) // 1000 - "timestamp") AS max_lag_ms
FROM ticks WHERE created_at IS NOT NULL GROUP BY symbol"""

TABLE_COUNTS = """
SELECT 'ticks' AS table_name, count(*) AS row_count, 'ticks: ' || count(*) AS label FROM ticks
UNION ALL SELECT 'candles_1m', count(*), 'candles_1m: ' || count(*) FROM candles_1m
UNION ALL SELECT 'candles_5m', count(*), 'candles_5m: ' || count(*) FROM candles_5m"""

TOPIC_COUNTS = """
SELECT sum(e)::BIGINT AS end_offsets, sum(n)::BIGINT AS records_held, count(*) AS partitions
FROM (SELECT "partition", max("offset") + 1 AS e, count(*) AS n FROM topic_records GROUP BY 1)"""

PEEK_MESSAGES = """
SELECT "partition", "offset", record_ts, value FROM topic_records ORDER BY "partition", "offset" LIMIT 5"""

PRICE_ALERTS = f"""
WITH latest AS ({LATEST_PRICES})
SELECT r.rule_id, upper(trim(r.symbol)) AS symbol, r.threshold, l.price, l.event_time
FROM alert_rules r JOIN latest l ON l.symbol = upper(trim(r.symbol))
WHERE r.threshold IS NOT NULL AND l.price > r.threshold"""

ALERT_FIRST_CROSSINGS = """
SELECT r.rule_id, upper(trim(r.symbol)) AS symbol, r.threshold,
       arg_min(t.id, (epoch_us(t.event_time), t.id)) AS tick_id,
       arg_min(t.event_time, (epoch_us(t.event_time), t.id)) AS event_time,
       arg_min(t.price, (epoch_us(t.event_time), t.id)) AS price,
       count(*) AS breach_ticks
FROM alert_rules r JOIN ticks t ON t.symbol = upper(trim(r.symbol)) AND t.price > r.threshold
WHERE r.threshold IS NOT NULL
GROUP BY r.rule_id, r.symbol, r.threshold"""

TICK_QUALITY_REPORT = """
SELECT symbol, count(*) AS ticks,
       count(*) FILTER (WHERE price = 0) AS zero_prices,
       count(*) FILTER (WHERE volume IS NULL) AS null_volumes,
       count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
       count(*) - count(DISTINCT (price, "timestamp", event_time, volume)) AS repeated_ticks,
       count(*) FILTER (WHERE epoch_us(event_time) <> "timestamp" * 1000) AS clock_mismatch,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(event_time) > 600000000) AS late_ticks
FROM ticks GROUP BY symbol"""

ROLLUP_CANDLES = f"""
WITH c AS {_CURRENT.format(log='candles_1m')},
agg AS (
  SELECT symbol, make_timestamp(epoch_us(window_start) - epoch_us(window_start) % 3600000000) AS ws,
         arg_min(open_price, window_start) AS open_price, arg_max(close_price, window_start) AS close_price,
         max(high_price) AS high_price, min(low_price) AS low_price,
         sum((avg_price * 100000000)::HUGEINT * trade_count) FILTER (WHERE trade_count > 0) AS wsum,
         sum(trade_count) FILTER (WHERE trade_count > 0) AS wn,
         sum(total_volume)::DECIMAL(30,8) AS total_volume, sum(trade_count) AS trade_count
  FROM c GROUP BY 1, 2)
SELECT symbol, ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end, open_price, close_price,
       high_price, low_price,
       (((2 * wsum + wn) // (2 * wn))::DECIMAL(38,0) * 0.00000001)::DECIMAL(20,8) AS avg_price,
       total_volume, trade_count
FROM agg"""

_REBUILT_1MIN = _candles(MINUTE_US)

CANDLE_CONSISTENCY_CHECK = f"""
WITH s AS {_CURRENT.format(log='candles_1m')}, r AS ({_REBUILT_1MIN})
SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s.window_start, r.window_start) AS window_start,
       CASE WHEN s.symbol IS NULL THEN 'missing' WHEN r.symbol IS NULL THEN 'extra' ELSE 'different' END AS status,
       s.trade_count AS stored_count, r.trade_count AS rebuilt_count
FROM s FULL OUTER JOIN r ON s.symbol = r.symbol AND s.window_start = r.window_start
WHERE s.symbol IS NULL OR r.symbol IS NULL
   OR s.open_price IS DISTINCT FROM r.open_price OR s.close_price IS DISTINCT FROM r.close_price
   OR s.high_price IS DISTINCT FROM r.high_price OR s.low_price IS DISTINCT FROM r.low_price
   OR s.avg_price IS DISTINCT FROM r.avg_price OR s.total_volume IS DISTINCT FROM r.total_volume
   OR s.trade_count IS DISTINCT FROM r.trade_count"""

_STORED_AS_CANDLES = f"""(SELECT symbol, window_start, window_end, open_price, close_price, high_price, low_price,
    avg_price, total_volume::DECIMAL(30,8) AS total_volume, trade_count FROM {_CURRENT.format(log='candles_1m')})"""

UPSERT_CANDLES = f"""
WITH fresh AS ({_candles(MINUTE_US, "(SELECT * FROM ticks WHERE event_time >= TIMESTAMPTZ '2024-03-10 23:50:00+00' AND event_time < TIMESTAMPTZ '2024-03-11 00:00:00+00')")})
SELECT * FROM fresh
UNION ALL
SELECT * FROM {_STORED_AS_CANDLES} s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = s.symbol AND f.window_start = s.window_start)"""

BACKFILL_CANDLES = f"""
SELECT * FROM ({_candles(MINUTE_US, "(SELECT * FROM ticks WHERE event_time >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-11 00:00:00+00')")})
UNION ALL
SELECT * FROM {_STORED_AS_CANDLES} s
WHERE s.window_start < TIMESTAMPTZ '2024-03-10 00:00:00+00' OR s.window_start >= TIMESTAMPTZ '2024-03-11 00:00:00+00'"""

CHUNKED_BACKFILL = f"""
WITH tick_days AS (SELECT DISTINCT (event_time AT TIME ZONE 'UTC')::DATE AS day FROM ticks)
SELECT * FROM ({_REBUILT_1MIN})
UNION ALL
SELECT * FROM {_STORED_AS_CANDLES} s
WHERE (s.window_start AT TIME ZONE 'UTC')::DATE NOT IN (SELECT day FROM tick_days)"""

REFRESH_LATEST_SNAPSHOT = """
SELECT id, symbol, price, "timestamp", event_time, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC) AS rn FROM (
        SELECT id, symbol, price, "timestamp", event_time, volume FROM ticks
        UNION ALL SELECT id, symbol, price, "timestamp", event_time, volume FROM price_snapshot))
WHERE rn = 1"""

PRICE_HISTOGRAM = """
WITH t AS (SELECT price FROM ticks WHERE symbol = 'ZARUSDT' AND event_time >= TIMESTAMPTZ '2024-03-10 23:00:00+00'),
b AS (SELECT min(price) AS lo, max(price) AS hi FROM t),
x AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(((price - lo) * 100000000)::HUGEINT * 20 // ((hi - lo) * 100000000)::HUGEINT + 1, 20)
             END::INTEGER AS bin, lo, hi FROM t, b)
SELECT bin, (lo + (hi - lo) * (bin - 1) / 20)::DOUBLE AS lower, (lo + (hi - lo) * bin / 20)::DOUBLE AS upper,
       count(*) AS count
FROM x GROUP BY bin, lo, hi"""

# Brute force: every cycle minute against every tick it can see, then the
# last cycle's row per key.
REPEATED_CANDLE_CYCLES = f"""
WITH cycles AS (SELECT c FROM range(TIMESTAMPTZ '2024-03-10 23:00:00+00', TIMESTAMPTZ '2024-03-11 00:01:00+00',
                                   INTERVAL 1 MINUTE) r(c)),
ranges AS (SELECT c, make_timestamp(epoch_us(c) - 600000000 - (epoch_us(c) - 600000000) % 300000000) AS lo FROM cycles),
seen AS (SELECT r.c, t.* FROM ranges r JOIN ticks t
         ON t.event_time >= r.lo AND t.event_time < r.c AND coalesce(t.created_at, t.event_time) <= r.c),
widths AS (SELECT * FROM (VALUES (1), (5)) w(width_minutes)),
cand AS (
  SELECT width_minutes, c, symbol,
         make_timestamp(epoch_us(event_time) - epoch_us(event_time) % (width_minutes * 60000000)) AS window_start,
         arg_min(price, (epoch_us(event_time), id)) AS open_price,
         arg_max(price, (epoch_us(event_time), id)) AS close_price,
         max(price) AS high_price, min(price) AS low_price,
         {_MEAN.format(c="price")} AS avg_price,
         sum(volume)::DECIMAL(30,8) AS total_volume, count(*) AS trade_count
  FROM seen, widths GROUP BY ALL)
SELECT width_minutes::INTEGER AS width_minutes, symbol, window_start,
       window_start + to_microseconds(width_minutes * 60000000) AS window_end,
       open_price, close_price, high_price, low_price, avg_price, total_volume, trade_count
FROM cand QUALIFY row_number() OVER (PARTITION BY width_minutes, symbol, window_start ORDER BY c DESC) = 1"""

# With every tick on time, the streamed tables equal the batch candles.
STREAM_CANDLES = " UNION ALL ".join(
    f"SELECT {w}::INTEGER AS width_minutes, * FROM ({_candles(w * MINUTE_US)})" for w in (1, 5))

LOAD_STORE = """
WITH source AS (SELECT 'ticks' AS table_name, symbol, id AS key FROM ticks
                UNION ALL SELECT 'candles_1m', symbol, epoch_us(window_start) FROM candles_1m
                UNION ALL SELECT 'candles_5m', symbol, epoch_us(window_start) FROM candles_5m),
counts AS (SELECT table_name, count(*) AS source_rows,
                  count(DISTINCT (symbol, key)) FILTER (length(symbol) <= 20) AS loaded_rows,
                  count(*) FILTER (length(symbol) > 20) AS rejected_rows
           FROM source GROUP BY table_name
           UNION ALL
           SELECT 'latest_prices', count(*), count(DISTINCT symbol), 0 FROM ticks WHERE length(symbol) <= 20)
SELECT table_name, source_rows, loaded_rows, source_rows - loaded_rows - rejected_rows AS superseded_rows, rejected_rows
FROM counts
"""

OHLC_GAPS = """
SELECT symbol, window_start + INTERVAL 1 MINUTE AS gap_start, next AS gap_end,
       date_diff('minute', window_start, next) - 1 AS missing_windows
FROM (SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next
      FROM (SELECT DISTINCT symbol, window_start FROM candles_1m))
WHERE next > window_start + INTERVAL 1 MINUTE
"""

FILL_CANDLE_GAPS = f"""
WITH c AS {_CURRENT.format(log="candles_1m")},
minutes AS (SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS m
            FROM c GROUP BY symbol)
SELECT symbol, m AS window_start, m + INTERVAL 1 MINUTE AS window_end,
       CASE WHEN window_start = m THEN open_price ELSE close_price END AS open_price, close_price,
       CASE WHEN window_start = m THEN high_price ELSE close_price END AS high_price,
       CASE WHEN window_start = m THEN low_price ELSE close_price END AS low_price,
       CASE WHEN window_start = m THEN avg_price ELSE close_price END AS avg_price,
       CASE WHEN window_start = m THEN total_volume END AS total_volume,
       CASE WHEN window_start = m THEN trade_count ELSE 0 END AS trade_count, window_start <> m AS filled
FROM minutes ASOF JOIN (SELECT symbol AS s, * EXCLUDE (symbol) FROM c) ON symbol = s AND m >= window_start
"""

PRICE_INDICATORS = f"""
WITH c AS (SELECT symbol, window_start, close_price,
                  row_number() OVER w AS place, close_price - lag(close_price) OVER w AS change
           FROM {_CURRENT.format(log="candles_5m")} WINDOW w AS (PARTITION BY symbol ORDER BY window_start)),
s AS (SELECT *, (sum(close_price) OVER a)::DOUBLE / 20 AS mean, stddev_pop(close_price::DOUBLE) OVER a AS spread,
             (sum(greatest(change, 0)) OVER r)::DOUBLE AS rises, (sum(greatest(-change, 0)) OVER r)::DOUBLE AS falls
      FROM c WINDOW a AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING),
                    r AS (PARTITION BY symbol ORDER BY window_start ROWS 13 PRECEDING))
SELECT symbol, window_start, close_price, CASE WHEN place >= 20 THEN mean END AS sma_20,
       CASE WHEN place >= 20 THEN mean + 2 * spread END AS upper_band,
       CASE WHEN place >= 20 THEN mean - 2 * spread END AS lower_band,
       CASE WHEN place >= 15 AND rises + falls > 0 THEN 100 * rises / (rises + falls) END AS rsi_14
FROM s
"""

_WEIGHED = "CASE WHEN quantity > 0 THEN (quantity * 100000000)::HUGEINT END"
VWAP_CANDLES = f"""
WITH t AS (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY symbol, trade_no ORDER BY id) = 1),
w AS (SELECT *, {_BUCKET.format(t="event_time", w="(width_minutes * 60000000)")} AS ws
      FROM t, (VALUES (1), (5)) AS widths(width_minutes))
SELECT width_minutes, symbol, ws AS window_start, ws + to_minutes(width_minutes) AS window_end,
       arg_min(price, (epoch_us(event_time), trade_no)) AS open_price,
       arg_max(price, (epoch_us(event_time), trade_no)) AS close_price,
       max(price) AS high_price, min(price) AS low_price,
       (((2 * sum((price * 100000000)::HUGEINT * {_WEIGHED})::HUGEINT + sum({_WEIGHED})::HUGEINT)
         // (2 * sum({_WEIGHED})::HUGEINT))::DECIMAL(38,0) * 0.00000001)::DECIMAL(20,8) AS vwap,
       sum(CASE WHEN quantity > 0 THEN quantity END)::DECIMAL(30,8) AS volume, count(*) AS trade_count
FROM w GROUP BY width_minutes, symbol, ws
"""

_PERCENT = "((2 * 10000 * ({a} * 100000000)::HUGEINT + ({b} * 100000000)::HUGEINT) // (2 * ({b} * 100000000)::HUGEINT)) / 100.0"
RAPID_MOVES = f"""
WITH w AS (SELECT id, symbol, event_time, price, min(price) OVER r AS low, max(price) OVER r AS high
           FROM ticks WHERE price <> 0
           WINDOW r AS (PARTITION BY symbol ORDER BY event_time
                        RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND CURRENT ROW))
SELECT id, symbol, event_time, price, ({_PERCENT.format(a="(price - low)", b="low")})::DOUBLE AS rise_percent,
       ({_PERCENT.format(a="(high - price)", b="high")})::DOUBLE AS fall_percent
FROM w WHERE 100 * (price - low) >= low OR 100 * (high - price) >= high
"""

REPAIR_TICKS = """
WITH f AS (SELECT * REPLACE (CASE WHEN timestamp < 100000000000 THEN timestamp * 1000 ELSE timestamp END AS timestamp)
           FROM ticks)
SELECT * REPLACE (make_timestamp(timestamp * 1000) AS event_time) FROM f WHERE price <> 0
QUALIFY row_number() OVER (PARTITION BY symbol, price, timestamp, volume ORDER BY id) = 1
"""

STORE_TICKS_BY_DAY = "SELECT *, event_time::DATE AS event_date FROM ticks"


def _repaired(width: int) -> str:
    bucket = _BUCKET.format(t="event_time", w=width * MINUTE_US)
    return f"""
SELECT {width}::INTEGER AS width_minutes, c.*,
       EXISTS (SELECT 1 FROM candles_{width}m s WHERE s.symbol = c.symbol AND s.window_start = c.window_start) AS replaced
FROM ({_candles(width * MINUTE_US)}) c
WHERE (c.symbol, c.window_start) IN (
    SELECT (symbol, {bucket}) FROM ticks WHERE created_at > event_time + INTERVAL 10 MINUTE)"""


REPAIR_LATE_CANDLES = f"{_repaired(1)} UNION ALL {_repaired(5)}"

_HEATMAP = f"""(SELECT symbol, date_trunc('hour', window_start) AS hour_start, sum(trade_count) AS trade_count
    FROM {_CURRENT.format(log="candles_1m")} WHERE window_start >= TIMESTAMP '2024-03-10' GROUP BY ALL)"""

HEATMAP_DRILLDOWN = f"""
WITH busiest AS (SELECT symbol, hour_start FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_count DESC NULLS LAST, hour_start) AS rn
    FROM {_HEATMAP}) WHERE rn = 1)
SELECT t.id, t.symbol, t.price, t.event_time FROM ticks t JOIN busiest b
  ON t.symbol = b.symbol AND t.event_time >= b.hour_start AND t.event_time < b.hour_start + INTERVAL 1 HOUR"""

# Half-up to 2 places, away from zero, in whole units.
TICKS_WITH_LAST_TRADE = """
WITH once AS (SELECT symbol, trade_no, arg_min(price, id) AS price, arg_min(event_time, id) AS event_time
              FROM trades GROUP BY ALL),
     -- The greatest trade number of an instant is its last trade.
     instants AS (SELECT symbol, event_time, max(trade_no) AS trade_no, arg_max(price, trade_no) AS price
                  FROM once GROUP BY ALL),
     found AS (SELECT t.id, t.symbol, t.event_time, t.price, o.trade_no, o.price AS trade_price,
                      (epoch_us(t.event_time) - epoch_us(o.event_time)) // 1000 AS trade_age_ms,
                      ((t.price - o.price) * 100000000)::HUGEINT AS gap, (o.price * 100000000)::HUGEINT AS base
               FROM ticks t ASOF LEFT JOIN instants o ON t.symbol = o.symbol AND t.event_time >= o.event_time)
SELECT id, symbol, event_time, price, trade_no, trade_price, trade_age_ms,
       CASE WHEN base <> 0 THEN sign(gap) * ((2 * abs(gap) * 10000 + base) // (2 * base)) / 100.0 END AS deviation_percent
FROM found"""

SYMBOL_CORRELATIONS = f"""
WITH cur AS {_CURRENT.format(log="candles_1m")},
     hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-11', INTERVAL 1 HOUR)) AS t),
     prices AS (SELECT s.symbol, h.t, (SELECT arg_max(close_price, window_start) FROM cur
                                       WHERE cur.symbol = s.symbol AND cur.window_start < h.t)::DOUBLE AS price
                FROM (SELECT DISTINCT symbol FROM cur) s, hours h),
     changes AS (SELECT a.symbol, a.t, a.price / b.price - 1 AS change FROM prices a JOIN prices b
                 ON a.symbol = b.symbol AND a.t = b.t + INTERVAL 1 HOUR WHERE a.price IS NOT NULL AND b.price <> 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.t = b.t AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 2"""

SQL_CONSOLE = f"""
WITH latest AS ({LATEST_PRICES}),
     hourly AS ({_candles(60 * MINUTE_US)})
SELECT symbol, price,
       (SELECT arg_max(close_price, window_start) FROM {_CURRENT.format(log="candles_1m")} c WHERE c.symbol = l.symbol) AS close_1m,
       (SELECT arg_max(close_price, window_start) FROM {_CURRENT.format(log="candles_5m")} c WHERE c.symbol = l.symbol) AS close_5m,
       (SELECT arg_max(open_price, window_start) FROM hourly c WHERE c.symbol = l.symbol) AS hour_open
FROM latest l"""


BY_QUERY = {
    "store_ticks_by_day": STORE_TICKS_BY_DAY,
    "repair_late_candles": REPAIR_LATE_CANDLES,
    "heatmap_drilldown": HEATMAP_DRILLDOWN,
    "ticks_with_last_trade": TICKS_WITH_LAST_TRADE,
    "symbol_correlations": SYMBOL_CORRELATIONS,
    "sql_console": SQL_CONSOLE,
    "load_store": LOAD_STORE,
    "ohlc_gaps": OHLC_GAPS,
    "fill_candle_gaps": FILL_CANDLE_GAPS,
    "price_indicators": PRICE_INDICATORS,
    "vwap_candles": VWAP_CANDLES,
    "repair_ticks": REPAIR_TICKS,
    "rapid_moves": RAPID_MOVES,
    "candles_1min": CANDLES_1MIN,
    "candles_5min": CANDLES_5MIN,
    "candles_any_width": CANDLES_15MIN,
    "multi_width_candles": MULTI_WIDTH_CANDLES,
    "latest_prices": LATEST_PRICES,
    "price_as_of": PRICE_AS_OF,
    "price_change_hour": PRICE_CHANGE_HOUR,
    "price_change_24h": PRICE_CHANGE_24H,
    "price_stats_last_hour": PRICE_STATS_LAST_HOUR,
    "current_price": CURRENT_PRICE,
    "daily_summary": DAILY_SUMMARY,
    "dedup_ticks": DEDUP_TICKS,
    "scan_ticks": SCAN_TICKS,
    "trailing_range_ticks": TRAILING_RANGE_TICKS,
    "dashboard_filter": DASHBOARD_FILTER,
    "last_ticks": LAST_TICKS,
    "newest_ticks": NEWEST_TICKS,
    "current_candles": CURRENT_CANDLES,
    "newest_candles": NEWEST_CANDLES,
    "recent_candles": RECENT_CANDLES,
    "price_series": PRICE_SERIES,
    "volume_series": VOLUME_SERIES,
    "candlestick_series": CANDLESTICK_SERIES,
    "activity_heatmap": ACTIVITY_HEATMAP,
    "activity_heatmap_wide": ACTIVITY_HEATMAP_WIDE,
    "symbol_activity_rank": SYMBOL_ACTIVITY_RANK,
    "stale_symbols": STALE_SYMBOLS,
    "late_ticks": LATE_TICKS,
    "ingest_rate": INGEST_RATE,
    "ingest_lag": INGEST_LAG,
    "table_counts": TABLE_COUNTS,
    "topic_counts": TOPIC_COUNTS,
    "peek_messages": PEEK_MESSAGES,
    "price_alerts": PRICE_ALERTS,
    "alert_first_crossings": ALERT_FIRST_CROSSINGS,
    "tick_quality_report": TICK_QUALITY_REPORT,
    "rollup_candles": ROLLUP_CANDLES,
    "candle_consistency_check": CANDLE_CONSISTENCY_CHECK,
    "upsert_candles": UPSERT_CANDLES,
    "backfill_candles": BACKFILL_CANDLES,
    "chunked_backfill": CHUNKED_BACKFILL,
    "refresh_latest_snapshot": REFRESH_LATEST_SNAPSHOT,
    "price_histogram": PRICE_HISTOGRAM,
    "repeated_candle_cycles": REPEATED_CANDLE_CYCLES,
}
