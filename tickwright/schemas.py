"""Declared schemas of the store's tables and the feed's messages.

Prices and volumes are exact ``decimal(20,8)`` values; sums of them widen to
``decimal(30,8)`` so that a day of rolling volumes cannot overflow.  Times are
UTC ``timestamp`` values, epoch times are ``bigint`` milliseconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)
VOLUME_SUM = T.DecimalType(30, 8)

TICKS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("price", PRICE, False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("volume", PRICE, True),
    T.StructField("created_at", T.TimestampType(), True),
])

CANDLE_COLUMNS = ["symbol", "window_start", "window_end", "open_price", "close_price",
                  "high_price", "low_price", "avg_price", "total_volume", "trade_count"]

# A candle as built from ticks (total_volume widened).
CANDLES = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("window_start", T.TimestampType(), False),
    T.StructField("window_end", T.TimestampType(), False),
    T.StructField("open_price", PRICE, False),
    T.StructField("close_price", PRICE, False),
    T.StructField("high_price", PRICE, False),
    T.StructField("low_price", PRICE, False),
    T.StructField("avg_price", PRICE, False),
    T.StructField("total_volume", VOLUME_SUM, True),
    T.StructField("trade_count", T.LongType(), True),
])

# A candle as stored in an append log of earlier writes.
STORED_CANDLES = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(f.name, PRICE if f.name == "total_volume" else f.dataType, f.nullable)
       for f in CANDLES.fields]
    + [T.StructField("created_at", T.TimestampType(), True)])

SNAPSHOT = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("price", PRICE, False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("volume", PRICE, True),
])

ALERT_RULES = T.StructType([
    T.StructField("rule_id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("threshold", PRICE, True),
    T.StructField("created_at", T.TimestampType(), False),
])

TICKER_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), False),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("record_ts", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# The flat tick message the producer publishes.  Numbers are read as text
# first so that numeric strings, bare numbers and NaN tokens can be told apart.
TICK_MESSAGE = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("event_time", T.StringType(), True),
    T.StructField("volume", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("open", T.DoubleType(), True),
    T.StructField("trades", T.LongType(), True),
])

REJECTS = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("record_id", T.StringType(), False),
    T.StructField("reason", T.StringType(), False),
])

TABLES = {
    "ticks": TICKS,
    "candles_1m": STORED_CANDLES,
    "candles_5m": STORED_CANDLES,
    "price_snapshot": SNAPSHOT,
    "alert_rules": ALERT_RULES,
    "ticker_frames": TICKER_FRAMES,
    "topic_records": TOPIC_RECORDS,
}
