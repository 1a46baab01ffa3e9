"""Tick messages from the topic into stored tick rows, as the ingest does.

A record's ``value`` must be UTF-8 text holding a JSON object with the keys
``symbol price timestamp event_time volume`` (others are ignored; bare ``NaN``
and ``Infinity`` tokens read as numbers).  The first failing rule names the
reject reason:

* ``not_json``: not UTF-8, or not a JSON object;
* ``missing_field``: one of the five keys is absent;
* ``null_field``: symbol, price, timestamp or event_time is null (a null
  volume is stored as null);
* ``symbol_too_long``: more than 20 characters;
* ``bad_number``: timestamp not an integer, or price or a non-null volume not
  a finite number or reaching 10^12 after rounding half-up to 8 places;
* ``bad_time``: event_time is not ISO-8601 date or date-time text.

Accepted rows keep the record's ``(partition, offset)``, which also gives a
repeatable tick id, so a replayed micro-batch writes the same rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import compute_once, price_8

REQUIRED = ("symbol", "price", "timestamp", "event_time", "volume")
NOT_NULL = ("symbol", "price", "timestamp", "event_time")

# ISO-8601 date or date-time text, with or without its separators: a calendar date, a week with or without its
# day, or a day of the year; then optionally hours, minutes, seconds, a fraction and a zone.
ISO_TIME = (r"^(\d{4}-\d{2}-\d{2}|\d{8}|\d{4}-W\d{2}(?:-\d)?|\d{4}W\d{2}\d?|\d{4}-?\d{3})"
            r"(?:[Tt ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?([Zz]|[+-]\d{2}(?::?\d{2})?)?)?$")

ACCEPTED_COLUMNS = ["partition", "offset", "symbol", "price", "timestamp", "event_time", "volume"]


def iso_date(text: Column) -> Column:
    """The date of ISO-8601 date text without separators: 20240301, 2024W095 or 2024061; null if there is none such."""
    def number(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    calendar = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)).try_cast("date")
    new_year = F.concat(F.substring(text, 1, 4), F.lit("-01-01")).try_cast("date")
    in_year = F.date_add(new_year, number(5, 3) - 1)
    # The week that holds 4 January is the first; it starts on Monday.
    fourth = F.date_add(new_year, 3)
    monday = F.date_add(fourth, 7 * (number(6, 2) - 1) - F.weekday(fourth))
    day = F.when(F.length(text) == 7, F.lit(1)).otherwise(number(8, 1))
    return (F.when(F.substring(text, 5, 1) == "W", F.when((F.weekofyear(monday) == number(6, 2)) & day.between(1, 7),
                                                          F.date_add(monday, day - 1)))
            .when(F.length(text) == 7, F.when(F.year(in_year) == F.year(new_year), in_year)).otherwise(calendar))


def iso_time(text: Column) -> Column:
    """The instant of ISO-8601 text, UTC where it names no zone; null for other text."""
    def part(group: int, default: str) -> Column:
        found = F.regexp_extract(text, ISO_TIME, group)
        return F.when(found == "", F.lit(default)).otherwise(found)

    date, zone = iso_date(F.replace(part(1, ""), F.lit("-"), F.lit(""))), F.upper(F.replace(part(6, "Z"), F.lit(":"), F.lit("")))
    offset = F.when(zone == "Z", zone).otherwise(
        F.concat(F.substring(zone, 1, 3), F.lit(":"), F.rpad(F.substring(zone, 4, 2), 2, "0")))
    whole = F.concat(date.cast("string"), F.lit("T"), part(2, "00"), F.lit(":"), part(3, "00"), F.lit(":"), part(4, "00"),
                     F.lit("."), F.substring(part(5, "0"), 1, 6), offset)
    return F.when(text.rlike(ISO_TIME), whole.try_cast("timestamp"))


def classify_messages(records: DataFrame) -> DataFrame:
    """Every record with its decoded columns and ``reason`` (null when accepted)."""
    text = F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    # The parser ignores what follows a complete value.  As a list's only item and as an object's only
    # value, the text parses just if it is one object and nothing else.
    strict = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>", strict)
    boxed = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "map<string,map<string,variant>>", strict)
    df = compute_once(records.select("partition", "offset", "value"), items=items, boxed=boxed)
    alone = (F.size("items") == 1) & (F.size("boxed") == 1)
    df = compute_once(df, m=F.when(alone, F.col("items")[0])).drop("items", "boxed", "value")
    df = compute_once(df, **{f"v_{k}": F.col("m").getItem(k) for k in REQUIRED})
    df = compute_once(df, **{f"f_{k}": F.try_variant_get(F.col(f"v_{k}"), "$", "string") for k in REQUIRED},
                      **{f"t_{k}": F.schema_of_variant(F.col(f"v_{k}")) for k in REQUIRED},
                      **{f"has_{k}": F.map_contains_key("m", k) for k in REQUIRED})
    field, kind = {k: F.col(f"f_{k}") for k in REQUIRED}, {k: F.col(f"t_{k}") for k in REQUIRED}
    missing = reduce(lambda a, b: a | b, [~F.col(f"has_{k}") for k in REQUIRED])
    null = reduce(lambda a, b: a | b, [field[k].isNull() for k in NOT_NULL])
    whole = (kind["timestamp"] == "BIGINT") | kind["timestamp"].rlike(r"^DECIMAL\(\d+,0\)$")
    ts = F.when(whole, field["timestamp"].try_cast("bigint"))

    def number(key: str) -> Column:
        return F.when(~kind[key].isin("STRING", "BOOLEAN"), price_8(field[key]))

    price, volume = number("price"), number("volume")
    bad_number = ts.isNull() | price.isNull() | (field["volume"].isNotNull() & volume.isNull())
    event_time = F.when(kind["event_time"] == "STRING", iso_time(field["event_time"]))
    reason = (F.when(F.col("m").isNull(), F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(null, F.lit("null_field"))
              .when(F.length(field["symbol"]) > 20, F.lit("symbol_too_long"))
              .when(bad_number, F.lit("bad_number"))
              .when(event_time.isNull(), F.lit("bad_time")))
    return df.select("partition", "offset", reason.alias("reason"),
                     field["symbol"].alias("symbol"), price.alias("price"), ts.alias("timestamp"),
                     event_time.alias("event_time"), volume.alias("volume"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Accepted records as tick rows keyed by ``(partition, offset)``."""
    return classify_messages(records).where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def message_rejects(records: DataFrame) -> DataFrame:
    """Records the ingest does not store, with the first reason that applies."""
    return classify_messages(records).where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


PARTITIONS = 1 << 16


def tick_id(offset: str, partition: Column) -> Column:
    """A tick's id, made of offset and partition: no two records share one, a replayed record
    keeps its own, and ids rise with the offset."""
    return F.when(partition.between(0, PARTITIONS - 1), F.col(offset) * F.lit(PARTITIONS) + partition).otherwise(
        F.raise_error(F.lit("topic partitions must be below 65536")).cast("bigint"))


def stamp_ticks(decoded: DataFrame) -> DataFrame:
    """Add the stored tick columns ``id`` and ``created_at``, the batch's write time."""
    return decoded.withColumns({"id": tick_id("offset", F.col("partition")), "created_at": F.current_timestamp()})


STORED_COLUMNS = {"ticks": [*ACCEPTED_COLUMNS, "id", "created_at"], "rejects": ["partition", "offset", "reason"]}


def stored_ticks(records: DataFrame) -> DataFrame:
    """Every record with the columns of a stored tick, and the ``output`` that it belongs to: ``ticks`` or ``rejects``."""
    output = F.when(F.col("reason").isNull(), "ticks").otherwise("rejects")
    return stamp_ticks(classify_messages(records)).withColumn("output", output)
