"""Exchange ticker frames into flat tick messages, as the feed producer does.

A frame is JSON text, bare or wrapped as ``{"stream": ..., "data": {...}}``.
Keys read: ``s`` symbol, ``c`` last price, ``E`` event time (epoch ms), ``v``
rolling volume, ``h`` ``l`` ``o`` rolling high, low and open, ``n`` trade count.

Rules, in the order they apply:

1. ``invalid_json``: the text is not a JSON object;
2. ``null_payload``: key ``data`` is present but null or not an object;
3. a frame whose ``s`` is missing, null or empty is skipped without a trace;
4. ``null_number``: any of ``c v h l o`` present and null;
5. ``bad_number``: any of them neither a number nor numeric text, or NaN or
   infinite;
6. ``bad_time``: ``E`` present, non-null and not an integer.

Accepted frames become messages: missing numbers read as 0, a missing ``n``
as 0 (a null ``n`` stays null), and a missing, null or zero ``E`` falls back to
the frame's receive time, never the processing clock, so replays are
repeatable.  Everything is expressed with Spark's variant functions and runs
inside whole-stage code generation; there is no Python in the data path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.columns import compute_once, iso_text_from_millis, price_8

NUMBER_KEYS = ("c", "v", "h", "l", "o")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse payloads and unwrap one level of ``data``.

    Adds ``root`` (the parsed object, null if the text is not a JSON object),
    ``wrapped`` (key ``data`` present) and ``p`` (the payload variant).
    """
    # The parser ignores what follows a complete value.  As a list's only item and as an object's only
    # value, the text parses just if it is one value and nothing else.
    parsed = compute_once(frames, items=F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))),
                          boxed=F.try_parse_json(F.concat(F.lit('{"x":'), "payload", F.lit("}"))))
    item = F.variant_get(F.col("items"), "$[0]", "variant")
    alone = F.col("boxed").isNotNull() & F.variant_get(F.col("items"), "$[1]", "variant").isNull()
    parsed = compute_once(parsed, root=F.when(alone & _is_object(item), item)).drop("items", "boxed")
    data = F.variant_get(F.col("root"), "$.data", "variant")
    parsed = compute_once(parsed, wrapped=data.isNotNull(), data=data)
    return compute_once(parsed, p=F.when(F.col("wrapped"), F.col("data")).otherwise(F.col("root"))).drop("data")


def unwrap_frames(frames: DataFrame) -> DataFrame:
    """Frames whose text is a JSON object, with the unwrapped payload as JSON text."""
    parsed = parse_frames(frames).where(F.col("root").isNotNull())
    return parsed.select("frame_id", "wrapped", F.to_json("p").alias("payload"))


def select_symbols(frames: DataFrame, symbols: str | list[str]) -> DataFrame:
    """Frames whose ``s`` equals one of ``symbols`` ignoring case.

    ``symbols`` is a comma-separated list or a list; items are trimmed.  The
    frame's own ``s`` is not trimmed.  A short list is an ``isin`` filter; a
    long one should be a semi join against a table of symbols instead.
    """
    items = symbols.split(",") if isinstance(symbols, str) else list(symbols)
    wanted = sorted({s.strip().upper() for s in items if s.strip()})
    parsed = parse_frames(frames)
    s = F.variant_get(F.col("p"), "$.s", "variant")
    is_text = F.schema_of_variant(s) == F.lit("STRING")
    sym = F.try_variant_get(F.col("p"), "$.s", "string")
    return (parsed.where(F.col("root").isNotNull() & is_text & F.upper(sym).isin(wanted))
            .select("frame_id", sym.alias("symbol")))


def _number(payload: Column, key: str) -> Column:
    """A number or numeric text as a double; null for anything else, such as true or "0x1p3"."""
    kind = F.schema_of_variant(F.variant_get(payload, f"$.{key}", "variant"))
    text = F.try_variant_get(payload, f"$.{key}", "string")
    plain = kind.isin("DOUBLE", "FLOAT", *INTEGER_TYPES) | kind.startswith("DECIMAL")
    return F.when(plain | ((kind == "STRING") & text.rlike(NUMERIC_TEXT)),
                  F.try_variant_get(payload, f"$.{key}", "double"))


def _frame_columns(parsed: DataFrame) -> DataFrame:
    keys = (*NUMBER_KEYS, "E", "n", "s")
    parsed = compute_once(
        parsed,
        **{f"raw_{k}": F.variant_get(F.col("p"), f"$.{k}", "variant") for k in keys},
        **{f"num_{k}": _number(F.col("p"), k) for k in NUMBER_KEYS},
        e_long=F.try_variant_get(F.col("p"), "$.E", "bigint"),
        n_long=F.try_variant_get(F.col("p"), "$.n", "bigint"),
        sym=F.try_variant_get(F.col("p"), "$.s", "string"),
        p_is_object=_is_object(F.col("p")))
    p = F.col("p")
    raw = {k: F.col(f"raw_{k}") for k in keys}
    as_double = {k: F.col(f"num_{k}") for k in NUMBER_KEYS}
    present_null = reduce(lambda a, b: a | b, [F.is_variant_null(raw[k]) for k in NUMBER_KEYS])
    bad_number = reduce(lambda a, b: a | b, [
        raw[k].isNotNull() & ~F.is_variant_null(raw[k])
        & (as_double[k].isNull() | F.isnan(as_double[k]) | (F.abs(as_double[k]) == float("inf")))
        for k in NUMBER_KEYS])
    e_type = F.schema_of_variant(raw["E"])
    e_is_int = e_type.isin(*INTEGER_TYPES) | e_type.rlike(r"^DECIMAL\(\d+,0\)$")
    bad_time = raw["E"].isNotNull() & ~F.is_variant_null(raw["E"]) & ~e_is_int
    symbol = F.col("sym")
    skipped = raw["s"].isNull() | F.is_variant_null(raw["s"]) | (symbol == F.lit(""))
    data_bad = F.col("wrapped") & (F.is_variant_null(p) | ~F.col("p_is_object"))
    reason = (F.when(F.col("root").isNull(), F.lit("invalid_json"))
              .when(data_bad, F.lit("null_payload"))
              .when(skipped, F.lit("skipped"))
              .when(present_null, F.lit("null_number"))
              .when(bad_number, F.lit("bad_number"))
              .when(bad_time, F.lit("bad_time")))
    e = F.col("e_long")
    ts = F.when(e.isNull() | (e == 0), F.unix_millis("received_at")).otherwise(e)
    trades = F.when(raw["n"].isNull(), F.lit(0).cast("bigint")).otherwise(F.col("n_long"))
    num = {k: F.coalesce(as_double[k], F.lit(0.0)) for k in NUMBER_KEYS}
    return parsed.select(
        "frame_id", "received_at", reason.alias("reason"),
        symbol.alias("symbol"), num["c"].alias("price"), ts.alias("timestamp"),
        iso_text_from_millis(ts).alias("event_time"), num["v"].alias("volume"),
        num["h"].alias("high"), num["l"].alias("low"), num["o"].alias("open"),
        trades.alias("trades"))


MESSAGE_COLUMNS = ["frame_id", "symbol", "price", "timestamp", "event_time", "volume",
                   "high", "low", "open", "trades"]


def classify_frames(frames: DataFrame) -> DataFrame:
    """Every frame with its message columns and ``reason`` (null when accepted,
    ``skipped`` for frames without a symbol)."""
    return _frame_columns(parse_frames(frames))


def normalize_frames(frames: DataFrame) -> DataFrame:
    """Accepted frames as flat tick messages."""
    return classify_frames(frames).where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames the producer drops, with the first reason that applies."""
    c = classify_frames(frames)
    return c.where(F.col("reason").isNotNull() & (F.col("reason") != "skipped")).select("frame_id", "reason")


def message_value() -> Column:
    """A message as UTF-8 JSON with all nine fields, nulls kept."""
    body = F.struct("symbol", "price", "timestamp", "event_time", "volume", "high", "low", "open", "trades")
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def published_messages(frames: DataFrame, output: str) -> DataFrame:
    """Every frame with its message as JSON ``value``, and the ``output`` that it belongs to: the named one when
    accepted, ``rejects``, or null for frames without a symbol."""
    reason = F.col("reason")
    return (classify_frames(frames).withColumn("value", F.when(reason.isNull(), message_value()))
            .withColumn("output", F.when(reason.isNull(), output).when(reason != "skipped", "rejects")))


def tick_message_json(messages: DataFrame) -> DataFrame:
    """Messages as the ``key`` and ``value`` published to the topic."""
    return messages.select(F.col("symbol").cast("binary").alias("key"), message_value().alias("value"))


def classify_as_ticks(frames: DataFrame) -> DataFrame:
    """Every frame as a tick row with ``reason``, by the rules of the feed and of the tick table.

    Besides the feed's rules a row is rejected (``symbol_too_long``, ``bad_number``)
    when the symbol exceeds 20 characters or the price or volume, rounded half-up to 8
    places, reaches 10^12.  Ticks keep ``frame_id`` for lineage.
    """
    c = classify_frames(frames)
    price8 = price_8(F.col("price"))
    volume8 = price_8(F.col("volume"))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.length("symbol") > 20, F.lit("symbol_too_long"))
              .when(price8.isNull() | volume8.isNull(), F.lit("bad_number")))
    return c.select("frame_id", reason.alias("reason"), "symbol", price8.alias("price"), "timestamp",
                    F.timestamp_millis("timestamp").alias("event_time"), volume8.alias("volume"))
