"""Row comparison helpers for Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("ticks", "candles_1m", "candles_5m", "price_snapshot", "alert_rules", "ticker_frames", "topic_records",
          "trades")


def duck(store: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{store}/{t}.parquet')")
    return con


def norm(value):
    """A comparable form: exact decimals, UTC-naive times, rounded doubles."""
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", round(value, 6))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, bool):
        return ("i", int(value))
    if isinstance(value, int):
        return ("d", Decimal(value))
    return ("o", value)


def normalized(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v[0], str(v[1])) if v[1] is not None else ("", "") for v in row)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, normalized(rel.fetchall())


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, label: str = ""):
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"{label}: row {i} differs\n got  {g}\n want {w}"
