"""Each catalogue query against its DuckDB statement on two stores: the
sf0.01 store and the small store of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests.rows import assert_same_rows, duck, duck_rows, spark_rows
from tickwright import queries
from tickwright.duckdb_sql import BY_QUERY

ORDERED = {"price_change_hour", "price_change_24h", "last_ticks", "newest_ticks", "newest_candles",
           "recent_candles", "symbol_activity_rank", "peek_messages"}


@pytest.mark.parametrize("store", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_duckdb_sql(spark, request, store, name):
    root = request.getfixturevalue(store)
    df = getattr(queries, name)(spark, root)
    cols, want = duck_rows(duck(root), BY_QUERY[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(spark_rows(df), want, ordered=name in ORDERED, label=f"{name}@{store}")
