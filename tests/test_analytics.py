"""Queries without DuckDB statements, checked against brute force on the stores:
approximate quantiles and distinct counts, paging, symbol selection,
envelope unwrapping and run metrics."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwright import queries
from tickwright.operators import candles as C
from tickwright.streaming import jobs as S


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, store):
    root = request.getfixturevalue(store)
    prices = {}
    for r in pq.read_table(f"{root}/ticks.parquet", columns=["symbol", "price"]).to_pylist():
        prices.setdefault(r["symbol"], []).append(float(r["price"]))
    got = {r["symbol"]: r for r in queries.approx_price_quantiles(spark, root).collect()}
    assert set(got) == set(prices)
    for sym, xs in prices.items():
        xs.sort()
        n = len(xs)
        assert got[sym]["ticks"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = xs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got[sym][col] <= hi, (sym, col)


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_unique_estimate_within_five_percent(spark, request, store):
    root = request.getfixturevalue(store)
    exact = {}
    for r in pq.read_table(f"{root}/ticks.parquet", columns=["symbol", "event_time", "timestamp", "price"]).to_pylist():
        key = (r["symbol"], r["event_time"].date())
        exact.setdefault(key, [0, set()])
        exact[key][0] += 1
        exact[key][1].add((r["timestamp"], r["price"]))
    got = {(r["symbol"], r["day"]): r for r in queries.approx_unique_ticks_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (n, distinct) in exact.items():
        assert got[k]["ticks"] == n
        assert got[k]["unique_estimate"] <= n
        assert abs(got[k]["unique_estimate"] - len(distinct)) <= 0.05 * len(distinct)


def test_price_summary_pages_cover_the_snapshot(spark, sf001):
    latest = sorted(queries.latest_prices(spark, sf001).collect(), key=lambda r: (-r["price"], r["symbol"]))
    rows = []
    for page in range(math.ceil(len(latest) / 10) + 1):
        rows += queries.price_summary_page(spark, sf001, page).collect()
    assert [r["position"] for r in rows] == list(range(1, len(latest) + 1))
    assert [r["symbol"] for r in rows] == [r["symbol"] for r in latest]


def _payloads(root):
    return pq.read_table(f"{root}/ticker_frames.parquet", columns=["frame_id", "payload"]).to_pylist()


def _strict(text):
    def no_constants(token):
        raise ValueError(token)
    try:
        obj = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_unwrap_and_select_symbols(spark, request, store):
    root = request.getfixturevalue(store)
    wanted_unwrap, wanted_select = {}, set()
    listed = {"ZARUSDT", "QOLUSDT", "MIRBTC"}
    for r in _payloads(root):
        obj = _strict(r["payload"])
        if obj is None:
            continue
        wrapped = "data" in obj
        inner = obj["data"] if wrapped else obj
        wanted_unwrap[r["frame_id"]] = (wrapped, inner)
        if isinstance(inner, dict) and isinstance(inner.get("s"), str) and inner["s"].upper() in listed:
            wanted_select.add((r["frame_id"], inner["s"]))
    got = {r["frame_id"]: (r["wrapped"], json.loads(r["payload"])) for r in queries.unwrap_frames(spark, root).collect()}
    assert set(got) == set(wanted_unwrap)
    for fid, (wrapped, inner) in wanted_unwrap.items():
        assert got[fid][0] == wrapped
        assert json.dumps(got[fid][1], sort_keys=True) == json.dumps(inner, sort_keys=True) or \
            _numbers_equal(got[fid][1], inner)
    sel = {(r["frame_id"], r["symbol"]) for r in queries.select_symbols(spark, root).collect()}
    assert sel == wanted_select
    upper = {(r["frame_id"], r["symbol"]) for r in queries.select_symbols(spark, root, "ZARUSDT, qolusdt,mirbtc").collect()}
    assert upper == sel


def _numbers_equal(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_numbers_equal(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_numbers_equal(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-15)
    return a == b


def test_run_metrics_reports_batches(spark, odd):
    m = S.run_metrics(spark, odd)
    assert m.columns == ["job", "batch_id", "input_rows", "rows_written", "rejects", "duration_ms"]
    rows = {r["job"]: r for r in m.groupBy("job").agg(F.sum("rows_written").alias("rows_written"),
                                                      F.sum("input_rows").alias("input_rows")).collect()}
    assert set(rows) == {"stream_candles", "stream_ingest", "batch_candles_1m"}
    ticks = spark.read.parquet(f"{odd}/ticks.parquet")
    for job in ("stream_candles", "batch_candles_1m"):  # the stream publishes one state per changed minute
        assert rows[job]["rows_written"] == C.candles(ticks, 1).count()
    assert rows["batch_candles_1m"]["input_rows"] == ticks.count()
    assert m.where("duration_ms < 0").count() == 0
