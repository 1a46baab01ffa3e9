"""Feed decoding against plain-Python statements of the rules, on the stored
frames and topic records of two stores and on hand-made frames."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.feed_rules import frame_outcome, message_outcome
from tickwright import queries
from tickwright.operators import frames as FR, messages as M

STORES = ["sf001", "odd"]


def _frames(root):
    t = pq.read_table(f"{root}/ticker_frames.parquet").to_pylist()
    out = {}
    for r in t:
        ms = int(r["received_at"].timestamp() * 1000) if r["received_at"].tzinfo else \
            int(r["received_at"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        out[r["frame_id"]] = frame_outcome(r["payload"], ms)
    return out


@pytest.mark.parametrize("store", STORES)
def test_frame_rejects_match_rules(spark, request, store):
    root = request.getfixturevalue(store)
    want = {fid: o[1] for fid, o in _frames(root).items() if o[0] == "reject"}
    got = {r["frame_id"]: r["reason"] for r in queries.frame_rejects(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("store", STORES)
def test_normalize_frames_match_rules(spark, request, store):
    root = request.getfixturevalue(store)
    want = {fid: o[1] for fid, o in _frames(root).items() if o[0] == "accept"}
    got = {r["frame_id"]: r.asDict() for r in queries.normalize_frames(spark, root).collect()}
    assert set(got) == set(want)
    for fid, w in want.items():
        g = got[fid]
        for k in ("symbol", "timestamp", "event_time", "trades"):
            assert g[k] == w[k], (fid, k, g[k], w[k])
        for k in ("price", "volume", "high", "low", "open"):
            assert g[k] == pytest.approx(w[k], rel=1e-12), (fid, k)


@pytest.mark.parametrize("store", STORES)
def test_ingest_messages_match_rules(spark, request, store):
    root = request.getfixturevalue(store)
    rows = pq.read_table(f"{root}/topic_records.parquet").to_pylist()
    outcomes = {(r["partition"], r["offset"]): message_outcome(r["value"]) for r in rows}
    got_ok = {(r["partition"], r["offset"]): (r["symbol"], r["price"], r["timestamp"], r["event_time"], r["volume"])
              for r in queries.ingest_messages(spark, root).collect()}
    got_bad = {(r["partition"], r["offset"]): r["reason"] for r in queries.message_rejects(spark, root).collect()}
    assert got_bad == {k: o[1] for k, o in outcomes.items() if o[0] == "reject"}
    assert got_ok == {k: o[1] for k, o in outcomes.items() if o[0] == "accept"}


def test_reject_summary_counts_both_sources(spark, sf001):
    summary = {(r["source"], r["reason"]): r["rejects"] for r in queries.reject_summary(spark, sf001).collect()}
    frames = queries.frame_rejects(spark, sf001).count()
    messages = queries.message_rejects(spark, sf001).count()
    assert sum(v for (s, _), v in summary.items() if s == "frames") == frames
    assert sum(v for (s, _), v in summary.items() if s == "messages") == messages


# Made-up frames for the test, one per rule.
CASES = [
    ('{"data":{"s":"AAA","c":"1.5","E":1704103200000,"v":"2","h":"3","l":"1","o":"2","n":7}}',
     ("accept", "2024-01-01T10:00:00", 1.5, 7)),
    ('{"s":"AAA","c":1.5,"E":1704103200123}', ("accept", "2024-01-01T10:00:00.123000", 1.5, 0)),
    ('{"s":"AAA","e":"x","E":1704103200000,"C":9}', ("accept", "2024-01-01T10:00:00", 0.0, 0)),
    ('{"s":"AAA","c":"1","E":0}', ("accept", "2024-01-01T09:00:00", 1.0, 0)),
    ('{"s":"AAA","c":"1","E":1704103200000,"n":null}', ("accept", "2024-01-01T10:00:00", 1.0, None)),
    ('{"s":"","c":"1"}', ("skip",)),
    ('{"c":"1"}', ("skip",)),
    ('{"s":"AAA","c":null}', ("reject", "null_number")),
    ('{"s":"AAA","c":"abc"}', ("reject", "bad_number")),
    ('{"s":"AAA","h":"NaN"}', ("reject", "bad_number")),
    ('{"s":"AAA","c":"1","E":"1704103200000"}', ("reject", "bad_time")),
    ('{"data":null,"s":"AAA","c":"1"}', ("reject", "null_payload")),
    ('{bad', ("reject", "invalid_json")),
    ('[1, 2]', ("reject", "invalid_json")),
    ('{"s":"AAA","c":"1"} junk', ("reject", "invalid_json")),
    ('{"s":"AAA","c":"1"}{"s":"BBB","c":"1"}', ("reject", "invalid_json")),
    ('{"s":"AAA","c":"1"},{"s":"BBB","c":"1"}', ("reject", "invalid_json")),
    ("{'s':'AAA','c':'1'}", ("reject", "invalid_json")),
    ('{"s":"AAA","c":"1","c":"2","E":1704103200000}', ("accept", "2024-01-01T10:00:00", 2.0, 0)),
    ('{"s":"AAA","c":true}', ("reject", "bad_number")),
    ('{"s":"AAA","c":"1.5d"}', ("reject", "bad_number")),
    ('{"s":"AAA","c":"0x1p3"}', ("reject", "bad_number")),
]


def test_hand_made_frames(spark):
    received = dt.datetime(2024, 1, 1, 9, 0, 0)
    df = spark.createDataFrame([(i, received, p) for i, (p, _) in enumerate(CASES)],
                               "frame_id bigint, received_at timestamp, payload string")
    c = {r["frame_id"]: r for r in FR.classify_frames(df).collect()}
    for i, (_, want) in enumerate(CASES):
        row = c[i]
        if want[0] == "accept":
            assert row["reason"] is None, (i, row["reason"])
            assert (row["event_time"], row["price"], row["trades"]) == want[1:], i
        elif want[0] == "skip":
            assert row["reason"] == "skipped", i
        else:
            assert row["reason"] == want[1], (i, row["reason"])


def test_replay_frames_rounds_and_limits(spark):
    received = dt.datetime(2024, 1, 1, 9, 0, 0)
    payloads = ['{"s":"AAA","c":0.000000005,"E":1704103200000}',
                '{"s":"AAA","c":1e12,"E":1704103200000}',
                '{"s":"ABCDEFGHIJKLMNOPQRSTU","c":1,"E":1704103200000}',
                '{"s":"AAA","E":1704103200000}']
    df = spark.createDataFrame([(i, received, p) for i, p in enumerate(payloads)],
                               "frame_id bigint, received_at timestamp, payload string")
    rows = FR.classify_as_ticks(df)
    got = {r["frame_id"]: r for r in rows.where("reason is null").collect()}
    assert got[0]["price"] == Decimal("0.00000001")
    assert got[3]["price"] == Decimal("0E-8") and got[3]["volume"] == Decimal("0E-8")
    assert {r["frame_id"]: r["reason"] for r in rows.where("reason is not null").collect()} == {1: "bad_number", 2: "symbol_too_long"}


# Made-up messages for the test: the fields that differ from a good one, or a whole text.
MESSAGES = [
    {}, {"price": "1.5"}, {"timestamp": "1704103200000"}, {"timestamp": 1.5}, {"price": True}, {"volume": "2"},
    {"price": Decimal("123456789012.123456785")}, {"event_time": "20240101T100000"}, {"event_time": "2024-01-01T10"},
    {"event_time": "2024-01-01T10:00:00,25"}, {"event_time": "2024-01-01"}, {"event_time": "20240101"},
    {"event_time": "2024-01-01 10:00+0230"}, {"event_time": "2024-01-01T10:00:00-05"}, {"event_time": "soon"},
    *({"event_time": text} for text in (
        " 2024-01-01 ", "2024-01-01 ", "2024-W01-1", "2024W017", "2024-W09", "2024-W53-1", "2020-W53-7", "2024-W01-8", "2024-W00-1",
        "2024-001", "2024-366", "2023-366", "2024061", "2024-W09-7T10:00:00Z", "2024-061T10:00", "2024-0610", "2021-W01-1")),
    {"event_time": "2024-13-01"}, {"event_time": 20240101}, {"volume": None}, {"symbol": "A" * 21},
    "{good} junk", "{good}{good}", "{good},{good}", "{'symbol':'A'}", "[{good}]", '{"symbol":',
]


def test_hand_made_messages(spark):
    def text(change):
        if isinstance(change, str):
            return change.replace("{good}", text({}))
        fields = {"symbol": "AAA", "price": 1.25, "timestamp": 1704103200000, "event_time": "2024-01-01T10:00:00",
                  "volume": 3} | change
        return "{" + ",".join(f'"{k}":{v if isinstance(v, Decimal) else json.dumps(v)}' for k, v in fields.items()) + "}"

    values = [text(m).encode() for m in MESSAGES]
    df = spark.createDataFrame([(0, i, bytearray(v)) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = {r["offset"]: ("reject", r["reason"]) if r["reason"] else
           ("accept", (r["symbol"], r["price"], r["timestamp"], r["event_time"], r["volume"]))
           for r in M.classify_messages(df).collect()}
    for i, value in enumerate(values):
        assert got[i] == message_outcome(value), value


def test_tick_ids_are_unique_and_rise_with_the_offset(spark):
    rows = [(p, o, "AAA", Decimal(1), 0, dt.datetime(2024, 1, 1), None) for p in range(3) for o in range(50)]
    df = spark.createDataFrame(rows, "partition int, offset long, symbol string, price decimal(20,8), timestamp long, "
                                     "event_time timestamp, volume decimal(20,8)")
    ids = {(r["offset"], r["partition"]): r["id"] for r in M.stamp_ticks(df).collect()}
    assert len(set(ids.values())) == 150 and [ids[k] for k in sorted(ids)] == sorted(ids.values())
