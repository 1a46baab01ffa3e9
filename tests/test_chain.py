"""The live chain against candles over the replayed frames, with stops after and between its stages."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwright import queries
from tickwright.operators import candles as C, frames as FR, latest as L
from tickwright.plans.jobs import read_current
from tickwright.sources.streams import file_stream
from tickwright.streaming.chain import LiveChain, frames_to_candles, live_chain_job


def _rows(df):
    return sorted(map(str, df.collect()))


def _expected(frames):
    ticks = FR.classify_as_ticks(frames).where("reason is null").withColumnRenamed("frame_id", "id")
    return ticks, C.multi_width_candles(ticks, [1, 5])


STAGES = ["publish_messages", "store_ticks", "update_candles", "update_latest"]


def test_stops_in_every_stage_change_nothing(spark, odd, monkeypatch):
    """In each micro-batch another stage fails once, before or after its work."""
    scratch = tempfile.mkdtemp(prefix="chain-test-")
    frames = spark.read.parquet(f"{odd}/ticker_frames.parquet")
    part = F.ntile(len(STAGES)).over(Window.orderBy("frame_id"))
    frames.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{scratch}/landed")
    failed = set()

    def failing(name, work):
        def stage(self, *args):
            batch = args[-1]
            if batch == STAGES.index(name) and (name, "before") not in failed:
                failed.add((name, "before"))
                raise RuntimeError("a failure made for the test")
            work(self, *args)
            if batch == STAGES.index(name) and (name, "after") not in failed:
                failed.add((name, "after"))
                raise RuntimeError("a failure made for the test")
        return stage

    for name in STAGES:
        monkeypatch.setattr(LiveChain, name, failing(name, getattr(LiveChain, name)))

    def job():
        stream = file_stream(spark, f"{scratch}/landed/*", 1, schema=frames.schema)
        live_chain_job(stream, f"{scratch}/store", f"{scratch}/checkpoint")

    for _ in range(2 * len(STAGES)):
        with pytest.raises(Exception, match="made for the test"):
            job()
    job()
    chain = LiveChain(spark, f"{scratch}/store")
    ticks, candles = _expected(frames)
    assert chain.ticks.last_batch == len(STAGES) - 1
    assert chain.ticks.read().count() == ticks.count()
    assert _rows(chain.candles()) == _rows(candles.select(*chain.candles().columns))
    latest = read_current(spark, chain.latest_prices).select("symbol", "price", "event_time")
    assert _rows(latest) == _rows(L.latest_ticks(ticks).select("symbol", "price", "event_time"))
    rejects = chain.topic.read(spark, "rejects").select("frame_id", "reason")
    assert _rows(rejects) == _rows(FR.frame_rejects(frames))


def test_query_equals_candles_over_replayed_frames(spark, odd):
    got = frames_to_candles(spark, odd)
    ticks = queries.replay_frames_to_ticks(spark, odd).withColumnRenamed("frame_id", "id")
    assert _rows(got) == _rows(C.multi_width_candles(ticks, [1, 5]).select(*got.columns))
