"""The whole live chain as one restartable job: exchange frames to messages, ticks, candles and latest prices.

Each micro-batch passes four stages, and each stage reads what the one before has stored:

1. ``topic``: accepted frames as JSON messages, and rejected frames with reasons;
2. ``ingest``: the messages decoded into ticks, and rejected ones with reasons; the ticks join the table kept by event day;
3. ``candles_1m`` and ``candles_5m``: the windows that the batch's ticks fall into, rebuilt from all their ticks;
4. ``latest_prices``: the newest tick of each symbol.

Spark repeats a batch that didn't end.  The first two stages skip what they published before, and the
others give the same result again, so a stop at any point loses and repeats nothing.  Candles
count every tick, however late it comes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import frames as FR, latest as L, messages as M
from tickwright.plans.jobs import read_current, write_version
from tickwright.plans.repair import WIDTHS, rebuild_touched, touched_minutes
from tickwright.schemas import TICKER_FRAMES
from tickwright.session import fresh_folder
from tickwright.sources.by_day import DayTable
from tickwright.sources.streams import BatchStore, file_stream
from tickwright.sources.tables import table_path
from tickwright.streaming.jobs import current_stream_candles, require_own_store, run

MERGE_ABOVE = 20  # folders of a day, each from one batch


class LiveChain:
    """The chain's tables under one folder, and what each stage does with a batch."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store.rstrip("/")
        self.topic, self.ingest = BatchStore(f"{self.store}/topic"), BatchStore(f"{self.store}/ingest")
        self.ticks = DayTable(spark, f"{self.store}/ticks")
        self.candle_tables = {width: f"{self.store}/candles_{width}m" for width in WIDTHS}
        self.latest_prices = f"{self.store}/latest_prices"

    def publish_messages(self, frames: DataFrame, batch: int) -> None:
        """The frame's number is the message's offset, so it also orders ticks of the same instant."""
        rows = FR.published_messages(frames, "messages").withColumns({"partition": F.lit(0), "offset": F.col("frame_id")})
        self.topic.publish_rows(rows, batch, {"messages": ["partition", "offset", "value"], "rejects": ["frame_id", "reason"]})

    def store_ticks(self, batch: int) -> None:
        records = self.topic.read(self.spark, "messages", batch)
        self.ingest.publish_rows(M.stored_ticks(records), batch, M.STORED_COLUMNS)
        self.ticks.append(self.ingest.read(self.spark, "ticks", batch).select(*M.STORED_COLUMNS["ticks"]), batch)

    def update_candles(self, batch: int) -> None:
        minutes = touched_minutes(self.ingest.read(self.spark, "ticks", batch))
        rebuild_touched(self.ticks, minutes, self.candle_tables, f"{self.store}/rebuilt/{batch}-{uuid.uuid4().hex}")

    def update_latest(self, batch: int) -> None:
        fresh, before = L.latest_ticks(self.ingest.read(self.spark, "ticks", batch)), read_current(self.spark, self.latest_prices)
        write_version(fresh if before is None else L.refresh_snapshot(before, fresh), self.latest_prices)

    def handle(self, frames: DataFrame, batch: int) -> None:
        """Take one micro-batch of frames through all stages."""
        self.publish_messages(frames, batch)
        self.store_ticks(batch)
        self.update_candles(batch)
        self.update_latest(batch)
        self.ticks.merge(MERGE_ABOVE)

    def candles(self) -> DataFrame:
        """The stored candles of all widths."""
        return current_stream_candles(self.spark, self.store, WIDTHS)


def live_chain_job(frames: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Run the chain over a stream of frames.  A new checkpoint needs an unused store."""
    chain = LiveChain(frames.sparkSession, store)
    require_own_store(frames.sparkSession, chain.topic, checkpoint)
    return run(frames, chain.handle, checkpoint, trigger)


def frames_to_candles(spark: SparkSession, root: str) -> DataFrame:
    """The candles that the live chain makes of the store's frames."""
    store = fresh_folder(spark, "live_chain")
    frames = file_stream(spark, table_path(root, "ticker_frames"), schema=TICKER_FRAMES)
    live_chain_job(frames, store, f"{store}-checkpoint")
    return LiveChain(spark, store).candles()
