"""Token ids of a corpus in compact binary files, in document order.

Documents are stored in blocks of about a million tokens.  In each block, ids are
replaced by their frequency rank, so frequent ones are small numbers, and each number
takes as few whole bytes as it needs.  Two bits per number say how many; they are kept
apart from the data, four to a control byte, so that a table of all control bytes decodes
a whole block at once.  A block brings its own list of ids by rank: it can be read alone,
texts are encoded only once, and new documents change no old file.

The files are Parquet, one row per block, in ascending order of the documents' keys.

A null text is encoded as an empty one.  Documents without a key come first; rows that
repeat a key all stay, in any order.  An empty table gives empty files.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwright.llm.words import IS_SPACE, TO_LOWER, offsets_and_bytes, pieces

CACHED_WORDS = 1_500_000
WORDS_PER_CALL = 100
BLOCK_TOKENS = 1 << 20
SEPARATORS = "|^~`"
MARKS = ".,;:!?"
IS_MARK, IS_PLAIN = np.zeros(256, bool), np.zeros(256, bool)
IS_MARK[list(MARKS.encode())] = True
IS_PLAIN[list((string.ascii_letters + string.digits).encode())] = True
# For each control byte, the sizes of its four numbers.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
PLACE = np.arange(4)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[PLACE <= extra[:, None]]
    quads = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[PLACE < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def simpler(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case, with a blank before a mark that ends a word, so that fewer words differ."""
    places = np.flatnonzero(IS_PLAIN[data[:-2]] & IS_MARK[data[1:-1]] & IS_SPACE[data[2:]]) + 1
    return offsets + np.searchsorted(places, offsets), np.insert(TO_LOWER[data], places, ord(" "))


class WordEncoder:
    """A tokenizer whose tokens never span white space, asked once for each distinct word."""

    def __init__(self, content: str):
        self.content = content
        self._prepare()

    def _prepare(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A character that is one token when it stands alone separates words encoded together.
        self.mark = next((c for c in SEPARATORS if len(self._ids(c)) == 1), None)
        self.mark_id = self._ids(self.mark)[0] if self.mark else None
        # Whether words may be encoded in lower case and apart from the mark behind them.
        small = string.ascii_lowercase
        self.simplifies = np.array_equal(self._ids(small.upper()), self._ids(small)) and all(
            np.array_equal(self._ids(f"a{m}"), np.append(self._ids("a"), self._ids(m))) for m in MARKS)
        self.cache: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return {"content": self.content}

    def __setstate__(self, state: dict) -> None:
        self.content = state["content"]
        self._prepare()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Encode many words in one call, told apart by a separator that none of them holds."""
        if self.mark is None:
            self.cache.update((w, self._ids(w.decode()).tobytes()) for w in words)
            return
        mark = self.mark.encode()
        self.cache.update((w, self._ids(w.decode()).tobytes()) for w in words if mark in w)
        plain, between = [w for w in words if mark not in w], b" " + mark + b" "
        for i in range(0, len(plain), WORDS_PER_CALL):
            own = plain[i:i + WORDS_PER_CALL]
            ids = np.array(self.tokenizer.encode_batch_fast([between.join(own).decode()], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(ids == self.mark_id)
            raw, starts, ends = ids.tobytes(), [0, *((cuts + 1) * 4).tolist()], [*(cuts * 4).tolist(), len(ids) * 4]
            self.cache.update(zip(own, [raw[a:b] for a, b in zip(starts, ends)], strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        offsets, data = offsets_and_bytes(texts)
        raw = data.tobytes()
        if self.simplifies and b"<|" not in raw:  # special tokens are told by their case
            offsets, data = simpler(offsets, data)
            raw = data.tobytes()
        bounds = offsets.tolist()
        cut = [raw[a:b].split() for a, b in zip(bounds, bounds[1:])]
        fresh = set(chain.from_iterable(cut)).difference(self.cache)
        if fresh:
            self._learn(list(fresh))
        return [b"".join(map(self.cache.__getitem__, words)) for words in cut]


def rank_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur, from the most to the least frequent, and each token's place among them."""
    seen = np.bincount(ids)
    order = np.argsort(-seen, kind="stable")[:np.count_nonzero(seen)]
    rank = np.zeros(len(seen), np.uint32)
    rank[order] = np.arange(len(order))
    return order, rank[ids]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode the documents and write them to a new folder in ascending key order."""
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = documents.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))
    end = np.uint32(end_id).tobytes()
    names = ["shard", "before", "n_tokens", "keys", "sizes", "by_rank", "control", "data"]

    def block(shard: int, before: int, keys: list[pa.Array], encoded: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(encoded), "<u4")
        by_rank, ranks = rank_ids(ids)
        ends = pa.array([0, len(encoded)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([before]), pa.array([len(ids)]),
             pa.ListArray.from_arrays(ends, pa.concat_arrays(keys)),
             pa.ListArray.from_arrays(ends, pa.array([len(x) // 4 for x in encoded], pa.int32())),
             pa.array([by_rank.tolist()], pa.list_(pa.int32())), *(pa.array([x], pa.binary()) for x in pack(ranks))],
            names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, waiting, shard = 0, 0, TaskContext.get().partitionId()
        keys, encoded = [], []
        for piece in pieces(batches, text):
            own = [ids + end for ids in encoder.value.encode(piece.column(text))]
            keys.append(piece.column(key))
            encoded += own
            waiting += sum(map(len, own)) // 4
            if waiting >= BLOCK_TOKENS:
                yield block(shard, before, keys, encoded)
                before, waiting, keys, encoded = before + waiting, 0, [], []
        if encoded:
            yield block(shard, before, keys, encoded)

    kind = documents.schema[key].dataType.simpleString()
    (documents.select(key, text).repartitionByRange(F.col(key).asc_nulls_first())
     .sortWithinPartitions(F.col(key).asc_nulls_first())
     .mapInArrow(run, f"shard int, before long, n_tokens long, keys array<{kind}>, sizes array<int>, "
                      "by_rank array<int>, control binary, data binary")
     .write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Per document: its key, where it starts in the whole sequence, its length and a checksum of its ids."""
    blocks = spark.read.parquet(folder)
    # One row per written partition, so few enough for the driver.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens")).orderBy("shard").collect()
    starts = dict(zip((r[0] for r in totals), np.cumsum([0, *(r[1] for r in totals)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                shard, before, count, control, data = (
                    row.column(c)[0].as_py() for c in ("shard", "before", "n_tokens", "control", "data"))
                by_rank = row.column("by_rank").flatten().to_numpy().astype("<u4")
                ids = by_rank[unpack(control, data, count)].tobytes()
                sizes = row.column("sizes").flatten().to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                begins = ends - sizes
                checks = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row.column("keys").flatten(), pa.array(begins + (starts[shard] + before)),
                     pa.array(sizes.astype(np.int64)), pa.array(checks, pa.int64())],
                    [key, "start", "n_tokens", "ids_crc32"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long")
