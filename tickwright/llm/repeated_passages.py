"""Remove passages that an earlier document already has.

A passage is a run of 13 words.  Each document is cut into blocks of 7 words that do not
overlap, and every run of 7 words of all documents is looked up among the blocks: two
documents that share 13 words share at least one block of either.  Where a block is met
again, the runs of 13 words around it are compared, which extends the meeting to the
longest exact repeat.  Words that such a repeat covers go, except from the document with the
smallest key.

Both steps bring equal runs together in the same way.  A task packs the runs' hashes for each
hash range into one row, so a run costs 8 bytes of shuffle in the first step.  Of a run that
several of the task's documents hold, only the first document's goes on; the others are known
to repeat it.  A passage found everywhere thus reaches one place once per task, not once per
document.

A null text has no words.  Rows without a key are left whole and count as nobody's source.
Keys are taken as unique.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.words import Words, mix, pieces
from tickwright.session import fresh_folder

PASSAGE_WORDS = 13
BLOCK_WORDS = 7  # two blocks less a word, so that a passage always holds a whole block
TASK_BYTES = 12 << 20
RANGE_BYTES = 48 << 20  # of text whose runs a hash range holds; they take about twice that in memory
ALIGNED = np.uint32(1 << 31)  # marks the runs that are blocks; the other bits hold a word's number

PACKED = "bucket int, known boolean, docs binary, first binary, prints binary, places binary"
NAMES = ["bucket", "known", "docs", "first", "prints", "places"]


def _row(bucket: int, known: bool, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([known]),
                                       *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], NAMES)


def _near(places: np.ndarray, hits: pa.Array, words: Words) -> np.ndarray:
    """Which passages, by their first word, hold a run of BLOCK_WORDS that was met again."""
    counts = hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    hit = hits.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)
    seen = np.zeros(int(words.first[-1]) + 1, np.int64)
    seen[hit + 1] = 1
    seen = np.cumsum(seen)
    return seen[places + PASSAGE_WORDS - BLOCK_WORDS + 1] > seen[places]


def pack_runs(documents: DataFrame, width: int, buckets: int, exact: bool) -> DataFrame:
    """Runs of ``width`` words, packed by hash range; only those near ``hits`` if the documents have that column."""

    def block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        docs = batch.column("doc").to_numpy()
        words = Words(batch.column("text"))
        places, keys = words.windows(words.hashes(), width)
        if exact:
            near = _near(places, batch.column("hits"), words)
            places, keys = places[near], keys[near]
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        owner = words.text_of_word()[places]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        leads = owner == np.repeat(owner[starts], sizes)
        # In the first step all that share a run are of interest, in the second all but the first.
        known = ~leads if exact else np.repeat(np.logical_or.reduceat(~leads, starts), sizes)
        is_block = (places - words.first[owner]) % BLOCK_WORDS == 0
        marks = np.where(np.repeat(np.logical_or.reduceat(is_block, starts), sizes), ALIGNED, np.uint32(0))
        first, places = words.first[:-1].astype("<u4"), places.astype("<u4")
        if known.any():
            own = np.unique(owner[known])
            yield _row(zlib.crc32(docs[:1].tobytes()) % buckets, True, docs[own], first[own],
                       np.zeros(0, "<u4"), places[known])
        keys, places, owner = keys[leads], (places | marks)[leads], owner[leads]
        bounds = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
        prints = keys if exact else keys.astype("<u4")
        for bucket in np.flatnonzero(np.diff(bounds)).tolist():
            part = slice(bounds[bucket], bounds[bucket + 1])
            own = np.unique(owner[part])
            yield _row(bucket, False, docs[own], first[own], prints[part], places[part])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=TASK_BYTES):
            piece = piece.filter(piece.column("doc").is_valid())
            if piece.num_rows:
                yield from block(piece.take(pa.array(np.argsort(piece.column("doc").to_numpy(), kind="stable"))))

    return documents.mapInArrow(run, PACKED)


def meet(packed: DataFrame, buckets: int, exact: bool) -> DataFrame:
    """Documents with the first words of their runs that others share (doc, hits).

    Exact runs count for all documents but the smallest key's; others for every document, if one
    of them has the run as a block.  What each hash range finds is packed once more, by the
    documents' own hashes, on its way to one row per document.
    """

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Document and place within it of each packed run."""
        docs, first = np.frombuffer(row["docs"], "<i8"), np.frombuffer(row["first"], "<u4")
        places = np.frombuffer(row["places"], "<u4") & ~ALIGNED
        own = np.searchsorted(first, places, side="right") - 1
        return docs[own], (places - first[own]).astype(np.int32)

    def group(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        found = [unpack(r) for r in rows if r["known"]]
        rows = [r for r in rows if not r["known"]]
        if rows:
            docs, places = (np.concatenate(side) for side in zip(*map(unpack, rows)))
            prints = np.concatenate([np.frombuffer(r["prints"], "<u8" if exact else "<u4") for r in rows])
            blocks = np.concatenate([np.frombuffer(r["places"], "<u4") >= ALIGNED for r in rows])
            order = np.argsort(prints, kind="stable")
            prints, docs, places = prints[order], docs[order], places[order]
            starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
            sizes = np.diff(np.append(starts, len(prints)))
            least = np.minimum.reduceat(docs, starts)
            if exact:
                shared = docs > np.repeat(least, sizes)
            else:
                shared = np.repeat((np.maximum.reduceat(docs, starts) > least)
                                   & np.logical_or.reduceat(blocks[order], starts), sizes)
            found.append((docs[shared], places[shared]))
        docs, places = (np.concatenate(side) for side in zip(*found))
        part = (mix(docs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(bounds)).tolist()
        cut = [order[bounds[i]:bounds[i + 1]] for i in filled]
        return pa.table({"part": pa.array(filled, pa.int32()), "docs": pa.array([docs[o].tobytes() for o in cut], pa.binary()),
                         "places": pa.array([places[o].tobytes() for o in cut], pa.binary())})

    def gather(rows: pa.Table) -> pa.Table:
        docs = np.frombuffer(b"".join(rows["docs"].to_pylist()), "<i8")
        places = np.frombuffer(b"".join(rows["places"].to_pylist()), "<i4")
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order]
        starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        hits = pa.ListArray.from_arrays(pa.array(np.append(starts, len(docs)), pa.int32()), pa.array(places))
        return pa.table({"doc": docs[starts], "hits": hits})

    return (packed.groupBy("bucket").applyInArrow(group, "part int, docs binary, places binary")
            .groupBy("part").applyInArrow(gather, "doc long, hits array<int>"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """For each document (doc, text), the first words of passages that a smaller key's document has."""
    spark = documents.sparkSession
    # As many ranges as the texts' size asks for, so that a task's memory doesn't grow with the corpus.
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    folder = fresh_folder(spark, "met-blocks")
    meet(pack_runs(documents, BLOCK_WORDS, buckets, exact=False), buckets, exact=False).write.parquet(folder)
    return meet(pack_runs(documents.join(spark.read.parquet(folder), "doc"), PASSAGE_WORDS, buckets, exact=True),
                buckets, exact=True)


def without_repeats(text: bytes, passages: np.ndarray) -> tuple[int, list[bytes]]:
    """Number of words, and the words that no listed passage covers."""
    words = text.split()
    if not len(passages):
        return len(words), words
    change = np.zeros(len(words) + 1, np.int64)
    change[np.unique(passages)] += 1
    np.add.at(change, np.unique(passages) + PASSAGE_WORDS, -1)
    return len(words), [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's text without repeated passages, words joined by single blanks.

    Returns the key, ``n_words``, ``n_removed`` and the ``kept`` text.
    """
    named = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [without_repeats((t or "").encode(), np.array(hits or [], np.int64))
                     for t, hits in zip(piece.column("text").to_pylist(), piece.column("hits").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([n - len(kept) for n, kept in found], pa.int64()),
                 pa.array([b" ".join(kept).decode() for _, kept in found], pa.string())],
                [key, "n_words", "n_removed", "kept"])

    return (named.join(repeated_passages(named), "doc", "left")
            .mapInArrow(run, f"`{key}` long, n_words long, n_removed long, kept string"))
