"""Remove lines that many documents share, such as menus and notices, from all but one of them.

A line's key is the line without white space at its ends and with A to Z in lower case.
Keys of at least ``min_length`` characters that at least ``min_documents`` documents hold
lose all their lines, except in the document with the largest key.

Lines travel as 128-bit hashes, never as text.  Each hash range is sorted by hash, then by
document from the largest key down, then by line.  A task reads its range as a stream: of each
hash the first document met keeps its lines, and the others lose theirs once enough
documents are counted.  Each document gets back a compressed bitmap of the lines that it keeps.

A line found everywhere doesn't crowd one range: where a task's share of the input already
holds it in enough documents, only the largest of them still competes, and the others are known
to lose it.

A null text is empty, which is one empty line.  Rows without a key are left whole and count as
nobody's line.  Rows that repeat a key count as one document, and each keeps or loses its own lines.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.words import pieces

TASK_BYTES = 12 << 20
HASH_BYTES = 16
# How a line stands after its own task: it competes alone, or for a task's share with enough
# documents to settle the matter, or it is known to be dropped.
ALONE, FOR_MANY, DROPPED = 0, 1, 2
LINES = "hash_a long, hash_b long, doc long, place long, standing int"
NAMES = ["hash_a", "hash_b", "doc", "place", "standing"]


def line_hashes(text: bytes, min_length: int) -> tuple[list[int], list[bytes]]:
    """Numbers and hashes of the lines whose keys are long enough."""
    numbers, hashes = [], []
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip().lower()  # for bytes, these know ASCII only
        # A character takes up to four bytes.
        if len(key) >= min_length and (len(key) >= 4 * min_length or len(key.decode("utf-8", "replace")) >= min_length):
            numbers.append(number)
            hashes.append(hashlib.blake2b(key, digest_size=HASH_BYTES).digest())
    return numbers, hashes


def groups(*keys: np.ndarray) -> np.ndarray:
    """The group number of each row, where sorted rows of equal keys form a group."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def documents_per_group(group: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """How many different documents each group has; a group's rows are sorted by document."""
    return np.bincount(group, weights=np.diff(groups(group, docs), prepend=-1)).astype(np.int64)


def lines_to_compare(documents: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    """The long lines of each document (doc, text), with what their task alone can tell about them.

    ``place`` holds the text's checksum and the line's number, which tells rows of one key apart.
    """

    def compare(piece: pa.RecordBatch) -> pa.RecordBatch:
        docs, places, hashes = [], [], []
        for doc, text in zip(piece.column("doc").to_pylist(), piece.column("text").to_pylist()):
            raw = (text or "").encode()
            numbers, own = line_hashes(raw, min_length)
            docs.append(np.full(len(own), doc, np.int64))
            places.append(np.array(numbers, np.int64) | np.int64(zlib.crc32(raw) & 0x7FFFFFFF) << 32)
            hashes += own
        a, b = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
        docs, places = np.concatenate(docs), np.concatenate(places)
        order = np.lexsort((places, -docs, b, a))
        a, b, docs, places = a[order], b[order], docs[order], places[order]
        group = groups(a, b)
        standing = np.full(len(a), ALONE)
        if len(a):
            first = np.flatnonzero(np.diff(group, prepend=-1))
            many = documents_per_group(group, docs)[group] >= min_documents
            standing = np.where(many, np.where(docs == docs[first][group], FOR_MANY, DROPPED), ALONE)
            # Known ones need no company; their place spreads them over the ranges.
            a = np.where(standing == DROPPED, places * np.int64(0x5851F42D4C957F2D) ^ docs << 40, a)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, docs, places)]
                                          + [pa.array(standing.astype(np.int32))], NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=TASK_BYTES):
            yield compare(piece)

    return documents.where(F.col("doc").isNotNull()).mapInArrow(run, LINES)


def dropped_lines(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Read a range of sorted lines as a stream and return those to drop (doc, place).

    Of the hash that a batch ends with, only what later rows need is kept for the next batch.
    """
    left = None
    for batch in batches:
        table = [batch.column(c).to_numpy() for c in range(5)]
        known = table[4] == DROPPED
        out = [(table[2][known], table[3][known])]
        rows = [column[~known] for column in table]
        if left is not None:
            rows = [np.concatenate(pair) for pair in zip(left, rows)]
        if len(rows[0]):
            a, b, docs, places, standing = rows
            group = groups(a, b)
            first = np.flatnonzero(np.diff(group, prepend=-1))
            lead = docs == docs[first][group]
            many = (documents_per_group(group, docs) >= min_documents) | np.logical_or.reduceat(standing == FOR_MANY, first)
            drop = many[group] & ~lead
            out.append((docs[drop], places[drop]))
            last = slice(first[-1], None)
            if many[-1]:
                # The matter is settled: later rows only need to know whose lines stay.
                left = [column[last][:1].copy() for column in rows]
                left[4][:] = FOR_MANY
            else:
                left = [column[last] for column in rows]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*out)], ["doc", "place"])


def keep_bitmaps(documents: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """For each document (doc, text) that loses lines, one bit per line up to the last lost one (doc, print, keep).

    A set bit is a line that stays, as do all lines behind the last bit.  The bits are packed and
    compressed.  ``print`` is the text's checksum.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = lines_to_compare(documents, min_length, min_documents)
    # Hashes are uniform, so equal ranges of them hold equal shares of the lines.
    own_range = F.shiftright(F.shiftrightunsigned("hash_a", 33) * F.lit(ranges), 31).cast("int")
    ordered = (lines.repartitionById(ranges, own_range)
               .sortWithinPartitions("hash_a", "hash_b", F.desc("doc"), "place"))
    dropped = ordered.mapInArrow(lambda batches: dropped_lines(batches, min_documents), "doc long, place long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for numbers in batch.column("lines"):
                own = numbers.values.to_numpy()
                keep = np.ones(int(own.max()) // 8 * 8 + 8, np.uint8)  # whole bytes
                keep[own] = 0
                packed.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], ["doc", "print", "keep"])

    number = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    return (dropped.groupBy("doc", F.shiftright("place", 32).alias("print"))
            .agg(F.collect_list(number).alias("lines")).mapInArrow(pack, "doc long, print long, keep binary"))


def without_lines(text: str, keep: bytes | None) -> tuple[int, int, str]:
    """Number of lines, how many of them a bitmap drops, and the text without those."""
    if keep is None:
        return text.count("\n") + 1, 0, text
    lines = text.split("\n")
    bits = np.ones(len(lines), bool)
    marked = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].astype(bool)
    bits[:len(marked)] = marked
    return len(lines), int(len(lines) - bits.sum()), "\n".join([line for line, stays in zip(lines, bits.tolist()) if stays])


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 20,
                        min_documents: int = 3) -> DataFrame:
    """Each document's text without the lines that many documents share.

    Returns the key, ``n_lines`` (before dropping), ``n_dropped`` and the ``kept`` text.
    """
    named = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [without_lines(t or "", keep)
                     for t, keep in zip(piece.column("text").to_pylist(), piece.column("keep").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc"), pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array([n for _, n, _ in found], pa.int64()), pa.array([kept for _, _, kept in found], pa.string())],
                [key, "n_lines", "n_dropped", "kept"])

    print_ = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).bitwiseAND(F.lit(0x7FFFFFFF))
    return (named.withColumn("print", print_).join(keep_bitmaps(named, min_length, min_documents), ["doc", "print"], "left")
            .select("doc", "text", "keep").mapInArrow(run, f"`{key}` long, n_lines long, n_dropped long, kept string"))
