"""Words of many texts at once, as numpy arrays over one byte buffer.

Python tasks receive Arrow batches.  ``pieces`` cuts them so that a task's
memory stays bounded whatever the texts' lengths, and ``Words`` finds and hashes
the words of a piece without a Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
LANES = 8  # words of more than 8 * LANES bytes are hashed one by one

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A"):ord("Z") + 1] += 32
KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most max_bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(offsets_and_bytes(batch.column(column))[0])
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each starts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return at - at[0], raw


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of an Arrow array of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text i are
    those numbered from ``first[i]`` up to ``first[i + 1]``.  ``gaps`` says which bytes part words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, gaps: np.ndarray = IS_SPACE):
        self.offsets, raw = offsets_and_bytes(texts)
        size = len(raw)
        self.data = np.zeros(size + 8, np.uint8)
        self.data[:size] = TO_LOWER[raw] if lower else raw
        solid = ~gaps[raw]
        cut = np.zeros(size + 1, bool)  # a text's end also ends its last word
        cut[self.offsets] = True
        opens = solid.copy()
        opens[1:] &= ~solid[:-1] | cut[1:size]
        closes = solid.copy()
        closes[:-1] &= ~solid[1:] | cut[1:size]
        self.solid = solid
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, the same in every task and run."""
        lanes = np.ndarray(len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,))
        length = self.end - self.start
        out = mix(length.astype(np.uint64) ^ (lanes[self.start] & KEEP_BYTES[np.minimum(length, 8)]))
        live = np.flatnonzero(length > 8)
        for lane in range(1, LANES):
            if not len(live):
                return out
            left = length[live] - 8 * lane
            value = lanes[self.start[live] + 8 * lane] & KEEP_BYTES[np.minimum(left, 8)]
            out[live] = mix(out[live] + value * np.uint64(0x9E3779B97F4A7C15) + np.uint64(lane))
            live = live[left > 8]
        for i in live:
            word = self.data[self.start[i]:self.end[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return out

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words within one text."""
        at = np.arange(max(0, len(hashes) - width + 1))
        total = np.zeros(len(at), np.uint64)
        for j in range(width):
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * j + 1) ** 3 | 1) % 2**64)
            total += hashes[j:j + len(at)] * factor
        inside = at + width <= np.repeat(self.first[1:], self.count)[:len(at)]
        return at[inside], mix(total[inside])


def sums_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set from each offset up to the next."""
    bounds = offsets.tolist()
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64)
