"""Byte-pair encoding and decoding in batches.

Texts are cut where no token can span, each distinct piece is encoded once, and the
merge rounds run over the symbols of many words in one flat array: every round looks
up the ranks of all neighbouring pairs by binary search and merges each word's
lowest-ranking pair.

A null text is encoded as an empty one.  Texts of any length are handled whole.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tickwright.llm.words import pieces

SPACE = r"\p{White_Space}"
# How byte-level vocabularies split a text before merging: contractions, letters, digits, other
# characters, each with one space before, and white space that none of these takes.
PARTS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                      rf"|{SPACE}+(?!\P{{White_Space}})|{SPACE}+")
# White space on both sides of a blank, where splitting at the blank would tear a token apart.
WIDE_GAP = regex.compile(rf"{SPACE} (?:{SPACE}|\Z)")
CHUNK = regex.compile(rf"{SPACE}*\P{{White_Space}}+|{SPACE}+")
CACHED_CHUNKS = 400_000
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for code points from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary with its merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.special = special
        self.first_ids = np.array([vocabulary[c] for c in letters], np.int64)
        self.size = max([*vocabulary.values(), *special.values()]) + 1
        left, right, merged = (np.array([vocabulary[x] for x in side], np.int64) for side in
                               ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.ranks, self.merged = keys[order], order, merged[order]
        self.spelled = [b""] * self.size
        for token, i in vocabulary.items():
            self.spelled[i] = bytes(byte_of[c] for c in token)
        for token, i in special.items():
            self.spelled[i] = token.encode()
        self.special_pattern = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.cache: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read a byte-level BPE file of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        return cls(content["model"]["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]})

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def _look_up(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position among the sorted pairs, and merge rank, or NONE for a pair that never merges."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return at, np.where((self.pair_keys[at] == keys) & joined, self.ranks[at], NONE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian 32-bit integers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_owners = [], []
        # For each symbol, where the pair that it forms with the next one stands among the known pairs.
        at, rank = self._look_up(symbols[:-1], symbols[1:], owner[:-1] == owner[1:])
        at, rank = np.append(at, 0), np.append(rank, NONE)
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            going = lowest != NONE
            done_symbols.append(symbols[~going])
            done_owners.append(owner[~going])
            chosen = np.flatnonzero((rank == lowest) & going)
            # Of overlapping pairs (a, a), (a, a) only every other one merges, from the left.
            fresh = np.ones(len(chosen), bool)
            fresh[1:] = np.diff(chosen) != 1
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = self.merged[at[chosen]]
            going[chosen + 1] = False
            # Only pairs with a merged symbol change; its place shifts as merged and finished ones go.
            chosen = np.cumsum(going)[chosen] - 1
            symbols, owner, at, rank = symbols[going], owner[going], at[going], rank[going]
            touched = np.zeros(len(owner), bool)
            touched[chosen] = True
            touched[np.maximum(chosen - 1, 0)] = True
            changed = np.flatnonzero(touched)
            after = np.minimum(changed + 1, len(owner) - 1)
            same_word = (owner[changed] == owner[after]) & (after > changed)
            at[changed], rank[changed] = self._look_up(symbols[changed], symbols[after], same_word)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owners)
        ids = symbols[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        starts = [0, *ends[:-1].tolist()]
        return [ids[a:b] for a, b in zip(starts, ends.tolist())]

    def _cut(self, chunk: str) -> list[str]:
        """The special tokens and words of a chunk; most are letters with at most one mark behind."""
        if chunk[chunk[0] == " ":].isalpha():
            return [chunk]
        if chunk[-1] in ".,!?" and chunk[chunk[0] == " ":-1].isalpha():
            return [chunk[:-1], chunk[-1]]
        parts, start = [], 0
        for found in self.special_pattern.finditer(chunk) if self.special_pattern else ():
            parts += [*PARTS.findall(chunk[start:found.start()]), found[0]]
            start = found.end()
        return parts + PARTS.findall(chunk[start:])

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks and remember them."""
        parts = [self._cut(chunk) for chunk in chunks]
        known = {name: np.uint32(i).tobytes() for name, i in self.special.items()}
        words = list(set(chain.from_iterable(parts)).difference(known))
        if words:
            known.update(zip(words, self.merge_words([w.encode() for w in words])))
        self.cache.update(zip(chunks, [b"".join([known[p] for p in own]) for own in parts]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        cut = []
        for text in texts:
            if not text:
                cut.append([])
            elif WIDE_GAP.search(text):
                cut.append(CHUNK.findall(text))
            else:
                # Each blank belongs to the word behind it.
                cut.append(text.replace(" ", "\0 ").split("\0") if "\0" not in text else CHUNK.findall(text))
        self.cache[""] = b""
        fresh = set(chain.from_iterable(cut)).difference(self.cache)
        if fresh:
            self._learn(list(fresh))
        return [b"".join(map(self.cache.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The documents with their texts' token ids as an array in column ``ids``, which replaces any of that name."""
    pairs = documents.sparkSession.sparkContext.broadcast(BytePairs.from_file(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            encoded = pairs.value.encode(piece.column(text).to_pylist())
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            flat = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            keep = [i for i, name in enumerate(piece.schema.names) if name != ids]
            yield pa.RecordBatch.from_arrays([*(piece.column(i) for i in keep), column],
                                             [*(piece.schema.names[i] for i in keep), ids])

    kept = documents.drop(ids)
    schema = StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType()))])
    return kept.mapInArrow(run, schema)


def round_trip(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, decode its ids, and give digests of both to compare with other encoders."""
    pairs = documents.sparkSession.sparkContext.broadcast(BytePairs.from_file(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            encoded = pairs.value.encode(piece.column(text).to_pylist())
            decoded = [pairs.value.decode(ids).encode() for ids in encoded]
            yield pa.RecordBatch.from_arrays(
                [piece.column(key), pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                 *(pa.array([hashlib.sha256(x).hexdigest() for x in side], pa.string()) for side in (encoded, decoded))],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
