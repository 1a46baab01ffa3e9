"""Language identification with multinomial naive Bayes.

Texts become counts of hashed character trigrams.  Learning adds the counts up
per language; predicting sums each trigram's log probabilities.  Letters are
folded to lower case and runs of other characters to one space, so digits,
symbols and layout carry no weight.

A null text, or one without a letter, is ``und`` with score 0, as is every text
when there is nothing to learn from.  Ties go to the language that sorts first.
Repeated rows get the same answer; an empty table gives an empty result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.words import pieces

UNKNOWN = "und"
BUCKET_BITS = 15
GRAM = 3
# A document's evidence is scaled to that of so many trigrams at most, because the
# trigrams of one text depend on each other and would make every score 0 or 1.
EVIDENCE = 20.0


def _folded(limit: int = 0x10000) -> np.ndarray:
    """Lower-case code point of every letter of the basic plane, and 32 for anything else."""
    table = np.full(limit, 32, np.uint32)
    for code in range(limit):
        character = chr(code)
        if unicodedata.category(character)[0] == "L":
            lower = character.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


FOLDED = _folded()


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in a row, and where each text's begin."""
    codes = np.frombuffer("\n\n".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t) + 2 if t else 2 for t in texts), np.int64, len(texts))
    # Letters beyond the basic plane stay as they are; symbols there are rare enough not to matter.
    codes = np.where(codes < len(FOLDED), FOLDED[np.minimum(codes, len(FOLDED) - 1)], codes)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    first = np.concatenate([[0], np.cumsum(keep)])[np.minimum(np.concatenate([[0], np.cumsum(sizes)]), len(codes))]
    codes = codes[keep]
    total = np.zeros(max(0, len(codes) - GRAM + 1), np.uint32)
    for j, factor in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)):
        total += codes[j:j + len(total)] * np.uint32(factor)
    return (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BUCKET_BITS), first


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log: np.ndarray  # bucket x language, log probability

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        buckets, first = grams(texts)
        # Each text ends in a separator, so its last trigrams reach into the next text at most by one letter.
        ends = np.maximum(first[:-1] + 1, first[1:] - GRAM + 1)
        bounds = np.minimum(np.stack([first[:-1], ends], axis=1).ravel(), len(buckets))
        if len(texts) == 1:  # a long text comes alone, and its trigrams repeat
            total = np.bincount(buckets[slice(*bounds)], minlength=len(self.log))[None] @ self.log
        else:
            rows = np.vstack([self.log[buckets], np.zeros((1, len(self.languages)))])
            total = np.add.reduceat(rows, bounds, axis=0)[::2]
        total *= np.minimum(1.0, EVIDENCE / (ends - first[:-1]))[:, None]
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        chance = odds.max(axis=1) / odds.sum(axis=1)
        for i, text in enumerate(texts):
            if text and has_letter(text):
                names[i], scores[i] = self.languages[best[i]], chance[i]
        return names, scores


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def learn_languages(documents: DataFrame, language: str = "lang", text: str = "text",
                    max_rows: int = 100_000, smoothing: float = 0.5, key: str = "doc_id") -> LanguageModel:
    """Learn from the documents that name their language.

    At most about ``max_rows`` documents are used, chosen by a hash of key and text;
    all of them when there are no more.  Frequent languages are thinned out to the same
    number each, so that rare ones keep all their documents.  Only the trigram counts per language
    reach the driver: 2 ** BUCKET_BITS numbers for each.
    """
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = sorted((r["count"], r[0]) for r in known.groupBy(language).count().collect())
    left, shares = max_rows, []
    for i, (size, name) in enumerate(sizes):
        taken = min(size, left / (len(sizes) - i))
        left -= taken
        if taken < size:
            shares += [F.lit(name), F.lit(int(taken / size * 10**15))]
    if shares:
        share = F.coalesce(F.try_element_at(F.create_map(*shares), F.col(language)), F.lit(10**15))
        known = known.where(F.pmod(F.xxhash64(key, text), F.lit(10**15)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for piece in pieces(batches, text):
            buckets, first = grams(piece.column(text).to_pylist())
            for i, name in enumerate(piece.column(language).to_pylist()):
                if name not in total:
                    total[name] = np.zeros(1 << BUCKET_BITS, np.int64)
                np.add(total[name], np.bincount(buckets[first[i]:first[i + 1]], minlength=1 << BUCKET_BITS),
                       out=total[name])
        for name, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen),
                                              pa.array(counts[seen])], ["language", "bucket", "n"])

    found = (known.select(F.col(language), F.col(text)).mapInArrow(count, "language string, bucket long, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["language"].unique())
    counts = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    place = {name: k for k, name in enumerate(languages)}
    np.add.at(counts, (found["bucket"].to_numpy(), found["language"].map(place).to_numpy(dtype=np.int64)),
              found["n"].to_numpy())
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)))


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's likeliest language (``lang_pred``) and its probability (``score``)."""
    spread = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            names, scores = spread.value.predict(piece.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column(key), pa.array(names, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def held_out(key: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from learning, to measure accuracy on it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
