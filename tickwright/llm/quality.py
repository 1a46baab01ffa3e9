"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains.
Expectation-maximisation learns from the votes alone how often each rule votes
each way on good and on bad documents, and a document is kept by its posterior
probability of being good, not by passing every rule.

A null text has no words.  Very short documents and documents that mostly repeat
themselves always fail.  Repeated rows get the same verdict; an empty table gives
an empty result.  Other columns are passed through untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm.words import Words, mix, pieces, sums_per_text

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_letters", "n_marks", "n_plain")


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


IS_SYMBOL = _flags(SYMBOLS)
IS_UPPER = _flags(bytes(range(65, 91)))
IS_LETTER = _flags(bytes([*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]))
IS_MARK = _flags(b"!?=_~^\\{}[]@")
ENDS_WORD = _flags(bytes(range(48, 58)) + b".,;:'\")") | IS_LETTER | (np.arange(256) >= 0x80)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each text."""
    words = Words(texts)
    n_texts, offsets, data = len(texts), words.offsets, words.data[:len(words.solid)]
    hashes = words.hashes()
    owner = words.text_of_word().astype(np.uint64)
    out = {
        "n_words": words.count.astype(np.int64),
        "word_chars": sums_per_text(words.solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums_per_text(IS_SYMBOL[data], offsets),
        "n_upper": sums_per_text(IS_UPPER[data], offsets),
        "n_letters": sums_per_text(IS_LETTER[data], offsets),
        "n_marks": sums_per_text(IS_MARK[data], offsets),
        "n_plain": sums_per_text(ENDS_WORD[data[words.end - 1]], words.first),
    }
    # Windows found twice in one text: sort the keys alone, then look up the few repeated ones.
    at, keys = words.windows(hashes, REPEAT_WINDOW)
    keys = mix(keys ^ mix(owner[at] + np.uint64(1)))
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(repeated):
        near = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        found = at[repeated[near] == keys]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = sums_per_text(np.cumsum(covered)[:-1] > 0, words.first)
    lines, repeats = np.zeros(n_texts, np.int64), np.zeros(n_texts, np.int64)
    raw = data.tobytes()
    for i in range(n_texts):
        own = [x for x in raw[offsets[i]:offsets[i + 1]].split(b"\n") if x and not x.isspace()]
        lines[i], repeats[i] = len(own), len(own) - len(set(own))
    return out | {"n_lines": lines, "n_dup_lines": repeats}


def _ratio(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    return top / np.maximum(bottom, 1)


# Each rule: its name, a ratio of counts, and what it calls good and bad; between them it abstains.
RULES = (
    ("length", lambda c: c["n_words"], lambda x: x >= 50, lambda x: x < MIN_WORDS),
    ("word length", lambda c: _ratio(c["word_chars"], c["n_words"]),
     lambda x: (x >= 3) & (x <= 12), lambda x: (x < 2) | (x > 20)),
    ("symbols", lambda c: _ratio(c["n_symbols"], c["n_words"]), lambda x: x < 0.05, lambda x: x > 0.2),
    ("letters", lambda c: _ratio(c["n_letters"], c["word_chars"]), lambda x: x > 0.85, lambda x: x < 0.7),
    ("plain words", lambda c: _ratio(c["n_plain"], c["n_words"]), lambda x: x > 0.9, lambda x: x < 0.7),
    ("marks", lambda c: _ratio(c["n_marks"], c["n_words"]), lambda x: x < 0.1, lambda x: x > 0.5),
    ("capitals", lambda c: _ratio(c["n_upper"], c["n_letters"]), lambda x: x < 0.15, lambda x: x > 0.4),
    ("repeated words", lambda c: _ratio(c["n_repeat_words"], c["n_words"]), lambda x: x < 0.1, lambda x: x > 0.2),
    ("repeated lines", lambda c: _ratio(c["n_dup_lines"], c["n_lines"]), lambda x: x < 0.1, lambda x: x > 0.3),
)
GOOD, ABSTAIN, BAD = 0, 1, 2


def vote(counts: dict[str, np.ndarray]) -> np.ndarray:
    """GOOD, ABSTAIN or BAD for each text (rows) and rule (columns)."""
    columns = []
    for _, ratio, is_good, is_bad in RULES:
        x = ratio(counts)
        columns.append(np.where(is_good(x), GOOD, np.where(is_bad(x), BAD, ABSTAIN)))
    return np.stack(columns, axis=1)


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or mostly made of word sequences that the text repeats."""
    n = counts["n_words"]
    return (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n)


@dataclass(frozen=True)
class RuleModel:
    """How often each rule votes each way, on good and on bad documents."""

    good_share: float
    rates: np.ndarray  # class (good, bad) x rule x vote

    def p_good(self, votes: np.ndarray) -> np.ndarray:
        rule = np.arange(len(RULES))
        log = np.log(self.rates)[:, rule, votes].sum(axis=2)
        odds = log[1] - log[0] + np.log((1 - self.good_share) / self.good_share)
        return 1 / (1 + np.exp(np.clip(odds, -500, 500)))


# Where learning starts, and what it falls back to while there are few votes: bad votes are rare
# on good documents, and a bad document shows in some properties only.
FIRST_GUESS = RuleModel(0.85, np.stack([np.tile([0.93, 0.05, 0.02], (len(RULES), 1)),
                                        np.tile([0.55, 0.10, 0.35], (len(RULES), 1))]))


def fit_rules(votes: np.ndarray, weight: np.ndarray, rounds: int = 200, prior: float = 0.02) -> RuleModel:
    """Expectation-maximisation over distinct vote patterns and how many documents show each.

    ``prior`` is the first guess's weight, as a share of all documents.
    """
    model, total = FIRST_GUESS, weight.sum()
    if not total:
        return model
    one_hot = np.eye(3)[votes]  # pattern x rule x vote
    for _ in range(rounds):
        good = model.p_good(votes)
        share = np.stack([good, 1 - good]) * weight
        seen = np.einsum("cp,prv->crv", share, one_hot) + prior * total * FIRST_GUESS.rates
        mass = share.sum(axis=1)
        new = RuleModel(float((mass[0] + prior * total * FIRST_GUESS.good_share) / (total * (1 + prior))),
                        seen / seen.sum(axis=2, keepdims=True))
        done = np.abs(new.rates - model.rates).max() < 1e-9
        model = new
        if done:
            break
    return model


def learn_rules(documents: DataFrame, text: str = "text") -> RuleModel:
    """Fit the rules' rates on all documents.

    Only the count of each vote pattern leaves the executors: at most 3 to the
    power of the number of rules, whatever the number of documents.
    """
    base = 3 ** np.arange(len(RULES))

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(RULES), np.int64)
        for piece in pieces(batches, text):
            total += np.bincount(vote(measure(piece.column(text))) @ base, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pattern", "n"])

    found = (documents.select(text).mapInArrow(patterns, "pattern long, n long")
             .groupBy("pattern").sum("n").orderBy("pattern").toPandas().to_numpy(np.int64).reshape(-1, 2))
    return fit_rules(found[:, :1] // base % 3, found[:, 1])


def judge(documents: DataFrame, model: RuleModel, key: str = "doc_id", text: str = "text",
          threshold: float = 0.5) -> DataFrame:
    """Counts, posterior quality and verdict of each document."""
    shown = COUNTS[:5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            counts = measure(piece.column(text))
            p, failed = model.p_good(vote(counts)), base_failed(counts)
            yield pa.RecordBatch.from_arrays(
                [piece.column(key), *(pa.array(counts[c]) for c in shown), pa.array(failed), pa.array(p),
                 pa.array(~failed & (p >= threshold))],
                [key, *shown, "base_failed", "p_good", "kept"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in shown)
        + ", base_failed boolean, p_good double, kept boolean")


def keep_good(documents: DataFrame, model: RuleModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            counts = measure(piece.column(text))
            yield piece.filter(pa.array(~base_failed(counts) & (model.p_good(vote(counts)) >= threshold)))

    return documents.mapInArrow(run, documents.schema)
