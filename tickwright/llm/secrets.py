"""Find credentials in texts.

Three kinds have a known form: values assigned to names like ``password``, access key
ids and long hexadecimal strings.  Beyond them, any long run of letters and digits is a
secret if it is random.  A battery of tests decides that, on the smallest alphabet that
the run fits:

* runs above and below the alphabet's middle, and the correlation of neighbouring
  characters, must agree with independent uniform characters;
* the chi-squared statistic against uniform characters must be far lower than ordinary
  words of that length reach.

The last test gives a p-value per run.  Which are small enough is settled over all
documents at once, apart for each range of lengths and each alphabet, so that at most a
stated share of the runs found is ordinary text (Benjamini and Hochberg).  Short runs thus
need no arbitrary cut.  Each different run counts once.  Runs that can't be secrets don't
count, or common names and rules of dashes would hide rare keys: those without letters, those
in both cases that are mostly words, and those whose characters are not in random order.
The order says nothing about how often each character occurs, so the p-values stay valid.

Spans are code points with an exclusive end.  A null text is empty and holds no secrets.
Repeated rows get the same answer; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm.words import Words, pieces

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE, MIN_ACCESS, MIN_HEX, MIN_RUN = 6, 20, 24, 20
# An equals sign parts a name from its value, unless it pads the end of an encoded value.
RUN = re.compile(r"[A-Za-z0-9+/_-]{%d,}(?:=+(?![A-Za-z0-9+/_=-]))?" % MIN_RUN)

# Usual share of each letter in English text, in percent.
LETTER_PERCENT = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
    6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)))
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the smallest alphabet to the largest; a run is tested on the first that it fits.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER,
             DIGITS + UPPER, UPPER + LOWER, DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/", DIGITS + UPPER + LOWER + "-_",
             DIGITS + UPPER + LOWER + "+/-_")

# Parts of names like getUserName or MAX_SIZE. Of random keys of 24 characters, 1 % have more than WORDY of
# their characters in such parts, and 7 % if they are of letters only; longer keys have fewer.
WORD_PART = re.compile(r"[A-Z]?(?=[a-z]*[aeiouy])[a-z]{3,}|(?=[A-Z]*[AEIOUY])[A-Z]{4,}")
WORDY = 0.6

LENGTH_STEP, LENGTH_CLASSES = 8, 16
CLASSES = LENGTH_CLASSES * 2 * len(ALPHABETS)  # by length, by one or both cases, and by alphabet
STEPS_PER_DECADE, STEPS = 8, 400  # of the histogram of p-values


class Alphabet(NamedTuple):
    """An encoding's characters, and the second and third moments of ordinary letters among them."""

    place: dict[str, int]
    second: float
    third: float


def _alphabet(characters: str) -> Alphabet:
    letters = sorted({c.lower() for c in characters if c.isalpha()})
    share = np.array([LETTER_PERCENT[c] for c in letters])
    share /= share.sum()
    return Alphabet({c: i for i, c in enumerate(characters)}, float((share ** 2).sum()), float((share ** 3).sum()))


ENCODINGS = tuple(map(_alphabet, ALPHABETS))


def normal_tail(z: float) -> float:
    """Chance that a standard normal variable exceeds z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def judge(run: str, level: float = 0.001) -> tuple[int, float] | None:
    """The run's class, and how likely ordinary text looks as uniform; None if its form or order rules it out."""
    body = run.rstrip("=")
    both = body.lower() != body != body.upper()
    if len(body) < MIN_RUN or not any(c.isalpha() for c in body):
        return None
    if both and sum(map(len, WORD_PART.findall(body))) > WORDY * len(body):
        return None
    kind = next((k for k, a in enumerate(ENCODINGS) if a.place.keys() >= set(body)), None)
    if kind is None:
        return None
    own = ENCODINGS[kind]
    group = (2 * kind + both) * LENGTH_CLASSES + min(len(body) // LENGTH_STEP, LENGTH_CLASSES - 1)
    x, n, size = np.array([own.place[c] for c in body]), len(body), len(own.place)
    high = x >= size / 2
    above = int(high.sum())
    if not 0 < above < n:
        return None
    expected = 1 + 2 * above * (n - above) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    z_runs = (1 + int((high[1:] != high[:-1]).sum()) - expected) / spread
    centred = x - (size - 1) / 2
    z_serial = float((centred[1:] * centred[:-1]).sum()) / ((size * size - 1) / 12 * math.sqrt(n - 1))
    if 2 * normal_tail(abs(z_runs)) < level or 2 * normal_tail(abs(z_serial)) < level:
        return None
    pairs = float((np.bincount(x, minlength=size) ** 2).sum())
    chi = size / n * pairs - n
    # Exact mean and variance of the statistic for uniform characters, also with few per cell.
    z_uniform = (chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    if normal_tail(z_uniform) < level:
        return group, 1.0
    mean = n + n * (n - 1) * own.second
    variance = 2 * n * (n - 1) * (own.second - own.second ** 2) + 4 * n * (n - 1) * (n - 2) * (own.third - own.second ** 2)
    return group, normal_tail((mean - pairs) / math.sqrt(variance))


def p_step(p: float) -> int:
    """The p-value's place in the histogram; a higher step is a smaller p-value."""
    return STEPS - 1 if p <= 0 else min(STEPS - 1, int(-math.log10(p) * STEPS_PER_DECADE))


def long_words(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Text number, first code point and content of each word that could hold a long run."""
    words = Words(texts)
    letter_starts = (words.data & 0xC0) != 0x80
    counted, at, code_points = -1, 0, 0  # of the text at hand, up to byte ``at``
    for i in np.flatnonzero(words.end - words.start >= MIN_RUN):
        text = int(np.searchsorted(words.first, i, side="right")) - 1
        start, end = int(words.start[i]), int(words.end[i])
        if text != counted:
            counted, at, code_points = text, int(words.offsets[text]), 0
        code_points += int(np.count_nonzero(letter_starts[at:start]))
        at = start
        yield text, code_points, words.data[start:end].tobytes().decode("utf-8", "replace")


def learn_cutoffs(documents: DataFrame, text: str = "text", false_share: float = 0.01) -> np.ndarray:
    """The lowest p-value step that counts as a secret, for each class of runs.

    Only a histogram of fixed size leaves the executors.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            runs = {run for _, _, word in long_words(piece.column(text)) for run in RUN.findall(word)}
            rows = [(int.from_bytes(hashlib.blake2b(run.encode(), digest_size=8).digest(), "little", signed=True),
                     found[0], p_step(found[1])) for run in runs if (found := judge(run))]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)],
                                             ["run", "class", "step"])

    found = (documents.select(text).mapInArrow(judged, "run long, class long, step long").distinct()
             .groupBy("class", "step").count().toPandas().to_numpy(np.int64).reshape(-1, 3))
    seen = np.zeros((CLASSES, STEPS), np.int64)
    seen[found[:, 0], found[:, 1]] = found[:, 2]
    return cutoffs(seen, false_share)


def cutoffs(seen: np.ndarray, false_share: float) -> np.ndarray:
    """Benjamini and Hochberg's limit per class on binned p-values, rounded to the strict side."""
    beyond = np.cumsum(seen[:, ::-1], axis=1)[:, ::-1]
    largest_p = 10.0 ** (-np.arange(STEPS) / STEPS_PER_DECADE)
    passes = (seen.sum(axis=1, keepdims=True) * largest_p <= false_share * beyond) & (beyond > 0)
    return np.where(passes.any(axis=1), passes.argmax(axis=1), STEPS)


Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def find_spans(texts: pa.Array, limits: np.ndarray) -> list[list[Span]]:
    """The secrets of each text in order.  A random run that touches a known kind adds nothing."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for i, text in enumerate(texts.to_pylist()):
        if text and ("=" in text or ":" in text):
            spans[i] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    runs: list[tuple[int, int, int]] = []
    for i, at, word in long_words(texts):
        spans[i] += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(word) if len(m[0]) >= MIN_ACCESS]
        spans[i] += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(word) if len(m[0]) >= MIN_HEX]
        for m in RUN.finditer(word):
            found = judge(m[0])
            if found and p_step(found[1]) >= limits[found[0]]:
                runs.append((i, at + m.start(), at + m.end()))
    known = {i: list(spans[i]) for i, _, _ in runs}
    for i, start, end in runs:
        if not any(a < end and start < b for a, _, b in known[i]):
            spans[i].append((start, 3, end))
    return [sorted(own) for own in spans]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(documents: DataFrame, limits: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of secrets of each known kind, and all spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            found = find_spans(piece.column(text), limits)
            known = [[s for s in own if s[1] < 3] for own in found]
            yield pa.RecordBatch.from_arrays(
                [piece.column(key), *(pa.array([sum(s[1] == k for s in own) for own in known], pa.int64()) for k in range(3)),
                 pa.array([hashlib.sha256(written(own).encode()).hexdigest() for own in known], pa.string()),
                 pa.array([written(own) for own in found], pa.string())],
                [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(documents: DataFrame, limits: np.ndarray, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in their texts replaced by a mark."""

    def clean(content: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return content
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [content[at:start], mark]
            at = max(at, end)
        return "".join([*parts, content[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            place = piece.schema.get_field_index(text)
            column = piece.column(place)
            cleaned = [clean(t, s) for t, s in zip(column.to_pylist(), find_spans(column, limits))]
            yield piece.set_column(place, piece.schema.field(place), pa.array(cleaned, column.type))

    return documents.mapInArrow(run, documents.schema)
