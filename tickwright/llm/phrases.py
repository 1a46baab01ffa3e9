"""Find words that stand together more often than their own frequencies explain.

Texts are cut at punctuation and line ends, and within these pieces phrases of two and three
words are counted, per language.  A phrase's score compares its count with those of the two
parts that the least favourable cut leaves; phrases that mostly occur inside a longer one go.

Words get numbers by falling frequency, and pairs of them form a table that is cut into square
tiles.  Tiles of frequent words are counted in place, one cell per pair.  The rest is sparse
and is counted by sorting.  The pairs found frequent are then ranked like words and paired with
the word behind them, which gives phrases of three.

Words beyond the ranked ones go by a 64-bit hash of word and language, so tasks need no full
vocabulary.  A bitmap of fixed size tells them which words and pairs may be frequent enough: it
never says no wrongly, and a wrong yes only costs time.

A null text has no words; a null language is ``und``.  Texts count as often as they
occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.columns import floor_ratio
from tickwright.llm.words import Words, mix, pieces
from tickwright.session import fresh_folder

NO_LANGUAGE = "und"
BREAKS = b".,;:!?\n\v\f\r"
IS_BREAK = np.zeros(256, bool)
IS_BREAK[list(BREAKS)] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[list(b" \t")] = True
BREAKS_AS_SPACE = bytes.maketrans(BREAKS, b" " * len(BREAKS))

PIECE_BYTES = 4 << 20
MOST_WORDS = 1_000_000  # different words that a task counts before it hands them on
RANKED, TILE = 2048, 512
DENSE_SHARE = 16  # a tile is dense if a piece of text has a pair for one in so many of its cells
MOST_SPARSE = 2_000_000  # different sparse pairs that a task counts before it hands them on
SHARES = 64  # into which a language's phrases are parted to find the best
BITMAP_BITS, ROW_BITS = 27, 15  # of the bitmap, and of each of the rows in which Spark builds it


def language_seed(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit number for two; ``pair_id`` gives the same in Spark."""
    return left ^ (right << np.uint64(1) | right >> np.uint64(63))


def pair_id(left: str, right: str) -> Column:
    turned = F.shiftleft(right, 1).bitwiseOR(F.shiftrightunsigned(right, 63))
    return F.col(left).bitwiseXOR(turned)


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs in each language (lang, word, id, n), and all words together as a null word."""

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for language, own in counts.items():
            words = pa.array(list(own), pa.binary()).cast(pa.string())
            ids = mix(Words(words, gaps=IS_GAP).hashes() ^ np.uint64(language_seed(language)))
            n = np.fromiter(own.values(), np.int64, len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * (len(own) + 1), pa.string()), pa.concat_arrays([words, pa.nulls(1, pa.string())]),
                 pa.array(np.append(ids.view(np.int64), 0)), pa.array(np.append(n, n.sum()))], ["lang", "word", "id", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for piece in pieces(batches):
            for language, text in zip(piece.column("lang").to_pylist(), piece.column("text").to_pylist()):
                counts[language].update((text or "").encode().lower().translate(BREAKS_AS_SPACE).split())
            if sum(map(len, counts.values())) > MOST_WORDS:
                yield from rows(counts)
                counts.clear()
        yield from rows(counts)

    return (documents.mapInArrow(run, "lang string, word string, id long, n long")
            .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


class Frequent:
    """What tasks know of the frequent words or pairs: the first ranks, and a bitmap that holds them all."""

    def __init__(self, table: DataFrame):
        """``table`` (id, n) has the frequent ones only; no more than the ranks and the bitmap reach the driver."""
        ranked = table.orderBy(F.desc("n"), "id").limit(RANKED).select("id").toPandas()["id"]
        self.ranked = ranked.to_numpy(np.int64).view(np.uint64)
        self.order = np.argsort(self.ranked)
        place = F.col("id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
        rows = (table.groupBy(F.shiftright(place, ROW_BITS).alias("row"))
                .agg(F.expr(f"bitmap_construct_agg(id & {(1 << ROW_BITS) - 1})").alias("bits"))).collect()
        self.bits = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
        for row, bits in rows:
            self.bits[row << (ROW_BITS - 3):(row + 1) << (ROW_BITS - 3)] = np.frombuffer(bits, np.uint8)

    def may_have(self, ids: np.ndarray) -> np.ndarray:
        place = (ids & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """The place of each id by frequency, or -1 beyond the ranked ones."""
        if not len(self.ranked):
            return np.full(len(ids), -1)
        at = self.order[np.minimum(np.searchsorted(self.ranked, ids, sorter=self.order), len(self.order) - 1)]
        return np.where(self.ranked[at] == ids, at, -1)


class PairCounts:
    """Counts of pairs of ids: dense tiles for frequent ones, sorted lists for the others."""

    def __init__(self, left: Frequent, right: Frequent):
        self.left, self.right = left, right
        self.tiles: dict[int, np.ndarray] = {}
        self.sparse: list[tuple[np.ndarray, ...]] = []  # left, right, count

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        a, b = self.left.ranks(left), self.right.ranks(right)
        across = -(-RANKED // TILE)
        ranked = (a >= 0) & (b >= 0)
        tile = np.where(ranked, a // TILE * across + b // TILE, across * across)
        sizes = np.bincount(tile, minlength=across * across + 1)[:-1]
        dense = set(np.flatnonzero(sizes * DENSE_SHARE >= TILE * TILE).tolist()) | self.tiles.keys()
        for t in dense:
            own = tile == t
            cells = np.bincount(a[own] % TILE * TILE + b[own] % TILE, minlength=TILE * TILE)
            self.tiles[t] = self.tiles[t] + cells if t in self.tiles else cells
        rest = ~np.isin(tile, list(dense))
        self.sparse.append((left[rest], right[rest], np.ones(np.count_nonzero(rest), np.int64)))
        if sum(len(part[0]) for part in self.sparse) > MOST_SPARSE:
            self.merge()

    def merge(self) -> None:
        """Sort the sparse pairs and add up equal ones."""
        left, right, n = (np.concatenate(side) for side in zip(*self.sparse))
        keys = mix(left) ^ right  # pair ids are sums of word ids, so they need scrambling first
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
        self.sparse = [(left[order[first]], right[order[first]], np.add.reduceat(n[order], first) if len(keys) else n)]

    def full(self) -> bool:
        return sum(len(part[0]) for part in self.sparse) > MOST_SPARSE // 2

    def take(self) -> pa.RecordBatch:
        """All sparse counts, which start again from nothing."""
        self.merge()
        (left, right, n), self.sparse = self.sparse[0], []
        return self._rows(left, right, n)

    def take_tiles(self) -> Iterator[pa.RecordBatch]:
        across = -(-RANKED // TILE)
        for t, cells in self.tiles.items():
            seen = np.flatnonzero(cells)
            yield self._rows(self.left.ranked[t // across * TILE + seen // TILE],
                             self.right.ranked[t % across * TILE + seen % TILE], cells[seen])

    @staticmethod
    def _rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)],
                                          ["first", "then", "n"])


def count_pairs(documents: DataFrame, words: Frequent, pairs: Frequent | None = None) -> DataFrame:
    """How often two frequent words follow each other or, given ``pairs``, a word follows a frequent pair (first, then, n)."""
    shared = documents.sparkSession.sparkContext.broadcast((words, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        counts = PairCounts(pairs or words, words)
        for piece in pieces(batches, max_bytes=PIECE_BYTES):
            found = Words(piece.column("text"), lower=True, gaps=IS_GAP)
            seeds = np.array([language_seed(x) for x in piece.column("lang").to_pylist()], np.uint64)
            text = found.text_of_word()
            ids = mix(found.hashes() ^ seeds[text])
            breaks = np.cumsum(IS_BREAK[found.data])[found.start]
            follows = (text[1:] == text[:-1]) & (breaks[1:] == breaks[:-1])
            known = words.may_have(ids)
            at = np.flatnonzero(follows & known[1:] & known[:-1])
            if pairs:
                both = pair_ids(ids[at], ids[at + 1])
                kept = pairs.may_have(both)
                at, both = at[kept], both[kept]
                # Where the next pair starts with this one's second word.
                goes_on = np.flatnonzero(np.diff(at) == 1)
                counts.add(both[goes_on], ids[at[goes_on] + 2])
            else:
                counts.add(ids[at], ids[at + 1])
            if counts.full():
                yield counts.take()
        if counts.sparse:
            yield counts.take()
        yield from counts.take_tiles()

    return (documents.mapInArrow(run, "first long, then long, n long")
            .groupBy("first", "then").agg(F.sum("n").alias("n")))


def cut_score(whole: Column, left: Column, right: Column) -> Column:
    """A million times the squared count of a phrase over the product of its parts' counts, rounded down."""
    wide = "decimal(15,0)"
    return floor_ratio(whole.cast(wide) * whole.cast(wide) * F.lit(1_000_000), left.cast(wide) * right.cast(wide)).cast("long")


def collocations(documents: DataFrame, text: str = "text", language: str = "lang", min_count: int = 10,
                 inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's best phrases (lang, rank, phrase, a, l, r, n, score).

    ``a`` is the phrase's count, ``l`` and ``r`` are those of the parts of its lowest-scoring cut, and
    ``n`` is the language's number of words.
    """
    spark, folder = documents.sparkSession, fresh_folder(documents.sparkSession, "phrases")
    named = documents.select(F.coalesce(language, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    enough = F.col("n") >= min_count
    counted = stored(count_words(named).where(enough | F.col("word").isNull()), "words")
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", F.col("n").alias("total"))
    frequent_words = Frequent(words)
    heads = words.select(F.col("id").alias("first"), "lang", F.col("word").alias("head"), F.col("n").alias("n_head"))
    tails = words.select(F.col("id").alias("then"), F.col("word").alias("tail"), F.col("n").alias("n_tail"))
    pairs = stored(count_pairs(named, frequent_words).where(enough).join(heads, "first").join(tails, "then")
                   .withColumn("id", pair_id("first", "then")), "pairs")
    triples = count_pairs(named, frequent_words, Frequent(pairs)).where(enough)
    before = pairs.select(F.col("id").alias("first"), "lang", F.col("then").alias("middle"), "head", F.col("tail").alias("between"),
                          "n_head", F.col("n").alias("n_before"))
    behind = pairs.select(F.col("id").alias("behind"), "tail", "n_tail", F.col("n").alias("n_behind"))
    triples = stored(triples.join(before, "first").withColumn("behind", pair_id("middle", "then")).join(behind, "behind"), "triples")

    longer = (triples.select(F.explode(F.array("first", "behind")).alias("id"), "n")
              .groupBy("id").agg(F.max("n").alias("n_longer")))
    alone = pairs.join(longer, "id", "left").where(F.coalesce(100 * F.col("n_longer") < inside_percent * F.col("n"), F.lit(True)))
    twos = alone.select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), F.col("n").alias("a"),
                        F.col("n_head").alias("l"), F.col("n_tail").alias("r"),
                        cut_score(F.col("n"), F.col("n_head"), F.col("n_tail")).alias("score"))
    early = cut_score(F.col("n"), F.col("n_head"), F.col("n_behind"))
    late = cut_score(F.col("n"), F.col("n_before"), F.col("n_tail"))
    cuts = triples.withColumns({"early": early, "late": late})
    first_cut = F.col("early") <= F.col("late")
    threes = cuts.select("lang", F.concat_ws(" ", "head", "between", "tail").alias("phrase"), F.col("n").alias("a"),
                         F.when(first_cut, F.col("n_head")).otherwise(F.col("n_before")).alias("l"),
                         F.when(first_cut, F.col("n_behind")).otherwise(F.col("n_tail")).alias("r"),
                         F.least("early", "late").alias("score"))
    # The best of each share first, so that a language's last step gets a bounded number of rows.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    in_share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    best = twos.union(threes).withColumn("place", F.row_number().over(in_share)).where(F.col("place") <= top)
    in_all = Window.partitionBy("lang").orderBy(*order)
    ranked = best.withColumn("rank", F.row_number().over(in_all)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
