"""Rank all documents for each of a set of queries by the terms that they share.

A term is a run of letters, digits and characters beyond ASCII, with A to Z in lower case.
Rare terms weigh more, further occurrences of a term count less and less, and longer
documents need more of them.  All but the weights is whole-number arithmetic, so ties are real.

The documents are read once: each task stores, for blocks of documents, where the queries'
terms occur, and adds up the corpus's counts.  Each block is then searched term by term, the
rarest first.  A document gets an accumulator when a term first finds it.  Once the
terms left can't lift a new document to the k-th best partial score, no accumulators are made, and
common terms only add to those that exist.  These get all their terms, so scores are exact.

Texts of any length are handled whole; a null one has no terms.  Documents and queries without a
key take no part.  Documents that repeat a key are ranked each by itself, in any order where their
scores are equal.  Of queries that repeat a key, the text that sorts first counts.  A query without
terms finds nothing, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.words import Words, pieces
from tickwright.session import fresh_folder

IS_GAP = np.ones(256, bool)
IS_GAP[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
QUERIES_AT_ONCE = 2_000
BLOCK_POSTINGS = 2_000_000
BLOCK_DOCUMENTS = 50_000


class Queries:
    """The distinct terms of some queries, by hash, and which of them each query has."""

    def __init__(self, keys: pa.Array, texts: pa.Array):
        self.keys = keys
        words = Words(texts, lower=True, gaps=IS_GAP)
        self.hashes, places = np.unique(words.hashes(), return_inverse=True)
        self.terms = [np.unique(places[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of the queries, and the terms' numbers."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        return known, at[known]


class Corpus:
    """Counts over all documents, from which the weights follow."""

    def __init__(self, documents: int, terms: int, holders: np.ndarray):
        self.documents, self.terms = documents, terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()],
                                np.int64)

    def handicaps(self, lengths: np.ndarray) -> np.ndarray:
        """What longer documents must make up for; a document of average length has 100."""
        # Python's whole numbers, because the product may pass 64 bits.
        return np.array([25 + 75 * n * self.documents // max(self.terms, 1) for n in lengths.tolist()], np.int64)

    def scores(self, terms: np.ndarray, times: np.ndarray, handicaps: np.ndarray) -> np.ndarray:
        """What so many occurrences of a term add to a document's score."""
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * handicaps))


INDEX = "docs binary, lengths binary, terms binary, sizes binary, places binary, times binary"


def index_documents(documents: DataFrame, queries: Queries) -> DataFrame:
    """Blocks of documents (doc, text) with the places of the queries' terms.

    A block lists its documents and their lengths, the terms that occur, in how many
    documents each does, in which, and how often.
    """
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, lengths = (np.concatenate([part[i] for part in parts]) for i in range(2))
        first = np.cumsum([0, *(len(part[0]) for part in parts)])
        terms, times = (np.concatenate([part[i] for part in parts]) for i in (2, 4))
        places = np.concatenate([part[3] + start for part, start in zip(parts, first)])
        order = np.lexsort((places, terms))
        present, sizes = np.unique(terms, return_counts=True)
        arrays = (docs.astype("<i8"), lengths.astype("<i8"), present.astype("<i4"), sizes.astype("<i4"),
                  places[order].astype("<i4"), times[order].astype("<i4"))
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays],
                                          [c.split()[0] for c in INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting, held = [], 0, 0
        for piece in pieces(batches):
            words = Words(piece.column("text"), lower=True, gaps=IS_GAP)
            found, terms = shared.value.find(words.hashes())
            cells, times = np.unique(words.text_of_word()[found] * len(shared.value.hashes) + terms, return_counts=True)
            parts.append((piece.column("doc").to_numpy(), words.count, cells % len(shared.value.hashes),
                          cells // len(shared.value.hashes), times))
            waiting, held = waiting + len(cells), held + piece.num_rows
            if waiting >= BLOCK_POSTINGS or held >= BLOCK_DOCUMENTS:
                yield block(parts)
                parts, waiting, held = [], 0, 0
        if parts:
            yield block(parts)

    return documents.mapInArrow(run, INDEX)


def count_corpus(index: DataFrame, n_terms: int) -> Corpus:
    """Documents with a term, all terms, and how many documents hold each of the queries' terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms, holders = 0, 0, np.zeros(n_terms, np.int64)
        for batch in batches:
            for lengths, present, sizes in zip(*(batch.column(c).to_pylist() for c in range(3))):
                lengths = np.frombuffer(lengths, "<i8")
                documents, terms = documents + np.count_nonzero(lengths), terms + int(lengths.sum())
                holders[np.frombuffer(present, "<i4")] += np.frombuffer(sizes, "<i4")
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen.tolist()], pa.int64()),
                                          pa.array([documents, terms, *holders[seen].tolist()], pa.int64())], ["what", "n"])

    counted = index.select("lengths", "terms", "sizes").mapInArrow(run, "what long, n long").groupBy("what").agg(F.sum("n"))
    found, holders = dict(map(tuple, counted.collect())), np.zeros(n_terms, np.int64)  # one row per query term
    for term, n in found.items():
        if term >= 0:
            holders[term] = n
    return Corpus(found.get(-2, 0), found.get(-1, 0), holders)


def best_in_block(terms: list[tuple[np.ndarray, np.ndarray, int]], n_documents: int, k: int,
                  floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents that may be among the k best of all that score above ``floor`` or equal it.

    ``terms`` has, from the rarest to the most common, the documents that hold a term, in
    order, what it adds to each, and the most that it adds to any.
    """
    left = sum(most for _, _, most in terms)
    total, met, found, at = np.zeros(n_documents, np.int64), np.zeros(n_documents, bool), np.zeros(0, np.int64), 0
    while at < len(terms):
        limit = max(floor, int(np.partition(total[found], -k)[-k]) if len(found) >= k else 0)
        if left < limit:
            break
        places, adds, most = terms[at]
        total[places] += adds
        met[places] = True
        found = np.flatnonzero(met)
        left, at = left - most, at + 1
    scores = total[found]
    for places, adds, most in terms[at:]:
        # Those that can't reach the limit any more need no further terms.
        limit = max(floor, int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0)
        stays = scores + left >= limit
        found, scores = found[stays], scores[stays]
        hit = np.minimum(np.searchsorted(places, found), len(places) - 1)
        scores = scores + np.where(places[hit] == found, adds[hit], 0)
        left -= most
    return found, scores


def search(index: DataFrame, queries: Queries, corpus: Corpus, k: int, found: str) -> DataFrame:
    """Each query's k best documents within each task's blocks (query, doc, score)."""
    shared = index.sparkSession.sparkContext.broadcast((queries, corpus))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]  # documents and scores
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                docs, lengths, present, sizes, places, times = (
                    np.frombuffer(x, kind) for x, kind in zip(row, ("<i8", "<i8", "<i4", "<i4", "<i4", "<i4")))
                adds = corpus.scores(np.repeat(present, sizes), times.astype(np.int64), corpus.handicaps(lengths)[places])
                ends = np.cumsum(sizes)
                starts = ends - sizes
                most = np.maximum.reduceat(adds, starts) if len(adds) else adds
                for q, (terms, repeats) in enumerate(queries.terms):
                    at = np.searchsorted(present, terms)
                    here = at < len(present)
                    here[here] = present[at[here]] == terms[here]
                    at, repeats = at[here], repeats[here]
                    order = np.argsort(sizes[at], kind="stable")
                    lists = [(places[starts[i]:ends[i]], adds[starts[i]:ends[i]] * n, int(most[i]) * n)
                             for i, n in zip(at[order].tolist(), repeats[order].tolist())]
                    own, scores = best[q]
                    reached, fresh = best_in_block(lists, len(docs), k, int(scores[-1]) if len(own) == k else 0)
                    own, scores = np.concatenate([own, docs[reached]]), np.concatenate([scores, fresh])
                    top = np.lexsort((own, -scores))[:k]
                    best[q] = own[top], scores[top]
        sizes = [len(own) for own, _ in best]
        numbers = np.repeat(np.arange(len(best)), sizes)
        docs, scores = (np.concatenate([*side, np.zeros(0, np.int64)]) for side in (zip(*best) if best else ((), ())))
        yield pa.RecordBatch.from_arrays([queries.keys.take(pa.array(numbers)), pa.array(docs), pa.array(scores)],
                                         ["query", "doc", "score"])

    return index.mapInArrow(run, found).where("score > 0")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", query_key: str = "item_id",
                   text: str = "text") -> DataFrame:
    """The k best documents of each query, over all documents (query key, ``rank``, document key, ``score``).

    Queries are taken in blocks of bounded size, each sent to all tasks; the blocks' results gather
    in a table.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "search")
    named = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    asked = queries.where(F.col(query_key).isNotNull()).groupBy(F.col(query_key).alias("query")).agg(F.min(text).alias("text"))
    found = f"query {asked.schema['query'].dataType.simpleString()}, doc long, score long"
    spark.createDataFrame([], found).write.parquet(f"{folder}/found")
    n_blocks = -(-asked.count() // QUERIES_AT_ONCE)
    for block in range(n_blocks):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        these = Queries(own["query"].combine_chunks(), own["text"].combine_chunks()) if own.num_rows else None
        if these and len(these.hashes):
            index_documents(named, these).write.parquet(f"{folder}/index-{block}")
            index = spark.read.parquet(f"{folder}/index-{block}")
            corpus = count_corpus(index, len(these.hashes))
            search(index, these, corpus, k, found).write.mode("append").parquet(f"{folder}/found")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (spark.read.schema(found).parquet(f"{folder}/found").withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k)
            .select(F.col("query").alias(query_key), "rank", F.col("doc").alias(key), "score"))
