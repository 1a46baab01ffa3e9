"""Near-duplicate documents by the word sequences that they share.

A document is its set of distinct sequences of five words, with A to Z in lower case.
Documents are linked when the sets' intersection is a stated share of their union, and
whatever links reach belongs to one group, of which the smallest key stays.

Equal sets are one candidate, so exact copies cost nothing further.  Each candidate gets a
minwise signature from a single hash per sequence, cut into bands; candidates that agree in
a band share a bucket.  A bucket is compared in two stars, around its smallest and its
largest key: twice as many pairs as members at most, however large it is.  A bucket of more
than three is also parted by agreement in the next two and the next five bands, and its parts
are compared in stars of their own, which joins members that are alike but both unlike the
bucket's centres.  Every pair is then confirmed on the full sets.

At a likeness of four fifths, two documents miss every bucket once in about 40,000 pairs.  In a
bucket or part of three or fewer each pair is compared; in a larger one, a link between two
members that are both unlike the centres must come from another part or through other members.

Texts without words have an empty set and are never linked.  Rows without a key take part
in no group and are kept.  Dropping judges rows that repeat a key each by its own text, and
keeps one where the text is the same too; grouping links all that any of them is like.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.words import Words, mix, pieces
from tickwright.session import fresh_folder, work_root

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 4
BINS = BANDS * ROWS
RUNS = (3, 6)  # crowded buckets are parted by agreement in so many bands in a row


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin.

    A text with fewer words than a shingle has them all as its one shingle.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    at, keys = words.windows(hashes, SHINGLE_WORDS)
    owner = words.text_of_word()[at]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.count == size)
        if len(short):
            total = np.full(len(short), size, np.uint64)
            for j in range(size):
                total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[words.first[short] + j])
            owner, keys = np.concatenate([owner, short]), np.concatenate([keys, total])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def signatures(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One minimum per bin and text, from a single hash per shingle.

    The high bits of a shingle's hash choose its bin.  An empty bin borrows from a bin that a hash
    of its own number picks, trying on until it meets one that isn't empty, so that texts with the
    same shingles borrow alike.  Rows of texts without shingles mean nothing.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = (keys >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
    cell = owner * BINS + place.astype(np.int64)
    # Keys are sorted within a text, so a bin's first key is its least.
    opens = np.ones(len(cell), bool)
    opens[1:] = cell[1:] != cell[:-1]
    out, full = np.zeros(len(sizes) * BINS, np.uint64), np.zeros(len(sizes) * BINS, bool)
    out[cell[opens]], full[cell[opens]] = keys[opens], True
    empty = np.flatnonzero(~full & np.repeat(sizes > 0, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        pick = mix((empty % BINS).astype(np.uint64) + np.uint64(attempt << 20)) % np.uint64(BINS)
        source = empty - empty % BINS + pick.astype(np.int64)
        met = full[source]
        out[empty[met]] = out[source[met]]
        empty = empty[~met]
    return out.reshape(-1, BINS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One number per text and band, equal for texts that agree in all the band's bins."""
    bins = signature.reshape(-1, BANDS, ROWS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(bins), 1))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bins[:, :, row])
    return keys


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def sign(documents: DataFrame) -> DataFrame:
    """Set size, a 128-bit print of the whole set and the band keys of each document (doc, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            keys, first = shingle_sets(piece.column("text"))
            bands = band_keys(signatures(keys, first))
            prints = []
            for salt in (1, 2):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(salt)))])
                prints.append(pa.array(np.diff(total[first]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc"), pa.array(np.diff(first)), *prints,
                 _lists(bands.reshape(-1), np.arange(len(bands) + 1) * BANDS)],
                ["doc", "n_shingles", "print_a", "print_b", "bands"])

    kind = documents.schema["doc"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc {kind}, n_shingles long, print_a long, print_b long, bands array<long>")


def full_sets(documents: DataFrame) -> DataFrame:
    """The whole set of each document (doc, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc"), _lists(*shingle_sets(piece.column("text")))],
                                             ["doc", "shingles"])

    kind = documents.schema["doc"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc {kind}, shingles array<long>")


def _with_centres(members: DataFrame) -> DataFrame:
    """Members (doc, bucket) of buckets of two or more, with the bucket's size, smallest and largest key."""
    centres = (members.groupBy("bucket")
               .agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("doc").alias("size"))
               .where(F.col("low") < F.col("high")))
    return members.join(centres, "bucket")


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of a member with the smallest or largest key of its bucket, or of a part of it."""

    def bucket(band: Column, i: Column) -> Column:
        parts = [F.xxhash64(*(F.get("bands", (i + j) % BANDS) for j in range(run))) for run in RUNS]
        return F.struct(band.alias("bucket"), F.array(*parts).alias("parts"))

    buckets = _with_centres(signed.select("doc", F.inline(F.transform("bands", bucket))))
    parts = _with_centres(buckets.where(F.col("size") > 3).select("doc", F.explode("parts").alias("bucket")))
    ends = ["doc", "low", "high"]
    return (buckets.select(*ends).union(parts.select(*ends))
            .select("doc", F.explode(F.array("low", "high")).alias("centre"))
            .where(F.col("doc") != F.col("centre"))
            .select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct())


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are as alike as required."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(right, "b").join(left, "a")
            .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both"))
            .where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that links reach (node, component).

    Each step merges nodes into a neighbour that a hash drawn anew puts first, which leaves a
    fraction of them whatever the links' shape, until no link joins two different nodes.
    """
    work_root(links.sparkSession)
    edges = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    step = 0
    while not edges.isEmpty():
        step += 1
        first = F.min(F.struct(F.xxhash64("b", F.lit(step)).alias("order"), F.col("b").alias("other")))
        own = F.struct(F.xxhash64("a", F.lit(step)).alias("order"), F.col("a").alias("other"))
        into = edges.groupBy("a").agg(first.alias("first")).select("a", F.least("first", own)["other"].alias("into"))
        into = into.checkpoint()
        ends = into.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        labels = (labels.join(into.withColumnRenamed("a", "label"), "label", "left")
                  .select("node", F.coalesce("into", "label").alias("label"))).checkpoint()
        edges = (edges.join(into, "a").join(ends, "b").where(F.col("into") != F.col("into_b"))
                 .select(F.col("into").alias("a"), F.col("into_b").alias("b")).distinct()).checkpoint()
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def group_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          percent: int = 85) -> DataFrame:
    """Each document's set size, its group's smallest key and whether it is the one to keep."""
    spark = documents.sparkSession
    folder = fresh_folder(spark, "near-duplicates")
    named = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        """Written once and read back, so lost executors cost no recomputation and Spark knows the size."""
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(sign(named), "signed")
    prints = ["print_a", "print_b", "n_shingles"]
    usable = signed.where(F.col("doc").isNotNull() & (F.col("n_shingles") > 0))
    classes = stored(usable.groupBy(prints).agg(F.min("doc").alias("first")), "classes")
    candidates = usable.join(classes.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi")
    pairs = stored(candidate_pairs(candidates), "pairs")
    compared = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "compared")
    sets = stored(full_sets(named.join(compared, "doc", "left_semi")), "sets")
    groups = stored(connected(confirm(pairs, sets, percent)), "groups")
    own = (classes.join(groups, F.col("first") == F.col("node"), "left")
           .select(*prints, F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc"))
    return (signed.join(own, prints, "left")
            .select(F.col("doc").alias(key), "n_shingles", component.alias("component_id"),
                    F.col("doc").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         percent: int = 85) -> DataFrame:
    """The documents without those that repeat another of their group; all columns stay."""
    spark = documents.sparkSession
    folder = fresh_folder(spark, "dropped")
    row = F.col(key)
    if not documents.where(row.isNotNull()).groupBy(key).count().where("count > 1").isEmpty():
        # Ordered by key first, so the smallest key still stays.
        row = F.when(row.isNotNull(), F.struct(row.alias("key"), F.xxhash64(text).alias("print")))
    grouped = group_near_duplicates(documents.select(row.alias("row"), F.col(text).alias("text")), "row", "text", percent)
    (grouped.where(F.col("row").isNotNull() & (F.col("n_shingles") > 0))
     .groupBy("row").agg(F.bool_and("kept").alias("stays"), F.count("*").alias("copies"))
     .where(~F.col("stays") | (F.col("copies") > 1)).write.parquet(folder))
    judged = spark.read.parquet(folder).select(F.col("row").alias("judged_row"), F.col("stays").alias("judged_stays"))
    repeated = documents.join(judged.where("judged_stays"), row == F.col("judged_row"), "left_semi")
    return (documents.join(judged, row == F.col("judged_row"), "left_anti")
            .union(repeated.dropDuplicates([key, text])))
