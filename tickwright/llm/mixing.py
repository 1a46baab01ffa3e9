"""Mix document sources to target weights.

Every source's share of the mix follows its weight; its documents are repeated, or
thinned out, at the rate that reaches that share.  A document is emitted
floor(rate) times, plus once more with a probability equal to the rate's fraction,
drawn from a hash of its key, so a rerun gives the same mix.

A document's size is its number of words; a null text has size 0.  Documents
without a source form a source of their own.  A source whose documents have no words
has target 0 and leaves the mix.  Rows that repeat a key share its draw.  An empty
table gives an empty mix.  Other columns pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.session import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give sources, by name with null last, the listed weights over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))


def share_out(sources: DataFrame, volume: float, max_repeats: float) -> DataFrame:
    """Add each source's ``target``: ``volume`` times all sizes, shared by weight.

    No source gets more than ``max_repeats`` times its size; what it would have got
    beyond that goes to the others by weight.  Sources are few against their documents,
    one row each, so ordering them all in one task is cheap.

    In order of the level at which they are full, sources fill up one after the other
    until the level that the rest can reach lies below the next one's.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) * F.lit(float(volume))
            - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
    return (sources
            .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("common", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("full_at") <= F.col("level"), F.col("most"))
                        .otherwise(F.least("most", F.col("weight") * F.col("common"))))
            .select("source", "source_size", "target"))


def plan_mix(documents: DataFrame, weights: list[float], volume: float, max_repeats: float,
             source: str = "source", text: str = "text") -> DataFrame:
    """Size and target of each source, stored so that the documents are summed up once.

    Reading the stored table back lets Spark see how small it is, and broadcast it
    to the documents only then.
    """
    spark = documents.sparkSession
    sources = (documents.select(F.col(source).alias("source"), n_words(text).alias("size"))
               .groupBy("source").agg(F.sum("size").alias("source_size")))
    folder = fresh_folder(spark, "source-targets")
    share_out(repeating_weights(sources, weights), volume, max_repeats).write.parquet(folder)
    return spark.read.parquet(folder)


def copies(key: Column, rate: Column, seed: int) -> Column:
    """How often the document is emitted."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) * F.lit(2.0 ** -53)
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("int")


def mix_plan_per_document(documents: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source",
                          text: str = "text", seed: int = 17) -> DataFrame:
    """Each document's key, size and source, and how many ``copies`` the mix takes."""
    sized = documents.select(F.col(key), F.col(source).alias("own_source"), n_words(text).alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (sized.join(plan, F.col("own_source").eqNullSafe(F.col("source")))
            .select(key, "source", "size", "source_size", "target", copies(F.col(key), rate, seed).alias("copies")))


def mix(documents: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source",
        seed: int = 17) -> DataFrame:
    """The mixed documents themselves, with their own columns, repeats as repeated rows."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    packed = documents.select(F.struct("*").alias("document"))
    own = F.col("document").getField(source)
    times = F.array_repeat(F.lit(0), copies(F.col("document").getField(key), rate, seed))
    return (packed.join(plan, own.eqNullSafe(F.col("source")))
            .select("document", F.explode(times)).select("document.*"))
