"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

STAGES lists the steps in order.  Each takes (spark, documents, store folder) and returns
the documents that go on, all with the columns of the ``documents`` table; the last adds
``token_ids``.  ``run`` writes every step's result to the session's shared work folder and
reads it back, so a step that fails can be repeated from the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.llm import bpe, mixing, near_duplicates, quality, secrets
from tickwright.llm.queries import MAX_REPEATS, MIX_VOLUME, SOURCE_WEIGHTS, tokenizer_file
from tickwright.session import fresh_folder
from tickwright.sources.tables import read_table


def reject_bad_documents(spark: SparkSession, documents: DataFrame, store: str) -> DataFrame:
    """Drop the documents that rules, weighed by their reliability, find to be of low quality."""
    return quality.keep_good(documents, quality.learn_rules(documents))


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, store: str) -> DataFrame:
    """Of documents that share four fifths of their word sequences, keep the one with the smallest key."""
    return near_duplicates.drop_near_duplicates(documents, percent=80)


def redact_secrets(spark: SparkSession, documents: DataFrame, store: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.redact(documents, secrets.learn_cutoffs(documents))


def mix_sources(spark: SparkSession, documents: DataFrame, store: str) -> DataFrame:
    """Repeat or thin out each source's documents to reach its share."""
    return mixing.mix(documents, mixing.plan_mix(documents, SOURCE_WEIGHTS, MIX_VOLUME, MAX_REPEATS))


def encode_texts(spark: SparkSession, documents: DataFrame, store: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode_documents(documents, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_bad_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """Apply all stages to the store's documents."""
    documents, folder = read_table(spark, store, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, store).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
