"""The operators applied to a store's tables: one function per job, taking (spark, store_folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import (
    bpe, language, licence_report, licences, mixing, near_duplicates, nearest, phrases, quality,
    repeated_lines, repeated_passages, search, secrets, token_files,
)
from tickwright.session import fresh_folder
from tickwright.sources.tables import read_table

# The mix holds half as much again as the corpus; no source is repeated more than twice.
SOURCE_WEIGHTS, MIX_VOLUME, MAX_REPEATS = [3, 1, 2], 1.5, 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, store: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    documents = read_table(spark, store, "documents", ["doc_id", "text", "source"])
    plan = mixing.plan_mix(documents, SOURCE_WEIGHTS, MIX_VOLUME, MAX_REPEATS)
    return (mixing.mix_plan_per_document(documents, plan)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def token_file_index(spark: SparkSession, store: str) -> DataFrame:
    """Write every document's token ids to binary files and list what the files hold."""
    folder = fresh_folder(spark, "token-files")
    documents = read_table(spark, store, "documents", ["doc_id", "text"])
    token_files.write_token_files(documents, tokenizer_file("word_bpe_49k.json"), folder, end_id=1)
    return token_files.read_token_files(spark, folder)


def document_secrets(spark: SparkSession, store: str) -> DataFrame:
    """Find the credentials in every document."""
    documents = read_table(spark, store, "documents", ["doc_id", "text"])
    return secrets.scan(documents, secrets.learn_cutoffs(documents))


def document_licences(spark: SparkSession, store: str) -> DataFrame:
    """The licences that every document names."""
    return licences.find_licences(read_table(spark, store, "documents", ["doc_id", "text"]))


def source_license_report(spark: SparkSession, store: str, notices: dict[str, str] | None = None) -> DataFrame:
    """Documents and words per source and licence, to decide which sources a mix may use."""
    return licence_report.words_per_licence(read_table(spark, store, "documents", ["source", "text"]),
                                            notices or licence_report.NOTICES)


def byte_pair_round_trip(spark: SparkSession, store: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    return bpe.round_trip(read_table(spark, store, "documents", ["doc_id", "text"]), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, store: str) -> DataFrame:
    """Group the documents that share 85 % of their word sequences."""
    return near_duplicates.group_near_duplicates(read_table(spark, store, "documents", ["doc_id", "text"]))


def nearest_vectors(spark: SparkSession, store: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    vectors = read_table(spark, store, "embeddings", ["vec_id", "embedding"])
    return nearest.top_neighbours(vectors, F.col("vec_id") % 100 == 0)


def repeated_passage_removal(spark: SparkSession, store: str) -> DataFrame:
    """Remove from every document the passages that an earlier one has, and give a digest of what stays."""
    kept = repeated_passages.remove_repeats(read_table(spark, store, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Judge every document by rules whose reliability is learnt from their votes."""
    documents = read_table(spark, store, "documents", ["doc_id", "text"])
    return quality.judge(documents, quality.learn_rules(documents))


def document_languages(spark: SparkSession, store: str) -> DataFrame:
    """Predict every document's language; a quarter is held out from learning."""
    documents = read_table(spark, store, "documents", ["doc_id", "text", "lang"])
    held_out = language.held_out()
    model = language.learn_languages(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_line_removal(spark: SparkSession, store: str) -> DataFrame:
    """Remove the lines that three documents or more share from all but the last, and give a digest of what stays."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, store, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, store: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search.rank_documents(read_table(spark, store, "documents", ["doc_id", "text"]),
                                 read_table(spark, store, "benchmark", ["item_id", "text"]))


def phrase_collocations(spark: SparkSession, store: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, store, "documents", ["lang", "text"]))
