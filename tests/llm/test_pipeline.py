"""The whole pipeline on a small store with documents made up to meet each stage."""

import os
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_takes_effect(spark, tokenizers, tmp_path):
    base = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    clean = max((r.text for r in base.where("lang = 'en' and text is not null").collect()
                 if 200 < len(r.text.split()) < 600 and len(set(r.text.split())) > 100), key=lambda t: len(set(t.split())))
    words = clean.split(" ")
    own = " ".join(words[::-1])
    key = "AKIA" + "Q7RM2XW9ZT4KD8VN"  # made up for the test
    planted = {
        900_001: own, 900_002: own, 900_003: own.replace(words[50], "changed", 1),  # copies of one text
        900_004: "# $ % & | < > " * 200,
        900_005: " ".join(words[1::2] + words[::2]) + f" {key} and more words behind it.",
    }
    rows = [(doc, text, "en", "planted", len(text)) for doc, text in planted.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    both = base.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", "))).union(spark.createDataFrame(rows, schema))
    both.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*both.columns, "token_ids"]
    out = result.collect()
    copies = Counter(r.doc_id for r in out)
    assert copies.keys() & {900_002, 900_003, 900_004} == set() and max(copies.values()) <= corpus_pipeline.MAX_REPEATS
    assert not any(key in (r.text or "") for r in out)
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert all(r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids for r in out)
    kept = {r.doc_id: r.text for r in out}
    assert kept.get(900_001, own) == own and "[SECRET]" in kept.get(900_005, "[SECRET]")
    assert len(kept) > base.count() / 3
