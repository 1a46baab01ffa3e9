"""Encoders against the tokenizers library, and files against what was written."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickwright.llm import bpe, token_files

PARTS = ["a", "B", "the", " ", "  ", "\n", "\t", "'s", "'ll", "1", "23", "é", "ß", " ", "　", "\x1c", "\x85",
         "!", ". ", ", ", "The", "##", "|", "^", "<|endoftext|>", "漢字", "\U0001f44d\U0001f3fd", "aaaa", "́", "ſ", "Σ", "_"]


def mixtures(n):
    draw = random.Random(4)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(n)]


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_byte_pairs_match_the_library(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    own, library, texts = bpe.BytePairs.from_file(path), Tokenizer.from_file(path), mixtures(5000)
    for text, ids, want in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert numbers(ids) == want.ids, repr(text)
        assert own.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_word_encoder_matches_the_library(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own = token_files.WordEncoder(file.read())
    texts = mixtures(5000)
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [numbers(x) for x in own.encode(pa.array(texts))] == [x.ids for x in want]
    # Each text alone too, as a special token in one changes how all beside it are read.
    assert [numbers(own.encode(pa.array([text]))[0]) for text in texts] == [x.ids for x in want]


def test_packed_numbers_come_back():
    draw = np.random.default_rng(1)
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], draw.integers(0, 70_000, 1003)):
        values = np.array(values, np.int64)
        assert (token_files.unpack(*token_files.pack(values), len(values)) == values).all()


def test_token_files(spark, odd_documents, odd_rows, no_documents, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    token_files.write_token_files(odd_documents, path, f"{tmp_path}/odd", end_id=1)
    got = sorted(map(tuple, token_files.read_token_files(spark, f"{tmp_path}/odd").collect()), key=lambda r: (r[1]))
    library, start, want = Tokenizer.from_file(path), 0, []
    for key, text, *_ in sorted(odd_rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    token_files.write_token_files(no_documents, path, f"{tmp_path}/none", end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_encoded_documents(odd_documents, no_documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.encode_documents(odd_documents, path).collect()
    assert len(rows) == 10
    for r in rows:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
    assert bpe.encode_documents(no_documents, path).count() == 0
    assert bpe.round_trip(odd_documents, path).where("decoded_sha256 is null").count() == 0
