import random
import re

from tests.llm.conftest import documents
from tickwright.llm import repeated_passages


def brute_force(rows):
    words = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in rows}
    first = {}
    for key in sorted(words):
        for i in range(len(words[key]) - 12):
            first.setdefault(tuple(words[key][i:i + 13]), key)
    out = {}
    for key, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < key for j in range(i, i + 13)}
        out[key] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def test_matches_brute_force(spark):
    draw = random.Random(3)
    passages = [[f"p{draw.randint(0, 40)}" for _ in range(n)] for n in (12, 13, 14, 19, 20, 27, 60)]
    rows = []
    for key in draw.sample(range(10_000), 150):
        words = []
        for _ in range(draw.randint(0, 6)):
            words += draw.choice(passages) if draw.random() < 0.5 else [f"w{draw.randint(0, 3000)}" for _ in range(9)]
        rows.append((key, " ".join(words)))
    rows += [(20_000, None), (20_001, ""), (20_002, "same " * 50), (20_003, "same " * 40)]
    docs = documents(spark, [(k, t, None, None) for k, t in rows])
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == brute_force(rows)


def test_odd_and_empty(odd_documents, no_documents):
    got = {r.doc_id: r.n_removed for r in repeated_passages.remove_repeats(odd_documents).collect()}
    assert got[7] == 120_000 and got[6] == 0 and got[None] == 0
    assert repeated_passages.remove_repeats(no_documents).count() == 0
