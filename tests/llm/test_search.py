import math
import random
import re
from collections import Counter

from tests.llm.conftest import documents
from tickwright.llm import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, queries, k=10):
    """Every document scored for every query."""
    counts = [(doc, Counter(terms(text))) for doc, text in rows]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    out = []
    for query, text in queries:
        scored = []
        for doc, own in counts:
            score, length = 0, sum(own.values())
            for term in terms(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[term] + 1)))
                    m = 100 - 75 + 75 * length * n_documents // n_terms
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    draw = random.Random(11)

    def text(n):
        return " ".join(f"w{int(draw.paretovariate(0.7)) % 3000}" for _ in range(n)) + draw.choice(["", " Café-W1;the", " THE the"])

    rows = [(doc, text(draw.randint(0, 60))) for doc in draw.sample(range(100_000), 1500)]
    rows += [(200_000 + i, "w1 w2 the same text of equal scores") for i in range(30)] + [(300_000, None), (300_001, "")]
    queries = [(i, text(draw.randint(1, 25))) for i in range(40)]
    queries += [(40, "unheardof"), (41, "w1 w1 w1 the"), (42, None), (43, "same text of equal scores")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    docs = documents(spark, [(k, t, None, None) for k, t in rows]).repartition(3)
    want = brute_force(rows, queries)
    assert sorted(map(tuple, search.rank_documents(docs, asked).collect())) == want
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 15)
    assert sorted(map(tuple, search.rank_documents(docs, asked).collect())) == want


def test_common_terms_make_no_accumulators():
    import numpy as np
    common = (np.arange(1000), np.full(1000, 3), 3)
    rare = (np.array([5, 7, 900]), np.array([50, 40, 30]), 50)
    found, scores = search.best_in_block([rare, common], 1000, 2, 0)
    assert dict(zip(found.tolist(), scores.tolist())) == {5: 53, 7: 43}


def test_odd_and_empty(spark, odd_documents, no_documents):
    asked = spark.createDataFrame([("a", "fox word5"), ("a", "zebra"), ("b", "naïve"), ("c", None), (None, "fox")],
                                  "item_id string, text string")
    got = {(r.item_id, r["rank"]): r.doc_id for r in search.rank_documents(odd_documents, asked).collect()}
    assert got == {("a", 1): 1, ("a", 2): 6, ("a", 3): 7, ("a", 4): 7, ("b", 1): 8}
    assert search.rank_documents(no_documents, asked).count() == 0
    assert search.rank_documents(odd_documents, asked.limit(0)).count() == 0
