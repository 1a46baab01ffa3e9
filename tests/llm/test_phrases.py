import random
import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.conftest import documents
from tickwright.llm import phrases


def brute_force(rows, min_count=10, top=2000):
    """All phrases of every text, each compared with all longer ones."""
    counts = defaultdict(Counter)
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[language or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for language, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        candidates = {phrase: n for phrase, n in own.items() if len(phrase) > 1 and n >= min_count}
        inside = {part for phrase, n in candidates.items() if len(phrase) == 3
                  for part in (phrase[:2], phrase[1:]) if 100 * n >= 50 * own[part]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                cuts = [(1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        out += [(language, rank, phrase.decode(), -a, left, right, total, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts(seed, n):
    draw = random.Random(seed)
    fixed = ["New York City", "of the", "hot dog stand", "café au lait", "a b", "aa aa aa aa"]
    rows = []
    for _ in range(n):
        words = [draw.choice(fixed) if draw.random() < 0.2 else f"w{int(draw.paretovariate(0.8)) % 400}"
                 for _ in range(draw.randint(0, 60))]
        rows.append((draw.choice(["en", "fr", None, "und"]), "".join(w + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r", "\x1c"]) for w in words)))
    return rows


def found(spark, rows, **options):
    docs = documents(spark, [(i, text, language, None) for i, (language, text) in enumerate(rows)]).repartition(3)
    return sorted(map(tuple, phrases.collocations(docs, **options).collect()))


def test_matches_brute_force(spark):
    rows = texts(1, 700) + [("en", None), ("en", ""), ("xx", "too few words")]
    want = brute_force(rows)
    assert len(want) > 100 and {len(r[2].split(' ')) for r in want} == {2, 3}
    assert found(spark, rows) == want
    assert found(spark, rows, top=7) == brute_force(rows, top=7)


def test_dense_and_sparse_tiles_count_alike(spark, monkeypatch):
    frequent = phrases.Frequent(spark.createDataFrame([(i, 100 - i) for i in range(50)], "id long, n long"))
    draw = random.Random(3)
    left, right = (np.array([int(draw.paretovariate(0.5)) % 80 for _ in range(5000)], np.uint64) for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for tile, ranked, most_sparse in ((8, 50, 100), (64, 64, 10**6), (2, 10, 10**6)):
        for name, value in (("TILE", tile), ("RANKED", ranked), ("MOST_SPARSE", most_sparse)):
            monkeypatch.setattr(phrases, name, value)
        frequent.ranked = np.arange(min(50, ranked), dtype=np.uint64)
        frequent.order = np.arange(len(frequent.ranked))
        counts, got = phrases.PairCounts(frequent, frequent), Counter()
        for at in range(0, 5000, 700):
            counts.add(left[at:at + 700], right[at:at + 700])
        for batch in [counts.take(), *counts.take_tiles()]:
            for a, b, n in zip(*(column.to_pylist() for column in batch.columns)):
                got[a, b] += n
        assert got == want


def test_odd_and_empty(odd_documents, no_documents):
    got = phrases.collocations(odd_documents, min_count=4).collect()
    assert len(got) == 2000 and {(r.lang, len(r.phrase.split(" "))) for r in got} == {("en", 3)}
    assert phrases.collocations(no_documents).count() == 0
