from collections import defaultdict

from tests.llm.conftest import documents
from tickwright.llm import mixing


def filled(sizes, weights, volume, most):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    left, target, free = volume * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / total >= most * sizes[i]}
        if not over:
            for i in free:
                target[i] = left * weights[i] / total
            break
        for i in over:
            target[i] = float(most * sizes[i])
            left -= target[i]
        free -= over
    return target


def test_targets_match_repeated_sharing(spark):
    sizes = [5, 900, 40, 0, 300, 77, 1200]
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)] + [(None, 50)], "source string, source_size long")
    shared = mixing.share_out(mixing.repeating_weights(rows, [3, 1, 2]), 1.5, 2)
    got = {r.source: r.target for r in shared.collect()}
    want = filled([*sizes, 50], [3, 1, 2, 3, 1, 2, 3, 1], 1.5, 2)
    assert len(got) == 8
    for name, target in zip([*(f"s{i}" for i in range(7)), None], want):
        assert abs(got[name] - target) < 1e-6


def test_mix_nears_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 7 + 1), None, "big" if i % 3 else "small") for i in range(6000)]
    docs = documents(spark, rows)
    plan = mixing.plan_mix(docs, [1, 2], 1.2, 2)
    first = mixing.mix(docs, plan)
    assert first.columns == docs.columns
    taken = defaultdict(int)
    for r in first.collect():
        taken[r.source] += len(r.text.split())
    for r in plan.collect():
        assert abs(taken[r.source] / r.target - 1) < 0.05
    again = mixing.mix(docs, plan).groupBy("doc_id").count().collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in first.groupBy("doc_id").count().collect()}
    assert max(r["count"] for r in again) <= 2


def test_copies_per_document_agree_with_the_mix(spark, odd_documents):
    plan = mixing.plan_mix(odd_documents, [3, 1, 2], 1.5, 2)
    listed = {(r.doc_id, r.source): r.copies for r in mixing.mix_plan_per_document(odd_documents, plan).collect()}
    mixed = defaultdict(int)
    for r in mixing.mix(odd_documents.dropDuplicates(["doc_id"]), plan).collect():
        mixed[r.doc_id, r.source] += 1
    assert mixed == {k: n for k, n in listed.items() if n}


def test_empty(no_documents):
    plan = mixing.plan_mix(no_documents, [1], 1.5, 2)
    assert mixing.mix(no_documents, plan).count() == 0
