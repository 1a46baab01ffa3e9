import random

from tests.llm.conftest import documents
from tickwright.llm import repeated_lines


def brute_force(rows):
    """Every document's lines against all others."""
    fold = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    keys = {doc: [line.strip(" \t\n\v\f\r").translate(fold) for line in (text or "").split("\n")] for doc, text in rows}
    holders = {}
    for doc, own in keys.items():
        for key in own:
            holders.setdefault(key, set()).add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[doc])
                if len(key) < 20 or len(holders[key]) < 3 or doc == max(holders[key])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def dropped(df):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in repeated_lines.drop_repeated_lines(df).collect()}


def test_matches_brute_force(spark):
    draw = random.Random(5)
    shared = ["a line that is in many documents", "Àn accented line, twenty+", "exactly 20 characters", "nineteen characters",
              "éééééééééééééééééééé", "ééééééééééééééééééé", "  padded line of some length \r", "\x1cnot white space at this end\x85"]
    rows = []
    for doc in draw.sample(range(10_000), 400):
        lines = []
        for _ in range(draw.randint(0, 12)):
            line = draw.choice(shared) if draw.random() < 0.3 else f"line number {draw.randint(0, 500)} of its own kind"
            lines.append(draw.choice([line, line.upper() if line.isascii() else line, f"\t{line} "]))
        rows.append((doc, "\n".join(lines)))
    rows += [(20_000, None), (20_001, ""), (20_002, "\n\n")]
    assert dropped(documents(spark, [(k, t, None, None) for k, t in rows]).repartition(7)) == brute_force(rows)


def test_common_line_is_kept_once_whatever_the_batches(spark):
    rows = [(doc, f"the same line in every document\nown line of document number {doc}\nthe same line in every document")
            for doc in range(3000)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = dropped(documents(spark, [(k, t, None, None) for k, t in rows]))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == brute_force(rows)


def test_odd_and_empty(spark, odd_documents, no_documents):
    got = repeated_lines.drop_repeated_lines(odd_documents)
    assert got.count() == odd_documents.count()
    assert {r.n_dropped for r in got.collect()} == {0}
    assert repeated_lines.drop_repeated_lines(no_documents).count() == 0
    # Rows of one key count once, and each loses its own lines.
    line = "this line is in three documents"
    rows = [(1, line), (1, f"first\n{line}"), (2, line), (2, line), (3, line), (4, "last line of all of these here")]
    kept = repeated_lines.drop_repeated_lines(documents(spark, [(k, t, None, None) for k, t in rows])).collect()
    assert sorted((r.doc_id, r.kept) for r in kept) == [(1, ""), (1, "first"), (2, ""), (2, ""), (3, line), (4, rows[-1][1])]
