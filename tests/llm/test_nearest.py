import numpy as np
from pyspark.sql import functions as F

from tickwright.llm import nearest


def test_matches_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(700, 12))
    vectors[100:160] = vectors[3]  # equal vectors, so equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1010, []), (1020, [1.0] * 11 + [float("nan")]), (1030, [1.0] * 11 + [None]), (1040, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest.top_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = []
    for q in range(0, 700, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert got == want


def test_few_and_none(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    got = nearest.top_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2 * 1024 * 1024), (0, 2, 2, -1024 * 1024)]
    assert nearest.top_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_few_exact_vectors_are_read(spark):
    draw = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 24)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    cells = nearest.approximate(table, 10, 1024, "vec_id", "embedding")
    assert cells.count() == 3000
    bounds = nearest.scan_cells(cells, table.where("vec_id < 40"), 10, 1024, "vec_id", "embedding")
    pairs = nearest.open_pairs(bounds, 10).groupBy("query_id").count().collect()
    assert len(pairs) == 40 and all(10 <= r["count"] <= 30 for r in pairs)


def test_many_copies_and_repeated_keys(spark):
    """Each row of a repeated key competes, and copies can't crowd out others of the same score."""
    rows = [(5, [1.0, 2.0])] * 15 + [(i, [1.0, 2.0]) for i in range(6, 40)] + [(50, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    got = nearest.top_neighbours(table, F.col("vec_id").isin(39, 50)).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [5] * 20
    got = nearest.top_neighbours(table.where("vec_id <> 5").union(table.where("vec_id = 5").limit(1)), F.col("vec_id") == 5)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == list(range(6, 16))


def test_scan_in_small_groups_keeps_the_best(monkeypatch):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-5000, 5000, (200, 4))
    monkeypatch.setattr(nearest, "COMPARED_AT_ONCE", 7)
    low = vectors.min(axis=1)
    width = (vectors.max(axis=1) - low) // nearest.CELLS + 1
    cells = ((vectors - low[:, None]) // width[:, None]).astype(np.uint8)
    contest = nearest.Contest(np.arange(30), vectors[:30], 5)
    for part in (slice(0, 90), slice(90, 200)):
        contest.add(np.arange(200)[part], low[part], width[part], cells[part])
    left = contest.take().to_pylist()
    for row in left:
        assert row["lower"] <= vectors[row["query_id"]] @ vectors[row["vec_id"]] <= row["upper"]
    for q in range(30):
        order = [i for i in np.lexsort((np.arange(200), -(vectors @ vectors[q]))) if i != q][:5]
        assert set(order) <= {row["vec_id"] for row in left if row["query_id"] == q}
