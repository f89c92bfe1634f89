import numpy as np
from pyspark.sql import functions as F

from tessera.llm import neighbours
from tessera.llm.neighbours import greedy_search, nearest_neighbours


def plain_nearest(rows, k):
    """All pairs, for comparison."""
    sound = {i: np.array(v, float) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in (i for i in sound if i % 20 == 0):
        out[q] = sorted((-float(np.dot(sound[q], v)), i) for i, v in sound.items() if i != q)[:k]
    return out


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_NODES", 300)
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=12).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[40][1]) for i in range(60)]
    rows += [(3000, None), (3020, [0.0] * 12), (3040, [None] + [1.0] * 11), (3060, [float("nan")] * 12), (3080, [float("inf")] * 12), (None, rows[1][1]), (5, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("clash"))
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, size=30, rounds=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = plain_nearest(rows, 10)
    assert got.keys() == expected.keys()
    found = [len({i for _, i, _ in got[q]} & {i for _, i in expected[q]}) / 10 for q in expected]
    assert np.mean(found) > 0.95
    vectors = {i: np.array(v, float) for i, v in rows[:1560]}
    for q, near in got.items():
        assert [r for r, _, _ in near] == list(range(1, 11))
        assert near == sorted(near, key=lambda x: (-x[2], x[1]))
        assert all(abs(s - vectors[q] @ vectors[i]) < 1e-12 for _, i, s in near)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 2, 1.0), (0, 2, 1, 0.5)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_goes_on_while_it_finds_nearer_nodes(spark):
    # Every node only knows the next one, which is nearer to the query.
    nodes = [(i, np.array([i + 1, 0], np.float32).tobytes(), np.array([min(i + 1, 7)], np.int64).tobytes(), np.zeros(1, np.float32).tobytes()) for i in range(8)]
    graph = spark.createDataFrame(nodes, "id long, vec binary, near binary, score binary")
    found = greedy_search(graph, spark.createDataFrame([(0,)], "id long"), size=2).collect()
    assert [r.near for r in found] == [[7, 6]]
