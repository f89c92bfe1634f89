"""Array jobs: reference SQL, known answers and properties."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import arrays as ar
from tessera.operators import arrays as ops
from tessera.plans import arrays as jobs
from tessera.plans import arrays_sql as sql
from tests.oracle import assert_matches

CASES = [
    ("reshape_embeddings", sql.RESHAPE_EMBEDDINGS_SQL),
    ("array_slices", sql.ARRAY_SLICES_SQL),
    ("array_sine", sql.ARRAY_SINE_SQL),
    ("array_stats", sql.ARRAY_STATS_SQL),
    ("matrix_vector_product", sql.MATRIX_VECTOR_PRODUCT_SQL),
    ("image_transform", sql.IMAGE_TRANSFORM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query):
    base = os.path.join(data_root, folder)
    assert_matches(getattr(jobs, name)(spark, base), query, base)


def test_linspace_known_answer(spark):
    row = spark.range(1).select(ar.linspace(F.lit(2.0), F.lit(10.0), 5).alias("v")).first()
    assert row.v == [2.0, 4.0, 6.0, 8.0, 10.0]


def test_mat_vec_known_answers(spark):
    df = spark.createDataFrame(
        [([[3.0, -2.0], [-1.0, 4.0]], [1.0, 3.0]), ([[1.0, 1.0, 2.0], [2.0, 3.0, 4.0], [3.0, 4.0, 5.0]], [2.0, 5.0, 7.0])],
        "a array<array<double>>, x array<double>",
    )
    got = [r.y for r in df.select(ar.mat_vec("a", F.col("x")).alias("y")).collect()]
    assert got == [[-3.0, 11.0], [21.0, 47.0, 61.0]]


def test_solver_known_answers_and_singular(spark):
    batches = [
        ([[3.0, -2.0], [-1.0, 4.0]], [1.0, 3.0]),
        ([[2.0, 3.0], [3.0, 4.0]], [5.0, 7.0]),
        ([[1.0, 2.0], [2.0, 4.0]], [1.0, 2.0]),
        (None, [1.0, 2.0]),
    ]
    df = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(batches)], "vec_id long, a array<array<double>>, b array<double>"
    )
    out = {r.vec_id: r for r in df.mapInArrow(ops._solve_batches, ops.SOLVED_SCHEMA).collect()}
    assert np.allclose(out[0].x, [1.0, 1.0]) and out[0].status == "ok"
    assert np.allclose(out[1].x, [1.0, 1.0]) and out[1].status == "ok"
    assert out[2].x is None and out[2].status == "singular"
    assert out[3].x is None and out[3].status == "invalid"


def test_solve_systems_multiply_back(spark, sf_small):
    solved = jobs.solve_systems(spark, sf_small)
    checked = jobs.array_allclose(spark, sf_small)
    n_ok = solved.where("status = 'ok'").count()
    assert n_ok == checked.count() > 0
    assert checked.where("NOT close").count() == 0
    assert checked.agg(F.max("max_abs_diff")).first()[0] < 1e-9


def test_array_build_properties(spark, data_root):
    base = os.path.join(data_root, "odd")
    a = jobs.array_build(spark, base)
    b = jobs.array_build(spark, base).repartition(7)
    rows_a = {r.vec_id: r for r in a.collect()}
    rows_b = {r.vec_id: r for r in b.collect()}
    assert rows_a.keys() == rows_b.keys()
    for k, r in rows_a.items():
        assert r.random_ints == rows_b[k].random_ints
        assert len(r.random_ints) == 8 and all(0 <= v <= 9 for v in r.random_ints)
        assert r.zeros == [0.0] * 8 and r.ones == [1.0] * 8
    emb = {r.vec_id: r.embedding for r in spark.read.parquet(os.path.join(base, "embeddings.parquet")).collect()}
    for k, r in rows_a.items():
        e = emb[k]
        if e is None or len(e) == 0:
            assert r.evenly is None
        else:
            lo, hi = float(min(e)), float(max(e))
            assert r.evenly[0] == lo and r.evenly[-1] == hi and len(r.evenly) == 5
            assert np.allclose(r.evenly, np.linspace(lo, hi, 5))
