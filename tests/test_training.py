"""Training jobs: reference SQL for the matrix, split properties, exact fits and model quality."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F
from tessera.plans import training as jobs
from tessera.plans import training_sql as sql
from tessera.plans.readings import load_dedup
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_training_matrix_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_matches(jobs.training_matrix(spark, base), sql.TRAINING_MATRIX_SQL, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_minmax_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_matches(jobs.minmax_scale(spark, base), sql.MINMAX_SCALE_SQL, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_matches(jobs.split_train_test(spark, base), sql.SPLIT_TRAIN_TEST_SQL, base)


def _matrix(spark, base):
    split, m = jobs._split(spark, base)
    rows = split.collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    t = np.array([r.is_test for r in rows])
    return m, rows, x, y, t


def test_minmax_uses_training_bounds(spark, sf_small):
    m, rows, x, _, t = _matrix(spark, sf_small)
    lo, hi = x[~t].min(axis=0), x[~t].max(axis=0)
    got = {r.entity: r.scaled for r in jobs.minmax_scale(spark, sf_small).collect()}
    for r, row in zip(rows, x):
        want = np.where(hi == lo, 0.0, (row - lo) / np.where(hi == lo, 1.0, hi - lo))
        assert np.allclose(got[r.entity], want, rtol=1e-9, atol=1e-12)


def test_linear_baseline_is_least_squares(spark, sf_small):
    m, _, x, y, t = _matrix(spark, sf_small)
    design = np.hstack([x[~t], np.ones((int((~t).sum()), 1))])
    coef, *_ = np.linalg.lstsq(design, y[~t], rcond=None)
    got = {r.term: r.coefficient for r in jobs.fit_linear_baseline(spark, sf_small).collect()}
    want = dict(zip(list(m.inputs) + ["(intercept)"], coef))
    if np.linalg.matrix_rank(design) == design.shape[1]:
        for k, v in want.items():
            assert math.isclose(got[k], v, rel_tol=1e-5, abs_tol=1e-7), k


def test_boosted_trees_quality_and_importance(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    preds = jobs.fit_boosted_trees(spark, base)
    stats = preds.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse"),
        F.var_pop("label").alias("var"),
    ).first()
    assert stats.n >= 300
    assert 1 - stats.mse / stats.var >= 0.6
    imp = jobs.feature_importance(spark, base).orderBy("rank").collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert sum(r.importance for r in imp[:10]) > 0.5
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1))


def test_alignment_model_stages(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = {r.stage: r for r in jobs.train_alignment_model(spark, base).collect()}
    full, pruned = rows["full"], rows["pruned"]
    assert full.p == 34 and pruned.p <= 34
    assert full.n_test >= 300
    assert full.r2 >= 0.6 and pruned.r2 >= full.r2 - 0.05


def test_prune_features_laws(spark, sf_small):
    rows = jobs.prune_features(spark, sf_small).collect()
    kept = [r for r in rows if r.dropped_round is None]
    assert kept and abs(sum(r.final_importance for r in kept) - 1.0) < 1e-9
    assert all(r.final_importance is None for r in rows if r.dropped_round is not None)


def test_saved_model_predicts_every_file(spark, sf_small):
    rows = {r.entity: r for r in jobs.alignment_predictions(spark, sf_small).collect()}
    files = {r.entity for r in load_dedup(spark, sf_small).select("entity").distinct().collect()}
    complete = {r.entity: r.label for r in jobs.training_matrix(spark, sf_small).collect()}
    assert set(rows) == files and len(complete) < len(files)
    assert all(math.isfinite(r.prediction) for r in rows.values())
    assert all(rows[e].label == label for e, label in complete.items())


def test_prune_history_falls_to_the_kept_features(spark, sf_small):
    rounds = jobs.prune_history(spark, sf_small).orderBy("round").collect()
    sizes = [r.p for r in rounds]
    assert [r.round for r in rounds] == list(range(1, len(rounds) + 1))
    assert sizes == sorted(set(sizes), reverse=True) and sizes[0] == 34
    kept = jobs.prune_features(spark, sf_small).where("dropped_round is null").count()
    assert sizes[-1] == kept


def test_tuning_saves_and_tests_the_best_setting(spark, data_root, tmp_path):
    path = str(tmp_path / "model")
    rows = jobs.tune_alignment_model(spark, os.path.join(data_root, "sf0.1"), path).collect()
    assert [(r.max_depth, r.learning_rate) for r in rows] == [(6, 0.1), (6, 0.3), (10, 0.1), (10, 0.3)]
    assert all(r.cv_r2 >= 0.6 for r in rows)
    best = max(rows, key=lambda r: r.cv_r2)
    assert [r for r in rows if r.best] == [r for r in rows if r.test_r2 is not None] == [best] and best.test_r2 >= 0.6
    saved = GBTRegressionModel.load(path)
    assert (saved.getMaxDepth(), saved.getStepSize()) == (best.max_depth, best.learning_rate)
