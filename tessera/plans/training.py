"""Training jobs for the alignment model; each takes ``(spark, base_dir)``.

Fitted models are saved below ``model_dir`` (default: a fresh folder below the
session's checkpoint folder) so later scoring runs can load them.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog_models as cm
from tessera.operators import scoring as sc
from tessera.operators import training as tr
from tessera.plans.readings import load_dedup
from tessera.session import materialize, work_dir
from tessera.sources.tables import Tables

TUNED_DEPTHS = [6, 10]
TUNED_RATES = [0.1, 0.3]


def _model(spark: SparkSession, base_dir: str, model: str) -> sc.ModelDef:
    return tr.find_model(sc.current_models(Tables(spark, base_dir).model_catalog), model)


def training_matrix(spark: SparkSession, base_dir: str, model: str = tr.DEFAULT_MODEL) -> DataFrame:
    """Per file, the model's input values in catalog order and its label; complete rows only."""
    return tr.training_matrix(load_dedup(spark, base_dir), _model(spark, base_dir, model))


def split_train_test(
    spark: SparkSession, base_dir: str, seed: int = 123, test_share: float = 0.3, model: str = tr.DEFAULT_MODEL
) -> DataFrame:
    """Reproducible train/test assignment of the training matrix."""
    return tr.split_train_test(training_matrix(spark, base_dir, model), seed, test_share).select("entity", "is_test")


def _split(spark: SparkSession, base_dir: str, model: str = tr.DEFAULT_MODEL) -> tuple[DataFrame, sc.ModelDef]:
    """The split training matrix, written once because every fit reads it many times."""
    m = _model(spark, base_dir, model)
    split = materialize(tr.split_train_test(tr.training_matrix(load_dedup(spark, base_dir), m)), "training-split")
    return split, m


def minmax_scale(spark: SparkSession, base_dir: str, model: str = tr.DEFAULT_MODEL) -> DataFrame:
    """Features scaled to [0, 1] with training-row bounds."""
    split, m = _split(spark, base_dir, model)
    return tr.minmax_scale(split, len(m.inputs))


def fit_linear_baseline(spark: SparkSession, base_dir: str, model: str = tr.DEFAULT_MODEL) -> DataFrame:
    """Least-squares coefficients and intercept on the training rows."""
    split, m = _split(spark, base_dir, model)
    return tr.fit_linear(split, m.inputs)


def fit_boosted_trees(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, model: str = tr.DEFAULT_MODEL
) -> DataFrame:
    """Boosted-tree predictions for the held-out files; the fitted model is saved."""
    split, _ = _split(spark, base_dir, model)
    fitted = tr.fit_trees(split)
    fitted.write().overwrite().save(model_dir or work_dir(spark, "gbt-model"))
    return tr.predict(fitted, split)


def feature_importance(spark: SparkSession, base_dir: str, model: str = tr.DEFAULT_MODEL) -> DataFrame:
    """Input features of the boosted-tree model ranked by importance share."""
    split, m = _split(spark, base_dir, model)
    fitted = tr.fit_trees(split)
    return tr.importance_frame(spark, tr.importances(fitted, m.inputs))


def prune_features(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, model: str = tr.DEFAULT_MODEL
) -> DataFrame:
    """Features dropped per round by the importance threshold, and final importances.

    The last round's model is saved to ``<model_dir>/model`` and the test r2 of
    every round to ``<model_dir>/rounds``.
    """
    split, m = _split(spark, base_dir, model)
    rounds, final, positions = tr.prune_rounds(split, m.inputs)
    root = model_dir or work_dir(spark, "gbt-pruned")
    final.write().overwrite().save(f"{root}/model")
    _round_rows(spark, rounds).write.mode("overwrite").parquet(f"{root}/rounds")
    dropped: dict[int, int] = {}
    for i, rnd in enumerate(rounds[:-1], start=1):
        nxt = set(rounds[i]["positions"])
        for pos in rnd["positions"]:
            if pos not in nxt:
                dropped[pos] = i
    last = rounds[-1]
    final_imp = dict(zip(last["positions"], last["importances"]))
    rows = [
        (name, dropped.get(pos), final_imp.get(pos) if pos not in dropped else None)
        for pos, name in enumerate(m.inputs)
    ]
    return spark.createDataFrame(rows, "feature string, dropped_round int, final_importance double")


def _round_rows(spark: SparkSession, rounds: list[dict]) -> DataFrame:
    rows = [(i + 1, len(r["positions"]), r["r2"]) for i, r in enumerate(rounds)]
    return spark.createDataFrame(rows, "round int, p int, r2 double")


def prune_history(spark: SparkSession, base_dir: str, model: str = tr.DEFAULT_MODEL) -> DataFrame:
    """Test r2 and feature count of every pruning round."""
    split, m = _split(spark, base_dir, model)
    rounds, _, _ = tr.prune_rounds(split, m.inputs)
    return _round_rows(spark, rounds)


def train_alignment_model(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, model: str = tr.DEFAULT_MODEL
) -> DataFrame:
    """Fit, evaluate, prune once and refit; one metrics row per stage.

    Both fitted models and the full model's importances are saved below ``model_dir``.
    """
    split, m = _split(spark, base_dir, model)
    root = model_dir or work_dir(spark, "alignment-model")
    n_train = split.where(~F.col("is_test")).count()
    full = tr.fit_trees(split)
    full.write().overwrite().save(f"{root}/full")
    imp = tr.importances(full, m.inputs)
    tr.importance_frame(spark, imp).write.mode("overwrite").parquet(f"{root}/importances")
    keep = [i for i, (_, v) in enumerate(imp) if v >= tr.PRUNE_THRESHOLD] or list(range(len(m.inputs)))
    pruned = tr.fit_trees(split, keep)
    pruned.write().overwrite().save(f"{root}/pruned")
    rows = []
    for stage, fitted, positions in [("full", full, None), ("pruned", pruned, keep)]:
        p = len(m.inputs) if positions is None else len(positions)
        met = tr.evaluate(tr.predict(fitted, split, positions), n_train, p)
        rows.append((stage, n_train, met["n_test"], p, met["rmse"], met["mape"], met["r2"], met["adj_r2"], met["relative_error"]))
    return spark.createDataFrame(
        rows,
        "stage string, n_train bigint, n_test bigint, p int, rmse double, mape double, r2 double, "
        "adj_r2 double, relative_error double",
    )


def alignment_predictions(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, model: str = tr.DEFAULT_MODEL
) -> DataFrame:
    """Fit and save the boosted-tree model, load it back and predict every file, gaps or not.

    The model folder is the hand-over between training and scoring runs.  The saved model
    holds the value that stands in for each missing input.  Files without the measured
    output have a null label.
    """
    m = _model(spark, base_dir, model)
    files = materialize(tr.split_train_test(tr.model_matrix(load_dedup(spark, base_dir), m)), "model-inputs")
    path = model_dir or work_dir(spark, "alignment-saved")
    tr.fit_gap_trees(files, len(m.inputs)).write().overwrite().save(path)
    return tr.score_all(path, files, len(m.inputs))


def train_catalog_models(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save one model per output of every catalog model; returns their test errors.

    The saved models are loaded back for the evaluation, as batch scoring does it.
    """
    models = sc.current_models(Tables(spark, base_dir).model_catalog)
    wide, alias = cm.wide_values(load_dedup(spark, base_dir), models)
    wide = materialize(wide, "catalog-inputs")
    path = model_dir or work_dir(spark, "catalog-models")
    cm.save_models(cm.fit_catalog(wide, alias, models), path)
    return cm.catalog_accuracy(wide, alias, cm.load_models(spark, path))


def tune_alignment_model(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, model: str = tr.DEFAULT_MODEL
) -> DataFrame:
    """Choose tree depth and learning rate by cross-validation, then refit, save and test the best pair.

    One row per pair; only the best has a test r2.  Test rows take no part in the choice.
    """
    split, _ = _split(spark, base_dir, model)
    tuned = tr.tune_trees(split, TUNED_DEPTHS, TUNED_RATES)
    path = model_dir or work_dir(spark, "tuned-model")
    tuned.bestModel.write().overwrite().save(path)
    scored = tr.predict(GBTRegressionModel.load(path), split)
    test_r2 = RegressionEvaluator(labelCol="label", metricName="r2").evaluate(scored)
    best = tuned.avgMetrics.index(max(tuned.avgMetrics))
    rows = []
    for i, (candidate, r2) in enumerate(zip(tuned.getEstimatorParamMaps(), tuned.avgMetrics)):
        setting = {p.name: v for p, v in candidate.items()}
        rows.append((setting["maxDepth"], setting["stepSize"], float(r2), i == best, float(test_r2) if i == best else None))
    return spark.createDataFrame(rows, "max_depth int, learning_rate double, cv_r2 double, best boolean, test_r2 double")
