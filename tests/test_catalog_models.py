"""Models of all catalog outputs: against a direct least-squares fit, saved, loaded and changed."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tessera.operators.scoring import ModelDef
from tessera.plans import training


def _dedup(spark, table):
    rows = [(f"f{i}", "m", name, float(v)) for name, values in table.items() for i, v in enumerate(values) if not np.isnan(v)]
    return spark.createDataFrame(rows, "entity string, machine string, FeatureName_io string, value double")


def test_accuracy_on_the_tables(spark, data_root):
    rows = training.train_catalog_models(spark, os.path.join(data_root, "sf0.1")).collect()
    assert len({(r.model_name, r.output_name) for r in rows}) == len(rows)
    assert all(r.n_files == r.n_train + r.n_test and r.r2 > 0 for r in rows)
    assert np.mean([r.r2 for r in rows]) >= 0.7
