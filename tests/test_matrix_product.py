"""Readings matrix times feature means against numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.operators import stats as st
from tessera.plans import readings as jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_equals_numpy(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    cells = jobs.load_dedup(spark, base).toPandas()
    matrix = cells.pivot(index="entity", columns="FeatureName_io", values="value")
    want = matrix.fillna(0).to_numpy() @ matrix.mean().fillna(0).to_numpy()
    got = jobs.readings_matrix_product(spark, base).toPandas().set_index("entity").loc[matrix.index]
    assert len(got) == len(matrix)
    assert np.allclose(got["product"], want, rtol=1e-9) and (got["n_values"] == matrix.notna().sum(axis=1)).all()


def test_small_matrix_with_gaps(spark):
    cells = [("one", "a", 3.0), ("one", "b", -2.0), ("two", "a", -1.0), ("two", "b", 4.0), ("none", "a", None), ("none", "c", None)]
    got = st.matrix_product(spark.createDataFrame(cells, "entity string, FeatureName_io string, value double")).collect()
    assert {tuple(r) for r in got} == {("one", 1.0, 2), ("two", 3.0, 2), ("none", 0.0, 0)}
