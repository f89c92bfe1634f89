"""Exact quantiles through sketch brackets equal sorted-array quantiles, including the sketch path."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.quantiles import approx_quantiles, exact_quantiles


def _frame(spark, seed: int):
    rng = np.random.default_rng(seed)
    rows = []
    # A hot group with heavy ties, a wide group, a constant group, a single value, an all-null group.
    rows += [("hot", float(v)) for v in rng.integers(0, 5, 3000)]
    rows += [("wide", float(v)) for v in rng.normal(0, 10, 2500)]
    rows += [("const", 7.0)] * 60
    rows += [("one", 3.5)]
    rows += [("nulls", None)] * 3
    rows += [("wide", None)] * 5
    return spark.createDataFrame(rows, "k string, v double"), rows


@pytest.mark.parametrize("accuracy", [10, 50, 10_000])
def test_matches_linear_interpolation(spark, accuracy):
    df, rows = _frame(spark, accuracy)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs, names, accuracy=accuracy).collect()}
    assert set(got) == {"hot", "wide", "const", "one", "nulls"}
    for k in got:
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        if len(vals) == 0:
            assert all(getattr(got[k], n) is None for n in names) and got[k].n == 0
            continue
        assert got[k].n == len(vals)
        want = np.quantile(vals, probs, method="linear")
        for n, w in zip(names, want):
            assert getattr(got[k], n) == pytest.approx(w, rel=1e-12, abs=1e-12), (k, n)


def test_approx_rank_error(spark):
    df, rows = _frame(spark, 3)
    got = {r.k: r for r in approx_quantiles(df, ["k"], "v", [0.25, 0.75], ["q1", "q3"], accuracy=1000).collect()}
    vals = np.sort(np.array([v for kk, v in rows if kk == "wide" and v is not None]))
    n = len(vals)
    for name, p in [("q1", 0.25), ("q3", 0.75)]:
        q = getattr(got["wide"], name)
        assert q in set(vals.tolist())
        lo = np.searchsorted(vals, q, side="left")
        hi = np.searchsorted(vals, q, side="right")
        assert lo <= (p + 0.01) * n and hi >= (p - 0.01) * n
