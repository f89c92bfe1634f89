"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT or v is np.ma.masked:
        return None
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list | np.ndarray):
            items = zip(v["key"], v["value"])
        else:
            items = v.items()
        return tuple(sorted(((_canon(k, digits), _canon(x, digits)) for k, x in items), key=repr))
    if isinstance(v, list | tuple | np.ndarray):
        if len(v) and all(isinstance(e, tuple) and len(e) == 2 for e in v) and not isinstance(v, np.ndarray):
            return tuple(sorted(((_canon(k, digits), _canon(x, digits)) for k, x in v), key=repr))
        return tuple(_canon(e, digits) for e in v)
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_canon(v, digits) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=cols)
    return cols, rows_of(pdf, cols, digits)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, base_dir: str, digits: int = 7, rel: float = 1e-9) -> None:
    """Same columns, same row count and pairwise equal rows (floats within ``rel``)."""
    cols, got = spark_rows(df, 17)
    con = duck(base_dir)
    expected_df = con.sql(sql).df()
    assert list(expected_df.columns) == cols, (list(expected_df.columns), cols)
    exp = rows_of(expected_df, cols, 17)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    def key(row):
        return repr(_canon(row, digits))

    got.sort(key=key)
    exp.sort(key=key)
    diffs = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
