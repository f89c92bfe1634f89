"""Validation verdicts, address splits and approximate counts against direct computations."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import ingest as jobs
from tessera.plans import readings as reading_jobs
from tessera.sources.csv import parse_csv_bytes

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def _is_date(v: str) -> bool:
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
        return False
    try:
        dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
        return True
    except ValueError:
        return False


def _violations(rule: str, arg, values: list) -> int:
    bad = 0
    for v in values:
        if rule == "required":
            bad += v is None
        elif v is None:
            continue
        elif rule == "number":
            bad += not NUMBER.match(v)
        elif rule == "integer":
            bad += not INTEGER.match(v)
        elif rule == "date":
            bad += not _is_date(v)
        elif rule == "pattern":
            bad += re.search(arg, v) is None
        elif rule == "domain":
            bad += v not in arg.split("|")
        elif rule == "range":
            if NUMBER.match(v):
                lo, hi = (float(x) for x in arg.split("..", 1))
                bad += not (lo <= float(v) <= hi)
    return bad


def _verdict(header, records, rules) -> tuple[int, int]:
    errors = warnings = 0
    for r in rules.itertuples(index=False):
        cols = r.column_name.split(",")
        if any(c not in header for c in cols):
            n = len(records)
        elif r.rule == "unique":
            idx = [header.index(c) for c in cols]
            keys = [tuple(rec[i] for i in idx) for rec in records]
            keys = [k for k in keys if all(x is not None for x in k)]
            counts = pd.Series(keys, dtype=object).value_counts() if keys else pd.Series(dtype=int)
            n = int(sum(c for c in counts if c >= 2))
        else:
            n = _violations(r.rule, r.arg, [rec[header.index(cols[0])] for rec in records])
        if r.severity == "error":
            errors += n
        else:
            warnings += n
    return errors, warnings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_feeds_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    files = pd.read_parquet(os.path.join(base, "feed_files.parquet"))
    rules = pd.read_parquet(os.path.join(base, "validation_rules.parquet")).drop_duplicates(
        ["feed", "column_name", "rule"]
    )
    parsed = {p: parse_csv_bytes(c) for p, c in zip(files.archive_path, files.content)}
    got = jobs.validate_feeds(spark, base).collect()
    assert got
    arrivals = pd.read_parquet(os.path.join(base, "arrivals.parquet")).drop_duplicates("arrival_id")
    path_of = dict(zip(arrivals.arrival_id, arrivals.archive_path.str.replace("+", " ", regex=False)))
    for row in got:
        _, header, records, _ = parsed[path_of[row.arrival_id]]
        e, w = _verdict(header, records, rules[rules.feed == row.feed])
        assert (row.rows, row.errors, row.warnings) == (len(records), e, w), row.arrival_id
        want = "failure" if e else ("warning" if w else "success")
        assert row.verdict == want and row.message.startswith(want)


def test_split_addresses_direct(spark, sf_small):
    got = jobs.split_addresses(spark, sf_small).collect()
    assert got
    for r in got:
        parts = r.address.split(",", 2)
        parts += [None] * (3 - len(parts))
        assert (r.street, r.city, r.state) == tuple(parts)
        assert r.joined == (r.address if None not in parts else None)


def test_approx_distinct_files_error_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    grouped = reading_jobs.grouped_readings(spark, base)
    counted = grouped.groupBy("FeatureName_io").agg(F.count_distinct("entity").alias("c"))
    exact = {r.FeatureName_io: r.c for r in counted.collect()}
    approx = {r.FeatureName_io: r.approx_files for r in reading_jobs.approx_distinct_files(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_fences_rank_error(spark, sf_small):
    grouped = reading_jobs.grouped_readings(spark, sf_small).where("value IS NOT NULL")
    values = {}
    for r in grouped.select("FeatureName_io", "value").collect():
        values.setdefault(r.FeatureName_io, []).append(r.value)
    for r in reading_jobs.approx_feature_fences(spark, sf_small).collect():
        vals = sorted(values[r.FeatureName_io])
        n = len(vals)
        assert r.n == n
        for q, p in [(r.q1, 0.25), (r.q3, 0.75)]:
            assert q in vals
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            assert lo <= (p + 0.01) * n + 1 and hi >= (p - 0.01) * n - 1
        assert r.lower_fence == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
