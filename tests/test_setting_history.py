"""Setting history against a plain loop over each machine's files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import readings as rd
from tessera.plans import readings as jobs


def plain_history(dedup, readings):
    times = {}
    for name, text in readings:
        for layout in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
            try:
                when = dt.datetime.strptime(text or "", layout)
            except ValueError:
                continue
            entity = name.rsplit("\\", 1)[-1]
            times[entity] = min(when, times.get(entity, when))
    rows, last = set(), {}
    for r in sorted((r for r in dedup if r.machine is not None and r.value is not None and r.entity in times), key=lambda r: (times[r.entity], r.entity)):
        entity, value = last.get((r.machine, r.FeatureName_io), (None, None))
        rows.add((r.machine, r.FeatureName_io, r.entity, times[r.entity], r.value, entity, value, None if value is None else r.value - value))
        last[r.machine, r.FeatureName_io] = (r.entity, r.value)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_plain_loop(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    readings = spark.read.parquet(f"{base}/readings.parquet").select("FileName", "LastWriteTime").distinct().collect()
    got = jobs.setting_history(spark, base).collect()
    assert {tuple(r) for r in got} == plain_history(jobs.load_dedup(spark, base).collect(), readings) and len(got) > 1000
    assert len({(r.entity, r.FeatureName_io) for r in got}) == len(got)


def test_shuffled_and_repeated_input_changes_nothing(spark, sf_tiny):
    dedup = jobs.load_dedup(spark, sf_tiny)
    readings = spark.read.parquet(f"{sf_tiny}/readings.parquet")
    one = rd.setting_history(dedup, rd.write_times(readings))
    two = rd.setting_history(dedup.orderBy(F.rand(3)), rd.write_times(readings.union(readings.limit(500)).orderBy(F.rand(4))))
    assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_all_settings_of_a_file_are_dealt_together(spark, sf_tiny):
    # Files cut into single settings repeat their names in every row that is shuffled.
    plan = jobs.setting_history(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(machine" in line]
    assert dealt and not any("FeatureName_io" in line for line in dealt)
