"""Properties over generated readings: round trips, idempotence, conservation, partition independence."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import frames as fr
from tessera.operators import readings as rd
from tessera.sources import csv as csvsrc
from tessera.sources.tables import READINGS_SCHEMA
from tests.oracle import spark_rows

# Made-up readings: a few files and settings, odd values included.
VALUES = st.sampled_from(["1.5", "-2", "1e3", "4x4", "1,200", "4X4", "NaN", " 3 ", None, "0", "-0.0"])
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["D:\\d\\m1\\a.alg", "D:\\d\\m2\\a.alg", "b.alg", "D:\\d\\m1\\c.ALG"]),
        st.sampled_from(["Gun", "Beam MP", "Misc"]),
        st.sampled_from(["g", None, "SA 1"]),
        st.sampled_from(["TiltA", "MagCal", "DistCal"]),
        st.sampled_from(["x", "y"]),
        VALUES,
        st.integers(min_value=2, max_value=8),
    ),
    min_size=1,
    max_size=40,
)

FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(f, "2026-01-01 00:00:00", h1, h2, h3, None, h5, v, ln) for f, h1, h2, h3, h5, v, ln in rows]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def _rules(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    return (
        spark.read.parquet(os.path.join(base, "group_rules.parquet")),
        spark.read.parquet(os.path.join(base, "feature_exclusions.parquet")),
    )


@FAST
@given(rows=ROWS)
def test_kept_plus_rejected_is_input(spark, data_root, rows):
    df = _frame(spark, rows)
    kept = rd.clean_readings(df).count()
    rejected = rd.value_quarantine(df).where("reason = 'pattern'").count()
    assert kept + rejected == len(rows)


@FAST
@given(rows=ROWS)
def test_dedup_idempotent_and_partition_free(spark, data_root, rows):
    rules, excl = _rules(spark, data_root)
    grouped = rd.grouped_readings(_frame(spark, rows), rules, excl)
    once = rd.dedup_readings(grouped)
    again = rd.dedup_readings(
        once.withColumn("feature_name", F.lit("f")).select(
            "entity", "machine", "feature_name", "group_name", "FeatureName_io", "line_no", "value"
        )
    )
    shuffled = rd.dedup_readings(grouped.repartition(7))
    assert spark_rows(once)[1] == spark_rows(again)[1] == spark_rows(shuffled)[1]


@FAST
@given(rows=ROWS)
def test_pivot_unpivot_round_trip(spark, data_root, rows):
    rules, excl = _rules(spark, data_root)
    dedup = rd.dedup_readings(rd.grouped_readings(_frame(spark, rows), rules, excl))
    names = sorted({r.FeatureName_io for r in dedup.select("FeatureName_io").distinct().collect()})
    if not names:
        return
    wide, aliases = rd.pivot_wide(dedup, names)
    back = rd.unpivot_wide(wide, aliases)
    present = back.join(dedup.select("entity", "FeatureName_io"), ["entity", "FeatureName_io"], "left_semi")
    assert spark_rows(present)[1] == spark_rows(dedup.select("entity", "FeatureName_io", "value"))[1]


def test_frame_helpers(spark):
    df = spark.createDataFrame(
        [(1, "NA", 3.0), (2, "b", None), (3, "c", float("nan")), (4, "NULL", 1.0)], "k int, s string, x double"
    )
    assert [r.k for r in fr.drop_incomplete(df).collect()] == [1, 4]
    assert [r.k for r in fr.filter_pattern(df, "s", "^[a-z]$").collect()] == [2, 3]
    assert [r.s for r in df.select(fr.null_sentinels("s", ["NA", "NULL"]).alias("s")).collect()] == [None, "b", "c", None]
    ordered = fr.sort_rows(df, "x", descending=True, tiebreak=["k"]).collect()
    assert [r.k for r in ordered][-1] == 2
    assert [r.k for r in fr.head_rows(df, ["k"], 2).collect()] == [1, 2]


def test_inferred_scan_and_thousands(spark):
    folder = tempfile.mkdtemp(prefix="infer-")
    # Made-up delivered rows.
    with open(os.path.join(folder, "t.txt"), "w", encoding="utf-8") as fh:
        fh.write('n,amount,label\n1,2.5,"a, b"\n2,3.5,c\n')
    df = csvsrc.csv_scan_inferred(spark, os.path.join(folder, "t.txt"))
    assert dict(df.dtypes) == {"n": "int", "amount": "double", "label": "string"}
    assert [r.label for r in df.orderBy("n").collect()] == ["a, b", "c"]
    cells = spark.createDataFrame([("2,256",), ("12k",), ("1,2",), ("1,234,567.5",)], "v string")
    got = [r.v for r in cells.select(csvsrc.strip_thousands("v").alias("v")).collect()]
    assert got == ["2256", "12k", "1,2", "1234567.5"]


def test_layout_does_not_change_results(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rules, excl = _rules(spark, data_root)
    readings = spark.read.schema(READINGS_SCHEMA).parquet(os.path.join(base, "readings.parquet"))
    wide_copy = tempfile.mkdtemp(prefix="wide-readings-")
    readings.repartition(32).write.mode("overwrite").parquet(wide_copy)
    wide = spark.read.schema(READINGS_SCHEMA).parquet(wide_copy)
    results = [
        spark_rows(rd.dedup_readings(rd.grouped_readings(src, rules, excl)))[1]
        for src in (readings, wide)
    ]
    assert all(r == results[0] for r in results[1:])


def test_readings_are_dealt_by_key_before_they_are_combined(spark, data_root):
    # Sorting the rows of a large scan task by key would spill them all.
    row = ("D:\\d\\m1\\a.alg", "Gun", "g", "TiltA", "x", "1.5", 2)
    grouped = rd.grouped_readings(_frame(spark, [row]), *_rules(spark, data_root))
    plan = rd.dedup_readings(grouped)._jdf.queryExecution().executedPlan().toString()
    dealt = plan.index("Exchange hashpartitioning(entity")
    assert "min(" in plan[:dealt] and "min(" not in plan[dealt:]


def test_entities_are_dealt_once_and_large_ones_by_setting(spark, data_root, monkeypatch):
    rows = [(f"D:\\d\\m1\\{f}.alg", "Gun", "g", f"Tilt{i}", "x", str(i), i) for f in "ab" for i in range(5)]
    readings = _frame(spark, rows + rows[:3])
    grouped = rd.grouped_readings(readings, *_rules(spark, data_root))
    tasks = rd.entity_tasks(readings)
    together = rd.feature_matrix(rd.dedup_readings(grouped, tasks))
    plan = together._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(entity") == 1
    assert spark_rows(together)[1] == spark_rows(rd.feature_matrix(rd.dedup_readings(grouped)))[1]
    monkeypatch.setattr(rd, "ROWS_PER_TASK", 8)
    assert rd.entity_tasks(readings) == tasks
    monkeypatch.setattr(rd, "ROWS_PER_TASK", 7)
    assert rd.entity_tasks(readings) is None
    assert rd.entity_tasks(readings.limit(0)) == spark.sparkContext.defaultParallelism
