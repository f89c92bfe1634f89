"""Outlier operators join rows with the statistics of their feature without dealing rows by feature."""

from __future__ import annotations

from tessera.operators import outliers as ol


def test_rows_are_not_shuffled_by_feature_to_meet_its_statistics(spark):
    rows = [(f"f{i}", "a", float(i % 7)) for i in range(60)] + [("f60", "a", 500.0), ("f61", "b", None)]
    dedup = spark.createDataFrame(rows, "entity string, FeatureName_io string, value double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # What the planner does with tables that may be large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ol.outliers_zscore(dedup)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r.entity: r.is_outlier for r in found.collect()} == {e: None if v is None else v == 500.0 for e, _, v in rows}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
