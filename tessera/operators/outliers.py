"""Outlier flags and treatments per feature.

Each operator computes per-feature statistics in one grouped pass and joins them
back to the rows by key.  The statistics table has one row per feature and is
broadcast.  Without the hint, larger inputs are planned as a join that shuffles all
rows by feature before it turns out how short the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles
from tessera.operators.stats import tukey_fences

KEY = "FeatureName_io"


def quartiles(df: DataFrame, key: str = KEY) -> DataFrame:
    """Exact interpolated first and third quartiles per key over non-null values."""
    return exact_quantiles(df, [key], "value", [0.25, 0.75], ["q1", "q3"]).drop("n")


def outliers_zscore(dedup: DataFrame, k: float = 3.0) -> DataFrame:
    """Flag values more than ``k`` population deviations from their feature's mean.

    A zero deviation gives a null z and no outlier; a null value gives nulls.
    """
    stats = dedup.groupBy(KEY).agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
    z = F.when(F.col("_sd") != 0, (F.col("value") - F.col("_mean")) / F.col("_sd"))
    flag = F.when(F.col("value").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.abs(z) > F.lit(k), F.lit(False))
    )
    return dedup.join(F.broadcast(stats), KEY, "left").select("entity", KEY, "value", z.alias("z"), flag.alias("is_outlier"))


def outliers_iqr(dedup: DataFrame) -> DataFrame:
    """Flag values strictly outside ``[q1, q3]``; values on a quartile are inside."""
    q = quartiles(dedup)
    flag = (F.col("value") < F.col("q1")) | (F.col("value") > F.col("q3"))
    return dedup.join(F.broadcast(q), KEY, "left").select("entity", KEY, "value", "q1", "q3", flag.alias("is_outlier"))


def _tukey_classified(dedup: DataFrame, inner: float = 1.5, outer: float = 3.0, with_mean: bool = False) -> DataFrame:
    extra = [F.avg("value").alias("_mean")] if with_mean else None
    q = exact_quantiles(dedup, [KEY], "value", [0.25, 0.75], ["q1", "q3"], extra=extra).drop("n")
    li, ui = tukey_fences(k=inner)
    lo, uo = tukey_fences(k=outer)
    v = F.col("value")
    cls = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when((v < lo) | (v > uo), F.lit("extreme"))
        .when((v < li) | (v > ui), F.lit("mild"))
        .otherwise(F.lit("none"))
    )
    return dedup.join(F.broadcast(q), KEY, "left").select(
        "*", li.alias("lower_inner"), ui.alias("upper_inner"), cls.alias("outlier_class")
    )


def outliers_tukey(dedup: DataFrame, inner: float = 1.5, outer: float = 3.0) -> DataFrame:
    """Classify values as 'extreme' beyond the outer fences, 'mild' beyond the inner, else 'none'."""
    return _tukey_classified(dedup, inner, outer).select(
        "entity", KEY, "value", "lower_inner", "upper_inner", "outlier_class"
    )


TREATMENTS = ("replace", "remove", "flag")


def treat_outliers(dedup: DataFrame, action: str = "replace") -> DataFrame:
    """Handle Tukey outliers (mild or extreme) of each feature.

    ``replace``: ``treated`` is the feature's mean over all non-null values for
    outliers and the value otherwise.  ``remove``: outlier rows are dropped.
    ``flag``: every row is kept and only ``replaced`` marks outliers.
    """
    if action not in TREATMENTS:
        raise ValueError(f"action must be one of {TREATMENTS}")
    tk = _tukey_classified(dedup, with_mean=True)
    is_out = F.when(F.col("value").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("outlier_class").isin("mild", "extreme")
    )
    tk = tk.withColumn("replaced", is_out)
    if action == "remove":
        tk = tk.where(~F.coalesce(F.col("replaced"), F.lit(False)))
    if action == "replace":
        treated = F.when(F.col("replaced"), F.col("_mean")).otherwise(F.col("value"))
    else:
        treated = F.col("value")
    return tk.select("entity", KEY, "value", treated.alias("treated"), "replaced")


def first_reading_fences(dedup: DataFrame, grouped: DataFrame, k: float = 1.5) -> DataFrame:
    """Whether each file's first reading lies within its feature's inner fences.

    The fences come from every non-null reading of the feature, repeats counted.
    """
    q = quartiles(grouped)
    lo, hi = tukey_fences(k=k)
    fences = q.select(KEY, lo.alias("lower_fence"), hi.alias("upper_fence"))
    v = F.col("value")
    in_spec = (F.col("lower_fence") <= v) & (v <= F.col("upper_fence"))
    return dedup.join(F.broadcast(fences), KEY, "left").select(
        "entity", KEY, "value", "lower_fence", "upper_fence", in_spec.alias("in_spec")
    )
