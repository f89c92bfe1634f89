"""Profiles and summary statistics of readings and per-file feature values.

All statistics are single aggregations with map-side partial aggregation, so a
hot machine or feature is reduced on every mapper before any shuffle.  Exact
quantiles go through :mod:`tessera.operators.quantiles`, which never gathers a
whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import approx_quantiles, exact_quantiles


def readings_profile(readings: DataFrame) -> DataFrame:
    """Per stored column: position, type, rows, nulls and exact distinct non-null values.

    The table is unpivoted to ``(column, value)`` and reduced to one row per
    distinct value with a count; the per-column summary then only sums those.
    """
    fields = readings.schema.fields
    types = {f.name: f.dataType.simpleString() for f in fields}
    names = [f.name for f in fields]
    long = readings.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("c"), F.col(n).cast("string").alias("v")) for n in names])
        ).alias("_e")
    )
    per_value = long.groupBy(F.col("_e.c").alias("column_name"), F.col("_e.v").alias("v")).agg(
        F.count(F.lit(1)).alias("k")
    )
    summary = per_value.groupBy("column_name").agg(
        F.sum("k").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("k"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("v").alias("distinct_values"),
    )
    position = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    dtype = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    return summary.select(
        "column_name",
        position[F.col("column_name")].cast("int").alias("position"),
        dtype[F.col("column_name")].alias("data_type"),
        F.col("rows").cast("bigint").alias("rows"),
        "nulls",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    )


def describe_features(dedup: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per feature."""
    moments = [
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    quarts = exact_quantiles(
        dedup, ["FeatureName_io"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], extra=moments
    )
    return quarts.select(
        "FeatureName_io", F.col("n").alias("count"), "mean", "std", "min", "q1", "median", "q3", "max"
    )


def zero_counts(dedup: DataFrame) -> DataFrame:
    """Per feature: non-null values, exact zeros (minus zero included) and nulls."""
    return dedup.groupBy("FeatureName_io").agg(
        F.count("value").alias("values"),
        F.count_if(F.col("value") == 0.0).alias("zeros"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )


def column_stats(dedup: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sum, product, mean, population deviation and variance, extremes per group.

    The product is computed in double precision and may overflow or underflow.
    """
    keys = list(by) if by is not None else ["machine", "FeatureName_io"]
    return (
        dedup.where(F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("value").alias("total"),
            F.product("value").alias("product"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std_pop"),
            F.var_pop("value").alias("var_pop"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )


def arg_extrema(dedup: DataFrame) -> DataFrame:
    """Smallest and largest value per feature and the entity holding each (ties: smallest entity)."""
    return (
        dedup.where(F.col("value").isNotNull())
        .groupBy("FeatureName_io")
        .agg(
            F.min(F.struct("value", "entity")).alias("_lo"),
            F.min_by("entity", F.struct((-F.col("value")).alias("nv"), "entity")).alias("max_entity"),
            F.max("value").alias("max_value"),
        )
        .select(
            "FeatureName_io",
            F.col("_lo.value").alias("min_value"),
            F.col("_lo.entity").alias("min_entity"),
            "max_value",
            "max_entity",
        )
    )


def top_values_per_feature(dedup: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest values per feature, ties by entity ascending.

    ``row_number() <= k`` is planned with a group limit before the shuffle, so each
    mapper forwards at most ``k`` rows per feature.
    """
    w = Window.partitionBy("FeatureName_io").orderBy(F.col("value").desc(), F.col("entity").asc())
    return (
        dedup.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("FeatureName_io", F.col("rank").cast("int").alias("rank"), "entity", "value")
    )


def approx_distinct_files(grouped: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Estimated distinct entities per feature key, in one pass.

    A theta sketch keeps up to ``2 ** log2_entries`` hashes per key: smaller counts are
    exact, larger ones are off by about one percent.  A sketch skips empty texts, so each
    entity gets a letter in front.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg('=' || entity, {log2_entries}))")
    return grouped.groupBy("FeatureName_io").agg(sketch.cast("double").alias("approx_files"))


def tukey_fences(q1: str = "q1", q3: str = "q3", k: float = 1.5):
    """Lower and upper fences ``k`` interquartile ranges beyond the quartiles."""
    iqr = F.col(q3) - F.col(q1)
    return F.col(q1) - F.lit(k) * iqr, F.col(q3) + F.lit(k) * iqr


def approx_feature_fences(grouped: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Sketch quartiles and Tukey inner fences per feature over all non-null readings."""
    q = approx_quantiles(grouped, ["FeatureName_io"], "value", [0.25, 0.75], ["q1", "q3"], accuracy)
    lo, hi = tukey_fences()
    return q.select("FeatureName_io", "n", "q1", "q3", lo.alias("lower_fence"), hi.alias("upper_fence"))


def matrix_product(dedup: DataFrame) -> DataFrame:
    """The matrix of files by features times the vector of feature means, per file.

    The matrix stays in its long form, one row per cell, and meets the vector by feature, so
    neither needs to fit one machine; a missing cell counts as 0 and adds nothing.
    """
    means = dedup.groupBy("FeatureName_io").agg(F.avg("value").alias("x"))
    products = dedup.join(means, "FeatureName_io").groupBy("entity")
    return products.agg(F.coalesce(F.sum(F.col("value") * F.col("x")), F.lit(0.0)).alias("product"), F.count("value").alias("n_values"))
