"""Jobs over instrument readings: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the tables as ``<name>.parquet``.  The jobs
only compose operators; they read exactly the tables they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import outliers as ol
from tessera.operators import readings as rd
from tessera.operators import stats as st
from tessera.session import materialize, work_dir
from tessera.sources.tables import Tables


def load_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rd.grouped_readings(t.readings, t.group_rules, t.feature_exclusions)


def load_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rd.dedup_readings(load_grouped(spark, base_dir), rd.entity_tasks(Tables(spark, base_dir).readings))


def clean_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed long readings with entity, machine, feature name and parsed value."""
    return rd.clean_readings(Tables(spark, base_dir).readings)


def value_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reading rows rejected by the value filter or not readable as numbers.

    They are written as the table ``value_quarantine`` beside ``clean_readings`` below
    ``out_dir``, by default a new folder below the session's checkpoint folder.
    """
    readings = Tables(spark, base_dir).readings
    out = out_dir or work_dir(spark, "readings")
    rd.clean_readings(readings).write.parquet(f"{out}/clean_readings")
    rd.value_quarantine(readings).write.parquet(f"{out}/value_quarantine")
    return spark.read.parquet(f"{out}/value_quarantine")


def value_filter_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed and kept by the value filter per machine."""
    return rd.value_filter_loss(Tables(spark, base_dir).readings)


def path_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder, base name, machine, extension and pieces of every distinct export path."""
    return rd.path_parts(Tables(spark, base_dir).readings)


def classify_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every distinct header combination by the first matching rule."""
    t = Tables(spark, base_dir)
    return rd.classify_features(t.readings, t.group_rules)


def grouped_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings with group keys, excluded settings dropped."""
    return load_grouped(spark, base_dir)


def dedup_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """First reading per instrument file and feature key."""
    return load_dedup(spark, base_dir)


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per instrument file with a map of all its feature values."""
    return rd.feature_matrix(load_dedup(spark, base_dir))


def feature_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings measured on several lines of one file, with first and last value."""
    return rd.feature_conflicts(load_grouped(spark, base_dir))


def search_features(spark: SparkSession, base_dir: str, pattern: str = "Stig") -> DataFrame:
    """Feature names matching a case-sensitive pattern with row and file counts."""
    return rd.search_features(clean_readings(spark, base_dir), pattern)


def entity_slices(spark: SparkSession, base_dir: str, start: int = 11, stop: int = 23) -> DataFrame:
    """A fixed character slice of every instrument file's base name."""
    return rd.entity_slices(clean_readings(spark, base_dir), start, stop)


def feature_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's feature keys as one '|'-joined search string in line order."""
    return rd.feature_lists(load_dedup(spark, base_dir))


def machine_daily_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and reading rows per machine and write day."""
    return rd.machine_daily_files(Tables(spark, base_dir).readings)


def readings_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the raw readings: type, rows, nulls and distinct values."""
    return st.readings_profile(Tables(spark, base_dir).readings)


def describe_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of each feature's file values."""
    return st.describe_features(load_dedup(spark, base_dir))


def zero_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, files reading exactly zero."""
    return st.zero_counts(load_dedup(spark, base_dir))


def column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine and feature: sum, product, mean, deviation, variance and extremes."""
    return st.column_stats(load_dedup(spark, base_dir))


def arg_extrema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, the files holding the smallest and largest value."""
    return st.arg_extrema(load_dedup(spark, base_dir))


def top_values_per_feature(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per feature, the files with the ``k`` largest values."""
    return st.top_values_per_feature(load_dedup(spark, base_dir), k)


def approx_distinct_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct files per feature key without an exact distinct count."""
    return st.approx_distinct_files(load_grouped(spark, base_dir))


def approx_feature_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles and Tukey inner fences per feature over all readings."""
    return st.approx_feature_fences(load_grouped(spark, base_dir))


def outliers_zscore(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """File values more than ``k`` standard deviations from their feature's mean."""
    return ol.outliers_zscore(load_dedup(spark, base_dir), k)


def outliers_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    """File values outside their feature's interquartile range."""
    return ol.outliers_iqr(load_dedup(spark, base_dir))


def outliers_tukey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mild and extreme outliers by Tukey's fences."""
    return ol.outliers_tukey(load_dedup(spark, base_dir))


def treat_outliers(spark: SparkSession, base_dir: str, action: str = "replace") -> DataFrame:
    """Tukey outliers replaced by the feature mean (or removed, or only flagged)."""
    return ol.treat_outliers(load_dedup(spark, base_dir), action)


def first_reading_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each file's first reading lies within its feature's Tukey inner fences."""
    grouped = load_grouped(spark, base_dir)
    return ol.first_reading_fences(load_dedup(spark, base_dir), grouped)


def setting_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every setting of each machine changed from one exported file to the next."""
    readings = Tables(spark, base_dir).readings
    tasks = rd.entity_tasks(readings)
    return rd.setting_history(rd.dedup_readings(load_grouped(spark, base_dir), tasks), rd.write_times(readings), tasks)


def readings_matrix_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The matrix of files by features, too large for one machine, times the vector of feature means."""
    return st.matrix_product(materialize(load_dedup(spark, base_dir).select("entity", "FeatureName_io", "value"), "matrix-cells"))
