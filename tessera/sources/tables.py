"""Readers for the Parquet tables the jobs consume.

Every reader states its schema instead of inferring it, so a job reads exactly the
columns it names (Parquet prunes the rest) and text stays text: instrument values
such as ``4x4`` or ``1,200`` must never be coerced by a reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("FileName", T.StringType()),
        T.StructField("LastWriteTime", T.StringType()),
        T.StructField("Header_1", T.StringType()),
        T.StructField("Header_2", T.StringType()),
        T.StructField("Header_3", T.StringType()),
        T.StructField("Header_4", T.StringType()),
        T.StructField("Header_5", T.StringType()),
        T.StructField("Value", T.StringType()),
        T.StructField("LineNo", T.LongType()),
    ]
)

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("env", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("archive_datetime", T.StringType()),
        T.StructField("bucket_name", T.StringType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

GROUP_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("header_1_in", T.ArrayType(T.StringType())),
        T.StructField("header_2_prefix", T.ArrayType(T.StringType())),
        T.StructField("header_2_contains", T.StringType()),
        T.StructField("header_2_equals", T.StringType()),
        T.StructField("header_3_in", T.ArrayType(T.StringType())),
        T.StructField("group_name", T.StringType()),
    ]
)

FEATURE_EXCLUSIONS_SCHEMA = T.StructType(
    [
        T.StructField("group_name", T.StringType()),
        T.StructField("feature_name", T.StringType()),
    ]
)

MODEL_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("inputs", T.StringType()),
        T.StructField("outputs", T.StringType()),
    ]
)

MODEL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("output_name", T.StringType()),
        T.StructField("input_name", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("fill_value", T.DoubleType()),
    ]
)

SPEC_LIMITS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("FeatureName_io", T.StringType()),
        T.StructField("lower_limit", T.DoubleType()),
        T.StructField("upper_limit", T.DoubleType()),
    ]
)

FEED_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("validate", T.BooleanType()),
        T.StructField("publish", T.BooleanType()),
        T.StructField("recipient_key", T.StringType()),
        T.StructField("dom_id", T.StringType()),
    ]
)

CONFIG_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("env", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

VALIDATION_RULES_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("arg", T.StringType()),
        T.StructField("severity", T.StringType()),
    ]
)

BOOK_EDITS_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("pages", T.LongType()),
        T.StructField("new_title", T.StringType()),
        T.StructField("new_pages", T.LongType()),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "arrivals": ARRIVALS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "group_rules": GROUP_RULES_SCHEMA,
    "feature_exclusions": FEATURE_EXCLUSIONS_SCHEMA,
    "model_catalog": MODEL_CATALOG_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "spec_limits": SPEC_LIMITS_SCHEMA,
    "feed_registry": FEED_REGISTRY_SCHEMA,
    "config_items": CONFIG_ITEMS_SCHEMA,
    "validation_rules": VALIDATION_RULES_SCHEMA,
    "book_edits": BOOK_EDITS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder, so a job states what it reads."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A table stored as a folder of Parquet files is streamed as that folder; a
    table stored as one file is streamed from its parent folder restricted to
    that file name, since a file stream always watches a folder.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
