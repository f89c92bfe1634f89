"""File-level sources and sinks: inventories, images, Parquet and CSV outputs, JDBC.

Inventories and image folders are read through Spark's ``binaryFile`` and
``image`` sources, so listing and decoding run in the executors; nothing opens
files on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files below ``folder`` (optionally matching ``glob``): path, folder, name, size, modified.

    File contents are not read: only the columns listed are selected, which the
    binary-file source serves from the listing.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder).select("path", "length", "modificationTime")
    return files.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("name"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
    )


def image_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded images: origin, height, width, channels and pixels as ``array<array<array<int>>>``.

    Spark's image source stores bytes row-major in BGR order; the pixels here are
    re-ordered to RGB, one ``[r, g, b]`` triple per pixel.
    """
    raw = spark.read.format("image").option("dropInvalid", True).load(folder)
    img = raw.select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("data"),
    )
    return img.select(
        "origin",
        "height",
        "width",
        "channels",
        F.transform(
            F.sequence(F.lit(0), F.col("height") - 1),
            lambda r: F.transform(
                F.sequence(F.lit(0), F.col("width") - 1),
                lambda c: F.transform(
                    F.sequence(F.col("channels") - 1, F.lit(0), F.lit(-1)),
                    lambda ch: F.conv(
                        F.hex(F.substring(F.col("data"), (r * F.col("width") + c) * F.col("channels") + ch + 1, 1)),
                        16,
                        10,
                    ).cast("int"),
                ),
            ),
        ).alias("pixels"),
    )


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write Parquet; the job commit makes the output appear whole."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write headed CSV with doubled-quote escaping, readable by the CSV scans here.

    Spaces around values are kept; an empty text is written as two quotes, a null as nothing.
    """
    df.write.mode(mode).options(
        header=header, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def jdbc_load(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    truncate: bool = False,
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> str:
    """Append rows to a database table, optionally emptying it first; returns 'Success' or the error.

    ``column_types`` (such as ``"title VARCHAR(200)"``) sets the database types used
    when the table has to be created.  Each partition writes in batches of
    ``batch_size`` rows over its own connection.
    """
    props = dict(properties or {})
    writer = df.write.option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    try:
        if truncate:
            writer.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)
        else:
            writer.mode("append").jdbc(url, table, properties=props)
        return "Success"
    except Exception as exc:  # the caller records the failure text
        return str(exc).splitlines()[0]


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a table or a query; with a partition column the read is split into parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions or 8)
        )
    return reader.load()
