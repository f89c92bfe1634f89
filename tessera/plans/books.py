"""Jobs over the book edit log; each takes ``(spark, base_dir)``.

The record table is a :class:`VersionedTable` of ``(title, pages, position)``:
it is created when absent, and each applied batch of edits is published as a
new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import books as bk
from tessera.session import work_dir
from tessera.sources.tables import Tables
from tessera.sources.versioned import VersionedTable

BOOKS_SCHEMA = "title string, pages bigint, position bigint"


def apply_edit_batch(spark: SparkSession, table: VersionedTable, edits: DataFrame) -> DataFrame:
    """Apply a batch of edits on top of the table's current version and publish the result."""
    table.create_if_absent()
    rows, touched = bk.replay(table.read(), edits)
    table.publish(rows, note="edits")
    return touched


def _replayed(spark: SparkSession, base_dir: str):
    return bk.replay(bk.empty_books(spark), Tables(spark, base_dir).book_edits)


def apply_book_edits(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Final rows of the record table after replaying the whole edit log from an empty table."""
    table = VersionedTable(spark, table_root or work_dir(spark, "books"), BOOKS_SCHEMA)
    rows, _ = _replayed(spark, base_dir)
    table.create_if_absent()
    table.publish(rows, note="edits")
    return table.read().select("title", "pages")


def book_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per title of the final table: pages of its earliest row and its row count."""
    rows, _ = _replayed(spark, base_dir)
    return bk.book_lookup(rows)


def book_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows changed by every update edit, applied in log order."""
    _, touched = _replayed(spark, base_dir)
    return touched.where(F.col("action") == "update").select("edit_id", F.col("rows").alias("rows_updated"))


def book_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed by every delete edit, applied in log order."""
    _, touched = _replayed(spark, base_dir)
    return touched.where(F.col("action") == "delete").select("edit_id", F.col("rows").alias("rows_deleted"))
