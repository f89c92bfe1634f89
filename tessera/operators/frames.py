"""General DataFrame helpers used across the jobs: projection, filtering, casting,
splitting, profiling, sorting.

Each helper states the exact null and ordering behaviour, since the row-oriented
tools these jobs replace leave them implicit: rows have no order unless one is
given, a regex test on a null is false only where said, and casts are strict or
lenient by choice.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as tx


def align_columns(df: DataFrame, names: list[str], dtype: str = "double") -> DataFrame:
    """Project to ``names`` in order; names the frame lacks become null columns of ``dtype``."""
    have = set(df.columns)
    return df.select(*[F.col(f"`{n}`") if n in have else F.lit(None).cast(dtype).alias(n) for n in names])


def filter_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose column matches a case-sensitive regular expression anywhere."""
    return df.where(F.col(column).rlike(pattern))


def reject_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose column matches; rows with a null in the column are kept."""
    return df.where(~F.coalesce(F.col(column).rlike(pattern), F.lit(False)))


def filter_loss(before: DataFrame, predicate: Column) -> DataFrame:
    """Rows in, kept and removed by a filter, in one pass."""
    return before.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("rows_kept"),
    ).withColumn("rows_removed", F.col("rows_in") - F.col("rows_kept"))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with any null (NaN counts as missing for floating columns)."""
    return df.na.drop("any", subset=subset)


def cast_numeric(column: str | Column, strict: bool = False) -> Column:
    """Text to double.  Lenient: null unless a plain decimal.  Strict: fails the query on bad text."""
    c = F.col(column) if isinstance(column, str) else column
    if strict:
        return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
            F.when(F.trim(c).rlike(tx.DECIMAL_PATTERN), F.trim(c).cast("double")).otherwise(
                F.raise_error(F.concat(F.lit("not a number: "), c))
            )
        )
    return tx.parse_decimal(c)


def null_sentinels(column: str | Column, markers: list[str]) -> Column:
    """Marker texts (such as ``NULL`` or ``NA``) as SQL null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isin(markers), F.lit(None)).otherwise(c)


def split_columns(df: DataFrame, column: str, sep: str, n: int, names: list[str]) -> DataFrame:
    """Split at the first ``n`` literal separators into ``n + 1`` columns; missing pieces are null."""
    parts = F.split(F.col(column), re.escape(sep), n + 1)
    return df.select("*", *[F.get(parts, i).alias(names[i]) for i in range(n + 1)])


def rsplit_columns(df: DataFrame, column: str, sep: str, n: int, names: list[str]) -> DataFrame:
    """Split at the last ``n`` literal separators; the first column keeps the remainder.

    With fewer separators the pieces fill from the left and the rest are null.
    """
    parts = F.split(F.col(column), re.escape(sep), -1)
    size = F.size(parts)
    long = size > n + 1
    exprs = [F.when(long, F.array_join(F.slice(parts, 1, size - n), sep)).otherwise(F.get(parts, 0)).alias(names[0])]
    for i in range(1, n + 1):
        exprs.append(F.when(long, F.get(parts, size - n - 1 + i)).otherwise(F.get(parts, i)).alias(names[i]))
    return df.select("*", *exprs)


def concat_columns(columns: list[str], sep: str) -> Column:
    """Join columns with a separator; any null gives null."""
    pieces: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.col(c))
    return F.concat(*pieces)


def sort_rows(df: DataFrame, by: str, descending: bool = True, tiebreak: list[str] | None = None) -> DataFrame:
    """Total order: by one column (nulls last) and then the tie-break columns."""
    first = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return df.orderBy(first, *[F.col(t).asc() for t in (tiebreak or [])])


def head_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of a total order (a top-n, planned as a bounded sort)."""
    return df.orderBy(*order).limit(n)


def table_profile(df: DataFrame) -> DataFrame:
    """Row count, column count and the ordered column names and types of a frame."""
    fields = df.schema.fields
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(fields)).alias("columns"),
        F.array(*[F.lit(f.name) for f in fields]).alias("names"),
        F.array(*[F.lit(f.dataType.simpleString()) for f in fields]).alias("types"),
    )
