"""Looking back along ordered series that may be too long for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def largest_before(rows: DataFrame, keys: list[str], span: str, order: list[str], value: Column) -> DataFrame:
    """Add ``before``: the largest non-null ``value`` among the earlier rows of the same ``keys``.

    Rows are in the order of ``span``, then ``order``.  A series is cut into its spans (such as
    days), which different tasks handle; one row a span hands the largest value so far on to the
    next.  With the position in the series as value, this finds the last row that has one.
    ``keys`` and ``span`` must not be null.
    """
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy(*keys).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*keys, span).agg(F.max("_value").alias("_top")).select(*keys, span, F.max("_top").over(earlier).alias("_handed"))
    within = Window.partitionBy(*keys, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = F.greatest("_handed", F.max("_value").over(within))
    return rows.join(spans, [*keys, span]).withColumn("before", found).drop("_value", "_handed")
