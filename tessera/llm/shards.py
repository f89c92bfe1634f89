"""Training shards that all hold the corpus mixture, by proportional stratified interleaving.

Rows are shuffled by a seeded hash within their source and get the fraction of the source
that precedes them.  Sorted by that fraction, every stretch of the corpus holds each source
in proportion, and cutting it into equal stretches gives the shards.

No step gathers a source or the corpus in one task: ranks are counted in small buckets of
the shuffled order, and each bucket starts where the counts of those before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

# Rows that share a bucket, and so a window, on average.
BUCKET_ROWS = 20_000


def _placed(rows: DataFrame, strata: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Number the rows of each stratum from 0 in the order of ``bucket``, then ``order``."""
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*strata, "_bucket").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*strata).orderBy("_bucket")) - F.col("_n")
    starts = counts.select(*[F.col(c).alias(f"_{c}") for c in strata], F.col("_bucket").alias("_b"), before.alias("_before"))
    same = F.col("_bucket") == F.col("_b")
    for c in strata:
        same &= F.col(c) == F.col(f"_{c}")
    within = F.row_number().over(Window.partitionBy(*strata, "_bucket").orderBy(*order)) - 1
    return rows.withColumn("_within", within).join(starts, same).select(*[c for c in rows.columns if c != "_bucket"], (F.col("_before") + F.col("_within")).alias(name))


def interleave_shards(documents: DataFrame, shards: int = 8, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Assign every row to a shard; shard sizes differ by one row at most.

    Returns ``doc_id``, ``source``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (place in the shard, from 0).  Null texts count as empty, and rows
    without a source are a source of their own.  Rows equal in id, text and source are
    interchangeable.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.coalesce(F.xxhash64(source_col), F.lit(0)).alias("stratum"),
            F.xxhash64(F.lit(seed), id_col, text_col).alias("shuffled"),
        ),
        "shard-rows",
    )
    total = rows.count()
    buckets = -(-total // BUCKET_ROWS) or 1
    ranked = _placed(rows, ["stratum"], F.pmod("shuffled", F.lit(buckets)), ["shuffled", "doc_id", "text_crc32"], "rank")
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("n"))
    ranked = ranked.join(sizes, "stratum").withColumn("fraction", (F.col("rank") + 0.5) / F.col("n"))
    ranked = materialize(ranked.drop("rank", "n"), "shard-ranks")
    slices = F.floor(F.col("fraction") * buckets)
    # All rows are one stratum here.
    placed = _placed(ranked.withColumn("all", F.lit(0)), ["all"], slices, ["fraction", "stratum", "shuffled", "doc_id", "text_crc32"], "place")
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
