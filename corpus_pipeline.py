"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)``, where ``docs`` is
what the stage before it kept and ``sf_dir`` the folder of the other tables, and returns the
documents that go on; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, quality, repeats, simhash
from tessera.llm.jobs import fold, table, tokenizer_spec
from tessera.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, table(spark, sf_dir, "labels").where(fold(5) != 0))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.GOOD_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once out of the texts; what has no text left goes."""
    cut = repeats.cut_repeats(docs)
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    index = decontaminate.benchmark_index(table(spark, sf_dir, "benchmark"))
    return docs.where(~decontaminate.is_contaminated(decontaminate.contamination(F.col("text"), index)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return bpe.encode_rows(docs, tokenizer_spec("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; what each keeps is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
