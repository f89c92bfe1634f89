"""Corpus jobs: each takes ``(spark, base_dir)``, reads whole tables below it and returns a DataFrame.

Tokenizer files are found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, bpe, decontaminate, exact, language, neighbours, quality, repair, repeats, shards, simhash
from tessera.session import work_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_spec(name: str) -> str:
    """The content of a tokenizer file; tasks get it with their code, so only the driver reads files."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(folds: int) -> Column:
    """A row's fold by the checksum of its id; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def list_digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def strip_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that start in two places or more."""
    found = repeats.remove_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def predict_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document by rank-order profiles learned on three quarters of them."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(documents.where(fold(4) != 2))
    found = documents.select("doc_id", (fold(4) == 2).alias("held_out"), language.identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in windows of 13 words that a benchmark item also has."""
    index = decontaminate.benchmark_index(table(spark, base_dir, "benchmark"))
    found = table(spark, base_dir, "documents").select("doc_id", decontaminate.contamination(F.col("text"), index).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        list_digest(F.col("found.items")).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("found")).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def quality_model(spark: SparkSession, base_dir: str) -> quality.QualityModel:
    """The quality model of a folder's labels, without the fifth of the documents that is held out."""
    return quality.train_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels").where(fold(5) != 0))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being labelled as good."""
    score = quality.quality_score(F.col("text"), quality_model(spark, base_dir))
    scored = table(spark, base_dir, "documents").select("doc_id", (fold(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD_FROM).cast("int"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token files and list what they hold."""
    path = work_dir(spark, "token-files")
    repair.write_token_files(table(spark, base_dir, "documents"), path, tokenizer_spec("word_bpe_49k.json"))
    return repair.read_token_files(spark.read.parquet(path))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-pair ids and of the text decoded from them."""
    coded = bpe.encode_decode(F.col("text"), tokenizer_spec("byte_bpe_50k.json"))
    return table(spark, base_dir, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def mixture_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards that hold the sources in proportion."""
    rows = shards.interleave_shards(table(spark, base_dir, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the newest of all documents that have exactly its text."""
    return exact.exact_duplicates(table(spark, base_dir, "documents"), keep_largest=True)


def align_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment.align_tokens(table(spark, base_dir, "documents"), tokenizer_spec("byte_bpe_50k.json"), model)
