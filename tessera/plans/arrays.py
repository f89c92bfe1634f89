"""Array, matrix and image jobs over the ``embeddings`` table; each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import arrays as ar
from tessera.sources.tables import Tables


def _emb(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).embeddings


def array_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zeros, ones, evenly spaced values and seeded small integers per vector."""
    return ar.array_build(_emb(spark, base_dir))


def reshape_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 64-element vector as an 8 x 8 row-major matrix."""
    return ar.reshape_embeddings(_emb(spark, base_dir))


def array_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index, negative-index, range and strided slices of vectors and matrices."""
    return ar.array_slices(_emb(spark, base_dir))


def array_sine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element-wise sine of every vector."""
    return ar.array_sine(_emb(spark, base_dir))


def array_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-vector sum, product, mean, deviation, variance, extremes and their positions."""
    return ar.array_stats(_emb(spark, base_dir))


def matrix_vector_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's matrix times its first row."""
    return ar.matrix_vector_product(_emb(spark, base_dir))


def solve_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    """One small linear system per vector, solved, with singular rows flagged."""
    return ar.solve_systems(_emb(spark, base_dir))


def array_allclose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Solved systems multiplied back and compared with the right-hand side."""
    return ar.array_allclose(_emb(spark, base_dir))


def image_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors as 8 x 8 grey images: flipped, mirrored, cropped and halved."""
    return ar.image_transform(_emb(spark, base_dir))
