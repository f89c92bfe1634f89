"""Array, matrix and image operators over a table of vectors (one vector per row).

Everything except :func:`solve_systems` is a row-local projection of native
higher-order functions.  Solving linear systems has no SQL expression, so it runs
as ``mapInArrow`` with NumPy's batched solver over each Arrow batch; a singular
system is reported per row instead of failing the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import arrays as ar

SIDE = 8


def _vec():
    return ar.as_doubles("embedding")


def array_build(emb: DataFrame, length: int = SIDE, points: int = 5) -> DataFrame:
    """Zeros, ones, evenly spaced values over each vector's range and seeded small integers."""
    e = _vec()
    usable = e.isNotNull() & (F.size(e) > 0)
    return emb.select(
        "vec_id",
        ar.filled(length, 0.0).alias("zeros"),
        ar.filled(length, 1.0).alias("ones"),
        F.when(usable, ar.linspace(F.array_min(e), F.array_max(e), points)).alias("evenly"),
        ar.seeded_ints(F.col("vec_id"), length, 0, 9).alias("random_ints"),
    )


def reshape_embeddings(emb: DataFrame) -> DataFrame:
    """Size and the row-major 8 x 8 matrix (null unless the vector has 64 elements)."""
    e = _vec()
    return emb.select(
        "vec_id",
        F.when(e.isNotNull(), F.size(e)).cast("int").alias("size"),
        ar.reshape(e, SIDE, SIDE).alias("matrix"),
    )


def array_slices(emb: DataFrame) -> DataFrame:
    """Index, negative-index, range and strided slices of each vector and of its matrix."""
    e = _vec()
    m = ar.reshape(e, SIDE, SIDE)
    return emb.select(
        "vec_id",
        ar.element(e, 0).alias("first"),
        ar.element(e, -1).alias("last"),
        ar.range_slice(e, 10, 20).alias("middle"),
        ar.strided(e, 3).alias("every_third"),
        ar.strided_matrix(m, 2).alias("corners"),
    )


def array_sine(emb: DataFrame) -> DataFrame:
    """Element-wise sine in radians; null elements stay null."""
    return emb.select("vec_id", F.transform(_vec(), lambda x: F.sin(x)).alias("sines"))


def array_stats(emb: DataFrame) -> DataFrame:
    """Sum, product, mean, population deviation and variance, extremes and their first positions."""
    e = _vec()
    complete = emb.where(e.isNotNull() & (F.size(e) > 0) & ~F.exists(e, lambda x: x.isNull()))
    total = ar.array_sum(e)
    n = F.size(e).cast("double")
    var = ar.array_var_pop(e)
    return complete.select(
        "vec_id",
        total.alias("total"),
        ar.array_product(e).alias("product"),
        (total / n).alias("mean"),
        F.sqrt(var).alias("std_pop"),
        var.alias("var_pop"),
        F.array_min(e).alias("min"),
        F.array_max(e).alias("max"),
        ar.first_position(e, F.array_min(e)).alias("argmin"),
        ar.first_position(e, F.array_max(e)).alias("argmax"),
    )


def matrix_vector_product(emb: DataFrame) -> DataFrame:
    """Each vector's matrix times the matrix's first row."""
    m = ar.reshape(_vec(), SIDE, SIDE)
    return (
        emb.select("vec_id", m.alias("m"))
        .where(F.col("m").isNotNull())
        .select("vec_id", ar.mat_vec("m", F.get(F.col("m"), 0)).alias("product"))
    )


def system_of(emb: DataFrame, shift: float = float(SIDE)) -> DataFrame:
    """The per-row system: ``A`` = matrix + ``shift`` on the diagonal, ``b`` = 1..8."""
    m = ar.reshape(_vec(), SIDE, SIDE)
    b = F.transform(F.sequence(F.lit(1), F.lit(SIDE)), lambda i: i.cast("double"))
    return emb.select(
        "vec_id",
        F.when(m.isNotNull(), ar.add_diagonal(m, shift)).alias("a"),
        b.alias("b"),
    )


SOLVED_SCHEMA = "vec_id long, a array<array<double>>, b array<double>, x array<double>, status string"


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("vec_id").to_pylist()
        mats = batch.column("a").to_pylist()
        rhs = batch.column("b").to_pylist()
        xs: list = [None] * len(ids)
        status = ["invalid"] * len(ids)
        good = [
            i
            for i, (a, b) in enumerate(zip(mats, rhs))
            if a is not None
            and b is not None
            and len(a) == len(b)
            and all(r is not None and len(r) == len(b) and None not in r for r in a)
            and None not in b
        ]
        if good:
            a_stack = np.array([mats[i] for i in good], dtype=np.float64)
            b_stack = np.array([rhs[i] for i in good], dtype=np.float64)
            # Rounding hides most singular matrices from the solver, not from their rank.
            finite = np.isfinite(a_stack).all((1, 2)) & np.isfinite(b_stack).all(1)
            full = finite.copy()
            full[finite] = np.linalg.matrix_rank(a_stack[finite]) == a_stack.shape[1]
            solved = iter(np.linalg.solve(a_stack[full], b_stack[full][..., None])[..., 0])
            for i, unique in zip(good, full):
                status[i] = "ok" if unique else "singular"
                if unique:
                    xs[i] = next(solved).tolist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("vec_id"),
                batch.column("a"),
                batch.column("b"),
                pa.array(xs, pa.list_(pa.float64())),
                pa.array(status, pa.string()),
            ],
            names=["vec_id", "a", "b", "x", "status"],
        )


def solved_systems(emb: DataFrame) -> DataFrame:
    """Each row's system ``(a, b)`` with its solution ``x`` and status."""
    return system_of(emb).mapInArrow(_solve_batches, SOLVED_SCHEMA)


def solve_systems(emb: DataFrame) -> DataFrame:
    """Solve each row's system; 'invalid' without a matrix, 'singular' without a unique solution."""
    return solved_systems(emb).select("vec_id", "x", "status")


def array_allclose(emb: DataFrame, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Multiply solved systems back and test closeness to the right-hand side."""
    solved = solved_systems(emb).where(F.col("status") == "ok")
    r = ar.mat_vec("a", F.col("x"))
    return solved.select(
        "vec_id",
        ar.all_close(r, F.col("b"), rtol, atol).alias("close"),
        ar.max_abs_diff(r, F.col("b")).alias("max_abs_diff"),
    )


def to_pixels(m) -> F.Column:
    """Grey levels: ``(v + 1) * 127.5`` rounded half up and clamped to 0..255."""
    return F.transform(
        m,
        lambda row: F.transform(
            row,
            lambda v: F.least(F.greatest(F.round((v + F.lit(1.0)) * F.lit(127.5)), F.lit(0.0)), F.lit(255.0)).cast(
                "int"
            ),
        ),
    )


def image_transform(emb: DataFrame) -> DataFrame:
    """Each vector as an 8 x 8 grey image: flipped, mirrored, cropped and halved."""
    m = ar.reshape(_vec(), SIDE, SIDE)
    px = emb.select("vec_id", m.alias("m")).where(F.col("m").isNotNull()).select("vec_id", to_pixels(F.col("m")).alias("pixels"))
    return px.select(
        "vec_id",
        "pixels",
        ar.flip_rows("pixels").alias("flipped"),
        ar.mirror_rows("pixels").alias("mirrored"),
        ar.crop("pixels", 2, 6, 2, 6).alias("cropped"),
        ar.strided_matrix("pixels", 2).alias("half"),
    )
