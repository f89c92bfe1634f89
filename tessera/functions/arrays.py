"""Column helpers for numeric arrays and small matrices held in array columns.

Vectors are ``array<double>``; a matrix is ``array<array<double>>`` in row-major
order.  Every helper is a native higher-order expression evaluated per row, so an
array operation over a billion rows is a narrow, shuffle-free projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_doubles(a: str | Column) -> Column:
    return _col(a).cast("array<double>")


def filled(n: int, value: float) -> Column:
    """An array of ``n`` copies of ``value``."""
    return F.array_repeat(F.lit(float(value)), n)


def linspace(start: Column, stop: Column, num: int) -> Column:
    """``num`` evenly spaced values from ``start`` to ``stop``, both ends included exactly."""
    if num == 1:
        return F.array(start)
    step = (stop - start) / F.lit(num - 1)
    return F.transform(
        F.sequence(F.lit(0), F.lit(num - 1)),
        lambda i: F.when(i == num - 1, stop).otherwise(start + i.cast("double") * step),
    )


def seeded_ints(key: Column, n: int, low: int, high: int) -> Column:
    """``n`` integers in ``[low, high]`` that depend only on ``key`` and position."""
    span = high - low + 1
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: (F.pmod(F.xxhash64(key, i), F.lit(span)) + F.lit(low)).cast("int"),
    )


def reshape(a: str | Column, rows: int, cols: int) -> Column:
    """Row-major ``rows x cols`` matrix; null unless the array has exactly ``rows * cols`` elements."""
    arr = _col(a)
    return F.when(
        F.size(arr) == rows * cols,
        F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda i: F.slice(arr, i * cols + 1, cols)),
    )


def element(a: str | Column, index: int) -> Column:
    """Zero-based element; negative indexes count from the end; null when out of range."""
    arr = _col(a)
    if index >= 0:
        return F.get(arr, index)
    return F.get(arr, F.size(arr) + index)


def range_slice(a: str | Column, start: int, stop: int) -> Column:
    """Elements ``start`` to ``stop - 1`` (zero-based), shorter when the array is."""
    return F.slice(_col(a), start + 1, max(stop - start, 0))


def strided(a: str | Column, step: int, offset: int = 0) -> Column:
    """Every ``step``-th element starting at ``offset``."""
    return F.filter(_col(a), lambda x, i: (i >= offset) & (F.pmod(i - offset, F.lit(step)) == 0))


def strided_matrix(m: str | Column, step: int, offset: int = 0) -> Column:
    """Rows and columns ``offset, offset + step, ...`` of a matrix."""
    return F.transform(strided(m, step, offset), lambda row: strided(row, step, offset))


def crop(m: str | Column, r0: int, r1: int, c0: int, c1: int) -> Column:
    """Rows ``r0..r1-1`` and columns ``c0..c1-1`` of a matrix (zero-based, end exclusive)."""
    return F.transform(range_slice(m, r0, r1), lambda row: range_slice(row, c0, c1))


def flip_rows(m: str | Column) -> Column:
    return F.reverse(_col(m))


def mirror_rows(m: str | Column) -> Column:
    return F.transform(_col(m), lambda row: F.reverse(row))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equally long vectors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def mat_vec(m: str | Column, x: Column) -> Column:
    """Matrix times vector."""
    return F.transform(_col(m), lambda row: dot(row, x))


def add_diagonal(m: str | Column, value: float) -> Column:
    """A square matrix with ``value`` added to every diagonal element."""
    return F.transform(
        _col(m),
        lambda row, i: F.transform(row, lambda v, j: F.when(i == j, v + F.lit(float(value))).otherwise(v)),
    )


def array_sum(a: str | Column) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x)


def array_product(a: str | Column) -> Column:
    return F.aggregate(_col(a), F.lit(1.0), lambda acc, x: acc * x)


def array_var_pop(a: str | Column) -> Column:
    """Population variance (divisor n), two-pass for accuracy."""
    arr = _col(a)
    n = F.size(arr).cast("double")
    mean = array_sum(arr) / n
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n


def first_position(a: str | Column, value: Column) -> Column:
    """Zero-based position of the first element equal to ``value``."""
    return (F.array_position(_col(a), value) - 1).cast("int")


def all_close(a: Column, b: Column, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """True when every ``|a_i - b_i| <= atol + rtol * |b_i|``."""
    return F.forall(
        F.zip_with(a, b, lambda x, y: F.abs(x - y) <= F.lit(atol) + F.lit(rtol) * F.abs(y)),
        lambda ok: ok,
    )


def max_abs_diff(a: Column, b: Column) -> Column:
    return F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x - y)))
