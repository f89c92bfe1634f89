"""Small hand-worked cases for numbers, stamps, singular systems and repeated runs."""

from __future__ import annotations

import random
import tempfile

import pyarrow as pa

from tessera.functions import text as tx
from tessera.operators.arrays import _solve_batches
from tessera.plans import books, readings


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("1e3",), ("1 2",)], "v string")
    assert [r[0] for r in df.select(tx.parse_decimal("v")).collect()] == [12.0, None, 1000.0, None]


def test_stamps_have_no_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("20230312_023000_",), ("20230231_000000",), ("x",), (None,)], "v string")
        got = [r[0] for r in df.select(tx.compact_timestamp("v").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2023-03-12 02:30:00", None, None, None]


def test_singular_systems():
    rng = random.Random(0)
    systems = [([[2.0, 0.0], [0.0, 4.0]], [2.0, 4.0])]
    for _ in range(200):
        rows = [[float(rng.randint(-9, 9)) for _ in range(4)] for _ in range(3)]
        systems.append(([*rows, [a + 2 * b - c for a, b, c in zip(*rows)]], [1.0] * 4))
    kinds = [pa.int64(), pa.list_(pa.list_(pa.float64())), pa.list_(pa.float64())]
    for part, expected in ((systems[:1], ["ok"]), (systems[1:], ["singular"] * 200)):
        columns = [range(len(part)), *zip(*part)]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["vec_id", "a", "b"])
        solved = next(_solve_batches(iter([batch])))
        assert solved.column("status").to_pylist() == expected
    assert all(x is None for x in solved.column("x").to_pylist())


def test_edits_start_from_an_empty_table(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="books-")
    first = books.apply_book_edits(spark, sf_tiny, root).count()
    assert first == books.apply_book_edits(spark, sf_tiny, root).count()
