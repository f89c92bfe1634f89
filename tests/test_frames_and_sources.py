"""Generic helpers, sinks and sources: known answers, edge cases and round trips."""

from __future__ import annotations

import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators import frames as fr
from tessera.sources import csv as csvsrc
from tessera.sources import files


def test_known_answers(spark):
    row = spark.range(1).select(
        tx.md5_hex(F.lit("Hello world, this is a hashing example")).alias("h"),
        tx.substring_slice(F.lit("Bob_x"), 1, 4).alias("s"),
        tx.compact_timestamp(F.lit("20230102_030405_")).cast("string").alias("t"),
        tx.report_name(F.lit("a.alg.csv")).alias("r1"),
        tx.report_name(F.lit("B.ALG")).alias("r2"),
    ).first()
    assert row.s == "ob_"
    assert row.t == "2023-01-02 03:04:05"
    assert row.r1 == "prediction_a.csv" and row.r2 == "prediction_B.ALG.csv"
    assert len(row.h) == 32


def test_parse_decimal_edges(spark):
    # Made-up instrument value texts.
    vals = ["1e3", "+2", " -1.5 ", "3.7820e+00", "-1.2E-02", "NaN", "nan", "0x1F", "4X4", "1d", ".5", "5.", None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(tx.parse_decimal("v").alias("x")).collect()]
    assert got == [1000.0, 2.0, -1.5, 3.782, -0.012, None, None, None, None, None, 0.5, 5.0, None, None]


def test_reject_keeps_nulls_and_strict_cast_fails(spark):
    df = spark.createDataFrame([("4x4",), ("1,200",), (None,), ("4X4",), ("2",)], "v string")
    kept = [r.v for r in fr.reject_pattern(df, "v", "x|,").collect()]
    assert kept == [None, "4X4", "2"]
    lenient = [r.x for r in df.select(fr.cast_numeric("v").alias("x")).collect()]
    assert lenient == [None, None, None, None, 2.0]
    with pytest.raises(Exception):
        df.where("v = '4X4'").select(fr.cast_numeric("v", strict=True)).collect()


def test_split_and_rsplit(spark):
    # Made-up addresses and paths.
    df = spark.createDataFrame([("1 Main St, Springfield, IL, USA",), ("Solo",), (None,)], "a string")
    out = fr.split_columns(df, "a", ",", 2, ["street", "city", "state"]).collect()
    assert (out[0].street, out[0].city, out[0].state) == ("1 Main St", " Springfield", " IL, USA")
    assert (out[1].street, out[1].city, out[1].state) == ("Solo", None, None)
    p = spark.createDataFrame([("a.b.c.d",), ("x.y",), ("z",)], "p string")
    r = fr.rsplit_columns(p, "p", ".", 2, ["head", "m", "t"]).collect()
    assert (r[0].head, r[0].m, r[0].t) == ("a.b", "c", "d")
    assert (r[1].head, r[1].m, r[1].t) == ("x", "y", None)
    assert (r[2].head, r[2].m, r[2].t) == ("z", None, None)


def test_align_profile_and_concat(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, None)], "`x.y` double, s string")
    aligned = fr.align_columns(df, ["s", "missing", "x.y"], dtype="double")
    assert aligned.columns == ["s", "missing", "x.y"]
    assert aligned.where("missing IS NULL").count() == 2
    prof = fr.table_profile(df).first()
    assert (prof.rows, prof.columns, prof.names, prof.types) == (2, 2, ["x.y", "s"], ["double", "string"])
    joined = [r.j for r in df.select(fr.concat_columns(["s", "s"], "-").alias("j")).collect()]
    assert joined == ["a-a", None]
    loss = fr.filter_loss(df, F.col("s").isNotNull()).first()
    assert (loss.rows_in, loss.rows_kept, loss.rows_removed) == (2, 1, 1)


def test_csv_sink_and_scans_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up cells with quotes, commas, a trailing backslash, a line break and leading zeros.
    rows = [("007", 'say "hi", ok', "C:\\dir\\"), ("8", "two\nlines", "NA")]
    df = spark.createDataFrame(rows, "id string, text string, path string")
    files.csv_sink(df, f"{folder}/out", mode="overwrite")
    back = csvsrc.csv_scan_strings(spark, f"{folder}/out")
    got = sorted((r.id, r.text, r.path) for r in back.collect())
    assert got == [("007", 'say "hi", ok', "C:\\dir\\"), ("8", "two\nlines", None)]


def test_fallback_scan_decodes_latin1_per_file(spark):
    folder = tempfile.mkdtemp(prefix="enc-")
    with open(os.path.join(folder, "a.csv"), "wb") as fh:
        fh.write("name,n\r\ncafé,1\r\n".encode("utf-8"))
    with open(os.path.join(folder, "b.csv"), "wb") as fh:
        fh.write("name,n\r\ncaf\xe9,2\r\n".encode("latin-1"))
    got = sorted((r.name, r.n) for r in csvsrc.csv_scan_fallback(spark, folder).collect())
    assert got == [("café", "1"), ("café", "2")]


def test_file_inventory_and_parquet_sink(spark):
    folder = tempfile.mkdtemp(prefix="inv-")
    os.makedirs(os.path.join(folder, "sub"))
    for name, data in [("a.csv", b"x"), ("sub/b.csv", b"yy"), ("sub/c.txt", b"zzz")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    inv = files.file_inventory(spark, folder, glob="*.csv")
    assert sorted((r.name, r.bytes) for r in inv.collect()) == [("a.csv", 1), ("b.csv", 2)]
    out = tempfile.mkdtemp(prefix="pq-")
    files.parquet_sink(spark.range(5).withColumn("k", F.col("id") % 2), f"{out}/t", partition_by=["k"])
    assert spark.read.parquet(f"{out}/t").count() == 5


def _bmp(path: str, pixels: list[list[tuple[int, int, int]]]) -> None:
    """Write a tiny 24-bit BMP (made up for the test)."""
    h, w = len(pixels), len(pixels[0])
    pad = (4 - (w * 3) % 4) % 4
    body = b""
    for row in reversed(pixels):
        for r, g, b in row:
            body += bytes([b, g, r])
        body += b"\x00" * pad
    header = b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    with open(path, "wb") as fh:
        fh.write(header + info + body)


def test_image_scan_rgb_order(spark):
    folder = tempfile.mkdtemp(prefix="img-")
    px = [[(255, 0, 0), (0, 255, 0)], [(0, 0, 255), (10, 20, 30)]]
    _bmp(os.path.join(folder, "t.bmp"), px)
    row = files.image_scan(spark, folder).first()
    assert (row.height, row.width, row.channels) == (2, 2, 3)
    assert row.pixels == [[list(p) for p in r] for r in px]


def test_jdbc_round_trip_embedded_derby(spark):
    # An in-process Derby database: no server and no port.
    url = "jdbc:derby:memory:tessera_books;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([("A", 10), ("B", 20), ("A", 10)], "title string, pages bigint")
    types = "title VARCHAR(100)"
    assert files.jdbc_load(df, url, "books", props, truncate=True, column_types=types) == "Success"
    assert files.jdbc_load(df.limit(1), url, "books", props) == "Success"
    back = files.jdbc_scan(spark, url, table="books", properties=props)
    assert back.count() == 4
    q = files.jdbc_scan(spark, url, query='SELECT "title", COUNT(*) AS c FROM books GROUP BY "title"', properties=props)
    assert sorted((r.title, r.C) for r in q.collect()) == [("A", 3), ("B", 1)]
    # A column the table lacks makes the load fail; the error text is returned.
    assert files.jdbc_load(df.withColumn("oops", F.lit(1)), url, "books", props) != "Success"
