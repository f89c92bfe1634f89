"""Book edit replay agrees with a brute-force sequential replay."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from tessera.operators import books as bk
from tessera.plans import books as jobs
from tessera.sources.versioned import VersionedTable
from tests.oracle import spark_rows


def brute_force(edits: pd.DataFrame):
    table: list[list] = []  # [title, pages, position]
    counts = {}
    for e in edits.sort_values("edit_id").itertuples(index=False):
        title = None if pd.isna(e.title) else e.title
        pages = None if pd.isna(e.pages) else int(e.pages)
        if e.action == "add":
            table.append([title, pages, int(e.edit_id)])
            continue
        hit = [r for r in table if title is not None and pages is not None and r[0] == title and r[1] == pages]
        counts[int(e.edit_id)] = (e.action, len(hit))
        if e.action == "update":
            nt = None if pd.isna(e.new_title) else e.new_title
            npg = None if pd.isna(e.new_pages) else int(e.new_pages)
            for r in hit:
                r[0], r[1] = nt, npg
        elif e.action == "delete":
            table = [r for r in table if not any(r is h for h in hit)]
    return table, counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    edits = pd.read_parquet(os.path.join(base, "book_edits.parquet"))
    table, counts = brute_force(edits)
    rows, touched = bk.replay(bk.empty_books(spark), spark.read.parquet(os.path.join(base, "book_edits.parquet")), bucket=64)
    got_rows = sorted(((r.title, r.pages, r.position) for r in rows.collect()), key=repr)
    assert got_rows == sorted((tuple(r) for r in table), key=repr)
    got_counts = {r.edit_id: (r.action, r.rows) for r in touched.collect()}
    assert got_counts == counts


def test_jobs(spark, sf_small):
    edits = pd.read_parquet(os.path.join(sf_small, "book_edits.parquet"))
    table, counts = brute_force(edits)
    root = tempfile.mkdtemp(prefix="books-")
    final = jobs.apply_book_edits(spark, sf_small, table_root=root)
    assert sorted(spark_rows(final)[1], key=repr) == sorted(((t, p) for t, p, _ in table), key=repr)
    log = VersionedTable(spark, root, jobs.BOOKS_SCHEMA).log().collect()
    assert len(log) == 2  # the empty created version and the published one
    upd = {r.edit_id: r.rows_updated for r in jobs.book_update(spark, sf_small).collect()}
    assert upd == {k: v for k, (a, v) in counts.items() if a == "update"}
    dele = {r.edit_id: r.rows_deleted for r in jobs.book_delete(spark, sf_small).collect()}
    assert dele == {k: v for k, (a, v) in counts.items() if a == "delete"}
    lookup = {r.title: (r.first_pages, r.copies) for r in jobs.book_lookup(spark, sf_small).collect()}
    want = {}
    for t, p, pos in sorted(table, key=lambda r: r[2]):
        if t is None:
            continue
        if t not in want:
            want[t] = [p, 0]
        want[t][1] += 1
    assert lookup == {k: tuple(v) for k, v in want.items()}


def test_incremental_batches_equal_one_batch(spark, sf_small):
    edits = spark.read.parquet(os.path.join(sf_small, "book_edits.parquet"))
    root = tempfile.mkdtemp(prefix="books-inc-")
    table = VersionedTable(spark, root, jobs.BOOKS_SCHEMA)
    cut = edits.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY edit_id)").first()[0]
    jobs.apply_edit_batch(spark, table, edits.where(f"edit_id <= {cut}"))
    jobs.apply_edit_batch(spark, table, edits.where(f"edit_id > {cut}"))
    rows, _ = bk.replay(bk.empty_books(spark), edits)
    assert sorted(spark_rows(table.read())[1], key=repr) == sorted(spark_rows(rows)[1], key=repr)
