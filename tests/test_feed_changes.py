"""Rule violations and live table changes against plain loops over the parsed files."""

from __future__ import annotations

import collections
import json
import os

import pytest

from tessera.operators import ingest as ig
from tessera.plans import ingest as jobs
from tessera.sources.csv import parse_csv_objects


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_violations_sum_up_to_the_verdicts(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = jobs.feed_rule_violations(spark, base).collect()
    assert found and len({(r.arrival_id, r.row_no, r.column_name, r.rule) for r in found}) == len(found)
    counts = collections.Counter((r.arrival_id, r.severity) for r in found)
    for r in jobs.validate_feeds(spark, base).collect():
        assert (counts.pop((r.arrival_id, "error"), 0), counts.pop((r.arrival_id, "warning"), 0)) == (r.errors, r.warnings)
    assert not counts


def test_which_rows_break_which_rules(spark):
    text = b"id,amount,place\n1,5,A\n2,x,A\n2,,B\n,7,B\n1,9,A\n"
    parsed = parse_csv_objects(spark.createDataFrame([("f", bytearray(text)), ("none", bytearray(b"id\n"))], "archive_path string, content binary"))
    rules = [("id", "required", None, "error"), ("amount", "number", None, "warning"), ("id,place", "unique", None, "error"), ("owner", "required", None, "warning"), ("id", "unique", None, "warning")]
    rules = spark.createDataFrame([("feed", *r) for r in rules], "feed string, column_name string, rule string, arg string, severity string")
    files = spark.createDataFrame([("feed", "f"), ("feed", "none")], "feed string, archive_path string")
    found = ig.rule_violations(files, parsed, ig.parse_feed_files(parsed), rules.union(rules.limit(1))).collect()
    assert sorted((r.column_name, r.rule, r.row_no, r.value) for r in found) == sorted(
        [("id", "required", 4, None), ("amount", "number", 2, "x"), ("id,place", "unique", 1, None), ("id,place", "unique", 5, None)]
        + [("id", "unique", n, v) for n, v in ((1, "1"), (2, "2"), (3, "2"), (5, "1"))]
        + [("owner", "required", n, None) for n in range(1, 6)]
    )


def test_changes_of_repeated_rows_and_missing_columns(spark):
    files = {
        "a": b"x,y\n1,2\n1,2\n1,2\n3,\n",
        "b": b"y,x\n2,1\n,3\n,3\n",
        "c": b"x\n3\n3\n 3\n",
        "d": b"x,y\n",
    }
    parsed = parse_csv_objects(spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "archive_path string, content binary"))
    order = [(1, "a", 4, "t1"), (2, "b", 3, "t2"), (4, "c", 3, "t3"), (3, "c", 3, "t3"), (5, "d", 0, "t4"), (6, "a", 4, "t5")]
    outcomes = spark.createDataFrame([("dev", "t", i, p, n, when, "published") for i, p, n, when in order] + [("dev", "t", 9, "b", 3, "t0", "staged")], "env string, table_name string, arrival_id long, archive_path string, rows_loaded long, archive_datetime string, outcome string")
    versions = ig.published_versions(outcomes)
    changes = ig.changed_rows(versions, parsed)
    got = {r.arrival_id: tuple(r)[3:] for r in ig.live_table_changes(versions, changes).collect()}
    assert got == {
        1: (None, 0, 4, 4, 0, 0),
        2: (1, 4, 3, 1, 2, 2),
        3: (2, 3, 3, 1, 1, 2),
        4: (3, 3, 3, 0, 0, 3),
        5: (4, 3, 0, 0, 3, 0),
        6: (5, 0, 4, 4, 0, 0),
    }
    listed = {(r.arrival_id, r.change, r.copies, tuple(tuple(c.values()) for c in json.loads(r.row))) for r in changes.where("arrival_id in (2, 3)").collect()}
    assert listed == {(2, "removed", 2, (("x", "1"), ("y", "2"))), (2, "added", 1, (("x", "3"),)), (3, "removed", 1, (("x", "1"), ("y", "2"))), (3, "added", 1, (("x", " 3"),))}


def test_changes_follow_every_published_arrival(spark, sf_tiny, tmp_path):
    changes = {r.arrival_id: r for r in jobs.live_table_changes(spark, sf_tiny, str(tmp_path / "out")).collect()}
    published = {r.arrival_id: r for r in jobs.ingest_feed(spark, sf_tiny).where("outcome = 'published'").collect()}
    assert changes.keys() == published.keys()
    assert all(r.rows_after == published[i].rows_loaded == r.added + r.unchanged and r.rows_before == r.removed + r.unchanged for i, r in changes.items())
    written = spark.read.parquet(str(tmp_path / "out" / "changes"))
    assert written.groupBy().sum("copies").first()[0] == sum(r.added + r.removed for r in changes.values())
