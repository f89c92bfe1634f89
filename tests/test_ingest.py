"""Feed ingestion: reference SQL, an independent CSV parser and replays of the store."""

from __future__ import annotations

import io
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import ingest as ig
from tessera.plans import ingest as jobs
from tessera.plans import ingest_sql as sql
from tessera.sources.csv import NULL_TOKENS, csv_cells, parse_csv_bytes
from tests.oracle import assert_matches, spark_rows

CASES = [
    ("route_feeds", sql.ROUTE_FEEDS_SQL),
    ("gate_feeds", sql.GATE_FEEDS_SQL),
    ("duplicate_deliveries", sql.DUPLICATE_DELIVERIES_SQL),
    ("feed_file_inventory", sql.FEED_FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query):
    base = os.path.join(data_root, folder)
    assert_matches(getattr(jobs, name)(spark, base), query, base)


def test_encoding_and_digest_per_whole_file(spark, sf_small):
    files = pd.read_parquet(os.path.join(sf_small, "feed_files.parquet"))
    got = {r.archive_path: r for r in jobs.feed_file_encoding(spark, sf_small).collect()}
    assert len(got) == len(files)
    import hashlib

    for path, content in zip(files.archive_path, files.content):
        try:
            content.decode("utf-8")
            enc = "UTF-8"
        except UnicodeDecodeError:
            enc = "ISO-8859-1"
        assert got[path].encoding == enc
        assert got[path].bytes == len(content)
        assert got[path].md5 == hashlib.md5(content).hexdigest()


def _pandas_cells(path: str, content: bytes) -> list[tuple]:
    enc = "utf-8"
    try:
        content.decode("utf-8")
    except UnicodeDecodeError:
        enc = "latin-1"
    frame = pd.read_csv(
        io.BytesIO(content),
        dtype=str,
        encoding=enc,
        keep_default_na=False,
        na_values=NULL_TOKENS + [""],
        skip_blank_lines=True,
    )
    out = []
    for i, rec in enumerate(frame.itertuples(index=False, name=None), start=1):
        for col, v in zip(frame.columns, rec):
            out.append((path, i, col, None if pd.isna(v) else v))
    return out


def test_parse_matches_pandas(spark, sf_small):
    files = pd.read_parquet(os.path.join(sf_small, "feed_files.parquet"))
    expected = []
    for path, content in zip(files.archive_path, files.content):
        expected.extend(_pandas_cells(path, content))
    _, got = spark_rows(jobs.parse_feed_files(spark, sf_small))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_parse_edge_cases():
    # Made-up CSV bytes exercising quoting, null tokens, Latin-1 and short rows.
    data = b'id,name,amount\r\n007,"Smith, J ""Jr""",\"2,256\"\r\n8,"C:\\temp\\",NA\r\n9,"two\r\nlines"\r\n\r\n'
    enc, header, rows, err = parse_csv_bytes(data)
    assert err is None and enc == "UTF-8"
    assert header == ["id", "name", "amount"]
    assert rows == [["007", 'Smith, J "Jr"', "2,256"], ["8", "C:\\temp\\", None], ["9", "two\r\nlines", None]]
    enc, header, rows, _ = parse_csv_bytes("a,b\r\ncaf\xe9,1\r\n".encode("latin-1"))
    assert enc == "ISO-8859-1" and rows == [["café", "1"]]
    assert parse_csv_bytes(b"a,b\r\n")[2] == []


def test_records_end_only_at_line_feeds():
    # Made-up CSV with a lone carriage return, a very long field and a blank quoted line.
    long = "x" * 200_000
    _, header, rows, err = parse_csv_bytes(f'a,b\r\n1,x\ry\r\n"  "\n{long},"{long}"\n"q"" ""r"tail,"open'.encode())
    assert (header, err) == (["a", "b"], None)
    assert rows == [["1", "x\ry"], [long, long], ['q" "rtail', "open"]]
    assert parse_csv_bytes(b"")[1:] == ([], [], None)
    assert parse_csv_bytes(b"a,b,a\n1,2,3\n")[2:] == ([], "parse error: repeated column a")


def _pure(spark, base):
    """Outcomes and cells computed from the tables alone."""
    tables = [spark.read.parquet(os.path.join(base, f"{t}.parquet")) for t in ["arrivals", "feed_files", "feed_registry", "config_items", "validation_rules"]]
    parsed = ig.parsed_feed_files(tables[1])
    return ig.arrival_outcomes(*tables, parsed), csv_cells(parsed), tables[3]


def test_flag_item_must_be_one_object(spark):
    items = [("a", '{"f": "1"}'), ("b", '{"f": "1"} junk'), ("c", '{"f": "1"}, {"f": "1"}'), ("d", "[1]"), ("e", "")]
    config = spark.createDataFrame([(e, ig.FLAG_KEY, v) for e, v in items], "env string, key string, value string")
    assert {r._cfg_env: r._flags for r in ig.replicate_flags(config).collect()} == {"a": {"f": "1"}, "b": None, "c": None, "d": None, "e": None}


def test_ingest_replay_and_live_tables(spark, sf_small):
    root = tempfile.mkdtemp(prefix="feed-store-")
    store = jobs.run_ingestion(spark, sf_small, root)
    outcomes = store.outcomes()
    n_arrivals = spark.read.parquet(os.path.join(sf_small, "arrivals.parquet")).select("arrival_id").distinct().count()
    assert outcomes.count() == n_arrivals
    assert outcomes.select("arrival_id").distinct().count() == n_arrivals
    audit_before = store.audit().count()
    outbox_before = store.outbox().count()
    staged_before = store.staging().count()
    live_before = spark_rows(store.live_tables())[1]

    # Replaying the same arrivals adds nothing anywhere.
    jobs.run_ingestion(spark, sf_small, root)
    assert store.audit().count() == audit_before == n_arrivals
    assert store.outbox().count() == outbox_before == n_arrivals
    assert store.staging().count() == staged_before
    assert spark_rows(store.live_tables())[1] == live_before

    # The store holds what follows from the tables alone.
    pure, cells, config = _pure(spark, sf_small)
    assert live_before == spark_rows(ig.publish_feeds(pure, cells))[1]
    assert spark_rows(store.audit())[1] == spark_rows(ig.audit_rows(pure))[1]
    assert spark_rows(store.outbox())[1] == spark_rows(ig.notification_rows(pure, config))[1]
    assert spark_rows(outcomes)[1] == spark_rows(pure.select(*ig.OUTCOME_COLUMNS))[1]


def test_failed_arrival_leaves_live_tables(spark, sf_small):
    outcomes = jobs.ingest_feed(spark, sf_small)
    failed = outcomes.where("outcome = 'failed'").select("arrival_id")
    expected = jobs.publish_feeds(spark, sf_small)
    assert expected.join(failed, "arrival_id").count() == 0
    # Every rejected arrival has a reason, every loaded one a row count.
    assert outcomes.where("outcome = 'rejected' AND reason IS NULL").count() == 0
    assert outcomes.where("outcome IN ('published', 'staged') AND rows_loaded IS NULL").count() == 0
    assert outcomes.where(F.col("outcome") == "failed").where(F.col("reason").isNull()).count() == 0


def test_outcome_summary_adds_up(spark, sf_small):
    outcomes = jobs.ingest_feed(spark, sf_small)
    summary = jobs.feed_outcome_summary(spark, sf_small).collect()
    assert sum(r.arrivals for r in summary) == outcomes.count()
    for r in summary:
        assert r.arrivals == r.published + r.staged + r.failed + r.rejected
    by_outcome = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert sum(r.published for r in summary) == by_outcome.get("published", 0)
