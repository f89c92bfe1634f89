"""Feed ingestion jobs; each takes ``(spark, base_dir)`` and returns a DataFrame.

Routing, gating, parsing and validation only read the tables.
:func:`run_ingestion` writes into a :class:`FeedStore`: staging versions,
publishing, outcomes, outbox and audit, skipping arrivals it has already
processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import deliveries as dl
from tessera.operators import ingest as ig
from tessera.session import materialize, work_dir
from tessera.sources.csv import csv_cells
from tessera.sources.feed_store import FeedStore
from tessera.sources.tables import Tables


def _outcomes(spark: SparkSession, base_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Outcome of every arrival; files are parsed once, however often the plan reads them."""
    t = Tables(spark, base_dir)
    if parsed is None:
        parsed = materialize(ig.parsed_feed_files(t.feed_files), "parsed-feeds")
    return ig.arrival_outcomes(t.arrivals, t.feed_files, t.feed_registry, t.config_items, t.validation_rules, parsed)


def route_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized arrivals routed to their feed's table, layer and switches."""
    t = Tables(spark, base_dir)
    return ig.route_feeds(t.arrivals, t.feed_registry).select(*ig.ROUTE_COLUMNS)


def gate_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replication flag of each routed arrival and whether loading may proceed."""
    t = Tables(spark, base_dir)
    return ig.gate_columns(ig.gate_feeds(ig.route_feeds(t.arrivals, t.feed_registry), t.config_items))


def feed_file_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-file encoding, byte size and MD5 of every archived feed file."""
    return ig.feed_file_encoding(Tables(spark, base_dir).feed_files)


def parse_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archived feed file as long all-text cells."""
    return ig.parse_feed_files(ig.parsed_feed_files(Tables(spark, base_dir).feed_files))


def validate_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success, warning or failure verdict of each validated arrival's file."""
    return ig.validate_feeds(_outcomes(spark, base_dir))


def feed_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of a validated file that breaks a rule, for its sender to correct."""
    parsed = materialize(ig.parsed_feed_files(Tables(spark, base_dir).feed_files), "parsed-feeds")
    outcomes = materialize(_outcomes(spark, base_dir, parsed), "arrival-outcomes")
    return ig.feed_rule_violations(outcomes, parsed, Tables(spark, base_dir).validation_rules)


def live_table_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each published file changed in its live table, which every load replaces whole.

    The added and removed rows themselves are written as the table ``changes`` below ``out_dir``,
    by default a new folder below the session's checkpoint folder.
    """
    parsed = materialize(ig.parsed_feed_files(Tables(spark, base_dir).feed_files), "parsed-feeds")
    versions = materialize(ig.published_versions(_outcomes(spark, base_dir, parsed)), "live-versions")
    path = f"{out_dir or work_dir(spark, 'table-changes')}/changes"
    ig.changed_rows(versions, parsed).write.parquet(path)
    return ig.live_table_changes(versions, spark.read.parquet(path))


def _delivered(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Outcomes of all arrivals and the parsed files, each written once."""
    parsed = materialize(ig.parsed_feed_files(Tables(spark, base_dir).feed_files), "parsed-feeds")
    return materialize(_outcomes(spark, base_dir, parsed), "arrival-outcomes"), parsed


def product_code_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product codes of lead times and rebate rates that the live product classes lacked when they arrived."""
    return dl.product_code_check(*_delivered(spark, base_dir))


def contract_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts whose period overlaps an earlier contract of the same customer."""
    return dl.contract_overlaps(*_delivered(spark, base_dir))


def org_hierarchy_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing parents, cycles and wrong levels in every delivered organisation hierarchy."""
    return dl.org_hierarchy_check(*_delivered(spark, base_dir))


def provider_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when until when each provider stood in the live table with which data."""
    return dl.provider_history(*_delivered(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived files with byte-identical content under different paths."""
    return ig.duplicate_deliveries(Tables(spark, base_dir).feed_files)


def feed_file_inventory(spark: SparkSession, base_dir: str, suffix: str = ".csv") -> DataFrame:
    """Files and bytes per archive folder for files with the given suffix."""
    return ig.feed_file_inventory(Tables(spark, base_dir).feed_files, suffix)


def split_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered address cells split into street, city and state and joined back."""
    return ig.split_addresses(parse_feed_files(spark, base_dir))


def audit_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """The audit table after processing all arrivals: one processing-history row each."""
    return run_ingestion(spark, base_dir, store_root or work_dir(spark, "feed-store")).audit()


def notification_outbox(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """The outbox after processing all arrivals: one notification each."""
    return run_ingestion(spark, base_dir, store_root or work_dir(spark, "feed-store")).outbox()


def publish_feeds(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Contents of every live table after all arrivals are processed and published."""
    return run_ingestion(spark, base_dir, store_root or work_dir(spark, "feed-store")).live_tables()


def feed_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per environment and feed: arrivals, outcomes and rows loaded, for operations review."""
    return ig.feed_outcome_summary(_outcomes(spark, base_dir))


def process_arrivals(
    spark: SparkSession,
    store: FeedStore,
    arrivals: DataFrame,
    feed_files: DataFrame,
    feed_registry: DataFrame,
    config_items: DataFrame,
    validation_rules: DataFrame,
) -> DataFrame:
    """Ingest the given arrivals into ``store``; returns the outcomes of the new ones.

    Arrivals already audited are skipped, so repeated notifications and replays
    add nothing.  The audit row is written last: a run that stopped before it is
    repeated, and every other step leaves what it finds in place.  Parsed files and outcomes are written once to the session's
    checkpoint folder because staging, publishing, audit and outbox all read them.
    """
    fresh_arrivals = arrivals.join(store.processed_ids(), "arrival_id", "left_anti")
    wanted = ig.normalized_arrivals(fresh_arrivals).select("archive_path").distinct()
    parsed = materialize(ig.parsed_feed_files(feed_files.join(wanted, "archive_path", "left_semi")), "parsed-feeds")
    outcomes = materialize(
        ig.arrival_outcomes(fresh_arrivals, feed_files, feed_registry, config_items, validation_rules, parsed),
        "arrival-outcomes",
    )
    loaded = outcomes.where(F.col("outcome").isin("published", "staged", "failed") & F.col("table_name").isNotNull())
    staged_cells = loaded.select("env", "table_name", "arrival_id", "archive_path").join(
        csv_cells(parsed), "archive_path"
    )
    store.stage(staged_cells)
    store.publish(outcomes.where(F.col("outcome") == "published"))
    store.append_outcomes(outcomes.select(*ig.OUTCOME_COLUMNS))
    store.append_outbox(ig.notification_rows(outcomes, config_items))
    store.append_audit(ig.audit_rows(outcomes))
    return outcomes.select(*ig.OUTCOME_COLUMNS)


def run_ingestion(spark: SparkSession, base_dir: str, store_root: str) -> FeedStore:
    """Process every arrival of ``base_dir`` into the store at ``store_root``."""
    t = Tables(spark, base_dir)
    store = FeedStore(spark, store_root)
    process_arrivals(spark, store, t.arrivals, t.feed_files, t.feed_registry, t.config_items, t.validation_rules)
    return store


def ingest_feed(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Process every arrival end to end and return one outcome per arrival.

    Without ``store_root`` a fresh folder below the session's checkpoint folder
    receives the staging versions, live tables, audit and outbox.
    """
    root = store_root or work_dir(spark, "feed-store")
    store = run_ingestion(spark, base_dir, root)
    return store.outcomes()
