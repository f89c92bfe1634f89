"""Feed ingestion: route, gate, parse, validate and decide the outcome of every arrival.

An *arrival* is one delivery notification of a business feed file.  Every step is
a DataFrame transformation over all arrivals at once, so a day of deliveries is a
handful of Spark jobs rather than one job per file:

* routing and gating join arrivals to the (small, broadcast) feed registry and
  per-environment configuration;
* archived files are parsed once, per object, into long cells;
* validation broadcasts the declarative rules onto the cells and aggregates
  violations per file and rule;
* the outcome of an arrival follows the checks in a fixed order.

Side effects (staging versions, publishing, audit and outbox rows) live in
:mod:`tessera.sources.feed_store`; the functions here are pure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.sources.csv import csv_cells, csv_files, parse_csv_objects

KNOWN_ENVS = ["dev", "qa", "prod"]
FLAG_KEY = "ReplicateFlag"
UNKNOWN_FEED_RECIPIENT_KEY = "EmailNotification"

# Flag codes when the replication flag cannot be read.
FLAG_NOT_JSON = "-1"
FLAG_NO_ITEM = "-2"
FLAG_NO_NODE = "-3"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalized_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per arrival id with normalized environment, feed and object paths."""
    env = tx.normalize_token("env")
    return (
        arrivals.dropDuplicates(["arrival_id"])
        .select(
            "arrival_id",
            env.alias("env"),
            tx.normalize_token("object_name").alias("feed"),
            tx.plus_to_space("key_name").alias("key_name"),
            tx.plus_to_space("archive_path").alias("archive_path"),
            "archive_datetime",
            tx.plus_to_space("bucket_name").alias("bucket_name"),
        )
        .withColumn("env_known", F.col("env").isin(KNOWN_ENVS) | F.col("env").endswith("_dev"))
        .withColumn("file_name", F.substring_index(F.col("key_name"), "/", -1))
    )


def route_feeds(arrivals: DataFrame, feed_registry: DataFrame) -> DataFrame:
    """Arrivals joined to their feed's registry entry; ``routed`` is false for unknown feeds."""
    reg = (
        feed_registry.select(
            F.col("feed").alias("_feed"),
            "table_name",
            "layer",
            "validate",
            "publish",
            "recipient_key",
            "dom_id",
            F.lit(True).alias("_hit"),
        )
    )
    arr = normalized_arrivals(arrivals)
    joined = arr.join(reg, arr["feed"] == reg["_feed"], "left")
    return joined.withColumn("routed", F.coalesce(F.col("_hit"), F.lit(False))).drop("_feed", "_hit")


ROUTE_COLUMNS = [
    "arrival_id",
    "env",
    "feed",
    "env_known",
    "routed",
    "table_name",
    "layer",
    "validate",
    "publish",
    "recipient_key",
    "dom_id",
]


def replicate_flags(config_items: DataFrame) -> DataFrame:
    """Per environment, the replication flag item parsed as a JSON object (null if not one)."""
    items = config_items.where(F.col("key") == FLAG_KEY).dropDuplicates(["env", "key"])
    # Read as the only element of a list, so that text after the object is not overlooked.
    listed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), "array<map<string,string>>")
    return items.select(
        F.col("env").alias("_cfg_env"),
        F.lit(True).alias("_has_item"),
        F.when(F.size(listed) == 1, F.get(listed, 0)).alias("_flags"),
    )


def flag_of(flags: Column, has_item: Column, feed: Column) -> Column:
    """The flag text, or the code for a missing item, non-JSON item or missing node."""
    return (
        F.when(has_item.isNull(), F.lit(FLAG_NO_ITEM))
        .when(flags.isNull(), F.lit(FLAG_NOT_JSON))
        .when(~F.map_contains_key(flags, feed), F.lit(FLAG_NO_NODE))
        .otherwise(F.coalesce(F.try_element_at(flags, feed), F.lit("null")))
    )


def gate_feeds(routed: DataFrame, config_items: DataFrame) -> DataFrame:
    """Known, routed arrivals with their replication flag; only flag '1' may proceed."""
    flags = (replicate_flags(config_items))
    ok = routed.where(F.col("env_known") & F.col("routed"))
    joined = ok.join(flags, ok["env"] == flags["_cfg_env"], "left")
    flag = flag_of(F.col("_flags"), F.col("_has_item"), F.col("feed"))
    return joined.withColumn("flag", flag).withColumn("proceed", F.col("flag") == F.lit("1"))


def feed_file_encoding(feed_files: DataFrame) -> DataFrame:
    """Whole-file encoding decision, size in bytes and MD5 of every archived object."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    return feed_files.select(
        "archive_path",
        F.when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        F.length("content").cast("bigint").alias("bytes"),
        F.md5("content").alias("md5"),
    )


def parsed_feed_files(feed_files: DataFrame) -> DataFrame:
    """Each archived object parsed: encoding, header, records and parse error."""
    return parse_csv_objects(feed_files)


def parse_feed_files(parsed: DataFrame) -> DataFrame:
    """Long cells of every parsed object."""
    return csv_cells(parsed)


def duplicate_deliveries(feed_files: DataFrame) -> DataFrame:
    """Objects with byte-identical content under two or more archive paths."""
    return (
        feed_files.groupBy(F.md5("content").alias("md5"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("archive_path").alias("first_path"),
            F.sort_array(F.collect_list("archive_path")).alias("paths"),
        )
        .where(F.col("copies") >= 2)
    )


def feed_file_inventory(feed_files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Per folder, files ending in ``suffix`` (case-sensitive), total and largest bytes."""
    p = F.col("archive_path")
    folder = F.when(F.instr(p, "/") > 0, tx.folder_of(p, "/")).otherwise(F.lit(""))
    size = F.length("content").cast("bigint")
    return (
        feed_files.where(p.endswith(suffix))
        .groupBy(folder.alias("folder"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum(size).alias("bytes"), F.max(size).alias("largest"))
    )


def split_addresses(cells: DataFrame, column: str = "address") -> DataFrame:
    """Address cells split at the first two commas into street, city and state."""
    parts = F.split(F.col("value"), ",", 3)
    street, city, state = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    return cells.where((F.col("column_name") == column) & F.col("value").isNotNull()).select(
        "archive_path",
        "row_no",
        F.col("value").alias("address"),
        street.alias("street"),
        city.alias("city"),
        state.alias("state"),
        F.concat(street, F.lit(","), city, F.lit(","), state).alias("joined"),
    )


# ------------------------------------------------------------------ validation


def _rule_violation(value: Column, rule: Column, arg: Column) -> Column:
    """True when a non-null cell breaks a per-cell rule; nulls break only 'required'."""
    number = value.rlike(tx.DECIMAL_PATTERN)
    bounds = F.split(arg, r"\.\.", 2)
    lo = F.get(bounds, 0).try_cast("double")
    hi = F.get(bounds, 1).try_cast("double")
    numeric = F.when(number, value.try_cast("double"))
    violated = (
        F.when(rule == "required", value.isNull())
        .when(value.isNull(), F.lit(False))
        .when(rule == "number", ~number)
        .when(rule == "integer", ~value.rlike(INTEGER_PATTERN))
        .when(rule == "date", ~(value.rlike(DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()))
        .when(rule == "pattern", ~F.coalesce(F.regexp_like(value, arg), F.lit(False)))
        .when(rule == "domain", ~F.array_contains(F.split(arg, r"\|", -1), value))
        .when(rule == "range", F.coalesce((numeric < lo) | (numeric > hi), F.lit(False)))
        .otherwise(F.lit(False))
    )
    return violated


def rule_violations(files: DataFrame, parsed: DataFrame, cells: DataFrame, validation_rules: DataFrame) -> DataFrame:
    """One row per data row and rule that it breaks, for every ``(feed, archive_path)`` of ``files``.

    Gives ``feed``, ``archive_path``, ``row_no``, the rule's ``column_name``, ``rule`` and
    ``severity``, and ``value``, the cell that breaks it (null for a rule over several columns).
    A rule whose column the header lacks is broken by every row.  Rules are small configuration;
    cell work is spread over all files, and uniqueness is decided per value of a file.
    """
    rules = validation_rules.dropDuplicates(["feed", "column_name", "rule"]).withColumn("cols", F.split("column_name", ",", -1))
    found = ["feed", "archive_path", "row_no", "column_name", "rule", "severity", "value"]
    file_cells = cells.join(files, "archive_path")
    broken = file_cells.join(rules.where("rule <> 'unique'"), ["feed", "column_name"]).where(_rule_violation(F.col("value"), F.col("rule"), F.col("arg"))).select(found)

    unique = rules.where("rule = 'unique'").select("feed", F.col("column_name").alias("listed"), "rule", "severity", "cols", F.explode("cols").alias("column_name"))
    row = ["feed", "archive_path", "row_no", "listed", "rule", "severity"]
    keyed = file_cells.join(unique, ["feed", "column_name"]).groupBy(*row, "cols").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("m"))
    keyed = keyed.select(*row, F.transform("cols", lambda c: F.try_element_at(F.col("m"), c)).alias("k")).where(F.forall("k", lambda v: v.isNotNull()))
    key = ["feed", "archive_path", "listed", "k"]
    shared = keyed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    value = F.when(F.size("k") == 1, F.get("k", F.lit(0)))
    repeated = keyed.join(shared, key).withColumn("value", value).withColumnRenamed("listed", "column_name").select(found)

    headers = files.join(csv_files(parsed).select("archive_path", "header", "rows"), "archive_path").where("rows > 0")
    lacking = headers.join(rules, "feed").where(~F.forall("cols", lambda c: F.array_contains(F.col("header"), c)))
    every_row = lacking.withColumn("row_no", F.explode(F.sequence(F.lit(1), F.col("rows")))).withColumn("value", F.lit(None).cast("string")).select(found)
    return broken.union(repeated).union(every_row)


def validate_files(
    files: DataFrame, parsed: DataFrame, cells: DataFrame, validation_rules: DataFrame
) -> DataFrame:
    """Violation counts and verdict per distinct ``(feed, archive_path)`` of ``files``."""
    per_file = (
        rule_violations(files, parsed, cells, validation_rules)
        .groupBy("feed", "archive_path")
        .agg(F.count_if(F.col("severity") == "error").alias("errors"), F.count_if(F.col("severity") == "warning").alias("warnings"))
    )
    out = files.join(per_file, ["feed", "archive_path"], "left").join(
        csv_files(parsed).select("archive_path", "rows"), "archive_path"
    )
    errors = F.coalesce(F.col("errors"), F.lit(0)).cast("bigint")
    warnings = F.coalesce(F.col("warnings"), F.lit(0)).cast("bigint")
    verdict = F.when(errors > 0, F.lit("failure")).when(warnings > 0, F.lit("warning")).otherwise(F.lit("success"))
    message = (
        F.when(errors > 0, F.format_string("failure: %d error(s), %d warning(s) in %d row(s)", errors, warnings, F.col("rows")))
        .when(warnings > 0, F.format_string("warning: %d warning(s) in %d row(s)", warnings, F.col("rows")))
        .otherwise(F.format_string("success: %d row(s) passed all rules", F.col("rows")))
    )
    return out.select("feed", "archive_path", "rows", errors.alias("errors"), warnings.alias("warnings"), verdict.alias("verdict"), message.alias("message"))


def arrival_outcomes(
    arrivals: DataFrame,
    feed_files: DataFrame,
    feed_registry: DataFrame,
    config_items: DataFrame,
    validation_rules: DataFrame,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Everything known about each arrival: route, flag, file, verdict, outcome and reason."""
    routed = route_feeds(arrivals, feed_registry)
    flags = (replicate_flags(config_items))
    with_flags = routed.join(flags, routed["env"] == flags["_cfg_env"], "left").withColumn(
        "flag", flag_of(F.col("_flags"), F.col("_has_item"), F.col("feed"))
    )
    if parsed is None:
        parsed = parsed_feed_files(feed_files)
    files = csv_files(parsed).select("archive_path", F.lit(True).alias("_file"), F.col("rows").alias("_rows"), F.col("error").alias("_parse_error"))
    with_file = with_flags.join(files, "archive_path", "left")

    proceed = F.col("env_known") & F.col("routed") & (F.col("flag") == "1") & F.col("_file").isNotNull()
    to_validate = with_file.where(proceed & F.col("validate") & F.col("_parse_error").isNull()).select("feed", "archive_path").distinct()
    cells = csv_cells(parsed.join(to_validate.select("archive_path").distinct(), "archive_path", "left_semi"))
    verdicts = validate_files(to_validate, parsed, cells, validation_rules)
    joined = with_file.join(
        verdicts.select("feed", "archive_path", "verdict", "errors", "warnings", F.col("message").alias("validation_message")),
        ["feed", "archive_path"],
        "left",
    )

    rejected_reason = (
        F.when(~F.col("env_known"), F.lit("unknown env"))
        .when(~F.col("routed"), F.lit("unknown feed"))
        .when(F.col("flag") != "1", F.concat(F.lit("flag "), F.col("flag")))
        .when(F.col("_file").isNull(), F.lit("missing file"))
    )
    verdict = F.when(F.col("validate") & proceed, F.col("verdict"))
    outcome = (
        F.when(rejected_reason.isNotNull(), F.lit("rejected"))
        .when(F.col("_parse_error").isNotNull(), F.lit("failed"))
        .when(verdict == "failure", F.lit("failed"))
        .when(F.col("publish") & (verdict.isNull() | (verdict == "success")), F.lit("published"))
        .otherwise(F.lit("staged"))
    )
    reason = (
        F.when(rejected_reason.isNotNull(), rejected_reason)
        .when(F.col("_parse_error").isNotNull(), F.col("_parse_error"))
        .when(verdict == "failure", F.lit("validation"))
    )
    return joined.select(
        "arrival_id",
        "env",
        "feed",
        "file_name",
        "table_name",
        F.when(rejected_reason.isNull(), F.col("_rows")).alias("rows_loaded"),
        verdict.alias("verdict"),
        outcome.alias("outcome"),
        reason.alias("reason"),
        "key_name",
        "archive_path",
        "archive_datetime",
        "bucket_name",
        "dom_id",
        "recipient_key",
        "publish",
        "layer",
        F.when(F.col("validate") & proceed, F.col("_rows")).alias("rows"),
        "errors",
        "warnings",
        "validation_message",
    )


OUTCOME_COLUMNS = [
    "arrival_id",
    "env",
    "feed",
    "file_name",
    "table_name",
    "rows_loaded",
    "verdict",
    "outcome",
    "reason",
]


def validate_feeds(outcomes: DataFrame) -> DataFrame:
    """Verdict per arrival that passed the gate, has its file and belongs to a validated feed."""
    return outcomes.where(F.col("verdict").isNotNull()).select(
        "arrival_id", "feed", "rows", "errors", "warnings", "verdict", F.col("validation_message").alias("message")
    )


def gate_columns(gated: DataFrame) -> DataFrame:
    return gated.select("arrival_id", "env", "feed", "flag", "proceed")


def audit_rows(outcomes: DataFrame) -> DataFrame:
    """One processing-history row per arrival."""
    key = F.col("key_name")
    prefix = F.when(F.instr(key, "/") > 0, tx.folder_of(key, "/")).otherwise(F.lit(""))
    ok = F.col("outcome").isin("published", "staged")
    return outcomes.select(
        "arrival_id",
        "file_name",
        F.concat(F.lit("s3://"), F.col("bucket_name"), F.lit("/"), prefix).alias("s3_path"),
        tx.compact_timestamp("archive_datetime").alias("process_timestamp"),
        F.when(ok, F.lit("S")).otherwise(F.lit("F")).alias("process_status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("reason")).alias("message"),
        "dom_id",
        F.col("archive_path").alias("s3_archive_path"),
    )


def notification_rows(outcomes: DataFrame, config_items: DataFrame) -> DataFrame:
    """One outbox message per arrival: recipients by feed, subject and HTML body by outcome."""
    cfg = (
        config_items.dropDuplicates(["env", "key"]).select(
            F.col("env").alias("_env"), F.col("key").alias("_key"), F.col("value").alias("recipients")
        )
    )
    rkey = F.coalesce(F.col("recipient_key"), F.lit(UNKNOWN_FEED_RECIPIENT_KEY))
    with_key = outcomes.withColumn("_rkey", rkey)
    joined = with_key.join(cfg, (with_key["env"] == cfg["_env"]) & (with_key["_rkey"] == cfg["_key"]), "left")
    ok = F.col("outcome").isin("published", "staged")
    suffix = (
        F.when(F.col("verdict") == "warning", F.lit(" Validation Succeeded with Warnings"))
        .when(ok, F.lit(" Validation Succeeded"))
        .otherwise(F.lit(" Validation Failed"))
    )
    detail = F.coalesce(F.col("validation_message"), F.col("reason"), F.col("outcome"))
    body = F.format_string(
        "<html><body><p>File <b>%s</b> of feed <b>%s</b> (%s): %s.</p><p>%s</p></body></html>",
        F.col("file_name"),
        F.coalesce(F.col("feed"), F.lit("")),
        F.coalesce(F.col("env"), F.lit("")),
        F.col("outcome"),
        detail,
    )
    return joined.select("arrival_id", "recipients", F.concat(F.col("file_name"), suffix).alias("subject"), body.alias("body"))


def last_published(outcomes: DataFrame) -> DataFrame:
    """Per environment and table, the published arrival with the latest archive time."""
    pub = outcomes.where(F.col("outcome") == "published")
    latest = pub.groupBy("env", "table_name").agg(
        F.max(F.struct("archive_datetime", "arrival_id")).alias("_l")
    )
    return latest.select("env", "table_name", F.col("_l.arrival_id").alias("arrival_id")).join(
        pub.select("arrival_id", "archive_path"), "arrival_id"
    )


def publish_feeds(outcomes: DataFrame, cells: DataFrame) -> DataFrame:
    """Final live-table contents: the cells of each table's last published file."""
    last = last_published(outcomes)
    return last.join(cells, "archive_path").select("env", "table_name", "arrival_id", "row_no", "column_name", "value")


def feed_outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per normalized environment and feed: arrivals and how many ended in each outcome."""
    return outcomes.groupBy("env", "feed").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("outcome") == "published").alias("published"),
        F.count_if(F.col("outcome") == "staged").alias("staged"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def feed_rule_violations(outcomes: DataFrame, parsed: DataFrame, validation_rules: DataFrame) -> DataFrame:
    """Every rule violation of each validated arrival's file, with its row number and cell."""
    judged = outcomes.where(F.col("verdict").isNotNull()).select("arrival_id", "feed", "archive_path")
    files = judged.select("feed", "archive_path").distinct()
    cells = csv_cells(parsed.join(files.select("archive_path").distinct(), "archive_path", "left_semi"))
    found = rule_violations(files, parsed, cells, validation_rules)
    return judged.join(found, ["feed", "archive_path"]).select("arrival_id", "feed", "row_no", "column_name", "rule", "severity", "value")


def published_versions(outcomes: DataFrame) -> DataFrame:
    """Published arrivals with the one that their live table held before, in archive order."""
    order = Window.partitionBy("env", "table_name").orderBy("archive_datetime", "arrival_id")
    before = F.lag(F.struct("arrival_id", "archive_path", "rows_loaded")).over(order)
    published = outcomes.where(F.col("outcome") == "published").withColumn("before", before)
    return published.select(
        "env",
        "table_name",
        "arrival_id",
        F.col("before.arrival_id").alias("previous_arrival_id"),
        "archive_path",
        F.col("before.archive_path").alias("previous_path"),
        F.coalesce("before.rows_loaded", F.lit(0)).alias("rows_before"),
        F.col("rows_loaded").alias("rows_after"),
    )


def changed_rows(versions: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rows that each version of a live table added or removed: ``(arrival_id, change, copies, row)``.

    ``row`` lists the filled cells by column name as JSON, so neither the order of columns nor one
    that a file lacks matters.  Equal rows of a file are counted first; only their counts meet.
    """
    cells = F.array_sort(F.filter(F.arrays_zip(F.col("header").alias("column"), F.col("record").alias("value")), lambda c: c["value"].isNotNull()))
    rows = parsed.where("row_no > 0").groupBy("archive_path", F.to_json(cells).alias("row")).agg(F.count("*").alias("n"))
    after = versions.select("arrival_id", "archive_path", F.lit(1).alias("sign"))
    before = versions.where("previous_path is not null").select("arrival_id", F.col("previous_path").alias("archive_path"), F.lit(-1).alias("sign"))
    gained = after.union(before).join(rows, "archive_path").groupBy("arrival_id", "row").agg(F.sum(F.col("sign") * F.col("n")).alias("gain"))
    change = F.when(F.col("gain") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return gained.where("gain <> 0").select("arrival_id", change.alias("change"), F.abs("gain").alias("copies"), "row")


def live_table_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """How many rows each published arrival added to its live table, removed from it and left as they were."""
    copies = lambda change: F.sum(F.when(F.col("change") == change, F.col("copies")).otherwise(0))
    counted = changes.groupBy("arrival_id").agg(copies("added").alias("added"), copies("removed").alias("removed"))
    added, removed = F.coalesce("added", F.lit(0)), F.coalesce("removed", F.lit(0))
    return versions.join(counted, "arrival_id", "left").select(
        "env",
        "table_name",
        "arrival_id",
        "previous_arrival_id",
        "rows_before",
        "rows_after",
        added.alias("added"),
        removed.alias("removed"),
        (F.col("rows_after") - added).alias("unchanged"),
    )
