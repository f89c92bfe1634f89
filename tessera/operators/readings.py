"""Cleaning, classifying and de-duplicating long-form instrument readings.

Readings arrive one row per line of an exported settings file: the file path, its
write time, five header levels naming the setting, the value as text and the line
number.  The operators below turn them into typed long rows keyed by
``(entity, FeatureName_io)``, which every analysis, model and report builds on.

Everything is a narrow projection or filter except where a key is needed:
de-duplication deals whole entities over tasks, and later per-file steps find each
entity's rows together there, without another shuffle.  Where one entity alone is too
large for a task, rows are dealt by ``(entity, FeatureName_io)`` instead, so that it is
spread over its settings.  Group rules and exclusions are compiled or broadcast because
they are small configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx

HEADERS = ["Header_1", "Header_2", "Header_3", "Header_4", "Header_5"]

# Value text holding either of these marks dimension or list text, not a reading.
REJECT_MARKS = ["x", ","]

# Readings that a task sorts in memory.
ROWS_PER_TASK = 500_000


def rejected_by_pattern(value: str | Column = "Value") -> Column:
    """True when the value holds a lower-case 'x' or a comma; false for null values."""
    return F.coalesce(tx.holds_any(value, REJECT_MARKS), F.lit(False))


def with_reading_keys(readings: DataFrame) -> DataFrame:
    """Add ``entity``, ``machine`` and ``feature_name`` derived from path and headers."""
    return readings.withColumns(
        {
            "entity": tx.base_name("FileName"),
            "machine": tx.machine_of("FileName"),
            "feature_name": tx.feature_key(HEADERS),
        }
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Typed long readings: rejected values dropped, keys derived, value parsed.

    Null values are kept; repeated rows stay repeated.
    """
    return (
        with_reading_keys(readings.where(~rejected_by_pattern("Value")))
        .select(
            "entity",
            "machine",
            "feature_name",
            F.col("LineNo").alias("line_no"),
            tx.parse_decimal("Value").alias("value"),
            F.col("Value").alias("value_text"),
        )
    )


def value_quarantine(readings: DataFrame) -> DataFrame:
    """Every row cleaning rejects (reason 'pattern') or cannot parse ('not a number')."""
    rejected = rejected_by_pattern("Value")
    unparsed = F.col("Value").isNotNull() & tx.parse_decimal("Value").isNull()
    return (
        with_reading_keys(readings)
        .withColumn(
            "reason",
            F.when(rejected, F.lit("pattern")).when(unparsed, F.lit("not a number")),
        )
        .where(F.col("reason").isNotNull())
        .select(
            "entity",
            "feature_name",
            F.col("LineNo").alias("line_no"),
            F.col("Value").alias("value_text"),
            "reason",
        )
    )


def value_filter_loss(readings: DataFrame) -> DataFrame:
    """Rows in, rejected and kept by the value filter, per machine (null machine included)."""
    return (
        readings.select(tx.machine_of("FileName").alias("machine"), rejected_by_pattern("Value").alias("r"))
        .groupBy("machine")
        .agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("r").alias("rows_rejected"))
        .withColumn("rows_kept", F.col("rows_in") - F.col("rows_rejected"))
    )


def path_parts(readings: DataFrame) -> DataFrame:
    """Folder, base name, machine, extension and the first pieces of every distinct path."""
    paths = readings.select("FileName").distinct()
    pieces = tx.split_pieces("FileName", r"\\", 4)
    entity = tx.base_name("FileName")
    return paths.select(
        "FileName",
        tx.folder_of("FileName").alias("folder"),
        entity.alias("entity"),
        tx.machine_of("FileName").alias("machine"),
        tx.extension_of(entity).alias("extension"),
        *[F.get(pieces, i).alias(f"part_{i + 1}") for i in range(4)],
    )


# ---------------------------------------------------------------- group rules


def _rule_condition(rule) -> Column:
    """Every non-null condition of one rule must hold; a null header fails its test."""
    h1, h2, h3 = F.col("Header_1"), F.col("Header_2"), F.col("Header_3")
    conds = []
    if rule["header_1_in"] is not None:
        conds.append(h1.isin(list(rule["header_1_in"])) if rule["header_1_in"] else F.lit(False))
    if rule["header_2_prefix"] is not None:
        prefixes = [p for p in rule["header_2_prefix"] if p is not None]
        any_prefix = F.lit(False)
        for p in prefixes:
            any_prefix = any_prefix | h2.startswith(p)
        conds.append(any_prefix)
    if rule["header_2_contains"] is not None:
        conds.append(h2.contains(rule["header_2_contains"]))
    if rule["header_2_equals"] is not None:
        conds.append(h2 == F.lit(rule["header_2_equals"]))
    if rule["header_3_in"] is not None:
        conds.append(h3.isin(list(rule["header_3_in"])) if rule["header_3_in"] else F.lit(False))
    cond = F.lit(True)
    for c in conds:
        cond = cond & c
    return F.coalesce(cond, F.lit(False))


def group_rule_expr(group_rules: DataFrame) -> Column:
    """Compile the ordered rule table into one CASE expression.

    The result is ``struct(rule_order, group_name)`` of the first matching rule by
    ``rule_order``, or ``(null, 'none')``.  Rules are data; the expression is
    short-circuiting and evaluated per row without any join.
    """
    rows = sorted(
        group_rules.collect(),
        key=lambda r: (r["rule_order"] is None, r["rule_order"]),
    )
    out = None
    for r in rows:
        value = F.struct(
            F.lit(r["rule_order"]).cast("int").alias("rule_order"),
            F.lit(r["group_name"]).cast("string").alias("group_name"),
        )
        cond = _rule_condition(r)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    fallback = F.struct(F.lit(None).cast("int").alias("rule_order"), F.lit("none").alias("group_name"))
    return fallback if out is None else out.otherwise(fallback)


def classify_features(readings: DataFrame, group_rules: DataFrame) -> DataFrame:
    """One row per distinct header combination with its group and group-qualified key."""
    rule = group_rule_expr(group_rules)
    return (
        readings.select(*HEADERS)
        .distinct()
        .withColumn("_g", rule)
        .select(
            *HEADERS,
            tx.feature_key(HEADERS).alias("feature_name"),
            F.col("_g.rule_order").alias("rule_order"),
            F.col("_g.group_name").alias("group_name"),
        )
        .withColumn("FeatureName_io", F.concat(F.col("feature_name"), F.lit("_"), F.col("group_name")))
    )


def grouped_readings(
    readings: DataFrame,
    group_rules: DataFrame,
    feature_exclusions: DataFrame,
) -> DataFrame:
    """Clean readings with group and ``FeatureName_io``, excluded settings removed."""
    rule = group_rule_expr(group_rules)
    kept = readings.where(~rejected_by_pattern("Value"))
    labelled = with_reading_keys(kept).withColumn("group_name", rule.getField("group_name"))
    excluded = feature_exclusions.select("group_name", "feature_name").distinct()
    return (
        labelled.join(excluded, ["group_name", "feature_name"], "left_anti")
        .select(
            "entity",
            "machine",
            "feature_name",
            "group_name",
            F.concat(F.col("feature_name"), F.lit("_"), F.col("group_name")).alias("FeatureName_io"),
            F.col("LineNo").alias("line_no"),
            tx.parse_decimal("Value").alias("value"),
        )
    )


def entity_tasks(readings: DataFrame) -> int | None:
    """Over how many tasks whole entities can be dealt; None if one of them is too large for a task.

    Only file names are read, and counted before they are shuffled.
    """
    files = readings.groupBy("FileName").agg(F.count(F.lit(1)).alias("rows"))
    sizes = files.groupBy(tx.base_name("FileName").alias("entity")).agg(F.sum("rows").alias("rows"))
    largest, rows = sizes.agg(F.max("rows"), F.sum("rows")).first()
    if rows and largest > ROWS_PER_TASK:
        return None
    return max(readings.sparkSession.sparkContext.defaultParallelism, -(-(rows or 0) // ROWS_PER_TASK))


def first_per_key(
    df: DataFrame, keys: list[str], order: list[str], carry: list[str], deal: list[int | str] | None = None
) -> DataFrame:
    """Keep, per key, the row that is smallest by ``order`` (nulls first), carrying ``carry``.

    Implemented as ``min`` over a struct whose leading fields are the order.  Rows are
    dealt by key first: keys rarely repeat, so sorting every scan task's rows to combine
    them before the shuffle would spill nearly all of them and remove next to none.
    ``deal`` names some of the keys, after a number of tasks, to deal rows by these alone.
    """
    packed = F.struct(*[F.col(c) for c in order + carry]).alias("_first")
    return df.repartition(*(deal or keys)).groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in order + carry if c not in keys]
    )


def dedup_readings(grouped: DataFrame, tasks: int | None = None) -> DataFrame:
    """One reading per ``(entity, FeatureName_io)``: the smallest line, ties by machine.

    A kept row may hold a null value; a later non-null line does not replace it.  With
    ``tasks``, as :func:`entity_tasks` gives them, each entity's rows stay together.
    """
    first = first_per_key(
        grouped,
        keys=["entity", "FeatureName_io"],
        order=["line_no", "machine"],
        carry=["value", "group_name"],
        deal=[tasks, "entity"] if tasks else None,
    )
    return first.select("entity", "machine", "FeatureName_io", "group_name", "line_no", "value")


def feature_matrix(dedup: DataFrame) -> DataFrame:
    """Pivot to one row per entity: a map from ``FeatureName_io`` to value.

    A map keeps dotted, spaced and case-different names intact, which positional
    wide columns cannot; use :func:`pivot_wide` for a fixed list of columns.  The
    map of one entity is bounded by the settings of one export file.
    """
    return (
        dedup.groupBy("entity")
        .agg(
            F.min("machine").alias("machine"),
            F.map_from_entries(F.collect_list(F.struct("FeatureName_io", "value"))).alias("features"),
        )
        .withColumn("n_features", F.size("features"))
        .select("entity", "machine", "n_features", "features")
    )


def pivot_wide(dedup: DataFrame, names: list[str], prefix: str = "f") -> tuple[DataFrame, dict[str, str]]:
    """Pivot the given keys to positional columns ``f0, f1, ...`` and return the name map.

    Positional aliases survive dots and case differences in feature names, which
    unquoted column references and MLlib assemblers do not.  Only the listed names
    become columns, so no discovery pass over the data is needed.
    """
    aliases = {name: f"{prefix}{i}" for i, name in enumerate(names)}
    wide = (
        dedup.where(F.col("FeatureName_io").isin(names))
        .groupBy("entity")
        .pivot("FeatureName_io", names)
        .agg(F.first("value"))
    )
    renamed = wide.select("entity", *[F.col(f"`{n}`").alias(aliases[n]) for n in names])
    return renamed, aliases


def unpivot_wide(wide: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Back from positional columns to long ``(entity, FeatureName_io, value)``, nulls kept."""
    by_alias = {v: k for k, v in aliases.items()}
    long = wide.unpivot("entity", list(by_alias), "_alias", "value")
    mapping = F.create_map(*[x for a, n in by_alias.items() for x in (F.lit(a), F.lit(n))])
    return long.select("entity", mapping[F.col("_alias")].alias("FeatureName_io"), "value")


def feature_conflicts(grouped: DataFrame) -> DataFrame:
    """Settings measured on two or more distinct lines of one file, first and last value."""
    return (
        grouped.groupBy("entity", "FeatureName_io")
        .agg(
            F.count_distinct("line_no").alias("n_lines"),
            F.min(F.struct("line_no", "value")).alias("_lo"),
            F.max(F.struct("line_no", F.struct("value").alias("v"))).alias("_hi"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            "entity",
            "FeatureName_io",
            "n_lines",
            F.col("_lo.line_no").alias("first_line"),
            F.col("_hi.line_no").alias("last_line"),
            F.col("_lo.value").alias("first_value"),
            F.col("_hi.v.value").alias("last_value"),
        )
    )


def search_features(clean: DataFrame, pattern: str = "Stig") -> DataFrame:
    """Feature names matching a case-sensitive regular expression, with row and file counts."""
    return (
        clean.where(F.col("feature_name").rlike(pattern))
        .groupBy("feature_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("entity").alias("entities"))
    )


def entity_slices(clean: DataFrame, start: int = 11, stop: int = 23) -> DataFrame:
    """A fixed zero-based, end-exclusive character slice of every distinct entity."""
    return clean.select("entity").distinct().select("entity", tx.substring_slice("entity", start, stop).alias("piece"))


def feature_lists(dedup: DataFrame) -> DataFrame:
    """Each entity's feature keys joined by '|' in line order (ties by key).

    The list of one entity is bounded by one export file's settings.
    """
    return (
        dedup.groupBy("entity")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "FeatureName_io"))).alias("_k"))
        .select(
            "entity",
            F.size("_k").alias("n_features"),
            F.array_join(F.transform("_k", lambda s: s.getField("FeatureName_io")), "|").alias("feature_list"),
        )
    )


# Write-time layouts seen in exports, tried in order.
WRITE_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm"]


def write_day(text: str | Column) -> Column:
    """The calendar day of a write time in any of the known layouts, else null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.to_date(F.try_to_timestamp(t, F.lit(f))) for f in WRITE_TIME_FORMATS])


def write_time(text: str | Column) -> Column:
    """A write time in any of the known layouts, without a time zone, else null."""
    t = F.col(text) if isinstance(text, str) else text
    spelled = F.regexp_replace(t, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})\z", "$3-$1-$2 $4:00")
    return F.when(spelled.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), spelled.try_cast("timestamp_ntz"))


def machine_daily_files(readings: DataFrame) -> DataFrame:
    """Distinct files and reading rows per machine and write day.

    Rows are first reduced to one per file (a ~90x reduction with map-side
    combining), so the distinct count never needs a global distinct over readings.
    """
    per_file = (
        readings.select(
            "FileName",
            tx.machine_of("FileName").alias("machine"),
            write_day("LastWriteTime").alias("day"),
        )
        .groupBy("machine", "day", "FileName")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("machine", "day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows")
    )


def write_times(readings: DataFrame) -> DataFrame:
    """The earliest readable write time of each file: ``(entity, write_time)``."""
    return readings.groupBy(tx.base_name("FileName").alias("entity")).agg(F.min(write_time("LastWriteTime")).alias("write_time")).where("write_time is not null")


def setting_history(dedup: DataFrame, times: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each value of a machine's setting beside the one in the machine's previous file that has it.

    A machine with very many files is spread over tasks: its series is cut into days, and each
    day but the first starts from the last value before it, handed on by one row a day.  All
    settings of a machine's day are dealt together, over ``tasks`` if given, so files stay whole.
    """
    series = ["machine", "FeatureName_io"]
    tasks = tasks or int(dedup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = dedup.where("machine is not null and value is not null").join(times.repartition(tasks, "entity"), "entity")
    rows = rows.select(*series, "entity", "write_time", "value", F.to_date("write_time").alias("day")).repartition(tasks, "machine", "day")
    last = rows.groupBy(*series, "day").agg(F.max(F.struct("write_time", "entity", "value")).alias("l")).repartition(tasks, "machine")
    next_day = F.lead("day").over(Window.partitionBy(*series).orderBy("day"))
    carried = last.select(*series, "l.entity", "l.write_time", "l.value", next_day.alias("day")).where("day is not null").repartition(tasks, "machine", "day")
    before = Window.partitionBy(*series, "day").orderBy("write_time", "entity")
    both = rows.withColumn("carried", F.lit(False)).union(carried.withColumn("carried", F.lit(True)))
    linked = both.withColumn("before", F.lag(F.struct("entity", "value")).over(before)).where("not carried")
    return linked.select(
        *series,
        "entity",
        "write_time",
        "value",
        F.col("before.entity").alias("previous_entity"),
        F.col("before.value").alias("previous_value"),
        (F.col("value") - F.col("before.value")).alias("change"),
    )
