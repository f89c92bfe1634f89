"""Model catalog, linear scoring and the prediction report.

Readings reach the scorer pivoted to one row per instrument file (``entity``) with
one column per feature name the catalog needs.  Model definitions and their
version-1 linear weights are small configuration: they are collected once
(size-checked) and compiled into plain column arithmetic, so every entity row
evaluates all models inside generated code.  Scoring adds one shuffle of the
de-duplicated rows by entity and no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx

# Smallest positive double step, used to keep relative errors finite at zero.
EPSILON = 2.0**-52


def model_catalog_parse(model_catalog: DataFrame) -> DataFrame:
    """Current model definitions: the latest line per model, lists split at every comma."""
    latest = model_catalog.groupBy("model_name").agg(
        F.max(F.struct("line_no", "inputs", "outputs")).alias("_l"),
        F.min("line_no").alias("first_line"),
    )
    inputs = F.split(F.col("_l.inputs"), ",", -1)
    outputs = F.split(F.col("_l.outputs"), ",", -1)
    return latest.select(
        "model_name",
        F.col("_l.line_no").alias("line_no"),
        "first_line",
        inputs.alias("inputs"),
        F.size(inputs).alias("n_inputs"),
        outputs.alias("outputs"),
        F.size(outputs).alias("n_outputs"),
    )


@dataclass
class ModelDef:
    name: str
    line_no: int
    first_line: int
    inputs: list[str]
    outputs: list[str]


@dataclass
class OutputSpec:
    model: str
    output: str
    intercept: float | None
    terms: list[tuple[str, float, float | None]] = field(default_factory=list)
    # What a missing input contributes in a trained model; None for weights with fill values.
    when_missing: dict[str, float] | None = None


def current_models(model_catalog: DataFrame) -> list[ModelDef]:
    rows = model_catalog_parse(model_catalog).collect()
    models = [
        ModelDef(r["model_name"], r["line_no"], r["first_line"], list(r["inputs"]), list(r["outputs"]))
        for r in rows
    ]
    return sorted(models, key=lambda m: (m.first_line, m.name))


def linear_specs(models: list[ModelDef], model_weights: DataFrame, version: int = 1) -> list[OutputSpec]:
    """One spec per model and distinct output: intercept and weighted catalog inputs.

    A catalog input without a weight row contributes nothing; weight rows for
    names outside the catalog list are ignored; other versions are ignored.
    """
    wanted = {m.name for m in models}
    chosen = (F.col("version") == version) & F.col("model_name").isin(list(wanted))
    rows = model_weights.where(chosen).distinct().collect()
    intercepts: dict[tuple[str, str], float] = {}
    weights: dict[tuple[str, str, str], tuple[float, float | None]] = {}
    for r in rows:
        if r["input_name"] is None:
            intercepts[(r["model_name"], r["output_name"])] = r["weight"]
        else:
            weights[(r["model_name"], r["output_name"], r["input_name"])] = (r["weight"], r["fill_value"])
    specs = []
    for m in models:
        for out in dict.fromkeys(m.outputs):
            terms = []
            for name in m.inputs:
                w = weights.get((m.name, out, name))
                if w is not None:
                    terms.append((name, w[0], w[1]))
            specs.append(OutputSpec(m.name, out, intercepts.get((m.name, out)), terms))
    return specs


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(x: float | None) -> str:
    """A Spark SQL double literal (null, infinities and NaN included)."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isnan(x) or math.isinf(x):
        return f"CAST('{x}' AS DOUBLE)"
    return f"CAST({float(x)!r} AS DOUBLE)"


def entity_wide(
    dedup: DataFrame, names: list[str], with_machine: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """One row per entity with one positional column per listed feature name.

    A reading present with a null value is kept as NaN so it stays distinct from an
    absent reading (null); cleaned values are never NaN.  The pivot has an explicit
    value list, so it needs no discovery pass; it shuffles the de-duplicated rows
    once by entity (the machine window reuses that partitioning), and the rows of
    one entity are bounded by one export's settings.  Positional aliases keep
    dotted or case-different names safe.
    """
    alias = {n: f"_f{i}" for i, n in enumerate(names)}
    marked = dedup.select(
        "entity", "FeatureName_io", F.coalesce(F.col("value"), F.lit(float("nan"))).alias("v"), "machine"
    )
    keys = ["entity"]
    if with_machine:
        # The entity's machine rides along as a grouping column; the window and the
        # pivot share one partitioning by entity.
        marked = marked.withColumn("machine", F.min("machine").over(Window.partitionBy("entity")))
        keys.append("machine")
    wide = marked.groupBy(*keys).pivot("FeatureName_io", names).agg(F.first("v"))
    return wide.toDF(*keys, *[alias[n] for n in names]), alias


def _value_sql(c: str) -> str:
    """SQL for the reading in a wide column: null when absent or present with a null value."""
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)"


def linear_prediction_sql(spec: OutputSpec, alias: dict[str, str]) -> str:
    """SQL for ``intercept + sum(w * coalesce(value, fill))``; a null term contributes 0.

    Models are compiled to one SQL text that the JVM parses once, instead of
    thousands of individual column objects.
    """
    if spec.when_missing is not None:
        return trained_prediction_sql(spec, alias)
    parts = [sql_double(spec.intercept if spec.intercept is not None else 0.0)]
    for name, w, fill in spec.terms:
        parts.append(f"coalesce({sql_double(w)} * coalesce({_value_sql(alias[name])}, {sql_double(fill)}), 0D)")
    return "(" + " + ".join(parts) + ")"


def trained_prediction_sql(spec: OutputSpec, alias: dict[str, str]) -> str:
    """SQL for a trained model: each input adds its weighted value or, if it has no finite one, what a gap adds."""
    parts = [sql_double(spec.intercept)]
    for name, w, _ in spec.terms:
        c = alias[name]
        parts.append(f"(CASE WHEN abs({c}) < double('Infinity') THEN {sql_double(w)} * {c} ELSE {sql_double(spec.when_missing[name])} END)")
    return "(" + " + ".join(parts) + ")"


def align_model_inputs(dedup: DataFrame, models: list[ModelDef]) -> DataFrame:
    """Per entity and model, the model's input values in catalog order (nulls where missing)."""
    names = list(dict.fromkeys(n for m in models for n in m.inputs))
    wide, alias = entity_wide(dedup, names)
    per_model = "array(" + ", ".join(
        f"named_struct('model_name', {sql_string(m.name)}, 'inputs', "
        f"CAST(array({', '.join(_value_sql(alias[n]) for n in m.inputs)}) AS ARRAY<DOUBLE>))"
        for m in models
    ) + ")"
    return (
        wide.select("entity", F.explode(F.expr(per_model)).alias("m"))
        .select("entity", F.col("m.model_name").alias("model_name"), F.col("m.inputs").alias("inputs"))
        .withColumn("n_missing", F.size(F.filter("inputs", lambda x: x.isNull())))
    )


def score_entities(dedup: DataFrame, specs: list[OutputSpec], with_machine: bool = False) -> DataFrame:
    """Per entity and spec: prediction, whether the output was measured, and its value."""
    names = list(dict.fromkeys([n for s in specs for n, _, _ in s.terms] + [s.output for s in specs]))
    return score_wide(*entity_wide(dedup, names, with_machine), specs)


def score_wide(wide: DataFrame, alias: dict[str, str], specs: list[OutputSpec]) -> DataFrame:
    """:func:`score_entities` over readings that are pivoted already."""
    rows = "array(" + ", ".join(
        f"named_struct('model_name', {sql_string(s.model)}, 'output_name', {sql_string(s.output)}, "
        f"'prediction', {linear_prediction_sql(s, alias)}, "
        f"'observed', {alias[s.output]} IS NOT NULL, 'actual', {_value_sql(alias[s.output])})"
        for s in specs
    ) + ")"
    keys = [c for c in wide.columns if c in ("entity", "machine")]
    return wide.select(*keys, F.explode(F.expr(rows)).alias("s")).select(*keys, "s.*")


def score_models(dedup: DataFrame, models: list[ModelDef], model_weights: DataFrame) -> DataFrame:
    """Every output of every current model for every entity, from version-1 linear weights."""
    specs = linear_specs(models, model_weights)
    return score_entities(dedup, specs).select("entity", "model_name", "output_name", "prediction")


def output_owners(models: list[ModelDef]) -> dict[str, str]:
    """Output name -> model that reports it: the model whose name first appears latest."""
    owner: dict[str, ModelDef] = {}
    for m in models:
        for out in m.outputs:
            cur = owner.get(out)
            if cur is None or (m.first_line, m.name) > (cur.first_line, cur.name):
                owner[out] = m
    return {o: m.name for o, m in owner.items()}


def first_limits(spec_limits: DataFrame) -> DataFrame:
    """The limits of each key from its smallest line."""
    return spec_limits.groupBy("FeatureName_io").agg(
        F.min(F.struct("line_no", "lower_limit", "upper_limit")).alias("_l")
    ).select("FeatureName_io", F.col("_l.lower_limit").alias("lower_limit"), F.col("_l.upper_limit").alias("upper_limit"))


def in_limits(value: Column, lower: Column, upper: Column) -> Column:
    """Inclusive limit check; null when any side is null."""
    return (lower <= value) & (value <= upper)


def mask_unobserved(dedup: DataFrame, models: list[ModelDef]) -> DataFrame:
    """Per entity, the catalog outputs it has no reading for (a null reading counts as measured)."""
    outputs = list(dict.fromkeys(o for m in models for o in m.outputs))
    wide, alias = entity_wide(dedup, outputs)
    listed = "array(" + ", ".join(f"CASE WHEN {alias[o]} IS NULL THEN {sql_string(o)} END" for o in outputs) + ")"
    missing = F.filter(F.expr(listed).cast("array<string>"), lambda o: o.isNotNull())
    return wide.select("entity", F.explode(missing).alias("FeatureName_io"))


def measured_in_spec(dedup: DataFrame, spec_limits: DataFrame) -> DataFrame:
    """Every measured output reading against the first limits of its key."""
    limits = first_limits(spec_limits)
    outs = dedup.where(F.col("group_name").startswith("output"))
    return outs.join(limits, "FeatureName_io", "left").select(
        "entity",
        "FeatureName_io",
        "value",
        "lower_limit",
        "upper_limit",
        in_limits(F.col("value"), F.col("lower_limit"), F.col("upper_limit")).alias("in_spec"),
    )


def report_names(clean: DataFrame) -> DataFrame:
    """The report file name of every distinct entity."""
    return clean.select("entity").distinct().select("entity", tx.report_name("entity").alias("report_name"))


def prediction_report(
    dedup: DataFrame,
    models: list[ModelDef],
    specs: list[OutputSpec],
    spec_limits: DataFrame,
    with_machine: bool = False,
    alias: dict[str, str] | None = None,
) -> DataFrame:
    """One row per entity and catalog output: owning model's prediction, status and limits.

    ``specs`` are the models' outputs, from fixed weights or trained.  An output the entity
    never measured is 'Not found' with a null prediction.  With ``alias``, the readings are
    pivoted already, as :func:`entity_wide` does it.
    """
    owners = output_owners(models)
    specs = [s for s in specs if owners.get(s.output) == s.model]
    limits = {r["FeatureName_io"]: r for r in first_limits(spec_limits).collect()}
    with_limits = []
    for s in specs:
        lim = limits.get(s.output)
        with_limits.append((s, None if lim is None else lim["lower_limit"], None if lim is None else lim["upper_limit"]))
    lim_map_lo = F.expr("map(" + ", ".join(f"{sql_string(s.output)}, {sql_double(lo)}" for s, lo, _ in with_limits) + ")")
    lim_map_hi = F.expr("map(" + ", ".join(f"{sql_string(s.output)}, {sql_double(hi)}" for s, _, hi in with_limits) + ")")
    scored = score_wide(dedup, alias, specs) if alias else score_entities(dedup, specs, with_machine)
    pred = F.when(F.col("observed"), F.col("prediction"))
    lo = lim_map_lo[F.col("output_name")]
    hi = lim_map_hi[F.col("output_name")]
    return scored.select(
        "entity",
        tx.report_name("entity").alias("report_name"),
        F.col("output_name").alias("FeatureName_io"),
        "model_name",
        pred.alias("prediction"),
        F.when(F.col("observed"), F.lit("found")).otherwise(F.lit("Not found")).alias("status"),
        lo.alias("lower_limit"),
        hi.alias("upper_limit"),
        in_limits(pred, lo, hi).alias("in_spec"),
        *["machine"] * with_machine,
    )


def machine_spec_summary(report: DataFrame) -> DataFrame:
    """Per machine: entities, report rows and rows inside, outside or without limits."""
    per_entity = report.groupBy("machine", "entity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("in_spec")).alias("in_spec"),
        F.count_if(~F.col("in_spec")).alias("out_of_spec"),
        F.count_if(F.col("in_spec").isNull()).alias("undetermined"),
    )
    return per_entity.groupBy("machine").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("rows").alias("rows"),
        F.sum("in_spec").alias("in_spec"),
        F.sum("out_of_spec").alias("out_of_spec"),
        F.sum("undetermined").alias("undetermined"),
    )


def regression_measures(label: Column, prediction: Column) -> list[Column]:
    """Aggregates n, mse, rmse, r2, mape and relative error of predictions against labels."""
    e = prediction - label
    mse = F.avg(e * e)
    var = F.var_pop(label)
    return [
        F.count(F.lit(1)).alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(var != 0, 1 - mse / var).alias("r2"),
        F.avg(F.abs(e) / F.greatest(F.abs(label), F.lit(EPSILON))).alias("mape"),
        F.when(F.min(label) != 0, 100 * mse / F.min(label)).alias("relative_error"),
    ]


def prediction_accuracy(dedup: DataFrame, models: list[ModelDef], model_weights: DataFrame) -> DataFrame:
    """Per model output: accuracy of predictions against values measured in the same files."""
    spark = dedup.sparkSession
    specs = linear_specs(models, model_weights)
    scored = score_entities(dedup, specs).where(F.col("actual").isNotNull())
    stats = scored.groupBy("model_name", "output_name").agg(*regression_measures(F.col("actual"), F.col("prediction")))
    pairs = spark.createDataFrame([(s.model, s.output) for s in specs], "model_name string, output_name string")
    return pairs.join(stats, ["model_name", "output_name"], "left").select(
        "model_name",
        "output_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mse",
        "rmse",
        "r2",
        "mape",
        "relative_error",
    )


def catalog_limit_check(
    model_catalog: DataFrame, spec_limits: DataFrame, grouped: DataFrame
) -> DataFrame:
    """Inconsistencies between catalog, limits and readings, one row per finding."""
    parsed = model_catalog_parse(model_catalog)
    repeated = (
        model_catalog.groupBy("model_name")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .select(F.lit("repeated model").alias("kind"), F.col("model_name").alias("subject"), F.lit(None).cast("string").alias("detail"))
    )
    outs = parsed.select("model_name", F.explode("outputs").alias("name")).distinct()
    shared = (
        outs.groupBy("name")
        .agg(F.sort_array(F.collect_list("model_name")).alias("ms"))
        .where(F.size("ms") >= 2)
        .select(F.lit("shared output").alias("kind"), F.col("name").alias("subject"), F.array_join("ms", ",").alias("detail"))
    )
    out_names = outs.select("name").distinct()
    limits = first_limits(spec_limits)
    missing = out_names.join(limits, out_names["name"] == limits["FeatureName_io"], "left_anti").select(
        F.lit("missing limit").alias("kind"), F.col("name").alias("subject"), F.lit(None).cast("string").alias("detail")
    )
    dup = (
        spec_limits.groupBy("FeatureName_io")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .select(F.lit("duplicate limit").alias("kind"), F.col("FeatureName_io").alias("subject"), F.lit(None).cast("string").alias("detail"))
    )
    null_lim = (
        out_names.join(limits, out_names["name"] == limits["FeatureName_io"])
        .where(F.col("lower_limit").isNull() | F.col("upper_limit").isNull())
        .select(F.lit("null limit").alias("kind"), F.col("name").alias("subject"), F.lit(None).cast("string").alias("detail"))
    )
    ins = parsed.select("model_name", F.explode("inputs").alias("name")).distinct()
    observed = grouped.select(F.col("FeatureName_io").alias("name")).distinct()
    unobserved = (
        ins.join(observed, "name", "left_anti")
        .groupBy("name")
        .agg(F.array_join(F.sort_array(F.collect_list("model_name")), ",").alias("detail"))
        .select(F.lit("unobserved input").alias("kind"), F.col("name").alias("subject"), "detail")
    )
    return repeated.unionByName(shared).unionByName(missing).unionByName(dup).unionByName(null_lim).unionByName(unobserved)
