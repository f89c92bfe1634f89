"""Reference SQL (DuckDB dialect) for the scoring jobs in :mod:`tessera.plans.scoring`."""

from tessera.plans.readings_sql import _PIPE

_CATALOG = """
cat AS (
  SELECT model_name, line_no, first_line, string_split(inputs, ',') AS inputs, string_split(outputs, ',') AS outputs
  FROM (SELECT *, min(line_no) OVER (PARTITION BY model_name) AS first_line,
               row_number() OVER (PARTITION BY model_name ORDER BY line_no DESC) AS rn
        FROM model_catalog) WHERE rn = 1
)"""

_SCORE = """
ents AS (SELECT DISTINCT entity FROM dedup),
mo AS (SELECT DISTINCT model_name, unnest(outputs) AS output_name FROM cat),
mi AS (SELECT model_name, unnest(inputs) AS input_name FROM cat),
w AS (SELECT DISTINCT * FROM model_weights WHERE version = 1),
terms AS (
  SELECT mo.model_name, mo.output_name, mi.input_name, w.weight, w.fill_value
  FROM mo JOIN mi USING (model_name)
  JOIN w ON w.model_name = mo.model_name AND w.output_name = mo.output_name AND w.input_name = mi.input_name),
icpt AS (SELECT model_name, output_name, weight FROM w WHERE input_name IS NULL),
contrib AS (
  SELECT e.entity, t.model_name, t.output_name, sum(t.weight * coalesce(d.value, t.fill_value)) AS s
  FROM ents e CROSS JOIN terms t
  LEFT JOIN dedup d ON d.entity = e.entity AND d.FeatureName_io = t.input_name
  GROUP BY ALL),
score AS (
  SELECT e.entity, mo.model_name, mo.output_name, coalesce(i.weight, 0) + coalesce(c.s, 0) AS prediction
  FROM ents e CROSS JOIN mo
  LEFT JOIN icpt i ON i.model_name = mo.model_name AND i.output_name = mo.output_name
  LEFT JOIN contrib c ON c.entity = e.entity AND c.model_name = mo.model_name AND c.output_name = mo.output_name)"""

_LIMITS = """
lim AS (
  SELECT FeatureName_io, lower_limit, upper_limit FROM (
    SELECT *, row_number() OVER (PARTITION BY FeatureName_io ORDER BY line_no) AS rn FROM spec_limits)
  WHERE rn = 1)"""

_REPORT_NAME = """'prediction_' || replace({e}, '.alg', '') ||
  CASE WHEN contains(replace({e}, '.alg', ''), 'csv') THEN '' ELSE '.csv' END"""

MODEL_CATALOG_PARSE_SQL = "WITH " + _CATALOG + """
SELECT model_name, line_no, first_line, inputs, CAST(len(inputs) AS INTEGER) AS n_inputs,
       outputs, CAST(len(outputs) AS INTEGER) AS n_outputs FROM cat"""

ALIGN_MODEL_INPUTS_SQL = _PIPE + "," + _CATALOG + """,
ents AS (SELECT DISTINCT entity FROM dedup),
pos AS (SELECT model_name, generate_subscripts(inputs, 1) AS i, unnest(inputs) AS name FROM cat),
vals AS (
  SELECT e.entity, p.model_name, p.i, d.value
  FROM ents e CROSS JOIN pos p
  LEFT JOIN dedup d ON d.entity = e.entity AND d.FeatureName_io = p.name)
SELECT entity, model_name, list(value ORDER BY i) AS inputs,
       CAST(count(*) - count(value) AS INTEGER) AS n_missing
FROM vals GROUP BY entity, model_name"""

SCORE_MODELS_SQL = _PIPE + "," + _CATALOG + "," + _SCORE + """
SELECT entity, model_name, output_name, prediction FROM score"""

MASK_UNOBSERVED_SQL = _PIPE + "," + _CATALOG + """,
outs AS (SELECT DISTINCT unnest(outputs) AS FeatureName_io FROM cat),
ents AS (SELECT DISTINCT entity FROM dedup)
SELECT e.entity, o.FeatureName_io FROM ents e CROSS JOIN outs o
WHERE NOT EXISTS (SELECT 1 FROM dedup d WHERE d.entity = e.entity AND d.FeatureName_io = o.FeatureName_io)"""

MEASURED_IN_SPEC_SQL = _PIPE + "," + _LIMITS + """
SELECT d.entity, d.FeatureName_io, d.value, l.lower_limit, l.upper_limit,
       l.lower_limit <= d.value AND d.value <= l.upper_limit AS in_spec
FROM dedup d LEFT JOIN lim l USING (FeatureName_io)
WHERE starts_with(d.group_name, 'output')"""

REPORT_NAMES_SQL = r"""
SELECT DISTINCT entity, """ + _REPORT_NAME.format(e="entity") + r""" AS report_name FROM (
  SELECT string_split(FileName, '\')[-1] AS entity FROM readings
  WHERE NOT coalesce(contains(Value, 'x') OR contains(Value, ','), false))"""

_REPORT = _PIPE + "," + _CATALOG + "," + _SCORE + "," + _LIMITS + """,
owners AS (
  SELECT output_name, arg_max(model_name, (first_line, model_name)) AS model_name
  FROM (SELECT model_name, first_line, unnest(outputs) AS output_name FROM cat) GROUP BY output_name),
report AS (
  SELECT e.entity, """ + _REPORT_NAME.format(e="e.entity") + """ AS report_name, o.output_name AS FeatureName_io, o.model_name,
    CASE WHEN f.entity IS NOT NULL THEN s.prediction END AS prediction,
    CASE WHEN f.entity IS NOT NULL THEN 'found' ELSE 'Not found' END AS status,
    l.lower_limit, l.upper_limit
  FROM ents e CROSS JOIN owners o
  JOIN score s ON s.entity = e.entity AND s.model_name = o.model_name AND s.output_name = o.output_name
  LEFT JOIN (SELECT DISTINCT entity, FeatureName_io FROM dedup) f
    ON f.entity = e.entity AND f.FeatureName_io = o.output_name
  LEFT JOIN lim l ON l.FeatureName_io = o.output_name),
machines AS (SELECT entity, min(machine) AS machine FROM dedup GROUP BY entity)"""

PREDICTION_REPORT_SQL = _REPORT + """
SELECT *, lower_limit <= prediction AND prediction <= upper_limit AS in_spec FROM report"""

MACHINE_SPEC_SUMMARY_SQL = _REPORT + """
SELECT m.machine, count(DISTINCT r.entity) AS entities, count(*) AS rows,
  count(*) FILTER (WHERE lower_limit <= prediction AND prediction <= upper_limit) AS in_spec,
  count(*) FILTER (WHERE NOT (lower_limit <= prediction AND prediction <= upper_limit)) AS out_of_spec,
  count(*) FILTER (WHERE (lower_limit <= prediction AND prediction <= upper_limit) IS NULL) AS undetermined
FROM report r JOIN machines m USING (entity) GROUP BY m.machine"""

PREDICTION_ACCURACY_SQL = _PIPE + "," + _CATALOG + "," + _SCORE + """,
pairs AS (
  SELECT s.model_name, s.output_name, s.prediction - d.value AS e, d.value
  FROM score s JOIN dedup d ON d.entity = s.entity AND d.FeatureName_io = s.output_name
  WHERE d.value IS NOT NULL)
SELECT mo.model_name, mo.output_name, count(p.value) AS n,
  avg(p.e * p.e) AS mse, sqrt(avg(p.e * p.e)) AS rmse,
  CASE WHEN var_pop(p.value) <> 0 THEN 1 - avg(p.e * p.e) / var_pop(p.value) END AS r2,
  avg(abs(p.e) / greatest(abs(p.value), pow(2, -52))) AS mape,
  CASE WHEN min(p.value) <> 0 THEN 100 * avg(p.e * p.e) / min(p.value) END AS relative_error
FROM mo LEFT JOIN pairs p USING (model_name, output_name)
GROUP BY mo.model_name, mo.output_name"""

CATALOG_LIMIT_CHECK_SQL = _PIPE + "," + _CATALOG + "," + _LIMITS + """,
outs AS (SELECT DISTINCT model_name, unnest(outputs) AS name FROM cat),
ins AS (SELECT DISTINCT model_name, unnest(inputs) AS name FROM cat)
SELECT 'repeated model' AS kind, model_name AS subject, NULL::VARCHAR AS detail
  FROM model_catalog GROUP BY model_name HAVING count(*) > 1
UNION ALL
SELECT 'shared output', name, string_agg(model_name, ',' ORDER BY model_name)
  FROM outs GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT DISTINCT 'missing limit', name, NULL FROM outs
  WHERE name NOT IN (SELECT FeatureName_io FROM spec_limits)
UNION ALL
SELECT 'duplicate limit', FeatureName_io, NULL FROM spec_limits GROUP BY FeatureName_io HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'null limit', o.name, NULL FROM outs o JOIN lim l ON l.FeatureName_io = o.name
  WHERE l.lower_limit IS NULL OR l.upper_limit IS NULL
UNION ALL
SELECT 'unobserved input', name, string_agg(model_name, ',' ORDER BY model_name) FROM ins
  WHERE name NOT IN (SELECT DISTINCT FeatureName_io FROM grouped) GROUP BY name"""
