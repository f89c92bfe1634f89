"""Reference SQL (DuckDB dialect) for the readings jobs.

Each constant states in plain SQL what the matching job in
:mod:`tessera.plans.readings` returns, over views named after the tables.  The
test suite runs both and compares them; the SQL is a specification, not an
execution path.
"""

# Readings with derived keys, parsed value and the value-filter mark.
_KEYED = r"""
keyed AS (
  SELECT *,
    string_split(FileName, '\')[-1] AS entity,
    CASE WHEN len(string_split(FileName, '\')) >= 3 THEN string_split(FileName, '\')[3] END AS machine,
    concat_ws('.', coalesce(Header_1, 'None'), coalesce(Header_2, 'None'), coalesce(Header_3, 'None'),
              coalesce(Header_4, 'None'), coalesce(Header_5, 'None')) AS feature_name,
    coalesce(contains(Value, 'x') OR contains(Value, ','), false) AS rejected,
    CASE WHEN regexp_full_match(trim(Value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(Value) AS DOUBLE) END AS num
  FROM readings
)"""

# First matching ordered rule for every distinct header combination.
_CLASSIFIED = r"""
headers AS (SELECT DISTINCT Header_1, Header_2, Header_3, Header_4, Header_5 FROM readings),
matches AS (
  SELECT h.Header_1, h.Header_2, h.Header_3, h.Header_4, h.Header_5, min(r.rule_order) AS rule_order
  FROM headers h JOIN group_rules r ON
        (r.header_1_in IS NULL OR coalesce(list_contains(r.header_1_in, h.Header_1), false))
    AND (r.header_2_prefix IS NULL OR coalesce(len(list_filter(r.header_2_prefix, lambda p: starts_with(h.Header_2, p))) > 0, false))
    AND (r.header_2_contains IS NULL OR coalesce(contains(h.Header_2, r.header_2_contains), false))
    AND (r.header_2_equals IS NULL OR coalesce(h.Header_2 = r.header_2_equals, false))
    AND (r.header_3_in IS NULL OR coalesce(list_contains(r.header_3_in, h.Header_3), false))
  GROUP BY ALL
),
classified AS (
  SELECT h.*, m.rule_order, coalesce(r.group_name, 'none') AS group_name
  FROM headers h
  LEFT JOIN matches m ON h.Header_1 IS NOT DISTINCT FROM m.Header_1 AND h.Header_2 IS NOT DISTINCT FROM m.Header_2
    AND h.Header_3 IS NOT DISTINCT FROM m.Header_3 AND h.Header_4 IS NOT DISTINCT FROM m.Header_4
    AND h.Header_5 IS NOT DISTINCT FROM m.Header_5
  LEFT JOIN group_rules r ON r.rule_order = m.rule_order
)"""

_GROUPED = r"""
grouped AS (
  SELECT k.entity, k.machine, k.feature_name, c.group_name,
         k.feature_name || '_' || c.group_name AS FeatureName_io, k.LineNo AS line_no, k.num AS value
  FROM keyed k JOIN classified c ON k.Header_1 IS NOT DISTINCT FROM c.Header_1
    AND k.Header_2 IS NOT DISTINCT FROM c.Header_2 AND k.Header_3 IS NOT DISTINCT FROM c.Header_3
    AND k.Header_4 IS NOT DISTINCT FROM c.Header_4 AND k.Header_5 IS NOT DISTINCT FROM c.Header_5
  WHERE NOT k.rejected
    AND NOT EXISTS (SELECT 1 FROM feature_exclusions x
                    WHERE x.group_name = c.group_name AND x.feature_name = k.feature_name)
)"""

_DEDUP = r"""
dedup AS (
  SELECT entity, machine, FeatureName_io, group_name, line_no, value FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, FeatureName_io
                                 ORDER BY line_no, machine NULLS FIRST, value NULLS FIRST) AS rn
    FROM grouped) WHERE rn = 1
)"""

_PIPE = "WITH " + ",".join([_KEYED, _CLASSIFIED, _GROUPED, _DEDUP])

CLEAN_READINGS_SQL = "WITH " + _KEYED + """
SELECT entity, machine, feature_name, LineNo AS line_no, num AS value, Value AS value_text
FROM keyed WHERE NOT rejected"""

VALUE_QUARANTINE_SQL = "WITH " + _KEYED + """
SELECT entity, feature_name, LineNo AS line_no, Value AS value_text,
       CASE WHEN rejected THEN 'pattern' ELSE 'not a number' END AS reason
FROM keyed WHERE rejected OR (Value IS NOT NULL AND num IS NULL)"""

VALUE_FILTER_LOSS_SQL = "WITH " + _KEYED + """
SELECT machine, count(*) AS rows_in, count(*) FILTER (WHERE rejected) AS rows_rejected,
       count(*) - count(*) FILTER (WHERE rejected) AS rows_kept
FROM keyed GROUP BY machine"""

PATH_PARTS_SQL = r"""
WITH p AS (SELECT DISTINCT FileName FROM readings),
s AS (SELECT FileName, string_split(FileName, '\') AS parts FROM p)
SELECT FileName,
  CASE WHEN len(parts) > 1 THEN array_to_string(parts[1:len(parts) - 1], '\') END AS folder,
  parts[-1] AS entity,
  CASE WHEN len(parts) >= 3 THEN parts[3] END AS machine,
  CASE WHEN contains(parts[-1], '.') THEN string_split(parts[-1], '.')[-1] END AS extension,
  parts[1] AS part_1,
  CASE WHEN len(parts) >= 2 THEN parts[2] END AS part_2,
  CASE WHEN len(parts) >= 3 THEN parts[3] END AS part_3,
  CASE WHEN len(parts) >= 4 THEN array_to_string(parts[4:], '\') END AS part_4
FROM s"""

CLASSIFY_FEATURES_SQL = "WITH " + _CLASSIFIED + """
SELECT Header_1, Header_2, Header_3, Header_4, Header_5,
  concat_ws('.', coalesce(Header_1, 'None'), coalesce(Header_2, 'None'), coalesce(Header_3, 'None'),
            coalesce(Header_4, 'None'), coalesce(Header_5, 'None')) AS feature_name,
  rule_order, group_name,
  concat_ws('.', coalesce(Header_1, 'None'), coalesce(Header_2, 'None'), coalesce(Header_3, 'None'),
            coalesce(Header_4, 'None'), coalesce(Header_5, 'None')) || '_' || group_name AS FeatureName_io
FROM classified"""

GROUPED_READINGS_SQL = "WITH " + ",".join([_KEYED, _CLASSIFIED, _GROUPED]) + """
SELECT entity, machine, feature_name, group_name, FeatureName_io, line_no, value FROM grouped"""

DEDUP_READINGS_SQL = _PIPE + """
SELECT * FROM dedup"""

FEATURE_MATRIX_SQL = _PIPE + """
SELECT entity, min(machine) AS machine, CAST(count(*) AS INTEGER) AS n_features,
       map_from_entries(list(struct_pack(k := FeatureName_io, v := value))) AS features
FROM dedup GROUP BY entity"""

FEATURE_CONFLICTS_SQL = "WITH " + ",".join([_KEYED, _CLASSIFIED, _GROUPED]) + """
SELECT entity, FeatureName_io, count(DISTINCT line_no) AS n_lines, min(line_no) AS first_line,
       max(line_no) AS last_line,
       min(value) FILTER (WHERE line_no = fl) AS first_value,
       max(value) FILTER (WHERE line_no = ll) AS last_value
FROM (SELECT *, min(line_no) OVER w AS fl, max(line_no) OVER w AS ll FROM grouped
      WINDOW w AS (PARTITION BY entity, FeatureName_io))
GROUP BY entity, FeatureName_io HAVING count(DISTINCT line_no) >= 2"""

SEARCH_FEATURES_SQL = "WITH " + _KEYED + """
SELECT feature_name, count(*) AS rows, count(DISTINCT entity) AS entities
FROM keyed WHERE NOT rejected AND regexp_matches(feature_name, 'Stig')
GROUP BY feature_name"""

ENTITY_SLICES_SQL = "WITH " + _KEYED + """
SELECT DISTINCT entity, substring(entity, 12, 12) AS piece FROM keyed WHERE NOT rejected"""

FEATURE_LISTS_SQL = _PIPE + """
SELECT entity, CAST(count(*) AS INTEGER) AS n_features,
       string_agg(FeatureName_io, '|' ORDER BY line_no, FeatureName_io) AS feature_list
FROM dedup GROUP BY entity"""

MACHINE_DAILY_FILES_SQL = "WITH " + _KEYED + """
SELECT machine,
  CAST(coalesce(try_strptime(LastWriteTime, '%Y-%m-%d %H:%M:%S'),
                try_strptime(LastWriteTime, '%m/%d/%Y %H:%M')) AS DATE) AS day,
  count(DISTINCT FileName) AS files, count(*) AS rows
FROM keyed GROUP BY ALL"""

READINGS_PROFILE_SQL = """
SELECT column_name, position, data_type, rows, nulls, distinct_values FROM (
  SELECT 'FileName' AS column_name, 1 AS position, 'string' AS data_type, count(*) AS rows,
         count(*) - count(FileName) AS nulls, count(DISTINCT FileName) AS distinct_values FROM readings
  UNION ALL SELECT 'LastWriteTime', 2, 'string', count(*), count(*) - count(LastWriteTime), count(DISTINCT LastWriteTime) FROM readings
  UNION ALL SELECT 'Header_1', 3, 'string', count(*), count(*) - count(Header_1), count(DISTINCT Header_1) FROM readings
  UNION ALL SELECT 'Header_2', 4, 'string', count(*), count(*) - count(Header_2), count(DISTINCT Header_2) FROM readings
  UNION ALL SELECT 'Header_3', 5, 'string', count(*), count(*) - count(Header_3), count(DISTINCT Header_3) FROM readings
  UNION ALL SELECT 'Header_4', 6, 'string', count(*), count(*) - count(Header_4), count(DISTINCT Header_4) FROM readings
  UNION ALL SELECT 'Header_5', 7, 'string', count(*), count(*) - count(Header_5), count(DISTINCT Header_5) FROM readings
  UNION ALL SELECT 'Value', 8, 'string', count(*), count(*) - count(Value), count(DISTINCT Value) FROM readings
  UNION ALL SELECT 'LineNo', 9, 'bigint', count(*), count(*) - count(LineNo), count(DISTINCT LineNo) FROM readings
)"""

DESCRIBE_FEATURES_SQL = _PIPE + """
SELECT FeatureName_io, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM dedup GROUP BY FeatureName_io"""

ZERO_COUNTS_SQL = _PIPE + """
SELECT FeatureName_io, count(value) AS values, count(*) FILTER (WHERE value = 0) AS zeros,
       count(*) FILTER (WHERE value IS NULL) AS nulls
FROM dedup GROUP BY FeatureName_io"""

COLUMN_STATS_SQL = _PIPE + """
SELECT machine, FeatureName_io, count(*) AS n, sum(value) AS total, product(value) AS product,
       avg(value) AS mean, stddev_pop(value) AS std_pop, var_pop(value) AS var_pop,
       min(value) AS min, max(value) AS max
FROM dedup WHERE value IS NOT NULL GROUP BY machine, FeatureName_io"""

ARG_EXTREMA_SQL = _PIPE + """
SELECT FeatureName_io, min(value) AS min_value, arg_min(entity, (value, entity)) AS min_entity,
       max(value) AS max_value, arg_min(entity, (-value, entity)) AS max_entity
FROM dedup WHERE value IS NOT NULL GROUP BY FeatureName_io"""

TOP_VALUES_PER_FEATURE_SQL = _PIPE + """
SELECT FeatureName_io, CAST(rank AS INTEGER) AS rank, entity, value FROM (
  SELECT *, row_number() OVER (PARTITION BY FeatureName_io ORDER BY value DESC, entity) AS rank
  FROM dedup WHERE value IS NOT NULL) WHERE rank <= 5"""

# Fences from every non-null grouped reading; first readings from dedup.
FIRST_READING_FENCES_SQL = _PIPE + """,
q AS (SELECT FeatureName_io, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM grouped WHERE value IS NOT NULL GROUP BY FeatureName_io),
f AS (SELECT FeatureName_io, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT d.entity, d.FeatureName_io, d.value, f.lower_fence, f.upper_fence,
       f.lower_fence <= d.value AND d.value <= f.upper_fence AS in_spec
FROM dedup d LEFT JOIN f USING (FeatureName_io)"""

_DEDUP_Q = _PIPE + """,
q AS (SELECT FeatureName_io, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
             avg(value) AS mean, stddev_pop(value) AS sd
      FROM dedup GROUP BY FeatureName_io)"""

OUTLIERS_ZSCORE_SQL = _DEDUP_Q + """
SELECT d.entity, d.FeatureName_io, d.value,
       CASE WHEN q.sd <> 0 THEN (d.value - q.mean) / q.sd END AS z,
       CASE WHEN d.value IS NULL THEN NULL
            ELSE coalesce(abs(CASE WHEN q.sd <> 0 THEN (d.value - q.mean) / q.sd END) > 3, false) END AS is_outlier
FROM dedup d LEFT JOIN q USING (FeatureName_io)"""

OUTLIERS_IQR_SQL = _DEDUP_Q + """
SELECT d.entity, d.FeatureName_io, d.value, q.q1, q.q3, d.value < q.q1 OR d.value > q.q3 AS is_outlier
FROM dedup d LEFT JOIN q USING (FeatureName_io)"""

OUTLIERS_TUKEY_SQL = _DEDUP_Q + """
SELECT d.entity, d.FeatureName_io, d.value,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower_inner, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_inner,
       CASE WHEN d.value IS NULL THEN NULL
            WHEN d.value < q.q1 - 3 * (q.q3 - q.q1) OR d.value > q.q3 + 3 * (q.q3 - q.q1) THEN 'extreme'
            WHEN d.value < q.q1 - 1.5 * (q.q3 - q.q1) OR d.value > q.q3 + 1.5 * (q.q3 - q.q1) THEN 'mild'
            ELSE 'none' END AS outlier_class
FROM dedup d LEFT JOIN q USING (FeatureName_io)"""

TREAT_OUTLIERS_SQL = _DEDUP_Q + """,
c AS (
  SELECT d.*, q.mean,
    CASE WHEN d.value IS NULL THEN NULL
         ELSE d.value < q.q1 - 1.5 * (q.q3 - q.q1) OR d.value > q.q3 + 1.5 * (q.q3 - q.q1) END AS replaced
  FROM dedup d LEFT JOIN q USING (FeatureName_io))
SELECT entity, FeatureName_io, value, CASE WHEN replaced THEN mean ELSE value END AS treated, replaced FROM c"""
