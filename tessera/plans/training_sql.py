"""Reference SQL (DuckDB dialect) for the training jobs in :mod:`tessera.plans.training`."""

from tessera.plans.readings_sql import _PIPE
from tessera.plans.scoring_sql import _CATALOG

_MATRIX = _PIPE + "," + _CATALOG + """,
m AS (SELECT * FROM cat WHERE model_name = 'beam_mp_align'),
mi AS (SELECT generate_subscripts(inputs, 1) AS i, unnest(inputs) AS name FROM m),
ents AS (SELECT DISTINCT entity FROM dedup),
v AS (SELECT e.entity, mi.i, d.value FROM ents e CROSS JOIN mi
      LEFT JOIN dedup d ON d.entity = e.entity AND d.FeatureName_io = mi.name),
f AS (SELECT entity, list(value ORDER BY i) AS features, count(value) = count(*) AS complete FROM v GROUP BY entity),
l AS (SELECT d.entity, d.value AS label FROM dedup d, m WHERE d.FeatureName_io = m.outputs[1]),
tm AS (SELECT f.entity, f.features, l.label FROM f JOIN l USING (entity) WHERE f.complete AND l.label IS NOT NULL)"""

TRAINING_MATRIX_SQL = _MATRIX + """
SELECT entity, features, label FROM tm"""

# A file is a test row when the first 32 bits of md5('123:' || entity), scaled to
# [0, 1), fall below the test share 0.3.
SPLIT_TRAIN_TEST_SQL = _MATRIX + """
SELECT entity, CAST(('0x' || substr(md5('123:' || entity), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.3 AS is_test
FROM tm"""

# Each feature position scaled by the minimum and maximum over training rows; a
# constant position scales to 0.
MINMAX_SCALE_SQL = _MATRIX + """,
s AS (SELECT entity, features,
             CAST(('0x' || substr(md5('123:' || entity), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.3 AS is_test FROM tm),
pos AS (SELECT entity, is_test, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM s),
b AS (SELECT i, min(x) AS lo, max(x) AS hi FROM pos WHERE NOT is_test GROUP BY i)
SELECT entity, is_test,
       list(CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END ORDER BY i) AS scaled
FROM pos JOIN b USING (i) GROUP BY entity, is_test"""
