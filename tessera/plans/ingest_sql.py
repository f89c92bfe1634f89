"""Reference SQL (DuckDB dialect) for the ingestion jobs in :mod:`tessera.plans.ingest`.

Jobs that depend on parsing CSV objects have no SQL statement here; they are
checked against an independent CSV parser and by replaying the store.
"""

_ARRIVALS = r"""
a AS (
  SELECT DISTINCT ON (arrival_id) arrival_id,
    lower(regexp_replace(env, '^\s+|\s+$', '', 'g')) AS env,
    lower(regexp_replace(object_name, '^\s+|\s+$', '', 'g')) AS feed
  FROM arrivals ORDER BY arrival_id
),
routed AS (
  SELECT a.arrival_id, a.env, a.feed, a.env IN ('dev', 'qa', 'prod') OR ends_with(a.env, '_dev') AS env_known,
         r.feed IS NOT NULL AS routed, r.table_name, r.layer, r.validate, r.publish, r.recipient_key, r.dom_id
  FROM a LEFT JOIN feed_registry r ON r.feed = a.feed
)"""

ROUTE_FEEDS_SQL = "WITH " + _ARRIVALS + """
SELECT * FROM routed"""

GATE_FEEDS_SQL = "WITH " + _ARRIVALS + """,
cfg AS (SELECT DISTINCT ON (env, key) env, key, value FROM config_items WHERE key = 'ReplicateFlag'),
flags AS (
  SELECT r.arrival_id, r.env, r.feed,
    CASE WHEN c.value IS NULL THEN '-2'
         WHEN NOT json_valid(c.value) OR json_type(c.value) <> 'OBJECT' THEN '-1'
         WHEN NOT list_contains(json_keys(c.value), r.feed) THEN '-3'
         ELSE coalesce(c.value::JSON ->> r.feed, 'null') END AS flag
  FROM routed r LEFT JOIN cfg c ON c.env = r.env
  WHERE r.env_known AND r.routed)
SELECT arrival_id, env, feed, flag, flag = '1' AS proceed FROM flags"""

DUPLICATE_DELIVERIES_SQL = """
SELECT md5(content) AS md5, count(*) AS copies, min(archive_path) AS first_path,
       list(archive_path ORDER BY archive_path) AS paths
FROM feed_files GROUP BY md5(content) HAVING count(*) >= 2"""

FEED_FILE_INVENTORY_SQL = """
SELECT CASE WHEN contains(archive_path, '/') THEN regexp_extract(archive_path, '^(.*)/', 1) ELSE '' END AS folder,
       count(*) AS files, sum(octet_length(content)) AS bytes, max(octet_length(content)) AS largest
FROM feed_files WHERE ends_with(archive_path, '.csv') GROUP BY 1"""
