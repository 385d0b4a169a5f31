"""Jobs over analysts' verdicts: current verdicts, orphans and the labelled store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterlens import schema
from clusterlens.operators import verdicts as ops
from clusterlens.sources.store import VersionedTable
from clusterlens.sources.tables import read_table, write_results
from clusterlens.storage import scratch_path


def current_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = ops.valid_verdicts(read_table(spark, data_dir, "verdicts"), read_table(spark, data_dir, "label_catalog"))
    return ops.latest(valid)


def latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current valid verdict of every judged connection, with its number of revisions."""
    return current_verdicts(spark, data_dir).select(
        schema.ID, "verdict_id", "label", "is_attack", "decided_ts", "revisions"
    )


def orphan_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts naming a connection found in neither the archive nor the incoming records."""
    ids = ops.known_ids(read_table(spark, data_dir, "connections"), read_table(spark, data_dir, "incoming_connections"))
    return ops.orphans(read_table(spark, data_dir, "verdicts"), ids).select(
        "verdict_id", schema.ID, "verdict", "decided_ts"
    )


def verdict_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the current verdicts into the labelled store and return the store.

    The store starts from the archive when ``store_dir`` holds no version.
    Each merge writes a new version; verdicts for unknown connections are
    written beside the store under ``set_aside``. Rerunning gives the same
    store.
    """
    location = store_dir or scratch_path(spark, "labelled_store")
    table = VersionedTable(spark, f"{location}/store")
    store = table.read()
    if store is None:
        table.write(ops.archive_store(read_table(spark, data_dir, "connections")))
        store = table.read()
    incoming_ids = read_table(spark, data_dir, "incoming_connections").select(schema.ID).distinct()
    merged, aside = ops.merge(store, current_verdicts(spark, data_dir), incoming_ids)
    table.write(merged)
    write_results(aside, f"{location}/set_aside")
    return table.read()


def sensor_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts, judged connections and analysts per capturing sensor, to see where review work comes from."""
    sensors = read_table(spark, data_dir, "connection_sensors")
    return ops.sensor_load(read_table(spark, data_dir, "verdicts"), current_verdicts(spark, data_dir), sensors)


# The same results as DuckDB SQL, for the verdict jobs, over the tables as views.
LATEST_VERDICTS_SQL = """
WITH valid AS (
  SELECT v.verdict_id, v.conn_id, c.label, c.is_attack, v.decided_ts
  FROM verdicts v JOIN label_catalog c ON lower(trim(v.verdict)) = c.label),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY decided_ts DESC, verdict_id DESC) AS r,
         count(*) OVER (PARTITION BY conn_id) AS revisions
  FROM valid)
SELECT conn_id, verdict_id, label, is_attack, decided_ts, revisions FROM ranked WHERE r = 1
"""

ORPHAN_VERDICTS_SQL = """
SELECT verdict_id, conn_id, verdict, decided_ts FROM verdicts
WHERE conn_id NOT IN (SELECT conn_id FROM connections UNION SELECT conn_id FROM incoming_connections)
"""

VERDICT_MERGE_SQL = """
WITH valid AS (
  SELECT v.verdict_id, v.conn_id, c.label, v.decided_ts
  FROM verdicts v JOIN label_catalog c ON lower(trim(v.verdict)) = c.label),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY decided_ts DESC, verdict_id DESC) AS r
                 FROM valid) WHERE r = 1),
store AS (SELECT DISTINCT conn_id, regexp_replace(lower(trim(label)), '\\.$', '') AS label FROM connections)
SELECT s.conn_id, 'archive' AS origin, coalesce(cur.label, s.label) AS label,
       CASE WHEN cur.verdict_id IS NULL THEN 'archive' ELSE 'verdict' END AS label_source, cur.verdict_id
FROM store s LEFT JOIN cur USING (conn_id)
UNION ALL
SELECT cur.conn_id, 'incoming', cur.label, 'verdict', cur.verdict_id FROM cur
WHERE cur.conn_id NOT IN (SELECT conn_id FROM connections)
  AND cur.conn_id IN (SELECT conn_id FROM incoming_connections)
"""

SENSOR_REVIEW_LOAD_SQL = f"""
WITH latest AS ({LATEST_VERDICTS_SQL}),
seen AS (SELECT DISTINCT conn_id, sensor FROM connection_sensors),
captured AS (SELECT sensor, count(*) AS captured FROM seen GROUP BY 1),
work AS (
  SELECT s.sensor, count(*) AS verdicts, count(DISTINCT v.conn_id) AS judged, count(DISTINCT v.analyst) AS analysts,
         count(DISTINCT v.conn_id) FILTER (WHERE l.is_attack) AS attacks,
         count(DISTINCT v.conn_id) FILTER (WHERE NOT l.is_attack) AS harmless
  FROM verdicts v LEFT JOIN seen s ON s.conn_id = v.conn_id LEFT JOIN latest l ON l.conn_id = v.conn_id GROUP BY 1)
SELECT coalesce(c.sensor, w.sensor) AS sensor, coalesce(captured, 0), coalesce(verdicts, 0), coalesce(judged, 0),
       coalesce(analysts, 0), coalesce(attacks, 0), coalesce(harmless, 0), coalesce(verdicts, 0) / captured
FROM captured c FULL OUTER JOIN work w ON c.sensor = w.sensor
"""
