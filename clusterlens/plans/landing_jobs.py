"""Landing jobs: typed ingest with quarantine, manifest reconciliation, resumable loading.

The raw lines come either from landing files under a folder or from the
``connection_lines`` table, which holds the same physical lines.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.operators.ranking import with_rank
from clusterlens.sources import landing
from clusterlens.sources.tables import read_table, write_results
from clusterlens.storage import materialize, scratch_path

# Files that a batch of a resumable load grows to. A stop costs at most the work on one batch.
_MOST_FILES = 500


def _lines(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    if root is not None:
        return landing.read_landing_files(spark, root)
    return read_table(spark, data_dir, "connection_lines").select("file_name", "line_no", "line")


def offering_order(manifest: DataFrame, names: DataFrame) -> DataFrame:
    """``file_name, place``: files in arrival order from 0, announced ones by arrival time, others last by name."""
    arrived = names.join(manifest.select("file_name", "arrived_ts"), "file_name", "left")
    ranked = with_rank(arrived, [F.col("arrived_ts").asc_nulls_last(), F.col("file_name")], "place")
    return materialize(ranked.select("file_name", "place"), "offered_files")


def offered(order: DataFrame, first: int, stop: int) -> list[str]:
    """The names of one batch of files: those from place ``first`` up to ``stop``."""
    return [r["file_name"] for r in order.where((F.col("place") >= first) & (F.col("place") < stop)).orderBy("place").collect()]


def ingest(spark: SparkSession, data_dir: str, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every landing file under ``root`` (skipping files already loaded) and return the typed table.

    Writes the typed table and the quarantine as Parquet under ``out_dir``
    and the manifest reconciliation beside them.
    """
    out = out_dir or scratch_path(spark, "landing")
    loader = landing.LandingLoader(spark, out)
    lines = landing.read_landing_files(spark, root)
    loader.load_all(lines)
    manifest = read_table(spark, data_dir, "landing_files")
    committed = loader._committed("parsed")
    write_results(landing.reconcile(manifest, committed), f"{out}/manifest_check")
    return loader.table()


def landing_quarantine(spark: SparkSession, data_dir: str, root: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every landing line that fails parsing, with the first reason.

    The lines are parsed once and written under ``out_dir`` split into a
    good and a bad partition; the bad partition is the quarantine folder.
    """
    out = out_dir or scratch_path(spark, "quarantine")
    parsed = landing.write_parsed(_lines(spark, data_dir, root), f"{out}/version={time.time_ns()}")
    return landing.read_parsed(spark, parsed, "bad").select("file_name", "line_no", "reason", "line")


def landing_manifest_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Announced files against landed lines: missing, unannounced and miscounted files."""
    parsed = landing.write_parsed(_lines(spark, data_dir, root), scratch_path(spark, "parsed_lines"))
    return landing.reconcile(read_table(spark, data_dir, "landing_files"), landing.read_parsed(spark, parsed))


def landing_quarantine_by_sensor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantined lines per sensor, day (UTC) and reason, beside all lines landed, to spot a failing sensor.

    Files that the manifest does not announce count together, with a null sensor and day.
    """
    parsed = landing.write_parsed(_lines(spark, data_dir, root), scratch_path(spark, "parsed_lines"))
    return landing.quarantine_by_sensor(landing.read_parsed(spark, parsed), read_table(spark, data_dir, "landing_files"))


def parsed_lines(spark: SparkSession, data_dir: str, root: str | None, location: str, kind: str | None = None) -> DataFrame:
    """Landing lines parsed into ``location``, good ones and malformed ones apart; ``kind`` (good or bad) picks one side."""
    return landing.read_parsed(spark, landing.write_parsed(_lines(spark, data_dir, root), location), kind)


def landing_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good rows straight from the ``connection_lines`` table (no files involved)."""
    parsed = landing.write_parsed(_lines(spark, data_dir, None), scratch_path(spark, "parsed_lines"))
    return landing.read_parsed(spark, parsed, "good").select("file_name", "line_no", *schema.FEATURES, schema.LABEL)


def resume_load(spark: SparkSession, data_dir: str, root: str, out_dir: str, batch_size: int = 2) -> DataFrame:
    """Offer the landing files in arrival order, loading each once: ``batch_size`` first, then twice as many each time.

    Can be stopped at any point and called again with the same ``out_dir``:
    committed files are skipped and an interrupted batch is rewritten whole. Every batch takes
    several Spark jobs, so batches grow until they hold a few hundred files.
    """
    loader = landing.LandingLoader(spark, out_dir)
    order = offering_order(read_table(spark, data_dir, "landing_files"), landing.landing_file_names(spark, root))
    first, files = 0, order.count()
    while first < files:
        loader.load(root, offered(order, first, first + batch_size))
        first += batch_size
        batch_size = max(batch_size, min(2 * batch_size, _MOST_FILES))
    return loader.table()


# The same results as DuckDB SQL, for the line rules, over connection_lines as a view.
def _line_rules_sql() -> str:
    from clusterlens import schema

    checks = []
    for i, (name, kind) in enumerate(schema.FEATURE_TYPES):
        if kind == "string":
            continue
        pattern = landing._PATTERNS[kind]
        field = f"f[{i + 1}]"
        checks.append(f"(regexp_matches({field}, '{pattern}') AND TRY_CAST({field} AS {kind.upper()}) IS NOT NULL)")
    numbers_ok = " AND ".join(checks)
    return f"""WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM connection_lines),
s AS (SELECT *, string_split(t, ',') AS f FROM l)
SELECT file_name, line_no, line,
  CASE WHEN t = '' THEN 'empty'
       WHEN f[1] = 'duration' THEN 'header'
       WHEN len(f) <> 42 THEN 'field_count'
       WHEN NOT ({numbers_ok}) THEN 'bad_number' END AS reason
FROM s"""


LANDING_QUARANTINE_SQL = f"""SELECT file_name, line_no, reason, line FROM ({_line_rules_sql()}) WHERE reason IS NOT NULL"""

LANDING_MANIFEST_CHECK_SQL = f"""WITH p AS ({_line_rules_sql()}),
landed AS (SELECT file_name, count(*) AS landed, count(*) FILTER (WHERE reason IS NULL) AS good FROM p GROUP BY 1)
SELECT coalesce(m.file_name, l.file_name) AS file_name, m.sensor, m.declared_lines AS declared,
       coalesce(l.landed, 0) AS landed, coalesce(l.good, 0) AS good,
       CASE WHEN m.file_name IS NOT NULL AND coalesce(l.landed, 0) = 0 THEN 'missing'
            WHEN m.file_name IS NULL THEN 'unannounced'
            WHEN m.declared_lines IS NULL THEN 'unknown_count'
            WHEN coalesce(l.landed, 0) < m.declared_lines THEN 'short'
            WHEN coalesce(l.landed, 0) > m.declared_lines THEN 'long'
            ELSE 'ok' END AS status
FROM landing_files m FULL OUTER JOIN landed l ON m.file_name = l.file_name"""

LANDING_QUARANTINE_BY_SENSOR_SQL = f"""WITH p AS (
  SELECT m.sensor, CAST(m.arrived_ts AT TIME ZONE 'UTC' AS DATE) AS day, r.reason
  FROM ({_line_rules_sql()}) r LEFT JOIN landing_files m ON m.file_name = r.file_name),
c AS (SELECT sensor, day, reason, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT *, CAST(sum(n) OVER (PARTITION BY sensor, day) AS BIGINT) AS lines FROM c)
SELECT sensor, day, reason, n, lines, n / lines AS share FROM t WHERE reason IS NOT NULL"""
