"""Profiling jobs over the connection archive.

Most profiles count records, not deliveries: the archive is first reduced to
one row per ``conn_id`` (copies of an id are identical rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens import schema
from clusterlens.functions.text import normalize_category, normalize_label, trim_category
from clusterlens.operators import profile
from clusterlens.operators.features import category_counts, usable_rows
from clusterlens.sources.tables import read_results, read_table, write_results
from clusterlens.storage import materialize, scratch_path


def _records(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    conn = read_table(spark, data_dir, "connections")
    if cols:
        conn = conn.select(schema.ID, *[c for c in cols if c != schema.ID])
    return conn.dropDuplicates([schema.ID])


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every archive column from its type: categorical, numeric or other."""
    return profile.column_roles(read_table(spark, data_dir, "connections"))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per normalised label with shares, largest first."""
    records = _records(spark, data_dir, "label").select(normalize_label("label").alias("label"))
    return profile.label_counts(records)


def top_labels(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The twenty most frequent labels, ranked."""
    return profile.top_labels(label_counts(spark, data_dir), n)


def sample_label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts of the one-in-ten sample (conn_id % 10 = 0) beside the whole archive's."""
    records = _records(spark, data_dir, "label").select(schema.ID, normalize_label("label").alias("label"))
    return profile.sample_comparison(records, F.pmod(F.col(schema.ID), F.lit(10)) == 0)


def archive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct records, records usable for fitting and unlabelled records, in one grouped pass."""
    conn = read_table(spark, data_dir, "connections")
    usable = usable_rows(schema.NUMERIC, ["protocol_type"])
    per_id = conn.groupBy(schema.ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(usable.cast("int")).alias("usable"),
        F.max((F.trim(F.col("label")).isNull() | (F.trim(F.col("label")) == "")).cast("int")).alias("unlabelled"),
    )
    return per_id.agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.sum("usable").cast("long").alias("fit_rows"),
        F.sum("unlabelled").cast("long").alias("unlabelled"),
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoder's vocabulary: categories of protocol, service and flag numbered by frequency."""
    records = _records(spark, data_dir, *schema.CATEGORICAL)
    return profile.category_index(category_counts(records, list(schema.CATEGORICAL)))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of the 38 numeric features (quartiles interpolated).

    The exact quartile search reads the records several times, so the
    deduplicated records are written once first.
    """
    records = materialize(_records(spark, data_dir, *schema.NUMERIC), "numeric_records")
    return profile.column_summary(records, list(schema.NUMERIC), exact=True)


def column_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`column_summary`, with approximate quartiles for very large tables."""
    records = _records(spark, data_dir, *schema.NUMERIC)
    return profile.column_summary(records, list(schema.NUMERIC), exact=False)


def connection_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per capture record, written to ``out_dir`` and read back.

    Copies of a ``conn_id`` are identical, so which one is kept does not
    matter; nothing is cleaned.
    """
    conn = read_table(spark, data_dir, "connections")
    out = out_dir or scratch_path(spark, "connections_dedup")
    write_results(profile.dedup_by_key(conn, schema.ID), out)
    return read_results(spark, out)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality problems per column over all archive rows: one row per (column, problem) seen."""
    conn = read_table(spark, data_dir, "connections")
    catalog = read_table(spark, data_dir, "label_catalog").select(F.col("label").alias("__known")).distinct()
    checks = []
    types = dict((f.name, f.dataType) for f in conn.schema.fields)
    for name in conn.columns:
        checks.append((name, "null", F.col(name).isNull()))
    for name, dt in types.items():
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            checks.append((name, "nan", F.col(name).isNotNull() & F.isnan(F.col(name))))
    for name in schema.NUMERIC:
        c = F.col(name)
        valid = c.isNotNull() & ~F.isnan(c.cast("double"))
        if name in schema.RATES:
            bad = (c < 0) | (c > 1)
        elif name in schema.BINARY_FLAGS:
            bad = ~c.isin(0, 1)
        else:
            bad = c < 0
        checks.append((name, "out_of_range", valid & bad))
    checks.append(("protocol_type", "non_canonical", F.col("protocol_type") != normalize_category("protocol_type")))
    checks.append(("service", "non_canonical", F.col("service") != normalize_category("service")))
    checks.append(("flag", "non_canonical", F.col("flag") != trim_category("flag")))
    known = F.col("__known").isNotNull()
    canonical = known & (F.col("label") == F.concat("__known", F.lit(".")))
    checks.append(("label", "non_canonical", F.col("label").isNotNull() & ~canonical))
    checks.append(("label", "unknown_label", F.col("label").isNotNull() & ~known))
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    labelled = conn.join(catalog, normalize_label("label") == F.col("__known"), "left")
    row = labelled.agg(*aggs, F.count(F.lit(1)).alias("__rows")).first()
    # Counted apart, so that only ids are shuffled and not all counters with them.
    ids = conn.agg(F.count_distinct(schema.ID)).first()[0]
    out = [(col, problem, int(row[f"c{i}"])) for i, (col, problem, _) in enumerate(checks)]
    out.append((schema.ID, "duplicate", int(row["__rows"]) - int(ids)))
    out = [r for r in out if r[2] > 0]
    return spark.createDataFrame(out, "column string, problem string, n bigint")


def text_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values, nulls, first and last value (in byte order, as stored) of every text column of the archive."""
    records = _records(spark, data_dir, *profile.text_columns(read_table(spark, data_dir, "connections")))
    return profile.text_summary(records)


# The same results as DuckDB SQL, for the profiles above, over the tables as views.
_LABEL = "regexp_replace(lower(trim(label)), '\\.$', '')"

LABEL_COUNTS_SQL = f"""
WITH records AS (SELECT DISTINCT conn_id, label FROM connections)
SELECT {_LABEL} AS label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM records GROUP BY 1
"""

TOP_LABELS_SQL = f"""
WITH records AS (SELECT DISTINCT conn_id, label FROM connections),
counts AS (SELECT {_LABEL} AS label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM records GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS INTEGER) AS rank, label, n, share
FROM counts ORDER BY n DESC, label ASC NULLS LAST LIMIT 20
"""

SAMPLE_LABEL_COMPARISON_SQL = f"""
WITH records AS (SELECT DISTINCT conn_id, label FROM connections),
counts AS (
  SELECT {_LABEL} AS label, count(*) AS n_full, count(*) FILTER (WHERE conn_id % 10 = 0) AS n_sample
  FROM records GROUP BY 1)
SELECT label, n_full, n_sample, n_full / sum(n_full) OVER () AS share_full,
       CASE WHEN sum(n_sample) OVER () = 0 THEN NULL ELSE n_sample / sum(n_sample) OVER () END AS share_sample
FROM counts
"""

ARCHIVE_COUNTS_SQL = """
WITH ids AS (
  SELECT conn_id, count(*) AS copies, any_value(label) AS label, any_value(protocol_type) AS protocol_type, {values}
  FROM connections GROUP BY conn_id)
SELECT sum(copies)::BIGINT AS rows, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE {usable})::BIGINT AS fit_rows,
       count(*) FILTER (WHERE label IS NULL OR trim(label) = '')::BIGINT AS unlabelled
FROM ids
""".replace("{values}", ", ".join(f"any_value({c}::DOUBLE) AS {c}" for c in schema.NUMERIC)).replace(
    "{usable}",
    " AND ".join([f"{c} IS NOT NULL AND NOT isnan({c})" for c in schema.NUMERIC] + ["protocol_type IS NOT NULL"]),
)

CATEGORY_INDEX_SQL = """
WITH records AS (SELECT DISTINCT conn_id, protocol_type, service, flag FROM connections),
pairs AS (
  SELECT 'protocol_type' AS "column", lower(trim(protocol_type)) AS category FROM records
  UNION ALL SELECT 'service', lower(trim(service)) FROM records
  UNION ALL SELECT 'flag', trim(flag) FROM records),
counts AS (SELECT "column", category, count(*) AS n FROM pairs WHERE category IS NOT NULL GROUP BY ALL)
SELECT "column", category,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, category) - 1 AS INTEGER) AS idx, n
FROM counts
"""

COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count(*) FILTER (WHERE NOT isnan(v)) AS n, count(*) - count(v) AS nulls,
  count(*) FILTER (WHERE isnan(v)) AS nans, avg(v) FILTER (WHERE NOT isnan(v)) AS mean,
  stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS stddev, min(v) FILTER (WHERE NOT isnan(v)) AS min,
  quantile_cont(v, 0.25) FILTER (WHERE NOT isnan(v)) AS q25, quantile_cont(v, 0.5) FILTER (WHERE NOT isnan(v)) AS q50,
  quantile_cont(v, 0.75) FILTER (WHERE NOT isnan(v)) AS q75, max(v) FILTER (WHERE NOT isnan(v)) AS max
FROM (SELECT conn_id, any_value({c}::DOUBLE) AS v FROM connections GROUP BY conn_id)"""
    for c in schema.NUMERIC
)

TEXT_COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(v) AS n, count(*) - count(v) AS nulls, min(v) AS min, max(v) AS max
FROM (SELECT conn_id, any_value({c}) AS v FROM connections GROUP BY conn_id)"""
    for c in ["src_host", "dst_host", *schema.CATEGORICAL, schema.LABEL]
)
