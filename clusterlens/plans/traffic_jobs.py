"""Jobs on the archive's traffic: features derived from bare records, and profiles that move with time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.operators import daily_profile, traffic
from clusterlens.sources.store import CommittedTable
from clusterlens.sources.tables import read_table
from clusterlens.storage import materialize, scratch_path


def traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic features of every archived record, for sensors that do not send them.

    They come from times, hosts, services and flags alone; what the archive stores for them is not read.
    """
    records = read_table(spark, data_dir, "connections").select(schema.ID, "start_ts", "dst_host", "service", "flag")
    return traffic.traffic_features(records.dropDuplicates([schema.ID]), schema.ID)


def rolling_feature_profile(spark: SparkSession, data_dir: str, days: int = 7, store_dir: str | None = None) -> DataFrame:
    """Every numeric feature over the last ``days`` days, for each day on which records were stored.

    Daily summaries are kept in ``store_dir``. A rerun with the same folder summarises only days that it does
    not hold yet, so run it when a day is complete. Profiles come from the summaries alone.
    """
    store = CommittedTable(spark, store_dir or scratch_path(spark, "daily_summaries"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingest_ts") / 86_400_000_000).cast("int"))
    records = read_table(spark, data_dir, "connections").select(day.alias("day"), schema.ID, *schema.NUMERIC)
    pieces = store.commits().count()
    if pieces:
        records = records.join(F.broadcast(store.read().select("day").distinct()), "day", "left_anti")
    fresh = materialize(records.dropDuplicates([schema.ID]), "new_days")
    if not pieces or not fresh.isEmpty():
        store.write(daily_profile.summarise_days(fresh, list(schema.NUMERIC)), pieces)
    return daily_profile.combine_days(store.read(), days)


TRAFFIC_FEATURES_SQL = """WITH r AS (
  SELECT conn_id, any_value(start_ts) AS ts, any_value(dst_host) AS host, lower(trim(any_value(service))) AS srv, trim(any_value(flag)) AS flag
  FROM connections GROUP BY conn_id),
p AS (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts, conn_id) AS place,
    CAST(flag IN ('S0', 'S1', 'S2', 'S3') AS INT) AS syn, CAST(flag = 'REJ' AS INT) AS rej FROM r),
c AS (
  SELECT conn_id, count(*) OVER h AS h, sum(syn) OVER h AS h_syn, sum(rej) OVER h AS h_rej, count(*) OVER b AS b,
    count(*) OVER s AS s, sum(syn) OVER s AS s_syn, sum(rej) OVER s AS s_rej,
    count(*) OVER l AS l, sum(syn) OVER l AS l_syn, sum(rej) OVER l AS l_rej, count(*) OVER ls AS ls
  FROM p WINDOW
    h AS (PARTITION BY host ORDER BY ts RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
    s AS (PARTITION BY srv ORDER BY ts RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
    b AS (PARTITION BY host, srv ORDER BY ts RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
    l AS (PARTITION BY host ORDER BY place RANGE BETWEEN 254 PRECEDING AND CURRENT ROW),
    ls AS (PARTITION BY host, srv ORDER BY place RANGE BETWEEN 254 PRECEDING AND CURRENT ROW))
SELECT conn_id, h AS count, s AS srv_count, h_syn / h AS serror_rate, s_syn / s AS srv_serror_rate, h_rej / h AS rerror_rate,
  s_rej / s AS srv_rerror_rate, b / h AS same_srv_rate, (h - b) / h AS diff_srv_rate, (s - b) / s AS srv_diff_host_rate,
  l AS dst_host_count, ls AS dst_host_srv_count, ls / l AS dst_host_same_srv_rate, l_syn / l AS dst_host_serror_rate, l_rej / l AS dst_host_rerror_rate
FROM c"""
