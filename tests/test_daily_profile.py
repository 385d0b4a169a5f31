"""Stored daily summaries against sorting all values of a period."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.plans import profile_jobs, traffic_jobs
from clusterlens.sources.store import CommittedTable
from clusterlens.sources.tables import read_table

from compare import rows_of


def test_profile_equals_direct_statistics(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    got = {(r.day, r.feature): r for r in traffic_jobs.rolling_feature_profile(spark, folder, store_dir=str(tmp_path / "store")).collect()}
    records = read_table(spark, folder, "connections").dropDuplicates([schema.ID])
    names = ["src_bytes", "serror_rate", "duration"]
    table = records.select(F.date_format("ingest_ts", "yyyy-MM-dd").alias("day"), *names).collect()
    days = sorted({datetime.date.fromisoformat(r.day) for r in table})
    assert {d for d, _ in got} == set(days) and len(got) == len(days) * len(schema.NUMERIC)
    for day in (days[0], days[9], days[-1]):
        period = [r for r in table if 0 <= (day - datetime.date.fromisoformat(r.day)).days < 7]
        for name in names:
            row, values = got[day, name], [r[name] for r in period]
            good = sorted(float(v) for v in values if v is not None and not math.isnan(v))
            n, mean = len(good), math.fsum(good) / len(good)
            assert (row.n, row.nulls, row.nans) == (n, values.count(None), len(values) - n - values.count(None))
            deviation = math.sqrt(math.fsum((v - mean) ** 2 for v in good) / (n - 1))
            assert (row["mean"], row.stddev, row["min"], row["max"]) == pytest.approx((mean, deviation, good[0], good[-1]), rel=1e-9)
            for value, p in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
                first, last = good.index(value), n - 1 - good[::-1].index(value)
                assert first - 0.01 * n <= p * (n - 1) <= last + 0.01 * n


def test_a_rerun_adds_only_new_days(spark, small_dir, tmp_path):
    every = read_table(spark, small_dir, "connections")
    part, store = tmp_path / "part", str(tmp_path / "store")
    every.where("ingest_ts < timestamp'2026-03-12 00:00:00'").write.parquet(str(part / "connections.parquet"))
    before = rows_of(traffic_jobs.rolling_feature_profile(spark, str(part), store_dir=store).collect())
    after = traffic_jobs.rolling_feature_profile(spark, small_dir, store_dir=store)
    assert rows_of(after.where("day < date'2026-03-12'").collect()) == before
    traffic_jobs.rolling_feature_profile(spark, small_dir, store_dir=store)
    assert CommittedTable(spark, store).commits().count() == 2
    again = traffic_jobs.rolling_feature_profile(spark, small_dir).collect()
    assert rows_of(after.collect()) == rows_of(again)


def test_a_period_as_long_as_the_archive(spark, small_dir):
    whole = {r.feature: r for r in profile_jobs.column_summary(spark, small_dir).collect()}
    rows = traffic_jobs.rolling_feature_profile(spark, small_dir, days=400).orderBy(F.desc("day")).limit(len(schema.NUMERIC)).collect()
    assert {r.feature for r in rows} == set(schema.NUMERIC)
    for r in rows:
        for c in ("n", "nulls", "nans", "mean", "stddev", "min", "max"):
            assert r[c] == pytest.approx(whole[r.feature][c], rel=1e-9, abs=1e-9)
