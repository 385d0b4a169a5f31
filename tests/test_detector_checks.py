"""Fits on past weeks, refits and the landing study, against the same steps done one by one."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.operators import outliers
from clusterlens.plans import detector, landing_study
from clusterlens.sources.tables import read_table
from clusterlens.storage import materialize


def _week(ts):
    day = (ts.replace(tzinfo=None) - datetime.datetime(1970, 1, 1)).days
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=day - (day + 3) % 7)


def test_landing_study(spark, small_dir, tmp_path):
    rows = landing_study.landing_cluster_study(spark, small_dir, 3, 6, out_dir=str(tmp_path / "a")).collect()
    curve = {r.k: round(r.silhouette, 9) for r in spark.read.parquet(str(tmp_path / "a/curve")).collect()}
    assert sorted(curve) == [3, 4, 5, 6]
    best = min(k for k in curve if curve[k] == max(curve.values()))
    assert {r.k for r in rows} == {best}
    lines = spark.read.parquet(str(tmp_path / "a/lines"))
    assert len(rows) == lines.where("kind = 'good'").count() and not lines.where("kind = 'bad' and reason is not null").isEmpty()
    model = detector.Detector.load(spark, str(tmp_path / "a/detector"))
    scores = materialize(spark.createDataFrame([(r.score,) for r in rows], "score double"), "scores")
    assert model.model.k == best and model.threshold == pytest.approx(outliers.threshold(scores, 0.99))
    assert all(r.flagged == (r.score > model.threshold) for r in rows)

    # Neither the order of lines nor their partitions matter.
    read_table(spark, small_dir, "connection_lines").orderBy(F.desc("line")).write.parquet(str(tmp_path / "connection_lines.parquet"))
    again = landing_study.landing_cluster_study(spark, str(tmp_path), 3, 6).collect()
    key = lambda r: (r.file_name, r.line_no)
    assert [(*key(r), r.cluster, r.flagged) for r in sorted(again, key=key)] == [(*key(r), r.cluster, r.flagged) for r in sorted(rows, key=key)]
