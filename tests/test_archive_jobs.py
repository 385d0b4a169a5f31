"""Jobs over the archive against plain pandas computations on the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from clusterlens import schema
from clusterlens.plans import cluster_jobs, outlier_jobs, profile_jobs
from clusterlens.plans.detector import Detector

K = 5


def _pandas(folder: str, name: str = "connections") -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _labels(column: pd.Series) -> pd.Series:
    return column.str.strip(" ").str.lower().str.replace(r"\.$", "", regex=True)


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    """Every fit row with cluster, score, host and label; scores come from ``kmeans_assign``."""
    rows = cluster_jobs.kmeans_assign(spark, small_dir, K).toPandas()
    archive = _pandas(small_dir).drop_duplicates("conn_id")[["conn_id", "dst_host", "label"]]
    rows = rows.merge(archive, on="conn_id")
    return rows.assign(score=np.sqrt(rows["sq_distance"]), label=_labels(rows["label"]))


def test_flags_and_summaries(spark, small_dir, scored):
    limit = np.quantile(scored["score"], 0.99)
    flagged = outlier_jobs.flag_outliers(spark, small_dir, K).toPandas()
    assert flagged["threshold"].iloc[0] == pytest.approx(limit)
    assert set(flagged.loc[flagged["flagged"], "conn_id"]) == set(scored.loc[scored["score"] > limit, "conn_id"])

    hosts = outlier_jobs.host_outlier_summary(spark, small_dir, K).toPandas().set_index("dst_host").sort_index()
    want = scored.assign(hit=scored["score"] > limit).groupby("dst_host").agg(n=("hit", "size"), flagged=("hit", "sum"), top=("score", "max"))
    assert hosts["n"].tolist() == want["n"].tolist() and hosts["flagged"].tolist() == want["flagged"].tolist()
    np.testing.assert_allclose(hosts["max_score"], want["top"])

    top = outlier_jobs.top_outliers(spark, small_dir, K).toPandas()
    first = scored.sort_values(["score", "conn_id"], ascending=[False, True]).head(20)
    assert top["conn_id"].tolist() == first["conn_id"].tolist() and top["rank"].tolist() == list(range(1, 21))

    approx = outlier_jobs.flag_outliers_approx(spark, small_dir, K).toPandas()
    ranks = np.searchsorted(np.sort(scored["score"]), approx["threshold"].iloc[0], "right") / len(scored)
    assert ranks == pytest.approx(0.99, abs=2e-3)


def test_cluster_profile_and_sizes(spark, small_dir, scored):
    sizes = scored.groupby("cluster").size()
    assert {r["cluster"]: r["n"] for r in cluster_jobs.cluster_sizes(spark, small_dir, K).collect()} == sizes.to_dict()
    for r in outlier_jobs.cluster_profile(spark, small_dir, K).collect():
        labels = scored.loc[scored["cluster"] == r["cluster"], "label"]
        counts = labels.value_counts()
        assert r["main_label"] == min(counts[counts == counts.max()].index)
        assert (r["n"], r["share"], r["purity"]) == pytest.approx((len(labels), len(labels) / len(scored), counts.max() / len(labels)))
        assert r["attack_share"] == pytest.approx((labels.notna() & (labels != "normal")).mean())


def test_saved_detector_flags_the_same_rows(spark, small_dir, scored, tmp_path):
    summary = outlier_jobs.train_detector(spark, small_dir, K, model_dir=str(tmp_path / "detector")).first()
    assert (summary["rows"], summary["cost"]) == pytest.approx((len(scored), scored["sq_distance"].sum()))
    archive = spark.read.parquet(f"{small_dir}/connections.parquet").dropDuplicates(["conn_id"])
    again = Detector.load(spark, str(tmp_path / "detector")).score(archive).where("status = 'scored'").toPandas()
    assert set(again["conn_id"]) == set(scored["conn_id"])
    assert set(again.loc[again["flagged"].astype(bool), "conn_id"]) == set(scored.loc[scored["score"] > np.quantile(scored["score"], 0.99), "conn_id"])


def test_normal_only_detector_takes_its_limit_from_normal_rows(spark, small_dir, scored):
    got = outlier_jobs.normal_only_detector(spark, small_dir, K).toPandas().merge(scored[["conn_id", "label"]], on="conn_id")
    protocols = _pandas(small_dir).drop_duplicates("conn_id").set_index("conn_id")["protocol_type"].str.strip(" ").str.lower()
    known = set(protocols[got.loc[got["label"] == "normal", "conn_id"]])
    assert len(got) == len(scored)
    assert (got["status"] == "unseen_category").tolist() == [protocols[i] not in known for i in got["conn_id"]]
    ok = got[got["status"] == "scored"]
    limit = np.quantile(ok.loc[ok["label"] == "normal", "score"], 0.99)
    assert (ok["score"] > limit + 1e-9).tolist() == ok["flagged"].astype(bool).tolist()


def test_cluster_drift_counts_both_sides(spark, small_dir, scored):
    new = outlier_jobs.score_incoming(spark, small_dir, k=K).where("status = 'scored'").toPandas()
    old_n, new_n = scored.groupby("cluster").size(), new.groupby("cluster").size()
    rows = outlier_jobs.cluster_drift(spark, small_dir, K).collect()
    assert {r["cluster"] for r in rows} == set(old_n.index) | set(new_n.index)
    for r in rows:
        a, b = old_n.get(r["cluster"], 0), new_n.get(r["cluster"], 0)
        assert (r["train_n"], r["incoming_n"]) == (a, b)
        assert (r["train_share"], r["incoming_share"]) == pytest.approx((a / len(scored), b / len(new)))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_validation_report(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    rows, catalog = _pandas(folder), set(_pandas(folder, "label_catalog")["label"])
    stored = pq.read_table(os.path.join(folder, "connections.parquet"))
    want = {}
    for name in stored.column_names:
        want[name, "null"] = stored[name].null_count
    for name in schema.NUMERIC:
        value = stored[name].drop_null().to_numpy()
        if name in schema.RATES:
            want[name, "nan"] = int(np.isnan(value).sum())
            want[name, "out_of_range"] = int(((value < 0) | (value > 1)).sum())
        elif name in schema.BINARY_FLAGS:
            want[name, "out_of_range"] = int(((value != 0) & (value != 1)).sum())
        else:
            want[name, "out_of_range"] = int((value < 0).sum())
    for name in schema.CATEGORICAL:
        value = rows[name].dropna()
        clean = value.str.strip(" ") if name == "flag" else value.str.strip(" ").str.lower()
        want[name, "non_canonical"] = int((clean != value).sum())
    label = rows["label"].dropna()
    want["label", "non_canonical"] = sum(x[-1:] != "." or x[:-1] not in catalog for x in label)
    want["label", "unknown_label"] = int((~_labels(label).isin(catalog)).sum())
    want["conn_id", "duplicate"] = len(rows) - rows["conn_id"].nunique()
    got = {(r["column"], r["problem"]): r["n"] for r in profile_jobs.validation_report(spark, folder).collect()}
    assert got == {k: n for k, n in want.items() if n}
