"""Small tables with answers worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlens.functions.text import normalize_label
from clusterlens.operators import kmeans, outliers, quality
from clusterlens.operators.features import fit_features
from clusterlens.operators.quantiles import exact_quantile
from clusterlens.sources import landing
from clusterlens.sources.tables import load_table, name_columns


def test_encode_and_scale(spark):
    df = spark.createDataFrame(
        [(1, 2.0, 7.0, "tcp"), (2, 4.0, 7.0, "udp"), (3, 6.0, 7.0, "tcp"), (4, 8.0, 7.0, "icmp")],
        "id int, x double, c double, protocol_type string",
    )
    model = fit_features(df, ["x", "c"], ["protocol_type"])
    assert model.slot_names() == ["x", "c", "protocol_type=tcp", "protocol_type=icmp", "protocol_type=udp"]
    got = {r["id"]: r["v"] for r in df.select("id", model.vector().alias("v")).collect()}
    expected = {
        1: [0.774597, 0, 1.732051, 0, 0],
        2: [1.549193, 0, 0, 0, 2],
        3: [2.323790, 0, 1.732051, 0, 0],
        4: [3.098387, 0, 0, 2, 0],
    }
    for i, row in expected.items():
        np.testing.assert_allclose(got[i], row, atol=1e-6)


def test_large_vocabularies_have_no_limit(spark):
    df = spark.range(10_500).selectExpr("id", "double(id) AS x", "concat('c', id % 10200) AS service", "'tcp' AS protocol_type")
    model = fit_features(df, ["x"], ["service", "protocol_type"], scaled=False)
    assert model.width == 10_202
    got = {r["id"]: r["v"] for r in df.where("id IN (7, 10100, 10207)").select("id", model.vector().alias("v")).collect()}
    names = model.slot_names()
    for i, v in got.items():
        assert len(v) == 10_202 and v[0] == i
        assert [names[s] for s, value in enumerate(v) if s and value] == [f"service=c{i % 10200}", "protocol_type=tcp"]


def test_one_row_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    model = fit_features(df, ["x"])
    assert df.select(model.vector().alias("v")).first()["v"] == [0.0]


def _points(spark, values):
    rows = [([float(v)], str(i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "features array<double>, label string")


def test_kmeans_two_groups(spark):
    data = _points(spark, [0, 2, 10, 12])
    model = kmeans.fit(data, {2: np.array([[0.0], [2.0]])})[2]
    np.testing.assert_allclose(sorted(model.centres[:, 0]), [1.0, 11.0])
    assigned = kmeans.assign(data, model).withColumn("k", F.lit(2))
    assert quality.fit_summary(assigned).first()["cost"] == pytest.approx(4.0)
    probe = kmeans.assign(_points(spark, [6]), model).first()
    # 6 is equidistant from 1 and 11: the lower cluster number wins
    assert probe["cluster"] == 0


def test_fewer_distinct_points_than_k(spark):
    data = _points(spark, [0, 0, 3, 3])
    start = kmeans.start_by_value(data, 5)
    assert start.shape[0] == 2


def test_silhouette_closed_form(spark):
    def sil(values, clusters):
        df = spark.createDataFrame(
            [([float(v)], [c]) for v, c in zip(values, clusters)], "features array<double>, clusters array<int>"
        )
        return quality.silhouette(df, [2], 1).first()["silhouette"]

    assert sil([0, 2, 10, 12], [0, 0, 1, 1]) == pytest.approx(0.959216, abs=1e-6)
    assert sil([0, 2, 10], [0, 0, 1]) == pytest.approx(0.6325, abs=1e-4)
    assert sil([1, 1, 1, 1], [0, 0, 1, 1]) == pytest.approx(0.0)
    assert sil([1, 2, 3], [0, 0, 0]) is None


def test_entropy(spark):
    rows = [(0, "a"), (0, "a"), (0, "a"), (0, "b"), (1, "b"), (1, "c"), (2, "c"), (2, "c")]
    df = spark.createDataFrame(rows, "cluster int, label string").withColumn("k", F.lit(3))
    counts = quality.cluster_label_counts(df)
    per = {r["cluster"]: r["entropy"] for r in quality.cluster_entropy(counts).collect()}
    assert per[0] == pytest.approx(0.811278, abs=1e-6)
    assert per[1] == pytest.approx(1.0)
    assert per[2] == 0.0 and math.copysign(1.0, per[2]) == 1.0
    assert quality.weighted_entropy(counts).first()["weighted_entropy"] == pytest.approx(0.655639, abs=1e-6)


def test_null_label_is_its_own_class(spark):
    df = spark.createDataFrame([(0, None), (0, None), (0, "a")], "cluster int, label string").withColumn("k", F.lit(2))
    per = quality.cluster_entropy(quality.cluster_label_counts(df)).first()
    assert per["entropy"] == pytest.approx(-(2 / 3) * math.log2(2 / 3) - (1 / 3) * math.log2(1 / 3))


def test_outlier_flags_and_quality(spark):
    data = spark.createDataFrame(
        [([0.0], "normal"), ([2.0], "normal"), ([10.0], "normal"), ([12.0], "attack"), ([30.0], "attack")],
        "features array<double>, label string",
    )
    model = kmeans.KMeansModel(2, np.array([[1.0], [11.0]]), 0, True)
    scored = outliers.with_scores(kmeans.assign(data, model))
    assert sorted(r["score"] for r in scored.collect()) == [1, 1, 1, 1, 19]
    limit = exact_quantile(scored, "score", 0.8)
    assert limit == pytest.approx(4.6)
    flagged = outliers.flag(scored, limit)
    assert [r["label"] for r in flagged.where("flagged").collect()] == ["attack"]
    q = outliers.confusion(flagged, F.col("label") != "normal", F.col("label").isNull()).first()
    assert (q["precision"], q["recall"], q["accuracy"]) == (1.0, 0.5, 0.8)


def test_label_normalisation(spark):
    # made-up label spellings as a labeller might type them
    df = spark.createDataFrame([("Normal.",), ("normal",), ("normal. ",), (" NORMAL..",), (None,)], "label string")
    got = [r[0] for r in df.select(normalize_label("label")).collect()]
    assert got == ["normal", "normal", "normal", "normal.", None]


def test_load_table_rejects_other_formats(spark):
    for fmt in ("json", "Parquet"):
        with pytest.raises(ValueError):
            load_table(spark, "/nonexistent/path", fmt)


def test_landing_reasons(spark):
    good = ",".join(["0", "tcp", "http", "SF"] + ["1"] * 20 + ["0.50"] * 7 + ["3", "4"] + ["0.25"] * 8 + ["normal."])
    # made-up landing lines, one per rule
    lines = [
        ("f", 1, ",".join(["duration"] + ["x"] * 41)),
        ("f", 2, good + "\r"),
        ("f", 3, "\r"),
        ("f", 4, good + ",extra"),
        ("f", 5, good.replace("0,tcp", "?,tcp", 1)),
        ("f", 6, good.replace("0,tcp", "99999999999,tcp", 1)),
        ("f", 7, "#" + "junk" * 1000),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    parsed = landing.parse_lines(df)
    reasons = {r["line_no"]: r["reason"] for r in parsed.collect()}
    assert reasons == {1: "header", 2: None, 3: "empty", 4: "field_count", 5: "bad_number", 6: "bad_number", 7: "field_count"}
    row = landing.good_rows(parsed).first()
    assert row["duration"] == 0 and row["label"] == "normal." and row["dst_host_srv_rerror_rate"] == 0.25


def test_positional_names(spark):
    df = spark.createDataFrame([(1, "tcp", "x")], "_c0 int, _c1 string, _c2 string")
    assert name_columns(df).columns == ["duration", "protocol_type", "service"]


def test_shared_passes_equal_separate_fits(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(300, 3))
    b = np.column_stack([a[:, 0] * 5, rng.integers(0, 4, 300)])
    df = spark.createDataFrame([(a[i].tolist(), b[i].tolist()) for i in range(300)], "va array<double>, vb array<double>")
    starts = {"va": {2: a[:2], 5: a[:5]}, "vb": {3: b[:3]}}
    shared = kmeans.fit_columns(df, starts)
    for col, fits in starts.items():
        alone = kmeans.fit(df, fits, features_col=col)
        for k in fits:
            np.testing.assert_allclose(shared[col][k].centres, alone[k].centres, rtol=0, atol=1e-12)
            assert shared[col][k].rounds == alone[k].rounds
