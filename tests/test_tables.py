"""Reading and writing tables."""

from __future__ import annotations

import os

import pytest

from clusterlens import schema
from clusterlens.operators.profile import column_roles
from clusterlens.plans import source_jobs
from clusterlens.sources import tables


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_a_second_write_replaces_the_first(spark, tmp_path, kind):
    folder = str(tmp_path / "out")
    tables.write_results(spark.createDataFrame([("a", 1), ("b", None), ("b", None)], "label string, n long"), folder, kind)
    tables.write_results(spark.createDataFrame([("c", 3), (None, 4), ("c", 3)], "label string, n long"), folder, kind)
    found = spark.read.parquet(folder) if kind == "parquet" else spark.read.option("header", "true").csv(folder)
    n = int if kind == "parquet" else str
    assert found.columns == ["label", "n"]
    assert sorted(map(tuple, found.collect()), key=repr) == [("c", n(3)), ("c", n(3)), (None, n(4))]
    # A result may be computed from the content that it replaces.
    tables.write_results(found.where("label is null"), folder, kind)
    assert tables.read_results(spark, folder, kind).count() == 1


def test_a_folder_with_other_files_is_left_alone(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        tables.write_results(spark.range(3).toDF("n"), str(tmp_path))
    assert os.listdir(tmp_path) == ["notes.txt"] and (tmp_path / "notes.txt").read_text() == "mine"
    with pytest.raises(ValueError):
        tables.write_results(spark.range(3).toDF("n"), str(tmp_path / "new"), "CSV")


def test_label_counts_are_written_and_read_back(spark, small_dir, tmp_path):
    from clusterlens.plans.profile_jobs import label_counts

    for _ in range(2):
        back = source_jobs.write_label_counts(spark, small_dir, str(tmp_path / "counts"))
        assert sorted(back.collect(), key=repr) == sorted(label_counts(spark, small_dir).collect(), key=repr)


def _line(duration: int, rate: float, label: str) -> str:
    values = {"string": "tcp", "double": rate, "int": duration, "bigint": duration}
    return ",".join([*[str(values[kind]) for _, kind in schema.FEATURE_TYPES], label])


def test_load_table_by_format(spark, tmp_path):
    (tmp_path / "in.csv").write_text("\n".join([_line(1, 0.25, "normal."), _line(3_000_000_000, 1, "smurf.")]) + "\n")
    inferred = tables.load_table(spark, str(tmp_path / "in.csv"), "csv")
    assert inferred.columns == [f"_c{i}" for i in range(42)]
    assert dict(inferred.dtypes)["_c0"] == "bigint" and dict(inferred.dtypes)["_c24"] == "double" and dict(inferred.dtypes)["_c1"] == "string"
    named = tables.scan_csv_renamed(spark, str(tmp_path / "in.csv"))
    assert named.columns == [*schema.FEATURES, "label"]
    assert [tuple(r) for r in named.select("duration", "service", "serror_rate", "label").orderBy("duration").collect()] == [(1, "tcp", 0.25, "normal."), (3_000_000_000, "tcp", 1.0, "smurf.")]
    with pytest.raises(ValueError):
        tables.scan_csv_renamed(spark, str(tmp_path / "in.csv"), ["one", "two"])
    inferred.write.parquet(str(tmp_path / "out"))
    again = tables.load_table(spark, str(tmp_path / "out"), "parquet")
    assert again.dtypes == inferred.dtypes and again.exceptAll(inferred).isEmpty() and again.count() == 2
    with pytest.raises(ValueError):
        tables.load_table(spark, str(tmp_path / "out"), "Parquet")


def test_column_roles(spark):
    frame = spark.createDataFrame([], "name string, n int, share double, price decimal(9,2), flag boolean, at timestamp, day date, tags array<string>, raw binary")
    roles = [(r["position"], r["name"], r["role"]) for r in column_roles(frame).collect()]
    kinds = ["categorical", *["numeric"] * 4, *["other"] * 4]
    assert roles == [(i, name, kind) for i, (name, kind) in enumerate(zip(frame.columns, kinds))]
    assert [r["type"] for r in column_roles(frame).collect()][:4] == ["string", "int", "double", "decimal(9,2)"]
