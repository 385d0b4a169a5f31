from __future__ import annotations

from pyspark.sql import functions as F

from clusterlens.operators.kmeans import smallest_ids
from clusterlens.operators.ranking import first_of_copies
from clusterlens.operators.ranking import with_rank
from clusterlens.plans import profile_jobs
from clusterlens.sources.tables import read_table


def test_ranks_have_no_gaps_after_writing(spark, tmp_path):
    rows = spark.range(300_000).withColumn("score", F.pmod(F.xxhash64("id"), F.lit(1_000)))
    with_rank(rows, [F.desc("score"), F.col("id")]).write.parquet(str(tmp_path / "out"))
    got = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).orderBy("rank").select("rank", "score", "id").collect()]
    assert [r[0] for r in got] == list(range(300_000))
    assert got == [(i, *r) for i, r in enumerate(sorted(((s, x) for _, s, x in got), key=lambda r: (-r[0], r[1])))]


def test_validation_report_counts_labels_and_copies(spark, small_dir):
    got = {(r["column"], r["problem"]): r["n"] for r in profile_jobs.validation_report(spark, small_dir).collect()}
    rows = read_table(spark, small_dir, "connections").select("conn_id", "label").collect()
    known = {r["label"] for r in read_table(spark, small_dir, "label_catalog").collect()}
    labels = [r["label"] for r in rows if r["label"] is not None]
    assert got[("label", "non_canonical")] == sum(x not in {f"{k}." for k in known} for x in labels)
    assert got[("conn_id", "duplicate")] == len(rows) - len({r["conn_id"] for r in rows})


def test_one_row_of_each_set_of_copies(spark):
    rows = [(1, "a"), (None, "n"), (1, "a"), (2, None), (None, "n"), (2, None)]
    data = spark.createDataFrame(rows, "id long, v string").repartition(3)
    kept = first_of_copies(data, "id")
    assert {tuple(r) for r in kept.collect()} == set(rows) and kept.count() == 3 and kept.columns == ["id", "v"]


def test_smallest_ids_are_found_before_other_columns_are_read(spark):
    data = spark.createDataFrame([(i * 7 % 50, float(i)) for i in range(50)] + [(None, -1.0)], "id long, v double").repartition(4)
    assert [r.id for r in smallest_ids(data, 4, "id").collect()] == [None, 0, 1, 2]
    assert [r.id for r in smallest_ids(data, 1, "id").collect()] == [None]
    assert smallest_ids(data, 100, "id").count() == 51
    pairs = data.select(F.struct(F.lit("f").alias("name"), F.col("id").cast("int").alias("line")).alias("id"), "v")
    assert [r.id.line for r in smallest_ids(pairs, 3, "id").collect()] == [None, 0, 1]
    assert "isnull" in smallest_ids(data, 4, "id")._jdf.queryExecution().optimizedPlan().toString()
