from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from clusterlens.llm.sharding import assign_shards, hilbert_index, write_shards


def test_curve_visits_every_cell_by_single_steps(spark):
    for dims, bits in ((2, 3), (3, 2), (4, 1), (1, 3)):
        cells = spark.createDataFrame(list(product(range(1 << bits), repeat=dims)), [f"x{i}" for i in range(dims)])
        rows = cells.withColumn("at", hilbert_index([F.col(f"x{i}") for i in range(dims)], bits)).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(1 << bits * dims))
        for a, b in zip(rows, rows[1:]):
            assert sum(abs(x - y) for x, y in zip(a[:-1], b[:-1])) == 1


def test_shards_are_even_and_gapless(spark):
    rows = [(i if i % 7 else None, f"s{i % 5}" if i % 3 else None, i * i % 101, "x") for i in range(1000)] + [(1, "s1", 5, "y")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, slot_name string")
    got = assign_shards(docs, 24, ["source", "size"])
    counts = {}
    for r in got.collect():
        counts.setdefault(r["shard"], []).append(r["slot"])
    assert len(counts) == 24 and all(sorted(v) == list(range(len(v))) for v in counts.values())
    assert max(map(len, counts.values())) - min(map(len, counts.values())) <= 1
    assert sorted(map(str, got.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert assign_shards(docs.limit(0), 24, ["source"]).count() == 0
    assert sorted(r["shard"] for r in assign_shards(docs.limit(3), 24, ["source"]).collect()) == [0, 8, 16]


def test_long_strings_with_the_same_start_are_kept_apart(spark):
    docs = spark.createDataFrame([(i, f"common_crawl_{2020 + i % 4}" if i % 5 else None) for i in range(1000)], "doc_id long, source string")
    got = assign_shards(docs, 5, ["source"]).groupBy("shard").agg(F.collect_set("source").alias("sources"), F.count("*").alias("n")).orderBy("shard").collect()
    assert [(r["sources"], r["n"]) for r in got] == [([], 200), *[([f"common_crawl_{y}"], 200) for y in range(2020, 2024)]]


def test_shards_are_narrow_and_written_whole(table, tmp_path):
    docs = table("documents")
    placed = assign_shards(docs, 8, ["source", "n_chars"], ties=["doc_id"])
    spread = placed.groupBy("shard").agg(F.countDistinct("source").alias("n")).agg(F.avg("n")).first()[0]
    assert spread < docs.select("source").distinct().count() / 1.5
    write_shards(docs, str(tmp_path / "out"), 8, ["source", "n_chars"])
    back = docs.sparkSession.read.parquet(str(tmp_path / "out"))
    assert sorted(r.doc_id for r in back.select("doc_id").collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())
