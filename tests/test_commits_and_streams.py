"""Tables written by whole commits, first arrivals of a stream, and names of landing files."""

from __future__ import annotations

import datetime as dt
import math

from clusterlens.operators.outliers import label_agreement
from clusterlens.plans.landing_jobs import resume_load
from clusterlens.sources.landing import LandingLoader, landing_file_names, read_landing_files
from clusterlens.sources.store import CommittedTable, VersionedTable
from clusterlens.streaming import incoming


def test_replayed_and_half_written_pieces_do_not_count(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "t"))
    assert table.write(spark.range(3), 0)
    assert not table.write(spark.range(3), 0)
    spark.range(100, 105).write.parquet(str(tmp_path / "t/rows/attempt=stopped"))  # its job never committed
    assert table.write(spark.range(3, 5), 1)
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]


def test_newest_committed_version_is_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"))
    assert table.read() is None
    assert table.write(spark.range(3)) == 1
    spark.range(1).write.parquet(str(tmp_path / "v/rows/attempt=stopped"))
    assert table.read().count() == 3
    assert table.write(table.read().where("id > 0")) == 2
    assert sorted(r.id for r in table.read().collect()) == [1, 2]


def test_first_arrivals_keep_every_value(spark, tmp_path):
    at = lambda s: dt.datetime(2026, 3, 2, 1, 0, s, 123456)
    rows = [(1, at(5), 0.5, "late", None), (1, at(1), math.nan, 'a "b"\n\u00e9', 2**60 + 1), (2, at(2), None, None, 0), (2, at(2), None, None, 0)]
    source = spark.createDataFrame(rows, "conn_id long, ingest_ts timestamp, rate double, note string, bytes long")
    source.coalesce(1).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(source.schema).parquet(str(tmp_path / "in"))
    incoming.start_dedup(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out/rows")).orderBy("conn_id").collect()
    assert [repr(tuple(r)) for r in got] == [repr(rows[1]), repr(rows[2])]


def test_first_arrivals_are_found_without_a_function_call_for_each_id(spark, tmp_path):
    at = lambda s: dt.datetime(2026, 3, 2, 1) + dt.timedelta(seconds=s)
    pieces = [[(i % 500 or None, at(i * 7919 % 1500)) for i in range(1500)], [(i, at(5000 + i)) for i in range(400, 600)]]
    for n, rows in enumerate(pieces):
        spark.createDataFrame(rows, "conn_id long, ingest_ts timestamp").repartition(3).write.parquet(str(tmp_path / f"in/{n}"))
        stream = spark.readStream.schema("conn_id long, ingest_ts timestamp").option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
        query = incoming.start_dedup(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
    earliest = {}
    for rows in pieces:
        for key, least in [(k, min(t for i, t in rows if i == k)) for k in {i for i, _ in rows}]:
            earliest.setdefault(key, least)
    got = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out/rows")).collect()]
    assert len(got) == len(earliest) == 600 and dict(got) == earliest
    plan = incoming.first_arrivals(stream)._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "WithState" not in plan


def test_windows_are_emitted_once_when_their_allowance_has_passed(spark, tmp_path):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 2, hour, minute)
    row = lambda start, ingest, flagged=False: ("scored", start, ingest, "h", flagged)
    batches = [
        [row(at(1, 5), at(1, 6)), row(at(1, 50), at(4, 0), True)],  # exactly two hours after its window's end still counts
        [row(at(1, 55), at(4, 1)), row(at(3, 0), at(4, 2))],  # late for its window, and closes it
        [],
        [row(at(9, 0), at(9, 1))],
    ]
    kinds, out = "status string, start_ts timestamp, ingest_ts timestamp, dst_host string, flagged boolean", str(tmp_path)
    emitted = []
    for i, rows in enumerate(batches):
        for _ in range(2):  # every micro-batch is replayed
            incoming.count_alerts(spark.createDataFrame(rows, kinds), out, i)
        emitted.append(sorted((r["window_start"].hour, r["n"], r["flagged"]) for r in incoming.closed_windows(spark, out).collect()))
    assert emitted == [[], [(1, 2, 1)], [(1, 2, 1)], [(1, 2, 1), (3, 1, 0)]]
    final = sorted((r["window_start"].hour, r["n"], r["flagged"], r["late_dropped"]) for r in incoming.window_counts(spark, out).collect())
    assert final == [(1, 2, 1, 1), (3, 1, 0, 0), (9, 1, 0, 0)]


def test_landing_file_names_come_back_as_they_are(spark, tmp_path):
    names = ["a b+x%1.csv", "plain.csv"]
    for name in names:
        (tmp_path / name).write_text("1,2\n")
    assert sorted(r.file_name for r in read_landing_files(spark, str(tmp_path)).collect()) == names
    assert sorted(r.file_name for r in landing_file_names(spark, str(tmp_path)).collect()) == names


def test_resumed_loads_take_few_batches_for_many_files(spark, tmp_path):
    made_up = ",".join(["0"] * 41 + ["normal"])  # a record made up for this test
    (tmp_path / "in").mkdir()
    names = [f"f{i:02d}.csv" for i in range(14)]
    for name in names:
        (tmp_path / "in" / name).write_text(made_up + "\nbroken\n")
    arrived = [(name, "s", dt.datetime(2026, 3, 1) - dt.timedelta(hours=i), 2) for i, name in enumerate(names[1:])]
    spark.createDataFrame(arrived, "file_name string, sensor string, arrived_ts timestamp, declared_lines int").write.parquet(str(tmp_path / "landing_files.parquet"))
    LandingLoader(spark, str(tmp_path / "out")).load(str(tmp_path / "in"), names[-1:])
    table = resume_load(spark, str(tmp_path), str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted((r.file_name, r.line_no) for r in table.collect()) == [(name, 1) for name in names]
    ledger = LandingLoader(spark, str(tmp_path / "out")).loaded_files()
    assert sorted(r["count"] for r in ledger.groupBy("batch").count().collect()) == [1, 1, 4, 8]


def test_several_tasks_number_the_lines_of_one_file(spark, tmp_path):
    texts = {
        "large.csv": "".join(f"{i},é{'x' * (i * 37 % 200)}" + ["\n", "\r\n", "\n\n"][i % 3] for i in range(3000)),
        "end.csv": "a\nb", "blank.csv": "\n", "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert spark.read.text(str(tmp_path / "large.csv")).rdd.getNumPartitions() > 5
        got = sorted(map(tuple, read_landing_files(spark, str(tmp_path)).collect()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == sorted((name, i + 1, line) for name, text in texts.items() if text for i, line in enumerate(text.removesuffix("\n").split("\n")))


def test_label_agreement(spark):
    judged = spark.createDataFrame([(0, "normal"), (0, "smurf"), (0, "normal"), (1, "smurf")], "cluster int, label string")
    main = spark.createDataFrame([(0, "normal"), (2, "smurf")], "cluster int, main_label string")
    got = {tuple(r) for r in label_agreement(judged, main).collect()}
    assert got == {(0, "normal", 3, 2, 2 / 3), (1, None, 1, 0, 0.0), (None, None, 4, 2, 0.5)}
    assert [tuple(r) for r in label_agreement(judged.limit(0), main).collect()] == [(None, None, 0, 0, None)]
