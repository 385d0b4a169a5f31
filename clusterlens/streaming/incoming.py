"""Streaming jobs over incoming connection records.

* :func:`first_arrivals` passes each ``conn_id`` on once, at its first
  arrival, keeping one flag per seen id in Spark's state store (so the
  state survives restarts with the checkpoint and is spread over tasks).
* :func:`start_scoring` scores first arrivals with a saved detector and
  writes scores, alerts (flagged rows) and unscorable rows per micro-batch.
* :func:`start_alert_counts` counts scored and flagged rows per destination
  host and hour of start time, with a lateness allowance.

First arrivals go to Spark's file sink, which commits each micro-batch
exactly once through its metadata log. ``foreachBatch`` writers commit each
micro-batch under its batch id, so a batch replayed after a failure counts once,
and :func:`read_batches` never sees half-written rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterlens import schema
from clusterlens.plans.detector import SCORED, Detector
from clusterlens.sources.store import CommittedTable

# Rows that a task gathers before it drops their later copies.
_WAITING_ROWS = 50_000


def _earliest_of_each(id_col: str, ts_col: str):
    """Task function: the copy with the least time for each id of the task's rows."""

    def least(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        ids = rows.column(id_col).combine_chunks().dictionary_encode(null_encoding="encode").indices
        order = pc.sort_indices(pa.table({"id": ids, "at": rows.column(ts_col)}), [("id", "ascending"), ("at", "ascending")])
        ids = ids.take(order).to_numpy()
        first = np.append(True, ids[1:] != ids[:-1])
        return rows.take(order.filter(pa.array(first))).combine_chunks().to_batches()[0]

    def run(batches):
        held, waiting = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                waiting += batch.num_rows
                if waiting > max(_WAITING_ROWS, held[0].num_rows):
                    held, waiting = [least(held)], 0
        if held:
            yield least(held)

    return run


def first_arrivals(stream: DataFrame, id_col: str = schema.ID, ts_col: str = "ingest_ts") -> DataFrame:
    """Each id once: the copy with the least ingest time among its first micro-batch's rows.

    Read in ingest order, an id's first micro-batch holds its earliest
    arrival. Ids seen before (state exists) are dropped for good. A task holds the
    different ids of its part of a micro-batch.
    """
    earliest = stream.repartition(id_col).mapInArrow(_earliest_of_each(id_col, ts_col), stream.schema)
    return earliest.dropDuplicates([id_col])


def append_batch(batch: DataFrame, location: str, batch_id: int) -> None:
    """Add one micro-batch's rows; a batch that is replayed after it was committed adds nothing."""
    CommittedTable(batch.sparkSession, location).write(batch, int(batch_id))


def read_batches(spark, location: str) -> DataFrame:
    """The rows of all micro-batches that :func:`append_batch` committed."""
    return CommittedTable(spark, location).read()


def start_dedup(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write first arrivals to ``out_dir/rows`` through the exactly-once file sink."""
    return (
        first_arrivals(stream)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_scoring(stream: DataFrame, detector: Detector, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score first arrivals with a loaded detector; write scores, alerts and unscorable rows."""
    scored = detector.score(first_arrivals(stream), keep=("dst_host", "start_ts", "ingest_ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(batch, f"{out_dir}/scores", batch_id)
            append_batch(batch.where(F.col("flagged")), f"{out_dir}/alerts", batch_id)
            append_batch(batch.where(F.col("status") != SCORED), f"{out_dir}/unscorable", batch_id)
        finally:
            batch.unpersist()

    return (
        scored.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def alert_partials(scored: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """Per (hour window of start_ts, dst_host): counted rows, flagged rows and rows too late to count.

    A row counts in its window when its first ingest time is at most
    ``allowance_hours`` after the window's end; otherwise it is late.
    """
    w = F.window("start_ts", "1 hour")
    rows = scored.where(F.col("status") == SCORED).select(
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        "dst_host",
        "flagged",
        "ingest_ts",
    )
    late = F.col("ingest_ts") > F.col("window_end") + F.expr(f"INTERVAL {int(allowance_hours)} HOURS")
    return rows.groupBy("window_start", "window_end", "dst_host").agg(
        F.count_if(~late).alias("n"),
        F.count_if(~late & F.col("flagged")).alias("flagged"),
        F.count_if(late).alias("late_dropped"),
        F.max("ingest_ts").alias("newest"),
    )


def count_alerts(scored: DataFrame, out_dir: str, batch_id: int, allowance_hours: int = 2) -> None:
    """Add one micro-batch to the window counts, then emit the windows that it closes.

    A window closes once a row arrives more than ``allowance_hours`` after its end. Its
    ``n`` and ``flagged`` are then written to ``closed``, once, also if the
    micro-batch is replayed. Rows that come later count as late only.
    """
    spark = scored.sparkSession
    append_batch(alert_partials(scored, allowance_hours).withColumn("batch", F.lit(batch_id)), f"{out_dir}/partials", batch_id)
    parts = read_batches(spark, f"{out_dir}/partials").where(F.col("batch") <= batch_id)
    newest = F.unix_micros("newest")
    before, now = parts.agg(F.max(F.when(F.col("batch") < batch_id, newest)), F.max(newest)).first()
    closes = F.unix_micros("window_end") + allowance_hours * 3_600_000_000
    closing = (closes < F.lit(now)) & (F.lit(before is None) | (closes >= F.lit(before)))
    counts = parts.where(closing).groupBy("window_start", "dst_host").agg(F.sum("n").alias("n"), F.sum("flagged").alias("flagged"))
    append_batch(counts.where("n > 0"), f"{out_dir}/closed", batch_id)


def start_alert_counts(stream: DataFrame, detector: Detector, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count scored rows per window and host; closed windows go to ``out_dir/closed``, see :func:`count_alerts`."""
    scored = detector.score(first_arrivals(stream), keep=("dst_host", "start_ts", "ingest_ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            count_alerts(batch, out_dir, batch_id)
        finally:
            batch.unpersist()

    return (
        scored.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def closed_windows(spark, out_dir: str) -> DataFrame:
    """``window_start, dst_host, n, flagged`` of every window emitted so far."""
    return read_batches(spark, f"{out_dir}/closed")


def window_counts(spark, out_dir: str) -> DataFrame:
    """Counts of all windows, open ones included, with the rows that came too late for theirs."""
    closed = closed_windows(spark, out_dir).withColumn("closed", F.lit(True))
    parts = read_batches(spark, f"{out_dir}/partials")
    sums = parts.groupBy("window_start", "dst_host").agg(*[F.sum(c).alias(c) for c in ("n", "flagged", "late_dropped")])
    both = sums.alias("s").join(closed.alias("c"), ["window_start", "dst_host"], "left")
    final = [F.when(F.col("closed"), F.col(f"c.{x}")).otherwise(F.col(f"s.{x}")).alias(x) for x in ("n", "flagged")]
    return both.select("window_start", "dst_host", *final, "late_dropped")
