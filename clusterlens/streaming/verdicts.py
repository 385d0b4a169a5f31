"""Apply analysts' verdicts to the labelled store as they arrive.

Each micro-batch's valid verdicts are reduced to the latest per connection
and upserted into the versioned store; a verdict older than the one already
applied (by decision time, then verdict id) never overrides it, so arrival
order and replays do not matter. Verdicts naming no known connection are
set aside per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterlens import schema
from clusterlens.operators import verdicts as ops
from clusterlens.sources.store import VersionedTable
from clusterlens.streaming.incoming import append_batch


def merge_newer(store: DataFrame, current: DataFrame, incoming_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert verdicts that are newer than the applied ones.

    ``store`` carries ``decided_ts`` of the applied verdict (null for archive
    labels); ``current`` is one verdict per connection.
    """
    v = current.select(
        schema.ID,
        F.col("verdict_id").alias("__vid"),
        F.col("label").alias("__vlabel"),
        F.col("decided_ts").alias("__vts"),
    )
    joined = store.join(v, schema.ID, "full_outer")
    in_store = F.col("origin").isNotNull()
    newer = F.col("__vid").isNotNull() & (
        F.col("verdict_id").isNull()
        | (F.col("__vts") > F.col("decided_ts"))
        | ((F.col("__vts") == F.col("decided_ts")) & (F.col("__vid") > F.col("verdict_id")))
    )
    kept = joined.where(in_store).select(
        schema.ID,
        "origin",
        F.when(newer, F.col("__vlabel")).otherwise(F.col("label")).alias("label"),
        F.when(newer, F.lit("verdict")).otherwise(F.col("label_source")).alias("label_source"),
        F.when(newer, F.col("__vid")).otherwise(F.col("verdict_id")).alias("verdict_id"),
        F.when(newer, F.col("__vts")).otherwise(F.col("decided_ts")).alias("decided_ts"),
    )
    fresh = joined.where(~in_store)
    inserted = fresh.join(incoming_ids, schema.ID, "left_semi").select(
        schema.ID,
        F.lit("incoming").alias("origin"),
        F.col("__vlabel").alias("label"),
        F.lit("verdict").alias("label_source"),
        F.col("__vid").alias("verdict_id"),
        F.col("__vts").alias("decided_ts"),
    )
    aside = fresh.join(incoming_ids, schema.ID, "left_anti").select(
        schema.ID, F.col("__vid").alias("verdict_id"), F.col("__vlabel").alias("label")
    )
    return kept.unionByName(inserted), aside


def start_verdict_merge(
    stream: DataFrame,
    catalog: DataFrame,
    archive: DataFrame,
    incoming_ids: DataFrame,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of verdicts into the store under ``location``."""
    table = VersionedTable(archive.sparkSession, f"{location}/store")
    if table.read() is None:
        table.write(ops.archive_store(archive).withColumn("decided_ts", F.lit(None).cast("timestamp")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = ops.latest(ops.valid_verdicts(batch, catalog))
        merged, aside = merge_newer(table.read(), current, incoming_ids)
        table.write(merged)
        append_batch(aside, f"{location}/set_aside", batch_id)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_store(spark, location: str) -> DataFrame:
    """The labelled store as of the last applied micro-batch."""
    return VersionedTable(spark, f"{location}/store").read().select(
        schema.ID, "origin", "label", "label_source", "verdict_id"
    )
