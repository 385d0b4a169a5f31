"""Analysts' verdicts: validation, latest decision per connection, merge into a labelled store.

A verdict is valid when its text, trimmed and lower-cased, is a label of
the catalog. The current verdict of a connection is its valid verdict with
the latest decision time, ties to the larger verdict id. Merging is a
keyed upsert: store rows take the verdict's label, connections known only
from incoming records are inserted, and verdicts naming no known
connection change nothing and are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.functions.text import normalize_label


def _catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("label").alias("__label"), F.col("is_attack"))


def valid_verdicts(verdicts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Verdicts whose text names a catalog label, with that ``label`` and ``is_attack``."""
    cat = _catalog(catalog)
    cleaned = verdicts.withColumn("__v", F.lower(F.trim(F.col("verdict"))))
    return cleaned.join(cat, cleaned["__v"] == cat["__label"]).drop("__v").withColumnRenamed("__label", "label")


def latest(valid: DataFrame) -> DataFrame:
    """One row per connection: its latest valid verdict and the number of valid verdicts.

    A grouped ``max_by`` over ``(decided_ts, verdict_id)`` merges partial
    results on the map side; a connection with many revisions never needs
    its verdicts in one place.
    """
    order = F.struct("decided_ts", "verdict_id")
    picked = valid.groupBy(schema.ID).agg(
        F.max_by(F.struct("verdict_id", "label", "is_attack", "decided_ts"), order).alias("v"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return picked.select(
        schema.ID,
        F.col("v.verdict_id").alias("verdict_id"),
        F.col("v.label").alias("label"),
        F.col("v.is_attack").alias("is_attack"),
        F.col("v.decided_ts").alias("decided_ts"),
        F.col("revisions").cast("long").alias("revisions"),
    )


def known_ids(*tables: DataFrame) -> DataFrame:
    """Distinct connection ids found in any of the tables."""
    ids = None
    for t in tables:
        part = t.select(schema.ID)
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def orphans(verdicts: DataFrame, ids: DataFrame) -> DataFrame:
    """Verdicts (valid or not) naming a connection that is in none of the known tables."""
    return verdicts.join(ids, schema.ID, "left_anti")


def archive_store(connections: DataFrame) -> DataFrame:
    """The labelled store built from the archive: one row per record, label normalised."""
    return connections.select(schema.ID, "label").dropDuplicates([schema.ID]).select(
        schema.ID,
        F.lit("archive").alias("origin"),
        normalize_label("label").alias("label"),
        F.lit("archive").alias("label_source"),
        F.lit(None).cast("long").alias("verdict_id"),
    )


def merge(store: DataFrame, current: DataFrame, incoming_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert current verdicts into the store.

    ``current`` is one verdict per connection (``conn_id, verdict_id, label``).
    Returns ``(new_store, set_aside)``: store rows with a verdict take its
    label and id; verdicts for connections seen only in incoming records are
    inserted with origin 'incoming'; the rest are set aside. Applying the
    same verdicts twice gives the same store.
    """
    v = current.select(
        schema.ID, F.col("verdict_id").alias("__vid"), F.col("label").alias("__vlabel")
    )
    joined = store.join(v, schema.ID, "full_outer")
    in_store = F.col("origin").isNotNull()
    has_verdict = F.col("__vid").isNotNull()
    updated = joined.where(in_store).select(
        schema.ID,
        "origin",
        F.when(has_verdict, F.col("__vlabel")).otherwise(F.col("label")).alias("label"),
        F.when(has_verdict, F.lit("verdict")).otherwise(F.col("label_source")).alias("label_source"),
        F.when(has_verdict, F.col("__vid")).otherwise(F.col("verdict_id")).alias("verdict_id"),
    )
    newcomers = joined.where(~in_store).select(schema.ID, "__vid", "__vlabel")
    inserted = newcomers.join(incoming_ids, schema.ID, "left_semi").select(
        schema.ID,
        F.lit("incoming").alias("origin"),
        F.col("__vlabel").alias("label"),
        F.lit("verdict").alias("label_source"),
        F.col("__vid").alias("verdict_id"),
    )
    aside = newcomers.join(incoming_ids, schema.ID, "left_anti").select(
        schema.ID, F.col("__vid").alias("verdict_id"), F.col("__vlabel").alias("label")
    )
    return updated.unionByName(inserted), aside


def sensor_load(verdicts: DataFrame, current: DataFrame, sensors: DataFrame) -> DataFrame:
    """Analysts' work per capturing sensor, and what the judged connections turned out to be.

    ``verdicts`` counts as work whether valid or not; ``current`` holds the latest
    valid verdict per connection. A connection counts fully for each sensor that
    saw it. Judged connections that no sensor names have a null sensor.
    """
    seen = sensors.select("conn_id", "sensor").distinct()
    captured = seen.groupBy("sensor").agg(F.count("*").alias("captured"))
    work = verdicts.groupBy("conn_id").agg(F.count("*").alias("verdicts")).join(current.select("conn_id", "is_attack"), "conn_id", "left")
    judged = work.join(seen, "conn_id", "left").groupBy("sensor").agg(
        F.sum("verdicts").alias("verdicts"), F.count("*").alias("judged"),
        F.count_if("is_attack").alias("attacks"), F.count_if(~F.col("is_attack")).alias("harmless"),
    )
    people = verdicts.select("conn_id", "analyst").distinct().join(seen, "conn_id", "left").groupBy("sensor").agg(F.count_distinct("analyst").alias("analysts"))
    names = ["captured", "verdicts", "judged", "analysts", "attacks", "harmless"]
    parts = captured.unionByName(judged, allowMissingColumns=True).unionByName(people, allowMissingColumns=True)
    summed = parts.groupBy("sensor").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    load = F.when(F.col("sensor").isNotNull(), F.try_divide(F.col("verdicts").cast("double"), F.col("captured").cast("double")))
    return summed.withColumn("load", load)
