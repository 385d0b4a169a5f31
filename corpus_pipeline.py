"""Prepare a training corpus from a table of documents.

The stages drop poor documents, keep one of each group of near copies, drop
what shares passages with benchmarks, mix the sources to their target weights
and lay the result out in shards. Each stage's result is written before the
next one reads it, so a failure never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterlens.llm import contamination, mixing, near_copies, quality, sharding
from clusterlens.storage import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects; it learns from the folder's ``labels``."""
    return quality.keep_good(docs, _table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with the folder's ``benchmark``."""
    return contamination.drop_contaminated(docs, _table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents less or more often until every source has its share of words."""
    return mixing.mix(docs)


def lay_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``shard`` and its place ``slot`` in it, sorted for file skipping."""
    return sharding.assign_shards(docs, 24, ["lang", "source", "n_chars"], ties=["doc_id"])


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmarks),
    ("source mix", mix_sources),
    ("shards", lay_out),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
