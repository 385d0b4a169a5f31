"""Durable scratch storage for intermediate tables.

Iterative jobs (k-means rounds, sweeps) read the same prepared table many
times. Instead of caching it in executor memory, which is lost with the
executor, it is written once as Parquet under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and read back. That cuts the
lineage, so a lost executor costs one re-read of a file, never a replay of
the scan, dedup shuffle and feature projection.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders that materialize wrote since the innermost settle began.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from the running SparkContext first, then from the session setting
    ``spark.checkpoint.dir``. Raises when neither is set: intermediate tables
    must live in storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one table."""
    return f"{checkpoint_root(spark)}/clusterlens-{uuid.uuid4().hex}/{name}"


def materialize(df: DataFrame, name: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh scratch folder as Parquet and read it back.

    ``partitions`` repartitions round-robin before writing, which spreads a
    CPU-heavy table over enough tasks when the upstream stage produced few
    partitions.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    return spark.read.parquet(path)


def settle(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the table that ``build()`` returns, then delete the scratch tables that it wrote on the way.

    For steps whose result is much smaller than what leads to it. Nothing else
    may still read those tables.
    """
    outer = _WRITTEN.get()
    mark = _WRITTEN.set([])
    try:
        result = materialize(build(), name)
        *spent, kept = _WRITTEN.get()
    finally:
        _WRITTEN.reset(mark)
    spark = result.sparkSession
    for path in spent:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    if outer is not None:
        outer.append(kept)
    return result


def partitions_for(df: DataFrame, rows_per_partition: int = 100_000) -> int:
    """Partitions for an iteratively re-read table derived from ``df``.

    About ``rows_per_partition`` rows per task, however many rows there are,
    and a multiple of the number of cores, so that no pass ends with a few tasks
    for which most cores wait. The row count of a plain Parquet scan comes from file metadata.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = 8
    return cores * max(1, -(-df.count() // (rows_per_partition * cores)))


def spread(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """``df`` over enough partitions that none has many more than ``rows_per_partition`` rows.

    For steps that hold a whole partition. Compressed files say little about the size of
    their rows in memory, so a scan may put millions of rows into one task.
    """
    needed = df.count() // rows_per_partition
    return df.repartition(needed) if needed > df.rdd.getNumPartitions() else df


def even_out(df: DataFrame) -> DataFrame:
    """``df`` over a multiple of as many partitions as there are cores, for tables that many passes read.

    Otherwise most cores wait in each pass for the few tasks that did not fit into its first round.
    """
    cores, n = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    return df if n < cores or n % cores == 0 or n > 10 * cores else df.repartition(cores * -(-n // cores))
