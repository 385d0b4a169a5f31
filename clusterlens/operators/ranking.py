"""Exact global ranks and running totals without passing all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.storage import materialize

_POSITION_BITS = 33  # monotonically_increasing_id: partition above, row below


def _in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows sorted over all partitions and written once, with their partition ``_part`` and ``_place``."""
    shuffles = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(shuffles, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    return materialize(placed, "ranked").withColumn("_part", F.shiftright("_place", _POSITION_BITS))


def _with_offsets(written: DataFrame, size: Column) -> DataFrame:
    """Add ``_before``: the sum of ``size`` over all earlier partitions."""
    sizes = written.groupBy("_part").agg(size.alias("_size"))  # one row per partition
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return written.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the row's place from 0 when ordered by ``order``.

    Rows are range-partitioned, sorted and written once with their partition
    and place in it, so ranks and partition offsets always come from the same
    partitioning. Ranks are 0..n-1 without gaps; give enough order columns to
    break ties if the ranks must not depend on the run.
    """
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return _with_offsets(_in_order(df, order), F.count("*")).withColumn(name, rank).drop("_part", "_place", "_before")


def with_running_total(df: DataFrame, order: list[Column], amount: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of the whole numbers ``amount`` over all rows that come earlier by ``order``."""
    inside = F.sum(amount).over(Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1))
    total = F.col("_before") + F.coalesce(inside, F.lit(0))
    return _with_offsets(_in_order(df, order), F.sum(amount)).withColumn(name, total).drop("_part", "_place", "_before")


def first_of_copies(df: DataFrame, id_col: str) -> DataFrame:
    """One row for each id, for tables whose rows of equal ids are copies.

    Rows are sorted by id alone. ``dropDuplicates`` would also pass every column through two
    aggregates, which takes longer for wide rows.
    """
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    return df.withColumn("_copy", place).where(F.col("_copy") == 1).drop("_copy")
