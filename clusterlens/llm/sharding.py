"""Shards along a Hilbert curve, so that readers can skip files by several columns.

Each metadata column is quantised into equally filled levels; the levels are
coordinates of a cell, and documents are ordered by the cell's place on a
Hilbert curve. Neighbours on the curve are neighbours in every column, so a run
of documents, cut out as one shard, covers a narrow range of each. Shards have
equal numbers of rows, at most one apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from clusterlens.storage import materialize


def hilbert_index(axes: list[Column], bits: int) -> Column:
    """Place of a cell on the Hilbert curve through a cube of 2**bits cells a side.

    The coordinates are rotated level by level, then Gray-decoded, then their
    bits are interleaved.
    """
    n = len(axes)
    turns = [(1 << level, axis) for level in range(bits - 1, 0, -1) for axis in range(n)]
    steps = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for q, i in turns])
    cell = F.array(*[a.cast("int") for a in axes])

    def turn(at: Column, step: Column) -> Column:
        low = step["q"] - 1
        other = F.element_at(at, step["i"] + 1)
        swap = F.element_at(at, 1).bitwiseXOR(other).bitwiseAND(low)
        flips = other.bitwiseAND(step["q"]) != 0
        return F.transform(
            at,
            lambda x, j: F.when(flips, F.when(j == 0, x.bitwiseXOR(low)).otherwise(x))
            .when((j == 0) | (j == step["i"]), x.bitwiseXOR(swap)).otherwise(x),
        )

    places = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])
    levels = F.array(*[F.lit(1 << level) for level in range(bits - 1, -1, -1)])

    def index(turned: Column) -> Column:
        # Gray code: every coordinate takes in all coordinates before it.
        grey = F.transform(turned, lambda _, j: F.aggregate(F.slice(turned, 1, j + 1), F.lit(0), lambda a, x: a.bitwiseXOR(x)))
        return _with(grey, interleave)

    def interleave(grey: Column) -> Column:
        flip = F.aggregate(levels, F.lit(0), lambda t, q: F.when(F.element_at(grey, n).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        bit = lambda f, p: F.when(F.element_at(grey, p["i"] + 1).bitwiseXOR(f).bitwiseAND(p["q"]) != 0, 1).otherwise(0)
        return _with(flip, lambda f: F.aggregate(places, F.lit(0).cast("long"), lambda acc, p: acc * 2 + bit(f, p)))

    return _with(F.aggregate(steps, cell, turn) if turns else cell, index)


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once per row however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _string_cuts(docs: DataFrame, name: str, levels: int, rows: int) -> list[str | None]:
    """The strings at which equal shares of the rows end, in order of whole values; null comes first.

    Only distinct values are ordered, so a common one is no more work than a rare one.
    """
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(docs.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n")), "value_counts")
    placed = materialize(counts.repartitionByRange(shuffles, "value").withColumn("part", F.spark_partition_id()), "ordered_values")
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per partition
    offsets = placed.groupBy("part").agg(F.sum("n").alias("size")).select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    summed = placed.withColumn("within", within).join(F.broadcast(offsets), "part").withColumn("stop", F.col("before") + F.col("within"))
    return [r["value"] for r in summed.where(f"stop * {levels} div {rows} > (stop - n) * {levels} div {rows}").select("value").collect()]


def _string_level(value: Column, cuts: list[str | None]) -> Column:
    """How many of the cuts come before the value."""
    known = F.array(*[F.lit(c) for c in cuts if c is not None]).cast("array<string>")
    return F.size(F.filter(known, lambda c: c < value)) + F.when(value.isNotNull(), int(None in cuts)).otherwise(0)


def _runs(cells: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """Runs of the curve that one task can sort: ``curve, parts`` per cell, and ``curve, part, before`` per run.

    ``cells`` holds ``curve`` and ``spread``, a hash of the row; a full cell is split by it. There are at most 2**17
    runs more than cells, whatever the number of rows, so both tables may be broadcast.
    """
    room = max(5_000, total >> 17)
    split = materialize(cells.groupBy("curve").agg(F.ceil(F.count("*") / room).alias("parts")), "curve_cells")
    sizes = cells.join(F.broadcast(split), "curve").groupBy("curve", F.pmod("spread", "parts").alias("part")).agg(F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1))
    return split, materialize(sizes.select("curve", "part", F.coalesce(earlier, F.lit(0)).alias("before")), "curve_runs")


def assign_shards(docs: DataFrame, shards: int, dims: list[str], bits: int = 5, ties: list[str] | None = None) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 in each shard) to the rows.

    ``dims`` are the columns that readers filter by, numbers or strings; ``ties``
    tell the rows of one cell apart (default: all other columns that can be hashed).
    Nulls form the lowest level. Fewer rows than shards leave some shards empty;
    an empty table gives an empty result. Repeated rows get slots of their own.
    Columns that are already named ``curve``, ``shard`` or ``slot`` are replaced; others may have any names.

    Places are found on hashes alone. Whole rows are shuffled once, into the order of
    their places, so a file written from the result holds few shards.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("curve", "shard", "slot")]
    numbers = [d for d in dims if not isinstance(docs.schema[d].dataType, StringType)]
    whole = lambda d: F.coalesce(F.col(d).cast("long"), F.lit(-1))
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    total, *cuts = docs.agg(F.count("*"), *[F.percentile_approx(whole(d), shares) for d in numbers]).first()
    if not total:
        zero = F.lit(0).cast("long")
        return docs.select(*kept, zero.alias("curve"), F.lit(0).alias("shard"), zero.alias("slot"))
    found = dict(zip(numbers, cuts))
    number = lambda d: F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(found[d]))]), lambda c: c < whole(d)))
    levels = [number(d) if d in found else _string_level(F.col(d), _string_cuts(docs, d, 1 << bits, total)) for d in dims]
    others = ties or [c for c in kept if c not in dims and not isinstance(docs.schema[c].dataType, (MapType, VariantType))]
    placed = docs.select(F.struct(*kept).alias("row"), hilbert_index(levels, bits).alias("curve"), F.xxhash64(*others).alias("spread"))
    split, runs = _runs(materialize(placed.select("curve", "spread"), "curve_places"), total)
    run = placed.join(F.broadcast(split), "curve").withColumn("part", F.pmod("spread", "parts")).join(F.broadcast(runs), ["curve", "part"])
    order = Window.partitionBy("before").orderBy("spread", *[F.col("row").getField(c) for c in others if ties])
    dealt = run.select("row", "curve", "spread", "before").repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "before")
    ranked = dealt.withColumn("place", F.col("before") + F.row_number().over(order) - 1)
    shard = F.expr(f"cast(place * {shards} div {total} as int)")
    first = F.expr(f"(cast(shard as long) * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select("row.*", "curve", "shard", (F.col("place") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, dims: list[str], bits: int = 5, files_per_shard: int = 1) -> None:
    """Write the documents, all columns kept, as one folder per shard in slot order."""
    placed = assign_shards(docs, shards, dims, bits, ties=dims)
    part = F.expr(f"slot div greatest(1, {placed.count()} div {shards * files_per_shard} + 1)")
    placed.repartition(shards * files_per_shard, "shard", part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
