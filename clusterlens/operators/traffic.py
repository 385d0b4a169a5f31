"""Traffic features of connection records: what else went to the same host or service just before.

All features are counts of recent rows with the same key, where recent means
close on some axis: time, or place in the order of a host's records. A count
up to a row less the count up to the start of its stretch gives them in one pass, however many
rows lie in between. A key that holds much of the table is cut into slices
along the axis, and each slice also gets the few rows before it that its own
rows look back to, so no task ever holds a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.operators.ranking import with_rank

SYN_ERRORS = ["S0", "S1", "S2", "S3"]
REJECTED = ["REJ"]
_SLICE_MICROS = 30_000_000
_SLICE_ROWS = 100_000


def count_recent(rows: DataFrame, key: str, axis: str, reach: int, slice_width: int, counts: dict[str, tuple[Column, list[str]]]) -> DataFrame:
    """Add counts of the rows with the same ``key`` that lie at most ``reach`` before a row on ``axis``, itself included.

    ``axis`` is a whole number; rows at the same place see each other. ``counts`` gives for each new
    column which rows count, and further columns in which they must equal the row. Nulls equal each other.
    """
    own = F.floor(F.col(axis) / slice_width)
    cut = rows.withColumn("_slice", F.explode(F.sequence(own, F.floor((F.col(axis) + reach) / slice_width))))

    def count(which: Column, same: list[str]) -> Column:
        order = Window.partitionBy("_slice", key, *same).orderBy(axis)
        number = F.count(F.when(which, 1))
        return number.over(order.rangeBetween(Window.unboundedPreceding, 0)) - number.over(order.rangeBetween(Window.unboundedPreceding, -reach - 1))

    counted = cut.select("*", *[count(*spec).alias(name) for name, spec in counts.items()])
    return counted.where(F.col("_slice") == own).drop("_slice")


def traffic_features(records: DataFrame, id_col: str, seconds: int = 2, latest: int = 255) -> DataFrame:
    """Counts and rates over the last ``seconds`` and over the ``latest`` records of the same host.

    ``records`` has one row per id, with ``start_ts``, ``dst_host``, ``service`` and ``flag``.
    """
    flag = F.trim("flag")
    rows = records.select(
        id_col, "dst_host", F.lower(F.trim("service")).alias("service"), F.unix_micros("start_ts").alias("at"),
        flag.isin(SYN_ERRORS).alias("syn"), flag.isin(REJECTED).alias("rejected"),
    )
    every = F.lit(True)
    # In the order of hosts and times, a host's latest records are the rows just before.
    ranked = with_rank(rows, [F.col("dst_host"), F.col("at"), F.col(id_col)], "place")
    ranked = count_recent(ranked, "dst_host", "place", latest - 1, _SLICE_ROWS, {
        "last": (every, []), "last_syn": (F.col("syn"), []), "last_rejected": (F.col("rejected"), []), "last_service": (every, ["service"]),
    })
    near = count_recent(ranked.drop("place"), "dst_host", "at", seconds * 1_000_000, _SLICE_MICROS, {
        "host": (every, []), "host_syn": (F.col("syn"), []), "host_rejected": (F.col("rejected"), []), "both": (every, ["service"]),
    })
    near = count_recent(near, "service", "at", seconds * 1_000_000, _SLICE_MICROS, {
        "srv": (every, []), "srv_syn": (F.col("syn"), []), "srv_rejected": (F.col("rejected"), []),
    })
    share = lambda part, whole: F.col(part) / F.col(whole)
    return near.select(
        id_col,
        F.col("host").cast("int").alias("count"),
        F.col("srv").cast("int").alias("srv_count"),
        share("host_syn", "host").alias("serror_rate"),
        share("srv_syn", "srv").alias("srv_serror_rate"),
        share("host_rejected", "host").alias("rerror_rate"),
        share("srv_rejected", "srv").alias("srv_rerror_rate"),
        share("both", "host").alias("same_srv_rate"),
        ((F.col("host") - F.col("both")) / F.col("host")).alias("diff_srv_rate"),
        ((F.col("srv") - F.col("both")) / F.col("srv")).alias("srv_diff_host_rate"),
        F.col("last").cast("int").alias("dst_host_count"),
        F.col("last_service").cast("int").alias("dst_host_srv_count"),
        share("last_service", "last").alias("dst_host_same_srv_rate"),
        share("last_syn", "last").alias("dst_host_serror_rate"),
        share("last_rejected", "last").alias("dst_host_rerror_rate"),
    )
