"""Summaries of numeric columns per day that can be stored and combined later.

A summary holds exact counts, moments and limits, and some of the day's values
with their exact places, so close together that fewer than ``PRECISION`` of the
values lie between two of them. Places add up over days, so a quantile of
several days is off by at most that share of all their values. A summary depends on the day's
values alone, not on how they were spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.operators.ranking import with_running_total
from clusterlens.storage import materialize

PRECISION = 0.005
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise_days(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``day`` and feature: ``n, nulls, nans, mean, squares, min, max`` and ``points``.

    ``squares`` is the sum of squared deviations from the mean. ``points`` lists values in ascending order, each with the
    number of values up to it. A day without usable values of a feature has ``n`` 0 and no points.
    """
    each = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    long = records.select("day", F.inline(each))
    counted = materialize(long.groupBy("day", "feature", "value").agg(F.count("*").alias("times")), "daily_values")
    keys = ["day", "feature"]
    good = counted.where(F.col("value").isNotNull() & ~F.isnan("value"))
    sizes = good.groupBy(*keys).agg(F.sum("times").alias("n"), (F.sum(F.col("value") * F.col("times")) / F.sum("times")).alias("mean"))
    sizes = F.broadcast(materialize(sizes, "daily_means"))  # one row per day and feature

    placed = with_running_total(good, [F.col(c) for c in (*keys, "value")], "times")
    starts = F.broadcast(placed.groupBy(*keys).agg(F.min("before").alias("start")))
    placed = placed.join(starts, keys).join(sizes, keys)
    upto = F.col("before") - F.col("start") + F.col("times")
    step = F.greatest(F.lit(1), F.floor(F.col("n") * PRECISION))
    chosen = (F.floor(upto / step) > F.floor((upto - F.col("times")) / step)) | (upto == F.col("n"))
    points = placed.groupBy(*keys).agg(
        F.sum(F.col("times") * F.pow(F.col("value") - F.col("mean"), 2)).alias("squares"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.sort_array(F.collect_list(F.when(chosen, F.struct("value", upto.alias("upto"))))).alias("points"),
    )
    missing = lambda which: F.coalesce(F.sum(F.when(which, F.col("times"))), F.lit(0))
    gaps = counted.groupBy(*keys).agg(missing(F.col("value").isNull()).alias("nulls"), missing(F.isnan("value")).alias("nans"))
    joined = gaps.join(sizes, keys, "left").join(points, keys, "left")
    return joined.select(*keys, F.coalesce("n", F.lit(0)).alias("n"), "nulls", "nans", "mean", "squares", "min", "max", "points")


def combine_days(summaries: DataFrame, days: int) -> DataFrame:
    """For every summarised day, each feature over the ``days`` calendar days that end with it.

    Quartiles are values of the period whose place is right within twice ``PRECISION`` of their number.
    """
    period = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("period")
    spread = summaries.select(period, "*").join(F.broadcast(summaries.select(F.col("day").alias("period")).distinct()), "period", "left_semi")
    keys = ["period", "feature"]
    whole = Window.partitionBy(*keys)  # one row for each of the days
    mean = F.sum(F.col("n") * F.col("mean")).over(whole) / F.nullif(F.sum("n").over(whole), F.lit(0))
    apart = F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("all_mean"), 2)
    figures = spread.withColumn("all_mean", mean).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("nulls").alias("nulls"), F.sum("nans").alias("nans"), F.first("all_mean").alias("mean"),
        F.when(F.sum("n") > 1, F.sqrt(F.sum(apart) / (F.sum("n") - 1))).alias("stddev"), F.min("min").alias("min"), F.max("max").alias("max"),
    )
    own = F.transform("points", lambda p, i: F.struct(p["value"].alias("value"), (p["upto"] - F.when(i > 0, F.get("points", i - 1)["upto"]).otherwise(0)).alias("weight")))
    marks = spread.select(*keys, F.inline(own))
    upto = F.sum("weight").over(Window.partitionBy(*keys).orderBy("value").rangeBetween(Window.unboundedPreceding, 0))
    marks = marks.select(*keys, "value", upto.alias("upto"), (F.sum("weight").over(whole) - 1).alias("last"))
    quartiles = marks.groupBy(*keys).agg(*[F.min(F.when(F.col("upto") > p * F.col("last"), F.col("value"))).alias(q) for q, p in QUARTILES.items()])
    return figures.join(quartiles, keys, "left").select(F.col("period").alias("day"), "feature", "n", "nulls", "nans", "mean", "stddev", "min", *QUARTILES, "max")
