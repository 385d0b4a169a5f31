"""Outlier analysis on clustered rows.

A row's score is its Euclidean distance to the centre of its cluster. A
threshold is a high quantile of the scores (exact by default, approximate
for very large tables), and a row is flagged when its score is strictly
above it. Labels are only used afterwards, to judge the flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.operators.quantiles import approx_quantile, exact_quantile
from clusterlens.operators.ranking import with_running_total


def with_scores(assigned: DataFrame) -> DataFrame:
    """Add ``score = sqrt(sq_distance)``."""
    return assigned.withColumn("score", F.sqrt(F.col("sq_distance")))


def with_cluster_size(scored: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Add ``cluster_size``: rows in the row's cluster.

    The sizes are a grouped count (one row per cluster, bounded by k), so
    they are broadcast back instead of using a window that would put a hot
    cluster into one task.
    """
    sizes = scored.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("cluster_size"))
    return scored.join(F.broadcast(sizes), cluster_col)


def threshold(scored: DataFrame, q: float = 0.99, exact: bool = True, score_col: str = "score") -> float | None:
    """The q-quantile of the scores: exact with linear interpolation, or approximate."""
    if exact:
        return exact_quantile(scored, score_col, q)
    return approx_quantile(scored, score_col, q)


def flag(scored: DataFrame, limit: float | None, score_col: str = "score") -> DataFrame:
    """Add ``threshold`` and ``flagged = score > threshold``; ties are not flagged."""
    return scored.withColumn("threshold", F.lit(limit).cast("double")).withColumn(
        "flagged", F.col(score_col) > F.col("threshold")
    )


def confusion(flagged: DataFrame, positive, unlabelled) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of flags against labels.

    ``positive`` and ``unlabelled`` are boolean column expressions. Rows
    without a label are counted apart; a zero denominator gives null.
    """
    f = F.col("flagged")
    labelled = ~unlabelled
    counts = flagged.agg(
        F.count_if(labelled & f & positive).alias("tp"),
        F.count_if(labelled & f & ~positive).alias("fp"),
        F.count_if(labelled & ~f & ~positive).alias("tn"),
        F.count_if(labelled & ~f & positive).alias("fn"),
        F.count_if(unlabelled).alias("unlabelled"),
    )
    d = lambda a, b: F.try_divide(a.cast("double"), b.cast("double"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "tp",
        "fp",
        "tn",
        "fn",
        "unlabelled",
        d(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        d(tp, tp + fp).alias("precision"),
        d(tp, tp + fn).alias("recall"),
    )


def cluster_profile(label_counts: DataFrame, normal_label: str = "normal") -> DataFrame:
    """Size, share, main label, purity and attack share of every cluster.

    Works on the grouped ``(cluster, label, n)`` table, which holds at most
    clusters x labels rows. The main label is the most frequent non-null
    label, ties to the smallest.
    """
    sizes = label_counts.groupBy("cluster").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("label").isNotNull() & (F.col("label") != normal_label), F.col("n")).otherwise(0)).alias("attacks"),
    )
    total = sizes.agg(F.sum("n").alias("total")).first()["total"]
    main = main_labels(label_counts)
    return (
        sizes.withColumn("total", F.lit(total))
        .join(main, "cluster", "left")
        .select(
            "cluster",
            "n",
            (F.col("n") / F.col("total")).alias("share"),
            "main_label",
            (F.coalesce(F.col("main_n"), F.lit(0)) / F.col("n")).alias("purity"),
            (F.col("attacks") / F.col("n")).alias("attack_share"),
        )
    )


def main_labels(label_counts: DataFrame) -> DataFrame:
    """``(cluster, main_label, main_n)``: the most frequent non-null label per cluster, ties to the smallest.

    Runs on the grouped counts (clusters x labels rows), never on raw rows.
    """
    ranked = label_counts.where(F.col("label").isNotNull()).withColumn(
        "r", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc("label")))
    )
    return ranked.where(F.col("r") == 1).select("cluster", F.col("label").alias("main_label"), F.col("n").alias("main_n"))


def label_agreement(judged: DataFrame, main: DataFrame) -> DataFrame:
    """How many ``judged`` rows (``cluster, label``) have their cluster's ``main_label``, per cluster and in all.

    The row for all has a null cluster and is there even if nothing is judged.
    """
    counts = judged.groupBy("cluster", "label").agg(F.count("*").alias("n")).join(main, "cluster", "left")
    agreed = F.coalesce(F.sum(F.when(F.col("label") == F.col("main_label"), F.col("n"))), F.lit(0))
    figures = [F.coalesce(F.sum("n"), F.lit(0)).alias("judged"), agreed.alias("agreed")]
    total = counts.agg(*figures).select(F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("string").alias("main_label"), "judged", "agreed")
    both = counts.groupBy("cluster", "main_label").agg(*figures).unionByName(total)
    return both.withColumn("agreement", F.try_divide(F.col("agreed"), F.col("judged")))


def top_by_score(scored: DataFrame, n: int, id_col: str, score_col: str = "score") -> DataFrame:
    """The ``n`` highest scores, ties to the smaller id, with ``rank`` from 1.

    A sorted limit keeps a top-n per task and merges them; the rank is then
    numbered over those ``n`` rows only.
    """
    top = scored.orderBy(F.desc(score_col), F.asc(id_col)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(score_col), F.asc(id_col))))


def ranking_quality(scores: DataFrame, key: str) -> DataFrame:
    """``key, auc``: the share of pairs of an attack and another row in which the attack scores higher.

    ``scores`` has ``key``, ``score`` and a boolean ``attack``. Equal scores, to 9 decimals, count half. ``auc`` is null
    for a key that lacks either kind. Rows are counted by score first, so no key has to fit into one task.
    """
    counts = scores.groupBy(key, F.round("score", 9).alias("score")).agg(F.count_if("attack").alias("bad"), F.count_if(~F.col("attack")).alias("good"))
    placed = with_running_total(counts, [F.col(key), F.col("score")], "good", "below")
    starts = placed.groupBy(key).agg(F.min("below").alias("start"))
    twice = (F.col("below") - F.col("start")) * 2 + F.col("good")
    won = F.sum(F.col("bad").cast("decimal(18,0)") * twice.cast("decimal(19,0)")).cast("double")
    return placed.join(F.broadcast(starts), key).groupBy(key).agg(F.try_divide(won, F.sum("bad") * F.sum("good").cast("double") * 2).alias("auc"))
