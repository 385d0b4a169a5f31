"""Profiles of a table: column roles, label counts, summaries and data-quality counts.

Everything here is one or two grouped aggregates; results are as small as
the number of columns or labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens.operators.quantiles import interpolated_quantiles

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def role_of(data_type: T.DataType) -> str:
    """'categorical' for text, 'numeric' for numbers and booleans, 'other' for the rest."""
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    if isinstance(data_type, _NUMERIC_TYPES):
        return "numeric"
    return "other"


def column_roles(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, simple type name and role.

    Reads only the schema, never the values.
    """
    rows = [(i, f.name, f.dataType.simpleString(), role_of(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, type string, role string")


def label_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label with each label's share, largest first (label ascending, null last on ties)."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total).orderBy(F.desc("n"), F.asc_nulls_last("label"))


def top_labels(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest rows of :func:`label_counts`, ranked from 1."""
    order = [F.desc("n"), F.asc_nulls_last("label")]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "label", "n", "share"
    )


def sample_comparison(df: DataFrame, in_sample, label: str = "label") -> DataFrame:
    """Label counts of the whole table beside those of a sample, in one grouped pass."""
    counts = df.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n_full"), F.count_if(in_sample).alias("n_sample")
    )
    w = Window.partitionBy()
    return counts.select(
        "label",
        "n_full",
        "n_sample",
        (F.col("n_full") / F.sum("n_full").over(w)).alias("share_full"),
        F.try_divide(F.col("n_sample").cast("double"), F.sum("n_sample").over(w).cast("double")).alias("share_sample"),
    )


def category_index(counts: DataFrame) -> DataFrame:
    """Number categories per column from 0, by count descending then category ascending."""
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("category"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int")).select("column", "category", "idx", "n")


def column_summary(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, nulls, NaNs, mean, sample deviation, min, quartiles and max per column.

    Statistics use the non-null, non-NaN values. Exact quartiles interpolate
    linearly at position p (n - 1) and are found by bracketing, never by
    gathering a column; approximate ones come from ``percentile_approx``.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        good = F.when(ok, v)
        aggs += [
            F.count_if(ok).alias(f"n{i}"),
            F.count_if(v.isNull()).alias(f"z{i}"),
            F.count_if(v.isNotNull() & F.isnan(v)).alias(f"nan{i}"),
            F.avg(good).alias(f"mean{i}"),
            F.stddev_samp(good).alias(f"sd{i}"),
            F.min(good).alias(f"min{i}"),
            F.max(good).alias(f"max{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(good, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    stats = df.agg(*aggs).first()
    probs = [0.25, 0.5, 0.75]
    if exact:
        quant = interpolated_quantiles(df, {c: probs for c in columns}, {c: int(stats[f"n{i}"]) for i, c in enumerate(columns)})
    rows = []
    for i, c in enumerate(columns):
        n = int(stats[f"n{i}"])
        if exact:
            q = [quant[(c, p)] for p in probs]
        else:
            q = list(stats[f"q{i}"]) if stats[f"q{i}"] is not None else [None, None, None]
        rows.append(
            (c, n, int(stats[f"z{i}"]), int(stats[f"nan{i}"]), stats[f"mean{i}"], stats[f"sd{i}"],
             stats[f"min{i}"], *[None if x is None else float(x) for x in q], stats[f"max{i}"])
        )
    return df.sparkSession.createDataFrame(
        rows,
        "feature string, n bigint, nulls bigint, nans bigint, mean double, stddev double, min double, "
        "q25 double, q50 double, q75 double, max double",
    )


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key; for tables whose copies of a key are identical rows."""
    return df.dropDuplicates([key])


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def text_summary(df: DataFrame) -> DataFrame:
    """``column, n, nulls, min, max`` of every string column, in one pass; an empty text is a value."""
    names = text_columns(df)
    figures = [
        F.struct(
            F.lit(c).alias("column"), F.count(c).alias("n"), F.count_if(F.col(c).isNull()).alias("nulls"),
            F.min(c).alias("min"), F.max(c).alias("max"),
        )
        for c in names
    ]
    return df.agg(F.array(*figures).alias("columns")).select(F.inline("columns"))
