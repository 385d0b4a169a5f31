"""Reading and writing tables.

``load_table`` picks the reader by format name; ``write_results`` saves a
result so it reads back unchanged. ``read_table`` opens one named Parquet
table of a data folder (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens import schema

FORMATS = ("csv", "parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_table(spark: SparkSession, location: str, file_format: str = "csv") -> DataFrame:
    """Load a table from a local path or object-store URI by format name.

    ``csv`` reads headerless CSV with positional names ``_c0``.. and types
    inferred from the data; ``parquet`` reads the stored schema. Any other
    value (including different case) raises ``ValueError`` before anything
    is read.
    """
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be 'csv' or 'parquet', got {file_format!r}")
    if file_format == "csv":
        return scan_csv_inferred(spark, location)
    return spark.read.parquet(location)


def scan_csv_inferred(spark: SparkSession, location: str) -> DataFrame:
    """Headerless CSV with positional column names and inferred types.

    Type inference costs an extra pass over the files and one stray token
    turns a numeric column into text; prefer :func:`scan_named_schema`.
    """
    return spark.read.csv(location, header=False, inferSchema=True)


def name_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rename positional columns (``_c0``, ``_c1``, ..) to the dictionary names, then ``label``.

    Columns beyond the given names keep their positional names.
    """
    names = names or [*schema.FEATURES, schema.LABEL]
    renamed = [names[i] if i < len(names) else c for i, c in enumerate(df.columns)]
    return df.toDF(*renamed)


def scan_csv_renamed(spark: SparkSession, location: str, names: list[str] | None = None) -> DataFrame:
    """Headerless connection CSV with inferred types, then the real names by position.

    ``names`` defaults to the dictionary's features and the label. Another
    number of names than columns raises ``ValueError``. Whole-number features
    become ``bigint`` and rates ``double``, whatever width was inferred.
    """
    df = scan_csv_inferred(spark, location)
    names = names or [*schema.FEATURES, schema.LABEL]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    kinds = {name: "bigint" if kind == "int" else kind for name, kind in schema.FEATURE_TYPES} | {schema.LABEL: "string"}
    return df.toDF(*names).select(*[F.col(n).cast(kinds[n]) if n in kinds else F.col(n) for n in names])


def scan_named_schema(spark: SparkSession, location: str) -> DataFrame:
    """Connection CSV read with the declared names and types, failing on the first malformed line.

    The schema never depends on the data. With ``FAILFAST`` a wrong field
    count or an unparsable number raises when the rows are read.
    """
    return (
        spark.read.schema(schema.feature_struct(with_label=True))
        .option("mode", "FAILFAST")
        .option("header", "false")
        .option("enforceSchema", "true")
        .csv(location)
    )


_OWN, _NEW, _REPLACED = "_results", "_new", "_replaced"  # Spark's readers skip names that start with "_"


def _visible(files, folder) -> list:
    return [f.getPath() for f in files.listStatus(folder) if not f.getPath().getName().startswith(("_", "."))]


def write_results(df: DataFrame, location: str, file_format: str = "parquet") -> str:
    """Make the rows of ``df`` the whole content of the folder ``location``; returns the folder.

    Plain ``spark.read`` then gives exactly these rows: Parquet keeps the types,
    CSV is written with a header. Rerunning replaces the content. What was there
    is not deleted but moved to ``_replaced`` in the same folder, where readers do
    not look and its owner may clear it. Only an empty or missing folder, or one that this function filled
    before, is accepted; any other raises ``FileExistsError`` and stays as it is.
    Rows are complete before anything is moved, so ``df`` may read the folder itself,
    and a job that stops early leaves the earlier content or can simply be run again.
    """
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be 'csv' or 'parquet', got {file_format!r}")
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(location)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    mark = path(folder, _OWN)
    if files.exists(folder) and not files.exists(mark) and len(files.listStatus(folder)):
        raise FileExistsError(f"{location} holds files that write_results did not write")
    files.mkdirs(mark)
    run = uuid.uuid4().hex
    fresh, aside = path(folder, f"{_NEW}/{run}"), path(folder, f"{_REPLACED}/{run}")
    writer = df.write.mode("errorifexists")
    writer.option("header", "true").csv(fresh.toString()) if file_format == "csv" else writer.parquet(fresh.toString())
    files.mkdirs(aside)
    for sources, target in ((_visible(files, folder), aside), (_visible(files, fresh), folder)):
        for source in sources:
            if not files.rename(source, path(target, source.getName())):
                raise OSError(f"cannot move {source.toString()} to {target.toString()}")
    return location


def read_results(spark: SparkSession, location: str, file_format: str = "parquet") -> DataFrame:
    """The rows written by :func:`write_results` (CSV values read back as text)."""
    return spark.read.option("header", "true").csv(location) if file_format == "csv" else spark.read.parquet(location)


def write_new(df: DataFrame, location: str) -> str:
    """Write ``df`` as Parquet to a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(location)
    return location
