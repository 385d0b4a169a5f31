"""Source and sink jobs: loading the archive by format, writing results that read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterlens.plans import profile_jobs
from clusterlens.sources.tables import load_table, read_results, write_results
from clusterlens.storage import scratch_path


def load_connections(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """The connection archive loaded through the format-checking loader."""
    location = f"{data_dir.rstrip('/')}/connections.parquet" if file_format == "parquet" else data_dir
    return load_table(spark, location, file_format)


def write_label_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Write the label counts to a folder (replacing earlier content) and read them back."""
    out = out_dir or scratch_path(spark, "label_counts")
    write_results(profile_jobs.label_counts(spark, data_dir), out, file_format)
    return read_results(spark, out, file_format)
