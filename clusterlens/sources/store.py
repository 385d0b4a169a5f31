"""Tables that change by whole commits, in a Parquet folder.

Rows go to a folder of their own first (``rows/attempt=...``); a small entry
under ``commits`` then makes them count. Readers see committed rows only, so a
job stopped half-way leaves the table as it was, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class CommittedTable:
    """Numbered pieces of rows, each written once whatever is stopped or repeated."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def commits(self) -> DataFrame:
        """``number, attempt`` of every commit; one attempt for each number."""
        try:
            every = self.spark.read.schema("number long, attempt string").parquet(f"{self.location}/commits")
        except AnalysisException:  # nothing was committed yet
            return self.spark.createDataFrame([], "number long, attempt string")
        return every.groupBy("number").agg(F.min("attempt").alias("attempt"))

    def write(self, df: DataFrame, number: int) -> bool:
        """Add ``df`` as piece ``number``; does nothing and returns False if that piece is there."""
        if not self.commits().where(F.col("number") == number).isEmpty():
            return False
        attempt = f"a{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.location}/rows/attempt={attempt}")
        entry = self.spark.createDataFrame([(number, attempt)], "number long, attempt string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.location}/commits")
        return True

    def read(self) -> DataFrame:
        """The rows of all committed pieces."""
        rows = self.spark.read.parquet(f"{self.location}/rows")
        return rows.join(self.commits(), "attempt", "left_semi").drop("attempt")


class VersionedTable:
    """A table of which every commit holds a complete new version."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = CommittedTable(spark, location)

    def _newest(self):
        return self.table.commits().orderBy(F.desc("number")).first()

    def read(self) -> DataFrame | None:
        """The newest version; None before the first write."""
        newest = self._newest()
        return newest and self.table.spark.read.parquet(f"{self.table.location}/rows/attempt={newest['attempt']}")

    def write(self, df: DataFrame) -> int:
        """Store ``df`` as the next version and return its number."""
        newest = self._newest()
        number = newest["number"] + 1 if newest else 1
        self.table.write(df, number)
        return number
