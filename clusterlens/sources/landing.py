"""Landing files: raw headerless connection CSV as delivered by sensors.

Lines are parsed against the declared dictionary schema with plain Spark
expressions, so every line is accounted for: a good line becomes a typed
row, any other line goes to quarantine with the first reason that applies
('empty', 'header', 'field_count', 'bad_number'). Numbers must be plain
decimals (integers without a point) that fit their declared type.

Each line keeps its 1-based number in its file, also where several tasks read one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.storage import materialize

N_FIELDS = len(schema.FEATURE_TYPES) + 1
HEADER_FIRST_FIELD = schema.FEATURES[0]

_PATTERNS = {
    "int": r"^-?[0-9]+$",
    "bigint": r"^-?[0-9]+$",
    "double": r"^-?[0-9]+(\.[0-9]+)?$",
}


def _relative(base: str) -> Column:
    """The path of a row's file below ``base``, from the column ``path``."""
    # Spark gives paths percent-encoded; a plus sign in them is itself.
    path = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"^(?:file:)?/*" + _escape(base.lstrip("/")) + r"/(.*)$", 1)


def landing_file_names(spark: SparkSession, root: str) -> DataFrame:
    """``file_name`` of every file under ``root``; their content is not read."""
    base = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    return files.select(F.col("_metadata.file_path").alias("path")).select(_relative(base).alias("file_name"))


def read_landing_files(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` for every physical line of the files under ``root``.

    ``file_name`` is the path relative to ``root``; ``names`` restricts the
    read to those files. A final line ending is a terminator, not an extra
    empty line; carriage returns are kept. An empty file has no lines.

    Several tasks can read one large file. Each numbers the lines of its part, and the numbers of
    lines in earlier parts are added. The lines are written once in between, because a
    second read might cut the files at other places.
    """
    base = root.rstrip("/")
    reader = spark.read.option("lineSep", "\n")
    raw = reader.option("recursiveFileLookup", "true").text(base) if names is None else reader.text([f"{base}/{n}" for n in names])
    part = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part")]
    lines = materialize(raw.select(*part, F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "landing_lines")
    parts = lines.groupBy("path", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Written, so that Spark knows its size and broadcasts it only if it is small.
    shifts = materialize(parts.select("path", "part", _relative(base).alias("file_name"), (earlier - F.col("first") + 1).alias("shift")), "landing_parts")
    return lines.join(shifts, ["path", "part"]).select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse ``(file_name, line_no, line)`` rows.

    Adds ``reason`` (null for a good line) and the typed dictionary columns
    (null unless the line is good).
    """
    # the cleaned text and its fields are projected once and referenced by every check
    staged = lines.withColumn("__text", _strip_cr(F.col("line"))).withColumn("__fields", F.split("__text", ",", -1))
    text, fields = F.col("__text"), F.col("__fields")
    checks = []
    typed = []
    for i, (name, kind) in enumerate(schema.FEATURE_TYPES):
        raw = F.try_element_at(fields, F.lit(i + 1))
        if kind == "string":
            typed.append((name, raw))
            continue
        plain = raw.rlike(_PATTERNS[kind])
        # cast only text that is a plain number, so failed casts stay rare
        value = F.when(plain, raw.try_cast(kind))
        ok = plain & value.isNotNull()
        checks.append(ok)
        typed.append((name, value))
    all_numbers = F.lit(True)
    for ok in checks:
        all_numbers = all_numbers & ok
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(F.try_element_at(fields, F.lit(1)) == HEADER_FIRST_FIELD, F.lit("header"))
        .when(F.size(fields) != N_FIELDS, F.lit("field_count"))
        .when(~all_numbers, F.lit("bad_number"))
    )
    staged = staged.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return staged.select(
        "file_name",
        "line_no",
        "line",
        "reason",
        *[F.when(good, expr).alias(name) for name, expr in typed],
        F.when(good, F.try_element_at(fields, F.lit(N_FIELDS))).alias(schema.LABEL),
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """The typed connection rows of the good lines, keyed by file and line number."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *schema.FEATURES, schema.LABEL)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Every line that is not a good line, with its reason and original text."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def write_parsed(lines: DataFrame, location: str) -> str:
    """Parse ``lines`` once and write them partitioned by ``kind`` ('good' or 'bad').

    The parse is a single projection; filtering it directly would make the
    optimizer copy the classification into the filter and split each line
    many times. Reading one kind back prunes to its partition.
    """
    parsed = parse_lines(lines).withColumn("kind", F.when(F.col("reason").isNull(), "good").otherwise("bad"))
    parsed.write.mode("errorifexists").partitionBy("kind").parquet(location)
    return location


def read_parsed(spark: SparkSession, location: str, kind: str | None = None) -> DataFrame:
    """Parsed lines written by :func:`write_parsed`, optionally only one kind."""
    parsed = spark.read.parquet(location)
    return parsed if kind is None else parsed.where(F.col("kind") == kind)


def reconcile(manifest: DataFrame, parsed: DataFrame) -> DataFrame:
    """Manifest against landed lines: one row per file in either, with a status.

    Status is the first that applies: 'missing' (announced, no lines),
    'unannounced' (lines, no manifest row), 'unknown_count' (no declared
    count), 'short', 'long', else 'ok'.
    """
    landed = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(F.col("reason").isNull()).alias("good")
    )
    m = manifest.select("file_name", "sensor", F.col("declared_lines").alias("declared"), F.lit(True).alias("__announced"))
    j = m.join(landed, "file_name", "full_outer")
    landed_n = F.coalesce(F.col("landed"), F.lit(0))
    status = (
        F.when(F.col("__announced").isNotNull() & (landed_n == 0), F.lit("missing"))
        .when(F.col("__announced").isNull(), F.lit("unannounced"))
        .when(F.col("declared").isNull(), F.lit("unknown_count"))
        .when(landed_n < F.col("declared"), F.lit("short"))
        .when(landed_n > F.col("declared"), F.lit("long"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "file_name",
        "sensor",
        F.col("declared").cast("int").alias("declared"),
        landed_n.cast("long").alias("landed"),
        F.coalesce(F.col("good"), F.lit(0)).cast("long").alias("good"),
        status.alias("status"),
    )


def quarantine_by_sensor(parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """``sensor, day, reason, n, lines, share``: quarantined lines against all lines of that sensor and day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_ts") / 86400).cast("int"))
    per_file = parsed.groupBy("file_name", "reason").agg(F.count("*").alias("n"))
    placed = per_file.join(manifest.select("file_name", "sensor", day.alias("day")), "file_name", "left")
    counts = placed.groupBy("sensor", "day", "reason").agg(F.sum("n").alias("n"))
    # A few rows per sensor and day are left here: one for each reason.
    lines = F.sum("n").over(Window.partitionBy("sensor", "day"))
    return counts.withColumn("lines", lines).where(F.col("reason").isNotNull()).withColumn("share", F.col("n") / F.col("lines"))


class LandingLoader:
    """Loads landing files into a typed table exactly once, surviving stops.

    Layout under ``location``: ``parsed/batch=<id>/attempt=<a>/kind=...``
    (typed good rows and quarantined lines with reasons, written in one
    pass) and ``ledger/batch=<id>/attempt=<a>`` (the files of the batch). Every write
    goes to a new attempt folder and nothing is ever deleted. A batch is
    committed by its ledger entry, written last; readers only see committed
    attempts, so an interrupted attempt stays invisible, a file is stored
    whole or not at all, and files already in the ledger are skipped.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        from pyspark.sql.utils import AnalysisException

        try:
            return self.spark.read.parquet(f"{self.location}/{name}")
        except AnalysisException:
            return None

    def loaded_files(self) -> DataFrame | None:
        """``(file_name, batch, attempt)`` of committed files."""
        return self._read("ledger")

    def pending(self, names: list[str]) -> list[str]:
        """The offered file names that are not committed yet."""
        ledger = self.loaded_files()
        if ledger is None:
            return sorted(set(names))
        offered = self.spark.createDataFrame([(n,) for n in sorted(set(names))], "file_name string")
        todo = offered.join(ledger.select("file_name"), "file_name", "left_anti")
        return sorted(r["file_name"] for r in todo.collect())

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """The lines of files not committed yet (an anti-join; no file list on the driver)."""
        ledger = self.loaded_files()
        if ledger is None:
            return lines
        return lines.join(ledger.select("file_name").distinct(), "file_name", "left_anti")

    @staticmethod
    def batch_id(names: list[str]) -> str:
        import hashlib

        return hashlib.sha1("\n".join(sorted(names)).encode("utf-8")).hexdigest()[:16]

    @staticmethod
    def batch_id_of(lines: DataFrame) -> str | None:
        """An id for the set of files in ``lines``, computed by Spark.

        XOR of the names' 64-bit hashes with the number of files: it does not
        depend on order or partitioning, so a rerun of the same files gets
        the same id.
        """
        names = lines.select("file_name").distinct()
        row = names.agg(F.bit_xor(F.xxhash64("file_name")).alias("h"), F.count(F.lit(1)).alias("n")).first()
        if not row["n"]:
            return None
        return f"{row['h'] & 0xFFFFFFFFFFFFFFFF:016x}-{row['n']}"

    def write_lines(self, lines: DataFrame, bid: str) -> str:
        """Parse and store the lines of one batch of files as a new attempt, then commit it."""
        import uuid

        part = f"batch=b{bid}/attempt=a{uuid.uuid4().hex}"
        write_parsed(lines, f"{self.location}/parsed/{part}")
        names = lines.select("file_name").distinct()
        names.write.mode("errorifexists").parquet(f"{self.location}/ledger/{part}")
        return bid

    def write_uncommitted(self, lines: DataFrame, bid: str) -> None:
        """Store a batch's rows without committing it, as a stop before the commit leaves them."""
        import uuid

        write_parsed(lines, f"{self.location}/parsed/batch=b{bid}/attempt=a{uuid.uuid4().hex}")

    def write_batch(self, lines: DataFrame, names: list[str]) -> str:
        """Parse and store one batch of named files (its lines given), then commit it."""
        return self.write_lines(lines.where(F.col("file_name").isin(names)), self.batch_id(names))

    def load(self, root: str, names: list[str]) -> str | None:
        """Load the offered files under ``root`` that are not loaded yet, as one batch."""
        todo = self.pending(names)
        if not todo:
            return None
        return self.write_lines(read_landing_files(self.spark, root, todo), self.batch_id(todo))

    def load_all(self, lines: DataFrame) -> str | None:
        """Load every not yet committed file among ``lines`` as one batch."""
        fresh = self.new_lines(lines)
        bid = self.batch_id_of(fresh)
        if bid is None:
            return None
        return self.write_lines(fresh, bid)

    def _committed(self, name: str) -> DataFrame | None:
        data, ledger = self._read(name), self.loaded_files()
        if data is None or ledger is None:
            return None
        attempts = ledger.select("batch", "attempt").distinct()
        return data.join(attempts, ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def table(self) -> DataFrame | None:
        """Typed good rows of all committed batches."""
        parsed = self._committed("parsed")
        if parsed is None:
            return None
        return parsed.where(F.col("kind") == "good").select("file_name", "line_no", *schema.FEATURES, schema.LABEL)

    def quarantine(self) -> DataFrame | None:
        """Quarantined lines of all committed batches."""
        parsed = self._committed("parsed")
        if parsed is None:
            return None
        return parsed.where(F.col("kind") == "bad").select("file_name", "line_no", "reason", "line")
