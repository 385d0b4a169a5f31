"""Feature recipes: turn connection records into fixed-width vectors.

A recipe chooses numeric columns and categorical columns. Numeric values are
cast to double; each categorical column becomes a block of one-hot slots,
one per category seen in the fitting rows, ordered by row count descending
and then alphabetically. When scaling is on, every slot is divided by its
sample standard deviation over the fitting rows, **without centring**, and
a slot whose deviation is 0 or undefined becomes 0.0.

Fitting reads each column once (aggregates for deviations, one grouped
count for the vocabularies); everything that reaches the driver is
model-sized. The vector itself is one ``array<double>`` column built by
plain Spark expressions, so the projection stays inside generated code.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.functions.text import clean_category


# Vocabularies up to this size become one expression per slot.
_PLAIN_SLOTS = 500

# Columns whose deviations are taken in one pass.
_DEVIATIONS_AT_ONCE = 13


@dataclass
class CategoryBlock:
    """One-hot block of one categorical column."""

    column: str
    values: list[str]
    counts: list[int]
    cleaning: str | None = None

    def slot_names(self) -> list[str]:
        return [f"{self.column}={v}" for v in self.values]


@dataclass
class FeatureModel:
    """A fitted recipe: slot order, vocabularies and scaling."""

    numeric: list[str]
    blocks: list[CategoryBlock] = field(default_factory=list)
    stddev: list[float | None] = field(default_factory=list)
    scaled: bool = True
    rows: int = 0

    # ----------------------------------------------------------------- slots
    def slot_names(self) -> list[str]:
        names = list(self.numeric)
        for block in self.blocks:
            names += block.slot_names()
        return names

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(b.values) for b in self.blocks)

    def factors(self) -> list[float]:
        """Multiplier of each slot: 1 / stddev, or 0 where stddev is 0 or null."""
        if not self.scaled:
            return [1.0] * self.width
        return [0.0 if (s is None or s == 0.0 or not math.isfinite(s)) else 1.0 / s for s in self.stddev]

    # ---------------------------------------------------------- expressions
    def _scale(self, value: Column, slot: int) -> Column:
        if not self.scaled:
            return value
        s = self.stddev[slot]
        if s is None or s == 0.0 or not math.isfinite(s):
            return F.lit(0.0)
        return value / F.lit(float(s))

    def vector(self) -> Column:
        """The feature vector as an ``array<double>`` expression."""
        parts: list[Column] = []
        blocks: list[Column] = []
        for slot, name in enumerate(self.numeric):
            parts.append(self._scale(F.col(name).cast("double"), slot))
        slot = len(self.numeric)
        for block in self.blocks:
            cleaned = clean_category(block.column, cleaning=block.cleaning)
            if len(block.values) > _PLAIN_SLOTS:
                blocks.append(F.array(*parts))
                blocks.append(self._wide_block(cleaned, block, slot))
                parts = []
                slot += len(block.values)
                continue
            for value in block.values:
                indicator = F.when(cleaned == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))
                parts.append(self._scale(indicator, slot))
                slot += 1
        return F.concat(*blocks, F.array(*parts).cast("array<double>")) if blocks else F.array(*parts)

    def _wide_block(self, cleaned: Column, block: CategoryBlock, slot: int) -> Column:
        """One-hot slots of a large vocabulary, as one loop over its values instead of one expression for each."""
        factors = self.factors()[slot : slot + len(block.values)]
        words, scale = (F.from_json(F.lit(json.dumps(x)), kind) for x, kind in ((block.values, "array<string>"), (factors, "array<double>")))
        return F.zip_with(words, scale, lambda word, factor: F.when(cleaned == word, factor).otherwise(0.0))

    def usable(self) -> Column:
        """True for rows the model can turn into a vector: no null or NaN number, no null category."""
        return usable_rows(self.numeric, [b.column for b in self.blocks])

    def known_categories(self) -> Column:
        """True when every categorical value of the row is in the fitted vocabulary."""
        cond = F.lit(True)
        for block in self.blocks:
            cond = cond & clean_category(block.column, cleaning=block.cleaning).isin(block.values)
        return cond

    # -------------------------------------------------------------- storage
    def to_json(self) -> str:
        return json.dumps(
            {
                "numeric": self.numeric,
                "blocks": [
                    {"column": b.column, "values": b.values, "counts": b.counts, "cleaning": b.cleaning}
                    for b in self.blocks
                ],
                "stddev": self.stddev,
                "scaled": self.scaled,
                "rows": self.rows,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "FeatureModel":
        d = json.loads(text)
        return cls(
            numeric=d["numeric"],
            blocks=[CategoryBlock(b["column"], b["values"], b["counts"], b.get("cleaning")) for b in d["blocks"]],
            stddev=d["stddev"],
            scaled=d["scaled"],
            rows=d["rows"],
        )

    def scaling_table(self, spark: SparkSession) -> DataFrame:
        """One row per slot: slot, feature, stddev and the factor applied."""
        rows = [
            (i, name, self.stddev[i] if self.stddev else None, f)
            for i, (name, f) in enumerate(zip(self.slot_names(), self.factors()))
        ]
        return spark.createDataFrame(rows, "slot int, feature string, stddev double, factor double")


def usable_rows(numeric: list[str], categorical: list[str] = ()) -> Column:
    """Rows whose numeric columns are non-null and not NaN and whose categories are non-null."""
    cond = F.lit(True)
    for name in numeric:
        c = F.col(name)
        cond = cond & c.isNotNull() & ~F.isnan(c.cast("double"))
    for name in categorical:
        cond = cond & F.col(name).isNotNull()
    return cond


def category_counts(df: DataFrame, columns: list[str], cleaning: dict[str, str] | None = None) -> DataFrame:
    """Rows per cleaned category, for several columns in one grouped count.

    Returns ``(column, category, n)``; nulls are not counted.
    """
    rules = cleaning or {}
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), clean_category(c, cleaning=rules.get(c)).alias("category"))
                for c in columns
            ]
        )
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column", "p.category")
        .where(F.col("category").isNotNull())
        .groupBy("column", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fit_features(
    rows: DataFrame,
    numeric: list[str],
    categorical: list[str] = (),
    scaled: bool = True,
    cleaning: dict[str, str] | None = None,
) -> FeatureModel:
    """Fit a recipe on ``rows`` (already restricted to fitting rows).

    ``cleaning`` may override how a categorical column is cleaned before it
    is counted ('lower_trim', 'trim' or 'none').
    """
    n, stddev = _deviations(rows, numeric)
    blocks: list[CategoryBlock] = []
    if categorical:
        counted = category_counts(rows, list(categorical), cleaning)
        vocab = counted.collect()  # one row per slot of the vector
        for c in categorical:
            mine = [(r["category"], int(r["n"])) for r in vocab if r["column"] == c]
            mine.sort(key=lambda t: (-t[1], t[0].encode("utf-8")))
            rule = (cleaning or {}).get(c)
            blocks.append(CategoryBlock(c, [v for v, _ in mine], [m for _, m in mine], rule))
            for _, m in mine:
                stddev.append(_indicator_stddev(m, n))
    return FeatureModel(numeric=list(numeric), blocks=blocks, stddev=stddev, scaled=scaled, rows=n)


def _deviations(rows: DataFrame, numeric: list[str]) -> tuple[int, list[float | None]]:
    """The number of rows and the sample standard deviation of each column.

    A few columns at a time: the code that Spark generates for all of them in one
    aggregate is too long for the JVM to compile, and then runs several times slower.
    """
    n, found = 0, []
    for first in range(0, max(1, len(numeric)), _DEVIATIONS_AT_ONCE):
        some = numeric[first : first + _DEVIATIONS_AT_ONCE]
        n, *more = rows.agg(F.count(F.lit(1)), *[F.stddev_samp(F.col(c).cast("double")) for c in some]).first()
        found += more
    return int(n), found


def _indicator_stddev(m: int, n: int) -> float | None:
    """Sample standard deviation of a 0/1 column with ``m`` ones among ``n`` rows."""
    if n < 2:
        return None
    return math.sqrt(m * (n - m) / (n * (n - 1.0)))


def long_form(vectors: DataFrame, names: list[str], id_col: str = schema.ID, features_col: str = "features") -> DataFrame:
    """One row per id and slot: ``(id, slot, feature, value)``, zeros included."""
    name_array = F.array(*[F.lit(n) for n in names])
    return vectors.select(id_col, F.posexplode(features_col).alias("slot", "value")).select(
        F.col(id_col),
        F.col("slot").cast("int").alias("slot"),
        F.element_at(name_array, F.col("slot") + 1).alias("feature"),
        F.col("value"),
    )


# ----------------------------------------------------------------- recipes
RECIPES = ("raw", "scaled", "mixed")


def recipe_columns(recipe: str) -> tuple[list[str], list[str], bool]:
    """Numeric columns, one-hot columns and scaling of a named recipe."""
    if recipe == "raw":
        return list(schema.NUMERIC), [], False
    if recipe == "scaled":
        return list(schema.NUMERIC), [], True
    if recipe == "mixed":
        return list(schema.NUMERIC), ["protocol_type"], True
    if recipe == "all_categories":
        return list(schema.NUMERIC), ["protocol_type", "service", "flag"], True
    raise ValueError(f"unknown recipe {recipe!r}")
