"""Column expressions that clean the text fields of connection records.

Labellers and sensors write the same value in several ways ('Normal.',
'normal', 'normal. ', ' tcp', 'TCP'). These expressions give each value one
canonical spelling. They are plain Spark SQL functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: str | Column) -> Column:
    """Trim, lower-case and strip one trailing full stop; null stays null."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"\.\z", "")


def normalize_category(c: str | Column) -> Column:
    """Trim and lower-case a category (protocol, service)."""
    return F.lower(F.trim(_col(c)))


def trim_category(c: str | Column) -> Column:
    """Trim a category whose case is meaningful (flag)."""
    return F.trim(_col(c))


def as_stored(c: str | Column) -> Column:
    """No cleaning: the category exactly as stored."""
    return _col(c)


CLEANERS = {"lower_trim": normalize_category, "trim": trim_category, "none": as_stored}


def cleaning_for(name: str) -> str:
    """Default cleaning of a categorical column: case-folded for protocol and service, trimmed otherwise."""
    return "lower_trim" if name in ("protocol_type", "service") else "trim"


def clean_category(name: str, c: str | Column | None = None, cleaning: str | None = None) -> Column:
    """Canonical form of categorical feature ``name`` under a cleaning rule."""
    return CLEANERS[cleaning or cleaning_for(name)](c if c is not None else name)
