"""Column expressions and small in-task numeric helpers."""

from clusterlens.functions.text import clean_category, normalize_category, normalize_label, trim_category

__all__ = ["clean_category", "normalize_category", "normalize_label", "trim_category"]
