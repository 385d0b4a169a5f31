"""Rows in a form that tests can compare."""

from __future__ import annotations

import math


def canon(value, digits: int = 6, significant: int = 12):
    """A comparable form of one value: floats rounded, NaN and None kept apart.

    Floats keep ``digits`` decimals, but never more than ``significant``
    significant digits: sums of doubles depend on their order in the last
    few digits, so a deviation near 1e7 cannot be compared to 6 decimals.
    """
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value) or value == 0.0:
            return value + 0.0
        magnitude = math.floor(math.log10(abs(value))) + 1
        return round(value, min(digits, significant - magnitude)) + 0.0
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records, digits: int = 6):
    return sorted((tuple(canon(v, digits) for v in r) for r in records), key=repr)
