"""Helpers of the corpus operator tests."""

from __future__ import annotations

import re

import pytest

_FOLDED = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def folded():
    """Words without regard to case, found the plain way."""
    return lambda text: _FOLDED.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


@pytest.fixture(scope="session")
def spaced():
    return lambda text: _SPACED.findall(text or "")


@pytest.fixture(scope="session")
def table(small_dir, spark):
    return lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
