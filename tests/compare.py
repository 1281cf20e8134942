"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list) or hasattr(value, "asDict"):
        return tuple(value)
    return value


def normalize(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, digits: int = 6):
    """Equal as multisets (or as sequences when ``ordered``), doubles rounded."""
    left, right = normalize(spark_rows, digits), normalize(duck_rows, digits)
    if ordered:
        assert left == right
        return
    lc, rc = Counter(left), Counter(right)
    only_spark = list((lc - rc).elements())[:5]
    only_duck = list((rc - lc).elements())[:5]
    assert lc == rc, f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
