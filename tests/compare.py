"""Multiset comparison of result rows from Spark and from the SQL check."""

import datetime
import decimal
import math
from collections import Counter


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.6g}")
    if isinstance(value, int):
        return value
    if isinstance(value, datetime.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, label=""):
    a, e = normalize(actual), normalize(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
                         f"missing {missing}; extra {extra}")
