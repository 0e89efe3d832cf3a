"""Shared helpers: normalise result rows so Spark and DuckDB rows compare as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in tuple(r)) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark only {len(list((a - b).elements()))}: {only_a}\nsql only {len(list((b - a).elements()))}: {only_b}"


def same_rows(spark_rows, sql_rows) -> bool:
    return normalise(spark_rows) == normalise(sql_rows)
