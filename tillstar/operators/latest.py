"""Latest row per key: the single step behind every dimension upsert.

``groupBy(key).agg(max(struct(order..., attrs...)))`` is a hash aggregate with
a map-side partial step, so a hot key (one product on a tenth of all lines)
is reduced inside each task before the shuffle and never lands whole in one
task. Struct comparison puts nulls lowest, which gives the tie-break by the
greatest attribute values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, attrs: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the attributes of its greatest ``(order..., attrs...)``.

    The ordering columns are returned too, so a stored dimension can later be
    merged with newer rows by the same rule.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in attrs])).alias("w")
    return (rows.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(winner)
            .select(key, *[F.col(f"w.{c}").alias(c) for c in attrs], *[F.col(f"w.{c}").alias(c) for c in order]))
