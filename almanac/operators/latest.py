"""One current row per key, chosen by an ordering: the merge rule of keyed tables.

``keep_latest`` takes, per key, the row with the greatest ordering tuple
(NULL sorts lowest). The rule is commutative, associative and idempotent,
so applying it to a table and a new batch, to batches in any order, or to
the same batch twice gives the same result; that is what lets keyed
tables merge releases and replays safely.

It is one aggregate over an ordered struct with a map-side partial step, so
a key repeated many times (re-sent readings) collapses inside each task
before the single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                fields: Sequence[str]) -> DataFrame:
    """Per key, ``fields`` of the row with the greatest ``order`` tuple: ``*keys, *fields``."""
    ordering = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}")
                for i, o in enumerate(order)]
    best = F.max(F.struct(*ordering, *[F.col(f).alias(f) for f in fields]))
    return (df.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, *[F.col(f"_b.{f}").alias(f) for f in fields]))
