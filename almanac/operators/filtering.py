"""Filtering on freshly parsed columns without parsing twice.

``df.select(parse(x).alias("p")).where(col("p").isNotNull())`` reads as one
parse per row, but the optimizer pushes the filter below the projection by
substituting the parse expression, so every surviving row is parsed twice
(once to test, once to output). ``keep_parsed`` applies the test through a
generator over the projected values instead: each row is parsed once, and
filters added later on the pass-through columns still reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_parsed(df: DataFrame, passthrough: Sequence[str], parsed: Sequence[str],
                condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` (over ``parsed`` columns) holds.

    Output columns: ``passthrough`` then ``parsed``, in that order.
    """
    row = F.struct(*[F.col(c).alias(c) for c in parsed])
    return df.select(*passthrough, F.inline(F.when(condition, F.array(row))))
