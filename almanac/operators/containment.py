"""Joins on substring containment (no equality key).

``text contains needle`` has no hash key, so Spark could only run it as a nested
loop over all pairs. Here needles are joined by how they begin: every text is
expanded to its distinct short substrings, these are joined by equality to the
first characters of the needles, and the few candidates are then tested in full.
That is exact for unanchored, case-sensitive containment, and is one plan for
needle tables of any size.

NULL needles never match; an empty needle matches every text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a needle that serve as its key; shorter needles are keys themselves.
KEY_LENGTH = 4


def containment_join(texts: DataFrame, text_col: str, needles: DataFrame,
                     needle_cols: Sequence[str]) -> DataFrame:
    """Every (text row, needle row) pair whose text contains all of ``needle_cols``.

    The key comes from the first needle column, so the most selective one comes
    first. Matching is many-to-many and duplicates are kept: a needle row that
    appears twice matches twice.
    """
    key = F.substring(needles[needle_cols[0]], 1, KEY_LENGTH)
    lengths = needles.agg(F.collect_set(F.length(key))).first()[0]
    text = F.col(text_col)
    parts = (texts.withColumn("_at", F.explode(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))))
             .withColumn("_n", F.explode(F.lit(lengths).cast("array<int>")))
             .where(F.col("_at") + F.col("_n") <= F.length(text) + 1)
             .withColumn("_part", F.substring(text, F.col("_at"), F.col("_n")))
             .where(F.instr(text, F.col("_part")) == F.col("_at"))  # a part that comes again counts once
             .drop("_at", "_n"))
    joined = parts.join(needles, F.col("_part") == key).drop("_part")
    for column in needle_cols:
        joined = joined.where(text.contains(F.col(column)))
    return joined
