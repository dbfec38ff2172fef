"""Fetching a row of one data set by an index computed in the rows of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows asking for index 0 are split into.
PARTS = 256


def _parts(index: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(F.lit(PARTS) / (F.greatest(index, F.lit(0)) + 1))).cast("int")


def join_by_index(rows: DataFrame, at: Column, split_by: str, reference: DataFrame, index: str) -> DataFrame:
    """``rows`` with the columns of the ``reference`` row whose ``index`` equals ``at``, or nulls.

    Every data set has a row 0, but only long ones a row 1000, so low indexes are
    asked for most: of n rows at most n / (i + 1) have index i. Those rows are split
    by ``split_by`` into as many parts as this bound calls for, and the few reference
    rows with low indexes are copied to each part.
    """
    copies = reference.withColumn("_part", F.explode(F.sequence(F.lit(0), _parts(F.col(index)) - 1)))
    asking = rows.withColumn("_at", at).withColumn("_own", F.pmod(F.xxhash64(split_by), _parts(F.col("_at"))).cast("int"))
    return (asking.join(copies, (F.col("_at") == F.col(index)) & (F.col("_own") == F.col("_part")), "left")
            .drop("_at", "_own", "_part", index))
