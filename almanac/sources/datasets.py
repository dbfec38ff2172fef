"""Row-addressed numeric data sets, and evenly spaced ranges to evaluate functions on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_SET_SCHEMA = "set_id bigint, row_idx bigint, x array<double>, s array<string>, k array<int>"


def data_set(spark: SparkSession, rows: Sequence[Sequence[float]], set_id: int = 0) -> DataFrame:
    """A data set from rows of numbers: row i gets ``row_idx`` i and ``x`` = the numbers.

    Meant for small hand-made inputs (parameters, examples); large data sets
    are read from tables.
    """
    data = [(int(set_id), i, [float(v) for v in r], [], []) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, DATA_SET_SCHEMA)


def evenly_spaced(spark: SparkSession, lo: float, hi: float, n: int, name: str = "x") -> DataFrame:
    """``n`` evenly spaced values from ``lo`` to ``hi`` inclusive, with their index ``i``.

    ``x_i = lo + i * (hi - lo) / (n - 1)``: multiplying before dividing keeps
    decimal grids exact where they can be (i / 100 rather than i * 0.01).
    Generated by ``spark.range``, so it is split like any other table.
    """
    span = float(hi) - float(lo)
    x = F.lit(float(lo)) + F.col("id").cast("double") * F.lit(span) / F.lit(float(max(n - 1, 1)))
    return spark.range(n).select(F.col("id").alias("i"), x.alias(name))
