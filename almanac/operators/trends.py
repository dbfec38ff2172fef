"""Least-squares trends per group over short series.

The series of a group (for example one value per year) are gathered into
an array whose length is bounded by the number of distinct x values, and
the slope is evaluated exactly as defined, with the means subtracted first,
by higher-order array functions in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_trend(df: DataFrame, group_cols: Sequence[str], x: str, y: str,
                 min_points: int = 3) -> DataFrame:
    """Per group with at least ``min_points`` rows: ``n, slope, mean_x, mean_y``.

    ``slope = sum((x - mean_x)(y - mean_y)) / sum((x - mean_x)^2)``, each row
    weighted equally; NULL when all x are equal. Rows should be one per x
    (aggregate first); the gathered arrays hold one entry per row.
    """
    groups = list(group_cols)
    per = (df.groupBy(*groups)
           .agg(F.collect_list(F.struct(F.col(x).cast("double").alias("x"),
                                        F.col(y).cast("double").alias("y"))).alias("p"))
           .where(F.size("p") >= min_points))
    n = F.size("p")
    mx = F.aggregate("p", F.lit(0.0), lambda a, e: a + e["x"]) / n
    my = F.aggregate("p", F.lit(0.0), lambda a, e: a + e["y"]) / n
    with_means = per.select(*groups, "p", n.cast("bigint").alias("n"), mx.alias("mean_x"),
                            my.alias("mean_y"))
    sxy = F.aggregate("p", F.lit(0.0), lambda a, e: a + (e["x"] - F.col("mean_x"))
                      * (e["y"] - F.col("mean_y")))
    sxx = F.aggregate("p", F.lit(0.0), lambda a, e: a + (e["x"] - F.col("mean_x"))
                      * (e["x"] - F.col("mean_x")))
    return with_means.select(*groups, "n", F.when(sxx > 0, sxy / sxx).alias("slope"),
                             "mean_x", "mean_y")
