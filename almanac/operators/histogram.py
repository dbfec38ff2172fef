"""Equal-width histograms that keep empty bins.

Binning is one arithmetic expression per row (no sort, no UDF); counting is a
hash aggregate with map-side partial counts, so a hot group or bin costs one
partial row per task before the shuffle. Empty bins are restored from a bin
grid whose size is the bin count, never the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_edge(lo: float, width: float, b, n_bins: int | None = None) -> Column:
    """Lower edge of bin ``b``: ``lo + b * span / n`` (the edge every bin test uses).

    Multiplying before dividing keeps edges of decimal bins exact where they
    can be (bin 3 of ten over [0, 1] starts at 0.3, not 0.30000000000000004).
    """
    b = F.col(b) if isinstance(b, str) else b
    if n_bins is None:
        return F.lit(float(lo)) + b.cast("double") * F.lit(float(width))
    span = float(width) * n_bins
    return F.lit(float(lo)) + b.cast("double") * F.lit(span) / F.lit(float(n_bins))


def bin_index(v, lo: float, width: float, n_bins: int) -> Column:
    """0-based bin of ``v`` on ``n_bins`` bins of ``width`` from ``lo``.

    Bins are ``[edge_b, edge_b+1)`` with the last also closed at the top.
    Values outside the range, NULL or NaN get NULL. The first guess
    ``floor((v - lo) / width)`` is corrected against the exact edges, so a
    value on an edge never lands in the neighbouring bin through rounding.
    """
    v = F.col(v) if isinstance(v, str) else v
    hi = float(lo) + n_bins * float(width)
    guess = F.floor((v - F.lit(float(lo))) / F.lit(float(width)))
    fixed = (F.when(v < bin_edge(lo, width, guess, n_bins), guess - 1)
             .when(v >= bin_edge(lo, width, guess + 1, n_bins), guess + 1)
             .otherwise(guess))
    return (F.when(v.isNull() | F.isnan(v) | (v < F.lit(float(lo))) | (v > F.lit(hi)),
                   F.lit(None).cast("int"))
            .when(v == F.lit(hi), F.lit(n_bins - 1))
            .otherwise(F.least(fixed, F.lit(n_bins - 1)).cast("int")))


def histogram(df: DataFrame, value, lo: float, width: float, n_bins: int) -> DataFrame:
    """``bin, lo, hi, n`` over the whole table; exactly ``n_bins`` rows."""
    counts = (df.select(bin_index(value, lo, width, n_bins).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = df.sparkSession.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", bin_edge(lo, width, "bin", n_bins).alias("lo"),
                    bin_edge(lo, width, F.col("bin") + 1, n_bins).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def grouped_histogram(df: DataFrame, group_cols: Sequence[str], value, lo: float,
                      width: float, n_bins: int) -> DataFrame:
    """``*groups, bin, lo, hi, n`` for every group present in ``df`` and every bin.

    A group is present when it has any row, even if none of its values falls
    in range. Per group the non-empty bins are gathered into a map of at most
    ``n_bins`` entries and expanded over the full bin sequence, so no cross
    join with the group list is needed.
    """
    groups = list(group_cols)
    counts = (df.select(*groups, bin_index(value, lo, width, n_bins).alias("bin"))
              .groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("n")))
    per_group = counts.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(
            F.when(F.col("bin").isNotNull(), F.struct("bin", "n")))).alias("_m"))
    bins = F.sequence(F.lit(0), F.lit(n_bins - 1))
    return (per_group.select(*groups, "_m", F.explode(bins).alias("bin"))
            .select(*groups, "bin", bin_edge(lo, width, "bin", n_bins).alias("lo"),
                    bin_edge(lo, width, F.col("bin") + 1, n_bins).alias("hi"),
                    F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("bigint")
                    .alias("n")))
