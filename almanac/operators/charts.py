"""Chart-table operators: tables a plotting tool reads directly, built with DataFrame ops.

None of these draws or collects. Per-row geometry is column arithmetic;
anything ordered (stacking, category positions) is a window over a group
whose size is the number of series or categories, never the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.histogram import bin_edge, bin_index

BLACK = 0xFF000000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scatter_table(df: DataFrame, x, y, size=10.0, argb=BLACK, keep: Sequence[str] = ()) -> DataFrame:
    """``*keep, x, y, size, argb`` points; size and colour are columns or constants."""
    size_col = _c(size) if isinstance(size, (str, Column)) else F.lit(float(size))
    argb_col = _c(argb) if isinstance(argb, (str, Column)) else F.lit(int(argb)).cast("bigint")
    return df.select(*keep, _c(x).cast("double").alias("x"), _c(y).cast("double").alias("y"),
                     size_col.cast("double").alias("size"), argb_col.alias("argb"))


def error_intervals(df: DataFrame, x, y, x_error=None, y_error=None) -> DataFrame:
    """Add ``x_lo, x_hi`` and/or ``y_lo, y_hi`` as value -/+ error (either may be omitted)."""
    out = df
    if x_error is not None:
        out = out.withColumns({"x_lo": _c(x) - _c(x_error), "x_hi": _c(x) + _c(x_error)})
    if y_error is not None:
        out = out.withColumns({"y_lo": _c(y) - _c(y_error), "y_hi": _c(y) + _c(y_error)})
    return out


def bar_table(values: DataFrame, categories: DataFrame, category: str, category_order: str,
              series: str, slot: str, value: str, stacked: bool = True, frac: float = 0.8,
              slots: int | None = None) -> DataFrame:
    """One bar per row of ``values`` (a category, a series, its 0-based ``slot`` and a value).

    ``categories`` lists every category with its ``category_order``; category
    i (0-based in that order, categories without bars included) spans
    [i, i+1) and its bars fill the middle ``frac``. Stacked bars share x and
    start where the category's lower slots end (negative values stack down
    from the running total). Side by side, the width is split into ``slots``
    equal parts (by default the highest slot + 1). Output: ``category,
    series, x0, x1, y0, y1``.
    """
    cats = categories.select(
        category, (F.row_number().over(Window.orderBy(category_order, category)) - 1).alias("_i"))
    rows = values.join(cats, category)
    i = F.col("_i").cast("double")
    left = i + F.lit((1 - frac) / 2)
    if stacked:
        below = Window.partitionBy(category).orderBy(slot).rowsBetween(
            Window.unboundedPreceding, -1)
        y0 = F.coalesce(F.sum(value).over(below), F.lit(0.0))
        return rows.select(category, series, left.alias("x0"), (left + F.lit(frac)).alias("x1"),
                           y0.cast("double").alias("y0"),
                           (y0 + F.col(value)).cast("double").alias("y1"))
    m = F.lit(slots) if slots else F.max(slot).over(Window.partitionBy()) + 1
    width = F.lit(frac) / m
    x0 = left + F.col(slot) * width
    return rows.select(category, series, x0.alias("x0"), (x0 + width).alias("x1"),
                       F.lit(0.0).alias("y0"), F.col(value).cast("double").alias("y1"))


def stacked_histogram_table(df: DataFrame, series: Sequence[str], lo: float, width: float,
                            n_bins: int) -> DataFrame:
    """Histograms of several value columns on shared bins, stacked in the given order.

    One aggregate counts every series per bin (a value row becomes one
    (series, bin) pair per series); stack offsets are running sums over the
    series of each bin. Every bin and series appears, empty ones with 0.
    Output: ``bin, lo, hi, series, n, y0, y1``.
    """
    series = list(series)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("s"), bin_index(F.col(c), lo, width, n_bins).alias("bin"))
        for k, c in enumerate(series)])).alias("p")).select("p.*")
    counts = (pairs.where(F.col("bin").isNotNull()).groupBy("bin")
              .agg(*[F.count_if(F.col("s") == k).alias(f"n{k}") for k in range(len(series))]))
    grid = df.sparkSession.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    g = grid.join(counts, "bin", "left").select(
        "bin", *[F.coalesce(f"n{k}", F.lit(0)).alias(f"n{k}") for k in range(len(series))])
    entries = []
    below = F.lit(0)
    for k, name in enumerate(series):
        n = F.col(f"n{k}")
        entries.append(F.struct(F.lit(name).alias("series"), n.alias("n"),
                                below.cast("double").alias("y0"),
                                (below + n).cast("double").alias("y1")))
        below = below + n
    return (g.select("bin", bin_edge(lo, width, "bin", n_bins).alias("lo"),
                     bin_edge(lo, width, F.col("bin") + 1, n_bins).alias("hi"),
                     F.inline(F.array(*entries)))
            .select("bin", "lo", "hi", "series", F.col("n").cast("bigint").alias("n"), "y0", "y1"))


def facet_histogram(df: DataFrame, row_col: str, row_values: Sequence[str], col_col: str,
                    col_values: Sequence[str], value, lo: float, width: float, n_bins: int,
                    shared_y: str = "all", weight: str | None = None) -> DataFrame:
    """Histograms of ``value`` for every cell of a facet grid, on shared bins.

    A row counts once, or as often as its ``weight`` column says.

    Every (row, column) cell of the given values and every bin appears,
    empty ones with 0. ``y_max`` is the largest count over the whole grid
    (``shared_y="all"``) or over each grid row (``"row"``). The grid has
    ``len(rows) * len(cols) * n_bins`` rows whatever the input size.
    Output: ``<row_col>, <col_col>, bin, lo, hi, n, y_max``.
    """
    times = F.lit(1) if weight is None else F.col(weight)
    counts = (df.select(row_col, col_col, times.alias("_times"), bin_index(_c(value), lo, width, n_bins).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy(row_col, col_col, "bin").agg(F.sum("_times").alias("n")))
    nr, nc = len(row_values), len(col_values)
    cell = F.floor(F.col("id") / n_bins)
    grid = df.sparkSession.range(nr * nc * n_bins).select(
        F.element_at(F.array(*[F.lit(v) for v in row_values]),
                     (F.floor(cell / nc) + 1).cast("int")).alias(row_col),
        F.element_at(F.array(*[F.lit(v) for v in col_values]),
                     (cell % nc + 1).cast("int")).alias(col_col),
        (F.col("id") % n_bins).cast("int").alias("bin"))
    full = grid.join(counts, [row_col, col_col, "bin"], "left").select(
        row_col, col_col, "bin", bin_edge(lo, width, "bin", n_bins).alias("lo"),
        bin_edge(lo, width, F.col("bin") + 1, n_bins).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    scope = Window.partitionBy(row_col) if shared_y == "row" else Window.partitionBy()
    return full.withColumn("y_max", F.max("n").over(scope))


def stacked_bar_extents(df: DataFrame, category: str, value: str) -> DataFrame:
    """Value range of stacked bars: a bar is as high as its category's total, and starts at 0."""
    totals = df.where(~F.isnan(value)).groupBy(category).agg(F.sum(value).cast("double").alias("total"))
    return totals.agg(F.count(F.lit(1)).alias("n_bars"), F.least(F.lit(0.0), F.min("total")).alias("y_min"),
                      F.greatest(F.lit(0.0), F.max("total")).alias("y_max"))


def bin_extents(bins: DataFrame) -> DataFrame:
    """Range of a histogram with ``lo, hi, n``: all bins side by side, counts from 0."""
    return bins.agg(F.min("lo").alias("x_min"), F.max("hi").alias("x_max"), F.lit(0.0).alias("y_min"),
                    F.max("n").cast("double").alias("y_max"))
