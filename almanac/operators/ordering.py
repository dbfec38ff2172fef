"""Order-dependent operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(group).orderBy(idx)`` puts a whole group into one
task. When one data set holds a third of all rows that task becomes the job.
These operators cut every group into fixed-size blocks of the integer order
key and shuffle once, by (group, block). Inside a block ordinary windows do
the work (at most ``block_size`` rows each); what crosses a block boundary
(the previous block's last row, the next block's first row, the totals of
all earlier blocks) comes from a per-block summary with one row per block,
computed on the already-partitioned rows and joined back.

Every step is deterministic, so a lost executor recomputes the same numbers.
Group columns must be non-NULL and the order column unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.session import materialize

DEFAULT_BLOCK = 1 << 20
BLOCK = "__blk"


def with_blocks(df: DataFrame, order_col: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Tag rows with their block of ``order_col`` (kept if already present)."""
    if BLOCK in df.columns:
        return df
    return df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block_size)))


def _in_block(groups: list[str], order_col: str) -> Window:
    return Window.partitionBy(*groups, BLOCK).orderBy(order_col)


def _across_blocks(groups: list[str]) -> Window:
    return Window.partitionBy(*groups).orderBy(BLOCK)


def sequence_neighbours(df: DataFrame, group_cols: Sequence[str], order_col: str,
                        lag_cols: Sequence[str] = (), lead_cols: Sequence[str] = (),
                        position: str | None = None,
                        block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` (the neighbouring row's value in the group's order)
    and optionally a dense 0-based ``position`` within the group.

    One shuffle by (group, block). Missing neighbours (a group's first or last
    row) give NULL. The block tag column stays on the result so a following
    blocked operator reuses the same partitioning.
    """
    groups = list(group_cols)
    lag_cols, lead_cols = list(lag_cols), list(lead_cols)
    x = with_blocks(df, order_col, block_size)
    w = _in_block(groups, order_col)
    x = x.select("*", F.row_number().over(w).alias("__rn"),
                 F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)).alias("__bn"),
                 *[F.lag(c).over(w).alias(f"__lag_{c}") for c in lag_cols],
                 *[F.lead(c).over(w).alias(f"__lead_{c}") for c in lead_cols])
    # The summary reads the window's own columns, so it is computed from the same
    # partitioned rows (one exchange, reused) rather than a second scan.
    summary = x.groupBy(*groups, BLOCK).agg(
        F.max("__bn").alias("__n"),
        F.max_by(F.struct(*[F.col(c) for c in lag_cols] or [F.lit(0).alias("_")]),
                 order_col).alias("__last"),
        F.min_by(F.struct(*[F.col(c) for c in lead_cols] or [F.lit(0).alias("_")]),
                 order_col).alias("__first"))
    across = _across_blocks(groups)
    summary = summary.select(
        *groups, F.col(BLOCK).alias("__sblk"),
        F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"),
        F.lag("__last").over(across).alias("__prev_last"),
        F.lead("__first").over(across).alias("__next_first"))
    summary = summary.select(*[F.col(g).alias(f"__s_{g}") for g in groups], "__sblk", "__off",
                             "__prev_last", "__next_first")
    cond = [x[g] == summary[f"__s_{g}"] for g in groups] + [x[BLOCK] == summary["__sblk"]]
    j = x.join(summary, cond, "inner")
    first_in_block = F.col("__rn") == 1
    last_in_block = F.col("__rn") == F.col("__bn")
    out = [F.col(c) for c in x.columns if not c.startswith("__") or c == BLOCK]
    out += [F.when(first_in_block, F.col(f"__prev_last.{c}")).otherwise(F.col(f"__lag_{c}"))
            .alias(f"prev_{c}") for c in lag_cols]
    out += [F.when(last_in_block, F.col(f"__next_first.{c}")).otherwise(F.col(f"__lead_{c}"))
            .alias(f"next_{c}") for c in lead_cols]
    if position:
        out.append((F.col("__off") + F.col("__rn") - 1).cast("bigint").alias(position))
    return j.select(*out)


def dense_position(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   out: str = "pos", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: 0-based dense position of each row within its group by ``order_col``."""
    return sequence_neighbours(df, group_cols, order_col, position=out,
                               block_size=block_size).drop(BLOCK)


def running_sum(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str,
                out: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: inclusive running sum of ``value_col`` within each group by ``order_col``.

    Reuses an existing block tag (and so the partitioning of a preceding
    blocked operator) when the input carries one.
    """
    groups = list(group_cols)
    x = with_blocks(df, order_col, block_size)
    w = _in_block(groups, order_col)
    x = x.select("*", F.sum(value_col).over(w.rowsBetween(Window.unboundedPreceding,
                                                           Window.currentRow)).alias("__in"),
                 F.sum(value_col).over(w.rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)).alias("__bt"))
    totals = x.groupBy(*groups, BLOCK).agg(F.max("__bt").alias("__t"))
    before = _across_blocks(groups).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"__s_{g}") for g in groups],
                            F.col(BLOCK).alias("__sblk"),
                            F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    cond = [x[g] == offsets[f"__s_{g}"] for g in groups] + [x[BLOCK] == offsets["__sblk"]]
    j = x.join(offsets, cond, "inner")
    keep = [c for c in x.columns if c not in ("__in", "__bt")]
    return j.select(*keep, (F.col("__off") + F.col("__in")).alias(out))


def sum_of_earlier_rows(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over all rows with a smaller ``order_col``, which is unique.

    Rows are dealt out in ranges of the order column, wherever its values lie.
    Each range is summed in its own task, and only one total for each range
    passes through a single one. The ranges are stored, as they aren't the same
    when they are drawn again.
    """
    ranged = materialize(df.repartitionByRange(order_col).withColumn("__range", F.spark_partition_id()))
    so_far = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("__range").agg(F.sum(value_col).alias("__total")).select(
        "__range", F.coalesce(F.sum("__total").over(so_far), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("__within", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    return within.join(totals, "__range").select(*df.columns, (F.col("__before") + F.col("__within")).alias(out))
