"""The record holding a group's extreme value, and every record tied with it.

``extreme_row`` is one aggregate (an ordered-struct min or max) instead of a
sort or a window, so a group holding a third of all rows is reduced inside
each task before the shuffle. ``rows_at_extreme`` joins the per-group
extreme back on (group, value), which spreads a hot group over its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extreme_record(value: str, order: str, fields: Sequence[str | Column], highest: bool = True,
                   ties: str = "first") -> Column:
    """Aggregate that gives ``fields`` of the row with the highest (or lowest) ``value``, as a struct.

    Among rows with the same extreme value, ``ties="first"`` keeps the one
    with the smallest ``order`` and ``"last"`` the largest. NULL values never
    win while the group has a value.
    """
    key = F.col(value) if highest else -F.col(value)
    tie = F.col(order) if ties == "last" else -F.col(order)
    return F.max(F.when(F.col(value).isNotNull(),
                        F.struct(key.alias("_k"), tie.alias("_t"), F.struct(*fields).alias("_r"))))["_r"]


def extreme_row(df: DataFrame, group_cols: Sequence[str], value: str, order: str,
                fields: Sequence[str], highest: bool = True, ties: str = "first") -> DataFrame:
    """Per group, the row that ``extreme_record`` picks. Output: ``*group_cols, *fields``."""
    groups = list(group_cols)
    return (df.groupBy(*groups).agg(extreme_record(value, order, fields, highest, ties).alias("_b"))
            .select(*groups, *[F.col(f"_b.{f}").alias(f) for f in fields]))


def rows_at_extreme(df: DataFrame, group_cols: Sequence[str], value: str,
                    highest: bool = True) -> DataFrame:
    """Every row whose ``value`` equals its group's highest (or lowest) value."""
    groups = list(group_cols)
    agg = F.max(value) if highest else F.min(value)
    top = df.groupBy(*groups).agg(agg.alias("_x")).select(
        *[F.col(g).alias(f"_g_{g}") for g in groups], "_x")
    cond = [df[g] == top[f"_g_{g}"] for g in groups] + [df[value] == top["_x"]]
    return df.join(top, cond, "inner").select(*df.columns)
