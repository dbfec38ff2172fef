"""Piecewise-linear colour scales as Catalyst expressions.

A scale is a list of ``(value, argb)`` stops. For a measure ``t``:

* below the first stop: the first colour; at or above the last stop: the last;
* otherwise the lower stop is the last one at or below ``t`` and the upper the
  first one strictly above; with ``f = (t - lower) / (upper - lower)`` each
  8-bit channel (alpha, red, green, blue) is ``floor(c1 + (c2 - c1) * f)``;
* NULL stays NULL and NaN takes the last colour.

The result is the unsigned packed value ``a*2^24 + r*2^16 + g*2^8 + b`` as a
bigint. The whole scale compiles into one ``CASE`` expression, so colouring a
table costs no extra pass and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scales used by the chart jobs, as (value, ARGB) stops.
BLUE_GREEN_RED_0_100 = [(0.0, 0xFF0000FF), (50.0, 0xFF00FF00), (100.0, 0xFFFF0000)]
BLACK_GREEN_BLUE_0_60 = [(0.0, 0xFF000000), (50.0, 0xFF00FF00), (60.0, 0xFF0000FF)]
BLACK_GREEN_BLUE_0_6 = [(0.0, 0xFF000000), (1.0, 0xFF00FF00), (6.0, 0xFF0000FF)]
BLUE_GREEN_RED_0_8 = [(0.0, 0xFF0000FF), (4.0, 0xFF00FF00), (8.0, 0xFFFF0000)]


def channels(argb: int) -> tuple[int, int, int, int]:
    """Split a packed ARGB value into (alpha, red, green, blue)."""
    return (argb >> 24) & 255, (argb >> 16) & 255, (argb >> 8) & 255, argb & 255


def _pack(a, r, g, b) -> Column:
    return (a * F.lit(16777216) + r * F.lit(65536) + g * F.lit(256) + b).cast("bigint")


def _constant(argb: int) -> Column:
    return F.lit(int(argb) & 0xFFFFFFFF).cast("bigint")


def colour_scale(t, stops: Sequence[tuple[float, int]]) -> Column:
    """Colour of ``t`` on the given stops, as an unsigned ARGB bigint."""
    t = F.col(t) if isinstance(t, str) else t
    if not stops:
        raise ValueError("a colour scale needs at least one stop")
    stops = sorted(((float(v), int(c)) for v, c in stops), key=lambda s: s[0])
    first, last = stops[0][1], stops[-1][1]
    expr = (F.when(t.isNull(), F.lit(None).cast("bigint"))
            .when(F.isnan(t), _constant(last))
            .when(t < F.lit(stops[0][0]), _constant(first)))
    for (v1, c1), (v2, c2) in zip(stops, stops[1:]):
        if v2 <= v1:
            continue
        f = (t - F.lit(v1)) / F.lit(v2 - v1)
        parts = [F.floor(F.lit(float(a)) + F.lit(float(b - a)) * f)
                 for a, b in zip(channels(c1), channels(c2))]
        expr = expr.when(t < F.lit(v2), _pack(*parts))
    return expr.otherwise(_constant(last))
