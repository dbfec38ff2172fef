"""Tokenising text with built-in expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are ASCII letters, ASCII digits and '_'; every run of other
# characters separates words. "Don't café_1 naïve" gives don, t, caf, _1, na, ve.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def word_array(text, pattern: str = NON_WORD_RUN) -> Column:
    """Lower-cased (Unicode) words of ``text`` as an array, empty tokens removed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(text), pattern), lambda w: w != F.lit(""))
