"""Column expressions that turn raw text fields into typed values.

All of them return NULL for text that does not parse instead of failing the
job (the session runs with ANSI casts, where a plain ``cast`` of bad text
throws). They are plain Catalyst expressions, so they stay inside whole-stage
code generation and can be pushed below joins by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An observation day is exactly eight digits that form a real calendar date.
DAY_DIGITS = r"^[0-9]{8}\z"
# A whole number: optional minus sign, then digits (after trimming spaces).
INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal number; words such as NaN and suffixes such as 12d are text.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_in_month(year, month) -> Column:
    """Length of a month of the proleptic Gregorian calendar (NULL for a month outside 1..12)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .when(month.isin(4, 6, 9, 11), F.lit(30))
            .when((month >= 1) & (month <= 12), F.lit(31)))


def strict_day(c) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless eight digits forming a real date (year >= 1).

    The calendar check is integer arithmetic on the three digit groups, and
    the date is built only from parts already known to be valid, so no row
    goes through a text date formatter or its exception path.
    """
    c = _col(c)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 5, 2).try_cast("int")
    day = F.substring(c, 7, 2).try_cast("int")
    real = (year >= 1) & (day >= 1) & (day <= days_in_month(year, month))
    return F.when(c.rlike(DAY_DIGITS) & real, F.make_date(year, month, day))


def strict_integer(c) -> Column:
    """Text that is ``-?digits`` after trimming spaces, as a double; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("double"))


def number_or_null(c) -> Column:
    """Text to double, NULL when it is not a number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def number_or_default(c, default: float = -1.0) -> Column:
    """Text to double, ``default`` when it is not a number (``T``, ``M``, empty)."""
    return F.coalesce(number_or_null(c), F.lit(float(default)))


def int_or_null(c) -> Column:
    return F.trim(_col(c)).try_cast("int")


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def digits_as_int(c) -> Column:
    """Keep only the digits of a code and read them as int: ``M07`` gives 7."""
    return F.regexp_replace(_col(c), r"[^0-9]", "").try_cast("int")


def fixed_slice(line, start: int, end: int) -> Column:
    """Characters ``[start, end)`` (0-based, end excluded) of a fixed-width line."""
    return F.substring(_col(line), start + 1, end - start)


def fixed_number(line, start: int, end: int) -> Column:
    """A trimmed fixed-width slice as double.

    NULL when the slice is blank, not a number, or not fully inside the line.
    """
    line = _col(line)
    return F.when(F.length(line) >= end,
                  number_or_null(fixed_slice(line, start, end)))


def field(c, sep: str, n: int) -> Column:
    """The ``n``-th (0-based) field of ``c`` split on the literal ``sep``; NULL if absent."""
    return F.get(F.split(_col(c), _literal_pattern(sep)), n)


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def day_number(day) -> Column:
    """Days since 1970-01-01 of a date column (time-zone independent)."""
    return F.unix_date(_col(day))
