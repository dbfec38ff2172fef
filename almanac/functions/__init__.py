"""Reusable column expressions."""

from almanac.functions.colour import colour_scale
from almanac.functions.parsing import (digits_as_int, field, fixed_number, fixed_slice,
                                       number_or_default, number_or_null, strict_day,
                                       strict_integer, strip_whitespace)
from almanac.functions.text import word_array

__all__ = [
    "colour_scale", "digits_as_int", "field", "fixed_number", "fixed_slice",
    "number_or_default", "number_or_null", "strict_day", "strict_integer",
    "strip_whitespace", "word_array",
]
