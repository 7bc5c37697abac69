"""Strict numeric coercion of text intensity cells.

Export files carry intensities as text. A cell counts as a number only when,
trimmed of white space, it is an optional sign, digits with an optional
fractional part (or a point and digits) and an optional exponent. Everything
else -- ``NaN``, ``inf``, empty text, ``1,234``, ``Filtered`` -- becomes NULL.
Spark's own cast is more lenient (it accepts ``1.5d`` and ``NaN``), so the
pattern guards the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text pattern of a decimal number, applied after trimming white space.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space: what \s stands for in patterns.
_SPACES = " \t\n\x0b\f\r"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines)."""
    return F.btrim(col, F.lit(_SPACES))


def is_number_text(col: Column) -> Column:
    """True when the text is a number under the strict rule, NULL for NULL."""
    return strip_space(col).rlike(NUMBER_PATTERN)


def coerce_double(col: Column) -> Column:
    """Text to double under the strict rule; anything else is NULL.

    Six cells of every exported row come through here, so each is searched by one pattern only.
    """
    trimmed = strip_space(col)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def nan_to_null(col: Column) -> Column:
    """Map floating NaN to SQL NULL so comparisons behave as missing."""
    return F.when(~F.isnan(col), col)


def neg_log10(col: Column) -> Column:
    """-log10(x) with x = 0 giving +Infinity and NULL staying NULL."""
    return F.when(col == 0, F.lit(float("inf"))).otherwise(-F.log10(col))
