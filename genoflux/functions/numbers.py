"""Strict parsing of numbers written as text in study files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number, optionally signed and padded with spaces.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
WHOLE_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def finite_double(text: Column) -> Column:
    """The number written in ``text``, or null when it is not a finite number.

    NA, empty, ``nan``, ``inf`` and any other text give null; Java-only spellings such
    as ``1.5d`` or hex floats are refused as well.
    """
    value = F.trim(text).try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < float("inf")), value)


def whole_number(text: Column) -> Column:
    """The whole number written in ``text`` as bigint, else null."""
    return F.when(text.rlike(WHOLE_PATTERN), F.trim(text).try_cast("bigint"))
