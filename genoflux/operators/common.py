"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def spread_null_key(key: Column, row_id: Column, tag: str) -> Column:
    """Join key whose nulls become unique values that match nothing.

    Rows without a key would all hash to one shuffle partition in an outer join; giving
    each its own never-matching value spreads them evenly across tasks.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit(f"\u0001{tag}:"), row_id.cast("string")))


def interval_bins(start: Column, end: Column, width: int) -> Column:
    """Every bin index of width ``width`` that the half-open interval [start, end) touches."""
    return F.sequence(F.floor(start / width), F.floor(F.greatest(end - 1, start) / width))
