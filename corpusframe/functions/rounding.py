"""Rounding of doubles to a fixed number of decimals, as Python's ``round`` does.

Python rounds the exact binary value of a double and breaks exact ties to
even: ``round(2.675, 2) == 2.67`` because 2.675 is stored as 2.67499999...,
and ``round(0.125, 2) == 0.12``.  Spark's ``round`` and ``bround`` first
convert the double to a decimal through its shortest string, which gives
2.68.  Java's ``DecimalFormat`` (behind ``format_number`` with a pattern)
rounds the exact binary value half-to-even, so formatting and parsing back
reproduces Python's result while staying inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_exact(col: Column | str, decimals: int = 2) -> Column:
    """Round a double column like Python's ``round(x, decimals)``."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", c.cast("double"), F.lit(pattern)).cast("double")
