"""Numeric helpers used on report outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_round(c: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double.

    Rounding the binary double directly makes results depend on representation
    error (1.005 is stored just below 1.005); going through ``decimal(38, 9)``
    rounds the value as it is printed.  Applied once, on final outputs only.
    """
    return F.round(c.try_cast("decimal(38,9)"), digits).cast("double")


def zero_safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is zero or null."""
    return F.when(den != 0, num / den)
