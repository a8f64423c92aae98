"""Rounding of amounts to cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(amount: Column) -> Column:
    """``rint(100 x) / 100`` in double arithmetic: halves go to the even cent.

    This differs from ``round(x, 2)``, which works on the decimal value: 1.005 is
    stored a hair below 1.005, so ``rint`` of 100.49999... gives 1.0.
    """
    return F.rint(amount * F.lit(100.0)) / F.lit(100.0)


def is_whole_cents(amount: Column, tolerance: float = 1e-6) -> Column:
    scaled = amount * F.lit(100.0)
    return F.abs(scaled - F.round(scaled)) <= F.lit(tolerance)
