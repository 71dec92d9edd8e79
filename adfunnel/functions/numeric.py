"""Exact decimal amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bids and sums of them, which may have fractions.
MONEY = "decimal(18,4)"


def half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` as DOUBLE.

    The division runs in decimals, so a tie such as 23/40 = 0.575 rounds to 0.58
    rather than falling either side through binary floating point. NULL when
    either side is NULL or the denominator is 0.
    """
    num = numerator.cast("decimal(28,8)")
    den = denominator.cast("decimal(20,0)")
    return F.when(den != 0, F.round(num / den, places)).cast("double")
