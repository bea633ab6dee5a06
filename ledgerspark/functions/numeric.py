"""Numeric expressions with the package's NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Doubles at or beyond 2**52 are already whole numbers; rounding them through
# a 64-bit integer could saturate, so they are kept as they are.
WHOLE_DOUBLE_LIMIT = float(2 ** 52)


def safe_log_ratio(current: Column, previous: Column) -> Column:
    """ln(current / previous), NULL unless both prices are positive."""
    return F.when((current > 0) & (previous > 0), F.log(F.try_divide(current, previous)))
