"""Statistical expressions that are robust to degenerate input and floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of doubles depend on the order of addition. Treat differences below this precision as rounding error.
DECIMALS = 9
EPSILON = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Return 0 if `value` is within `EPSILON` of zero, otherwise `value`."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def desc_rounded(score: str) -> Column:
    """Return a descending sort order on `score`, rounded so that floating-point error does not break ties."""
    return F.expr(f"floor({score} * 1e{DECIMALS} + 0.5D)").desc()


def pearson(x: str, y: str) -> Column:
    """Compute Pearson's r over a group, clamped to [-1, 1]. Null for under two rows or a constant column.

    Spark's ``corr`` raises on a constant column in ANSI mode. Constant columns are detected by comparing
    min and max, since a standard deviation merged across partitions may not be exactly 0.
    """
    corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    is_defined = f"min({x}) < max({x}) AND min({y}) < max({y}) AND {corr} IS NOT NULL"
    return snap_to_zero(
        F.expr(f"CASE WHEN {is_defined} THEN greatest(-1, least(1, {corr})) END")
    )
