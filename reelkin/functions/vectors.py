"""Expressions for vectors stored as numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Return the dot product of two equal-length vectors as a double, or null if either is null."""
    products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
    return F.expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def l2_normalize(vector: str) -> Column:
    """Scale a vector to unit L2 norm, as doubles. The zero vector is unchanged."""
    scaled = f"transform({vector}, x -> if(squares > 0, x / sqrt(squares), 0D))"
    return F.expr(
        f"aggregate({vector}, 0D, (total, x) -> total + double(x) * x, squares -> {scaled})"
    )


def vector_sum(vector: str, dim: int) -> Column:
    """Aggregate vectors of dimension `dim` into their element-wise sum."""
    sums = ", ".join(f"sum({vector}[{index}])" for index in range(dim))
    return F.expr(f"CAST(array({sums}) AS array<double>)")
