"""Ranking and row numbering without sending an entire table or group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.sources.scratch import materialize

Order = Sequence[str | Column]

# Each pass of `exact_quantiles` narrows the search by this many bits of the value.
HISTOGRAM_BITS = 16


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in ``pos``.

    For `k` up to 1,000, Spark applies the limit map-side before the shuffle, so each map task
    emits at most `k` rows for a hot group.
    """
    ranked = rows.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"pos <= {k}").withColumn("pos", F.col("pos").cast("long"))


def top_rows(rows: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows, numbered from 1 in ``pos``. Only those rows reach the single-partition window."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return rows.orderBy(*order_by).limit(k).withColumn("pos", position)


def collect_ordered_list(value: str, by: str = "pos") -> Column:
    """Aggregate the values of a bounded group, such as a top k, into an array ordered by `by`."""
    return F.expr(f"sort_array(collect_list(struct({by}, {value} AS value))).value")


def number_rows(rows: DataFrame, order_by: Order, output_col: str = "pos") -> DataFrame:
    """Assign consecutive row numbers from 1 according to `order_by`, which must have no ties.

    Rows are range-partitioned, sorted and numbered per partition. Only partition statistics are collected.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        index: start - min_id
        for (index, min_id, _), start in zip(partition_stats, start_numbers)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return sorted_rows.select(
        *rows.columns,
        F.expr(f"_serial + array({offsets_sql})[_range]").alias(output_col),
    )


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[int | None]:
    """Compute exact quantiles of an integer column: the ``ceil(p * n)``-th smallest of n values for each p.

    Instead of sorting, each pass builds a histogram of the next `HISTOGRAM_BITS` bits within the buckets
    containing a target rank, so epoch seconds take two passes. Each quantile is None if there are no values.
    """
    value = F.col(column)
    count, low, high = rows.agg(F.count(value), F.min(value), F.max(value)).first()
    if count == 0:
        return [None] * len(probabilities)
    searches = [(low, high, max(1, math.ceil(p * count))) for p in probabilities]
    shift = (high - low).bit_length()
    while shift > 0:
        shift = max(0, shift - HISTOGRAM_BITS)
        in_search_range = reduce(
            or_, (value.between(low, high) for low, high, _ in searches)
        )
        buckets = (
            rows.filter(in_search_range).groupBy(F.shiftright(value, shift)).count()
        )
        histogram = sorted(buckets.collect())
        searches = [
            _find_quantile_bucket(histogram, shift, *search) for search in searches
        ]
    return [low for low, _, _ in searches]


def _find_quantile_bucket(
    histogram: list[tuple[int, int]], shift: int, low: int, high: int, rank: int
) -> tuple[int, int, int]:
    """Return the bounds of the bucket containing the `rank`-th value from `low`, and its rank in that bucket."""
    for bucket, size in histogram:
        if low >> shift <= bucket <= high >> shift:
            if rank <= size:
                return bucket << shift, ((bucket + 1) << shift) - 1, rank
            rank -= size
    raise RuntimeError("The input changed between two passes over it.")
