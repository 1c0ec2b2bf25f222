"""Tests for distributed ranking, row numbering and quantiles."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelkin.operators.ordering import number_rows, top_per_group, exact_quantiles
from tests.comparison import assert_same_rows
from tests.made_up import LARGEST, SMALLEST


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        numbered_df = number_rows(spark.range(0, 3000, 3), [F.desc("id")])
    finally:
        spark.conf.unset(conf_key)
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df, [(2997 - 3 * index, index + 1) for index in range(1000)]
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_per_group(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 100
    ).explain()
    plan = capsys.readouterr().out
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "values",
    [
        [4],
        [3] * 9 + [None, 8],
        [SMALLEST, -1, 0, 1, LARGEST - 1, LARGEST],
        random.Random(1).choices(range(-(10**9), 10**9, 99_991), k=500),
    ],
    ids=["single", "ties", "extremes", "spread"],
)
def test_quantiles_are_exact(spark, values):
    probabilities = [
        Fraction(1, 100),
        Fraction(1, 2),
        Fraction(8, 10),
        Fraction(9, 10),
        Fraction(1),
    ]
    sorted_values = sorted(value for value in values if value is not None)
    df = spark.createDataFrame([(value,) for value in values], "ts long")
    expected = [
        sorted_values[math.ceil(p * len(sorted_values)) - 1] for p in probabilities
    ]
    assert exact_quantiles(df, "ts", probabilities) == expected
