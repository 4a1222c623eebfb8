"""The exact median against a plain one, on columns that need several passes."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from cinerank.operators.median import exact_median


@pytest.mark.parametrize("rows", [1, 2, 7, 30_000, 30_001])
@pytest.mark.parametrize("value", ["rand(5)", "round(rand(7) * 3)", "if(id % 2 = 0, 90, rand(3) * 200)",
                                   "if(rand(1) < 0.3, null, rand(2))"])
def test_median_is_exact(spark, rows, value):
    numbers = spark.range(rows).select(F.expr(value).alias("x")).persist()
    plain = [row.x for row in numbers.collect() if row.x is not None]
    for few in (10, 200_000):
        median, size = exact_median(numbers, "x", few)
        assert size == len(plain)
        assert median == (statistics.median(plain) if plain else None)


def test_columns_without_numbers(spark):
    assert exact_median(spark.range(3).select(F.lit(None).alias("x")), "x") == (None, 0)
