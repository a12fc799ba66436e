"""Tests for array aggregation and search functions across small array lengths."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import functions as F

from changetrail.functions.arrays import (
    count_below,
    index_range,
    forward_fill,
    running_sum,
)
from tests.support.compare import collect_rows


def test_array_functions_match_python_reference(spark):
    numbers = F.col("numbers")
    size = F.col("id").cast("int")
    result_df = (
        spark.range(40)
        .withColumn("numbers", index_range(F.lit(1), size))
        .select(
            numbers,
            running_sum(numbers).alias("sums"),
            forward_fill(
                F.transform(numbers, lambda number: F.when(number % 19 == 2, number))
            ).alias("lasts"),
            F.transform(
                index_range(F.lit(0), size + 2),
                lambda limit: count_below(numbers, limit),
            ).alias("counts"),
        )
    )
    assert collect_rows(result_df) == [
        (
            list(range(1, end)),
            list(accumulate(range(1, end))),
            [
                None if number < 2 else number - (number - 2) % 19
                for number in range(1, end)
            ],
            [bisect_left(range(1, end), limit) for limit in range(end + 2)],
        )
        for end in range(40)
    ]
