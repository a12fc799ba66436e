"""Per-row array functions whose cost scales with the number of elements accessed rather than the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark otherwise recomputes or copies it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(start: Column, end: Column) -> Column:
    """Return the indices from `start` (inclusive) to `end` (exclusive). Use instead of `slice`, which reads the whole array."""
    return F.when(end > start, F.sequence(start, end - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the length of `values`."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(F.array_size(values))) - 1)
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with the associative `combine(left, right)`, where `left` may be null.

    Each pass doubles the offset (Hillis-Steele scan). Appending one element at a time would take quadratic time.
    """

    def combine_at_offset(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc, lambda value, index: combine(F.get(acc, index - offset), value)
        )

    return let(
        values,
        lambda initial: F.aggregate(
            _powers_of_two(initial), initial, combine_at_offset
        ),
    )


def running_sum(values: Column) -> Column:
    """Return the inclusive cumulative sum of the array."""
    return prefix_scan(values, lambda left, right: F.coalesce(left + right, right))


def forward_fill(values: Column) -> Column:
    """Replace each null with the last preceding non-null value."""
    return prefix_scan(values, lambda left, right: F.coalesce(right, left))


def count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the elements less than `limit` using binary search. The array must be sorted in ascending order."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + step - 1) < limit, count + step
        ).otherwise(count)

    return F.aggregate(F.reverse(_powers_of_two(sorted_values)), F.lit(0), advance)
