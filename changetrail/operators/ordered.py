"""Skew-tolerant window functions.

A regular window sends all rows of a key to one task. These functions first range-partition the rows into
evenly sized slices, so a hot key spans many slices. Each function is evaluated within the slices, and only
the few boundary rows are brought together in one task to propagate values between slices.

    rows of one key:  a b c d | e f g h | i j k
    within a slice:   each row can access adjacent rows, except across a boundary
    across slices:    a     d   e     h   i   k     so d precedes e, and h precedes i

Results do not depend on the slice boundaries, and a retried task uses the same range bounds.
`order` must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.storage.scratch import materialize


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )


def _windows(
    keys: Sequence[str], order: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return a window over each slice of a key, and one that groups the key's boundary (`_edge`) rows."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    boundary_window = Window.partitionBy(
        *keys, F.when(~F.col("_edge"), F.col("_slice"))
    ).orderBy(*order)
    return slice_window, boundary_window


def _is_last(window: WindowSpec) -> Column:
    return F.lead("_slice").over(window).isNull()


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the `value` of the previous row for the same key, like `lag`."""
    slice_window, boundary_window = _windows(keys, order)
    is_first = F.row_number().over(slice_window) == 1
    return (
        _range_partition(df, keys, order)
        .withColumns(
            {
                output_col: F.lag(value).over(slice_window),
                "_first": is_first,
                "_edge": is_first | _is_last(slice_window),
            }
        )
        .withColumn(
            output_col,
            F.when(F.col("_first"), F.lag(value).over(boundary_window)).otherwise(
                F.col(output_col)
            ),
        )
        .drop("_slice", "_first", "_edge")
    )


def find_run_starts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, until: str
) -> DataFrame:
    """Return the first row of each run of equal `value`, with `until` set to `order[0]` at the next run's start."""
    slice_window, _ = _windows(keys, order)
    # Storing the partition expression as a column lets both cross-slice steps share one shuffle.
    boundary_window = Window.partitionBy(*keys, "_meeting").orderBy(*order)
    value_struct = F.struct(value)

    def equals_previous(window: WindowSpec) -> Column:
        return F.lag(value_struct).over(window).eqNullSafe(value_struct)

    # A slice's first row may continue the previous slice's run, in which case its second row ends that run.
    row_number = F.row_number().over(slice_window)
    flags = {
        "_first": row_number == 1,
        "_edge": (row_number <= 2) | _is_last(slice_window),
    }
    return (
        _range_partition(df, keys, order)
        .withColumn("_repeat", equals_previous(slice_window))
        .where("NOT _repeat")
        .withColumns({until: F.lead(order[0]).over(slice_window), **flags})
        .withColumn("_meeting", F.when(~F.col("_edge"), F.col("_slice")))
        .withColumn("_repeat", F.col("_first") & equals_previous(boundary_window))
        .where("NOT _repeat")
        .withColumn(until, F.coalesce(until, F.lead(order[0]).over(boundary_window)))
        .drop("_slice", "_meeting", "_repeat", *flags)
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Add `_local`, the running aggregate within a slice, and `_earlier`, the aggregate of the preceding slices.

    The slices are materialized. At most one key spans each boundary, so at most one row per slice is joined back.
    """
    slice_window, _ = _windows(keys, order)
    local_agg = aggregate(value).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sliced = materialize(
        _range_partition(df, keys, order).withColumns(
            {"_local": local_agg, "_edge": _is_last(slice_window)}
        )
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = sliced.where("_edge").select(
        *keys,
        "_slice",
        aggregate(F.col("_local")).over(prefix_window).alias("_earlier"),
    )
    prefix_aggs = materialize(prefix_aggs.where("_earlier IS NOT NULL"))
    return join_on(sliced, prefix_aggs, [*keys, "_slice"], "left").drop(
        "_slice", "_edge"
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` per key, up to and including the current row."""
    partials = _accumulate(
        df, keys, order, value, lambda column: F.last(column, ignorenulls=True)
    )
    return partials.withColumn(output_col, F.coalesce("_local", "_earlier")).drop(
        "_local", "_earlier"
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the running sum of `value` per key, including the current row. `value` must not be null."""
    partials = _accumulate(df, keys, order, value, F.sum)
    return partials.withColumn(
        output_col, F.col("_local") + F.zeroifnull("_earlier")
    ).drop("_local", "_earlier")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add `output_col` with each row's 1-based position within its key, like `row_number`."""
    return with_running_total(df, keys, order, F.lit(1), output_col)
