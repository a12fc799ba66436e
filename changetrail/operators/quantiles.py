"""Exact quantiles for groups too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.operators.ordered import with_running_total
from changetrail.storage.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute each named percentile per key: the smallest value with at least that share of values at or below it.

    Spark's built-in exact percentile holds an entire group in one task's memory. Instead, a sketch with rank error
    at most 1/`accuracy` first bounds each quantile. Clamping values to those bounds preserves the quantile
    and lets map-side aggregation reduce them to a small histogram. `df` is read
    twice, so checkpoint it if it is expensive to compute.
    """
    df = df.where(F.col(value_col).isNotNull()).select(*keys, value_col)
    margin = 3 / accuracy
    probabilities = [
        min(1.0, max(0.0, p / 100 + offset))
        for p in percentiles.values()
        for offset in (-margin, margin)
    ]
    sketches = df.groupBy(*keys).agg(
        F.percentile_approx(value_col, probabilities, accuracy).alias("bounds"),
        F.count("*").alias("total"),
    )

    bounds = F.col("bounds")
    clamped = [
        F.greatest(bounds[2 * i], F.least(value_col, bounds[2 * i + 1]))
        for i in range(len(percentiles))
    ]
    histogram = (
        join_on(df, materialize(sketches), keys)
        .select(
            *keys, "total", F.posexplode(F.array(*clamped)).alias("bracket", "point")
        )
        .groupBy(*keys, "total", "bracket", "point")
        .count()
    )

    cumulative = with_running_total(
        histogram, [*keys, "bracket"], ["point"], F.col("count"), "so_far"
    )
    return cumulative.groupBy(*keys).agg(
        *[
            F.min(
                F.when(
                    F.expr(f"bracket = {i} AND so_far * 100 >= total * {percent}"),
                    F.col("point"),
                )
            ).alias(name)
            for i, (name, percent) in enumerate(percentiles.items())
        ]
    )
