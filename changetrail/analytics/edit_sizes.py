"""Size distribution and outlier detection for numeric edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.operators.quantiles import exact_quantiles
from changetrail.storage.scratch import materialize


def compute_relative_changes(edits: DataFrame) -> DataFrame:
    """Compute the relative `change` of each numeric edit with a non-zero original value."""
    return edits.where(
        "attribute IS NOT NULL AND new_num IS NOT NULL AND original_num != 0"
    ).selectExpr(
        "transaction_id",
        "row_seq",
        "attribute",
        "original_num",
        "new_num",
        "try_divide(new_num - original_num, abs(original_num)) AS change",
    )


def compute_change_quantiles(edits: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of relative change per field, with a rank error of 1/`accuracy`."""
    quantiles = F.percentile_approx("change", [0.05, 0.5, 0.95], accuracy)
    quantile_columns = [
        quantiles[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])
    ]
    return (
        compute_relative_changes(edits)
        .groupBy("attribute")
        .agg(F.count("*").alias("edit_count"), *quantile_columns)
    )


def _with_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return join_on(
        df,
        materialize(exact_quantiles(df, ["attribute"], input_col, {output_col: 50})),
        ["attribute"],
    )


def find_outliers(edits: DataFrame, min_score: float = 10.0) -> DataFrame:
    """Find edits more than `min_score` median absolute deviations from their field's median change.

    Medians are used because the data entry errors being detected would inflate the mean and standard deviation.
    """
    changes = materialize(compute_relative_changes(edits))
    deviations = _with_median(changes, "change", "median").withColumn(
        "deviation", F.expr("abs(change - median)")
    )
    scored = _with_median(deviations, "deviation", "spread").withColumn(
        "score", F.try_divide("deviation", "spread")
    )
    return scored.where(F.col("score") > min_score).select(*changes.columns, "score")
