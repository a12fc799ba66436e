"""Segment transactions by editing effort using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.storage.scratch import checkpoint

COUNT_COLUMNS = ("edit_count", "attribute_count", "user_count", "day_count")
# Seeded k-means initialization depends on the partitioning, so keep it fixed for reproducible results.
POINT_PARTITIONS = 8


def effort_counts(edits: DataFrame) -> DataFrame:
    """Count the edits and the distinct attributes, users and days for each transaction."""
    return edits.groupBy("transaction_id").agg(
        F.count("*").alias("edit_count"),
        F.count_distinct("attribute").alias("attribute_count"),
        F.count_distinct("action_user").alias("user_count"),
        F.count_distinct(F.col("action_ts").cast("date")).alias("day_count"),
    )


def _standardized_features(counts: DataFrame) -> Column | None:
    """Return a vector of log counts scaled to zero mean and unit variance, or None if all features are constant."""
    log_counts = [F.log1p(name) for name in COUNT_COLUMNS]
    moments = counts.agg(
        *[
            F.struct(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
            for col in log_counts
        ]
    ).first()
    features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_counts, moments)
        if stddev
    ]
    return array_to_vector(F.array(*features)) if features else None


def segment_transactions(
    edits: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return `effort_counts` with a `segment` column, numbered from 0 in order of increasing effort.

    Transactions with identical counts are clustered as one weighted point, so the cost of each iteration
    depends on the number of distinct count combinations rather than the number of transactions.
    """
    counts = checkpoint(effort_counts(edits))
    features = _standardized_features(counts)
    if features is None:
        return counts.withColumn("segment", F.lit(0))

    points = (
        counts.groupBy(*COUNT_COLUMNS)
        .agg(F.count("*").alias("weight"))
        .withColumn("features", features)
    )
    points = checkpoint(
        points.repartition(POINT_PARTITIONS, *COUNT_COLUMNS).sortWithinPartitions(
            *COUNT_COLUMNS
        )
    )
    model = KMeans(k=num_segments, seed=seed, weightCol="weight").fit(points)

    centers = model.clusterCenters()
    clusters_by_effort = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster].sum()
    )
    segment_id = (
        F.array_position(F.lit(clusters_by_effort), F.col("prediction")).cast("int") - 1
    )
    return join_on(
        counts,
        model.transform(points).select(*COUNT_COLUMNS, segment_id.alias("segment")),
        COUNT_COLUMNS,
    )
