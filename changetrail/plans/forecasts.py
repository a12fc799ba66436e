"""Machine learning queries. Those with a `cutoff` train only on snapshots whose label sorts before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetrail.jobs.reporting import logger
from changetrail.models import (
    days_to_close,
    effort_segments,
    part_suggestions,
    win_probability,
)
from changetrail.plans.inputs import Inputs, open_store

DEFAULT_CUTOFF = "20240415"


def quote_win_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict from a quote's first snapshot whether it will be won, and save the model."""
    store = open_store(spark, output)
    win_probability.train_and_score(Inputs(spark, data_dir).snapshots(), cutoff, store)
    logger.info("Win model on held-out quotes: %s", store.notes["quality"])
    return store.read("predictions")


def days_to_close_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast the remaining days to close for each open quote, and save the model."""
    store = open_store(spark, output)
    days_to_close.train_and_score(Inputs(spark, data_dir).snapshots(), cutoff, store)
    logger.info(
        "Closing forecast on quotes that closed later: %s", store.notes["quality"]
    )
    return store.read("predictions")


def suggest_parts(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, count: int = 10
) -> DataFrame:
    """Suggest the parts that each current quote is likely to need next."""
    return part_suggestions.suggest(Inputs(spark, data_dir).snapshots(), cutoff, count)


def quote_effort_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster transactions by editing effort, separating routine quotes from high-effort ones."""
    return effort_segments.segment_transactions(
        Inputs(spark, data_dir).edits(), segments
    )
