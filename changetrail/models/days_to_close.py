"""Predict the number of days until an open quote closes.

Each observation of an open quote in a snapshot is a training example. Training only on closed quotes would
bias the model towards those that close quickly, so it fits a Kaplan-Meier curve per status and treats
quotes that are still open as right-censored. The prediction is the median among the quotes that do
close, which minimizes the absolute error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.text import trim_white_space
from changetrail.operators.joins import join_on
from changetrail.operators.rows import explode_non_null_structs
from changetrail.operators.snapshots import Snapshots
from changetrail.schemas import CLOSED_STATUSES
from changetrail.storage.scratch import materialize
from changetrail.storage.store import Store


def build_open_observations(snapshots: Snapshots, cutoff: str) -> DataFrame:
    """Return one row per quote version and snapshot before `cutoff` in which the quote had not yet closed.

    `stage` is the forward-filled status, trimmed and lowercased.
    `watched_days` and `seen_closing` reflect what was known at the cutoff, and `is_current` flags the last
    snapshot before it. Only `actual_days` uses data beyond the cutoff; it is included for evaluation.
    """
    is_before_cutoff = F.col("snapshot_id") < cutoff
    states = snapshots.annotate(
        snapshots.states("status"),
        "snapshot_no",
        snapshot_id="snapshot_id",
        at="captured_at",
    )
    quote_window = Window.partitionBy(snapshots.key)
    observation = F.struct("snapshot_id", "at")
    states = states.withColumns(
        {
            "stage": F.last(F.lower(trim_white_space(F.col("status"))), True).over(
                quote_window.orderBy("snapshot_no")
            ),
            "closing": F.min(
                F.when(F.col("status").isin(*CLOSED_STATUSES), observation)
            ).over(quote_window),
            "last_past": F.max(F.when(is_before_cutoff, observation)).over(
                quote_window
            ),
        }
    )

    def days_until(end: Column) -> Column:
        return F.datediff(end["at"].cast("date"), F.col("at").cast("date"))

    current_snapshot_no = (
        snapshots.timeline.where(is_before_cutoff).select(F.max("snapshot_no")).scalar()
    )
    return states.where(
        is_before_cutoff
        & F.expr("closing IS NULL OR snapshot_id < closing.snapshot_id")
    ).select(
        *snapshots.key,
        "stage",
        (F.col("snapshot_no") == current_snapshot_no).alias("is_current"),
        F.greatest(days_until(F.least("closing", "last_past")), F.lit(0)).alias(
            "watched_days"
        ),
        F.coalesce(F.col("closing.snapshot_id") < cutoff, F.lit(False)).alias(
            "seen_closing"
        ),
        days_until(F.col("closing")).alias("actual_days"),
    )


def train(observations: DataFrame, min_closings: int = 10) -> DataFrame:
    """Estimate median `days` for each `stage` with at least `min_closings`, and overall under a null stage."""
    stage_group = F.when(F.col("stage").isNotNull(), F.struct("stage"))
    overall_group = F.expr("struct(string(NULL) AS stage)")
    counts = (
        observations.select(
            explode_non_null_structs(stage_group, overall_group),
            "watched_days",
            "seen_closing",
        )
        .groupBy("stage", "watched_days")
        .agg(
            F.count("*").alias("leaving"), F.count_if("seen_closing").alias("closings")
        )
    )
    stage_window = Window.partitionBy("stage")
    median = F.expr(
        "min(watched_days) FILTER (WHERE closings > 0 AND closed >= ever_closed / 2)"
    )
    return (
        counts.withColumn(
            "at_risk",
            F.sum("leaving").over(stage_window.orderBy(F.desc("watched_days"))),
        )
        .withColumn(
            "closed",
            1
            - F.product(F.expr("1 - closings / at_risk")).over(
                stage_window.orderBy("watched_days")
            ),
        )
        .withColumn("ever_closed", F.max("closed").over(stage_window))
        .groupBy("stage")
        .agg(median.cast("double").alias("days"), F.sum("closings").alias("closings"))
        .where(F.col("stage").isNull() | (F.col("closings") >= min_closings))
    )


def score(model: DataFrame, observations: DataFrame) -> DataFrame:
    """Add `predicted_days` by stage, falling back to the overall estimate, or to 0 if no quote has closed yet."""
    overall_days = model.where("stage IS NULL").select(F.max("days")).scalar()
    scored = join_on(observations, model.select("stage", "days"), ["stage"], "left")
    return scored.withColumn(
        "predicted_days", F.coalesce("days", overall_days, F.lit(0.0))
    ).drop("days")


def train_and_score(snapshots: Snapshots, cutoff: str, store: Store) -> None:
    """Train on the snapshots before `cutoff` and score the quotes that are open in the last of them.

    Stores the `model` and `predictions` tables, and a 'quality' note with metrics for quotes that closed later.
    """
    observations = materialize(build_open_observations(snapshots, cutoff))
    with store.transaction():
        store.replace("model", train(observations))
        predictions = score(store.read("model"), observations.where("is_current"))
        store.replace(
            "predictions",
            predictions.select(*snapshots.key, "actual_days", "predicted_days"),
        )
        metrics = store.read("predictions").selectExpr(
            "count(actual_days) AS closed_quotes",
            "avg(abs(predicted_days - actual_days)) AS mean_absolute_error",
        )
        store.notes["quality"] = metrics.first().asDict()
