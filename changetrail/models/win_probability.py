"""Predict a quote's win probability from its first snapshot using logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.functions.aggregates import first_non_null
from changetrail.functions.values import finite_or_null
from changetrail.operators.joins import join_on
from changetrail.operators.snapshots import Snapshots
from changetrail.schemas import LOST, WON
from changetrail.storage.scratch import checkpoint
from changetrail.storage.store import Store

FEATURES = ("discount", "no_discount", "parts", "value", "owner")
MIN_HASH_BITS, MAX_HASH_BITS = 12, 20
# Floating-point sums across partitions vary slightly between runs, so results are rounded.
DECIMALS = 6


def _is_won() -> Column:
    return (F.col("outcome") == WON).cast("double")


def _hash_features(quotes: DataFrame, num_features: int) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=num_features
    ).transform(quotes)


def build_quote_features(snapshots: Snapshots) -> DataFrame:
    """Return each quote version's `FEATURES` from its first snapshot, its `outcome` and its `decided_in` snapshot.

    Fixed transforms bring numeric features to roughly unit scale, so a single regularization strength suits
    all of them and no data from other quotes leaks into a quote's features.
    """
    discount = F.when(
        F.col("discount_pct").between(0, 100), F.col("discount_pct")
    ).alias("discount")
    value = finite_or_null(F.abs(F.col("quantity") * F.col("unit_price"))).alias(
        "value"
    )
    features = (
        snapshots.first_lines(snapshots.key)
        .select(*snapshots.key, "row_seq", "owner", "part_number", discount, value)
        .distinct()
        .groupBy(snapshots.key)
        .agg(
            first_non_null("owner"),
            F.zeroifnull(F.avg("discount") / 5).alias("discount"),
            (F.count("discount") == 0).cast("double").alias("no_discount"),
            (2 * F.log1p(F.count("part_number"))).alias("parts"),
            F.zeroifnull(finite_or_null(F.log1p(F.sum("value")))).alias("value"),
        )
    )
    decided = snapshots.states("status").where(F.col("status").isin(WON, LOST))
    outcomes = (
        snapshots.annotate(decided, "snapshot_no", snapshot_id="snapshot_id")
        .groupBy(snapshots.key)
        .agg(
            F.min_by("status", "snapshot_id").alias("outcome"),
            F.min("snapshot_id").alias("decided_in"),
        )
    )
    return join_on(features, outcomes, snapshots.key, "left")


def train(
    quotes: DataFrame, prior_strength: float = 8.0
) -> LogisticRegressionModel | None:
    """Fit a model on decided quotes, or return None if either outcome is missing.

    Regularization decreases as the training set grows. The hash space grows with the number of distinct owners
    to limit collisions.
    """
    num_quotes, num_won, num_owners = quotes.agg(
        F.count("*"), F.sum(_is_won()), F.approx_count_distinct("owner")
    ).first()
    if not num_won or num_won == num_quotes:
        return None
    hash_bits = min(max((8 * num_owners).bit_length(), MIN_HASH_BITS), MAX_HASH_BITS)
    estimator = LogisticRegression(
        regParam=prior_strength / num_quotes, standardization=False
    )
    return estimator.fit(
        _hash_features(quotes.withColumn("label", _is_won()), 1 << hash_bits)
    )


def score(model: LogisticRegressionModel | None, quotes: DataFrame) -> DataFrame:
    """Add `win_probability` to a DataFrame of quote features, defaulting to 0.5 if there is no model."""
    if model is None:
        return quotes.withColumn("win_probability", F.lit(0.5))
    probability = F.round(vector_to_array(F.col("probability"))[1], DECIMALS)
    scored = model.transform(_hash_features(quotes, model.numFeatures))
    return scored.select(*quotes.columns, probability.alias("win_probability"))


def evaluate_holdout(predictions: DataFrame) -> dict:
    """Return the number of decided quotes in `predictions` and their ROC AUC."""
    decided = predictions.where("outcome IS NOT NULL").withColumn("label", _is_won())
    num_quotes, num_classes = decided.agg(
        F.count("*"), F.count_distinct("outcome")
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="win_probability", numBins=0
    )
    return {
        "decided_quotes": num_quotes,
        "area_under_roc": evaluator.evaluate(decided) if num_classes == 2 else None,
    }


def load_model(store: Store) -> LogisticRegressionModel | None:
    """Load the model from the latest `train_and_score` run, or return None if there is none."""
    return (
        LogisticRegressionModel.load(store.folders("model")[0])
        if "model" in store
        else None
    )


def train_and_score(snapshots: Snapshots, cutoff: str, store: Store) -> None:
    """Train on the quotes decided in snapshots before `cutoff` and score all others.

    Stores the `model`, the `predictions` table and a 'quality' note with holdout metrics.
    """
    quotes = checkpoint(build_quote_features(snapshots))
    is_training = F.coalesce(F.col("decided_in") < cutoff, F.lit(False))
    model = train(quotes.where(is_training))
    with store.transaction():
        store.drop("model")
        if model is not None:
            store.save("model", model.save)
        store.replace(
            "predictions",
            score(model, quotes.where(~is_training)).drop("decided_in", *FEATURES),
        )
        store.notes["quality"] = evaluate_holdout(store.read("predictions"))
