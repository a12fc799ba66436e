"""Shared classifier training utilities: size-bounded balanced sampling and the Adam optimizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.jobs.reporting import logger
from changetrail.llm.documents import checkpoint_to_folder, text_or_empty
from changetrail.llm.prefix_sums import sum_before
from changetrail.operators.joins import join_on

_ROW_OVERHEAD_BYTES = 64

# Oversample so that enough rows remain after deduplication.
_OVERSAMPLING_FACTOR = 2


def balanced_sample(examples: DataFrame, max_bytes: int) -> pa.RecordBatch:
    """Sample up to `max_bytes` of distinct, untruncated texts from a DataFrame with `text` and `label` columns.

    Each non-null label gets an equal byte budget. Sampling is hash-based, so it does not depend on row order.
    A label is dropped with a warning if none of its sampled texts fits its budget.
    """
    text = F.make_valid_utf8(text_or_empty())
    examples = examples.where(F.col("label").isNotNull()).select(
        "label", text.alias("text")
    )
    examples = examples.withColumn("cost", F.octet_length("text") + _ROW_OVERHEAD_BYTES)
    totals = checkpoint_to_folder(
        examples.groupBy("label").agg(F.sum("cost").alias("total"))
    )
    labels = {label for label, _ in totals.collect()}
    budget = max_bytes // max(1, len(labels))
    candidates = join_on(examples, totals, ["label"]).withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    candidates = candidates.where(
        (F.col("cost") <= budget)
        & (F.col("draw") * F.col("total") <= _OVERSAMPLING_FACTOR * budget)
    ).distinct()
    running_bytes = sum_before(
        "cost", Window.partitionBy("label").orderBy("draw")
    ) + F.col("cost")
    sample = (
        candidates.withColumn("spent", running_bytes)
        .where(F.col("spent") <= budget)
        .select("label", "draw", "text")
        .toArrow()
    )
    if missing_labels := labels - set(sample["label"].to_pylist()):
        logger.warning(
            "No text labelled %s fits a share of %s bytes, so none is learned",
            sorted(missing_labels),
            budget,
        )
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("label", "text")}
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates the `values` array in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, values: np.ndarray):
        self._values, self._steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient * gradient - self._square)
        denominator = (
            np.sqrt(self._square / (1 - self._SQUARE_DECAY**self._steps)) + 1e-8
        )
        self._values -= (
            learning_rate
            / (1 - self._MEAN_DECAY**self._steps)
            * self._mean
            / denominator
        )
