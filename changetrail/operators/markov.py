"""Hitting probabilities: how likely a Markov chain is to ever reach given states."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.storage.scratch import materialize


def _transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Normalise outgoing weights into probabilities (`share`). Self-loops are dropped, as they only delay a walk."""
    transitions = (
        transitions.where("state != via AND weight > 0")
        .groupBy("state", "via")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = transitions.groupBy("state").agg(F.sum("weight").alias("total"))
    return materialize(
        join_on(transitions, totals, ["state"]).selectExpr(
            "state", "via", "weight / total AS share"
        )
    )


def _random_priority(state_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), state_col).alias("draw"),
        F.col(state_col).alias("state"),
    )


def reach_probabilities(transitions: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return `state`, `target` and the probability `chance` for each non-target state that can reach a target.

    `transitions` has one (state, next state, weight) row per transition. Targets are absorbing states.

    Uses state elimination: a transition into a state is replaced by transitions to its successors, until all
    transitions end in absorbing states. Each iteration eliminates an independent set of states, about a third of
    a path graph. The result is exact for walks of any length, and no subtraction is involved.
    """
    transitions = _transition_probabilities(
        transitions.toDF("state", "via", "weight").where(~F.col("state").isin(*targets))
    )
    for iteration in count():
        candidates = join_on(
            transitions, transitions.selectExpr("via AS state"), ["state"], "semi"
        )
        if candidates.isEmpty():
            return transitions.where(F.col("via").isin(*targets)).toDF(
                "state", "target", "chance"
            )
        conflicts = join_on(
            candidates, transitions.selectExpr("state AS via"), ["via"], "semi"
        )
        deferred = conflicts.select(
            F.greatest(
                _random_priority("state", iteration), _random_priority("via", iteration)
            )["state"].alias("state")
        )
        eliminated = join_on(candidates, deferred, ["state"], "anti").toDF(
            "via", "beyond", "onward_share"
        )
        bypassed = join_on(transitions, eliminated, ["via"], "left").selectExpr(
            "state",
            "coalesce(beyond, via) AS via",
            "share * coalesce(onward_share, 1) AS weight",
        )
        transitions = _transition_probabilities(bypassed)
