"""Propose new cleaning rules based on the edits that pass the current rules.

Proposals are not applied automatically. Each must be reviewed and added to the noise words manually.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.functions.values import is_noise, value_struct
from changetrail.operators.joins import join_on
from changetrail.storage.scratch import materialize

# Common string representations of null, normalized to lowercase letters and digits.
NULL_SPELLINGS = (
    "",
    "na",
    "nan",
    "nil",
    "none",
    "nothing",
    "null",
    "undefined",
    "unset",
)
NIGHT_END_HOUR = 5

_ZERO_LIKE_PATTERN = r"\A[^\p{L}1-9]*0[^1-9]{0,5}\z"
_CANDIDATE_COLUMNS = ("attribute", "original_value", "value", "action_user")


def _aggregate_matches(
    df: DataFrame, group_keys: list[str | Column], condition: Column
) -> DataFrame:
    """Count the edits and transactions matching `condition` per group, with the fraction of edits that match."""
    return df.groupBy(*group_keys).agg(
        F.count_if(condition).alias("edit_count"),
        F.count_distinct(F.when(condition, F.col("transaction_id"))).alias(
            "transaction_count"
        ),
        (F.count_if(condition) / F.count("*")).alias("share"),
    )


def _find_placeholders(
    edits: DataFrame, min_attributes: int, min_share: float
) -> DataFrame:
    exploded_values = F.posexplode(F.array("original_text", "new_text")).alias(
        "side", "value"
    )
    occurrences = edits.select("transaction_id", "attribute", exploded_values).where(
        ~is_noise(F.col("value"))
    )
    value_stats = occurrences.groupBy("value").agg(
        F.count("*").alias("edit_count"),
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.count_distinct("attribute").alias("attributes"),
        (F.count_if(F.col("side") == 0) / F.count("*")).alias("share"),
    )
    is_null_like = F.regexp_replace(F.lower("value"), r"[\p{P}\s]", "").isin(
        *NULL_SPELLINGS
    )
    return value_stats.where(
        (F.col("attributes") >= min_attributes)
        & (is_null_like | (F.col("share") >= min_share))
    )


def _find_default_zeros(edits: DataFrame) -> DataFrame:
    zero_edits = edits.where(F.col("new_text").rlike(_ZERO_LIKE_PATTERN))
    was_unset = F.col("original_num").isNull() & is_noise(F.col("original_text"))
    return _aggregate_matches(
        zero_edits, ["attribute", F.col("new_text").alias("value")], was_unset
    )


def _find_constant_edits(edits: DataFrame) -> DataFrame:
    string_values = {
        side: F.coalesce(f"{side}_text", F.col(f"{side}_num").cast("string"))
        for side in ("original", "new")
    }
    group_keys = [
        "attribute",
        string_values["original"].alias("original_value"),
        string_values["new"].alias("value"),
    ]
    changes = join_on(
        _aggregate_matches(edits, group_keys, F.lit(True)),
        edits.groupBy("attribute").count(),
        ["attribute"],
    )
    return changes.withColumn("share", F.col("edit_count") / F.col("count"))


def _find_noop_edits(edits: DataFrame) -> DataFrame:
    return _aggregate_matches(
        edits, ["attribute"], value_struct("original") == value_struct("new")
    )


def _find_automated_users(edits: DataFrame) -> DataFrame:
    user_edits = edits.dropna(subset=["action_user", "action_ts"])
    return _aggregate_matches(
        user_edits, ["action_user"], F.hour("action_ts") < NIGHT_END_HOUR
    )


def propose_noise_rules(
    edits: DataFrame,
    min_transactions: int = 5,
    min_attributes: int = 5,
    min_share: float = 0.8,
    min_rewrite_share: float = 0.1,
) -> DataFrame:
    """Return one row per candidate noise pattern found in at least `min_transactions` transactions.

    The `finding` column identifies the pattern and determines what `share` measures:

    - 'placeholder': a `value` in many unrelated fields that represents null, or is replaced far more often
      than it is entered; the fraction of its occurrences as an original value.
    - 'default_zero': a zero-like string that is not parsed as a number; the fraction written to an unset field.
    - 'constant_edit': a single change that accounts for nearly all of a field's edits; its fraction of them.
    - 'rewrite': a field often saved with an unchanged value; the fraction of its edits that are no-ops.
    - 'machine_user': an account that is active at night; the fraction of its edits made at night.
    """
    edits = materialize(edits)
    meets_min_share = F.col("share") >= min_share
    findings = {
        "placeholder": _find_placeholders(edits, min_attributes, min_share),
        "default_zero": _find_default_zeros(edits).where(meets_min_share),
        "constant_edit": _find_constant_edits(edits).where(meets_min_share),
        "rewrite": _find_noop_edits(edits).where(F.col("share") >= min_rewrite_share),
        "machine_user": _find_automated_users(edits).where(meets_min_share),
    }
    labelled = [
        df.withColumn("finding", F.lit(finding)) for finding, df in findings.items()
    ]
    proposals = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
    frequent_proposals = proposals.where(F.col("transaction_count") >= min_transactions)
    return frequent_proposals.select(
        "finding", *_CANDIDATE_COLUMNS, "edit_count", "transaction_count", "share"
    )
