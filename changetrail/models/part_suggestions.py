"""Recommend the parts that a quote is likely to need next.

Association rules link each part on a quote to the parts that replaced it elsewhere and to co-occurring parts,
which other quotes list directly before or after it. Using only adjacent lines keeps training time linear in
the size of a quote. If the rules yield too few suggestions, the most popular parts are used as a fallback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.analytics.part_usage import count_swaps
from changetrail.operators.joins import join_on
from changetrail.operators.ordered import with_row_number, with_previous
from changetrail.operators.rows import repeat_rows, top_n_per_key
from changetrail.operators.snapshots import Snapshots
from changetrail.storage.scratch import materialize

# Added to each part's quote count so that a single observation cannot give a rule full confidence.
SMOOTHING = 3
# A missing co-occurring part was often omitted on purpose, so it is weighted lower than a replacement.
COOCCURRENCE_WEIGHT = 0.1


def _get_historical_parts(snapshots: Snapshots) -> DataFrame:
    """Return every part each quote version has listed, with its latest `line` and `is_held` (still on the quote)."""
    last_line = F.max(F.struct("snapshot_no", "row_seq")).alias("line")
    parts = snapshots.part_lines().groupBy(*snapshots.key, "part_number").agg(last_line)
    parts = parts.withColumn("last_no", F.col("line.snapshot_no"))
    return snapshots.annotate(parts, "last_no", is_held="is_newest").drop("last_no")


def learn_rules(
    snapshots: Snapshots, historical_parts: DataFrame, min_confidence: float = 0.02
) -> DataFrame:
    """Learn association rules from `part_number` to `suggestion`, with a decimal `weight` so that sums are exact.

    A rule must hold for at least `min_confidence` of the part's quotes. This stops parts such as freight, which
    occasionally appear next to every other part, from suggesting all of them.
    """
    replacements = count_swaps(snapshots).select(
        "old_part", "new_part", "swap_count", F.lit(1.0)
    )
    cooccurrences = (
        with_previous(
            historical_parts, snapshots.key, ["line"], F.col("part_number"), "neighbour"
        )
        .where("neighbour IS NOT NULL")
        .selectExpr(
            "stack(2, part_number, neighbour, neighbour, part_number) AS (part, companion)"
        )
        .groupBy("part", "companion")
        .agg(F.count("*"), F.lit(COOCCURRENCE_WEIGHT))
    )
    pair_counts = replacements.union(cooccurrences).toDF(
        "part_number", "suggestion", "observations", "importance"
    )
    quote_counts = historical_parts.groupBy("part_number").agg(
        F.count("*").alias("quotes")
    )
    confidence = F.col("observations") / (F.col("quotes") + SMOOTHING)
    weight = (confidence * F.col("importance")).cast("decimal(16, 8)").alias("weight")
    rules = join_on(pair_counts, quote_counts, ["part_number"]).where(
        confidence >= min_confidence
    )
    return rules.select("part_number", "suggestion", weight)


def _popular_candidates(
    historical_parts: DataFrame, key: list[str], top_k: int
) -> DataFrame:
    """Return the n + `top_k` most popular parts for each quote with n parts, so at least `top_k` are new to it."""
    popularity = historical_parts.groupBy(F.col("part_number").alias("suggestion")).agg(
        F.count_if("is_held").alias("quotes")
    )
    ranking = with_row_number(
        popularity, [], [F.desc("quotes"), "suggestion"], "place"
    ).drop("quotes")
    quote_sizes = historical_parts.where("is_held").groupBy(key).count()
    return join_on(
        repeat_rows(quote_sizes, F.col("count") + top_k, "place"), ranking, ["place"]
    ).drop("count")


def suggest(snapshots: Snapshots, cutoff: str, top_k: int = 10) -> DataFrame:
    """Return `top_k` ranked parts per quote version in the last snapshot before `cutoff`, ignoring later snapshots."""
    snapshots = snapshots.only(F.col("snapshot_id") < cutoff)
    key = snapshots.key
    historical_parts = materialize(_get_historical_parts(snapshots))
    current_parts = historical_parts.where("is_held").select(*key, "part_number")

    rule_candidates = join_on(
        current_parts, learn_rules(snapshots, historical_parts), ["part_number"]
    ).drop("part_number")
    exclusions = current_parts.select(
        *key, F.col("part_number").alias("suggestion"), F.lit(True).alias("is_held")
    )
    candidates = (
        rule_candidates.unionByName(
            _popular_candidates(historical_parts, key, top_k), allowMissingColumns=True
        )
        .unionByName(exclusions, allowMissingColumns=True)
        .groupBy(*key, F.col("suggestion").alias("part_number"))
        .agg(
            F.sum("weight").alias("score"),
            F.min("place").alias("place"),
            F.max("is_held").alias("is_held"),
        )
        .where("is_held IS NULL")
    )
    order = [F.desc_nulls_last("score"), F.asc_nulls_last("place"), "part_number"]
    return top_n_per_key(candidates, key, order, top_k).select(
        *key, "rank", "part_number"
    )
