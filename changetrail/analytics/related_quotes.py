"""Find related quotes: near-duplicates and quotes that belong to the same deal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.operators.graphs import connected_components
from changetrail.operators.joins import join_on
from changetrail.operators.similarity import find_nearest_sets
from changetrail.operators.snapshots import Snapshots
from changetrail.storage.scratch import checkpoint


def find_near_duplicates(
    snapshots: Snapshots,
    threshold: float = 0.7,
    tolerance: float = 0.1,
    min_parts: int = 5,
) -> DataFrame:
    """Match each quote to one with nearly the same initial parts, which suggests a copy or a duplicate entry.

    Parts are taken from the quote's first snapshot, across all versions. The match has a Jaccard similarity
    of at least `threshold` and is within `tolerance` of the best possible match.
    """
    quote_parts = (
        snapshots.first_lines(["quote_number"])
        .select("quote_number", "part_number")
        .dropna()
    )
    matches = find_nearest_sets(quote_parts, threshold, tolerance, min_parts)
    return matches.toDF("quote_number", "part_count", "similar_quote", "similarity")


def cluster_quotes_by_opportunity(snapshots: Snapshots) -> DataFrame:
    """Assign each quote to a deal: a connected component of quotes linked by shared opportunities."""
    quote_opportunities = snapshots.lines.where("quote_number IS NOT NULL").select(
        "quote_number", "opportunity_number"
    )
    quote_opportunities = checkpoint(quote_opportunities.distinct())

    # Linking each quote to its opportunity's minimum quote number yields the same components as linking all pairs.
    anchors = (
        quote_opportunities.dropna()
        .groupBy("opportunity_number")
        .agg(F.min("quote_number").alias("anchor"))
    )
    edges = checkpoint(
        join_on(quote_opportunities, anchors, ["opportunity_number"], "left").select(
            "quote_number", "anchor"
        )
    )
    labels = connected_components(edges.where("quote_number != anchor")).toDF(
        "quote_number", "label"
    )

    quotes = checkpoint(
        edges.groupBy("quote_number")
        .agg(F.expr("count_if(quote_number = anchor)").alias("anchored"))
        .join(labels, "quote_number", "left")
        .withColumn("label", F.coalesce("label", "quote_number"))
    )
    deals = quotes.groupBy("label").agg(
        F.min("quote_number").alias("family_id"),
        F.count("*").alias("family_quotes"),
        F.sum("anchored").alias("family_opportunities"),
    )
    return join_on(quotes, deals, ["label"]).drop("label", "anchored")
