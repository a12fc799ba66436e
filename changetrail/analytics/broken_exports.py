"""Detect empty or incomplete exports using row counts and the quote keys shared by adjacent snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.errors import ChangeTrailError
from changetrail.operators.joins import join_on
from changetrail.operators.ordered import with_row_number

MAX_MISSING_SHARE = 0.5


def _count_missing_keys(states: DataFrame) -> DataFrame:
    """By site and `number`, the `shared_keys` that both neighbours hold and the `missing_keys` among them.

    A key's window has one row per snapshot. It bridges snapshot n + 1 if it is in n and in n + 2.
    """
    key_window = Window.partitionBy("site", "quote").orderBy("number")
    snapshot_no = F.col("number")
    is_missing, is_present = (
        F.lead(snapshot_no, offset).over(key_window).eqNullSafe(snapshot_no + 2)
        for offset in (1, 2)
    )
    key_presence = states.select(
        "site",
        (snapshot_no + 1).alias("number"),
        is_missing.alias("skips"),
        is_present.alias("passes"),
    )
    counts = F.count("*").alias("shared_keys"), F.count_if("skips").alias(
        "missing_keys"
    )
    return key_presence.where("skips OR passes").groupBy("site", "number").agg(*counts)


def find_broken_exports(
    snapshots: DataFrame,
    states: DataFrame,
    quote_key: Sequence[str],
    max_missing_share: float = MAX_MISSING_SHARE,
) -> DataFrame:
    """Return each site's broken `snapshots` with a `reason`. `states` must have one row per key and snapshot.

    A snapshot is broken if its `row_count` is 0 or it is missing more than `max_missing_share` of the keys shared by
    its neighbours: the nearest earlier and later non-empty snapshots, even if those are broken. A non-empty snapshot
    is never flagged if it is the first or last one, or if its neighbours share no keys.
    """
    if not 0 <= max_missing_share <= 1:
        raise ChangeTrailError("The share of missing keys must be from 0 to 1")
    non_empty = with_row_number(
        snapshots.where("row_count > 0"), ["site"], ["snapshot_id"], "number"
    )
    keys = states.select("site", "snapshot_id", F.struct(*quote_key).alias("quote"))
    numbered_keys = join_on(
        keys, non_empty.select("site", "snapshot_id", "number"), ["site", "snapshot_id"]
    )
    reason = F.format_string(
        "lacks %d of the %d quote keys that both neighbours hold",
        "missing_keys",
        "shared_keys",
    )
    incomplete = (
        non_empty.join(_count_missing_keys(numbered_keys), ["site", "number"])
        .where(F.col("missing_keys") / F.col("shared_keys") > max_missing_share)
        .select(*snapshots.columns, reason.alias("reason"))
    )
    return incomplete.union(
        snapshots.where("row_count = 0").withColumn("reason", F.lit("no data rows"))
    )
