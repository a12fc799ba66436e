"""Change detection between consecutive snapshots.

Parts are compared individually rather than as a set per quote. A single aggregation collects the snapshot
numbers for each part of a quote. Its grouping key includes the part, so even a quote with a third of all
lines is distributed across the cluster. The query plan is the same for any number of snapshots.

Snapshots are consecutive within the archive, not within a quote's own history: if a quote is missing from
one snapshot, all its parts are reported as removed there and as added in the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.operators.snapshots import Snapshots
from changetrail.schemas import QUOTE_KEY
from changetrail.storage.scratch import materialize

# Changelog event types.
ADDED = "Added"
REMOVED = "Removed"
STATUS_CHANGED = "Status Changed"


def part_presence(snapshots: Snapshots) -> DataFrame:
    """Return one row per quote version and part, with `held_in`, the sorted snapshot numbers it appears in."""
    held_in = F.sort_array(F.collect_set("snapshot_no")).alias("held_in")
    return snapshots.part_lines().groupBy(*snapshots.key, "part_number").agg(held_in)


def part_runs(snapshots: Snapshots) -> DataFrame:
    """Return each run of consecutive snapshots [`from_no`, `until_no`) in which a quote version has a part.

    For example, snapshots [1, 2, 5] shifted by one give [2, 3, 6]. Runs start at the numbers only in the
    first list (1 and 5) and end at those only in the second (3 and 6).
    """
    next_numbers = F.transform("held_in", lambda snapshot_no: snapshot_no + 1)
    runs = F.arrays_zip(
        F.array_except("held_in", "following"), F.array_except("following", "held_in")
    )
    presence = part_presence(snapshots).withColumn("following", next_numbers)
    return presence.select(
        *snapshots.key, "part_number", F.inline(runs).alias("from_no", "until_no")
    )


def part_events(snapshots: Snapshots) -> DataFrame:
    """Return an added and a removed event for each run, with the run length as `stay_length`.

    Events at the archive boundaries do not belong to any snapshot pair.
    """
    events = F.array(
        F.struct(
            F.col("from_no").alias("snapshot_no"), F.lit(ADDED).alias("change_type")
        ),
        F.struct(
            F.col("until_no").alias("snapshot_no"), F.lit(REMOVED).alias("change_type")
        ),
    )
    run_length = (F.col("until_no") - F.col("from_no")).alias("stay_length")
    return part_runs(snapshots).select(
        *snapshots.key, "part_number", run_length, F.inline(events)
    )


def align(states: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pair each key's row in a snapshot (struct `new`) with its row in the previous snapshot (struct `old`).

    Equivalent to a full outer join of every pair of consecutive snapshots; a side without the key is null.
    `states` has one row per key and `snapshot_no`, so the number of snapshots bounds each window partition.
    """
    window = Window.partitionBy(*key).orderBy("snapshot_no")
    snapshot_no = F.col("snapshot_no")
    state = F.struct(*[name for name in states.columns if name not in key])
    paired = states.select(
        *key,
        snapshot_no,
        F.when(
            F.lag(snapshot_no).over(window) == snapshot_no - 1,
            F.lag(state).over(window),
        ).alias("old"),
        state.alias("new"),
        F.lead(snapshot_no).over(window).eqNullSafe(snapshot_no + 1).alias("stays"),
    )
    present = F.struct(snapshot_no, "old", "new")
    removed = F.struct(
        (snapshot_no + 1).alias("snapshot_no"),
        F.col("new").alias("old"),
        F.lit(None).alias("new"),
    )
    return paired.select(
        *key,
        F.inline(
            F.when(F.col("stays"), F.array(present)).otherwise(
                F.array(present, removed)
            )
        ),
    )


def status_steps(snapshots: Snapshots, states: DataFrame | None = None) -> DataFrame:
    """Return one row per snapshot pair and quote version in either snapshot, with its presence and status in both.

    `status_changed` is false if either export has no status column. Pass precomputed status `states` to avoid
    a scan of the lines.
    """
    states = snapshots.states("status") if states is None else states
    has_status = (F.col("has_status") & F.col("previous.has_status")).alias(
        "has_status"
    )
    old_status = F.col("old.status")
    new_status = F.col("new.status")
    return (
        snapshots.with_pair(align(states, snapshots.key), has_status)
        .withColumns(
            {
                "in_old": F.col("old").isNotNull(),
                "in_new": F.col("new").isNotNull(),
                "old_status": old_status,
                "new_status": new_status,
                "status_changed": F.col("has_status")
                & ~old_status.eqNullSafe(new_status),
            }
        )
        .drop("old", "new")
    )


def combine_into_changelog(
    part_changes: DataFrame,
    steps: DataFrame,
    series: Sequence[str],
    quote_key: Sequence[str],
) -> DataFrame:
    """Union the part changes with the status changes in `steps` and select the changelog columns."""
    label = F.lit(STATUS_CHANGED)
    status_changes = steps.where("status_changed").withColumns(
        {"change_type": label, "details": label}
    )
    event_columns = "change_type", "part_number", "details", "old_status", "new_status"
    changes = part_changes.unionByName(status_changes, allowMissingColumns=True)
    return changes.select(*series, "ts1", "ts2", *quote_key, *event_columns)


def build_changelog(snapshots: Snapshots, states: DataFrame | None = None) -> DataFrame:
    """Return one row per added part, removed part and status change, with the quote's old and new status."""
    steps = status_steps(snapshots, states)
    part_changes = join_on(
        part_events(snapshots).where("snapshot_no > 1"),
        steps,
        [*snapshots.key, "snapshot_no"],
    )
    return combine_into_changelog(
        part_changes, steps, snapshots.series, snapshots.quote_key
    )


def count_step_events(snapshots: Snapshots) -> DataFrame:
    """Return `status_steps` with counts of parts `added` and `removed`, and the total `event_count`."""
    step_key = [*snapshots.key, "snapshot_no"]
    change_type = F.col("change_type")
    counts = (
        part_events(snapshots)
        .groupBy(step_key)
        .agg(
            F.count_if(change_type == ADDED).alias("added"),
            F.count_if(change_type == REMOVED).alias("removed"),
        )
    )
    return (
        join_on(status_steps(snapshots), counts, step_key, "left")
        .fillna(0, ["added", "removed"])
        .withColumn("event_count", F.expr("added + removed + int(status_changed)"))
    )


def match_parts(
    lines: DataFrame,
    comparisons: DataFrame,
    keys: Sequence[str],
    **sides: tuple[str, str],
) -> DataFrame:
    """Return one row per comparison and part found on either side, flagged `in_old` and `in_new`.

    Use this for comparisons other than between consecutive snapshots. `keys` are the join keys shared by both
    sides. `sides` maps each additional join column of `lines` to the columns holding its old and new value.
    Lines without a part produce a null part number, so no comparison is dropped.
    """
    is_new = F.col("is_new")
    comparison_sides = (
        materialize(comparisons)
        .withColumn("is_new", F.explode(F.lit([False, True])))
        .withColumns(
            {
                name: F.when(is_new, F.col(new)).otherwise(F.col(old))
                for name, (old, new) in sides.items()
            }
        )
    )
    return (
        join_on(
            lines.select(*keys, *sides, "part_number"),
            comparison_sides,
            [*keys, *sides],
        )
        .groupBy(*comparisons.columns, "part_number")
        .agg(F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new"))
    )


def sort_changelog(
    changelog: DataFrame, series: Sequence[str] = (), key: Sequence[str] = QUOTE_KEY
) -> DataFrame:
    """Sort each series by newer snapshot, quote, change type and part, with nulls last."""
    return changelog.orderBy(
        *series, *map(F.asc_nulls_last, ["ts2", *key, "change_type", "part_number"])
    )
