"""Snapshot comparisons that supplement the part and status changelog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from changetrail.functions.dates import month_start
from changetrail.functions.parts import parse_part_list
from changetrail.functions.values import finite_or_null
from changetrail.operators.changelog import (
    ADDED,
    REMOVED,
    align,
    combine_into_changelog,
    count_step_events,
    match_parts,
    part_events,
    part_runs,
)
from changetrail.operators.joins import join_on
from changetrail.operators.ordered import with_previous
from changetrail.operators.rows import explode_non_null_structs
from changetrail.operators.snapshots import Snapshots
from changetrail.schemas import CLOSED_STATUSES, LINE_HEADERS, QUOTE_KEY
from changetrail.storage.scratch import materialize

TRACKED_FIELDS = ("owner", "customer", "discount_pct")


def select_month_end_snapshots(snapshots: Snapshots) -> Snapshots:
    """Select the last snapshot of each calendar month, so comparisons exclude intra-month churn."""
    month_window = Window.partitionBy(
        *snapshots.series, month_start(F.col("captured_at"))
    )
    return snapshots.only(
        F.col("snapshot_no") == F.max("snapshot_no").over(month_window)
    )


def part_lists_to_snapshots(part_lists: DataFrame) -> Snapshots:
    """Build snapshots from one serialized part list per quote, merging the parts of duplicate quote rows."""
    part = F.explode_outer(parse_part_list(F.col("parts_text"))).alias("part_number")
    lines = part_lists.select(
        "snapshot_id", F.col("list_id").alias("row_seq"), *QUOTE_KEY, "status", part
    )
    snapshot_ids = materialize(part_lists.select("snapshot_id").distinct())
    return Snapshots.from_manifest(
        lines,
        snapshot_ids.selectExpr(
            "snapshot_id", "true AS is_valid", "true AS has_status"
        ),
    )


def _aggregate_per_pair(
    snapshots: Snapshots, steps: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate `steps` for each pair of consecutive snapshots, filling in zero for pairs with no rows."""
    pair_key = [*snapshots.series, "snapshot_no"]
    totals = steps.groupBy(pair_key).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return (
        snapshots.pairs()
        .join(totals, pair_key, "left")
        .fillna(0, list(aggregates))
        .drop("snapshot_no")
    )


def summarize_snapshot_pairs(snapshots: Snapshots) -> DataFrame:
    """Count change events and new, removed, changed and unchanged quote versions per snapshot pair."""
    return _aggregate_per_pair(
        snapshots,
        count_step_events(snapshots),
        new_keys=F.expr("count_if(NOT in_old)"),
        vanished_keys=F.expr("count_if(NOT in_new)"),
        changed_keys=F.expr("count_if(in_old AND in_new AND event_count > 0)"),
        unchanged_keys=F.expr("count_if(in_old AND in_new AND event_count = 0)"),
        added=F.sum("added"),
        removed=F.sum("removed"),
        status_changed=F.count_if("status_changed"),
    )


def line_value() -> Column:
    """Return a line's value before discount, or null if its quantity or price is unknown."""
    return F.col("quantity") * finite_or_null(F.col("unit_price"))


def value_bridge(snapshots: Snapshots) -> DataFrame:
    """Break down each snapshot pair's change in pre-discount value by removed, retained and new quotes."""
    lines = snapshots.distinct_lines(line_value().alias("value"))
    quote_values = lines.groupBy(*snapshots.key, "snapshot_no").agg(
        F.sum("value").alias("value")
    )
    return _aggregate_per_pair(
        snapshots,
        align(quote_values, snapshots.key),
        vanished_value=F.expr("sum(old.value) FILTER (WHERE new IS NULL)"),
        kept_old_value=F.expr("sum(old.value) FILTER (WHERE new IS NOT NULL)"),
        kept_new_value=F.expr("sum(new.value) FILTER (WHERE old IS NOT NULL)"),
        new_value=F.expr("sum(new.value) FILTER (WHERE old IS NULL)"),
    )


def build_presence_intervals(snapshots: Snapshots) -> DataFrame:
    """Collapse the snapshots into the intervals during which each part was present on each quote version."""
    runs = snapshots.annotate(
        part_runs(snapshots), "from_no", from_snapshot="snapshot_id"
    )
    runs = snapshots.annotate(runs, "until_no", until_snapshot="snapshot_id")
    snapshot_count = F.expr("bigint(until_no - from_no)").alias("snapshot_count")
    return runs.select(
        *snapshots.key, "part_number", "from_snapshot", "until_snapshot", snapshot_count
    )


def _compare_parts(
    snapshots: Snapshots, lines: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute `measures` as `old_*` and `new_*` columns for parts present in both snapshots of a pair."""
    part_key = ["part_number", *snapshots.key]
    part_window = Window.partitionBy(part_key).orderBy("snapshot_no")
    compared = (
        lines.where("part_number IS NOT NULL")
        .groupBy(*part_key, "snapshot_no")
        .agg(*[measure.alias(f"new_{name}") for name, measure in measures.items()])
        .withColumns(
            {f"old_{name}": F.lag(f"new_{name}").over(part_window) for name in measures}
        )
        .withColumn("old_no", F.lag("snapshot_no").over(part_window))
        .where("old_no = snapshot_no - 1")
    )
    measure_columns = [f"{side}_{name}" for name in measures for side in ("old", "new")]
    return snapshots.with_pair(compared).select(
        "ts1", "ts2", *snapshots.key, "part_number", *measure_columns
    )


def find_quantity_changes(snapshots: Snapshots) -> DataFrame:
    """Find retained parts whose quantity or line count changed, which a set comparison cannot detect."""
    lines = snapshots.distinct_lines("part_number", "quantity")
    compared = _compare_parts(
        snapshots, lines, {"quantity": F.sum("quantity"), "lines": F.count("*")}
    )
    return compared.where(
        "old_quantity IS DISTINCT FROM new_quantity OR old_lines != new_lines"
    )


def find_price_changes(snapshots: Snapshots) -> DataFrame:
    """Find retained parts whose unit price changed, using each part's first line with a finite price."""
    priced_lines = snapshots.lines.where(
        finite_or_null(F.col("unit_price")).isNotNull()
    )
    compared = _compare_parts(
        snapshots, priced_lines, {"price": F.min_by("unit_price", "row_seq")}
    )
    relative_change = F.expr("try_divide(new_price - old_price, abs(old_price))")
    return compared.where("old_price != new_price").withColumn(
        "change", relative_change
    )


def diff_against_last_seen(
    snapshots: Snapshots, states: DataFrame | None = None
) -> DataFrame:
    """Build a changelog that compares each quote version with its previous appearance, regardless of gaps.

    A quote being new, dropped from the exports or missing from one export does not itself produce rows.
    Status is compared with the last appearance in an export that had a status column. Pass precomputed
    status `states` to avoid a scan of the lines.
    """
    key = snapshots.key
    states = snapshots.states("status") if states is None else states
    observations = snapshots.annotate(
        states, "snapshot_no", ts2="snapshot_id", has_status="has_status"
    )
    observation = F.struct("snapshot_no", "ts2", "status")
    quote_window = Window.partitionBy(key).orderBy("snapshot_no")
    last_with_status = F.last(
        F.when(F.col("has_status"), observation), ignorenulls=True
    )
    previous_columns = {
        "last_seen": F.lag(observation).over(quote_window),
        "last_status": last_with_status.over(
            quote_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    paired = materialize(
        observations.withColumns(previous_columns).where("last_seen IS NOT NULL")
    )

    def compare_with(baseline: str, extra_expr: str) -> DataFrame:
        pair_exprs = (
            f"{baseline}.ts2 AS ts1",
            "ts2",
            f"{baseline}.status AS old_status",
            "status AS new_status",
        )
        return paired.where(f"{baseline} IS NOT NULL").selectExpr(
            *key, *pair_exprs, extra_expr
        )

    steps = compare_with(
        "last_seen",
        "array_distinct(array(last_seen.snapshot_no + 1, snapshot_no)) AS logged_in",
    )
    statuses = compare_with(
        "last_status",
        "has_status AND status IS DISTINCT FROM last_status.status AS status_changed",
    )
    # A part present before and after a gap is logged as removed at the start and added at the end, netting to zero.
    step_boundaries = steps.withColumn("snapshot_no", F.explode("logged_in"))
    part_changes = (
        join_on(part_events(snapshots), step_boundaries, [*key, "snapshot_no"])
        .groupBy("ts1", "ts2", *key, "old_status", "new_status", "part_number")
        .agg(
            F.sum(F.when(F.col("change_type") == ADDED, 1).otherwise(-1)).alias(
                "balance"
            )
        )
        .where("balance != 0")
        .withColumn(
            "change_type", F.when(F.col("balance") > 0, ADDED).otherwise(REMOVED)
        )
    )
    return combine_into_changelog(
        part_changes, statuses, snapshots.series, snapshots.quote_key
    )


def find_field_changes(
    snapshots: Snapshots, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Find changes to `fields` for quotes in both snapshots of a pair, skipping fields missing from either export."""

    def build_change_struct(field: str) -> Column:
        old = F.col("old")[field]
        new = F.col("new")[field]
        null = F.lit(None)
        is_numeric = isinstance(snapshots.lines.schema[field].dataType, NumericType)
        values = (null, null, old, new) if is_numeric else (old, new, null, null)
        row = F.struct(F.lit(field), *values).cast(
            "struct<field: string, old_text: string, new_text: string, old_num: double, new_num: double>"
        )
        return F.when(
            F.array_contains("shared_header", LINE_HEADERS.get(field, field))
            & ~old.eqNullSafe(new),
            row,
        )

    retained_quotes = align(snapshots.states(*fields), snapshots.key).where(
        "old IS NOT NULL AND new IS NOT NULL"
    )
    paired = snapshots.with_pair(
        retained_quotes,
        F.array_intersect("header", "previous.header").alias("shared_header"),
    )
    return paired.select(
        "ts1",
        "ts2",
        *snapshots.key,
        explode_non_null_structs(*map(build_change_struct, fields)),
    )


def diff_quote_versions(snapshots: Snapshots) -> DataFrame:
    """List the parts added and removed between consecutive quote versions, using each version's latest snapshot."""
    quote_key = [*snapshots.series, "quote_number"]
    lines = snapshots.lines.where("quote_number IS NOT NULL AND version IS NOT NULL")
    versions = lines.groupBy(*quote_key, "version").agg(
        F.max("snapshot_no").alias("last_no")
    )
    last_seen = F.struct("version", "last_no")
    version_pairs = with_previous(
        versions, quote_key, ["version"], last_seen, "old"
    ).select(*quote_key, "old", last_seen.alias("new"))
    column_pairs = {
        "version": ("old.version", "new.version"),
        "snapshot_no": ("old.last_no", "new.last_no"),
    }
    return (
        match_parts(
            lines, version_pairs.where("old IS NOT NULL"), quote_key, **column_pairs
        )
        .groupBy(
            *quote_key, "new.version", F.col("old.version").alias("previous_version")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(part_number) FILTER (WHERE NOT in_old))"
            ).alias("added_parts"),
            F.expr(
                "sort_array(collect_list(part_number) FILTER (WHERE NOT in_new))"
            ).alias("removed_parts"),
            F.expr("count(part_number) FILTER (WHERE in_old AND in_new)").alias(
                "kept_count"
            ),
        )
    )


def stale_quotes(snapshots: Snapshots, min_idle_days: int = 28) -> DataFrame:
    """Find open quotes in the latest snapshot whose parts and status have not changed for at least `min_idle_days`."""
    key = snapshots.key
    steps = align(snapshots.states("status", "owner"), key)
    steps = snapshots.annotate(
        steps, "snapshot_no", has_status="has_status", had_status="previous.has_status"
    )
    status_changed = F.expr(
        "has_status AND had_status AND old.status IS DISTINCT FROM new.status"
    )
    quotes = steps.groupBy(key).agg(
        F.max_by(F.struct("new.status", "new.owner"), "new.snapshot_no").alias(
            "latest"
        ),
        F.min("new.snapshot_no").alias("first_no"),
        F.max("new.snapshot_no").alias("last_no"),
        F.max(F.when(status_changed, F.col("snapshot_no"))).alias("status_no"),
    )
    quotes = snapshots.annotate(
        quotes, "last_no", is_listed="is_newest", now="captured_at"
    )
    status = F.col("latest.status")
    open_quotes = quotes.where(
        F.col("is_listed") & (status.isNull() | ~status.isin(*CLOSED_STATUSES))
    )

    part_changes = (
        snapshots.with_pair(part_events(snapshots))
        .groupBy(key)
        .agg(F.max("snapshot_no").alias("parts_no"))
    )
    last_change_no = F.greatest("first_no", "status_no", "parts_no")
    quote_activity = join_on(open_quotes, part_changes, key, "left").withColumn(
        "since_no", last_change_no
    )
    return (
        snapshots.annotate(
            quote_activity,
            "since_no",
            unchanged_since="snapshot_id",
            since="captured_at",
        )
        .select(
            *key,
            "latest.*",
            "unchanged_since",
            F.expr("datediff(date(now), date(since))").alias("idle_days"),
        )
        .where(F.col("idle_days") >= min_idle_days)
    )
