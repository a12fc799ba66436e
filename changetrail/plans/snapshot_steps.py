"""One query per step of the snapshot changelog pipeline, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.functions import dates, parts
from changetrail.jobs import archive, comparison
from changetrail.operators import changelog, sheets
from changetrail.operators.snapshots import replace_nan_with_null
from changetrail.plans.inputs import Inputs, open_store
from changetrail.schemas import LINE_HEADERS, QUOTE_KEY
from changetrail.sources.workbooks import decode_workbooks

_LINE_KEY = ("snapshot_id", "row_seq")
_PAIR_QUOTE_KEY = ("ts1", "ts2", *QUOTE_KEY)


def _get_part_changes(
    spark: SparkSession, data_dir: str, change_type: str
) -> DataFrame:
    snapshots = Inputs(spark, data_dir).snapshots()
    events = changelog.part_events(snapshots).where(F.col("change_type") == change_type)
    return snapshots.with_pair(events).select(*_PAIR_QUOTE_KEY, "part_number")


def snapshot_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each download's creation time as sortable labels at second and day granularity."""
    created_at = F.col("created_at")
    stamps = [
        dates.second_stamp(created_at).alias("second_stamp"),
        dates.format_date_stamp(created_at).alias("day_stamp"),
    ]
    return (
        Inputs(spark, data_dir)
        .table("download_files")
        .select(*sheets.FILE_KEY, *stamps)
    )


def archive_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the exports and return all archived lines."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    archive.archive_exports(inputs.exports(), inputs.lines(), store)
    return store.read("lines")


def previous_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the exports and return the lines of the snapshot preceding the most recently received one."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    archive.archive_exports(inputs.exports(), inputs.lines(), store)
    (latest_id,) = (
        store.read("exports")
        .select(F.max_by("snapshot_id", F.struct("arrived_at", "snapshot_id")))
        .first()
    )
    return archive.read_previous_snapshot(store, latest_id)


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid archived workbooks by column name. Columns outside the portal's schema stay in a map."""
    lines = sheets.extract_quote_lines(
        decode_workbooks(Inputs(spark, data_dir).archive_files())
    )
    return sheets.flatten_other_cells(
        lines,
        sorted(
            header for name, header in LINE_HEADERS.items() if name not in lines.columns
        ),
    )


def clean_part_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each line's part number, returning null for lines without a part."""
    lines = Inputs(spark, data_dir).table("snapshot_lines")
    return lines.select(
        *_LINE_KEY, parts.clean_part_number(F.col("part_number")).alias("part_number")
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the price and discount columns."""
    return replace_nan_with_null(
        Inputs(spark, data_dir)
        .table("snapshot_lines")
        .select(*_LINE_KEY, "unit_price", "discount_pct")
    )


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of each descriptive column per quote version and snapshot."""
    snapshots = Inputs(spark, data_dir).snapshots()
    fields = [name for name in LINE_HEADERS if name not in (*QUOTE_KEY, "part_number")]
    states = snapshots.annotate(
        snapshots.states(*fields), "snapshot_no", snapshot_id="snapshot_id"
    )
    return states.select("snapshot_id", *QUOTE_KEY, *fields)


def collect_part_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct parts per quote version and snapshot."""
    return (
        Inputs(spark, data_dir)
        .snapshots()
        .collapse()
        .select("snapshot_id", *QUOTE_KEY, "parts")
    )


def format_part_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the part set of each quote version and snapshot as '{A, B}'."""
    return (
        Inputs(spark, data_dir)
        .snapshots()
        .collapse()
        .select("snapshot_id", *QUOTE_KEY, "parts_text")
    )


def parse_part_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy archive's part set strings into one row per list and part."""
    part = F.explode(parts.parse_part_set(F.col("parts_text"))).alias("part_number")
    return Inputs(spark, data_dir).table("part_lists").select("list_id", part)


def adjacent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each valid snapshot with the previous one, with the quote version count of each."""
    snapshots = Inputs(spark, data_dir).snapshots()
    counts = snapshots.states().groupBy("snapshot_no").count()
    return (
        snapshots.pairs()
        .join(
            counts.selectExpr("snapshot_no + 1 AS snapshot_no", "count AS old_quotes"),
            "snapshot_no",
            "left",
        )
        .join(counts.withColumnRenamed("count", "new_quotes"), "snapshot_no", "left")
        .drop("snapshot_no")
        .fillna(0)
    )


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align quote versions across consecutive snapshots, with their presence and status on both sides."""
    aligned = changelog.status_steps(Inputs(spark, data_dir).snapshots())
    return aligned.select(
        *_PAIR_QUOTE_KEY, "in_old", "in_new", "old_status", "new_status"
    )


def union_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quote versions found in either snapshot of each pair."""
    snapshots = Inputs(spark, data_dir).snapshots()
    return snapshots.with_pair(
        changelog.align(snapshots.states(), snapshots.key)
    ).select(*_PAIR_QUOTE_KEY)


def added_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parts added to each quote version between consecutive snapshots."""
    return _get_part_changes(spark, data_dir, changelog.ADDED)


def removed_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parts removed from each quote version between consecutive snapshots."""
    return _get_part_changes(spark, data_dir, changelog.REMOVED)


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quote versions whose status changed between two exports that both have a status column."""
    aligned = changelog.status_steps(Inputs(spark, data_dir).snapshots())
    return aligned.where("status_changed").select(
        *_PAIR_QUOTE_KEY, "old_status", "new_status"
    )


def project_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the three event types onto the changelog schema, without sorting."""
    return changelog.build_changelog(Inputs(spark, data_dir).snapshots())


def sort_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the changelog by newer snapshot, quote, change type and part."""
    return changelog.sort_changelog(project_changelog(spark, data_dir))


def write_collapsed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the collapsed snapshots as spreadsheet-compatible CSV, with part sets formatted as strings."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, output)
    comparison.write_collapsed(
        inputs.lines(), inputs.exports(), store, file_format="csv"
    )
    return store.read("collapsed")


def write_changelog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the changelog (if non-empty) and the collapsed snapshots as spreadsheet-compatible CSV."""
    inputs = Inputs(spark, data_dir)
    return comparison.write_changelog(
        inputs.lines(), inputs.exports(), open_store(spark, output), file_format="csv"
    )
