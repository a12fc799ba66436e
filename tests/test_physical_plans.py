"""Tests for the physical plan properties that the jobs rely on to perform at scale."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changetrail.analytics.page_quality import table_inventory
from changetrail.operators.ordered import forward_fill, find_run_starts
from changetrail.operators.pages import parse_pages
from changetrail.plans.catalog import get_named_queries
from changetrail.session import temporary_settings
from changetrail.sources.tables import read_table, repartition_small_scan


@pytest.fixture
def plan_of(spark, messy_dir, many_partitions, capsys):
    """Return a function that explains a query as if its data were too large to broadcast."""

    def explain(name: str) -> str:
        get_named_queries()[name](spark, messy_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["sort_changelog", "sort_history", "edits_after_approval", "stale_quotes"]
)
def test_table_jobs_avoid_python_udfs_and_forced_broadcasts(name, plan_of):
    assert count_nodes(plan_of(name), r"\w*(Python|Arrow|Broadcast|Cartesian)") == 0


def test_pages_are_decoded_once_and_extension_filter_is_pushed_down(plan_of):
    plan = plan_of("parse_change_history")
    assert count_nodes(plan, "MapInArrow") == 1
    assert re.search(r"PushedFilters: .*StringEndsWith\(file_name,\.htm\)", plan)


@pytest.mark.parametrize("operator", [parse_pages, table_inventory])
def test_reading_pages_needs_no_shuffle(spark, messy_dir, operator, capsys):
    operator(read_table(spark, messy_dir, "history_pages")).explain("formatted")
    assert count_nodes(capsys.readouterr().out, "(Exchange|Window|Sort)") == 0


def test_changelog_prunes_unused_columns(plan_of):
    schemas = re.findall("ReadSchema: (.*)", plan_of("sort_changelog"))
    scanned_columns = {
        name for schema in schemas for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns.isdisjoint(
        {"owner", "customer", "quantity", "unit_price", "discount_pct", "line_note"}
    )
    assert "part_number" in scanned_columns


def test_coverage_check_does_not_read_page_content(plan_of):
    assert "content" not in plan_of("page_key_coverage")


def test_month_end_snapshot_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(snapshot_id", plan_of("month_end_changelog")
    )


def test_filters_do_not_reevaluate_cell_cleaning(plan_of):
    filters = re.findall("^Condition : .*", plan_of("clean_edit_log"), re.MULTILINE)
    assert filters and not any("White_Space" in condition for condition in filters)


def test_ranking_applies_group_limit_before_shuffle(plan_of):
    assert count_nodes(plan_of("most_edited_quotes"), "WindowGroupLimit") == 2


@pytest.mark.parametrize(("row_groups", "is_spread"), [(1, True), (400, False)])
def test_scan_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, row_groups, is_spread
):
    numbers = pa.table({"number": range(400_000)})
    pq.write_table(
        numbers, tmp_path / "a.parquet", row_group_size=len(numbers) // row_groups
    )
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        scan_df = spark.read.parquet(str(tmp_path))
        assert (repartition_small_scan(scan_df) is not scan_df) == is_spread


def test_single_row_files_are_distributed_across_partitions(spark, tmp_path):
    for number in range(20):
        pq.write_table(pa.table({"number": [number]}), tmp_path / f"{number}.parquet")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        repartitioned_df = repartition_small_scan(spark.read.parquet(str(tmp_path)))
        assert (
            repartitioned_df.selectExpr("spark_partition_id()").distinct().count() > 1
        )


def test_forward_fill_does_not_reshuffle_materialized_partitions(spark, capsys):
    forward_fill(
        spark.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id"],
        F.col("id"),
        "last",
    ).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_find_run_starts_crosses_partition_boundaries_in_one_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    find_run_starts(df, ["key"], ["id"], F.col("id") > 9, "until").explain("formatted")
    assert count_nodes(capsys.readouterr().out, "Exchange") == 3
