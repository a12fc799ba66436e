"""Profile the tables and actions on history pages, and detect data lost during parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.dates import lenient_timestamp
from changetrail.operators.pages import (
    ACTION,
    CHANGES,
    EXPORT_RULES,
    classify_tables,
    page_window,
)


def table_inventory(pages: DataFrame) -> DataFrame:
    """List each non-empty table with its kind and, for action tables, the raw date string."""
    tables = classify_tables(pages.select("file_name", "content")).where(
        "row_count > 0"
    )
    return tables.select("file_name", "table_seq", "row_count", "kind", "date_text")


def extract_actions(pages: DataFrame) -> DataFrame:
    """Extract the user, timestamp and edit count (possibly zero) for each save of a transaction.

    A layout table wrapping an action table also contains both labels; only the innermost table counts as an action.
    """
    lookahead_window = (
        Window.partitionBy("file_name")
        .orderBy(F.desc("table_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_labelled = F.col("kind") == ACTION
    next_labelled_no = F.min(F.when(is_labelled, F.col("table_no"))).over(
        lookahead_window
    )
    is_action = is_labelled & F.coalesce(
        next_labelled_no > F.col("last_nested_no"), F.lit(True)
    )
    action = F.when(F.col("is_action"), F.struct("table_seq", "user_text", "date_text"))
    return (
        classify_tables(pages.select("file_name", "content"))
        .where("row_count > 0")
        .withColumn("is_action", is_action)
        .withColumn("action", F.last(action, ignorenulls=True).over(page_window()))
        .where("action IS NOT NULL")
        .groupBy(
            "file_name",
            "action.table_seq",
            F.col("action.user_text").alias("action_user"),
            F.col("action.date_text").alias("action_date_raw"),
        )
        .agg(F.sum("edit_count").alias("change_count"))
        .withColumn("action_ts", lenient_timestamp(F.col("action_date_raw")))
        .select(
            "file_name",
            "table_seq",
            "action_user",
            "action_date_raw",
            "action_ts",
            "change_count",
        )
    )


def row_counts(pages: DataFrame) -> DataFrame:
    """Count the rows that an export extracts from each page, with a grand total row where `file_name` is null."""
    tables = classify_tables(pages.select("file_name", "content"), EXPORT_RULES)
    counts = tables.selectExpr("file_name", "int(table_no = 0) AS pages", "edit_count")
    # A rollup returns no total for empty input, so seed the total with a zero row.
    zero_row = pages.sparkSession.sql("SELECT string(NULL), 0, 0")
    rollup_rows = counts.withColumn(
        "file_name", F.explode(F.array("file_name", F.lit(None)))
    ).union(zero_row)
    return rollup_rows.groupBy("file_name").agg(
        F.sum("pages").alias("page_count"), F.sum("edit_count").alias("row_count")
    )


def find_extraction_losses(pages: DataFrame) -> DataFrame:
    """Find pages where parsing silently drops bytes, change grids or dates, or finds no history.

    A grid is parsed only if it is the first table nested in a changes table, i.e. the next table in document order.
    """
    is_parsed = F.lag("kind").over(page_window()).eqNullSafe(CHANGES)
    is_undated = (F.col("edit_count") > 0) & lenient_timestamp(
        F.col("action_date_raw")
    ).isNull()
    return (
        classify_tables(pages.select("file_name", "content"))
        .withColumn("is_unread", F.col("is_grid") & ~is_parsed)
        .groupBy("file_name")
        .agg(
            F.sum("dropped_bytes").alias("dropped_bytes"),
            F.count_if("is_unread").alias("unread_grids"),
            F.sum(F.when(is_undated, F.col("edit_count")).otherwise(0)).alias(
                "undated_rows"
            ),
            F.bool_or(F.col("kind") == ACTION).alias("has_actions"),
        )
        .where(
            "dropped_bytes > 0 OR unread_grids > 0 OR undated_rows > 0 OR NOT has_actions"
        )
    )
