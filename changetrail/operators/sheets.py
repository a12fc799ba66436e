"""Convert decoded workbooks and CSV files to typed tables, matching columns by header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.functions.text import has_names
from changetrail.operators.snapshots import check_headers
from changetrail.schemas import KEY_HEADERS, LINE_HEADERS, REQUIRED_LINE_HEADERS
from changetrail.settings import Headers, make_unique_name
from changetrail.sources.workbooks import filter_workbooks

FILE_KEY = ("site", "file_name")


def get_cell_by_header(header: str | Column) -> Column:
    """Return the cell in the leftmost column with this header, or null if there is none."""
    return F.get("cells", F.array_position("header", header).cast("int") - 1)


def build_typed_columns(headers: Mapping[str, str]) -> list[Column]:
    """Build a column for each entry in `headers`, aliased to its key. `version` is cast to bigint if all digits."""
    cells = {name: get_cell_by_header(header) for name, header in headers.items()}
    if "version" in cells:
        cells["version"] = F.regexp_extract(
            cells["version"], r"\A[0-9]{1,18}\z", 0
        ).try_cast("bigint")
    return [cell.alias(name) for name, cell in cells.items()]


def get_workbook_summaries(decoded: DataFrame) -> DataFrame:
    """Return one row per decoded workbook, with `is_readable` and its non-null `header` names."""
    return (
        decoded.where("row_seq = 0")
        .withColumns(
            {
                "is_readable": F.col("error").isNull(),
                "header": F.array_compact("header"),
            }
        )
        .drop("row_seq", "cells")
    )


def build_workbook_manifest(
    decoded: DataFrame,
    required: Sequence[str] = REQUIRED_LINE_HEADERS,
    status_header: str = LINE_HEADERS["status"],
) -> DataFrame:
    """Return one row per workbook indicating whether it is readable and has the `required` headers."""
    return check_headers(get_workbook_summaries(decoded), required, status_header)


def get_invalid_workbooks(manifest: DataFrame) -> DataFrame:
    """Return the manifest's invalid workbooks with the reason each failed validation."""
    missing_message = F.concat(
        F.lit("missing columns: "), F.array_join("missing_columns", ", ")
    )
    reason = F.coalesce(F.concat(F.lit("unreadable: "), "error"), missing_message)
    return manifest.where("NOT is_valid").select(
        *FILE_KEY, reason.alias("reason"), "missing_columns"
    )


def get_latest_workbooks(files: DataFrame) -> DataFrame:
    """Return the most recently created workbook per site, even if unreadable. Does not read file content."""
    latest = F.max(F.struct("created_at", "file_name")).alias("newest")
    return (
        filter_workbooks(files)
        .groupBy("site")
        .agg(latest)
        .select("site", "newest.file_name", "newest.created_at")
    )


def filter_by_required_headers(
    decoded: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Keep the decoded rows from files that have all `required` headers."""
    return decoded.where(has_names(F.col("header"), required))


def key_rows(decoded: DataFrame, *columns: str | Column) -> DataFrame:
    """Extract data rows from decoded key reports, with `columns`, `row_seq` and the six report columns."""
    return decoded.where("row_seq > 0").select(
        *columns, "row_seq", *build_typed_columns(KEY_HEADERS)
    )


def extract_quote_lines(decoded: DataFrame, headers: Headers = Headers()) -> DataFrame:
    """Extract data rows from valid snapshot workbooks. The `other_cells` map holds all other columns by header."""
    core_headers = {
        **headers.key,
        "part_number": headers.member_header,
        "status": headers.status_header,
    }
    other_headers = F.array_except(
        F.array_compact("header"), F.lit(list(core_headers.values()))
    )
    entries = F.transform(
        other_headers, lambda header: F.struct(header, get_cell_by_header(header))
    )
    other_cells = F.map_filter(
        F.map_from_entries(entries), lambda _, cell: cell.isNotNull()
    )
    data_rows = filter_by_required_headers(decoded, headers.required).where(
        "row_seq > 0"
    )
    return data_rows.select(
        *FILE_KEY,
        "row_seq",
        *build_typed_columns(core_headers),
        other_cells.alias("other_cells"),
    )


def flatten_other_cells(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Move `headers` from the `other_cells` map to top-level columns, with null for missing entries.

    A header that collides with an earlier column name gets a '_' added.
    """
    names = df.columns
    for header in headers:
        names = [*names, make_unique_name(header, names)]
    cells = [F.try_element_at("other_cells", F.lit(header)) for header in headers]
    remaining_cells = F.map_filter(
        "other_cells", lambda header, _: ~header.isin(list(headers))
    )
    return (
        df.select("*", *cells).toDF(*names).withColumn("other_cells", remaining_cells)
    )


def flatten_site_cells(df: DataFrame, site: str) -> DataFrame:
    """Filter to one site and flatten `other_cells` into a column for each header populated at that site."""
    df = df.where(F.col("site") == site)
    headers = df.select(F.explode(F.map_keys("other_cells"))).distinct().collect()
    return flatten_other_cells(df, sorted(header for (header,) in headers)).drop(
        "other_cells"
    )
