"""Export each site's collapsed snapshots to a separate CSV sheet, with one column per site header.

Headers vary by site, so the sheets have no common schema. Rows remain arrays of cells until they are serialized,
which keeps the query plan independent of the number of sites and headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.jobs.reporting import require_valid_snapshot
from changetrail.operators import sheets
from changetrail.operators.joins import join_on
from changetrail.operators.ordered import with_row_number
from changetrail.operators.snapshots import clean_lines, collapse_lines
from changetrail.settings import Headers
from changetrail.storage.csv_sheets import ROWS_PER_SHEET, read_sheets, write_sheets
from changetrail.storage.scratch import materialize, scratch_scope
from changetrail.storage.store import Store


def _get_extra_headers(valid_workbooks: DataFrame, headers: Headers) -> DataFrame:
    """Return each site's non-required headers, ordered by first occurrence (file name, then column position)."""
    exploded_headers = valid_workbooks.select(
        "site", "file_name", F.posexplode("header").alias("column", "name")
    )
    first_occurrences = exploded_headers.groupBy("site", "name").agg(
        F.min(F.struct("file_name", "column", "name")).alias("first")
    )
    ordered_names = F.sort_array(F.collect_list("first"))["name"]
    return first_occurrences.groupBy("site").agg(
        F.array_except(ordered_names, F.lit(headers.required)).alias("_further")
    )


def _cells(headers: Headers) -> Column:
    def get_cell(header: Column) -> Column:
        return F.when(header == headers.status_header, F.col("status")).otherwise(
            F.col("other_cells")[header]
        )

    required_cells = F.array(
        *(F.col(name).cast("string") for name in headers.key), "parts_text"
    )
    return F.concat(required_cells, F.transform("_further", get_cell)).alias("_cells")


def build_sheet_rows(
    decoded: DataFrame, valid_workbooks: DataFrame, headers: Headers = Headers()
) -> DataFrame:
    """Return `site`, `row_seq` and `cells`: a header at row 0, then one row per valid workbook and key, in that order."""
    key_columns = list(headers.key)
    extra_headers = materialize(_get_extra_headers(valid_workbooks, headers))
    collapsed = collapse_lines(
        clean_lines(sheets.extract_quote_lines(decoded, headers)),
        [*sheets.FILE_KEY, *key_columns],
    )
    rows = materialize(
        join_on(collapsed, extra_headers, ["site"]).select(
            *sheets.FILE_KEY, *key_columns, _cells(headers)
        )
    )
    numbered_rows = with_row_number(
        rows, ["site"], ["file_name", *map(F.asc_nulls_last, key_columns)], "row_seq"
    )
    header_rows = extra_headers.select(
        "site", F.lit(0), F.concat(F.lit(headers.required), "_further")
    )
    return numbered_rows.select(
        "site", "row_seq", F.col("_cells").alias("cells")
    ).union(header_rows)


def write_collapsed_sheets(
    decoded_workbooks: DataFrame,
    store: Store,
    headers: Headers = Headers(),
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> None:
    """Overwrite the `sheets` directory with the `build_sheet_rows` output for every site with a valid workbook.

    The output has no source workbook column and is not deduplicated. Invalid workbooks are listed in `skipped`.
    If no workbook is valid, the job fails without writing anything.
    """
    with scratch_scope(), store.transaction():
        decoded = materialize(decoded_workbooks)
        manifest = sheets.build_workbook_manifest(
            decoded, headers.required, headers.status_header
        )
        valid_workbooks = manifest.where("is_valid")
        require_valid_snapshot(
            store, valid_workbooks, sheets.get_invalid_workbooks(manifest)
        )
        store.save(
            "sheets",
            lambda output_dir: write_sheets(
                build_sheet_rows(decoded, valid_workbooks, headers),
                output_dir,
                rows_per_sheet,
            ),
        )


def read_collapsed_sheets(store: Store) -> DataFrame:
    """Read the published sheets as `site`, `row_seq` and `cells`. Empty cells are returned as empty strings."""
    (sheets_dir,) = store.folders("sheets")
    return read_sheets(store.spark, sheets_dir)
