"""Parse saved history pages into timestamped field edits.

A page repeats two elements: an action table (who saved and when) and a wrapper table around a grid of the changed
fields. All cross-table context is computed with array functions on the page outline, so no shuffle is needed.
A cell's full text is extracted from the page only for the output row that uses it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changetrail.functions.arrays import (
    count_below,
    index_range,
    let,
    forward_fill,
    running_sum,
)
from changetrail.functions.dates import strict_timestamp
from changetrail.functions.text import (
    ESCAPED_BRACKETS,
    ESCAPED_ENTITIES,
    file_stem,
    has_names,
    nullify_placeholders,
    unescape_markup,
)
from changetrail.operators.cleaning import CHANGE_COLUMNS, shorten_values
from changetrail.operators.rows import add_columns_with_pushdown_barrier
from changetrail.settings import Cleaning
from changetrail.sources.html_tables import CELLS_PER_ROW, decode_pages

# Action table labels and change grid headers, as rendered by the portal.
USER_LABEL = "User:"
DATE_LABEL = "Action Date:"
GRID_HEADERS = ("Attribute", "Original Value", "New Value")

ACTION = "action"
CHANGES = "changes"
OTHER = "other"

# Identifies one version of a page. The version in the initially saved folder has no `fetch_id`.
PAGE_VERSION_KEY = ("file_name", "saved_at", "fetch_id")
# Identifies an edit across page versions, regardless of its position on the page.
PAGE_EDIT_COLUMNS = ("file_name", "action_date_raw", *CHANGE_COLUMNS)


@dataclass(frozen=True)
class PageParsingRules:
    """Parsing options that differ between the history and exports."""

    escaped_markup: tuple[str, ...]
    shorten_values: bool
    blank_date_resets: bool
    slashed_date_needs_seconds: bool


HISTORY_RULES = PageParsingRules(
    escaped_markup=ESCAPED_ENTITIES,
    shorten_values=True,
    blank_date_resets=False,
    slashed_date_needs_seconds=False,
)
EXPORT_RULES = PageParsingRules(
    escaped_markup=ESCAPED_BRACKETS,
    shorten_values=False,
    blank_date_resets=True,
    slashed_date_needs_seconds=True,
)


def page_window() -> WindowSpec:
    """Return a window over each page's tables, in start tag order."""
    return Window.partitionBy("file_name").orderBy("table_no")


def get_latest_page_versions(versions: DataFrame) -> DataFrame:
    """Return the latest `PAGE_VERSION_KEY` per page, breaking ties by latest fetch. Does not read page content."""
    latest = F.max(F.struct("saved_at", "fetch_id")).alias("copy")
    return versions.groupBy("file_name").agg(latest).select("file_name", "copy.*")


def _bytes_between(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, end - start).cast("string")


def _raw_text(text: Column, cell: Column, max_bytes: int | None = None) -> Column:
    start = F.get("cell_starts", cell)
    end = F.get("cell_ends", cell)
    size = (
        end - start
        if max_bytes is None
        else F.least(end - start, F.lit(max_bytes)).cast("int")
    )
    return F.trim(F.substring(text, start + 1, size).cast("string"))


def _cell_text(
    cell: Column, rules: PageParsingRules, max_bytes: int | None = None
) -> Column:
    """Return the cleaned text of the cell at index `cell`."""
    unescaped = unescape_markup(
        _raw_text(F.col("text"), cell, max_bytes), rules.escaped_markup
    )
    return F.when(_cell_preview(cell).isNotNull(), unescaped)


def _cell_previews(rules: PageParsingRules, placeholders: Sequence[str]) -> Column:
    """Return each cell's cleaned text. A newline replaces the middle of text too long to be a label or placeholder."""
    edge_bytes = 2 + max(
        len(text.encode())
        for text in (USER_LABEL, DATE_LABEL, *GRID_HEADERS, *placeholders)
    )

    def truncate(text: Column, start: Column, end: Column) -> Column:
        head_and_tail = F.concat_ws(
            "\n",
            _bytes_between(text, start, start + edge_bytes),
            _bytes_between(text, end - edge_bytes, end),
        )
        return F.trim(
            F.when(end - start > 2 * edge_bytes, head_and_tail).otherwise(
                _bytes_between(text, start, end)
            )
        )

    def unescape_cells(cells: Column) -> Column:
        unescaped = F.transform(
            cells, lambda cell: unescape_markup(cell, rules.escaped_markup)
        )
        return F.when(F.col("text").cast("string").contains("\\"), unescaped).otherwise(
            cells
        )

    previews = let(
        F.col("text"),
        lambda text: F.zip_with(
            "cell_starts", "cell_ends", lambda start, end: truncate(text, start, end)
        ),
    )
    return F.transform(
        let(previews, unescape_cells),
        lambda text: nullify_placeholders(text, placeholders),
    )


def _cell_preview(cell: Column) -> Column:
    return F.get("briefs", cell)


def _cells_in_table(table: Column) -> Column:
    return index_range(table["first_cell"], table["end_cell"])


def _cells_in_row(row: Column) -> list[Column]:
    return [
        F.get("row_cells", row * CELLS_PER_ROW + offset)
        for offset in range(CELLS_PER_ROW)
    ]


def _has_both_labels(text: Column, table: Column) -> Column:
    """Check for both action labels. Only outermost cells are read in full, as they include their nested cells' text."""

    def get_search_text(cell: Column) -> Column:
        needs_full_text = _cell_preview(cell).contains("\n") & (
            F.get("cell_parents", cell) < table["first_cell"]
        )
        return F.when(needs_full_text, _raw_text(text, cell)).otherwise(
            _cell_preview(cell)
        )

    joined = F.array_join(
        F.transform(_cells_in_table(table), get_search_text), " ", null_replacement=""
    )
    # Prefilter: one substring search up to the next cell rules out most tables. A word never spans two cells.
    start, end = (
        F.get("cell_starts", table[field]) for field in ("first_cell", "end_cell")
    )
    is_candidate = _bytes_between(
        text, start, F.coalesce(end, F.length(text))
    ).contains(USER_LABEL.split()[0])
    return is_candidate & let(
        joined, lambda cells: cells.contains(USER_LABEL) & cells.contains(DATE_LABEL)
    )


def _has_grid_headers(table: Column, predicate: Callable[[Column], Column]) -> Column:
    """Check for the grid headers among the table's cells whose `header_of` satisfies `predicate`."""
    headers = F.filter(
        _cells_in_table(table), lambda cell: predicate(F.get("header_of", cell))
    )
    return has_names(F.transform(headers, _cell_preview), GRID_HEADERS)


def _classify_table(text: Column, table: Column, number: Column) -> Column:
    wraps_grid = (table["last_nested_no"] > number) & _has_grid_headers(
        F.get("tables", number + 1), lambda header_of: header_of > 0
    )
    return (
        F.when(table["end_row"] == table["first_row"], OTHER)
        .when(_has_both_labels(text, table), ACTION)
        .when(wraps_grid, CHANGES)
        .otherwise(OTHER)
    )


def _parse_action(table: Column, kind: Column) -> Column:
    """Parse an action table's `date` and `user`: null if the label is absent, else the next non-null `cell`, if any."""

    def find_value_cell(cells: Column, label: str) -> Column:
        label_position = F.array_position(
            F.transform(cells, _cell_preview), label
        ).cast("int")
        return let(
            label_position,
            lambda pos: F.when(pos > 0, F.struct(F.get(cells, pos).alias("cell"))),
        )

    def build_action(cells: Column) -> Column:
        return F.struct(
            find_value_cell(cells, DATE_LABEL).alias("date"),
            find_value_cell(cells, USER_LABEL).alias("user"),
        )

    non_null_cells = F.filter(
        _cells_in_table(table),
        lambda cell: (F.get("header_of", cell) == 0) & _cell_preview(cell).isNotNull(),
    )
    return F.when(kind == ACTION, let(non_null_cells, build_action))


def _edit_range(kind: Column, number: Column) -> Column:
    """Return the [start, end) range of `filled_rows` in a changes table's grid, excluding the grid's first row."""

    def count_non_empty_before(row: Column) -> Column:
        no_blank_rows = F.get("filled_rows", row - 1) == row - 1
        return F.when(no_blank_rows, row).otherwise(
            count_below(F.col("filled_rows"), row)
        )

    grid = F.get("tables", number + 1)
    row_bounds = F.array(
        F.least(grid["first_row"] + 1, grid["end_row"]), grid["end_row"]
    )
    return F.when(kind == CHANGES, F.transform(row_bounds, count_non_empty_before))


def _edit_count(edit_range: Column) -> Column:
    return F.coalesce(edit_range[1] - edit_range[0], F.lit(0))


@cache
def _build_page_array_steps(
    rules: PageParsingRules, placeholders: tuple[str, ...]
) -> list[dict[str, Column]]:
    """Build the per-page array columns as ordered steps, each depending on the previous ones."""

    def get_date_update(action: Column) -> Column:
        return (
            action["date"]
            if rules.blank_date_resets
            else F.when(action["date"]["cell"].isNotNull(), action["date"])
        )

    def is_non_empty(row: Column) -> Column:
        return F.coalesce(*map(_cell_preview, _cells_in_row(row))).isNotNull()

    all_rows = index_range(
        F.lit(0), (F.array_size("row_cells") / CELLS_PER_ROW).cast("int")
    )
    has_rows = F.transform(
        "tables", lambda table: (table["end_row"] > table["first_row"]).cast("int")
    )
    classification_step = {
        "kinds": let(
            F.col("text"),
            lambda text: F.transform(
                "tables", lambda table, i: _classify_table(text, table, i)
            ),
        ),
        "grids": F.transform(
            "tables",
            lambda table, i: _has_grid_headers(table, lambda header_of: header_of == i),
        ),
        "filled_rows": F.filter(all_rows, is_non_empty),
    }
    parsing_step = {
        "actions": F.zip_with("tables", "kinds", _parse_action),
        "edit_ranges": F.transform("kinds", _edit_range),
    }
    cumulative_step = {
        "table_seqs": running_sum(has_rows),
        "dates_in_force": forward_fill(F.transform("actions", get_date_update)),
        "edit_totals": running_sum(F.transform("edit_ranges", _edit_count)),
    }
    return [
        {"briefs": _cell_previews(rules, placeholders)},
        classification_step,
        parsing_step,
        cumulative_step,
    ]


def _explode_tables(
    outlines: DataFrame, rules: PageParsingRules, cleaning: Cleaning
) -> DataFrame:
    """Add the `_build_page_array_steps` columns and explode the outlines to one row per `table_no`.

    Codegen shares a page across its table rows without copying it, so prune the result before any other operation.
    """
    for step in _build_page_array_steps(rules, tuple(cleaning.placeholders)):
        outlines = outlines.withColumns(step)
    return outlines.select("*", F.posexplode_outer("kinds").alias("table_no", "kind"))


def _get_table_element(array_col: str) -> Column:
    return F.get(array_col, F.col("table_no"))


def classify_tables(
    pages: DataFrame,
    rules: PageParsingRules = HISTORY_RULES,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Return one row per `<table>` of each page, with all page columns except `content`.

    - `table_no` numbers tables in start tag order; those up to `last_nested_no` are nested in this one. Each page also
      has an empty table 0 that carries its `dropped_bytes`. `table_seq` counts only tables with a `row_count` above 0.
    - `kind` is 'action' for a table containing both labels anywhere, 'changes' for one whose first nested
      table has the grid headers, and 'other' for the rest and for any table without rows.
    - `is_grid` flags a table that has the grid headers itself, rather than in a nested table.
    - `date_text` and `user_text` describe an action table. `action_date_raw` is the forward-filled action date.
    - `edit_count` is the number of edits in a changes table.
    """
    table = _get_table_element("tables")
    action = _get_table_element("actions")
    table_columns = {
        "table_no": F.col("table_no"),
        "last_nested_no": table["last_nested_no"],
        "dropped_bytes": F.when(
            F.col("table_no") == 0, F.col("dropped_bytes")
        ).otherwise(0),
        "table_seq": _get_table_element("table_seqs").cast("bigint"),
        "row_count": (table["end_row"] - table["first_row"]).cast("bigint"),
        "kind": F.col("kind"),
        "is_grid": _get_table_element("grids"),
        "date_text": _cell_text(action["date"]["cell"], rules),
        "user_text": F.nullif(
            _cell_text(action["user"]["cell"], rules), F.lit(DATE_LABEL)
        ),
        "action_date_raw": _cell_text(
            _get_table_element("dates_in_force")["cell"], rules
        ),
        "edit_count": _edit_count(_get_table_element("edit_ranges")),
    }
    tables = _explode_tables(decode_pages(pages), rules, cleaning)
    return tables.select(
        *pages.drop("content").columns,
        *(column.alias(name) for name, column in table_columns.items()),
    )


def read_edits(
    outlines: DataFrame,
    rules: PageParsingRules = HISTORY_RULES,
    page: Sequence[str] = ("file_name",),
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Like `parse_pages`, but take already decoded pages and include the `table_seq` of each edit's source table."""
    edit_range = _get_table_element("edit_ranges")
    tables = (
        _explode_tables(outlines, rules, cleaning)
        .where(_edit_count(edit_range) > 0)
        .withColumn(
            "action_date_raw",
            _cell_text(_get_table_element("dates_in_force")["cell"], rules),
        )
    )
    action_ts = strict_timestamp(
        F.col("action_date_raw"), rules.slashed_date_needs_seconds
    )
    timestamped = tables.withColumns(
        {"transaction_id": file_stem(F.col("file_name")), "action_ts": action_ts}
    )
    # A character takes at most four bytes (two if backslash-escaped), so this is enough to detect values to truncate.
    max_value_bytes = 4 * (cleaning.cut_length + 4) if rules.shorten_values else None
    attribute, *values = _cells_in_row(F.get("filled_rows", F.col("edit_no")))
    texts = _cell_text(attribute, rules), *(
        _cell_text(value, rules, max_value_bytes) for value in values
    )
    edits = timestamped.withColumn(
        "edit_no", F.explode(F.sequence(edit_range[0], edit_range[1] - 1))
    ).select(
        *page,
        "transaction_id",
        _get_table_element("table_seqs").cast("bigint").alias("table_seq"),
        (_get_table_element("edit_totals") - edit_range[1] + F.col("edit_no") + 1)
        .cast("bigint")
        .alias("row_seq"),
        "action_date_raw",
        "action_ts",
        *(text.alias(name) for name, text in zip(CHANGE_COLUMNS, texts)),
    )
    edits = add_columns_with_pushdown_barrier(edits, *CHANGE_COLUMNS)
    return shorten_values(edits, cleaning) if rules.shorten_values else edits


def parse_pages(
    pages: DataFrame,
    rules: PageParsingRules = HISTORY_RULES,
    page: Sequence[str] = ("file_name",),
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Return one timestamped row per edit on each page, with a 1-based `row_seq` and the `page` columns."""
    return read_edits(
        decode_pages(pages.select(*page, "content")), rules, page, cleaning
    ).drop("table_seq")
