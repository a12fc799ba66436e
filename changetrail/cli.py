"""Command-line interface for running file-based jobs on input paths and named queries on a folder of tables."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from changetrail.analytics.broken_exports import MAX_MISSING_SHARE
from changetrail.errors import ChangeTrailError
from changetrail.jobs import (
    archive,
    audit_runs,
    collapsed_sheets,
    comparison,
    history,
    landing,
    page_export,
    restating,
    site_archive,
)
from changetrail.operators.history_layouts import TYPED
from changetrail.operators.pages import parse_pages
from changetrail.operators.rows import create_local_df
from changetrail.plans.catalog import get_named_queries
from changetrail.plans.inputs import Inputs
from changetrail.schemas import TABLE_SCHEMAS
from changetrail.session import build_session
from changetrail.settings import Cleaning, Headers
from changetrail.sources.files import read_named_files, read_pages, read_site_files
from changetrail.sources.workbooks import decode_workbooks
from changetrail.storage.store import Store

MAX_DISPLAY_ROWS = 20

_LOCATIONS = {
    "pages": "a folder of saved .htm and .html pages, or a .manifest or .parquet table of them",
    "refetch_tables": "the folder with page_refetches.parquet",
    "key_tables": "the folder with key_reports.parquet and key_report_rows.parquet",
    "feed_tables": "the folder with raw_changes.parquet",
    "downloads": "a folder with one download folder per site, or a .manifest or .parquet table of the files",
    "workbooks": "a folder with one archive folder per site, or a .manifest or .parquet table of the files",
    "zip_files": "zip files, or download folders that hold some",
    "archived": "the output folder of archive-downloads",
}


def _history(
    store: Store,
    pages: str,
    key_tables: str,
    cleaning: Cleaning = Cleaning(),
    layout: str = TYPED,
) -> None:
    """Write the change history of saved pages as CSV, in the 'typed' or 'classic' layout."""
    lookup = Inputs(store.spark, key_tables, cleaning).lookup()
    history.write_page_history(
        read_pages(store.spark, pages), lookup, store, cleaning, layout
    )


def _site_histories(
    store: Store,
    pages: str,
    downloads: str,
    cleaning: Cleaning = Cleaning(),
    layout: str = TYPED,
) -> None:
    """Write each site's change history as CSV, using its most recently downloaded key workbook."""
    files = read_site_files(store.spark, downloads)
    history.write_site_histories(
        files, read_pages(store.spark, pages), store, cleaning, layout
    )


def _audit(
    store: Store,
    pages: str | None = None,
    refetch_tables: str | None = None,
    key_tables: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> None:
    """Update the stored change history with any new pages, key reports and settings, and record what changed."""

    def read_table_or_empty(folder: str | None, name: str) -> DataFrame:
        return (
            Inputs(store.spark, folder).table(name)
            if folder
            else create_local_df(store.spark, [], TABLE_SCHEMAS[name])
        )

    page_versions = read_table_or_empty(refetch_tables, "page_refetches")
    if pages:
        page_versions = page_versions.unionByName(
            read_pages(store.spark, pages), allowMissingColumns=True
        )
    reports = read_table_or_empty(key_tables, "key_reports"), read_table_or_empty(
        key_tables, "key_report_rows"
    )
    audit_runs.run_audit(*reports, page_versions, store, cleaning)


def _reclean(
    store: Store,
    pages: str,
    feed_tables: str,
    key_tables: str,
    cleaning: Cleaning = Cleaning(),
) -> None:
    """Write the histories with new cleaning settings, plus a diff against the output of the previous settings."""
    reports = map(
        Inputs(store.spark, key_tables).table, ["key_reports", "key_report_rows"]
    )
    feed = Inputs(store.spark, feed_tables).feed()
    restating.reclean(read_pages(store.spark, pages), feed, *reports, store, cleaning)


def _parse_pages(store: Store, pages: str, cleaning: Cleaning = Cleaning()) -> None:
    """Parse saved pages and write their edits to one table, without filtering out noise."""
    store.replace(
        "changes", parse_pages(read_pages(store.spark, pages), cleaning=cleaning)
    )


def _export_pages(store: Store, pages: str) -> None:
    """Export every page's edits, untruncated, as a new run."""
    page_export.export_pages(read_pages(store.spark, pages), store)


def _compare_workbooks(
    store: Store, workbooks: str, headers: Headers = Headers()
) -> None:
    """Write the collapsed snapshots and the changelog of each site's archive as CSV."""
    decoded = decode_workbooks(read_site_files(store.spark, workbooks))
    comparison.write_site_changelogs(decoded, store, "csv", headers)


def _collapsed_sheets(
    store: Store, workbooks: str, headers: Headers = Headers()
) -> None:
    """Write each site's collapsed snapshots as one CSV sheet with a column per header."""
    collapsed_sheets.write_collapsed_sheets(
        decode_workbooks(read_site_files(store.spark, workbooks)), store, headers
    )


def _store_workbooks(
    store: Store, workbooks: str, headers: Headers = Headers()
) -> None:
    """Store each site's archive and its changelog in a form that withdraw-exports can mend."""
    site_archive.store_site_archives(
        decode_workbooks(read_site_files(store.spark, workbooks)), store, headers
    )


def _withdraw_exports(
    store: Store, max_missing_share: float = MAX_MISSING_SHARE
) -> None:
    """Take empty and half-filled exports out of the output of store-workbooks, and mend its changelog."""
    site_archive.withdraw_broken_exports(store, max_missing_share)


def _check_workbooks(store: Store, workbooks: str) -> None:
    """Write the manifest of archived workbooks."""
    landing.write_workbook_manifest(read_site_files(store.spark, workbooks), store)


def _land_workbooks(store: Store, workbooks: str) -> None:
    """Land archived workbooks as one table of quote lines."""
    landing.land_snapshot_workbooks(read_site_files(store.spark, workbooks), store)


def _land_key_reports(store: Store, downloads: str) -> None:
    """Land downloaded key workbooks as one table."""
    landing.land_key_workbooks(read_site_files(store.spark, downloads), store)


def _land_zip_files(store: Store, zip_files: list[str]) -> None:
    """Land zipped CSV key exports as one table."""
    landing.land_zipped_exports(read_named_files(store.spark, zip_files), store)


def _archive_downloads(store: Store, downloads: str) -> None:
    """Add new workbooks from the download folders to the archive."""
    archive.archive_downloads(read_site_files(store.spark, downloads), store)


def _compare_archived(
    store: Store, archived: str, headers: Headers = Headers()
) -> None:
    """Write the collapsed snapshots and the changelog of the archived downloads as CSV."""
    decoded = archive.read_archived_workbooks(Store(store.spark, archived))
    comparison.write_site_changelogs(decoded, store, "csv", headers)


_JOBS: dict[str, Callable[..., None]] = {
    "history": _history,
    "site-histories": _site_histories,
    "audit": _audit,
    "reclean": _reclean,
    "parse-pages": _parse_pages,
    "export-pages": _export_pages,
    "compare-workbooks": _compare_workbooks,
    "collapsed-sheets": _collapsed_sheets,
    "store-workbooks": _store_workbooks,
    "withdraw-exports": _withdraw_exports,
    "check-workbooks": _check_workbooks,
    "land-workbooks": _land_workbooks,
    "land-key-reports": _land_key_reports,
    "land-zip-files": _land_zip_files,
    "archive-downloads": _archive_downloads,
    "compare-archived": _compare_archived,
}


def _option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.default is not p.empty and p.name not in ("output", *_LOCATIONS)
    }


def _add_options(command: argparse.ArgumentParser, defaults: dict[str, object]) -> None:
    """Add a CLI option for each default, expanding config dataclasses into one option per field."""
    for name, default in defaults.items():
        if dataclasses.is_dataclass(default):
            _add_options(command, dataclasses.asdict(default))
        elif isinstance(default, tuple):
            help_text = f"repeatable; default: {default}".replace("%", "%%")
            command.add_argument(
                _option_flag(name),
                nargs="+",
                action="extend",
                default=argparse.SUPPRESS,
                help=help_text,
            )
        else:
            option_type = str if default is None else type(default)
            command.add_argument(
                _option_flag(name),
                type=option_type,
                default=default,
                help="default: %(default)s",
            )


def _gather_settings(function: Callable, arguments: dict[str, object]) -> None:
    """Rebuild config dataclasses from their per-field options, updating `arguments` in place."""
    for name, default in _get_parameter_defaults(function).items():
        if dataclasses.is_dataclass(default):
            overrides = {
                field: arguments.pop(field)
                for field in dataclasses.asdict(default)
                if field in arguments
            }
            arguments[name] = dataclasses.replace(default, **overrides)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each command's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="changetrail", description="What changed on a sales quote, and when."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for location, parameter in inspect.signature(job).parameters.items():
            if location in _LOCATIONS:
                nargs = "+" if location == "zip_files" else None
                is_required = parameter.default is parameter.empty
                command.add_argument(
                    _option_flag(location),
                    required=is_required,
                    nargs=nargs,
                    help=_LOCATIONS[location],
                )
        command.add_argument("--output", required=True, help="the folder to publish to")
        _add_options(command, _get_parameter_defaults(job))
        command.set_defaults(job=job)

    run_parser = commands.add_parser(
        "run", help="Run a named query on a folder of tables."
    )
    queries = run_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_named_queries().items():
        command = queries.add_parser(
            name, help=query.__doc__.partition("\n")[0], description=query.__doc__
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder with the input tables"
        )
        command.add_argument(
            "--output",
            help="the folder to publish to; without it the first rows are shown",
        )
        _add_options(command, _get_parameter_defaults(query))
        command.set_defaults(query=query)
    return parser


def _run_query(
    spark: SparkSession,
    output: str | None,
    query: Callable[..., DataFrame],
    **arguments: object,
) -> None:
    if not output:
        query(spark, **arguments).show(MAX_DISPLAY_ROWS, truncate=False)
    elif "output" in inspect.signature(query).parameters:
        query(spark, output=output, **arguments)
    else:
        Store(spark, output).replace(query.__name__, query(spark, **arguments))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print the folders of the published tables as JSON."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("changetrail").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    output = arguments.pop("output")
    try:
        _gather_settings(arguments.get("job") or arguments["query"], arguments)
        if job := arguments.pop("job", None):
            job(Store(spark, output), **arguments)
        else:
            _run_query(spark, output, **arguments)
    except ChangeTrailError as error:
        print(f"changetrail: {error}", file=sys.stderr)
        return 1
    if output:
        store = Store(spark, output)
        print(
            json.dumps(
                {
                    "tables": {name: store.folders(name) for name in store},
                    "notes": store.notes,
                },
                indent=2,
            )
        )
    return 0
