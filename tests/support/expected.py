"""Expected results for each exact query, from its SQL or pure-Python reference implementation."""

from __future__ import annotations

from functools import cache

from changetrail.plans import sql
from tests.support.compare import fetch_sql_rows
from tests.support.plain_files import FileResults
from tests.support.plain_pages import PageResults

_REFERENCE_IMPLEMENTATIONS = (PageResults, FileResults)


@cache
def _load_results(results: type, data_dir: str) -> object:
    return results(data_dir)


def has_expected_rows(query_name: str) -> bool:
    return query_name in sql.names() or any(
        hasattr(impl, query_name) for impl in _REFERENCE_IMPLEMENTATIONS
    )


def get_expected_rows(data_dir: str, query_name: str) -> list[tuple]:
    for impl in _REFERENCE_IMPLEMENTATIONS:
        if hasattr(impl, query_name):
            return getattr(_load_results(impl, data_dir), query_name)()
    return fetch_sql_rows(data_dir, query_name)
