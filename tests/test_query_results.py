"""Check each exact query against its SQL or plain Python reference on sample and messy tables."""

from __future__ import annotations

import pytest

from changetrail.errors import MissingInputError, NoValidSnapshotError
from changetrail.plans import sql
from changetrail.plans.catalog import get_named_queries
from tests.support.builders import write_tables
from tests.support.compare import collect_rows
from tests.support.expected import has_expected_rows
from tests.support.parallel import side_by_side

QUERIES = get_named_queries()
EXACT_QUERIES = [name for name in QUERIES if has_expected_rows(name)]

# These queries return estimates or model output and are tested separately.
APPROXIMATE_QUERIES = {
    "approx_edit_size_quantiles",
    "approx_quotes_per_part",
    "days_to_close_model",
    "discover_noise_values",
    "quote_effort_segments",
    "quote_win_model",
    "recover_free_form_dates",
    "similar_quotes",
    "snapshot_column_profile",
    "status_outcome_odds",
    "suggest_parts",
}

# These queries derive from other queries and are checked against them in separate tests.
DERIVED_QUERIES = {
    "publish_history_csv",
    "quote_lifecycle",
    "reclean_history",
    "restate_history",
}

# These queries raise rather than overwrite valid output with an empty result.
EMPTY_INPUT_ERRORS = {
    "change_history": MissingInputError,
    "change_history_from_files": MissingInputError,
    "export_page_changes": MissingInputError,
    "parse_change_history": MissingInputError,
    "publish_history_csv": MissingInputError,
    "scan_html_pages": MissingInputError,
    "write_per_source": MissingInputError,
    "collapse_snapshots": NoValidSnapshotError,
    "configured_changelog": NoValidSnapshotError,
    "publish_collapsed_sheets": NoValidSnapshotError,
    "snapshot_changelog": NoValidSnapshotError,
    "snapshot_changelog_from_files": NoValidSnapshotError,
    "withdraw_broken_exports": NoValidSnapshotError,
    "write_changelog": NoValidSnapshotError,
    "write_collapsed": NoValidSnapshotError,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a function that returns the schema and rows for a selected test case."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.dtypes, collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    args_by_case = {
        (case["name"], case["data"]): (
            case["name"],
            request.getfixturevalue(case["data"]),
        )
        for case in cases
    }
    with side_by_side(run_query, args_by_case) as get_result:
        yield get_result


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(name, data, results):
    if name in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[name]):
            results(name, data)
    else:
        _, rows = results(name, data)
        assert rows == ([(None, 0, 0)] if name == "extraction_summary" else [])
