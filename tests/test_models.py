"""Tests for model accuracy on held-out quotes, temporal leakage and reproducibility."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
import pytest

from changetrail.models import days_to_close, win_probability
from changetrail.plans import forecasts
from changetrail.plans.forecasts import DEFAULT_CUTOFF as CUTOFF
from changetrail.plans.inputs import Inputs
from changetrail.schemas import CLOSED_STATUSES
from changetrail.session import temporary_settings
from changetrail.storage.store import Store
from tests.support.builders import (
    make_export_row,
    read_rows,
    snapshot_lines,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.parallel import side_by_side

FORECASTS = ("quote_win_model", "days_to_close_model", "suggest_parts")
# The messy tables are random, so they test which rows a model returns but not its accuracy.
FOLDERS = ("large_sample_dir", "sample_dir", "messy_dir")


class Archive:
    """The collapsed snapshots in plain Python. `quotes[key][snapshot_id]` holds the parts and the status."""

    def __init__(self, data_dir: str):
        self.captured = {
            row[0]: row[1].date() for row in fetch_sql_rows(data_dir, "valid_snapshots")
        }
        self.now = max(
            snapshot_id for snapshot_id in self.captured if snapshot_id < CUTOFF
        )
        self.quotes = defaultdict(dict)
        for row in fetch_sql_rows(data_dir, "collapse_snapshots"):
            self.quotes[row[1:4]][row[0]] = (set(row[4]), row[6])

    def first_in(
        self, key: tuple, statuses: tuple[str, ...]
    ) -> tuple[str, str] | tuple[None, None]:
        matches = [
            (snapshot_id, status)
            for snapshot_id, (_, status) in self.quotes[key].items()
            if status in statuses
        ]
        return min(matches, default=(None, None))

    def parts(self, key: tuple, snapshot_ids: set[str]) -> set[str]:
        return set().union(
            *(
                parts
                for snapshot_id, (parts, _) in self.quotes[key].items()
                if snapshot_id in snapshot_ids
            )
        )


@pytest.fixture(scope="module")
def runs(spark, request, tmp_path_factory):
    """Yield a function that returns the output rows and store for a given model and dataset."""

    def run_model(
        model: str, data_dir: str, output_dir: str
    ) -> tuple[list[tuple], Store]:
        extra_args = [output_dir] if model.endswith("_model") else []
        return collect_rows(
            getattr(forecasts, model)(spark, data_dir, *extra_args)
        ), Store(spark, output_dir)

    cases = [
        *product(FORECASTS, [*FOLDERS, "past_dir"]),
        *product(["quote_effort_segments"], FOLDERS),
    ]
    args_by_case = {
        (model, data): (
            model,
            request.getfixturevalue(data),
            str(tmp_path_factory.mktemp(model)),
        )
        for model, data in cases
    }
    with side_by_side(run_model, args_by_case) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def past_dir(sample_dir, tmp_path_factory):
    """Write the sample's pre-cutoff snapshots in reverse row order."""
    table_names = ("snapshot_lines", "snapshot_files")
    tables = {
        name: [row for row in reversed(read_rows(sample_dir, name)) if row[0] < CUTOFF]
        for name in table_names
    }
    return write_tables(tmp_path_factory.mktemp("past"), tables)


@pytest.fixture(scope="module")
def undecided_dir(tmp_path_factory):
    lines = snapshot_lines(
        (1, "Q1", "AB", "Draft"), (2, "Q1", "AB", "Sent"), (2, "Q2", "BC", None)
    )
    tables = {
        "snapshot_lines": lines,
        "snapshot_files": [make_export_row(1), make_export_row(2)],
    }
    return write_tables(tmp_path_factory.mktemp("undecided"), tables)


@pytest.mark.parametrize("data", FOLDERS)
def test_win_model_meets_auc_threshold_on_held_out_quotes(data, runs, request):
    archive = Archive(request.getfixturevalue(data))
    rows, store = runs("quote_win_model", data)
    decisions = {key: archive.first_in(key, ("Won", "Lost")) for key in archive.quotes}
    held_out = [
        (*key, outcome)
        for key, (snapshot_id, outcome) in decisions.items()
        if not snapshot_id or snapshot_id >= CUTOFF
    ]
    assert_same_rows([row[:4] for row in rows], held_out)
    assert all(0 <= row[4] <= 1 for row in rows)

    if data != "messy_dir":
        won_scores, lost_scores = (
            np.array([row[4] for row in rows if row[3] == outcome])
            for outcome in ("Won", "Lost")
        )
        auc = (np.sign(won_scores[:, None] - lost_scores).mean() + 1) / 2
        assert auc >= (0.7 if len(won_scores) + len(lost_scores) >= 1_000 else 0.6)
        assert store.notes["quality"]["area_under_roc"] == pytest.approx(auc)


@pytest.mark.parametrize("data", FOLDERS)
def test_days_to_close_mae_against_median_baseline(data, runs, request):
    archive = Archive(request.getfixturevalue(data))
    rows, store = runs("days_to_close_model", data)
    closing_snapshots = {
        key: archive.first_in(key, CLOSED_STATUSES)[0] for key in archive.quotes
    }
    open_quotes = [
        (
            *key,
            snapshot_id
            and (archive.captured[snapshot_id] - archive.captured[archive.now]).days,
        )
        for key, snapshot_id in closing_snapshots.items()
        if archive.now in archive.quotes[key]
        and (not snapshot_id or snapshot_id > archive.now)
    ]
    assert_same_rows([row[:4] for row in rows], open_quotes)
    assert all(0 <= row[4] < float("inf") for row in rows)

    if data != "messy_dir":
        actual, predicted = np.array([row[3:] for row in rows if row[3] is not None]).T
        mae = np.abs(predicted - actual).mean()
        assert (
            mae
            <= (0.9 if len(actual) >= 1_000 else 1.05)
            * np.abs(np.median(actual) - actual).mean()
        )
        assert store.notes["quality"]["mean_absolute_error"] == pytest.approx(mae)


@pytest.mark.parametrize("data", FOLDERS)
def test_suggestion_hit_rate_is_at_least_twice_popularity_baseline(data, runs, request):
    archive = Archive(request.getfixturevalue(data))
    rows, _ = runs("suggest_parts", data)
    past_snapshots = {
        snapshot_id for snapshot_id in archive.captured if snapshot_id <= archive.now
    }
    current_parts = {
        key: parts
        for key in archive.quotes
        if (parts := archive.parts(key, {archive.now}))
    }
    known_parts = set().union(
        *(archive.parts(key, past_snapshots) for key in archive.quotes)
    )
    suggestions = defaultdict(dict)
    for *key, rank, part in rows:
        suggestions[tuple(key)][part] = rank

    assert current_parts.keys() >= suggestions.keys()
    for key, parts in current_parts.items():
        assert known_parts.issuperset(suggestions[key]) and parts.isdisjoint(
            suggestions[key]
        )
        assert sorted(suggestions[key].values()) == list(
            range(1, min(10, len(known_parts) - len(parts)) + 1)
        )

    if data != "messy_dir":
        part_counts = Counter(
            part for parts in current_parts.values() for part in parts
        )
        popular_parts = sorted(part_counts, key=lambda part: (-part_counts[part], part))
        hits = baseline_hits = 0
        for key, parts in current_parts.items():
            added_parts = (
                archive.parts(key, archive.captured.keys() - past_snapshots) - parts
            )
            hits += not added_parts.isdisjoint(suggestions[key])
            baseline_hits += not added_parts.isdisjoint(
                islice((part for part in popular_parts if part not in parts), 10)
            )
        assert hits >= 2 * baseline_hits > 0


@pytest.mark.parametrize("data", FOLDERS)
def test_effort_segments_have_low_within_cluster_variance(data, runs, request):
    data_dir = request.getfixturevalue(data)
    edits = defaultdict(list)
    for transaction_id, _, _, user, timestamp, attribute, *_ in fetch_sql_rows(
        data_dir, "clean_edit_log"
    ):
        edits[transaction_id].append((attribute, user, timestamp and timestamp.date()))
    expected_features = [
        (key, len(log), *(len(set(column) - {None}) for column in zip(*log)))
        for key, log in edits.items()
    ]
    rows, _ = runs("quote_effort_segments", data)
    assert_same_rows([row[:5] for row in rows], expected_features)

    features, segments = np.log1p([row[1:5] for row in rows]), np.array(
        [row[5] for row in rows]
    )
    features = features[:, np.ptp(features, axis=0) > 0]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= (features**2).sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_segments_do_not_depend_on_partitioning(spark, sample_dir, runs):
    session = spark.newSession()
    with temporary_settings(
        session,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        rows = collect_rows(forecasts.quote_effort_segments(session, sample_dir))
    assert_same_rows(rows, runs("quote_effort_segments", "sample_dir")[0])


@pytest.mark.parametrize("model", FORECASTS)
def test_future_snapshots_do_not_leak_into_forecasts(model, runs):
    cutoff_preds, full_preds = (
        {(*row[:3], row[4]) for row in runs(model, data)[0]}
        for data in ("past_dir", "sample_dir")
    )
    assert cutoff_preds and (
        cutoff_preds < full_preds
        if model == "quote_win_model"
        else cutoff_preds == full_preds
    )


def test_persisted_models_reproduce_predictions(spark, sample_dir, runs):
    snapshots = Inputs(spark, sample_dir).snapshots()
    expected, store = runs("quote_win_model", "sample_dir")
    scored_df = win_probability.score(
        win_probability.load_model(store),
        win_probability.build_quote_features(snapshots),
    )
    assert set(expected) < set(
        collect_rows(scored_df, *store.read("predictions").columns)
    )

    expected, store = runs("days_to_close_model", "sample_dir")
    open_quotes_df = days_to_close.build_open_observations(snapshots, CUTOFF).where(
        "is_current"
    )
    scored_df = days_to_close.score(store.read("model"), open_quotes_df)
    assert_same_rows(scored_df.select(*store.read("predictions").columns), expected)


def test_models_fall_back_to_defaults_without_training_examples(spark, undecided_dir):
    assert (
        collect_rows(
            forecasts.quote_win_model(spark, undecided_dir, cutoff="s9"),
            "win_probability",
        )
        == [(0.5,)] * 2
    )
    assert (
        collect_rows(
            forecasts.days_to_close_model(spark, undecided_dir, cutoff="s9"),
            "predicted_days",
        )
        == [(0.0,)] * 2
    )
    suggestions_df = forecasts.suggest_parts(spark, undecided_dir, cutoff="s9")
    assert_same_rows(
        suggestions_df.select("quote_number", "rank", "part_number"),
        [("Q1", 1, "C"), ("Q2", 1, "A")],
    )


def test_no_forecasts_before_the_first_snapshot(spark, undecided_dir):
    assert forecasts.days_to_close_model(spark, undecided_dir, cutoff="s0").isEmpty()
    assert forecasts.suggest_parts(spark, undecided_dir, cutoff="s0").isEmpty()
