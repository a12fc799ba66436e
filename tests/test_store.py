"""Tests for publishing tables and for the shared checkpoint folder that holds intermediate results."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from changetrail.errors import ChangeTrailError, MissingInputError
from changetrail.storage import scratch
from changetrail.storage import store as store_module
from changetrail.storage.store import Store
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows


def texts(spark, *values):
    return make_df(spark, "value string", [(value,) for value in values])


def test_multi_table_transaction_is_atomic(spark, store, stop_at_commit):
    store.replace("first", texts(spark, "old"))

    with stop_at_commit(), store.transaction():
        store.replace("first", texts(spark, "new"))
        store.replace("second", texts(spark, "new"))
        store.notes["run"] = 2

    for reader in (store, Store(spark, store.root)):
        assert list(reader) == ["first"] and reader.notes == {}
        assert collect_rows(reader.read("first")) == [("old",)]
    assert len(store.obsolete_folders()) == 2


def test_existing_readers_keep_their_snapshot_after_replace(spark, store):
    store.replace("table", texts(spark, "old"))
    snapshot_df = store.read("table")
    old_folders = store.folders("table")
    store.replace("table", snapshot_df.union(texts(spark, "new")))

    assert collect_rows(snapshot_df) == [("old",)]
    assert_same_rows(store.read("table"), [("old",), ("new",)])
    assert store.obsolete_folders() == old_folders


def test_stale_writer_fails_on_commit_conflict(spark, store):
    stale_writer = Store(spark, store.root)
    with store.transaction():
        store.notes["writer"] = "first"
    with pytest.raises(FileExistsError), stale_writer.transaction():
        stale_writer.notes["writer"] = "second"
    assert stale_writer.notes == {"writer": "first"}


def test_partition_values_stay_strings_and_overwrite_can_drop_partitions(spark, store):
    rows = [(label, 1) for label in ("007", "7", "", "a/b=c %41 *", "ü [1]")]
    schema = "label string, number bigint"
    with store.transaction():
        store.append("table", make_df(spark, schema, rows), partition_by="label")
        assert_same_rows(store.read("table"), rows)
        store.append(
            "table",
            make_df(spark, schema, [("007", 2)]),
            partition_by="label",
            replacing={"007", "7"},
        )

    assert_same_rows(store.read("table"), [("007", 2), *rows[2:]])
    assert_same_rows(store.read("table", {"", "a/b=c %41 *", "7"}), rows[2:4])
    assert store.read("table", []).isEmpty()


def test_append_supports_schema_evolution(spark, store):
    with store.transaction():
        store.append("table", make_df(spark, "id bigint, old string", [(1, "a")]))
        store.append("table", make_df(spark, "id bigint, new string", [(2, "b")]))
    assert_same_rows(
        store.read("table").select("id", "old", "new"), [(1, "a", None), (2, None, "b")]
    )


@pytest.mark.parametrize("partition_by", [None, "label"])
def test_compaction_preserves_rows_and_skips_full_folders(
    spark, store, monkeypatch, partition_by
):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 1)
    monkeypatch.setattr(store_module, "FULL_FOLDER_BYTES", 20_000)
    batches = [
        [("a/b", number) for number in numbers]
        for numbers in (range(10_000), [1], [1], [2])
    ]
    folders = []
    for batch in batches:
        store.append(
            "table", make_df(spark, "label string, number bigint", batch), partition_by
        )
        store.compact("table")
        folders.append(set(store.folders("table")))

    assert list(map(len, folders)) == [1, 2, 2, 2] and folders[0] < folders[3]
    assert_same_rows(Store(spark, store.root).read("table"), sum(batches, []))


def test_noop_transaction_does_not_commit(spark, store):
    store.replace("table", texts(spark, "a"))
    with store.transaction():
        store.drop("another")
    assert store.version == Store(spark, store.root).version == 1


def test_compaction_is_atomic_and_skips_partitions_with_few_appends(
    spark, store, monkeypatch, stop_at_commit
):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 1)
    rows = [("quiet", 1), ("", 2), ("", 3)]
    for batch in (rows[:2], rows[2:]):
        store.append(
            "table", make_df(spark, "label string, number bigint", batch), "label"
        )
    folders_before = set(store.folders("table"))
    with stop_at_commit():
        store.compact("table")
    assert set(store.folders("table")) == folders_before

    store.compact("table")
    (unchanged_folder,) = folders_before & set(store.folders("table"))
    assert unchanged_folder.endswith("label=quiet")
    assert_same_rows(store.read("table"), rows)
    assert_same_rows(store.read("table", {""}), rows[1:])


def test_csv_round_trip_preserves_values(spark, store):
    edge_cases = [
        None,
        "",
        " padded ",
        'say "hi"',
        "a,b",
        "C:\\new\\",
        "two\nlines",
        "two\r\nlines",
        "#1",
        "null",
        "📦",
    ]
    edge_cases += [
        "\0",
        "a\0b",
        "\r",
        "a\rb",
        "\n",
        "\ufeffa",
        '"',
        '""',
        '\\"',
        " ",
        "a\x85b",
        "x" * 100_000,
    ]
    rows = [
        (value, 12345678.9e-12, datetime(2024, 3, 10, 2, 30)) for value in edge_cases
    ] + [(None, None, None)]
    store.replace(
        "table",
        make_df(spark, "text string, number double, time timestamp_ntz", rows),
        file_format="csv",
    )
    assert_same_rows(store.read("table"), rows)


def test_reading_unknown_table_raises(store):
    with pytest.raises(MissingInputError):
        store.read("nothing")


def mock_cluster_session(conf):
    """Return a mock cluster session that records the checkpoint folders set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context, given=checkpoint_dirs)


def test_cluster_uses_configured_checkpoint_folder():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.get_checkpoint_folder(session) == "hdfs:///shared"
    assert session.given == ["hdfs:///shared"]


def test_cluster_never_falls_back_to_local_checkpoint_folder():
    with pytest.raises(ChangeTrailError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(mock_cluster_session({}))


def test_intermediate_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    def to_local_path(uri):
        return Path(urlparse(uri).path)

    unscoped_df = scratch.materialize(texts(spark, "a"))
    with scratch.scratch_scope():
        file = to_local_path(scratch.materialize(unscoped_df).inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            to_local_path(scratch.get_checkpoint_folder(spark))
        )
    assert not file.exists()
    assert collect_rows(unscoped_df) == [("a",)]
