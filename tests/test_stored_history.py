"""Tests for stored history updates after settings, report and page changes, using synthetic pages."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changetrail.jobs import audit_runs, page_refresh, restating, stored_history
from changetrail.plans import incremental
from changetrail.settings import Cleaning
from changetrail.storage import store as store_module
from changetrail.storage.derived import Derivation
from changetrail.storage.filesystem import Location
from changetrail.storage.store import Store
from tests.support.builders import (
    NOON,
    make_action_table,
    make_df,
    make_grid,
    make_page,
    wrap_in_table,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.messy import START
from tests.support.plain_pages import PageResults


def make_page_with_attributes(*attributes):
    return make_page(*[[attribute, "a", "b"] for attribute in attributes])


def make_page_with_dates(**dates):
    """Build a page with one save action per attribute, each on the given date."""
    saves = [
        make_action_table(date) + wrap_in_table(make_grid([attribute, "a", "b"]))
        for attribute, date in dates.items()
    ]
    return "".join(saves).encode()


def get_month_partitions(store):
    return {folder.rpartition("=")[2]: folder for folder in store.folders("history")}


def reports(spark, **owners_by_report):
    """Build the key report and report row DataFrames for reports named 'day<n>'.

    Each character of a value is an owner, and its 1-based position is the transaction ID.
    A '-' omits that transaction.
    """
    report_metadata = [
        (name, NOON + timedelta(int(name[3:]))) for name in owners_by_report
    ]
    rows = [
        (name, position, "Sales", str(position), "Q", owner)
        for name, owners in owners_by_report.items()
        for position, owner in enumerate(owners, start=1)
        if owner != "-"
    ]
    return make_df(spark, "key_reports", report_metadata), make_df(
        spark, "key_report_rows", rows
    )


def load(store, **attributes_by_page):
    rows = [
        (f"{name[1:]}.htm", NOON, make_page_with_attributes(*attributes))
        for name, attributes in attributes_by_page.items()
    ]
    page_refresh.load_pages(make_df(store.spark, "history_pages", rows), store)


def history(store):
    return sorted(
        map("".join, collect_rows(store.read("history"), "owner", "attribute"))
    )


def read_restatements(store):
    return sorted(
        collect_rows(
            store.read("restatements").drop(
                "quote_number", "opportunity_number", "version"
            )
        )
    )


def test_derived_table_is_rebuilt_only_when_settings_change(spark, store):
    def make_derivation(factor):
        def publish(df):
            published_counts.append(df.count())
            store.append("products", df.selectExpr(f"id * {factor} AS product"))

        return Derivation(store, "ids", ["products"], {"by": factor}, publish)

    published_counts = []
    make_derivation(2).add(spark.range(3))
    make_derivation(2).add(spark.range(3, 4))
    make_derivation(2).adopt_settings()
    make_derivation(10).add(spark.range(4, 6))
    assert published_counts == [3, 1, 4, 2]
    assert_same_rows(store.read("products"), [(number * 10,) for number in range(6)])


def test_load_ingests_new_pages_without_reparsing_existing_pages(spark, store):
    load(store, t1="P")
    restating.apply_key_reports(*reports(spark, day1="a-c"), store)
    load(store, t1="X", t2="QR", t3="S")
    restating.apply_key_reports(*reports(spark, day2="abc"), store)

    assert history(store) == ["aP", "bQ", "bR", "cS"]
    assert read_restatements(store) == [
        ("day1", "a", 1, 0, 1),
        ("day1", "c", 1, 0, 1),
        ("day2", "b", 2, 0, 2),
    ]


def test_load_and_settings_change_each_process_outlines_once(
    spark, store, many_partitions, monkeypatch
):
    outlines_processed = spark.sparkContext.accumulator(0)
    original_read_edits = page_refresh.read_edits
    counting_udf = F.udf(
        lambda _: outlines_processed.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        page_refresh,
        "read_edits",
        lambda outlines, **kwargs: original_read_edits(
            outlines.where(counting_udf("file_name")), **kwargs
        ),
    )
    load(store, t1="PQ", t2="R", t3="S")
    assert outlines_processed.value == 3
    page_refresh.apply_cleaning(store, Cleaning(placeholders=["a"]))
    assert outlines_processed.value == 6
    edits_df = page_refresh.read_current_edits(store).select(
        "attribute", "original_text", "new_text"
    )
    assert_same_rows(edits_df, [(attribute, None, "b") for attribute in "PQRS"])


def test_only_quotes_with_changed_lookup_rows_are_compared(
    spark, store, many_partitions
):
    load(store, t1="PQ", t2="QR", t3="S")
    restating.apply_key_reports(*reports(spark, day1="aac"), store)
    # Delete the unchanged quote's edits so that recomputing it would drop its history row.
    store.replace("edits", store.read("edits").where("transaction_id != '3'"))
    restating.apply_key_reports(*reports(spark, day2="abc"), store)
    assert history(store) == ["aP", "aQ", "bQ", "bR", "cS"]
    assert read_restatements(store)[2:] == [
        ("day2", "a", 0, 1, 2),
        ("day2", "b", 2, 0, 2),
    ]

    folders_before = store.folders("history")
    restating.apply_key_reports(*reports(spark, day3="abc"), store)
    assert (
        store.folders("history") == folders_before
        and len(read_restatements(store)) == 4
    )


def test_only_month_partitions_with_inserts_or_deletes_are_rewritten(
    spark, store, many_partitions
):
    def run_and_get_rewritten_months(refetch_rows=(), **new_reports):
        partitions_before = get_month_partitions(store) if "history" in store else {}
        audit_runs.run_audit(
            *reports(spark, **new_reports),
            make_df(spark, "page_refetches", refetch_rows),
            store,
        )
        return sorted(
            month
            for month, folder in get_month_partitions(store).items()
            if partitions_before.get(month) != folder
        )

    page1_dates = {"Q": "2024-02-01 00:00", "P": "2024-01-31 23:59"}
    page2_dates = {"T": "some day", "S": "2024-03-10 02:30", "R": "2024-02-20 09:00"}
    initial_pages = [
        (None, "1.htm", NOON, make_page_with_dates(**page1_dates)),
        (None, "2.htm", NOON, make_page_with_dates(**page2_dates)),
    ]
    assert run_and_get_rewritten_months(initial_pages, day1="ab") == [
        "2024-01",
        "2024-02",
        "2024-03",
        "undated",
    ]
    assert run_and_get_rewritten_months(
        [(1, "1.htm", NOON, make_page_with_dates(**page1_dates, U="2024-03-01 08:00"))]
    ) == ["2024-03"]
    files = [
        file
        for _, folder in sorted(get_month_partitions(store).items())
        for file in sorted(Path(folder).glob("part-*"))
    ]
    assert [
        name
        for file in files
        for name in pq.ParquetFile(file).read()["attribute"].to_pylist()
    ] == list("PQRUST")
    assert sorted(
        collect_rows(stored_history.read_history(store, ["2024-02"]), "attribute")
    ) == [("Q",), ("R",)]

    assert run_and_get_rewritten_months(day2="-b") == [
        "2024-02",
        "2024-03",
    ] and "2024-01" not in get_month_partitions(store)
    assert history(Store(spark, store.root)) == ["bR", "bS", "bT"]


def test_month_partitions_without_changed_quotes_are_not_read(
    spark, store, many_partitions
):
    def run(refetch_rows=(), **new_reports):
        report = audit_runs.run_audit(
            *reports(spark, **new_reports),
            make_df(spark, "page_refetches", refetch_rows),
            store,
        )
        return report["gained"], report["lost"]

    january, february, march = (f"2024-0{month}-15 12:00" for month in (1, 2, 3))
    run(
        [
            (None, "1.htm", NOON, make_page_with_dates(P=january, Q=february)),
            (None, "2.htm", NOON, make_page_with_dates(R=february)),
        ],
        day1="ab",
    )
    for file in Path(get_month_partitions(store)["2024-01"]).glob("part-*"):
        file.write_text("Damaged on purpose, so that reading this month fails.")

    assert run([(1, "2.htm", NOON, make_page_with_dates(S=march))]) == (1, 1)
    assert run(day2="ac") == (1, 1)
    later_months_df = stored_history.read_history(store, ["2024-02", "2024-03"])
    assert sorted(collect_rows(later_months_df, "owner", "attribute")) == [
        ("a", "Q"),
        ("c", "S"),
    ]
    assert sorted(collect_rows(store.read("quote_months"), "month")) == [
        ("2024-01",),
        ("2024-02",),
        ("2024-03",),
    ]


def test_reading_edits_by_transaction_id_avoids_full_scan(spark, store, bytes_read):
    html = make_page_with_attributes(*(f"{number} @" for number in range(20))).decode()
    content = F.replace(
        F.lit(html), F.lit("@"), F.sha2(F.col("id").cast("string"), 512)
    ).cast("binary")
    file_name = F.concat("id", F.lit(".htm"))
    saved_at = F.lit(NOON).cast("timestamp_ntz")
    pages_df = (
        spark.range(5_000)
        .select(file_name, saved_at, content)
        .toDF("file_name", "saved_at", "content")
    )
    page_refresh.load_pages(pages_df, store)
    (folder,) = store.folders("edits")

    transaction_ids_df = make_df(
        spark, "transaction_id string", [("1",), ("2500",), ("999",)]
    )
    bytes_before = bytes_read()
    edits = page_refresh.read_current_edits(store, transaction_ids_df).collect()
    assert Counter(edit.transaction_id for edit in edits) == {
        "1": 20,
        "2500": 20,
        "999": 20,
    }
    assert bytes_read() - bytes_before < Location(spark, folder).size() / 4


def test_superseded_page_versions_are_purged_only_past_threshold(
    spark, store, monkeypatch
):
    def refetch(fetch_id, file_name, attribute):
        refetch_row = fetch_id, file_name, NOON, make_page_with_attributes(attribute)
        page_refresh.upsert_refetched_pages(
            make_df(spark, "page_refetches", [refetch_row]), store
        )
        assert all(len(store.folders(table)) == 1 for table in store)
        return "".join(
            sorted(
                attribute
                for (attribute,) in collect_rows(store.read("edits"), "attribute")
            )
        )

    monkeypatch.setattr(store_module, "MAX_APPENDS", 1)
    load(store, t1="P", t2="Q", t3="R")
    assert refetch(1, "1.htm", "S") == "PQRS"
    assert refetch(2, "2.htm", "T") == "RST"
    assert store.read("outlines").count() == store.read("copies").count() == 3


def test_audit_runs_report_row_changes_and_are_idempotent_and_restartable(
    spark, store, stop_at_commit
):
    def run(refetch_rows=(), cleaning=Cleaning(), **new_reports):
        inputs = *reports(spark, **new_reports), make_df(
            spark, "page_refetches", refetch_rows
        )
        report = audit_runs.run_audit(*inputs, Store(spark, store.root), cleaning)
        return report["run"], report["gained"], report["lost"]

    assert run(
        [
            (None, "1.htm", NOON, make_page_with_attributes("P", "Q")),
            (None, "2.htm", NOON, make_page_with_attributes("R")),
        ],
        day1="a",
    ) == (1, 2, 0)
    refetched_pages = [
        (1, "1.htm", NOON, make_page_with_attributes("P", "S")),
        (2, "2.htm", NOON - timedelta(1), make_page_with_attributes("X")),
    ]
    assert run(refetched_pages, day2="ab") == (2, 2, 1)
    version = Store(spark, store.root).version
    assert (
        run(refetched_pages, day2="ab") == (2, 2, 1)
        and Store(spark, store.root).version == version
    )

    noise_filter_config = Cleaning(noise_words=["a", "b"])
    with stop_at_commit():
        run(cleaning=noise_filter_config)
    assert history(Store(spark, store.root)) == ["aP", "aS", "bR"]
    assert run(cleaning=noise_filter_config) == (3, 0, 3)
    first_run_df = audit_runs.read_history_as_of_run(Store(spark, store.root), 1)
    assert_same_rows(first_run_df.select("attribute", "copies"), [("P", 1), ("Q", 1)])


def test_incremental_runs_on_messy_input_match_point_in_time_batch_history(
    spark, messy_dir, store
):
    run_times = START + timedelta(hours=1), START + timedelta(2)
    expected = PageResults(messy_dir).recurring_audit(run_times)
    assert len(Counter(row[-2:] for row in expected)) >= 4
    for _ in range(2):
        assert_same_rows(
            incremental.recurring_audit(
                spark, messy_dir, store.root, list(map(str, run_times))
            ),
            expected,
        )
