"""Tests for the gained and lost row counts of an audit run, using synthetic pages and key reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from changetrail.jobs import audit_runs
from changetrail.storage.store import Store
from tests.support.builders import NOON, make_df, make_page


def test_audit_reports_totals_without_reading_run_changes(spark, store, monkeypatch):
    tables_read, original_read = set(), Store._read
    monkeypatch.setattr(
        Store,
        "_read",
        lambda self, name, folders: tables_read.add(name)
        or original_read(self, name, folders),
    )
    # The transaction is listed twice, and all of its quote columns are null.
    reports_df = make_df(spark, "key_reports", [("report", NOON)])
    report_rows_df = make_df(
        spark,
        "key_report_rows",
        [("report", 1, "Sales", "1"), ("report", 2, "Sales", "1")],
    )

    def run_audit(*pages):
        pages_df = make_df(spark, "history_pages", pages).withColumn(
            "fetch_id", F.lit(None).cast("bigint")
        )
        summary = audit_runs.run_audit(reports_df, report_rows_df, pages_df, store)
        return summary["run"], summary["gained"], summary["lost"]

    first_page = ("1.htm", NOON, make_page(["Tax", "a", "b"], ["Price", "", "b"]))
    assert run_audit() == (1, 0, 0)
    assert run_audit(first_page, first_page) == (2, 2, 0)
    assert run_audit(
        ("1.htm", NOON + timedelta(days=1), make_page(["Terms", "a", "b"]))
    ) == (3, 1, 2)
    assert "history" in tables_read
    assert "run_changes" not in tables_read
