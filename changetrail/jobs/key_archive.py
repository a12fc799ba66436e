"""Archive key reports so that late arrivals and config changes can be handled without re-ingesting earlier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.operators.keys import build_lookup
from changetrail.settings import Cleaning
from changetrail.storage.derived import Derivation
from changetrail.storage.store import Store


def archive_key_reports(
    reports: DataFrame,
    report_rows: DataFrame,
    store: Store,
    cleaning: Cleaning = Cleaning(),
) -> tuple[list[str], set[str]]:
    """Archive the rows of each new report in `reports` and append its lookup as a partition of `lookups`.

    Changed classification settings also apply to previously archived reports. Returns the names of all archived
    reports, oldest first, and the set of newly added names.
    """

    def append_lookups(rows: DataFrame) -> None:
        store.append(
            "lookups",
            build_lookup(rows, ["report_name"], cleaning),
            partition_by="report_name",
        )

    derivation = Derivation(
        store, "report_rows", ["lookups"], cleaning.key_rules, append_lookups
    )
    created_at_by_name = store.notes.get("archived_reports", {})
    incoming_reports = dict(
        reports.select("report_name", F.col("created_at").cast("string")).collect()
    )
    new_names, created_at_by_name = (
        incoming_reports.keys() - created_at_by_name.keys(),
        incoming_reports | created_at_by_name,
    )
    with store.transaction():
        derivation.adopt_settings()
        if new_names or "lookups" not in store:
            derivation.add(report_rows.where(F.col("report_name").isin(new_names)))
            store.notes["archived_reports"] = created_at_by_name
    return (
        sorted(created_at_by_name, key=lambda name: (created_at_by_name[name], name)),
        new_names,
    )


def read_archived_lookup(store: Store, report_names: list[str]) -> DataFrame:
    """Read the lookup for the last report in `report_names`. An empty list yields an empty DataFrame."""
    return store.read("lookups", report_names[-1:]).drop("report_name")
