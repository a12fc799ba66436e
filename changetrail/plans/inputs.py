"""Shared inputs for the named queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changetrail.jobs import history
from changetrail.operators.cleaning import build_edit_log
from changetrail.operators.keys import build_latest_lookup
from changetrail.operators.snapshots import Snapshots
from changetrail.settings import Cleaning
from changetrail.sources.files import read_pages, read_site_files
from changetrail.sources.tables import read_table, repartition_small_scan
from changetrail.storage.scratch import create_scratch_folder
from changetrail.storage.store import Store


@dataclass(frozen=True)
class Inputs:
    """Readers for the source tables in a data directory and the derived datasets shared across queries."""

    spark: SparkSession
    data_dir: str
    cleaning: Cleaning = Cleaning()

    def table(self, name: str, all_columns: bool = False) -> DataFrame:
        """Read a raw input table by name."""
        return read_table(self.spark, self.data_dir, name, all_columns)

    def pages(self, required: bool = False) -> DataFrame:
        """Read the saved history pages. If `required` is set, raise an error when there are none."""
        if required:
            return read_pages(self.spark, f"{self.data_dir}/history_pages.parquet")
        return repartition_small_scan(self.table("history_pages"))

    def refetches(self) -> DataFrame:
        """Read the pages fetched after the initial history pages were saved."""
        return repartition_small_scan(self.table("page_refetches"))

    def archive_files(self) -> DataFrame:
        """Read the files from each site's archive directory."""
        return read_site_files(self.spark, f"{self.data_dir}/archive_files.parquet")

    def downloads(self) -> DataFrame:
        """Read the files from each site's download directory."""
        return read_site_files(self.spark, f"{self.data_dir}/download_files.parquet")

    def lookup(self) -> DataFrame:
        """Build the lookup from Sales transaction to quote, using the latest key report."""
        return build_latest_lookup(
            self.table("key_report_rows"), self.table("key_reports"), self.cleaning
        )

    def feed(self) -> DataFrame:
        """Read the raw audit feed."""
        return repartition_small_scan(self.table("raw_changes"))

    def edits(self) -> DataFrame:
        """Build the edit log from the feed, deduplicated per transaction."""
        return build_edit_log(self.feed(), self.cleaning)

    def feed_history(self) -> DataFrame:
        """Build the unsorted change history from the feed."""
        return history.feed_history(self.feed(), self.lookup(), self.cleaning)

    def page_history(self) -> DataFrame:
        """Build the unsorted change history from the saved pages."""
        return history.page_history(self.pages(), self.lookup(), self.cleaning)

    def lines(self) -> DataFrame:
        """Read the snapshot lines with all columns, including those outside the known schema."""
        return self.table("snapshot_lines", all_columns=True)

    def exports(self) -> DataFrame:
        """Read the completed exports with their headers."""
        return self.table("snapshot_files")

    def snapshots(self) -> Snapshots:
        """Return the valid snapshots in order, with their cleaned lines."""
        return Snapshots.from_exports(self.table("snapshot_lines"), self.exports())


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at `output`, or create one in a scratch directory if no path is given."""
    return Store(spark, output or create_scratch_folder(spark))
