"""Export the untruncated changes from every page, versioned by run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.errors import MissingInputError
from changetrail.jobs.reporting import logger
from changetrail.operators.pages import EXPORT_RULES, parse_pages
from changetrail.sources.html_tables import only_pages
from changetrail.storage.store import Store


def _bucket(file_name: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(file_name), F.lit(num_buckets)).cast("string")


def export_pages(pages: DataFrame, store: Store) -> str:
    """Export all pages as a new run, preserving earlier runs, and return the run ID.

    `<run_id>_changes` holds the change rows, and `<run_id>_pages` lists every page with its `row_count`,
    even if it is zero. Totals are recorded in `store.notes[run_id]`.

    One file per page would cause a small files problem at scale. Instead, pages are hash-partitioned into
    buckets and sorted by file name, so a page lookup reads a single row group from a single bucket. Buckets
    align with the shuffle partitions, which yields one file per bucket.
    """
    run_id = f"run{store.version + 1:06d}"
    num_buckets = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = parse_pages(pages, EXPORT_RULES).repartition(num_buckets, "file_name")
    changes = changes.withColumn("bucket", _bucket(F.col("file_name"), num_buckets))
    with store.transaction():
        store.replace(
            f"{run_id}_changes",
            changes.sortWithinPartitions("bucket", "file_name", "row_seq"),
            "bucket",
        )
        counts_by_page = (
            read_run(store, run_id)
            .groupBy("file_name")
            .agg(F.count("*").alias("row_count"))
        )
        store.replace(
            f"{run_id}_pages",
            only_pages(pages)
            .select("file_name")
            .join(counts_by_page, "file_name", "left")
            .fillna(0),
        )
        page_count, row_count = (
            list_pages(store, run_id)
            .agg(F.count("*"), F.zeroifnull(F.sum("row_count")))
            .first()
        )
        store.notes[run_id] = {
            "pages": page_count,
            "rows": row_count,
            "buckets": num_buckets,
        }
    logger.info("Exported %s rows of %s pages as %s", row_count, page_count, run_id)
    return run_id


def read_run(store: Store, run_id: str) -> DataFrame:
    """Read all change rows exported by a run."""
    return store.read(f"{run_id}_changes").drop("bucket")


def list_pages(store: Store, run_id: str) -> DataFrame:
    """Return every page in a run with its `row_count`."""
    return store.read(f"{run_id}_pages")


def read_page(store: Store, run_id: str, file_name: str) -> DataFrame:
    """Read a page's change rows, if any. Raise `MissingInputError` if the run did not export the page."""
    page_filter = F.col("file_name") == file_name
    if list_pages(store, run_id).where(page_filter).isEmpty():
        raise MissingInputError(f"{run_id} did not export {file_name}")
    bucket_filter = F.col("bucket") == _bucket(
        F.lit(file_name), store.notes[run_id]["buckets"]
    )
    return (
        store.read(f"{run_id}_changes")
        .where(bucket_filter & page_filter)
        .drop("bucket")
    )
