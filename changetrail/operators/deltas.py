"""Compare the old and new versions of a lookup or history, represented as rows flagged with `is_new`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import prefilter_by_keys
from changetrail.schemas import HISTORY_COLUMNS, QUOTE_COLUMNS


def union_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union the old and new rows, adding an `is_new` flag."""
    return old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def find_regrouped_quotes(lookups: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the `QUOTE_COLUMNS` of each lookup row that exists in only one version, without deduplicating.

    A quote's history depends only on the transactions mapped to it, so these are the only quotes whose history
    the new lookup can change.
    """
    counts = lookups.groupBy(*per, "transaction_id", *QUOTE_COLUMNS).count()
    return counts.where("count = 1").select(*per, *QUOTE_COLUMNS)


def count_copies(
    histories: DataFrame,
    per: Sequence[str] = (),
    is_old: str | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Count the occurrences of each distinct history row as `old_count` and `new_count`.

    If a row can belong to both versions, `is_old` names the flag column for the old one. If `among`, a materialized
    table of relevant rows, is given, nearly all other rows are filtered out before the shuffle. Counts remain exact
    for the rows that pass the filter.
    """
    keys = [*per, *HISTORY_COLUMNS]
    if among is not None:
        histories = prefilter_by_keys(histories, keys, among.select(*keys))
    is_new = F.col("is_new")
    counts = F.count_if(is_old or ~is_new).alias("old_count"), F.count_if(is_new).alias(
        "new_count"
    )
    return histories.groupBy(*keys).agg(*counts)
