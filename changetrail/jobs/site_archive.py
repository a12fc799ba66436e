"""Archive site workbooks, quarantine broken exports and repair the changelog.

An empty or truncated export is still a valid workbook, so it adds spurious removals to the changelog, and the next
export adds as many spurious additions.

`snapshots` lists the active workbooks and `quarantine` the excluded ones. The `lines` and `states` of both are
retained, so a repair compares only newly adjacent snapshots and is reversible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.analytics.broken_exports import MAX_MISSING_SHARE, find_broken_exports
from changetrail.jobs.reporting import report_problems, require_valid_snapshot
from changetrail.operators import sheets
from changetrail.operators.changelog import sort_changelog
from changetrail.operators.joins import join_on, prefilter_by_keys
from changetrail.operators.ordered import with_previous
from changetrail.operators.pair_changes import compare_pairs, quote_states
from changetrail.operators.snapshots import clean_lines
from changetrail.settings import Headers
from changetrail.storage.scratch import materialize, scratch_scope
from changetrail.storage.store import Store

WITHDRAWN, INSERTED = "withdrawn", "inserted"

_SNAPSHOT_KEY = ["site", "snapshot_id"]
_PAIR_KEY = ["site", "ts1", "ts2"]
_QUOTE_KEY_METADATA_KEY = "quote_key"


def _pair_adjacent_snapshots(snapshots: DataFrame) -> DataFrame:
    lagged = with_previous(
        snapshots,
        ["site"],
        ["snapshot_id"],
        F.struct("snapshot_id", "has_status"),
        "previous",
    )
    return lagged.where("previous IS NOT NULL").selectExpr(
        "site",
        "previous.snapshot_id AS ts1",
        "snapshot_id AS ts2",
        "has_status AND previous.has_status AS has_status",
    )


def _publish_changelog(store: Store, changelog: DataFrame) -> None:
    store.replace(
        "changelog",
        sort_changelog(changelog, ["site"], store.notes[_QUOTE_KEY_METADATA_KEY]),
    )


def store_site_archives(
    decoded_workbooks: DataFrame, store: Store, headers: Headers = Headers()
) -> None:
    """Overwrite the archive with these workbooks and their `changelog`. Invalid workbooks are listed in `skipped`."""
    quote_key = list(headers.key)
    with scratch_scope(), store.transaction():
        decoded = materialize(decoded_workbooks)
        manifest = sheets.build_workbook_manifest(
            decoded, headers.required, headers.status_header
        )
        valid_snapshots = manifest.where("is_valid").selectExpr(
            "site", "file_name AS snapshot_id", "has_status", "row_count"
        )
        require_valid_snapshot(
            store, valid_snapshots, sheets.get_invalid_workbooks(manifest)
        )
        lines = clean_lines(
            sheets.extract_quote_lines(decoded, headers)
        ).withColumnRenamed("file_name", "snapshot_id")

        store.notes[_QUOTE_KEY_METADATA_KEY] = quote_key
        store.drop("quarantine")
        store.drop("corrections")
        store.replace("snapshots", valid_snapshots)
        store.replace("pairs", _pair_adjacent_snapshots(store.read("snapshots")))
        store.replace("lines", lines)
        store.replace("states", quote_states(store.read("lines"), ["site", *quote_key]))
        _publish_changelog(
            store,
            compare_pairs(
                *map(store.read, ["pairs", "states", "lines"]), ["site"], quote_key
            ),
        )


def _repair_changelog(store: Store) -> None:
    """Diff newly adjacent snapshots, and remove the changelog rows of pairs that are no longer adjacent."""
    old_pairs = store.read("pairs")
    store.replace("pairs", _pair_adjacent_snapshots(store.read("snapshots")))
    pairs = store.read("pairs")
    removed_pairs = materialize(old_pairs.join(pairs, _PAIR_KEY, "anti"))
    added_pairs = materialize(pairs.join(old_pairs, _PAIR_KEY, "anti"))

    snapshot_keys = added_pairs.select(
        "site", F.explode(F.array("ts1", "ts2")).alias("snapshot_id")
    )
    states, lines = (
        prefilter_by_keys(store.read(table), _SNAPSHOT_KEY, snapshot_keys)
        for table in ("states", "lines")
    )
    inserted = compare_pairs(
        added_pairs, states, lines, ["site"], store.notes[_QUOTE_KEY_METADATA_KEY]
    )
    withdrawn, unchanged = (
        join_on(
            store.read("changelog"), removed_pairs.select(_PAIR_KEY), _PAIR_KEY, how
        )
        for how in ("semi", "anti")
    )
    corrections = withdrawn.withColumn(
        "correction", F.lit(WITHDRAWN)
    ), inserted.withColumn("correction", F.lit(INSERTED))
    store.replace("corrections", DataFrame.unionByName(*corrections))
    inserted = (
        store.read("corrections")
        .where(F.col("correction") == INSERTED)
        .drop("correction")
    )
    _publish_changelog(store, unchanged.unionByName(inserted))


def withdraw_broken_exports(
    store: Store, max_missing_share: float = MAX_MISSING_SHARE
) -> None:
    """Move exports flagged by `find_broken_exports` to `quarantine`, repair `changelog`, and record the `corrections`.

    All workbooks are evaluated together, including those already quarantined. The repair is therefore idempotent, and
    rerunning it with a higher `max_missing_share` restores workbooks that are no longer flagged. `corrections` reflects
    the last repair that changed anything.
    """
    with scratch_scope(), store.transaction():
        snapshots = store.read("snapshots")
        quarantined = (
            store.read("quarantine").select(snapshots.columns)
            if "quarantine" in store
            else None
        )
        snapshots = snapshots if quarantined is None else snapshots.union(quarantined)
        broken = materialize(
            find_broken_exports(
                snapshots,
                store.read("states"),
                store.notes[_QUOTE_KEY_METADATA_KEY],
                max_missing_share,
            )
        )
        if quarantined is not None:
            key_counts = (
                quarantined.select(_SNAPSHOT_KEY)
                .union(broken.select(_SNAPSHOT_KEY))
                .groupBy(_SNAPSHOT_KEY)
                .count()
            )
            if key_counts.where("count = 1").isEmpty():
                return
        report_problems(store, "quarantine", broken)
        store.replace("snapshots", snapshots.join(broken, _SNAPSHOT_KEY, "anti"))
        _repair_changelog(store)


def read_lines(store: Store) -> DataFrame:
    """Return the cleaned lines of all workbooks that are not quarantined."""
    return join_on(
        store.read("lines"),
        store.read("snapshots").select(_SNAPSHOT_KEY),
        _SNAPSHOT_KEY,
        "semi",
    )
