"""Validate and order an archive of quote-line exports, and aggregate each export to one row per quote."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetrail.functions.aggregates import first_non_null, part_set
from changetrail.functions.parts import clean_part_number, format_part_set
from changetrail.functions.text import column_named, has_names, missing_names
from changetrail.functions.values import nan_to_null
from changetrail.operators.joins import join_on
from changetrail.operators.ordered import with_row_number
from changetrail.schemas import LINE_HEADERS, QUOTE_KEY, REQUIRED_LINE_HEADERS
from changetrail.storage.scratch import materialize


def check_headers(
    exports: DataFrame,
    required: Sequence[str] = REQUIRED_LINE_HEADERS,
    status_header: str = LINE_HEADERS["status"],
) -> DataFrame:
    """Build the export manifest by adding `missing_columns` and the `is_valid` and `has_status` flags."""
    header = F.col("header")
    return exports.withColumns(
        {
            "missing_columns": missing_names(header, required),
            "is_valid": has_names(header, required),
            "has_status": has_names(header, [status_header]),
        }
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: nan_to_null(column_named(name)) for name in float_columns}
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Clean part numbers and replace NaN with null. Keys and all other text are left as exported."""
    return replace_nan_with_null(lines).withColumn(
        "part_number", clean_part_number(F.col("part_number"))
    )


def collapse_lines(lines: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Aggregate cleaned lines by `group_key` into a set of parts and the first non-null value of every other column.

    The `other_cells` map is aggregated per header, so its cost scales with the number of populated cells. The result
    must fit all of a quote's parts in a single row, so it is not used to compare parts.
    """
    fields = lines.drop(
        *group_key, "snapshot_no", "row_seq", "part_number", "other_cells"
    ).columns
    collapsed = lines.groupBy(*group_key).agg(
        part_set().alias("parts"),
        format_part_set(part_set()).alias("parts_text"),
        *map(first_non_null, fields),
    )
    if "other_cells" not in lines.columns:
        return collapsed
    entries = F.sort_array(F.collect_list(F.struct("_header", "_cell")))
    other_cells = (
        lines.select(
            *group_key, "row_seq", F.explode("other_cells").alias("_header", "_cell")
        )
        .groupBy(*group_key, "_header")
        .agg(first_non_null("_cell"))
        .groupBy(*group_key)
        .agg(F.map_from_entries(entries).alias("other_cells"))
    )
    return join_on(collapsed, other_cells, group_key, "left")


def _build_timeline(manifest: DataFrame) -> DataFrame:
    """Return one archive's valid snapshots with `snapshot_no`, the `previous` snapshot's row and `is_newest`."""
    window = Window.partitionBy("is_valid").orderBy("snapshot_id")
    return manifest.where("is_valid").withColumns(
        {
            "snapshot_no": F.row_number().over(window),
            "previous": F.lag(F.struct(*manifest.columns)).over(window),
            "is_newest": F.lead("snapshot_id").over(window).isNull(),
        }
    )


def _build_timelines_by_series(manifest: DataFrame, series: Sequence[str]) -> DataFrame:
    """Like `_build_timeline`, but for multiple archives whose file counts may be heavily skewed."""
    numbered = materialize(
        with_row_number(
            manifest.where("is_valid"), series, ["snapshot_id"], "snapshot_no"
        )
    )
    join_key = [*series, "snapshot_no"]
    snapshot_no = F.col("snapshot_no")
    row = F.struct(*manifest.columns)
    previous = numbered.select(
        *series, (snapshot_no + 1).alias("snapshot_no"), row.alias("previous")
    )
    latest = numbered.groupBy(*series).agg(
        F.max(snapshot_no).alias("snapshot_no"), F.lit(True).alias("is_newest")
    )
    return materialize(
        numbered.join(previous, join_key, "left")
        .join(latest, join_key, "left")
        .fillna({"is_newest": False})
    )


@dataclass(frozen=True)
class Snapshots:
    """The valid snapshots of an archive, with a 1-based `snapshot_no` in `snapshot_id` order.

    `timeline` has one row per snapshot, including empty snapshots, and `lines` holds their lines.
    The `series` columns, such as a site, identify independent archives. An archive grows by one snapshot
    per export regardless of data volume, so anything with one row or element per snapshot stays small.
    """

    timeline: DataFrame
    lines: DataFrame
    series: tuple[str, ...] = ()
    quote_key: tuple[str, ...] = QUOTE_KEY

    @classmethod
    def from_manifest(
        cls,
        lines: DataFrame,
        manifest: DataFrame,
        series: Sequence[str] = (),
        quote_key: Sequence[str] = QUOTE_KEY,
    ) -> Snapshots:
        """Build snapshots from cleaned lines and a manifest with `snapshot_id`, `is_valid` and `has_status`."""
        timeline = (
            _build_timelines_by_series(manifest, series)
            if series
            else _build_timeline(manifest)
        )
        snapshot_numbers = timeline.select(*series, "snapshot_id", "snapshot_no")
        return cls(
            timeline,
            lines.join(snapshot_numbers, [*series, "snapshot_id"]),
            tuple(series),
            tuple(quote_key),
        )

    @classmethod
    def from_exports(cls, lines: DataFrame, exports: DataFrame) -> Snapshots:
        """Build snapshots from raw lines and each export's `header`, dropping lines of invalid or unlisted exports."""
        return cls.from_manifest(clean_lines(lines), check_headers(exports).coalesce(1))

    @property
    def key(self) -> list[str]:
        """The columns that identify a quote version."""
        return [*self.series, *self.quote_key]

    def only(self, condition: Column) -> Snapshots:
        """Keep the snapshots whose timeline row matches `condition` and renumber them consecutively.

        For a single archive, the snapshot IDs are also pushed down to the scan, so other snapshots are not read.
        """
        manifest = self.timeline.withColumn("is_valid", condition).drop(
            "snapshot_no", "previous", "is_newest"
        )
        lines = self.lines.drop("snapshot_no")
        if not self.series:
            snapshot_ids = [
                row.snapshot_id
                for row in manifest.where("is_valid").select("snapshot_id").collect()
            ]
            lines = lines.where(F.col("snapshot_id").isin(snapshot_ids))
        return self.from_manifest(lines, manifest, self.series, self.quote_key)

    def pairs(self, *columns: Column) -> DataFrame:
        """Return each snapshot `ts2` with its `snapshot_no` and predecessor `ts1`, whose timeline row is `previous`."""
        pair_ids = [
            F.col("previous.snapshot_id").alias("ts1"),
            F.col("snapshot_id").alias("ts2"),
        ]
        return self.timeline.where("snapshot_no > 1").select(
            *self.series, "snapshot_no", *pair_ids, *columns
        )

    def with_pair(self, df: DataFrame, *columns: Column) -> DataFrame:
        """Inner join each row to the pair ending at its `snapshot_no`, adding `ts1`, `ts2` and `columns`."""
        return df.join(self.pairs(*columns), [*self.series, "snapshot_no"])

    def annotate(
        self, df: DataFrame, snapshot_no_col: str, **aliases: str
    ) -> DataFrame:
        """Left join timeline columns on `snapshot_no_col`, each specified as `new_name="column"`."""
        columns = [F.col(column).alias(name) for name, column in aliases.items()]
        timeline = self.timeline.select(
            *self.series, F.col("snapshot_no").alias(snapshot_no_col), *columns
        )
        return df.join(timeline, [*self.series, snapshot_no_col], "left")

    def distinct_lines(self, *columns: str | Column) -> DataFrame:
        """Select the key and `columns` of each line, deduplicating rows that were loaded more than once."""
        return self.lines.select(
            "snapshot_no", "row_seq", *self.key, *columns
        ).distinct()

    def part_lines(self) -> DataFrame:
        """Return the lines with a non-null part number."""
        return self.lines.where(F.col("part_number").isNotNull())

    def first_lines(self, key: Sequence[str]) -> DataFrame:
        """Return the lines for each `key` value from the earliest snapshot that contains it."""
        return self._lines_in(F.min("snapshot_no"), key)

    def last_lines(self, key: Sequence[str]) -> DataFrame:
        """Return the lines for each `key` value from the latest snapshot that contains it."""
        return self._lines_in(F.max("snapshot_no"), key)

    def _lines_in(self, snapshot_no_agg: Column, key: Sequence[str]) -> DataFrame:
        snapshot_per_key = materialize(
            self.lines.groupBy(*key).agg(snapshot_no_agg.alias("snapshot_no"))
        )
        return join_on(self.lines, snapshot_per_key, [*key, "snapshot_no"], "semi")

    def states(self, *fields: str) -> DataFrame:
        """Return one row per quote version and snapshot containing it, with the first non-null value of each field."""
        if not fields:
            return self.lines.select(*self.key, "snapshot_no").distinct()
        return self.lines.groupBy(*self.key, "snapshot_no").agg(
            *map(first_non_null, fields)
        )

    def collapse(self) -> DataFrame:
        """Like `states`, but aggregate all line columns, including unknown ones, and add the quote's set of parts."""
        return collapse_lines(
            self.lines, [*self.series, "snapshot_id", *self.quote_key]
        )
