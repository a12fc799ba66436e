"""Split a corpus into contiguous shards of nearly equal size using only built-in functions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.llm.documents import (
    key_columns,
    pack_columns,
    checkpoint_to_folder,
    text_or_empty,
    unpack_columns,
)
from changetrail.llm.prefix_sums import SortedBounds, PrefixSums


def _compute_shard_boundaries(
    prefix_sums: PrefixSums, n_shards: int, slack: float
) -> DataFrame:
    """Return the starting row offset of every shard except the first."""
    shard_size = max(1, prefix_sums.totals["size"]) / n_shards
    offsets_df = checkpoint_to_folder(prefix_sums.add_to(prefix_sums.outline))
    row_start = F.struct(
        F.col("size_before").alias("at"), F.col("rows_before").alias("cut")
    )
    row_end = F.struct(
        (F.col("size_before") + F.col("size")).alias("at"),
        (F.col("rows_before") + 1).alias("cut"),
    )
    row_bounds_df = offsets_df.select(
        "place.group", row_start.alias("opening"), row_end.alias("closing")
    )

    first_shard = F.floor(F.col("opening.at") / shard_size) + 1
    last_shard = F.least(F.floor(F.col("closing.at") / shard_size), F.lit(n_shards - 1))
    boundary_rows_df = checkpoint_to_folder(
        row_bounds_df.where(first_shard <= last_shard).select(
            "*", F.explode(F.sequence(first_shard, last_shard)).alias("shard")
        )
    )
    groups = row_bounds_df.join(boundary_rows_df, "group", "left_semi").groupBy("group")
    groups = groups.agg(
        F.min("opening").alias("group_opening"), F.max("closing").alias("group_closing")
    )

    def find_nearest_boundary(*col_names: str) -> Column:
        target_offset = F.col("shard") * shard_size
        return F.least(
            *(
                F.struct(
                    F.abs(F.col(name).at - target_offset).alias("miss"), f"{name}.cut"
                )
                for name in col_names
            )
        )

    group_boundary = find_nearest_boundary("group_opening", "group_closing")
    row_boundary = find_nearest_boundary("opening", "closing")
    boundary = F.when(
        group_boundary.miss <= slack * shard_size, group_boundary.cut
    ).otherwise(row_boundary.cut)
    return boundary_rows_df.join(groups, "group").select(boundary.alias("cut"))


def _shard_by_rank(
    docs: DataFrame, group: Column, rank: Column, n_shards: int, slack: float
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sort_key = F.struct(group.alias("group"), rank.alias("rank"))
    size = F.octet_length(text_or_empty()).cast("long") + 1
    checksum = F.crc32(text_or_empty())
    packed_df = pack_columns(
        docs,
        sort_key.alias("place"),
        size.alias("size"),
        F.lit(1).alias("rows"),
        checksum.alias("checksum"),
    )
    prefix_sums = PrefixSums(packed_df, "place", ["size", "rows"])
    boundaries = SortedBounds(_compute_shard_boundaries(prefix_sums, n_shards, slack))
    sharded_df = prefix_sums.add_to(packed_df).withColumn(
        "shard", boundaries.reached_by(F.col("rows_before"))
    )
    slot = F.col("rows_before") - F.coalesce(
        F.get(boundaries.array, F.col("shard") - 1), F.lit(0)
    )
    return unpack_columns(
        sharded_df,
        size=F.col("size"),
        text_crc32=F.col("checksum"),
        shard=F.col("shard"),
        slot=slot,
    )


def assign_shards(docs: DataFrame, n_shards: int = 8, slack: float = 0.02) -> DataFrame:
    """Order documents by text hash, then by id, and split them into shards of nearly equal byte size.

    This order is a deterministic shuffle that keeps identical texts adjacent. A boundary moves by up to `slack` times
    the shard size to avoid splitting a group of identical texts. Otherwise it falls on the row boundary nearest its
    target, so a very large group is split instead of producing an oversized shard.

    Adds `size`, the text's UTF-8 length plus 1 for a separator (1 for a null or empty text); `text_crc32`, a checksum
    for loaders to verify; `shard`, numbered from 0; and `slot`, the consecutive 0-based row index within the shard.
    Duplicate rows each get their own slot. Texts are never split, so a text larger than a shard, or too few rows,
    leaves shards empty. Null and duplicate ids, extra columns and empty tables follow the package conventions.
    """
    doc_key, text_key = key_columns()
    return _shard_by_rank(docs, text_key, doc_key, n_shards, slack)


def shard_as_stored(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """Assign shards like `assign_shards`, but order rows by Parquet file name and position within the file.

    Use this for tables written in sorted order, such as a curriculum. Input not backed by files is checkpointed first.
    """
    try:
        docs.select(docs.metadataColumn("_metadata").row_index)
    except AnalysisException:
        docs = checkpoint_to_folder(docs)
    metadata = docs.metadataColumn("_metadata")
    # Sort part numbers numerically, since Spark only zero-pads them to five digits.
    part_number = F.regexp_extract(metadata.file_name, r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return _shard_by_rank(
        docs,
        F.struct(part_number, metadata.file_path),
        metadata.row_index,
        n_shards,
        slack=0,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard`. Reading a partition's files in name order yields its rows in slot order.

    All rows are written unchanged, including duplicates and rows with nulls. Rows that share a slot have no defined
    order. Empty shards get no `shard=<n>` directory, so an empty table creates no partitions under `path`.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
