"""Find the few recurring keys among the large number extracted from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from changetrail.llm.arrays import (
    blocks,
    run_start_mask,
    lengths_to_offsets,
    find_runs,
    salted_hash,
)
from changetrail.llm.batches import iter_text_blocks

_ROWS_PER_AGGREGATION = 400_000
_ROWS_PER_BATCH = 50_000
# A worker holds a whole bucket in memory, so buckets must be small relative to both the input and a partition.
_MIN_BUCKETS = 4096
_BUCKETS_PER_PARTITION = 8

Occurrences = tuple[np.ndarray, dict[str, np.ndarray]]


def _is_redundant(keys: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of all but two occurrences of each key that appears in three or more texts."""
    order = np.argsort(keys)
    (_, counts), text_ids = find_runs(run_start_mask(keys[order])), text_ids[order]
    is_frequent = np.repeat(counts > 2, counts)
    order, text_ids, counts = (
        order[is_frequent],
        text_ids[is_frequent],
        counts[counts > 2],
    )
    starts = lengths_to_offsets(counts)[:-1]
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(text_ids, starts), counts)
        for ufunc in (np.minimum, np.maximum)
    )
    redundant_mask = np.zeros(len(keys), bool)
    positions = np.arange(len(order))
    redundant_mask[order] = np.repeat(
        np.logical_or.reduceat((min_ids < text_ids) & (text_ids < max_ids), starts),
        counts,
    )
    for representative_ids in (min_ids, max_ids):
        redundant_mask[
            order[
                np.maximum.reduceat(
                    positions * (text_ids == representative_ids), starts
                )
            ]
        ] = False
    return redundant_mask


def _pack_buckets(
    batches: list[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack occurrences into one row of list columns per `bucket`, flagging redundant occurrences as `spare`."""
    rows = pa.concat_batches(batches)
    keys = rows["key"].to_numpy()
    text_ids = rows["text_number"].to_numpy()
    redundant_mask = _is_redundant(keys, text_ids)
    rows = rows.drop_columns(["text_number"]).append_column(
        "spare", pa.array(redundant_mask)
    )
    buckets = (
        salted_hash(keys.view(np.uint64), text_ids * redundant_mask) % n_buckets
    ).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts, counts = find_runs(run_start_mask(buckets[order]))
    for block in blocks(counts, _ROWS_PER_BATCH):
        offsets = lengths_to_offsets(counts[block]).astype(np.int32)
        columns = rows.take(order[starts[block.start] :][: offsets[-1]]).columns
        list_columns = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        bucket_ids = buckets[order[starts[block]]].astype(np.int32)
        yield pa.record_batch(
            [*list_columns, bucket_ids], names=[*rows.schema.names, "bucket"]
        )


def _rebatch_by_bucket(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup packed rows, sorted by `bucket`, into small batches without splitting any bucket."""
    buffer, current_bucket = [], None
    for block in (
        batch[row_slice]
        for batch in parcels
        for row_slice in iter_text_blocks([batch["key"]])
    ):
        buckets = block["bucket"].to_numpy()
        split_index = np.searchsorted(buckets, buckets[-1])
        if buckets[-1] != current_bucket and (buffer or split_index):
            yield pa.concat_batches([*buffer, block[:split_index]])
            buffer = []
        buffer.append(block[split_index:])
        current_bucket = buckets[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _filter_recurring(
    parcels: Iterator[pa.RecordBatch], carried: Sequence[str], within_texts: bool
) -> Iterator[pa.RecordBatch]:
    """Flatten packed rows, sorted by `bucket`, and yield the occurrences of recurring keys."""
    for batch in _rebatch_by_bucket(parcels):
        rows = pa.record_batch(
            {name: batch[name].flatten() for name in batch.schema.names[:-1]}
        )
        keys = rows["key"].to_numpy()
        order = np.argsort(keys)
        rows, is_run_start = rows.take(order), run_start_mask(keys[order])
        change_masks = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
            for name in carried
        ]
        is_repeat = rows["spare"].to_numpy(zero_copy_only=False)
        is_repeat[1:] |= ~is_run_start[1:] & (
            np.logical_or.reduce(change_masks) | within_texts
        )
        starts, counts = find_runs(is_run_start)
        yield rows.drop_columns(["spare"]).filter(
            np.repeat(np.logical_or.reduceat(is_repeat, starts), counts)
        )


def find_recurring_keys(
    texts: DataFrame,
    carried: Sequence[str],
    extract: Callable[..., Iterable[Occurrences]],
    fields: Sequence[str] = (),
    within_texts: bool = False,
) -> DataFrame:
    """Return every occurrence of keys found in multiple texts. With `within_texts`, repeats in one text also count.

    The `carried` columns identify a text and are passed through. `extract` receives a block of the other columns and
    yields row indices into that block, each with an unsigned 64-bit `key` and the integer `fields` that locate it in
    its text. Keys of an input row that is duplicated many times may also be reported as recurring.

    Requires one shuffle. Two texts are enough to show that a key recurs, so each large batch sends only one occurrence
    from each of two texts to the key's partition. The redundant occurrences are salted so hot keys cause no skew.

    Keys are hashed into buckets, and a batch's occurrences in each bucket are packed into one row of arrays, because
    shuffling and sorting them as individual rows costs more than extracting them.
    """
    numeric_cols = ["key", *fields]
    added_schema = StructType.fromDDL(
        "".join(f"`{name}` long, " for name in numeric_cols) + "spare boolean"
    )
    occurrence_fields = texts.select(*carried).schema.fields + added_schema.fields
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_PARTITION * n_partitions)

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_texts = [], 0
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_blocks(batch.columns)
        ):
            for row_indices, values in extract(*block.drop_columns(carried).columns):
                columns = block.select(carried).take(row_indices).columns + [
                    values[name].astype(np.int64) for name in numeric_cols
                ]
                buffer.append(
                    pa.record_batch(
                        [*columns, n_texts + row_indices],
                        names=[*carried, *numeric_cols, "text_number"],
                    )
                )
                if sum(map(len, buffer)) >= _ROWS_PER_AGGREGATION:
                    yield from _pack_buckets(buffer, n_buckets)
                    buffer = []
            n_texts += len(block)
        if buffer:
            yield from _pack_buckets(buffer, n_buckets)

    packed_schema = StructType(
        [
            StructField(field.name, ArrayType(field.dataType))
            for field in occurrence_fields
        ]
    )
    packed_df = texts.mapInArrow(
        extract_and_pack, packed_schema.add("bucket", "integer")
    )
    shuffled_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    return shuffled_df.mapInArrow(
        partial(_filter_recurring, carried=carried, within_texts=within_texts),
        StructType(occurrence_fields[:-1]),
    )
