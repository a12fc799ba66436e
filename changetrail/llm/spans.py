"""Merge and remove byte spans in documents. A span has an inclusive `start` and an exclusive `end`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.llm.arrays import span_coverage_mask, lengths_to_offsets
from changetrail.llm.batches import (
    binary_array,
    flatten_spans,
    list_array,
    struct_array,
    make_text_udf,
    to_utf8_buffers,
)
from changetrail.llm.documents import DOCUMENT_KEY

_TEXT_OFFSET_LIMIT = 1 << 32


def _maximal_runs(spans: pa.ListArray) -> pa.ListArray:
    """Merge each row's spans by sorting starts and ends separately and splitting where a start exceeds the prior end."""
    starts, ends = map(
        np.sort, flatten_spans(spans, np.arange(len(spans)) * _TEXT_OFFSET_LIMIT)
    )
    is_gap = starts[1:] > ends[:-1]
    row_indices, starts = np.divmod(starts[np.append(True, is_gap)], _TEXT_OFFSET_LIMIT)
    return list_array(
        struct_array(
            start=starts, end=ends[np.append(is_gap, True)] % _TEXT_OFFSET_LIMIT
        ),
        row_indices,
        len(spans),
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted `spans` array."""
    grouped_df = (
        spans.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return grouped_df.withColumn(
        "spans",
        make_text_udf(_maximal_runs, "array<struct<start long, end long>>")("spans"),
    )


def _cut_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    data, offsets = to_utf8_buffers(texts)
    keep_mask = ~span_coverage_mask(*flatten_spans(spans, offsets), len(data))
    return binary_array(
        data[keep_mask], np.diff(lengths_to_offsets(keep_mask)[offsets])
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` with `spans` removed. If `spans` is null, the text is not sent to Python."""
    remaining_bytes = make_text_udf(_cut_spans, "binary")(
        F.when(spans.isNotNull(), text), spans
    )
    return F.when(spans.isNull(), text.cast("binary")).otherwise(remaining_bytes)
