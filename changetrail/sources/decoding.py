"""Helpers for running file decoders on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

_RECORDS_PER_BATCH = 1_000
_CHARACTERS_PER_BATCH = 8 << 20


def _text_length(values: Iterable) -> int:
    """Recursively sum the sizes of all strings, bytes and NumPy arrays in a record."""
    total = 0
    for value in values:
        if isinstance(value, int):
            continue
        if isinstance(value, (str, bytes)):
            total += len(value)
        elif isinstance(value, np.ndarray):
            total += value.nbytes
        elif isinstance(value, (list, tuple)):
            total += _text_length(value)
        elif isinstance(value, dict):
            total += _text_length(value.items())
    return total


def _batch_records(records: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, payload_size = [], 0
    for record in records:
        batch.append(record)
        payload_size += _text_length(record)
        if len(batch) == _RECORDS_PER_BATCH or payload_size >= _CHARACTERS_PER_BATCH:
            yield batch
            batch, payload_size = [], 0
    if batch:
        yield batch


def _register_pickle_by_value(function: Callable) -> None:
    """Pickle this module and the function's module by value, so executors do not need this package installed."""
    for module in (__name__, function.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])


def decode_column(
    files_df: DataFrame,
    column: str,
    decoder: Callable[[Any], Iterable[tuple]],
    record_schema: str,
) -> DataFrame:
    """Apply `decoder` to `column` and return one row per decoded record, passing the other columns through.

    Output Arrow batches are bounded by record count and size, regardless of how many records a file contains. Spark
    cannot prune columns or push filters into Python, so select and filter the files first.
    """
    record_fields = StructType.fromDDL(record_schema).fields
    record_types = [to_arrow_type(field.dataType) for field in record_fields]
    schema = StructType(files_df.drop(column).schema.fields + record_fields)
    names = schema.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_columns = batch.drop_columns([column]).columns
            records = (
                (index, *record)
                for index, value in enumerate(batch[column])
                for record in decoder(value.as_py())
            )
            for chunk in _batch_records(records):
                indices, *fields = map(
                    pa.array, zip(*chunk), [pa.int64(), *record_types]
                )
                yield pa.record_batch(
                    [values.take(indices) for values in passthrough_columns] + fields,
                    names=names,
                )

    _register_pickle_by_value(decoder)
    return files_df.mapInArrow(decode, schema)


def build_fetch_column(
    fetch: Callable[[str], Any], path: Column, return_type: DataType
) -> Column:
    """Build an Arrow UDF column that applies `fetch` to each path and emits size-bounded batches.

    The expression is not evaluated for rows dropped by a downstream filter or semi-join, or if the column is unused.
    """
    arrow_type = to_arrow_type(return_type)

    def fetch_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for chunk in _batch_records((fetch(path),) for path in paths.to_pylist()):
                yield pa.array([value for (value,) in chunk], arrow_type)

    _register_pickle_by_value(fetch)
    return F.arrow_udf(fetch_all, return_type)(path)
