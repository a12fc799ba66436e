"""Document keys, and helpers for transforming documents while passing their other columns through unchanged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.functions.text import column_named
from changetrail.session import temporary_settings
from changetrail.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

DOCUMENT_KEY = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = 2**63 - 1
_PASSTHROUGH_PREFIX = "carried_"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the non-null `DOCUMENT_KEY` columns, which order documents from earliest to latest."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def doc_id_from_key(doc_key: str) -> Column:
    """Convert a `doc_key` column back to `doc_id`, mapping the sentinel to null."""
    return F.nullif(doc_key, F.lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `DOCUMENT_KEY` columns and a non-null `text`."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def pack_columns(docs: DataFrame, *working_columns: Column) -> DataFrame:
    """Prefix the input column names to avoid collisions, then append `working_columns`.

    The inputs remain top-level columns, so any that the caller never reads are pruned before a shuffle. Spark would
    not prune struct fields through a window.
    """
    return docs.select(
        *(
            column_named(name).alias(_PASSTHROUGH_PREFIX + name)
            for name in docs.columns
        ),
        *working_columns,
    )


def _passthrough_columns(rows: DataFrame) -> dict[str, Column]:
    """Return the columns prefixed by `pack_columns`, keyed by their original names."""
    return {
        name.removeprefix(_PASSTHROUGH_PREFIX): column_named(name)
        for name in rows.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    }


def carried_text() -> Column:
    """Return the text column prefixed by `pack_columns`, with nulls replaced by empty strings."""
    return text_or_empty(f"{_PASSTHROUGH_PREFIX}text")


def unpack_columns(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the input columns prefixed by `pack_columns` and append `results`, replacing any of the same name."""
    input_columns = {
        name: column
        for name, column in _passthrough_columns(rows).items()
        if name.lower() not in results
    }
    return rows.select(
        *(column.alias(name) for name, column in (input_columns | results).items())
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of `struct_column` to the documents as a top-level column."""
    rows = pack_columns(docs, struct_column.alias("result"))
    return unpack_columns(
        rows,
        **{
            name: F.col("result")[name] for name in rows.schema["result"].dataType.names
        },
    )


def checkpoint_to_folder(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Checkpoint `rows` to the shared folder and clean up the upstream shuffle files.

    If a job checkpoints each step this way, losing an executor requires recomputing only one step.
    """
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, folder)


def staged_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of `build` and delete the intermediate tables that it staged."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return checkpoint_to_folder(build(), folder)
