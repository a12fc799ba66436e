"""Helpers for generating and selecting rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_COPIES_PER_BLOCK = 10_000


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the planner and that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_columns_with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing expensive `columns`.

    When the optimizer pushes a filter below a projection, it inlines the column's full expression at
    every reference, so one regex can run dozens of times per row. Filters are never pushed
    below the generator that produces the column.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def explode_non_null_structs(*structs: Column) -> Column:
    """Generate one row per non-null struct, with its fields as columns."""
    return F.inline(
        F.concat(
            *[
                F.array_repeat(struct, struct.isNotNull().cast("int"))
                for struct in structs
            ]
        )
    )


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row `times` times, with a 1-based index in `index_col`. Large counts are split across tasks."""
    block_starts = F.sequence(F.lit(1), "_times", F.lit(_COPIES_PER_BLOCK))
    blocks = (
        df.withColumn("_times", times)
        .where("_times > 0")
        .withColumn("_start", F.explode(block_starts))
    )
    indices = F.sequence(
        "_start", F.least("_times", F.col("_start") + _COPIES_PER_BLOCK - 1)
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(index_col, F.explode(indices))
        .drop("_times", "_start")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key with their `rank`. Spark applies the limit per partition before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)
