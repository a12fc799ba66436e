"""Read the Parquet input tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.errors import MissingInputError
from changetrail.schemas import TABLE_SCHEMAS


def read_table(
    spark: SparkSession, data_dir: str, name: str, all_columns: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema, or merge the file schemas if `all_columns` is set."""
    reader = (
        spark.read.option("mergeSchema", True)
        if all_columns
        else spark.read.schema(TABLE_SCHEMAS[name])
    )
    try:
        return reader.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"No table {name}.parquet in {data_dir}") from error
        raise


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan that has too few splits to use all cores; larger scans are not shuffled.

    Pages and workbooks compress so well that a single row group can take minutes to decode.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_cores <= num_splits <= 2 * num_cores:
        # Splits are byte ranges, so with few row groups some are empty. Counting non-empty splits reads only footers.
        num_splits = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(num_cores, "_metadata.file_path", "_metadata.row_index")
        if num_splits < num_cores
        else df
    )
