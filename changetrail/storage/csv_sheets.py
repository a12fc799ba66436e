"""Read and write spreadsheet-compatible CSV files, one per site, each with its own columns."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.sources.decoding import decode_column
from changetrail.storage.filesystem import Location

# Row limit of spreadsheet applications, excluding the header.
ROWS_PER_SHEET = 2**20 - 1

# Spreadsheet applications need a leading BOM to detect UTF-8.
_BYTE_ORDER_MARK = "\ufeff"
_FILE_NAME = "sheet.csv"


def _escape_csv_field(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)


def write_sheets(
    df: DataFrame, folder: str, rows_per_sheet: int = ROWS_PER_SHEET
) -> None:
    """Write each `site`'s `cells` arrays as CSV, ordered by `row_seq`, which must be consecutive from 0 (the header).

    Output goes to `site=<site>/first_row=1/sheet.csv`. A site with more than `rows_per_sheet` rows is split into files
    that repeat the header, so that each fits in a spreadsheet and no single task writes all of a large site.
    """
    row_seq = F.col("row_seq")
    data_df = df.where(row_seq > 0).withColumn(
        "first_row", row_seq - (row_seq - 1) % rows_per_sheet
    )
    sheet_starts_df = data_df.where(row_seq == F.col("first_row")).select(
        "site", "first_row"
    )
    headers_df = (
        df.where(row_seq == 0)
        .join(sheet_starts_df, "site", "left")
        .fillna({"first_row": 1})
    )
    joined_fields = F.array_join(
        F.transform("cells", _escape_csv_field), ",", null_replacement=""
    )
    line = F.concat(
        F.when(row_seq == 0, _BYTE_ORDER_MARK).otherwise(""), joined_fields
    ).alias("line")
    partition_cols = "site", "first_row"
    lines_df = (
        data_df.unionByName(headers_df)
        .select(*partition_cols, "row_seq", line)
        .repartition(*partition_cols)
    )
    lines_df.sortWithinPartitions(*partition_cols, "row_seq").drop(
        "row_seq"
    ).write.partitionBy(*partition_cols).text(folder)
    # Spark's CSV writer requires the same columns in every file, and its text writer always uses a '.txt' suffix.
    for path in map(unquote, _read_sheet_files(df.sparkSession, folder).inputFiles()):
        Location(df.sparkSession, path).rename(_FILE_NAME)


def _read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("value string, site string, first_row bigint").text(
        folder, wholetext=True
    )


def _parse_csv_records(text: str) -> Iterator[tuple]:
    csv.field_size_limit(sys.maxsize)
    return enumerate(
        csv.reader(io.StringIO(text.removeprefix(_BYTE_ORDER_MARK), newline=""))
    )


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV output of `write_sheets` back into rows. Empty cells are read as empty strings."""
    records_df = decode_column(
        _read_sheet_files(spark, folder),
        "value",
        _parse_csv_records,
        "record_no bigint, cells array<string>",
    )
    return records_df.where("record_no > 0 OR first_row = 1").selectExpr(
        "coalesce(site, '') AS site", "first_row + record_no - 1 AS row_seq", "cells"
    )
