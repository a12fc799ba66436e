"""Output column layouts for the change history."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.errors import ChangeTrailError
from changetrail.schemas import HISTORY_COLUMNS, QUOTE_COLUMNS

TYPED, CLASSIC = "typed", "classic"


def short_decimal(number: Column) -> Column:
    """Format typical amounts and whole numbers like `shortest_decimal`, without a UDF. Other values give null.

    Decimals of up to 15 digits parse to distinct doubles, so a cast result within that limit is already the shortest.
    """
    text = number.cast("string")
    is_whole = (F.abs(number) < 1e15) & (number == F.rint(number))
    whole_text = F.concat(number.try_cast("long").cast("string"), F.lit(".0"))
    return F.when(text.rlike(r"\A-?[0-9.]{3,16}\z"), text).when(is_whole, whole_text)


def shortest_decimal(number: Column) -> Column:
    """Format a number with the fewest digits that round-trip exactly, such as '12345678.0' or '1e+16'.

    Spark's cast uses different exponent rules and emits extra digits on some Java versions. Only the values that
    could be affected are formatted in Python.
    """

    def format_with_repr(numbers: pa.Array) -> pa.Array:
        formatted = pa.array(map(repr, numbers.drop_null().to_pylist()), pa.string())
        return pc.replace_with_mask(
            pa.nulls(len(numbers), pa.string()), numbers.is_valid(), formatted
        )

    native_text = short_decimal(number)
    return F.coalesce(
        native_text,
        F.arrow_udf(format_with_repr, "string")(F.when(native_text.isNull(), number)),
    )


def _display_value(side: str) -> Column:
    return F.coalesce(f"{side}_text", shortest_decimal(F.col(f"{side}_num")))


def apply_layout(history: DataFrame, layout: str) -> DataFrame:
    """Apply a layout: 'typed' has separate numeric and text columns; 'classic' combines them, as on an audit page."""
    if layout == TYPED:
        return history
    if layout != CLASSIC:
        raise ChangeTrailError(
            f"The layout must be {TYPED!r} or {CLASSIC!r}, not {layout!r}"
        )
    return history.select(
        *history.drop(*HISTORY_COLUMNS).columns,
        F.substring_index(F.col("action_ts").cast("string"), ".", 1).alias("Timestamp"),
        F.col("attribute").alias("Attribute"),
        _display_value("original").alias("Original Value"),
        _display_value("new").alias("New Value"),
        *(
            F.nullif(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in QUOTE_COLUMNS
        ),
    )
