"""Global running totals using built-in functions, without an unpartitioned window over the whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.window import WindowSpec

from changetrail.llm.documents import checkpoint_to_folder

_SECTIONS_PER_PARTITION = 16


def section_count(rows: DataFrame) -> int:
    """Return the number of sections needed for hash partitioning to fill the shuffle partitions evenly."""
    return _SECTIONS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def sum_before(value_col: str, window: WindowSpec) -> Column:
    """Return the running sum of `value_col` over the window, excluding the current row."""
    return F.coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def binary_search(limit: int, predicate: Callable[[Column], Column]) -> Column:
    """Return the largest integer up to `limit` that satisfies `predicate`, or 0 if there is none.

    The predicate must be monotonic: if it is true for a number, it must be true for all smaller numbers.
    """
    steps = F.lit([1 << bit for bit in reversed(range(max(1, limit.bit_length())))])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            (acc + step <= limit) & predicate(acc + step), acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)


class SortedBounds:
    """Range boundaries from a single-column DataFrame of bounded size, inlined in the plan as a sorted `array`."""

    def __init__(self, df: DataFrame):
        (field,) = df.schema
        bounds_json, self.count = df.agg(
            F.to_json(F.sort_array(F.collect_list(field.name))), F.count(field.name)
        ).first()
        self.array = F.from_json(F.lit(bounds_json), ArrayType(field.dataType))

    @classmethod
    def sampled(cls, df: DataFrame) -> SortedBounds:
        """Sample about `section_count` values by hash, so the result is deterministic across task retries."""
        sample_interval = max(1, df.count() // section_count(df))
        return cls(
            df.where(
                F.pmod(F.xxhash64(*df.columns), F.lit(sample_interval)) == 0
            ).distinct()
        )

    def reached_by(self, value: Column) -> Column:
        """Count the bounds that are less than or equal to `value`."""
        return binary_search(self.count, lambda n: F.get(self.array, n - 1) <= value)


class PrefixSums:
    """Exclusive prefix sums of `value_cols`, ordered globally by `order_col`.

    Rows are range-partitioned into sections, and only the section totals go through a single task. Each row adds
    the total of all preceding sections to the running sum within its own. Ties are ordered arbitrarily.

    `outline` is a checkpoint of just the order and value columns. `totals` holds each value column's grand total.
    """

    def __init__(self, rows: DataFrame, order_col: str, value_cols: Sequence[str]):
        self._order, self._amounts = order_col, value_cols
        self.outline = checkpoint_to_folder(rows.select(order_col, *value_cols))
        self._section = (
            SortedBounds.sampled(self.outline.select(order_col))
            .reached_by(F.col(order_col))
            .alias("section")
        )
        sum_exprs = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in value_cols
        ]
        section_offsets = F.struct(
            *(
                sum_before(name, Window.orderBy("section")).alias(name)
                for name in value_cols
            )
        )
        self._sections = checkpoint_to_folder(
            self.outline.groupBy(self._section)
            .agg(*sum_exprs)
            .withColumn("base", section_offsets)
        )
        self.totals = self._sections.agg(*sum_exprs).first().asDict()

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add a `<name>_before` prefix sum for each value column. `rows` must be the original input or `outline`."""
        section_window = Window.partitionBy("section").orderBy(self._order)
        prefix_sums = {
            f"{name}_before": F.col("base")[name] + sum_before(name, section_window)
            for name in self._amounts
        }
        sectioned_df = rows.select("*", self._section).join(
            self._sections.select("section", "base"), "section", "left"
        )
        return sectioned_df.withColumns(prefix_sums).drop("section", "base")
