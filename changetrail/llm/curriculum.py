"""Mixing sources to weights that change over the course of training, in built-in functions only.

A source's schedule lists its weight at equally spaced moments from the start of training to the end, with straight
lines in between. The integral of the schedule is the source's cumulative demand. Its final value sets the source's
share of the mix, and its inverse gives the moment at which each of the source's words is due.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetrail.llm.documents import (
    key_columns,
    pack_columns,
    checkpoint_to_folder,
    text_or_empty,
    unpack_columns,
)
from changetrail.llm.prefix_sums import PrefixSums, section_count, sum_before


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _source_key() -> Column:
    """A stand-in for `source` that is never null and sorts by code point, with null last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """`source` and `schedule`: the sources, by code point with null last, take the `schedules` in rotation."""
    sources = checkpoint_to_folder(
        docs.select("source")
        .distinct()
        .select("source", _source_key(), F.lit(1).alias("sources"))
    )
    ranked = PrefixSums(sources, "source_key", ["sources"]).add_to(sources)
    choices = F.lit([[float(weight) for weight in schedule] for schedule in schedules])
    return ranked.select(
        "source",
        choices[(F.col("sources_before") % len(schedules)).cast("int")].alias(
            "schedule"
        ),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Per source, its mean `weight` and the straight `legs` of its schedule with the demand `before` each."""
    given = F.max(F.col("schedule").cast("array<double>")).alias("given")
    known = schedules.groupBy(_source_key()).agg(given).where(F.size("given") > 0)
    weights = F.transform("given", lambda weight: F.greatest(weight, F.lit(0.0)))
    known = known.withColumn(
        "at", F.when(F.size("given") > 1, weights).otherwise(F.concat(weights, weights))
    )
    at, n_legs = F.col("at"), F.size("at") - 1
    indexes = F.sequence(F.lit(0), n_legs - 1)

    def demand(legs: Column) -> Column:
        areas = F.transform(
            F.slice(indexes, 1, legs), lambda i: (at[i] + at[i + 1]) / 2
        )
        return F.aggregate(areas, F.lit(0.0), lambda total, area: total + area) / n_legs

    def leg(i: Column) -> Column:
        fields = {
            "start": i / n_legs,
            "before": demand(i),
            "weight": at[i],
            "slope": (at[i + 1] - at[i]) * n_legs,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return known.select(
        "source_key",
        demand(n_legs).alias("weight"),
        F.transform(indexes, leg).alias("legs"),
    )


def _invert_cumulative_demand(demand: Column) -> Column:
    """When a source's cumulative demand reaches a positive value: the root of a quadratic on one of its `legs`."""
    leg = F.element_at(F.filter("legs", lambda leg: leg.before < demand), -1)
    rest = demand - leg.before
    reached_weight = F.sqrt(
        F.greatest(leg.weight * leg.weight + 2 * leg.slope * rest, F.lit(0.0))
    )
    return F.least(leg.start + 2 * rest / (leg.weight + reached_weight), F.lit(1.0))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Share the budget by weight, and share again what exceeds a source's limit, until nothing does.

    Sources reach their limits in the order of limit per weight. Each source gives a lower bound on the final
    words per weight by supposing that just those before it are full, and the greatest of these bounds is right.
    """
    sources = checkpoint_to_folder(
        sources.withColumn("limit", F.col("source_size") * float(max_epochs))
    )
    (words,) = sources.agg(
        F.coalesce(F.sum("source_size"), F.lit(0)) * float(budget)
    ).first()
    weighted = sources.where("weight > 0").withColumn(
        "turn", F.struct(F.try_divide("limit", "weight"), "source_key")
    )
    sums = PrefixSums(weighted, "turn", ["limit", "weight"])
    bound = F.try_divide(
        words - F.col("limit_before"), sums.totals["weight"] - F.col("weight_before")
    )
    (level,) = (
        sums.add_to(sums.outline).agg(F.coalesce(F.max(bound), F.lit(0.0))).first()
    )
    return sources.withColumn(
        "target", F.least("limit", F.coalesce("weight", F.lit(0.0)) * level)
    ).drop("limit")


def _with_repeat_counts(
    docs: DataFrame, schedules: DataFrame, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    """Each `packed` document with its `size`, its source's `source_size` and `target`, and its `readings`."""
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative and max_epochs must be positive")
    draw = F.xxhash64(F.lit(seed), *key_columns())
    # The leading bits of the draw cut every source into sections, so the largest source fills all partitions.
    section = F.shiftright(draw, 64 - section_count(docs).bit_length())
    size = word_count(text_or_empty())
    rows = pack_columns(
        docs,
        _source_key(),
        draw.alias("draw"),
        section.alias("section"),
        size.alias("size"),
    )

    sections = checkpoint_to_folder(
        rows.groupBy("source_key", "section").agg(F.sum("size").alias("size"))
    )
    sizes = sections.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = _allocate_budget(
        sizes.join(_integrate_schedules(schedules), "source_key", "left"),
        budget,
        max_epochs,
    )
    base = sum_before("size", Window.partitionBy("source_key").orderBy("section"))
    bases = checkpoint_to_folder(
        sections.select("source_key", "section", base.alias("base")).join(
            sources, "source_key"
        )
    )
    offset = F.col("base") + sum_before(
        "size", Window.partitionBy("source_key", "section").orderBy("draw")
    )
    placed = rows.join(bases, ["source_key", "section"], "left").withColumn(
        "offset", offset
    )

    quota = F.round("target").cast("long")

    def begins(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("offset")

    def reading(epoch: Column) -> Column:
        words = F.least("size", quota - begins(epoch))
        position = _invert_cumulative_demand(
            (begins(epoch) + words / 2) / quota * F.col("weight")
        )
        return F.struct(
            epoch.alias("epoch"), words.alias("words"), position.alias("position")
        )

    epochs = F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1))
    due = F.filter(epochs, lambda epoch: (F.col("size") > 0) & (begins(epoch) < quota))
    return placed.withColumn("readings", F.transform(due, reading))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document is trained on, and when.

    The sources share `budget` times the words of the corpus by the mean weights of their `schedules` (`source` and
    `schedule`), but none gets over `max_epochs` times its own words. A source's documents are read round and round
    in an order fixed by `seed` until its target is met to the word, so one reading per source may stop short.

    Adds `size`, the document's words; its source's `source_size` and `target`; `readings`, each with its `epoch`,
    the `words` it takes and its `position` in training from 0 to 1; and `taken`, the words of all readings.

    Null is a source like any other. A source without a schedule is not read, one listed twice follows the greater
    schedule, and null or negative weights count as 0. A text without words has no readings. Repeated rows each
    count as a document. Null and tied ids, other columns and empty tables follow the rules of the package.
    """
    return unpack_columns(
        _with_repeat_counts(docs, schedules, budget, max_epochs, seed),
        **{name: F.col(name) for name in ("size", "source_size", "target", "readings")},
        taken=F.aggregate(
            "readings.words", F.lit(0).cast("long"), lambda total, words: total + words
        ),
    )


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """A row for each reading of `plan_mix`, with just the document's own columns, range-sorted by position.

    Documents stay whole: a reading that stops short counts if it takes at least half of its document.
    """
    planned = _with_repeat_counts(docs, schedules, budget, max_epochs, seed)
    readings = planned.select("*", F.inline_outer("readings")).where(
        "2 * words >= size"
    )
    return unpack_columns(readings.orderBy("position", "source_key"))
