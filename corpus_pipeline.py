"""Build training shards from raw documents: filter by language, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is
checkpointed to Parquet, so losing an executor never requires recomputing more than one stage.
A stage's intermediate tables are deleted when it finishes.
See the operator docstrings for the handling of nulls, empty texts, ties and duplicate rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changetrail.llm import (
    curriculum,
    decontamination,
    language_id,
    near_duplicates,
    sharding,
)
from changetrail.llm.documents import staged_result
from changetrail.llm.queries import SOURCE_SCHEDULES, read_corpus_table
from changetrail.sources.tables import repartition_small_scan


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in one of the corpus's labelled languages."""
    return language_id.filter_by_language(docs, language_id.train_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with an item in the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, and sort them into training order."""
    return curriculum.mix_documents(
        docs, curriculum.assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into eight shards of equal byte size, preserving their stored order."""
    return sharding.shard_as_stored(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training rows from the `documents` table. Sorting by `shard` and `slot` gives the curriculum order."""
    docs = repartition_small_scan(read_corpus_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = staged_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
