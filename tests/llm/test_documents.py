"""Test that input columns pass through operators unchanged and are pruned when unused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changetrail.llm.curriculum import plan_mix, assign_schedules_round_robin
from changetrail.llm.documents import pack_columns, checkpoint_to_folder, unpack_columns
from changetrail.llm.sharding import assign_shards
from tests.llm.corpus import documents, generate_text, get_shuffled_columns


def test_columns_with_arbitrary_names_pass_through(spark):
    names = ["text", "carried_text", "a.b", "back`tick", "two words", "size"]
    docs = spark.range(1).select(*(F.lit(name).alias(name) for name in names))
    packed_df = checkpoint_to_folder(
        pack_columns(docs, F.lit(1).alias("size"), F.lit(2).alias("text"))
    )
    assert unpack_columns(packed_df, size=F.col("size")).first().asDict() == {
        name: name for name in names
    } | {"size": 1}


def mix_evenly(docs):
    return plan_mix(docs, assign_schedules_round_robin(docs, [[1.0]]))


@pytest.mark.parametrize("operator", [assign_shards, mix_evenly])
def test_text_is_shuffled_only_when_selected(spark, many_partitions, operator):
    result_df = operator(
        checkpoint_to_folder(
            documents(spark, [(i, generate_text(i, 5), "xx", "web") for i in range(20)])
        )
    )
    assert "carried_text" in get_shuffled_columns(result_df)
    assert not {"text", "carried_text"} & get_shuffled_columns(result_df.drop("text"))
