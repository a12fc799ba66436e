"""Tests for recurring key detection against reference counts, including keys that span Arrow batches."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from changetrail.llm.recurring import find_recurring_keys
from changetrail.session import temporary_settings
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("within_texts", [False, True])
def test_returns_exactly_the_occurrences_of_recurring_keys(spark, within_texts):
    rng = random.Random(0)
    texts = [
        (text_id, [0, *rng.choices(range(1, 400), k=8), *[1000 + text_id] * 7])
        for text_id in range(50)
    ]
    texts += [(50, [1000] * 9), (51, [])]

    def explode_keys(keys):
        yield keys.value_parent_indices().to_numpy(), {"key": keys.flatten().to_numpy()}

    occurrences = [(text_id, key) for text_id, keys in texts for key in keys]
    counts = Counter(
        key for _, key in (occurrences if within_texts else set(occurrences))
    )
    df = spark.createDataFrame(texts, "number long, keys array<long>").coalesce(2)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        result_df = find_recurring_keys(
            df, ["number"], explode_keys, within_texts=within_texts
        )
        assert_same_rows(
            result_df,
            [(text_id, key) for text_id, key in occurrences if counts[key] > 1],
        )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_packs_occurrences_into_few_shuffle_rows(spark, capsys, batch_rows):
    def explode_keys(keys):
        yield keys.value_parent_indices().to_numpy(), {"key": keys.flatten().to_numpy()}

    # The last key of each text is the first key of the next.
    df = spark.range(200, numPartitions=2).selectExpr(
        "id AS number", "sequence(id * 1000, id * 1000 + 1000) AS keys"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result_df = find_recurring_keys(df, ["number"], explode_keys)
        actual = sorted(map(tuple, result_df.collect()))
    assert actual == [
        (text_id - offset, text_id * 1000)
        for text_id in range(1, 200)
        for offset in (1, 0)
    ]
    result_df.explain("formatted")
    (shuffle_row_count,) = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert float(shuffle_row_count) < 10_000
