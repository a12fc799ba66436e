"""Test that each pipeline stage transforms the previous stage's output."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from changetrail.llm.documents import checkpoint_to_folder
from tests.llm.corpus import documents, replace_words, generate_text, records

QUESTION = generate_text("question", 15)


def write_tables(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    clean = [
        (i, generate_text(i, 80), "aa", ("a", "b", None)[i % 3]) for i in range(60)
    ]
    clean += [
        (None, generate_text("no id", 80), None, "a"),
        (60, generate_text("long", 160_000), "aa", "b"),
    ]
    non_alphabetic = [
        (70, None, "aa", "a"),
        (71, "", None, None),
        (72, "1 2 3", "aa", "a"),
    ]
    duplicates = [
        clean[0],
        (80, clean[1][1], "aa", "c"),
        (81, replace_words(clean[2][1], [40], "x"), "aa", "c"),
    ]
    contaminated = [(90, f"{generate_text(90, 20)} {QUESTION}", "aa", "a")]
    docs = write_tables(
        spark, tmp_path, clean + non_alphabetic + duplicates + contaminated
    )

    input_columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = checkpoint_to_folder(stage(spark, docs, str(tmp_path)))
        results[name] = records(
            docs.orderBy("_metadata.file_name", "_metadata.row_index"),
            replaced=["Size"],
        )
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }

    assert id_counts["language_id"] == Counter(
        row[0] for row in clean + duplicates + contaminated
    )
    assert id_counts["near_dedup"] == Counter(row[0] for row in clean + contaminated)
    assert id_counts["decontamination"] == Counter(row[0] for row in clean)
    assert all(
        id_counts["mixing"][doc_id] == 2
        for doc_id, *_, source in clean
        if source != "b"
    )
    assert id_counts["mixing"][60] == 1
    training_rows = sorted(
        results["sharding"], key=lambda row: (row["shard"], row["slot"])
    )
    assert [row["doc_id"] for row in training_rows] == [
        row["doc_id"] for row in results["mixing"]
    ]


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["shard", "slot"]
