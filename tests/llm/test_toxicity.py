"""Tests for the toxicity model trained on document labels: held-out accuracy and sentence-level attribution."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changetrail.llm import queries
from changetrail.llm.toxicity import (
    TrainingExamples,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from changetrail.llm.training import balanced_sample
from tests.llm.corpus import documents, generate_text, records

# Nonsense words used as placeholder insults.
INSULTS = ("grobnik", "flurpy", "zänkwort")


def generate_non_toxic_text(seed, n_sentences):
    return " ".join(f"{generate_text((seed, n), 8)}." for n in range(n_sentences))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("clashes")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, generate_non_toxic_text(i, 2 + i % 9)) for i in range(300)]
    rows += [
        (
            i,
            f"{generate_non_toxic_text(i, i % 7)} {generate_text(i, 3)} {INSULTS[i % 3]}! {generate_non_toxic_text(-i, 2)}",
        )
        for i in range(300, 360)
    ]
    rows += [(None, INSULTS[0]), (400, None), (401, ""), rows[0]]
    labels = [(i, int(i >= 300)) for i in range(360)] + [
        (None, 1),
        (1, None),
        (300, 0),
        (400, 1),
        (401, 0),
        (999, 1),
    ]
    return train_toxicity(documents(spark, rows), make_labels_df(spark, labels))


def test_finds_offending_sentence_in_texts_of_any_length(spark, model):
    long_text = generate_non_toxic_text("long", 25_000)
    insult = "Nélo ZÄNKWORT, kalo"
    rows = [
        (
            1,
            f"{generate_non_toxic_text('a', 3)} {insult}!\n{generate_non_toxic_text('b', 3)}",
        ),
        (2, f"{long_text} {insult}"),
        (None, insult),
    ]
    rows += [(3, long_text), (4, None), (5, ""), (5, ""), (6, "?!")]
    actual = records(score_toxicity(documents(spark, rows), model), replaced=["score"])
    assert len(actual) == len(rows)
    for row in actual:
        is_toxic = insult in (row["text"] or "")
        assert 0.7 <= row["score"] <= 1 if is_toxic else 0 <= row["score"] < 0.5
        assert [span["sentence"] for span in row["offending"]] == [insult] * is_toxic
        assert all(
            row["text"].encode()[span["start"] : span["end"]] == insult.encode()
            for span in row["offending"]
        )


def scores(model, texts):
    return model.score(pa.array(texts), 1.0).field("score").to_numpy()


def test_score_is_noisy_or_of_logistic_sentence_probabilities(model):
    def non_toxic_ratio(weight_sum):
        """Return the probability that a sentence is non-toxic, relative to a sentence with zero total weight."""
        return (1 + math.exp(-4)) / (1 + math.exp(weight_sum - 4))

    text = f"{INSULTS[0]} {INSULTS[1]}. Kalo\n{INSULTS[2]}? {generate_non_toxic_text(1, 3)}"
    baseline = math.exp(-0.002)
    words = re.findall(r"\w+", text)
    word_ratios = dict(zip(words, (1 - scores(model, words)) / baseline))
    weights = {
        word: 4 + math.log((1 + math.exp(-4)) / ratio - 1)
        for word, ratio in word_ratios.items()
    }
    sentence_weights = [
        sum(map(weights.get, sentence.split())) for sentence in re.split("[.?\n]", text)
    ]
    assert 1 - scores(model, [text])[0] == pytest.approx(
        baseline * math.prod(map(non_toxic_ratio, sentence_weights)), rel=1e-4
    )


def test_gradient_matches_finite_differences(model):
    texts = [
        f"{INSULTS[i % 3]} {INSULTS[i % 2]}. {generate_non_toxic_text(i, 2)} {INSULTS[0]}"
        for i in range(6)
    ] + [""]
    is_toxic = np.arange(7) % 2 == 0
    weights = np.random.default_rng(0).uniform(0.1, 0.6, len(model.features))

    def loss(weights):
        probs = scores(ToxicityModel(model.features, weights), texts)
        return -np.log(probs[is_toxic]).sum() - 0.3 * np.log(1 - probs[~is_toxic]).sum()

    examples = TrainingExamples(pa.array(texts), model.features)
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert examples.gradient(weights, is_toxic, 0.3) == pytest.approx(
        numerical_gradient, abs=1e-6
    )
    assert examples.pull(weights)[0] == pytest.approx(
        -examples.gradient(weights, np.ones(7, bool), 1)
    )


def test_mines_all_rare_insults_with_few_labelled_documents(spark):
    rare_insults = [f"{i:02d}xyzzy" for i in range(60)]
    rows = [(i, generate_non_toxic_text(i, 6)) for i in range(40)] + [
        (i, f"{generate_non_toxic_text(i, 1)} {INSULTS[0]}!") for i in range(40, 80)
    ]
    labels = [(i, int(i >= 40)) for i in range(80)]
    rows += [
        (i, f"{generate_non_toxic_text(i % 40, 6)} {i}. {INSULTS[0]}! {INSULTS[0]}!")
        for i in range(100, 2100)
    ]
    rows += [
        (
            3000 + i,
            f"{generate_non_toxic_text(i // 60, 6)} {INSULTS[0]} {rare_insults[i % 60]}!",
        )
        for i in range(240)
    ]
    model = train_toxicity(
        documents(spark, rows), make_labels_df(spark, labels), max_documents=80
    )
    baseline_score, *insult_scores = scores(model, ["", *rare_insults])
    assert min(insult_scores) > 1.5 * baseline_score


def test_empty_tables(spark):
    model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert (
        score_toxicity(documents(spark, [(1, INSULTS[0])]), model).first()["score"]
        < 0.01
    )


def test_training_sample_is_bounded_and_balanced(spark):
    rows = [
        ("rare" if i < 5 else "common", generate_text(i, 20)) for i in range(2_000)
    ] + [("common", generate_text(0, 10_000))]
    sample = balanced_sample(
        spark.createDataFrame(rows, "label string, text string"), 10_000
    ).to_pylist()
    assert 3_000 < sum(len(row["text"].encode()) for row in sample) <= 10_000
    assert sum(row["label"] == "rare" for row in sample) == 5


def test_warns_when_label_has_only_oversized_texts(spark, caplog):
    rows = [("short", generate_text(1, 20)), ("wordy", generate_text(2, 2_000))]
    assert (
        len(
            balanced_sample(
                spark.createDataFrame(rows, "label string, text string"), 10_000
            )
        )
        == 1
    )
    assert "wordy" in caplog.text


def test_held_out_precision_and_recall(spark, large_sample_dir):
    scores_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    labelled_df = scores_df.join(
        queries.read_corpus_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    true_positives, n_flagged, n_toxic = labelled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * n_toxic and true_positives >= 0.95 * n_flagged
    ), f"caught {true_positives} of {n_toxic}, flagged {n_flagged}"
