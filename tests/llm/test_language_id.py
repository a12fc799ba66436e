"""Test forward-backward against path enumeration, and language identification on held-out and code-switched text."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from changetrail.llm import queries
from changetrail.llm.arrays import GOLDEN_GAMMA, mix64, salted_hash
from changetrail.llm.chain_crf import Posterior
from changetrail.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_languages,
)
from tests.llm.corpus import documents, generate_words, reference_tokenize, records

SYLLABLES = {
    "aa": "ka lo mi pu ra si".split(),
    "bb": "sch ung ter wök eis".split(),
    "cc": "да ни ко же лу".split(),
}


def generate_language_text(language, seed, n_words):
    """Generate synthetic text in `language`, mixing in the word 'ok', which all languages share."""
    words = generate_words(seed, n_words, SYLLABLES[language])
    return " ".join("ok" if pos % 7 == 3 else word for pos, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(language, i, 60), language)
        for i, language in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        rows[0],
        (None, generate_language_text("aa", 0, 60), None),
        (70, None, "aa"),
        (71, "12 34", "digits"),
    ]
    return train_languages(documents(spark, rows))


def test_marginals_and_transitions_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 6, 100)
    transitions = rng.normal(0, 2, (3, 3))
    scores = rng.normal(0, 2, (3, lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, length in zip(starts, lengths):
        paths = np.array(list(product(range(3), repeat=length)))
        positions = np.arange(start, start + length)
        path_weights = np.exp(
            scores[paths, positions].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        np.add.at(
            marginals, (paths, positions), path_weights[:, None] / path_weights.sum()
        )
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            path_weights[:, None] / path_weights.sum(),
        )
    posterior = Posterior(
        scores, transitions, np.isin(np.arange(lengths.sum()), starts)
    )
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.expected_transitions(), transition_counts
    )


def test_evidence_propagates_through_long_sequence():
    scores = np.zeros((2, 1000))
    self_transition_score = 8.0
    scores[0, 0] = 50
    marginals = Posterior(
        scores, self_transition_score * np.eye(2), np.arange(1000) == 0
    ).marginals
    assert np.allclose(
        marginals[0], (1 + np.tanh(self_transition_score / 2) ** np.arange(1000)) / 2
    )


def reference_features(word, lexicons):
    """Return the weight matrix column indices for a word's affix, byte n-gram and lexicon features."""

    def get_feature_index(value, salt):
        return int(salted_hash(value, salt)[0]) >> 47

    def hash_affix(affix):
        return mix64(
            np.uint64(
                [
                    sum(byte * GOLDEN_GAMMA**pos for pos, byte in enumerate(affix))
                    % 2**64
                ]
            )
        )

    encoded = word.encode()
    affixes = [encoded[:size] for size in range(2, 6)] + [
        encoded[-size:] for size in range(2, 6)
    ]
    ngrams = [
        encoded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(encoded) - size + 1)
    ]
    return [
        *(
            get_feature_index(hash_affix(affix), salt)
            for salt, affix in enumerate(affixes)
        ),
        *(
            get_feature_index(np.uint64([int.from_bytes(ngram)]), len(ngram) - 1)
            for ngram in ngrams
        ),
        *(2**17 + i for i, lexicon in enumerate(lexicons) if word in lexicon),
    ]


def reference_language_id(text, model):
    """Return a text's language and score by running forward-backward one word at a time."""
    lexicons = [set(lexicon.to_pylist()) for lexicon in model.lexicons]
    transition_weights = np.exp(model.transitions)
    words = [
        word.lower() for word in reference_tokenize(text) if any(map(str.isalpha, word))
    ]
    if not words:
        return "und", 0.0
    emissions = [
        np.exp(
            model.weights[:, reference_features(word, lexicons)].sum(
                axis=1, dtype=float
            )
        )
        for word in words
    ]
    forward = [emissions[0]]
    backward = [np.ones(len(transition_weights))]
    for forward_emission, backward_emission in zip(emissions[1:], reversed(emissions)):
        forward.append(
            forward[-1] / forward[-1].sum() @ transition_weights * forward_emission
        )
        backward.insert(
            0,
            transition_weights @ (backward_emission * backward[0] / backward[0].sum()),
        )
    mean_marginals = np.mean(
        [alpha * beta / (alpha @ beta) for alpha, beta in zip(forward, backward)],
        axis=0,
    )
    return model.languages[mean_marginals.argmax()], mean_marginals.max()


def test_languages_and_scores_match_reference(spark, model):
    all_syllables = [
        syllable for syllables in SYLLABLES.values() for syllable in syllables
    ]
    texts = [
        None,
        "",
        "12 — 34",
        "k",
        "OK",
        "é",
        "ok, 7 ok!",
        generate_language_text("cc", 5, 4).upper(),
    ]
    texts += [
        " ".join(generate_words(seed, 1 + seed % 9, all_syllables))
        for seed in range(40)
    ]
    texts.append(
        " ".join(
            generate_language_text(language, 3, 100) for language in ("aa", "bb", "aa")
        )
    )
    actual = records(
        identify_languages(documents(spark, list(enumerate(texts))), model),
        replaced=["score"],
    )
    assert (
        len(actual) == len(texts)
        and sum(0 < row["score"] < 0.99 for row in actual) > 10
    )
    for row in actual:
        language, score = reference_language_id(row["text"], model)
        assert (row["lang_pred"], row["score"]) == (
            language,
            pytest.approx(score, abs=2e-6),
        )


def test_detects_language_spans_in_code_switched_text(spark, model):
    parts = [
        (language, generate_language_text(language, "mixed", size))
        for language, size in (("aa", 20), ("cc", 6), ("bb", 12))
    ]
    text = " ".join(part for _, part in parts)
    actual = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [
        (span.lang, text.encode()[span.start : span.end].decode())
        for span in actual.lang_spans
    ] == parts
    assert (actual.lang_pred, actual.score) == ("aa", pytest.approx(20 / 38, abs=0.02))


def test_identifies_languages_in_edge_case_rows(spark, model):
    long_text = f"{generate_language_text('aa', 1, 100_000)} {generate_language_text('bb', 1, 200_000)}"
    rows = [
        (1, None, "und"),
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 — 34 😀", "und"),
        (4, long_text, "bb"),
    ]
    rows += [(None, generate_language_text("cc", "new", 3).upper(), "cc")]
    actual = records(
        identify_languages(documents(spark, rows), model), replaced=["score"]
    )
    assert model.languages == ("aa", "bb", "cc") and len(actual) == len(rows)
    for row in actual:
        assert row["lang_pred"] == row["lang"]
        assert row["score"] == 0 if row["lang"] == "und" else 0.6 < row["score"] <= 1


def test_filter_drops_low_scores_and_excluded_languages(spark, model):
    mixed_text = " ".join(
        generate_language_text(language, 2, 12) for language in SYLLABLES
    )
    docs = documents(
        spark,
        [
            (1, generate_language_text("aa", 2, 9)),
            (2, generate_language_text("bb", 2, 9)),
            (3, mixed_text),
            (4, None),
            (5, "42"),
        ],
    )
    assert filter_by_language(docs, model).columns == docs.columns
    assert sorted(
        row["doc_id"] for row in records(filter_by_language(docs, model))
    ) == [1, 2]
    assert [
        row["doc_id"] for row in records(filter_by_language(docs, model, ["bb"]))
    ] == [2]


def test_empty_table(spark):
    model = train_languages(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert identify_languages(documents(spark, [(1, "word")]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    labelled_df = predictions_df.join(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.99
