"""Word-level and document-level language identification with a conditional random field (CRF).

A word's emission score for a language comes from its prefixes, suffixes, byte n-grams and lexicon membership.
Learned transition scores use neighbouring words to resolve ambiguous ones, while still allowing code-switching
within a sentence. Only document-level labels are available, so the CRF is trained on synthetic sequences built by
concatenating word spans from documents in different languages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetrail.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    salted_hash,
    hash_spans,
)
from changetrail.llm.batches import (
    list_array,
    struct_array,
    make_text_udf,
    to_utf8_buffers,
)
from changetrail.llm.chain_crf import Posterior
from changetrail.llm.documents import (
    pack_columns,
    text_or_empty,
    unpack_columns,
    with_struct_fields,
)
from changetrail.llm.training import Adam, balanced_sample
from changetrail.llm.words import Words

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 6 << 20

_HASH_BITS = 17
_NGRAM_BYTES = 3
_AFFIX_BYTES = (2, 3, 4, 5)
_LEXICON_WORDS = 2_000
_MIN_LEXICON_COUNT = 3

_TRAINING_STEPS = 80
_RUNS_PER_STEP = 1_000
_MEAN_RUN_WORDS = 16
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.2
_L2_PENALTY = 0.02
# Fraction of training sequences that are only a word or two long, so the model learns to label words without context.
_SHORT_SHARE = 0.7

_BLOCK_BYTES = 2 << 20
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


class _LetterWords:
    """The words in a batch of texts that contain at least one letter.

    For each such word, `places` holds its index in `words`, `texts` its text index and `spellings` its vocabulary id.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.vocabulary, word_ids = self.words.vocabulary()
        has_letter = pc.match_substring_regex(self.vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )
        self.places = np.flatnonzero(has_letter[word_ids])
        self.texts, self.spellings = (
            lengths_to_segment_ids(self.words.counts)[self.places],
            word_ids[self.places],
        )


class _Features:
    """Sparse feature matrix for a vocabulary, stored as (word index, feature index) pairs."""

    def __init__(self, vocabulary: pa.Array, lexicons: Sequence[pa.Array]):
        utf8_bytes, offsets = to_utf8_buffers(vocabulary)
        starts, ends = offsets[:-1], offsets[1:]
        sizes = np.minimum(np.array(_AFFIX_BYTES)[:, None], ends - starts)
        affixes = np.vstack(
            [
                hash_spans(utf8_bytes, starts, starts + sizes),
                hash_spans(utf8_bytes, ends - sizes, ends),
            ]
        )
        word_ids = [np.tile(np.arange(len(vocabulary)), len(affixes))]
        hashes = [salted_hash(affixes, np.arange(len(affixes))[:, None]).ravel()]

        byte_word_ids = lengths_to_segment_ids(ends - starts)
        ngrams = np.zeros(len(utf8_bytes) + 1, np.uint64)
        for shift in range(_NGRAM_BYTES):
            ngrams = ngrams[:-1] << 8 | utf8_bytes[shift:]
            within_word = np.flatnonzero(
                byte_word_ids[: len(ngrams)] == byte_word_ids[shift:]
            )
            word_ids.append(byte_word_ids[within_word])
            hashes.append(salted_hash(ngrams[within_word], shift))

        feature_ids = [(np.concatenate(hashes) >> (64 - _HASH_BITS)).view(np.int64)]
        for index, lexicon in enumerate(lexicons):
            word_ids.append(
                np.flatnonzero(
                    pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)
                )
            )
            feature_ids.append(np.full(len(word_ids[-1]), (1 << _HASH_BITS) + index))
        self._n_words = len(vocabulary)
        self._words = np.concatenate(word_ids)
        self._columns = np.concatenate(feature_ids)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission scores, with one row per language and one column per word."""
        return np.stack(
            [
                np.bincount(self._words, row[self._columns], self._n_words)
                for row in weights
            ]
        )

    def gradient(self, score_grad: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate the gradient of the emission scores to the weights."""
        return np.stack(
            [
                np.bincount(self._columns, row[self._words], n_features)
                for row in score_grad
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF over `languages`, with one lexicon, one row of `weights` and one row of `transitions` per language."""

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, languages: Sequence[str], lexicons: Sequence[pa.Array]
    ) -> LanguageModel:
        n = len(languages)
        weights = np.zeros((n, (1 << _HASH_BITS) + n), np.float32)
        return cls(tuple(languages), tuple(lexicons), weights, np.zeros((n, n)))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        tokens = _LetterWords(texts)
        scores = _Features(tokens.vocabulary, self.lexicons).scores(self.weights)
        marginals = Posterior(
            scores.take(tokens.spellings, axis=1),
            self.transitions,
            run_start_mask(tokens.texts),
        ).marginals
        n_words = np.bincount(tokens.texts, minlength=len(texts))
        mean_probs = np.stack(
            [np.bincount(tokens.texts, row, len(texts)) for row in marginals]
        ) / np.maximum(n_words, 1)
        languages = np.array([*self.languages, UNDETERMINED], object)
        predicted = languages[np.where(n_words > 0, mean_probs.argmax(axis=0), -1)]

        labels = marginals.argmax(axis=0)
        run_starts, run_lengths = find_runs(run_start_mask(tokens.texts, labels))
        text_ids = tokens.texts[run_starts]
        spans = tokens.words.byte_spans(
            text_ids,
            tokens.places[run_starts],
            tokens.places[run_starts + run_lengths - 1],
        )
        span_languages = pa.array(languages[labels[run_starts]], pa.string())
        return struct_array(
            lang_pred=pa.array(predicted, pa.string()),
            score=np.where(
                predicted == UNDETERMINED, 0.0, mean_probs.max(axis=0).round(6)
            ),
            lang_spans=list_array(
                struct_array(**spans, lang=span_languages), text_ids, len(texts)
            ),
        )


def _build_lexicon(vocabulary: pa.Array, word_ids: np.ndarray) -> pa.Array:
    counts = np.bincount(word_ids)
    most_frequent = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return vocabulary.take(most_frequent[counts[most_frequent] >= _MIN_LEXICON_COUNT])


def _sample_code_switched_sequences(
    rng: np.random.Generator, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample code-switched sequences from a corpus sorted by language, where `sizes` is the word count per language.

    Returns the word positions, their language labels and a mask of sequence starts.
    """
    # Oversample rare languages so that the model sees enough examples to learn them.
    languages = rng.choice(
        len(sizes), _RUNS_PER_STEP, p=np.sqrt(sizes) / np.sqrt(sizes).sum()
    )
    is_short = np.arange(len(languages)) < _SHORT_SHARE * len(languages)
    lengths = rng.geometric(np.where(is_short, 0.6, 1 / _MEAN_RUN_WORDS))
    labels = np.repeat(languages, lengths)
    positions = (
        lengths_to_offsets(sizes)[labels]
        + concat_ranges(rng.integers(sizes[languages]), lengths) % sizes[labels]
    )
    sequence_ids = np.cumsum(is_short | (rng.random(len(languages)) < 0.5))
    return positions, labels, run_start_mask(np.repeat(sequence_ids, lengths))


def fit_languages(
    texts: pa.Array, languages: Sequence[str], seed: int = 0
) -> LanguageModel:
    """Fit the CRF by maximising the conditional likelihood of word labels, given one language label per text."""
    tokens = _LetterWords(texts)
    languages, text_labels = np.unique(np.array(languages, object), return_inverse=True)
    observed_labels, word_labels, sizes = np.unique(
        text_labels[tokens.texts], return_inverse=True, return_counts=True
    )
    if not len(observed_labels):
        return LanguageModel.untrained([UNDETERMINED], [])
    word_ids = tokens.spellings[np.argsort(word_labels, kind="stable")]
    lexicons = [
        _build_lexicon(tokens.vocabulary, ids)
        for ids in np.split(word_ids, np.cumsum(sizes)[:-1])
    ]
    model = LanguageModel.untrained(languages[observed_labels], lexicons)

    rng = np.random.default_rng(seed)
    weight_optimiser = Adam(model.weights)
    transition_optimiser = Adam(model.transitions)
    for step in range(_TRAINING_STEPS):
        positions, labels, is_start = _sample_code_switched_sequences(rng, sizes)
        unique_word_ids, batch_word_ids = np.unique(
            word_ids[positions], return_inverse=True
        )
        features = _Features(tokens.vocabulary.take(unique_word_ids), lexicons)
        posterior = Posterior(
            features.scores(model.weights).take(batch_word_ids, axis=1),
            model.transitions,
            is_start,
        )

        errors = posterior.marginals - (labels == np.arange(len(sizes))[:, None])
        score_grad = np.stack([np.bincount(batch_word_ids, row) for row in errors])
        transition_grad = posterior.expected_transitions()
        np.subtract.at(
            transition_grad, (labels[:-1][~is_start[1:]], labels[1:][~is_start[1:]]), 1
        )
        lr_scale = 1 - step / _TRAINING_STEPS
        weight_optimiser.descend(
            features.gradient(score_grad, model.weights.shape[1])
            + _L2_PENALTY * model.weights,
            _LEARNING_RATE * lr_scale,
        )
        transition_optimiser.descend(
            transition_grad, _TRANSITION_LEARNING_RATE * lr_scale
        )
    return model


def train_languages(
    docs: DataFrame, max_bytes: int = MAX_TRAINING_BYTES
) -> LanguageModel:
    """Train a model on a sample of at most `max_bytes` of whole texts, balanced across the labels in `lang`.

    Rows with a null `lang` or no letters are ignored. Without usable rows, the model predicts `und` for every text.
    """
    sample = balanced_sample(
        docs.select("text", F.col("lang").cast("string").alias("label")), max_bytes
    )
    return fit_languages(sample["text"], sample["label"].to_pylist())


def _language_prediction(model: LanguageModel) -> Column:
    return make_text_udf(model.identify, _RESULT_SCHEMA, _BLOCK_BYTES)(
        F.make_valid_utf8(text_or_empty())
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in each document's full text, without a shuffle.

    Adds `lang_pred`, the language with the highest expected word count, with ties broken alphabetically; `score`, its
    expected fraction of the words; and `lang_spans`, the runs of words in the same `lang`, with `start` and `end` as
    UTF-8 byte offsets. Null texts and texts without letters get `und` with score 0. Only the text is read, so null
    ids, ties and duplicate rows have no effect. Other columns and empty inputs follow the package conventions.
    """
    return with_struct_fields(docs, _language_prediction(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. `und` is always excluded, so null and empty texts are dropped.
    The filter depends only on the text, so duplicate rows and tied or null ids get no special handling. The input
    schema is preserved, even for an empty DataFrame.
    """
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    predictions = pack_columns(docs, _language_prediction(model).alias("found"))
    return unpack_columns(
        predictions.where(
            F.col("found.lang_pred").isin(allowed_languages)
            & (F.col("found.score") >= min_score)
        )
    )
