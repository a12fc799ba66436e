"""Toxicity scoring with multiple-instance learning.

Labels are document-level, but the model scores sentences, using a logistic function of their words and word
prefixes. A document is toxic if any of its sentences is, so sentence scores are combined with a noisy-OR. Training
through the noisy-OR attributes toxicity to the sentences that best explain the labels. This lets the model identify
those sentences and keeps a single insult from being diluted in a long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    salted_hash,
    hash_spans,
)
from changetrail.llm.batches import (
    binary_array,
    list_array,
    struct_array,
    iter_text_blocks,
    make_text_udf,
    to_utf8_buffers,
)
from changetrail.llm.documents import (
    checkpoint_to_folder,
    text_or_empty,
    with_struct_fields,
)
from changetrail.llm.training import Adam, balanced_sample
from changetrail.llm.words import Words

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 24 << 20

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_STEM_BYTES = (4, 5, 6, 7)
# Features are hashed into this many buckets, which caps the model at 64 MB regardless of corpus size.
_FEATURE_SLOTS = 1 << 22

# Candidate feature thresholds: document frequency in toxic texts, and lift (toxic rate divided by clean rate).
_MIN_TOXIC_TEXTS = 3
_MIN_LIFT = 12.0

_TRAINING_STEPS = 300
_CORPUS_PASSES = 3
_LEARNING_RATE = 0.3
_INITIAL_WEIGHT = 0.5
_L2_PENALTY = 1.0
_BIAS = -4.0
_PSEUDO_LABEL_THRESHOLD = 0.9
# Noisy-OR leak term: the baseline hazard of toxicity not attributed to any sentence.
_LEAK = 0.002

_SCORES_SCHEMA = "score double, offending array<struct<start: long, end: long, score: double, sentence: string>>"


class _Sentences:
    """The sentences in a block of texts. The `texts` attribute holds each sentence's text index."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(words.starts, np.flatnonzero(_ENDS_SENTENCE[words.data]))
        ] = True
        is_sentence_start[words.offsets] = True
        self.firsts, self.lengths = find_runs(is_sentence_start[:-1])
        self.texts = np.searchsorted(words.offsets, self.firsts, "right") - 1

        vocabulary, self._spellings = words.vocabulary()
        data, offsets = to_utf8_buffers(vocabulary)
        ends = np.stack(
            [
                offsets[1:],
                *(np.minimum(offsets[:-1] + size, offsets[1:]) for size in _STEM_BYTES),
            ]
        )
        hashes = salted_hash(
            hash_spans(data, offsets[:-1], ends), np.arange(len(ends))[:, None]
        )
        self._features = (hashes % np.uint64(_FEATURE_SLOTS)).astype(np.int64)

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return feature hashes and their occurrence counts. A feature may be listed more than once."""
        return self._features.ravel(), np.tile(
            np.bincount(self._spellings), len(self._features)
        )

    def occurrences(self, known_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of each occurrence of the sorted `known_features`."""
        indexes = _lookup_feature_indexes(known_features, self._features)
        matched_words = np.flatnonzero((indexes >= 0).any(axis=0)[self._spellings])
        feature_indexes = indexes[:, self._spellings[matched_words]]
        return (
            lengths_to_segment_ids(self.lengths)[
                matched_words[np.nonzero(feature_indexes >= 0)[1]]
            ],
            feature_indexes[feature_indexes >= 0],
        )

    def quoted(self, indexes: np.ndarray) -> tuple[dict[str, np.ndarray], pa.Array]:
        """Return the byte spans and text of the sentences at `indexes`."""
        first_words = self.firsts[indexes]
        words = self.words
        spans = words.byte_spans(
            self.texts[indexes], first_words, first_words + self.lengths[indexes] - 1
        )
        sizes = spans["end"] - spans["start"]
        return spans, binary_array(
            words.data[concat_ranges(words.starts[first_words], sizes)], sizes
        ).view(pa.string())


def _lookup_feature_indexes(
    known_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each feature's index in the sorted `known_features`, or -1 if it is missing."""
    indexes = np.searchsorted(known_features, features)
    return np.where(
        (indexes < len(known_features))
        & (np.append(known_features, 0)[indexes] == features),
        indexes,
        -1,
    )


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard, -log(1 - p), to the probability p. The hazard of a noisy-OR is the sum of its input hazards."""
    return -np.expm1(-hazard)


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard from the sum of its feature weights.

    The logistic curve is shifted to start at 0; otherwise a long enough clean text would accumulate a toxic score.
    """
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their positive weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        sentences = _Sentences(texts)
        sentence_indexes, feature_indexes = sentences.occurrences(self.features)
        hazards = _hazard(
            np.bincount(
                sentence_indexes, self.weights[feature_indexes], len(sentences.firsts)
            )
        )
        flagged = np.flatnonzero(_hazard_to_probability(hazards) >= min_sentence_score)
        rows, (spans, sentence_texts) = sentences.texts[flagged], sentences.quoted(
            flagged
        )
        offending = struct_array(
            **spans,
            score=_hazard_to_probability(hazards[flagged]),
            sentence=sentence_texts,
        )
        return struct_array(
            score=_hazard_to_probability(
                _LEAK + np.bincount(sentences.texts, hazards, len(texts))
            ),
            offending=list_array(offending, rows, len(texts)),
        )


def _feature_rates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct features in `texts` and their relative frequencies."""
    features = np.zeros(0, np.int64)
    counts = np.zeros(0)
    for rows in iter_text_blocks([texts]):
        block_features, block_counts = _Sentences(texts[rows]).tally()
        features, inverse = np.unique(
            np.concatenate([features, block_features]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, block_counts]))
    return features, counts / max(1, counts.sum())


def _select_candidate_features(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    features, rates = _feature_rates(texts.filter(toxic))
    clean_features, clean_rates = _feature_rates(texts.filter(~toxic))
    return features[
        rates
        >= _MIN_LIFT
        * np.append(clean_rates, 0)[_lookup_feature_indexes(clean_features, features)]
    ]


class TrainingExamples:
    """Texts encoded as per-sentence occurrences of the sorted `features`. Sentences with no occurrences are dropped."""

    def __init__(self, texts: pa.Array, features: np.ndarray):
        occurrence_blocks = [np.zeros((2, 0), np.int64)]
        n_sentences = np.zeros(len(texts), np.int64)
        for rows in iter_text_blocks([texts]):
            sentences = _Sentences(texts[rows])
            sentence_indexes, feature_indexes = sentences.occurrences(features)
            occurrence_blocks.append(
                np.stack([sentence_indexes + n_sentences.sum(), feature_indexes])
            )
            n_sentences[rows] = np.bincount(
                sentences.texts, minlength=rows.stop - rows.start
            )
        sentence_indexes, self._found = np.concatenate(occurrence_blocks, axis=1)
        matched_sentences, self._holders = np.unique(
            sentence_indexes, return_inverse=True
        )
        self._owners = (
            np.searchsorted(lengths_to_offsets(n_sentences), matched_sentences, "right")
            - 1
        )
        self.features, self.n_texts = features, len(texts)

    def holding_texts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency among the texts selected by `text_mask`."""
        text_indexes = self._owners[self._holders]
        return np.bincount(
            np.unique((self._found << 32 | text_indexes)[text_mask[text_indexes]])
            >> 32,
            minlength=len(self.features),
        )

    def gradient(
        self, weights: np.ndarray, toxic: np.ndarray, clean_weight: float
    ) -> np.ndarray:
        """Return the negative log-likelihood gradient for the `toxic` labels, weighting clean texts by `clean_weight`."""
        clean_odds, slopes = self._state(weights)
        return self._by_feature(
            np.where(toxic, -clean_odds, clean_weight)[self._owners] * slopes
        )

    def pull(self, weights: np.ndarray) -> np.ndarray:
        """Treating all texts as toxic, return the negative `gradient` and its decay as all weights increase uniformly."""
        clean_odds, slopes = self._state(weights)
        text_slopes = np.bincount(
            self._owners, slopes * np.bincount(self._holders), self.n_texts
        )
        text_factors = clean_odds, clean_odds * (1 + clean_odds) * text_slopes
        return np.stack(
            [self._by_feature(values[self._owners] * slopes) for values in text_factors]
        )

    def _state(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's odds of being clean and the derivative of each sentence's hazard."""
        weight_sums = np.bincount(
            self._holders, weights[self._found], len(self._owners)
        )
        text_hazards = _LEAK + np.bincount(
            self._owners, _hazard(weight_sums), self.n_texts
        )
        return np.exp(-text_hazards) / _hazard_to_probability(text_hazards), 1 / (
            1 + np.exp(-_BIAS - weight_sums)
        )

    def _by_feature(self, sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._found, sentence_values[self._holders], len(self.features)
        )


def _optimize_weights(
    gradient: Callable[[np.ndarray], np.ndarray], is_trainable: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the loss plus the L2 penalty. Non-trainable weights stay at 0.

    Weights are constrained to be non-negative, because a harmless word should not offset an insult.
    """
    weights = _INITIAL_WEIGHT * is_trainable
    optimiser = Adam(weights)
    for step in range(_TRAINING_STEPS):
        optimiser.descend(
            (gradient(weights) + _L2_PENALTY * weights) * is_trainable,
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights


def _model(features: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def fit_toxicity(
    texts: pa.Array, toxic: np.ndarray, clean_weight: float = 1.0
) -> ToxicityModel:
    """Maximise the noisy-OR likelihood of the `toxic` labels, using features overrepresented in the toxic texts."""
    candidates = _select_candidate_features(texts, toxic)
    is_frequent = (
        TrainingExamples(texts.filter(toxic), candidates).holding_texts(toxic[toxic])
        >= _MIN_TOXIC_TEXTS
    )
    examples = TrainingExamples(texts, candidates[is_frequent])
    gradient = partial(examples.gradient, toxic=toxic, clean_weight=clean_weight)
    return _model(
        examples.features, _optimize_weights(gradient, is_frequent[is_frequent])
    )


def _filter_confident_toxic(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows] for batch in batches for rows in iter_text_blocks(batch.columns)
    ):
        yield block.filter(
            model.score(block["text"], 1.0).field("score").to_numpy()
            >= _PSEUDO_LABEL_THRESHOLD
        )


def _iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][rows]
        for batch in batches
        for rows in iter_text_blocks(batch.columns)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_blocks(batches):
        features, counts = _Sentences(texts).tally()
        yield pa.record_batch({"feature": features, "count": counts})


def _mine_candidate_features(toxic: DataFrame, clean_texts: pa.Array) -> np.ndarray:
    """Return the sorted features that are overrepresented in the full `toxic` DataFrame relative to `clean_texts`."""
    partial_counts = toxic.mapInArrow(_count_features, "feature long, count long")
    counts = checkpoint_to_folder(
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count"))
    )
    (total,) = counts.select(F.sum("count")).first()
    frequent = (
        counts.where(F.col("count") >= _MIN_TOXIC_TEXTS).toArrow().sort_by("feature")
    )
    features, (clean_features, clean_rates) = frequent[
        "feature"
    ].to_numpy(), _feature_rates(clean_texts)
    baseline_rates = np.append(clean_rates, 0)[
        _lookup_feature_indexes(clean_features, features)
    ]
    return features[
        frequent["count"].to_numpy() / (total or 1) >= _MIN_LIFT * baseline_rates
    ]


def _sum_feature_stats(
    texts: DataFrame,
    features: np.ndarray,
    compute_stats: Callable[[TrainingExamples], np.ndarray],
    n_stats: int,
) -> np.ndarray:
    """Sum `compute_stats` over all `texts` on the executors, returning an array of shape `(n_stats, len(features))`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_stats * len(features))
        for block in _iter_text_blocks(batches):
            sums += compute_stats(TrainingExamples(block, features)).ravel()
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    sparse_totals = (
        texts.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros((n_stats, len(features)))
    totals.put(*(column.to_numpy() for column in sparse_totals.columns))
    return totals


def _refit_with_pseudo_labels(
    texts: pa.Array, toxic: np.ndarray, clean_weight: float, pseudo_labelled: DataFrame
) -> ToxicityModel:
    """Fit on the labelled texts plus all `pseudo_labelled` texts, which count as toxic and stay on the executors.

    Each pass sums the gradient over the pseudo-labelled texts. Between passes, the labelled texts are fitted with a
    surrogate for it that is exact at the previous weights and decays exponentially from there, as in iterative scaling.
    """
    labelled_toxic = pseudo_labelled.sparkSession.createDataFrame(
        pa.table({"text": texts.filter(toxic)})
    )
    labelled = TrainingExamples(
        texts,
        _mine_candidate_features(
            pseudo_labelled.union(labelled_toxic), texts.filter(~toxic)
        ),
    )
    (doc_counts,) = _sum_feature_stats(
        pseudo_labelled,
        labelled.features,
        lambda batch: batch.holding_texts(np.ones(batch.n_texts, bool)),
        1,
    )
    is_frequent = doc_counts + labelled.holding_texts(toxic) >= _MIN_TOXIC_TEXTS
    gradient = partial(labelled.gradient, toxic=toxic, clean_weight=clean_weight)

    def update_weights(prev_weights: np.ndarray) -> np.ndarray:
        neg_gradient, decay = _sum_feature_stats(
            pseudo_labelled,
            labelled.features,
            lambda batch: batch.pull(prev_weights),
            2,
        )
        decay_rate = np.divide(
            decay, neg_gradient, out=np.zeros_like(neg_gradient), where=neg_gradient > 0
        )
        return _optimize_weights(
            lambda w: gradient(w)
            - neg_gradient * np.exp(np.minimum(decay_rate * (prev_weights - w), 3)),
            is_frequent,
        )

    weights = _optimize_weights(gradient, is_frequent)
    for _ in range(_CORPUS_PASSES):
        weights = update_weights(weights)
    return _model(labelled.features, weights)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in `labels` (`doc_id` and `toxic`, 0 or 1).

    Labelled data is sampled to at most `max_documents` ids and `max_bytes` of whole texts, with both limits split
    evenly between the classes. Insults tend to co-occur, so pseudo-labelling the texts that an initial model
    confidently flags helps to learn rare insults found in few labelled texts. All unlabelled documents are scored,
    and every distinct pseudo-labelled text is included in a second fit.

    The labelled classes are weighted equally; otherwise a few harmless uses among the many clean texts would outweigh
    a rare insult. Scores therefore assume equal class priors. Label rows containing a null are ignored, and an id
    with conflicting labels counts as toxic. Without toxic examples, the model flags nothing as toxic.
    """
    labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    ).dropna()
    labels = checkpoint_to_folder(
        labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )

    def sample_texts(ids: DataFrame) -> DataFrame:
        sampled_ids = ids.orderBy(F.xxhash64("doc_id")).limit(max_documents // 2)
        return docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")

    examples = sample_texts(labels.where("label")).union(
        sample_texts(labels.where("NOT label"))
    )
    sample = balanced_sample(checkpoint_to_folder(examples), max_bytes)
    texts = sample["text"]
    toxic = sample["label"].to_numpy(zero_copy_only=False)
    clean_weight = max(1, toxic.sum()) / max(1, (~toxic).sum())
    initial_model = fit_toxicity(texts, toxic, clean_weight)

    sanitized_docs = docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    flagged_docs = checkpoint_to_folder(
        sanitized_docs.mapInArrow(
            partial(_filter_confident_toxic, model=initial_model), sanitized_docs.schema
        )
    )
    pseudo_labelled = checkpoint_to_folder(
        flagged_docs.join(labels, "doc_id", "anti").select("text").distinct()
    )
    return (
        initial_model
        if pseudo_labelled.isEmpty()
        else _refit_with_pseudo_labels(texts, toxic, clean_weight, pseudo_labelled)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Score the full text of each document, without a shuffle.

    Adds `score`, from 0 to 1, and `offending`: the sentences that score at least `min_sentence_score`, with their
    `start` and `end` UTF-8 byte offsets. A sentence ends at a line break, full stop, question or exclamation mark.
    A null or empty text gets the minimum score, the baseline probability of toxicity not attributed to any sentence.
    Only the text is read, so null ids, ties and duplicate rows have no effect. Other columns and empty tables follow
    the package conventions.
    """
    score_udf = make_text_udf(
        model.score, _SCORES_SCHEMA, min_sentence_score=min_sentence_score
    )
    return with_struct_fields(docs, score_udf(F.make_valid_utf8(text_or_empty())))
