"""Signatures and exact weighted Jaccard similarity for texts represented as multisets of word shingles."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changetrail.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    salted_hash,
)
from changetrail.llm.bag_minhash import compute_signatures
from changetrail.llm.words import Words

_COLUMNS_PER_PRODUCT = 2048


class ShingleBags:
    """Lowercased shingle multisets for a block of texts. `weights` is each text's shingle count, including repeats."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._shingles, self.weights = Words(pc.utf8_lower(texts)).shingles(
            shingle_words
        )
        self.owners, self._offsets = lengths_to_segment_ids(
            self.weights
        ), lengths_to_offsets(self.weights)
        for start, end in pairwise(self._offsets.tolist()):
            self._shingles[start:end].sort()
        self._firsts, self._counts = find_runs(
            run_start_mask(self.owners, self._shingles)
        )

    def band_keys(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return one hash per LSH band of each text's BagMinHash signature."""
        n_texts = len(self.weights)
        signature_size = n_bands * band_size
        signatures = compute_signatures(
            self.owners[self._firsts],
            self._shingles[self._firsts],
            self._counts,
            n_texts,
            signature_size,
        )
        component_hashes = salted_hash(
            signatures.view(np.uint64), np.arange(signature_size)
        )
        return (
            component_hashes.reshape(n_texts, n_bands, band_size)
            .sum(axis=2)
            .view(np.int64)
        )

    def occurrences(self) -> np.ndarray:
        """Hash each shingle with its occurrence number within the text, converting the multisets to sets."""
        return salted_hash(self._shingles, concat_ranges(0, self._counts))

    def similarity_to(self, other: ShingleBags) -> np.ndarray:
        """Return the weighted Jaccard similarity of each text to the text in the same row of `other`."""
        left_sets, right_sets = (
            np.split(bags.occurrences(), bags._offsets[1:-1]) for bags in (self, other)
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(left_sets, right_sets)
            ]
        )
        return intersection_sizes / np.maximum(
            self.weights + other.weights - intersection_sizes, 1
        )

    def similarities(self) -> np.ndarray:
        """Return the pairwise weighted Jaccard similarity matrix. Diagonal entries are not meaningful."""
        _, feature_ids, doc_freqs = np.unique(
            self.occurrences(), return_inverse=True, return_counts=True
        )
        is_shared = (doc_freqs > 1)[feature_ids]
        rows = self.owners[is_shared]
        chunk_ids, columns = np.divmod(
            np.cumsum(doc_freqs > 1)[feature_ids[is_shared]], _COLUMNS_PER_PRODUCT
        )
        intersection_sizes = np.zeros((len(self.weights), len(self.weights)))
        for chunk_id in np.unique(chunk_ids):
            incidence = np.zeros((len(self.weights), _COLUMNS_PER_PRODUCT), np.float32)
            incidence[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            intersection_sizes += incidence @ incidence.T
        return intersection_sizes / np.maximum(
            self.weights[:, None] + self.weights - intersection_sizes, 1
        )
