"""Tokenize batches of texts into words and word shingles.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. ASCII letters are lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changetrail.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    hash_spans,
)
from changetrail.llm.batches import binary_array, to_utf8_buffers

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IN_WORD = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWER_CASE = bytes(range(256)).lower()


class Words:
    """The words in a batch of texts, in order.

    `starts` and `ends` are byte offsets into the concatenated texts, and `text_offsets` marks where each text begins.
    `counts` holds each text's word count, and `offsets` the index of its first word.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_utf8_buffers(texts)
        raw = self.data.tobytes()
        is_word_byte = np.frombuffer(raw.translate(_IN_WORD), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self._letters = raw.translate(_LOWER_CASE, _SEPARATORS)

    def values(self) -> pa.BinaryArray:
        return binary_array(self._letters, self.ends - self.starts)

    def vocabulary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Return the fully lowercased vocabulary and each word's index into it. The texts must be valid UTF-8."""
        encoded = self.values().dictionary_encode()
        return (
            pc.utf8_lower(encoded.dictionary.view(pa.string())),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        bounds = lengths_to_offsets(self.ends - self.starts)
        return hash_spans(
            np.frombuffer(self._letters, np.uint8), bounds[:-1], bounds[1:]
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `size`-word shingle hashes and their count per text. A shorter text with any words is one shingle."""
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        first_words = concat_ranges(self.offsets[:-1], counts)
        return (
            hash_spans(
                self.hashes(),
                first_words,
                first_words
                + np.minimum(self.counts, size)[lengths_to_segment_ids(counts)],
            ),
            counts,
        )

    def byte_spans(
        self, text_indices: np.ndarray, first_words: np.ndarray, last_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert inclusive word index ranges to `start` and `end` byte offsets relative to their own texts."""
        base_offsets = self.text_offsets[text_indices]
        return {
            "start": self.starts[first_words] - base_offsets,
            "end": self.ends[last_words] - base_offsets,
        }
