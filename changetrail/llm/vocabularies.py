"""Load pretrained tokenizers and batch-encode texts with a per-word token cache.

Tokenizer files are read on the driver and serialized with the tasks, so executors need no local copy.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from changetrail.errors import MissingInputError
from changetrail.llm.arrays import lengths_to_offsets
from changetrail.llm.batches import binary_array, to_utf8_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex that byte-level BPE applies before any merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The symbol that represents a space in a SentencePiece vocabulary.
_PIECE_SPACE = "▁"
# Characters that a tokenizer may merge with a following space.
_WHITESPACE_CHARS = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
] + ["\u180e", _PIECE_SPACE]

_FAST_PATH_WORD_LENGTH = 100
_REMEMBERED_BYTES = 64 << 20
_WORD_OVERHEAD_BYTES = 120

EncodeFn = Callable[[Sequence[str]], list[list[int]]]


@dataclass(frozen=True)
class Tokenizer:
    """The bytes of each token id, plus `load`, which builds a function that encodes space-prefixed texts to ids.

    `cuts_at_spaces` is true if a word with its leading spaces tokenizes independently of the surrounding text.
    """

    spellings: pa.BinaryArray
    load: Callable[[], EncodeFn]
    cuts_at_spaces: bool

    @property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.spellings).to_numpy()


def token_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the smallest storage dtype (uint16 or uint32) that fits all token ids."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def _load_byte_level_encoder(
    definition: str, ranks: dict[bytes, int] | None
) -> EncodeFn:
    """Build an encoder. With `ranks`, short words use tiktoken, which is much faster on them but slow on long ones."""
    hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
    hf_tokenizer.encode_special_tokens = True
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    fast_encoder = ranks and tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(word: str) -> list[int]:
        if fast_encoder and len(word) <= _FAST_PATH_WORD_LENGTH:
            return fast_encoder.encode_ordinary(word)
        return hf_tokenizer.encode(word, add_special_tokens=False).ids

    return lambda words: list(map(encode, words))


def load_byte_level_bpe(path: str) -> Tokenizer:
    """Load a byte-level BPE from a `tokenizers` JSON file. Special token strings are encoded as plain text."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    codepoint_to_byte = dict(zip(count(256), remapped_bytes))
    vocabulary = config["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }

    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(token["special"] for token in config["added_tokens"])
    )
    merge_ids = [
        vocabulary["".join(merge).replace(" ", "")]
        for merge in config["model"]["merges"]
    ]
    ranks = {
        token: token_id
        for token_id, token in id_to_bytes.items()
        if token_id not in added_tokens
    }
    ids_are_ranks = is_standard_bpe and merge_ids == list(range(256, len(ranks)))
    id_to_bytes |= added_tokens
    token_bytes = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )
    return Tokenizer(
        token_bytes,
        partial(_load_byte_level_encoder, definition, ranks if ids_are_ranks else None),
        is_standard_bpe,
    )


def _load_sentencepiece_encoder(model: bytes) -> EncodeFn:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda words: processor.encode([word[1:] for word in words], num_threads=1)


def load_sentencepiece(path: str) -> Tokenizer:
    """Load a SentencePiece model that prepends a space (dummy prefix) to every text."""
    model = Path(path).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(processor.get_piece_size())))
        )
    ]
    spans_words = any(map(re.compile(rb"[^ ] ").search, token_bytes))
    return Tokenizer(
        pa.array(token_bytes, pa.binary()),
        partial(_load_sentencepiece_encoder, model),
        not spans_words,
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table that flags the byte pairs that may end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for *prefix, last_byte in map(str.encode, _WHITESPACE_CHARS):
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


class WordwiseEncoder:
    """Prepends a space to each text and encodes it with several tokenizers, using a bounded per-word token cache."""

    def __init__(self, tokenizers: Sequence[Tokenizer]):
        self._tokenizers = tokenizers
        self._encoders = [tokenizer.load() for tokenizer in tokenizers]
        self._ends_blank = _build_whitespace_suffix_table()
        self._forget()

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the concatenated token ids and the per-text token counts for each tokenizer.

        A text gets no tokens if it is null or empty, or if any tokenizer fails to round-trip it exactly.
        """
        words, offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places_of(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        is_lossless = (
            np.diff(lengths_to_offsets(~self._is_faithful[cache_indices])[offsets]) == 0
        )
        cache_indices, offsets = cache_indices[
            np.repeat(is_lossless, np.diff(offsets))
        ], lengths_to_offsets(np.diff(offsets) * is_lossless)
        token_lists = [cached.take(cache_indices) for cached in self._tokens]
        return [
            (tokens.values.to_numpy(), np.diff(tokens.offsets.to_numpy()[offsets]))
            for tokens in token_lists
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, with their leading spaces, and the index of each text's first word."""
        data, offsets = to_utf8_buffers(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if all(tokenizer.cuts_at_spaces for tokenizer in self._tokenizers):
            spaces = np.flatnonzero(data == ord(" "))
            is_boundary[
                spaces[~self._ends_blank[data[spaces - 2], data[spaces - 1]]]
            ] = True
            # Don't split off a trailing space: SentencePiece would receive it as an empty string.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return binary_array(data, np.diff(bounds)).view(pa.string()), np.searchsorted(
            bounds, offsets
        )

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        if self._bytes > _REMEMBERED_BYTES:
            self._forget()
        strings = words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, strings, repeat(-1)), np.int64, len(strings)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._places) + np.arange(len(misses))
        if len(misses):
            self._learn(words.take(misses).view(pa.binary()), strings[misses].tolist())
        return cache_indices

    def _learn(self, words: pa.BinaryArray, strings: list[str]) -> None:
        is_lossless = np.ones(len(words), bool)
        for i, (tokenizer, encode) in enumerate(zip(self._tokenizers, self._encoders)):
            encoded = encode(strings)
            offsets = lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64, len(encoded))
            )
            ids = np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
            decoded, bounds = to_utf8_buffers(tokenizer.spellings.take(ids))
            is_lossless &= np.asarray(
                pc.equal(binary_array(decoded, np.diff(bounds[offsets])), words)
            )
            tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            self._tokens[i] = pa.concat_arrays([self._tokens[i], tokens])
        self._is_faithful = np.append(self._is_faithful, is_lossless)
        self._places.update(zip(strings, count(len(self._places))))
        self._bytes += words.nbytes + len(words) * _WORD_OVERHEAD_BYTES

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._tokens = [pa.array([], pa.list_(pa.int32())) for _ in self._tokenizers]
        self._is_faithful, self._bytes = np.zeros(0, bool), 0
