"""Tests for cross-tokenizer alignment against full-text encoding and bytewise comparison. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changetrail.llm import vocabularies
from changetrail.llm.queries import tokenizer_alignment
from changetrail.llm.token_alignment import align_tokenizers, coalesce
from changetrail.llm.vocabularies import (
    WordwiseEncoder,
    load_byte_level_bpe,
    load_sentencepiece,
    resolve_tokenizer_path,
)
from tests.llm.corpus import documents, generate_text, records

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a ",
        "a  b \n c\u00a0 d\u3000 ",
        "it's  'll",
        "<|endoftext|> <s> </s> <unk> <0x41>",
    ),
    *(
        "under ▁ score",
        "▁",
        "日本語のテキスト 🙂🦩",
        "\x00\x1c \x85 \r\n",
        "x" * 5_000,
        " " * 300 + "y",
    ),
]


class ReferenceTokenizers:
    """Reference implementation that calls both tokenizer libraries directly on full texts."""

    def __init__(self):
        self.a = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(A_FILE))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(B_FILE)
        )
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        self.byte_of = {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}

    def encode(self, text):
        """Return a list of (token ID, token bytes) pairs for each tokenizer."""
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        a_bytes = [
            bytes(self.byte_of.get(char, ord(char)) for char in token)
            for token in a_encoding.tokens
        ]
        b_ids = self.b.encode(text or "")
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(self.b.id_to_piece, b_ids)
        ]
        if text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            return list(zip(a_encoding.ids, a_bytes)), list(zip(b_ids, b_bytes))
        return [], []

    def align(self, texts):
        """Return the alignment result for each text and a set of (a_id, b_id, count, is_best) tuples."""
        results, pairs_per_text = [], []
        for a, b in map(self.encode, texts):
            a_ids, b_ids = [token_id for token_id, _ in a], [
                token_id for token_id, _ in b
            ]
            a_groups, b_groups, links = reference_coalesce(
                *([len(token_bytes) for _, token_bytes in side] for side in (a, b))
            )
            members = defaultdict(lambda: ([], []))
            for side, tokens in enumerate([zip(a_groups, a_ids), zip(b_groups, b_ids)]):
                for group, token_id in tokens:
                    members[group][side].append(str(token_id))
            groups = ";".join(
                "|".join(map(",".join, sides)) for sides in members.values()
            )
            pairs_per_text.append(
                [(a_ids[left], b_ids[right]) for left, right in links]
            )
            counts = dict(
                n_a=len(a), n_b=len(b), n_groups=len(members), n_links=len(links)
            )
            results.append(
                dict(
                    a_ids=a_ids,
                    b_ids=b_ids,
                    a_groups=a_groups,
                    b_groups=b_groups,
                    groups=groups,
                )
                | counts
            )
        counts = Counter(pair for pairs in pairs_per_text for pair in set(pairs))
        max_counts = {
            a_id: count for (a_id, _), count in reversed(counts.most_common())
        }
        for result, pairs in zip(results, pairs_per_text):
            result["n_best"] = sum(
                counts[pair] == max_counts[pair[0]] for pair in pairs
            )
            result["count_sum"] = sum(map(counts.get, pairs))
        return results, {
            (*pair, count, count == max_counts[pair[0]])
            for pair, count in counts.items()
        }


def reference_coalesce(a_sizes, b_sizes):
    boundaries = sorted(set(accumulate(a_sizes)) & set(accumulate(b_sizes)))
    groups = [
        np.searchsorted(boundaries, list(accumulate(sizes))).tolist()
        for sizes in (a_sizes, b_sizes)
    ]
    byte_to_token = [
        [token for token, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    ]
    return *groups, sorted(set(zip(*byte_to_token)))


@pytest.fixture(scope="module")
def plain():
    return ReferenceTokenizers()


@pytest.fixture(scope="module")
def pair():
    return load_byte_level_bpe(resolve_tokenizer_path(A_FILE)), load_sentencepiece(
        resolve_tokenizer_path(B_FILE)
    )


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_coalesce_finds_groups_and_all_overlaps(a_boundaries, b_boundaries):
    sizes = [
        np.diff([0, *sorted(boundaries), 30])
        for boundaries in (a_boundaries, b_boundaries)
    ]
    a_groups, b_groups, *links = (values.tolist() for values in coalesce(*sizes))
    assert (a_groups, b_groups, list(zip(*links))) == reference_coalesce(*sizes)


@pytest.mark.parametrize("cuts_at_spaces", [True, False])
def test_wordwise_encoding_matches_full_text_encoding(
    plain, pair, cuts_at_spaces, monkeypatch
):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 100_000)
    fragments = [*"    \n\t\r\x1c\x85\u00a0\u2003\u2028\u3000àą…'.-07é語🙂"]
    fragments += ["the", "'s", "ing", "<s>", "\u180e", "\ufeff"]
    rng = random.Random(1)
    encoder = WordwiseEncoder(
        [pair[0], replace(pair[1], cuts_at_spaces=cuts_at_spaces)]
    )
    for _ in range(10):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(300)
        ]
        expected = list(map(plain.encode, texts))
        for side, (ids, counts) in enumerate(encoder.encode(pa.array(texts))):
            assert counts.tolist() == [len(tokens[side]) for tokens in expected]
            assert ids.tolist() == [
                token_id for tokens in expected for token_id, _ in tokens[side]
            ]


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 40, 0])
def test_edge_cases_match_reference_at_any_broadcast_threshold(
    spark, plain, pair, max_broadcast_pairs
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(8)),
        generate_text(8, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "  "), (3, "a tied id")]
    expected, expected_counts = plain.align([text for _, text in rows])

    docs = documents(spark, rows).withColumns(
        {"a": F.col("text"), "groups": F.lit("replaced")}
    )
    alignment = align_tokenizers(docs, *pair, max_broadcast_pairs)
    actual = records(alignment.documents)
    assert Counter((row["doc_id"], row["a"]) for row in actual) == Counter(rows)
    for row in actual:
        expected_row = expected[rows.index((row["doc_id"], row["a"]))]
        assert {name: row[name] for name in expected_row} == expected_row
    assert set(map(tuple, alignment.pair_counts.collect())) == expected_counts


def test_tables_without_tokens(spark, pair):
    assert records(align_tokenizers(documents(spark, []), *pair).documents) == []
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(x'61FF') AS text")
    assert align_tokenizers(invalid_df, *pair).documents.select(
        "groups", *COUNTS
    ).collect() == [("", 0, 0, 0, 0, 0, 0)]


def test_alignment_report_matches_reference_on_sample_data(spark, plain, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = {
        doc_id: (
            *map(result.get, COUNTS),
            result["groups"] and sha256(result["groups"].encode()).hexdigest(),
        )
        for doc_id, result in zip(docs["doc_id"], plain.align(docs["text"])[0])
    }
    assert {
        row[0]: row[1:] for row in tokenizer_alignment(spark, sample_dir).collect()
    } == expected
