"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "doc_key",
    "text_key",
    "found",
    "result",
    "section",
    "node",
    "label",
    "Size",
    "score",
    "a.b",
)

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
_SYLLABLES = "ka lo mi né pu ra si tö vu zé".split()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def generate_words(
    seed: object, count: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at `positions` with unique tokens built from `tag` and the position."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"edit{tag}at{pos}"
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    return _WORD.findall((text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples and add `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def records(df: DataFrame, replaced: Sequence[str] = ()) -> list[dict]:
    """Collect rows as dicts, asserting that all `CONFLICTING_COLUMNS` except those in `replaced` are preserved."""
    rows = df.toArrow().to_pylist()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )
    return rows


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all shuffle input columns in the physical plan of `df`."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))
