"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtime.llm.tokenizing import tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

_SYLLABLES = "ka lo mi ren tu sa vé do pi nur ob el za qui fen ñu".split()

# Output and intermediate column names used by the operators.
_CONFLICTING_COLUMNS = (
    "score row statistics kept component_id n_shingles bucket digest count piece start length ids "
    "offset sequence_id group shard partition n_tokens n_bytes pre_token frequency label item_id "
    "similarity contaminated n_items text_hash best level name host path verdict template shape "
    "phrase occurrences step seed stretch position total_turns node parent depth words mass"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words from a vocabulary of tens of thousands."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(num_words: int, seed: int) -> str:
    """Generate random text in sentences of up to nine words."""
    tokens = words(num_words, seed)
    return " ".join(
        f"{' '.join(tokens[i : i + 9]).capitalize()}." for i in range(0, num_words, 9)
    )


LONG_TEXT = make_prose(150_000, seed=99)

# Null, empty, whitespace-only and very long texts, a duplicate row, a duplicate id, and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (6, "a first version"),
    (6, "b second version"),
    (None, "a text without an id"),
    (-(2**63), "𝒜strál ẞ 世界 🙂"),
    (2**63 - 1, "x"),
]

# Expected text per id for operators that key their results by doc_id.
EDGE_CASE_TEXT_BY_ID = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    pairs = list(rows.items() if isinstance(rows, Mapping) else rows)
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that conflict with operator columns, a map column, and one with a dotted name."""
    extra_columns = dict.fromkeys([*_CONFLICTING_COLUMNS, "odd.name"], F.lit("other"))
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``EDGE_CASE_ROWS`` with conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@cache
def library_ids(vocabulary: str, text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text with the ``tokenizers`` library."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(vocabulary))
