"""Synthetic documents for tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from townledger.operators.ordering import create_local_df

SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "bits block count cuts digest epoch fingerprint hash ids key label last n_rows n_tokens origin "
    "place position predicted row score shingle source_id spans start turn weight word words "
    "_part _parts _slice"
).split()

_SYLLABLES = "an ble ch ea en er ha in ly nd on ou re sh st th ti tion é".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]


def generate_words(seed: int, length: int) -> list[str]:
    """Generate ``length`` random words. Sequences from different seeds share no 5-grams."""
    return random.Random(seed).choices(_VOCABULARY, k=length)


def text(*parts: Iterable[str]) -> str:
    """Join the words from all parts with spaces."""
    return " ".join(word for part in parts for word in part)


def tokenize_words(content: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), content or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, long or repetitive text, duplicates and a null ID."""
    normal_text = text(generate_words(900, 80))
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n\x0b\x0c\r", "a"),
        (903, "One", None),
        (904, "É\xa0é İ 世界 😀\x00 x\x85y \x1c <|endoftext|> #\n\n", "b"),
        (905, normal_text, "b"),
        (905, normal_text, "b"),
        (906, normal_text, "a"),
        (907, text(generate_words(907, 40_000)), "a"),
        (908, "ha " * 5_000, "b"),
        (909, "x" * 20_000, "b"),
        (-(2**63), "lowest id", "a"),
        (2**63 - 1, "highest id", "a"),
        (None, "no id", "a"),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text[, source]) plus ``CONFLICTING_COLUMNS``."""
    df = create_local_df(spark, [(*row, "a")[:3] for row in rows], SCHEMA)
    return df.repartition(3, "doc_id").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null document ID to its text, treating null text as empty."""
    return {row[0]: row[1] or "" for row in rows if row[0] is not None}
