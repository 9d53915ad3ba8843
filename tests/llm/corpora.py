"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "é",
    "ßa",
    "the",
    "and",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).strip()


def lowered(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (9001, None, "a"),
        (9002, "", "a"),
        (9003, " \t\r\n\v\f", None),
        (9004, "One", "b"),
        (9005, "ÉCOLE École\u00a0中文 😀 \x00\x1f #*$%&|<>", "b"),
        (9006, generate_text(9006, 200_000), "b"),
        (9007, "x" * 60_000, "a"),
        (9008, generate_text(9008, 120), "a"),
        (9008, generate_text(9008, 120), "a"),
        (9009, generate_text(1, 90), "b"),
        (9009, generate_text(2, 90), "b"),
        (None, generate_text(3, 90), "a"),
        (None, generate_text(4, 90), None),
        (None, None, None),
        (-(2**62), "so on " * 500, "b"),
    ]


def documents(spark: SparkSession, data) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, data)


def numbered(texts, source: str = "a") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add the given columns, columns that collide with common internal names, a dotted column and a map column."""
    conflicting_cols = dict.fromkeys(
        [*column_names.split(), "row", "count", "key", "_key", "_salt", "a.b"],
        F.lit("mine"),
    )
    return docs.withColumns(
        conflicting_cols | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def sort_rows(data) -> list[tuple]:
    """Sorted as `tests.helpers.rows` sorts."""
    return sorted(
        data,
        key=lambda row: [
            (v is not None, repr(v) if isinstance(v, list) else v) for v in row
        ],
    )
