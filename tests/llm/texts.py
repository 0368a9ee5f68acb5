"""Test documents. All texts, names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.sessions import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ran", "sel", "vo", "ni", "dra", "pe", "gu", "bor"],
    "bb": [
        "sch",
        "ung",
        "ei",
        "pf",
        "zü",
        "keit",
        "ach",
        "ber",
        "öt",
        "wer",
        "lich",
        "st",
    ],
    "cc": ["да", "ни", "ко", "сто", "вер", "лю", "жи", "про", "мы", "ча", "бу", "ре"],
}

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "count",
        "_lane",
        "_lanes",
        "position",
        "spans",
        "scope",
        "words",
        "kept",
        "name",
        "blob",
    ),
    *(
        "fingerprint",
        "label",
        "mentions",
        "ids",
        "start",
        "end",
        "kind",
        "draw",
        "scan",
        "weight",
        "odd `name.x",
    ),
)


def generate_text(seed: int, num_words: int = 80, language: str = "aa") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0] for word in words
    ).strip()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [(*row, "aa", "web")[:4] for row in rows]
    return table(
        spark,
        SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and ids, and special characters."""
    return [
        (1, None, None, None),
        (2, "", "aa", None),
        (3, " \t\r\n\x0b\x0c ", None, "web"),
        (4, "one", "aa", "web"),
        (5, "Two  WORDS", "aa", "web"),
        (6, generate_text(6), "aa", "web"),
        (6, generate_text(6), "aa", "web"),
        (6, generate_text(7), "aa", "web"),
        (None, generate_text(8), "aa", "web"),
        (None, generate_text(6), None, None),
        (
            -9,
            "\N{GRINNING FACE} İß\x00 \xa0 \N{IDEOGRAPHIC SPACE}\n\n 漢字\x85\x1c it's <|endoftext|>  ",
            "bb",
            "web",
        ),
        (10, generate_text(10, 70_000), "aa", "web"),
        (11, "a" * 30_000 + " " + "1 " * 30_000 + "7" * 30_000, "aa", "web"),
    ]
