"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ön".split()
# Names that the operators use for output and intermediate columns.
_CONFLICTING_COLUMNS = """score kept tree fingerprint findings matches token_ids n_tokens decoded epoch block
weight digest key row place component label size scope limits carried pool ticket folder own shard
_0"""


def prose(seed: int, n_words: int = 80, line: int = 12) -> str:
    """Generate random text with ``line`` words per line, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (" ".join(words[start : start + line]) for start in range(0, n_words, line))
    return "\n".join(f"{text.capitalize()}." for text in lines)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = prose(1, 60_000)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "Two  WORDS\n",
    "no break and\u0085next\x1cline are not separators here at all, so they join words",
    "😀 astral 𝒳 and é combining ΟΔΟΣ İstanbul ǅ ß \x00 nul ﻿",
    "it's we'll 12345 <|endoftext|> x<|startoftext|>'s  \n\n end ",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "la " * 40,
    LONG_TEXT,
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and optional language and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_df(spark, SCHEMA, rows_with_length).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, null IDs and groups, duplicate rows and IDs, and extreme IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(2), None, None),
        (None, None, None, None),
        (100, prose(3), "en", None),
        (100, prose(3), "en", None),
        (100, prose(4), None, "web"),
        (-(2**63), prose(5)),
        (2**63 - 1, prose(6)),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must ignore without failing."""
    return docs.withColumns(
        {name: lit(name) for name in [*_CONFLICTING_COLUMNS.split(), "a.b"]}
    )
