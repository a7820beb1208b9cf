"""Edge-case texts and helpers for the brute-force reference implementations of the text operators."""

import hashlib
import random
import re

from pyspark.sql import DataFrame, Row

# Synthetic texts covering whitespace variants, control characters, markers and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "word",
    "Two WORDS",
    "  leading and trailing  ",
    "tabs\tand\vother\fspaces\r\nof ASCII\x1c \x1f too",
    "no-break  space,  em　 wide\u0085 next  line",
    "ÉCOLE École école İstanbul ẞ K ΣΊΣΥΦΟΣ",
    "漢字とかな、空白なしの文章。\n二行目",
    "emoji 👩‍👩‍👧 and 𝒜stral 🙂🙂",
    "nul\x00inside and � replacement ﻿",
    "▁marked ▁ ▁▁pieces▁",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|endoftext|>y <|endoftext|>",
    "it's they're  I'll 'd 1234 5.678",
    "a" * 700,
    " " * 700 + "x",
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeilnorstu")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def rows_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(by_id) == len(rows)
    return by_id


def column_values(df: DataFrame, column: str) -> list:
    """Return a column's values ordered by ``doc_id``."""
    return [
        row[column]
        for _, row in sorted(rows_by_id(df.select("doc_id", column)).items())
    ]
