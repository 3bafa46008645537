"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from tillsight.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "😀",
    "é ß İ",
    "\0",
    "word " * 200_000,
]


def documents(spark, texts, **extra):
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0.

    Each entry in ``extra`` adds a constant string column.
    """
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra)]
    )
    rows = [(doc_id, text, *extra.values()) for doc_id, text in enumerate(texts)]
    return create_small_dataframe(spark, rows, schema).repartition(3)


def collect_sorted(df, sort_key="doc_id"):
    """Collect rows as dictionaries, sorted by ``sort_key``."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, tokens, n_edits: int, vocabulary) -> list:
    """Return a copy of ``tokens`` with random substitutions, insertions and deletions."""
    tokens = list(tokens)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(tokens) + 1), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[pos : pos + n_deleted] = rng.choices(vocabulary, k=n_inserted)
    return tokens
