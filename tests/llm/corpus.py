"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

# Columns named like those that the operators use inside.
CLASHING = "id long, digest string, row string, rank int, size int, passages string, language string, block int"


def documents(spark, rows, extra: bool = False):
    """A document table of (doc_id, text) rows, with columns of clashing names if ``extra``."""
    schema = "doc_id long, text string" + (f", {CLASHING}" if extra else "")
    return spark.createDataFrame([(*row, *([None] * 8 if extra else [])) for row in rows], schema)


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_rows() -> list[tuple[int, str | None]]:
    """Null, empty, blank, one-word, repeated and very long texts."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "word"), (5, "word"), (6, "Ünï cödé ✓ 漢字"),
            (7, "long text " * 60_000), (8, " " * 150_000 + "end")]
