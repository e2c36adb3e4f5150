"""Small document tables for the tests, with the odd rows that every operator must stand."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, fingerprint string, "
          "lines string, word string, found string")


def prose(seed: int, words: int, per_line: int = 12) -> str:
    """Made-up words in lines; the same seed gives the same text."""
    draw = random.Random(seed)
    text = ["".join(draw.choices("abcdefgilmnoprstuvw", k=draw.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(text[k:k + per_line]) for k in range(0, words, per_line))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null and empty texts, white space, one very long text, ties, a repeated row and a null id."""
    long = prose(1, 30_000)
    return [
        (1, prose(2, 80)), (2, prose(2, 80).upper()), (3, prose(2, 80)), (3, prose(2, 80)), (4, None), (5, ""),
        (6, " \t\n "), (7, long), (8, "Été ÀB 𝒳yz — İstanbul ΟΔΟΣ"), (9, "one"), (10, "Two words"),
        (11, prose(2, 80) + " ending"), (None, prose(3, 60)), (12, "a\x00b\x1fc\u2028d"), (13, prose(4, 70)),
    ]


def documents(spark, texts):
    """A documents table with extra columns whose names the operators use themselves."""
    rows = [(key, text, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"src{k % 3}",
             None if text is None else len(text), "x", None, "y", "z", None) for k, (key, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
