"""Documents made up for the tests, with the odd rows that crawled tables hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, ids int, size string"


def prose(n_words: int, seed: int) -> str:
    rnd = random.Random(seed)
    word = ["".join(rnd.choices("abdegilmnorstu", k=rnd.randint(2, 9))) for _ in range(400)]
    return " ".join(rnd.choices(word, k=n_words)) + "."


def documents(spark, texts: list[str | None], langs=("en", "fr", None), sources=("a", "b", None), first_id: int = 0):
    """One row per text; the last three columns have names that operators use for results."""
    rows = [(first_id + i, t, langs[i % len(langs)], sources[i % len(sources)], "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", "  \n\t ", "one", "One  two\nthree", "one two three", "a b c d", "<|endoftext|> a", "é 漢字，学说。  x",
             prose(30_000, 1), prose(80, 2), prose(80, 2), None]
