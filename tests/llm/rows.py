"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the of and to in that with was for on are this have from which their would there about other".split()
GERMAN = "der die und nicht von mit sich auf für ist dem eine auch als nach wird bei einer durch über".split()


def prose(seed: int, words: int = 80, vocabulary: list[str] = ENGLISH) -> str:
    random_ = random.Random(seed)
    return " ".join(random_.choice(vocabulary) for _ in range(words))


def documents(spark, n: int = 60):
    """Plain documents, copies of one, a long one, and odd rows: null and empty fields, a repeated row."""
    rows = [(i, prose(i, 40 + i), "en", f"s{i % 4}", 1) for i in range(n)]
    rows += [(n + i, prose(7), "en", "s0", 1) for i in range(5)]
    rows += [(n + 10, prose(1, 9000), "en", "s1", 1), (n + 11, None, None, None, None), (n + 12, "", "en", "s2", 0),
             (n + 13, " \n\t ", "en", None, 3), (None, prose(3), "en", "s1", 1), (5, prose(5, 45), "en", "s1", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def none(spark):
    return spark.createDataFrame([], SCHEMA)
