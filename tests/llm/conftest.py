"""Small documents, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, _hash long"


def made_up_texts() -> list[str]:
    """Sixty texts of invented words: plain ones, copies, near copies, shared lines and passages."""
    draw = random.Random(5)
    words = ["".join(draw.choice(["ka", "lo", "mi", "ru", "te", "no"]) for _ in range(draw.randint(1, 4)))
             for _ in range(400)]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."
    shared, passage = line(12), line(20)
    texts = ["\n".join(line(draw.randint(5, 25)) for _ in range(draw.randint(1, 9))) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1].replace("ka ", "lo ", 1), texts[2] + " end"]
    texts += [f"{line(9)}\n{shared}\n{line(8)}\n  {shared.upper()} \n{line(3)}" for _ in range(8)]
    texts += [f"{line(6)} {passage} {line(7)}" for _ in range(4)]
    return [*texts, "", " \t\n ", "one two", " ".join(words * 40)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    return {7 * i + 3: t for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose further columns clash with names the operators use."""
    rows = [(i, t, "xx", f"s{i % 4}" if i % 5 else None, len(t), "a", "b", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULL in every column, repeated rows, and an id with two texts."""
    rows = [(None,) * 8, (None, "some words", None, None, None, None, None, None), (1, None) + (None,) * 6,
            (2, "same row", "xx", "a", 8, "", "", 0), (2, "same row", "xx", "a", 8, "", "", 0), (2, "other text") + (None,) * 6]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def labels(spark, texts):
    return spark.createDataFrame([(i, n % 2, int("mi" in t[:9])) for n, (i, t) in enumerate(texts.items())],
                                 "doc_id long, quality int, toxic int")
