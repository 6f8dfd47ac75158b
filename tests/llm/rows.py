"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, region string, _id int"


def words(seed: int, count: int) -> list[str]:
    """Random words, nearly surely met in no other seed's text."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def documents(spark, texts, source=lambda k: f"site{k % 3}"):
    """Documents numbered from 0, with extra columns whose names operators may use themselves."""
    rows = [(k, t, "en", source(k), len(t or ""), 1, "x", 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, ids and texts."""
    long = text(1, 30_000)
    rows = [
        (1, text(2, 60), "en", "a", 1, 1, "x", 2),
        (1, text(2, 60), "en", "a", 1, 1, "x", 2),
        (1, text(3, 60), "en", "b", 1, 1, "x", 2),
        (2, None, None, None, None, None, None, None),
        (3, "", "en", "a", 0, 1, "x", 2),
        (4, " \n\t ", "de", None, 4, 1, "x", 2),
        (5, long, "en", "b", 1, 1, "x", 2),
        (6, long + " end", "en", "b", 1, 1, "x", 2),
        (7, "two words", "en", "c", 9, 1, "x", 2),
        (None, text(4, 40), "en", "a", 1, 1, "x", 2),
        (8, "é" * 50 + "  中文 字   İ", "en", "a", 1, 1, "x", 2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
