"""Helpers for the corpus operators' tests; all texts in this folder are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def words():
    """Return a function that makes a text of n invented words from a seed."""
    def make(n: int, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(["ka", "lo", "mi", "ru", "te", "so", "na"]) for _ in range(draw.randint(1, 4))) for _ in range(n))

    return make


#: Null, empty, blank, short, repeated and long texts, and a column that clashes with result columns.
ODD = "doc_id long, text string, lang string, score string, component_id string, list string, start int"


@pytest.fixture()
def odd_docs(spark, words):
    texts = [None, "", " \n\t", "one", "two words", "same text here", "same text here", "é ß 日本 \u0001", words(60, 1), words(60, 1), words(9000, 2)]
    rows = [(i, t, None if i % 3 == 0 else "xx", "s", "c", "l", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, None, None, None, None, None, None)], ODD)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], ODD)
