"""Small made-up document tables for the corpus operators."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import SCHEMA, prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, copies, near copies and an extra column."""
    base = [prose(k, 60 + k) for k in range(12)]
    near = base[3].split(" ")
    near[10] = "changed"
    texts = [*base, base[0], base[0], " ".join(near), None, None, "", " ", "word", prose(99, 20_000), "a" * 30_000,
             "  two  spaces \n\n and <|endoftext|> marks ▁ 漢字 😀 "]
    rows = [(k, t, None, None, None, 1.0) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
