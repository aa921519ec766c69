"""Helpers for the tests of the text operators; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, hashed string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table of the given texts, with a column named like inner ones."""

    def make(texts, first: int = 1):
        rows = [(first + i, t, "en", None if t is None else len(t), "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()


@pytest.fixture(scope="session")
def ranks() -> str:
    return open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8").read()
