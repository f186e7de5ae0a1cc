"""Small tables for the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts (or pairs of id and text), with columns whose names
    the operators use themselves."""

    def make(*texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, None, 7, "x") for i, t in rows],
            "doc_id bigint, text string, lang string, shard int, score string").repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
