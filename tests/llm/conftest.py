"""Shared helpers of the text-corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, numbered from 0, or from (doc_id, text) pairs."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
