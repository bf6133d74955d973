"""Small document tables for the tests of the corpus operators.

All texts, addresses and numbers in these tests are made up.
"""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from texts, or from (doc_id, text) pairs."""
    def build(texts, lang="en", source="site"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return path, Tokenizer.from_file(path)
