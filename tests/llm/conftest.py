"""Small made-up corpora for the text operators."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the ing tion and er st th ou ea wh".split(), "de": "sch ung der ein ich keit ü ä zu pf".split()}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    """Invented words, so that no two texts share a passage by chance."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from ``(doc_id, text)`` or full rows."""

    def make(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "s0", len(r[1] or "")))) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def tokenizer_spec():
    def read(name: str) -> str:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()

    return read
