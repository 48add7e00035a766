"""Documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def as_documents(spark, texts):
    """A documents table; the ids are the texts' positions unless given as pairs."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", "web" if i else None, None if t is None else len(t)) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def odd_texts():
    """Prose with copies, edited copies, shared passages, nulls, empty and very long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = prose(300), prose(60)
    texts = [None, "", " \n\t ", "one", base, base, base.upper(), None, "", passage, "x" * 5000, "x" * 5000]
    for _ in range(12):
        edited = base.split(" ")
        for k in rng.sample(range(300), rng.choice([1, 3, 9, 25])):
            edited[k] = "edit"
        texts.append(" ".join(edited))
    for k in range(20):
        texts.append(prose(rng.randint(1, 200)) + "\n" + (passage if k % 2 else "") + "  " + prose(30))
    texts.append(prose(20000))
    texts.append("again and " * 200)
    return texts
