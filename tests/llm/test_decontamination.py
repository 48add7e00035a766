"""Benchmark passages against a search for every window of words as a tuple."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from farebox.llm.decontamination import find_benchmark_passages, without_spans
from farebox.llm.word_index import WordIndex, suffix_order
from tests.llm.conftest import as_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(texts, items, size=10):
    windows = {}
    for item, text in items:
        spelled = WORD.findall(lower(text))
        for i in range(max(1, len(spelled) - size + 1) if spelled else 0):
            windows.setdefault(tuple(spelled[i : i + size]), set()).add(str(item))
    out = {}
    for doc, text in enumerate(texts):
        spelled = WORD.findall(lower(text))
        hit, ids = set(), set()
        for n in range(1, size + 1):
            for i in range(len(spelled) - n + 1):
                owners = windows.get(tuple(spelled[i : i + n]))
                if owners:
                    ids |= owners
                    hit |= set(range(i, i + n))
        out[doc] = (len(spelled), len(hit), sorted(ids))
    return out


@pytest.fixture()
def items(odd_texts):
    """Passages of the texts in other letter case and punctuation, short ones, and some found nowhere."""
    rng = random.Random(8)
    out = [(0, None), (1, ""), (2, " . "), (3, "ONE!"), (4, "again, and"), (5, "nowhere to be found"), (5, "x" * 5000), (None, "one")]
    for k, text in enumerate(t for t in odd_texts if t and len(t) > 100):
        spelled = text.split()
        at = rng.randrange(max(1, len(spelled) - 30))
        out.append((10 + k, "intro " + re.sub("[a-z]", lambda m: m[0].upper(), "; ".join(spelled[at : at + rng.randint(10, 30)])) + " outro"))
    return out


def found(spark, texts, items, **options):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    out = find_benchmark_passages(as_documents(spark, texts), benchmark, **options)
    return out.withColumn("kept", without_spans("text", "spans")).collect()


@pytest.mark.parametrize("options", [{}, {"item_bytes": 3000}])
def test_equals_brute_force(spark, odd_texts, items, options):
    rows = found(spark, odd_texts, items, **options)
    expected = brute_force(odd_texts, [(i, t) for i, t in items if i is not None])
    named = {r.doc_id: (r.n_words, r.n_hit, [i for i in r.item_ids if i is not None]) for r in rows}
    without_id = {d for d, t in enumerate(odd_texts) if t and "one" in WORD.findall(lower(t))}
    assert {d for d, x in named.items() if x != expected[d]} <= without_id
    assert len(rows) == len(odd_texts) and sum(r.n_hit > 0 for r in rows) > 10


def test_spans_hold_the_shared_words(spark):
    texts = ["Before, é: The  QUICK brown fox! after", "the quick brown fox", "quick brown"]
    rows = {r.doc_id: r for r in found(spark, texts, [(7, "the quick brown fox")])}
    assert [rows[k].kept for k in range(3)] == ["Before, é: ! after", "", "quick brown"]
    assert texts[0][rows[0].spans[0].start : rows[0].spans[0].stop] == "The  QUICK brown fox"


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    rows = found(spark, ["a b", None], [])
    assert [(r.n_words, r.n_hit, r.item_ids) for r in sorted(rows, key=lambda r: r.doc_id)] == [(2, 0, []), (0, 0, [])]


def test_index_finds_every_place():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(0, 4, 3000), 4)
    text[1000:2000] = text[:1000]
    order = suffix_order(text)
    assert [tuple(text[i:]) for i in order] == sorted(tuple(text[i:]) for i in range(len(text)))
    index = WordIndex(text, 5)
    phrases = rng.integers(0, 4, (200, 5))
    lengths = rng.integers(1, 6, 200)
    low, high = index.search(phrases, lengths)
    for phrase, n, a, b in zip(phrases, lengths, low, high, strict=True):
        places = [i for i in range(len(text)) if tuple(text[i : i + n]) == tuple(phrase[:n])]
        assert sorted(index.locate(np.arange(a, b))) == places
