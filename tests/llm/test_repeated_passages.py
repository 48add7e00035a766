"""Suffix sorting and removal of repeated byte strings against plain Python."""

from __future__ import annotations

import random

import numpy as np

from farebox.llm.repeated_passages import remove_repeated_passages
from farebox.llm.suffix_order import sort_suffixes
from tests.llm.conftest import as_documents


def test_suffix_order():
    rng = random.Random(3)
    for text in (b"a" * 300, b"ab" * 200, bytes(rng.choices(b"ab\xff", k=500)), bytes(rng.choices(b"ab", k=9)) * 60):
        for depth in (3, 8, 13, 40):
            starts = np.arange(len(text) - depth + 1)
            order, same = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
            assert order.tolist() == sorted(starts.tolist(), key=lambda i: (text[i : i + depth], i))
            strings = [text[i : i + depth] for i in order]
            assert same.tolist() == [k > 0 and s == strings[k - 1] for k, s in enumerate(strings)]


def brute_force(pairs, length):
    seen, out = set(), []
    for doc, text in sorted(pairs, key=lambda p: p[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = [True] * length
            seen.add(string)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_equals_brute_force(spark, odd_texts):
    pairs = list(enumerate(odd_texts))
    random.Random(1).shuffle(pairs)
    for settings in ({}, {"common": 0}, {"length": 20, "gram": 7}, {"length": 5}):
        rows = remove_repeated_passages(as_documents(spark, pairs), **settings).collect()
        got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows)
        assert got == brute_force(pairs, settings.get("length", 100)), settings


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(random.Random(2).choices("abc ", k=300))
    docs = as_documents(spark, [(7, text), (7, text), (None, text), (9, None)])
    rows = remove_repeated_passages(docs).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, 300, 300]
    assert [r.n_removed for r in rows if r.doc_id is None] == [300]


def test_empty_table(spark):
    assert remove_repeated_passages(as_documents(spark, [])).collect() == []
