"""Removal of repeated word sequences against a count of all windows as tuples."""

from __future__ import annotations

import re
from collections import Counter

from farebox.llm.repeated_windows import remove_repeated_windows
from tests.llm.conftest import as_documents


def brute_force(texts, size):
    docs = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(d[i : i + size]) for d in docs for i in range(len(d) - size + 1))
    out = {}
    for k, d in enumerate(docs):
        gone = {j for i in range(len(d) - size + 1) if seen[tuple(d[i : i + size])] > 1 for j in range(i, i + size)}
        out[k] = (len(d), len(gone), " ".join(w for j, w in enumerate(d) if j not in gone))
    return out


def test_equals_brute_force(spark, odd_texts):
    for size in (35, 2):
        rows = remove_repeated_windows(as_documents(spark, odd_texts), size).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == brute_force(odd_texts, size)
        assert len(rows) == len(odd_texts)


def test_empty_table(spark):
    assert remove_repeated_windows(as_documents(spark, [])).collect() == []


def test_only_short_texts(spark):
    rows = remove_repeated_windows(as_documents(spark, [None, "a b", "a b"])).collect()
    assert sorted((r.n_words, r.n_removed, r.kept) for r in rows) == [(0, 0, ""), (2, 0, "a b"), (2, 0, "a b")]
