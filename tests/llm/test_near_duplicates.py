"""Near-duplicate groups against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from farebox.llm import near_duplicates
from farebox.llm.components import components
from farebox.llm.near_duplicates import near_duplicate_groups
from tests.llm.conftest import as_documents


def roots(n, links):
    root = list(range(n))
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


def brute_force(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    alike = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    links = [(i, j) for j in range(len(sets)) for i in range(j) if alike(sets[i], sets[j])]
    return [(k, len(sets[k]), r, r == k) for k, r in enumerate(roots(len(texts), links))]


def test_equals_all_pairs(spark, odd_texts, monkeypatch):
    rng = random.Random(11)
    base = [f"w{k}" for k in range(150)]
    edited = []
    for k in range(60):
        text = list(base)
        for at in rng.sample(range(150), k // 6):
            text[at] = f"e{rng.random()}"
        edited.append(" ".join(text))
    texts = [*odd_texts, *edited]
    for together in (20_000, 7):
        monkeypatch.setattr(near_duplicates, "COMPARED_TOGETHER", together)
        rows = near_duplicate_groups(as_documents(spark, texts)).collect()
        assert sorted(tuple(r) for r in rows) == brute_force(texts)


def test_odd_tables(spark):
    assert near_duplicate_groups(as_documents(spark, [])).collect() == []
    rows = near_duplicate_groups(as_documents(spark, [(3, "a b"), (3, "a b"), (None, "a b"), (5, "A  b"), (6, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [
        (0, 3, False), (3, 3, True), (3, 3, True), (5, 3, False), (6, 6, True)
    ]


def test_components(spark):
    rng = random.Random(2)
    links = [(k, k + 1) for k in range(40)] + [(rng.randrange(50, 200), rng.randrange(50, 200)) for _ in range(80)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert [found.get(k, k) for k in range(200)] == roots(200, links)
