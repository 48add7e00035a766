"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import farebox.llm.spelling as spelling
from farebox.llm.spelling import spelling_variants
from tests.llm.conftest import as_documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, out = {}, {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if one_edit(w, v))
        form = near[0] if near and -near[0][0] >= 5 * n else None
        forms[w] = form and form[1]
        out[w] = (n, len(near), forms[w], form and -form[0])
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] += (root,)
    return out


def found(spark, texts):
    rows = spelling_variants(as_documents(spark, texts)).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def made_up_texts(seed=4):
    """Texts of words and misspellings of these made up for the test, some of them misspelled again."""
    rng = random.Random(seed)
    letters = "aabcdeéÿ×"
    texts = []
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(6, 9)))
        n = rng.choice([700, 130])
        while n >= 5:
            texts += [" ".join([word.upper() if word.isascii() else word] * n)]
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at + 1 :], word[:at] + "e" + word[at:]])
            n //= rng.choice([2, 5])
    return [*texts, None, "", "short " * 9, "rarely", "z" * 70_000 + " " + "y" * 300, *["q" * 300 + "; " + "q" * 301] * 5]


def test_equals_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    expected = brute_force(texts)
    assert found(spark, texts) == expected
    assert any(root not in (word, x[2]) for word, x in expected.items() for root in [x[4]])


def test_many_cells_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 5)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 60)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 2)
    texts = made_up_texts(9)
    assert found(spark, texts) == brute_force(texts)


def test_no_words(spark):
    assert found(spark, []) == {} and found(spark, [None, "a few words"]) == {}
