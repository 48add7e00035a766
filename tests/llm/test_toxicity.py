"""The factorization machine on labelled texts that the tests make up."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa

from farebox.llm.toxicity import document_terms, fit, held_out, learn, score
from tests.llm.conftest import as_documents


def made_up(n, toxic_if):
    """Texts of harmless stand-in words; two of them stand for an insult and a group."""
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "sil", "tor", "vex", "wim", "zo")]
    texts, labels = [], []
    for _ in range(n):
        words = rng.choices(vocabulary, k=30) + [w for w in ("insultish", "groupish") if rng.random() < 0.4]
        rng.shuffle(words)
        texts.append(" ".join(words).capitalize() + ".")
        labels.append(int(toxic_if("insultish" in words, "groupish" in words)))
    return texts, labels


def held_out_accuracy(spark, texts, labels):
    docs = as_documents(spark, texts)
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")
    rows = score(docs, learn(docs, marks)).filter(held_out("doc_id")).collect()
    assert len(rows) > len(texts) / 4
    return sum((r.score >= 0.5) == bool(labels[r.doc_id]) for r in rows) / len(rows)


def test_learns_pairs_that_no_sum_of_weights_can(spark):
    texts, labels = made_up(1500, lambda insult, group: insult != group)
    assert held_out_accuracy(spark, texts, labels) > 0.95


def test_scores_equal_an_explicit_sum_over_all_pairs():
    texts, labels = made_up(600, lambda insult, group: insult and group)
    column = pa.array(texts)
    model = fit(*document_terms(column), np.array(labels, float))
    assert len(model.weights) >= 2
    for text, found in zip(texts[:50], model.scores(column), strict=False):
        terms = [t for t in model.column[document_terms(pa.array([text]))[1]] if t >= 0]
        total = model.bias + sum(model.weights[t] for t in terms)
        total += sum(model.factors[a] @ model.factors[b] for a, b in itertools.combinations(terms, 2))
        assert math.isclose(found, 1 / (1 + math.exp(-total)), rel_tol=1e-9)


def test_hundreds_of_telling_terms_all_raise_the_score():
    """Each of 600 made-up stand-ins for an insult marks 25 texts; but for a few that share a bucket, all count."""
    insults = [f"insult{a}{b}ish" for a in "abcdefghijklmnopqrstuvwxy" for b in "abcdefghijklmnopqrstuvwx"]
    vocabulary = [f"plain{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
    rng = random.Random(6)
    harmless = lambda: " ".join(rng.choices(vocabulary, k=8))
    texts = [f"{harmless()} {insults[k % 600]}" for k in range(15000)] + [harmless() for _ in range(45000)]
    model = fit(*document_terms(pa.array(texts)), np.repeat([1.0, 0.0], [15000, 45000]), steps=150)
    highest = model.scores(pa.array([harmless() for _ in range(600)])).max()
    scores = model.scores(pa.array([f"{harmless()} {insult}" for insult in insults]))
    assert (scores > 1.5 * highest).mean() > 0.99


def test_odd_rows(spark, odd_texts):
    docs = as_documents(spark, odd_texts)
    labels = spark.createDataFrame([(0, 1), (1, None), (4, 0), (4, 1), (None, 1)], "doc_id bigint, toxic int")
    rows = score(docs, learn(docs, labels)).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), learn(docs.limit(0), labels.limit(0))).collect() == []
