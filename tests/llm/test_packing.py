"""Packing: every token once, sequences without gaps, little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm.packing import assign_sequences, cutting_plan, pack_documents, token_pieces
from tests.llm.conftest import as_documents


def test_plan_places_every_piece():
    rng = np.random.default_rng(4)
    sizes = np.minimum(rng.lognormal(4, 1, 100_000).astype(int), 255)
    for counts in (rng.integers(0, 40, 16), np.bincount(sizes, minlength=256), np.zeros(256, int)):
        capacity = len(counts)
        plan = cutting_plan(counts)
        sizes = np.arange(1, capacity + 1)
        assert sum(((p * n) for p, n in plan), np.zeros(capacity)).tolist() == counts.tolist()
        assert all(p @ sizes <= capacity and n > 0 for p, n in plan)
        assert sum(n for _, n in plan) <= 1.02 * (counts @ sizes) / capacity + capacity / 4


def test_plan_is_near_the_best_one():
    """Pieces cut from full sequences can fill these again; the plan may need 0.1 % more, and one per size."""
    rng = np.random.default_rng(8)
    cuts = np.sort(rng.integers(1, 64, (200_000, 2)), axis=1)
    pieces = np.diff(cuts, prepend=0, append=64).ravel()
    plan = cutting_plan(np.bincount(pieces[pieces > 0], minlength=65)[1:])
    assert 200_000 <= sum(n for _, n in plan) <= 1.001 * 200_000 + 64


def check_sequences(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_rebuild_the_documents(spark, odd_texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    texts = [*odd_texts, "a<|endoftext|>b", "x\x1cy\x85\xa0 z  "]
    pieces = token_pieces(as_documents(spark, texts), path, 512).cache()
    rows = assign_sequences(pieces, 512).collect()
    check_sequences(rows, 512)
    library, found = Tokenizer.from_file(path), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert len(r.ids) == 4 * r.length
    for k, text in enumerate(texts):
        assert found[k] == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_little_padding_with_one_frequent_length(spark):
    rng = random.Random(6)
    lengths = [rng.choice([600, min(2048, int(rng.lognormvariate(6, 1)) + 1)]) for _ in range(5000)]
    pieces = spark.createDataFrame([(k, 0, n) for k, n in enumerate(lengths)], "doc_id bigint, start bigint, length bigint")
    rows = assign_sequences(pieces).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check_sequences(rows, 2048) * 2048 < 1.05 * sum(lengths)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id bigint, start bigint, length bigint"
    assert assign_sequences(spark.createDataFrame([], schema)).collect() == []
    assert check_sequences(assign_sequences(spark.createDataFrame([(1, 0, 1500)] * 3 + [(None, 0, 9)], schema)).collect(), 2048) == 3


def test_packed_documents_keep_their_ids(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = as_documents(spark, [(1, "one text"), (1, "another text"), (1, "one text"), (None, "no id"), (2, "long " * 90), (3, None)])
    pieces = sorted((r.doc_id or 0, r.start, bytes(r.ids)) for r in token_pieces(docs, path, 64).collect())
    rows = pack_documents(docs, path, 64).collect()
    assert sorted((r.doc_id or 0, r.start, bytes(r.ids)) for r in rows) == pieces
    assert all(len(r.ids) == 4 * r.length for r in rows)
    check_sequences(rows, 64)
