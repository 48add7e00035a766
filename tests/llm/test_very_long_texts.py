"""Texts that defeat slow or careless code: long runs of one character, repeated anchors, regular patterns.

All of them are made up for the test.
"""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm.bpe import Encoder, Vocabulary
from farebox.llm.near_duplicates import near_duplicate_groups
from farebox.llm.packing import token_pieces
from farebox.llm.personal_data import anchors, find_spans
from farebox.llm.repeated_windows import remove_repeated_windows
from farebox.llm.site_lines import judge_documents
from farebox.llm.texts import string_hashes
from tests.llm.conftest import as_documents


def thue_morse(a, b, n):
    """``n`` letters in the pattern that equal polynomial hashes are built from."""
    return "".join(b if bin(k).count("1") % 2 else a for k in range(n))


@pytest.fixture()
def vocabulary_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_a_million_blanks_are_tokenized(spark, vocabulary_file):
    texts = [" " * 1_000_000 + "end", "a" + "\n" * 1_200_000, "plain"]
    expected = [Tokenizer.from_file(vocabulary_file).encode(t, add_special_tokens=False).ids + [1] for t in texts]
    found = {k: b"" for k in range(len(texts))}
    for r in sorted(token_pieces(as_documents(spark, texts), vocabulary_file).collect(), key=lambda r: (r.doc_id, r.start)):
        found[r.doc_id] += bytes(r.ids)
    assert [np.frombuffer(found[k], "<u4").tolist() for k in range(len(texts))] == expected


def test_many_long_clauses_without_blanks_encode_quickly(vocabulary_file):
    clauses = ["".join(chr(0x4E00 + (k * 37 + i * 101) % 5000) for i in range(40)) for k in range(300)]
    text = "，".join(clauses)
    start = time.monotonic()
    ids, _ = Encoder(Vocabulary(vocabulary_file))([text])
    assert time.monotonic() - start < 5
    assert ids.tolist() == Tokenizer.from_file(vocabulary_file).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("part", ["a://", "ssn-", "ssn:", "account no ", "a@", "+1 (", "1.", "://=", "iban AB12 "])
def test_personal_data_in_a_megabyte_of_anchors(part):
    start = time.monotonic()
    find_spans(part * (1_000_000 // len(part)), anchors())
    assert time.monotonic() - start < 15


def test_urls_after_rejected_ones():
    text = "a://b://c d://x?k=1://y ://u@v e://f"
    assert [text[a:b] for kind, a, b in find_spans(text, anchors()) if kind == 4] == ["d://x?k=1://y"]


def test_regular_patterns_stay_apart(spark):
    a, b = thue_morse("a", "b", 1024), thue_morse("b", "a", 1024)
    data = np.frombuffer((a + b).encode(), np.uint8)
    hashes = string_hashes(data, np.array([0, 1024, 0]), np.array([1024, 2048, 1023]))
    assert len(set(hashes.tolist())) == 3
    common = [f"word{k}" for k in range(30)]
    texts = [" ".join([*common[:17], word, *common[17:], *common[:10]]) for word in (a, b)]
    rows = remove_repeated_windows(as_documents(spark, texts), 35).collect()
    assert {r.n_removed for r in rows} == {0}
    alone = near_duplicate_groups(as_documents(spark, [a, b])).collect()
    assert all(r.kept for r in alone)
    lines = judge_documents(as_documents(spark, [f"{a}\n{b}\n{a}"])).collect()
    assert [r.n_dup_lines for r in lines] == [1]
