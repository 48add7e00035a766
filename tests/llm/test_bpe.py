"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from farebox.llm.bpe import Vocabulary, encode_and_decode, merge_long
from tests.llm.conftest import as_documents


@pytest.fixture()
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_equals_the_library(spark, odd_texts, tokenizer_file):
    texts = [
        *odd_texts,
        "a<|endoftext|>b <|endoftext|> c",
        "x\x1cy  z\x85\xa0 q \r\n\t end  ",
        "日本語 ½ ٣a I'll we're it'S 12345 !!??%%%",
        "é" * 70 + " " * 300 + "a",
        "Internationalization " * 3 + "a" * 3000,
    ]
    library = Tokenizer.from_file(tokenizer_file)
    rows = encode_and_decode(as_documents(spark, texts), tokenizer_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_pieces_merge_alike(tokenizer_file):
    vocabulary, library = Vocabulary(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for word in ("a", "ab", "internationalization", "aaaaabaaab" * 9):
        assert merge_long(word.encode(), vocabulary) == library.encode(word, add_special_tokens=False).ids


def test_empty_table(spark, tokenizer_file):
    assert encode_and_decode(as_documents(spark, []), tokenizer_file).collect() == []
