"""The stages of the corpus pipeline over documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import as_documents


def test_stages_take_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = prose(40)
    texts = [prose(60) + (" insultish" if k < 30 else "") for k in range(120)]
    texts += [texts[50], texts[51] + " more", prose(50) + passage, passage + prose(50), "write to ann@site.example " + prose(30), None]
    as_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k < 30)) for k in range(120)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
    rows = {r.doc_id: r for r in docs.collect()}
    assert sorted(rows) == [*range(30, 120), 122, 123, 124, 125]
    assert passage in rows[122].text and passage not in rows[123].text
    assert rows[124].text.startswith("write to [EMAIL] ")
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(rows)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, row in rows.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in packed if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4")
        assert ids.tolist() == [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
