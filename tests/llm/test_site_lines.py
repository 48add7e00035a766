"""Measures against plain Python, and lines that most documents of a host share."""

from __future__ import annotations

import random
import re
from collections import Counter

from farebox.llm.site_lines import judge_documents
from tests.llm.conftest import as_documents


def brute_force(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def test_measures(spark, odd_texts):
    texts = [*odd_texts, "a b\na b\n\na  b\n \n \na b\r\n#*x| <é漢>\n", "\n\nlast\nlast", "a b c d e f g h i j " * 3]
    rows = judge_documents(as_documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == brute_force(texts[r.doc_id])
        assert r.kept == (not r.base_failed)


def test_shared_lines_deplete_documents(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdef", k=6)) for _ in range(n))
    menu = prose(25)
    texts = [f"{prose(40)}\n{menu.upper() if k % 2 else menu}" for k in range(60)] + [f"{prose(5)}\n{menu}"] + [prose(30)] * 100
    docs = as_documents(spark, texts).selectExpr("doc_id", "text", "null as source", "1 as line", "2 as row")
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert [k for k, r in rows.items() if not r.kept] == [60]
    assert rows[0].n_line_words == 25 and rows[100].n_line_words == 0
    assert judge_documents(docs.limit(0)).collect() == []


def test_limit_does_not_grow_with_the_host(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdef", k=6)) for _ in range(n))
    often, seldom = prose(30), prose(30)
    texts = [f"{prose(5)}\n{often}" for _ in range(11)] + [f"{prose(5)}\n{seldom}" for _ in range(10)] + [prose(30) for _ in range(600)]
    docs = as_documents(spark, texts).selectExpr("doc_id", "text", "'site' as source")
    assert sorted(r.doc_id for r in judge_documents(docs).collect() if not r.kept) == list(range(11))


def test_texts_lose_the_lines_their_host_repeats(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefé", k=6)) for _ in range(n))
    own = [f"{prose(30)}\n \n\n{prose(9)}" for _ in range(12)]
    texts = [(k % 11, f"Home  About\n{x}\r\nHOME about\nImprint 漢") for k, x in enumerate(own)]
    docs = as_documents(spark, [*texts, texts[3], (50, None), (51, "")]).selectExpr("doc_id", "text", "'site' as source")
    rows = judge_documents(docs).collect()
    expected = [*(x + "\r" for x in own), own[3] + "\r", None, ""]
    assert sorted(r.text or "" for r in rows) == sorted(x or "" for x in expected) and sum(r.text is None for r in rows) == 1
    assert [r.n_line_words for r in rows if r.text] == [6] * 13


def test_texts_are_measured_once(spark, capsys):
    """What is returned rests on stored measures; only the lines are cut by Python then."""
    judge_documents(as_documents(spark, ["one\ntwo", "three"])).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "MapInArrow" not in plan


def test_every_row_keeps_its_own_measures(spark):
    """Also rows that share an id or have none, and rows that come twice."""
    texts = [(None, "a b c"), (None, "a b c"), (None, "d"), (0, "d"), (0, "a b"), (0, None), (0, ""), (0, "a b")]
    rows = judge_documents(as_documents(spark, texts)).collect()
    found = sorted((r.doc_id is None, r.text is None, r.text or "", r.n_words, r.n_line_words) for r in rows)
    assert found == sorted((i is None, t is None, t or "", len((t or "").split()), 0) for i, t in texts)
