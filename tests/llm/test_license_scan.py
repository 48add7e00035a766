"""License notices in texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from farebox.llm.license_scan import scan_licenses
from farebox.llm.license_texts import NOTICES
from tests.llm.conftest import as_documents


def found(spark, texts):
    return sorted(tuple(r) for r in scan_licenses(as_documents(spark, texts)).collect())


def test_finds_notices_and_their_places(spark):
    texts = [None, "", "é y. Licensed under the Apache License, Version 2.0. z", "all rights are free", "All rights reserved. ALL RIGHTS RESERVED."]
    assert found(spark, texts) == [(2, "Apache-2.0", 1.0, 5, 51), (4, "reserved", 1.0, 0, 19), (4, "reserved", 1.0, 21, 40)]


def test_tells_alike_notices_apart(spark):
    texts = [f"Some words. {text} More words." for _, text in NOTICES]
    assert [(r[0], r[1], r[2]) for r in found(spark, texts)] == [(k, name, 1.0) for k, (name, _) in enumerate(NOTICES)]


def test_names_related_licenses_and_identifiers(spark):
    gnu = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public
        License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
    texts = {
        gnu.format("program", "Affero", 3): "AGPL-3.0",
        gnu.format("library", "Lesser", 2.1): "LGPL-2.1",
        gnu.format("program", "", 3): "GPL-3.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "é // SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;": "(MIT OR Apache-2.0)",
        "# SPDX-License-Identifier: GPL-2.0-or-later.": "GPL-2.0-or-later",
        "SPDX-License-Identifier:": None,
        "MIT": None,
    }
    assert [(r[0], r[1]) for r in found(spark, list(texts))] == [(k, name) for k, name in enumerate(texts.values()) if name]


def test_finds_edited_notices(spark):
    rng = random.Random(3)
    name, text = NOTICES[0]
    edited = text.split()
    for k in rng.sample(range(len(edited)), 6):
        edited[k] = rng.choice(["", "changed", edited[k] + " added"])
    prose = " ".join(rng.choices(["some", "words", "of", "the", "software"], k=30000))
    # Half of the wording is no notice.
    rows = found(spark, [f"{prose} {' '.join(edited)} {prose}", " ".join(text.split()[:80])])
    assert [r[:2] for r in rows] == [(0, name)] and 0.9 < rows[0][2] < 1
    assert abs(rows[0][3] - len(prose)) < 20


def test_finds_whole_licenses_with_added_words(spark):
    whole = [(name, text.split()) for name, text in NOTICES if len(text.split()) > 150]
    footer = "This footer stands on page {} here".split()
    texts = []
    for _, words in whole:
        texts.append(" ".join(words[: len(words) // 2] + ["inserted"] * 40 + words[len(words) // 2 :]))
        texts.append(" ".join(w for k in range(0, len(words), 400) for w in words[k : k + 400] + footer))
    rows = found(spark, texts)
    assert [r[:2] for r in rows] == [(k, whole[k // 2][0]) for k in range(len(texts))]
    for row in rows:
        assert row[2] > 0.87 and row[3] < 50 and row[4] > len(texts[row[0]]) - 400


def test_tells_copies_of_a_long_license_apart(spark):
    name, text = max(NOTICES, key=lambda notice: len(notice[1]))
    rows = found(spark, [f"{text} {text}\n{text}", text[: len(text) // 2]])
    assert [r[:3] for r in rows] == [(0, name, 1.0)] * 3
    assert all(a[4] <= b[3] for a, b in zip(rows, rows[1:], strict=False))


def test_agrees_with_a_plain_search_for_whole_notices(spark, odd_texts):
    rng = random.Random(4)
    short = [(n, t) for n, t in NOTICES if len(t) < 100]
    texts = [t if t is None else t + "\n" + " ".join(rng.choice(short)[1] + "." for _ in range(k % 4)) for k, t in enumerate(odd_texts)]
    expected = set()
    for doc, text in enumerate(texts):
        for name, notice in short:
            pattern = r"\b" + r"\W+".join(re.findall(r"\w+", notice)) + r"\b"
            expected |= {(doc, name, 1.0, m.start(), m.end()) for m in re.finditer(pattern, text or "", re.I)}
    assert set(found(spark, texts)) == expected


def test_empty_table(spark):
    assert found(spark, []) == []


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_rows_repeat_theirs(spark, copies):
    assert len(found(spark, [(7, "All rights reserved")] * copies)) == copies
