"""Personal data against regular expressions; all names and numbers are made up."""

from __future__ import annotations

import random
import re

from farebox.llm.personal_data import KINDS, anchors, find_personal_data, find_spans, mask_personal_data
from tests.llm.conftest import as_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_equals_patterns():
    rng, automaton = random.Random(9), anchors()
    texts = ["call +1 (555) 010-9999 or a.b@c.example.org", "4111 1111 1111 1111", "1.2.3.4.5.6.7.8", "a@b.c@d.e a@b@c.d", "+12", "+1+1234567890"]
    for alphabet in ("a@.-1 ", "0123456789. -+", "+1(). 2a", "é@a.1%", "41 -"):
        texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        got = [(KINDS[k], a, b) for k, a, b in find_spans(text, automaton) if KINDS[k] in PATTERNS]
        assert got == expected(text), text


def test_cues_and_links():
    text = "Account: 12-345-678, IBAN GB82WEST12345698765432, see https://x.example/?user=7 or http://x.example/"
    found = [(KINDS[k], text[a:b]) for k, a, b in find_spans(text, anchors())]
    assert found == [("url", "https://x.example/?user=7"), ("account", "12-345-678"), ("account", "GB82WEST12345698765432")]


def test_codes_after_other_words_and_in_groups():
    # All codes are made up for the test.
    cases = {
        "Account number: 12345678.": "12345678",
        "my Passport No. X1234567 is": "X1234567",
        "the account number is 12-345-678": "12-345-678",
        "IBAN GB82 WEST 1234 5698 7654 32 and 12 more": "GB82 WEST 1234 5698 7654 32",
        "İstanbul, IBAN: GB82WEST12345698765432": "GB82WEST12345698765432",
        "İ Account 12345678": "12345678",
        "IBAN GB83 WEST 1234 5698 7654 32": None,
        "account no one knows": None,
    }
    for text, code in cases.items():
        found = [text[a:b] for k, a, b in find_spans(text, anchors()) if KINDS[k] == "account"]
        assert found == ([code] if code else []), text


def test_rows_and_masks(spark, odd_texts):
    texts = [*odd_texts, "write to ann@site.example now"]
    docs = as_documents(spark, texts)
    rows = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert len(rows) == len(texts) and rows[0] == [] and [tuple(s) for s in rows[len(texts) - 1]] == [("email", 9, 25)]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == dict(enumerate([*odd_texts, "write to [EMAIL] now"]))
    assert find_personal_data(docs.limit(0)).collect() == []
