"""Personal data found from anchors: one pass of an automaton, then local parsers.

An Aho-Corasick automaton finds at-signs, URL schemes, cue words and the first
signs of numbers in time proportional to the text. Only there does a small
parser look left and right for where an address or number begins and ends, and
whether it is valid.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
DIGITS = frozenset("0123456789")
ALNUM = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
LOCAL, LABEL = ALNUM | frozenset("._%+-"), ALNUM | {"-"}
URL_END = re.compile(r"[\s<>\"']|\Z")
PHONE = DIGITS | frozenset(" ().-")
# Words before a number or code that identifies a person's account or papers.
CUES = ("account", "acct", "iban", "passport", "ssn", "tax id", "customer id", "member id")
# Words and signs that may stand between a cue and its code.
FILLERS = frozenset(("number", "numbers", "num", "no", "nr", "id", "code", "is", "was", "the", "my", "your"))
BETWEEN = frozenset(" \t\n\r\xa0:#=.()")


def _run(text: str, at: int, allowed) -> int:
    """End of the stretch of allowed characters from ``at``."""
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _email(text: str, at: int, done: int):
    start = at
    while start > done and text[start - 1] in LOCAL:
        start -= 1
    end = dot = _run(text, at + 1, LABEL)
    if start == at or end == at + 1:
        return None
    while dot < len(text) and text[dot] == "." and (label := _run(text, dot + 1, LABEL)) > dot + 1:
        dot = label
    return (start, dot) if dot > end else None


def _ips(text: str, start: int):
    """Groups of four numbers of a dotted chain, left to right, and the chain's end."""
    found, parts, at = [], [], start
    while True:
        end = _run(text, at, DIGITS)
        parts.append((at, end))
        if len(parts) == 4:
            if all(len(p := text[a:b].lstrip("0")) <= 3 and int(p or 0) <= 255 for a, b in parts):
                found.append((parts[0][0], end))
            parts = []
        if not (end + 1 < len(text) and text[end] == "." and text[end + 1] in DIGITS):
            return found, end
        at = end + 1


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _card(text: str, start: int):
    """The whole chain of digits with single blanks or hyphens between; whether it is a card number."""
    end = start + 1
    while end < len(text):
        if text[end] in DIGITS:
            end += 1
        elif text[end] in " -" and end + 1 < len(text) and text[end + 1] in DIGITS:
            end += 2
        else:
            break
    digits = text[start:end].replace(" ", "").replace("-", "") if end - start <= 40 else ""
    return end, 16 <= len(digits) <= 19 and _luhn(digits)


def _phone(text: str, at: int):
    end = _run(text, at + 2, PHONE)
    while end > at and text[end - 1] not in DIGITS:
        end -= 1
    return end, end - at >= 4 and 8 <= sum(c in DIGITS for c in text[at:end]) <= 15


def _iban(code: str) -> bool:
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _spaced_iban(text: str, at: int) -> int:
    """End of the IBAN that starts at ``at``, single blanks or hyphens allowed between its groups; 0 if none does."""
    if not (text[at : at + 2].isalpha() and _run(text, at + 2, DIGITS) >= at + 4):
        return 0
    code, found = "", 0
    while (end := _run(text, at, ALNUM)) > at and len(code) + end - at <= 34:
        code += text[at:end]
        if _iban(code):
            found = end
        if text[end : end + 1] not in (" ", "-"):
            break
        at = end + 1
    return found


def _account(text: str, at: int):
    """A code of 6 to 34 letters and digits, three digits at least, shortly after its cue; an IBAN must check.

    Words such as "number" and "is" may stand between the cue and the code.
    """
    at = _run(text, at, BETWEEN)
    while (end := _run(text, at, ALNUM)) > at and text[at:end].lower() in FILLERS:
        at = _run(text, end, BETWEEN)
    if end := _spaced_iban(text, at):
        return at, end
    size = 0
    end = at
    for end in range(at, len(text) + 1):
        if end == len(text) or text[end] != "-" and text[end] not in ALNUM:
            break
        size += text[end] != "-"
        if size > 34:
            return None
    while end > at and text[end - 1] == "-":
        end -= 1
    code = text[at:end].replace("-", "")
    if not 6 <= len(code) <= 34 or sum(c in DIGITS for c in code) < 3:
        return None
    if len(code) >= 15 and code[:2].isalpha() and code[2:4].isdigit():
        if not _iban(code):
            return None
    return at, end


def anchors() -> ahocorasick.Automaton:
    """The automaton; each pattern's value is its kind and length."""
    automaton = ahocorasick.Automaton()
    patterns = {"@": "email", "://": "url"} | {cue: "account" for cue in CUES}
    for a in DIGITS:
        patterns["+" + a] = "phone"
        for b in DIGITS:
            patterns |= {a + b: "card", f"{a} {b}": "card", f"{a}-{b}": "card", f"{a}.{b}": "ip"}
    for pattern, kind in patterns.items():
        automaton.add_word(pattern, (kind, len(pattern)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all personal data, in order; kinds as numbered in ``KINDS``."""
    spans, done = [], dict.fromkeys(KINDS, 0)
    stop = sign = 0  # end of the last stretch without blanks that was searched for a URL, and its last @ or =
    lower = text.replace("\u0130", "I").lower()  # the dotted I alone would become two characters and move the rest
    for last, (kind, size) in automaton.iter(lower):
        at, found = last - size + 1, []
        if at < done[kind]:
            continue
        if kind == "email":
            found = [_email(text, at, done[kind])]
        elif kind == "card":
            done[kind], valid = _card(text, at)
            found = [(at, done[kind])] if valid else []
        elif kind == "phone":
            done[kind], valid = _phone(text, at)
            found = [(at, done[kind])] if valid else []
        elif kind == "ip":
            while at > done[kind] and text[at - 1] in DIGITS:
                at -= 1
            found, done[kind] = _ips(text, at)
        elif kind == "url":
            start = at
            while start > done[kind] and text[start - 1] in ALNUM:
                start -= 1
            if at + 3 > stop:
                stop = URL_END.search(text, at + 3).start()
                sign = max(text.rfind("@", at, stop), text.rfind("=", at, stop))
            found = [(start, stop)] if start < at and stop > at + 3 and sign > at else []
        elif not (at and text[at - 1].isalnum()):
            found = [_account(text, last + 1)]
        for span in filter(None, found):
            spans.append((KINDS.index(kind), *span))
            done[kind] = max(done[kind], span[1])
    return sorted(spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: where each whole text holds personal data.

    ``spans`` is an array of ``kind, start, stop`` in code points, ordered by
    kind as in ``KINDS``, then start; spans of one kind do not overlap. Cards
    pass the Luhn check; URLs count if they carry a user name or parameters;
    accounts are codes after a cue word. A null text has none. Every
    input row gives one row; other columns are ignored.
    """

    def find(batches):
        automaton = anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            spans = (find_spans(t or "", automaton) for t in batch["text"].to_pylist())
            rows = [[{"kind": KINDS[k], "start": a, "stop": b} for k, a, b in found] for found in spans]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind string, start bigint, stop bigint>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each span of personal data replaced by ``[KIND]``; null texts stay null."""

    def mask(texts):
        automaton = anchors()
        for column in texts:
            out = []
            for text in column:
                if text is None:
                    out.append(None)
                    continue
                parts, at = [], 0
                for start, end, kind in sorted((a, b, k) for k, a, b in find_spans(text, automaton)):
                    if start >= at:
                        parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]) if parts else text)
            yield type(column)(out, dtype=object)

    from collections.abc import Iterator

    import pandas as pd

    mask.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("text", F.pandas_udf(mask, "string")(F.col("text")))
