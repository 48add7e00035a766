"""License notices found by winnowed fingerprints and confirmed by banded alignment.

Of every few neighbouring word triples of a notice's wording the one with the
lowest hash is a fingerprint. An inverted index of them is looked up for all
triples of a text; where enough fingerprints agree on a place, the wording is
aligned with the words there, allowing changed, missing and added words. Long
wordings are aligned part by part, and the parts found are chained.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.license_texts import NOTICES
from farebox.llm.texts import LOWER, SpanHash, slices, text_bytes, whole_windows, word_hashes, words

GRAM, WINDOW = 3, 4
WIDEST_BAND = 16
# Wordings of twice as many words or more are cut into parts of about this size.
PART = 40
SLICE_BYTES = 4 << 20
ALIGNED_AT_ONCE = 4096
# All ASCII characters but letters and digits lie between words.
PARTING = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
ONE_MATCH = 1 << 40
# A line that names its license by identifiers, which may be any.
_ID = rb"\(*[A-Za-z0-9]+(?:[.+-]+[A-Za-z0-9]+)*\+?\)*"
IDENTIFIER = re.compile(rb"SPDX-License-Identifier:[ \t]*(" + _ID + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + _ID + rb")*)", re.I)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and hash of every word whatever its case, and each text's first word."""
    starts, ends, firsts = words(data, offsets, PARTING)
    return starts, ends, word_hashes(LOWER[data], starts, ends), firsts


def fingerprints(grams: np.ndarray) -> np.ndarray:
    """Places of the lowest hash of every ``WINDOW`` neighbours."""
    size = min(WINDOW, len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, size)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class Notices:
    """The wordings in parts of word hashes, and the inverted index of their fingerprints.

    Longer wordings are cut into parts that are looked for and aligned each on
    its own, so words added between or within some do not shift the others.
    """

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.parts, self.notice, keys, of, at = [], [], [], [], []
        for k, (_, text) in enumerate(notices):
            data, offsets = text_bytes(pa.array([text]))
            hashes = hashed_words(data, offsets)[2]
            for part in np.array_split(hashes, max(1, len(hashes) // PART)):
                grams = SpanHash(part).windows(GRAM)
                places = fingerprints(grams)
                keys.append(grams[places])
                of.append(np.full(len(places), len(self.parts)))
                at.append(places)
                self.parts.append(part)
                self.notice.append(k)
        keys, of, at = map(np.concatenate, (keys, of, at))
        order = np.argsort(keys, kind="stable")
        self.keys, self.of, self.at = keys[order], of[order], at[order]
        self.needed = np.maximum(1, np.bincount(self.of) // 8)
        self.notice = np.array(self.notice)
        self.size = np.array([len(part) for part in self.parts])
        # By how many words an aligned word may be off: a quarter of the part, up to a limit.
        self.band = np.minimum(WIDEST_BAND, self.size // 4)
        self.whole = np.bincount(self.notice, self.size).astype(np.int64)
        self.alone = np.bincount(self.notice)[self.notice] == 1

    def candidates(self, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Columns of part, text and word at which it may start: an eighth of its fingerprints agree within the band."""
        places = whole_windows(firsts, GRAM)
        grams = SpanHash(hashes).windows(GRAM)[places]
        low, high = np.searchsorted(self.keys, grams), np.searchsorted(self.keys, grams, "right")
        found = np.flatnonzero(high > low)
        times = (high - low)[found]
        entry = np.repeat(low[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        start, part = np.repeat(places[found], times) - self.at[entry], self.of[entry]
        text = np.searchsorted(firsts, np.repeat(places[found], times), "right") - 1
        # Places of different texts and parts lie too far apart to count together.
        far = int(self.size.max()) + 2 * WIDEST_BAND + 1
        keys = start + far + text * far + part * (len(hashes) + (len(firsts) + 2) * far)
        order = np.argsort(keys, kind="stable")
        keys, part = keys[order], part[order]
        votes = np.searchsorted(keys, keys + self.band[part], "right") - np.searchsorted(keys, keys - self.band[part])
        new = np.diff(keys, prepend=-1) != 0
        chosen = new & (votes >= self.needed[part])
        return np.stack([part[chosen], text[order][chosen], start[order][chosen]])

    def finds(self, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Columns of part, text, first and last word and number of matches, for all candidates."""
        found = self.candidates(hashes, firsts)
        found = found[:, np.argsort(self.size[found[0]], kind="stable")]
        out = [np.zeros((5, 0), np.int64)]
        for k in range(0, found.shape[1], ALIGNED_AT_ONCE):
            part, text, start = found[:, k : k + ALIGNED_AT_ONCE]
            wordings = np.zeros((len(part), self.size[part[-1]]), hashes.dtype)
            for one in np.unique(part):
                wordings[part == one, : self.size[one]] = self.parts[one]
            n, first, last = align(wordings, self.size[part], hashes, start, firsts[text], firsts[text + 1], self.band[part])
            out.append(np.stack([part, text, first, last, n]))
        return np.unique(np.concatenate(out, axis=1), axis=1)


def align(wordings: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray, bands: np.ndarray):
    """Most words of each wording found in order near its start, within words ``low`` to ``high``; first and last of them.

    A cell holds the number of matches so far and, below it, the first word
    matched, so that of equally good alignments the shorter one wins.
    """
    widest = int(bands.max())
    off = np.arange(-widest, widest + 1)
    around, within = starts[:, None] + off, np.abs(off) <= bands[:, None]
    best = np.zeros((len(starts), 2 * widest + 2), np.int64)  # the last column stays empty
    most, last = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    rows = np.arange(len(starts))
    for i in range(wordings.shape[1]):
        j = around + i
        same = within & (j >= low[:, None]) & (j < high[:, None]) & (i < sizes)[:, None]
        same &= hashes[np.clip(j, 0, len(hashes) - 1)] == wordings[:, i, None]
        before = best[:, :-1]
        matched = np.where(same, np.where(before == 0, j, before) + ONE_MATCH, 0)
        top = matched.argmax(axis=1)
        value = matched[rows, top]
        better = value // ONE_MATCH > most // ONE_MATCH
        most, last = np.where(better, value, most), np.where(better, j[rows, top], last)
        best[:, :-1] = np.maximum.accumulate(np.maximum(matched, np.maximum(before, best[:, 1:])), axis=1)
    return most // ONE_MATCH, most % ONE_MATCH, last


def chains(finds: np.ndarray, notices: Notices, least: float) -> list[tuple]:
    """``(text, first, last, matches, coverage, notice)`` of parts that follow each other as in their wording.

    ``finds`` are those of :meth:`Notices.finds`. Up to as many words as the
    wording has may lie between two parts; parts may be missing.
    """
    part, text, first, last, n = finds
    notice = notices.notice[part]
    out, ends, of = [], {}, None
    for k in np.lexsort((part, last, first, notice, text)).tolist():
        if of != (text[k], notice[k]):
            of, ends = (text[k], notice[k]), {}  # by part, the latest find with its chain's matches and first word
        whole = int(notices.whole[notice[k]])
        a, b, here = int(first[k]), int(last[k]), int(part[k])
        before = [(matches, start) for p, (matches, start, x, y) in ends.items() if p < here and x < a and y < b and a - y <= whole]
        matches, start = max(before, default=(0, a))
        matches += int(n[k])
        if here not in ends or ends[here][3] < a or ends[here][0] < matches:  # of overlapping finds the better one
            ends[here] = (matches, start, a, b)
        if matches >= least * whole:
            found = min(matches, whole)
            out.append((int(text[k]), start, b, found, found / whole, int(notice[k])))
    return out


def apart(found: list[tuple]) -> list[tuple]:
    """Of overlapping finds ``(text, first, last, matches, coverage, notice)`` those with most matches."""
    kept: list[tuple[int, int, int]] = []
    out = []
    for find in sorted(found, key=lambda f: (-f[3], -f[4], f)):
        text, first, last = find[:3]
        at = bisect_left(kept, (text, first, last))
        after = at < len(kept) and kept[at][0] == text and kept[at][1] <= last
        before = at > 0 and kept[at - 1][0] == text and kept[at - 1][2] >= first
        if not after and not before:
            kept.insert(at, (text, first, last))
            out.append(find)
    return sorted(out)


def find_notices(texts, notices: Notices, least: float) -> list[tuple]:
    """``(text, notice, coverage, start, stop)`` for all texts of a column, places in code points."""
    data, offsets = text_bytes(texts)
    starts, ends, hashes, firsts = hashed_words(data, offsets)
    found = []
    if len(hashes) >= GRAM:
        finds = notices.finds(hashes, firsts)
        part, n = finds[0], finds[4]
        # Of a longer wording every part counts of which half is found.
        good = n >= np.where(notices.alone[part], least, 0.5) * notices.size[part]
        found = chains(finds[:, good & ~notices.alone[part]], notices, least)
        part, text, first, last, n = finds[:, good & notices.alone[part]]
        columns = (text, first, last, n, n / notices.size[part], notices.notice[part])
        found += zip(*(c.tolist() for c in columns), strict=True)
    named = []
    for at in (m.start() for m in re.finditer(rb"SPDX-License-Identifier:", data, re.I)):
        text = int(np.searchsorted(offsets, at, "right")) - 1
        if match := IDENTIFIER.match(data, at, int(offsets[text + 1])):
            named.append((text, match[1].decode(), at, match.end()))
    if not found and not named:
        return []
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    place = lambda text, byte: int(points[byte] - points[offsets[text]])
    rows = [(t, notices.names[k], share, place(t, starts[a]), place(t, ends[b])) for t, a, b, _, share, k in apart(set(found))]
    return sorted(rows + [(t, name, 1.0, place(t, a), place(t, b)) for t, name, a, b in named], key=lambda row: (row[0], row[3]))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.85) -> DataFrame:
    """``doc_id, license, coverage, start, stop``: notices of which at least ``least`` of the words are found.

    ``notices`` are pairs of a name and a wording of three words or more.
    Places are in code points, ``stop`` exclusive. Of overlapping notices the
    one with most matching words is returned. Lines with an SPDX license
    identifier are found too, with the identifier as the name. Null and empty texts give no
    rows; repeated rows repeat theirs; other columns are ignored.
    """
    known = Notices(notices)

    def scan(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows = find_notices(part["text"], known, least)
                texts, names, shares, starts, stops = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(texts, pa.int64())).cast(pa.int64()),
                        pa.array(names, pa.string()),
                        pa.array(shares, pa.float64()),
                        pa.array(starts, pa.int64()),
                        pa.array(stops, pa.int64()),
                    ],
                    ["doc_id", "license", "coverage", "start", "stop"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, license string, coverage double, start bigint, stop bigint")
