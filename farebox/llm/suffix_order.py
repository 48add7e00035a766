"""Deep-shallow sorting of text suffixes to a fixed depth.

A multikey sort orders suffixes by their first bytes only, which settles most
of them. Groups still tied there usually share long prefixes, where comparing
byte by byte is wasteful; a blind trie orders each of them. Its nodes hold only
the depth at which members part and the byte they have there. All tries grow
together, one level at a time.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each place."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))[at]


def _shared(text: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes from ``a`` and ``b`` on agree, up to ``depth``, given that ``known`` do."""
    out = np.full(len(a), depth)
    open_ = np.flatnonzero(known < depth)
    at = known[open_]
    while len(open_):
        differ = _words(text, a[open_] + at) ^ _words(text, b[open_] + at)
        parts = np.flatnonzero(differ)
        out[open_[parts]] = at[parts] + (differ[parts].view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
        more = np.flatnonzero((differ == 0) & (at + 8 < depth))
        open_, at = open_[more], at[more] + 8
    return np.minimum(out, depth)


def _changes(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` bytes.

    Returns indices into ``starts`` in that order, ties by index, and for each
    whether its ``depth`` bytes equal those of the one before. Every suffix
    must have ``depth`` bytes.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    text = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    keys = []
    for at in range(0, min(SHALLOW, depth), 8):
        word = _words(text, starts + at).byteswap()
        keys.append(word >> np.uint64(8 * (8 - min(8, depth - at))))
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new |= _changes(key[order])
    same = np.zeros(len(order), bool)
    group = np.cumsum(new) - 1
    place = np.flatnonzero(np.bincount(group)[group] > 1)
    group = group[place]
    known = np.full(len(place), min(SHALLOW, depth))
    while len(place):
        first = np.flatnonzero(_changes(group))
        size = np.diff(np.append(first, len(group)))
        member = starts[order[place]]
        part = np.repeat(np.minimum.reduceat(_shared(text, np.repeat(member[first], size), member, known, depth), first), size)
        equal = part >= depth
        inner = np.ones(len(place), bool)
        inner[first] = False
        same[place[equal & inner]] = True
        open_ = np.flatnonzero(~equal)
        if not len(open_):
            break
        place, part = place[open_], part[open_]
        key = np.repeat(np.arange(len(first)), size)[open_] * 256 + text[member[open_] + part]
        turn = np.argsort(key, kind="stable")
        order[place] = order[place[turn]]
        group = np.cumsum(_changes(key[turn])) - 1
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        place, group, known = place[tied], group[tied], part[tied] + 1
    return order, same
