"""K-d trees over letter counts, to find words that differ by few letters.

A word's vector counts each of its letters. One inserted or deleted letter
moves it by one, one replaced letter by two, so the words near another lie in
few boxes of a tree that splits them by single counts.
"""

from __future__ import annotations

import numpy as np

# A tree is a leaf's number, or (letter, limit, tree of counts up to the limit, tree of those above).
Tree = int | tuple


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of 256 letters occurs in each row (255: or more, which brings no vectors further apart)."""
    n, length = letters.shape
    counts = np.zeros((n, 256), np.uint8)
    rows = np.arange(n)
    for k in range(length):
        at = letters[:, k]
        counts[rows, at] += counts[rows, at] < 255
    return counts


def grow(counts: np.ndarray, most: int) -> Tree:
    """A tree whose leaves hold at most ``most`` of the vectors, or only equal ones."""
    leaves = 0

    def split(rows: np.ndarray) -> Tree:
        nonlocal leaves
        part = counts[rows]
        letter = int(part.var(axis=0).argmax()) if len(rows) > most else 0
        column = part[:, letter]
        if len(rows) <= most or column.min() == column.max():
            leaves += 1
            return leaves - 1
        limit = min(int(np.median(column)), int(column.max()) - 1)
        low = column <= limit
        return letter, limit, split(rows[low]), split(rows[~low])

    return split(np.arange(len(counts)))


def leaves_within(tree: Tree, counts: np.ndarray, distance: int) -> list[tuple[int, np.ndarray]]:
    """For each leaf, the vectors that lie within a distance (sum of differences) of its box."""
    found = []

    def visit(node: Tree, rows: np.ndarray, away: np.ndarray, box: dict) -> None:
        if not len(rows):
            return
        if isinstance(node, int):
            found.append((node, rows))
            return
        letter, limit, below, above = node
        count = counts[rows, letter].astype(np.int32)
        least, greatest = box.get(letter, (0, 255))
        outside = lambda low, high: np.maximum(low - count, 0) + np.maximum(count - high, 0)
        others = away - outside(least, greatest)
        for child, low, high in ((below, least, limit), (above, limit + 1, greatest)):
            then = others + outside(low, high)
            near = then <= distance
            visit(child, rows[near], then[near], box | {letter: (low, high)})

    visit(tree, np.arange(len(counts)), np.zeros(len(counts), np.int32), {})
    return found
