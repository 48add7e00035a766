"""Byte-level BPE by segment trees over the ranks of neighbouring pairs.

Every piece of a text (a word with its leading space, a number, a run of signs)
starts as single bytes. A segment tree over the pairs' merge ranks has the
leftmost pair of lowest rank at its root; merging it changes three leaves,
which reach the root in a logarithmic number of steps. Short pieces, nearly all
of them, are merged thousands at a time, one array row per piece and tree.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from farebox.llm.texts import slices

# How byte-level BPE cuts a text before merging; part of the vocabulary's definition.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
NONE = np.int64(2**62)
WIDEST = 64
MOST_KNOWN = 400_000


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Token ids, their bytes and the ranked merges of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, k in ids.items():
            self.tokens[k] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, k in self.special.items():
            self.tokens[k] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids, ``NONE`` where a pair never merges."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NONE)


def merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge each row of token ids (-1: none) until no pair is left; merged-away places become -1.

    The number of columns is a power of two.
    """
    rows, width = ids.shape
    ids = np.concatenate([ids, np.full((rows, 1), -1)], axis=1)  # a last column for "no neighbour"
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
    before = np.tile(np.maximum(np.arange(-1, width), 0), (rows, 1))

    def leaf(row, at):
        rank = vocabulary.rank(ids[row, at], ids[row, after[row, at]])
        return np.where(rank < NONE, rank * width + at, NONE)

    every = np.repeat(np.arange(rows), width)
    tree = [leaf(every, np.tile(np.arange(width), rows)).reshape(rows, width)]
    while tree[-1].shape[1] > 1:
        tree.append(np.minimum(tree[-1][:, ::2], tree[-1][:, 1::2]))
    row = np.arange(rows)
    while True:
        root = tree[-1][row, 0]
        row, root = row[root < NONE], root[root < NONE]
        if not len(row):
            return ids[:, :width]
        left = root % width
        right = after[row, left]
        behind = after[row, right]
        ids[row, left] = vocabulary.merged[root // width]
        ids[row, right] = -1
        after[row, left] = behind
        before[row, behind] = left
        changed, three = np.concatenate([right, left, before[row, left]]), np.tile(row, 3)
        tree[0][three, changed] = leaf(three, changed)
        for level in range(1, len(tree)):
            changed = changed >> 1
            tree[level][three, changed] = np.minimum(tree[level - 1][three, 2 * changed], tree[level - 1][three, 2 * changed + 1])


def merge_long(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """The token ids of one long piece, by a tree in plain lists."""
    ranks, merged, none = vocabulary.rank_of_pair, vocabulary.merged, len(vocabulary.pairs)
    ids = [*vocabulary.of_byte[np.frombuffer(piece, np.uint8)].tolist(), -1]
    n = len(piece)
    after, before = [*range(1, n + 1), n], [0, *range(n)]
    size = 1 << (n - 1).bit_length()
    rank = lambda at: (ranks.get((ids[at] << 32) | ids[after[at]], none), at) if after[at] < n else (none, at)
    tree = [(none, n)] * size + [rank(k) for k in range(n)] + [(none, n)] * (size - n)
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    while tree[1][0] < none:
        first, left = tree[1]
        right = after[left]
        ids[left], ids[right] = int(merged[first]), -1
        after[left] = after[right]
        before[after[right]] = left
        for at, value in ((right, (none, right)), (left, None), (before[left], None)):
            k = size + at
            tree[k] = value or rank(at)
            while k > 1:
                k >>= 1
                tree[k] = min(tree[2 * k], tree[2 * k + 1])
    return [k for k in ids if k >= 0]


class Known(dict):
    """Numbers for pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes texts; a piece seen before is looked up, not merged again."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(PIECES).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        self.known = Known()
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self._learn([[k] for k in self.vocabulary.special.values()])
        for token in self.vocabulary.special:
            self.known[token]

    def _learn(self, ids: list) -> None:
        self.ids = np.concatenate([self.ids, *(np.asarray(x, np.int32) for x in ids)])
        self.sizes = np.concatenate([self.sizes, [len(x) for x in ids]]).astype(np.int64)

    def _merge(self, pieces: list[bytes]) -> None:
        size = np.array([len(p) for p in pieces])
        out = [None] * len(pieces)
        width = 2
        while width <= WIDEST:
            chosen = np.flatnonzero((size <= width) & (size > (width // 2 if width > 2 else 0)))
            for k in range(0, len(chosen), 8192):
                part = chosen[k : k + 8192]
                joined = np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)
                filled = np.arange(width) < size[part, None]
                ids = np.full(filled.shape, -1)
                ids[filled] = self.vocabulary.of_byte[joined]
                ids = merge_rows(ids, self.vocabulary)
                ends = np.cumsum((ids >= 0).sum(axis=1))
                for i, tokens in zip(part, np.split(ids[ids >= 0], ends[:-1]), strict=True):
                    out[i] = tokens
            width *= 2
        for i in np.flatnonzero(size > WIDEST):
            out[i] = merge_long(pieces[i], self.vocabulary)
        self._learn(out)

    def _pieces(self, text: str) -> list[str]:
        if not self.cut:
            return self.find(text)
        parts = self.cut.split(text)
        if len(parts) == 1:
            return self.find(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else self.find(part))]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and how many each text has."""
        if len(self.known) > MOST_KNOWN:
            self.forget()
        before = len(self.known)
        number = self.known.__getitem__
        numbers = [np.array([number(p) for p in self._pieces(text)], np.int64) for text in texts]
        new = list(self.known)[before:] if len(self.known) > before else []
        if new:
            self._merge([p.encode() for p in new])
        starts = np.cumsum(self.sizes) - self.sizes
        joined = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        counts = np.array([int(self.sizes[n].sum()) for n in numbers], np.int64)
        return spans(self.ids, starts[joined], self.sizes[joined]), counts


def spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Many stretches of an array, joined."""
    ends = np.cumsum(sizes)
    return values[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


class Decoder:
    """Turns token ids back into text; bytes that form no character become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.sizes = np.array([len(t) for t in vocabulary.tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        data = spans(self.data, self.starts[ids], self.sizes[ids]).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: each whole text's token ids and the text these give back.

    ``tokenizer_file`` is a byte-level BPE vocabulary as ``tokenizers`` stores
    it; special tokens written out in a text count as those tokens. A null text
    is empty and has no ids. Repeated rows are encoded alike, other columns are
    ignored.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def encode(batches):
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, counts = encoder([t or "" for t in part["text"].to_pylist()])
                limits = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(limits, pa.array(ids, pa.int32())), pa.array(decoder(ids, counts), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")
