"""Removal of word sequences that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.blocks import answers, count_blocks, hashes_by_range, in_blocks
from farebox.llm.texts import SpanHash, covered, string_hashes, text_bytes, whole_windows, words


def _window_hashes(data, starts, ends, firsts, size):
    """Starts of all whole windows, and a rolling hash of the words in each."""
    at = whole_windows(firsts, size)
    return at, SpanHash(string_hashes(data, starts, ends)).windows(size)[at]


def _kept_text(data, starts, ends, firsts, keep) -> pa.Array:
    """Each text's kept words, joined by one space."""
    size = ends - starts + 1
    chosen = np.flatnonzero(keep)
    size = size[chosen]
    stop = np.cumsum(size)
    place = np.arange(int(stop[-1]) if len(stop) else 0) + np.repeat(starts[chosen] - (stop - size), size)
    joined = np.append(data, np.uint8(0x20))[place]
    joined[stop - 1] = 0x20
    length = np.concatenate([[0], stop])[np.searchsorted(chosen, firsts)]
    body = joined.tobytes()
    return pa.array([body[a : max(a, b - 1)] for a, b in zip(length[:-1], length[1:], strict=True)], pa.binary())


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Texts without the words of any ``window``-word sequence that starts at two or more places.

    Every window of every document gets a rolling (Rabin-Karp) hash of its
    words; the hashes are counted over the whole corpus, and the windows found
    more than once merge into the spans to remove. All places of a repeated
    sequence go, the first included. Words are runs of characters other than
    white space, compared as they are.

    Returns ``doc_id, n_words, n_removed, kept`` with one row per input row;
    ``kept`` is the remaining words joined by one space. A null text has no
    words; a document with fewer than ``window`` words loses none; two rows of
    one ``doc_id`` are two documents. Other columns are ignored.
    """
    blocks, ranges = in_blocks(docs)

    def send(table: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        _, hashes = _window_hashes(data, *words(data, offsets), window)
        return hashes_by_range(table["block"][0].as_py(), np.unique(hashes), ranges)

    def remove(table: pa.Table, counted: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        starts, ends, firsts = words(data, offsets)
        at, hashes = _window_hashes(data, starts, ends, firsts, window)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)]
        group = np.cumsum(new) - 1
        here = np.bincount(group) if len(group) else np.zeros(0, np.int64)
        repeated = (here > 1) | (answers(counted, len(here)) > 1)
        hit = at[order[repeated[group]]]
        gone = covered(hit, hit + window, len(starts))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[firsts])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(np.diff(firsts), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": _kept_text(data, starts, ends, firsts, ~gone).cast(pa.string()),
            }
        )

    counted = count_blocks(blocks.groupBy("block").applyInArrow(send, "range int, block int, hashes binary"))
    return (
        blocks.groupBy("block")
        .cogroup(counted.groupBy("block"))
        .applyInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    )
