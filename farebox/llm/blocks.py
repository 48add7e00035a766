"""Documents in blocks of bounded size, and exchange of their hashes by value.

Operators that look for repeats across the whole corpus hash every position.
One row per hash would cost far more than the hash, so each block of documents
sends its distinct hashes packed, cut by value into ranges; one task per range
counts in how many blocks each hash occurs and sends the answer back. Blocks
and ranges both grow in number with the corpus, never in size, and a hash that
a third of all documents share is one entry per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 8 << 20
LEAST_RANGES = 64


def in_blocks(docs: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """``block, doc_id, text`` and columns to carry, dealt to blocks, and the number of value ranges to use."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(total / BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int")
    return docs.select(block.alias("block"), "doc_id", "text", *carry), max(LEAST_RANGES, total // RANGE_BYTES)


def in_order(table: pa.Table) -> pa.Table:
    """A block's rows in an order that every pass over it finds again."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def cuts(values: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal value ranges starts in sorted 64-bit values, and the end."""
    limits = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(values, limits), [len(values)]])


def packed(values: np.ndarray) -> bytes:
    """Sorted 64-bit values byte by byte, highest bytes last: those repeat and compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def hashes_by_range(block: int, values: np.ndarray, ranges: int) -> pa.Table:
    """Rows ``range, block, hashes`` of a block's sorted distinct hashes."""
    at = cuts(values, ranges)
    full = np.flatnonzero(np.diff(at))
    return pa.table(
        {
            "range": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), block), pa.int32()),
            "hashes": pa.array([packed(values[at[k] : at[k + 1]]) for k in full], pa.binary()),
        }
    )


def _blocks_with_each(table: pa.Table) -> pa.Table:
    parts = [unpacked(x.as_buffer()) for x in table["hashes"]]
    everything = np.concatenate(parts)
    everything.sort()
    first = np.flatnonzero(np.concatenate([[True], everything[1:] != everything[:-1]]))
    times = np.diff(np.append(first, len(everything)))
    repeated, times = everything[first[times > 1]], np.minimum(times[times > 1], 255).astype(np.uint8)
    answers = []
    for part in parts:
        at = np.searchsorted(part, repeated)
        found = part[np.minimum(at, len(part) - 1)] == repeated
        answer = np.ones(len(part), np.uint8)
        answer[at[found]] = times[found]
        answers.append(answer.tobytes())
    return pa.table({"range": table["range"], "block": table["block"], "times": pa.array(answers, pa.binary())})


def count_blocks(hashes: DataFrame) -> DataFrame:
    """For each packed hash of ``range, block, hashes``, in how many blocks it occurs (255: or more)."""
    return hashes.groupBy("range").applyInArrow(_blocks_with_each, "range int, block int, times binary")


def answers(table: pa.Table, n: int) -> np.ndarray:
    """The answers to a block's ``n`` sorted distinct hashes, from its rows of ``count_blocks``."""
    parts = [x.as_py() for x in table.sort_by("range")["times"]]
    out = np.frombuffer(b"".join(parts), np.uint8)
    if len(out) != n:
        raise RuntimeError(f"{len(out)} answers to {n} hashes: the documents changed between two reads")
    return out
