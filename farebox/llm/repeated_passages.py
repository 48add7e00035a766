"""Removal of long byte strings that occur earlier in a corpus, by suffix sorting.

Sorting the suffixes of a whole corpus would move a hundred bytes or more for
every byte of text. Instead, each ``length``-byte string is tied to its anchor,
the ``GRAM``-byte piece in it with the lowest hash. Equal strings have equal
anchors, so only strings whose anchor occurs twice go on, and they meet in the
task of that anchor, where deep-shallow sorting puts equal ones side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farebox.llm.blocks import answers, count_blocks, cuts, hashes_by_range, in_blocks, in_order
from farebox.llm.suffix_order import sort_suffixes
from farebox.llm.texts import BYTE_VALUES, SpanHash, covered, mixed, slices, text_bytes, whole_windows

GRAM = 32
SLICE_BYTES = 1 << 20
SORTED_AT_ONCE = 250_000
NO_ID = np.iinfo(np.int64).max
# Neighbouring strings as sent: where the first starts in its block, their number, the document, part of the route.
PLACE = np.dtype([("start", "u4"), ("number", "u4"), ("doc", "i8"), ("route", "u4")])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Neighbouring strings with one anchor: the first one's start, their number, the anchor's hash."""
    at = whole_windows(offsets, length)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = SpanHash(BYTE_VALUES[data]).windows(gram)
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = 1, length - gram + 1
    while width < reach:  # the lowest of ``reach`` neighbours, leftmost among equals
        step = min(width, reach - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    anchor = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    # Lowest hashes are low; mixed again they spread over all value ranges.
    return at[first], np.diff(np.append(first, len(at))), mixed(hashes[anchor[first]])


def _slices(table: pa.Table):
    """Where each slice of a block begins in the block's bytes, with its bytes and texts' starts."""
    at = 0
    for batch in table.combine_chunks().to_batches():
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(part["text"])
            yield at, data, offsets
            at += len(data)


def _block_runs(table: pa.Table, length: int, gram: int):
    parts = [(at, _runs(data, offsets, length, gram)) for at, data, offsets in _slices(table)]
    return tuple(np.concatenate(x) for x in zip(*((at + lo, n, anchor) for at, (lo, n, anchor) in parts), strict=True))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many spans, joined."""
    stops = np.cumsum(sizes)
    return data[np.arange(int(stops[-1]) if len(stops) else 0) + np.repeat(starts - (stops - sizes), sizes)]


def _as_runs(starts: np.ndarray) -> np.ndarray:
    """Rising places as pairs of first place and number."""
    first = np.flatnonzero(np.concatenate([[True], np.diff(starts) != 1])[: len(starts)])
    return np.stack([starts[first], np.diff(np.append(first, len(starts)))], axis=1)


def _repeats(table: pa.Table, length: int) -> pa.Table:
    """Of the strings met in one task, those that equal an earlier one: ``block`` and where they start."""
    texts = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["text"]]
    places = [np.frombuffer(x.as_buffer(), PLACE) for x in table["places"]]
    block = np.repeat(table["block"].to_numpy(), [len(p) for p in places])
    text, places = np.concatenate(texts), np.concatenate(places)
    start, number, doc, route = (places[name].astype(np.int64) for name in PLACE.names)
    size = number + length - 1
    at = np.cumsum(size) - size
    order = np.argsort(route, kind="stable")
    bounds = np.concatenate([[True], np.diff(route[order]) != 0])
    group_end = np.append(np.flatnonzero(bounds)[1:], len(order))
    total = np.cumsum(number[order])
    found, begin = [], 0
    while begin < len(order):
        done = total[begin - 1] if begin else 0
        k = max(np.searchsorted(total[group_end - 1], done + SORTED_AT_ONCE, "right") - 1, np.searchsorted(group_end, begin, "right"))
        now = order[begin : group_end[k]]
        begin = int(group_end[k])
        now = now[np.lexsort((start[now], doc[now]))]  # by document, then place: ties in suffix order keep it
        stops = np.cumsum(number[now])
        inner = np.arange(int(stops[-1])) - np.repeat(stops - number[now], number[now])
        owner = np.repeat(now, number[now])
        ranked, same = sort_suffixes(_gather(text, at[now], size[now]), inner + np.repeat(np.cumsum(size[now]) - size[now], number[now]), length)
        if same.any():
            first = np.flatnonzero(~same)
            earliest = np.repeat(np.minimum.reduceat(ranked, first), np.diff(np.append(first, len(ranked))))
            later = ranked[ranked != earliest]
            found.append((block[owner[later]], start[owner[later]] + inner[later]))
    blocks, starts = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))
    order = np.lexsort((starts, blocks))
    blocks, starts = blocks[order], starts[order]
    each = np.unique(blocks)
    limits = np.append(np.searchsorted(blocks, each), len(blocks))
    runs = [_as_runs(starts[a:b]).tobytes() for a, b in zip(limits[:-1], limits[1:], strict=True)]
    copies = table.select(["block", "copies"]).rename_columns(["block", "runs"])
    return pa.concat_tables([pa.table({"block": pa.array(each, pa.int32()), "runs": pa.array(runs, pa.binary())}), copies])


def remove_repeated_passages(docs: DataFrame, length: int = 100, gram: int = GRAM, common: int = 200, carry: tuple[str, ...] = ()) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in
    the same one; strings may overlap, and are judged on the input. Strings do
    not cross documents. An anchor found in ``common`` blocks or more would
    bring too many strings into one task, so those strings are dealt out one by
    one by their own hash.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` with one row per
    input row; ``kept`` is the remaining bytes, which may begin or end inside a
    character. A null text is empty, a null ``doc_id`` comes after all others,
    and rows with one ``doc_id`` count as following each other in the order of
    their texts. Of the other columns, those named in ``carry`` follow unchanged.
    """
    blocks, ranges = in_blocks(docs, carry)
    gram = min(gram, length)

    def send_anchors(table: pa.Table) -> pa.Table:
        return hashes_by_range(table["block"][0].as_py(), np.unique(_block_runs(in_order(table), length, gram)[2]), ranges)

    def send_strings(table: pa.Table, counted: pa.Table) -> pa.Table:
        table = in_order(table)
        start, number, anchor = _block_runs(table, length, gram)
        distinct, group, here = np.unique(anchor, return_inverse=True, return_counts=True)
        times = answers(counted, len(distinct))
        chosen = np.flatnonzero(((here > 1) | (times > 1))[group])
        start, number, anchor, hot = start[chosen], number[chosen], anchor[chosen], times[group[chosen]] >= common
        each = np.where(hot, number, 1)
        step = np.arange(int(each.sum())) - np.repeat(np.cumsum(each) - each, each)
        start, number, anchor, hot = np.repeat(start, each) + step, np.repeat(np.where(hot, 1, number), each), np.repeat(anchor, each), np.repeat(hot, each)
        content = np.zeros(len(start), np.uint64)
        for at, data, _ in _slices(table):
            a, b = np.searchsorted(start, [at, at + len(data)])
            content[a:b] = SpanHash(BYTE_VALUES[data])(start[a:b] - at, start[a:b] - at + number[a:b] + length - 1)
        _, first, group = np.unique(content, return_index=True, return_inverse=True)
        route = np.where(hot, content, anchor)
        data, offsets = text_bytes(table["text"])
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        doc = ids[np.searchsorted(offsets, start, "right") - 1]
        copy = np.ones(len(start), bool)
        copy[first] = False
        out = {"range": [], "text": [], "places": [], "copies": []}
        order = np.argsort(route, kind="stable")
        limits = cuts(route[order], ranges)
        for k in np.flatnonzero(np.diff(limits)):
            members = order[limits[k] : limits[k + 1]]
            own, copies = members[~copy[members]], members[copy[members]]
            out["range"].append(k)
            out["text"].append(_gather(data, start[own], number[own] + length - 1).tobytes())
            places = np.empty(len(own), PLACE)
            places["start"], places["number"], places["doc"], places["route"] = start[own], number[own], doc[own], route[own] >> np.uint64(32)
            out["places"].append(places.tobytes())
            out["copies"].append(np.stack([start[copies], number[copies]], axis=1).tobytes())
        block = np.full(len(out["range"]), (table["block"][0].as_py() if len(table) else 0))
        return pa.table(
            {
                "range": pa.array(out["range"], pa.int32()),
                "block": pa.array(block, pa.int32()),
                **{name: pa.array(out[name], pa.binary()) for name in ("text", "places", "copies")},
            }
        )

    def find_repeats(table: pa.Table) -> pa.Table:
        return _repeats(table, length)

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        table = in_order(table)
        data, offsets = text_bytes(table["text"])
        runs = np.frombuffer(b"".join(x.as_py() for x in repeats["runs"]), np.int64).reshape(-1, 2)
        gone = covered(runs[:, 0], runs[:, 0] + runs[:, 1] + length - 1, len(data))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = offsets[offsets < len(data)]
        opens[inner] = gone[inner]
        count = lambda flags: pa.array(np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]), pa.int64())
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                "n_removed": count(gone),
                "n_spans": count(opens),
                "kept": pa.array(kept, pa.binary()),
                **{name: table[name] for name in carry},
            }
        )

    by_block = blocks.groupBy("block")
    counted = count_blocks(by_block.applyInArrow(send_anchors, "range int, block int, hashes binary"))
    strings = by_block.cogroup(counted.groupBy("block")).applyInArrow(
        send_strings, "range int, block int, text binary, places binary, copies binary"
    )
    repeats = strings.groupBy("range").applyInArrow(find_repeats, "block int, runs binary")
    schema = StructType.fromDDL("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    schema = StructType([*schema, *(docs.schema[name] for name in carry)])
    return by_block.cogroup(repeats.groupBy("block")).applyInArrow(remove, schema)
