"""Near duplicates by an inverted join of MinHash signatures, confirmed on whole shingle sets.

Each text is posted under the values of its signature's coordinates. Two texts
alike enough agree in at least ``MATCHES`` coordinates, so they meet under one
of the ``COORDINATES - MATCHES + 1`` rarest values of each; the frequent values
are skipped. Under a value, agreeing coordinates are counted, and pairs above
the threshold tie texts into candidate groups, inside which shingle sets are
compared in full. Copies and groups are searched outwards from one member at a
time against those not yet reached, never pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import answers, count_blocks, cuts, hashes_by_range
from farebox.llm.components import components
from farebox.llm.storage import stored
from farebox.llm.texts import LOWER, SpanHash, mixed, slices, string_hashes, text_bytes, whole_windows, words

COORDINATES = 64
MATCHES = 32  # of 64; texts with a similarity of 0.75 agree in fewer with a chance of 5 in a million
FACTORS, SHIFTS = np.random.default_rng(64).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)
DOCS_PER_BLOCK = 4_000
COMPARED_TOGETHER = 20_000


def shingles(column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingle hashes, text by text, and where each text's begin (one more entry than texts)."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, firsts = words(data, offsets)
    hashes = SpanHash(string_hashes(data, starts, ends))
    count = np.diff(firsts)
    short = np.flatnonzero((count > 0) & (count < size))
    begin = np.concatenate([whole_windows(firsts, size), firsts[short]])
    end = np.concatenate([begin[: len(begin) - len(short)] + size, firsts[short + 1]])
    doc = np.searchsorted(firsts, begin, "right") - 1
    value = hashes(begin, end)
    _, first = np.unique(mixed(value + mixed(doc.astype(np.uint64))), return_index=True)
    first = first[np.argsort(doc[first], kind="stable")]
    return value[first], np.searchsorted(doc[first], np.arange(len(offsets)))


def _features(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    values, limits = shingles(part["text"], size)
    counts = np.diff(limits)
    full = np.flatnonzero(counts)
    lowest = np.zeros((len(part), COORDINATES), "<u4")
    content = np.zeros((2, len(part)), np.uint64)
    if len(full):
        at = limits[full]
        for k in range(COORDINATES):
            lowest[full, k] = np.minimum.reduceat((values ^ SHIFTS[k]) * FACTORS[k], at) >> np.uint64(32)
        content[0, full] = np.add.reduceat(mixed(values ^ SHIFTS[0]), at)
        content[1, full] = np.add.reduceat(mixed(values ^ SHIFTS[1]), at)
    columns = {
        "doc_id": part["doc_id"],
        "n_shingles": pa.array(counts, pa.int64()),
        "set_a": pa.array(content[0].view(np.int64)),
        "set_b": pa.array(content[1].view(np.int64)),
        "signature": pa.array([row.tobytes() for row in lowest], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), "<u4").reshape(-1, COORDINATES)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """One number per coordinate and value."""
    return mixed(signatures.astype(np.uint64) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def _reach(n: int, linked) -> list[tuple[int, int]]:
    """Links that join ``n`` members as all their links would; ``linked(x, others)`` tells which others x links to."""
    found, left = [], np.arange(n)
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        root = waiting[0]
        while waiting and len(left):
            near = linked(waiting.pop(), left)
            found += [(root, int(k)) for k in left[near]]
            waiting += left[near].tolist()
            left = left[~near]
    return found


def _candidates(table: pa.Table) -> pa.Table:
    """Pairs that share a value and agree in enough coordinates, one per member reached."""
    key = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]])
    doc = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["docs"]])
    signature = np.concatenate([np.frombuffer(x.as_buffer(), "<u2").reshape(-1, COORDINATES) for x in table["signatures"]])
    order = np.argsort(key, kind="stable")
    limits = np.append(np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0])), len(order))
    size = np.diff(limits)
    two = limits[:-1][size == 2]
    a, b = order[two], order[two + 1]
    near = (signature[a] == signature[b]).sum(axis=1) >= MATCHES
    pairs = [np.stack([doc[a[near]], doc[b[near]]], axis=1)]
    for k in np.flatnonzero(size > 2):
        members = order[limits[k] : limits[k + 1]]
        links = _reach(len(members), lambda x, others, s=signature[members]: (s[others] == s[x]).sum(axis=1) >= MATCHES)
        if links:
            pairs.append(doc[members[np.array(links)]])
    pairs = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
    return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def candidate_links(sets: DataFrame) -> DataFrame:
    """``a, b`` links between the ``doc_id``s of distinct shingle sets that join all whose signatures agree enough."""
    total = sets.count()
    count = total // DOCS_PER_BLOCK + 1
    ranges = max(64, count)
    blocks = sets.select(F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block"), "doc_id", "signature")

    def send_values(table: pa.Table) -> pa.Table:
        return hashes_by_range(table["block"][0].as_py(), np.unique(_keys(_signatures(table["signature"]))), ranges)

    def post(table: pa.Table, counted: pa.Table) -> pa.Table:
        signatures = _signatures(table["signature"])
        keys = _keys(signatures)
        distinct, group, here = np.unique(keys, return_inverse=True, return_counts=True)
        group = group.reshape(keys.shape)
        times = answers(counted, len(distinct)).astype(np.int64)
        rare = np.argsort(times[group] * 2**32 + (keys >> np.uint64(33)).astype(np.int64), axis=1)[:, : COORDINATES - MATCHES + 1]
        chosen = np.take_along_axis(group, rare, axis=1)
        row, at = np.nonzero((times[chosen] > 1) | (here[chosen] > 1))
        key, doc = distinct[chosen[row, at]], table["doc_id"].to_numpy()[row]
        order = np.argsort(key, kind="stable")
        key, doc, short = key[order], doc[order], signatures[row[order]].astype("<u2")
        limits = cuts(key, ranges)
        full = np.flatnonzero(np.diff(limits))
        cut = lambda values: pa.array([values[limits[k] : limits[k + 1]].tobytes() for k in full], pa.binary())
        return pa.table({"range": pa.array(full, pa.int32()), "keys": cut(key), "docs": cut(doc), "signatures": cut(short)})

    counted = count_blocks(blocks.groupBy("block").applyInArrow(send_values, "range int, block int, hashes binary"))
    posts = (
        blocks.groupBy("block")
        .cogroup(counted.groupBy("block"))
        .applyInArrow(post, "range int, keys binary, docs binary, signatures binary")
    )
    return posts.groupBy("range").applyInArrow(_candidates, "a bigint, b bigint")


def _confirm(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links within each group of a task that join all members whose whole shingle sets are alike enough."""
    table = table.sort_by([("part", "ascending"), ("doc_id", "ascending")])
    docs, parts = table["doc_id"].to_numpy(), table["part"].to_numpy()
    pairs = [np.zeros((0, 2), np.int64)]
    limits = np.append(np.flatnonzero(np.concatenate([[True], np.diff(parts) != 0])), len(parts))
    for begin, end in zip(limits[:-1], limits[1:], strict=True):
        values, first = shingles(table["text"][begin:end], size)
        _, values = np.unique(values, return_inverse=True)
        count, marks = np.diff(first), np.zeros(int(values.max()) + 1 if len(values) else 1, bool)

        def linked(x, others, values=values, first=first, count=count, marks=marks):
            own = values[first[x] : first[x + 1]]
            marks[own] = True
            sizes = count[others]
            ends = np.cumsum(sizes)
            places = np.arange(int(ends[-1])) + np.repeat(first[others] - (ends - sizes), sizes)
            shared = np.add.reduceat(marks[values[places]], ends - sizes, dtype=np.int64)
            marks[own] = False
            return 100 * shared >= percent * (len(own) + sizes - shared)

        links = _reach(end - begin, linked)
        if links:
            pairs.append(docs[begin:end][np.array(links)])
    pairs = np.concatenate(pairs)
    return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the group of near duplicates each document belongs to.

    Texts are compared by their sets of ``size``-word shingles, A-Z lower-cased;
    two are linked if they share at least ``percent`` per cent of all shingles
    of both (75 or more). ``component_id`` is the smallest ``doc_id`` that links
    lead to, and only that document is ``kept``. A text with fewer words is one
    shingle; one without words, or null, is linked with nothing. One row per
    input row; rows with one ``doc_id`` count as one document.
    Candidate groups of over ``COMPARED_TOGETHER`` texts are compared in parts,
    every part with every other. Other columns are ignored.
    """

    def features(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield _features(part, size)

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary"
    described = stored(docs.select("doc_id", "text").mapInArrow(features, schema), "shingle_sets")
    sets = (
        described.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )
    sets = stored(sets, "distinct_sets")
    groups = components(candidate_links(sets.select("doc_id", "signature")))
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).cast("int").alias("parts"))
    members = members.join(parts, "component").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    part = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    members = members.select(F.col("node").alias("doc_id"), part.alias("part"))
    tasks = max(64, sets.count() // 1000)
    # Members grow with the corpus, so this join deals out both sides at every size.
    compared = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id").withColumn("task", F.pmod("part", F.lit(tasks)))
    links = compared.groupBy("task").applyInArrow(lambda table: _confirm(table, size, percent), "a bigint, b bigint")
    linked = components(links)
    named = (
        sets.select("set_a", "set_b", F.col("doc_id").alias("node"))
        .join(linked, "node", "left")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        described.drop("signature")
        .join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
