"""Near-duplicate vectors by an inverted multi-index.

Two small codebooks, one for each half of the vectors, span a grid of cells.
A vector is stored in the cell of its nearest pair of centroids and searched
for in the cells around it, nearest first, until those left out lie too far
away to hold a near duplicate. Vectors found there are compared exactly.

Vectors of neighbouring cells are packed into blocks, and blocks are compared
pairwise as they are read from storage, so each vector is moved and stored a
fixed number of times however large the table is.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.storage import stored

STORED_TOGETHER = 4_000
BLOCK_COLUMNS = "cells array<int>, searched array<int>, cell binary, search binary, ids binary, copies binary, vectors binary"
BLOCK = pa.schema(
    [(x, pa.list_(pa.int32())) for x in ("cells", "searched")] + [(x, pa.binary()) for x in ("cell", "search", "ids", "copies", "vectors")]
)


def usable(vectors: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold ``size`` finite numbers, not all zero, and these numbers."""
    rows = np.flatnonzero(pc.equal(pc.list_value_length(vectors), size).fill_null(False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
    peak = np.abs(values).max(axis=1)
    fit = np.isfinite(peak) & (peak > 0)
    return rows[fit], values[fit]


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the points by k-means."""
    centroids = points[np.random.default_rng(3).permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        nearest = _squares(points, centroids).argmin(axis=1)
        for k in range(len(centroids)):
            if (own := points[nearest == k]).size:
                centroids[k] = own.mean(axis=0)
    return np.unique(centroids, axis=0)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def _margins(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """How far each point is from each centroid's cell: 0 for its own, else the distance to the border between both."""
    squares = _squares(points, centroids)
    own = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(_squares(centroids, centroids), 0))[own]
    return np.where(apart > 0, (squares - squares[np.arange(len(points)), own][:, None]) / (2 * np.where(apart > 0, apart, 1)), 0)


def visit(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Cells within ``reach`` of each vector as pairs of vector and cell, each vector's own cell first.

    Both halves' centroids are sorted by distance, and the grid of sorted
    sequences is walked from its corner: a cell is visited only after its
    neighbours nearer to the corner, and a walk ends where all next ones lie
    beyond the reach.
    """
    half = points.shape[1] // 2
    near = [_margins(p, b) for p, b in zip((points[:, :half], points[:, half:]), books, strict=True)]
    order = [n.argsort(axis=1, kind="stable") for n in near]
    near = [np.take_along_axis(n, o, axis=1) for n, o in zip(near, order, strict=True)]
    rows, cells = [], []
    left = np.arange(len(points))
    for i in range(len(books[0])):
        left = left[near[0][left, i] <= reach]
        row = left
        for j in range(len(books[1])):
            row = row[near[0][row, i] ** 2 + near[1][row, j] ** 2 <= reach**2]
            if not len(row):
                break
            rows.append(row)
            cells.append(order[0][row, i] * len(books[1]) + order[1][row, j])
    return (np.concatenate(rows), np.concatenate(cells)) if rows else (np.zeros(0, int), np.zeros(0, int))


def near_vector_groups(
    vectors: DataFrame, cosine: float = 0.95, most_rows: int = 10_000, centroids: int = 16
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: each vector's near duplicates.

    Two vectors are linked if their cosine is at least ``cosine``; ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` that links lead to, and only that vector is ``kept``. The
    codebooks are fitted on at most ``most_rows`` vectors, chosen by hash; all
    vectors are indexed and searched for, and every link is found. Vectors that
    are null, all zero, or hold a null or non-finite number link with nothing,
    and vectors of different length do not link; each length gets an index of
    its own. Equal vectors are compared once for all. One row per input row;
    other columns are ignored.
    """
    if dict(vectors.dtypes)["embedding"] != "array<float>":
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    vectors = vectors.select("vec_id", "embedding")
    length = F.size("embedding")
    lengths = [row[0] for row in vectors.filter(length > 0).select(length).distinct().collect()]
    empty = vectors.filter(F.coalesce(length, F.lit(0)) <= 0)
    alone = empty.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    groups = [_groups_of_length(vectors.filter(length == size), size, cosine, most_rows, centroids) for size in sorted(lengths)]
    return reduce(DataFrame.unionByName, groups, alone)


def _groups_of_length(vectors: DataFrame, size: int, cosine: float, most_rows: int, centroids: int) -> DataFrame:
    """The groups among vectors of one length."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_rows).toArrow()
    points = unit(usable(sample["embedding"].combine_chunks(), size)[1])
    books = (codebook(points[:, : size // 2], centroids), codebook(points[:, size // 2 :], centroids)) if len(points) else None
    if books is None:
        books = (np.zeros((1, size // 2)), np.zeros((1, size - size // 2)))
    # The distance of unit vectors with that cosine, and a little for rounding: no duplicate's cell lies beyond it.
    reach = np.sqrt(max(0, 2 - 2 * cosine)) + 1e-7

    key = F.xxhash64("embedding")
    classes = stored(vectors.groupBy(key.alias("key"), F.hash("embedding").alias("key2")).agg(
        F.min("vec_id").alias("vec_id"), F.count("vec_id").alias("copies"), F.first("embedding").alias("embedding")), "distinct_vectors")

    n_cells = len(books[0]) * len(books[1])
    number = np.float32 if dict(vectors.dtypes)["embedding"] == "array<float>" else np.float64

    def deal(batches):
        for batch in batches:
            rows, values = usable(batch["embedding"], size)
            row, cell = visit(unit(values), books, reach)
            search = np.zeros((len(rows), n_cells), bool)
            search[row, cell] = True
            own = cell[np.unique(row, return_index=True)[1]]
            kept = batch.select(["vec_id", "copies"]).take(pa.array(rows))
            search = pa.array([x.tobytes() for x in np.packbits(search, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), search, *kept.columns, pa.array([x.tobytes() for x in values], pa.binary())],
                ["cell", "search", "vec_id", "copies", "vector"],
            )

    def pack(batches):
        for batch in batches:
            step = -(-len(batch) // -(-len(batch) // STORED_TOGETHER)) if len(batch) else 1
            for k in range(0, len(batch), step):
                part = batch.slice(k, step)
                cells, search = part["cell"].to_numpy(), b"".join(part["search"].to_pylist())
                searched = np.bitwise_or.reduce(np.frombuffer(search, np.uint8).reshape(len(part), -1))
                block = {
                    "cells": np.unique(cells).tolist(),
                    "searched": np.flatnonzero(np.unpackbits(searched)).tolist(),
                    "cell": cells.tobytes(),
                    "search": search,
                    "ids": part["vec_id"].to_numpy().tobytes(),
                    "copies": part["copies"].to_numpy().tobytes(),
                    "vectors": b"".join(part["vector"].to_pylist()),
                }
                yield pa.RecordBatch.from_pylist([block], BLOCK)

    dealt = classes.filter("vec_id is not null").select("vec_id", "copies", "embedding")
    n_blocks = -(-dealt.count() // STORED_TOGETHER) or 1
    dealt = dealt.mapInArrow(deal, "cell int, search binary, vec_id bigint, copies bigint, vector binary")
    blocks = dealt.repartitionByRange(n_blocks, "cell", "vec_id").sortWithinPartitions("cell").mapInArrow(pack, BLOCK_COLUMNS)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "vector_blocks")

    # Single precision finds what may be near; its error is below this.
    slack = (size + 8) * 2.0**-23

    def compare(batches):
        for batch in batches:
            for k in range(len(batch)):
                yield compare_blocks(batch.slice(k, 1).to_pylist()[0])

    def compare_blocks(pair: dict) -> pa.RecordBatch:
        ids, copies, other_ids, other_copies = (np.frombuffer(pair[x], np.int64) for x in ("ids", "copies", "other_ids", "other_copies"))
        points, others = (unit(np.frombuffer(pair[x], number).reshape(-1, size)) for x in ("vectors", "other_vectors"))
        rough, rough_others = points.astype(np.float32), others.astype(np.float32)
        cells = np.frombuffer(pair["cell"], np.int32)
        search = np.unpackbits(np.frombuffer(pair["search"], np.uint8).reshape(len(ids), -1), axis=1).astype(bool)
        out = [(ids[:0], ids[:0], ids[:0])]
        for cell in np.unique(cells):
            there, who = np.flatnonzero(cells == cell), np.flatnonzero(search[:, cell])
            there_rough = rough_others[there].T
            for k in range(0, len(who), 500):
                part = who[k : k + 500]
                maybe = rough[part] @ there_rough >= cosine - slack
                if not maybe.any():
                    continue
                part, held = part[maybe.any(axis=1)], there[maybe.any(axis=0)]
                near = (points[part] @ others[held].T >= cosine) & (ids[part][:, None] != other_ids[held])
                rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                near, part, held = near[np.ix_(rows, columns)], part[rows], held[columns]
                left, right = ids[part], other_ids[held]
                low, before = [left, right], None
                while len(rows) and before != (now := (int(low[0].sum()), int(low[1].sum()))):  # the smallest reachable here
                    before = now
                    low[0] = np.minimum(low[0], np.where(near, low[1], np.iinfo(np.int64).max).min(axis=1))
                    low[1] = np.minimum(low[1], np.where(near, low[0][:, None], np.iinfo(np.int64).max).min(axis=0))
                # Within one block each pair is met from both sides.
                back = np.zeros_like(right) if pair["same"] else copies[part] @ near
                out += [(left, near @ other_copies[held], low[0]), (right, back, low[1])]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["vec_id", "links", "low"])

    # Every two blocks meet once, read from storage: a shuffle would copy each block for every other.
    left = blocks.select("block", "searched", "search", "ids", "copies", "vectors")
    right = blocks.select(F.col("block").alias("other"), "cells", "cell", *[F.col(x).alias(f"other_{x}") for x in ("ids", "copies", "vectors")])
    pairs = left.join(right.hint("shuffle_replicate_nl"), (F.col("block") <= F.col("other")) & F.arrays_overlap("searched", "cells"))
    pairs = pairs.withColumn("same", F.col("block") == F.col("other")).drop("block", "other", "searched", "cells")
    found = pairs.mapInArrow(compare, "vec_id bigint, links bigint, low bigint")
    found = stored(found, "vector_links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    valid = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    named = (
        classes.select("key", "key2", "vec_id", "copies", F.coalesce(valid & (F.size("embedding") == size), F.lit(False)).alias("valid"))
        .join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("key", "key2", "valid", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    )
    return (
        vectors.select("vec_id", key.alias("key"), F.hash("embedding").alias("key2"))
        .join(named, ["key", "key2"], "left")
        .select("vec_id", F.when(F.col("valid"), F.col("links")).otherwise(0).alias("n_links"), F.when(F.col("valid"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
