"""Packing of tokenized documents into sequences of fixed length.

This is the cutting-stock problem: how many sequences to fill with which
pattern of piece lengths. Column generation solves its linear program over the
histogram of lengths, which has one row per length class whatever the size of
the corpus; a knapsack prices the next pattern to add. The patterns, used a
whole number of times, are then handed to the pieces by their rank within
their class.
"""

from __future__ import annotations

import itertools
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.texts import slices

CLASSES = 256
RANKED_TOGETHER = 20_000
RENEWED_EVERY = 500


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: each text's token ids and ``end_id``, cut after every ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``tokenizer_file`` is a
    byte-level BPE vocabulary as ``tokenizers`` stores it. A null text is empty
    and gives one piece with ``end_id`` alone.
    """
    from farebox.llm.bpe import PIECES, byte_letters

    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    content = json.loads(vocabulary)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): k for t, k in content["model"]["vocab"].items() if t not in special}

    def encode(batches):
        import tiktoken
        from tokenizers import Tokenizer

        encoding = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        slower = None
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                rows = []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    try:
                        ids = encoding.encode_to_numpy(text or "", allowed_special="all")
                    except ValueError:  # its pattern gives up on about a million blanks in a row
                        slower = slower or Tokenizer.from_str(vocabulary)
                        ids = slower.encode(text, add_special_tokens=False).ids
                    ids = np.append(ids, end_id).astype("<u4")
                    rows += [(doc, k, min(capacity, len(ids) - k), len(ids), ids[k : k + capacity].tobytes()) for k in range(0, len(ids), capacity)]
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["doc_id", "start", "length", "doc_tokens", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )


def best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each class 1..n (of that size) so that the values add up to the most."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        gains = best[room - 1 :: -1][: len(values)] + values[:room]
        k = int(gains.argmax())
        best[room], taken[room] = (gains[k], k + 1) if gains[k] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(len(values)), capacity
    while room > 0:
        if taken[room]:
            pattern[taken[room] - 1] += 1
        room -= taken[room] or 1
    return pattern


def cutting_plan(counts: np.ndarray, gap: float = 0.001) -> list[tuple[np.ndarray, int]]:
    """Patterns of classes that fit into one sequence, and how many sequences use each.

    ``counts[k]`` pieces have size ``k + 1`` where a sequence holds
    ``len(counts)``. Every piece is placed. Columns are generated until the
    linear program needs at most ``gap`` more sequences than the fewest that
    any packing can do with; rounding adds at most one sequence per class.
    """
    capacity, present = len(counts), np.flatnonzero(counts)
    if not len(present):
        return []
    # Slightly uneven needs keep the program from turning in circles between equal plans.
    need = counts[present] + 1e-3 * np.random.default_rng(3).random(len(present))
    basis = np.diag(capacity // (present + 1)).astype(float)
    inverse, times = np.diag(1 / basis.diagonal()), need / basis.diagonal()
    for step in itertools.count(1):
        if step % RENEWED_EVERY == 0:
            # A Newton step takes out the rounding errors gathered so far. It does without numpy's
            # linear algebra library, whose threads can block in a process that has started Spark.
            inverse = 2 * inverse - np.einsum("ij,jk->ik", inverse, np.einsum("ij,jk->ik", basis, inverse))
            times = (inverse * need).sum(axis=1)
        values = np.full(capacity, -1.0)
        values[present] = inverse.sum(axis=0)
        pattern = best_pattern(values, capacity)[present]
        # No pattern is worth more, so no plan needs fewer sequences than this one divided by that worth.
        if (pattern * values[present]).sum() <= 1 + gap:
            break
        change = (inverse * pattern).sum(axis=1)
        ratio = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        basis[:, leaving] = pattern
        times = times - ratio[leaving] * change
        times[leaving] = ratio[leaving]
        row = inverse[leaving] / change[leaving]
        inverse = inverse - change[:, None] * row
        inverse[leaving] = row
    times = np.floor(np.maximum(times, 0) + 1e-2).astype(int)
    plan, left = [], counts[present].astype(int).copy()
    for pattern, n in zip(basis.T.round().astype(int), times, strict=True):
        n = min([n, *(left[pattern > 0] // pattern[pattern > 0])])
        if n > 0:
            plan.append((pattern, int(n)))
            left -= n * pattern
    while left.any():  # what rounding left over, largest first
        pattern, room = np.zeros_like(left), capacity
        for k in range(len(present) - 1, -1, -1):
            pattern[k] = min(left[k], room // (present[k] + 1))
            room -= pattern[k] * (present[k] + 1)
        n = int(min(left[pattern > 0] // pattern[pattern > 0]))
        plan.append((pattern, n))
        left -= n * pattern
    out = []
    for pattern, n in plan:
        full = np.zeros(capacity, int)
        full[present] = pattern
        out.append((full, n))
    return out


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: where each piece lies.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``capacity``)
    and is read several times, so store it first. Pieces of one sequence follow
    each other without a gap from offset 0. Lengths are planned in 256 classes,
    which leaves a few tokens of padding per piece. Repeated rows are placed
    one by one.
    """
    spark, unit = pieces.sparkSession, -(-capacity // CLASSES)
    sized = F.ceil(F.col("length") / unit).cast("int")
    total = pieces.count()
    parts = max(64, total // RANKED_TOGETHER)
    pieces = pieces.withColumns({"_size": sized, "_part": F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts))})
    sizes = pieces.groupBy("_size", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    counts = np.zeros(-(-capacity // unit), np.int64)
    for row in pieces.groupBy("_size").count().collect():  # one row per length class
        counts[row["_size"] - 1] = row["count"]
    slots, sequence, taken = [], 0, np.zeros(len(counts), np.int64)
    for pattern, n in cutting_plan(counts):
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            slots.append((int(k) + 1, int(taken[k]), int(taken[k]) + n * each, each, sequence))
            taken[k] += n * each
        sequence += n
    plan = spark.createDataFrame(slots, "_size int, _from bigint, _to bigint, _each bigint, _first bigint")
    rank = F.row_number().over(Window.partitionBy("_size", "_part").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("_rank", rank).join(sizes, ["_size", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_n", "_before", "_part")
    placed = ranked.join(  # at most CLASSES patterns of at most CLASSES classes each
        F.broadcast(plan.withColumnRenamed("_size", "_of")),
        (F.col("_size") == F.col("_of")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    )
    placed = placed.withColumn("sequence_id", (F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(within), F.lit(0))
    return placed.withColumn("offset", offset).drop("_size", "_of", "_rank", "_from", "_to", "_each", "_first")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document and where it lies: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are the piece's token ids as ``token_pieces`` gives them. A
    sequence is its pieces' ids in the order of ``offset``.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity).withColumn("piece", F.monotonically_increasing_id())
    pieces = stored(pieces, "token_pieces", "zstd")
    # Pieces are placed without their ids, which are moved once, when all places are known.
    placed = assign_sequences(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("piece", "ids"), "piece").select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )
