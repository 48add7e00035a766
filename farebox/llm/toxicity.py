"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term. A factorization machine also
gives every term a short vector and adds the products of the vectors of all
pairs present, so it can learn that an insult next to the mention of a group
weighs more than both apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.texts import LOWER, slices, text_bytes, word_hashes, words

BUCKETS = 1 << 18
# Terms are runs of ASCII letters and of bytes outside ASCII; all else parts them.
PARTING = np.array([not (chr(b).isalpha() and b < 128 or b >= 128) for b in range(256)])


def document_terms(column) -> tuple[np.ndarray, np.ndarray]:
    """Every distinct pair of a text's position and the bucket of a term in it, in order."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, firsts = words(data, offsets, PARTING)
    bucket = (word_hashes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    pairs = np.unique(np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)) * BUCKETS + bucket)
    return pairs // BUCKETS, pairs % BUCKETS


class FactorizationMachine:
    """Weights of the chosen terms; ``column`` maps a bucket to its term, -1 if it has none."""

    def __init__(self, column, bias, weights, factors):
        self.column, self.bias, self.weights, self.factors = column, bias, weights, factors

    def scores(self, texts) -> np.ndarray:
        """Probability of the label 1 for each text."""
        doc, bucket = document_terms(texts)
        term = self.column[bucket]
        doc, term = doc[term >= 0], term[term >= 0]
        total = lambda values: np.bincount(doc, values, len(texts))
        out = self.bias + total(self.weights[term])
        for factor in self.factors.T:
            out += 0.5 * (total(factor[term]) ** 2 - total(factor[term] ** 2))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


class SparseRows:
    """Sums over distinct pairs of row and column, by row or by column."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int):
        def grouped(by, other, n):
            order = np.argsort(by, kind="stable")
            firsts = np.flatnonzero(np.diff(by[order], prepend=-1))
            return other[order], firsts, by[order][firsts], n

        self._by_row = grouped(rows, columns, n_rows)
        self._by_column = grouped(columns, rows, n_columns)

    @staticmethod
    def _sums(group, values: np.ndarray) -> np.ndarray:
        members, firsts, owners, n = group
        out = np.zeros((n, values.shape[1]))
        if len(members):
            out[owners] = np.add.reduceat(values[members], firsts, axis=0)
        return out

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """For each row, the sum of ``values`` of its columns."""
        return self._sums(self._by_row, values)

    def by_column(self, values: np.ndarray) -> np.ndarray:
        """For each column, the sum of ``values`` of its rows."""
        return self._sums(self._by_column, values)


def fit(doc: np.ndarray, bucket: np.ndarray, label: np.ndarray, rank: int = 4, steps: int = 400) -> FactorizationMachine:
    """Learn from distinct pairs of document and bucket, and one 0/1 label per document.

    Every bucket takes part that is present in at least five documents and
    whose presence goes with the label further than chance lets one expect.
    """
    n, share = max(1, len(label)), (label.sum() + 0.5) / (len(label) + 1)
    present, toxic = np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket, label[doc], BUCKETS)
    surprise = np.where(present >= 5, np.abs(toxic - present * share) / np.sqrt(present * share * (1 - share) + 1), 0)
    chosen = np.flatnonzero(surprise > 3)
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    known = column[bucket] >= 0
    x = SparseRows(doc[known], column[bucket][known], n, len(chosen))
    rng = np.random.default_rng(7)
    values = [np.array([np.log(share / (1 - share))]), np.zeros(len(chosen)), rng.normal(0, 0.05, (len(chosen), rank))]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1 if len(label) else 1):
        bias, weights, factors = values
        summed = x.by_row(np.column_stack([weights - 0.5 * (factors**2).sum(axis=1), factors]))
        sums = summed[:, 1:]
        out = bias + summed[:, 0] + 0.5 * (sums**2).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - label) / n
        pulls = x.by_column(error[:, None] * np.column_stack([np.ones(n), sums]))
        pull = pulls[:, 0]
        slopes = [error.sum(keepdims=True), pull + 2e-4 * weights, pulls[:, 1:] - pull[:, None] * factors + 2e-4 * factors]
        for k, slope in enumerate(slopes):  # Adam
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            values[k] = values[k] - 0.05 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(column, float(values[0][0]), values[1], values[2])


def held_out(doc_id) -> F.Column:
    """Whether a document belongs to the third of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> FactorizationMachine:
    """Fit on at most ``most_rows`` labelled documents, chosen by the hash of their ids.

    Held-out ids and rows without a label take no part; copies of one text
    count once.
    """
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out("doc_id")).select("doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def terms(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                doc, bucket = document_terms(part["text"])
                limits = np.searchsorted(doc, np.arange(len(part) + 1))
                buckets = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(bucket, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["text_hash"], part["toxic"], buckets], ["text_hash", "toxic", "buckets"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most most_rows rows
    texts = texts.select(F.xxhash64("text").alias("text_hash"), F.col("toxic").cast("int").alias("toxic"), "text")
    table = texts.mapInArrow(terms, "text_hash bigint, toxic int, buckets array<int>").toArrow().sort_by("text_hash")
    hashes, toxic = table["text_hash"].to_numpy(), table["toxic"].to_numpy()
    buckets = table["buckets"].combine_chunks()
    if isinstance(buckets, pa.ChunkedArray):
        buckets = pa.concat_arrays(buckets.chunks) if buckets.num_chunks else pa.array([], pa.list_(pa.int32()))
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    place = np.full(len(hashes), -1)
    place[first] = np.arange(len(first))
    sizes = np.diff(buckets.offsets.to_numpy())
    doc, bucket = np.repeat(place, sizes), buckets.flatten().to_numpy()
    label = np.maximum.reduceat(toxic, first) if len(first) else toxic
    return fit(doc[doc >= 0], bucket[doc >= 0], label.astype(float))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is toxic.

    A null or empty text gets the score of a text without any known term.
    Every input row gives one row; other columns are ignored.
    """

    def rate(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.scores(part["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: FactorizationMachine, limit: float = 0.7) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""

    def pick(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield part.filter(pa.array(model.scores(part["text"]) < limit))

    return docs.mapInArrow(pick, docs.schema)
