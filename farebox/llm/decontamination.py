"""Removal of benchmark passages from training texts.

Test questions that a model has seen in training measure nothing. Each shard of
documents gets an FM-index of its words, in which all phrases of the benchmark
are looked up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.texts import LOWER, covered, slices, text_bytes, words
from farebox.llm.word_index import WordIndex

SHARD_BYTES = 8 << 20
ITEM_BYTES = 32 << 20
# Words are runs of letters, digits and all characters beyond ASCII.
PARTING = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FOUND = "doc_id bigint, text string, n_words bigint, spans array<struct<start:int,stop:int>>, item_ids array<string>"


def _worded(column) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Start and end of every word, each text's first word, and the lower-cased words themselves."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = words(data, offsets, PARTING)
    letters = LOWER[data[~PARTING[data]]].tobytes()
    limits = np.concatenate([[0], np.cumsum(ends - starts)])
    return starts, ends, firsts, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(limits), pa.py_buffer(letters)])


def phrases(items: pa.Table, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
    """Distinct words of the items, their phrases as rows of word numbers, phrase lengths, and each phrase's items.

    A phrase is ``size`` words in a row, or a whole item of fewer.
    """
    _, _, firsts, spelled = _worded(items["text"])
    coded = spelled.dictionary_encode()
    number = np.append(np.asarray(coded.indices, np.int64), np.full(size, -1))
    n_words = np.diff(firsts)
    n_phrases = np.where(n_words > 0, np.maximum(n_words - size, 0) + 1, 0)
    item = np.repeat(np.arange(len(items)), n_phrases)
    at = firsts[item] + np.arange(len(item)) - np.repeat(np.cumsum(n_phrases) - n_phrases, n_phrases)
    lengths = np.minimum(n_words[item], size)
    rows = np.where(np.arange(size) < lengths[:, None], number[at[:, None] + np.arange(size)], -1)
    rows, phrase = np.unique(rows, axis=0, return_inverse=True)
    order = np.argsort(phrase, kind="stable")
    ids = items["item_id"].combine_chunks().take(pa.array(item[order]))
    owners = pa.ListArray.from_arrays(pa.array(np.searchsorted(phrase[order], np.arange(len(rows) + 1)), pa.int32()), ids)
    return coded.dictionary, rows, (rows >= 0).sum(axis=1), owners


def _search(part: pa.RecordBatch, wanted) -> pa.RecordBatch:
    vocabulary, rows, lengths, owners = wanted
    starts, ends, firsts, spelled = _worded(part["text"])
    coded = spelled.dictionary_encode()
    n_docs, n_here = len(part), len(coded.dictionary)
    # Each document ends in a number of its own, above those of all words.
    text = np.insert(np.asarray(coded.indices, np.int64), firsts[1:], n_here + np.arange(n_docs))
    known = np.asarray(pc.fill_null(pc.index_in(vocabulary, value_set=coded.dictionary), -1), np.int64)
    known = np.append(known, -2)[rows]  # -1: a word that no document here has, -2: behind the phrase
    candidates = np.flatnonzero((known != -1).all(axis=1))
    index = WordIndex(text, n_here + n_docs)
    low, high = index.search(known[candidates], lengths[candidates])
    times = high - low
    phrase = np.repeat(candidates, times)
    at = index.locate(np.arange(len(phrase)) + np.repeat(low - (np.cumsum(times) - times), times))
    doc = np.searchsorted(firsts[1:] + np.arange(n_docs), at)
    at -= doc  # without the documents' ends
    data, offsets = text_bytes(part["text"])
    character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owner = np.repeat(np.arange(n_docs), np.diff(firsts))
    hit = covered(at, at + lengths[phrase], len(starts)) | _within(part["spans"], character[starts] - character[offsets[owner]], owner)
    # Neighbouring words that are hit make one span, which ends with its text.
    opens = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1] & (owner[1:] == owner[:-1])])[: len(hit)])
    closes = np.flatnonzero(hit & ~np.append(hit[1:] & (owner[1:] == owner[:-1]), False)[: len(hit)])
    base = character[offsets[owner[opens]]]
    spans = pa.StructArray.from_arrays(
        [pa.array(character[starts[opens]] - base, pa.int32()), pa.array(character[ends[closes]] - base, pa.int32())], ["start", "stop"]
    )
    span_limits = np.searchsorted(owner[opens], np.arange(n_docs + 1))
    pairs = np.unique(np.stack([doc, phrase]), axis=1)
    ids = owners.take(pa.array(pairs[1]))
    found = pa.table({"doc": pa.array(pairs[0]).take(pc.list_parent_indices(ids)), "id": ids.flatten()})
    earlier = part["item_ids"]
    found = pa.concat_tables([found, pa.table({"doc": pc.list_parent_indices(earlier).cast(pa.int64()), "id": earlier.flatten()})])
    found = found.group_by(["doc", "id"]).aggregate([]).sort_by([("doc", "ascending"), ("id", "ascending")])
    id_limits = np.searchsorted(np.asarray(found["doc"]), np.arange(n_docs + 1))
    columns = {
        "doc_id": part["doc_id"],
        "text": part["text"],
        "n_words": pa.array(np.diff(firsts), pa.int64()),
        "n_hit": pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[firsts]), pa.int64()),
        "spans": pa.ListArray.from_arrays(pa.array(span_limits, pa.int32()), spans),
        "item_ids": pa.ListArray.from_arrays(pa.array(id_limits, pa.int32()), found["id"].combine_chunks()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _within(spans: pa.Array, character: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words, given by first character and text, lie in the spans that an earlier pass found."""
    flat = spans.flatten()
    text = np.asarray(pc.list_parent_indices(spans), np.int64) << 32
    place = character + (owner << 32)
    begun = np.searchsorted(text + np.asarray(flat.field("start"), np.int64), place, "right")
    ended = np.searchsorted(text + np.asarray(flat.field("stop"), np.int64), place, "right")
    return begun > ended


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Each text with the passages it shares with ``benchmark`` (``item_id, text``).

    A passage is shared if ``window`` consecutive words of an item, or all
    words of a shorter one, stand in the text. Words are runs of letters,
    digits and characters beyond ASCII; A-Z count as a-z.

    Returns ``doc_id, text, n_words, n_hit, spans, item_ids``: the number of
    words, those in shared passages, the spans to remove (characters from
    ``start`` up to ``stop``, merged where passages touch), and the sorted ids
    of the items concerned. One row per input row; a null text or item has no
    words. Other columns are ignored.

    Tasks index the texts of their partition, 8 MB at a time, and nothing is
    shuffled. The items are sent to every task in parts of about ``item_bytes``;
    each part beyond the first is another pass over the texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(total / item_bytes) or 1
    schema = FOUND.replace("spans", "n_hit bigint, spans")
    none = F.array()
    found = docs.select(
        "doc_id", "text", none.cast("array<struct<start:int,stop:int>>").alias("spans"), none.cast("array<string>").alias("item_ids")
    )
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        sent = spark.sparkContext.broadcast(phrases(chosen.toArrow(), window))

        def search(batches, sent=sent):
            for batch in batches:
                for piece in slices(batch, "text", SHARD_BYTES):
                    yield _search(piece, sent.value)

        if part:
            found = stored(found, "benchmark_passages")
        found = found.select("doc_id", "text", "spans", "item_ids").mapInArrow(search, schema)
    return found


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """The text without the characters of its ``spans``, which are in order and apart."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    after = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s.stop))
    until = F.concat(F.transform(spans, lambda s: s.start), F.array(F.length(text)))
    kept = F.zip_with(after, until, lambda a, b: F.substring(text, a + 1, b - a))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(kept, ""))
