"""Quality rules with a count of each line over all documents of its host.

Menus, notices and footers repeat on most pages of a site, while its articles
do not share lines. Lines found in more documents of a host than a limit are
taken out, and a document that consisted mostly of them is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.texts import LOWER, SpanHash, combined, mixed, slices, string_hashes, text_bytes, whole_windows, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
INSIDE = (np.arange(256) & 0xC0) == 0x80  # bytes that continue a character
WINDOW = 8
SALTS = 16


def _sums(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[limits])


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur again under their owner, and which of them come first."""
    key = mixed(hashes + mixed(owner.astype(np.uint64)))
    _, first, group, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    earliest = np.zeros(len(key), bool)
    earliest[first] = True
    return times[group] > 1, earliest


def _measure(part: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(part["text"])
    starts, ends, firsts = words(data, offsets)
    doc = np.repeat(np.arange(len(part)), np.diff(firsts))
    characters = _sums(~INSIDE[data], np.arange(len(data) + 1))
    characters = np.concatenate([[0], np.cumsum(characters)])
    at = whole_windows(firsts, WINDOW)
    again, _ = _repeated(doc[at], SpanHash(string_hashes(data, starts, ends)).windows(WINDOW)[at])
    change = np.bincount(at[again], minlength=len(doc) + 1) - np.bincount(at[again] + WINDOW, minlength=len(doc) + 1)
    # Lines that hold a word: where their first word is.
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    line = breaks[starts] + doc  # a new text is a new line
    opens = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])[: len(line)])
    owner, n_words = doc[opens], np.diff(np.append(opens, len(doc)))
    newline = np.concatenate([np.flatnonzero(data == 0x0A), offsets[1:]])
    newline.sort()
    end = newline[np.searchsorted(newline, starts[opens], "right")]
    edge = np.unique(np.concatenate([np.flatnonzero(data == 0x0A) + 1, offsets]))
    begin = edge[np.searchsorted(edge, starts[opens], "right") - 1]
    duplicate, earliest = _repeated(owner, string_hashes(data, begin, end))
    plain = combined(string_hashes(LOWER[data], starts, ends), n_words)
    lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32()), pa.array(values, kind))
    columns = {
        "row": part["row"],
        "text_hash": part["text_hash"],
        "host": part["host"],
        "n_words": pa.array(np.diff(firsts), pa.int64()),
        "word_chars": pa.array(_sums(characters[ends] - characters[starts], firsts), pa.int64()),
        "n_symbols": pa.array(_sums(SYMBOLS[data], offsets), pa.int64()),
        "n_dup_lines": pa.array(np.bincount(owner[duplicate & ~earliest], minlength=len(part)), pa.int64()),
        "n_repeat_words": pa.array(_sums(np.cumsum(change[: len(doc)]) > 0, firsts), pa.int64()),
        "lines": lists(plain.view(np.int64), pa.int64()),
        "line_words": lists(n_words, pa.int32()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = f"row bigint, text_hash bigint, host string, {', '.join(f'{m} bigint' for m in MEASURES)}, lines array<bigint>, line_words array<int>"


def without_lines(text: str | None, cut: list[int] | None) -> str | None:
    """The text without the lines numbered in ``cut``; lines without a word have no number."""
    if not cut:
        return text
    kept, number, gone = [], 0, set(cut)
    for line in text.split("\n"):
        worded = bool(line.strip(" \t\n\v\f\r"))
        if not (worded and number in gone):
            kept.append(line)
        number += worded
    return "\n".join(kept)


def judge_documents(docs: DataFrame, host: str = "source", most: int = 10, remain: float = 1 / 3) -> DataFrame:
    """Measures of each whole text, whether to keep it, and ``text`` without the lines that its host repeats.

    ``base_failed``: fewer than 20 words, or over 30 % of them in 8-word
    sequences that the text repeats. Otherwise a document is kept unless lines
    above the limit hold so many of its words that less than ``remain`` of them
    are left (``n_line_words`` counts the words removed). A line is above the
    limit if more than ``most`` distinct texts of the host have it, however
    large the host is. Lines are compared by their lower-cased words; copies of
    one text count once.

    One row per input row. A null text has no words and fails; documents
    without a host form one group; other columns are ignored.
    """

    def measure(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield _measure(part)

    docs = docs.select("doc_id", "text", F.col(host).cast("string").alias("host"))
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("host").isNull(), "host")
    docs = docs.withColumns({"row": row, "text_hash": F.xxhash64("text")})
    # Measures are stored without the texts, which are read again at the end; equal rows share theirs.
    lines = stored(docs.drop("doc_id").mapInArrow(measure, MEASURED), "lines")
    of_host = lambda line: F.xxhash64(F.col("host").isNull(), "host", line)
    distinct = lines.groupBy("host", "text_hash").agg(F.first("lines").alias("lines"))
    common = (
        distinct.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy(of_host("line").alias("line"))
        .count()
        .filter(F.col("count") > most)
        .select("line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    # A line that every document has is dealt to as many tasks as there are salts.
    each = lines.select("row", "host", "text_hash", F.posexplode(F.arrays_zip("lines", "line_words")).alias("number", "x")).select(
        "row",
        "text_hash",
        of_host("x.lines").alias("line"),
        F.pmod(F.xxhash64("row", "text_hash"), F.lit(SALTS)).cast("int").alias("salt"),
        "number",
        F.col("x.line_words").alias("n"),
    )
    removed = each.join(common, ["line", "salt"]).select("row", "text_hash", F.struct("number", "n").alias("cut"))
    judged = (
        lines.select("row", "text_hash", *MEASURES)
        .unionByName(removed, allowMissingColumns=True)
        .groupBy("row", "text_hash")
        .agg(*(F.max(m).alias(m) for m in MEASURES), F.collect_set("cut").alias("cut"))
    )
    n_line_words = F.aggregate("cut", F.lit(0).cast("long"), lambda total, x: total + x.n)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    depleted = F.col("n_words") - F.col("n_line_words") < remain * F.col("n_words")
    return (
        docs.drop("host")
        .join(judged, ["row", "text_hash"], "left")
        .withColumn("n_line_words", n_line_words)
        .withColumn("text", F.udf(without_lines, "string", useArrow=True)("text", "cut.number"))
        .drop("row", "text_hash", "cut")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
    )
