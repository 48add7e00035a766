"""Grouping of spelling variants: rare words that are one edit from a frequent one."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.letter_trees import grow, leaves_within, letter_counts
from farebox.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]"
CELL_WORDS = 20_000
LEAF_WORDS = 32
SAMPLE_WORDS = 200_000
COMPARED_BYTES = 16 << 20


def word_counts(docs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """``word, n``: every run of at least ``letters`` letters, A-Z as a-z, that occurs ``least`` times or more."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{letters},}})"), F.lit(1))).alias("word"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    # Upper and lower case are counted apart first, so that each spelling is lower-cased once.
    return runs.groupBy("word").count().groupBy(lower.alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= least)


def _letters(words: list[str], length: int) -> np.ndarray:
    """One row for each word; all letters lie within Latin-1."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _by_length(table) -> dict[int, pa.Table]:
    sizes = np.array([len(w) for w in table["word"].to_pylist()], np.int64)
    return {int(k): table.filter(pa.array(sizes == k)) for k in np.unique(sizes)}


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Pairs of rows that differ by one replaced letter, or of which ``long`` has one letter more."""
    size, more = short.shape[1], long.shape[1] - short.shape[1]
    equal = lambda k, shift: short[:, k, None] == long[None, :, k + shift]
    number = np.uint8 if size < 256 else np.int64
    if not more:
        different = np.zeros((len(short), len(long)), number)
        for k in range(size):
            different += ~equal(k, 0)
        return different == 1
    # The letters before the added one agree in place, those behind it are moved by one.
    until = np.zeros((len(short), len(long)), number)
    still = np.ones(until.shape, bool)
    for k in range(size):
        still &= equal(k, 0)
        until += still
    still[:] = True
    for k in reversed(range(size)):
        still &= equal(k, 1)
        until += still
    return until >= size


def _pairs(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """All pairs one edit apart, as two rows of indices: a tree over ``long`` is searched for each of ``short``."""
    counts, distance = letter_counts(long), 1 if long.shape[1] > short.shape[1] else 2
    tree = grow(counts, LEAF_WORDS)
    members = dict(leaves_within(tree, counts, 0))
    found = [np.zeros((2, 0), np.int64)]
    for leaf, rows in leaves_within(tree, letter_counts(short), distance):
        here = members[leaf]
        step = max(1, COMPARED_BYTES // (len(here) * long.shape[1]))
        for at in range(0, len(rows), step):
            a, b = np.nonzero(_one_edit(short[rows[at : at + step]], long[here]))
            found.append(np.stack([rows[at : at + step][a], here[b]]))
    return np.concatenate(found, axis=1)


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    length = key[0].as_py()
    stays = table.filter(table["home"])
    long = _letters(stays["word"].to_pylist(), length)
    out = []
    for size, seeking in _by_length(table).items():
        if not len(stays):
            break
        a, b = _pairs(_letters(seeking["word"].to_pylist(), size), long)
        ways = [(seeking.take(pa.array(a)), stays.take(pa.array(b)))]
        if size < length:  # words of equal length seek each other, of these only the shorter seeks
            ways.append(ways[0][::-1])
        out += [pa.table({"word": x["word"], "near": y["word"], "near_n": y["n"]}) for x, y in ways]
    return pa.concat_tables(out) if out else table.select([]).slice(0, 0)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``word, n`` that are one edit apart.

    An edit inserts, deletes or replaces one letter. For each word length a k-d
    tree deals the words to cells by their letter counts. A word is stored in
    one cell and seeks in all cells that one edit can reach, among words of its
    length and of one letter more; each cell is a task of its own. The trees
    are grown from a sample of about 200,000 words, which decides how even the
    cells are, not what is found.
    """
    share = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    sample = words.sample(share, 7).select("word").toArrow()
    trees = {
        size: grow(letter_counts(_letters(part["word"].to_pylist(), size)), max(1, int(CELL_WORDS * share)))
        for size, part in _by_length(sample).items()
    }

    def deal(batches):
        for batch in batches:
            for size, part in _by_length(pa.table(batch)).items():
                counts = letter_counts(_letters(part["word"].to_pylist(), size))
                home = np.zeros(len(part), np.int64)
                for leaf, rows in leaves_within(trees.get(size, 0), counts, 0):
                    home[rows] = leaf
                for length, distance in ((size, 2), (size + 1, 1)):
                    for leaf, rows in leaves_within(trees.get(length, 0), counts, distance):
                        cell = {"length": pa.array([length] * len(rows), pa.int32()), "leaf": pa.array([leaf] * len(rows), pa.int32())}
                        here = pa.array((home[rows] == leaf) & (length == size))
                        chosen = part.take(pa.array(rows))
                        yield from pa.table(cell | {"home": here, "word": chosen["word"], "n": chosen["n"]}).to_batches()

    cells = words.select("word", "n").mapInArrow(deal, "length int, leaf int, home boolean, word string, n bigint")
    return cells.groupBy("length", "leaf").applyInArrow(_compare, "word string, near string, near_n bigint")


def spelling_variants(docs: DataFrame, times: int = 5) -> DataFrame:
    """Every frequent word of the texts with the more frequent word that it probably is a variant of.

    Words are runs of at least 6 letters (A-Z, a-z and U+00C0 to U+00FF; A-Z
    count as a-z) that occur 5 times or more. A word's ``form`` is the most
    frequent of the words one edit away (of equally frequent ones the first by
    code points), if that occurs ``times`` times as often; ``root`` follows
    forms to the last.

    Returns ``word, n, n_near, form, form_n, root``, one row per word; ``form``
    and ``form_n`` are null without such a word, and ``root`` is then the word
    itself. Null texts hold no words; other columns are ignored.
    """
    words = stored(word_counts(docs), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    often = -F.col("best.rank")
    variant = often >= times * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(variant, F.col("best.near")).alias("form"),
            F.when(variant, often).alias("form_n"),
        ),
        "forms",
    )
    return formed.join(_roots(formed), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(formed: DataFrame) -> DataFrame:
    """``word, root`` of the words that have a form. Each round doubles the steps taken; frequencies grow at each step."""
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
