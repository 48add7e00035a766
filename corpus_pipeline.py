"""A training corpus from raw documents: filtered, deduplicated, masked and packed.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run``
stores each result and hands it to the next stage. All stages but the last
return the columns ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.near_duplicates import near_duplicate_groups
from farebox.llm.packing import pack_documents
from farebox.llm.personal_data import mask_personal_data
from farebox.llm.queries import tokenizer_file
from farebox.llm.repeated_passages import remove_repeated_passages
from farebox.llm.storage import stored
from farebox.llm.toxicity import learn, without_toxic
from farebox.session import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the labels does not find toxic."""
    docs = docs.select(*COLUMNS)
    return without_toxic(docs, learn(docs, spark.read.parquet(table_path(tables_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    kept = near_duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.select(*COLUMNS).join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go."""
    out = remove_repeated_passages(docs, carry=("lang", "source")).filter("n_removed = 0 or n_removed < n_bytes")
    # A cut may fall inside a character; what remains of it becomes U+FFFD.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return out.select("doc_id", text.alias("text"), "lang", "source").withColumn("n_chars", F.char_length("text").cast("long"))


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return mask_personal_data(docs.select(*COLUMNS)).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and its place in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
