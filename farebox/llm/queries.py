"""The operators applied to whole tables of a folder, with digests in place of texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bpe import encode_and_decode
from farebox.llm.decontamination import find_benchmark_passages, without_spans
from farebox.llm.license_scan import scan_licenses
from farebox.llm.near_duplicates import near_duplicate_groups
from farebox.llm.near_vectors import near_vector_groups
from farebox.llm.packing import pack_documents
from farebox.llm.personal_data import find_personal_data
from farebox.llm.repeated_passages import remove_repeated_passages
from farebox.llm.repeated_windows import remove_repeated_windows
from farebox.llm.site_lines import judge_documents
from farebox.llm.toxicity import held_out, learn, score
from farebox.session import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words in 35-word sequences found elsewhere too, and a digest of the rest."""
    out = remove_repeated_windows(documents(spark, tables_dir))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes in 100-byte strings that start earlier too, and a digest of the rest."""
    out = remove_repeated_passages(documents(spark, tables_dir))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokens_there_and_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded from them."""
    out = encode_and_decode(documents(spark, tables_dir), tokenizer_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its place in a sequence of 2048 tokens, and a checksum of its ids."""
    out = pack_documents(documents(spark, tables_dir), tokenizer_file())
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the learned probability that it is toxic, and whether that is at least 0.7."""
    docs = documents(spark, tables_dir)
    model = learn(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: measures of its text, whether enough is left without the lines its host repeats, and a digest of the rest."""
    out = judge_documents(documents(spark, tables_dir))
    return out.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)).drop("text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many addresses and numbers of each kind, a digest of these, and all spans found."""
    out = find_personal_data(documents(spark, tables_dir))
    counted = ("email", "ip", "card", "phone")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    return out.select(
        "doc_id",
        *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in counted),
        F.sha2(joined(of_kinds(*counted)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of shingles and its group of near duplicates."""
    return near_duplicate_groups(documents(spark, tables_dir))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: how many others point almost the same way, and the group they form."""
    return near_vector_groups(spark.read.parquet(table_path(tables_dir, "embeddings")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice found in the documents, with its coverage and place."""
    return scan_licenses(documents(spark, tables_dir))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words in passages of the benchmark, the items concerned, and a digest of the text without them."""
    out = find_benchmark_passages(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return out.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.sha2(F.coalesce(without_spans("text", "spans"), F.lit("")), 256).alias("kept_sha256"),
    )
