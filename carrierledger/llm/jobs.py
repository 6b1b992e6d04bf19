"""Runnable corpus jobs: each reads tables under ``data_dir`` and returns its result per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.llm import (
    alignment,
    collocations,
    decontamination,
    jaccard_join,
    line_dedup,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
    token_files,
    tokenization,
    vector_dedup,
)
from carrierledger.plans import storage

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that stand more than once."""
    found = suffix_dedup.remove_repeated_bytes(spark, read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without later repeats of 20-word passages."""
    found = substring_dedup.remove_repeated_words(spark, read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of the token ids and of the text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    ids = tokenization.encode_texts(spark, read(spark, data_dir, "documents"), path)
    return tokenization.decode_ids(ids, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.assign_shards(spark, read(spark, data_dir, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return jaccard_join.similar_documents(spark, read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edit distance."""
    return decontamination.benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly parallel embeddings each vector belongs to."""
    return vector_dedup.similar_vectors(spark, read(spark, data_dir, "embeddings"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier run of lines, and a digest of the rest."""
    return line_dedup.line_report(spark, read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a network that learned on labelled ones."""
    docs = read(spark, data_dir, "documents")
    network = quality.train_on_labels(docs, read(spark, data_dir, "labels"))
    return quality.score_texts(docs, network).select(
        "doc_id",
        F.coalesce(quality.held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in the token files written for all documents, and a checksum of them as read back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    folder = storage.new_run_folder(spark, "token_files")
    token_files.write_token_files(spark, read(spark, data_dir, "documents"), path, folder)
    stored = token_files.read_documents(spark, folder, packed=True)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary align in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in (TOKENIZER, PIECE_TOKENIZER)]
    return alignment.align_tokenizers(spark, read(spark, data_dir, "documents"), *files)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return collocations.collocations(spark, read(spark, data_dir, "documents"))
