"""Clean a document table for training: each stage works on all that the one before kept.

Good documents stay, without the line runs that stand earlier; one document of
each group of near copies stays, unless it holds a benchmark item; what is left
is encoded into token ids. Between stages the documents are written and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.llm import decontamination, jaccard_join, jobs, line_dedup, quality, tokenization
from carrierledger.plans import storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    network = quality.train_on_labels(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.keep_good(docs, network)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    kept = line_dedup.remove_repeated_lines(spark, docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each kept id and text; rows without an id stay.

    Only rows whose id repeats are compared with each other, so the others are not shuffled for it.
    """
    folder = storage.new_run_folder(spark, "near_copies")
    others = jaccard_join.similar_documents(spark, docs).where("NOT kept").select("doc_id").distinct()
    others = storage.write_and_read(spark, others, f"{folder}/others")
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    repeated = storage.write_and_read(spark, repeated, f"{folder}/repeated")
    single = docs.join(others.unionByName(repeated), "doc_id", "left_anti")
    once = docs.join(repeated, "doc_id", "left_semi").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return single.unionByName(once).select(*docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_benchmark(docs, jobs.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    return tokenization.encode_texts(spark, docs, path).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_items),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document that passes all stages."""
    folder = storage.new_run_folder(spark, "corpus_pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = storage.write_and_read(spark, stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
