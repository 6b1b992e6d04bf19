"""Find documents whose sets of five-word shingles overlap by 80 % or more.

The join follows chosen paths. In each run a set picks one of its shingles, the
first in an order that is random but the same for every set, and joins the
bucket of that shingle. Small buckets are compared by brute force. Similar sets
share most shingles, so they are likely to pick the same; the runs are repeated
until the wanted share of similar pairs has met in some bucket. Members of
large buckets, because many texts quote the same passage, go through further
runs, in which a large bucket is divided by the next shingle its members pick.
These have to agree in several picks, so they get more runs. A set is in one
bucket per run and level, however many others are there with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.llm import arrays, bucket_join
from carrierledger.llm.components import connected_components
from carrierledger.plans import storage

SHINGLE_WORDS = 5
#: A path is followed this far at most; what is still together then is compared in tiles.
LEVELS = 3
SET_SCHEMA = "doc_id long, text_key int, set_key binary, paths array<array<long>>"


def runs_needed(levels: int, similarity: float, recall: float) -> int:
    """How many runs bring a similar pair together with probability ``recall`` if it must share picks at ``levels`` levels.

    Two sets pick the same shingle if the first one of their union is in both,
    which happens with a probability equal to their similarity.
    """
    apart = 1 - similarity**levels
    return math.ceil(math.log(1 - recall) / math.log(apart)) if apart > 0 else 1


def similar_documents(
    spark: SparkSession,
    docs: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.999,
    large: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """doc_id, class_id, n_links and kept: the group of similar texts each document belongs to.

    ``n_links`` counts the other documents whose similarity reaches the
    threshold; ``class_id`` is the smallest id connected by such links, and
    that document is the one ``kept``. Texts of one to four words are one
    shingle; texts without words are copies of each other. Rows without an id
    link with nothing.
    Rows that repeat an id count as one document. Other columns are not read.
    """
    texts = arrays.texts_by_key(docs, id_col, text_col)
    folder = storage.new_run_folder(spark, "similar_documents")
    # A pair can be missed by the first runs or by the further ones; each may miss half of what is allowed.
    recall = (1 + recall) / 2
    first, further = runs_needed(1, similarity, recall), runs_needed(LEVELS, similarity, recall)
    sets = storage.write_and_read(
        spark, texts.where(F.col("doc_id") != arrays.NO_ID).mapInArrow(_sets(range(first), 1), SET_SCHEMA), f"{folder}/sets"
    )
    classes = sets.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.countDistinct("doc_id").alias("copies"), F.first("paths").alias("paths")
    )
    classes = storage.write_and_read(
        spark, classes.select("set_key", F.col("first.doc_id").alias("item"), F.col("first.text_key").alias("text_key"), "copies", "paths"), f"{folder}/classes"
    )
    buckets = _sized(spark, _paths(classes).select("item", F.col("path")[0].alias("bucket")), f"{folder}/buckets")
    members = buckets.where(F.col("n") <= large).select("bucket", "item", "n")
    crowded = classes.join(buckets.where(F.col("n") > large).select("item").distinct(), "item")
    crowded = storage.write_and_read(spark, crowded.select(F.col("item").alias("doc_id"), "text_key"), f"{folder}/crowded")
    if not crowded.isEmpty():
        further_sets = (
            texts.join(crowded, ["doc_id", "text_key"])
            .mapInArrow(_sets(range(first, first + further), LEVELS), SET_SCHEMA)
            .dropDuplicates(["doc_id", "text_key"])
            .select(F.col("doc_id").alias("item"), "paths")
        )
        further_sets = storage.write_and_read(spark, further_sets, f"{folder}/further")
        members = members.unionByName(path_ends(spark, _paths(further_sets), large, f"{folder}/paths"))
    members = members.distinct()

    def shingles_of(items: DataFrame) -> DataFrame:
        wanted = classes.join(items, "item").select(F.col("item").alias("doc_id"), "text_key", "copies")
        # A row that stands twice must not be compared with itself, nor counted twice by others.
        once = texts.join(wanted, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
        return once.mapInArrow(_shingle_lists, "item long, copies long, shingles array<long>")

    linked = bucket_join.linked_items(spark, members, shingles_of, _jaccard(similarity))
    linked = storage.write_and_read(spark, linked, f"{folder}/links")
    groups = connected_components(spark, linked.where("other IS NOT NULL").select(F.col("item").alias("a"), F.col("other").alias("b")))
    links = linked.groupBy("item").agg(F.sum("links").alias("links"))
    found = (
        classes.join(links, "item", "left")
        .join(groups, F.col("item") == F.col("node"), "left")
        .select("set_key", F.coalesce("component", "item").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    member = sets.join(found, "set_key").groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    return ids.join(member, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.coalesce("class_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def path_ends(spark: SparkSession, paths: DataFrame, large: int, folder: str) -> DataFrame:
    """The buckets in which the paths (item, path) end, with their members and size ``n``: small ones, and all at the last level."""
    ended = None
    for level in range(LEVELS):
        sized = _sized(spark, paths.withColumn("bucket", F.col("path")[level]), f"{folder}/level-{level + 1}")
        done = (sized.where(F.col("n") <= large) if level < LEVELS - 1 else sized).select("bucket", "item", "n")
        ended = done if ended is None else ended.unionByName(done)
        paths = sized.where(F.col("n") > large).select("item", "path")
    return ended


def _paths(sets: DataFrame) -> DataFrame:
    return sets.select("item", F.explode("paths").alias("path"))


def _sized(spark: SparkSession, members: DataFrame, folder: str) -> DataFrame:
    """The members of buckets that have more than one, with their number ``n``."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return storage.write_and_read(spark, members.join(sizes, "bucket"), folder)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of some texts in order, and where each text's begin."""
    words, bounds = arrays.word_hashes(data, offsets)
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0)
    row = np.repeat(np.arange(len(counts)), shingles)
    start = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + bounds[row]
    value = arrays.span_hashes(words, start, np.minimum(start + SHINGLE_WORDS, bounds[row + 1]))
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def path_buckets(shingles: np.ndarray, begin: np.ndarray, runs: range, levels: int) -> np.ndarray:
    """For each set that is not empty and each run, the bucket of the shingles picked up to each level."""
    starts = begin[:-1][np.diff(begin) > 0]
    buckets = np.empty((len(starts), len(runs), levels), np.uint64)
    if len(starts):
        for i, run in enumerate(runs):
            bucket = arrays.mixed(np.full(len(starts), run + 1, np.uint64))
            for level in range(levels):
                order = arrays.mixed(np.array([run * LEVELS + level + 1], np.uint64)) | np.uint64(1)
                picked = np.minimum.reduceat(shingles * order, starts)
                bucket = buckets[:, i, level] = arrays.mixed(bucket * arrays.BASE + picked)
    return buckets


def _sets(runs: range, levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column("text"))
            for i, j in arrays.row_groups(offsets):
                shingles, begin = shingle_sets(data, offsets[i : j + 1])
                buckets = path_buckets(shingles, begin, runs, levels)
                each = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, buckets.size + 1, levels, dtype=np.int32)), arrays.signed(buckets.reshape(-1))
                )
                ends = np.r_[0, np.cumsum(np.diff(begin) > 0)] * len(runs)
                paths = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), each)
                keys = [xxhash.xxh3_128_digest(shingles[a:b].tobytes()) for a, b in zip(begin, begin[1:])]
                part = batch.slice(i, j - i)
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("text_key"), pa.array(keys, pa.binary()), paths],
                    ["doc_id", "text_key", "set_key", "paths"],
                )

    return run


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.utf8(batch.column("text"))
        for i, j in arrays.row_groups(offsets, 1 << 20):
            shingles, begin = shingle_sets(data, offsets[i : j + 1])
            values = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), arrays.signed(shingles))
            part = batch.slice(i, j - i)
            yield pa.record_batch([part.column("doc_id"), part.column("copies"), values], ["item", "copies", "shingles"])


def _jaccard(similarity: float):
    def similar(table: pa.Table) -> np.ndarray:
        row, shingle = bucket_join.lists(table, "shingles")
        size = np.bincount(row, minlength=table.num_rows)
        shared = bucket_join.shared_counts(row, shingle, table.num_rows)
        return shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6

    return similar
