"""Divide documents into shards of nearly equal size.

Documents are ordered by a key that starts with a hash of the text and ends
with a hash of the id: equal texts are neighbours, and even a very large group
of them can be divided. A sample that prefers large documents gives the
splitters between many small key ranges. Exact running sizes inside the ranges
then say where a shard ends, so a range that is too full for one shard is
divided between two or more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of the key that tell equal texts apart.
ID_BITS = 20
#: Sampled keys for each range between two splitters.
SAMPLES = 32


def assign_shards(
    spark: SparkSession,
    docs: DataFrame,
    shards: int = 24,
    overhead: int = 8,
    whole_group: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard).

    A document's size is its UTF-8 bytes (NULL: none) plus ``overhead``. Equal
    texts stay in one shard as long as the group is below ``whole_group`` of a
    shard's size, which is how far a group at a boundary can move it; larger
    groups are divided where the sizes ask for it. Rows
    that repeat, or have no id, are placed like any other. The splitters take
    ``SAMPLES`` keys a range to the driver, whatever the size of the input.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    low = F.lit((1 << ID_BITS) - 1)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).bitwiseAND(F.bitwise_not(low)).bitwiseOR(F.xxhash64(F.col(id_col)).bitwiseAND(low)).alias("key"),
    )
    ranges = max(64 * shards, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    bounds = splitters(rows, total, ranges, 2 * whole_group / shards)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), "right").astype(np.int32))

    rows = rows.withColumn("range", range_of("key"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")
    )
    group = F.shiftright("key", ID_BITS)
    in_range = Window.partitionBy("range").orderBy("key", "doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("end", F.sum("size").over(in_range))
        .withColumn("rank", F.count(F.lit(1)).over(in_range))
        .withColumn("group", group)
        .withColumn("group_end", F.max("end").over(Window.partitionBy("range", "group")))
        .withColumn("group_size", F.sum("size").over(Window.partitionBy("range", "group")))
        .join(F.broadcast(begins), "range")
    )
    middle = F.when(F.col("group_size") <= whole_group * total / shards, F.col("group_end") - F.col("group_size") / 2).otherwise(
        F.col("end") - F.col("size") / 2
    )
    placed = placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.lit(shards - 1), F.floor((F.col("bytes_before") + middle) * shards / total)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("rank") - 1).alias("place"),
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )


def splitters(rows: DataFrame, total: int, ranges: int, large_group: float) -> np.ndarray:
    """Keys that divide the bytes into about equal ranges, from a sample weighted by size.

    A splitter moves to the start of its group of equal texts, unless the
    group holds more than ``large_group`` of the sample.
    """
    wanted = SAMPLES * ranges
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.where(chance < F.col("size") * F.lit(wanted / total)).select("key").toPandas()["key"].to_numpy(np.int64)
    if not len(sample):
        return np.empty(0, np.int64)
    sample = np.sort(sample)
    cuts = sample[:: max(1, len(sample) // ranges)][1:]
    groups, sizes = np.unique(sample >> ID_BITS, return_counts=True)
    starts = cuts >> ID_BITS
    large = sizes[np.searchsorted(groups, starts)] > large_group * len(sample)
    return np.unique(np.where(large, cuts, starts << ID_BITS))
