"""Connected components of a large graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.plans import storage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected to) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, under the smallest node it knows. Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    folder = storage.new_run_folder(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = storage.write_and_read(spark, edges, f"{folder}/start")
    state, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.unionByName(least.withColumnRenamed("least", "b")).where("a <> b").distinct()
        turn += 1
        edges = storage.write_and_read(spark, edges, f"{folder}/round-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
