"""Blocks of windows across all documents: which are shared, and which are whole copies.

Works on tables of blocks (``gram``: hash of the anchor; ``content``: hash of
all the block covers; the document and the block's place in it). Only blocks
whose gram occurs elsewhere can hold a repeated window. Among them, blocks of
equal content are copies of each other and form one class, of which a single
member needs to be looked at in detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["doc_id", "text_key", "first", "last", "anchor"]
BLOCK_SCHEMA = "gram long, content long, doc_id long, text_key int, first int, last int, anchor int"


def shared_blocks(blocks: DataFrame, frequent: DataFrame) -> DataFrame:
    """The blocks whose gram occurs in another block, with gram and content together as ``block``.

    Blocks of the ``frequent`` grams, a bounded list, are known to be shared and
    need no shuffle by gram. Later steps group and join by ``block``, so that the
    rows of a frequent gram are dealt out anew and do not stay in one task.
    """
    frequent = F.broadcast(frequent)
    others = blocks.join(frequent, "gram", "left_anti")
    grams = others.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    shared = others.join(grams, "gram", "left_semi").unionByName(blocks.join(frequent, "gram", "left_semi"))
    return shared.select(F.struct("gram", "content").alias("block"), *PLACE)


def block_classes(shared: DataFrame) -> DataFrame:
    """One row per distinct block: its copies (``n``) and the place of the earliest one."""
    return shared.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE)).alias("place")
    )


def frequent_grams(sampled_blocks: DataFrame, most: int = 10_000, least: int = 2_000) -> DataFrame:
    """The grams seen most often in a sample, ``most`` at the most.

    Any other gram has so few blocks that one task handles them easily, or, as
    ``most`` grams have more than it, less than one in ``most`` of all blocks.
    """
    counts = sampled_blocks.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    rows = counts.orderBy(F.desc("n"), "gram").limit(most).select("gram").collect()
    return sampled_blocks.sparkSession.createDataFrame(rows, "gram long")


def copies_and_firsts(blocks: DataFrame, frequent: DataFrame) -> DataFrame:
    """Places of blocks that copy an earlier one (``copy``), and of first copies whose gram also stands in another block.

    All blocks of a gram meet in one task, which needs a single shuffle. The
    blocks of ``frequent`` grams, a bounded list, are counted and joined
    instead, so that none of those grams has to fit one task. Blocks at the same
    place, from a row that repeats another, are all first copies or none is.
    """
    frequent = F.broadcast(frequent)
    by_content = Window.partitionBy("gram", "content").orderBy("doc_id", "text_key", "first")
    by_gram = Window.partitionBy("gram")
    met = (
        blocks.join(frequent, "gram", "left_anti")
        .withColumn("copy", F.rank().over(by_content) > 1)
        .withColumn("differs", F.min("content").over(by_gram) != F.max("content").over(by_gram))
        .where("copy OR differs")
        .select("copy", *PLACE)
    )
    hot = blocks.join(frequent, "gram", "left_semi").select(F.struct("gram", "content").alias("block"), *PLACE)
    first = hot.groupBy("block").agg(F.min(F.struct(*PLACE)).alias("place"))
    hot = hot.join(first, "block").select((F.struct(*PLACE) > F.col("place")).alias("copy"), *PLACE)
    return met.unionByName(hot)


def with_texts(texts: DataFrame, places: DataFrame, columns: list[str]) -> DataFrame:
    """Each text with the list of the places that name it; texts without any are left out."""
    listed = places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(*columns)).alias("places"))
    return texts.join(listed, ["doc_id", "text_key"])


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every text with its list of [start, end) spans, NULL where it has none."""
    listed = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(listed, ["doc_id", "text_key"], "left")
