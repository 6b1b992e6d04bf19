"""Remove later repeats of every 20-word passage.

Words are what stands between ASCII white space, unchanged. Each 20-word
window has a Rabin-Karp hash, and Spark counts the hashes. To send fewer of
them, windows are first taken in blocks around shared anchors (``arrays``),
with one Rabin-Karp hash over all words of a block: every window of a block
that repeats an earlier one is repeated. Window by window, Spark counts only
the first copies of blocks whose anchor also stands in a different block.
Repeated windows merge into maximal intervals of words to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.llm import anchors, arrays
from carrierledger.plans import storage

GRAM = 8
BLOCK_SCHEMA = anchors.BLOCK_SCHEMA + ", again boolean"
#: One document in so many shows which grams are frequent.
SAMPLE = 64
#: A second base, for hashes of 128 bits where single windows are counted.
SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)
WINDOW_SCHEMA = "hash1 long, hash2 long, doc_id long, text_key int, start int"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<start:int,end:int>>"


def remove_repeated_words(
    spark: SparkSession, docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: how many words go, the removed [start, end) word spans, and a digest of the rest.

    The first occurrence stays: the one in the document with the smallest id,
    and there the leftmost. NULL texts have no words. Rows that repeat another
    row count as the same document, and documents without an id come before
    all others. Other columns of ``docs`` are not read. ``window`` is 8 or more.
    """
    texts = arrays.texts_by_key(docs, id_col, text_col)
    folder = storage.new_run_folder(spark, "repeated_words")
    blocks = storage.write_and_read(spark, texts.mapInArrow(_blocks(window), BLOCK_SCHEMA), f"{folder}/blocks")
    once = blocks.where("NOT again").drop("again")
    sample = once.where(F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SAMPLE)) == 0)
    found = storage.write_and_read(
        spark, anchors.copies_and_firsts(once, anchors.frequent_grams(sample)), f"{folder}/found"
    )
    copies = (
        found.where("copy")
        .select("doc_id", "text_key", "first", "last")
        .unionByName(blocks.where("again").select("doc_id", "text_key", "first", "last"))
        .select("doc_id", "text_key", F.col("first").alias("start"), (F.col("last") + window).alias("end"))
    )
    firsts = found.where("NOT copy")
    windows = anchors.with_texts(texts, firsts, ["first", "last"]).mapInArrow(_windows(window), WINDOW_SCHEMA)
    earliest = (
        windows.groupBy("hash1", "hash2")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_key", "start")).alias("place"))
        .where("n > 1")
        .drop("n")
    )
    repeats = (
        windows.join(earliest, ["hash1", "hash2"])
        .where(F.struct("doc_id", "text_key", "start") > F.col("place"))
        .select("doc_id", "text_key", "start", (F.col("start") + window).alias("end"))
    )
    return arrays.with_missing_ids(anchors.with_spans(texts, copies.unionByName(repeats)).mapInArrow(_cut, RESULT_SCHEMA))


def _blocks(window: int):
    """Blocks of windows; ``again`` marks those that repeat an earlier block of their own document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column("text"))
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            for i, j in arrays.row_groups(offsets):
                words, bounds = arrays.word_hashes(data, offsets[i : j + 1])
                first, last, anchor, gram = arrays.window_blocks(words, bounds, window, GRAM)
                if not len(first):
                    continue
                row = np.searchsorted(bounds, first, "right") - 1
                places = [pa.array((x - bounds[row]).astype(np.int32)) for x in (first, last, anchor)]
                at, content = pa.array(row + i), arrays.span_hashes(words, first, last + window)
                again = np.ones(len(first), bool)
                again[np.unique(arrays.mixed(arrays.mixed(gram * arrays.BASE + content) + row.astype(np.uint64)), return_index=True)[1]] = False
                yield pa.record_batch(
                    [arrays.signed(gram), arrays.signed(content), ids.take(at), keys.take(at), *places, pa.array(again)],
                    ["gram", "content", *anchors.PLACE, "again"],
                )

    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column("text"))
            for i, places in enumerate(batch.column("places")):
                starts = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in places.as_py()])
                hashes = []
                for base in (arrays.BASE, SECOND_BASE):
                    words, _ = arrays.word_hashes(data, offsets[i : i + 2], base)
                    hashes.append(arrays.signed(arrays.span_hashes(words, starts, starts + window, base)))
                same = pa.array(np.full(len(starts), i))
                yield pa.record_batch(
                    [*hashes, batch.column("doc_id").take(same), batch.column("text_key").take(same), pa.array(starts.astype(np.int32))],
                    ["hash1", "hash2", "doc_id", "text_key", "start"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.utf8(batch.column("text"))
        raw, rows = data.tobytes(), []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            words = raw[offsets[i] : offsets[i + 1]].split()
            removed = arrays.merged(np.array([(s["start"], s["end"]) for s in spans or ()], np.int64)).tolist()
            n = len(words)
            for a, b in reversed(removed):
                del words[a:b]
            rows.append((n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest(), [{"start": a, "end": b} for a, b in removed]))
        types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
        columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4, types)]
        yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "spans"])
