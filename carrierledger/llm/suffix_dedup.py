"""Remove every long string of bytes that stands more than once in the corpus.

A 400-byte string that starts anywhere else, in another document or the same,
is removed wherever it stands. Repeats are found by a distributed merge sort
of suffixes that never compares a known common prefix twice:

1. Each 400-byte window has an anchor (see ``arrays``). Anchors whose gram
   occurs once cannot lie in a repeated string, so their suffixes are not
   sent. Blocks that are equal as a whole are sent once, with their count.
2. Each task sorts its suffixes and sends them in front-coded runs: for each
   suffix the length of the prefix it shares with the one before, and the rest.
3. A loser tree merges the runs of a bucket. Its nodes hold the length of the
   prefix that the loser shares with the winner, so most matches are decided
   by comparing two numbers.
4. Neighbours in the merged order give the common prefix of any two suffixes.
   With the bytes left of the anchor they tell which windows are repeated.

A phrase that is frequent in ever new surroundings would put a share of the
corpus into one bucket. Around such grams Spark counts hashes instead, first of
half windows and then of the windows that hold a repeated half.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.llm import anchors, arrays
from carrierledger.plans import storage

GRAM = 16
#: Entries a task sorts together before it sends a run.
RUN_ENTRIES = 50_000
#: One document in so many shows which grams are frequent.
SAMPLE = 64
#: Hashes that are sent together.
BATCH_ROWS = 50_000
RUN_SCHEMA = "bucket int, n int, shared binary, rest binary, before binary, facts binary"
FOUND_SCHEMA = "gram long, content long, back int, ahead int"
DIGEST_SCHEMA = "digest binary, " + anchors.BLOCK_SCHEMA
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
    "spans array<struct<start:int,end:int>>"
)


def remove_repeated_bytes(
    spark: SparkSession, docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: how many bytes go, the removed [start, end) spans, and a digest of what is left.

    NULL texts count as empty. Texts shorter than ``window`` keep everything.
    A row that repeats another is a copy of it, so both lose their text, with
    or without an id. Other columns of ``docs`` are not read. ``window`` is at least 32.
    """
    texts = arrays.texts_by_key(docs, id_col, text_col)
    folder = storage.new_run_folder(spark, "repeated_bytes")
    blocks = storage.write_and_read(
        spark, texts.mapInArrow(_blocks(window), anchors.BLOCK_SCHEMA), f"{folder}/blocks"
    )
    sample = blocks.where(F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SAMPLE)) == 0)
    frequent = anchors.frequent_grams(sample)
    shared = anchors.shared_blocks(blocks, frequent)
    classes = anchors.block_classes(shared).select("block.*", "n", "place.*")
    counted = None
    if not frequent.isEmpty():
        counted = _counted_windows(spark, texts, classes.join(F.broadcast(frequent), "gram", "left_semi"), window, folder)
        classes = classes.join(F.broadcast(frequent), "gram", "left_anti")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = anchors.with_texts(texts, classes, ["gram", "content", "n", "first", "last", "anchor"]).mapInArrow(
        _sorted_runs(window, buckets), RUN_SCHEMA
    )
    found = runs.groupBy("bucket").applyInArrow(_merge_bucket(window), FOUND_SCHEMA)
    found = found if counted is None else found.unionByName(counted)
    found = found.select(F.struct("gram", "content").alias("block"), "back", "ahead")
    spans = shared.join(found, "block").select(
        "doc_id", "text_key", (F.col("anchor") - F.col("back")).alias("start"), (F.col("anchor") + F.col("ahead")).alias("end")
    )
    return arrays.with_missing_ids(anchors.with_spans(texts, spans).mapInArrow(_cut, RESULT_SCHEMA))


def _blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column("text"))
            raw = memoryview(data)
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            for lo, hi in arrays.byte_ranges(offsets, window - 1):
                rows = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi, "right")] - lo
                first, last, anchor, gram = arrays.window_blocks(
                    arrays.BYTE_VALUES[data[lo:hi]], np.r_[0, rows, hi - lo], window, GRAM
                )
                if not len(first):
                    continue
                content = np.fromiter(
                    (xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first + lo, last + lo + window)),
                    np.uint64,
                    len(first),
                )
                row = np.searchsorted(offsets, first + lo, "right") - 1
                places = [pa.array((x + lo - offsets[row]).astype(np.int32)) for x in (first, last, anchor)]
                yield pa.record_batch(
                    [arrays.signed(gram), arrays.signed(content), ids.take(pa.array(row)), keys.take(pa.array(row)), *places],
                    ["gram", "content", *anchors.PLACE],
                )

    return run


def _counted_windows(spark: SparkSession, texts: DataFrame, classes: DataFrame, window: int, folder: str) -> DataFrame:
    """How far around its anchor each block is covered by repeated windows, for blocks of frequent grams.

    Every window holds half its length before its anchor or after it. Blocks
    that share such a half with another are looked at window by window. Only
    hashes are counted and joined, so no gram or passage has to fit one task.
    """
    columns = ["gram", "content", "first", "last", "anchor"]
    back = (F.col("anchor") - F.col("first")).alias("back")
    ahead = (F.col("last") + window - F.col("anchor")).alias("ahead")
    places = classes
    for name, parts in (("halves", _halves(window)), ("windows", _single_windows(window))):
        digests = anchors.with_texts(texts, places, columns).mapInArrow(_digests(parts), DIGEST_SCHEMA)
        digests = storage.write_and_read(spark, digests, f"{folder}/{name}")
        repeated = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
        places = digests.join(repeated, "digest", "left_semi")
    copied = classes.where("n > 1").select("gram", "content", back, ahead)
    return places.select("gram", "content", back, ahead).unionByName(copied).groupBy("gram", "content").agg(
        F.max("back").alias("back"), F.max("ahead").alias("ahead")
    )


def _halves(window: int):
    """The half after the anchor and the one before it, each with the window starts of the block that hold it."""
    half = window // 2

    def parts(first: int, last: int, anchor: int) -> Iterator[tuple[int, int, int, int]]:
        split = anchor - half
        if last >= split:
            yield anchor, split + window, max(first, split), last
        if first < split:
            yield split, anchor + GRAM, first, min(last, split - 1)

    return parts


def _single_windows(window: int):
    def parts(first: int, last: int, anchor: int) -> Iterator[tuple[int, int, int, int]]:
        return ((at, at + window, at, at) for at in range(first, last + 1))

    return parts


def _digests(parts: Callable[[int, int, int], Iterator[tuple[int, int, int, int]]]):
    """A digest of each part of the blocks, with the block narrowed to the windows that the part stands for."""
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
    names = ["digest", "gram", "content", *anchors.PLACE]

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        data, offsets = arrays.utf8(batch.column("text"))
        raw = memoryview(data)
        keys = zip(offsets.tolist(), batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(), batch.column("places"))
        for at, doc_id, text_key, places in keys:
            for p in places.as_py():
                for start, end, first, last in parts(p["first"], p["last"], p["anchor"]):
                    digest = xxhash.xxh3_128_digest(raw[at + start : at + end])
                    yield digest, p["gram"], p["content"], doc_id, text_key, first, last, p["anchor"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rows(batch)
            while part := list(islice(found, BATCH_ROWS)):
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*part), types)], names)

    return run


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share their first ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + 64], b[known : known + 64]
        if x == y:
            known += len(x)
            continue
        n = min(len(x), len(y))
        differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
        return known + (n - (differ.bit_length() + 7) // 8 if differ else n)
    return end


def _sorted_runs(window: int, buckets: int):
    def runs(entries: list) -> Iterator[pa.RecordBatch]:
        entries.sort()
        out: dict[str, list] = {"bucket": [], "n": [], "shared": [], "rest": [], "before": [], "facts": []}
        start = 0
        while start < len(entries):
            end, bucket, last = start, entries[start][0], b""
            shared, rest, before, facts = [], [], [], []
            while end < len(entries) and entries[end][0] == bucket:
                _, suffix, left, *fact = entries[end]
                shared.append(common_prefix(last, suffix, 0))
                rest.append(suffix[shared[-1] :])
                before.append(left)
                facts.append((*fact, len(rest[-1]), len(left)))
                end, last = end + 1, suffix
            row = (bucket, end - start, np.array(shared, np.int32).tobytes(), b"".join(rest), b"".join(before), np.array(facts, np.int64).tobytes())
            for column, value in zip(out.values(), row):
                column.append(value)
            start = end
        types = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        yield pa.record_batch([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = []
        for batch in batches:
            data, offsets = arrays.utf8(batch.column("text"))
            raw = data.tobytes()
            places = batch.column("places")
            row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
            columns = [x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten()]
            for at, gram, content, n, first, last, anchor in zip(offsets[row].tolist(), *(x.tolist() for x in columns)):
                suffix = raw[at + anchor : at + last + window]
                left = raw[at + first : at + anchor][::-1]
                entries.append((gram % buckets, suffix, left, gram, content, min(n, 2), anchor - last))
                if len(entries) >= RUN_ENTRIES:
                    yield from runs(entries)
                    entries = []
        yield from runs(entries)

    return run


class Run:
    """A front-coded run, read one suffix at a time."""

    def __init__(self, shared: bytes, rest: bytes, facts: bytes):
        self.shared = np.frombuffer(shared, np.int32).tolist()
        self.lengths = np.frombuffer(facts, np.int64).reshape(-1, 6)[:, 4].tolist()
        self.rest, self.at, self.index, self.suffix = rest, 0, -1, b""

    def step(self) -> int:
        """Move to the next suffix; the prefix it shares with the one before, or -1 at the end."""
        self.index += 1
        if self.index == len(self.shared):
            return -1
        known, end = self.shared[self.index], self.at + self.lengths[self.index]
        self.suffix = self.suffix[:known] + self.rest[self.at : end]
        self.at = end
        return known


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, int, int]]:
    """(run, index in it, prefix shared with the suffix before) in sorted order.

    ``losers`` holds in each node the run that lost there and the prefix it
    shares with the winner. A suffix that shares more with the last output is
    the smaller one; only at a tie are bytes compared, from the tie on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    losers: list[tuple[int, int]] = [(-1, -1)] * size

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser of two (run, known prefix); -1 marks a finished run."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[1] < 0:
            return a, b
        x, y = runs[a[0]].suffix, runs[b[0]].suffix
        known = common_prefix(x, y, a[1])
        if x[known : known + 1] <= y[known : known + 1]:
            return a, (b[0], known)
        return b, (a[0], known)

    def build(node: int) -> tuple[int, int]:
        if node >= size:
            leaf = node - size
            return (leaf, min(runs[leaf].step(), 0)) if leaf < len(runs) else (-1, -1)
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner[1] >= 0:
        run = winner[0]
        yield run, runs[run].index, winner[1]
        winner, node = (run, runs[run].step()), (run + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _merge_bucket(window: int):
    def merge(table: pa.Table) -> pa.Table:
        columns = {name: table.column(name).to_pylist() for name in ("shared", "rest", "before", "facts")}
        runs = [Run(*x) for x in zip(columns["shared"], columns["rest"], columns["facts"])]
        begin = np.r_[0, np.cumsum([len(r.shared) for r in runs])]
        order = np.array([(begin[r] + i, known) for r, i, known in merge_runs(runs)], np.int64).reshape(-1, 2)
        facts = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 6) for x in columns["facts"]])
        gram, content, n, nearest, _, reach = facts[order[:, 0]].T
        ends = np.cumsum(facts[:, 5])[order[:, 0]]
        before = np.frombuffer(b"".join(columns["before"]), np.uint8)
        back, ahead = repeated_windows(order[:, 1], before, ends - reach, reach, nearest, n > 1, window)
        hit = ahead > 0
        found = [gram[hit], content[hit], back[hit].astype(np.int32), ahead[hit].astype(np.int32)]
        return pa.table([pa.array(np.ascontiguousarray(x)) for x in found], ["gram", "content", "back", "ahead"])

    return merge


def repeated_windows(
    known: np.ndarray, before: np.ndarray, at: np.ndarray, reach: np.ndarray, nearest: np.ndarray, copied: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """How far around its anchor each entry is covered by repeated windows; 0 and 0 if by none.

    Entries stand in the order of their suffixes. ``known`` is the prefix each
    shares with the one before; ``before[at:at+reach]`` are the bytes left of
    its anchor, nearest first. A window that starts ``o`` bytes left of the
    anchor (``nearest <= o <= reach``) is repeated if another entry has the
    same ``window - o`` bytes from the anchor on and the same ``o`` before.
    All windows of an entry hold its anchor, so their union is one span.
    """
    n = len(known)
    back, ahead = np.where(copied, reach, 0), np.where(copied, window - nearest, 0)
    left = np.zeros(n, np.uint64)
    following = np.r_[known[1:], 0]
    for o in range(int(reach.max(initial=-1)) + 1):
        if o:
            live = np.flatnonzero(reach >= o)
            left[live] = arrays.mixed(left[live] + arrays.BYTE_VALUES[before[at[live] + o - 1]])
        need = window - o
        open_ = np.flatnonzero((nearest <= o) & (o <= reach) & ((known >= need) | (following >= need)))
        if len(open_) < 2:
            continue
        group = np.cumsum(known < need)[open_].astype(np.uint64)
        key = arrays.mixed(group * arrays.BASE + left[open_])
        by = np.argsort(key, kind="stable")
        same = key[by][1:] == key[by][:-1]
        hit = open_[by[np.r_[False, same] | np.r_[same, False]]]
        back[hit] = np.maximum(back[hit], o)
        ahead[hit] = np.maximum(ahead[hit], need)
    return back, ahead


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.utf8(batch.column("text"))
        raw, rows = memoryview(data), []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            start, end = int(offsets[i]), int(offsets[i + 1])
            removed = arrays.merged(np.array([(s["start"], s["end"]) for s in spans or ()], np.int64)).tolist()
            digest, at = hashlib.sha256(), start
            for a, b in removed:
                digest.update(raw[at : start + a])
                at = start + b
            digest.update(raw[at:end])
            rows.append((end - start, sum(b - a for a, b in removed), len(removed), digest.hexdigest(), [{"start": a, "end": b} for a, b in removed]))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
        columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, types)]
        yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *names])
