"""Write the token ids of a corpus as compressed files with random access, and read them back.

The ids of all documents form one long sequence, in ascending order of their
document ids. It is stored in shards of about 260,000 ids. Re-Pair makes a
grammar for each shard: frequent pairs of neighbours are replaced by a new
symbol, again and again, until no pair is worth a rule. A shard keeps what is
left of its sequence, the two halves of each rule, and how many ids each rule
stands for. The lengths say where any position of the corpus lies, so a reader
expands only the symbols that it needs.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carrierledger.llm import arrays, tokenization
from carrierledger.plans import storage

#: Ids in a shard, except that no document is divided.
SHARD_IDS = 1 << 18
#: Bytes of text that are encoded together.
GROUP_BYTES = 1 << 23
#: Bytes of words, with their offsets, whose ids a process keeps for later texts.
KNOWN_BYTES = 1 << 24
#: A rule must replace this many pairs.
LEAST_USES = 4
#: Rounds end when one shortens the sequence by less than this share.
LEAST_GAIN = 0.02
#: Words that the tokenizer takes at once.
ENCODED_TOGETHER = 1 << 10
#: The sign that stands for each byte in the vocabulary.
BYTE_SIGNS = {byte: sign for sign, byte in tokenization.printable_bytes().items()}
#: Counters that tell rare pairs from others before those are counted exactly.
COUNTERS = 1 << 18
SHARD_SCHEMA = (
    "first long, n_ids long, doc_ids array<long>, doc_lengths array<int>, first_rule int, "
    "symbols array<int>, left array<int>, right array<int>, rule_lengths array<int>"
)


def write_token_files(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = 1,
    shard_ids: int = SHARD_IDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, end each with ``end_id``, and write all ids under the new folder ``folder``.

    NULL and empty texts hold the end id alone. Rows without an id come first;
    rows that share an id stand in the order of a hash of their texts. An empty
    table gives empty files. Other columns of ``docs`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = ["doc_id", "tie"]
    in_order = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    shards = in_order.select("doc_id", "text").mapInArrow(_shards(vocabulary, end_id, shard_ids), SHARD_SCHEMA)
    stored = storage.write_and_read(spark, shards.withColumn("part", F.spark_partition_id()), f"{folder}/shards")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    storage.write_table(parts, f"{folder}/parts")


def stored_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards under ``folder`` with ``start``, the number of ids in all shards before."""
    shards = storage.read_table(spark, f"{folder}/shards").join(storage.read_table(spark, f"{folder}/parts"), "part")
    return shards.withColumn("start", F.col("part_start") + F.col("first"))


def read_documents(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """doc_id, start (the ids of all documents before it) and ids of every stored document.

    With ``packed``, ids is not an array but their bytes as little-endian 32-bit
    integers, which Spark's own functions can measure and digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _rows(batch):
                ids = expand(shard["symbols"], shard["left"], shard["right"], shard["first_rule"])
                offsets = np.r_[0, np.cumsum(shard["doc_lengths"], dtype=np.int64)]
                if packed:
                    buffers = [None, pa.array(4 * offsets, pa.int32()).buffers()[1], pa.py_buffer(ids.astype("<i4"))]
                    column = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
                else:
                    column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([shard["doc_ids"], pa.array(shard["start"] + offsets[:-1]), column], ["doc_id", "start", "ids"])

    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return stored_shards(spark, folder).drop("part", "part_start").mapInArrow(run, schema)


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """start and ids: the stored ids from position ``start`` up to ``stop``, one row per shard that holds some.

    Only the symbols that cover the range are expanded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _rows(batch):
                low, high = max(start, shard["start"]), min(stop, shard["start"] + shard["n_ids"])
                ids = expand_range(shard, low - shard["start"], high - shard["start"])
                yield pa.record_batch([pa.array([low]), pa.array([ids], pa.list_(pa.int32()))], ["start", "ids"])

    inside = (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start) & F.lit(start < stop)
    return stored_shards(spark, folder).drop("part", "part_start", "doc_ids", "doc_lengths").where(inside).mapInArrow(run, "start long, ids array<int>")


@functools.lru_cache(maxsize=1)
def load(vocabulary: str) -> Tokenizer:
    """The tokenizer of a file's content, made once per process. Spark runs the tasks side by side, so it needs no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class KnownWords:
    """Encodes distinct words, and keeps the ids of those it met, since texts share most of their words.

    When the words kept take more than ``limit`` bytes, only those met last stay.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = KNOWN_BYTES) -> None:
        self.tokenizer, self.limit = tokenizer, limit
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.int32()))

    def encode(self, words: pa.Array) -> pa.Array:
        """A list of ids for each of some distinct words."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null())
        found = _distinct_ids(self.tokenizer, new.to_pylist())
        places = place.to_numpy(zero_copy_only=False).copy()
        places[np.isnan(places)] = np.arange(len(self.words), len(self.words) + len(new))
        every = pa.concat_arrays([self.ids, found])
        ids = every.take(pa.array(places.astype(np.int64)))
        self.words, self.ids = pa.concat_arrays([self.words, new]), every
        if self.words.nbytes > self.limit:
            self.words, self.ids = words, ids
        return ids


@functools.lru_cache(maxsize=1)
def known_words(vocabulary: str) -> KnownWords:
    """The words of a file's vocabulary that this process has encoded, for all its tasks."""
    return KnownWords(load(vocabulary))


def encode_words(known: KnownWords, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row and how many each has, for a vocabulary that drops white space.

    Such a vocabulary never merges across white space, nor between letters and
    signs. So texts are cut there, and each distinct word is encoded once.
    """
    apart = pc.replace_substring_regex(texts.cast(pa.large_string()), r"(\pL)([.,])(\s|$)", r"\1 \2\3")
    words = pc.ascii_split_whitespace(apart)
    codes = words.flatten().dictionary_encode()
    found = known.encode(codes.dictionary).take(codes.indices)
    ends = np.r_[0, np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))]
    return found.flatten().to_numpy(), np.diff(ends[words.offsets.to_numpy()])


def _distinct_ids(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """The ids of each word. Words of Latin letters alone need no normalising or splitting and go straight to the merges."""
    merge, order, others, ids, ends = tokenizer.model.tokenize, [], [], [], [0]
    for i, word in enumerate(words):
        lower = word.lower()
        if lower.isalpha() and (lower.isascii() or max(lower) <= "ÿ"):
            ids += [token.id for token in merge(lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_SIGNS))]
            ends.append(len(ids))
            order.append(i)
        else:
            others.append(i)
    for k in range(0, len(others), ENCODED_TOGETHER):
        some = [words[i] for i in others[k : k + ENCODED_TOGETHER]]
        for encoded in tokenizer.encode_batch_fast(some, add_special_tokens=False):
            ids += encoded.ids
            ends.append(len(ids))
    lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids, pa.int32()))
    return lists.take(pa.array(np.argsort(np.array(order + others, np.int64))))


def _shards(vocabulary: str, end_id: int, shard_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(vocabulary)
        first_rule = max(end_id, known.tokenizer.get_vocab_size() - 1) + 1
        first, waiting, n_waiting = 0, [], 0
        for doc_ids, ids, lengths in _encoded(known, batches, end_id):
            ends = np.cumsum(lengths)
            done = 0
            while done < len(lengths):
                passed = ends[done - 1] if done else 0
                upto = min(len(lengths), int(np.searchsorted(ends, passed + shard_ids - n_waiting)) + 1)
                waiting.append((doc_ids[done:upto], ids[passed : ends[upto - 1]], lengths[done:upto]))
                n_waiting += int(ends[upto - 1] - passed)
                done = upto
                if n_waiting >= shard_ids:
                    yield _shard(first, waiting, first_rule)
                    first, waiting, n_waiting = first + n_waiting, [], 0
        if waiting:
            yield _shard(first, waiting, first_rule)

    return run


def _encoded(known: KnownWords, batches: Iterator[pa.RecordBatch], end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids with an end id after each document, and their number per document."""
    for batch in batches:
        _, offsets = arrays.utf8(batch.column("text"))
        for i, j in arrays.row_groups(offsets, GROUP_BYTES):
            ids, lengths = encode_words(known, batch.column("text").slice(i, j - i))
            yield batch.column("doc_id").slice(i, j - i), np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def _shard(first: int, waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]], first_rule: int) -> pa.RecordBatch:
    doc_ids, ids, lengths = zip(*waiting)
    ids, lengths = np.concatenate(ids), np.concatenate(lengths)
    symbols, left, right = compress(ids, np.cumsum(lengths), first_rule)
    lists = [symbols, left, right, rule_lengths(left, right, first_rule)]
    row = [[first], [len(ids)], [pa.concat_arrays(doc_ids)], [lengths], [first_rule], *([x] for x in lists)]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), *[pa.list_(pa.int32())] * 4]
    names = ["first", "n_ids", "doc_ids", "doc_lengths", "first_rule", "symbols", "left", "right", "rule_lengths"]
    return pa.record_batch([pa.array(x, t) for x, t in zip(row, types)], names)


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is left of ``ids``, and the left and right symbols of the rules numbered from ``first_rule`` on.

    A round replaces all frequent pairs at once. Where two of them overlap, the
    more frequent one wins. No rule reaches across the end of a document.
    """
    symbols, left, right = ids.astype(np.int64), [], []
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    while len(symbols) > 1:
        counter = (symbols[:-1] * 0x9E3B1 ^ symbols[1:]) & (COUNTERS - 1)
        frequent = np.bincount(counter, minlength=COUNTERS) >= LEAST_USES
        places = np.flatnonzero(frequent[counter] & ~last[:-1])
        pairs = pa.array(symbols[places] << 32 | symbols[places + 1]).dictionary_encode()
        codes, values = pairs.indices.to_numpy(), pairs.dictionary.to_numpy()
        counts = np.bincount(codes, minlength=len(values))
        by_count = np.argsort(counts, kind="stable")
        rank = np.empty(len(values), np.int64)
        rank[by_count] = np.arange(1, len(values) + 1)
        enough = (counts >= LEAST_USES)[codes]
        places, ranks = places[enough], rank[codes[enough]]
        apart = _without_overlaps(places, ranks)
        chosen, ranks = places[apart], ranks[apart]
        enough = (np.bincount(ranks, minlength=len(values) + 1) >= LEAST_USES)[ranks]
        chosen, ranks = chosen[enough], ranks[enough]
        if len(chosen) < max(1, LEAST_GAIN * len(symbols)):
            break
        rules, number = np.unique(ranks, return_inverse=True)
        pair = values[by_count[rules - 1]]
        symbols[chosen] = first_rule + sum(map(len, left)) + number
        last[chosen] = last[chosen + 1]
        left.append(pair >> 32)
        right.append(pair & 0xFFFFFFFF)
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, last = symbols[keep], last[keep]
    empty = np.empty(0, np.int64)
    return symbols.astype(np.int32), np.concatenate([empty, *left]).astype(np.int32), np.concatenate([empty, *right]).astype(np.int32)


def _without_overlaps(places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Which pairs outrank the pairs that they overlap; every second one in a run of the same pair.

    ``places`` are in ascending order. Pairs overlap if their places follow each other.
    """
    if not len(places):
        return np.zeros(0, bool)
    touches = places[1:] == places[:-1] + 1
    new = np.r_[True, ~touches | (ranks[1:] != ranks[:-1])]
    begins = np.flatnonzero(new)
    offset = np.arange(len(places)) - np.repeat(begins, np.diff(np.r_[begins, len(places)]))
    beats_before = ~new | np.r_[True, ~touches | (ranks[:-1] < ranks[1:])]
    beats_after = np.r_[~touches | (ranks[1:] <= ranks[:-1]), True]
    return (offset % 2 == 0) & beats_before & beats_after


def rule_lengths(left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for. Rules only use rules before them."""
    lengths = np.zeros(len(left), np.int32)
    while True:
        half = [np.where(x < first_rule, 1, lengths[np.maximum(x - first_rule, 0)]) for x in (left, right)] if len(left) else [lengths] * 2
        total = np.where((half[0] > 0) & (half[1] > 0), half[0] + half[1], 0).astype(np.int32)
        if np.array_equal(total, lengths):
            return lengths
        lengths = total


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """One shard at a time: numbers, the list of document ids, and all other lists as numpy arrays."""
    for i in range(len(batch)):
        row = {name: batch.column(name)[i] for name in batch.schema.names}
        yield {
            name: value.as_py() if not pa.types.is_list(value.type) else value.values if name == "doc_ids" else value.values.to_numpy()
            for name, value in row.items()
        }


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while True:
        is_rule = symbols >= first_rule
        if not is_rule.any():
            return symbols
        rule = symbols[is_rule] - first_rule
        end = np.cumsum(is_rule + 1)[is_rule]
        symbols = np.repeat(symbols, is_rule + 1)
        symbols[end - 2], symbols[end - 1] = left[rule], right[rule]


def expand_range(shard: dict, low: int, high: int) -> np.ndarray:
    """The ids at positions ``low`` up to ``high`` of one shard."""
    symbols, first_rule = shard["symbols"], shard["first_rule"]
    lengths = np.r_[1, shard["rule_lengths"].astype(np.int64)][np.maximum(symbols - first_rule + 1, 0)]
    ends = np.cumsum(lengths)
    a, b = np.searchsorted(ends, low, "right"), np.searchsorted(ends, high) + 1
    skipped = low - (ends[a] - lengths[a])
    return expand(symbols[a:b], shard["left"], shard["right"], first_rule)[skipped : skipped + high - low]
