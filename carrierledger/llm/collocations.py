"""Find phrases whose words stand together more often than apart.

Each task counts windows of words in a trie over word ids. Its leaves are hash
containers that burst into further nodes when they grow too large. When the
trie is full, whole subtrees leave it as sorted runs of phrases with their
counts: a node's count is that of the phrase that leads to it. Runs are cut by
a hash of the phrase and merged per partition, so that even the continuations
of a very common word or word pair are spread over all tasks.

Words and pairs are counted first. A longer phrase can only be frequent if all
its pairs are, so a second pass counts windows of three and four words whose
pairs are marked in a bitmap of fixed size. Pairs that share a bit let through
a few more windows, never fewer.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrierledger.llm import arrays
from carrierledger.plans import storage

PAIR, LONGEST = 2, 4
#: Children of a trie node, entries at which a container bursts, and entries at which subtrees are spilled.
FANOUT = 64
BURST = 1 << 15
FULL = 1 << 18
#: Distinct words at which a task starts with a new dictionary.
MOST_WORDS = 1 << 18
#: Bits that mark the frequent pairs.
PAIR_BITS = 1 << 26
#: Bytes of text that are counted together.
GROUP_BYTES = 1 << 21
#: Partitions of runs for each shuffle partition; a task merges one at a time.
RUN_PARTITIONS = 8
#: Lower-cases A to Z; piece ends become line feeds and tabs become spaces.
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
EMPTY, PIECE_END = 0, 1
TEXT = pa.large_string()
RUN_SCHEMA = "part int, n int, phrases binary, phrase_bytes long, lengths binary, counts binary"


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    top: int = 2000,
    least: int = 30,
    contained_percent: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are lower-cased (A to Z only) and split at spaces and tabs; no phrase
    crosses ``. , ; : ! ?`` or a line end. A phrase of two to four words that
    stands at least ``least`` times (``a``) is cut where its halves hold
    together least: with ``l`` and ``r`` occurrences of the halves, the score is
    the lowest 2,000,000 a / (l + r), rounded down. Phrases inside a longer one
    that has at least ``contained_percent`` of their occurrences are left out.
    ``n`` counts all words of the language.

    A NULL language counts as ``und``; NULL and empty texts have no words.
    Repeated rows each count. Ties are ordered by occurrences, then by phrase.
    """
    counts = phrase_counts(spark, docs, least, text_col, lang_col)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    phrases = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    candidates = phrases.where(F.size("words") > 1)
    kept = scored(candidates, phrases).join(F.broadcast(totals), "lang").join(wrapped(candidates), ["lang", "phrase"], "left")
    kept = kept.where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each part of a language keeps its best rows first, so no task has to order a whole language.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    best = kept.withColumn("place", F.row_number().over(part)).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long").alias("rank")
    return best.select("lang", rank, "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= top)


def between(words: Column, first: Column, count: Column) -> Column:
    """``count`` words from the one at ``first`` (from 1) on, as a phrase."""
    return F.array_join(F.slice(words, first, count), " ")


def scored(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """lang, phrase, a, and l, r and score of the cut with the lowest score; ties go to the shortest first half."""
    cut, size = F.col("cut"), F.size("words")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    halves = cuts.select(
        "lang", "phrase", F.col("count").alias("a"), "cut", between(F.col("words"), F.lit(1), cut).alias("first"), between(F.col("words"), cut + 1, size - cut).alias("rest")
    )
    for half, name in (("first", "l"), ("rest", "r")):
        halves = halves.join(phrases.select("lang", F.col("phrase").alias(half), F.col("count").alias(name)), ["lang", half])
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    lowest = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    return lowest.select("lang", "phrase", "a", "low.l", "low.r", "low.score")


def wrapped(candidates: DataFrame) -> DataFrame:
    """lang, phrase and ``longer``: the most occurrences of any longer candidate that holds the phrase."""
    size = F.size("words")
    lengths = candidates.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = lengths.withColumn("first", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    phrase = between(F.col("words"), F.col("first"), F.col("length"))
    return inner.groupBy("lang", phrase.alias("phrase")).agg(F.max("count").alias("longer"))


def phrase_counts(spark: SparkSession, docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, phrase and count of all phrases up to four words that stand ``least`` times; the empty phrase counts all words."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = storage.new_run_folder(spark, "collocations")
    parts = RUN_PARTITIONS * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def merged(runs: DataFrame, name: str) -> DataFrame:
        found = runs.groupBy("part").applyInArrow(_merge(least), "key string, count long").withColumn("phrase", F.substring_index("key", "\n", -1))
        lang = F.expr("left(key, length(key) - length(phrase) - 1)")
        return storage.write_and_read(spark, found.select(lang.alias("lang"), "phrase", "count"), f"{folder}/{name}")

    short = merged(texts.mapInArrow(_runs(parts, PAIR, 0), RUN_SCHEMA), "short")
    long = merged(texts.mapInArrow(_runs(parts, LONGEST, PAIR + 1, marked_pairs(short)), RUN_SCHEMA), "long")
    return short.unionByName(long)


def marked_pairs(counts: DataFrame) -> np.ndarray:
    """A bit for each hash of a pair in ``counts``, packed into ``PAIR_BITS / 8`` bytes."""
    word = lambda i: F.xxhash64(F.concat("lang", F.lit("\n"), F.col("words")[i]))
    pairs = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") == PAIR)
    bit = pairs.select(word(0).bitwiseXOR(F.shiftleft(word(1), 1)).bitwiseAND(PAIR_BITS - 1).alias("bit"))
    rows = bit.groupBy(F.expr("bit DIV 32768").alias("row")).agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")).collect()
    marked = np.zeros((PAIR_BITS >> 15, 4096), np.uint8)
    for row in rows:
        marked[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return marked.ravel()


class Dictionary:
    """Numbers the words of all languages; word and language are kept apart."""

    def __init__(self):
        self.words, self.langs, self.by_lang = [b"", b"\n"], [b"", b""], {}
        #: As Spark's ``xxhash64`` of language, line feed and word.
        self.hashes = array("Q", [0, 0])

    def numbers(self, lang: str) -> Numbers:
        if lang not in self.by_lang:
            self.by_lang[lang] = Numbers(self, lang.encode() + b"\n")
        return self.by_lang[lang]


class Numbers(dict):
    """The number of each word of one language; a new word gets the next one."""

    def __init__(self, dictionary: Dictionary, lang: bytes):
        super().__init__({b"": EMPTY, b"\n": PIECE_END})
        self.dictionary, self.lang = dictionary, lang

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.dictionary.words)
        self.dictionary.words.append(word)
        self.dictionary.langs.append(self.lang)
        self.dictionary.hashes.append(xxhash.xxh64_intdigest(self.lang + word, 42))
        return number


class PhraseTrie:
    """Counts windows of word ids, given as rows of ``length`` numbers with 0 after the end of a phrase."""

    def __init__(self, length: int, burst: int = BURST):
        self.root: list = [Counter() for _ in range(FANOUT)]
        self.length, self.burst = length, burst

    def add(self, windows: np.ndarray) -> None:
        self._add(self.root, windows, None, 0)

    def _add(self, node: list, windows: np.ndarray, counts: np.ndarray | None, depth: int) -> None:
        slots = (windows[:, depth] % FANOUT).astype(np.uint8)
        order = np.argsort(slots, kind="stable")
        cuts = np.searchsorted(slots[order], np.arange(FANOUT + 1))
        for slot in np.flatnonzero(np.diff(cuts)):
            here = order[cuts[slot] : cuts[slot + 1]]
            some, n = windows[here], None if counts is None else counts[here]
            if isinstance(node[slot], list):
                self._add(node[slot], some, n, depth + 1)
                continue
            keys = some.view(f"V{4 * self.length}").ravel().tolist()
            node[slot].update(keys if n is None else dict(zip(keys, n.tolist())))
            if len(node[slot]) > self.burst and depth + 1 < self.length:
                full, node[slot] = node[slot], [Counter() for _ in range(FANOUT)]
                self._add(node[slot], *self.entries([full]), depth + 1)

    def subtrees(self) -> list[list[Counter]]:
        """The hash containers below each child of the root."""

        def leaves(node: list | Counter) -> list[Counter]:
            return [leaf for child in node for leaf in leaves(child)] if isinstance(node, list) else [node]

        return [leaves(child) for child in self.root]

    def spill(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until at most ``most`` entries are left."""
        subtrees = self.subtrees()
        sizes = np.array([sum(map(len, leaves)) for leaves in subtrees])
        by_size, left, out = np.argsort(-sizes, kind="stable"), sizes.sum(), []
        for child in by_size:
            if left <= most:
                break
            out += subtrees[child]
            left -= sizes[child]
            self.root[child] = Counter()
        return self.entries(out)

    def entries(self, containers: list[Counter]) -> tuple[np.ndarray, np.ndarray]:
        """All windows of the containers and their counts."""
        windows = np.frombuffer(b"".join(key for c in containers for key in c), np.uint32).reshape(-1, self.length)
        return windows, np.fromiter((n for c in containers for n in c.values()), np.int64, len(windows))

    def __len__(self) -> int:
        return sum(len(leaf) for leaves in self.subtrees() for leaf in leaves)


def windows_of(ids: np.ndarray, length: int, pair_follows: np.ndarray | None = None) -> np.ndarray:
    """A row for each word: its id and those of the next words of its piece, then zeros.

    With ``pair_follows``, a window also ends where a word and the next are no marked pair.
    """
    n = len(ids)
    ids = np.r_[ids, np.full(length, PIECE_END)]
    windows, inside = np.zeros((n, length), np.uint32), np.ones(n, bool)
    for k in range(length):
        inside &= ids[k : n + k] != PIECE_END
        if k and pair_follows is not None:
            inside[: n - k + 1] &= pair_follows[k - 1 :]
        windows[:, k] = ids[k : n + k] * inside
    return windows


def _runs(parts: int, length: int, shortest: int, marked: np.ndarray | None = None):
    """Runs of all phrases of ``shortest`` to ``length`` words, or of those whose pairs are all marked."""

    def windows(ids: np.ndarray, dictionary: Dictionary) -> np.ndarray:
        ids = ids[ids != EMPTY]
        follows = None
        if marked is not None:
            hashes = np.array(dictionary.hashes)[ids]
            bit = (hashes ^ (np.r_[hashes[1:], np.uint64(0)] << np.uint64(1))) & np.uint64(PAIR_BITS - 1)
            follows = (marked[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        found = windows_of(ids, length, follows)
        return found[found[:, max(0, shortest - 1)] > 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, dictionary = PhraseTrie(length), Dictionary()
        for batch in batches:
            _, offsets = arrays.utf8(batch.column("text"))
            for i, j in arrays.row_groups(offsets, GROUP_BYTES):
                part, ids = batch.slice(i, j - i), []
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    words = text.encode().translate(CLEAN).replace(b"\n", b" \n ").split(b" ")
                    ids += [np.fromiter(map(dictionary.numbers(lang).__getitem__, words), np.int64, len(words)), [PIECE_END]]
                trie.add(windows(np.concatenate(ids), dictionary))
                if len(dictionary.words) > MOST_WORDS:
                    yield from sorted_runs(*trie.spill(0), dictionary, parts, shortest)
                    dictionary = Dictionary()
                elif len(trie) > FULL:
                    yield from sorted_runs(*trie.spill(FULL // 2), dictionary, parts, shortest)
        yield from sorted_runs(*trie.spill(0), dictionary, parts, shortest)

    return run


def sorted_runs(windows: np.ndarray, counts: np.ndarray, dictionary: Dictionary, parts: int, shortest: int) -> Iterator[pa.RecordBatch]:
    """The phrases that lead to the nodes of the given subtrees, in order, as one run for each partition."""
    if not len(windows):
        return
    words, langs = pa.array(dictionary.words, TEXT), pa.array(dictionary.langs, TEXT)
    first_words = pc.binary_join_element_wise(langs, words, pa.scalar("", TEXT))
    hashes, length = np.array(dictionary.hashes), windows.shape[1]
    rank = np.empty(len(words), np.uint64)
    rank[pc.sort_indices(first_words).to_numpy()] = np.arange(len(words), dtype=np.uint64)
    pairs = [rank[windows[:, k]] << np.uint64(32) | rank[windows[:, k + 1]] for k in range(0, length, 2)]
    order = np.lexsort(pairs[::-1])
    windows, counts = windows[order], counts[order]

    phrases, uses, hashed = [], [], []
    if shortest == 0:
        lang = langs.dictionary_encode()
        totals = np.bincount(lang.indices.to_numpy()[windows[:, 0]], counts).astype(np.int64)
        seen = np.flatnonzero(totals)
        phrases.append(lang.dictionary.take(pa.array(seen)))
        uses.append(totals[seen])
        hashed.append(np.fromiter(map(xxhash.xxh64_intdigest, phrases[0].to_pylist()), np.uint64, len(seen)))
    new, value = np.r_[True, np.zeros(len(windows) - 1, bool)], np.zeros(len(windows), np.uint64)
    for k in range(length):
        new[1:] |= windows[1:, k] != windows[:-1, k]
        value = arrays.mixed(value * arrays.BASE + hashes[windows[:, k]])
        if k + 1 < shortest:
            continue
        begins = np.flatnonzero(new)
        whole = windows[begins, k] > 0
        node = windows[begins[whole]]
        columns = [(words if i else first_words).take(pa.array(node[:, i])) for i in range(k + 1)]
        phrases.append(pc.binary_join_element_wise(*columns, pa.scalar(" ", TEXT)))
        uses.append(np.add.reduceat(counts, begins)[whole])
        hashed.append(value[begins[whole]])
    yield _cut_by_part(pa.concat_arrays(phrases), np.concatenate(uses), np.concatenate(hashed) % np.uint64(parts))


def _cut_by_part(phrases: pa.Array, counts: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(part, kind="stable")
    part, counts = part[order], counts[order]
    text, offsets = arrays.utf8(phrases.take(pa.array(order)))
    lengths = np.diff(offsets)
    begins = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    packed = lambda x: pa.compress(np.ascontiguousarray(x), "zstd", asbytes=True)
    rows = [
        (int(part[a]), b - a, packed(text[offsets[a] : offsets[b]]), offsets[b] - offsets[a], packed(lengths[a:b]), packed(counts[a:b]))
        for a, b in zip(begins, np.r_[begins[1:], len(part)])
    ]
    types = [pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", "n", "phrases", "phrase_bytes", "lengths", "counts"])


def _merge(least: int):
    def run(runs: pa.Table) -> pa.Table:
        phrases, counts = [], []
        for row in runs.to_pylist():
            text = pa.decompress(row["phrases"], row["phrase_bytes"], "zstd")
            lengths, uses = (np.frombuffer(pa.decompress(row[c], 8 * row["n"], "zstd"), np.int64) for c in ("lengths", "counts"))
            offsets = pa.py_buffer(np.r_[0, np.cumsum(lengths)])
            phrases.append(pa.Array.from_buffers(TEXT, row["n"], [None, offsets, text]))
            counts.append(pa.array(uses))
        merged = pa.table({"key": pa.chunked_array(phrases), "count": pa.chunked_array(counts)}).group_by("key").aggregate([("count", "sum")])
        keep = pc.or_(pc.greater_equal(merged["count_sum"], least), pc.ends_with(merged["key"], "\n"))
        found = merged.filter(keep)
        return pa.table({"key": found["key"].cast(pa.string()), "count": found["count_sum"]})

    return run
