"""Find benchmark items that stand in training documents, word for word or slightly edited.

Items and texts are compared as sequences of words, without regard to case and
punctuation. The CGK embedding turns edit distance into Hamming distance: it
walks along a sequence, writes down the word it stands on, and moves on or
stays by a random choice that depends on the step and the word. After an edit
two walks soon run in step again. Hash keys made of a few sampled places of
the embedding then find items for item-sized windows of a text, and the walks
are repeated until the wanted recall. Every other walk starts at the end, so
that edits crowded together at one end are still far from the start of half of
the walks. Each candidate is verified by its exact edit distance.

Windows are only taken where so many word triples of the items stand together
that an item within the allowed distance is possible at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierledger.llm import arrays

#: Places of an embedding that make up one key.
KEY_PLACES = 3
KEYS_PER_WALK = 4
#: A text is searched in pieces of this many words where no part of it can be ruled out.
PIECE_WORDS = 1 << 12
#: Items are matched in groups that hold at most this many bytes of text together.
GROUP_BYTES = 8_000_000
SCHEMA = "doc_id long, item_id long, distance int, start_word int, end_word int"

#: Values of bytes for hashing words: upper-case letters count as lower case, ASCII punctuation as nothing.
FOLDED = arrays.BYTE_VALUES.copy()
FOLDED[65:91] = FOLDED[97:123]
for _first, _last in ((33, 47), (58, 64), (91, 96), (123, 126)):
    FOLDED[_first : _last + 1] = 0


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """doc_id, item_id, distance and the words [start_word, end_word) where an item stands in a document.

    An item of n words matches where at most ``(1 - similarity) * n`` words are
    edited; each match is its best place in a stretch of text. NULL texts and
    items, and items without words, match nothing. Repeated rows are matched
    like any other. The benchmark is taken to the tasks in groups of bounded
    size; other columns of either table are not read.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    groups = math.ceil(size / GROUP_BYTES) or 1
    found = None
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toPandas().sort_values(["item_id", "text"])
        matcher = Matcher(rows["item_id"].tolist(), [t.encode() for t in rows["text"]], similarity, recall)
        part = texts.mapInArrow(matcher.run, SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    matches = benchmark_matches(docs, benchmark, **options).select(F.col("doc_id").alias("_leaking")).distinct()
    id_col = options.get("id_col", "doc_id")
    return docs.join(matches, docs[id_col] == matches["_leaking"], "left_anti")


def walk(words: np.ndarray, seed: int, steps: int) -> np.ndarray:
    """CGK embeddings of the rows of ``words``, which are padded with 0."""
    at, rows = np.zeros(len(words), np.int64), np.arange(len(words))
    out = np.zeros((len(words), steps), np.uint64)
    for step in range(steps):
        here = words[rows, np.minimum(at, words.shape[1] - 1)]
        here = np.where(at < words.shape[1], here, np.uint64(0))
        out[:, step] = here
        turn = np.uint64(arrays.mixed(np.array([seed * 100_003 + step + 1], np.uint64))[0])
        at += (arrays.mixed(here ^ turn) & np.uint64(1)).astype(np.int64)
    return out


def equal_places(words: int) -> float:
    """Share of equal places in two embeddings when a fifth of the words is edited, as measured on 15 to 200 words.

    It falls with the length, because each edit shifts the walks a little further apart.
    """
    return min(0.51, 0.51 * (words / 15) ** -0.28)


def edit_matches(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Smallest edit distance of the whole item to any stretch of the text that ends at each word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score, out = full, 0, n, []
    for word in text.tolist():
        equal = places.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(across | up) & full, up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((equal | down) | rise) & full, rise & (equal | down)
        out.append(score)
    return np.array(out)


class Matcher:
    """The prepared items; ``run`` matches documents against them inside a task."""

    def __init__(self, ids: list[int], texts: list[bytes], similarity: float, recall: float):
        hashed = [arrays.word_hashes(np.frombuffer(t, np.uint8), np.array([0, len(t)]), table=FOLDED)[0] for t in texts]
        kept = [(i, w) for i, w in zip(ids, hashed) if len(w)]
        self.ids, self.items = [i for i, _ in kept], [w for _, w in kept]
        self.allowed = [int((1 - similarity) * len(w) + 1e-9) for w in self.items]
        self.triples = np.zeros(1 << 22, bool)
        self.groups: dict[int, tuple[list[np.ndarray], list[dict[int, list[int]]]]] = {}
        self.window, self.least = 24, 24
        self.longest = max((len(w) + d for w, d in zip(self.items, self.allowed)), default=0)
        for number, words in enumerate(self.items):
            self.triples[self._triples(words)] = True
            n, d = len(words), self.allowed[number]
            self.least = min(self.least, math.ceil(max(0, n - 2 - 3 * d) / math.ceil((n + d) / self.window)))
        hashes = [np.unique(self._triples(w)) for w in self.items]
        self.triple_hash = np.concatenate([*hashes, np.empty(0, np.int64)])
        self.triple_item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        spare = [len(w) - 2 - len(h) for w, h in zip(self.items, hashes)]  # triples that an item repeats
        self.needed = np.array([len(w) - 2 - 3 * d - r for w, d, r in zip(self.items, self.allowed, spare)])
        self.sizes = np.array([len(w) for w in self.items])
        for size in np.unique(self.sizes).tolist():
            rng = np.random.default_rng(size)
            walks = math.ceil(math.log(1 - recall) / math.log(1 - equal_places(size) ** KEY_PLACES) / KEYS_PER_WALK)
            places = [rng.integers(0, 2 * size, (KEYS_PER_WALK, KEY_PLACES)) for _ in range(walks)]
            members = np.flatnonzero(self.sizes == size).tolist()
            rows = np.stack([self.items[i] for i in members])
            both = [np.pad(x, ((0, 0), (0, size))) for x in (rows, rows[:, ::-1])]
            tables: list[dict[int, list[int]]] = []
            for keys in self._keys(both, places):
                table: dict[int, list[int]] = {}
                for key, i in zip(keys.tolist(), members):
                    table.setdefault(key, []).append(i)
                tables.append(table)
            self.groups[size] = (places, tables)

    @staticmethod
    def _triples(words: np.ndarray) -> np.ndarray:
        """A 22-bit hash of every three consecutive words; an edit changes three of them at most."""
        return (arrays.mixed((words[:-2] * arrays.BASE + words[1:-1]) * arrays.BASE + words[2:]) >> np.uint64(42)).astype(np.int64)

    @staticmethod
    def _keys(both: list[np.ndarray], places: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Keys of the rows of word sequences, which are given forwards and backwards."""
        for seed, chosen in enumerate(places):
            rows = both[seed % 2]
            embedded = walk(rows, seed, rows.shape[1])
            for key in chosen:
                value = np.zeros(len(rows), np.uint64)
                for place in key:
                    value = arrays.mixed(value * arrays.BASE + embedded[:, place])
                yield value

    def stretches(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, start, end) of the stretches of words in which an item can stand."""
        if self.least <= 0:
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                yield from ((row, at, min(b, at + PIECE_WORDS + self.longest)) for at in range(a, b, PIECE_WORDS))
            return
        if len(words) < 3:
            return
        known = self.triples[self._triples(words)]
        total = np.r_[0, np.cumsum(known)]
        ends = np.minimum(np.arange(len(known)) + self.window, len(known))
        dense = np.flatnonzero(total[ends] - total[:-1] >= self.least)
        if not len(dense):
            return
        reach = self.longest + self.window
        row = np.searchsorted(bounds, dense, "right") - 1
        new = np.r_[True, (np.diff(dense) > reach) | (np.diff(row) > 0)]
        lasts = dense[np.r_[new[1:], True]]
        for r, a, b in zip(row[new].tolist(), dense[new].tolist(), lasts.tolist()):
            yield r, max(int(bounds[r]), a - reach), min(int(bounds[r + 1]), b + reach)

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, distance, start, end) of the items found in one stretch of words.

        Only items of which enough triples occur are looked for. The walks go on
        until each has shared a key with some window and been verified.
        """
        seen = self._triples(words)
        near = np.bincount(self.triple_item[np.isin(self.triple_hash, seen)], minlength=len(self.items))
        possible = np.flatnonzero(near >= self.needed)
        for size in np.unique(self.sizes[possible]).tolist():
            places, tables = self.groups[size]
            waiting = set(possible[self.sizes[possible] == size].tolist())
            both = [np.lib.stride_tricks.sliding_window_view(np.pad(x, (0, 2 * size)), 2 * size)[: len(x)] for x in (words, words[::-1])]
            for keys, table in zip(self._keys(both, places), tables):
                candidates = {i for key in set(keys.tolist()) & table.keys() for i in table[key]} & waiting
                for i in sorted(candidates):
                    distance = edit_matches(self.items[i], words)
                    end = int(distance.argmin())
                    if distance[end] <= self.allowed[i]:
                        back = edit_matches(self.items[i][::-1], words[: end + 1][::-1])
                        yield self.ids[i], int(distance[end]), end - int(back.argmin()), end + 1
                waiting -= candidates
                if not waiting:
                    break

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column("text"))
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for i, j in arrays.row_groups(offsets) if self.items else ():
                words, bounds = arrays.word_hashes(data, offsets[i : j + 1], table=FOLDED)
                for row, a, b in self.stretches(words, bounds):
                    for item, distance, start, end in self.matches(words[a:b]):
                        here = (distance, start + a - int(bounds[row]), end + a - int(bounds[row]))
                        best[i + row, item] = min(here, best.get((i + row, item), here))
            rows = pa.array([row for row, _ in best], pa.int64())
            columns = [[item for _, item in best], *zip(*best.values())] if best else [[]] * 4
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.record_batch(
                [batch.column("doc_id").take(rows), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "item_id", "distance", "start_word", "end_word"],
            )
