"""Texts as numpy arrays inside tasks: bytes, words, and blocks of windows around shared anchors.

Repeated windows (400 bytes, 20 words) are found without comparing every
window: each window is assigned to the gram inside it with the smallest hash,
its anchor. Equal windows have equal anchors wherever they stand, so windows
can only be equal if their anchors' grams are. Neighbouring windows mostly
share their anchor and form one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
#: One random odd number per byte value, the same in every task.
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: ASCII white space separates words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 1 << 16


#: Stands for a missing id inside joins, so that no join has to filter NULLs and all can share one shuffle of the texts.
NO_ID = -(2**63)


def texts_by_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_key, text: NULL texts count as empty; the key tells apart texts under a repeated or missing id."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID).cast("long"))
    return docs.select(doc_id.alias("doc_id"), F.hash(text).alias("text_key"), text.alias("text"))


def with_missing_ids(result: DataFrame) -> DataFrame:
    """The rows of a result with NULL again where ``texts_by_key`` found no id."""
    return result.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def row_groups(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive rows of about ``size`` bytes together; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, j
        i = j


def byte_ranges(offsets: np.ndarray, overlap: int, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of bytes to look at together. Long texts are cut; each cut repeats ``overlap`` bytes."""
    for i, j in row_groups(offsets, size):
        start, end = int(offsets[i]), int(offsets[j])
        step = size if end - start > size else max(1, end - start)
        for at in range(start, end, step):
            yield at, min(at + step + overlap, end)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 1 << 22:
            _powers[int(base)] = have
    return have[:n]


def inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """Rabin-Karp hash of values[start:end] for each span, from one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(inverse(base), len(values) + 1)[starts])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, base: np.uint64 = BASE, table: np.ndarray = BYTE_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the rows, and the word count at which each row begins."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    part = data[lo:hi]
    bounds = offsets - lo
    word = ~IS_SPACE[part]
    first = word.copy()
    first[1:] &= ~word[:-1]
    cuts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[cuts] = word[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = table[part] * word
    sums = np.add.reduceat(values * powers(base, len(part)), starts)
    return mixed(sums * powers(inverse(base), len(part))[starts]), np.searchsorted(starts, bounds)


def gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every ``gram`` consecutive values; ``gram`` is a power of two."""
    out, step = values, 1
    while step < gram:
        out = out[:-step] * np.uint64(pow(int(BASE), step, 1 << 64)) + out[step:]
        step *= 2
    return mixed(out)


def window_blocks(
    values: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start, anchor and anchor hash of each block of windows.

    ``bounds`` are the row limits inside ``values``; no window crosses one.
    Anchors depend only on what stands in the window (the leftmost of equal
    hashes), so equal windows have equal anchors in any text.
    """
    n = len(values) - window + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    hashes = gram_hashes(values, gram)
    least, width, done = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64), window - gram + 1, 1
    while 2 * done <= width:
        least, done = np.minimum(least[:-done], least[done:]), 2 * done
    if done < width:
        least = np.minimum(least[: -(width - done)], least[width - done :])
    anchor = (least & LOW).astype(np.int64)
    inside = np.ones(n + 1, bool)
    inside[n] = False
    for end in bounds[1:]:
        inside[max(0, end - window + 1) : end] = False
    new = np.ones(n + 1, bool)
    new[1:n] = (anchor[1:] != anchor[:-1]) | ~inside[: n - 1]
    first = np.flatnonzero(inside & new)
    last = np.flatnonzero(inside[:n] & (new[1:] | ~inside[1:]))
    return first, last, anchor[first], hashes[anchor[first]]


def merged(spans: np.ndarray) -> np.ndarray:
    """Union of [start, end) spans as disjoint spans in order; touching spans are joined."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.c_[spans[new, 0], reach[np.r_[new[1:], True]]]


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))
