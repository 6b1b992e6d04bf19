"""Find embeddings that point in nearly the same direction.

A filter is a spherical cap around a direction: it holds the vectors whose
product with the direction exceeds a threshold. Close vectors are likely to
fall into the same caps. Directions come from random product codes: the rotated
vector is divided into blocks, each with its own random code words, and every
combination of one word per block is a direction. So there are millions of
caps, yet those that hold a vector are listed from a few tables of partial
products. The threshold is set for each vector so that a fixed number of caps
holds it. Vectors that share a cap are compared by sketches of one byte a
number first, and exactly where these leave it open.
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

BLOCKS = 4
#: Caps are made so narrow that one holds about this many vectors.
PER_CAP = 256


class Caps:
    """The caps of one random rotation for vectors of ``dims`` numbers."""

    def __init__(self, dims: int, words: int, seed: int):
        rng = np.random.default_rng([seed, dims])
        self.rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        self.parts = np.array_split(np.arange(dims), BLOCKS)
        codes = [rng.normal(size=(len(part), words)) for part in self.parts]
        self.codes = [c / np.maximum(np.linalg.norm(c, axis=0), 1e-12) for c in codes]
        self.words = words

    def holding(self, units: np.ndarray, caps: int) -> np.ndarray:
        """For each unit vector the numbers of the ``caps`` caps that it lies deepest in."""
        turned = units @ self.rotation
        out = np.empty((len(units), caps), np.int64)
        for row, (a, b, c, d) in enumerate(zip(*(turned[:, part] @ code for part, code in zip(self.parts, self.codes)))):
            left, right = np.add.outer(a, b).ravel(), np.add.outer(c, d).ravel()
            i, j = np.argpartition(-left, caps)[:caps], np.argpartition(-right, caps)[:caps]
            best = np.argpartition(-np.add.outer(left[i], right[j]).ravel(), caps)[:caps]
            out[row] = i[best // caps] * self.words**2 + j[best % caps]
        return out


def similar_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    cosine: float = 0.9,
    rotations: int = 4,
    caps: int = 6,
    words: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    ``n_links`` counts the other vectors found at ``cosine`` or more, computed
    in double precision; ``component_id`` is the smallest id connected by such
    links. NULL, empty and zero vectors and those with NULL or non-finite
    numbers link with nothing, nor do vectors of different length, nor rows
    without an id. Rows that repeat an id count as one vector.

    Each of the ``rotations`` has ``words ** 4`` caps, by default as many as keep
    them small for the number of vectors. More ``caps`` per vector or more
    rotations find more of the pairs close to the threshold; what is sent
    between tasks grows with their product.
    """
    kind = vectors.select(vector_col).schema[0].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("vector"))
    usable = rows.where(
        F.col("vec_id").isNotNull()
        & (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    folder = storage.new_run_folder(spark, "similar_vectors")
    keyed = usable.mapInArrow(_keys, f"vec_id long, vector_key binary, vector {kind}")
    keyed = storage.write_and_read(spark, keyed, f"{folder}/vectors")
    classes = keyed.groupBy("vector_key").agg(F.min("vec_id").alias("item"), F.countDistinct("vec_id").alias("copies"))
    classes = storage.write_and_read(spark, classes, f"{folder}/classes")
    firsts = keyed.join(classes, "vector_key").where("vec_id = item").dropDuplicates(["item", "vector_key"]).select("item", "copies", "vector")
    firsts = storage.write_and_read(spark, firsts, f"{folder}/firsts")
    words = words or words_for(firsts.count(), caps)
    members = firsts.mapInArrow(_caps(rotations, words, caps), "bucket long, item long, sketch binary")
    linked = bucket_join.linked_by_sketch(spark, members, lambda items: firsts.join(items, "item"), _may_reach(cosine), _cosine(cosine))
    linked = storage.write_and_read(spark, linked, f"{folder}/links")
    groups = connected_components(spark, linked.where("other IS NOT NULL").select(F.col("item").alias("a"), F.col("other").alias("b")))
    links = linked.groupBy("item").agg(F.sum("links").alias("links"))
    found = (
        classes.join(links, "item", "left")
        .join(groups, F.col("item") == F.col("node"), "left")
        .select("vector_key", F.coalesce("component", "item").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    per_id = keyed.join(found, "vector_key").groupBy("vec_id").agg(F.min("component").alias("component"), F.max("links").alias("links"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(per_id, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def words_for(vectors: int, caps: int) -> int:
    """Code words per block with which a cap holds about ``PER_CAP`` vectors."""
    return max(4, math.ceil((vectors * caps / PER_CAP) ** (1 / BLOCKS)))


def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a list column in one array, and where each row begins."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]


def units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; very large and very small numbers are scaled first."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sketches(unit: np.ndarray) -> np.ndarray:
    """Unit vectors in one byte a number, after four bytes that give the size of a step."""
    step = (np.abs(unit).max(1, keepdims=True) / 127).astype(np.float32)
    steps = np.clip(np.rint(unit / step), -127, 127).astype(np.int8)
    return np.concatenate([step.view(np.uint8), steps.view(np.uint8)], 1)


def may_reach(sketch: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of sketched unit vectors can have a cosine of ``least``; no such pair is missed."""
    step = np.ascontiguousarray(sketch[:, :4]).view(np.float32)
    rough = sketch[:, 4:].view(np.int8) * step
    # A number is off by half a step at most, so a vector by this much.
    off = step * np.float32(math.sqrt(rough.shape[1]) / 2)
    return rough @ rough.T + off + off.T + off * off.T >= least - 1e-4


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, begin = matrix(batch.column("vector"))
        keys = [xxhash.xxh3_128_digest(values[a:b].tobytes()) for a, b in zip(begin, begin[1:])]
        yield pa.record_batch([batch.column("vec_id"), pa.array(keys, pa.binary()), batch.column("vector")], ["vec_id", "vector_key", "vector"])


def _caps(rotations: int, words: int, caps: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, int], Caps] = {}
        for batch in batches:
            values, begin = matrix(batch.column("vector"))
            items, sizes = batch.column("item").to_numpy(), np.diff(begin)
            for dims in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == dims)
                unit = units(values[begin[rows][:, None] + np.arange(dims)])
                short = np.repeat(sketches(unit), caps, 0)
                ends = pa.py_buffer(np.arange(len(short) + 1, dtype=np.int32) * np.int32(short.shape[1]))
                short = pa.Array.from_buffers(pa.binary(), len(short), [None, ends, pa.py_buffer(short)])
                for turn in range(rotations):
                    if (turn, dims) not in known:
                        known[turn, dims] = Caps(dims, words, turn)
                    found = known[turn, dims].holding(unit, caps).astype(np.uint64)
                    number = arrays.mixed(found * np.uint64(rotations) + np.uint64(turn) ^ np.uint64(dims << 40))
                    yield pa.record_batch([arrays.signed(number.ravel()), pa.array(np.repeat(items[rows], caps)), short], ["bucket", "item", "sketch"])

    return run


def _may_reach(least: float):
    def possible(table: pa.Table) -> np.ndarray:
        # All vectors of a bucket have the same length.
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8)
        return may_reach(sketch.reshape(table.num_rows, -1), least)

    return possible


def _cosine(least: float):
    def similar(table: pa.Table) -> np.ndarray:
        values, begin = matrix(table.column("vector"))
        sizes = np.diff(begin)
        out = np.zeros((table.num_rows,) * 2, bool)
        for dims in np.unique(sizes):
            rows = np.flatnonzero(sizes == dims)
            unit = units(values[begin[rows][:, None] + np.arange(dims)])
            out[np.ix_(rows, rows)] = unit @ unit.T >= least
        return out

    return similar
