"""Score texts for quality with a small convolutional network over bytes, in numpy.

Learned filters slide over overlapping chunks of a few bytes and cover the
whole text. The strongest response of each filter anywhere in the text is kept
and the responses are combined into one probability. A filter is a table of
weights by place and byte value, so applying it means adding up table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.llm import arrays

WIDTH = 6
STRIDE = 3
FILTERS = 16
#: Documents with at least this score are good enough to keep.
KEEP_FROM = 0.3


@dataclass
class Network:
    """``tables[place, byte]`` holds what a byte adds to each filter; ``out`` combines the filters."""

    tables: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: float

    @classmethod
    def untrained(cls, seed: int = 1) -> Network:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            rng.normal(0, 0.3, FILTERS).astype(np.float32),
            0.0,
        )

    def responses(self, data: np.ndarray) -> np.ndarray:
        """The response of every filter to every chunk of one text, which is padded with spaces."""
        short = max(WIDTH - len(data), -(len(data) - WIDTH) % STRIDE)
        data = np.r_[data, np.full(short, 32, np.uint8)]
        chunks = (len(data) - WIDTH) // STRIDE + 1
        total = self.tables[0][data[0 : chunks * STRIDE : STRIDE]]
        for place in range(1, WIDTH):
            total += self.tables[place][data[place : place + chunks * STRIDE : STRIDE]]
        return total

    def strongest(self, data: np.ndarray, part: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in the whole text, and the byte where its chunk begins."""
        best, at = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        part -= part % STRIDE
        for start in range(0, max(1, len(data) - WIDTH + STRIDE), part):
            found = self.responses(data[start : start + part + WIDTH - STRIDE])
            place = found.argmax(0)
            value = found[place, np.arange(FILTERS)]
            better = value > best
            best[better], at[better] = value[better], start + place[better] * STRIDE
        return best, at

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.tanh(strongest + self.bias) @ self.out + self.offset).astype(np.float64)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit a network by Adam on the cross-entropy; both classes weigh the same.

    Without rows of both classes it returns a network that answers with their share (1 without rows).
    """
    net = Network.untrained(seed)
    positive = labels.mean() if len(labels) else 1.0
    if positive in (0.0, 1.0):
        net.out[:], net.offset = 0, 10.0 if positive else -10.0
        return net
    weight = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive))
    data = [np.frombuffer(t.ljust(WIDTH), np.uint8) for t in texts]
    rng = np.random.default_rng(seed)
    params = [net.tables, net.bias, net.out, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    filters, step = np.arange(FILTERS), 0
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            grads = [np.zeros_like(p) for p in params]
            for i in batch:
                strongest, at = net.strongest(data[i])
                hidden = np.tanh(strongest + net.bias)
                score = 1 / (1 + np.exp(-float(hidden @ net.out + params[3][0])))
                error = (score - labels[i]) * weight[i] / len(batch)
                back = error * net.out * (1 - hidden**2)
                for place in range(WIDTH):
                    byte = np.where(at + place < len(data[i]), data[i][np.minimum(at + place, len(data[i]) - 1)], 32)
                    grads[0][place, byte, filters] += back
                grads[1] += back
                grads[2] += error * hidden
                grads[3] += error
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.offset = float(params[3][0])
    return net


def held_out(id_col: str = "doc_id"):
    """One document in five, chosen by a checksum of its id, is never learned from."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = 3000, longest: int = 100_000) -> Network:
    """Learn ``labels.quality`` from at most ``rows`` labelled documents that are not held out.

    The sample holds as many documents of either quality as there are, up to
    half of ``rows`` each, all of them whole. Texts of more than ``longest``
    characters are not learned from, so what comes to the driver is bounded.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select(F.col("doc_id").alias("id"), "quality")
    known = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"))
    chosen = known.where("quality = 0").limit(rows // 2).unionByName(known.where("quality = 1").limit(rows // 2))
    sample = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .where(F.length("text") <= longest)
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
        .select("id", "text", "quality")
        .toPandas()
        .sort_values(["id", "text"])
    )
    return train([t.encode() for t in sample["text"]], sample["quality"].to_numpy(np.float64))


def _scores(network: Network, texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.utf8(texts)
    strongest = [network.strongest(data[a:b])[0] for a, b in zip(offsets, offsets[1:])]
    return network.probability(np.array(strongest, np.float32).reshape(-1, FILTERS))


def score_texts(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every whole text. NULL and empty texts are scored as blank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(_scores(network, batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, network: Network, least: float = KEEP_FROM, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(network, batch.column(text_col)) >= least))

    return docs.mapInArrow(run, docs.schema)
