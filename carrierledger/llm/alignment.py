"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut the same bytes, so every token of one side overlaps one or
more tokens of the other. Within a batch each token looks up the token of the
other side that covers its first byte, by an as-of merge keyed by document.
Both directions together give every overlap, because of two tokens that overlap
one begins inside the other. Where tokens of both sides end together, the
text is cut into groups, the shortest stretches that both sides can express.

Corpus-wide, an id pair counts how many overlaps hold it. Texts are worked on in
blocks that keep their overlaps as references to a list of the block's distinct
pairs, so only that list meets the counts of other blocks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.llm import arrays, tokenization
from carrierledger.plans import storage

#: Bytes of text in a block, and bytes that are aligned together; a longer text stands alone.
BLOCK_BYTES = 1 << 23
GROUP_BYTES = 1 << 20
SPACE = "▁"
DOC_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pairs array<long>, uses array<long>, links binary"
)
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Side:
    """Token bytes of one tokenizer, and the decimal ids that describe groups."""

    def __init__(self, pieces: list[bytes], ends: str):
        self.pieces = pieces
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.words = pa.array([f"{i}{end}" for i in range(len(pieces)) for end in ("," + ends)])


class Tokenizers:
    """Side A: byte-level BPE. Side B: a piece vocabulary that puts a space before the text."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.encoding = tokenization.load(byte_vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(piece_model))
        special = self.encoding.special_tokens_set
        tokens = [b""] * self.encoding.n_vocab
        for token, i in self.encoding._mergeable_ranks.items():
            tokens[i] = token
        for token in special:
            tokens[self.encoding.encode_single_token(token)] = token.encode()
        self.a = Side(tokens, "|")
        n = self.pieces.get_piece_size()
        as_bytes = lambda i: bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else self.pieces.id_to_piece(i).replace(SPACE, " ").encode()
        self.b = Side([as_bytes(i) for i in range(n)], ";")

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides; a text that either side cannot give back has none."""
        spaced = [" " + t for t in texts]
        a, b = [self.encoding.encode_ordinary(t) for t in spaced], self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(spaced):
            whole = text.encode()
            if text == " " or b"".join(map(self.a.pieces.__getitem__, a[i])) != whole or b"".join(map(self.b.pieces.__getitem__, b[i])) != whole:
                a[i], b[i] = [], []
        return a, b


def align_tokenizers(
    spark: SparkSession,
    docs: DataFrame,
    byte_tokenizer_file: str,
    piece_tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per row of ``docs``: how its two token sequences align, and how usual its overlapping pairs are in the corpus.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between common
    ends, ``n_links`` overlapping token pairs. ``count_sum`` adds up the links'
    corpus-wide pair counts; ``n_best`` counts links whose pair is the most
    frequent of its B id, ties included. ``groups_sha256`` is a digest of the
    groups as ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL, empty, or changed by a tokenizer's normalisation have
    zeros and an empty digest. Rows that repeat each count. Other columns of
    ``docs`` are not read.
    """
    with open(byte_tokenizer_file, encoding="utf-8") as file:
        byte_vocabulary = file.read()
    with open(piece_tokenizer_file, "rb") as file:
        piece_model = base64.b64encode(file.read()).decode()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = storage.new_run_folder(spark, "alignment")
    blocks = storage.write_and_read(spark, texts.mapInArrow(_blocks(byte_vocabulary, piece_model, block_bytes), BLOCK_SCHEMA), f"{folder}/blocks")
    counts = storage.write_and_read(spark, pair_counts(blocks), f"{folder}/counts")
    listed = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    known = listed.join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "n", "best")).alias("counts"))
    return blocks.drop("pairs", "uses").join(known, "block", "left").mapInArrow(_per_document, RESULT_SCHEMA)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """pair (A id in the high half, B id in the low half), its links in the corpus, and whether no pair of its B id has more."""
    used = blocks.select(F.explode(F.arrays_zip("pairs", "uses")).alias("u"))
    counts = used.groupBy(F.col("u.pairs").alias("pair")).agg(F.sum("u.uses").alias("n"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id")
    most = counts.groupBy(b_id).agg(F.max("n").alias("most"))
    return counts.withColumn("b_id", b_id).join(most, "b_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _blocks(byte_vocabulary: str, piece_model: str, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = Tokenizers(byte_vocabulary, piece_model), 0
        for batch in batches:
            _, offsets = arrays.utf8(batch.column("text"))
            for i, j in arrays.row_groups(offsets, block_bytes):
                rows, links = [], []
                for k, m in arrays.row_groups(offsets[i : j + 1], min(GROUP_BYTES, block_bytes // 4)):
                    facts, found = align_texts(tokenizers, batch.column("text").slice(i + k, m - k).to_pylist())
                    rows.append(facts)
                    links.append(found)
                yield _block((TaskContext.get().partitionId() << 32) + number, batch.column("doc_id").slice(i, j - i), rows, np.concatenate(links))
                number += 1

    return run


def _block(block: int, doc_ids: pa.Array, rows: list[tuple], links: np.ndarray) -> pa.RecordBatch:
    """One row: the facts of each document, the distinct pairs, and for each link the place of its pair, packed."""
    codes = pa.array(links).dictionary_encode()
    places, pairs = codes.indices.to_numpy(), codes.dictionary
    uses = np.bincount(places, minlength=len(pairs))
    columns = [np.concatenate(c) for c in zip(*(r[:4] for r in rows))]
    digests = [d for r in rows for d in r[4]]
    values = [block, doc_ids, *columns, digests, pairs, uses, pack(places)]
    types = [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), *[pa.list_(pa.int64())] * 2, pa.binary()]
    names = ["block", "doc_ids", *DOC_COLUMNS[1:], "pairs", "uses", "links"]
    return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)


def pack(places: np.ndarray) -> bytes:
    """Small numbers in few bytes: all low bytes, then all next ones, compressed."""
    planes = np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(places).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def align_texts(tokenizers: Tokenizers, texts: list[str]) -> tuple[tuple, np.ndarray]:
    """(n_a, n_b, n_groups, n_links, digests) with an entry per text, and the id pair of every link, text by text."""
    a_ids, b_ids = tokenizers.encode(texts)
    a, b = (_tokens(ids, side) for ids, side in ((a_ids, tokenizers.a), (b_ids, tokenizers.b)))
    links = overlaps(a, b)
    is_end = np.zeros(int(a["end"].max() if len(a) else 0) + 1, bool)
    is_end[b["end"]] = True
    a["closes"] = is_end[a["end"]]
    is_end[:] = False
    is_end[a["end"]] = True
    b["closes"] = is_end[b["end"]]
    count = lambda rows: np.bincount(rows, minlength=len(texts))
    facts = (count(a["doc"]), count(b["doc"]), count(a["doc"][a["closes"]]), count(links["doc"]), _digests(tokenizers, a, b, len(texts)))
    return facts, (links["a_id"].to_numpy() << 32) | links["b_id"].to_numpy()


def _tokens(ids: list[list[int]], side: Side) -> pd.DataFrame:
    """One row per token: document, id, and its first byte and end on the line of all texts."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
    end = np.cumsum(side.lengths[flat])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(d) for d in ids]), "id": flat, "start": end - side.lengths[flat], "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """doc, a_id and b_id of every pair of tokens that share a byte, in the order of documents."""
    a, b = (t[["doc", "start", "id"]].rename(columns={"id": f"{side}_id"}) for t, side in ((a, "a"), (b, "b")))
    covered = lambda x, y: pd.merge_asof(x, y.assign(begin=y["start"]), on="start", by="doc")
    ahead, back = covered(a, b), covered(b, a)
    both = pd.concat([ahead, back[back["begin"] != back["start"]]])[["doc", "a_id", "b_id"]]
    return both.sort_values("doc", kind="stable").astype(np.int64)


def _digests(tokenizers: Tokenizers, a: pd.DataFrame, b: pd.DataFrame, n_texts: int) -> list[str]:
    """The digest of each text's groups. All ids stand in one long string, of which each text has a part."""
    group = lambda t: np.cumsum(t["closes"].to_numpy()) - t["closes"].to_numpy()
    order = np.argsort(np.r_[2 * group(a), 2 * group(b) + 1], kind="stable")
    words = pa.concat_arrays([tokenizers.a.words, tokenizers.b.words])
    word = np.r_[2 * a["id"].to_numpy() + a["closes"], len(tokenizers.a.words) + 2 * b["id"].to_numpy() + b["closes"]][order]
    data, places = arrays.utf8(words.take(pa.array(word)))
    tokens = np.bincount(a["doc"], minlength=n_texts) + np.bincount(b["doc"], minlength=n_texts)
    cuts = places[np.r_[0, np.cumsum(tokens)]]
    return [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            known = row["counts"].values
            n, best = np.zeros(len(known or ()), np.int64), np.zeros(len(known or ()), bool)
            if known is not None:
                place = known.field("place").to_numpy()
                n[place], best[place] = known.field("n").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
            links = unpack(row["links"].as_py())
            ends = np.r_[0, np.cumsum(row["n_links"].values.to_numpy())]
            total = lambda x: pa.array(np.diff(np.r_[0, np.cumsum(x[links], dtype=np.int64)][ends]))
            columns = {"doc_id": row["doc_ids"].values, "n_best": total(best), "count_sum": total(n)}
            columns |= {name: row[name].values for name in DOC_COLUMNS[1:]}
            names = [part.split()[0] for part in RESULT_SCHEMA.split(", ")]
            yield pa.record_batch([columns[name] for name in names], names)
