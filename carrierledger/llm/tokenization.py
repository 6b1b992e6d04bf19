"""Encode texts with a byte-level BPE vocabulary, and decode them again.

The vocabulary splits text into words, runs of digits, of signs and of white
space before it merges bytes, so ordinary text of any length is encoded in one
go. A single run that is very long (a megabyte of letters without a space) is
encoded by tree concatenation instead: its pieces are encoded in parallel, and
neighbours are joined pairwise. Around each join the last tokens of the left
and the first tokens of the right side are encoded again as one text, over a
growing window, until it begins and ends with the tokens that both sides have
there. From then on both sides agree with the encoding of the whole.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.llm import arrays
from carrierledger.plans import storage

#: How the vocabulary's byte-level splitter divides text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of more bytes than this are encoded in pieces.
PIECE_BYTES = 16_384
IDS_SCHEMA = "doc_id long, text_key int, ids array<int>"
PIECE_SCHEMA = "doc_id long, text_key int, place int, joined boolean, ends array<int>, piece binary"


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the rest for characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def load(vocabulary: str) -> tiktoken.Encoding:
    """The encoder for the content of a tokenizer file whose ids follow its merge order."""
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    as_byte = printable_bytes()
    ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_texts(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """doc_id, text_key and the token ids of every whole text, one row per row of ``docs``.

    NULL and empty texts have no ids. Special tokens written out in a text
    become their id. Other columns of ``docs`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    texts = arrays.texts_by_key(docs, id_col, text_col)
    # One row per text, with NULL ids where a long run is left to encode in pieces.
    folder = storage.new_run_folder(spark, "long_runs")
    pieces = storage.write_and_read(spark, texts.mapInArrow(_long_run_pieces(piece_bytes), PIECE_SCHEMA), f"{folder}/pieces")
    direct = texts.mapInArrow(_encode_plain(vocabulary, piece_bytes), IDS_SCHEMA)
    if pieces.isEmpty():
        return arrays.with_missing_ids(direct)
    encoded = pieces.repartition("doc_id", "text_key", "place").mapInArrow(
        _encode_pieces(vocabulary), "doc_id long, text_key int, place int, joined boolean, ids array<int>"
    )
    whole = (
        encoded.groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(F.struct("place", "joined", "ids"))).alias("pieces"))
        .mapInArrow(_join_pieces(vocabulary), "doc_id long, text_key int, long_ids array<int>")
    )
    every = direct.join(whole, ["doc_id", "text_key"], "left")
    return arrays.with_missing_ids(every.select("doc_id", "text_key", F.coalesce("ids", "long_ids").alias("ids")))


def has_long_run(data: np.ndarray, limit: int) -> bool:
    """Whether more than ``limit`` bytes follow each other without a change between space and other text."""
    if len(data) <= limit:
        return False
    space = arrays.IS_SPACE[data]
    changes = np.flatnonzero(space[1:] != space[:-1])
    return bool(np.diff(np.r_[-1, changes, len(data) - 1]).max() > limit)


def runs_of(text: str, special: tuple[str, ...] = ()) -> Iterator[str]:
    """The runs that BPE never merges across; special tokens stand alone."""
    parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text) if special else [text]
    for part in parts:
        yield from [part] if part in special else regex.findall(SPLIT, part)


def _long_run_pieces(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column("text"))
            for i in np.flatnonzero(np.diff(offsets) > limit):
                if not has_long_run(data[offsets[i] : offsets[i + 1]], limit):
                    continue
                rows = list(cut_runs(batch.column("text")[int(i)].as_py(), limit))
                same = pa.array(np.full(len(rows), i))
                joined, ends, pieces = zip(*rows)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(same),
                        batch.column("text_key").take(same),
                        pa.array(range(len(rows)), pa.int32()),
                        pa.array(joined),
                        pa.array(ends, pa.list_(pa.int32())),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["doc_id", "text_key", "place", "joined", "ends", "piece"],
                )

    return run


def cut_runs(text: str, limit: int) -> Iterator[tuple[bool, list[int], bytes]]:
    """(joined, ends, bytes): pieces of a long run, or short runs together with where each ends.

    ``joined`` says that a piece goes on in the run of the piece before.
    """
    ends, short = [], b""
    for run in runs_of(text, ("<|endoftext|>",)):
        data = run.encode()
        if len(data) <= limit:
            short += data
            ends.append(len(short))
            if len(short) > limit:
                yield False, ends, short
                ends, short = [], b""
            continue
        if ends:
            yield False, ends, short
            ends, short = [], b""
        count = 1
        while len(data) > limit * count:
            count *= 2
        cuts = [len(data) * i // count for i in range(count + 1)]
        for a, b in zip(cuts, cuts[1:]):
            yield a > 0, [b - a], data[a:b]
    if ends:
        yield False, ends, short


def _encode_plain(vocabulary: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = functools.partial(load(vocabulary).encode, allowed_special="all")
        for batch in batches:
            data, offsets = arrays.utf8(batch.column("text"))
            for i, j in arrays.row_groups(offsets, 1 << 20):
                ids = [
                    None if has_long_run(data[offsets[k] : offsets[k + 1]], limit) else np.array(encode(batch.column("text")[k].as_py()), np.int32)
                    for k in range(i, j)
                ]
                part = batch.slice(i, j - i)
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("text_key"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "text_key", "ids"]
                )

    return run


def _encode_pieces(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = run_encoder(load(vocabulary))
        for batch in batches:
            ids = []
            for ends, piece in zip(batch.column("ends").to_pylist(), batch.column("piece").to_pylist()):
                ids.append([t for a, b in zip([0, *ends], ends) for t in encode(piece[a:b])])
            columns = [batch.column(c) for c in ("doc_id", "text_key", "place", "joined")]
            yield pa.record_batch([*columns, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "text_key", "place", "joined", "ids"])

    return run


def run_encoder(encoding: tiktoken.Encoding) -> Callable[[bytes], list[int]]:
    """Encode the bytes of one run, or of a part of one, without splitting it further."""
    special = {t.encode(): encoding.encode_single_token(t) for t in encoding.special_tokens_set}
    return lambda data: [special[data]] if data in special else encoding._encode_single_piece(data)


def join_sides(left: list[int], right: list[int], encode: Callable[[bytes], list[int]], text_of: Callable[[list[int]], bytes]) -> list[int]:
    """The encoding of two neighbouring texts from the encodings of each.

    Tokens are an encoding of their text exactly if each pair of neighbours is
    one of its own, so a window that keeps its outermost tokens settles the join.
    """
    n = 2
    while True:
        a, b = left[-n:], right[:n]
        middle = encode(text_of(a + b))
        if (n >= len(left) or middle[0] == a[0]) and (n >= len(right) or middle[-1] == b[-1]):
            return left[: len(left) - len(a)] + middle + right[len(b) :]
        n *= 2


def join_tree(parts: list[list[int]], encode: Callable, text_of: Callable) -> list[int]:
    while len(parts) > 1:
        pairs = [join_sides(a, b, encode, text_of) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


def _join_pieces(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(vocabulary)
        encode = run_encoder(encoding)
        for batch in batches:
            out = []
            for pieces in batch.column("pieces"):
                runs: list[list[list[int]]] = []
                for piece in pieces.as_py():
                    if piece["joined"]:
                        runs[-1].append(piece["ids"])
                    else:
                        runs.append([piece["ids"]])
                out.append([t for parts in runs for t in join_tree(parts, encode, encoding.decode_bytes)])
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(out, pa.list_(pa.int32()))], ["doc_id", "text_key", "long_ids"]
            )

    return run


def decode_ids(ids: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and ``decoded``, the text of the ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load(vocabulary).decode_bytes
        for batch in batches:
            column = batch.column("ids")
            flat, offsets = column.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.r_[0, np.cumsum(column.value_lengths().fill_null(0))]
            rows = [flat[a:b] for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array([len(r) for r in rows], pa.int64()),
                    pa.array([hashlib.sha256(r.tobytes()).hexdigest() for r in rows], pa.string()),
                    pa.array([decode(r.tolist()).decode("utf-8", "replace") for r in rows], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded"],
            )

    return ids.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded string")
