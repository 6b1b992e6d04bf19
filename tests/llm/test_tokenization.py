"""Encoding and decoding against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from carrierledger.llm import tokenization

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "the", "The ", " ", "  ", "\n", "\t", "'s", "'", "!!", "1", "234", "é", "ß", "漢字", "🙂", " ", "　", "<|endoftext|>", "<|end", "ing", "tion", "\x00"]


@pytest.fixture(scope="module")
def reference() -> Tokenizer:
    return Tokenizer.from_file(FILE)


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(400)]
    long = ["a" * 5000, "ab" * 4000 + " x", " " * 3000 + "y", "!?" * 2500 + "'s", "".join(rng.choices("abcdefgh", k=9000)), "12" * 3000 + "<|endoftext|>" + "thing" * 900]
    return [*texts, *long, "", None]


def test_ids_and_text_equal_the_library(spark, reference):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    ids = tokenization.encode_texts(spark, docs, FILE, piece_bytes=512)
    want = {i: reference.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(odd_texts())}
    assert {r.doc_id: r.ids for r in ids.collect()} == want
    decoded = {r.doc_id: r.decoded for r in tokenization.decode_ids(ids, FILE).collect()}
    assert decoded == {i: reference.decode(v, skip_special_tokens=False) for i, v in want.items()}


def test_joined_halves_equal_the_whole():
    with open(FILE, encoding="utf-8") as file:
        encoding = tokenization.load(file.read())
    encode, rng = tokenization.run_encoder(encoding), random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "in", "g", "ing", "the", "er", "é"], k=rng.randint(2, 80))).encode()
        cuts = sorted({0, len(text), *(rng.randrange(1, len(text)) for _ in range(4))})
        parts = [encode(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert tokenization.join_tree(parts, encode, encoding.decode_bytes) == encode(text)


def test_missing_ids_repeated_rows_and_empty_table(spark, reference):
    rows = [(None, "one"), (None, "two"), (1, "x" * 2000), (1, "x" * 2000), (1, "three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.ids) for r in tokenization.encode_texts(spark, docs, FILE, piece_bytes=300).collect()), key=str)
    assert got == sorted(((i, reference.encode(t).ids) for i, t in rows), key=str)
    assert tokenization.encode_texts(spark, docs.limit(0), FILE).count() == 0
