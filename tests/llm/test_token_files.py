"""Token files against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carrierledger.llm import jobs, token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["the ", "The", "a ", " ", "\n", "'s", '"', "!!", "12", "é", "É ", "́", "漢字", "🙂", "　", "<|endoftext|>", "\0", "ing ", " \0 "]


def texts() -> list[str | None]:
    rng = random.Random(11)
    many = ["".join(rng.choices(PIECES, k=rng.randint(0, 80))) for _ in range(300)]
    return [*many, None, "", "same words again " * 3000, "!" * 5000, "same words again " * 3000]


@pytest.fixture(scope="module")
def expected() -> list[list[int]]:
    reference = Tokenizer.from_file(FILE)
    return [reference.encode(t or "", add_special_tokens=False).ids + [1] for t in texts()]


def test_files_give_back_every_id_in_order(spark, tmp_path, expected):
    ids = random.Random(5).sample(range(-500, 10**12), len(expected))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts())], "doc_id long, text string, start string, ids int")
    folder = str(tmp_path / "files")
    token_files.write_token_files(spark, docs.repartition(7), FILE, folder, shard_ids=2000)
    rows = sorted(token_files.read_documents(spark, folder).collect())
    in_order = [want for _, want in sorted(zip(ids, expected))]
    assert [r.doc_id for r in rows] == sorted(ids)
    assert [r.ids for r in rows] == in_order
    assert [r.start for r in rows] == np.cumsum([0, *map(len, in_order)])[:-1].tolist()
    flat = [t for doc in in_order for t in doc]
    for low, high in ((0, 1), (17, 17), (1990, 2010), (3, 9000), (len(flat) - 5, len(flat) + 5)):
        parts = sorted(token_files.read_range(spark, folder, low, high).collect())
        assert [t for part in parts for t in part.ids] == flat[low:high]


def test_stored_ids_are_read_by_one_python_step(spark, tmp_path, expected, capsys):
    """A second step would keep another process with a tokenizer beside each task."""
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.stored_token_ids(spark, str(tmp_path), os.path.dirname(FILE))
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    rows = sorted(found.collect())
    assert [r.n_tokens for r in rows] == [len(want) for want in expected]
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(want, "<u4").tobytes()) for want in expected]


def test_words_met_before_are_not_encoded_again(monkeypatch):
    reference = Tokenizer.from_file(FILE)
    encode, asked = token_files._distinct_ids, []
    monkeypatch.setattr(token_files, "_distinct_ids", lambda tokenizer, words: asked.extend(words) or encode(tokenizer, words))
    groups = [["the", "É", "it's"], ["new", "the"], ["it's", "x" * 500, "the"], ["the", "new"], []]
    for limit, times in ((1 << 20, 5), (0, 7)):
        known = token_files.KnownWords(reference, limit)
        asked.clear()
        for words in groups:
            found = known.encode(pa.array(words, pa.large_string()))
            assert found.to_pylist() == [reference.encode(w, add_special_tokens=False).ids for w in words]
        assert len(asked) == times


def test_missing_and_repeated_ids_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(None, "b"), (None, "a"), (4, "c"), (4, "c"), (4, None)], "doc_id long, text string")
    token_files.write_token_files(spark, docs, FILE, str(tmp_path / "files"))
    rows = token_files.read_documents(spark, str(tmp_path / "files")).collect()
    assert sorted(r.start for r in rows) == np.cumsum([0, *(len(r.ids) for r in sorted(rows, key=lambda r: r.start))])[:-1].tolist()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)] == [None, None, 4, 4, 4]
    token_files.write_token_files(spark, docs.limit(0), FILE, str(tmp_path / "none"))
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_rules_shorten_repeats_and_keep_documents_apart():
    rng = np.random.default_rng(4)
    for size in (2, 5, 400):
        ids = rng.integers(0, size, 5000)
        ends = np.unique(np.r_[rng.integers(1, 5000, 40), 5000])
        symbols, left, right = token_files.compress(ids, ends, 1000)
        assert token_files.expand(symbols, left, right, 1000).tolist() == ids.tolist()
        lengths = np.r_[1, token_files.rule_lengths(left, right, 1000)][np.maximum(symbols - 999, 0)]
        assert set(ends) <= set(np.cumsum(lengths).tolist())
    symbols, left, right = token_files.compress(np.zeros(4096, int), np.array([4096]), 1000)
    assert len(symbols) + len(left) < 30
