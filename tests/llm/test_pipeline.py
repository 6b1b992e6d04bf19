"""The corpus pipeline on small tables. All texts and labels are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def write_tables(spark, folder, docs, labels, items) -> str:
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture
def word():
    rng = random.Random(8)
    return lambda: "".join(rng.choices("abcdefghij", k=5))


def test_one_row_of_each_group_of_copies_stays(spark, word):
    long = [word() for _ in range(100)]
    near = [*long[:50], "edited", *long[51:]]
    rows = [(1, " ".join(long)), (1, " ".join(long)), (2, " ".join(near)), (3, "a text of its own here"), (3, "a text of its own here"), (None, "no id"), (None, "no id"), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.select("doc_id", "text").collect()) == sorted(
        [(0, "no id"), (0, "no id"), (1, " ".join(long)), (3, "a text of its own here"), (4, None)], key=lambda r: (r[0], r[1] or "")
    )


def test_all_stages_with_repeated_rows_and_null_texts(spark, tmp_path, word):
    texts = {i: " ".join(word() for _ in range(80)) for i in range(60)}
    item = " ".join(word() for _ in range(30))
    texts[7] = f"{texts[7]} {item}"
    docs = [*texts.items(), (5, texts[5]), (100, texts[6]), (200, None), (201, "")]
    labels = [(i, 1, 0) for i in range(60)] + [(200, 0, 0)]
    got = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, labels, [(1, item)])).collect()
    ids = [r.doc_id for r in got]
    assert len(ids) == len(set(ids))
    assert set(range(60)) - {7} <= set(ids) and 7 not in ids
    # Line dedup takes all of the copy's only line, so it goes on as an empty text.
    assert [r.n_tokens for r in got if r.doc_id == 100] == [0]
    assert all(r.n_tokens == len(r.ids) for r in got)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count() == 0
