"""Repeated bytes, words and lines against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from carrierledger.llm import anchors, arrays, line_dedup, substring_dedup, suffix_dedup


def made_up_documents(seed: int) -> list[tuple[int | None, str | None]]:
    """Documents put together from pieces of a few base texts, and odd rows."""
    rng = random.Random(seed)
    bases = ["".join(rng.choice("ab \n") for _ in range(300)) for _ in range(3)]
    docs: list[tuple[int | None, str | None]] = []
    for i in range(50):
        parts = []
        for _ in range(rng.randint(0, 6)):
            start = rng.randint(0, 250)
            parts.append(rng.choice(bases)[start : start + rng.randint(1, 120)] + rng.choice(["", "x", "é"]))
        docs.append((i, "".join(parts)))
    return docs + [(100, None), (101, ""), (102, "a" * 500), (103, "a" * 35), (104, docs[3][1]), (105, "ab " * 90_000)]


def covered(length: int, starts: list[int], window: int) -> list[bool]:
    marks = [False] * length
    for a in starts:
        marks[a : a + window] = [True] * window
    return marks


def without_repeated_bytes(docs: list[tuple[int | None, str | None]], window: int) -> dict[int | None, tuple]:
    texts = {i: (t or "").encode() for i, t in docs}
    counts = Counter(t[a : a + window] for t in texts.values() for a in range(len(t) - window + 1))
    want = {}
    for i, t in texts.items():
        marks = covered(len(t), [a for a in range(len(t) - window + 1) if counts[t[a : a + window]] > 1], window)
        kept = bytes(b for b, gone in zip(t, marks) if not gone)
        spans = sum(gone and (k == 0 or not marks[k - 1]) for k, gone in enumerate(marks))
        want[i] = (len(t), sum(marks), spans, hashlib.sha256(kept).hexdigest())
    return want


@pytest.mark.parametrize("seed", range(3))
def test_bytes_that_stand_twice_go_everywhere(spark, seed):
    window, docs = 40, made_up_documents(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:5] for r in suffix_dedup.remove_repeated_bytes(spark, df, window=window).collect()}
    assert got == without_repeated_bytes(docs, window)


def test_suffixes_of_a_frequent_phrase_do_not_meet_in_one_task(spark, monkeypatch):
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    phrase, passage = letters(30), letters(90)
    docs = [(i, letters(60) + phrase + letters(60)) for i in range(300)]
    docs += [(i, letters(50) + passage[i % 40 :] + letters(50)) for i in range(300, 400)]
    docs += [(400 + i, text) for i, (_, text) in enumerate(made_up_documents(1)[:55])]
    merge_bucket = suffix_dedup._merge_bucket

    def bounded(window):
        merge = merge_bucket(window)

        def run(table):
            assert sum(table.column("n").to_pylist()) < 100, "too many suffixes in one task"
            return merge(table)

        return run

    monkeypatch.setattr(suffix_dedup, "_merge_bucket", bounded)
    monkeypatch.setattr(suffix_dedup, "SAMPLE", 1, raising=False)
    monkeypatch.setattr(anchors, "frequent_grams", partial(anchors.frequent_grams, least=10))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:5] for r in suffix_dedup.remove_repeated_bytes(spark, df, window=40).collect()}
    assert got == without_repeated_bytes(docs, 40)


@pytest.mark.parametrize("seed", range(3))
def test_later_repeats_of_words_go(spark, seed):
    window, docs = 9, made_up_documents(seed)
    seen: set[tuple[bytes, ...]] = set()
    want = {}
    for i, text in docs:
        words = (text or "").encode().split()
        repeated = []
        for a in range(len(words) - window + 1):
            passage = tuple(words[a : a + window])
            if passage in seen:
                repeated.append(a)
            seen.add(passage)
        marks = covered(len(words), repeated, window)
        kept = b" ".join(w for w, gone in zip(words, marks) if not gone)
        want[i] = (len(words), sum(marks), hashlib.sha256(kept).hexdigest())
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:4] for r in substring_dedup.remove_repeated_words(spark, df, window=window).collect()}
    assert got == want


@pytest.mark.parametrize("seed", range(3))
def test_later_runs_of_lines_go(spark, seed):
    lines, docs = 3, made_up_documents(seed)
    seen: set[tuple[str, ...]] = set()
    want = {}
    for i, text in docs:
        parts = (text or "").split("\n")
        repeated = []
        for a in range(len(parts) - lines + 1):
            run = tuple(parts[a : a + lines])
            if run in seen:
                repeated.append(a)
            seen.add(run)
        marks = covered(len(parts), repeated, lines)
        kept = "\n".join(p for p, gone in zip(parts, marks) if not gone)
        want[i] = (0 if text is None else len(parts), sum(marks), hashlib.sha256(kept.encode()).hexdigest())
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in line_dedup.line_report(spark, df, min_lines=lines).collect()}
    assert got == want


@pytest.mark.parametrize("seed", range(3))
def test_later_lines_of_many_words_go_without_a_long_run(spark, seed):
    lines, words, docs = 3, 6, made_up_documents(seed)
    seen: set[tuple[str, ...]] = set()
    want = {}
    for i, text in docs:
        parts = (text or "").split("\n")
        gone = [False] * len(parts)
        for a in range(len(parts)):
            for b in range(a + 1, min(a + lines, len(parts)) + 1):
                run = tuple(parts[a:b])
                if b - a == lines or sum(len(p.split()) for p in run) >= words:
                    if run in seen:
                        gone[a:b] = [True] * (b - a)
                    seen.add(run)
        kept = "\n".join(p for p, out in zip(parts, gone) if not out)
        want[i] = (0 if text is None else len(parts), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in line_dedup.line_report(spark, df, min_lines=lines, min_words=words).collect()}
    assert got == want


def test_a_long_line_that_stands_earlier_goes(spark):
    paragraph = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, f"a\n{paragraph}\nb"), (2, f"c\n{paragraph}\nd")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark, df).collect()}
    assert got == {1: f"a\n{paragraph}\nb", 2: "c\nd"}


def test_line_removal_keeps_rows_and_columns_with_clashing_names(spark):
    rows = [(1, "a\nb\nc\nd", "x"), (2, "e\na\nb\nc", "y"), (2, "e\na\nb\nc", "y"), (None, "a\nb\nc", None), (3, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(map(tuple, line_dedup.remove_repeated_lines(spark, df).collect()), key=str)
    want = [(1, "a\nb\nc\nd", "x"), (2, "e", "y"), (2, "e", "y"), (None, "a\nb\nc", None), (3, None, "z")]
    assert got == sorted(want, key=str)


def test_repeated_rows_and_missing_ids(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage), (1, passage), (None, passage), (2, "other"), (2, passage + " more")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in substring_dedup.remove_repeated_words(spark, df).collect())
    assert got == {(None, 30, 0): 1, (1, 30, 30): 2, (2, 1, 0): 1, (2, 31, 30): 1}
    removed = suffix_dedup.remove_repeated_bytes(spark, df, window=50).collect()
    assert sum(r.n_removed for r in removed) == 4 * len(passage)


def test_repeated_rows_keep_the_first_occurrence(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, passage), (1, passage), (2, passage)], "doc_id long, text string")
    got = Counter((r.doc_id, r.n_removed) for r in substring_dedup.remove_repeated_words(spark, df).collect())
    assert got == {(1, 0): 2, (2, 30): 1}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_bytes(spark, empty).count() == 0
    assert substring_dedup.remove_repeated_words(spark, empty).count() == 0
    assert line_dedup.line_report(spark, empty).count() == 0


def test_line_removal_uses_no_python(spark):
    df = spark.createDataFrame([(1, "a\nb\nc")], "doc_id long, text string")
    plan = line_dedup.remove_repeated_lines(spark, df)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_merging_runs_gives_sorted_suffixes_with_their_common_prefixes():
    rng = random.Random(4)
    words = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    runs = []
    for part in range(7):
        entries = sorted(words[part::7])
        shared = [suffix_dedup.common_prefix(a, b, 0) for a, b in zip([b"", *entries], entries)]
        rest = [e[s:] for e, s in zip(entries, shared)]
        facts = np.array([(0, 0, 0, 0, len(r), 0) for r in rest], np.int64)
        runs.append(suffix_dedup.Run(np.array(shared, np.int32).tobytes(), b"".join(rest), facts.tobytes()))
    got = [(runs[r].suffix, known) for r, _, known in suffix_dedup.merge_runs(runs)]
    want = sorted(words)
    assert [s for s, _ in got] == want
    assert [k for _, k in got] == [suffix_dedup.common_prefix(a, b, 0) for a, b in zip([b"", *want], want)]


def test_windows_have_the_same_anchor_wherever_they_stand():
    text = np.frombuffer(random.Random(1).randbytes(3000), np.uint8)
    whole = arrays.window_blocks(arrays.BYTE_VALUES[text], np.array([0, 3000]), 200, 16)
    part = arrays.window_blocks(arrays.BYTE_VALUES[text[1000:1500]], np.array([0, 500]), 200, 16)
    assert set((part[2] + 1000).tolist()) <= set(whole[2].tolist())
