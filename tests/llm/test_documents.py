"""Benchmark items, shards, quality scores and URL filters. All texts, labels and lists are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from carrierledger.llm import anchors, decontamination, quality, sharding, url_filters


def word_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "and", "to", *("".join(rng.choices("abcdefgh", k=5)) for _ in range(400))]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = {i: text(n) for i, n in enumerate([12, 20, 30, 37, 50, 64, 25, 33])}
    docs, holds = [], set()
    for doc in range(240):
        words = text(rng.randint(50, 300))
        if doc % 3 == 0:
            item = rng.randrange(len(items))
            copy = list(items[item])
            for _ in range(rng.randint(0, len(copy) // 10)):
                place = rng.randrange(len(copy))
                copy[place : place + 1] = rng.choice([[], ["new"], [copy[place], "more"]])
            assert word_distance(copy, items[item]) <= 0.2 * len(items[item])
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in copy]
            holds.add((doc, item))
        docs.append((doc, " ".join(words)))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, ""), (None, "text")], "item_id long, text string")
    df = spark.createDataFrame([*docs, (900, None), (901, ""), (None, docs[0][1])], "doc_id long, text string")
    rows = decontamination.benchmark_matches(df, benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in rows if r.doc_id is not None}
    assert found <= holds
    assert len(found) >= 0.97 * len(holds)
    assert all(r.distance <= 0.2 * len(items[r.item_id]) for r in rows)
    kept = decontamination.without_benchmark(df, benchmark)
    assert kept.count() == df.count() - len({doc for doc, _ in found})
    assert decontamination.benchmark_matches(df, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_matches(df.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("length", [15, 31, 59, 63, 120])
def test_items_edited_at_one_end_or_throughout_are_found_as_by_brute_force(spark, length):
    rng = random.Random(length)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [[word() for _ in range(length)] for _ in range(60)]
    docs = []
    for i, item in enumerate(items):
        copy, half = list(item), length // 2
        low, high = [(0, half), (half, length), (0, length)][i % 3]
        for _ in range(length // 5 + i % 2):
            place = min(rng.randrange(low, high), len(copy) - 1)
            copy[place : place + 1] = rng.choice([[], [word()], [copy[place], word()]])
        docs.append([word() for _ in range(30)] + copy + [word() for _ in range(30)])
    hashes = {w: n for n, w in enumerate({w for x in items + docs for w in x}, 1)}
    ids = lambda words: np.array([hashes[w] for w in words], np.uint64)
    want = {(i, i) for i in range(60) if decontamination.edit_matches(ids(items[i]), ids(docs[i])).min() <= length // 5}
    tables = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(*tables).collect()}
    assert found <= want and len(want) >= 30
    assert len(found) >= 0.98 * len(want)


def test_edit_distance_to_any_stretch():
    rng = np.random.default_rng(3)
    for _ in range(50):
        item, text = (rng.integers(0, 4, rng.integers(1, n)).astype(np.uint64) for n in (9, 25))
        want = [min(word_distance(list(item), list(text[a:end])) for a in range(end + 1)) for end in range(1, len(text) + 1)]
        assert decontamination.edit_matches(item, text).tolist() == want


def test_shards_are_even_complete_and_gapless(spark):
    rng = random.Random(6)
    docs = [(i, "copied text " * 4 if i % 3 == 0 else "x" * rng.randint(0, 400) + str(i)) for i in range(6000)] + [(7000, None), (None, "a"), (None, "a")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = sharding.assign_shards(spark, df, shards=6).collect()
    size = lambda t: len((t or "").encode()) + 8
    crc = lambda t: zlib.crc32((t or "").encode())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, size(t), crc(t)) for i, t in docs)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(6))
    mean = sum(sizes.values()) / 6
    assert max(abs(s - mean) for s in sizes.values()) <= 0.01 * mean + 408
    assert sharding.assign_shards(spark, df.limit(0)).count() == 0


def test_equal_texts_share_a_shard_unless_they_are_too_many(spark):
    texts = [f"text {i} " * (1 + i % 40) for i in range(2000)]
    docs = [(3 * i + k, text) for i, text in enumerate(texts) for k in range(1 + i % 3)] + [(10_000 + i, "many copies " * 40) for i in range(3000)]
    rows = sharding.assign_shards(spark, spark.createDataFrame(docs, "doc_id long, text string"), shards=24).collect()
    where = defaultdict(set)
    for r in rows:
        where[r.text_crc32, r.size].add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) == 1
    assert len(where[zlib.crc32(("many copies " * 40).encode()), 488]) > 1


def test_network_tells_held_out_texts_apart(spark):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("aeiounst", k=rng.randint(1, 8))) for _ in range(rng.randint(20, 200)))
    docs, labels = [], []
    for i in range(600):
        good = i % 4 != 0
        docs.append((i, text() if good else text().upper().replace(" ", "!! ")))
        labels.append((i, int(good)))
    df = spark.createDataFrame([*docs, (900, None), (901, ""), (902, "a" * 70_001), (None, "a")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1), (5, None), (950, 0)], "doc_id long, quality int")
    network = quality.train_on_labels(df, known)
    scores = {r.doc_id: r.score for r in quality.score_texts(df, network).collect()}
    assert len(scores) == 604 and all(0 <= s <= 1 for s in scores.values())
    held = [(i, good) for i, good in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scores[i] >= quality.KEEP_FROM) == good for i, good in held]) >= 0.97
    assert quality.keep_good(df, network).columns == df.columns
    assert quality.score_texts(df, quality.train_on_labels(df, known.limit(0))).count() == 604


def test_long_texts_are_scored_whole():
    network, rng = quality.Network.untrained(), np.random.default_rng(1)
    text = rng.integers(0, 256, 100_000).astype(np.uint8)
    strongest, at = network.strongest(text)
    assert np.allclose(strongest, network.responses(text).max(0))
    assert [network.responses(text[a : a + 6])[0, f] for f, a in enumerate(at)] == pytest.approx(strongest.tolist())


def test_captures_are_held_against_the_lists_of_their_day(spark):
    day = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    changes = [
        ("ads", "Bad.com", "add", day(10)),
        ("ads", "bad.com", "remove", day(50)),
        ("ads", "bad.com", "add", day(90)),
        ("pages", "good.org/private/", "add", day(0)),
        ("pages", None, "add", day(0)),
        ("ads", "bad.com", "add", day(10)),
    ]
    captures = [
        (1, "http://bad.com/x", day(9)),
        (2, "https://www.bad.com:80/x?q=1", day(10)),
        (3, "http://bad.com", day(50)),
        (4, "http://user@bad.com#top", day(400)),
        (5, "http://notbad.com/", day(20)),
        (6, "https://good.org/Private/a", day(20)),
        (7, "https://good.org/privateer", day(20)),
        (8, None, day(20)),
        (9, "no url", day(20)),
        (10, "http://bad.com", None),
        (2, "https://www.bad.com:80/x?q=1", day(10)),
    ]
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame(changes, "list_name string, pattern string, action string, changed_at timestamp")
    rows = url_filters.blocked_captures(pages, lists).collect()
    assert len(rows) == len(captures)
    assert {r.page_id: r.blocked_by for r in rows if r.blocked_by} == {2: ["ads"], 4: ["ads"], 6: ["pages"]}
    assert not any(r.blocked_by for r in url_filters.blocked_captures(pages, lists.limit(0)).collect())
    assert url_filters.blocked_captures(pages.limit(0), lists).count() == 0


def test_frequent_grams_give_the_same_copies(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 5), rng.randint(0, 3), rng.randint(0, 20), 0, 10 * i, 10 * i + 3, 10 * i + 5) for i in range(200)]
    blocks = spark.createDataFrame(rows, anchors.BLOCK_SCHEMA)
    grams = spark.createDataFrame([(g,) for g in range(3)], "gram long")
    plain = {tuple(r) for r in anchors.copies_and_firsts(blocks, grams.limit(0)).collect()}
    assert plain == {tuple(r) for r in anchors.copies_and_firsts(blocks, grams).collect()}
