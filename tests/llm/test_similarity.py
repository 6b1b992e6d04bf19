"""Near copies of texts and vectors against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from carrierledger.llm import bucket_join, jaccard_join, vector_dedup
from carrierledger.llm.components import connected_components


def components_of(nodes, links) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def near_copies(seed: int) -> list[tuple[int, str]]:
    """Families of texts with a few edited words, a passage many texts quote, and texts on their own."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    quote, docs = [word() for _ in range(30)], []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(40, 200))]
        for _ in range(rng.choice([1, 2, 3, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            docs.append(copy)
    docs += [quote + [word() for _ in range(40)] for _ in range(60)]
    rng.shuffle(docs)
    return [(i, " ".join(d)) for i, d in enumerate(docs)]


def test_similar_documents_equal_brute_force(spark):
    docs = near_copies(1)
    shingles = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in docs}
    links = [
        (a, b)
        for a in shingles
        for b in shingles
        if a < b and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    label = components_of(shingles, links)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in jaccard_join.similar_documents(spark, df, large=10).collect()}
    found = sum(r.n_links for r in got.values()) / 2
    assert 0.98 * len(links) <= found <= len(links)
    assert sum(got[i].class_id == label[i] for i in label) >= 0.98 * len(label)
    assert all(r.kept == (r.class_id == i) for i, r in got.items())


def test_pairs_in_large_buckets_are_found_as_surely(spark):
    docs = []
    for i in range(600):
        words = [f"w{i}x{k}" for k in range(104)]
        docs += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:84]))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = jaccard_join.similar_documents(spark, df, large=1).where("NOT kept").count()
    assert found >= 0.995 * 600


def test_members_of_a_large_family_join_few_buckets(spark, monkeypatch):
    """200 near copies share most buckets; the rows that get a bucket's size stay few for each of them."""
    words = [f"w{k}" for k in range(150)]
    docs = [(i, " ".join(words[:i % 140] + [f"new{i}"] + words[i % 140 + 1 :])) for i in range(200)]
    sized, write_and_read = [], jaccard_join.storage.write_and_read

    def counted(spark, df, path, *args, **kwargs):
        stored = write_and_read(spark, df, path, *args, **kwargs)
        if {"bucket", "n"} <= set(stored.columns):
            sized.append(stored.count())
        return stored

    monkeypatch.setattr(jaccard_join.storage, "write_and_read", counted)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = jaccard_join.similar_documents(spark, df, large=20).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 199)}
    assert sum(sized) <= 60 * len(docs)


def test_similar_documents_odd_rows(spark):
    rows = [(1, "one two three"), (2, "one two three"), (3, None), (4, ""), (5, "other words"), (5, "other words"), (None, "one two three")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in jaccard_join.similar_documents(spark, df).collect()), key=str)
    want = [(1, 1, 1, True), (2, 1, 1, False), (3, 3, 1, True), (4, 3, 1, False), (5, 5, 0, True), (5, 5, 0, True), (None, None, 0, True)]
    assert got == sorted(want, key=str)
    assert jaccard_join.similar_documents(spark, df.limit(0)).count() == 0


def test_repeated_rows_add_no_links(spark):
    words = [f"w{k}" for k in range(150)]
    first, second = " ".join(words), " ".join(words[:-1])
    df = spark.createDataFrame([(1, first), (1, first), (2, second)], "doc_id long, text string")
    got = sorted(tuple(r) for r in jaccard_join.similar_documents(spark, df).collect())
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    bases = rng.normal(size=(150, 64))
    near = bases[rng.integers(0, 40, 400)] + rng.normal(size=(400, 64)) * rng.uniform(0, 0.4, (400, 1))
    vectors = np.r_[bases, near, near[:20]].astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vector_dedup.similar_vectors(spark, df).collect()}
    links = np.array([got[i].n_links for i in range(len(vectors))])
    assert (links <= linked.sum(1)).all()
    assert links.sum() >= 0.97 * linked.sum()
    label = components_of(range(len(vectors)), np.argwhere(linked).tolist())
    assert np.mean([got[i].component_id == label[i] for i in label]) >= 0.97


def test_vectors_that_link_with_nothing(spark):
    nan = float("nan")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 2.0]), (8, [1.0, 2.0]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 2.0]), (7, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((tuple(r) for r in vector_dedup.similar_vectors(spark, df).collect()), key=str)
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 9)]
    assert got == sorted([*alone, (7, 1, 7, True), (7, 1, 7, True), (8, 1, 7, False), (None, 0, None, True)], key=str)
    assert vector_dedup.similar_vectors(spark, df.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (200, 150), (150, 300)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, df).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 150: 150, 200: 150, 300: 150}


def test_sketches_miss_no_similar_pair():
    rng = np.random.default_rng(8)
    bases = rng.normal(size=(300, 48)) * rng.choice([1, 0.01], (300, 48))
    unit = vector_dedup.units(np.r_[bases, bases + rng.normal(size=(300, 48)) * 0.3])
    possible = vector_dedup.may_reach(vector_dedup.sketches(unit), 0.9)
    assert not ((unit @ unit.T >= 0.9) & ~possible).any()
    assert not ((unit @ unit.T < 0.85) & possible).any()


def test_vectors_are_fetched_only_for_possible_partners(spark):
    """1,200 directions in one bucket, three of which have a close second vector."""
    unit = vector_dedup.units(np.random.default_rng(9).normal(size=(1200, 64)))
    unit = np.r_[unit, unit[:3] * 2 + unit[3:6] * 0.1]
    unit = vector_dedup.units(unit)
    rows = [(1, i, bytearray(s.tobytes())) for i, s in enumerate(vector_dedup.sketches(unit))]
    members = spark.createDataFrame(rows, "bucket long, item long, sketch binary")
    data = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(unit)], "item long, copies long, vector array<double>")
    fetched = []

    def data_of(items):
        fetched.extend(r.item for r in items.collect())
        return data.join(items, "item")

    links = bucket_join.linked_by_sketch(spark, members, data_of, vector_dedup._may_reach(0.9), vector_dedup._cosine(0.9))
    assert sorted(r.item for r in links.collect()) == sorted(fetched) == [0, 1, 2, 1200, 1201, 1202]
