"""Phrases against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from carrierledger.llm import collocations


def plain_collocations(rows: list[tuple[str | None, str | None]], top: int, least: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= 80 * a for q, b in candidates.items() if inside(q)):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return result


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(13)
    words = ["the", "of", "New", "york", "city", "É", "é", "a b", "\0", "x"] + [f"w{i}" for i in range(12)]
    gaps = [" "] * 20 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "? "]
    rows = []
    for i in range(500):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) + "in New York City "
        rows.append((rng.choice(["en", "en", "de", None, "und", "a\nb"]), text))
    rows += [("en", None), (None, ""), ("fr", " \t.,"), *[("en", "once more with feeling")] * 40, ("de", "again and " * 4000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count int, phrase string")
    for top in (2000, 7):
        got = {tuple(r) for r in collocations.collocations(spark, docs.repartition(6), top=top).collect()}
        assert got == plain_collocations(rows, top, 30)
    assert collocations.collocations(spark, docs.limit(0)).count() == 0


def test_full_tries_burst_and_spill_without_loss():
    rng = np.random.default_rng(3)
    trie, want, got = collocations.PhraseTrie(4, burst=20), Counter(), Counter()
    for _ in range(30):
        windows = rng.zipf(1.4, (400, 4)).clip(max=3000).astype(np.uint32)
        windows[windows[:, 2] % 3 == 0, 3] = 0
        want.update(map(tuple, windows.tolist()))
        trie.add(windows)
        before = len(trie)
        spilled, counts = trie.spill(2000)
        assert len(trie) == before - len(spilled) <= 2000
        for key, n in zip(map(tuple, spilled.tolist()), counts.tolist()):
            got[key] += n
    for key, n in zip(*map(np.ndarray.tolist, trie.spill(0))):
        got[tuple(key)] += n
    assert got == want and len(trie) == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a = 5 * 10**13
    rows = [("en", "big city", a), ("en", "big", a + 1), ("en", "city", 2 * a + 5)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, count long").selectExpr("*", "split(phrase, ' ') AS words")
    assert [r.score for r in collocations.scored(counts.where("size(words) > 1"), counts).collect()] == [2_000_000 * a // (3 * a + 6)]
