"""Token alignment against comparing every pair of tokens. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from carrierledger.llm import alignment, tokenization

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = ["the ", "The", "a", " ", "\n", "'s", "!!", "12", "é", "漢字", "🙂", "<|endoftext|>", "<s>", "\0", "ing", "tion ", "\t"]
#: Changed by the normalisation of one side.
CHANGED = ["　", "▁", "ﬁ", "é"]


def token_spans(text: str, byte_level: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> list[list[tuple[int, int, int]]]:
    """(id, start, end) of the tokens of both sides; none where a side does not give the text back."""
    as_byte = tokenization.printable_bytes()
    a = [(i, bytes(as_byte[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes.fromhex(piece[3:5]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
        return [[], []]
    spans = []
    for side in (a, b):
        at, out = 0, []
        for i, data in side:
            out.append((i, at, at + len(data)))
            at += len(data)
        spans.append(out)
    return spans


def every_pair(texts: dict[int, str | None]) -> dict[int, tuple]:
    byte_level, pieces = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    byte_level.encode_special_tokens = True
    spans = {doc: token_spans(text or "", byte_level, pieces) for doc, text in texts.items()}
    links = {doc: [(i, j) for i, s, e in a for j, t, u in b if s < u and t < e] for doc, (a, b) in spans.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    result = {}
    for doc, (a, b) in spans.items():
        groups, low = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            ids = [",".join(str(i) for i, s, e in side if low <= s and e <= end) for side in (a, b)]
            groups.append("|".join(ids))
            low = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[pair] == most[pair[1]] for pair in links[doc])
        result[doc] = (len(a), len(b), len(groups), len(links[doc]), best, sum(counts[pair] for pair in links[doc]), digest)
    return result


def test_alignment_equals_comparing_every_pair(spark):
    rng = random.Random(12)
    texts = dict(enumerate("".join(rng.choices(PIECES, k=rng.randint(0, 60))) + (rng.choice(CHANGED) if i % 5 == 0 else "") for i in range(250)))
    texts |= {900: None, 901: "", 902: " ", 903: "a long word " * 200, 904: "a long word " * 200, 905: "x" * 3000}
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, block int, pairs string")
    got = {r[0]: tuple(r[1:]) for r in alignment.align_tokenizers(spark, docs.repartition(5), BYTE_FILE, PIECE_FILE, block_bytes=3000).collect()}
    want = every_pair(texts)
    assert sum(v[0] == 0 for v in want.values()) > 3 and sum(v[0] > 0 for v in want.values()) > 100
    assert got == want


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one"), (None, "two"), (1, "one"), (1, "one")], "doc_id long, text string")
    rows = alignment.align_tokenizers(spark, docs, BYTE_FILE, PIECE_FILE).collect()
    assert sorted((r.doc_id or 0, r.count_sum // r.n_links) for r in rows) == [(0, 1), (0, 3), (1, 3), (1, 3)]
    assert alignment.align_tokenizers(spark, docs.limit(0), BYTE_FILE, PIECE_FILE).count() == 0
    assert alignment.align_tokenizers(spark, docs.selectExpr("doc_id", "CAST(NULL AS string) AS text"), BYTE_FILE, PIECE_FILE).count() == 4


def test_packed_numbers_come_back():
    for numbers in ([], [0], [5, 70_000, 2**31]):
        assert alignment.unpack(alignment.pack(alignment.np.array(numbers, "int64"))).tolist() == numbers
