"""Numbering and running totals over ids that are spread thinly, against plain loops."""

from __future__ import annotations

from decimal import Decimal

from carrierledger.functions.sequencing import running_total_before, sequence_numbers

#: One to three rows per group and day; ids from dense to billions apart, so that blocks and branches both have gaps.
IDS = [1, 2, 3, 70_000, 70_001, 5_000_000_000, 5_000_000_001, 9_000_000_000_000, 2**52]
ROWS = [
    (group, day, id_ * 8 + offset, Decimal(id_ % 97) + Decimal("0.25"))
    for offset, (group, day) in enumerate([("a", 1), ("a", 2), ("b", 1), (None, 1), ("a", None)])
    for id_ in IDS[: 9 if group == "a" else 4]
    if id_ * 8 < 2**53
]
SCHEMA = "grp string, day int, id long, amount decimal(18,6)"


def test_running_totals_over_sparse_ids(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    expected = {}
    for group in {r[0] for r in ROWS}:
        total = Decimal(0)
        for _, _, id_, amount in sorted((r for r in ROWS if r[0] == group), key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
            expected[id_] = total
            total += amount
    for width in (1, 1 << 16):
        got = running_total_before(df, ["grp"], ["day"], "id", "amount", "before", width=width)
        assert {r.id: r.before for r in got.collect()} == expected


def test_sequence_numbers_over_sparse_ids(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    ordered = sorted(ROWS, key=lambda r: (r[1] is None, r[1] or 0, r[2]))
    expected = {r[2]: n for n, r in enumerate(ordered, 1)}
    for width in (1, 1 << 16):
        got = sequence_numbers(df, ["day"], "id", width=width)
        assert {r.id: r.sequence for r in got.collect()} == expected
