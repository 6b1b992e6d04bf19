"""Randomised small inputs (made up for the tests, odd rows included) against brute-force Python.

Each case builds a few invoices, payments or usage records with NULLs, refunds,
overpayments, cancelled and NULL statuses, and compares an operator whose plan
avoids pairwise or per-day work with the obvious day-by-day or pairwise answer.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carrierledger.operators import rating, receivables, treasury
from tests.builders import frame

AS_OF = dt.date(2024, 3, 31)
START = dt.date(2023, 12, 1)
RUNS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

days = st.integers(min_value=0, max_value=150).map(lambda n: START + dt.timedelta(days=n))
maybe_days = st.one_of(st.none(), days)
money = st.integers(min_value=-30, max_value=300).map(Decimal)
statuses = st.sampled_from(["OPEN", "PAID", "CANCELLED", None, "DISPUTED"])


@st.composite
def receivables_case(draw):
    invoices = []
    for i in range(1, draw(st.integers(1, 8)) + 1):
        issue = draw(maybe_days)
        invoices.append(
            dict(
                invoice_id=i,
                partner_id=draw(st.sampled_from([1, 2, 3, 4])),
                invoice_currency=draw(st.sampled_from(["USD", "EUR"])),
                billing_period_start="2024-01-01",
                billing_period_end="2024-01-31",
                issue_date=issue,
                due_date=draw(maybe_days),
                invoice_amount=draw(st.one_of(st.none(), money.map(abs))),
                status=draw(statuses),
                created_at="2024-01-01T00:00:00",
            )
        )
    payments = []
    for j in range(1, draw(st.integers(0, 12)) + 1):
        payments.append(
            dict(
                payment_id=j,
                partner_id=draw(st.sampled_from([1, 2, 3, 4])),
                invoice_id=draw(st.one_of(st.none(), st.integers(1, 9))),
                payment_date=draw(days),
                payment_amount=draw(money),
                payment_currency=draw(st.sampled_from(["USD", "EUR"])),
                created_at="2024-01-01T00:00:00",
            )
        )
    return invoices, payments


def _partners(spark):
    rows = [
        dict(partner_id=p, partner_code=f"P{p}", partner_name=f"Partner {p}", credit_limit_amt=500, created_at="2023-01-01T00:00:00")
        for p in (1, 2, 3)
    ]
    return frame(spark, "partners", rows)


def _bucket(age):
    if age is None:
        return None
    if age <= 0:
        return "current_bucket"
    if age <= 30:
        return "bucket_1_30_days"
    if age <= 60:
        return "bucket_31_60_days"
    if age <= 90:
        return "bucket_61_90_days"
    return "bucket_90_plus_days"


def brute_force_positions(invoices, payments):
    first = dt.date(2023, 9, 30)  # six months before AS_OF
    out = {}
    day = first
    while day <= AS_OF:
        totals = defaultdict(lambda: defaultdict(Decimal))
        for inv in invoices:
            if inv["status"] in (None, "CANCELLED") or inv["issue_date"] is None or inv["invoice_amount"] is None:
                continue
            if inv["issue_date"] > day or inv["partner_id"] not in (1, 2, 3):
                continue
            paid = sum(
                (p["payment_amount"] for p in payments if p["invoice_id"] == inv["invoice_id"] and p["payment_date"] <= day),
                Decimal(0),
            )
            open_amount = inv["invoice_amount"] - paid
            if open_amount <= 0:
                continue
            row = totals[inv["partner_id"]]
            row["total_open_ar"] += open_amount
            bucket = _bucket(None if inv["due_date"] is None else (day - inv["due_date"]).days)
            if bucket:
                row[bucket] += open_amount
        for partner, row in totals.items():
            out[(day, partner)] = {k: v for k, v in row.items() if v != 0}
        day += dt.timedelta(days=1)
    return out


@RUNS
@given(receivables_case())
def test_daily_positions_match_day_by_day(spark, case):
    invoices, payments = case
    got = {}
    daily = receivables.fact_ar_position_daily(
        frame(spark, "invoices", invoices), frame(spark, "payments", payments), _partners(spark), AS_OF.isoformat()
    )
    for r in daily.collect():
        values = r.asDict()
        got[(r.date_id, r.partner_id)] = {
            k: values[k]
            for k in [
                "total_open_ar",
                "current_bucket",
                "bucket_1_30_days",
                "bucket_31_60_days",
                "bucket_61_90_days",
                "bucket_90_plus_days",
            ]
            if values[k] != 0
        }
    assert got == brute_force_positions(invoices, payments)


def brute_force_allocation(invoices, payments):
    owed = defaultdict(list)
    for inv in invoices:
        if inv["status"] in (None, "CANCELLED") or inv["issue_date"] is None or inv["issue_date"] > AS_OF:
            continue
        if inv["invoice_amount"] is None:
            continue
        paid = sum(
            (p["payment_amount"] for p in payments if p["invoice_id"] == inv["invoice_id"] and p["payment_date"] <= AS_OF),
            Decimal(0),
        )
        if inv["invoice_amount"] - paid > 0:
            key = (inv["partner_id"], inv["invoice_currency"])
            owed[key].append((inv["due_date"] is None, inv["due_date"] or AS_OF, inv["invoice_id"], inv["invoice_amount"] - paid))
    result = defaultdict(Decimal)
    cash = defaultdict(list)
    for p in payments:
        if p["invoice_id"] is None and p["payment_date"] <= AS_OF and p["payment_amount"] > 0:
            cash[(p["partner_id"], p["payment_currency"])].append((p["payment_date"], p["payment_id"], p["payment_amount"]))
    for key, pays in cash.items():
        queue = sorted(owed.get(key, []))
        lo_i, ranges = Decimal(0), []
        for _, _, invoice_id, amount in queue:
            ranges.append((lo_i, lo_i + amount, invoice_id))
            lo_i += amount
        lo_p = Decimal(0)
        for _, payment_id, amount in sorted(pays):
            hi_p = lo_p + amount
            used = Decimal(0)
            for lo, hi, invoice_id in ranges:
                overlap = min(hi, hi_p) - max(lo, lo_p)
                if overlap > 0:
                    result[(payment_id, invoice_id)] += overlap
                    used += overlap
            if amount - used > 0:
                result[(payment_id, None)] += amount - used
            lo_p = hi_p
    return dict(result)


@RUNS
@given(receivables_case(), st.integers(1, 5))
def test_allocation_matches_pairwise_overlaps(spark, case, chunks):
    invoices, payments = case
    alloc = treasury.allocate_unapplied_cash(
        frame(spark, "invoices", invoices), frame(spark, "payments", payments), AS_OF.isoformat(), chunks=chunks
    )
    got = {(r.payment_id, r.invoice_id): r.allocated_amount for r in alloc.collect()}
    assert got == brute_force_allocation(invoices, payments)


@st.composite
def usage_case(draw):
    rows = []
    for rid in draw(st.lists(st.integers(1, 400_000), min_size=1, max_size=14, unique=True)):
        row = dict(
            record_id=rid,
            cdr_date=draw(maybe_days),
            partner_id=draw(st.one_of(st.none(), st.sampled_from([1, 2]))),
            service_type=draw(st.sampled_from(["VOICE", "SMS", None])),
            total_units=draw(st.one_of(st.none(), st.sampled_from([0, -5, 1, 120_000, 260_000, 700_000, 1_200_000]))),
            created_at="2024-01-01T00:00:00",
        )
        rows.append(row)
        if draw(st.booleans()):
            rows.append(dict(row))  # a repeated delivery
    return rows


def brute_force_tiers(rows):
    records = {}
    for r in rows:
        if r["partner_id"] is not None and r["cdr_date"] is not None and r["total_units"] is not None and r["total_units"] > 0:
            records[r["record_id"]] = r
    groups = defaultdict(list)
    for r in records.values():
        groups[(r["partner_id"], r["service_type"], r["cdr_date"].replace(day=1))].append(r)
    out = {}
    bands = [("TIER_3_UNDER_500K", 0, 500_000), ("TIER_2_500K_1M", 500_000, 1_000_000), ("TIER_1_1M_PLUS", 1_000_000, None)]
    for members in groups.values():
        before = Decimal(0)
        for r in sorted(members, key=lambda r: (r["cdr_date"], r["record_id"])):
            units = Decimal(r["total_units"])
            for name, lo, hi in bands:
                overlap = (min(before + units, hi) if hi is not None else before + units) - max(before, lo)
                if overlap > 0:
                    out[(r["record_id"], name)] = overlap
            before += units
    return out


@RUNS
@given(usage_case(), st.sampled_from([1, 7, 1 << 16]))
def test_commitment_tiers_match_sequential_running_sums(spark, rows, width):
    cdr = frame(spark, "cdr_aggregates", rows)
    records = rating.tier_slices(cdr, width=width).select("record_id", "commitment_tier", "tier_units")
    got = {(r.record_id, r.commitment_tier): r.tier_units for r in records.collect()}
    assert got == brute_force_tiers(rows)
