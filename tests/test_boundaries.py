"""Hand-worked boundary cases of validation, aging, reports, forecasts and metrics (rows made up for the tests)."""

from __future__ import annotations

import pytest

from carrierledger.operators import integrity, marts, receivables
from tests.builders import D, day, frame, invoice, line, partner, payment, usage


def by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_line_validation_cases(spark):
    partners = [partner(p) for p in range(1, 14)]
    invoices = [invoice(i, partner_id=i) for i in range(1, 14)]
    cdr = [
        usage(1, "2024-01-01", 60, partner_id=1),
        usage(2, "2024-01-31", 40, partner_id=1),
        usage(3, "2024-02-01", 9, partner_id=1),
        usage(4, "2024-01-10", 10, partner_id=2),
        usage(5, "2024-01-10", 10, partner_id=3),
        usage(6, "2024-01-10", 10, partner_id=4),
        usage(7, "2024-01-10", None, partner_id=6),
        usage(8, "2024-01-10", 0, partner_id=8),
        usage(9, "2024-01-10", 10, partner_id=9),
        usage(10, "2024-01-10", 60, partner_id=10),
        usage(11, "2024-01-11", 40, partner_id=10, currency="EUR", traffic_direction="INBOUND"),
        usage(12, "2024-01-10", 100, partner_id=11),
        usage(13, "2024-01-10", 10, partner_id=12),
        usage(14, "2024-01-10", 10, partner_id=13, service="voice"),
    ]
    lines = [
        line(1, 1, 100),
        line(2, 2, "10.009999"),
        line(3, 3, "10.01"),
        line(4, 4, "9.99"),
        line(5, 5, 50),
        line(6, 6, 50),
        line(7, 999, 50),
        line(8, 8, 50),
        line(9, 9, None),
        line(10, 10, 100),
        line(11, 11, 50),
        line(12, 11, 50),
        line(13, 12, 10, start="2024-01-31", end="2024-01-01"),
        line(14, 12, 10, start=None),
        line(15, 13, 10),
    ]
    fact = integrity.fact_invoice_ar_line(
        frame(spark, "invoice_lines", lines), frame(spark, "invoices", invoices), frame(spark, "cdr_aggregates", cdr)
    )
    got = by(fact.collect(), "invoice_line_id")
    expect = {
        1: (D(100), "OK", D(0)),
        2: (D(10), "OK", D("0.009999")),
        3: (D(10), "OVER_BILLED", D("0.01")),
        4: (D(10), "UNDER_BILLED", D("-0.01")),
        5: (None, "NO_USAGE_MATCH", D(50)),
        6: (None, "NO_USAGE_MATCH", D(50)),
        7: (None, "NO_USAGE_MATCH", D(50)),
        8: (D(0), "OVER_BILLED", D(50)),
        9: (D(10), "NO_USAGE_MATCH", None),
        10: (D(100), "OK", D(0)),
        11: (D(100), "UNDER_BILLED", D(-50)),
        12: (D(100), "UNDER_BILLED", D(-50)),
        13: (None, "NO_USAGE_MATCH", D(10)),
        14: (None, "NO_USAGE_MATCH", D(10)),
        15: (None, "NO_USAGE_MATCH", D(10)),
    }
    assert set(got) == set(expect)
    for line_id, (recomputed, status, delta) in expect.items():
        row = got[line_id]
        assert (row.recomputed_amount, row.validation_status, row.validation_delta) == (recomputed, status, delta), line_id

    recompute = by(
        integrity.line_usage_recompute(
            frame(spark, "invoice_lines", lines), frame(spark, "invoices", invoices), frame(spark, "cdr_aggregates", cdr)
        ).collect(),
        "invoice_line_id",
    )
    assert recompute[1].matched_rows == 2 and recompute[6].matched_rows == 1 and recompute[6].recomputed_amount is None
    assert recompute[7].matched_rows == 0 and recompute[13].matched_rows == 0


AS_OF = "2024-06-30"


def _aging_case_rows():
    """(case name, invoice overrides, payments) for an invoice of 100; each case has its own partner."""
    return [
        ("k0", dict(due="2024-06-30"), []),
        ("k1", dict(due="2024-06-29"), []),
        ("k30", dict(due="2024-05-31"), []),
        ("k31", dict(due="2024-05-30"), []),
        ("k60", dict(due="2024-05-01"), []),
        ("k61", dict(due="2024-04-30"), []),
        ("k90", dict(due="2024-04-01"), []),
        ("k91", dict(due="2024-03-31"), []),
        ("paid_30_20", {}, [30, 20]),
        ("paid_100", {}, [100]),
        ("paid_120", {}, [120]),
        ("paid_100_refund_40", {}, [100, -40]),
        ("cancelled", dict(status="CANCELLED"), []),
        ("null_status", dict(status=None), []),
        ("paid_status", dict(status="PAID"), []),
        ("no_due", dict(due=None), []),
        ("paid_tomorrow", {}, [("2024-07-01", 100)]),
        ("paid_no_date", {}, [(None, 100)]),
        ("issued_tomorrow", dict(issue="2024-07-01", due="2024-07-31"), []),
    ]


def _aging_tables(spark):
    partners, invoices, payments = [], [], []
    pay_id = 1
    for n, (name, overrides, pays) in enumerate(_aging_case_rows(), start=1):
        partners.append(partner(n, name=name))
        kwargs = dict(issue="2024-01-05", due="2024-06-30")
        kwargs.update(overrides)
        status = kwargs.pop("status", "OPEN")
        invoices.append(invoice(n, partner_id=n, status=status, **kwargs))
        for p in pays:
            date, amount = p if isinstance(p, tuple) else ("2024-06-01", p)
            payments.append(payment(pay_id, n, amount, date=date, partner_id=n))
            pay_id += 1
    # A payment that names no invoice reduces nothing.
    payments.append(payment(pay_id, None, 100, partner_id=1))
    return frame(spark, "partners", partners), frame(spark, "invoices", invoices), frame(spark, "payments", payments)


BUCKET_OF = {
    "k0": "current",
    "k1": "b1_30",
    "k30": "b1_30",
    "k31": "b31_60",
    "k60": "b31_60",
    "k61": "b61_90",
    "k90": "b61_90",
    "k91": "b90_plus",
}


def test_live_aging_cases(spark):
    partners, invoices, payments = _aging_tables(spark)
    rows = by(receivables.ar_aging(invoices, payments, partners, AS_OF).collect(), "partner_name")
    columns = {
        "current": "current_not_due",
        "b1_30": "bucket_1_30",
        "b31_60": "bucket_31_60",
        "b61_90": "bucket_61_90",
        "b90_plus": "bucket_90_plus",
    }
    for case, bucket in BUCKET_OF.items():
        row = rows[case]
        assert row.total_open_ar == D(100)
        for b, col in columns.items():
            assert getattr(row, col) == (D(100) if b == bucket else D(0)), (case, b)
    assert rows["paid_30_20"].total_open_ar == D(50)
    assert rows["paid_100_refund_40"].total_open_ar == D(40)
    assert rows["paid_status"].total_open_ar == D(100)
    assert rows["no_due"].total_open_ar == D(100)
    assert all(getattr(rows["no_due"], c) == D(0) for c in columns.values())
    assert rows["issued_tomorrow"].total_open_ar == D(100)
    for gone in ["paid_100", "paid_120", "cancelled", "null_status", "paid_tomorrow", "paid_no_date"]:
        assert gone not in rows, gone


def test_snapshot_aging_cases(spark):
    partners, invoices, payments = _aging_tables(spark)
    names = {n: case for n, (case, _, _) in enumerate(_aging_case_rows(), start=1)}
    daily = receivables.fact_ar_position_daily(invoices, payments, partners, AS_OF)
    on_day = {names[r.partner_id]: r for r in daily.filter(f"date_id = DATE '{AS_OF}'").collect()}
    direct = {names[r.partner_id]: r for r in receivables.ar_position_on(invoices, payments, partners, AS_OF).collect()}
    assert set(on_day) == set(direct)
    for case, row in on_day.items():
        assert tuple(row) == tuple(direct[case]), case
    assert on_day["k91"].bucket_90_plus_days == D(100) and on_day["k0"].current_bucket == D(100)
    assert on_day["paid_tomorrow"].total_open_ar == D(100)
    assert on_day["paid_no_date"].total_open_ar == D(100)
    assert "issued_tomorrow" not in on_day
    assert on_day["no_due"].total_open_ar == D(100) and on_day["no_due"].current_bucket == D(0)
    for gone in ["paid_100", "paid_120", "cancelled", "null_status"]:
        assert gone not in on_day
    # Buckets add up to the total wherever a due date is known.
    for case, row in on_day.items():
        if case != "no_due":
            parts = (
                row.current_bucket
                + row.bucket_1_30_days
                + row.bucket_31_60_days
                + row.bucket_61_90_days
                + row.bucket_90_plus_days
            )
            assert parts == row.total_open_ar, case


def test_namesakes_merge_in_aging(spark):
    partners = frame(spark, "partners", [partner(1, name="Same"), partner(2, name="Same")])
    invoices = frame(spark, "invoices", [invoice(1, partner_id=1), invoice(2, partner_id=2)])
    payments = frame(spark, "payments", [payment(1, None, 5)])
    rows = receivables.ar_aging(invoices, payments, partners, AS_OF).collect()
    assert len(rows) == 1 and rows[0].total_open_ar == D(200)


def test_discrepancy_report_cases(spark):
    partners = frame(spark, "partners", [partner(1), partner(2), partner(3), partner(4)])
    invoices = frame(
        spark,
        "invoices",
        [
            invoice(1, partner_id=1, billing_period_start="2024-03-01"),
            invoice(2, partner_id=2, billing_period_start="2024-03-01"),
            invoice(3, partner_id=3, billing_period_start="2024-02-01"),
            invoice(4, partner_id=4, billing_period_start="2024-03-01"),
        ],
    )
    lines = frame(
        spark,
        "invoice_lines",
        [
            line(1, 1, 105, start="2024-03-01", end="2024-03-31"),
            line(2, 1, 95, start="2024-03-01", end="2024-03-31", service="SMS"),
            line(3, 2, "10.005", start="2024-03-01", end="2024-03-31"),
            line(4, 3, 50, start="2024-02-01", end="2024-02-29"),
            line(5, 4, 50, start="2024-03-01", end="2024-03-31"),
        ],
    )
    cdr = frame(
        spark,
        "cdr_aggregates",
        [
            usage(1, "2024-03-05", 100, partner_id=1),
            usage(2, "2024-03-05", 100, partner_id=1, service="SMS"),
            usage(3, "2024-03-05", 10, partner_id=2),
            usage(4, "2024-02-05", 10, partner_id=3),
            usage(5, "2024-03-05", 10, partner_id=4),
        ],
    )
    fact = integrity.fact_invoice_ar_line(lines, invoices, cdr)
    report = integrity.discrepancy_report(invoices, fact, partners, "2024-03-15", 1).collect()
    numbers = {r.invoice_number: r for r in report}
    assert "INV-1" not in numbers  # +5 and -5 cancel out
    assert numbers["INV-2"].total_delta == D("0.005") and numbers["INV-2"].bad_lines == 0
    assert "INV-3" not in numbers  # February is outside the last month
    assert numbers["INV-4"].total_delta == D(40) and numbers["INV-4"].bad_lines == 1
    assert [r.invoice_number for r in report] == ["INV-4", "INV-2"]


def test_revalidation_keeps_lines_whose_usage_is_gone(spark):
    invoices = frame(spark, "invoices", [invoice(1), invoice(2, partner_id=2)])
    lines = frame(spark, "invoice_lines", [line(1, 1, 100), line(2, 2, 100)])
    stored_cdr = frame(spark, "cdr_aggregates", [usage(1, "2024-01-10", 90), usage(2, "2024-01-10", 100, partner_id=2)])
    stored = integrity.fact_invoice_ar_line(lines, invoices, stored_cdr)
    current_cdr = frame(spark, "cdr_aggregates", [usage(2, "2024-01-10", 100, partner_id=2), usage(3, "2024-01-11", None, partner_id=2)])
    refreshed = by(integrity.revalidate_lines(stored, lines, invoices, current_cdr).collect(), "invoice_line_id")
    assert (refreshed[1].recomputed_amount, refreshed[1].validation_status, refreshed[1].validation_delta) == (
        D(90),
        "OVER_BILLED",
        D(10),
    )
    assert (refreshed[2].recomputed_amount, refreshed[2].validation_status) == (D(100), "OK")
    again = by(
        integrity.revalidate_lines(
            integrity.revalidate_lines(stored, lines, invoices, current_cdr), lines, invoices, current_cdr
        ).collect(),
        "invoice_line_id",
    )
    assert again == refreshed


def test_week_forecast_edges(spark):
    # 2024-03-13 is a Wednesday: the first week starts Monday 2024-03-11.
    invoices = frame(
        spark,
        "invoices",
        [invoice(1, due="2024-03-11"), invoice(2, due="2024-03-10"), invoice(3, due="2024-04-07")],
    )
    payments = frame(spark, "payments", [payment(1, 3, 40)])
    weeks = receivables.cash_forecast_weekly(spark, invoices, payments, "2024-03-13").collect()
    assert [w.week_start for w in weeks] == [day("2024-03-11"), day("2024-03-18"), day("2024-03-25"), day("2024-04-01")]
    assert weeks[0].expected_cash_in == D(100)
    assert weeks[1].expected_cash_in is None and weeks[2].expected_cash_in is None
    assert weeks[3].expected_cash_in == D(60) and weeks[3].week_end == day("2024-04-07")


def test_payment_with_no_rate_reports_its_amount(spark):
    payments = frame(
        spark,
        "payments",
        [
            payment(1, 1, 100, fx_rate_to_usd=None),
            payment(2, 1, "10.000001", fx_rate_to_usd="1.5"),
            payment(3, 1, "-10.000001", fx_rate_to_usd="1.5"),
        ],
    )
    rows = by(marts.fact_payment_ar(payments).collect(), "payment_id")
    assert rows[1].amount_reporting_ccy == D(100) and rows[1].fx_rate_to_reporting is None
    # 15.0000015 rounds half away from zero, on both sides of zero.
    assert rows[2].amount_reporting_ccy == D("15.000002")
    assert rows[3].amount_reporting_ccy == D("-15.000002")


def test_same_usage_key_in_two_currencies_gives_two_rows(spark):
    cdr = frame(spark, "cdr_aggregates", [usage(1, "2024-01-10", 10), usage(2, "2024-01-10", 20, currency="EUR")])
    assert marts.fact_usage_daily(cdr).count() == 2
