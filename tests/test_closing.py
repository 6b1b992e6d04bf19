"""Hand-worked closing figures (rows made up for the tests)."""

from __future__ import annotations

from carrierledger.operators import closing
from tests.builders import D, day, frame, invoice, line, partner, payment, usage


def test_accrual_rolls_forward_and_closed_months_stay(spark):
    cdr = [
        usage(1, "2024-01-10", 10),
        usage(1, "2024-01-10", 10),
        usage(2, "2024-01-20", 5, created_at="2024-03-02T00:00:00"),
        usage(3, "2024-01-20", 7, service="SMS"),
        usage(4, "2024-01-20", 9, currency=None),
        usage(5, "2024-05-01", 9, partner_id=2),
    ]
    invoices = [invoice(1, issue="2024-02-05"), invoice(2, issue="2024-04-05"), invoice(3, issue="2024-02-01", status="CANCELLED")]
    lines = [line(1, 1, 1, service=" voice"), line(2, 2, 1), line(3, 3, 1)]
    tables = frame(spark, "cdr_aggregates", cdr), frame(spark, "invoice_lines", lines), frame(spark, "invoices", invoices)
    months = lambda as_of: [tuple(r) for r in closing.revenue_accrual(*tables, as_of).orderBy("partner_id", "month").collect()]
    want = [
        (1, "USD", day("2024-01-01"), D(0), D(17), D(0), D(17)),
        (1, "USD", day("2024-02-01"), D(17), D(0), D(10), D(7)),
        (1, "USD", day("2024-03-01"), D(7), D(5), D(0), D(12)),
        (1, "USD", day("2024-04-01"), D(12), D(0), D(5), D(7)),
    ]
    assert months("2024-04-30") == want
    assert months("2024-04-29") == want[:3]


def test_provision_follows_what_stayed_unpaid(spark):
    invoices = [
        invoice(1, amount=100, issue="2024-01-05", due="2024-02-04"),
        invoice(2, amount=300, issue="2024-01-05", due="2024-02-04"),
        invoice(3, amount=50, issue="2024-12-05", due="2025-01-04", partner_id=2),
        invoice(4, amount=60, issue="2024-12-05", due=None, partner_id=2),
        invoice(5, amount=70, issue="2024-12-05", partner_id=9),
    ]
    payments = [payment(1, 1, 40, "2024-03-01"), payment(2, 2, 300, "2024-02-10")]
    rows = closing.credit_loss_provision(
        frame(spark, "invoices", invoices), frame(spark, "payments", payments), frame(spark, "partners", [partner(1), partner(2)]), "2024-12-31"
    ).collect()
    # On 31 January both invoices were current (400 in all); 60 of it was still unpaid half a year later.
    assert {(r.partner_id, r.bucket): (r.open_amount, r.loss_rate, r.provision) for r in rows} == {
        (1, "90+"): (D(60), 1.0, 60.0),
        (2, "CURRENT"): (D(50), 0.15, 7.5),
        (2, "UNKNOWN"): (D(60), None, None),
    }


def test_flash_revenue_grows_to_what_earlier_days_reached(spark):
    late = lambda i, date, amount, arrival, **extra: usage(i, date, amount, created_at=f"{arrival}T00:00:00", **extra)
    cdr = [
        late(1, "2024-10-01", 60, "2024-10-01"),
        late(2, "2024-10-01", 20, "2024-10-03"),
        late(3, "2024-10-01", 20, "2024-10-31"),
        late(4, "2024-10-01", 99, "2024-11-01"),
        late(5, "2024-12-31", 30, "2024-12-31"),
        late(5, "2024-12-31", 30, "2024-12-31"),
        late(6, "2024-12-29", 40, "2024-12-30"),
        late(7, "2024-12-29", 50, "2025-01-01"),
        late(8, "2024-12-31", 5, "2024-12-31", currency="EUR"),
        late(9, "2024-09-02", 1000, "2024-09-02"),
    ]
    rows = closing.revenue_flash(frame(spark, "cdr_aggregates", cdr), "2024-12-31").collect()
    assert {(str(r.usage_date), r.currency): (r.known_revenue, r.completeness, r.expected_revenue) for r in rows} == {
        ("2024-12-31", "USD"): (D(30), 0.6, 50.0),
        ("2024-12-29", "USD"): (D(40), 0.8, 50.0),
        ("2024-12-31", "EUR"): (D(5), None, None),
    }
