"""Hand-worked cases of billing and correction runs (rows made up for the tests)."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from carrierledger.operators import billing, rating
from carrierledger.plans import billing_runs, versions
from tests.builders import D, day, frame, invoice, line, partner, usage

AS_OF = "2024-02-29"


def tables(spark, cdr: list[dict], invoices: list[dict] = (), lines: list[dict] = ()) -> SimpleNamespace:
    rows = dict(cdr_aggregates=cdr, invoices=invoices, invoice_lines=lines, partners=[partner(1), partner(2, payment_terms_days=None)])
    return SimpleNamespace(**{name: frame(spark, name, list(given)) for name, given in rows.items()})


def by_line(rows) -> dict[int, tuple]:
    return {r.invoice_line_id: (r.note_type, r.correction, r.note_amount) for r in rows}


def test_draft_lines_bill_what_no_live_line_covers(spark, tmp_path):
    cdr = [
        usage(1, "2024-01-10", 10),
        usage(1, "2024-01-10", 10),
        usage(2, "2024-01-11", -4, service=" voice "),
        usage(3, "2024-01-11", 5, service="SMS", total_units=None),
        usage(4, "2024-01-12", 7, currency="EUR"),
        usage(5, "2024-02-29", 8, partner_id=2),
        usage(6, "2024-03-01", 100),
        usage(7, "2024-01-20", 100),
        usage(8, "2024-01-25", 9),
        usage(9, "2024-01-10", None),
        usage(10, None, 3, created_at="2024-01-10T00:00:00"),
    ]
    invoices = [invoice(1), invoice(2, status="CANCELLED"), invoice(3, status=None, partner_id=2)]
    lines = [
        line(1, 1, 100, start="2024-01-20", end="2024-01-24", service="Voice "),
        line(2, 2, 9, start="2024-01-25", end="2024-01-25"),
        line(3, 3, 9),
        line(4, 99, 9),
    ]
    store = str(tmp_path / "store")
    got = billing_runs.catch_up_billing(spark, tables(spark, cdr, invoices, lines), store, AS_OF).collect()
    found = {(r.partner_id, r.billing_period_start, r.invoice_currency, r.service_type): r for r in got}
    january, february = day("2024-01-01"), day("2024-02-01")
    assert {k: (r.billed_units, r.billed_amount, r.invoice_amount) for k, r in found.items()} == {
        (1, january, "USD", "VOICE"): (D(3), D(15), D(20)),
        (1, january, "USD", "SMS"): (None, D(5), D(20)),
        (1, january, "EUR", "VOICE"): (D(1), D(7), D(7)),
        (2, february, "USD", "VOICE"): (D(1), D(8), D(8)),
    }
    assert found[1, january, "USD", "VOICE"][3:5] == (day("2024-02-29"), day("2024-03-30"))
    assert found[2, february, "USD", "VOICE"][3:5] == (day("2024-03-05"), None)
    (folder,) = versions.committed(spark, store)
    assert spark.read.parquet(f"{folder}/invoices").count() == 3
    aside = {r.record_id: r.missing for r in spark.read.parquet(f"{folder}/set_aside").collect()}
    assert aside == {9: ["rated_amount"], 10: ["cdr_date"]}


def test_no_record_is_billed_twice(spark, tmp_path, monkeypatch):
    store, cdr = str(tmp_path / "store"), [usage(1, "2024-01-10", 10), usage(2, "2024-01-11", 5)]
    run = lambda rows: [(r.billed_amount, r.invoice_amount) for r in billing_runs.catch_up_billing(spark, tables(spark, rows), store, AS_OF).collect()]
    with monkeypatch.context() as stopped:
        stopped.setattr(billing, "incomplete_usage", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(cdr)
    assert versions.committed(spark, store) == []
    assert run(cdr) == [(D(15), D(15))]
    assert run(cdr) == []
    assert run([*cdr, usage(3, "2024-01-10", 2)]) == [(D(2), D(2))]
    assert run([*cdr, usage(3, "2024-01-10", 2)]) == []


def test_each_difference_is_corrected_once(spark, tmp_path, monkeypatch):
    cdr = [
        usage(1, "2024-01-10", 60),
        usage(1, "2024-01-10", 60),
        usage(2, "2024-01-20", 50, currency="EUR"),
        usage(3, "2024-01-10", 30, service="sms"),
        usage(4, "2024-01-10", None),
    ]
    invoices = [invoice(1), invoice(2, status="CANCELLED"), invoice(3, issue="2024-03-01"), invoice(4, partner_id=2)]
    lines = [
        line(1, 1, 100),
        line(2, 1, 20, start="2024-01-15"),
        line(3, 1, "30.005", service="SMS"),
        line(4, 2, 1),
        line(5, 3, 1),
        line(6, 4, 7),
        line(7, 1, None),
        line(8, 1, 5, start="2024-01-31", end="2024-01-01"),
        line(9, 1, 5, charge_category="RECURRING"),
        line(10, 1, 40, service="DATA"),
    ]
    store = str(tmp_path / "store")
    run = lambda rows: by_line(billing_runs.billing_corrections(spark, tables(spark, rows, invoices, lines), store, AS_OF).collect())
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(cdr)
    assert run(cdr) == {1: ("DEBIT", D(10), D(10)), 2: ("CREDIT", D(-20), D(-60)), 6: ("CREDIT", D(-7), D(-7)), 10: ("CREDIT", D(-40), D(-60))}
    (folder,) = versions.committed(spark, store)
    assert spark.read.parquet(f"{folder}/notes").count() == 3
    assert sorted(r.invoice_line_id for r in spark.read.parquet(f"{folder}/set_aside").collect()) == [7, 8]
    assert run(cdr) == {}
    late = [*cdr, usage(5, "2024-01-31", 4)]
    assert run(late) == {1: ("DEBIT", D(4), D(4))}
    assert run(late) == {}


def test_disputes_are_held_against_usage(spark):
    dispute = lambda i, inv, amount, status="OPEN", closed=None, opened="2024-02-01": dict(
        dispute_id=i, partner_id=1, invoice_id=inv, dispute_date=opened, disputed_amount=amount, dispute_status=status, resolution_date=closed
    )
    disputes = [
        dispute(1, 1, 50),
        dispute(2, 1, 10),
        dispute(3, None, 10),
        dispute(4, 99, 10),
        dispute(5, 1, 10, "RESOLVED", "2024-02-29"),
        dispute(6, 2, 10, "REJECTED", "2024-03-01"),
        dispute(7, 2, 10, opened="2024-03-01"),
        dispute(8, 2, -10),
    ]
    raw = tables(
        spark,
        [usage(1, "2024-01-10", 70)],
        [invoice(1, amount=110), invoice(2, amount=None, partner_id=2)],
        [line(1, 1, 100), line(2, 1, 10, service="FEE", start=None), line(3, 2, 5)],
    )
    payments = frame(spark, "payments", [dict(payment_id=i, invoice_id=1, payment_amount=a, payment_date=d) for i, a, d in ((1, 115, AS_OF), (2, 9, "2024-03-01"))])
    rows = billing.dispute_triage(frame(spark, "disputes", disputes), raw.invoices, raw.invoice_lines, raw.cdr_aggregates, payments, AS_OF).collect()
    assert {r.dispute_id: (r.days_open, r.over_billed_amount, r.supported_amount, r.open_amount) for r in rows} == {
        1: (28, D(30), D(30), D(-5)),
        2: (28, D(30), D(10), D(-5)),
        3: (28, None, None, None),
        4: (28, None, None, None),
        6: (28, D(0), D(0), None),
        8: (28, D(0), D(0), None),
    }


def test_lines_are_held_against_the_cards_of_their_first_day(spark):
    card = lambda i, start, end, rate, **extra: dict(
        rate_card_id=i, partner_id=1, service_type="VOICE", destination_prefix="+44", effective_from=start, effective_to=end, rate_per_unit=rate, **extra
    )
    cards = [
        card(1, "2024-01-01", "2024-01-31", 1),
        card(2, "2024-01-10", "2024-02-10", 3, peak_rate=9),
        card(3, "2024-03-01", None, 5),
        card(4, "2024-03-05", "2024-03-04", 8),
    ]
    cases = {
        1: ("2023-12-31", 1, None, None, "NO_RATE"),
        2: ("2024-01-01", 2, 1, 1, "OUT_OF_RANGE"),
        3: ("2024-01-10", 2, 1, 3, "IN_RANGE"),
        4: ("2024-01-31", 3, 1, 3, "IN_RANGE"),
        5: ("2024-02-01", 1, 3, 3, "OUT_OF_RANGE"),
        6: ("2024-02-11", 3, None, None, "NO_RATE"),
        7: ("2030-01-01", 5, 5, 5, "IN_RANGE"),
        8: ("2024-03-05", None, 5, 5, "NO_RATE"),
        9: (None, 5, None, None, "NO_RATE"),
    }
    lines = [line(i, 1, 1, start=start, rating_basis="BUNDLE", rate_applied=rate) for i, (start, rate, *_) in cases.items()]
    lines += [line(10, 1, 1, start="2024-01-10", rate_applied=9), line(11, 99, 1, start="2024-01-10", rate_applied=9)]
    rows = rating.line_rate_audit(frame(spark, "invoice_lines", lines), frame(spark, "invoices", [invoice(1)]), frame(spark, "rate_cards", cards)).collect()
    got = {r.invoice_line_id: (r.min_rate, r.max_rate, r.audit_status) for r in rows}
    assert got == {i: case[2:] for i, case in cases.items()} | {10: (9, 9, "IN_RANGE"), 11: (None, None, "NO_RATE")}
