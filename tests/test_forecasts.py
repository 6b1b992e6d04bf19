"""Queries with no fixed reference result: held-out accuracy, brute-force recomposition and invariants."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carrierledger.operators import assurance, forecasting, integrity, rating, treasury
from carrierledger.sources.tables import RawReader


@pytest.fixture(scope="module")
def sf01(spark):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_learned_payment_delays_beat_due_dates_on_later_payments(spark, sf01):
    raw = RawReader(spark, sf01)
    cutoff = "2024-06-30"
    forecast = forecasting.payment_delay_forecast(raw.invoices, raw.payments, raw.partners, raw.disputes, cutoff)
    actual = treasury.invoice_settlement(raw.invoices, raw.payments, "2025-04-30").select("invoice_id", "settled_date")
    held_out = forecast.join(actual, "invoice_id").filter(F.col("settled_date") > F.lit(cutoff).cast("date"))
    naive = F.greatest(F.coalesce("due_date", F.lit(cutoff).cast("date")), F.date_add(F.lit(cutoff).cast("date"), 1))
    scores = held_out.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.datediff("expected_payment_date", "settled_date"))).alias("model"),
        F.avg(F.abs(F.datediff(naive, "settled_date"))).alias("naive"),
    ).first()
    assert scores.n > 50
    assert scores.model < 0.5 * scores.naive


def test_payment_forecast_covers_each_open_invoice_once(spark, sf001):
    raw = RawReader(spark, sf001)
    forecast = forecasting.payment_delay_forecast(raw.invoices, raw.payments, raw.partners, raw.disputes, "2024-12-31")
    assert forecast.count() == forecast.select("invoice_id").distinct().count()
    assert forecast.filter("expected_payment_date <= DATE '2024-12-31' OR open_amount <= 0").count() == 0


def test_preflight_equals_its_checks_recomposed(spark, sf01):
    raw = RawReader(spark, sf01)
    as_of = "2024-12-31"
    got = {r.invoice_id: r for r in assurance.invoice_preflight(
        raw.invoices, raw.invoice_lines, raw.cdr_aggregates, raw.rate_cards, as_of
    ).collect()}

    drafts = {
        r.invoice_id: r
        for r in raw.invoices.filter("issue_date > DATE '2024-12-31' AND (status IS NULL OR status <> 'CANCELLED')").collect()
    }
    line_flag, rate_flag = defaultdict(bool), defaultdict(bool)
    for r in integrity.fact_invoice_ar_line(raw.invoice_lines, raw.invoices, raw.cdr_aggregates).collect():
        if r.service_type != "FEE" and r.validation_status != "OK":
            line_flag[r.invoice_id] = True
    line_invoice = {r.invoice_line_id: r.invoice_id for r in raw.invoice_lines.select("invoice_line_id", "invoice_id").collect()}
    for r in rating.line_rate_audit(raw.invoice_lines, raw.invoices, raw.rate_cards).collect():
        if r.audit_status == "OUT_OF_RANGE":
            rate_flag[line_invoice[r.invoice_line_id]] = True
    anomalies = {
        (r.partner_id, r.invoice_currency, r.month)
        for r in assurance.invoice_baseline_anomaly(raw.invoices).filter("is_anomaly").collect()
    }
    unbilled = {(r.partner_id, r.month) for r in assurance.unbilled_usage(
        raw.cdr_aggregates, raw.invoice_lines, raw.invoices
    ).collect()}

    assert set(got) == set(drafts) and drafts
    for invoice_id, inv in drafts.items():
        month = inv.billing_period_start.replace(day=1)
        flags = (
            line_flag[invoice_id],
            rate_flag[invoice_id],
            (inv.partner_id, inv.invoice_currency, month) in anomalies,
            (inv.partner_id, month) in unbilled,
        )
        row = got[invoice_id]
        assert (row.line_flag, row.rate_flag, row.baseline_flag, row.unbilled_flag) == flags, invoice_id
        assert row.decision == ("HOLD" if any(flags) else "RELEASE")


def test_monthly_cash_forecast_parts_and_invoice_share(spark, sf01):
    raw = RawReader(spark, sf01)
    as_of, months = "2024-12-31", 3
    forecast = forecasting.cash_forecast_monthly(
        raw.invoices, raw.payments, raw.cdr_aggregates, raw.partners, as_of, months
    ).collect()
    assert forecast
    horizon = {dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)}
    for r in forecast:
        assert r.forecast_month in horizon
        assert r.expected_from_invoices + r.expected_from_usage + r.past_expected == r.total_expected

    # The invoice share, recomputed by hand from learned delays and open balances.
    delays = {
        r.partner_id: int(Decimal(r.delay_days).quantize(Decimal(1), rounding="ROUND_HALF_UP"))
        for r in forecasting.learned_delays(raw.invoices, raw.payments, raw.partners, as_of).collect()
    }
    paid = defaultdict(Decimal)
    for p in raw.payments.collect():
        if p.invoice_id is not None and p.payment_date is not None and p.payment_date <= dt.date(2024, 12, 31):
            paid[p.invoice_id] += p.payment_amount
    expected = defaultdict(Decimal)
    end = dt.date(2024, 12, 31)
    for inv in raw.invoices.collect():
        if inv.status is None or inv.status == "CANCELLED" or inv.invoice_amount is None:
            continue
        open_amount = inv.invoice_amount - paid[inv.invoice_id]
        if open_amount <= 0:
            continue
        base = inv.due_date or inv.issue_date or end
        when = base + dt.timedelta(days=delays.get(inv.partner_id, 0))
        if when < end:
            continue
        month = when.replace(day=1)
        if month in horizon:
            expected[(inv.partner_id, month)] += open_amount
    got = {(r.partner_id, r.forecast_month): r.expected_from_invoices for r in forecast if r.expected_from_invoices}
    assert got == {k: v for k, v in expected.items() if v}


def test_payment_backtest_learns_only_from_before_the_cutoff(spark):
    """Made-up payment history: partner 1 pays ten days late until the cut-off, then thirty days late once.

    If the backtest learned from the holdout, partner 1's delay would move off ten days.
    """
    from tests.builders import frame, invoice, partner, payment

    invoices = frame(
        spark,
        "invoices",
        [
            invoice(1, issue="2024-01-05", due="2024-02-04"),
            invoice(2, issue="2024-02-05", due="2024-03-06"),
            invoice(3, issue="2024-03-20", due="2024-04-19"),
            invoice(4, issue="2024-03-25", due="2024-04-24"),
            invoice(5, issue="2024-05-01", due="2024-05-31"),
            invoice(6, issue="2024-03-10", due="2024-04-09"),
            invoice(7, partner_id=2, issue="2024-03-01", due="2024-03-31"),
            invoice(8, issue="2024-03-01", due="2024-03-31", status="CANCELLED"),
            invoice(9, partner_id=3, issue="2024-05-01", due="2024-05-31"),
        ],
    )
    payments = frame(
        spark,
        "payments",
        [
            payment(1, 1, 100, date="2024-02-14"),
            payment(2, 2, 100, date="2024-03-16"),
            payment(3, 3, 100, date="2024-05-19"),
            payment(4, 5, 100, date="2024-06-05"),
            payment(5, 6, 40, date="2024-03-30"),
            payment(6, 6, 60, date="2024-04-19"),
            payment(7, 7, 100, date="2024-04-10", partner_id=2),
        ],
    )
    partners = frame(spark, "partners", [partner(1), partner(2), partner(3, risk_rating="C")])
    disputes = frame(spark, "disputes", [])
    got = {
        r.partner_id: r
        for r in forecasting.payment_delay_backtest(
            invoices, payments, partners, disputes, "2024-06-30", holdout_days=90
        ).collect()
    }
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert (one.delay_basis, one.settled_invoices, one.unsettled_invoices) == ("PARTNER", 2, 1)
    assert one.settled_open_amount == Decimal("160")
    assert (one.model_mae_days, one.naive_mae_days) == (10.0, 20.0)
    assert (one.model_bias_days, one.naive_bias_days) == (-10.0, -20.0)
    assert (one.model_near_share, one.naive_near_share) == (0.5, 0.0)
    assert (two.delay_basis, two.settled_invoices, two.unsettled_invoices) == ("RISK_RATING", 1, 0)
    assert (two.model_mae_days, two.naive_mae_days, two.naive_bias_days) == (0.0, 8.0, -8.0)
    assert (two.model_near_share, two.naive_near_share) == (1.0, 0.0)


def test_payment_backtest_scores_every_open_invoice_and_beats_due_dates(spark, sf01):
    raw = RawReader(spark, sf01)
    backtest = forecasting.payment_delay_backtest(
        raw.invoices, raw.payments, raw.partners, raw.disputes, "2024-12-31", holdout_days=180
    )
    known = raw.invoices.filter("issue_date <= DATE '2024-07-04'")
    open_at_cutoff = forecasting.payment_delay_forecast(known, raw.payments, raw.partners, raw.disputes, "2024-07-04")
    totals = backtest.agg(
        F.sum(F.col("settled_invoices") + F.col("unsettled_invoices")).alias("scored"),
        F.sum("settled_invoices").alias("n"),
        (F.sum(F.col("model_mae_days") * F.col("settled_invoices")) / F.sum("settled_invoices")).alias("model"),
        (F.sum(F.col("naive_mae_days") * F.col("settled_invoices")) / F.sum("settled_invoices")).alias("naive"),
    ).first()
    assert totals.scored == open_at_cutoff.count()
    assert backtest.count() == open_at_cutoff.select("partner_id").distinct().count()
    assert totals.n > 20
    assert totals.model < totals.naive
