"""Runnable jobs: each reads the raw tables under ``data_dir`` and returns its result DataFrame.

A job is what a scheduler or a notebook calls. It fixes the business
parameters to their defaults (``as_of`` stands in for "today") and composes
the DataFrame operators; nothing is collected to the driver. Jobs that
publish tables write them under a fresh folder of the session's shared
folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierledger.functions.columns import lit_date
from carrierledger.operators import (
    assurance,
    billing,
    calendars,
    closing,
    forecasting,
    integrity,
    marts,
    metrics,
    quality,
    rating,
    receivables,
    treasury,
)
from carrierledger.plans import billing_runs, storage, workflows
from carrierledger.sources import staging
from carrierledger.sources.tables import RawReader
from carrierledger.streaming import usage as usage_stream

AS_OF = "2024-12-31"
STREAM_BATCH_BYTES = 2 << 30


def _raw(spark: SparkSession, data_dir: str) -> RawReader:
    return RawReader(spark, data_dir)


# Staging: typed copies of the raw feeds.
def _stage(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    target = storage.new_run_folder(spark, f"stage_{name}")
    return staging.stage_table(spark, data_dir, name, f"{target}/stg_{name}")


def stage_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "partners")


def stage_cdr_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "cdr_aggregates")


def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "invoices")


def stage_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "invoice_lines")


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "payments")


def stage_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "disputes")


def stage_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "rate_cards")


def stage_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, "fx_rates")


# Marts.
def dim_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_partner(_raw(spark, data_dir).partners)


def dim_time(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return marts.dim_time(spark, as_of)


def fact_invoice_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_invoice_ar(_raw(spark, data_dir).invoices)


def fact_payment_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_payment_ar(_raw(spark, data_dir).payments)


def fact_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_usage_daily(_raw(spark, data_dir).cdr_aggregates)


def publish_marts(spark: SparkSession, data_dir: str, as_of: str = AS_OF, target: str | None = None) -> DataFrame:
    """Replace the marts under ``target``; without one they go to a new folder of the shared folder."""
    target = target or f"{storage.new_run_folder(spark, 'publish_marts')}/marts"
    return workflows.publish_marts(spark, _raw(spark, data_dir).all(), target, as_of)


def publish_valid_marts(spark: SparkSession, data_dir: str, as_of: str = AS_OF, target: str | None = None) -> DataFrame:
    """As ``publish_marts``, but rows with missing values or references go to quarantine."""
    target = target or f"{storage.new_run_folder(spark, 'publish_valid_marts')}/marts"
    return workflows.publish_valid_marts(spark, _raw(spark, data_dir), target, as_of)


def mart_key_checks(spark: SparkSession, data_dir: str, as_of: str = AS_OF, target: str | None = None) -> DataFrame:
    """Publish the marts for ``as_of``, then check their keys as stored."""
    target = target or f"{storage.new_run_folder(spark, 'mart_key_checks')}/marts"
    publish_marts(spark, data_dir, as_of, target)
    return workflows.mart_key_checks(spark, target)


# Calendars.
def billing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return calendars.billing_schedule(raw.cdr_aggregates, raw.partners)


def document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.document_numbers(_raw(spark, data_dir).invoices)


def fx_daily_grid(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = AS_OF) -> DataFrame:
    return calendars.fx_daily_grid(_raw(spark, data_dir).fx_rates, start, end)


# Revenue integrity.
def line_usage_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return integrity.line_usage_recompute(raw.invoice_lines, raw.invoices, raw.cdr_aggregates)


def fact_invoice_ar_line(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return integrity.fact_invoice_ar_line(raw.invoice_lines, raw.invoices, raw.cdr_aggregates)


def discrepancy_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF, months: int = 1) -> DataFrame:
    raw = _raw(spark, data_dir)
    lines = integrity.lines_of_recent_invoices(raw.invoice_lines, raw.invoices, as_of, months)
    usage = integrity.usage_for_lines(raw.cdr_aggregates, lines)
    validated = integrity.fact_invoice_ar_line(lines, raw.invoices, usage)
    return integrity.discrepancy_report(raw.invoices, validated, raw.partners, as_of, months)


def revenue_integrity_check(spark: SparkSession, data_dir: str, as_of: str = AS_OF, months: int = 1) -> DataFrame:
    target = storage.new_run_folder(spark, "revenue_integrity_check")
    return workflows.revenue_integrity_check(spark, _raw(spark, data_dir).all(), target, as_of, months)


# Billing runs.
def catch_up_billing(spark: SparkSession, data_dir: str, as_of: str = AS_OF, target: str | None = None) -> DataFrame:
    """Draft invoices for usage that no invoice covers; runs over one ``target`` bill each record once."""
    store = target or storage.new_run_folder(spark, "catch_up_billing")
    return billing_runs.catch_up_billing(spark, _raw(spark, data_dir), store, as_of)


def billing_corrections(spark: SparkSession, data_dir: str, as_of: str = AS_OF, target: str | None = None) -> DataFrame:
    """Credit and debit notes for lines that differ from usage; runs over one ``target`` correct each difference once."""
    store = target or storage.new_run_folder(spark, "billing_corrections")
    return billing_runs.billing_corrections(spark, _raw(spark, data_dir), store, as_of)


def dispute_triage(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return billing.dispute_triage(raw.disputes, raw.invoices, raw.invoice_lines, raw.cdr_aggregates, raw.payments, as_of)


# Closing a month.
def revenue_accrual(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return closing.revenue_accrual(raw.cdr_aggregates, raw.invoice_lines, raw.invoices, as_of)


def credit_loss_provision(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return closing.credit_loss_provision(raw.invoices, raw.payments, raw.partners, as_of)


def revenue_flash(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return closing.revenue_flash(_raw(spark, data_dir).cdr_aggregates, as_of)


# Receivables.
def open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return receivables.open_invoices(raw.invoices, raw.payments)


def ar_aging(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return receivables.ar_aging(raw.invoices, raw.payments, raw.partners, as_of)


def cash_forecast_weekly(spark: SparkSession, data_dir: str, as_of: str = AS_OF, weeks: int = 4) -> DataFrame:
    raw = _raw(spark, data_dir)
    return receivables.cash_forecast_weekly(spark, raw.invoices, raw.payments, as_of, weeks)


def invoice_balance_daily(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return receivables.invoice_balance_daily(raw.invoices, raw.payments, as_of)


def fact_ar_position_daily(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return receivables.fact_ar_position_daily(raw.invoices, raw.payments, raw.partners, as_of)


# Treasury.
def invoice_settlement(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return treasury.invoice_settlement(raw.invoices, raw.payments, as_of)


def late_payers(spark: SparkSession, data_dir: str, as_of: str = AS_OF, threshold: float = 0.5) -> DataFrame:
    raw = _raw(spark, data_dir)
    return treasury.late_payers(raw.invoices, raw.payments, as_of, threshold)


def partner_dso(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    raw = _raw(spark, data_dir)
    return treasury.partner_dso(raw.invoices, raw.payments, raw.partners, as_of, days)


def credit_exposure(spark: SparkSession, data_dir: str, as_of: str = AS_OF, horizon: int = 30) -> DataFrame:
    raw = _raw(spark, data_dir)
    return treasury.credit_exposure(raw.invoices, raw.payments, raw.cdr_aggregates, raw.partners, as_of, horizon)


def dispute_history(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return treasury.dispute_history(_raw(spark, data_dir).disputes, as_of)


def netting_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return treasury.netting_settlement(raw.payments, raw.partners)


def allocate_unapplied_cash(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return treasury.allocate_unapplied_cash(raw.invoices, raw.payments, as_of)


def realized_fx_result(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return treasury.realized_fx_result(raw.payments, raw.invoices, raw.fx_rates)


def fx_exposure(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return treasury.fx_exposure(raw.invoices, raw.payments, raw.fx_rates, as_of)


def cash_forecast_monthly(spark: SparkSession, data_dir: str, as_of: str = AS_OF, months: int = 3) -> DataFrame:
    raw = _raw(spark, data_dir)
    return forecasting.cash_forecast_monthly(
        raw.invoices, raw.payments, raw.cdr_aggregates, raw.partners, as_of, months
    )


def payment_delay_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return forecasting.payment_delay_forecast(raw.invoices, raw.payments, raw.partners, raw.disputes, as_of)


def payment_delay_backtest(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return forecasting.payment_delay_backtest(raw.invoices, raw.payments, raw.partners, raw.disputes, as_of)


# Rating.
def commitment_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating.commitment_tiers(_raw(spark, data_dir).cdr_aggregates)


def rerate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rating.rerate_usage(raw.cdr_aggregates, raw.rate_cards)


def line_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rating.line_rate_audit(raw.invoice_lines, raw.invoices, raw.rate_cards)


def rate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating.rate_version_history(_raw(spark, data_dir).rate_cards)


# Assurance.
def invoice_baseline_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return assurance.invoice_baseline_anomaly(_raw(spark, data_dir).invoices)


def unbilled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return assurance.unbilled_usage(raw.cdr_aggregates, raw.invoice_lines, raw.invoices)


def back_billing_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return assurance.back_billing_usage(raw.cdr_aggregates, raw.invoice_lines, raw.invoices)


def cdr_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return assurance.cdr_reconciliation(_raw(spark, data_dir).cdr_aggregates)


def cdr_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return assurance.cdr_age(_raw(spark, data_dir).cdr_aggregates)


def cdr_age_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return assurance.cdr_age_approx(_raw(spark, data_dir).cdr_aggregates)


def invoice_terms_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return assurance.invoice_terms_audit(raw.invoices, raw.invoice_lines, raw.partners)


def invoice_preflight(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    raw = _raw(spark, data_dir)
    return assurance.invoice_preflight(raw.invoices, raw.invoice_lines, raw.cdr_aggregates, raw.rate_cards, as_of)


# Data quality.
def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = _raw(spark, data_dir)
    return {name: getattr(raw, name) for name in quality.TABLE_IDS}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = marts.fact_usage_daily(_raw(spark, data_dir).cdr_aggregates)
    return quality.check_unique(fact, quality.USAGE_DAILY_DECLARED_KEY)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_raw(spark, data_dir).invoices, "invoice_id", quality.INVOICE_REQUIRED)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_references(_tables(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(_tables(spark, data_dir))


def raw_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    target = storage.new_run_folder(spark, "raw_quality_audit")
    return workflows.run_quality_audit(spark, _raw(spark, data_dir).all(), target)


def dedupe_cdr_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    target = storage.new_run_folder(spark, "dedupe_cdr_feed")
    return workflows.dedupe_usage_feed(spark, _raw(spark, data_dir).cdr_aggregates, target)


def payment_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments without double loads, and the double loads aside; return the latter as stored."""
    target = storage.new_run_folder(spark, "payment_double_loads")
    return workflows.split_double_loads(spark, _raw(spark, data_dir).payments, target)


# Metrics over the marts, computed from the raw tables for the as-of date.
def mart_tables(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> dict[str, DataFrame]:
    """The marts the metric layer reads, computed lazily from the raw tables for ``as_of``."""
    raw = _raw(spark, data_dir)
    return {
        "dim_partner": marts.dim_partner(raw.partners),
        "fact_invoice_ar": marts.fact_invoice_ar(raw.invoices),
        "fact_payment_ar": marts.fact_payment_ar(raw.payments),
        "fact_ar_position_daily": receivables.fact_ar_position_daily(raw.invoices, raw.payments, raw.partners, as_of),
        "fact_invoice_ar_line": integrity.fact_invoice_ar_line(raw.invoice_lines, raw.invoices, raw.cdr_aggregates),
        "fact_usage_daily": marts.fact_usage_daily(raw.cdr_aggregates),
    }


def invoice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_query(
        mart_tables(spark, data_dir), ["total_invoiced", "invoice_count"], ["partner_type", "invoice_currency"]
    )


def payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_query(
        mart_tables(spark, data_dir), ["total_payments_received", "payment_count"], ["country_iso2"]
    )


def aging_metrics(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.metric_query(
        mart_tables(spark, data_dir, as_of),
        ["total_ar", "total_current", "total_overdue", "total_severely_overdue"],
        ["date_id"],
    )


def line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_query(
        mart_tables(spark, data_dir),
        [
            "total_billed",
            "total_expected",
            "total_discrepancy",
            "under_billed_amount",
            "over_billed_amount",
            "line_count",
            "error_line_count",
        ],
        ["partner_id"],
    )


def filtered_cashflow_metrics(
    spark: SparkSession, data_dir: str, since: str = "2024-03-01", min_amount: int = 10_000
) -> DataFrame:
    """Invoiced and received for large unsettled invoices issued since a date, by currency and status."""
    return metrics.metric_query(
        mart_tables(spark, data_dir),
        ["total_invoiced", "invoice_count", "total_payments_received", "payment_count"],
        ["invoice_currency", "status"],
        where={
            "issue_date": lambda day: day >= lit_date(since),
            "invoice_amount": lambda amount: amount > min_amount,
            "status": ["OPEN", "PARTIALLY_PAID", "DISPUTED", None],
        },
        view="cashflow",
    )


def usage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_query(
        mart_tables(spark, data_dir),
        ["total_usage_events", "total_usage_units", "total_rated_revenue"],
        ["partner_type", "service_type"],
    )


def cashflow_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    # Only the as-of day of the snapshot is needed: compute that day directly rather than six months.
    raw = _raw(spark, data_dir)
    day = {
        **mart_tables(spark, data_dir, as_of),
        "fact_ar_position_daily": receivables.ar_position_on(raw.invoices, raw.payments, raw.partners, as_of),
    }
    return metrics.metric_query(
        day,
        [
            "total_invoiced",
            "invoice_count",
            "total_payments_received",
            "payment_count",
            "total_ar",
            "total_overdue",
        ],
        ["partner_id"],
        view="cashflow",
    )


def revenue_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_query(
        mart_tables(spark, data_dir),
        [
            "total_invoiced",
            "invoice_count",
            "total_billed",
            "total_discrepancy",
            "error_line_count",
            "total_rated_revenue",
        ],
        ["partner_id"],
        view="integrity",
    )


def usage_daily_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the feed's arrival days into the daily usage fact under ``target`` (by default a new, empty one)."""
    store = target or storage.new_run_folder(spark, "usage_daily_upsert")
    return workflows.upsert_usage(spark, _raw(spark, data_dir).cdr_aggregates, store)


# Streams over the usage feed: the table's file is read as the stream's source.
def usage_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_folder(spark, "usage_daily_stream")
    stream = usage_stream.read_usage_stream(spark, f"{data_dir}/cdr_aggregates.parque[t]", bytes_per_batch=STREAM_BATCH_BYTES)
    usage_stream.start_usage_daily(stream, f"{run}/checkpoint", f"{run}/changes").awaitTermination()
    return usage_stream.current_usage_daily(spark, f"{run}/changes")


def late_cdr_stream(spark: SparkSession, data_dir: str, late_hours: int = 48) -> DataFrame:
    run = storage.new_run_folder(spark, "late_cdr_stream")
    stream = usage_stream.read_usage_stream(spark, f"{data_dir}/cdr_aggregates.parque[t]", bytes_per_batch=STREAM_BATCH_BYTES)
    usage_stream.start_late_records(stream, f"{run}/checkpoint", f"{run}/alerts", late_hours).awaitTermination()
    return usage_stream.emitted_late_records(spark, f"{run}/alerts")


def metric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example question: invoiced, billed, discrepancy and rated usage by partner type, carriers and MVNOs."""
    return metrics.metric_query(
        mart_tables(spark, data_dir),
        ["total_invoiced", "total_billed", "total_discrepancy", "total_rated_revenue"],
        ["partner_type"],
        where={"partner_type": ["CARRIER", "MVNO"]},
        view="integrity",
    )


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return assurance.usage_trend(_raw(spark, data_dir).cdr_aggregates)


def partner_statement(spark: SparkSession, data_dir: str, as_of: str = AS_OF, months: int = 12) -> DataFrame:
    raw = _raw(spark, data_dir)
    return receivables.partner_statement(raw.invoices, raw.payments, raw.partners, as_of, months)


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return assurance.revenue_leakage(raw.cdr_aggregates, raw.invoice_lines, raw.invoices)
