"""Every read-only job plans to JVM-side operators: no Python UDFs, no cartesian or nested-loop joins."""

from __future__ import annotations

import pytest

from carrierledger.plans import jobs

# Jobs that only read (the ones that write tables or start streams are covered by their own tests).
READ_ONLY = [
    "dim_partner",
    "fact_invoice_ar",
    "fact_payment_ar",
    "fact_usage_daily",
    "billing_schedule",
    "document_numbers",
    "fx_daily_grid",
    "line_usage_recompute",
    "fact_invoice_ar_line",
    "discrepancy_report",
    "open_invoices",
    "ar_aging",
    "cash_forecast_weekly",
    "invoice_balance_daily",
    "fact_ar_position_daily",
    "invoice_settlement",
    "late_payers",
    "partner_dso",
    "credit_exposure",
    "dispute_history",
    "netting_settlement",
    "fx_exposure",
    "cash_forecast_monthly",
    "payment_delay_forecast",
    "payment_delay_backtest",
    "commitment_tiers",
    "rerate_usage",
    "line_rate_audit",
    "rate_version_history",
    "usage_trend",
    "invoice_baseline_anomaly",
    "unbilled_usage",
    "back_billing_usage",
    "cdr_reconciliation",
    "cdr_age",
    "cdr_age_approx",
    "invoice_preflight",
    "check_unique",
    "check_not_null",
    "check_references",
    "check_accepted_values",
    "invoice_metrics",
    "payment_metrics",
    "aging_metrics",
    "line_metrics",
    "usage_metrics",
    "cashflow_summary",
    "revenue_integrity_summary",
    "metric_query",
    "partner_statement",
    "revenue_leakage",
]

FORBIDDEN = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, found
