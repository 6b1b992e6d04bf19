"""Cash-in forecasts learned from how partners actually pay.

Both forecasts shift what is owed by a payment delay learned from settled
invoices: days from due date to the day cumulative payments covered the
invoice. Where a partner has no settled history the delay falls back to the
mean of partners with the same risk rating, then to the mean of all partners.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.columns import as_date, lit_date, month_start
from carrierledger.operators.receivables import receivable_invoices
from carrierledger.operators.treasury import invoice_settlement
from carrierledger.sources.schemas import MONEY_SUM

ZERO = Decimal(0)
DOUBLE = T.DoubleType()


def learned_delays(
    invoices: DataFrame, payments: DataFrame, partners: DataFrame, as_of: str, history_days: int | None = None
) -> DataFrame:
    """Per partner: mean days late of invoices settled by ``as_of`` and where that figure comes from.

    ``delay_basis`` is PARTNER (own history), RISK_RATING (partners of the same
    rating), ALL_PARTNERS, or NONE when nothing was ever settled. Only
    invoices settled within ``history_days`` before ``as_of`` count when given.
    """
    settled = invoice_settlement(invoices, payments, as_of).filter(
        F.col("settled_date").isNotNull() & F.col("due_date").isNotNull()
    )
    if history_days is not None:
        settled = settled.filter(F.col("settled_date") > F.date_sub(lit_date(as_of), history_days))
    own = settled.groupBy("partner_id").agg(
        F.avg(F.col("days_late").cast(DOUBLE)).alias("own_delay"), F.count(F.lit(1)).alias("settled_invoices")
    )
    rated = partners.select("partner_id", "risk_rating").join(own, "partner_id", "left")
    by_rating = rated.groupBy("risk_rating").agg(F.avg("own_delay").alias("rating_delay"))
    # One number for all partners: a scalar subquery, evaluated once, no join.
    all_delay = own.agg(F.avg("own_delay")).scalar()
    return (
        rated.join(by_rating, rated["risk_rating"].eqNullSafe(by_rating["risk_rating"]), "left")
        .drop(by_rating["risk_rating"])
        .select(
            "partner_id",
            F.coalesce(F.col("own_delay"), F.col("rating_delay"), all_delay, F.lit(0.0)).alias("delay_days"),
            F.when(F.col("own_delay").isNotNull(), F.lit("PARTNER"))
            .when(F.col("rating_delay").isNotNull(), F.lit("RISK_RATING"))
            .when(all_delay.isNotNull(), F.lit("ALL_PARTNERS"))
            .otherwise(F.lit("NONE"))
            .alias("delay_basis"),
            F.coalesce(F.col("settled_invoices"), F.lit(0)).cast(T.LongType()).alias("settled_invoices"),
        )
    )


def _open_owed(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Receivable invoices, drafts included, less payments dated by ``as_of``, where positive."""
    paid = (
        payments.filter(F.col("invoice_id").isNotNull() & (F.col("payment_date") <= lit_date(as_of)))
        .groupBy("invoice_id")
        .agg(F.sum("payment_amount").alias("paid"))
    )
    return (
        receivable_invoices(invoices)
        .select("invoice_id", "partner_id", "issue_date", "due_date", "payment_terms_days", "invoice_amount")
        .join(paid, "invoice_id", "left")
        .withColumn("open_amount", (F.col("invoice_amount") - F.coalesce("paid", F.lit(ZERO))).cast(MONEY_SUM))
        .filter(F.col("open_amount") > 0)
    )


def payment_delay_forecast(
    invoices: DataFrame, payments: DataFrame, partners: DataFrame, disputes: DataFrame, as_of: str
) -> DataFrame:
    """When each open invoice will be paid: its due date plus the partner's learned delay.

    An invoice under an open dispute waits, in addition, the mean time disputes
    have taken to close, less the days the dispute has already been open. An
    expected date already past is moved to the day after ``as_of``. One row
    per open invoice (drafts included); summing ``open_amount`` by
    ``expected_payment_date`` gives the receipts forecast.
    """
    end = lit_date(as_of)
    delays = learned_delays(invoices, payments, partners, as_of)
    closed = F.col("dispute_status").isin("RESOLVED", "REJECTED") & (F.col("resolution_date") <= end)
    # Mean days disputes took to close, over all partners: a scalar subquery, evaluated once.
    close_days = (
        disputes.filter(closed)
        .agg(F.avg(F.greatest(F.lit(0), F.datediff("resolution_date", "dispute_date")).cast(DOUBLE)))
        .scalar()
    )
    open_disputes = (
        disputes.filter(F.col("invoice_id").isNotNull() & (F.col("dispute_date") <= end) & ~F.coalesce(closed, F.lit(False)))
        .groupBy("invoice_id")
        .agg(F.min("dispute_date").alias("disputed_since"))
    )
    owed = _open_owed(invoices, payments, as_of)
    base_due = F.coalesce(
        F.col("due_date"),
        F.date_add(F.col("issue_date"), F.coalesce(F.col("payment_terms_days"), F.lit(0))),
        end,
    )
    dispute_wait = F.when(
        F.col("disputed_since").isNotNull(),
        F.greatest(F.lit(0.0), F.coalesce(close_days, F.lit(0.0)) - F.datediff(end, "disputed_since").cast(DOUBLE)),
    ).otherwise(F.lit(0.0))
    expected_delay = F.coalesce(F.col("delay_days"), F.lit(0.0)) + dispute_wait
    expected = F.date_add(base_due, F.round(expected_delay).cast(T.IntegerType()))
    return (
        owed.join(delays, "partner_id", "left")
        .join(open_disputes, "invoice_id", "left")
        .select(
            "invoice_id",
            "partner_id",
            F.col("open_amount").cast(MONEY_SUM),
            "due_date",
            expected_delay.alias("expected_delay_days"),
            F.greatest(expected, F.date_add(end, 1)).alias("expected_payment_date"),
            F.coalesce(F.col("delay_basis"), F.lit("NONE")).alias("delay_basis"),
            F.col("disputed_since").isNotNull().alias("disputed"),
        )
    )


def payment_delay_backtest(
    invoices: DataFrame,
    payments: DataFrame,
    partners: DataFrame,
    disputes: DataFrame,
    as_of: str,
    holdout_days: int = 180,
    near_days: int = 7,
) -> DataFrame:
    """How well the learned payment delays would have forecast the last ``holdout_days``.

    The forecast is rerun as of the cut-off ``as_of - holdout_days`` from what
    was known then: invoices issued by the cut-off and payments and disputes
    dated by it (partner attributes are today's). Every invoice open at the
    cut-off is then scored against when it was actually settled by ``as_of``,
    beside the naive forecast "paid on the due date" (moved, like the model's,
    to the day after the cut-off when already past). Errors are forecast minus
    actual in days, so a positive bias means the forecast was too late.

    One row per partner with an invoice open at the cut-off: the basis of its
    learned delay, how many of its open invoices were settled in the holdout
    (and their open amount) and how many were not, mean absolute and mean
    signed errors of both forecasts, and the share within ``near_days``.
    """
    cutoff = (as_date(as_of) - dt.timedelta(days=holdout_days)).isoformat()
    known = invoices.filter(F.col("issue_date") <= lit_date(cutoff))
    forecast = payment_delay_forecast(known, payments, partners, disputes, cutoff)
    actual = (
        invoice_settlement(invoices, payments, as_of)
        .filter(F.col("settled_date") > lit_date(cutoff))
        .select("invoice_id", "settled_date")
    )
    scored = forecast.join(actual, "invoice_id", "left")
    day_after = F.date_add(lit_date(cutoff), 1)
    naive_date = F.greatest(F.coalesce(F.col("due_date"), day_after), day_after)
    model_error = F.datediff("expected_payment_date", "settled_date")
    naive_error = F.datediff(naive_date, "settled_date")
    settled = F.col("settled_date").isNotNull()

    def near(error: Column) -> Column:
        return F.avg(F.when(settled, (F.abs(error) <= near_days).cast(DOUBLE)))

    return scored.groupBy("partner_id").agg(
        F.max("delay_basis").alias("delay_basis"),
        F.count(F.when(settled, F.lit(1))).alias("settled_invoices"),
        F.coalesce(F.sum(F.when(settled, F.col("open_amount"))), F.lit(ZERO)).cast(MONEY_SUM).alias("settled_open_amount"),
        F.count(F.when(~settled, F.lit(1))).alias("unsettled_invoices"),
        F.avg(F.abs(model_error).cast(DOUBLE)).alias("model_mae_days"),
        F.avg(F.abs(naive_error).cast(DOUBLE)).alias("naive_mae_days"),
        F.avg(model_error.cast(DOUBLE)).alias("model_bias_days"),
        F.avg(naive_error.cast(DOUBLE)).alias("naive_bias_days"),
        near(model_error).alias("model_near_share"),
        near(naive_error).alias("naive_near_share"),
    )


def cash_forecast_monthly(
    invoices: DataFrame,
    payments: DataFrame,
    cdr: DataFrame,
    partners: DataFrame,
    as_of: str,
    months: int = 3,
) -> DataFrame:
    """Per partner and month of the next ``months`` months: cash expected in.

    * invoices: open amounts (drafts included) expected at due date plus the
      partner's learned delay;
    * usage: each calendar month after the partner's last invoiced period, up
      to the last forecast month, valued at the partner's mean monthly rated
      usage over the three months before the as-of month, issued 5 days after
      month end, due after the partner's terms, paid after the learned delay;
    * amounts whose expected date has already passed are reported apart in
      ``past_expected`` of the as-of month rather than spread over the future.
    """
    end = lit_date(as_of)
    first_month = month_start(end)
    last_month = F.add_months(first_month, months - 1)
    delays = learned_delays(invoices, payments, partners, as_of)
    delay_days = F.round(F.coalesce(F.col("delay_days"), F.lit(0.0))).cast(T.IntegerType())

    owed = _open_owed(invoices, payments, as_of).join(delays, "partner_id", "left")
    invoice_cash = owed.select(
        "partner_id",
        F.date_add(F.coalesce("due_date", "issue_date", end), delay_days).alias("expected_date"),
        F.col("open_amount").alias("amount"),
        F.lit("invoice").alias("source"),
    )

    trailing = (
        cdr.filter(
            F.col("partner_id").isNotNull()
            & (F.col("cdr_date") >= F.add_months(first_month, -3))
            & (F.col("cdr_date") < first_month)
        )
        .groupBy("partner_id")
        .agg((F.coalesce(F.sum("rated_amount"), F.lit(ZERO)) / F.lit(3)).alias("monthly_rate"))
    )
    last_invoiced = invoices.groupBy("partner_id").agg(F.max(month_start("billing_period_start")).alias("last_billed"))
    first_unbilled = F.coalesce(F.add_months("last_billed", 1), F.add_months(first_month, -3))
    unbilled_months = (
        trailing.join(last_invoiced, "partner_id", "left")
        .select(
            "partner_id",
            "monthly_rate",
            F.explode(
                F.when(first_unbilled <= last_month, F.sequence(first_unbilled, F.greatest(first_unbilled, last_month), F.expr("INTERVAL 1 MONTH")))
            ).alias("usage_month"),
        )
        .join(partners.select("partner_id", "payment_terms_days"), "partner_id", "left")
        .join(delays, "partner_id", "left")
    )
    issue = F.date_add(F.last_day("usage_month"), 5)
    usage_cash = unbilled_months.select(
        "partner_id",
        F.date_add(F.date_add(issue, F.coalesce(F.col("payment_terms_days"), F.lit(0))), delay_days).alias(
            "expected_date"
        ),
        F.col("monthly_rate").cast(MONEY_SUM).alias("amount"),
        F.lit("usage").alias("source"),
    )

    flows = invoice_cash.unionByName(usage_cash).withColumn(
        "forecast_month", F.when(F.col("expected_date") < end, first_month).otherwise(month_start("expected_date"))
    )
    in_horizon = flows.filter(F.col("forecast_month") <= last_month)
    past = F.col("expected_date") < end
    return (
        in_horizon.groupBy("partner_id", "forecast_month")
        .agg(
            F.coalesce(F.sum(F.when(~past & (F.col("source") == "invoice"), F.col("amount"))), F.lit(ZERO)).alias(
                "expected_from_invoices"
            ),
            F.coalesce(F.sum(F.when(~past & (F.col("source") == "usage"), F.col("amount"))), F.lit(ZERO)).alias(
                "expected_from_usage"
            ),
            F.coalesce(F.sum(F.when(past, F.col("amount"))), F.lit(ZERO)).alias("past_expected"),
            F.sum("amount").alias("total_expected"),
        )
        .select(
            "partner_id",
            "forecast_month",
            *[F.col(c).cast(MONEY_SUM) for c in ["expected_from_invoices", "expected_from_usage", "past_expected", "total_expected"]],
        )
    )
