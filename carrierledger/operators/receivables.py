"""Receivables: open balances, aging, the daily position snapshot and the weekly cash forecast.

Two views of "open" exist and can disagree on the same day:

* live (``open_invoices``, ``ar_aging``, ``cash_forecast_weekly``): every
  payment naming the invoice counts, whatever its date;
* as of a day (``invoice_balance_daily``, ``fact_ar_position_daily``): only
  invoices issued and payments dated on or before that day count.

Both drop CANCELLED and NULL statuses, ignore payments that name no invoice,
and subtract amounts in different currencies unconverted.

Daily position plan. A row per invoice per day would cost invoices x days. An
invoice's balance only changes on its issue day and its payment days, and its
aging bucket only at due + 1, 31, 61 and 91 days. So each invoice becomes a few
segments of constant balance and bucket (a running sum per invoice). Segment
starts and ends become signed changes per partner and day, a running sum per
partner turns them back into segments of constant partner totals, and only
those are expanded to days. The work is proportional to invoices + payments +
partners x change days, and no window holds more than one invoice's events or
one partner's change days in the six-month window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.columns import lit_date, week_start
from carrierledger.sources.schemas import LIMIT, MONEY, MONEY_SUM

ZERO = Decimal(0)
BUCKETS = ["current", "b1_30", "b31_60", "b61_90", "b90_plus"]


def receivable_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices that can carry a receivable: a known status other than CANCELLED."""
    return invoices.filter(F.col("status").isNotNull() & (F.col("status") != "CANCELLED"))


def paid_per_invoice(payments: DataFrame, as_of: str | None = None) -> DataFrame:
    """Sum of payments naming each invoice, optionally only those dated by ``as_of``."""
    named = payments.filter(F.col("invoice_id").isNotNull())
    if as_of is not None:
        named = named.filter(F.col("payment_date") <= lit_date(as_of))
    return named.groupBy("invoice_id").agg(F.sum("payment_amount").alias("paid_amount"))


def open_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices still owed right now: amount less all linked payments, where positive.

    Payments are summed per invoice before the join, so the join is one row per
    invoice on each side.
    """
    paid = paid_per_invoice(payments)
    open_amount = F.col("invoice_amount") - F.coalesce(F.col("paid_amount"), F.lit(ZERO))
    return (
        receivable_invoices(invoices)
        .select("invoice_id", "partner_id", "due_date", "invoice_amount")
        .join(paid, "invoice_id", "left")
        .select("invoice_id", "partner_id", "due_date", open_amount.cast(MONEY_SUM).alias("open_amount"))
        .filter(F.col("open_amount") > 0)
    )


def open_invoices_as_of(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Invoices issued by ``as_of`` less payments dated by then, where positive.

    Keeps the invoice's currency, dates and amount for the treasury reports.
    """
    paid = paid_per_invoice(payments, as_of)
    open_amount = F.col("invoice_amount") - F.coalesce(F.col("paid_amount"), F.lit(ZERO))
    return (
        receivable_invoices(invoices)
        .filter(F.col("issue_date") <= lit_date(as_of))
        .select(
            "invoice_id",
            "partner_id",
            "invoice_currency",
            "issue_date",
            "due_date",
            "invoice_amount",
        )
        .join(paid, "invoice_id", "left")
        .withColumn("open_amount", open_amount.cast(MONEY_SUM))
        .filter(F.col("open_amount") > 0)
    )


def age_bucket(days_past_due):
    """Bucket name for a number of days past due; NULL age (no due date) gets none."""
    return (
        F.when(days_past_due.isNull(), F.lit(None))
        .when(days_past_due <= 0, F.lit("current"))
        .when(days_past_due <= 30, F.lit("b1_30"))
        .when(days_past_due <= 60, F.lit("b31_60"))
        .when(days_past_due <= 90, F.lit("b61_90"))
        .otherwise(F.lit("b90_plus"))
    )


def bucket_sums(amount: str, bucket: str) -> list:
    """Total plus one conditional sum per aging bucket (0 when empty)."""
    return [F.sum(amount).alias("total")] + [
        F.coalesce(F.sum(F.when(F.col(bucket) == b, F.col(amount))), F.lit(ZERO)).alias(b) for b in BUCKETS
    ]


def ar_aging(invoices: DataFrame, payments: DataFrame, partners: DataFrame, as_of: str) -> DataFrame:
    """Live aging by partner name: total open, not yet due and four past-due buckets.

    Partners with the same name merge. Unknown partners drop out (inner join).
    An invoice with no due date counts in the total only.
    """
    opened = open_invoices(invoices, payments).withColumn(
        "bucket", age_bucket(F.datediff(lit_date(as_of), F.col("due_date")))
    )
    named = opened.join(partners.select("partner_id", "partner_name"), "partner_id", "inner")
    return (
        named.groupBy("partner_name")
        .agg(*bucket_sums("open_amount", "bucket"))
        .select(
            "partner_name",
            F.col("total").cast(MONEY_SUM).alias("total_open_ar"),
            F.col("current").cast(MONEY_SUM).alias("current_not_due"),
            F.col("b1_30").cast(MONEY_SUM).alias("bucket_1_30"),
            F.col("b31_60").cast(MONEY_SUM).alias("bucket_31_60"),
            F.col("b61_90").cast(MONEY_SUM).alias("bucket_61_90"),
            F.col("b90_plus").cast(MONEY_SUM).alias("bucket_90_plus"),
        )
        .orderBy(F.col("total_open_ar").desc(), "partner_name")
    )


def week_calendar(spark: SparkSession, as_of: str, weeks: int = 4) -> DataFrame:
    """Consecutive Monday-to-Sunday weeks starting with the week holding ``as_of``."""
    first = week_start(lit_date(as_of))
    return spark.range(weeks).select(
        F.date_add(first, (F.col("id") * 7).cast(T.IntegerType())).alias("week_start")
    ).withColumn("week_end", F.date_add("week_start", 6))


def cash_forecast_weekly(
    spark: SparkSession, invoices: DataFrame, payments: DataFrame, as_of: str, weeks: int = 4
) -> DataFrame:
    """Open receivables falling due in each of the next ``weeks`` weeks; NULL for an empty week.

    Amounts are grouped on the Monday of their due week and joined to the small
    generated calendar on that date, an equi-join instead of a range join.
    Anything due before the first week is left out.
    """
    calendar = week_calendar(spark, as_of, weeks)
    due = (
        open_invoices(invoices, payments)
        .filter(F.col("due_date") >= week_start(lit_date(as_of)))
        .groupBy(week_start("due_date").alias("week_start"))
        .agg(F.sum("open_amount").alias("expected_cash_in"))
    )
    return (
        calendar.join(due, "week_start", "left")
        .select("week_start", "week_end", F.col("expected_cash_in").cast(MONEY_SUM))
        .orderBy("week_start")
    )


def invoice_balance_segments(
    invoices: DataFrame, payments: DataFrame, as_of: str, months: int = 6
) -> DataFrame:
    """Per invoice, spans [seg_start, seg_end] of the window with a constant positive balance and bucket.

    The window runs from ``as_of`` minus ``months`` months to ``as_of``. On a
    day d an invoice issued by d owes its amount less payments naming it dated
    by d; payments dated before the window or before issue take effect on the
    first day the invoice is visible. Invoices or payments with NULL dates or a
    NULL amount never count.
    """
    end = lit_date(as_of)
    window_start = F.add_months(end, -months)
    visible = (
        receivable_invoices(invoices)
        .filter(
            F.col("issue_date").isNotNull()
            & F.col("invoice_amount").isNotNull()
            & (F.col("issue_date") <= end)
        )
        .select(
            "invoice_id",
            "partner_id",
            "due_date",
            "invoice_amount",
            F.greatest(F.col("issue_date"), window_start).alias("first_day"),
        )
    )
    paid_daily = (
        payments.filter(
            F.col("invoice_id").isNotNull()
            & F.col("payment_date").isNotNull()
            & F.col("payment_amount").isNotNull()
            & (F.col("payment_date") <= end)
        )
        .groupBy("invoice_id", "payment_date")
        .agg(F.sum("payment_amount").alias("paid"))
    )
    openings = visible.select(
        "invoice_id", F.col("first_day").alias("day"), F.col("invoice_amount").cast(MONEY_SUM).alias("change")
    )
    paid_events = paid_daily.join(visible.select("invoice_id", "first_day"), "invoice_id", "inner").select(
        "invoice_id",
        F.greatest(F.col("payment_date"), F.col("first_day")).alias("day"),
        (-F.col("paid")).cast(MONEY_SUM).alias("change"),
    )
    # Zero-value markers where the aging bucket changes inside the window.
    bucket_edges = visible.filter(F.col("due_date").isNotNull()).select(
        "invoice_id",
        "first_day",
        F.explode(
            F.array(*[F.date_add(F.col("due_date"), k) for k in (1, 31, 61, 91)])
        ).alias("day"),
    )
    markers = bucket_edges.filter((F.col("day") > F.col("first_day")) & (F.col("day") <= end)).select(
        "invoice_id", "day", F.lit(ZERO).cast(MONEY_SUM).alias("change")
    )
    changes = (
        openings.unionByName(paid_events)
        .unionByName(markers)
        .groupBy("invoice_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    by_invoice = Window.partitionBy("invoice_id").orderBy("day")
    segments = (
        changes.select(
            "invoice_id",
            F.col("day").alias("seg_start"),
            F.sum("change").over(by_invoice.rowsBetween(Window.unboundedPreceding, 0)).alias("balance"),
            F.coalesce(F.date_sub(F.lead("day").over(by_invoice), 1), end).alias("seg_end"),
        )
        .filter(F.col("balance") > 0)
        .join(visible.select("invoice_id", "partner_id", "due_date"), "invoice_id", "inner")
    )
    return segments.withColumn("bucket", age_bucket(F.datediff(F.col("seg_start"), F.col("due_date"))))


def invoice_balance_daily(invoices: DataFrame, payments: DataFrame, as_of: str, months: int = 6) -> DataFrame:
    """Open balance of every invoice on every day of the window where it is positive."""
    segments = invoice_balance_segments(invoices, payments, as_of, months)
    return segments.select(
        F.explode(F.sequence("seg_start", "seg_end", F.expr("INTERVAL 1 DAY"))).alias("date_id"),
        "invoice_id",
        "partner_id",
        "due_date",
        F.col("balance").cast(MONEY_SUM).alias("open_amount"),
    )


def partner_position_segments(segments: DataFrame, as_of: str) -> DataFrame:
    """Per partner, spans of constant total and bucket balances (the running-sum step)."""
    end = lit_date(as_of)
    bucket_values = [F.when(F.col("bucket") == b, F.col("balance")).otherwise(F.lit(ZERO)) for b in BUCKETS]
    opening = segments.select(
        "partner_id",
        F.col("seg_start").alias("day"),
        F.col("balance").alias("total"),
        *[v.alias(b) for v, b in zip(bucket_values, BUCKETS)],
    )
    closing = segments.filter(F.col("seg_end") < end).select(
        "partner_id",
        F.date_add(F.col("seg_end"), 1).alias("day"),
        (-F.col("balance")).alias("total"),
        *[(-v).alias(b) for v, b in zip(bucket_values, BUCKETS)],
    )
    measures = ["total"] + BUCKETS
    daily_changes = (
        opening.unionByName(closing)
        .groupBy("partner_id", "day")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    by_partner = Window.partitionBy("partner_id").orderBy("day")
    running = by_partner.rowsBetween(Window.unboundedPreceding, 0)
    return daily_changes.select(
        "partner_id",
        F.col("day").alias("seg_start"),
        F.coalesce(F.date_sub(F.lead("day").over(by_partner), 1), end).alias("seg_end"),
        *[F.sum(m).over(running).alias(m) for m in measures],
    ).filter(F.col("total") > 0)


def fact_ar_position_daily(
    invoices: DataFrame, payments: DataFrame, partners: DataFrame, as_of: str, months: int = 6
) -> DataFrame:
    """Daily receivables position per partner over the window, with the five buckets and credit limit.

    Only partners present in ``partners`` appear (today's credit limit applies
    to past days), and a partner with nothing open on a day has no row.
    """
    segments = invoice_balance_segments(invoices, payments, as_of, months)
    positions = partner_position_segments(segments, as_of).join(
        partners.select("partner_id", "credit_limit_amt"), "partner_id", "inner"
    )
    return positions.select(
        F.explode(F.sequence("seg_start", "seg_end", F.expr("INTERVAL 1 DAY"))).alias("date_id"),
        F.col("partner_id").cast(T.LongType()),
        F.col("total").cast(MONEY).alias("total_open_ar"),
        F.col("current").cast(MONEY).alias("current_bucket"),
        F.col("b1_30").cast(MONEY).alias("bucket_1_30_days"),
        F.col("b31_60").cast(MONEY).alias("bucket_31_60_days"),
        F.col("b61_90").cast(MONEY).alias("bucket_61_90_days"),
        F.col("b90_plus").cast(MONEY).alias("bucket_90_plus_days"),
        F.col("credit_limit_amt").cast(LIMIT),
    )


def ar_position_on(
    invoices: DataFrame, payments: DataFrame, partners: DataFrame, as_of: str
) -> DataFrame:
    """The position rows of one day, computed directly for that day only.

    Equal to the ``as_of`` rows of ``fact_ar_position_daily``: invoices issued
    and payments dated on or before the day.
    """
    opened = open_invoices_as_of(invoices, payments, as_of).withColumn(
        "bucket", age_bucket(F.datediff(lit_date(as_of), F.col("due_date")))
    )
    return (
        opened.join(partners.select("partner_id", "credit_limit_amt"), "partner_id", "inner")
        .groupBy("partner_id", "credit_limit_amt")
        .agg(*bucket_sums("open_amount", "bucket"))
        .select(
            lit_date(as_of).alias("date_id"),
            F.col("partner_id").cast(T.LongType()),
            F.col("total").cast(MONEY).alias("total_open_ar"),
            F.col("current").cast(MONEY).alias("current_bucket"),
            F.col("b1_30").cast(MONEY).alias("bucket_1_30_days"),
            F.col("b31_60").cast(MONEY).alias("bucket_31_60_days"),
            F.col("b61_90").cast(MONEY).alias("bucket_61_90_days"),
            F.col("b90_plus").cast(MONEY).alias("bucket_90_plus_days"),
            F.col("credit_limit_amt").cast(LIMIT),
        )
    )


def partner_statement(
    invoices: DataFrame, payments: DataFrame, partners: DataFrame, as_of: str, months: int = 12
) -> DataFrame:
    """Monthly statement of account per partner for the ``months`` months up to ``as_of``.

    invoiced: receivable invoices (known status other than CANCELLED) issued in
    the month; received: every payment of the partner dated in the month,
    whether or not it names an invoice (refunds count negative); opening: all
    invoiced less all received before the month; closing = opening + invoiced
    - received. Days after ``as_of`` do not count. One row per partner and
    month, quiet months included; currencies are added unconverted.

    Activity is summed per (partner, month) first; history before the window
    collapses to one opening figure per partner, and the running balance is a
    window over one partner's months.
    """
    end = lit_date(as_of)
    last = F.trunc(end, "month")
    first = F.add_months(last, -(months - 1))
    billed = receivable_invoices(invoices).filter(F.col("issue_date") <= end).select(
        "partner_id", F.trunc("issue_date", "month").alias("month"), F.col("invoice_amount").alias("invoiced"),
        F.lit(None).cast(MONEY).alias("received"),
    )
    paid = payments.filter(F.col("payment_date") <= end).select(
        "partner_id", F.trunc("payment_date", "month").alias("month"), F.lit(None).cast(MONEY).alias("invoiced"),
        F.col("payment_amount").alias("received"),
    )
    activity = billed.unionByName(paid).filter(F.col("month").isNotNull())
    monthly = (
        activity.filter(F.col("month") >= first)
        .groupBy("partner_id", "month")
        .agg(F.sum("invoiced").alias("invoiced"), F.sum("received").alias("received"))
    )
    before = (
        activity.filter(F.col("month") < first)
        .groupBy("partner_id")
        .agg(
            (F.coalesce(F.sum("invoiced"), F.lit(ZERO)) - F.coalesce(F.sum("received"), F.lit(ZERO))).alias(
                "carried_in"
            )
        )
    )
    grid = partners.select("partner_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rows = (
        grid.join(monthly, ["partner_id", "month"], "left")
        .join(before, "partner_id", "left")
        .select(
            "partner_id",
            "month",
            F.coalesce("carried_in", F.lit(ZERO)).alias("carried_in"),
            F.coalesce("invoiced", F.lit(ZERO)).alias("invoiced"),
            F.coalesce("received", F.lit(ZERO)).alias("received"),
        )
    )
    by_partner = Window.partitionBy("partner_id").orderBy("month")
    net_before = F.coalesce(
        F.sum(F.col("invoiced") - F.col("received")).over(by_partner.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(ZERO),
    )
    opening = F.col("carried_in") + net_before
    return rows.select(
        "partner_id",
        "month",
        opening.cast(MONEY_SUM).alias("opening_balance"),
        F.col("invoiced").cast(MONEY_SUM).alias("invoiced"),
        F.col("received").cast(MONEY_SUM).alias("received"),
        (opening + F.col("invoiced") - F.col("received")).cast(MONEY_SUM).alias("closing_balance"),
    )


# Reference SQL (DuckDB): the plain definitions, day by day where the operator uses segments.
PARTNER_STATEMENT_SQL = """
WITH months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
),
inv AS (
    SELECT partner_id, issue_date AS d, invoice_amount AS amount FROM invoices
    WHERE status IS NOT NULL AND status <> 'CANCELLED' AND issue_date <= DATE '2024-12-31'
),
pay AS (SELECT partner_id, payment_date AS d, payment_amount AS amount FROM payments
        WHERE payment_date <= DATE '2024-12-31'),
grid AS (SELECT p.partner_id, m.month FROM partners p CROSS JOIN months m),
calc AS (
    SELECT g.partner_id, g.month,
           COALESCE((SELECT SUM(amount) FROM inv WHERE inv.partner_id = g.partner_id AND inv.d < g.month), 0)
         - COALESCE((SELECT SUM(amount) FROM pay WHERE pay.partner_id = g.partner_id AND pay.d < g.month), 0)
               AS opening,
           COALESCE((SELECT SUM(amount) FROM inv WHERE inv.partner_id = g.partner_id
                     AND inv.d >= g.month AND inv.d < g.month + INTERVAL 1 MONTH), 0) AS invoiced,
           COALESCE((SELECT SUM(amount) FROM pay WHERE pay.partner_id = g.partner_id
                     AND pay.d >= g.month AND pay.d < g.month + INTERVAL 1 MONTH), 0) AS received
    FROM grid g
)
SELECT partner_id, month, CAST(opening AS DECIMAL(28,6)) AS opening_balance,
       CAST(invoiced AS DECIMAL(28,6)) AS invoiced, CAST(received AS DECIMAL(28,6)) AS received,
       CAST(opening + invoiced - received AS DECIMAL(28,6)) AS closing_balance
FROM calc
"""

_OPEN_LIVE_CTE = """
open_live AS (
    SELECT i.invoice_id, i.partner_id, i.due_date,
           i.invoice_amount - COALESCE(p.paid, 0) AS open_amount
    FROM invoices i
    LEFT JOIN (SELECT invoice_id, SUM(payment_amount) AS paid FROM payments
               WHERE invoice_id IS NOT NULL GROUP BY invoice_id) p
      ON p.invoice_id = i.invoice_id
    WHERE i.status IS NOT NULL AND i.status <> 'CANCELLED'
      AND i.invoice_amount - COALESCE(p.paid, 0) > 0
)"""

OPEN_INVOICES_SQL = (
    "WITH"
    + _OPEN_LIVE_CTE
    + """
SELECT invoice_id, partner_id, due_date, CAST(open_amount AS DECIMAL(28,6)) AS open_amount FROM open_live
"""
)

AR_AGING_SQL = (
    "WITH"
    + _OPEN_LIVE_CTE
    + """,
aged AS (
    SELECT p.partner_name, o.open_amount, DATE '2024-12-31' - o.due_date AS age
    FROM open_live o JOIN partners p ON p.partner_id = o.partner_id
)
SELECT partner_name,
       CAST(SUM(open_amount) AS DECIMAL(28,6)) AS total_open_ar,
       CAST(COALESCE(SUM(open_amount) FILTER (WHERE age <= 0), 0) AS DECIMAL(28,6)) AS current_not_due,
       CAST(COALESCE(SUM(open_amount) FILTER (WHERE age BETWEEN 1 AND 30), 0) AS DECIMAL(28,6)) AS bucket_1_30,
       CAST(COALESCE(SUM(open_amount) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(28,6)) AS bucket_31_60,
       CAST(COALESCE(SUM(open_amount) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(28,6)) AS bucket_61_90,
       CAST(COALESCE(SUM(open_amount) FILTER (WHERE age > 90), 0) AS DECIMAL(28,6)) AS bucket_90_plus
FROM aged
GROUP BY partner_name
ORDER BY total_open_ar DESC
"""
)

CASH_FORECAST_WEEKLY_SQL = (
    "WITH"
    + _OPEN_LIVE_CTE
    + """,
weeks AS (
    SELECT CAST(date_trunc('week', DATE '2024-12-31') + INTERVAL (7 * k) DAY AS DATE) AS week_start
    FROM range(4) t(k)
)
SELECT w.week_start, CAST(w.week_start + INTERVAL 6 DAY AS DATE) AS week_end,
       CAST((SELECT SUM(o.open_amount) FROM open_live o
             WHERE o.due_date BETWEEN w.week_start AND w.week_start + INTERVAL 6 DAY)
            AS DECIMAL(28,6)) AS expected_cash_in
FROM weeks w
ORDER BY w.week_start
"""
)

DAILY_OPEN_CTE = """
days AS (
    SELECT CAST(d AS DATE) AS d
    FROM generate_series(DATE '2024-12-31' - INTERVAL 6 MONTH, DATE '2024-12-31', INTERVAL 1 DAY) t(d)
),
daily_open AS (
    SELECT days.d AS date_id, i.invoice_id, i.partner_id, i.due_date,
           i.invoice_amount - COALESCE((SELECT SUM(p.payment_amount) FROM payments p
                                        WHERE p.invoice_id = i.invoice_id AND p.payment_date <= days.d), 0)
               AS open_amount
    FROM days JOIN invoices i ON i.issue_date <= days.d
    WHERE i.status IS NOT NULL AND i.status <> 'CANCELLED'
)"""

INVOICE_BALANCE_DAILY_SQL = (
    "WITH"
    + DAILY_OPEN_CTE
    + """
SELECT date_id, invoice_id, partner_id, due_date, CAST(open_amount AS DECIMAL(28,6)) AS open_amount
FROM daily_open WHERE open_amount > 0
"""
)

FACT_AR_POSITION_DAILY_SQL = (
    "WITH"
    + DAILY_OPEN_CTE
    + """,
aged AS (SELECT *, date_id - due_date AS age FROM daily_open WHERE open_amount > 0)
SELECT a.date_id, a.partner_id,
       CAST(SUM(a.open_amount) AS DECIMAL(18,6)) AS total_open_ar,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age <= 0), 0) AS DECIMAL(18,6)) AS current_bucket,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age BETWEEN 1 AND 30), 0) AS DECIMAL(18,6)) AS bucket_1_30_days,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(18,6)) AS bucket_31_60_days,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(18,6)) AS bucket_61_90_days,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age > 90), 0) AS DECIMAL(18,6)) AS bucket_90_plus_days,
       p.credit_limit_amt
FROM aged a JOIN partners p ON p.partner_id = a.partner_id
GROUP BY a.date_id, a.partner_id, p.credit_limit_amt
"""
)

AR_POSITION_REFRESH_SQL = (
    "WITH"
    + DAILY_OPEN_CTE
    + """,
aged AS (SELECT *, date_id - due_date AS age FROM daily_open
         WHERE open_amount > 0 AND date_id = DATE '2024-12-31')
SELECT a.date_id, a.partner_id,
       CAST(SUM(a.open_amount) AS DECIMAL(18,6)) AS total_open_ar,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age <= 0), 0) AS DECIMAL(18,6)) AS current_bucket,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age BETWEEN 1 AND 30), 0) AS DECIMAL(18,6)) AS bucket_1_30_days,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(18,6)) AS bucket_31_60_days,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(18,6)) AS bucket_61_90_days,
       CAST(COALESCE(SUM(a.open_amount) FILTER (WHERE age > 90), 0) AS DECIMAL(18,6)) AS bucket_90_plus_days,
       p.credit_limit_amt
FROM aged a JOIN partners p ON p.partner_id = a.partner_id
GROUP BY a.date_id, a.partner_id, p.credit_limit_amt
"""
)
