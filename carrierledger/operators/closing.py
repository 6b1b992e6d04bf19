"""Figures for closing a month before everything is known: accrued revenue, bad debt and flash revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierledger.functions.columns import as_date, lit_date, month_start, ratio
from carrierledger.operators.billing import USAGE_DAY, line_days, live_invoices, service
from carrierledger.operators.receivables import invoice_balance_segments
from carrierledger.sources.schemas import MONEY_SUM

#: Names of the aging buckets in reports.
BUCKET_NAMES = {"current": "CURRENT", "b1_30": "1-30", "b31_60": "31-60", "b61_90": "61-90", "b90_plus": "90+"}


def last_closed_month(as_of: str) -> dt.date:
    """First day of the last calendar month that has ended by ``as_of``."""
    return (((as_date(as_of) + dt.timedelta(days=1)).replace(day=1)) - dt.timedelta(days=1)).replace(day=1)


def revenue_accrual(cdr: DataFrame, lines: DataFrame, invoices: DataFrame, as_of: str) -> DataFrame:
    """Rated revenue not yet invoiced at the close of each month, per partner and currency.

    Usage is earned when it is known, on the later of its day and its arrival,
    so usage that comes late never changes a closed month. It is invoiced by the first
    invoice issued from then on with a line that covers it. Records are summed
    per day before they meet the lines.
    """
    earned_on = F.greatest("cdr_date", F.to_date("created_at"))
    usage = cdr.dropna(subset=["partner_id", "cdr_date", "currency", "rated_amount"]).select(
        "record_id", "partner_id", service().alias("service_type"), "cdr_date", "currency", earned_on.alias("earned_on"), "rated_amount"
    )
    keys = [*USAGE_DAY, "currency", "earned_on"]
    days = usage.dropDuplicates(["record_id"]).groupBy(*keys).agg(F.sum("rated_amount").alias("amount"))
    live = live_invoices(invoices)
    spans = lines.join(live.select("invoice_id", "issue_date"), "invoice_id").select(
        "invoice_id", "service_type", "usage_start_date", "usage_end_date", "issue_date"
    )
    issued = F.min(F.when(F.col("issue_date") >= F.col("earned_on"), F.col("issue_date")))
    settled = line_days(days, spans, live, "left").groupBy(*keys).agg(F.first("amount").alias("amount"), issued.alias("invoiced_on"))
    group, last = ["partner_id", "currency"], F.lit(last_closed_month(as_of))
    zero = F.lit(0).cast(MONEY_SUM)
    changes = settled.select(
        *group,
        F.explode(
            F.array(
                F.struct(month_start("earned_on").alias("month"), F.col("amount").alias("earned"), zero.alias("invoiced")),
                F.struct(month_start("invoiced_on").alias("month"), zero.alias("earned"), F.col("amount").alias("invoiced")),
            )
        ).alias("change"),
    ).select(*group, "change.*")
    monthly = changes.filter(F.col("month") <= last).groupBy(*group, "month").agg(F.sum("earned").alias("earned"), F.sum("invoiced").alias("invoiced"))
    # Nothing is invoiced before it is earned, so a group's first month is its first earned one.
    quiet = monthly.groupBy(*group).agg(F.explode(F.sequence(F.min("month"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    amount = lambda name: F.coalesce(F.col(name), zero).cast(MONEY_SUM)
    so_far = Window.partitionBy(*group).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        quiet.join(monthly, [*group, "month"], "left")
        .select(*group, "month", amount("earned").alias("earned_amount"), amount("invoiced").alias("invoiced_amount"))
        .withColumn("closing_accrual", F.sum(F.col("earned_amount") - F.col("invoiced_amount")).over(so_far).cast(MONEY_SUM))
        .withColumn("opening_accrual", (F.col("closing_accrual") - F.col("earned_amount") + F.col("invoiced_amount")).cast(MONEY_SUM))
        .select(*group, "month", "opening_accrual", "earned_amount", "invoiced_amount", "closing_accrual")
    )


def observed_month_ends(as_of: str, months: int, later_days: int) -> list[dt.date]:
    """The latest ``months`` month-ends whose balances could be watched for ``later_days`` days."""
    end, found = as_date(as_of) - dt.timedelta(days=later_days - 1), []
    while len(found) < months:
        end = end.replace(day=1) - dt.timedelta(days=1)
        found.append(end)
    return found


def credit_loss_provision(
    invoices: DataFrame, payments: DataFrame, partners: DataFrame, as_of: str, months: int = 12, later_days: int = 180
) -> DataFrame:
    """Open receivables per partner and aging bucket, and the part of them that experience says will not be paid.

    The loss rate of a bucket is the share of such balances at past month-ends
    that was still unpaid ``later_days`` later, over all partners. Balances come
    from spans during which an invoice's balance and bucket stay the same, so no row
    per invoice and day is made.
    """
    today, starts = as_date(as_of), observed_month_ends(as_of, months, later_days)
    later = dt.timedelta(days=later_days)
    wanted = sorted({today, *starts, *(day + later for day in starts)})
    window_months = (today.year - starts[-1].year) * 12 + today.month - starts[-1].month + 1
    names = F.create_map(*[F.lit(x) for pair in BUCKET_NAMES.items() for x in pair])
    spans = invoice_balance_segments(invoices, payments, as_of, window_months).join(partners.select("partner_id"), "partner_id", "left_semi")
    held = F.filter(F.array(*[F.lit(day) for day in wanted]), lambda day: day.between(F.col("seg_start"), F.col("seg_end")))
    balances = spans.select("invoice_id", "partner_id", F.coalesce(names[F.col("bucket")], F.lit("UNKNOWN")).alias("bucket"), "balance", F.explode(held).alias("day"))
    after = balances.select("invoice_id", F.date_sub("day", later_days).alias("day"), F.col("balance").alias("left"))
    watched = balances.filter(F.col("day").isin(starts)).join(after, ["invoice_id", "day"], "left")
    unpaid = F.least(F.col("balance"), F.coalesce("left", F.lit(0)))
    rates = watched.groupBy("bucket").agg(ratio(F.sum(unpaid), F.sum("balance")).alias("loss_rate"))
    now = balances.filter(F.col("day") == lit_date(as_of)).groupBy("partner_id", "bucket").agg(F.sum("balance").cast(MONEY_SUM).alias("open_amount"))
    provision = (F.col("open_amount").cast("double") * F.col("loss_rate")).alias("provision")
    return now.join(rates, "bucket", "left").select("partner_id", "bucket", "open_amount", "loss_rate", provision)


def revenue_flash(cdr: DataFrame, as_of: str, days: int = 30, reference_days: int = 90) -> DataFrame:
    """Revenue of the last ``days`` days as known so far, and the final figure to expect.

    The share usually known at a day's age is taken from the
    ``reference_days`` days before, which have had ``days`` days to fill up. Usage is summed per
    day, currency and delay first; all else works on that small table.
    """
    today = lit_date(as_of)
    arrived = F.to_date("created_at")
    recent = cdr.filter(
        (F.col("cdr_date") > F.date_sub(today, days + reference_days))
        & (F.col("cdr_date") <= today)
        & (arrived <= today)
        & F.col("currency").isNotNull()
        & F.col("rated_amount").isNotNull()
    )
    delays = (
        recent.select("record_id", F.col("cdr_date").alias("usage_date"), "currency", "rated_amount", F.datediff(arrived, "cdr_date").alias("delay"))
        .dropDuplicates(["record_id"])
        .groupBy("usage_date", "currency", "delay")
        .agg(F.sum("rated_amount").alias("amount"))
    )
    is_recent = F.col("usage_date") > F.date_sub(today, days)
    known = delays.filter(is_recent).groupBy("usage_date", "currency").agg(F.sum("amount").cast(MONEY_SUM).alias("known_revenue"))
    filled = delays.filter(~is_recent & (F.col("delay") <= days)).groupBy("currency", "delay").agg(F.sum("amount").alias("amount"))
    by_currency = filled.groupBy("currency").agg(F.collect_list(F.struct("delay", "amount")).alias("filled"))
    total = lambda part: F.aggregate(part, F.lit(0).cast("decimal(38,6)"), lambda sum_, x: (sum_ + x["amount"]).cast("decimal(38,6)"))
    in_time = F.filter("filled", lambda x: x["delay"] <= F.datediff(today, "usage_date"))
    completeness = F.when(total(F.col("filled")) != 0, ratio(total(in_time), total(F.col("filled"))))
    return (
        known.join(by_currency, "currency", "left")
        .withColumn("completeness", completeness)
        .select("usage_date", "currency", "known_revenue", "completeness", ratio(F.col("known_revenue"), F.col("completeness")).alias("expected_revenue"))
    )


# Reference SQL (DuckDB), each for the default as-of date.
REVENUE_ACCRUAL_SQL = """
WITH usage AS (
    SELECT DISTINCT ON (record_id) *, UPPER(TRIM(service_type, ' ')) AS service, GREATEST(cdr_date, CAST(created_at AS DATE)) AS earned_on
    FROM cdr_aggregates
    WHERE partner_id IS NOT NULL AND cdr_date IS NOT NULL AND currency IS NOT NULL AND rated_amount IS NOT NULL
),
covering AS (
    SELECT i.partner_id, i.issue_date, UPPER(TRIM(l.service_type, ' ')) AS service, l.usage_start_date, l.usage_end_date
    FROM invoice_lines l JOIN invoices i USING (invoice_id) WHERE i.status IS DISTINCT FROM 'CANCELLED'
),
dated AS (
    SELECT u.record_id, ANY_VALUE(u.partner_id) AS partner_id, ANY_VALUE(u.currency) AS currency, ANY_VALUE(u.rated_amount) AS amount,
           ANY_VALUE(u.earned_on) AS earned_on, MIN(c.issue_date) AS invoiced_on
    FROM usage u LEFT JOIN covering c
      ON c.partner_id = u.partner_id AND c.service = u.service AND u.cdr_date BETWEEN c.usage_start_date AND c.usage_end_date
     AND c.issue_date >= u.earned_on
    GROUP BY u.record_id
),
months AS (
    SELECT partner_id, currency, CAST(UNNEST(GENERATE_SERIES(DATE_TRUNC('month', MIN(earned_on)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM dated GROUP BY partner_id, currency
),
earned AS (SELECT partner_id, currency, DATE_TRUNC('month', earned_on) AS month, SUM(amount) AS amount FROM dated GROUP BY ALL),
invoiced AS (SELECT partner_id, currency, DATE_TRUNC('month', invoiced_on) AS month, SUM(amount) AS amount FROM dated GROUP BY ALL),
flows AS (
    SELECT m.*, COALESCE(e.amount, 0) AS earned_amount, COALESCE(i.amount, 0) AS invoiced_amount
    FROM months m LEFT JOIN earned e USING (partner_id, currency, month) LEFT JOIN invoiced i USING (partner_id, currency, month)
),
closed AS (SELECT *, SUM(earned_amount - invoiced_amount) OVER (PARTITION BY partner_id, currency ORDER BY month) AS closing FROM flows)
SELECT partner_id, currency, month, CAST(closing - earned_amount + invoiced_amount AS DECIMAL(28,6)) AS opening_accrual,
       CAST(earned_amount AS DECIMAL(28,6)) AS earned_amount, CAST(invoiced_amount AS DECIMAL(28,6)) AS invoiced_amount,
       CAST(closing AS DECIMAL(28,6)) AS closing_accrual
FROM closed
"""

CREDIT_LOSS_PROVISION_SQL = """
WITH days AS (
    SELECT LAST_DAY(DATE '2023-07-01' + TO_MONTHS(CAST(k AS INTEGER))) AS d FROM RANGE(12) r(k)
),
wanted AS (SELECT d FROM days UNION SELECT d + 180 FROM days UNION SELECT DATE '2024-12-31'),
balances AS (
    SELECT w.d, i.invoice_id, i.partner_id, i.invoice_amount - COALESCE(SUM(p.payment_amount), 0) AS balance,
           CASE WHEN i.due_date IS NULL THEN 'UNKNOWN' WHEN w.d - i.due_date <= 0 THEN 'CURRENT' WHEN w.d - i.due_date <= 30 THEN '1-30'
                WHEN w.d - i.due_date <= 60 THEN '31-60' WHEN w.d - i.due_date <= 90 THEN '61-90' ELSE '90+' END AS bucket
    FROM wanted w JOIN invoices i ON i.issue_date <= w.d AND i.status <> 'CANCELLED'
    LEFT JOIN payments p ON p.invoice_id = i.invoice_id AND p.payment_date <= w.d
    WHERE i.partner_id IN (SELECT partner_id FROM partners)
    GROUP BY w.d, i.invoice_id, i.partner_id, i.invoice_amount, i.due_date
    HAVING i.invoice_amount - COALESCE(SUM(p.payment_amount), 0) > 0
),
rates AS (
    SELECT b.bucket, CAST(SUM(LEAST(b.balance, COALESCE(l.balance, 0))) AS DOUBLE) / CAST(SUM(b.balance) AS DOUBLE) AS loss_rate
    FROM balances b JOIN days USING (d) LEFT JOIN balances l ON l.invoice_id = b.invoice_id AND l.d = b.d + 180
    GROUP BY b.bucket
)
SELECT partner_id, bucket, CAST(SUM(balance) AS DECIMAL(28,6)) AS open_amount, ANY_VALUE(loss_rate) AS loss_rate,
       CAST(SUM(balance) AS DOUBLE) * ANY_VALUE(loss_rate) AS provision
FROM balances LEFT JOIN rates USING (bucket) WHERE d = DATE '2024-12-31' GROUP BY partner_id, bucket
"""

REVENUE_FLASH_SQL = """
WITH usage AS (
    SELECT DISTINCT ON (record_id) *, CAST(created_at AS DATE) - cdr_date AS delay
    FROM cdr_aggregates
    WHERE cdr_date IS NOT NULL AND currency IS NOT NULL AND rated_amount IS NOT NULL AND CAST(created_at AS DATE) <= DATE '2024-12-31'
),
known AS (
    SELECT cdr_date AS usage_date, currency, SUM(rated_amount) AS known_revenue, DATE '2024-12-31' - cdr_date AS age
    FROM usage WHERE cdr_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' GROUP BY ALL
),
shares AS (
    SELECT k.*, CAST(COALESCE(SUM(u.rated_amount) FILTER (u.delay <= k.age), 0) AS DOUBLE)
                / NULLIF(CAST(SUM(u.rated_amount) FILTER (u.delay <= 30) AS DOUBLE), 0) AS completeness
    FROM known k LEFT JOIN usage u ON u.currency = k.currency AND u.cdr_date BETWEEN DATE '2024-09-03' AND DATE '2024-12-01'
    GROUP BY ALL
)
SELECT usage_date, currency, CAST(known_revenue AS DECIMAL(28,6)) AS known_revenue, completeness,
       CAST(known_revenue AS DOUBLE) / NULLIF(completeness, 0) AS expected_revenue
FROM shares
"""
