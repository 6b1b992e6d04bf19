"""Revenue assurance: billing anomalies, unbilled and back-billed usage, switch reconciliation,
data age, and the pre-flight check of invoices about to be issued.

Usage is always reduced to one row per (partner, service, day[, arrival day])
on the map side before it meets invoice lines, and lines are bucketed by the
months they touch, so the line joins are equi-joins with a short day-range
residual, never range joins over raw records.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.columns import (
    lit_date,
    month_index,
    month_start,
    months_in_range,
    ratio,
    relative_change,
)
from carrierledger.functions.enums import RECONCILIATION_STATUSES
from carrierledger.operators import integrity, rating
from carrierledger.sources.schemas import MONEY_SUM, UNITS_SUM

ZERO = Decimal(0)
DOUBLE = T.DoubleType()


def invoice_baseline_anomaly(
    invoices: DataFrame, months: int = 6, min_months: int = 3, threshold: float = 0.3
) -> DataFrame:
    """Partner invoice months whose total deviates from the mean of the preceding months.

    Per (partner, currency, billing month), the baseline is the mean total of
    the group's invoiced months among the ``months`` calendar months before
    (months without invoices are absent, not zero), required from
    ``min_months`` such months on. A window per (partner, currency) holds one
    row per billed month.
    """
    monthly = (
        invoices.filter(F.col("status").isNull() | (F.col("status") != "CANCELLED"))
        .groupBy("partner_id", "invoice_currency", month_start("billing_period_start").alias("month"))
        .agg(F.sum("invoice_amount").alias("month_total"))
        .withColumn("_m", month_index(F.col("month")))
    )
    prior = Window.partitionBy("partner_id", "invoice_currency").orderBy("_m").rangeBetween(-months, -1)
    with_base = monthly.select(
        "partner_id",
        "invoice_currency",
        "month",
        "month_total",
        F.count(F.lit(1)).over(prior).cast(T.IntegerType()).alias("baseline_months"),
        F.avg(F.col("month_total").cast(DOUBLE)).over(prior).alias("_mean"),
    )
    baseline = F.when(F.col("baseline_months") >= min_months, F.col("_mean"))
    deviation = F.try_divide(F.col("month_total").cast(DOUBLE) - baseline, baseline)
    deviation = F.when(baseline != 0, deviation)
    return with_base.select(
        "partner_id",
        "invoice_currency",
        "month",
        F.col("month_total").cast(MONEY_SUM),
        "baseline_months",
        baseline.alias("baseline"),
        deviation.alias("deviation"),
        F.coalesce(F.abs(deviation) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )


def billed_line_months(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lines of existing, non-cancelled invoices with their partner, exploded to the months they touch."""
    live = invoices.filter(F.col("status").isNull() | (F.col("status") != "CANCELLED")).select(
        "invoice_id", "partner_id", "issue_date"
    )
    return lines.select("invoice_line_id", "invoice_id", "service_type", "usage_start_date", "usage_end_date").join(
        live, "invoice_id", "inner"
    ).select(
        "invoice_line_id",
        "invoice_id",
        "partner_id",
        "service_type",
        "usage_start_date",
        "usage_end_date",
        "issue_date",
        F.explode(months_in_range(F.col("usage_start_date"), F.col("usage_end_date"))).alias("usage_month"),
    )


def unbilled_usage(cdr: DataFrame, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Usage covered by no line of a non-cancelled invoice, per partner, service and month."""
    daily = (
        cdr.filter(F.col("cdr_date").isNotNull())
        .groupBy("partner_id", "service_type", "cdr_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("total_events").alias("events"),
            F.sum("total_units").alias("units"),
            F.sum("rated_amount").alias("amount"),
        )
        .withColumn("usage_month", month_start("cdr_date"))
    )
    covering = billed_line_months(lines, invoices)
    d, c = daily.alias("d"), covering.alias("c")
    uncovered = d.join(
        c,
        (F.col("d.partner_id") == F.col("c.partner_id"))
        & (F.col("d.service_type") == F.col("c.service_type"))
        & (F.col("d.usage_month") == F.col("c.usage_month"))
        & F.col("d.cdr_date").between(F.col("c.usage_start_date"), F.col("c.usage_end_date")),
        "left_anti",
    )
    return uncovered.groupBy("partner_id", "service_type", F.col("usage_month").alias("month")).agg(
        F.sum("records").cast(T.LongType()).alias("record_count"),
        F.sum("events").cast(T.LongType()).alias("unbilled_events"),
        F.sum("units").cast(UNITS_SUM).alias("unbilled_units"),
        F.sum("amount").cast(MONEY_SUM).alias("unbilled_amount"),
    )


def back_billing_usage(cdr: DataFrame, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Usage that arrived after the invoice covering it was issued, per invoice and service.

    A usage row is late for a covering line's invoice when the date it arrived
    (``created_at``) is after the invoice's issue date. A row covered by two
    lines counts for both.
    """
    daily = (
        cdr.filter(F.col("partner_id").isNotNull() & F.col("service_type").isNotNull() & F.col("cdr_date").isNotNull())
        .groupBy("partner_id", "service_type", "cdr_date", F.to_date("created_at").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("rated_amount").alias("amount"))
        .withColumn("usage_month", month_start("cdr_date"))
    )
    covering = billed_line_months(lines, invoices).filter(F.col("issue_date").isNotNull())
    late = daily.join(covering, ["partner_id", "service_type", "usage_month"], "inner").filter(
        F.col("cdr_date").between(F.col("usage_start_date"), F.col("usage_end_date"))
        & (F.col("arrival_date") > F.col("issue_date"))
    )
    return late.groupBy("invoice_id", "service_type").agg(
        F.sum("records").cast(T.LongType()).alias("late_records"),
        F.sum("amount").cast(MONEY_SUM).alias("late_amount"),
    )


_STATUS_SHORT = {"MATCHED": "matched", "MISSING_FROM_SWITCH": "missing", "MISMATCH": "mismatch", "LATE_DATA": "late"}


def cdr_reconciliation(cdr: DataFrame) -> DataFrame:
    """Per partner and source: records and rated amount in each reconciliation status, and the unmatched share.

    A conditional aggregation over the four known statuses (a pivot with
    explicit values); other and NULL statuses count as unmatched.
    """
    status = F.col("reconciliation_status")
    counts = [
        F.count_if(status == s).cast(T.LongType()).alias(f"{_STATUS_SHORT[s]}_records") for s in RECONCILIATION_STATUSES
    ]
    amounts = [
        F.coalesce(F.sum(F.when(status == s, F.col("rated_amount"))), F.lit(ZERO))
        .cast(MONEY_SUM)
        .alias(f"{_STATUS_SHORT[s]}_amount")
        for s in RECONCILIATION_STATUSES
    ]
    grouped = cdr.groupBy("partner_id", "cdr_source").agg(
        *counts, *amounts, F.count(F.lit(1)).cast(T.LongType()).alias("total_records")
    )
    order = ["matched", "missing", "mismatch", "late"]
    return grouped.select(
        "partner_id",
        "cdr_source",
        *[f"{s}_records" for s in order],
        *[f"{s}_amount" for s in order],
        "total_records",
        ratio(F.col("total_records") - F.col("matched_records"), F.col("total_records")).alias("unmatched_share"),
    )


def _cdr_age(cdr: DataFrame, late_hours: int, p95: F.Column) -> DataFrame:
    age = F.col("cdr_age_hours")
    late = age > F.lit(late_hours)
    return cdr.groupBy("partner_id", "cdr_source").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("record_count"),
        F.avg(age.cast(DOUBLE)).alias("mean_age_hours"),
        p95.cast(DOUBLE).alias("p95_age_hours"),
        F.max(age).cast(T.IntegerType()).alias("max_age_hours"),
        F.count_if(late).cast(T.LongType()).alias("late_records"),
        F.coalesce(F.sum(F.when(late, F.col("rated_amount"))), F.lit(ZERO)).cast(MONEY_SUM).alias("late_amount"),
    )


def cdr_age(cdr: DataFrame, late_hours: int = 48) -> DataFrame:
    """Age of usage data per partner and source, with the exact 95th percentile.

    The exact percentile (linear interpolation between ranks) keeps one count
    per distinct age value, and ages are whole hours, so its state stays small
    and merges partially on the map side even for a partner sending a third of
    the feed.
    """
    return _cdr_age(cdr, late_hours, F.percentile(F.col("cdr_age_hours"), 0.95))


def cdr_age_approx(cdr: DataFrame, late_hours: int = 48, accuracy: int = 10_000) -> DataFrame:
    """As ``cdr_age`` with an approximate 95th percentile (rank error about 1 / accuracy)."""
    return _cdr_age(cdr, late_hours, F.percentile_approx(F.col("cdr_age_hours"), 0.95, accuracy))


def invoice_terms_audit(invoices: DataFrame, lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Hold every live invoice header against its lines, the partner's terms and its own due date.

    A flag is NULL when one of the values it compares is missing. Lines are
    summed per invoice first, in their own currency; an invoice without lines
    has a sum of 0.
    """
    live = invoices.filter(F.col("status").isNull() | (F.col("status") != "CANCELLED"))
    billed = lines.groupBy("invoice_id").agg(F.sum("billed_amount").alias("billed"))
    terms = partners.select("partner_id", F.col("payment_terms_days").alias("agreed_days"))
    lines_amount = F.coalesce(F.col("billed"), F.lit(0)).cast(MONEY_SUM)
    gap = (F.col("invoice_amount") - lines_amount).cast(MONEY_SUM)
    return live.join(billed, "invoice_id", "left").join(terms, "partner_id", "left").select(
        "invoice_id",
        "partner_id",
        lines_amount.alias("lines_amount"),
        gap.alias("amount_gap"),
        (F.abs(gap) >= F.lit("0.01").cast(MONEY_SUM)).alias("amount_mismatch"),
        (F.col("payment_terms_days") != F.col("agreed_days")).alias("terms_overridden"),
        (F.col("due_date") != F.date_add("issue_date", F.col("payment_terms_days").cast("int"))).alias("due_date_mismatch"),
    )


def invoice_preflight(
    invoices: DataFrame, lines: DataFrame, cdr: DataFrame, rate_cards: DataFrame, as_of: str
) -> DataFrame:
    """HOLD or RELEASE each invoice not yet issued, with one flag per integrity test.

    line_flag: a non-fee line fails validation; rate_flag: a line's applied
    rate is out of the cards' range; baseline_flag: the invoice's partner month
    is an anomaly; unbilled_flag: the partner has unbilled usage in the
    invoice's billing month. Validation and rate audit run only on the draft
    invoices' lines, and unbilled usage only over the months they bill.
    """
    drafts = invoices.filter(
        (F.col("issue_date") > lit_date(as_of)) & (F.col("status").isNull() | (F.col("status") != "CANCELLED"))
    ).select("invoice_id", "partner_id", "invoice_currency", month_start("billing_period_start").alias("month"))
    draft_lines = lines.join(drafts.select("invoice_id"), "invoice_id", "left_semi")

    validated = integrity.fact_invoice_ar_line(draft_lines, invoices, integrity.usage_for_lines(cdr, draft_lines))
    line_flags = (
        validated.filter(F.col("service_type") != "FEE")
        .groupBy("invoice_id")
        .agg(F.bool_or(F.col("validation_status") != "OK").alias("line_flag"))
    )
    audited = rating.line_rate_audit(draft_lines, invoices, rate_cards).join(
        draft_lines.select("invoice_line_id", "invoice_id"), "invoice_line_id", "inner"
    )
    rate_flags = audited.groupBy("invoice_id").agg(F.bool_or(F.col("audit_status") == "OUT_OF_RANGE").alias("rate_flag"))
    anomalies = invoice_baseline_anomaly(invoices).filter("is_anomaly").select(
        "partner_id", "invoice_currency", "month", F.lit(True).alias("baseline_flag")
    )
    draft_usage = integrity.usage_between(cdr, drafts.withColumn("month_end", F.last_day("month")), "month", "month_end")
    unbilled = (
        unbilled_usage(draft_usage, lines, invoices)
        .select("partner_id", "month")
        .distinct()
        .withColumn("unbilled_flag", F.lit(True))
    )
    flags = ["line_flag", "rate_flag", "baseline_flag", "unbilled_flag"]
    joined = (
        drafts.join(line_flags, "invoice_id", "left")
        .join(rate_flags, "invoice_id", "left")
        .join(anomalies, ["partner_id", "invoice_currency", "month"], "left")
        .join(unbilled, ["partner_id", "month"], "left")
    )
    filled = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags]
    any_flag = F.coalesce(F.col("line_flag"), F.lit(False))
    for f in flags[1:]:
        any_flag = any_flag | F.coalesce(F.col(f), F.lit(False))
    return joined.select(
        "invoice_id",
        "partner_id",
        *filled,
        F.when(any_flag, F.lit("HOLD")).otherwise(F.lit("RELEASE")).alias("decision"),
    )


def usage_trend(cdr: DataFrame) -> DataFrame:
    """Monthly units and rated revenue per partner and service, with the change on the previous month.

    The change compares with the same group's calendar month immediately
    before; it is NULL when that month has no usage, a value is NULL, or the
    previous value is 0. Usage is summed per group and month on the map side;
    the window then holds one row per month of one group.
    """
    monthly = (
        cdr.filter(F.col("cdr_date").isNotNull())
        .groupBy("partner_id", "service_type", month_start("cdr_date").alias("month"))
        .agg(F.sum("total_units").alias("total_units"), F.sum("rated_amount").alias("rated_revenue"))
    )
    by_group = Window.partitionBy("partner_id", "service_type").orderBy("month")
    follows = F.lag("month").over(by_group) == F.add_months(F.col("month"), -1)
    prev_units = F.when(follows, F.lag("total_units").over(by_group))
    prev_revenue = F.when(follows, F.lag("rated_revenue").over(by_group))
    return monthly.select(
        "partner_id",
        "service_type",
        "month",
        F.col("total_units").cast(UNITS_SUM),
        F.col("rated_revenue").cast(MONEY_SUM),
        relative_change(F.col("total_units"), prev_units).alias("units_change"),
        relative_change(F.col("rated_revenue"), prev_revenue).alias("revenue_change"),
    )


def revenue_leakage(cdr: DataFrame, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Revenue at risk per partner and month: under-billed lines, over-billed lines and unbilled usage.

    Line amounts come from validation (the absolute gap of UNDER_BILLED lines,
    the gap of OVER_BILLED lines), placed in the month their usage starts and
    at the partner of their invoice; unbilled usage is usage no live line
    covers. Lines of cancelled invoices are left out: their usage is unbilled. leakage_amount = under-billed + unbilled: money the operator did
    not invoice. One row per (partner, month) where any of them is non-zero.
    """
    validated = integrity.fact_invoice_ar_line(lines, invoices, cdr).join(
        invoices.select("invoice_id", "partner_id", "status"), "invoice_id", "left"
    )
    validated = validated.filter(F.coalesce(F.col("status") != "CANCELLED", F.lit(True)))
    delta = F.col("validation_delta")
    line_side = validated.groupBy("partner_id", month_start("usage_start_date").alias("month")).agg(
        F.sum(F.when(F.col("validation_status") == "UNDER_BILLED", F.abs(delta))).alias("under"),
        F.sum(F.when(F.col("validation_status") == "OVER_BILLED", delta)).alias("over"),
        F.lit(None).cast(MONEY_SUM).alias("unbilled"),
    )
    unbilled_side = (
        unbilled_usage(cdr, lines, invoices)
        .groupBy("partner_id", "month")
        .agg(
            F.lit(None).cast(MONEY_SUM).alias("under"),
            F.lit(None).cast(MONEY_SUM).alias("over"),
            F.sum("unbilled_amount").alias("unbilled"),
        )
    )
    both = line_side.unionByName(unbilled_side).groupBy("partner_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(ZERO)).cast(MONEY_SUM).alias(c) for c in ["under", "over", "unbilled"]]
    )
    return both.filter((F.col("under") != 0) | (F.col("over") != 0) | (F.col("unbilled") != 0)).select(
        "partner_id",
        "month",
        F.col("under").alias("under_billed_amount"),
        F.col("over").alias("over_billed_amount"),
        F.col("unbilled").alias("unbilled_amount"),
        (F.col("under") + F.col("unbilled")).cast(MONEY_SUM).alias("leakage_amount"),
    )


# Reference SQL (DuckDB).
REVENUE_LEAKAGE_SQL = (
    "WITH"
    + integrity.VALIDATED_LINES_CTE
    + """,
line_side AS (
    SELECT i.partner_id, CAST(date_trunc('month', f.usage_start_date) AS DATE) AS month,
           SUM(ABS(f.validation_delta)) FILTER (WHERE f.validation_status = 'UNDER_BILLED') AS under,
           SUM(f.validation_delta) FILTER (WHERE f.validation_status = 'OVER_BILLED') AS over,
           CAST(NULL AS DECIMAL(28,6)) AS unbilled
    FROM fact_lines f LEFT JOIN invoices i ON i.invoice_id = f.invoice_id
    WHERE i.status IS NULL OR i.status <> 'CANCELLED'
    GROUP BY 1, 2
),
unbilled_side AS (
    SELECT c.partner_id, CAST(date_trunc('month', c.cdr_date) AS DATE) AS month,
           CAST(NULL AS DECIMAL(28,6)) AS under, CAST(NULL AS DECIMAL(28,6)) AS over,
           SUM(c.rated_amount) AS unbilled
    FROM cdr_aggregates c
    WHERE c.cdr_date IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id
        WHERE (i.status IS NULL OR i.status <> 'CANCELLED')
          AND i.partner_id = c.partner_id AND l.service_type = c.service_type
          AND c.cdr_date BETWEEN l.usage_start_date AND l.usage_end_date)
    GROUP BY 1, 2
),
both_sides AS (
    SELECT partner_id, month,
           CAST(COALESCE(SUM(under), 0) AS DECIMAL(28,6)) AS under,
           CAST(COALESCE(SUM(over), 0) AS DECIMAL(28,6)) AS over,
           CAST(COALESCE(SUM(unbilled), 0) AS DECIMAL(28,6)) AS unbilled
    FROM (SELECT * FROM line_side UNION ALL SELECT * FROM unbilled_side) u
    GROUP BY partner_id, month
)
SELECT partner_id, month, under AS under_billed_amount, over AS over_billed_amount, unbilled AS unbilled_amount,
       CAST(under + unbilled AS DECIMAL(28,6)) AS leakage_amount
FROM both_sides WHERE under <> 0 OR over <> 0 OR unbilled <> 0
"""
)

USAGE_TREND_SQL = """
WITH m AS (
    SELECT partner_id, service_type, CAST(date_trunc('month', cdr_date) AS DATE) AS month,
           SUM(total_units) AS total_units, SUM(rated_amount) AS rated_revenue
    FROM cdr_aggregates WHERE cdr_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT c.partner_id, c.service_type, c.month,
       CAST(c.total_units AS DECIMAL(30,6)) AS total_units, CAST(c.rated_revenue AS DECIMAL(28,6)) AS rated_revenue,
       CASE WHEN p.total_units <> 0 THEN CAST(c.total_units - p.total_units AS DOUBLE) / CAST(p.total_units AS DOUBLE)
       END AS units_change,
       CASE WHEN p.rated_revenue <> 0
            THEN CAST(c.rated_revenue - p.rated_revenue AS DOUBLE) / CAST(p.rated_revenue AS DOUBLE) END AS revenue_change
FROM m c LEFT JOIN m p
  ON p.partner_id IS NOT DISTINCT FROM c.partner_id AND p.service_type IS NOT DISTINCT FROM c.service_type
 AND p.month = c.month - INTERVAL 1 MONTH
"""

INVOICE_BASELINE_ANOMALY_SQL = """
WITH monthly AS (
    SELECT partner_id, invoice_currency, CAST(date_trunc('month', billing_period_start) AS DATE) AS month,
           SUM(invoice_amount) AS month_total
    FROM invoices WHERE status IS NULL OR status <> 'CANCELLED'
    GROUP BY 1, 2, 3
),
based AS (
    SELECT m.*,
           (SELECT COUNT(*) FROM monthly p
             WHERE p.partner_id IS NOT DISTINCT FROM m.partner_id
               AND p.invoice_currency IS NOT DISTINCT FROM m.invoice_currency
               AND p.month >= m.month - INTERVAL 6 MONTH AND p.month < m.month) AS baseline_months,
           (SELECT AVG(CAST(p.month_total AS DOUBLE)) FROM monthly p
             WHERE p.partner_id IS NOT DISTINCT FROM m.partner_id
               AND p.invoice_currency IS NOT DISTINCT FROM m.invoice_currency
               AND p.month >= m.month - INTERVAL 6 MONTH AND p.month < m.month) AS mean_prior
    FROM monthly m
),
scored AS (
    SELECT *, CASE WHEN baseline_months >= 3 THEN mean_prior END AS baseline FROM based
)
SELECT partner_id, invoice_currency, month, CAST(month_total AS DECIMAL(28,6)) AS month_total,
       CAST(baseline_months AS INTEGER) AS baseline_months, baseline,
       CASE WHEN baseline IS NOT NULL AND baseline <> 0 THEN (CAST(month_total AS DOUBLE) - baseline) / baseline END
           AS deviation,
       COALESCE(ABS(CASE WHEN baseline IS NOT NULL AND baseline <> 0
                         THEN (CAST(month_total AS DOUBLE) - baseline) / baseline END) > 0.3, FALSE) AS is_anomaly
FROM scored
"""

UNBILLED_USAGE_SQL = """
SELECT c.partner_id, c.service_type, CAST(date_trunc('month', c.cdr_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS record_count,
       CAST(SUM(c.total_events) AS BIGINT) AS unbilled_events,
       CAST(SUM(c.total_units) AS DECIMAL(30,6)) AS unbilled_units,
       CAST(SUM(c.rated_amount) AS DECIMAL(28,6)) AS unbilled_amount
FROM cdr_aggregates c
WHERE c.cdr_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id
    WHERE (i.status IS NULL OR i.status <> 'CANCELLED')
      AND i.partner_id = c.partner_id AND l.service_type = c.service_type
      AND c.cdr_date BETWEEN l.usage_start_date AND l.usage_end_date)
GROUP BY 1, 2, 3
"""

BACK_BILLING_USAGE_SQL = """
SELECT l.invoice_id, l.service_type, CAST(COUNT(*) AS BIGINT) AS late_records,
       CAST(SUM(c.rated_amount) AS DECIMAL(28,6)) AS late_amount
FROM invoice_lines l
JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN cdr_aggregates c
  ON c.partner_id = i.partner_id AND c.service_type = l.service_type
 AND c.cdr_date BETWEEN l.usage_start_date AND l.usage_end_date
WHERE (i.status IS NULL OR i.status <> 'CANCELLED') AND i.issue_date IS NOT NULL
  AND CAST(c.created_at AS DATE) > i.issue_date
GROUP BY l.invoice_id, l.service_type
"""

CDR_RECONCILIATION_SQL = """
SELECT partner_id, cdr_source,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'MATCHED') AS BIGINT) AS matched_records,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'MISSING_FROM_SWITCH') AS BIGINT) AS missing_records,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'MISMATCH') AS BIGINT) AS mismatch_records,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'LATE_DATA') AS BIGINT) AS late_records,
       CAST(COALESCE(SUM(rated_amount) FILTER (WHERE reconciliation_status = 'MATCHED'), 0) AS DECIMAL(28,6)) AS matched_amount,
       CAST(COALESCE(SUM(rated_amount) FILTER (WHERE reconciliation_status = 'MISSING_FROM_SWITCH'), 0) AS DECIMAL(28,6)) AS missing_amount,
       CAST(COALESCE(SUM(rated_amount) FILTER (WHERE reconciliation_status = 'MISMATCH'), 0) AS DECIMAL(28,6)) AS mismatch_amount,
       CAST(COALESCE(SUM(rated_amount) FILTER (WHERE reconciliation_status = 'LATE_DATA'), 0) AS DECIMAL(28,6)) AS late_amount,
       CAST(COUNT(*) AS BIGINT) AS total_records,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE reconciliation_status = 'MATCHED') AS DOUBLE) / COUNT(*) AS unmatched_share
FROM cdr_aggregates
GROUP BY partner_id, cdr_source
"""

CDR_AGE_SQL = """
SELECT partner_id, cdr_source, CAST(COUNT(*) AS BIGINT) AS record_count,
       AVG(CAST(cdr_age_hours AS DOUBLE)) AS mean_age_hours,
       CAST(quantile_cont(cdr_age_hours, 0.95) AS DOUBLE) AS p95_age_hours,
       CAST(MAX(cdr_age_hours) AS INTEGER) AS max_age_hours,
       CAST(COUNT(*) FILTER (WHERE cdr_age_hours > 48) AS BIGINT) AS late_records,
       CAST(COALESCE(SUM(rated_amount) FILTER (WHERE cdr_age_hours > 48), 0) AS DECIMAL(28,6)) AS late_amount
FROM cdr_aggregates
GROUP BY partner_id, cdr_source
"""

INVOICE_PREFLIGHT_SQL = (
    "WITH"
    + integrity.VALIDATED_LINES_CTE
    + """,
drafts AS (
    SELECT invoice_id, partner_id, invoice_currency, CAST(date_trunc('month', billing_period_start) AS DATE) AS month
    FROM invoices WHERE issue_date > DATE '2024-12-31' AND (status IS NULL OR status <> 'CANCELLED')
),
line_flags AS (
    SELECT invoice_id, BOOL_OR(validation_status <> 'OK') AS line_flag
    FROM fact_lines WHERE service_type <> 'FEE' GROUP BY invoice_id
),
rate_flags AS (
    SELECT l.invoice_id, BOOL_OR(a.audit_status = 'OUT_OF_RANGE') AS rate_flag
    FROM ("""
    + rating.LINE_RATE_AUDIT_SQL
    + """) a JOIN invoice_lines l ON l.invoice_line_id = a.invoice_line_id
    GROUP BY l.invoice_id
),
anomalies AS (
    SELECT DISTINCT partner_id, invoice_currency, month FROM ("""
    + INVOICE_BASELINE_ANOMALY_SQL
    + """) b WHERE is_anomaly
),
unbilled AS (SELECT DISTINCT partner_id, month FROM ("""
    + UNBILLED_USAGE_SQL
    + """) u)
SELECT d.invoice_id, d.partner_id,
       COALESCE(lf.line_flag, FALSE) AS line_flag,
       COALESCE(rf.rate_flag, FALSE) AS rate_flag,
       an.partner_id IS NOT NULL AS baseline_flag,
       ub.partner_id IS NOT NULL AS unbilled_flag,
       CASE WHEN COALESCE(lf.line_flag, FALSE) OR COALESCE(rf.rate_flag, FALSE)
                 OR an.partner_id IS NOT NULL OR ub.partner_id IS NOT NULL THEN 'HOLD' ELSE 'RELEASE' END AS decision
FROM drafts d
LEFT JOIN line_flags lf ON lf.invoice_id = d.invoice_id
LEFT JOIN rate_flags rf ON rf.invoice_id = d.invoice_id
LEFT JOIN anomalies an ON an.partner_id = d.partner_id AND an.invoice_currency = d.invoice_currency
                      AND an.month = d.month
LEFT JOIN unbilled ub ON ub.partner_id = d.partner_id AND ub.month = d.month
"""
)

INVOICE_TERMS_AUDIT_SQL = """
WITH billed AS (SELECT invoice_id, SUM(billed_amount) AS amount FROM invoice_lines GROUP BY invoice_id)
SELECT i.invoice_id, i.partner_id, CAST(COALESCE(b.amount, 0) AS DECIMAL(28,6)) AS lines_amount,
       CAST(i.invoice_amount - COALESCE(b.amount, 0) AS DECIMAL(28,6)) AS amount_gap,
       ABS(i.invoice_amount - COALESCE(b.amount, 0)) >= 0.01 AS amount_mismatch,
       i.payment_terms_days <> p.payment_terms_days AS terms_overridden,
       i.due_date <> i.issue_date + CAST(i.payment_terms_days AS INTEGER) AS due_date_mismatch
FROM invoices i
LEFT JOIN billed b ON b.invoice_id = i.invoice_id
LEFT JOIN partners p ON p.partner_id = i.partner_id
WHERE i.status IS NULL OR i.status <> 'CANCELLED'
"""
