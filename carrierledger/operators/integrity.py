"""Revenue integrity: do invoice lines match the rated usage they bill?

A line bills one service of its invoice's partner over a date range. Its
recomputed amount is the rated usage of that partner and service inside the
range, both ends inclusive. Direction, destination, currency and statuses play
no part, and overlapping lines each receive the full usage.

Plan. Usage is first summed per partner, service and day (partial aggregation
on the map side), which bounds every join key by the days of a month however
many records a partner sends. Each line is exploded into the calendar months it
touches, and the join is an equi-join on (partner, service, month) with the
day range as a residual, so no key compares more than ~31 usage rows with a
handful of lines. Lines are never compared with raw records pairwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.columns import lit_date, month_start, months_in_range
from carrierledger.sources.schemas import FACT_INVOICE_AR_LINE, MONEY, MONEY_SUM

TOLERANCE = Decimal("0.01")

LINE_COLUMNS = [
    "invoice_line_id",
    "invoice_id",
    "service_type",
    "charge_category",
    "rating_basis",
    "usage_start_date",
    "usage_end_date",
    "billed_units",
    "billed_amount",
    "billed_currency",
    "rate_applied",
]


def usage_by_partner_service_day(cdr: DataFrame) -> DataFrame:
    """Rated amount and row count per (partner, service, day), with the day's month.

    ``rated_amount`` stays NULL when every amount of the day is NULL, and
    ``usage_rows`` counts rows whatever their amount.
    """
    return (
        cdr.filter(
            F.col("partner_id").isNotNull()
            & F.col("service_type").isNotNull()
            & F.col("cdr_date").isNotNull()
        )
        .groupBy("partner_id", "service_type", "cdr_date")
        .agg(F.sum("rated_amount").alias("rated_amount"), F.count(F.lit(1)).alias("usage_rows"))
        .withColumn("usage_month", month_start("cdr_date"))
    )


def usage_by_partner_service_day_from_grain(grain: DataFrame) -> DataFrame:
    """``usage_by_partner_service_day`` rolled up from the daily usage grain (see marts).

    A day's amount is NULL only when every group of the day sums to NULL, that
    is when every usage row's amount is NULL, as when summed from the rows.
    """
    return (
        grain.filter(
            F.col("partner_id").isNotNull()
            & F.col("service_type").isNotNull()
            & F.col("cdr_date").isNotNull()
        )
        .groupBy("partner_id", "service_type", "cdr_date")
        .agg(F.sum("rated_revenue").alias("rated_amount"), F.sum("usage_rows").alias("usage_rows"))
        .withColumn("usage_month", month_start("cdr_date"))
    )


def line_usage_matches(
    lines: DataFrame, invoices: DataFrame, cdr: DataFrame | None, usage: DataFrame | None = None
) -> DataFrame:
    """Per line with at least one matching usage row: summed amount and row count.

    Lines whose invoice is missing, whose dates are NULL or whose range is
    inverted explode to no month and so match nothing. ``usage``, when given,
    is the usage already summed per (partner, service, day) and replaces
    ``cdr``.
    """
    line_keys = (
        lines.select("invoice_line_id", "invoice_id", "service_type", "usage_start_date", "usage_end_date")
        .join(invoices.select("invoice_id", "partner_id"), "invoice_id", "inner")
        .select(
            "invoice_line_id",
            "partner_id",
            "service_type",
            "usage_start_date",
            "usage_end_date",
            F.explode(months_in_range(F.col("usage_start_date"), F.col("usage_end_date"))).alias(
                "usage_month"
            ),
        )
    )
    if usage is None:
        usage = usage_by_partner_service_day(cdr)
    joined = line_keys.join(usage, ["partner_id", "service_type", "usage_month"], "inner").filter(
        F.col("cdr_date").between(F.col("usage_start_date"), F.col("usage_end_date"))
    )
    return joined.groupBy("invoice_line_id").agg(
        F.sum("rated_amount").cast(MONEY_SUM).alias("recomputed_amount"),
        F.sum("usage_rows").alias("matched_rows"),
    )


def usage_between(cdr: DataFrame, days: DataFrame, first: str, last: str) -> DataFrame:
    """The usage from the earliest ``first`` to the latest ``last`` day in ``days``.

    Both limits are scalar subqueries, so the date filter reaches the scan of
    the usage table and older files are skipped.
    """
    span = days.agg(F.min(first).alias("first"), F.max(last).alias("last"))
    return cdr.filter(F.col("cdr_date").between(span.select("first").scalar(), span.select("last").scalar()))


def usage_for_lines(cdr: DataFrame, lines: DataFrame) -> DataFrame:
    """Only the usage of days that some of ``lines`` bill.

    For a report on a few recent invoices this leaves the months before them
    unread. What remains is summed per partner, service and day before it meets
    the lines, so no usage record is shuffled.
    """
    return usage_between(cdr, lines, "usage_start_date", "usage_end_date")


def line_usage_recompute(lines: DataFrame, invoices: DataFrame, cdr: DataFrame) -> DataFrame:
    """Every line with the rated usage it should have billed and the matching row count."""
    matches = line_usage_matches(lines, invoices, cdr)
    return lines.select("invoice_line_id").join(matches, "invoice_line_id", "left").select(
        "invoice_line_id",
        F.col("recomputed_amount").cast(MONEY_SUM),
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast(T.LongType()).alias("matched_rows"),
    )


def validation_status(billed: Column, recomputed: Column, tolerance: Decimal = TOLERANCE) -> Column:
    """OK inside the tolerance (exclusive), else under- or over-billed; NO_USAGE_MATCH otherwise."""
    gap = F.abs(billed - recomputed)
    return (
        F.when(recomputed.isNull(), F.lit("NO_USAGE_MATCH"))
        .when(gap < F.lit(tolerance), F.lit("OK"))
        .when(billed < recomputed, F.lit("UNDER_BILLED"))
        .when(billed > recomputed, F.lit("OVER_BILLED"))
        .otherwise(F.lit("NO_USAGE_MATCH"))
    )


def fact_invoice_ar_line(
    lines: DataFrame,
    invoices: DataFrame,
    cdr: DataFrame | None,
    tolerance: Decimal = TOLERANCE,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Validate every invoice line against rated usage.

    The delta is billed minus the recomputed amount, a missing recomputation
    counting as 0, so an unmatched line shows its whole billed amount.
    ``usage`` optionally replaces ``cdr`` with usage already summed per
    (partner, service, day).
    """
    matches = line_usage_matches(lines, invoices, cdr, usage)
    recomputed = F.col("recomputed_amount")
    billed = F.col("billed_amount")
    return (
        lines.select(*LINE_COLUMNS)
        .join(matches.select("invoice_line_id", "recomputed_amount"), "invoice_line_id", "left")
        .select(
            *LINE_COLUMNS,
            recomputed.cast(MONEY).alias("recomputed_amount"),
            validation_status(billed, recomputed, tolerance).alias("validation_status"),
            (billed - F.coalesce(recomputed, F.lit(Decimal(0)))).cast(MONEY).alias("validation_delta"),
        )
        .select(*[F.col(f.name).cast(f.dataType) for f in FACT_INVOICE_AR_LINE.fields])
    )


REVALIDATED_COLUMNS = [
    "invoice_line_id",
    "invoice_id",
    "billed_amount",
    "recomputed_amount",
    "validation_status",
    "validation_delta",
]


def revalidate_lines(
    stored_lines: DataFrame,
    lines: DataFrame,
    invoices: DataFrame,
    cdr: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Refresh stored line validations from current usage, only where usage now matches.

    A matched line takes the new sum (NULL when all its amounts are NULL), a
    delta of billed minus that sum (NULL when either is NULL) and a status from
    the same rules as validation. Unmatched lines keep their stored values. A
    matched flag decides, not ``coalesce(new, old)``, so a match whose amounts
    are all NULL does clear the old values.
    """
    matches = line_usage_matches(lines, invoices, cdr).select(
        "invoice_line_id",
        F.col("recomputed_amount").alias("new_recomputed"),
        F.lit(True).alias("matched"),
    )
    billed = F.col("billed_amount")
    new = F.col("new_recomputed")
    new_delta = billed - new
    new_status = (
        F.when(F.abs(new_delta) < F.lit(tolerance), F.lit("OK"))
        .when(billed < new, F.lit("UNDER_BILLED"))
        .when(billed > new, F.lit("OVER_BILLED"))
        .otherwise(F.lit("NO_USAGE_MATCH"))
    )
    matched = F.coalesce(F.col("matched"), F.lit(False))
    return (
        stored_lines.select(*REVALIDATED_COLUMNS)
        .join(matches, "invoice_line_id", "left")
        .select(
            "invoice_line_id",
            "invoice_id",
            "billed_amount",
            F.when(matched, new).otherwise(F.col("recomputed_amount")).cast(MONEY).alias("recomputed_amount"),
            F.when(matched, new_status).otherwise(F.col("validation_status")).alias("validation_status"),
            F.when(matched, new_delta).otherwise(F.col("validation_delta")).cast(MONEY).alias("validation_delta"),
        )
    )


def recent_invoices(invoices: DataFrame, as_of: str, months: int) -> DataFrame:
    """Invoices of any status whose billing period starts within ``months`` of ``as_of``."""
    return invoices.filter(F.col("billing_period_start") >= F.add_months(lit_date(as_of), -months))


def discrepancy_report(
    invoices: DataFrame, fact_lines: DataFrame, partners: DataFrame, as_of: str, months: int = 1
) -> DataFrame:
    """Recent invoices whose validated lines disagree with usage in total.

    Grouped by partner name (namesakes merge) and invoice number. Line errors
    that cancel out hide the invoice. Largest absolute gap first.
    """
    recent = recent_invoices(invoices, as_of, months).select("invoice_id", "invoice_number", "partner_id")
    return (
        recent.join(fact_lines, "invoice_id", "inner")
        .join(partners.select("partner_id", "partner_name"), "partner_id", "inner")
        .groupBy("partner_name", "invoice_number")
        .agg(
            F.sum("billed_amount").cast(MONEY_SUM).alias("total_billed"),
            F.sum("recomputed_amount").cast(MONEY_SUM).alias("total_should_be"),
            F.sum("validation_delta").cast(MONEY_SUM).alias("total_delta"),
            F.count_if(F.col("validation_status") != "OK").cast(T.LongType()).alias("bad_lines"),
        )
        .filter(F.col("total_delta").isNotNull() & (F.col("total_delta") != 0))
        .orderBy(F.abs(F.col("total_delta")).desc(), "partner_name", "invoice_number")
    )


def lines_of_recent_invoices(lines: DataFrame, invoices: DataFrame, as_of: str, months: int) -> DataFrame:
    """Restrict lines to recent invoices before validating them.

    Validation is per line, so validating only these lines gives the same
    report while joining far less usage.
    """
    return lines.join(recent_invoices(invoices, as_of, months).select("invoice_id"), "invoice_id", "left_semi")


# Reference SQL (DuckDB) written directly from the definitions above.
VALIDATED_LINES_CTE = """
validated AS (
    SELECT l.*, m.recomputed_amount
    FROM invoice_lines l
    LEFT JOIN (
        SELECT l2.invoice_line_id, SUM(c.rated_amount) AS recomputed_amount, COUNT(*) AS matched_rows
        FROM invoice_lines l2
        JOIN invoices i ON i.invoice_id = l2.invoice_id
        JOIN cdr_aggregates c
          ON c.partner_id = i.partner_id AND c.service_type = l2.service_type
         AND c.cdr_date BETWEEN l2.usage_start_date AND l2.usage_end_date
        GROUP BY l2.invoice_line_id
    ) m ON m.invoice_line_id = l.invoice_line_id
),
fact_lines AS (
    SELECT invoice_line_id, invoice_id, service_type, charge_category, rating_basis,
           usage_start_date, usage_end_date, billed_units, billed_amount, billed_currency,
           rate_applied,
           CAST(recomputed_amount AS DECIMAL(18,6)) AS recomputed_amount,
           CASE WHEN recomputed_amount IS NULL THEN 'NO_USAGE_MATCH'
                WHEN ABS(billed_amount - recomputed_amount) < 0.01 THEN 'OK'
                WHEN billed_amount < recomputed_amount THEN 'UNDER_BILLED'
                WHEN billed_amount > recomputed_amount THEN 'OVER_BILLED'
                ELSE 'NO_USAGE_MATCH' END AS validation_status,
           CAST(billed_amount - COALESCE(recomputed_amount, 0) AS DECIMAL(18,6)) AS validation_delta
    FROM validated
)"""

LINE_USAGE_RECOMPUTE_SQL = """
SELECT l.invoice_line_id, CAST(m.recomputed_amount AS DECIMAL(28,6)) AS recomputed_amount,
       CAST(COALESCE(m.matched_rows, 0) AS BIGINT) AS matched_rows
FROM invoice_lines l
LEFT JOIN (
    SELECT l2.invoice_line_id, SUM(c.rated_amount) AS recomputed_amount, COUNT(*) AS matched_rows
    FROM invoice_lines l2
    JOIN invoices i ON i.invoice_id = l2.invoice_id
    JOIN cdr_aggregates c
      ON c.partner_id = i.partner_id AND c.service_type = l2.service_type
     AND c.cdr_date BETWEEN l2.usage_start_date AND l2.usage_end_date
    GROUP BY l2.invoice_line_id
) m ON m.invoice_line_id = l.invoice_line_id
"""

FACT_INVOICE_AR_LINE_SQL = "WITH" + VALIDATED_LINES_CTE + "\nSELECT * FROM fact_lines\n"

DISCREPANCY_REPORT_SQL = (
    "WITH"
    + VALIDATED_LINES_CTE
    + """
SELECT p.partner_name, i.invoice_number,
       CAST(SUM(f.billed_amount) AS DECIMAL(28,6)) AS total_billed,
       CAST(SUM(f.recomputed_amount) AS DECIMAL(28,6)) AS total_should_be,
       CAST(SUM(f.validation_delta) AS DECIMAL(28,6)) AS total_delta,
       CAST(COUNT(*) FILTER (WHERE f.validation_status <> 'OK') AS BIGINT) AS bad_lines
FROM invoices i
JOIN fact_lines f ON f.invoice_id = i.invoice_id
JOIN partners p ON p.partner_id = i.partner_id
WHERE i.billing_period_start >= DATE '2024-12-31' - INTERVAL 1 MONTH
GROUP BY p.partner_name, i.invoice_number
HAVING SUM(f.validation_delta) IS NOT NULL AND SUM(f.validation_delta) <> 0
ORDER BY ABS(SUM(f.validation_delta)) DESC
"""
)
