"""What still has to be billed: usage without an invoice, and invoices that differ from usage.

Usage records are never compared with invoice lines one by one. All records of
a partner, service and day meet the same lines, so lines are matched with the
distinct days on which a partner used a service, a table that stays small
however many records there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierledger.functions.columns import lit_date, month_start, months_in_range
from carrierledger.functions.enums import CLOSED_DISPUTE_STATUSES
from carrierledger.operators.integrity import FACT_INVOICE_AR_LINE_SQL, fact_invoice_ar_line, usage_for_lines
from carrierledger.sources.schemas import MONEY_SUM

USAGE_DAY = ["partner_id", "service_type", "cdr_date"]
NEEDED = [*USAGE_DAY, "currency", "rated_amount"]
ISSUE_DAYS = 5
LEAST_CORRECTION = "0.01"
RECORD_SCHEMA = (
    "record_id long, partner_id long, service_type string, cdr_date date, currency string, "
    "rated_amount decimal(18,6), total_units decimal(20,6)"
)


def service(col: str = "service_type") -> Column:
    """The service code as compared: upper case, without spaces around it."""
    return F.upper(F.trim(F.col(col)))


def live_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("status").isNull() | (F.col("status") != "CANCELLED"))


def line_days(days: DataFrame, lines: DataFrame, invoices: DataFrame, how: str) -> DataFrame:
    """Join usage days with the lines that cover them; ``how`` is the kind of join."""
    covering = (
        lines.join(invoices.select("invoice_id", F.col("partner_id").alias("line_partner")), "invoice_id")
        .withColumn("line_service", service())
        .withColumn("line_month", F.explode(months_in_range(F.col("usage_start_date"), F.col("usage_end_date"))))
        .drop("service_type", "partner_id")
    )
    return days.withColumn("usage_month", month_start("cdr_date")).join(
        covering,
        (F.col("partner_id") == F.col("line_partner"))
        & (F.col("service_type") == F.col("line_service"))
        & (F.col("usage_month") == F.col("line_month"))
        & F.col("cdr_date").between(F.col("usage_start_date"), F.col("usage_end_date")),
        how,
    )


def finished_usage(cdr: DataFrame, as_of: str) -> DataFrame:
    """Usage of calendar months that have ended by ``as_of``, and usage without a date."""
    first_open_month = F.trunc(F.date_add(lit_date(as_of), 1), "month")
    return cdr.filter(F.col("cdr_date").isNull() | (F.col("cdr_date") < first_open_month))


def incomplete_usage(cdr: DataFrame, as_of: str) -> DataFrame:
    """Finished usage that cannot be billed, with the names of the empty columns in ``missing``."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in NEEDED]))
    return finished_usage(cdr, as_of).withColumn("missing", missing).filter(F.size("missing") > 0).dropDuplicates(["record_id"])


def unbilled_records(cdr: DataFrame, lines: DataFrame, invoices: DataFrame, as_of: str) -> DataFrame:
    """Each finished and complete usage record that no line of a live invoice covers, once.

    The days without a line are found first. Only the records of those days are
    shuffled, to drop repeated deliveries.
    """
    complete = finished_usage(cdr, as_of).dropna(subset=NEEDED).withColumn("service_type", service())
    spans = lines.select("invoice_id", "service_type", "usage_start_date", "usage_end_date")
    open_days = line_days(complete.select(*USAGE_DAY).distinct(), spans, live_invoices(invoices), "left_anti").select(*USAGE_DAY)
    return complete.join(open_days, USAGE_DAY, "left_semi").dropDuplicates(["record_id"]).select("record_id", *NEEDED, "total_units")


def catch_up_lines(records: DataFrame, partners: DataFrame, as_of: str, issue_days: int = ISSUE_DAYS) -> DataFrame:
    """Draft invoice lines for usage records: one per partner, month, currency and service.

    ``invoice_amount`` is the total of the line's invoice, which bills one partner,
    month and currency. Invoices are issued ``issue_days`` after the month,
    or on ``as_of`` if that is later.
    """
    drafts = records.groupBy(
        "partner_id", month_start("cdr_date").alias("billing_period_start"), F.col("currency").alias("invoice_currency"), "service_type"
    ).agg(
        F.sum("total_units").cast("decimal(30,6)").alias("billed_units"), F.sum("rated_amount").cast(MONEY_SUM).alias("billed_amount")
    )
    # An invoice has one line per service, a short list.
    of_invoice = Window.partitionBy("partner_id", "billing_period_start", "invoice_currency")
    terms = partners.select("partner_id", "payment_terms_days")
    period_end = F.last_day("billing_period_start")
    return (
        drafts.withColumn("invoice_amount", F.sum("billed_amount").over(of_invoice).cast(MONEY_SUM))
        .join(terms, "partner_id", "left")
        .withColumn("issue_date", F.greatest(F.date_add(period_end, issue_days), lit_date(as_of)))
        .select(
            "partner_id",
            "billing_period_start",
            period_end.alias("billing_period_end"),
            "issue_date",
            F.date_add("issue_date", F.col("payment_terms_days")).alias("due_date"),
            "invoice_currency",
            "service_type",
            "billed_units",
            "billed_amount",
            "invoice_amount",
        )
    )


def checkable_lines(lines: DataFrame, invoices: DataFrame, as_of: str) -> DataFrame:
    """Usage lines of live invoices issued by ``as_of``, with ``partner_id`` and whether they can be held against usage."""
    issued = live_invoices(invoices).filter(F.col("issue_date") <= lit_date(as_of)).select("invoice_id", "partner_id")
    complete = F.col("billed_amount").isNotNull() & (F.col("usage_start_date") <= F.col("usage_end_date"))
    return (
        lines.filter(F.col("charge_category") == "USAGE")
        .join(issued, "invoice_id")
        .withColumn("checkable", F.coalesce(complete, F.lit(False)))
    )


def line_corrections(
    lines: DataFrame, invoices: DataFrame, cdr: DataFrame, earlier: DataFrame, as_of: str, least: str = LEAST_CORRECTION
) -> DataFrame:
    """What each issued usage line billed too little (DEBIT) or too much (CREDIT), from ``least`` on.

    Every usage record counts once, for the covering line with the lowest id.
    ``earlier`` lists corrections made before (invoice_line_id, correction);
    they count as billed, so a difference is corrected once and usage that
    arrives later leads to a further note for the rest alone.
    """
    checked = checkable_lines(lines, invoices, as_of).filter("checkable")
    spans = checked.select("invoice_line_id", "invoice_id", "service_type", "usage_start_date", "usage_end_date")
    # The lines' dates bound the scan. Only five columns are shuffled to drop repeated deliveries.
    records = usage_for_lines(cdr, spans).select("record_id", "partner_id", service().alias("service_type"), "cdr_date", "rated_amount").dropna(subset=USAGE_DAY)
    days = records.dropDuplicates(["record_id"]).groupBy(*USAGE_DAY).agg(F.sum("rated_amount").alias("amount"))
    owner = line_days(days, spans, invoices, "inner").groupBy(*USAGE_DAY).agg(
        F.min("invoice_line_id").alias("invoice_line_id"), F.first("amount").alias("amount")
    )
    usage = owner.groupBy("invoice_line_id").agg(F.sum("amount").alias("usage"))
    corrected = earlier.groupBy("invoice_line_id").agg(F.sum("correction").alias("corrected"))
    amount = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(MONEY_SUM)
    of_note = Window.partitionBy("invoice_id", "note_type", "billed_currency")
    return (
        checked.join(usage, "invoice_line_id", "left")
        .join(corrected, "invoice_line_id", "left")
        .withColumn("usage_amount", amount("usage"))
        .withColumn("correction", (F.col("usage_amount") - F.col("billed_amount") - amount("corrected")).cast(MONEY_SUM))
        .filter(F.abs("correction") >= F.lit(least).cast(MONEY_SUM))
        .withColumn("note_type", F.when(F.col("correction") > 0, "DEBIT").otherwise("CREDIT"))
        .select(
            "invoice_line_id",
            "invoice_id",
            "partner_id",
            "note_type",
            "billed_currency",
            "billed_amount",
            "usage_amount",
            "correction",
            F.sum("correction").over(of_note).cast(MONEY_SUM).alias("note_amount"),
        )
    )


def dispute_triage(
    disputes: DataFrame, invoices: DataFrame, lines: DataFrame, cdr: DataFrame, payments: DataFrame, as_of: str
) -> DataFrame:
    """Disputes open on ``as_of``: how much of the disputed amount usage supports, and what the invoice still owes.

    An over-billed line supports the partner's claim by as much as it exceeds
    the rated usage; lines without usage, such as fees, say nothing. Amounts of
    a dispute without a known invoice are NULL. Only the lines of disputed
    invoices, and the usage of their days, are read.
    """
    day = lit_date(as_of)
    closed = F.col("dispute_status").isin(CLOSED_DISPUTE_STATUSES) & (F.col("resolution_date") <= day)
    still_open = disputes.filter((F.col("dispute_date") <= day) & ~F.coalesce(closed, F.lit(False)))
    disputed = still_open.select("invoice_id").distinct()
    own_lines = lines.join(disputed, "invoice_id", "left_semi")
    validated = fact_invoice_ar_line(own_lines, invoices, usage_for_lines(cdr, own_lines))
    over = validated.filter("validation_status = 'OVER_BILLED'").groupBy("invoice_id").agg(F.sum("validation_delta").alias("over"))
    paid = payments.filter(F.col("payment_date") <= day).join(disputed, "invoice_id", "left_semi")
    paid = paid.groupBy("invoice_id").agg(F.sum("payment_amount").alias("paid"))
    known = invoices.join(disputed, "invoice_id", "left_semi").select("invoice_id", "invoice_amount", F.lit(True).alias("known"))
    amount = lambda name: F.when(F.col("known"), F.coalesce(F.col(name), F.lit(0)).cast(MONEY_SUM))
    supported = F.greatest(F.least(F.col("disputed_amount"), amount("over")), F.lit(0))
    return (
        still_open.join(known, "invoice_id", "left")
        .join(over, "invoice_id", "left")
        .join(paid, "invoice_id", "left")
        .select(
            "dispute_id",
            "partner_id",
            "invoice_id",
            "dispute_reason",
            F.date_diff(day, "dispute_date").alias("days_open"),
            "disputed_amount",
            amount("over").alias("over_billed_amount"),
            F.when(F.col("known"), supported).cast(MONEY_SUM).alias("supported_amount"),
            (F.col("invoice_amount") - amount("paid")).cast(MONEY_SUM).alias("open_amount"),
        )
    )


# Reference SQL (DuckDB), each for the default as-of date and a first run.
CATCH_UP_BILLING_SQL = """
WITH usage AS (
    SELECT DISTINCT ON (record_id) record_id, partner_id, UPPER(TRIM(service_type, ' ')) AS service_type, cdr_date, currency,
           rated_amount, total_units
    FROM cdr_aggregates
    WHERE cdr_date <= DATE '2024-12-31' AND partner_id IS NOT NULL AND service_type IS NOT NULL AND currency IS NOT NULL
      AND rated_amount IS NOT NULL
),
billed AS (
    SELECT i.partner_id, UPPER(TRIM(l.service_type, ' ')) AS service_type, l.usage_start_date, l.usage_end_date
    FROM invoice_lines l JOIN invoices i USING (invoice_id)
    WHERE i.status IS DISTINCT FROM 'CANCELLED'
),
drafts AS (
    SELECT partner_id, CAST(DATE_TRUNC('month', cdr_date) AS DATE) AS billing_period_start, currency AS invoice_currency, service_type,
           SUM(total_units) AS billed_units, SUM(rated_amount) AS billed_amount
    FROM usage u
    WHERE NOT EXISTS (
        SELECT 1 FROM billed b
        WHERE b.partner_id = u.partner_id AND b.service_type = u.service_type
          AND u.cdr_date BETWEEN b.usage_start_date AND b.usage_end_date
    )
    GROUP BY ALL
),
dated AS (
    SELECT *, LAST_DAY(billing_period_start) AS billing_period_end,
           GREATEST(LAST_DAY(billing_period_start) + 5, DATE '2024-12-31') AS issue_date
    FROM drafts
)
SELECT partner_id, billing_period_start, billing_period_end, issue_date, issue_date + payment_terms_days AS due_date, invoice_currency,
       service_type, CAST(billed_units AS DECIMAL(30,6)) AS billed_units, CAST(billed_amount AS DECIMAL(28,6)) AS billed_amount,
       CAST(SUM(billed_amount) OVER (PARTITION BY partner_id, billing_period_start, invoice_currency) AS DECIMAL(28,6)) AS invoice_amount
FROM dated LEFT JOIN partners USING (partner_id)
"""

BILLING_CORRECTIONS_SQL = """
WITH checked AS (
    SELECT l.*, i.partner_id FROM invoice_lines l JOIN invoices i USING (invoice_id)
    WHERE l.charge_category = 'USAGE' AND i.status IS DISTINCT FROM 'CANCELLED' AND i.issue_date <= DATE '2024-12-31'
      AND l.billed_amount IS NOT NULL AND l.usage_start_date <= l.usage_end_date
),
usage AS (SELECT DISTINCT ON (record_id) * FROM cdr_aggregates),
owned AS (
    SELECT u.record_id, ANY_VALUE(u.rated_amount) AS amount, MIN(c.invoice_line_id) AS invoice_line_id
    FROM usage u JOIN checked c
      ON c.partner_id = u.partner_id AND UPPER(TRIM(c.service_type, ' ')) = UPPER(TRIM(u.service_type, ' '))
     AND u.cdr_date BETWEEN c.usage_start_date AND c.usage_end_date
    GROUP BY u.record_id
),
sums AS (SELECT invoice_line_id, SUM(amount) AS amount FROM owned GROUP BY ALL),
differences AS (
    SELECT invoice_line_id, invoice_id, partner_id, billed_currency, billed_amount,
           CAST(COALESCE(s.amount, 0) AS DECIMAL(28,6)) AS usage_amount,
           CAST(COALESCE(s.amount, 0) - billed_amount AS DECIMAL(28,6)) AS correction
    FROM checked LEFT JOIN sums s USING (invoice_line_id)
)
SELECT invoice_line_id, invoice_id, partner_id, CASE WHEN correction > 0 THEN 'DEBIT' ELSE 'CREDIT' END AS note_type, billed_currency,
       billed_amount, usage_amount, correction,
       CAST(SUM(correction) OVER (PARTITION BY invoice_id, correction > 0, billed_currency) AS DECIMAL(28,6)) AS note_amount
FROM differences WHERE ABS(correction) >= 0.01
"""

DISPUTE_TRIAGE_SQL = f"""
WITH over AS (
    SELECT invoice_id, SUM(validation_delta) AS amount
    FROM ({FACT_INVOICE_AR_LINE_SQL}) WHERE validation_status = 'OVER_BILLED' GROUP BY ALL
),
paid AS (SELECT invoice_id, SUM(payment_amount) AS amount FROM payments WHERE payment_date <= DATE '2024-12-31' GROUP BY ALL)
SELECT d.dispute_id, d.partner_id, d.invoice_id, d.dispute_reason, CAST(DATE '2024-12-31' - d.dispute_date AS INTEGER) AS days_open,
       d.disputed_amount,
       CASE WHEN i.invoice_id IS NOT NULL THEN CAST(COALESCE(o.amount, 0) AS DECIMAL(28,6)) END AS over_billed_amount,
       CASE WHEN i.invoice_id IS NOT NULL
            THEN CAST(GREATEST(LEAST(d.disputed_amount, COALESCE(o.amount, 0)), 0) AS DECIMAL(28,6)) END AS supported_amount,
       CAST(i.invoice_amount - COALESCE(p.amount, 0) AS DECIMAL(28,6)) AS open_amount
FROM disputes d LEFT JOIN invoices i USING (invoice_id) LEFT JOIN over o USING (invoice_id) LEFT JOIN paid p USING (invoice_id)
WHERE d.dispute_date <= DATE '2024-12-31'
  AND NOT COALESCE(d.dispute_status IN ('RESOLVED', 'REJECTED') AND d.resolution_date <= DATE '2024-12-31', FALSE)
"""
