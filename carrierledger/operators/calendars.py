"""Calendars and reference grids: billing schedule, document numbers, daily exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.columns import lit_date, month_start
from carrierledger.functions.sequencing import sequence_numbers
from carrierledger.sources.schemas import RATE


def billing_schedule(cdr: DataFrame, partners: DataFrame) -> DataFrame:
    """Per partner and usage month: billing period, issue date (period end + 5) and due date.

    The due date adds the partner's payment terms and is NULL for an unknown
    partner or missing terms.
    """
    months = (
        cdr.filter(F.col("partner_id").isNotNull() & F.col("cdr_date").isNotNull())
        .select("partner_id", month_start("cdr_date").alias("period_start"))
        .distinct()
    )
    scheduled = months.withColumn("period_end", F.last_day("period_start")).withColumn(
        "issue_date", F.date_add("period_end", 5)
    )
    return scheduled.join(partners.select("partner_id", "payment_terms_days"), "partner_id", "left").select(
        "partner_id",
        "period_start",
        "period_end",
        "issue_date",
        F.date_add("issue_date", F.col("payment_terms_days")).alias("due_date"),
    )


def document_numbers(
    documents: DataFrame,
    id_col: str = "invoice_id",
    date_col: str = "billing_period_start",
    prefix: str = "INV",
    width: int = 6,
    first: int = 1,
) -> DataFrame:
    """Consecutive document numbers prefix-year-sequence, ordered by a date then id.

    Sequences run first..first+n-1 over the whole table with no gaps (NULL
    dates last); the year is that of ``date_col``. Numbers longer than
    ``width`` digits keep all their digits. Invoices use the defaults;
    payments are numbered with ``("payment_id", "payment_date", "PMT", 8, 0)``.
    """
    numbered = sequence_numbers(documents.select(id_col, date_col), order_cols=[date_col], id_col=id_col)
    sequence = (F.col("sequence") + F.lit(first - 1)).cast(T.LongType())
    digits = sequence.cast(T.StringType())
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return numbered.select(
        id_col,
        sequence.alias("sequence"),
        F.concat(F.lit(f"{prefix}-"), F.year(date_col).cast(T.StringType()), F.lit("-"), padded).alias("doc_number"),
    )


def fx_rate_spans(fx: DataFrame, end: str) -> DataFrame:
    """Per currency, each published rate with the days it stays in force, up to ``end``.

    Only rates to USD count. Where a (date, currency) pair is published twice,
    the later ``created_at`` wins, then the higher rate. A rate holds until the
    day before the next one. The fixed-size rate table keeps every window here
    small: one row per currency and publication day.
    """
    usd = fx.filter((F.col("to_currency") == "USD") & F.col("rate_date").isNotNull())
    daily = usd.groupBy(F.col("from_currency").alias("currency"), "rate_date").agg(
        F.max_by("exchange_rate", F.struct("created_at", "exchange_rate")).alias("rate_to_usd")
    )
    by_currency = Window.partitionBy("currency").orderBy("rate_date")
    return daily.filter(F.col("rate_date") <= lit_date(end)).select(
        "currency",
        F.col("rate_date").alias("valid_from"),
        F.coalesce(F.date_sub(F.lead("rate_date").over(by_currency), 1), lit_date(end)).alias("valid_to"),
        "rate_to_usd",
    )


def fx_daily_grid(fx: DataFrame, start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """For every day in [start, end] and every currency quoted to USD, the latest rate on or before it.

    A currency's days before its first rate are NULL. Spans are expanded to
    days only inside the range, so the output is days x currencies rows.
    """
    first, last = lit_date(start), lit_date(end)
    spans = fx_rate_spans(fx, end)
    currencies = fx.filter(F.col("to_currency") == "USD").select(F.col("from_currency").alias("currency")).distinct()
    first_rate = spans.groupBy("currency").agg(F.min("valid_from").alias("first_rate_day"))
    before_first = (
        currencies.join(first_rate, "currency", "left")
        .select(
            "currency",
            first.alias("valid_from"),
            F.coalesce(F.date_sub("first_rate_day", 1), last).alias("valid_to"),
            F.lit(None).cast(RATE).alias("rate_to_usd"),
        )
    )
    clipped = spans.unionByName(before_first).select(
        "currency",
        F.greatest("valid_from", first).alias("valid_from"),
        F.least("valid_to", last).alias("valid_to"),
        "rate_to_usd",
    )
    return clipped.filter(F.col("valid_from") <= F.col("valid_to")).select(
        F.explode(F.sequence("valid_from", "valid_to", F.expr("INTERVAL 1 DAY"))).alias("rate_date"),
        "currency",
        F.col("rate_to_usd").cast(RATE),
    )


def with_rate_on(
    df: DataFrame, date_col: str, currency_col: str, fx: DataFrame, end: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: the rate to USD of ``currency_col`` in force on ``date_col`` (NULL if none).

    An as-of lookup done as an equi-join on (day, currency) against the rate
    spans expanded to days. The expansion is bounded by the calendar (days
    since the first published rate x currencies), not by the size of ``df``.
    """
    spans = fx_rate_spans(fx, end)
    days = spans.select(
        F.explode(F.sequence("valid_from", "valid_to", F.expr("INTERVAL 1 DAY"))).alias("_fx_day"),
        F.col("currency").alias("_fx_currency"),
        F.col("rate_to_usd").alias(out_col),
    )
    joined = df.join(
        days,
        (F.col(date_col) == F.col("_fx_day")) & (F.col(currency_col) == F.col("_fx_currency")),
        "left",
    )
    return joined.drop("_fx_day", "_fx_currency")


# Reference SQL (DuckDB).
BILLING_SCHEDULE_SQL = """
WITH months AS (
    SELECT DISTINCT partner_id, CAST(date_trunc('month', cdr_date) AS DATE) AS period_start
    FROM cdr_aggregates WHERE partner_id IS NOT NULL AND cdr_date IS NOT NULL
)
SELECT m.partner_id, m.period_start, CAST(last_day(m.period_start) AS DATE) AS period_end,
       CAST(last_day(m.period_start) + INTERVAL 5 DAY AS DATE) AS issue_date,
       CAST(last_day(m.period_start) + INTERVAL 5 DAY + p.payment_terms_days * INTERVAL 1 DAY AS DATE)
           AS due_date
FROM months m LEFT JOIN partners p ON p.partner_id = m.partner_id
"""

DOCUMENT_NUMBERS_SQL = """
WITH numbered AS (
    SELECT invoice_id, billing_period_start,
           ROW_NUMBER() OVER (ORDER BY billing_period_start NULLS LAST, invoice_id) AS seq
    FROM invoices
)
SELECT invoice_id, CAST(seq AS BIGINT) AS sequence,
       'INV-' || CAST(year(billing_period_start) AS VARCHAR) || '-'
           || CASE WHEN length(CAST(seq AS VARCHAR)) >= 6 THEN CAST(seq AS VARCHAR)
                   ELSE lpad(CAST(seq AS VARCHAR), 6, '0') END AS doc_number
FROM numbered
"""

FX_DAILY_GRID_SQL = """
WITH days AS (
    SELECT CAST(d AS DATE) AS rate_date
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
),
currencies AS (SELECT DISTINCT from_currency AS currency FROM fx_rates WHERE to_currency = 'USD'),
ranked AS (
    SELECT d.rate_date, c.currency, f.exchange_rate,
           ROW_NUMBER() OVER (PARTITION BY d.rate_date, c.currency
                              ORDER BY f.rate_date DESC, f.created_at DESC, f.exchange_rate DESC) AS rn
    FROM days d CROSS JOIN currencies c
    LEFT JOIN fx_rates f ON f.to_currency = 'USD' AND f.from_currency = c.currency
                        AND f.rate_date <= d.rate_date
)
SELECT rate_date, currency, CAST(exchange_rate AS DECIMAL(18,8)) AS rate_to_usd FROM ranked WHERE rn = 1
"""
