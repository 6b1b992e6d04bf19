"""The finance star schema: partner and calendar dimensions, invoice, payment and usage facts.

Each function maps raw DataFrames to one mart with its published schema. They
are narrow projections or one grouped aggregation, so Catalyst prunes the scan
to the columns each mart needs.
"""

from __future__ import annotations

import datetime as dt

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.columns import lit_date, money
from carrierledger.sources.schemas import (
    DIM_PARTNER,
    FACT_INVOICE_AR,
    FACT_USAGE_DAILY,
    MONEY,
    RATE,
    UNITS,
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dim_partner(partners: DataFrame) -> DataFrame:
    """Partner attributes used in reporting; inactive partners stay."""
    return conform(partners, DIM_PARTNER)


def fact_invoice_ar(invoices: DataFrame) -> DataFrame:
    """Every invoice header, all columns, cancelled invoices included."""
    return conform(invoices, FACT_INVOICE_AR)


def fact_payment_ar(payments: DataFrame) -> DataFrame:
    """Payments with their amount in the reporting currency (USD).

    The conversion uses the payment's own recorded rate, a missing rate counting
    as 1; the rate column itself stays NULL. The product is rounded half away
    from zero to 6 decimals.
    """
    rate = F.coalesce(F.col("fx_rate_to_usd"), F.lit(Decimal(1)).cast(RATE))
    return payments.select(
        "payment_id",
        "partner_id",
        "invoice_id",
        "payment_date",
        "payment_amount",
        "payment_currency",
        F.col("fx_rate_to_usd").alias("fx_rate_to_reporting"),
        money(F.col("payment_amount") * rate).alias("amount_reporting_ccy"),
        "payment_method",
        "reference",
    )


USAGE_DAILY_KEYS = [
    "cdr_date",
    "partner_id",
    "service_type",
    "traffic_direction",
    "destination_country",
    "currency",
]


def usage_daily_sums() -> list[Column]:
    """The three additive usage measures of the daily fact."""
    return [
        F.sum("total_events").alias("total_events"),
        F.sum("total_units").alias("total_units"),
        F.sum("rated_amount").alias("rated_revenue"),
    ]


def shape_usage_daily(grouped: DataFrame) -> DataFrame:
    """Rename grouped usage keys and narrow the sums to the daily fact's schema."""
    return grouped.select(
        F.col("cdr_date").alias("usage_date"),
        F.col("partner_id").cast(T.LongType()),
        "service_type",
        F.col("traffic_direction").alias("traffic_dir"),
        F.col("destination_country").alias("destination"),
        F.col("total_events").cast(T.LongType()),
        F.col("total_units").cast(UNITS),
        F.col("rated_revenue").cast(MONEY),
        "currency",
    )


def fact_usage_daily(cdr: DataFrame) -> DataFrame:
    """Daily usage per partner, service, direction, destination and currency.

    Every delivered row counts, repeats included. NULL keys form their own
    groups and text is compared exactly. The aggregation is partial on the map
    side, so a partner carrying a large share of the feed costs one pre-summed
    row per task and key, not a hot shuffle partition.
    """
    grouped = cdr.groupBy(*USAGE_DAILY_KEYS).agg(*usage_daily_sums())
    return conform(shape_usage_daily(grouped), FACT_USAGE_DAILY)


def usage_daily_grain(cdr: DataFrame) -> DataFrame:
    """The daily fact's groups with their raw sums and the number of usage rows in each.

    Everything built from usage at day grain or coarser can start here rather
    than from the usage records: the daily fact drops the row count, and line
    validation rolls it up to (partner, service, day). Publishing both then
    reads the largest table once.
    """
    return cdr.groupBy(*USAGE_DAILY_KEYS).agg(*usage_daily_sums(), F.count(F.lit(1)).alias("usage_rows"))


def fact_usage_daily_from_grain(grain: DataFrame) -> DataFrame:
    """The daily usage fact from ``usage_daily_grain``: the same rows as ``fact_usage_daily``."""
    return conform(shape_usage_daily(grain.drop("usage_rows")), FACT_USAGE_DAILY)


def dim_time(
    spark: SparkSession,
    as_of: str = "2024-12-31",
    start: str = "2023-01-01",
) -> DataFrame:
    """One row per day from ``start`` to ``as_of``. Weeks are ISO weeks."""
    days = max(0, (dt.date.fromisoformat(as_of) - dt.date.fromisoformat(start)).days + 1)
    date = F.date_add(lit_date(start), F.col("id").cast(T.IntegerType()))
    return (
        spark.range(days)
        .select(date.alias("date_id"))
        .select(
            "date_id",
            F.year("date_id").alias("year"),
            F.quarter("date_id").alias("quarter"),
            F.month("date_id").alias("month"),
            F.weekofyear("date_id").alias("week"),
            F.dayofmonth("date_id").alias("day_of_month"),
        )
    )


# Reference SQL (DuckDB) for the marts above, over the raw tables as views.
DIM_PARTNER_SQL = """
SELECT partner_id, partner_code, partner_name, partner_type, country_iso2,
       credit_limit_amt, payment_terms_days, active_flag
FROM partners
"""

FACT_INVOICE_AR_SQL = """
SELECT invoice_id, invoice_number, partner_id, billing_period_start, billing_period_end,
       issue_date, due_date, invoice_currency, invoice_amount, tax_amount, status,
       payment_terms_days, created_at, updated_at
FROM invoices
"""

FACT_PAYMENT_AR_SQL = """
SELECT payment_id, partner_id, invoice_id, payment_date, payment_amount, payment_currency,
       fx_rate_to_usd AS fx_rate_to_reporting,
       CAST(ROUND(CAST(payment_amount AS DECIMAL(38,6)) * COALESCE(fx_rate_to_usd, 1), 6) AS DECIMAL(18,6))
           AS amount_reporting_ccy,
       payment_method, reference
FROM payments
"""

FACT_USAGE_DAILY_SQL = """
SELECT cdr_date AS usage_date, partner_id, service_type, traffic_direction AS traffic_dir,
       destination_country AS destination,
       CAST(SUM(total_events) AS BIGINT) AS total_events,
       CAST(SUM(total_units) AS DECIMAL(20,6)) AS total_units,
       CAST(SUM(rated_amount) AS DECIMAL(18,6)) AS rated_revenue,
       currency
FROM cdr_aggregates
GROUP BY cdr_date, partner_id, service_type, traffic_direction, destination_country, currency
"""

DIM_TIME_SQL = """
SELECT d AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(day(d) AS INTEGER) AS day_of_month
FROM (SELECT CAST(DATE '2023-01-01' + INTERVAL (i) DAY AS DATE) AS d FROM range(1100) t(i))
WHERE d <= DATE '2024-12-31'
"""
