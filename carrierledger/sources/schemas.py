"""Declared schemas of the eight raw billing tables and of the published marts.

Money is ``decimal(18,6)``, usage units ``decimal(20,6)``, unit and exchange
rates ``decimal(18,8)``, credit limits ``decimal(18,4)`` and audit times are
timestamps without a time zone. Every column is nullable: the raw feeds carry
no constraints, and the data-quality checks report what is missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
UNITS = T.DecimalType(20, 6)
RATE = T.DecimalType(18, 8)
LIMIT = T.DecimalType(18, 4)
# Sums of money as Spark widens them: ten more digits of precision.
MONEY_SUM = T.DecimalType(28, 6)
UNITS_SUM = T.DecimalType(30, 6)
TS = T.TimestampNTZType()


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from 'name type, name type, ...'."""
    types = {
        "long": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "date": T.DateType(),
        "bool": T.BooleanType(),
        "ts": TS,
        "money": MONEY,
        "units": UNITS,
        "rate": RATE,
        "limit": LIMIT,
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, types[kind], True))
    return T.StructType(fields)


PARTNERS = _struct(
    "partner_id long, partner_code string, partner_name string, partner_type string, "
    "country_iso2 string, credit_limit_amt limit, payment_terms_days int, risk_rating string, "
    "historical_dso_days int, active_flag bool, netting_agreement_flag bool, created_at ts"
)

CDR_AGGREGATES = _struct(
    "record_id long, cdr_date date, partner_id long, service_type string, "
    "traffic_direction string, destination_country string, destination_prefix string, "
    "total_events long, total_units units, rated_amount money, currency string, "
    "rating_version string, cdr_source string, cdr_age_hours int, "
    "reconciliation_status string, created_at ts"
)

INVOICES = _struct(
    "invoice_id long, invoice_number string, partner_id long, billing_period_start date, "
    "billing_period_end date, issue_date date, due_date date, invoice_currency string, "
    "invoice_amount money, tax_amount money, status string, payment_terms_days int, "
    "created_at ts, updated_at ts"
)

INVOICE_LINES = _struct(
    "invoice_line_id long, invoice_id long, service_type string, charge_category string, "
    "rating_basis string, usage_start_date date, usage_end_date date, billed_units units, "
    "billed_amount money, billed_currency string, rate_applied rate, rate_plan_version string, "
    "created_at ts"
)

PAYMENTS = _struct(
    "payment_id long, partner_id long, invoice_id long, payment_date date, "
    "payment_amount money, payment_currency string, fx_rate_to_usd rate, "
    "payment_method string, reference string, is_partial bool, "
    "netting_offset_amount money, created_at ts"
)

DISPUTES = _struct(
    "dispute_id long, partner_id long, invoice_id long, dispute_date date, "
    "disputed_amount money, dispute_reason string, dispute_status string, "
    "resolution_date date, resolution_amount money, created_at ts"
)

RATE_CARDS = _struct(
    "rate_card_id long, partner_id long, service_type string, destination_country string, "
    "destination_prefix string, rate_per_unit rate, currency string, effective_from date, "
    "effective_to date, rate_version string, commitment_tier string, peak_rate rate, "
    "offpeak_rate rate, created_at ts"
)

FX_RATES = _struct(
    "rate_date date, from_currency string, to_currency string, exchange_rate rate, created_at ts"
)

# Raw table name -> declared schema, in lineage order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "partners": PARTNERS,
    "cdr_aggregates": CDR_AGGREGATES,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "payments": PAYMENTS,
    "disputes": DISPUTES,
    "rate_cards": RATE_CARDS,
    "fx_rates": FX_RATES,
}

# Mart schemas, as published.
DIM_PARTNER = _struct(
    "partner_id long, partner_code string, partner_name string, partner_type string, "
    "country_iso2 string, credit_limit_amt limit, payment_terms_days int, active_flag bool"
)

DIM_TIME = _struct("date_id date, year int, quarter int, month int, week int, day_of_month int")

FACT_INVOICE_AR = INVOICES

FACT_INVOICE_AR_LINE = _struct(
    "invoice_line_id long, invoice_id long, service_type string, charge_category string, "
    "rating_basis string, usage_start_date date, usage_end_date date, billed_units units, "
    "billed_amount money, billed_currency string, rate_applied rate, recomputed_amount money, "
    "validation_status string, validation_delta money"
)

FACT_USAGE_DAILY = _struct(
    "usage_date date, partner_id long, service_type string, traffic_dir string, "
    "destination string, total_events long, total_units units, rated_revenue money, "
    "currency string"
)

FACT_PAYMENT_AR = _struct(
    "payment_id long, partner_id long, invoice_id long, payment_date date, "
    "payment_amount money, payment_currency string, fx_rate_to_reporting rate, "
    "amount_reporting_ccy money, payment_method string, reference string"
)

FACT_AR_POSITION_DAILY = _struct(
    "date_id date, partner_id long, total_open_ar money, current_bucket money, "
    "bucket_1_30_days money, bucket_31_60_days money, bucket_61_90_days money, "
    "bucket_90_plus_days money, credit_limit_amt limit"
)

MART_SCHEMAS: dict[str, T.StructType] = {
    "dim_partner": DIM_PARTNER,
    "dim_time": DIM_TIME,
    "fact_invoice_ar": FACT_INVOICE_AR,
    "fact_invoice_ar_line": FACT_INVOICE_AR_LINE,
    "fact_usage_daily": FACT_USAGE_DAILY,
    "fact_payment_ar": FACT_PAYMENT_AR,
    "fact_ar_position_daily": FACT_AR_POSITION_DAILY,
}
