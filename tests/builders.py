"""Build small typed raw tables from a few hand-written rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carrierledger.sources.schemas import RAW_SCHEMAS


def D(value) -> Decimal:
    return Decimal(str(value))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return D(value)
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return day(value)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table with its declared schema; columns not given are NULL."""
    schema = RAW_SCHEMAS[table]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def invoice(invoice_id, partner_id=1, amount=100, status="OPEN", issue="2024-01-05", due="2024-02-04", **extra):
    row = dict(
        invoice_id=invoice_id,
        invoice_number=f"INV-{invoice_id}",
        partner_id=partner_id,
        billing_period_start="2024-01-01",
        billing_period_end="2024-01-31",
        issue_date=issue,
        due_date=due,
        invoice_currency="USD",
        invoice_amount=amount,
        status=status,
        created_at="2024-01-05T00:00:00",
    )
    row.update(extra)
    return row


def payment(payment_id, invoice_id, amount, date="2024-01-20", partner_id=1, **extra):
    row = dict(
        payment_id=payment_id,
        partner_id=partner_id,
        invoice_id=invoice_id,
        payment_date=date,
        payment_amount=amount,
        payment_currency="USD",
        fx_rate_to_usd=1,
        payment_method="WIRE",
        created_at="2024-01-20T00:00:00",
    )
    row.update(extra)
    return row


def partner(partner_id, name=None, **extra):
    row = dict(
        partner_id=partner_id,
        partner_code=f"P{partner_id:06d}",
        partner_name=name or f"Partner {partner_id}",
        partner_type="CARRIER",
        credit_limit_amt=1000,
        payment_terms_days=30,
        risk_rating="A",
        active_flag=True,
        netting_agreement_flag=False,
        created_at="2023-01-01T00:00:00",
    )
    row.update(extra)
    return row


def usage(record_id, date, amount, partner_id=1, service="VOICE", currency="USD", **extra):
    row = dict(
        record_id=record_id,
        cdr_date=date,
        partner_id=partner_id,
        service_type=service,
        traffic_direction="OUTBOUND",
        destination_country="GB",
        destination_prefix="+44",
        total_events=1,
        total_units=1,
        rated_amount=amount,
        currency=currency,
        rating_version="V2024.1",
        cdr_source="SWITCH_A",
        cdr_age_hours=5,
        reconciliation_status="MATCHED",
        created_at=f"{date}T06:00:00" if isinstance(date, str) else None,
    )
    row.update(extra)
    return row


def line(line_id, invoice_id, billed, start="2024-01-01", end="2024-01-31", service="VOICE", **extra):
    row = dict(
        invoice_line_id=line_id,
        invoice_id=invoice_id,
        service_type=service,
        charge_category="USAGE",
        rating_basis="PEAK",
        usage_start_date=start,
        usage_end_date=end,
        billed_amount=billed,
        billed_currency="USD",
        created_at="2024-02-05T00:00:00",
    )
    row.update(extra)
    return row
