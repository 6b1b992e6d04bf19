"""Staging: publish each raw feed unchanged as a typed table, and append new arrivals.

Staging passes every row and column through: repeated rows stay, nothing is
trimmed, re-cased or filtered, NULLs stay NULL. The read fails on a missing
column or a column of another type rather than changing or dropping values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierledger.sources.schemas import RAW_SCHEMAS
from carrierledger.sources.tables import check_schema, read_raw


def stage_table(spark: SparkSession, data_dir: str, name: str, target: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema, write it to ``target`` and return it as stored."""
    typed = read_raw(spark, data_dir, name)
    typed.write.mode("overwrite").parquet(target)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(target)


def cast_to_declared(df: DataFrame, name: str) -> DataFrame:
    """Check a batch carries the declared columns and types of raw table ``name`` and order them so."""
    schema = RAW_SCHEMAS[name]
    check_schema(df.schema, schema, name)
    return df.select(*[f.name for f in schema.fields])


def append_raw(spark: SparkSession, batch: DataFrame, name: str, stored_path: str) -> DataFrame:
    """Append a batch of raw rows to the stored typed table and return the table after the append.

    Append only adds files: rows already stored are never rewritten, and
    repeated rows are kept as delivered.
    """
    cast_to_declared(batch, name).write.mode("append").parquet(stored_path)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(stored_path)


# Reference SQL (DuckDB): staging returns each raw table unchanged.
STAGE_PARTNERS_SQL = "SELECT * FROM partners"
STAGE_CDR_AGGREGATES_SQL = "SELECT * FROM cdr_aggregates"
STAGE_INVOICES_SQL = "SELECT * FROM invoices"
STAGE_INVOICE_LINES_SQL = "SELECT * FROM invoice_lines"
STAGE_PAYMENTS_SQL = "SELECT * FROM payments"
STAGE_DISPUTES_SQL = "SELECT * FROM disputes"
STAGE_RATE_CARDS_SQL = "SELECT * FROM rate_cards"
STAGE_FX_RATES_SQL = "SELECT * FROM fx_rates"
