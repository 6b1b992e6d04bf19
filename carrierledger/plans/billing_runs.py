"""Billing runs that can be repeated: what one run billed or corrected, the next leaves alone.

Each run stores the usage records or differences it settles beside its
documents, and all of it becomes visible in one step. The stored records of
committed runs are the ledger of the next run. A run that was stopped left
nothing there, so starting it again neither skips nor repeats anything.
Runs over one store must follow each other, not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.operators import billing
from carrierledger.plans import versions
from carrierledger.plans.storage import write_and_read, write_table
from carrierledger.sources.tables import RawReader, RawTables

_CORRECTED = "invoice_line_id long, correction decimal(28,6)"
INVOICE = ["partner_id", "billing_period_start", "billing_period_end", "issue_date", "due_date", "invoice_currency", "invoice_amount"]
NOTE = ["invoice_id", "partner_id", "note_type", "billed_currency", "note_amount"]


def catch_up_billing(spark: SparkSession, raw: RawTables | RawReader, store: str, as_of: str) -> DataFrame:
    """Draft invoices for finished months' usage that nobody billed, and return their lines.

    Under ``store`` each run keeps its draft headers (``invoices``) and lines
    (``invoice_lines``), the usage records they bill (``records``), and usage that
    lacks a value needed for billing (``set_aside``).
    """
    ledger = versions.from_all(spark, versions.committed(spark, store), "records", billing.RECORD_SCHEMA)
    folder = versions.new_version(store)
    unbilled = billing.unbilled_records(raw.cdr_aggregates, raw.invoice_lines, raw.invoices, as_of)
    records = write_and_read(spark, unbilled.join(ledger.select("record_id"), "record_id", "left_anti"), f"{folder}/records")
    lines = write_and_read(spark, billing.catch_up_lines(records, raw.partners, as_of), f"{folder}/invoice_lines")
    write_table(lines.select(*INVOICE).distinct(), f"{folder}/invoices")
    write_table(billing.incomplete_usage(raw.cdr_aggregates, as_of), f"{folder}/set_aside")
    versions.commit(spark, folder)
    return lines


def billing_corrections(spark: SparkSession, raw: RawTables | RawReader, store: str, as_of: str) -> DataFrame:
    """Write credit and debit notes for issued lines that differ from rated usage, and return the note lines.

    Under ``store`` each run keeps its ``notes``, the ``note_lines`` with the
    difference each settles, and the lines that could not be checked (``set_aside``).
    """
    earlier = versions.from_all(spark, versions.committed(spark, store), "note_lines", _CORRECTED)
    folder = versions.new_version(store)
    corrections = billing.line_corrections(raw.invoice_lines, raw.invoices, raw.cdr_aggregates, earlier, as_of)
    lines = write_and_read(spark, corrections, f"{folder}/note_lines")
    write_table(lines.select(*NOTE).distinct(), f"{folder}/notes")
    unchecked = billing.checkable_lines(raw.invoice_lines, raw.invoices, as_of).filter(~F.col("checkable"))
    write_table(unchecked.drop("checkable"), f"{folder}/set_aside")
    versions.commit(spark, folder)
    return lines
