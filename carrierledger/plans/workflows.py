"""Workflows that persist tables: publishing marts, the invoice-accuracy run, snapshot refresh,
feed de-duplication, the data-quality audit and the incremental daily usage fact.

Each writes its tables with Spark and returns what it stored, read back from
the files, so the result does not depend on the lineage that produced it and
survives the loss of executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.operators import integrity, marts, quality, receivables
from carrierledger.plans import versions
from carrierledger.plans.storage import new_run_folder, read_table, write_and_read, write_table
from carrierledger.sources.schemas import FACT_USAGE_DAILY, MART_SCHEMAS, RAW_SCHEMAS
from carrierledger.sources.tables import RawTables

MART_ORDER = [
    "dim_partner",
    "dim_time",
    "fact_invoice_ar",
    "fact_invoice_ar_line",
    "fact_usage_daily",
    "fact_payment_ar",
    "fact_ar_position_daily",
]


#: Columns without which a row is not published, and references that must lead to a published row: column -> (mart, its key).
MART_REQUIRED = {
    "fact_invoice_ar": ["invoice_number", "issue_date", "due_date", "invoice_amount"],
    "fact_usage_daily": ["usage_date", "partner_id", "service_type", "traffic_dir"],
}
_PARTNER, _INVOICE = ("dim_partner", "partner_id"), ("fact_invoice_ar", "invoice_id")
MART_REFERENCES = {
    "fact_invoice_ar": {"partner_id": _PARTNER},
    "fact_invoice_ar_line": {"invoice_id": _INVOICE},
    "fact_usage_daily": {"partner_id": _PARTNER, "usage_date": ("dim_time", "date_id")},
    "fact_payment_ar": {"partner_id": _PARTNER, "invoice_id": _INVOICE},
}


def run_concurrently(steps: list[Callable[[], object]]) -> list[object]:
    """Run independent steps that each submit Spark jobs from their own driver thread.

    Spark schedules jobs from several threads side by side; the first error is
    raised after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]


def publish_marts(spark: SparkSession, raw: RawTables, target: str, as_of: str) -> DataFrame:
    """Build the seven marts for ``as_of`` and replace those published under ``target``, all at once.

    ``target`` is the namespace folder; it is created when absent. The marts
    become visible together when the last is complete (see ``versions``), so a
    reader never sees a mix, and a run that is stopped leaves the earlier marts
    in place. Returns (mart, row_count) counted from the stored marts as read back.
    """
    folder = versions.new_version(target)
    stored: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        schema = MART_SCHEMAS[name]
        conformed = marts.conform(df, schema)
        path = f"{folder}/{name}"
        if partition is None:
            write_table(conformed, path)
        else:
            # The snapshot is partitioned by day, so one day can be replaced; rebalancing
            # lets adaptive execution even out file sizes however skewed the days are.
            write_table(conformed.hint("rebalance", partition), path, partition_by=[partition])
        stored[name] = read_table(spark, path).select(*schema.fieldNames())
        return stored[name]

    # Every mart is a function of the raw tables alone, so the marts are written together: each
    # write is its own Spark job, and submitting them at once keeps the cluster busy while the
    # small marts finish. The run fails as a whole if any write fails.
    #
    # The two marts built from usage both start from one daily pre-aggregate of the usage
    # records, written once as a table in a fresh folder of the shared folder and read back,
    # so the largest table is read once rather than once per mart, and the usage marts restart
    # from stored files if executors are lost.
    def publish_usage_marts() -> None:
        grain_path = f"{new_run_folder(spark, 'publish_marts')}/usage_daily_grain"
        grain = write_and_read(spark, marts.usage_daily_grain(raw.cdr_aggregates), grain_path)
        run_concurrently(
            [
                lambda: publish(
                    "fact_invoice_ar_line",
                    integrity.fact_invoice_ar_line(
                        raw.invoice_lines,
                        raw.invoices,
                        None,
                        usage=integrity.usage_by_partner_service_day_from_grain(grain),
                    ),
                ),
                lambda: publish(
                    "fact_usage_daily",
                    # In date order, so readers prune by the dates in each file's footer.
                    marts.fact_usage_daily_from_grain(grain).repartitionByRange("usage_date", "partner_id"),
                ),
            ]
        )

    run_concurrently(
        [
            publish_usage_marts,
            lambda: publish("dim_partner", marts.dim_partner(raw.partners)),
            lambda: publish("dim_time", marts.dim_time(spark, as_of)),
            lambda: publish("fact_invoice_ar", marts.fact_invoice_ar(raw.invoices)),
            lambda: publish("fact_payment_ar", marts.fact_payment_ar(raw.payments)),
            lambda: publish(
                "fact_ar_position_daily",
                receivables.fact_ar_position_daily(raw.invoices, raw.payments, raw.partners, as_of),
                "date_id",
            ),
        ]
    )
    versions.commit(spark, folder)
    counts = [
        stored[name].agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count")).select(
            F.lit(name).alias("mart"), "row_count"
        )
        for name in MART_ORDER
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def publish_valid_marts(spark: SparkSession, raw: RawTables, target: str, as_of: str) -> DataFrame:
    """Publish the seven marts for ``as_of`` with only the rows that keep their required columns and references.

    A row lacking a required value, or naming a partner, invoice or day that is
    not published, is kept aside with its reasons (see ``rejected_rows``); so a
    rejected invoice takes its lines and payments with it. The receivables
    snapshot is computed from published rows. Like ``publish_marts``, all marts
    become visible together. Returns (mart, published_rows, rejected_rows).
    """
    folder = versions.new_version(target)
    read = lambda name: _stored_mart(spark, folder, name)

    def publish(name: str, candidates: DataFrame, order: str | None = None) -> None:
        parents = {column: read(parent).select(key) for column, (parent, key) in MART_REFERENCES.get(name, {}).items()}
        checked = quality.with_reject_reasons(marts.conform(candidates, MART_SCHEMAS[name]), MART_REQUIRED.get(name, []), parents)
        if order:
            checked = checked.repartitionByRange(order)
        write_table(checked.withColumn("rejected", F.size("reasons") > 0), f"{folder}/{name}", partition_by=["rejected"])

    # Parents go before the marts that refer to them; usage is read once, as in ``publish_marts``.
    usage_path = f"{new_run_folder(spark, 'publish_valid_marts')}/usage_daily_grain"
    run_concurrently(
        [
            lambda: write_table(marts.usage_daily_grain(raw.cdr_aggregates), usage_path),
            lambda: publish("dim_partner", marts.dim_partner(raw.partners)),
            lambda: publish("dim_time", marts.dim_time(spark, as_of)),
        ]
    )
    publish("fact_invoice_ar", marts.fact_invoice_ar(raw.invoices))
    grain = read_table(spark, usage_path)
    usage = integrity.usage_by_partner_service_day_from_grain(grain)
    run_concurrently(
        [
            lambda: publish("fact_invoice_ar_line", integrity.fact_invoice_ar_line(raw.invoice_lines, raw.invoices, None, usage=usage)),
            lambda: publish("fact_usage_daily", marts.fact_usage_daily_from_grain(grain), order="usage_date"),
            lambda: publish("fact_payment_ar", marts.fact_payment_ar(raw.payments)),
        ]
    )
    position = receivables.fact_ar_position_daily(read("fact_invoice_ar"), read("fact_payment_ar"), read("dim_partner"), as_of)
    conformed = marts.conform(position, MART_SCHEMAS["fact_ar_position_daily"])
    write_table(conformed.hint("rebalance", "date_id"), f"{folder}/fact_ar_position_daily", partition_by=["date_id"])
    versions.commit(spark, folder)
    counts = [
        _stored_mart(spark, folder, name, None).agg(
            F.lit(name).alias("mart"), F.count_if(~F.col("rejected")).alias("published_rows"), F.count_if("rejected").alias("rejected_rows")
        )
        for name in MART_ORDER
    ]
    return reduce(DataFrame.unionByName, counts)


def _stored_mart(spark: SparkSession, folder: str, name: str, rejected: bool | None = False) -> DataFrame:
    """The published rows of a mart with its declared columns, or its rejected or all rows with their reasons.

    Marts published without checks have no rejected rows.
    """
    schema = MART_SCHEMAS[name]
    extra = "reasons array<string>, rejected boolean"
    table = read_table(spark, f"{folder}/{name}", T.StructType(schema.fields + T.StructType.fromDDL(extra).fields))
    is_rejected = F.coalesce(F.col("rejected"), F.lit(False))
    if rejected is None:
        return table.withColumn("rejected", is_rejected)
    return table.filter(is_rejected == rejected).select(*schema.fieldNames(), *(["reasons"] if rejected else []))


def _current(spark: SparkSession, target: str) -> str:
    published = versions.committed(spark, target)
    if not published:
        raise FileNotFoundError(f"no marts are published under {target}")
    return published[-1]


def stored_marts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The marts last published under ``target``, read back with their declared columns.

    The metric layer can take these in place of marts computed from the raw
    tables: a question then reads the stored marts, a few rows per partner and
    day, instead of aggregating the usage records again. Filters on the
    usage date or the snapshot day skip files. All seven come from one run.
    """
    folder = _current(spark, target)
    return {name: _stored_mart(spark, folder, name) for name in MART_ORDER}


def rejected_rows(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Per mart, the rows that the last run of ``publish_valid_marts`` kept aside, each with its ``reasons``."""
    folder = _current(spark, target)
    return {name: _stored_mart(spark, folder, name, True) for name in MART_ORDER}


def mart_key_checks(spark: SparkSession, target: str) -> DataFrame:
    """Check the keys of the marts published under ``target``, as they are stored: one violation count per check."""
    return quality.check_mart_keys(stored_marts(spark, target))


def revenue_integrity_check(
    spark: SparkSession, raw: RawTables, target: str, as_of: str, months: int = 1
) -> DataFrame:
    """Validate every invoice line, store the validated lines, and report recent disagreeing invoices.

    The report is computed from the stored line table, so a repeated run gives
    the same table and rows.
    """
    validated = integrity.fact_invoice_ar_line(raw.invoice_lines, raw.invoices, raw.cdr_aggregates)
    stored = write_and_read(spark, validated, f"{target}/fact_invoice_ar_line", mode="overwrite")
    return integrity.discrepancy_report(raw.invoices, stored, raw.partners, as_of, months)


def refresh_line_table(
    spark: SparkSession, stored_path: str, new_path: str, raw: RawTables
) -> DataFrame:
    """Refresh the stored line validations from current usage into a new table version.

    The refreshed table goes to ``new_path``, never to the folder being read,
    and becomes the current version; unmatched lines keep their stored values.
    """
    stored = read_table(spark, stored_path)
    refreshed = integrity.revalidate_lines(stored, raw.invoice_lines, raw.invoices, raw.cdr_aggregates)
    return write_and_read(spark, refreshed, new_path)


def refresh_position_day(
    spark: SparkSession, snapshot_path: str, invoices: DataFrame, payments: DataFrame, partners: DataFrame, as_of: str
) -> DataFrame:
    """Recompute one day of the daily position and replace just that day in the stored snapshot.

    The snapshot is partitioned by ``date_id``; only the as-of partition is
    replaced, also by an empty one if nothing is open that day. The other days'
    files stay untouched, and a rerun for the same day gives the same table. The day is computed
    from invoices and payments, never from the snapshot itself.
    """
    day = receivables.ar_position_on(invoices, payments, partners, as_of)
    write_table(day.drop("date_id"), f"{snapshot_path}/date_id={as_of}", mode="overwrite")
    schema = MART_SCHEMAS["fact_ar_position_daily"]
    stored = read_table(spark, snapshot_path)
    return stored.filter(F.col("date_id") == F.lit(as_of).cast(T.DateType())).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def dedupe_usage_feed(spark: SparkSession, cdr: DataFrame, target: str) -> DataFrame:
    """Write the de-duplicated usage table and, aside, the extra copies per record_id.

    Returns the de-duplicated table as stored.
    """
    copies = write_and_read(spark, quality.repeated_copies(cdr), f"{target}/quarantine_repeated_copies")
    deduped = write_and_read(spark, quality.dedupe_records(cdr, copies), f"{target}/cdr_deduplicated")
    return deduped.select(*[f.name for f in RAW_SCHEMAS["cdr_aggregates"].fields])


def split_double_loads(spark: SparkSession, payments: DataFrame, target: str) -> DataFrame:
    """Write payments loaded twice to a quarantine table and all others to the cleaned table.

    Returns the quarantined payments as stored.
    """
    doubles = write_and_read(spark, quality.double_loaded_payments(payments), f"{target}/quarantine_double_loads")
    write_table(payments.join(doubles.select("payment_id"), "payment_id", "left_anti"), f"{target}/payments")
    return doubles


def run_quality_audit(spark: SparkSession, raw: RawTables, target: str) -> DataFrame:
    """Run every check over the whole raw input, write the audit and the offending rows.

    Offending rows go to one quarantine table per raw table, tagged with the
    failed check. Repeated ids are stored first, so that marking their rows
    takes no shuffle of whole rows while they are few. The audit counts are
    then taken from the stored quarantine tables, which hold only offending
    rows. Returns the audit table as stored.
    """
    tables = {name: getattr(raw, name) for name in RAW_SCHEMAS}
    ids = quality.repeated_ids(tables)
    stored_ids = run_concurrently(
        [(lambda name=name, rows=rows: write_and_read(spark, rows, f"{target}/repeated_ids/{name}")) for name, rows in ids.items()]
    )
    quarantine = quality.quarantine_rows(tables, dict(zip(ids, stored_ids)))
    run_concurrently(
        [
            (lambda name=name, rows=rows: write_table(rows, f"{target}/quarantine/{name}"))
            for name, rows in quarantine.items()
        ]
    )
    stored = {name: read_table(spark, f"{target}/quarantine/{name}") for name in quarantine}
    write_table(quality.audit_from_quarantine(stored), f"{target}/audit")
    return read_table(spark, f"{target}/audit")


# Incremental daily usage fact.
USAGE_FACT_KEYS = ["usage_date", "partner_id", "service_type", "traffic_dir", "destination", "currency"]
_MONTH = "usage_month"
_STORED_FACT = T.StructType(FACT_USAGE_DAILY.fields + [T.StructField(_MONTH, T.DateType(), True)])
_STORED_BATCH = T.StructType(_STORED_FACT.fields + [T.StructField("arrived_on", T.DateType(), True)])


def _is_one_of(column: str, days: list[dt.date | None]) -> Column:
    """Whether the column holds one of ``days``, NULL among them."""
    found = F.coalesce(F.col(column).isin([d for d in days if d is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in days else found


def merge_usage_days(spark: SparkSession, arrivals: DataFrame, store: str) -> None:
    """Merge usage that arrived on some days into the daily fact kept under ``store``.

    ``arrivals`` holds every usage row of those arrival days that has come in
    so far. The sums of each arrival day and usage month are a partition of
    their own, which this replaces; then the usage months that these days touch
    are added up again from the arrival days that touch them. Both writes give the same files
    when repeated, so a merge that stopped anywhere is simply run again, a day
    merged before its last rows came in is merged again, and nothing counts
    twice. Other months keep their files.
    """
    by_day = arrivals.withColumn("arrived_on", F.to_date("created_at")).groupBy("arrived_on", *marts.USAGE_DAILY_KEYS)
    sums = by_day.agg(*marts.usage_daily_sums())
    batches = sums.select("*", F.trunc("cdr_date", "month").alias(_MONTH)).select(
        F.col("cdr_date").alias("usage_date"),
        "partner_id",
        "service_type",
        F.col("traffic_direction").alias("traffic_dir"),
        F.col("destination_country").alias("destination"),
        "total_events",
        "total_units",
        "rated_revenue",
        "currency",
        _MONTH,
        "arrived_on",
    )
    write_table(
        marts.conform(batches, _STORED_BATCH).hint("rebalance", _MONTH, "arrived_on"),
        f"{store}/arrivals",
        mode="overwrite",
        partition_by=[_MONTH, "arrived_on"],
        only_partitions=True,
    )
    # The folders say which months the merged days touch, and only the days that touch those months are read again.
    stored = read_table(spark, f"{store}/arrivals", _STORED_BATCH)
    merged_days = [r[0] for r in arrivals.select(F.to_date("created_at")).distinct().collect()]
    months = [r[0] for r in stored.filter(_is_one_of("arrived_on", merged_days)).select(_MONTH).distinct().collect()]
    touched = _is_one_of(_MONTH, months)
    fact = stored.filter(touched).groupBy(*USAGE_FACT_KEYS, _MONTH).agg(
        *[F.sum(c).alias(c) for c in ("total_events", "total_units", "rated_revenue")]
    )
    write_table(
        marts.conform(fact, _STORED_FACT).hint("rebalance", _MONTH),
        f"{store}/fact",
        mode="overwrite",
        partition_by=[_MONTH],
        only_partitions=True,
    )


def upsert_usage(spark: SparkSession, feed: DataFrame, store: str, days_per_merge: int = 200) -> DataFrame:
    """Merge the arrival days of ``feed`` into the stored daily fact, oldest first, and return the fact.

    Give it the raw usage table, or all rows of the days that are new or have
    grown. A backlog is merged in steps of ``days_per_merge`` arrival days. Rows
    without an arrival time are merged together, as if they had a day of their own.
    """
    arrived_on = F.to_date("created_at")
    days = [r[0] for r in feed.select(arrived_on.alias("day")).distinct().orderBy("day").collect()]
    if None in days:
        merge_usage_days(spark, feed.filter(F.col("created_at").isNull()), store)
        days.remove(None)
    for at in range(0, len(days), days_per_merge):
        step = days[at : at + days_per_merge]
        start, end = (dt.datetime.combine(d, dt.time()) for d in (step[0], step[-1] + dt.timedelta(days=1)))
        created = F.col("created_at")
        merge_usage_days(spark, feed.filter((created >= F.lit(start).cast("timestamp_ntz")) & (created < F.lit(end).cast("timestamp_ntz"))), store)
    return stored_usage_fact(spark, store)


def stored_usage_fact(spark: SparkSession, store: str) -> DataFrame:
    """The daily usage fact that ``upsert_usage`` keeps under ``store``."""
    return read_table(spark, f"{store}/fact", _STORED_FACT).select(*FACT_USAGE_DAILY.fieldNames())


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql}) t"


# Reference SQL (DuckDB): the row count of each published mart for the default as-of date.
PUBLISH_MARTS_SQL = " UNION ALL ".join(
    [
        _count_sql("dim_partner", marts.DIM_PARTNER_SQL),
        _count_sql("dim_time", marts.DIM_TIME_SQL),
        _count_sql("fact_invoice_ar", marts.FACT_INVOICE_AR_SQL),
        _count_sql("fact_invoice_ar_line", integrity.FACT_INVOICE_AR_LINE_SQL),
        _count_sql("fact_usage_daily", marts.FACT_USAGE_DAILY_SQL),
        _count_sql("fact_payment_ar", marts.FACT_PAYMENT_AR_SQL),
        _count_sql("fact_ar_position_daily", receivables.FACT_AR_POSITION_DAILY_SQL),
    ]
)

_CHECKED_MARTS_SQL = f"""
checked_invoices AS (
    SELECT *, invoice_number IS NULL OR issue_date IS NULL OR due_date IS NULL OR invoice_amount IS NULL
           OR COALESCE(partner_id NOT IN (SELECT partner_id FROM partners), FALSE) AS rejected
    FROM ({marts.FACT_INVOICE_AR_SQL})
),
valid_invoices AS (SELECT invoice_id FROM checked_invoices WHERE NOT rejected),
checked_payments AS (
    SELECT *, COALESCE(partner_id NOT IN (SELECT partner_id FROM partners), FALSE)
           OR COALESCE(invoice_id NOT IN (SELECT invoice_id FROM valid_invoices), FALSE) AS rejected
    FROM ({marts.FACT_PAYMENT_AR_SQL})
),
checked_lines AS (
    SELECT COALESCE(invoice_id NOT IN (SELECT invoice_id FROM valid_invoices), FALSE) AS rejected
    FROM ({integrity.FACT_INVOICE_AR_LINE_SQL})
),
checked_usage AS (
    SELECT usage_date IS NULL OR partner_id IS NULL OR service_type IS NULL OR traffic_dir IS NULL
           OR partner_id NOT IN (SELECT partner_id FROM partners)
           OR usage_date NOT IN (SELECT date_id FROM ({marts.DIM_TIME_SQL})) AS rejected
    FROM ({marts.FACT_USAGE_DAILY_SQL})
)
"""
_POSITION_ROWS_SQL = f"""
WITH valid_payments AS (SELECT payment_id FROM checked_payments WHERE NOT rejected),
invoices AS (SELECT * FROM main.invoices WHERE invoice_id IN (SELECT invoice_id FROM valid_invoices)),
payments AS (SELECT * FROM main.payments WHERE payment_id IN (SELECT payment_id FROM valid_payments))
SELECT FALSE AS rejected FROM ({receivables.FACT_AR_POSITION_DAILY_SQL})
"""


def _checked_sql(name: str, rows: str) -> str:
    return f"SELECT '{name}' AS mart, COUNT(*) FILTER (NOT rejected) AS published_rows, COUNT(*) FILTER (rejected) AS rejected_rows FROM ({rows}) t"


# Reference SQL (DuckDB): published and rejected rows of each mart for the default as-of date.
PUBLISH_VALID_MARTS_SQL = f"WITH {_CHECKED_MARTS_SQL}" + " UNION ALL ".join(
    [
        _checked_sql("dim_partner", f"SELECT FALSE AS rejected FROM ({marts.DIM_PARTNER_SQL})"),
        _checked_sql("dim_time", f"SELECT FALSE AS rejected FROM ({marts.DIM_TIME_SQL})"),
        _checked_sql("fact_invoice_ar", "SELECT rejected FROM checked_invoices"),
        _checked_sql("fact_invoice_ar_line", "SELECT rejected FROM checked_lines"),
        _checked_sql("fact_usage_daily", "SELECT rejected FROM checked_usage"),
        _checked_sql("fact_payment_ar", "SELECT rejected FROM checked_payments"),
        _checked_sql("fact_ar_position_daily", _POSITION_ROWS_SQL),
    ]
)
