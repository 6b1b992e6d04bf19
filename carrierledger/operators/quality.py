"""Data-quality checks over raw tables and marts. Each returns its violations: empty means pass.

Every check pre-aggregates on the map side before shuffling (a key or value
with its count), so a value repeated across a third of a table costs one
partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.enums import ACCEPTED_VALUES, REFERENCES

INVOICE_REQUIRED = [
    "invoice_id",
    "invoice_number",
    "partner_id",
    "billing_period_start",
    "billing_period_end",
    "issue_date",
    "due_date",
    "invoice_currency",
    "invoice_amount",
]

USAGE_DAILY_DECLARED_KEY = ["usage_date", "partner_id", "service_type", "traffic_dir", "destination"]

# The declared key of each published mart, and the columns that refer to another mart's key.
MART_KEYS = {
    "dim_partner": ["partner_id"],
    "dim_time": ["date_id"],
    "fact_invoice_ar": ["invoice_id"],
    "fact_invoice_ar_line": ["invoice_line_id"],
    "fact_payment_ar": ["payment_id"],
    "fact_usage_daily": USAGE_DAILY_DECLARED_KEY,
    "fact_ar_position_daily": ["date_id", "partner_id"],
}
MART_REFERENCES = [
    ("fact_invoice_ar", "partner_id", "dim_partner"),
    ("fact_usage_daily", "partner_id", "dim_partner"),
    ("fact_payment_ar", "partner_id", "dim_partner"),
    ("fact_ar_position_daily", "partner_id", "dim_partner"),
    ("fact_invoice_ar_line", "invoice_id", "fact_invoice_ar"),
    ("fact_payment_ar", "invoice_id", "fact_invoice_ar"),
    ("fact_usage_daily", "usage_date", "dim_time"),
    ("fact_ar_position_daily", "date_id", "dim_time"),
]

# Each raw table's identifying column (its first column).
TABLE_IDS = {
    "partners": "partner_id",
    "cdr_aggregates": "record_id",
    "invoices": "invoice_id",
    "invoice_lines": "invoice_line_id",
    "payments": "payment_id",
    "disputes": "dispute_id",
    "rate_cards": "rate_card_id",
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values seen more than once, with their counts; rows with a NULL key column are not tested."""
    tested = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return (
        tested.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def check_not_null(df: DataFrame, key: str, required: list[str]) -> DataFrame:
    """One row per (row, required column that is NULL there), identified by ``key``."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return df.select(F.col(key), F.explode(missing).alias("column_name"))


def dangling_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL values of ``child.column`` absent from the parent, with how many child rows carry each."""
    values = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_column).alias("missing_value"))
    return values.join(parents, "missing_value", "left_anti")


def with_reject_reasons(df: DataFrame, required: list[str], parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``reasons``: its empty required columns, and references that lead nowhere.

    ``parents`` gives for each referring column a table of one column, the
    keys that exist. An empty reference is no fault by itself.
    """
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in required]
    for i, (column, keys) in enumerate(parents.items()):
        known = keys.toDF(column).distinct().withColumn(f"_known_{i}", F.lit(True))
        df = df.join(known, column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_known_{i}").isNull(), F.lit(f"{column} is unknown")))
    listed = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    return df.withColumn("reasons", listed).drop(*[f"_known_{i}" for i in range(len(parents))])


def check_references(tables: dict[str, DataFrame], relations=REFERENCES) -> DataFrame:
    """Dangling foreign keys over all documented relations."""
    frames = [
        dangling_references(tables[child], col, tables[parent], pcol).select(
            F.lit(child).alias("child_table"),
            F.lit(col).alias("child_column"),
            F.col("missing_value").cast(T.LongType()),
            F.col("row_count").cast(T.LongType()),
        )
        for child, col, parent, pcol in relations
    ]
    return _union_all(frames)


def check_mart_keys(marts: dict[str, DataFrame]) -> DataFrame:
    """check_name and violations: repeated keys, empty keys and references without a parent, over all marts.

    ``unique_<mart>`` counts key values that several rows hold, ``not_null_<mart>``
    rows with a NULL in their key, and ``ref_<mart>_<column>`` rows whose
    non-NULL value no row of the parent has. A clean check counts 0.
    """
    counts = []
    for name, keys in MART_KEYS.items():
        empty = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counts.append((f"unique_{name}", check_unique(marts[name], keys).agg(F.count(F.lit(1)).alias("violations"))))
        counts.append((f"not_null_{name}", marts[name].agg(F.count_if(empty).alias("violations"))))
    for name, column, parent in MART_REFERENCES:
        missing = dangling_references(marts[name], column, marts[parent], MART_KEYS[parent][0])
        counts.append((f"ref_{name}_{column}", missing.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("violations"))))
    return _union_all(
        [df.select(F.lit(check).alias("check_name"), F.col("violations").cast(T.LongType())) for check, df in counts]
    )


def double_loaded_payments(payments: DataFrame) -> DataFrame:
    """Payments that repeat a bank line under a new payment id, with the payment they repeat.

    A bank line is known by its partner, date, amount, currency and reference;
    without a reference two equal payments may both be real. The lowest
    payment id of a line is the original. Lines are matched by a group-by, so
    a partner with many payments is spread over all tasks.
    """
    line = ["partner_id", "payment_date", "payment_amount", "payment_currency", "reference"]
    originals = (
        payments.filter(F.col("reference").isNotNull())
        .groupBy(*line)
        .agg(F.min("payment_id").alias("original_payment_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    ours, first = payments.alias("ours"), originals.alias("first")
    same = reduce(lambda a, b: a & b, [F.col(f"ours.{c}").eqNullSafe(F.col(f"first.{c}")) for c in line])
    return ours.join(first, same & (F.col("ours.payment_id") > F.col("original_payment_id"))).select(
        "ours.payment_id", "original_payment_id", "ours.partner_id", "ours.invoice_id", *[f"ours.{c}" for c in line[1:]]
    )


def check_accepted_values(tables: dict[str, DataFrame], lists=ACCEPTED_VALUES) -> DataFrame:
    """Values outside each documented list, compared exactly; NULL is not a violation."""
    frames = [
        tables[table]
        .filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
        for table, column, values in lists
    ]
    return _union_all(frames)


def _table_checks(name: str, df: DataFrame) -> DataFrame:
    """Uniqueness, missing-id and accepted-value counts of one table in a single pass.

    Rows are first reduced to (id, per-column violation counts) with a count
    per id, so duplicates and violations are counted together.
    """
    id_col = TABLE_IDS[name]
    lists = [(c, v) for t, c, v in ACCEPTED_VALUES if t == name]
    flags = [
        F.sum(F.when(F.col(c).isNotNull() & ~F.col(c).isin(v), 1).otherwise(0)).alias(f"accepted_{name}_{c}")
        for c, v in lists
    ]
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_rows"), *flags)
    counts = [
        F.coalesce(
            F.sum(F.when(F.col(id_col).isNotNull() & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0)
        ).alias(f"unique_{name}"),
        F.coalesce(F.sum(F.when(F.col(id_col).isNull(), F.col("_rows"))), F.lit(0)).alias(f"not_null_{name}"),
    ] + [F.coalesce(F.sum(f"accepted_{name}_{c}"), F.lit(0)).alias(f"accepted_{name}_{c}") for c, _ in lists]
    summary = per_id.agg(*counts)
    names = summary.columns
    stacked = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return summary.selectExpr(f"stack({len(names)}, {stacked}) AS (check_name, violations)")


def raw_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One violation count per check over all raw tables, 0 when clean.

    Checks: unique_<table> (rows whose id repeats), not_null_<table> (rows
    with no id), ref_<child>_<column> (rows with a dangling foreign key) and
    accepted_<table>_<column> (rows with an undocumented code).
    """
    per_table = [_table_checks(name, tables[name]) for name in TABLE_IDS]
    refs = [
        dangling_references(tables[child], col, tables[parent], pcol)
        .agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast(T.LongType()).alias("violations"))
        .select(F.lit(f"ref_{child}_{col}").alias("check_name"), "violations")
        for child, col, parent, pcol in REFERENCES
    ]
    return _union_all(per_table + refs)


def repeated_ids(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per raw table, the ids that several of its rows carry."""
    return {name: check_unique(tables[name].select(id_col), [id_col]).select(id_col) for name, id_col in TABLE_IDS.items()}


def quarantine_rows(tables: dict[str, DataFrame], repeats: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Per raw table, its rows that fail any audit check, tagged with the check's name.

    A row failing several checks appears once per check. Each table is read
    once: the checks become flags on its rows (repeated ids and dangling
    references by left joins to one row per key), and each row is then
    repeated once per failed check.

    ``repeats`` may give the ``repeated_ids`` as stored tables. Spark then knows
    before it reads the rows how few they are, and need not shuffle whole rows.
    """
    repeats = repeats or repeated_ids(tables)
    out: dict[str, DataFrame] = {}
    for name, id_col in TABLE_IDS.items():
        df = tables[name]
        repeated = repeats[name].select(F.col(id_col).alias("_repeated_id"), F.lit(True).alias("_repeated"))
        flagged = df.join(repeated, df[id_col] == repeated["_repeated_id"], "left")
        checks = [
            (f"unique_{name}", F.coalesce(F.col("_repeated"), F.lit(False))),
            (f"not_null_{name}", F.col(id_col).isNull()),
        ]
        for table, column, values in ACCEPTED_VALUES:
            if table == name:
                checks.append((f"accepted_{name}_{column}", F.col(column).isNotNull() & ~F.col(column).isin(values)))
        for i, (child, column, parent, pcol) in enumerate(REFERENCES):
            if child == name:
                key, found = f"_parent_key_{i}", f"_parent_found_{i}"
                parents = (
                    tables[parent]
                    .filter(F.col(pcol).isNotNull())
                    .select(F.col(pcol).alias(key))
                    .distinct()
                    .withColumn(found, F.lit(True))
                )
                flagged = flagged.join(parents, flagged[column] == parents[key], "left")
                checks.append((f"ref_{child}_{column}", F.col(column).isNotNull() & F.col(found).isNull()))
        failed = F.array_compact(F.array(*[F.when(cond, F.lit(check)) for check, cond in checks]))
        out[name] = flagged.select(*[df[c] for c in df.columns], F.explode(failed).alias("check_name"))
    return out


def table_check_names(name: str) -> list[str]:
    """The audit checks run on one raw table, in audit order."""
    return (
        [f"unique_{name}", f"not_null_{name}"]
        + [f"accepted_{name}_{column}" for table, column, _ in ACCEPTED_VALUES if table == name]
        + [f"ref_{child}_{column}" for child, column, _, _ in REFERENCES if child == name]
    )


def audit_from_quarantine(quarantined: dict[str, DataFrame]) -> DataFrame:
    """The audit counts (one row per check, 0 when clean) from the tables of ``quarantine_rows``.

    Each check's violation count is the number of rows quarantined under it,
    so once the offending rows are stored the audit reads only them, not the
    raw tables again.
    """
    per_table = []
    for name in TABLE_IDS:
        names = table_check_names(name)
        summary = quarantined[name].agg(*[F.count_if(F.col("check_name") == c).alias(c) for c in names])
        stacked = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
        per_table.append(summary.selectExpr(f"stack({len(names)}, {stacked}) AS (check_name, violations)"))
    return _union_all(per_table)


def dedupe_records(cdr: DataFrame, copies: DataFrame) -> DataFrame:
    """One row per distinct record_id; repeated deliveries are identical rows, so ``distinct`` keeps one.

    ``copies`` is the stored result of ``repeated_copies``. Only the rows it
    names are aggregated as a whole; all others are unique and pass through, so
    no task holds all rows of its input in memory. A record delivered many
    times is reduced before the shuffle.
    """
    repeated = copies.select(F.col("record_id").alias("_repeated_id"))
    is_repeated = cdr["record_id"].eqNullSafe(repeated["_repeated_id"])
    return cdr.join(repeated, is_repeated, "left_anti").unionAll(cdr.join(repeated, is_repeated, "left_semi").distinct())


def repeated_copies(cdr: DataFrame) -> DataFrame:
    """Per record_id delivered more than once: the number of extra copies."""
    return (
        cdr.groupBy("record_id")
        .agg((F.count(F.lit(1)) - 1).cast(T.LongType()).alias("extra_copies"))
        .filter(F.col("extra_copies") > 0)
    )


# Reference SQL (DuckDB).
CHECK_UNIQUE_SQL = """
WITH fact AS (
    SELECT cdr_date AS usage_date, partner_id, service_type, traffic_direction AS traffic_dir,
           destination_country AS destination, currency
    FROM cdr_aggregates
    GROUP BY cdr_date, partner_id, service_type, traffic_direction, destination_country, currency
)
SELECT usage_date, partner_id, service_type, traffic_dir, destination, CAST(COUNT(*) AS BIGINT) AS row_count
FROM fact
WHERE usage_date IS NOT NULL AND partner_id IS NOT NULL AND service_type IS NOT NULL
  AND traffic_dir IS NOT NULL AND destination IS NOT NULL
GROUP BY usage_date, partner_id, service_type, traffic_dir, destination
HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT invoice_id, '{c}' AS column_name FROM invoices WHERE {c} IS NULL" for c in INVOICE_REQUIRED
)

CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS child_column, CAST(c.{col} AS BIGINT) AS missing_value,
           CAST(COUNT(*) AS BIGINT) AS row_count
    FROM {child} c WHERE c.{col} IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})
    GROUP BY c.{col}"""
    for child, col, parent, pcol in REFERENCES
)

CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, CAST(COUNT(*) AS BIGINT) AS row_count
    FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({", ".join(f"'{v}'" for v in values)})
    GROUP BY {col}"""
    for table, col, values in ACCEPTED_VALUES
)

RAW_QUALITY_AUDIT_SQL = " UNION ALL ".join(
    [
        f"""SELECT 'unique_{t}' AS check_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations
        FROM (SELECT {i}, COUNT(*) AS n FROM {t} WHERE {i} IS NOT NULL GROUP BY {i} HAVING COUNT(*) > 1)
        UNION ALL SELECT 'not_null_{t}', CAST(COUNT(*) AS BIGINT) FROM {t} WHERE {i} IS NULL"""
        for t, i in TABLE_IDS.items()
    ]
    + [
        f"""SELECT 'ref_{child}_{col}', CAST(COUNT(*) AS BIGINT) FROM {child} c
        WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"""
        for child, col, parent, pcol in REFERENCES
    ]
    + [
        f"""SELECT 'accepted_{t}_{c}', CAST(COUNT(*) AS BIGINT) FROM {t}
        WHERE {c} IS NOT NULL AND {c} NOT IN ({", ".join(f"'{v}'" for v in values)})"""
        for t, c, values in ACCEPTED_VALUES
    ]
)

DEDUPE_CDR_FEED_SQL = "SELECT DISTINCT * FROM cdr_aggregates"

PAYMENT_DOUBLE_LOADS_SQL = """
SELECT y.payment_id, o.original_payment_id, y.partner_id, y.invoice_id, y.payment_date, y.payment_amount,
       y.payment_currency, y.reference
FROM payments y
JOIN (SELECT *, MIN(payment_id) OVER (PARTITION BY partner_id, payment_date, payment_amount,
                                      payment_currency, reference) AS original_payment_id
      FROM payments WHERE reference IS NOT NULL) o
  ON o.payment_id = y.payment_id
WHERE y.payment_id > o.original_payment_id
"""
