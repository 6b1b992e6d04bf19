"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

RAW_TABLES = [
    "partners",
    "cdr_aggregates",
    "invoices",
    "invoice_lines",
    "payments",
    "disputes",
    "rate_cards",
    "fx_rates",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, float_digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, float_digits)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized_rows(rows, float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, float_digits: int = 6) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows, column by column."""
    expected_rel = con.sql(sql)
    expected_cols = expected_rel.columns
    assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    got = normalized_rows([tuple(r) for r in spark_df.collect()], float_digits)
    want = normalized_rows(expected_rel.fetchall(), float_digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]}, unexpected {list(extra)[:3]}"
    )
    return sum(got.values())
