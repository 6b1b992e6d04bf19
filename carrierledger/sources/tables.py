"""Typed reads of the raw billing tables.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``. It is read
against its declared schema: a missing column or a column of another type fails
the read, instead of Spark quietly filling NULLs or re-interpreting values.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.plans import storage
from carrierledger.sources.schemas import RAW_SCHEMAS


CHECKED_FILES = "path string, modificationTime timestamp, length long, declared string"


class SchemaMismatch(ValueError):
    """A raw dataset does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read a Parquet dataset with its declared schema, after checking the files carry it.

    Every file is checked, because Spark infers a table's schema from one file
    and fills what another lacks with NULL. Reading with the explicit schema
    keeps the declared column order and types, and column pruning still reaches
    the scan.
    """
    table = spark.read.parquet(path)
    check_schema(table.schema, schema, name)
    if len(table.inputFiles()) > 1:
        check_new_files(spark, path, schema, name)
    return spark.read.schema(schema).parquet(path)


def check_new_files(spark: SparkSession, path: str, schema: T.StructType, name: str) -> None:
    """Check the schema of each file under ``path`` that has not been checked before.

    Files that passed are listed in the session's shared folder with their size
    and time of change, so a large table is checked once and then file by file
    as it grows. A file that fails is never listed. Without a shared folder all
    files are checked.
    """
    declared = F.lit(hashlib.sha256(schema.json().encode()).hexdigest()).alias("declared")
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length", declared)
    try:
        listed = f"{storage.shared_root(spark)}/carrierledger/checked_files"
    except storage.NoSharedFolder:
        listed = None
    if listed:
        files = files.join(storage.read_if_written(spark, listed, CHECKED_FILES), files.columns, "left_anti")
    new = files.collect()
    with ThreadPoolExecutor(16) as pool:
        for found in pool.map(lambda file: file_schema(spark, file.path), new):
            check_schema(found, schema, name)
    if listed and new:
        storage.write_table(spark.createDataFrame(new, CHECKED_FILES).coalesce(1), listed, mode="append")


def file_schema(spark: SparkSession, file: str) -> T.StructType:
    """The columns that one Parquet file names in its footer."""
    return spark.read.parquet(file).schema


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, name), RAW_SCHEMAS[name], name)


@dataclass(frozen=True)
class RawTables:
    """The eight raw feeds, each a lazily read, schema-checked DataFrame."""

    partners: DataFrame
    cdr_aggregates: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame
    payments: DataFrame
    disputes: DataFrame
    rate_cards: DataFrame
    fx_rates: DataFrame


class RawReader:
    """Reads raw tables on demand, so a job only checks and scans what it uses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.data_dir, name)
        return self._cache[name]

    def all(self) -> RawTables:
        return RawTables(**{name: getattr(self, name) for name in RAW_SCHEMAS})
