"""Sets of tables that appear all at once, or not at all.

A run writes its tables into a folder of its own under ``<target>/versions``.
Only when all are complete does it add one row that names the folder to the
small table ``<target>/committed``. Readers start from that table, so they
never see the tables of a run that is under way or was stopped, and a stopped
run is simply started again. Spark adds the row's file in one step on any
storage, and nothing stored is ever changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierledger.plans.storage import read_if_written, write_table

_COMMITTED = "version string, committed_at timestamp"


def new_version(target: str) -> str:
    """The folder for the tables of a new run under ``target``; it does not exist yet."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{target.rstrip('/')}/versions/{stamp}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, folder: str) -> None:
    """Make the tables under ``folder``, made by ``new_version``, visible to readers."""
    target, version = folder.rsplit("/versions/", 1)
    row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"))
    write_table(row.coalesce(1), f"{target}/committed", mode="append")


def committed(spark: SparkSession, target: str) -> list[str]:
    """The folders of all committed runs under ``target``, oldest first; one row per run comes to the driver."""
    rows = read_if_written(spark, f"{target.rstrip('/')}/committed", _COMMITTED).orderBy("committed_at", "version").collect()
    return [f"{target.rstrip('/')}/versions/{row.version}" for row in rows]


def from_all(spark: SparkSession, folders: list[str], name: str, schema: str) -> DataFrame:
    """The table ``name`` of several runs together; empty without any."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])
