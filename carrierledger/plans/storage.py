"""Where jobs keep the tables they write, and how they write them.

Jobs that publish tables write under the shared folder the cluster names in
``spark.checkpoint.dir`` (a location every executor can reach), each run in a
fresh folder of its own. Nothing here deletes files: replacing a table is
Spark's ``overwrite`` of that table's own folder, and a table is never
overwritten by a plan that reads it (a refresh writes a new version instead).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder to write tables into."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors can reach")
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: <shared>/carrierledger/<job>/<time>-<random>."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/carrierledger/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    only_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    By default the folder must not exist yet. Only tables a job is defined to
    replace (published marts and staging tables, the stored validated lines)
    pass ``mode="overwrite"``, which replaces that table's own folder as a
    whole, whatever the session says about partitions. With ``only_partitions``
    just the partitions that ``df`` has rows for are replaced.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if only_partitions else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_and_read(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return the table as read back.

    Reading back cuts the lineage: later steps start from the stored files,
    which also survive the loss of the executors that computed them.
    """
    write_table(df, path, mode, partition_by)
    return read_table(spark, path, df.schema)
