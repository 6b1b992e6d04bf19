"""Tables stored as many files: each file's schema counts, and streams read them in any order."""

from __future__ import annotations

import datetime as dt

import pytest

from carrierledger.operators import marts
from carrierledger.plans import jobs, storage
from carrierledger.sources import tables
from carrierledger.sources.tables import SchemaMismatch, read_raw
from tests.builders import frame, usage


@pytest.fixture(scope="module")
def split_usage(spark, sf001, tmp_path_factory):
    """The usage feed as a folder of part files, newest arrivals first."""
    folder = tmp_path_factory.mktemp("split")
    usage = spark.read.parquet(f"{sf001}/cdr_aggregates.parquet")
    usage.repartitionByRange(5, usage["created_at"].desc()).write.parquet(f"{folder}/cdr_aggregates.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [jobs.late_cdr_stream, jobs.usage_daily_stream])
def test_streams_return_the_same_from_one_file_or_many(spark, sf001, split_usage, job):
    assert sorted(map(str, job(spark, split_usage).collect())) == sorted(map(str, job(spark, sf001).collect()))


def test_one_bad_file_fails_the_read(spark, sf001, tmp_path):
    partners = spark.read.parquet(f"{sf001}/partners.parquet")
    for name, part in (("missing", partners.drop("risk_rating")), ("type", partners.withColumn("partner_id", partners["partner_id"].cast("int")))):
        path = f"{tmp_path}/{name}/partners.parquet"
        partners.coalesce(1).write.parquet(path)
        part.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch):
            read_raw(spark, f"{tmp_path}/{name}", "partners")


def test_calendar_reaches_any_day(spark):
    assert marts.dim_time(spark, "2026-12-31").agg({"date_id": "max"}).first()[0] == dt.date(2026, 12, 31)


@pytest.mark.parametrize("as_of", ["2023-03-31", "2024-06-30", "2025-02-28"])
def test_monthly_forecast_runs_as_of_any_date(spark, sf001, as_of):
    assert jobs.cash_forecast_monthly(spark, sf001, as_of=as_of).count() >= 0


def test_replacing_a_table_leaves_no_old_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for days in ([1, 2], [3]):
            rows = spark.createDataFrame([(d,) for d in days], "day int").withColumn("n", marts.F.lit(1))
            storage.write_table(rows, f"{tmp_path}/t", mode="overwrite", partition_by=["day"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.day for r in spark.read.parquet(f"{tmp_path}/t").collect()] == [3]


def test_only_new_files_are_checked_again(spark, tmp_path, monkeypatch):
    checked, schema_of = [], tables.file_schema
    monkeypatch.setattr(tables, "file_schema", lambda spark, file: checked.append(file) or schema_of(spark, file))
    path = str(tmp_path / "cdr_aggregates.parquet")
    cdr = frame(spark, "cdr_aggregates", [usage(i, "2024-01-01", 5) for i in range(40)])
    cdr.repartition(5).write.parquet(path)
    read = lambda: tables.read_raw(spark, str(tmp_path), "cdr_aggregates").count()
    assert (read(), len(checked)) == (40, 5)
    assert (read(), len(checked)) == (40, 5)
    cdr.coalesce(1).write.mode("append").parquet(path)
    assert (read(), len(checked)) == (80, 6)
    cdr.drop("currency").coalesce(1).write.mode("append").parquet(path)
    for _ in range(2):
        with pytest.raises(tables.SchemaMismatch, match="missing column currency"):
            read()
