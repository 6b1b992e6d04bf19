"""Stored-table workflows, streams and laws of the operators (hand-made rows are made up for the tests)."""

from __future__ import annotations

import math
import os
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carrierledger.operators import assurance, integrity, marts, quality, rating, receivables, treasury
from carrierledger.plans import jobs, storage, versions, workflows
from carrierledger.sources import staging
from carrierledger.sources.schemas import RAW_SCHEMAS
from carrierledger.sources.tables import RawReader, SchemaMismatch, read_raw
from tests.builders import D, day, frame, invoice, line, partner, payment, usage


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_read_fails_on_missing_column_or_wrong_type(spark, tmp_path):
    cdr = frame(spark, "cdr_aggregates", [usage(1, "2024-01-01", 5)])
    cdr.drop("currency").write.parquet(str(tmp_path / "missing" / "cdr_aggregates.parquet"))
    cdr.withColumn("total_events", F.col("total_events").cast("string")).write.parquet(
        str(tmp_path / "typed" / "cdr_aggregates.parquet")
    )
    with pytest.raises(SchemaMismatch, match="missing column currency"):
        read_raw(spark, str(tmp_path / "missing"), "cdr_aggregates")
    with pytest.raises(SchemaMismatch, match="total_events is string"):
        read_raw(spark, str(tmp_path / "typed"), "cdr_aggregates")


def test_staging_keeps_every_row(spark, sf001, tmp_path):
    staged = staging.stage_table(spark, sf001, "cdr_aggregates", str(tmp_path / "stg"))
    assert staged.schema == RAW_SCHEMAS["cdr_aggregates"]
    assert rows_of(staged) == rows_of(read_raw(spark, sf001, "cdr_aggregates"))


def test_append_leaves_stored_rows_untouched(spark, sf001, tmp_path):
    cdr = read_raw(spark, sf001, "cdr_aggregates")
    stored_path = str(tmp_path / "raw")
    cutoff = F.lit("2024-07-01").cast("timestamp_ntz")
    cdr.filter(F.col("created_at") < cutoff).write.parquet(stored_path)
    before = {
        name: os.path.getmtime(os.path.join(stored_path, name))
        for name in os.listdir(stored_path)
        if name.startswith("part-")
    }
    after_append = staging.append_raw(spark, cdr.filter(F.col("created_at") >= cutoff), "cdr_aggregates", stored_path)
    assert rows_of(after_append) == rows_of(cdr)
    for name, mtime in before.items():
        assert os.path.getmtime(os.path.join(stored_path, name)) == mtime


def test_publish_marts_replaces_and_reruns_identically(spark, sf001, tmp_path):
    raw = RawReader(spark, sf001).all()
    target = str(tmp_path / "marts")
    first = {r.mart: r.row_count for r in workflows.publish_marts(spark, raw, target, "2024-12-31").collect()}
    position = lambda: rows_of(workflows.stored_marts(spark, target)["fact_ar_position_daily"])
    snapshot = position()
    second = {r.mart: r.row_count for r in workflows.publish_marts(spark, raw, target, "2024-12-31").collect()}
    assert first == second and len(first) == 7
    assert position() == snapshot
    assert first["fact_invoice_ar"] == raw.invoices.count()
    assert first["dim_time"] == 731


@pytest.mark.parametrize("publish", [workflows.publish_marts, workflows.publish_valid_marts])
def test_readers_see_all_old_or_all_new_marts(spark, sf001, tmp_path, monkeypatch, publish):
    raw, target = RawReader(spark, sf001).all(), str(tmp_path / "marts")
    last_day = lambda: {str(workflows.stored_marts(spark, target)[name].agg(F.max("date_id")).first()[0]) for name in ("dim_time", "fact_ar_position_daily")}
    with pytest.raises(FileNotFoundError):
        workflows.stored_marts(spark, target)
    publish(spark, raw, target, "2024-06-30")
    seen, write = [], workflows.write_table

    def stop_at_the_last_mart(df, path, *args, **kwargs):
        seen.append(last_day())
        if path.endswith("/fact_ar_position_daily"):
            raise RuntimeError("stopped")
        write(df, path, *args, **kwargs)

    with monkeypatch.context() as stopped:
        stopped.setattr(workflows, "write_table", stop_at_the_last_mart)
        with pytest.raises(RuntimeError, match="stopped"):
            publish(spark, raw, target, "2024-12-31")
    assert len(seen) >= 7 and all(days == {"2024-06-30"} for days in [*seen, last_day()])


def test_rejected_invoices_take_their_lines_and_payments_along(spark, tmp_path):
    raw = SimpleNamespace(
        partners=frame(spark, "partners", [partner(1)]),
        invoices=frame(spark, "invoices", [invoice(1), invoice(2, due=None), invoice(3, partner_id=9, issue=None)]),
        invoice_lines=frame(spark, "invoice_lines", [line(1, 1, 5), line(2, 2, 5), line(3, 99, 5)]),
        payments=frame(spark, "payments", [payment(1, 1, 30), payment(2, 2, 5), payment(3, None, 5), payment(4, 1, 5, partner_id=9)]),
        cdr_aggregates=frame(spark, "cdr_aggregates", [usage(1, "2024-01-10", 5), usage(2, "2022-01-10", 5, traffic_direction=None), usage(3, None, 5)]),
    )
    target = str(tmp_path / "marts")
    counts = {r.mart: (r.published_rows, r.rejected_rows) for r in workflows.publish_valid_marts(spark, raw, target, "2024-01-31").collect()}
    reasons = {name: [tuple(r.reasons) for r in rows.orderBy(rows.columns[0]).collect()] for name, rows in workflows.rejected_rows(spark, target).items()}
    assert reasons == {
        "dim_partner": [],
        "dim_time": [],
        "fact_invoice_ar": [("due_date is missing",), ("issue_date is missing", "partner_id is unknown")],
        "fact_invoice_ar_line": [("invoice_id is unknown",)] * 2,
        "fact_usage_daily": [("usage_date is missing",), ("traffic_dir is missing", "usage_date is unknown")],
        "fact_payment_ar": [("invoice_id is unknown",), ("partner_id is unknown",)],
        "fact_ar_position_daily": [],
    }
    assert {name: n for name, (n, _) in counts.items() if name.startswith("fact")} == {
        "fact_invoice_ar": 1,
        "fact_invoice_ar_line": 1,
        "fact_usage_daily": 1,
        "fact_payment_ar": 2,
        "fact_ar_position_daily": 27,
    }
    last = workflows.stored_marts(spark, target)["fact_ar_position_daily"].orderBy(F.desc("date_id")).first()
    assert last.total_open_ar == 70


def test_position_refresh_replaces_only_its_day(spark, sf001, tmp_path):
    raw = RawReader(spark, sf001)
    path = str(tmp_path / "snapshot")
    earlier = receivables.fact_ar_position_daily(raw.invoices, raw.payments, raw.partners, "2024-12-30")
    earlier.write.partitionBy("date_id").parquet(path)
    untouched = rows_of(spark.read.parquet(path).filter("date_id < DATE '2024-12-31'"))
    day = workflows.refresh_position_day(spark, path, raw.invoices, raw.payments, raw.partners, "2024-12-31")
    expected = receivables.fact_ar_position_daily(raw.invoices, raw.payments, raw.partners, "2024-12-31").filter(
        "date_id = DATE '2024-12-31'"
    )
    assert rows_of(day) == rows_of(expected)
    again = workflows.refresh_position_day(spark, path, raw.invoices, raw.payments, raw.partners, "2024-12-31")
    assert rows_of(again) == rows_of(expected)
    assert rows_of(spark.read.parquet(path).filter("date_id < DATE '2024-12-31'")) == untouched


def test_dedupe_law_and_quarantine(spark, odd, tmp_path):
    cdr = read_raw(spark, odd, "cdr_aggregates")
    deduped = workflows.dedupe_usage_feed(spark, cdr, str(tmp_path / "dedupe"))
    copies = spark.read.parquet(str(tmp_path / "dedupe" / "quarantine_repeated_copies"))
    distinct_ids = cdr.select("record_id").distinct().count()
    assert deduped.count() == distinct_ids
    extra = copies.agg(F.sum("extra_copies")).first()[0] or 0
    assert deduped.count() + extra == cdr.count()
    assert deduped.select("record_id").distinct().count() == distinct_ids


def test_only_usage_rows_with_copies_are_aggregated(spark):
    cdr = frame(spark, "cdr_aggregates", [usage(1, "2024-01-01", 10), usage(2, "2024-01-01", 5), usage(2, "2024-01-01", 5)])
    copies = quality.repeated_copies(cdr)
    assert [tuple(r) for r in copies.collect()] == [(2, 1)]
    assert sorted(r.record_id for r in quality.dedupe_records(cdr, copies).collect()) == [1, 2]
    # Rows that are not named as copies pass through as they are.
    assert quality.dedupe_records(cdr, copies.limit(0)).count() == 3


def test_quality_audit_writes_every_check(spark, odd, tmp_path):
    raw = RawReader(spark, odd).all()
    audit = {r.check_name: r.violations for r in workflows.run_quality_audit(spark, raw, str(tmp_path / "q")).collect()}
    assert len(audit) == 7 * 2 + 8 + 8
    assert audit["unique_cdr_aggregates"] > 0
    quarantined = spark.read.parquet(str(tmp_path / "q" / "quarantine" / "cdr_aggregates"))
    per_check = {r.check_name: r["count"] for r in quarantined.groupBy("check_name").count().collect()}
    for check, count in per_check.items():
        assert audit[check] == count, check


def _feed(spark):
    rows = [
        usage(1, "2024-01-01", 10, created_at="2024-01-01T08:00:00"),
        usage(2, "2024-01-01", 5, service="SMS", created_at="2024-01-01T09:00:00"),
        usage(3, "2024-01-02", 7, created_at="2024-01-02T08:00:00"),
        usage(4, "2024-01-02", None, partner_id=None, created_at="2024-01-02T09:00:00"),
        # Arrives 300 hours late and is delivered twice.
        usage(5, "2024-01-01", 3, cdr_age_hours=300, created_at="2024-01-13T12:00:00"),
        usage(5, "2024-01-01", 3, cdr_age_hours=300, created_at="2024-01-13T12:00:00"),
        usage(6, "2024-01-02", 1, cdr_age_hours=None, created_at="2024-01-13T13:00:00"),
        # No usage date: the same NULL-date group arrives in two batches.
        usage(7, None, 2, created_at="2024-01-01T10:00:00"),
        usage(8, None, 3, created_at="2024-01-13T14:00:00"),
    ]
    return frame(spark, "cdr_aggregates", rows)


def test_upsert_by_arrival_day_equals_full_rebuild(spark, tmp_path):
    feed = _feed(spark)
    store = str(tmp_path / "store")
    first_day = feed.filter(F.to_date("created_at") == F.lit("2024-01-01").cast("date"))
    assert rows_of(workflows.upsert_usage(spark, first_day, store)) == rows_of(marts.fact_usage_daily(first_day))
    # One arrival day per merge; then every day once more, as after a stop.
    for _ in range(2):
        fact = workflows.upsert_usage(spark, feed, store, days_per_merge=1)
        assert rows_of(fact) == rows_of(marts.fact_usage_daily(feed))


def test_upsert_counts_rows_that_come_later_on_a_merged_day_and_leaves_other_months(spark, tmp_path):
    store = str(tmp_path / "store")
    january, february = usage(1, "2024-01-10", 10), usage(2, "2024-02-10", 20)
    workflows.upsert_usage(spark, frame(spark, "cdr_aggregates", [january, february]), store)
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "store/fact/usage_month=2024-01-01").iterdir()}
    later = usage(3, "2024-02-10", 5, created_at="2024-02-10T20:00:00")
    fact = workflows.upsert_usage(spark, frame(spark, "cdr_aggregates", [february, later]), store)
    assert {r.usage_date.month: r.rated_revenue for r in fact.collect()} == {1: D(10), 2: D(25)}
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "store/fact/usage_month=2024-01-01").iterdir()} == untouched


def test_upsert_keeps_usage_without_an_arrival_time(spark, tmp_path):
    feed = _feed(spark).unionByName(frame(spark, "cdr_aggregates", [usage(90, "2024-01-01", 7, created_at=None), usage(91, None, 8, created_at=None)]))
    for _ in range(2):
        assert rows_of(workflows.upsert_usage(spark, feed, str(tmp_path / "store"))) == rows_of(marts.fact_usage_daily(feed))


def test_merge_repeated_after_a_stop_between_its_writes(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    feed = _feed(spark)
    write = workflows.write_table

    def stops(df, path, **options):
        if path.endswith("/fact"):
            raise KeyboardInterrupt
        write(df, path, **options)

    monkeypatch.setattr(workflows, "write_table", stops)
    with pytest.raises(KeyboardInterrupt):
        workflows.upsert_usage(spark, feed, store)
    monkeypatch.setattr(workflows, "write_table", write)
    assert rows_of(workflows.upsert_usage(spark, feed, store)) == rows_of(marts.fact_usage_daily(feed))


def test_key_checks_find_what_is_planted_in_stored_marts(spark, sf001, tmp_path):
    target = str(tmp_path / "marts")
    before = {r.check_name: r.violations for r in jobs.mart_key_checks(spark, sf001, target=target).collect()}
    assert len(before) == 22 and before["unique_fact_invoice_ar"] == before["not_null_dim_partner"] == 0
    path = f"{versions.committed(spark, target)[-1]}/fact_invoice_ar"
    stored = spark.read.parquet(path)
    one = stored.limit(1)
    planted = one.unionByName(one.withColumn("invoice_id", F.lit(None).cast("long")))
    spark.createDataFrame(planted.collect(), stored.schema).write.mode("append").parquet(path)
    after = {r.check_name: r.violations for r in workflows.mart_key_checks(spark, target).collect()}
    assert after["unique_fact_invoice_ar"] == 1 and after["not_null_fact_invoice_ar"] == 1


def test_publishing_an_earlier_date_leaves_only_that_date(spark, sf001, tmp_path):
    target = str(tmp_path / "marts")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for as_of in ("2024-12-31", "2024-06-30"):
            jobs.publish_marts(spark, sf001, as_of, target)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    stored = workflows.stored_marts(spark, target)
    assert str(stored["fact_ar_position_daily"].agg(F.max("date_id")).first()[0]) == "2024-06-30"


def test_payments_without_double_loads_and_double_loads_are_all_payments(spark, tmp_path):
    rows = [payment(i, None, 5, reference=ref) for i, ref in [(1, "A"), (2, "A"), (3, "A"), (4, None), (5, None), (6, "a")]]
    payments = frame(spark, "payments", rows)
    doubles = workflows.split_double_loads(spark, payments, str(tmp_path / "split"))
    assert sorted((r.payment_id, r.original_payment_id) for r in doubles.collect()) == [(2, 1), (3, 1)]
    assert sorted(r.payment_id for r in spark.read.parquet(str(tmp_path / "split/payments")).collect()) == [1, 4, 5, 6]


def test_allocation_conserves_cash(spark, sf001):
    raw = RawReader(spark, sf001)
    alloc = treasury.allocate_unapplied_cash(raw.invoices, raw.payments, "2024-12-31")
    cash = raw.payments.filter(
        F.col("invoice_id").isNull() & (F.col("payment_date") <= F.lit("2024-12-31")) & (F.col("payment_amount") > 0)
    )
    per_payment = {r.payment_id: r.s for r in alloc.groupBy("payment_id").agg(F.sum("allocated_amount").alias("s")).collect()}
    assert per_payment == {r.payment_id: r.payment_amount for r in cash.collect()}
    owed = {
        r.invoice_id: r.open_amount
        for r in receivables.open_invoices_as_of(raw.invoices, raw.payments, "2024-12-31").collect()
    }
    used = alloc.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.sum("allocated_amount").alias("s"))
    for r in used.collect():
        assert r.s <= owed[r.invoice_id]


def test_daily_usage_conserves_totals_and_validation_keeps_lines(spark, odd):
    raw = RawReader(spark, odd)
    totals = [F.sum("total_events"), F.sum("total_units"), F.sum(F.col("rated_amount"))]
    fact = marts.fact_usage_daily(raw.cdr_aggregates)
    assert tuple(fact.agg(F.sum("total_events"), F.sum("total_units"), F.sum("rated_revenue")).first()) == tuple(
        raw.cdr_aggregates.agg(*totals).first()
    )
    lines = integrity.fact_invoice_ar_line(raw.invoice_lines, raw.invoices, raw.cdr_aggregates)
    assert lines.count() == raw.invoice_lines.count()
    assert lines.select("invoice_line_id").distinct().count() == raw.invoice_lines.count()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_usage_marts_from_the_daily_grain_equal_those_from_records(spark, scale):
    raw = RawReader(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    grain = marts.usage_daily_grain(raw.cdr_aggregates)
    assert rows_of(marts.fact_usage_daily_from_grain(grain)) == rows_of(marts.fact_usage_daily(raw.cdr_aggregates))
    from_grain = integrity.fact_invoice_ar_line(
        raw.invoice_lines, raw.invoices, None, usage=integrity.usage_by_partner_service_day_from_grain(grain)
    )
    direct = integrity.fact_invoice_ar_line(raw.invoice_lines, raw.invoices, raw.cdr_aggregates)
    assert rows_of(from_grain) == rows_of(direct)


def test_quarantine_in_one_pass_equals_one_branch_per_check(spark, odd):
    from carrierledger.functions.enums import ACCEPTED_VALUES, REFERENCES

    tables = RawReader(spark, odd).all()
    tables = {name: getattr(tables, name) for name in RAW_SCHEMAS}
    got = quality.quarantine_rows(tables)
    for name, id_col in quality.TABLE_IDS.items():
        df = tables[name]
        repeated = df.filter(F.col(id_col).isNotNull()).groupBy(id_col).count().filter("count > 1").select(id_col)
        parts = [
            df.join(repeated, id_col, "left_semi").withColumn("check_name", F.lit(f"unique_{name}")),
            df.filter(F.col(id_col).isNull()).withColumn("check_name", F.lit(f"not_null_{name}")),
        ]
        for table, column, values in ACCEPTED_VALUES:
            if table == name:
                bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
                parts.append(bad.withColumn("check_name", F.lit(f"accepted_{name}_{column}")))
        for child, column, parent, pcol in REFERENCES:
            if child == name:
                parents = tables[parent].select(F.col(pcol).alias(column))
                bad = df.filter(F.col(column).isNotNull()).join(parents, column, "left_anti").select(*df.columns)
                parts.append(bad.withColumn("check_name", F.lit(f"ref_{child}_{column}")))
        expected = Counter()
        for part in parts:
            expected += rows_of(part.select(*df.columns, "check_name"))
        assert rows_of(got[name]) == expected, name


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_audit_from_quarantine_equals_audit_from_raw_tables(spark, scale):
    raw = RawReader(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).all()
    tables = {name: getattr(raw, name) for name in RAW_SCHEMAS}
    from_rows = quality.audit_from_quarantine(quality.quarantine_rows(tables))
    assert rows_of(from_rows) == rows_of(quality.raw_quality_audit(tables))


def test_allocation_does_not_depend_on_chunking(spark, odd):
    raw = RawReader(spark, odd)
    whole = rows_of(treasury.allocate_unapplied_cash(raw.invoices, raw.payments, "2024-12-31", chunks=1))
    for chunks in (3, 17, 200):
        assert rows_of(treasury.allocate_unapplied_cash(raw.invoices, raw.payments, "2024-12-31", chunks=chunks)) == whole


def test_tier_slices_add_up_to_units(spark, odd):
    cdr = read_raw(spark, odd, "cdr_aggregates")
    slices = rating.commitment_tiers(cdr).groupBy("record_id").agg(F.sum("tier_units").alias("s"))
    units = cdr.filter("partner_id IS NOT NULL AND cdr_date IS NOT NULL AND total_units > 0").select(
        "record_id", "total_units"
    ).distinct()
    assert slices.join(units, "record_id", "full").filter("s IS NULL OR total_units IS NULL OR s <> total_units").count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = RawReader(spark, odd)
    one = {name: getattr(raw, name).repartition(1) for name in ["invoices", "payments", "partners", "cdr_aggregates"]}
    many = {name: getattr(raw, name).repartition(13) for name in one}
    for build in [
        lambda t: receivables.fact_ar_position_daily(t["invoices"], t["payments"], t["partners"], "2024-12-31"),
        lambda t: rating.commitment_tiers(t["cdr_aggregates"]),
        lambda t: treasury.allocate_unapplied_cash(t["invoices"], t["payments"], "2024-12-31"),
    ]:
        assert rows_of(build(one)) == rows_of(build(many))


def test_approximate_percentile_is_within_one_percent_of_ranks(spark, sf001):
    cdr = read_raw(spark, sf001, "cdr_aggregates")
    approx = {(r.partner_id, r.cdr_source): r.p95_age_hours for r in assurance.cdr_age_approx(cdr).collect()}
    groups = {}
    for r in cdr.select("partner_id", "cdr_source", "cdr_age_hours").collect():
        if r.cdr_age_hours is not None:
            groups.setdefault((r.partner_id, r.cdr_source), []).append(r.cdr_age_hours)
    for key, ages in groups.items():
        ages.sort()
        n = len(ages)
        low, high = ages[math.ceil(0.94 * n) - 1], ages[math.ceil(0.96 * n) - 1]
        assert low <= approx[key] <= high, key


def test_quality_checks_find_planted_faults(spark):
    partners = frame(spark, "partners", [{"partner_id": 1, "partner_code": "P1", "partner_name": "A", "partner_type": "mvno"}])
    cdr = frame(spark, "cdr_aggregates", [usage(1, "2024-01-01", 1, partner_id=7), usage(1, "2024-01-01", 1, partner_id=7)])
    tables = {"partners": partners, "cdr_aggregates": cdr}
    refs = quality.check_references(tables, [("cdr_aggregates", "partner_id", "partners", "partner_id")]).collect()
    assert [(r.missing_value, r.row_count) for r in refs] == [(7, 2)]
    bad = quality.check_accepted_values(tables, [("partners", "partner_type", ["MVNO"])]).collect()
    assert [(r.value, r.row_count) for r in bad] == [("mvno", 1)]
    dupes = quality.check_unique(cdr, ["record_id"]).collect()
    assert [(r.record_id, r.row_count) for r in dupes] == [(1, 2)]
    missing = quality.check_not_null(
        frame(spark, "invoices", [{"invoice_id": 9, "partner_id": 1}]), "invoice_id", ["invoice_id", "due_date", "status"]
    ).collect()
    assert sorted(r.column_name for r in missing) == ["due_date", "status"]


def test_audit_shuffles_no_whole_rows_for_few_repeated_ids(spark, tmp_path):
    one = frame(spark, "cdr_aggregates", [usage(7, "2024-01-01", 5)])
    many = one.drop("record_id").crossJoin(spark.range(200_000).withColumnRenamed("id", "record_id"))
    storage.write_table(many.unionByName(one), str(tmp_path / "cdr"))
    empty = {name: frame(spark, name, []) for name in quality.TABLE_IDS}
    tables = empty | {"cdr_aggregates": spark.read.parquet(str(tmp_path / "cdr"))}
    ids = {name: storage.write_and_read(spark, df, str(tmp_path / name)) for name, df in quality.repeated_ids(tables).items()}
    plan = lambda repeats: quality.quarantine_rows(tables, repeats)["cdr_aggregates"]._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        assert "SortMergeJoin [record_id" in plan(None)
        assert "SortMergeJoin [record_id" not in plan(ids)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    marked = quality.quarantine_rows(tables, ids)["cdr_aggregates"].where("check_name = 'unique_cdr_aggregates'")
    assert [r.record_id for r in marked.collect()] == [7, 7]


def _rerate_case(spark):
    place = dict(destination_country="FR", destination_prefix="+337", rating_version="V1")
    records = [(1, "2024-01-01", 400_000), (2, "2024-01-02", 100_000), (3, "2024-01-02", 700_000), (4, "2024-01-03", 10), (5, "2024-02-01", 10)]
    rows = [usage(i, date, 0, total_units=units, **place) for i, date, units in records]
    rows.append(dict(rows[2]))  # a repeated delivery
    rows.append(usage(6, "2024-01-01", 0, partner_id=2, total_units=1_200_000, **place))
    rates = {"TIER_3_UNDER_500K": 1, "TIER_2_500K_1M": 2, "TIER_1_1M_PLUS": 3}
    cards = [
        dict(rate_card_id=10 * partner_id + rate, partner_id=partner_id, service_type="VOICE", destination_country="FR",
             destination_prefix="+33", currency="USD", commitment_tier=tier, rate_per_unit=rate, rate_version="V1",
             effective_from=day("2024-01-01"))
        for partner_id in (1, 2)
        for tier, rate in rates.items()
    ]
    return frame(spark, "cdr_aggregates", rows), frame(spark, "rate_cards", cards)


@pytest.mark.parametrize("width", [1, 1 << 16])
def test_records_that_reach_a_bound_open_the_next_band(spark, width):
    found = rating.rerate_usage(*_rerate_case(spark), width=width).collect()
    assert sorted((r.record_id, int(r.expected_amount), r.rerate_status) for r in found) == [
        (1, 400_000, "RATED"),
        (2, 100_000, "RATED"),
        (3, 500_000 * 2 + 200_000 * 3, "RATED"),
        (4, 30, "RATED"),
        (5, 10, "RATED"),
        (6, 500_000 + 500_000 * 2 + 200_000 * 3, "RATED"),
    ]


def test_rerating_shuffles_whole_usage_rows_once(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = rating.rerate_usage(*_rerate_case(spark))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set(threshold, before)
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert exchanges
    assert len([e for e in exchanges if "rating_version#" in e]) == 1
