"""Stored state and edge values: sums, overdue flags, exports, quarantine, dates and derived measures."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from millwright.functions.dates import parse_date
from millwright.functions.numbers import exact_avg, exact_sum
from millwright.plans import analytics, jobs, quality
from millwright.plans.floor import FloorData
from millwright.schemas import MACHINE_HEALTH, TABLES
from millwright.sources.store import TableStore


@pytest.mark.parametrize("values, total", [
    ([1e-7, 3e-7], 4e-7), ([5e8] * 20_001, 5e8 * 20_001), ([1.0, math.inf], math.inf), ([1e30, 1e30], 2e30), ([None, 2.5], 2.5), ([None], None)])
def test_sums_keep_small_large_and_infinite_values(spark, values, total):
    got = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v"), exact_avg("v")).first()
    count = sum(v is not None for v in values)
    assert got[0] == (total if total is None else pytest.approx(total))
    assert got[1] == (None if total is None else pytest.approx(total / count))


def test_a_line_break_after_a_date_is_not_a_date(spark):
    rows = spark.createDataFrame([("2025-03-07",), ("2025-03-07\n",), ("2025-03-07 14:05:00\n",)], "d string").select(parse_date("d")).collect()
    assert [r[0] for r in rows] == [dt.date(2025, 3, 7), None, None]


def test_overdue_flag_follows_the_day_of_reading(spark, odd_dir, scratch_dir):
    overdue = lambda store, day: jobs.workorder_latest_merge(spark, odd_dir, day, store).agg(F.sum("OVERDUE_FLAG")).first()[0]
    fresh = {day: overdue(TableStore(spark, f"{scratch_dir}/{day}"), day) for day in ("2025-03-01", "2026-12-31")}
    kept = TableStore(spark, f"{scratch_dir}/kept")
    assert fresh["2025-03-01"] < fresh["2026-12-31"]
    for day in ("2026-12-31", "2025-03-01", "2026-12-31"):
        assert overdue(kept, day) == fresh[day]


def test_an_export_replaces_the_one_before(spark, odd_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = jobs.export_machine_health_csv(spark, odd_dir, store=store).count()
    jobs.export_machine_health_csv(spark, odd_dir, store=store)
    everything = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch_dir}/extracts/machine_health")
    assert everything.count() == first


def test_reports_read_the_published_table(spark, odd_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(FloorData(spark, odd_dir).machine_health, MACHINE_HEALTH.name)
    report = jobs.uptime_by_machine(spark, odd_dir, store=store)
    assert not any("machine_health_log" in f for f in report.inputFiles())
    assert sorted(map(str, report.collect())) == sorted(map(str, jobs.uptime_by_machine(spark, odd_dir).collect()))


def test_quarantined_rows_keep_their_text(spark, odd_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    jobs.raw_log_validation(spark, odd_dir, store=store).count()
    rows = store.read("quarantine/machine_health_log")
    raw = spark.read.parquet(f"{odd_dir}/machine_health_log.parquet")
    assert rows.count() > 0 and set(rows.columns) == {*raw.columns, "RULE"}
    assert rows.drop("RULE").exceptAll(raw.select(*rows.drop("RULE").columns)).isEmpty()


def test_highlights_of_an_empty_table_have_three_rows(spark, odd_dir):
    empty = FloorData(spark, odd_dir).quality_defects.limit(0)
    assert sorted((r[0], r[1], r[2]) for r in quality.defect_highlights(empty).collect()) == [
        ("DEFECT_TYPE", None, 0), ("MACHINE_ID", None, 0), ("SEVERITY", None, 0)]


def test_database_column_types_parse(spark):
    for spec in TABLES:
        assert spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(spec.jdbc_column_types()).length() == len(spec.columns)


def test_oee_takes_machines_of_the_line(spark):
    health = spark.createDataFrame([(" m1 ", 8.0, 2.0), ("M1", 0.0, 10.0), ("M2", 5.0, 0.0)], "MACHINE_ID string, UPTIME_HOURS double, DOWNTIME_HOURS double")
    output = spark.createDataFrame([("P01 Line 1", 100, 80, 8)], "LINE_ID string, UNITS_PLANNED int, UNITS_PRODUCED int, UNITS_FAILED int")
    lines = spark.createDataFrame([("M1", "p01 line 1"), ("M1", "P01 LINE 1"), ("M2", "P01 Line 2")], "machine_id string, line_id string")
    row = analytics.oee_by_line(health, output, lines).first()
    assert (row.AVAILABILITY_PCT, row.PERFORMANCE_PCT, row.QUALITY_PCT, row.OEE_PCT) == (40.0, 80.0, 90.0, 28.8)
