"""Streams resume after a stop; the audit sample and the approximate queries keep their promises."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from millwright.plans import cleaners, health, maintenance, production, quality, reports
from millwright.plans.floor import FloorData
from millwright.schemas import MACHINE_HEALTH, MAINTENANCE_WORKORDERS
from millwright.sources.raw import read_log
from millwright.sources.store import TableStore
from millwright.streaming import jobs as streams
from tests.compare import as_multiset, assert_same, duck


def _land(raw, folder, parts):
    """Write raw rows as landing drops split by loaded_at, one file each, oldest first."""
    seconds = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    edges = raw.select(F.percentile_approx(seconds, [i / parts for i in range(1, parts)], 10000)).first()[0]
    bounds = [None, *edges, None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (seconds > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (seconds <= bounds[i + 1])
        raw.where(cond).coalesce(1).write.parquet(f"{folder}/drop={i:04d}")


def test_machine_health_stream_resumes_after_stop(spark, odd_dir, scratch_dir):
    raw = read_log(spark, odd_dir, "machine_health_log")
    store = TableStore(spark, f"{scratch_dir}/store")
    landing = f"{scratch_dir}/landing"
    _land(raw.where(F.col("loaded_at") < "2025-07-01"), landing, 2)
    streams.machine_health_stream(spark, landing, store)
    _land(raw.where(F.col("loaded_at") >= "2025-07-01"), f"{scratch_dir}/more", 2)
    for i in range(2):
        spark.read.parquet(f"{scratch_dir}/more/drop={i:04d}").coalesce(1).write.parquet(f"{landing}/drop={i + 10:04d}")
    resumed = streams.machine_health_stream(spark, landing, store).collect()
    expected = reports.uptime_by_machine(FloorData(spark, odd_dir).machine_health).collect()
    assert as_multiset(resumed) == as_multiset(expected)


def test_production_rows_count_once_when_a_batch_is_replayed(spark, odd_dir, scratch_dir, monkeypatch):
    raw = read_log(spark, odd_dir, "production_output_log")
    store, landing = TableStore(spark, f"{scratch_dir}/store"), f"{scratch_dir}/landing"
    _land(raw, landing, 3)
    raw.coalesce(1).write.parquet(f"{landing}/drop=0003")  # everything lands a second time
    write, totals = store.write, []

    def stopping(df, table, *args, **kwargs):
        if table == "streams/production_daily":
            totals.append(table)
            if len(totals) == 2:
                raise RuntimeError("stopped between the rows and the totals of a batch")
        return write(df, table, *args, **kwargs)

    monkeypatch.setattr(store, "write", stopping)
    with pytest.raises(Exception, match="stopped between"):
        streams.production_daily_stream(spark, landing, store)
    daily = streams.production_daily_stream(spark, landing, store)
    assert_same(daily, duck(odd_dir), streams.PRODUCTION_DAILY_STREAM_SQL)
    # Rows are kept once, and no batch keeps state of its own beside them.
    assert store.read_all("streams/production_accepted").count() == daily.agg(F.sum("RECORDS")).first()[0]
    late = spark.read.parquet(f"{store.root}/streams/production_late_rows")
    copies = {r["count"] % 2 for r in late.groupBy(*late.columns).count().collect()}
    assert copies == {0}  # each as often as it landed


def test_workorder_stream_equals_one_merge(spark, odd_dir, scratch_dir):
    raw = read_log(spark, odd_dir, "maintenance_workorder_log")
    store = TableStore(spark, f"{scratch_dir}/store")
    _land(raw, f"{scratch_dir}/landing", 3)
    out = streams.workorder_upsert_stream(spark, f"{scratch_dir}/landing", store, as_of="2025-07-01").collect()
    floor = FloorData(spark, odd_dir, "2025-07-01")
    whole = maintenance.current_workorders(maintenance.cleaned_versions(floor.standardized(MAINTENANCE_WORKORDERS)))
    assert as_multiset(out) == as_multiset(whole.collect())


def test_audit_sample_counts_membership_and_repeatability(spark, odd_dir):
    defects = FloorData(spark, odd_dir).quality_defects.cache()
    first = quality.defect_audit_sample(defects, k=5, seed=3).collect()
    again = quality.defect_audit_sample(defects, k=5, seed=3).collect()
    assert as_multiset(first) == as_multiset(again)
    per_line = {r["LINE_ID"]: r["n"] for r in defects.groupBy("LINE_ID").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = collections.Counter(r["LINE_ID"] for r in first)
    assert got == {line: min(5, n) for line, n in per_line.items()}
    assert not (as_multiset(first) - as_multiset(defects.collect()))


def _rank_ok(values, q, got, tolerance=0.01):
    s = sorted(values)
    n = len(s)
    lo, hi = (q - tolerance) * n, (q + tolerance) * n
    ranks = [i for i, v in enumerate(s) if v == got]
    return any(lo - 1 <= r <= hi + 1 for r in ranks)


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    floor = FloorData(spark, small_dir)
    po = floor.production_output
    out = production.approx_cycle_time_quantiles(po).collect()
    groups = collections.defaultdict(list)
    for r in po.where(F.col("CYCLE_TIME_MIN").isNotNull()).select("LINE_ID", "PRODUCT_TYPE", "CYCLE_TIME_MIN").collect():
        groups[(r[0], r[1])].append(r[2])
    for r in out:
        values = groups[(r.LINE_ID, r.PRODUCT_TYPE)]
        assert r.RECORDS == len(values)
        assert _rank_ok(values, 0.5, r.P50_MIN) and _rank_ok(values, 0.95, r.P95_MIN)
    cur = maintenance.current_workorders(maintenance.cleaned_versions(floor.standardized(MAINTENANCE_WORKORDERS)))
    for r in maintenance.approx_resolution_quantiles(cur).collect():
        values = [x[0] for x in cur.where(F.col("PRIORITY").eqNullSafe(r.PRIORITY) & F.col("RESOLUTION_DAYS").isNotNull())
                  .select("RESOLUTION_DAYS").collect()]
        assert r.ORDERS == len(values) and _rank_ok(values, 0.5, r.P50_DAYS) and _rank_ok(values, 0.9, r.P90_DAYS)


def test_approx_daily_machines_close_to_exact(spark, odd_dir):
    mh = FloorData(spark, odd_dir).machine_health
    approx = {r.DATE: (r.MACHINES, r.FAULT_MACHINES) for r in health.approx_daily_active_machines(mh).collect()}
    exact = mh.where(F.col("DATE").isNotNull()).groupBy("DATE").agg(
        F.count_distinct("MACHINE_ID").alias("m"),
        F.count_distinct(F.when(F.col("STATUS").isin("Down", "Error"), F.col("MACHINE_ID"))).alias("f"),
    ).collect()
    for r in exact:
        m, f = approx[r.DATE]
        assert abs(m - r.m) <= 0.1 * max(r.m, 1) and abs(f - r.f) <= 0.1 * max(r.f, 1)


def test_exact_sums_do_not_depend_on_partitioning(spark, odd_dir):
    mh = FloorData(spark, odd_dir).machine_health
    a = reports.uptime_by_machine(mh.repartition(1)).collect()
    b = reports.uptime_by_machine(mh.repartition(7, "LOG_ID")).collect()
    assert a == b


def test_alerts_are_neither_repeated_nor_lost_by_a_restart(spark, odd_dir, scratch_dir):
    raw = read_log(spark, odd_dir, "quality_defect_log")
    store, landing = TableStore(spark, f"{scratch_dir}/store"), f"{scratch_dir}/landing"
    _land(raw.where(F.col("loaded_at") < "2025-08-01"), landing, 2)
    before = streams.critical_defect_alerts(spark, landing, store).collect()
    # What had landed lands again, with the rest of the year.
    _land(raw, f"{scratch_dir}/more", 2)
    for i in range(2):
        spark.read.parquet(f"{scratch_dir}/more/drop={i:04d}").coalesce(1).write.parquet(f"{landing}/drop={i + 10:04d}")
    alerts = streams.critical_defect_alerts(spark, landing, store)
    assert_same(alerts, duck(odd_dir), streams.CRITICAL_DEFECT_ALERTS_SQL)
    assert {(r.MACHINE_ID, r.DATE, r.ALERT_AT) for r in before} <= {(r.MACHINE_ID, r.DATE, r.ALERT_AT) for r in alerts.collect()}
    events = spark.read.parquet(f"{store.root}/streams/critical_defect_events").where("IS_ALERT")
    assert before and events.count() == alerts.count()


def test_rows_with_their_nulls_in_other_columns_are_no_copies(spark):
    schema = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in MACHINE_HEALTH.columns)
    row = {c.name: None for c in MACHINE_HEALTH.columns} | {"LOG_ID": "L1"}
    rows = [row | {"SHIFT": "Day"}, row | {"STATUS": "Day"}, row | {"STATUS": "Day"}]
    kept = streams._once(spark.createDataFrame([tuple(r.values()) for r in rows], schema), MACHINE_HEALTH).collect()
    assert sorted((r.SHIFT or "", r.STATUS or "") for r in kept) == [("", "Day"), ("Day", "")]


def test_rows_meet_before_they_are_grouped(spark):
    schema = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in MACHINE_HEALTH.columns) + f", {cleaners.KEEP} boolean"
    rows = spark.createDataFrame([(*[None] * len(MACHINE_HEALTH.columns), True)] * 2, schema)
    for grouped in (cleaners.cleaned(rows, MACHINE_HEALTH), cleaners.counted_groups(rows, MACHINE_HEALTH)):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("Aggregate")
        assert grouped.count() == 1
