"""Every query with a reference SQL statement returns the same rows as DuckDB running it.

Both engines read the raw logs; DuckDB computes the stored tables with its own
SQL rendering of the cleaning rules. The report and dashboard plans are checked
on stored tables computed once per data set (cached), the jobs that write are
run end to end.
"""

from __future__ import annotations

import pytest

from millwright.plans import (
    changes,
    cleaners,
    dashboards,
    health,
    jobs,
    maintenance,
    production,
    quality,
    raw_checks,
    refresh,
    reports,
    selections,
    sql_scripts,
    star,
)
from millwright.functions.numbers import exact_sql
from millwright.plans.floor import FloorData
from millwright.schemas import MAINTENANCE_WORKORDERS, TABLES
from tests.compare import assert_same, duck

AS_OF = "2025-07-01"
AS_OF_SQL = "DATE '2025-07-01'"


def st(sql: str) -> str:
    """A query body over the stored tables, which the fixture materializes in DuckDB."""
    return exact_sql(sql)


def cw(sql: str) -> str:
    """A query body over current_workorders, also materialized by the fixture."""
    return exact_sql(sql).replace("{as_of}", AS_OF_SQL)


def full_st(sql: str) -> str:
    return cleaners.with_stored_tables(sql, AS_OF_SQL)


def full_cw(sql: str) -> str:
    return maintenance.with_current_workorders(sql, AS_OF_SQL)


STORED = cleaners.stored_tables_sql(AS_OF_SQL)


class Tables:
    """Stored tables and current work orders of one data set, cached for the module."""

    def __init__(self, spark, path):
        floor = FloorData(spark, path, AS_OF)
        self.mh, self.po, self.mw, self.qd = (floor.stored(spec).cache() for spec in TABLES)
        versions = maintenance.cleaned_versions(floor.standardized(MAINTENANCE_WORKORDERS))
        self.cur = maintenance.current_workorders(versions).cache()
        self.all = {"machine_health": self.mh, "production_output": self.po,
                    "maintenance_workorders": self.mw, "quality_defects": self.qd}


# name -> (plan over cached tables, reference SQL, ordered)
PLANS = {
    "table_row_counts": (lambda t: reports.table_row_counts(t.mh, t.po, t.mw, t.qd), st(reports.TABLE_ROW_COUNTS_SQL), False),
    "uptime_by_machine": (lambda t: reports.uptime_by_machine(t.mh), st(reports.UPTIME_BY_MACHINE_SQL), True),
    "efficiency_by_line": (lambda t: reports.efficiency_by_line(t.po), st(reports.EFFICIENCY_BY_LINE_SQL), False),
    "workorders_by_status": (lambda t: reports.workorders_by_status(t.mw), st(reports.WORKORDERS_BY_STATUS_SQL), False),
    "top_defects": (lambda t: reports.top_defects(t.qd), st(reports.TOP_DEFECTS_SQL), True),
    "health_cards": (lambda t: health.health_cards(t.mh), st(health.HEALTH_CARDS_SQL), False),
    "uptime_hours_by_machine": (lambda t: health.uptime_hours_by_machine(t.mh), st(health.UPTIME_HOURS_BY_MACHINE_SQL), False),
    "health_status_share": (lambda t: health.health_status_share(t.mh), st(health.HEALTH_STATUS_SHARE_SQL), False),
    "productive_share": (lambda t: health.productive_share(t.mh), st(health.PRODUCTIVE_SHARE_SQL), False),
    "health_sliced": (lambda t: health.health_sliced(t.mh), st(health.HEALTH_SLICED_SQL), False),
    "error_code_frequency": (lambda t: health.error_code_frequency(t.mh), st(health.ERROR_CODE_FREQUENCY_SQL), False),
    "downtime_by_error_code": (lambda t: health.downtime_by_error_code(t.mh), st(health.DOWNTIME_BY_ERROR_CODE_SQL), False),
    "daily_machine_status_hours": (lambda t: health.daily_machine_status_hours(t.mh), st(health.DAILY_MACHINE_STATUS_HOURS_SQL), False),
    "weekly_uptime_trend": (lambda t: health.weekly_uptime_trend(t.mh), st(health.WEEKLY_UPTIME_TREND_SQL), False),
    "health_slice_cube": (lambda t: health.health_slice_cube(t.mh), st(health.HEALTH_SLICE_CUBE_SQL), False),
    "downtime_anomalies": (lambda t: health.downtime_anomalies(t.mh), st(health.DOWNTIME_ANOMALIES_SQL), False),
    "daily_production": (lambda t: production.daily_production(t.po), st(production.DAILY_PRODUCTION_SQL), True),
    "produced_vs_planned": (lambda t: production.produced_vs_planned(t.po), st(production.PRODUCED_VS_PLANNED_SQL), False),
    "production_cards": (lambda t: production.production_cards(t.po), st(production.PRODUCTION_CARDS_SQL), False),
    "production_sliced": (lambda t: production.production_sliced(t.po), st(production.PRODUCTION_SLICED_SQL), False),
    "operator_performance": (lambda t: production.operator_performance(t.po), st(production.OPERATOR_PERFORMANCE_SQL), False),
    "first_pass_yield_by_product": (lambda t: production.first_pass_yield_by_product(t.po), st(production.FIRST_PASS_YIELD_BY_PRODUCT_SQL), False),
    "monthly_production_rollup": (lambda t: production.monthly_production_rollup(t.po), st(production.MONTHLY_PRODUCTION_ROLLUP_SQL), False),
    "rolling_line_efficiency": (lambda t: production.rolling_line_efficiency(t.po), st(production.ROLLING_LINE_EFFICIENCY_SQL), False),
    "workorder_cards": (lambda t: maintenance.workorder_cards(t.mw), st(maintenance.WORKORDER_CARDS_SQL), False),
    "workorder_status_share": (lambda t: maintenance.workorder_status_share(t.mw), st(maintenance.WORKORDER_STATUS_SHARE_SQL), False),
    "workorders_by_type": (lambda t: maintenance.workorders_by_type(t.mw), st(maintenance.WORKORDERS_BY_TYPE_SQL), False),
    "workorder_detail": (lambda t: maintenance.workorder_detail(t.mw), st(maintenance.WORKORDER_DETAIL_SQL), False),
    "workorders_sliced": (lambda t: maintenance.workorders_sliced(t.mw), st(maintenance.WORKORDERS_SLICED_SQL), False),
    "current_workorders": (lambda t: t.cur, "SELECT * FROM current_workorders", False),
    "workorder_backlog_daily": (lambda t: maintenance.workorder_backlog_daily(t.cur), cw(maintenance.WORKORDER_BACKLOG_DAILY_BODY_SQL), False),
    "workorder_sla_by_priority": (lambda t: maintenance.workorder_sla_by_priority(t.cur), cw(maintenance.WORKORDER_SLA_BY_PRIORITY_BODY_SQL), False),
    "overdue_aging": (lambda t: maintenance.overdue_aging(t.cur, AS_OF), cw(maintenance.OVERDUE_AGING_BODY_SQL), False),
    "technician_workload": (lambda t: maintenance.technician_workload(t.cur), cw(maintenance.TECHNICIAN_WORKLOAD_BODY_SQL), False),
    "repeat_failures": (lambda t: maintenance.repeat_failures(t.cur), cw(maintenance.REPEAT_FAILURES_BODY_SQL), False),
    "machine_reliability": (lambda t: maintenance.machine_reliability(t.cur), cw(maintenance.MACHINE_RELIABILITY_BODY_SQL), False),
    "parts_usage": (lambda t: maintenance.parts_usage(t.cur), cw(maintenance.PARTS_USAGE_BODY_SQL), False),
    "defect_cards": (lambda t: quality.defect_cards(t.qd), st(quality.DEFECT_CARDS_SQL), False),
    "defects_by_type": (lambda t: quality.defects_by_type(t.qd), st(quality.DEFECTS_BY_TYPE_SQL), False),
    "defects_by_machine": (lambda t: quality.defects_by_machine(t.qd), st(quality.DEFECTS_BY_MACHINE_SQL), False),
    "defects_by_severity": (lambda t: quality.defects_by_severity(t.qd), st(quality.DEFECTS_BY_SEVERITY_SQL), True),
    "defect_highlights": (lambda t: quality.defect_highlights(t.qd), st(quality.DEFECT_HIGHLIGHTS_SQL), False),
    "defects_sliced": (lambda t: quality.defects_sliced(t.qd), st(quality.DEFECTS_SLICED_SQL), False),
    "defect_pareto": (lambda t: quality.defect_pareto(t.qd), st(quality.DEFECT_PARETO_SQL), False),
    "scrap_and_rework_cost": (lambda t: quality.scrap_and_rework_cost(t.qd), st(quality.SCRAP_AND_REWORK_COST_SQL), False),
    "inspector_summary": (lambda t: quality.inspector_summary(t.qd), st(quality.INSPECTOR_SUMMARY_SQL), False),
    "machine_dimension": (lambda t: star.machine_dimension(t.mh, t.mw, t.qd), st(star.MACHINE_DIMENSION_SQL), False),
    "dashboard_cards": (lambda t: dashboards.cards(t.all), st(dashboards.CARDS_SQL), False),
}

# Jobs run end to end: name -> (job, keyword arguments, reference SQL)
JOBS = {
    "normalize_headers": (jobs.normalize_headers, {}, raw_checks.NORMALIZE_HEADERS_SQL),
    "parse_raw_dates": (jobs.parse_raw_dates, {}, raw_checks.PARSE_RAW_DATES_SQL),
    "standardize_labels": (jobs.standardize_labels, {}, raw_checks.STANDARDIZE_LABELS_SQL),
    "cleaning_audit": (jobs.cleaning_audit, {}, raw_checks.CLEANING_AUDIT_SQL),
    "raw_log_validation": (jobs.raw_log_validation, {}, raw_checks.RAW_LOG_VALIDATION_SQL),
    "late_arrival_report": (jobs.late_arrival_report, {}, raw_checks.LATE_ARRIVAL_REPORT_SQL),
    "workorder_status_durations": (jobs.workorder_status_durations, {}, maintenance.WORKORDER_STATUS_DURATIONS_SQL),
    "clean_machine_health": (jobs.clean_machine_health, {}, STORED["machine_health"]),
    "clean_production_output": (jobs.clean_production_output, {}, STORED["production_output"]),
    "clean_maintenance_workorders": (jobs.clean_maintenance_workorders, {"as_of": AS_OF}, STORED["maintenance_workorders"]),
    "clean_quality_defects": (jobs.clean_quality_defects, {}, STORED["quality_defects"]),
    "full_refresh": (jobs.full_refresh, {"as_of": AS_OF}, full_st(reports.TABLE_ROW_COUNTS_SQL)),
    "dashboard_selections": (jobs.dashboard_selections, {"as_of": AS_OF}, full_st(selections.DASHBOARD_SELECTIONS_SQL)),
    "star_schema": (jobs.star_schema, {"as_of": AS_OF}, full_st(star.STAR_SQL)),
    "refresh_changes": (jobs.refresh_changes, {}, changes.REFRESH_CHANGES_SQL),
    "extract_reconciliation": (jobs.extract_reconciliation, {"as_of": AS_OF}, full_st(refresh.EXTRACT_RECONCILIATION_SQL.replace("current_date", AS_OF_SQL))),
    "run_sql_script": (jobs.run_sql_script, {"as_of": AS_OF}, full_st(sql_scripts.VERIFICATION_SCRIPT_SQL)),
    "workorder_latest_merge": (jobs.workorder_latest_merge, {"as_of": AS_OF}, full_cw("SELECT * FROM current_workorders")),
    "daily_machine_status_hours": (jobs.daily_machine_status_hours, {}, full_st(health.DAILY_MACHINE_STATUS_HOURS_SQL)),
    "export_machine_health_csv": (jobs.export_machine_health_csv, {}, refresh.EXPORT_MACHINE_HEALTH_SQL),
    "export_production_output_csv": (jobs.export_production_output_csv, {}, refresh.EXPORT_PRODUCTION_OUTPUT_SQL),
    "export_workorders_csv": (jobs.export_workorders_csv, {}, refresh.EXPORT_WORKORDERS_SQL),
    "export_quality_defects_csv": (jobs.export_quality_defects_csv, {}, refresh.EXPORT_QUALITY_DEFECTS_SQL),
    "read_csv_extracts": (jobs.read_csv_extracts, {"as_of": AS_OF}, refresh.READ_WORKORDER_EXTRACT_SQL.replace("current_date", AS_OF_SQL)),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def dataset(request, spark, small_dir, odd_dir):
    path = small_dir if request.param == "small" else odd_dir
    tables = Tables(spark, path)
    con = duck(path)
    for name, sql in STORED.items():
        con.execute(f"CREATE TABLE {name} AS {sql}")
    con.execute(f"CREATE TABLE current_workorders AS {maintenance._current_sql(AS_OF_SQL)}")
    yield path, con, tables
    for df in (tables.mh, tables.po, tables.mw, tables.qd, tables.cur):
        df.unpersist()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_reference_sql(dataset, name):
    _, con, tables = dataset
    plan, sql, ordered = PLANS[name]
    assert_same(plan(tables), con, sql, ordered)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, dataset, name):
    path, con, _ = dataset
    job, kwargs, sql = JOBS[name]
    assert_same(job(spark, path, **kwargs), con, sql)
