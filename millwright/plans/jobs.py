"""Runnable jobs: each takes a Spark session and the folder holding the raw logs.

A job reads the four raw logs (``machine_health_log``, ``production_output_log``,
``maintenance_workorder_log``, ``quality_defect_log``, Parquet) from
``source_dir`` and returns a DataFrame. Jobs that persist results write to a
versioned table store in the cluster's shared folder (``spark.checkpoint.dir``),
one store per source folder, unless a store is passed in.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millwright.plans import (
    analytics,
    changes,
    cleaners,
    cross,
    current,
    dashboards,
    health,
    history,
    incremental,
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
from millwright.plans.cleaners import AsOf
from millwright.plans.floor import FloorData
from millwright.schemas import MACHINE_HEALTH, MAINTENANCE_WORKORDERS, PRODUCTION_OUTPUT, QUALITY_DEFECTS, TABLES
from millwright.sources.store import TableStore, default_store_root


def source_store(spark: SparkSession, source_dir: str, root: str | None = None) -> TableStore:
    """The table store belonging to one raw source folder."""
    base = root or default_store_root(spark)
    clean = source_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "source"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return TableStore(spark, f"{base}/{tag}-{digest}")


def _floor(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> FloorData:
    return FloorData(spark, source_dir, as_of, published=store)


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    floor = _floor(spark, source_dir)
    return {spec.log: floor.raw(spec) for spec in TABLES}


def _landed(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    floor = _floor(spark, source_dir)
    return {spec.log: floor.landed(spec) for spec in TABLES}


def current_workorders_frame(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current work orders of the whole log, as a lazy plan (no store involved)."""
    floor = _floor(spark, source_dir, as_of)
    return maintenance.current_workorders(maintenance.cleaned_versions(floor.standardized(MAINTENANCE_WORKORDERS)))


# -- raw-log checks ----------------------------------------------------------

def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_checks.normalize_headers(spark, _raw(spark, source_dir))


def parse_raw_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_checks.parse_raw_dates(_raw(spark, source_dir))


def standardize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_checks.standardize_labels(_raw(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    floor = _floor(spark, source_dir, as_of)
    parts = {spec.name: cleaners.parts_for(floor.raw(spec)) for spec in TABLES}
    return raw_checks.cleaning_audit({spec.name: floor.standardized(spec) for spec in TABLES}, parts)


def raw_log_validation(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rule counts per raw log; rows the cleaners drop are written to the quarantine tables."""
    landed = _landed(spark, source_dir)
    refresh.write_quarantine(store or source_store(spark, source_dir), raw_checks.quarantine_rows(_raw(spark, source_dir)))
    return raw_checks.validation_rules(landed)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_checks.late_arrival_report(_landed(spark, source_dir))


# -- cleaners and the nightly refresh -----------------------------------------

def clean_machine_health(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    return refresh.clean_table(spark, source_dir, MACHINE_HEALTH, as_of, store or source_store(spark, source_dir))


def clean_production_output(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    return refresh.clean_table(spark, source_dir, PRODUCTION_OUTPUT, as_of, store or source_store(spark, source_dir))


def clean_maintenance_workorders(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                                 store: TableStore | None = None) -> DataFrame:
    return refresh.clean_table(spark, source_dir, MAINTENANCE_WORKORDERS, as_of, store or source_store(spark, source_dir))


def clean_quality_defects(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    return refresh.clean_table(spark, source_dir, QUALITY_DEFECTS, as_of, store or source_store(spark, source_dir))


def full_refresh(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None,
                 jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    return refresh.full_refresh(spark, source_dir, as_of, store or source_store(spark, source_dir), jdbc_url, jdbc_properties)


def run_sql_script(spark: SparkSession, source_dir: str, script: str = sql_scripts.VERIFICATION_SCRIPT, as_of: AsOf = None,
                   store: TableStore | None = None) -> DataFrame:
    """Answer a script of SQL questions on the published stored tables and keep every result."""
    store = store or source_store(spark, source_dir)
    refresh.published_tables(spark, source_dir, store, as_of)
    return sql_scripts.run_script(store, script, as_of)


def dashboard_refresh(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """Build every card and chart feed of the dashboards from the published stored tables; return the cards."""
    store = store or source_store(spark, source_dir)
    return dashboards.refresh_dashboards(store, refresh.published_tables(spark, source_dir, store, as_of))


def dashboard_selections(spark: SparkSession, source_dir: str, chosen: Sequence[selections.Selection] = selections.DEFAULT,
                         as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """Store partial results of the published tables, then answer the cards of any slicer choices from them alone."""
    store = store or source_store(spark, source_dir)
    selections.store_partial_results(store, refresh.published_tables(spark, source_dir, store, as_of))
    return selections.answer(store, chosen)


def star_schema(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """Publish the stored tables as facts with shared dimensions; return how each table uses them."""
    store = store or source_store(spark, source_dir)
    return star.build_star(store, refresh.published_tables(spark, source_dir, store, as_of))


def refresh_changes(spark: SparkSession, source_dir: str, start: _dt.datetime = _dt.datetime(2025, 10, 1), end: _dt.datetime = _dt.datetime(2025, 11, 1),
                    store: TableStore | None = None) -> DataFrame:
    """Write the rows that turn the stored tables of one time into those of another; return their numbers per day."""
    return changes.refresh_changes(store or source_store(spark, source_dir), _floor(spark, source_dir), start, end)


def extract_reconciliation(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """Export the CSV extracts anew and compare every dashboard card over them with the one over the stored tables."""
    store = store or source_store(spark, source_dir)
    stored = refresh.published_tables(spark, source_dir, store, as_of)
    return dashboards.reconcile(stored, refresh.extracts_with_measures(spark, source_dir, store, as_of))


def table_row_counts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return reports.table_row_counts(f.machine_health, f.production_output, f.maintenance_workorders, f.quality_defects)


# -- CSV extracts ---------------------------------------------------------------

def export_machine_health_csv(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return refresh.export_csv(spark, source_dir, MACHINE_HEALTH, store or source_store(spark, source_dir))


def export_production_output_csv(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return refresh.export_csv(spark, source_dir, PRODUCTION_OUTPUT, store or source_store(spark, source_dir))


def export_workorders_csv(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return refresh.export_csv(spark, source_dir, MAINTENANCE_WORKORDERS, store or source_store(spark, source_dir))


def export_quality_defects_csv(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return refresh.export_csv(spark, source_dir, QUALITY_DEFECTS, store or source_store(spark, source_dir))


def read_csv_extracts(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """Write the work-order extract, then read it back typed with the derived dashboard columns."""
    store = store or source_store(spark, source_dir)
    refresh.export_csv(spark, source_dir, MAINTENANCE_WORKORDERS, store)
    return refresh.read_workorder_extract(spark, f"{store.root}/{refresh.extract_folder(MAINTENANCE_WORKORDERS)}", as_of)


# -- verification reports -------------------------------------------------------

def uptime_by_machine(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return reports.uptime_by_machine(_floor(spark, source_dir, store=store).machine_health)


def efficiency_by_line(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return reports.efficiency_by_line(_floor(spark, source_dir, store=store).production_output)


def workorders_by_status(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return reports.workorders_by_status(_floor(spark, source_dir, store=store).maintenance_workorders)


def top_defects(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return reports.top_defects(_floor(spark, source_dir, store=store).quality_defects)


# -- machine health ---------------------------------------------------------------

def health_cards(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.health_cards(_floor(spark, source_dir, store=store).machine_health)


def uptime_hours_by_machine(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.uptime_hours_by_machine(_floor(spark, source_dir, store=store).machine_health)


def health_status_share(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.health_status_share(_floor(spark, source_dir, store=store).machine_health)


def productive_share(spark: SparkSession, source_dir: str, target: float = 85.0, store: TableStore | None = None) -> DataFrame:
    return health.productive_share(_floor(spark, source_dir, store=store).machine_health, target)


def health_sliced(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.health_sliced(_floor(spark, source_dir, store=store).machine_health)


def error_code_frequency(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.error_code_frequency(_floor(spark, source_dir, store=store).machine_health)


def downtime_by_error_code(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.downtime_by_error_code(_floor(spark, source_dir, store=store).machine_health)


def daily_machine_status_hours(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Compute the daily machine fact, write it partitioned by month and return it as written."""
    daily = health.daily_machine_status_hours(_floor(spark, source_dir).machine_health)
    return refresh.write_daily_machine_status(store or source_store(spark, source_dir), daily)


def weekly_uptime_trend(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.weekly_uptime_trend(_floor(spark, source_dir, store=store).machine_health)


def health_slice_cube(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.health_slice_cube(_floor(spark, source_dir, store=store).machine_health)


def downtime_anomalies(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.downtime_anomalies(_floor(spark, source_dir, store=store).machine_health)


def approx_daily_active_machines(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return health.approx_daily_active_machines(_floor(spark, source_dir, store=store).machine_health)


# -- production ---------------------------------------------------------------------

def daily_production(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return production.daily_production(_floor(spark, source_dir, store=store).production_output)


def produced_vs_planned(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return production.produced_vs_planned(_floor(spark, source_dir, store=store).production_output)


def production_cards(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return production.production_cards(_floor(spark, source_dir, store=store).production_output)


def production_sliced(spark: SparkSession, source_dir: str, shifts: Sequence[str] = ("Night",),
                      start: str = "2025-04-01", end: str = "2025-06-30", store: TableStore | None = None) -> DataFrame:
    return production.production_sliced(_floor(spark, source_dir, store=store).production_output, shifts, start, end)


def operator_performance(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return production.operator_performance(_floor(spark, source_dir, store=store).production_output)


def first_pass_yield_by_product(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return production.first_pass_yield_by_product(_floor(spark, source_dir, store=store).production_output)


def monthly_production_rollup(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return production.monthly_production_rollup(_floor(spark, source_dir, store=store).production_output)


def rolling_line_efficiency(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return production.rolling_line_efficiency(_floor(spark, source_dir, store=store).production_output)


def approx_cycle_time_quantiles(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return production.approx_cycle_time_quantiles(_floor(spark, source_dir, store=store).production_output)


# -- maintenance -------------------------------------------------------------------

def workorder_cards(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    return maintenance.workorder_cards(_floor(spark, source_dir, as_of, store).maintenance_workorders)


def workorder_status_share(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return maintenance.workorder_status_share(_floor(spark, source_dir, store=store).maintenance_workorders)


def workorders_by_type(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return maintenance.workorders_by_type(_floor(spark, source_dir, store=store).maintenance_workorders)


def workorder_detail(spark: SparkSession, source_dir: str, priorities: Sequence[str] | None = None,
                     as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    return maintenance.workorder_detail(_floor(spark, source_dir, as_of, store).maintenance_workorders, priorities)


def workorders_sliced(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    return maintenance.workorders_sliced(_floor(spark, source_dir, as_of, store).maintenance_workorders)


def workorder_latest_merge(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                           store: TableStore | None = None) -> DataFrame:
    """Merge every landed work-order version into the stored current-state table and return it."""
    store = store or source_store(spark, source_dir)
    floor = _floor(spark, source_dir, as_of)
    return current.merge_into_store(store, maintenance.cleaned_versions(floor.standardized(MAINTENANCE_WORKORDERS)), as_of=as_of)


def workorder_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Add every landed work-order version to the stored history and return all periods."""
    versions = maintenance.cleaned_versions(_floor(spark, source_dir).standardized(MAINTENANCE_WORKORDERS))
    return history.merge_history(store or source_store(spark, source_dir), versions)


def workorder_status_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance.workorder_status_durations(_floor(spark, source_dir).standardized(MAINTENANCE_WORKORDERS))


def workorder_backlog_daily(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return maintenance.workorder_backlog_daily(current_workorders_frame(spark, source_dir, as_of))


def workorder_sla_by_priority(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return maintenance.workorder_sla_by_priority(current_workorders_frame(spark, source_dir, as_of))


def overdue_aging(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return maintenance.overdue_aging(current_workorders_frame(spark, source_dir, as_of), as_of)


def technician_workload(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return maintenance.technician_workload(current_workorders_frame(spark, source_dir, as_of))


def repeat_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance.repeat_failures(current_workorders_frame(spark, source_dir))


def machine_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance.machine_reliability(current_workorders_frame(spark, source_dir))


def parts_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance.parts_usage(current_workorders_frame(spark, source_dir))


def approx_resolution_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance.approx_resolution_quantiles(current_workorders_frame(spark, source_dir))


# -- quality -------------------------------------------------------------------------

def defect_cards(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.defect_cards(_floor(spark, source_dir, store=store).quality_defects)


def defects_by_type(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.defects_by_type(_floor(spark, source_dir, store=store).quality_defects)


def defects_by_machine(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.defects_by_machine(_floor(spark, source_dir, store=store).quality_defects)


def defects_by_severity(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.defects_by_severity(_floor(spark, source_dir, store=store).quality_defects)


def defect_highlights(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.defect_highlights(_floor(spark, source_dir, store=store).quality_defects)


def defects_sliced(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.defects_sliced(_floor(spark, source_dir, store=store).quality_defects)


def defect_pareto(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.defect_pareto(_floor(spark, source_dir, store=store).quality_defects)


def scrap_and_rework_cost(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.scrap_and_rework_cost(_floor(spark, source_dir, store=store).quality_defects)


def inspector_summary(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    return quality.inspector_summary(_floor(spark, source_dir, store=store).quality_defects)


def defect_audit_sample(spark: SparkSession, source_dir: str, k: int = 20, seed: int = 17, store: TableStore | None = None) -> DataFrame:
    return quality.defect_audit_sample(_floor(spark, source_dir, store=store).quality_defects, k, seed)


# -- across tables ---------------------------------------------------------------------

def defects_vs_uptime(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.defects_vs_uptime(f.machine_health, f.quality_defects)


def machine_scorecard(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, as_of, store)
    return cross.machine_scorecard(f.machine_health, current_workorders_frame(spark, source_dir, as_of), f.quality_defects)


def shift_comparison(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.shift_comparison(f.production_output, f.quality_defects, f.machine_health)


def defect_rate_by_line_day(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.defect_rate_by_line_day(f.production_output, f.quality_defects)


def maintenance_vs_downtime(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.maintenance_vs_downtime(f.machine_health, current_workorders_frame(spark, source_dir))


def downtime_by_overdue_orders(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.downtime_by_overdue_orders(f.machine_health, current_workorders_frame(spark, source_dir))


def machine_dimension(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return star.machine_dimension(f.machine_health, f.maintenance_workorders, f.quality_defects)


def line_output_vs_downtime(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.line_output_vs_downtime(f.production_output, f.machine_health, spark.read.parquet(f"{source_dir}/machine_lines.parquet"))


def maintenance_effect(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Compare machines before and after their completed orders, as the stored history of work orders has them."""
    f = _floor(spark, source_dir, store=store)
    return cross.maintenance_effect(workorder_history(spark, source_dir, store), f.machine_health, f.quality_defects)


def machine_name_conflicts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.machine_name_conflicts(f.machine_health, f.maintenance_workorders)


def orphan_machine_refs(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.orphan_machine_refs(f.machine_health, f.maintenance_workorders, f.quality_defects)


def conflicting_record_ids(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, as_of, store)
    return cross.conflicting_record_ids({spec.name: (f.stored(spec), spec.id_column) for spec in TABLES})


def slicer_options(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    f = _floor(spark, source_dir, store=store)
    return cross.slicer_options({spec.name: f.stored(spec) for spec in TABLES})



def incremental_machine_health_load(spark: SparkSession, source_dir: str, cutoff=None, as_of: AsOf = None,
                                    store: TableStore | None = None) -> DataFrame:
    """Add newly landed machine-health rows to the incrementally kept table and return the table."""
    return incremental.run_incremental_load(spark, source_dir, store or source_store(spark, source_dir), cutoff, as_of)


def oee_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _floor(spark, source_dir)
    return analytics.oee_by_line(f.machine_health, f.production_output, spark.read.parquet(f"{source_dir}/machine_lines.parquet"))


def machine_failure_risk(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """Chance of a breakdown per machine, learned from the reviews in `machine_outcomes`."""
    f = _floor(spark, source_dir, as_of, store)
    outcomes = spark.read.parquet(f"{source_dir}/machine_outcomes.parquet")
    return analytics.machine_failure_risk(f.machine_health, current_workorders_frame(spark, source_dir, as_of), outcomes, as_of)
