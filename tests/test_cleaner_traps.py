"""Hand-made raw rows for the cleaning traps: each test builds its own tiny log (values made up)."""

from __future__ import annotations

import datetime as dt

from millwright.plans import cleaners, maintenance, reports
from millwright.schemas import MACHINE_HEALTH, MAINTENANCE_WORKORDERS, PRODUCTION_OUTPUT, QUALITY_DEFECTS
from millwright.sources.raw import land

T0 = dt.datetime(2025, 1, 2, 8, 0)

MH = ("log_id string, machine_id string, machine_name string, location string, date string, shift string, status string, "
      "uptime_hours double, downtime_hours double, error_code string, operator_id string, notes string, loaded_at timestamp_ntz")
PO = ("record_id string, date string, shift string, line_id string, product_type string, units_planned int, "
      "units_produced int, units_failed int, operator_id string, cycle_time_min double, notes string, loaded_at timestamp_ntz")
WO = ("wo_id string, machine_id string, machine_name string, wo_type string, priority string, reported_date string, "
      "scheduled_date string, completed_date string, technician_id string, parts_used string, labor_hours double, "
      "status string, root_cause string, cost_usd double, loaded_at timestamp_ntz")
QD = ("defect_id string, date string, shift string, line_id string, machine_id string, product_type string, "
      "defect_type string, severity string, units_affected int, inspector_id string, disposition string, "
      "rework_hours double, cost_usd double, notes string, loaded_at timestamp_ntz")


def stored(spark, rows, schema, spec, as_of=None, per_row=True):
    resolver = cleaners.per_row() if per_row else cleaners.by_dictionary()
    std = cleaners.standardized(land(spark.createDataFrame(rows, schema), spec), spec, as_of, resolver)
    return cleaners.stored(std, spec)


def test_machine_health_drops_missing_ids_fills_and_dedupes(spark):
    rows = [
        ("L1", "M1", "cnc", "hall a", "2025-01-02", "day", "RUNNING", 6.0, 2.0, None, "OP1", None, T0),
        ("L1", "M1", "CNC", " Hall A", "1/2/2025", "DAY", "running", 6.0, 2.0, None, "OP1", None, T0),
        ("L2", "N/A", "cnc", "hall a", "2025-01-02", None, "Down", 8.0, None, "E1", "OP1", "x", T0),
        ("L3", "M1", "cnc", "hall a", "junk", None, "Down", 8.0, None, "E1", "OP1", "x", T0),
    ]
    for per_row in (True, False):
        out = stored(spark, rows, MH, MACHINE_HEALTH, per_row=per_row).orderBy("LOG_ID").collect()
        assert [r.LOG_ID for r in out] == ["L1", "L3"]
        assert out[0].MACHINE_NAME == "Cnc" and out[0].LOCATION == "Hall A" and out[0].SHIFT == "Day"
        assert out[0].ERROR_CODE is None and out[0].NOTES is None
        assert out[1].SHIFT == "Unknown" and out[1].DATE is None
        uptime = reports.uptime_by_machine(stored(spark, rows, MH, MACHINE_HEALTH, per_row=per_row)).collect()
        assert uptime[0].UPTIME_PCT == 87.5 and uptime[0].DOWN_COUNT == 1


def test_production_invalid_rows_and_rates(spark):
    rows = [
        ("R1", "2025-01-02", "day", "line 1", "pcb", 32, 1, 0, "OP", 1.0, None, T0),
        ("R2", "2025-01-02", "day", "line 1", "pcb", 4000, 23, 0, "OP", 1.0, None, T0),
        ("R3", "2025-01-02", "day", "line 1", "pcb", 0, 5, 5, "OP", 1.0, None, T0),
        ("R4", "2025-01-02", "day", "line 1", "pcb", 10, 5, 6, "OP", 1.0, None, T0),
        ("R5", "2025-01-02", "day", "line 1", "pcb", 10, 5, None, "OP", 1.0, None, T0),
    ]
    out = {r.RECORD_ID: r for r in stored(spark, rows, PO, PRODUCTION_OUTPUT).collect()}
    assert sorted(out) == ["R1", "R2", "R3", "R5"]
    assert out["R1"].EFFICIENCY_PCT == 3.12 and out["R2"].EFFICIENCY_PCT == 0.57 and out["R3"].EFFICIENCY_PCT is None
    assert out["R3"].PASS_RATE_PCT == 0.0 and out["R5"].PASS_RATE_PCT is None


def test_overdue_flag_and_resolution(spark):
    rows = [
        ("W1", "M1", "x", "corrective", "high", "2025-01-01", "2025-01-05", None, "T", None, 1.0, None, None, 10.0, T0),
        ("W2", "M1", "x", "corrective", "high", "2025-01-01", "2025-02-01", None, "T", None, 1.0, "open", None, 10.0, T0),
        ("W3", "M1", "x", "corrective", "high", "2025-01-01", None, None, "T", None, 1.0, "open", None, 10.0, T0),
        ("W4", "M1", "x", "corrective", "high", "2025-01-05", "2025-01-06", "2025-01-03", "T", None, 1.0, "completed ", "dust", 10.0, T0),
    ]
    out = {r.WO_ID: r for r in stored(spark, rows, WO, MAINTENANCE_WORKORDERS, as_of="2025-02-01").collect()}
    assert [out[k].OVERDUE_FLAG for k in ("W1", "W2", "W3", "W4")] == [1, 0, 0, 0]
    assert out["W4"].RESOLUTION_DAYS == -2 and out["W1"].ROOT_CAUSE == "Under Investigation"


def test_scrap_rule_runs_before_recasing_and_score_after(spark):
    rows = [
        ("D1", "2025-01-02", "day", "l", "M1", "p", "t", "CRITICAL", 1, "I", "Scrap", None, 1.0, None, T0),
        ("D2", "2025-01-02", "day", "l", "M1", "p", "t", "trivial", 1, "I", "scrap", None, 1.0, None, T0),
        ("D3", "2025-01-02", "day", "l", "M1", "p", "t", None, 1, "I", "Rework", None, 1.0, None, T0),
    ]
    out = {r.DEFECT_ID: r for r in stored(spark, rows, QD, QUALITY_DEFECTS).collect()}
    assert [out[k].REWORK_HOURS for k in ("D1", "D2", "D3")] == [0.0, None, None]
    assert [out[k].SEVERITY_SCORE for k in ("D1", "D2", "D3")] == [3, 0, 0]


def test_latest_merge_incremental_law(spark):
    t = [T0 + dt.timedelta(hours=h) for h in range(4)]
    rows = [
        ("W1", "M1", "x", "corrective", "high", "2025-01-01", "2025-01-05", None, "T", None, 0.0, "Open", None, 10.0, t[0]),
        ("W1", "M1", "x", "corrective", "high", "2025-01-01", "2025-01-05", None, "T", None, 2.0, "In Progress", None, 10.0, t[1]),
        ("W1", "M1", "x", "corrective", "high", "2025-01-01", "2025-01-05", "2025-01-04", "T", None, 3.0, "Completed", None, 20.0, t[2]),
        ("W2", "M2", "x", "preventive", "low", "2025-01-01", "2025-01-05", None, "T", None, 0.0, "Open", None, 5.0, t[3]),
        ("W2", "M2", "x", "preventive", "low", "2025-01-01", "2025-01-05", None, "T", None, 0.0, "In Progress", None, 5.0, t[3]),
    ]

    def versions(rs):
        spec = MAINTENANCE_WORKORDERS
        std = cleaners.standardized(land(spark.createDataFrame(rs, WO), spec), spec, "2025-02-01", cleaners.per_row())
        return maintenance.cleaned_versions(std)

    whole = sorted(maintenance.current_workorders(versions(rows)).collect())
    late_first = maintenance.merge_current(maintenance.merge_current(None, versions([rows[2], rows[4]])),
                                           versions([rows[0], rows[1], rows[3]]))
    assert sorted(late_first.collect()) == whole
    assert {r.WO_ID: r.STATUS for r in whole} == {"W1": "Completed", "W2": "In Progress"}
