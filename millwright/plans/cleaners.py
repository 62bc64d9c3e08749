"""The four cleaners: raw log to stored table.

Each cleaner is a lazy plan of projections, one filter and one whole-row
deduplication (the only shuffle). The steps follow a fixed order because the
order is part of the meaning: fills before title case, the scrap rule before
re-casing, the severity score after it, dedup before the load scrub.

Stages:
  standardized  per-row cleaning, plus a keep flag for the row-drop rule
  cleaned       kept rows after whole-row dedup, before the load scrub
  stored        cleaned rows after the load scrub: what reports read
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from millwright.functions.dates import parse_date
from millwright.functions.numbers import exact_sql, is_missing, nan_to_null, pct
from millwright.functions.text import READER_TOKENS, SPACE_CLASS, scrub_text, standard_label
from millwright.operators.dictionary import DictionaryResolver, Resolver
from millwright.schemas import (
    DATE_COLUMNS,
    LABEL_COLUMNS,
    MACHINE_HEALTH,
    MAINTENANCE_WORKORDERS,
    PRODUCTION_OUTPUT,
    QUALITY_DEFECTS,
    TableSpec,
)

KEEP = "__keep"
ROWS = "__rows"
ROWS_TOGETHER = 500_000  # log rows that a task compares in memory

AsOf = _dt.date | str | None


def as_of_column(as_of: AsOf) -> Column:
    """The reference day for overdue checks: a fixed date, or the run date when None."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)))


def overdue_flag(status: Column, scheduled: Column, as_of: AsOf) -> Column:
    """1 for an order not completed whose scheduled date is before the reference day, else 0."""
    return F.when(~status.eqNullSafe("Completed") & (scheduled < as_of_column(as_of)), 1).otherwise(0).cast("int")


def per_row() -> Resolver:
    """Label and date rules evaluated on every row."""
    return Resolver(standard_label, parse_date)


def by_dictionary() -> Resolver:
    """Label and date rules evaluated once per distinct text and looked up by value."""
    return DictionaryResolver(standard_label, parse_date)


def standardize_machine_health(landed: DataFrame, as_of: AsOf = None, lk: Resolver | None = None) -> DataFrame:
    c = F.col
    lk = lk or per_row()
    landed = lk.prepare(landed, LABEL_COLUMNS["machine_health"], DATE_COLUMNS["machine_health"])
    # A missing shift becomes 'Unknown', whose standard spelling is itself.
    shift = F.when(c("SHIFT").isNull(), F.lit("Unknown")).otherwise(lk.label("SHIFT"))
    return landed.select(
        c("LOG_ID"),
        c("MACHINE_ID"),
        lk.label("MACHINE_NAME").alias("MACHINE_NAME"),
        lk.label("LOCATION").alias("LOCATION"),
        lk.date("DATE").alias("DATE"),
        shift.alias("SHIFT"),
        lk.label("STATUS").alias("STATUS"),
        c("UPTIME_HOURS"),
        c("DOWNTIME_HOURS"),
        F.coalesce(c("ERROR_CODE"), F.lit("None")).alias("ERROR_CODE"),
        c("OPERATOR_ID"),
        F.coalesce(c("NOTES"), F.lit("")).alias("NOTES"),
        c("MACHINE_ID").isNotNull().alias(KEEP),
        *_passthrough(landed),
    )


def standardize_production_output(landed: DataFrame, as_of: AsOf = None, lk: Resolver | None = None) -> DataFrame:
    c = F.col
    lk = lk or per_row()
    landed = lk.prepare(landed, LABEL_COLUMNS["production_output"], DATE_COLUMNS["production_output"])
    produced = c("UNITS_PRODUCED").cast(DoubleType())
    failed = c("UNITS_FAILED").cast(DoubleType())
    invalid = F.coalesce(c("UNITS_FAILED") > c("UNITS_PRODUCED"), F.lit(False))
    return landed.select(
        c("RECORD_ID"),
        lk.date("DATE").alias("DATE"),
        lk.label("SHIFT").alias("SHIFT"),
        lk.label("LINE_ID").alias("LINE_ID"),
        lk.label("PRODUCT_TYPE").alias("PRODUCT_TYPE"),
        c("UNITS_PLANNED"),
        c("UNITS_PRODUCED"),
        c("UNITS_FAILED"),
        c("OPERATOR_ID"),
        c("CYCLE_TIME_MIN"),
        F.coalesce(c("NOTES"), F.lit("")).alias("NOTES"),
        pct(produced - failed, produced).alias("PASS_RATE_PCT"),
        pct(produced, c("UNITS_PLANNED")).alias("EFFICIENCY_PCT"),
        (~invalid).alias(KEEP),
        *_passthrough(landed),
    )


def standardize_maintenance_workorders(landed: DataFrame, as_of: AsOf = None, lk: Resolver | None = None) -> DataFrame:
    c = F.col
    lk = lk or per_row()
    landed = lk.prepare(landed, LABEL_COLUMNS["maintenance_workorders"], DATE_COLUMNS["maintenance_workorders"])
    reported = lk.date("REPORTED_DATE")
    scheduled = lk.date("SCHEDULED_DATE")
    completed = lk.date("COMPLETED_DATE")
    status = lk.label("STATUS")
    return landed.select(
        c("WO_ID"),
        c("MACHINE_ID"),
        lk.label("MACHINE_NAME").alias("MACHINE_NAME"),
        lk.label("WO_TYPE").alias("WO_TYPE"),
        lk.label("PRIORITY").alias("PRIORITY"),
        reported.alias("REPORTED_DATE"),
        scheduled.alias("SCHEDULED_DATE"),
        completed.alias("COMPLETED_DATE"),
        c("TECHNICIAN_ID"),
        lk.label("PARTS_USED").alias("PARTS_USED"),
        c("LABOR_HOURS"),
        status.alias("STATUS"),
        F.coalesce(c("ROOT_CAUSE"), F.lit("Under Investigation")).alias("ROOT_CAUSE"),
        c("COST_USD"),
        F.datediff(completed, reported).cast("int").alias("RESOLUTION_DAYS"),
        overdue_flag(status, scheduled, as_of).alias("OVERDUE_FLAG"),
        F.lit(True).alias(KEEP),
        *_passthrough(landed),
    )


def standardize_quality_defects(landed: DataFrame, as_of: AsOf = None, lk: Resolver | None = None) -> DataFrame:
    c = F.col
    lk = lk or per_row()
    landed = lk.prepare(landed, LABEL_COLUMNS["quality_defects"], DATE_COLUMNS["quality_defects"])
    # The scrap rule reads the raw disposition, before re-casing: only exact 'Scrap' fills.
    rework = F.when(is_missing("REWORK_HOURS") & (c("DISPOSITION") == "Scrap"), F.lit(0.0)).otherwise(c("REWORK_HOURS"))
    severity = lk.label("SEVERITY")
    # Severity score of the standardized label.
    score = F.when(severity == "Critical", 3).when(severity == "Major", 2).when(severity == "Minor", 1).otherwise(0)
    return landed.select(
        c("DEFECT_ID"),
        lk.date("DATE").alias("DATE"),
        lk.label("SHIFT").alias("SHIFT"),
        lk.label("LINE_ID").alias("LINE_ID"),
        c("MACHINE_ID"),
        lk.label("PRODUCT_TYPE").alias("PRODUCT_TYPE"),
        lk.label("DEFECT_TYPE").alias("DEFECT_TYPE"),
        severity.alias("SEVERITY"),
        c("UNITS_AFFECTED"),
        c("INSPECTOR_ID"),
        lk.label("DISPOSITION").alias("DISPOSITION"),
        rework.alias("REWORK_HOURS"),
        c("COST_USD"),
        F.coalesce(c("NOTES"), F.lit("")).alias("NOTES"),
        score.cast("int").alias("SEVERITY_SCORE"),
        F.lit(True).alias(KEEP),
        *_passthrough(landed),
    )


def _passthrough(landed: DataFrame) -> list[Column]:
    return [F.col("loaded_at")] if "loaded_at" in landed.columns else []


STANDARDIZERS = {
    MACHINE_HEALTH.name: standardize_machine_health,
    PRODUCTION_OUTPUT.name: standardize_production_output,
    MAINTENANCE_WORKORDERS.name: standardize_maintenance_workorders,
    QUALITY_DEFECTS.name: standardize_quality_defects,
}


def standardized(landed: DataFrame, spec: TableSpec, as_of: AsOf = None, lk: Resolver | None = None) -> DataFrame:
    """Per-row cleaning of a landed log: stored columns, the keep flag and loaded_at if present."""
    return STANDARDIZERS[spec.name](landed, as_of, lk)


def scrub(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The load scrub: nan/nat/none/blank text and NaN numbers become null; other columns pass."""
    out = []
    for col in spec.columns:
        if isinstance(col.dtype, StringType):
            out.append(scrub_text(col.name).alias(col.name))
        elif isinstance(col.dtype, DoubleType):
            out.append(nan_to_null(col.name).alias(col.name))
        else:
            out.append(F.col(col.name))
    extra = [F.col(c) for c in df.columns if c not in spec.column_names]
    return df.select(*out, *extra)


def parts_for(log: DataFrame) -> int:
    """Number of parts in which the rows of a log can be compared without spilling."""
    return 1 + log.count() // ROWS_TOGETHER


def _equal_together(rows: DataFrame, spec: TableSpec, parts: int | None) -> DataFrame:
    """Rows dealt so that equal ones meet, before anything is grouped; `parts` follows the log, by default the session.

    Few rows have copies, so grouping them where they are read would fill the memory of those tasks, spill, and save nothing.
    """
    columns = [c.name for c in spec.columns if not isinstance(c.dtype, DoubleType)]
    return rows.repartition(parts, *columns) if parts else rows.repartition(*columns)


def cleaned(standard: DataFrame, spec: TableSpec, parts: int | None = None) -> DataFrame:
    """Kept rows, one per set of rows equal in every stored column (nulls equal), before the scrub."""
    return _equal_together(standard.where(F.col(KEEP)).select(*spec.column_names), spec, parts).dropDuplicates()


def stored(standard: DataFrame, spec: TableSpec, parts: int | None = None) -> DataFrame:
    """The stored table: cleaned rows after the load scrub."""
    return scrub(cleaned(standard, spec, parts), spec)


def missing_count(spec: TableSpec, name: str, within: Column) -> Column:
    col = next(c for c in spec.columns if c.name == name)
    test = is_missing(name) if isinstance(col.dtype, DoubleType) else F.col(name).isNull()
    return F.count_if(within & test)


def counted_groups(standard: DataFrame, spec: TableSpec, parts: int | None = None) -> DataFrame:
    """Whole-row groups with their multiplicity; dropped rows form their own groups (keep false)."""
    rows = _equal_together(standard.select(*spec.column_names, KEEP), spec, parts)
    return rows.groupBy(*spec.column_names, KEEP).agg(F.count(F.lit(1)).alias(ROWS))


def audit_aggregates(spec: TableSpec) -> list[Column]:
    keep = F.col(KEEP)
    return [
        F.coalesce(F.sum(ROWS), F.lit(0)).cast("long").alias("ROWS_BEFORE"),
        F.count_if(keep).cast("long").alias("ROWS_AFTER"),
        *[missing_count(spec, n, keep).cast("long").alias(n) for n in spec.column_names],
    ]


def audit_frame(standard: DataFrame, spec: TableSpec, parts: int | None = None) -> DataFrame:
    """Rows before, after and dropped, and nulls left per column, as a lazy DataFrame.

    One aggregation over the whole-row groups gives every figure, so the audit
    costs the same single shuffle as the dedup itself.
    """
    totals = counted_groups(standard, spec, parts).agg(*audit_aggregates(spec))
    return audit_rows_from_totals(totals, spec)


def audit_rows_from_totals(totals: DataFrame, spec: TableSpec) -> DataFrame:
    names = spec.column_names
    any_nulls = F.greatest(*[F.col(n) for n in names]) > 0
    long_form = totals.withColumn("__any", any_nulls).unpivot(
        ["ROWS_BEFORE", "ROWS_AFTER", "__any"], names, "COLUMN_NAME", "NULL_COUNT"
    )
    keep_row = (F.col("NULL_COUNT") > 0) | (~F.col("__any") & (F.col("COLUMN_NAME") == names[0]))
    return long_form.where(keep_row).select(
        F.lit(spec.name).alias("TABLE_NAME"),
        "ROWS_BEFORE",
        "ROWS_AFTER",
        (F.col("ROWS_BEFORE") - F.col("ROWS_AFTER")).alias("ROWS_DROPPED"),
        F.when(F.col("__any"), F.col("COLUMN_NAME")).alias("COLUMN_NAME"),
        F.when(F.col("__any"), F.col("NULL_COUNT")).alias("NULL_COUNT"),
    )


def observed_stored(standard: DataFrame, spec: TableSpec, parts: int | None = None) -> tuple[DataFrame, Observation]:
    """The stored table with the audit attached as observed metrics.

    The metrics sit right after the dedup aggregate, in the stage that writes the
    table, so they are collected once per committed partition and the write
    needs no extra pass over the data.
    """
    observation = Observation(f"audit_{spec.name}")
    groups = counted_groups(standard, spec, parts).observe(observation, *audit_aggregates(spec))
    table = scrub(groups.where(F.col(KEEP)).select(*spec.column_names), spec)
    return table, observation


def audit_from_metrics(spark: SparkSession, spec: TableSpec, metrics: dict) -> DataFrame:
    """Audit rows from observed metrics (a handful of numbers, one per column)."""
    before, after = int(metrics.get("ROWS_BEFORE") or 0), int(metrics.get("ROWS_AFTER") or 0)
    rows = [
        (spec.name, before, after, before - after, n, int(metrics[n]))
        for n in spec.column_names
        if int(metrics.get(n) or 0) > 0
    ] or [(spec.name, before, after, before - after, None, None)]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


AUDIT_SCHEMA = (
    "TABLE_NAME string, ROWS_BEFORE bigint, ROWS_AFTER bigint, ROWS_DROPPED bigint, "
    "COLUMN_NAME string, NULL_COUNT bigint"
)


# ---------------------------------------------------------------------------
# Reference SQL for DuckDB: the same four cleaners, used by the tests as an
# independent statement of what the stored tables hold.

_S = SPACE_CLASS.replace(r"\x0B", r"\x0b").replace(r"\x1C-\x1F", r"\x1c-\x1f").replace(r"\x85", r"\x{85}")
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in READER_TOKENS)
_MON_SQL = "(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END)"


def _label(c: str) -> str:
    stripped = f"regexp_replace({c}, '^{_S}+|{_S}+$', '', 'g')"
    title = (
        f"array_to_string(list_transform(regexp_extract_all({stripped}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda p: upper(p[1]) || lower(p[2:])), '')"
    )
    return f"nullif({title}, 'Nan')"


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_full_match({c}, '\\d{{1,2}}-{_MON_SQL}-\\d{{4}}') THEN try_strptime({c}, '%d-%b-%Y')::DATE "
        f"WHEN regexp_full_match({c}, '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') THEN try_strptime({c}, '%Y/%m/%d')::DATE "
        f"WHEN regexp_full_match({c}, '{_MON_SQL} \\d{{1,2}}, \\d{{4}}') THEN try_strptime({c}, '%b %d, %Y')::DATE "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} ([01]?\\d|2[0-3]):[0-5]\\d:[0-5]\\d') "
        f"THEN try_strptime(split_part({c}, ' ', 1), '%Y-%m-%d')::DATE END)"
    )


def _scrub_text(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_S}*(?i:nan|nat|none)?{_S}*') THEN NULL ELSE {c} END) AS {c}"


def is_nan_sql(c: str) -> str:
    """NaN test for DuckDB through the text form: isnan can be folded away from Parquet statistics."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def _scrub_num(c: str) -> str:
    return f"(CASE WHEN {is_nan_sql(c)} THEN NULL ELSE {c} END) AS {c}"


def _pct(num: str, den: str) -> str:
    return f"(round_even(({num}) / nullif({den}, 0) * 100 * 100, 0) / 100)"


def _scrub_select(spec: TableSpec) -> str:
    parts = []
    for col in spec.columns:
        if isinstance(col.dtype, StringType):
            parts.append(_scrub_text(col.name))
        elif isinstance(col.dtype, DoubleType):
            parts.append(_scrub_num(col.name))
        else:
            parts.append(col.name)
    return ", ".join(parts)


def standardized_machine_health_sql() -> str:
    shift = _label(f"coalesce({_tok('shift')}, 'Unknown')")
    return (
        f"SELECT {_tok('log_id')} AS LOG_ID, {_tok('machine_id')} AS MACHINE_ID, "
        f"{_label(_tok('machine_name'))} AS MACHINE_NAME, {_label(_tok('location'))} AS LOCATION, "
        f"{_date(_tok('date'))} AS DATE, {shift} AS SHIFT, "
        f"{_label(_tok('status'))} AS STATUS, uptime_hours AS UPTIME_HOURS, downtime_hours AS DOWNTIME_HOURS, "
        f"coalesce({_tok('error_code')}, 'None') AS ERROR_CODE, {_tok('operator_id')} AS OPERATOR_ID, "
        f"coalesce({_tok('notes')}, '') AS NOTES, loaded_at FROM machine_health_log"
    )


def standardized_production_output_sql() -> str:
    p, f = "CAST(units_produced AS DOUBLE)", "CAST(units_failed AS DOUBLE)"
    return (
        f"SELECT {_tok('record_id')} AS RECORD_ID, {_date(_tok('date'))} AS DATE, {_label(_tok('shift'))} AS SHIFT, "
        f"{_label(_tok('line_id'))} AS LINE_ID, {_label(_tok('product_type'))} AS PRODUCT_TYPE, "
        "units_planned AS UNITS_PLANNED, units_produced AS UNITS_PRODUCED, units_failed AS UNITS_FAILED, "
        f"{_tok('operator_id')} AS OPERATOR_ID, cycle_time_min AS CYCLE_TIME_MIN, coalesce({_tok('notes')}, '') AS NOTES, "
        f"{_pct(f'{p} - {f}', p)} AS PASS_RATE_PCT, {_pct(p, 'CAST(units_planned AS DOUBLE)')} AS EFFICIENCY_PCT, "
        "coalesce(units_failed > units_produced, false) AS invalid, loaded_at FROM production_output_log"
    )


def standardized_maintenance_workorders_sql(as_of_sql: str = "current_date") -> str:
    status = _label(_tok("status"))
    rep, sch, com = _date(_tok("reported_date")), _date(_tok("scheduled_date")), _date(_tok("completed_date"))
    return (
        f"SELECT {_tok('wo_id')} AS WO_ID, {_tok('machine_id')} AS MACHINE_ID, {_label(_tok('machine_name'))} AS MACHINE_NAME, "
        f"{_label(_tok('wo_type'))} AS WO_TYPE, {_label(_tok('priority'))} AS PRIORITY, {rep} AS REPORTED_DATE, "
        f"{sch} AS SCHEDULED_DATE, {com} AS COMPLETED_DATE, {_tok('technician_id')} AS TECHNICIAN_ID, "
        f"{_label(_tok('parts_used'))} AS PARTS_USED, labor_hours AS LABOR_HOURS, {status} AS STATUS, "
        f"coalesce({_tok('root_cause')}, 'Under Investigation') AS ROOT_CAUSE, cost_usd AS COST_USD, "
        f"CAST(datediff('day', {rep}, {com}) AS INTEGER) AS RESOLUTION_DAYS, "
        f"CAST(CASE WHEN {status} IS DISTINCT FROM 'Completed' AND {sch} < {as_of_sql} THEN 1 ELSE 0 END AS INTEGER) AS OVERDUE_FLAG, "
        "loaded_at FROM maintenance_workorder_log"
    )


def standardized_quality_defects_sql() -> str:
    sev = _label(_tok("severity"))
    rework = (
        f"(CASE WHEN (rework_hours IS NULL OR {is_nan_sql('rework_hours')}) AND {_tok('disposition')} = 'Scrap' "
        "THEN 0.0 ELSE rework_hours END)"
    )
    return (
        f"SELECT {_tok('defect_id')} AS DEFECT_ID, {_date(_tok('date'))} AS DATE, {_label(_tok('shift'))} AS SHIFT, "
        f"{_label(_tok('line_id'))} AS LINE_ID, {_tok('machine_id')} AS MACHINE_ID, "
        f"{_label(_tok('product_type'))} AS PRODUCT_TYPE, {_label(_tok('defect_type'))} AS DEFECT_TYPE, {sev} AS SEVERITY, "
        f"units_affected AS UNITS_AFFECTED, {_tok('inspector_id')} AS INSPECTOR_ID, "
        f"{_label(_tok('disposition'))} AS DISPOSITION, {rework} AS REWORK_HOURS, cost_usd AS COST_USD, "
        f"coalesce({_tok('notes')}, '') AS NOTES, "
        f"CAST(CASE {sev} WHEN 'Critical' THEN 3 WHEN 'Major' THEN 2 WHEN 'Minor' THEN 1 ELSE 0 END AS INTEGER) AS SEVERITY_SCORE, "
        "loaded_at FROM quality_defect_log"
    )


def _stored_sql(spec: TableSpec, standardized_sql: str, keep: str) -> str:
    cols = ", ".join(spec.column_names)
    return f"SELECT {_scrub_select(spec)} FROM (SELECT DISTINCT {cols} FROM ({standardized_sql}) WHERE {keep})"


def stored_tables_sql(as_of_sql: str = "current_date") -> dict[str, str]:
    """DuckDB SQL of the four stored tables over the raw logs registered under their names."""
    return {
        "machine_health": _stored_sql(MACHINE_HEALTH, standardized_machine_health_sql(), "MACHINE_ID IS NOT NULL"),
        "production_output": _stored_sql(PRODUCTION_OUTPUT, standardized_production_output_sql(), "NOT invalid"),
        "maintenance_workorders": _stored_sql(
            MAINTENANCE_WORKORDERS, standardized_maintenance_workorders_sql(as_of_sql), "true"
        ),
        "quality_defects": _stored_sql(QUALITY_DEFECTS, standardized_quality_defects_sql(), "true"),
    }


def with_stored_tables(sql: str, as_of_sql: str = "current_date") -> str:
    """Prefix a DuckDB query over the stored table names with CTEs that compute them from the raw logs.

    Sums and means of the stored double columns in the query are taken in
    millionths, the exact accumulation the Spark plans use.
    """
    ctes = ", ".join(f"{name} AS ({body})" for name, body in stored_tables_sql(as_of_sql).items())
    body = exact_sql(sql).strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes}, {body[4:].lstrip()}"
    return f"WITH {ctes} {body}"
