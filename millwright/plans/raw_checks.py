"""Checks over the raw logs: header mapping, date and label dictionaries, audits, validation, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.dates import parse_date
from millwright.functions.numbers import pct
from millwright.functions.rows import row_hash
from millwright.functions.text import reader_null, standard_label
from millwright.operators.headers import header_map, header_report
from millwright.plans import cleaners
from millwright.schemas import LOADED_AT, MACHINE_HEALTH, MAINTENANCE_WORKORDERS, PRODUCTION_OUTPUT, QUALITY_DEFECTS, TABLES

RAW_DATE_COLUMNS = {
    "machine_health_log": ("date",),
    "production_output_log": ("date",),
    "maintenance_workorder_log": ("reported_date", "scheduled_date", "completed_date"),
    "quality_defect_log": ("date",),
}

RAW_LABEL_COLUMNS = {
    "machine_health_log": ("machine_name", "status", "location", "shift"),
    "production_output_log": ("shift", "line_id", "product_type"),
    "maintenance_workorder_log": ("wo_type", "priority", "status", "machine_name", "parts_used"),
    "quality_defect_log": ("shift", "line_id", "product_type", "defect_type", "severity", "disposition"),
}


def normalize_headers(spark: SparkSession, raw_logs: dict[str, DataFrame]) -> DataFrame:
    """One row per raw column (landing metadata excluded) with its stored name; a collision fails the job."""
    rows = [
        (log, name, i + 1)
        for log, df in raw_logs.items()
        for i, name in enumerate(df.columns)
        if name != LOADED_AT
    ]
    names = spark.createDataFrame(rows, "TABLE_NAME string, RAW_NAME string, ORDINAL int")
    return header_report(names)


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_raw_dates(raw_logs: dict[str, DataFrame]) -> DataFrame:
    """Every distinct non-null raw date text with the date it reads as, or null."""
    texts = _stack([
        raw_logs[log].select(F.col(c).alias("RAW_TEXT")) for log, cols in RAW_DATE_COLUMNS.items() for c in cols
    ]).where(F.col("RAW_TEXT").isNotNull()).distinct()
    return texts.select("RAW_TEXT", parse_date("RAW_TEXT").alias("PARSED_DATE"))


PARSE_RAW_DATES_SQL = (
    "SELECT RAW_TEXT, " + cleaners._date("RAW_TEXT") + " AS PARSED_DATE FROM (SELECT DISTINCT RAW_TEXT FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS RAW_TEXT FROM {log}" for log, cols in RAW_DATE_COLUMNS.items() for c in cols)
    + ") WHERE RAW_TEXT IS NOT NULL)"
)


def standardize_labels(raw_logs: dict[str, DataFrame]) -> DataFrame:
    """Every distinct non-null raw label text with its standard spelling."""
    texts = _stack([
        raw_logs[log].select(F.col(c).alias("RAW_TEXT")) for log, cols in RAW_LABEL_COLUMNS.items() for c in cols
    ]).where(F.col("RAW_TEXT").isNotNull()).distinct()
    return texts.select("RAW_TEXT", standard_label("RAW_TEXT").alias("LABEL"))


STANDARDIZE_LABELS_SQL = (
    "SELECT RAW_TEXT, " + cleaners._label("RAW_TEXT") + " AS LABEL FROM (SELECT DISTINCT RAW_TEXT FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS RAW_TEXT FROM {log}" for log, cols in RAW_LABEL_COLUMNS.items() for c in cols)
    + ") WHERE RAW_TEXT IS NOT NULL)"
)


def cleaning_audit(standardized: dict[str, DataFrame], parts: dict[str, int]) -> DataFrame:
    """Rows before, after and dropped per cleaner, with nulls left per column before the load scrub."""
    return _stack([cleaners.audit_frame(standardized[spec.name], spec, parts[spec.name]) for spec in TABLES])


def _cleaning_audit_sql() -> str:
    parts = []
    keeps = {"machine_health": "MACHINE_ID IS NOT NULL", "production_output": "NOT invalid",
             "maintenance_workorders": "true", "quality_defects": "true"}
    sqls = {"machine_health": cleaners.standardized_machine_health_sql(),
            "production_output": cleaners.standardized_production_output_sql(),
            "maintenance_workorders": cleaners.standardized_maintenance_workorders_sql(),
            "quality_defects": cleaners.standardized_quality_defects_sql()}
    for spec in TABLES:
        cols = ", ".join(spec.column_names)
        nulls = ", ".join(
            f"count(*) FILTER (WHERE {c.name} IS NULL{' OR ' + cleaners.is_nan_sql(c.name) if c.dtype.typeName() == 'double' else ''}) AS {c.name}"
            for c in spec.columns
        )
        unp = " UNION ALL ".join(f"SELECT '{c}' AS COLUMN_NAME, {c} AS NULL_COUNT, {i} AS o FROM n" for i, c in enumerate(spec.column_names))
        parts.append(
            f"(WITH s AS ({sqls[spec.name]}), d AS (SELECT DISTINCT {cols} FROM s WHERE {keeps[spec.name]}), "
            f"n AS (SELECT {nulls} FROM d), t AS (SELECT (SELECT count(*) FROM s) AS b, (SELECT count(*) FROM d) AS a), "
            f"u AS ({unp}), anyn AS (SELECT max(NULL_COUNT) > 0 AS x FROM u) "
            f"SELECT '{spec.name}' AS TABLE_NAME, t.b AS ROWS_BEFORE, t.a AS ROWS_AFTER, t.b - t.a AS ROWS_DROPPED, "
            "CASE WHEN anyn.x THEN u.COLUMN_NAME END AS COLUMN_NAME, CASE WHEN anyn.x THEN u.NULL_COUNT END AS NULL_COUNT "
            "FROM u, t, anyn WHERE u.NULL_COUNT > 0 OR (NOT anyn.x AND u.o = 0))"
        )
    return " UNION ALL ".join(parts)


CLEANING_AUDIT_SQL = _cleaning_audit_sql()

MACHINE_STATUSES = ("Running", "Down", "Maintenance", "Error")
WORKORDER_STATUSES = ("Open", "In Progress", "Completed")


def _rule_counts(landed: DataFrame, log: str, rules: dict[str, object], date_cols: tuple[str, ...]) -> DataFrame:
    """Rows breaking each rule and the repeat count, from one aggregation over groups of equal rows.

    Equal rows are told by a 128-bit hash, so tasks keep a few numbers for each row instead of its texts.
    """
    bad_date = None
    for c in date_cols:
        test = F.col(c).isNotNull() & parse_date(c).isNull()
        bad_date = test if bad_date is None else (bad_date | test)
    all_rules = {"bad_date": bad_date, **rules}
    same = row_hash([c for c in landed.columns if c != LOADED_AT])
    rows = landed.select(*[cond.alias(name) for name, cond in all_rules.items()], *[h.alias(n) for n, h in same.items()])
    groups = rows.repartition(cleaners.parts_for(landed), *same).groupBy(*all_rules, *same).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [F.coalesce(F.sum(F.when(F.col(name), F.col("__n"))), F.lit(0)).cast("long").alias(name) for name in all_rules]
    aggs.append((F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeat"))
    totals = groups.agg(*aggs)
    names = list(all_rules) + ["repeat"]
    return totals.unpivot([], names, "RULE", "ROW_COUNT").select(F.lit(log).alias("TABLE_NAME"), "RULE", "ROW_COUNT")


def validation_rules(landed: dict[str, DataFrame]) -> DataFrame:
    """Twelve rule counts over the landed raw rows (reader tokens already null)."""
    c = F.col
    health_status = standard_label("STATUS")
    wo_status = standard_label("STATUS")
    severity = standard_label("SEVERITY")
    parts = [
        _rule_counts(landed["machine_health_log"], "machine_health_log", {
            "missing_machine": c("MACHINE_ID").isNull(),
            "unknown_status": ~F.coalesce(health_status.isin(*MACHINE_STATUSES), F.lit(False)),
        }, ("DATE",)),
        _rule_counts(landed["production_output_log"], "production_output_log", {
            "failed_over_produced": F.coalesce(c("UNITS_FAILED") > c("UNITS_PRODUCED"), F.lit(False)),
            "zero_divisor": F.coalesce((c("UNITS_PLANNED") == 0) | (c("UNITS_PRODUCED") == 0), F.lit(False)),
        }, ("DATE",)),
        _rule_counts(landed["maintenance_workorder_log"], "maintenance_workorder_log", {
            "unknown_status": ~F.coalesce(wo_status.isin(*WORKORDER_STATUSES), F.lit(False)),
        }, ("REPORTED_DATE", "SCHEDULED_DATE", "COMPLETED_DATE")),
        _rule_counts(landed["quality_defect_log"], "quality_defect_log", {
            "unknown_severity": ~F.coalesce(severity.isin("Critical", "Major", "Minor"), F.lit(False)),
        }, ("DATE",)),
    ]
    return _stack(parts)


def quarantine_rows(raw_logs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw rows the cleaners drop, with their text as it landed and the rule they break."""
    health, prod = raw_logs["machine_health_log"], raw_logs["production_output_log"]
    stored = {name: {stored: raw for raw, stored in header_map(df.columns, skip=("loaded_at",)).items()} for name, df in raw_logs.items()}
    column = lambda log, name: F.col(f"`{stored[log][name]}`")
    health = health.where(reader_null(column("machine_health_log", "MACHINE_ID")).isNull()).withColumn("RULE", F.lit("missing_machine"))
    prod = prod.where(column("production_output_log", "UNITS_FAILED") > column("production_output_log", "UNITS_PRODUCED")).withColumn(
        "RULE", F.lit("failed_over_produced"))
    return {"machine_health_log": health, "production_output_log": prod}


def _validation_sql() -> str:
    t = cleaners._tok
    d = cleaners._date
    lab = cleaners._label

    def bad_date(cols):
        return " OR ".join(f"({t(c)} IS NOT NULL AND {d(t(c))} IS NULL)" for c in cols)

    def repeat(log, cols):
        sel = ", ".join(f"{t(c)}" if c not in ("uptime_hours", "downtime_hours", "units_planned", "units_produced",
                                                 "units_failed", "cycle_time_min", "labor_hours", "cost_usd",
                                                 "units_affected", "rework_hours") else c for c in cols)
        return f"(SELECT count(*) FROM {log}) - (SELECT count(*) FROM (SELECT DISTINCT {sel} FROM {log}))"

    mh = ["log_id", "machine_id", "machine_name", "location", "date", "shift", "status", "uptime_hours",
          "downtime_hours", "error_code", "operator_id", "notes"]
    po = ["record_id", "date", "shift", "line_id", "product_type", "units_planned", "units_produced", "units_failed",
          "operator_id", "cycle_time_min", "notes"]
    wo = ["wo_id", "machine_id", "machine_name", "wo_type", "priority", "reported_date", "scheduled_date", "completed_date",
          "technician_id", "parts_used", "labor_hours", "status", "root_cause", "cost_usd"]
    qd = ["defect_id", "date", "shift", "line_id", "machine_id", "product_type", "defect_type", "severity",
          "units_affected", "inspector_id", "disposition", "rework_hours", "cost_usd", "notes"]
    rows = [
        ("machine_health_log", "bad_date", f"(SELECT count(*) FROM machine_health_log WHERE {bad_date(['date'])})"),
        ("machine_health_log", "repeat", repeat("machine_health_log", mh)),
        ("machine_health_log", "missing_machine", f"(SELECT count(*) FROM machine_health_log WHERE {t('machine_id')} IS NULL)"),
        ("machine_health_log", "unknown_status",
         f"(SELECT count(*) FROM machine_health_log WHERE coalesce({lab(t('status'))} IN ('Running', 'Down', 'Maintenance', 'Error'), false) = false)"),
        ("production_output_log", "bad_date", f"(SELECT count(*) FROM production_output_log WHERE {bad_date(['date'])})"),
        ("production_output_log", "repeat", repeat("production_output_log", po)),
        ("production_output_log", "failed_over_produced", "(SELECT count(*) FROM production_output_log WHERE units_failed > units_produced)"),
        ("production_output_log", "zero_divisor", "(SELECT count(*) FROM production_output_log WHERE units_planned = 0 OR units_produced = 0)"),
        ("maintenance_workorder_log", "bad_date",
         f"(SELECT count(*) FROM maintenance_workorder_log WHERE {bad_date(['reported_date', 'scheduled_date', 'completed_date'])})"),
        ("maintenance_workorder_log", "repeat", repeat("maintenance_workorder_log", wo)),
        ("maintenance_workorder_log", "unknown_status",
         f"(SELECT count(*) FROM maintenance_workorder_log WHERE coalesce({lab(t('status'))} IN ('Open', 'In Progress', 'Completed'), false) = false)"),
        ("quality_defect_log", "bad_date", f"(SELECT count(*) FROM quality_defect_log WHERE {bad_date(['date'])})"),
        ("quality_defect_log", "repeat", repeat("quality_defect_log", qd)),
        ("quality_defect_log", "unknown_severity",
         f"(SELECT count(*) FROM quality_defect_log WHERE coalesce({lab(t('severity'))} IN ('Critical', 'Major', 'Minor'), false) = false)"),
    ]
    return " UNION ALL ".join(f"SELECT '{a}' AS TABLE_NAME, '{b}' AS RULE, CAST({e} AS BIGINT) AS ROW_COUNT" for a, b, e in rows)


RAW_LOG_VALIDATION_SQL = _validation_sql()

RECORD_DATE = {"machine_health_log": "DATE", "production_output_log": "DATE",
               "maintenance_workorder_log": "REPORTED_DATE", "quality_defect_log": "DATE"}


def late_arrival_report(landed: dict[str, DataFrame], late_after_days: float = 2.0) -> DataFrame:
    """Per log and record month: rows, rows landing more than `late_after_days` late and the worst delay."""
    parts = []
    for log, col in RECORD_DATE.items():
        day = parse_date(col)
        delay = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), F.col(LOADED_AT)) / F.lit(86400e6)
        parts.append(
            landed[log].select(F.lit(log).alias("TABLE_NAME"), day.alias("d"), delay.cast("double").alias("delay"))
            .where(F.col("d").isNotNull())
        )
    rows = _stack(parts).withColumn("MONTH", F.trunc("d", "month"))
    late = F.count_if(F.col("delay") > late_after_days)
    return rows.groupBy("TABLE_NAME", "MONTH").agg(
        F.count(F.lit(1)).alias("ROWS"), late.cast("long").alias("LATE_ROWS"),
        F.max("delay").alias("MAX_DELAY_DAYS"), pct(late, F.count(F.lit(1))).alias("LATE_PCT"),
    )


LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{log}' AS TABLE_NAME, CAST(date_trunc('month', d) AS DATE) AS MONTH, count(*) AS ROWS, "
    "count(*) FILTER (WHERE delay > 2) AS LATE_ROWS, max(delay) AS MAX_DELAY_DAYS, "
    "round_even(count(*) FILTER (WHERE delay > 2) / count(*) * 100 * 100, 0) / 100 AS LATE_PCT "
    f"FROM (SELECT d, epoch_us(loaded_at - CAST(d AS TIMESTAMP)) / 86400e6 AS delay FROM "
    f"(SELECT {cleaners._date(cleaners._tok(col.lower()))} AS d, loaded_at FROM {log}) WHERE d IS NOT NULL) GROUP BY ALL"
    for log, col in RECORD_DATE.items()
)


NORMALIZE_HEADERS_SQL = (
    "SELECT table_name AS TABLE_NAME, column_name AS RAW_NAME, CAST(ordinal_position AS INTEGER) AS ORDINAL, "
    f"regexp_replace(replace(upper(regexp_replace(column_name, '^{cleaners._S}+|{cleaners._S}+$', '', 'g')), ' ', '_'), "
    "'[^A-Z0-9_]', '', 'g') AS COLUMN_NAME FROM information_schema.columns "
    "WHERE table_name IN ('machine_health_log', 'production_output_log', 'maintenance_workorder_log', 'quality_defect_log') "
    "AND column_name <> 'loaded_at'"
)
