"""Jobs that write: stored tables with their audit, the nightly full refresh, CSV extracts,
the daily fact table and the raw-row quarantine.

Writes go to the versioned table store; a version becomes current only after
it is committed, so a job stopped part-way leaves the previous tables in place
and a rerun publishes the same content again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.dates import parse_date
from millwright.functions.numbers import pct
from millwright.plans import cleaners, reports
from millwright.plans.cleaners import AsOf
from millwright.plans.dashboards import BOARDS_SQL
from millwright.plans.floor import STORED_TABLES, FloorData
from millwright.schemas import DATE_COLUMNS, MAINTENANCE_WORKORDERS, TABLES, TableSpec
from millwright.sources import csv as csv_io
from millwright.sources.jdbc import load_tables_jdbc
from millwright.sources.store import TableStore, new_run_id
from millwright.sources.workbooks import read_workbooks

AUDIT_TABLE = "cleaning_audit"


def write_stored(store: TableStore, floor: FloorData, spec: TableSpec) -> tuple[str, DataFrame]:
    """Clean one log into a new, unpublished version of its stored table; return (run id, audit rows).

    The audit comes from metrics observed during the same write, so the table is
    read, deduplicated and written in one pass.
    """
    table, observation = cleaners.observed_stored(floor.standardized(spec), spec, cleaners.parts_for(floor.raw(spec)))
    run_id = store.write(table, spec.name, publish=False)
    audit = cleaners.audit_from_metrics(floor.spark, spec, observation.get)
    return run_id, audit


def publish_stored(store: TableStore, versions: dict[str, str]) -> None:
    """Replace stored tables by committed versions, all at one moment for those who read them as a set."""
    for name, run_id in versions.items():
        store.publish(name, run_id)
    store.publish_together(STORED_TABLES, versions)


def clean_table(spark: SparkSession, source_dir: str, spec: TableSpec, as_of: AsOf = None,
                store: TableStore | None = None) -> DataFrame:
    """Replace one stored table and its audit; return the stored rows as written."""
    store = store or TableStore(spark)
    floor = FloorData(spark, source_dir, as_of)
    run_id, audit = write_stored(store, floor, spec)
    store.write(audit, f"{AUDIT_TABLE}/{spec.name}")
    publish_stored(store, {spec.name: run_id})
    return store.read_version(spec.name, run_id)


def replace_stored_tables(store: TableStore, floor: FloorData) -> dict[str, DataFrame]:
    """Clean and audit all four logs, then replace the four stored tables; return them as written."""
    staged = {spec.name: write_stored(store, floor, spec) for spec in TABLES}
    for name, (_, audit) in staged.items():
        store.write(audit, f"{AUDIT_TABLE}/{name}")
    publish_stored(store, {name: run_id for name, (run_id, _) in staged.items()})
    return {name: store.read_version(name, run_id) for name, (run_id, _) in staged.items()}


def published_tables(spark: SparkSession, source_dir: str, store: TableStore, as_of: AsOf = None) -> dict[str, DataFrame]:
    """The four stored tables as last published together; they are made first if that never happened."""
    if len(store.published_together(STORED_TABLES)) < len(TABLES):
        replace_stored_tables(store, FloorData(spark, source_dir, as_of))
    floor = FloorData(spark, source_dir, as_of, published=store)
    return {spec.name: floor.stored(spec) for spec in TABLES}


def full_refresh(spark: SparkSession, source_dir: str, as_of: AsOf = None, store: TableStore | None = None,
                 jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Clean and audit all four logs, replace the stored tables, optionally load a database,
    then answer the five verification reports from the written tables.

    Returns the row count of each written table.
    """
    store = store or TableStore(spark)
    written = replace_stored_tables(store, FloorData(spark, source_dir, as_of))
    if jdbc_url:
        store.write(load_tables_jdbc(spark, written, jdbc_url, jdbc_properties), "reports/load_tables_jdbc")
    mh, po, mw, qd = (written[s.name] for s in TABLES)
    verification = {
        "table_row_counts": reports.table_row_counts(mh, po, mw, qd),
        "uptime_by_machine": reports.uptime_by_machine(mh),
        "efficiency_by_line": reports.efficiency_by_line(po),
        "workorders_by_status": reports.workorders_by_status(mw),
        "top_defects": reports.top_defects(qd),
    }
    for name, df in verification.items():
        store.write(df, f"reports/{name}")
    return store.read("reports/table_row_counts")


def workbook_refresh(spark: SparkSession, folder: str, as_of: AsOf = None, store: TableStore | None = None) -> DataFrame:
    """Replace the stored tables from spreadsheets; return the size and date span of each.

    `folder` has one sub-folder of .xlsx workbooks for each raw log, named after it. Workbooks are decoded once, and their rows
    kept as landed logs, because cleaning reads them several times.
    """
    store = store or TableStore(spark)
    landing = f"{store.root}/workbooks/run={new_run_id()}"
    for spec in TABLES:
        rows = read_workbooks(spark, f"{folder.rstrip('/')}/{spec.log}", [c.name.lower() for c in spec.input_columns])
        rows.write.parquet(f"{landing}/{spec.log}.parquet")
    written = replace_stored_tables(store, FloorData(spark, landing, as_of))
    spans = [written[spec.name].agg(F.count(F.lit(1)).alias("ROW_COUNT"), F.count(spec.date_column).alias("DATED_ROWS"),
                                    F.min(spec.date_column).alias("FIRST_DATE"), F.max(spec.date_column).alias("LAST_DATE"))
             .select(F.lit(spec.name).alias("TABLE_NAME"), "*") for spec in TABLES]
    return reduce(DataFrame.unionByName, spans)


# --------------------------------------------------------------------------
# Light CSV extracts of the raw logs


def light_extract(floor: FloorData, spec: TableSpec) -> DataFrame:
    """Raw rows with reader tokens null, stored column names and parsed dates; nothing else changes.

    Only the machine-health extract drops rows, those without a machine id.
    """
    landed = floor.landed(spec).drop("loaded_at")
    dates = DATE_COLUMNS[spec.name]
    out = landed.select(*[parse_date(c).alias(c) if c in dates else F.col(c) for c in landed.columns])
    if spec.name == "machine_health":
        out = out.where(F.col("MACHINE_ID").isNotNull())
    return out


def extract_folder(spec: TableSpec) -> str:
    """Folder of a CSV extract within the store."""
    return f"extracts/{spec.name}"


def export_csv(spark: SparkSession, source_dir: str, spec: TableSpec, store: TableStore | None = None) -> DataFrame:
    """Replace the CSV extract folder of one log and return the extract as read back with its schema."""
    store = store or TableStore(spark)
    floor = FloorData(spark, source_dir)
    extract = csv_io.extract_ready(light_extract(floor, spec))
    return csv_io.read_extract(spark, store.replace_folder(extract, extract_folder(spec), "csv", csv_io.WRITE_OPTIONS), spec.input_schema)


def extracts_with_measures(spark: SparkSession, source_dir: str, store: TableStore, as_of: AsOf = None) -> dict[str, DataFrame]:
    """All four extracts, exported anew, with the derived columns that dashboard cards need and nothing else cleaned."""
    found = {spec.name: export_csv(spark, source_dir, spec, store) for spec in TABLES}
    found["production_output"] = found["production_output"].withColumn("EFFICIENCY_PCT", pct("UNITS_PRODUCED", "UNITS_PLANNED"))
    overdue = cleaners.overdue_flag(F.col("STATUS"), F.col("SCHEDULED_DATE"), as_of)
    found["maintenance_workorders"] = found["maintenance_workorders"].withColumn("OVERDUE_FLAG", overdue)
    return found


def read_workorder_extract(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Read a work-order CSV extract and add RESOLUTION_DAYS and OVERDUE_FLAG from its untouched columns."""
    rows = csv_io.read_extract(spark, path, MAINTENANCE_WORKORDERS.input_schema)
    return rows.withColumns({
        "RESOLUTION_DAYS": F.datediff("COMPLETED_DATE", "REPORTED_DATE").cast("int"),
        "OVERDUE_FLAG": cleaners.overdue_flag(F.col("STATUS"), F.col("SCHEDULED_DATE"), as_of),
    })


def write_daily_machine_status(store: TableStore, daily: DataFrame) -> DataFrame:
    """Write the daily machine fact partitioned by month and return it as read back.

    Rows are grouped by month in parts of even size, which gives a few files per month.
    """
    with_month = daily.withColumn("MONTH", F.date_format("DATE", "yyyy-MM"))
    store.write(with_month.hint("rebalance", "MONTH"), "daily_machine_status_hours", partition_by=["MONTH"])
    return store.read("daily_machine_status_hours").select(*daily.columns)


def write_quarantine(store: TableStore, quarantined: dict[str, DataFrame]) -> None:
    """Write raw rows the cleaners drop, with their rule, one quarantine table per log."""
    for log, rows in quarantined.items():
        store.write(rows, f"quarantine/{log}")


# --------------------------------------------------------------------------
# Reference SQL for DuckDB: the light extracts as read back (empty text and NaN
# come back as null; nothing else changes).

def _extract_sql(spec: TableSpec, where: str = "") -> str:
    cols = []
    for c in spec.input_columns:
        raw = c.name.lower()
        if c.name in DATE_COLUMNS[spec.name]:
            cols.append(f"{cleaners._date(cleaners._tok(raw))} AS {c.name}")
        elif c.dtype.typeName() == "string":
            cols.append(f"{cleaners._tok(raw)} AS {c.name}")
        elif c.dtype.typeName() == "double":
            cols.append(f"(CASE WHEN {cleaners.is_nan_sql(raw)} THEN NULL ELSE {raw} END) AS {c.name}")
        else:
            cols.append(f"{raw} AS {c.name}")
    return f"SELECT {', '.join(cols)} FROM {spec.log} {where}"


EXPORT_MACHINE_HEALTH_SQL = _extract_sql(TABLES[0], f"WHERE {cleaners._tok('machine_id')} IS NOT NULL")
EXPORT_PRODUCTION_OUTPUT_SQL = _extract_sql(TABLES[1])
EXPORT_WORKORDERS_SQL = _extract_sql(TABLES[2])
EXPORT_QUALITY_DEFECTS_SQL = _extract_sql(TABLES[3])

READ_WORKORDER_EXTRACT_SQL = (
    "SELECT *, CAST(datediff('day', REPORTED_DATE, COMPLETED_DATE) AS INTEGER) AS RESOLUTION_DAYS, "
    "CAST(CASE WHEN STATUS IS DISTINCT FROM 'Completed' AND SCHEDULED_DATE < current_date THEN 1 ELSE 0 END AS INTEGER) "
    f"AS OVERDUE_FLAG FROM ({EXPORT_WORKORDERS_SQL})"
)

# Reference SQL for DuckDB: size and date span of every stored table.
TABLE_SPANS_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS TABLE_NAME, count(*) AS ROW_COUNT, count({spec.date_column}) AS DATED_ROWS, "
    f"min({spec.date_column}) AS FIRST_DATE, max({spec.date_column}) AS LAST_DATE FROM {spec.name}" for spec in TABLES)


def _reconciliation_sql() -> str:
    efficiency = cleaners._pct("CAST(UNITS_PRODUCED AS DOUBLE)", "CAST(UNITS_PLANNED AS DOUBLE)")
    extracts = {
        "machine_health": EXPORT_MACHINE_HEALTH_SQL,
        "production_output": f"SELECT *, {efficiency} AS EFFICIENCY_PCT FROM ({EXPORT_PRODUCTION_OUTPUT_SQL})",
        "maintenance_workorders": READ_WORKORDER_EXTRACT_SQL,
        "quality_defects": EXPORT_QUALITY_DEFECTS_SQL,
    }
    parts = []
    for board, (table, sql, names) in BOARDS_SQL.items():
        light = sql.replace(f"FROM {table}", f"FROM ({extracts[table]})")
        parts += [f"SELECT '{board}' AS DASHBOARD, '{n}' AS CARD, (SELECT CAST({n} AS DOUBLE) FROM ({sql})) AS STORED_VALUE, "
                  f"(SELECT CAST({n} AS DOUBLE) FROM ({light})) AS EXTRACT_VALUE, (SELECT count(*) FROM {table}) AS STORED_ROWS, "
                  f"(SELECT count(*) FROM ({extracts[table]})) AS EXTRACT_ROWS" for n in names]
    return " UNION ALL ".join(parts)


# Reference SQL for DuckDB: every card over the stored tables and over the extracts.
EXTRACT_RECONCILIATION_SQL = _reconciliation_sql()
