"""What a refresh changed: the rows that a copy of the stored tables must delete and add to follow it."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.plans import cleaners
from millwright.plans.cleaners import KEEP
from millwright.plans.floor import FloorData
from millwright.schemas import MAINTENANCE_WORKORDERS, TABLES, TableSpec
from millwright.sources.store import TableStore

CHANGES = "refresh_changes"


def table_changes(standardized: DataFrame, spec: TableSpec, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Stored rows that differ between two refreshes, with `change`: how many more copies the second has, negative for fewer.

    A refresh at a time covers the raw rows landed by then. A cleaned row is in it from the landing of its first copy on, so
    one pass over the log tells both refreshes.
    """
    columns = [c for c in spec.column_names if c != "OVERDUE_FLAG"]
    since = standardized.where(F.col(KEEP)).groupBy(*columns).agg(F.min("loaded_at").alias("since"))

    def side(time: _dt.datetime, change: int):
        flag = [cleaners.overdue_flag(F.col("STATUS"), F.col("SCHEDULED_DATE"), time.date()).alias("OVERDUE_FLAG")] if spec is MAINTENANCE_WORKORDERS else []
        return F.when(F.col("since") <= F.lit(time).cast("timestamp_ntz"), F.struct(F.lit(change).alias("change"), *flag))

    sides = since.select(*columns, F.explode(F.array(side(start, -1), side(end, 1))).alias("side")).where("side is not null").select(*columns, "side.*")
    return cleaners.scrub(sides, spec).groupBy(*spec.column_names).agg(F.sum("change").alias("change")).where("change != 0")


def refresh_changes(store: TableStore, floor: FloorData, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Write the rows to add and to delete, per stored table, and return their numbers by table and record day.

    Deleting and adding the written rows turns the refresh at `start` into the one at `end`.
    """
    versions, counts = {}, []
    for spec in TABLES:
        changed = table_changes(floor.standardized(spec), spec, start, end)
        rows = changed.select(*spec.column_names, F.when(F.col("change") > 0, "add").otherwise("delete").alias("CHANGE"),
                              F.explode(F.sequence(F.lit(1).cast("long"), F.abs("change")))).drop("col")
        table = f"{CHANGES}/{spec.name}"
        versions[table] = store.write(rows, table, partition_by=["CHANGE"], publish=False)
        written = store.spark.read.schema(spec.schema.add("CHANGE", "string")).parquet(store.version_path(table, versions[table]))
        counts.append(written.groupBy(F.lit(spec.name).alias("TABLE_NAME"), F.col(spec.date_column).alias("RECORD_DATE")).agg(
            F.count_if(F.col("CHANGE") == "add").alias("ROWS_ADDED"), F.count_if(F.col("CHANGE") == "delete").alias("ROWS_DELETED")))
    store.publish_together(CHANGES, versions)
    return reduce(DataFrame.unionByName, counts)


def changes_sql(start: str, end: str) -> str:
    """Reference SQL for DuckDB: both refreshes, compared row by row."""
    def stored(spec: TableSpec, time: str) -> str:
        sql = cleaners.stored_tables_sql(f"DATE '{time[:10]}'")[spec.name]
        return sql.replace(f" FROM {spec.log})", f" FROM {spec.log} WHERE loaded_at <= TIMESTAMP '{time}')")

    parts = []
    for spec in TABLES:
        first, second = stored(spec, start), stored(spec, end)
        parts.append(f"SELECT '{spec.name}' AS TABLE_NAME, {spec.date_column} AS RECORD_DATE, sum(a) AS ROWS_ADDED, sum(d) AS ROWS_DELETED FROM ("
                     f"SELECT {spec.date_column}, 1 AS a, 0 AS d FROM (({second}) EXCEPT ALL ({first})) UNION ALL "
                     f"SELECT {spec.date_column}, 0, 1 FROM (({first}) EXCEPT ALL ({second}))) GROUP BY ALL")
    return " UNION ALL ".join(f"({p})" for p in parts)


REFRESH_CHANGES_SQL = changes_sql("2025-10-01 00:00:00", "2025-11-01 00:00:00")
