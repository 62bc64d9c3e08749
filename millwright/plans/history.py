"""The stored history of work orders: periods in which an order's values did not change.

The table keeps one row per work order and landing time, also where nothing changed, because a row that lands late can split a
period or join two. Each row knows the period it belongs to, so the history is read with a filter. A merge rebuilds only the
hash buckets that its batch touches, and gives the same history whatever the order of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampNTZType
from pyspark.sql.window import Window

from millwright.plans import cleaners
from millwright.plans.current import merge_buckets, read_current
from millwright.plans.maintenance import status_rank
from millwright.schemas import MAINTENANCE_WORKORDERS
from millwright.sources.store import TableStore

HISTORY_TABLE = "workorder_history"
# The overdue flag depends on the day of reading and has no history.
VALUES = [c for c in MAINTENANCE_WORKORDERS.column_names if c not in ("WO_ID", "OVERDUE_FLAG")]
PERIOD = ["VERSION", "VALID_FROM", "VALID_TO"]
HISTORY_SCHEMA = (StructType([f for f in MAINTENANCE_WORKORDERS.schema if f.name != "OVERDUE_FLAG"])
                  .add("VERSION", IntegerType()).add("VALID_FROM", TimestampNTZType()).add("VALID_TO", TimestampNTZType()))


def landed_states(versions: DataFrame) -> DataFrame:
    """One row per work order and landing time: the most advanced status, then the greatest values, column by column."""
    best = F.max(F.struct(status_rank(F.col("STATUS")).alias("rank"), *VALUES)).alias("best")
    return versions.groupBy("WO_ID", "LOADED_AT").agg(best).select("WO_ID", *[f"best.{c}" for c in VALUES], "LOADED_AT")


def with_periods(states: DataFrame) -> DataFrame:
    """Landed states with the number, start and end of the period they belong to."""
    order = Window.partitionBy("WO_ID").orderBy("LOADED_AT")
    later = Window.partitionBy("WO_ID").orderBy(F.desc("LOADED_AT")).rowsBetween(Window.unboundedPreceding, -1)
    now = F.struct(*VALUES)
    starts = F.when(~F.lag(now).over(order).eqNullSafe(now), F.col("LOADED_AT"))
    return (states.withColumn("start", starts)
            .withColumn("VERSION", F.count("start").over(order).cast("int"))
            .withColumn("VALID_FROM", F.max("start").over(order))
            .withColumn("VALID_TO", F.min("start").over(later)).drop("start"))


def merge_history(store: TableStore, versions: DataFrame, table: str = HISTORY_TABLE) -> DataFrame:
    """Add cleaned work-order versions to the stored history and return the whole history."""
    def merge(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
        known = batch if existing is None else batch.unionByName(existing.drop(*PERIOD))
        return with_periods(landed_states(known))

    merge_buckets(store, table, versions.drop("OVERDUE_FLAG"), merge)
    return read_history(store, table)


def read_history(store: TableStore, table: str = HISTORY_TABLE) -> DataFrame:
    """One row per period of every work order; VALID_TO is null in the last."""
    rows = read_current(store, table)
    if rows is None:
        return store.spark.createDataFrame([], HISTORY_SCHEMA)
    return rows.where("LOADED_AT = VALID_FROM").select(*HISTORY_SCHEMA.names)


def _history_sql() -> str:
    spec, columns = MAINTENANCE_WORKORDERS, ["WO_ID", *VALUES]
    rows = f"SELECT {cleaners._scrub_select(spec)}, loaded_at FROM ({cleaners.standardized_maintenance_workorders_sql()})"
    rank = "CASE STATUS WHEN 'Completed' THEN 3 WHEN 'In Progress' THEN 2 WHEN 'Open' THEN 1 ELSE 0 END"
    greatest = ", ".join(f"{c} DESC NULLS LAST" for c in VALUES)
    return f"""
WITH states AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY WO_ID, loaded_at ORDER BY {rank} DESC, {greatest}) AS n FROM ({rows})) WHERE n = 1),
marked AS (
  SELECT *, row({', '.join(VALUES)}) IS DISTINCT FROM lag(row({', '.join(VALUES)})) OVER (PARTITION BY WO_ID ORDER BY loaded_at) AS starts FROM states)
SELECT {', '.join(columns)}, CAST(row_number() OVER w AS INTEGER) AS VERSION, loaded_at AS VALID_FROM, lead(loaded_at) OVER w AS VALID_TO
FROM marked WHERE starts WINDOW w AS (PARTITION BY WO_ID ORDER BY loaded_at)
"""


WORKORDER_HISTORY_SQL = _history_sql()


def with_history(body: str) -> str:
    """Prefix a DuckDB query over workorder_history with the CTE computing it from the raw log."""
    return f"WITH workorder_history AS ({WORKORDER_HISTORY_SQL}), {body.strip()[4:].lstrip()}"
