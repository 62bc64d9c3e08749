"""Maintenance feeds: stored work-order rows and the current state of each work order.

Dashboard cards read every stored version row, as the stored table does. The
lifecycle analyses read the current work orders: one row per WO_ID, its latest
landed version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.numbers import exact_avg, exact_sql, exact_sum, pct, round2
from millwright.operators.versions import latest_per_key
from millwright.plans import cleaners
from millwright.plans.shares import count_share, share_sql
from millwright.schemas import MAINTENANCE_WORKORDERS

FAILURE_TYPES = ("Corrective", "Emergency")


def _completed() -> Column:
    return F.col("STATUS") == "Completed"


def _not_completed() -> Column:
    return ~F.col("STATUS").eqNullSafe("Completed")


def workorder_card_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("TOTAL_ORDERS"),
        F.sum("OVERDUE_FLAG").cast("long").alias("OVERDUE_ORDERS"),
        round2(exact_sum("COST_USD")).alias("TOTAL_COST"),
        pct(F.count_if(_completed()), F.count(F.lit(1))).alias("COMPLETION_PCT"),
    ]


def workorder_cards(maintenance_workorders: DataFrame) -> DataFrame:
    """Total rows, overdue rows, total cost and completion share."""
    return maintenance_workorders.agg(*workorder_card_columns())


_CARDS_SQL = (
    "count(*) AS TOTAL_ORDERS, CAST(sum(OVERDUE_FLAG) AS BIGINT) AS OVERDUE_ORDERS, "
    "round_even(sum(COST_USD) * 100, 0) / 100 AS TOTAL_COST, "
    "round_even(count(*) FILTER (WHERE STATUS = 'Completed') / nullif(count(*), 0) * 100 * 100, 0) / 100 AS COMPLETION_PCT"
)
WORKORDER_CARDS_SQL = f"SELECT {_CARDS_SQL} FROM maintenance_workorders"


def workorders_sliced(maintenance_workorders: DataFrame) -> DataFrame:
    """The work-order cards for each priority value."""
    return maintenance_workorders.groupBy("PRIORITY").agg(*workorder_card_columns())


WORKORDERS_SLICED_SQL = f"SELECT PRIORITY, {_CARDS_SQL} FROM maintenance_workorders GROUP BY PRIORITY"


def workorder_status_share(maintenance_workorders: DataFrame) -> DataFrame:
    return count_share(maintenance_workorders, "STATUS")


WORKORDER_STATUS_SHARE_SQL = share_sql("maintenance_workorders", "STATUS")


def workorders_by_type(maintenance_workorders: DataFrame) -> DataFrame:
    return maintenance_workorders.groupBy("WO_TYPE").agg(F.count(F.lit(1)).alias("ROWS"))


WORKORDERS_BY_TYPE_SQL = "SELECT WO_TYPE, count(*) AS ROWS FROM maintenance_workorders GROUP BY WO_TYPE"


def workorder_detail(maintenance_workorders: DataFrame, priorities: Sequence[str] | None = None) -> DataFrame:
    """Stored rows whose priority is one of `priorities`; every row when None."""
    if priorities is None:
        return maintenance_workorders
    return maintenance_workorders.where(F.col("PRIORITY").isin(*priorities))


WORKORDER_DETAIL_SQL = "SELECT * FROM maintenance_workorders"


# --------------------------------------------------------------------------
# Current work orders


def status_rank(status: Column) -> Column:
    """Completed ranks above In Progress above Open above anything else or null."""
    return F.when(status == "Completed", 3).when(status == "In Progress", 2).when(status == "Open", 1).otherwise(0)


def cleaned_versions(standardized_rows: DataFrame) -> DataFrame:
    """Each landed work-order row cleaned on its own (no dedup), scrubbed, with LOADED_AT."""
    spec = MAINTENANCE_WORKORDERS
    rows = standardized_rows.select(*spec.column_names, F.col("loaded_at").alias("LOADED_AT"))
    return cleaners.scrub(rows, spec)


def current_workorders(versions: DataFrame) -> DataFrame:
    """One row per WO_ID: the latest landed version; on equal landing times the most advanced status."""
    order = [F.col("LOADED_AT"), status_rank(F.col("STATUS"))]
    return latest_per_key(versions, "WO_ID", order).select(*MAINTENANCE_WORKORDERS.column_names, "LOADED_AT")


def merge_current(current: DataFrame | None, batch_versions: DataFrame) -> DataFrame:
    """Upsert a batch of cleaned versions into a current-state table; late versions never win."""
    rows = batch_versions if current is None else current.unionByName(batch_versions)
    return current_workorders(rows)


def workorder_status_durations(standardized_rows: DataFrame) -> DataFrame:
    """When each state was first seen per work order, and days from first sight to completion."""
    at = F.col("loaded_at")
    first_completed = F.min(F.when(_completed(), at))
    durations = standardized_rows.groupBy("WO_ID").agg(
        F.min(at).alias("FIRST_SEEN"),
        F.min(F.when(F.col("STATUS") == "Open", at)).alias("OPEN_AT"),
        F.min(F.when(F.col("STATUS") == "In Progress", at)).alias("IN_PROGRESS_AT"),
        first_completed.alias("COMPLETED_AT"),
        F.count_distinct("STATUS").cast("int").alias("STATES_SEEN"),
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("FIRST_SEEN"), F.col("COMPLETED_AT")) / F.lit(86400e6)
    return durations.withColumn("DAYS_TO_COMPLETE", seconds.cast("double"))


def workorder_backlog_daily(current: DataFrame) -> DataFrame:
    """Open and overdue backlog for every day from the first to the last reported date.

    Each order contributes +1/-1 events where it enters and leaves the backlog;
    events are summed per day and a running sum over the calendar gives the
    backlog. The calendar and the daily deltas hold one row per day, so the
    single ordered window stays small whatever the number of orders.
    """
    orders = current.where(F.col("REPORTED_DATE").isNotNull())
    r, c, s = F.col("REPORTED_DATE"), F.col("COMPLETED_DATE"), F.col("SCHEDULED_DATE")
    overdue_from = F.greatest(r, F.date_add(s, 1))
    def event(day: Column, opened: int = 0, overdue: int = 0, reported: int = 0, completed: int = 0) -> Column:
        return F.struct(day.alias("DAY"), F.lit(opened).alias("open"), F.lit(overdue).alias("overdue"),
                        F.lit(reported).alias("rep"), F.lit(completed).alias("com"))

    open_until_completed = c.isNull() | (c > r)
    overdue_until_completed = s.isNotNull() & (c.isNull() | (c > overdue_from))
    events = F.array(
        event(F.when(open_until_completed, r), opened=1),
        event(F.when(c > r, c), opened=-1),
        event(F.when(overdue_until_completed, overdue_from), overdue=1),
        event(F.when(s.isNotNull() & (c > overdue_from), c), overdue=-1),
        event(r, reported=1),
        event(c, completed=1),
    )
    deltas = (
        orders.select(F.explode(events).alias("e")).select("e.*").where(F.col("DAY").isNotNull())
        .groupBy("DAY").agg(*[F.sum(n).alias(n) for n in ("open", "overdue", "rep", "com")])
    )
    span = orders.agg(F.min(r).alias("lo"), F.max(r).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("DAY"))
    running = Window.orderBy("DAY").rowsBetween(Window.unboundedPreceding, 0)
    daily = calendar.join(deltas, "DAY", "left").na.fill(0, ["open", "overdue", "rep", "com"])
    return daily.select(
        "DAY",
        F.sum("open").over(running).cast("long").alias("OPEN_ORDERS"),
        F.sum("overdue").over(running).cast("long").alias("OVERDUE_ORDERS"),
        F.col("rep").cast("long").alias("REPORTED"),
        F.col("com").cast("long").alias("COMPLETED"),
    )


WORKORDER_BACKLOG_DAILY_BODY_SQL = """
WITH days AS (SELECT unnest(generate_series(min(REPORTED_DATE), max(REPORTED_DATE), INTERVAL 1 DAY))::DATE AS DAY
         FROM current_workorders WHERE REPORTED_DATE IS NOT NULL),
o AS (SELECT * FROM current_workorders WHERE REPORTED_DATE IS NOT NULL)
SELECT d.DAY,
  (SELECT count(*) FROM o WHERE o.REPORTED_DATE <= d.DAY AND (o.COMPLETED_DATE IS NULL OR o.COMPLETED_DATE > d.DAY)) AS OPEN_ORDERS,
  (SELECT count(*) FROM o WHERE o.REPORTED_DATE <= d.DAY AND (o.COMPLETED_DATE IS NULL OR o.COMPLETED_DATE > d.DAY)
      AND o.SCHEDULED_DATE IS NOT NULL AND o.SCHEDULED_DATE < d.DAY) AS OVERDUE_ORDERS,
  (SELECT count(*) FROM o WHERE o.REPORTED_DATE = d.DAY) AS REPORTED,
  (SELECT count(*) FROM o WHERE o.COMPLETED_DATE = d.DAY) AS COMPLETED
FROM days d
"""


def workorder_sla_by_priority(current: DataFrame) -> DataFrame:
    """Per priority: completed orders, on-time share against the scheduled date and mean resolution days."""
    dated = _completed() & F.col("COMPLETED_DATE").isNotNull() & F.col("SCHEDULED_DATE").isNotNull()
    on_time = dated & (F.col("COMPLETED_DATE") <= F.col("SCHEDULED_DATE"))
    return current.groupBy("PRIORITY").agg(
        F.count(F.lit(1)).alias("ORDERS"),
        F.count_if(_completed()).cast("long").alias("COMPLETED"),
        F.count_if(on_time).cast("long").alias("ON_TIME"),
        pct(F.count_if(on_time), F.count_if(dated)).alias("ON_TIME_PCT"),
        round2(F.avg(F.when(_completed(), F.col("RESOLUTION_DAYS")))).alias("AVG_RESOLUTION_DAYS"),
    )


WORKORDER_SLA_BY_PRIORITY_BODY_SQL = """
SELECT PRIORITY, count(*) AS ORDERS, count(*) FILTER (WHERE STATUS = 'Completed') AS COMPLETED,
  count(*) FILTER (WHERE STATUS = 'Completed' AND COMPLETED_DATE <= SCHEDULED_DATE) AS ON_TIME,
  round_even(count(*) FILTER (WHERE STATUS = 'Completed' AND COMPLETED_DATE <= SCHEDULED_DATE)
    / nullif(count(*) FILTER (WHERE STATUS = 'Completed' AND COMPLETED_DATE IS NOT NULL AND SCHEDULED_DATE IS NOT NULL), 0)
    * 100 * 100, 0) / 100 AS ON_TIME_PCT,
  round_even(avg(RESOLUTION_DAYS) FILTER (WHERE STATUS = 'Completed') * 100, 0) / 100 AS AVG_RESOLUTION_DAYS
FROM current_workorders GROUP BY PRIORITY
"""


def overdue_aging(current: DataFrame, as_of=None) -> DataFrame:
    """Overdue current orders by priority and age bucket past their scheduled date."""
    days = F.datediff(cleaners.as_of_column(as_of), F.col("SCHEDULED_DATE"))
    bucket = F.when(days <= 7, "1-7").when(days <= 30, "8-30").when(days <= 90, "31-90").otherwise(">90")
    return (
        current.where(F.col("OVERDUE_FLAG") == 1)
        .withColumn("DAYS_OVERDUE", days)
        .groupBy("PRIORITY", bucket.alias("AGE_BUCKET"))
        .agg(F.count(F.lit(1)).alias("ORDERS"), round2(exact_sum("COST_USD")).alias("COST"),
             F.max("DAYS_OVERDUE").cast("int").alias("OLDEST_DAYS"))
    )


OVERDUE_AGING_BODY_SQL = """
SELECT PRIORITY, CASE WHEN d <= 7 THEN '1-7' WHEN d <= 30 THEN '8-30' WHEN d <= 90 THEN '31-90' ELSE '>90' END AS AGE_BUCKET,
  count(*) AS ORDERS, round_even(sum(COST_USD) * 100, 0) / 100 AS COST, CAST(max(d) AS INTEGER) AS OLDEST_DAYS
FROM (SELECT *, datediff('day', SCHEDULED_DATE, {as_of}) AS d FROM current_workorders WHERE OVERDUE_FLAG = 1)
GROUP BY 1, 2
"""


def technician_workload(current: DataFrame) -> DataFrame:
    """Per technician: orders, open and overdue orders, labor hours and mean resolution days."""
    return current.groupBy("TECHNICIAN_ID").agg(
        F.count(F.lit(1)).alias("ORDERS"),
        F.count_if(_not_completed()).cast("long").alias("OPEN_ORDERS"),
        F.sum("OVERDUE_FLAG").cast("long").alias("OVERDUE_ORDERS"),
        round2(exact_sum("LABOR_HOURS")).alias("LABOR_HOURS"),
        round2(F.avg("RESOLUTION_DAYS")).alias("AVG_RESOLUTION_DAYS"),
    )


TECHNICIAN_WORKLOAD_BODY_SQL = """
SELECT TECHNICIAN_ID, count(*) AS ORDERS, count(*) FILTER (WHERE STATUS IS DISTINCT FROM 'Completed') AS OPEN_ORDERS,
  CAST(sum(OVERDUE_FLAG) AS BIGINT) AS OVERDUE_ORDERS, round_even(sum(LABOR_HOURS) * 100, 0) / 100 AS LABOR_HOURS,
  round_even(avg(RESOLUTION_DAYS) * 100, 0) / 100 AS AVG_RESOLUTION_DAYS
FROM current_workorders GROUP BY TECHNICIAN_ID
"""


def repeat_failures(current: DataFrame, within_days: int = 30) -> DataFrame:
    """Failure orders raised within `within_days` of the machine's previous failure order.

    Orders are ordered per machine by reported date, then WO_ID. The predecessor
    is found in two small steps so no task ever holds all of a hot machine's
    orders: inside one (machine, day) the previous WO_ID comes from a window over
    that day only; the first order of a day takes the last order of the
    machine's previous day with failures, from a window over one row per day.
    """
    failures = current.where(
        F.col("WO_TYPE").isin(*FAILURE_TYPES) & F.col("MACHINE_ID").isNotNull() & F.col("REPORTED_DATE").isNotNull()
    ).select("WO_ID", "MACHINE_ID", "REPORTED_DATE")
    same_day = Window.partitionBy("MACHINE_ID", "REPORTED_DATE").orderBy("WO_ID")
    with_prev = failures.withColumn("prev_same_day", F.lag("WO_ID").over(same_day))
    days = failures.groupBy("MACHINE_ID", "REPORTED_DATE").agg(F.max("WO_ID").alias("last_wo"))
    by_day = Window.partitionBy("MACHINE_ID").orderBy("REPORTED_DATE")
    day_links = days.select(
        "MACHINE_ID", "REPORTED_DATE",
        F.lag("last_wo").over(by_day).alias("prev_day_wo"),
        F.lag("REPORTED_DATE").over(by_day).alias("prev_day"),
    )
    linked = with_prev.join(day_links, ["MACHINE_ID", "REPORTED_DATE"])
    prev_wo = F.coalesce(F.col("prev_same_day"), F.col("prev_day_wo"))
    gap = F.when(F.col("prev_same_day").isNotNull(), F.lit(0)).otherwise(F.datediff("REPORTED_DATE", "prev_day"))
    return (
        linked.select("WO_ID", "MACHINE_ID", "REPORTED_DATE", prev_wo.alias("PREV_WO_ID"), gap.cast("int").alias("DAYS_SINCE_PREV"))
        .where(F.col("PREV_WO_ID").isNotNull() & (F.col("DAYS_SINCE_PREV") <= within_days))
    )


REPEAT_FAILURES_BODY_SQL = """
SELECT * FROM (
  SELECT WO_ID, MACHINE_ID, REPORTED_DATE,
    lag(WO_ID) OVER (PARTITION BY MACHINE_ID ORDER BY REPORTED_DATE, WO_ID) AS PREV_WO_ID,
    CAST(datediff('day', lag(REPORTED_DATE) OVER (PARTITION BY MACHINE_ID ORDER BY REPORTED_DATE, WO_ID), REPORTED_DATE) AS INTEGER) AS DAYS_SINCE_PREV
  FROM current_workorders
  WHERE WO_TYPE IN ('Corrective', 'Emergency') AND MACHINE_ID IS NOT NULL AND REPORTED_DATE IS NOT NULL)
WHERE PREV_WO_ID IS NOT NULL AND DAYS_SINCE_PREV <= 30
"""


def machine_reliability(current: DataFrame) -> DataFrame:
    """Per machine: failure and preventive orders, mean time to repair and mean days between failures."""
    failure = F.col("WO_TYPE").isin(*FAILURE_TYPES)
    dated_failure = failure & F.col("REPORTED_DATE").isNotNull()
    span = F.datediff(F.max(F.when(failure, F.col("REPORTED_DATE"))), F.min(F.when(failure, F.col("REPORTED_DATE"))))
    gaps = F.count_if(dated_failure) - 1
    return current.where(F.col("MACHINE_ID").isNotNull()).groupBy("MACHINE_ID").agg(
        F.count_if(failure).cast("long").alias("FAILURES"),
        F.count_if(F.col("WO_TYPE") == "Preventive").cast("long").alias("PREVENTIVE"),
        round2(F.avg(F.when(failure & _completed(), F.col("RESOLUTION_DAYS")))).alias("MTTR_DAYS"),
        F.when(gaps >= 1, round2(span / gaps)).alias("MTBF_DAYS"),
    )


MACHINE_RELIABILITY_BODY_SQL = """
SELECT MACHINE_ID, count(*) FILTER (WHERE WO_TYPE IN ('Corrective', 'Emergency')) AS FAILURES,
  count(*) FILTER (WHERE WO_TYPE = 'Preventive') AS PREVENTIVE,
  round_even(avg(RESOLUTION_DAYS) FILTER (WHERE WO_TYPE IN ('Corrective', 'Emergency') AND STATUS = 'Completed') * 100, 0) / 100 AS MTTR_DAYS,
  CASE WHEN count(REPORTED_DATE) FILTER (WHERE WO_TYPE IN ('Corrective', 'Emergency')) >= 2 THEN
    round_even(datediff('day', min(REPORTED_DATE) FILTER (WHERE WO_TYPE IN ('Corrective', 'Emergency')),
                               max(REPORTED_DATE) FILTER (WHERE WO_TYPE IN ('Corrective', 'Emergency')))
      / (count(REPORTED_DATE) FILTER (WHERE WO_TYPE IN ('Corrective', 'Emergency')) - 1) * 100, 0) / 100 END AS MTBF_DAYS
FROM current_workorders WHERE MACHINE_ID IS NOT NULL GROUP BY MACHINE_ID
"""


def parts_usage(current: DataFrame) -> DataFrame:
    """Per part used on completed orders: orders, machines, cost and the last completion date."""
    return (
        current.where(_completed() & F.col("PARTS_USED").isNotNull())
        .groupBy("PARTS_USED")
        .agg(F.count(F.lit(1)).alias("ORDERS"), F.count_distinct("MACHINE_ID").alias("MACHINES"),
             round2(exact_sum("COST_USD")).alias("COST"), F.max("COMPLETED_DATE").alias("LAST_USED"))
    )


PARTS_USAGE_BODY_SQL = """
SELECT PARTS_USED, count(*) AS ORDERS, count(DISTINCT MACHINE_ID) AS MACHINES,
  round_even(sum(COST_USD) * 100, 0) / 100 AS COST, max(COMPLETED_DATE) AS LAST_USED
FROM current_workorders WHERE STATUS = 'Completed' AND PARTS_USED IS NOT NULL GROUP BY PARTS_USED
"""


def approx_resolution_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile resolution days per priority."""
    q = F.percentile_approx("RESOLUTION_DAYS", [0.5, 0.9], accuracy)
    return (
        current.where(F.col("RESOLUTION_DAYS").isNotNull())
        .groupBy("PRIORITY")
        .agg(F.count(F.lit(1)).alias("ORDERS"), q.alias("q"))
        .select("PRIORITY", "ORDERS", F.col("q")[0].cast("int").alias("P50_DAYS"), F.col("q")[1].cast("int").alias("P90_DAYS"))
    )


def _current_sql(as_of_sql: str) -> str:
    """DuckDB SQL of the current work orders (one row per WO_ID, latest landed version)."""
    spec = MAINTENANCE_WORKORDERS
    cols = ", ".join(spec.column_names)
    tiebreak = ", ".join(f"{c} DESC NULLS LAST" for c in spec.column_names if c != "WO_ID")
    return (
        f"SELECT {cols}, LOADED_AT FROM (SELECT *, row_number() OVER (PARTITION BY WO_ID ORDER BY LOADED_AT DESC, "
        "CASE STATUS WHEN 'Completed' THEN 3 WHEN 'In Progress' THEN 2 WHEN 'Open' THEN 1 ELSE 0 END DESC, "
        f"{tiebreak}) AS rn "
        f"FROM (SELECT {cleaners._scrub_select(spec)}, loaded_at AS LOADED_AT FROM "
        f"({cleaners.standardized_maintenance_workorders_sql(as_of_sql)}))) WHERE rn = 1"
    )


def with_current_workorders(body: str, as_of_sql: str = "current_date") -> str:
    """Prefix a DuckDB query over current_workorders with the CTE computing it from the raw log."""
    body = exact_sql(body).strip().replace("{as_of}", as_of_sql)
    cte = f"current_workorders AS ({_current_sql(as_of_sql)})"
    if body[:4].upper() == "WITH":
        return f"WITH {cte}, {body[4:].lstrip()}"
    return f"WITH {cte} {body}"


CURRENT_WORKORDERS_SQL = with_current_workorders("SELECT * FROM current_workorders")


WORKORDER_STATUS_DURATIONS_SQL = (
    "SELECT WO_ID, min(loaded_at) AS FIRST_SEEN, min(loaded_at) FILTER (WHERE STATUS = 'Open') AS OPEN_AT, "
    "min(loaded_at) FILTER (WHERE STATUS = 'In Progress') AS IN_PROGRESS_AT, "
    "min(loaded_at) FILTER (WHERE STATUS = 'Completed') AS COMPLETED_AT, "
    "CAST(count(DISTINCT STATUS) AS INTEGER) AS STATES_SEEN, "
    "epoch_us(min(loaded_at) FILTER (WHERE STATUS = 'Completed') - min(loaded_at)) / 86400e6 AS DAYS_TO_COMPLETE "
    f"FROM ({cleaners.standardized_maintenance_workorders_sql()}) GROUP BY WO_ID"
)
