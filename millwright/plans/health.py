"""Machine-health dashboard feeds and analyses over the stored machine_health table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.numbers import exact_sum, pct, round2
from millwright.plans.shares import count_share, share_sql

FAULT_STATUSES = ("Down", "Error")
OTHER_STATUSES = ("Down", "Error", "Maintenance")


def _status_is(value: str) -> Column:
    return F.col("STATUS") == value


def health_card_columns() -> list[Column]:
    return [
        F.count_distinct("MACHINE_ID").alias("MACHINES"),
        F.avg("UPTIME_HOURS").alias("AVG_UPTIME_HOURS"),
        F.sum("DOWNTIME_HOURS").alias("TOTAL_DOWNTIME_HOURS"),
    ]


def health_cards(machine_health: DataFrame) -> DataFrame:
    """Machines tracked, mean uptime hours and total downtime hours (no rounding)."""
    return machine_health.agg(*health_card_columns())


HEALTH_CARDS_SQL = """
SELECT count(DISTINCT MACHINE_ID) AS MACHINES, avg(UPTIME_HOURS) AS AVG_UPTIME_HOURS,
       sum(DOWNTIME_HOURS) AS TOTAL_DOWNTIME_HOURS FROM machine_health
"""


def uptime_hours_by_machine(machine_health: DataFrame) -> DataFrame:
    """Total and mean uptime hours per machine id and name."""
    return machine_health.groupBy("MACHINE_ID", "MACHINE_NAME").agg(
        F.sum("UPTIME_HOURS").alias("TOTAL_UPTIME_HOURS"),
        F.avg("UPTIME_HOURS").alias("AVG_UPTIME_HOURS"),
        F.count(F.lit(1)).alias("ROWS"),
    )


UPTIME_HOURS_BY_MACHINE_SQL = """
SELECT MACHINE_ID, MACHINE_NAME, sum(UPTIME_HOURS) AS TOTAL_UPTIME_HOURS, avg(UPTIME_HOURS) AS AVG_UPTIME_HOURS,
       count(*) AS ROWS FROM machine_health GROUP BY MACHINE_ID, MACHINE_NAME
"""


def health_status_share(machine_health: DataFrame) -> DataFrame:
    """Rows and share per status value."""
    return count_share(machine_health, "STATUS")


HEALTH_STATUS_SHARE_SQL = share_sql("machine_health", "STATUS")


def running_share() -> Column:
    return pct(F.count_if(_status_is("Running")), F.count(F.lit(1)))


def productive_share(machine_health: DataFrame, target: float = 85.0) -> DataFrame:
    """Share of Running entries against Down/Error/Maintenance ones, the hours share and the gap to target."""
    up, down = exact_sum("UPTIME_HOURS"), exact_sum("DOWNTIME_HOURS")
    running = running_share()
    return machine_health.agg(
        running.alias("RUNNING_SHARE_PCT"),
        pct(F.count_if(F.col("STATUS").isin(*OTHER_STATUSES)), F.count(F.lit(1))).alias("OTHER_SHARE_PCT"),
        pct(up, up + down).alias("HOURS_SHARE_PCT"),
        F.lit(float(target)).alias("TARGET_PCT"),
        (F.lit(float(target)) - running).alias("GAP_PCT"),
    )


PRODUCTIVE_SHARE_SQL = """
SELECT round_even(count(*) FILTER (WHERE STATUS = 'Running') / nullif(count(*), 0) * 100 * 100, 0) / 100 AS RUNNING_SHARE_PCT,
       round_even(count(*) FILTER (WHERE STATUS IN ('Down', 'Error', 'Maintenance')) / nullif(count(*), 0) * 100 * 100, 0) / 100 AS OTHER_SHARE_PCT,
       round_even(sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 * 100, 0) / 100 AS HOURS_SHARE_PCT,
       85.0 AS TARGET_PCT,
       85.0 - round_even(count(*) FILTER (WHERE STATUS = 'Running') / nullif(count(*), 0) * 100 * 100, 0) / 100 AS GAP_PCT
FROM machine_health
"""


def health_sliced(machine_health: DataFrame) -> DataFrame:
    """The health cards and running share for each shift value, one row per slicer choice."""
    return machine_health.groupBy("SHIFT").agg(*health_card_columns(), running_share().alias("RUNNING_SHARE_PCT"))


HEALTH_SLICED_SQL = """
SELECT SHIFT, count(DISTINCT MACHINE_ID) AS MACHINES, avg(UPTIME_HOURS) AS AVG_UPTIME_HOURS,
       sum(DOWNTIME_HOURS) AS TOTAL_DOWNTIME_HOURS,
       round_even(count(*) FILTER (WHERE STATUS = 'Running') / nullif(count(*), 0) * 100 * 100, 0) / 100 AS RUNNING_SHARE_PCT
FROM machine_health GROUP BY SHIFT
"""


def error_code_frequency(machine_health: DataFrame) -> DataFrame:
    """Rows per error code and machine, with the code's total rows, dense rank and machine count.

    Code totals come from a second aggregate over the (code, machine) pairs and
    are joined back; the error-code vocabulary is small, so the join side stays
    tiny and adaptive execution broadcasts it after measuring it.
    """
    pairs = (
        machine_health.where(F.col("ERROR_CODE").isNotNull())
        .groupBy("ERROR_CODE", "MACHINE_ID")
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )
    codes = pairs.groupBy("ERROR_CODE").agg(
        F.sum("ROWS").cast("long").alias("CODE_ROWS"), F.count("MACHINE_ID").alias("MACHINES_WITH_CODE")
    )
    ranked = codes.withColumn("CODE_RANK", F.dense_rank().over(Window.orderBy(F.desc("CODE_ROWS"))).cast("int"))
    return pairs.join(ranked, "ERROR_CODE").select(
        "ERROR_CODE", "MACHINE_ID", "ROWS", "CODE_ROWS", "CODE_RANK", "MACHINES_WITH_CODE"
    )


ERROR_CODE_FREQUENCY_SQL = """
WITH pairs AS (SELECT ERROR_CODE, MACHINE_ID, count(*) AS ROWS FROM machine_health
               WHERE ERROR_CODE IS NOT NULL GROUP BY ERROR_CODE, MACHINE_ID),
codes AS (SELECT ERROR_CODE, CAST(sum(ROWS) AS BIGINT) AS CODE_ROWS, count(MACHINE_ID) AS MACHINES_WITH_CODE
          FROM pairs GROUP BY ERROR_CODE)
SELECT p.ERROR_CODE, p.MACHINE_ID, p.ROWS, c.CODE_ROWS,
       CAST(dense_rank() OVER (ORDER BY c.CODE_ROWS DESC) AS INTEGER) AS CODE_RANK, c.MACHINES_WITH_CODE
FROM pairs p JOIN codes c USING (ERROR_CODE)
"""


def downtime_by_error_code(machine_health: DataFrame) -> DataFrame:
    """Rows, downtime hours and machines per (error code, status); nulls are their own groups."""
    return machine_health.groupBy("ERROR_CODE", "STATUS").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.sum("DOWNTIME_HOURS").alias("DOWNTIME_HOURS"),
        F.avg("DOWNTIME_HOURS").alias("AVG_DOWNTIME_HOURS"),
        F.count_distinct("MACHINE_ID").alias("MACHINES"),
    )


DOWNTIME_BY_ERROR_CODE_SQL = """
SELECT ERROR_CODE, STATUS, count(*) AS ROWS, sum(DOWNTIME_HOURS) AS DOWNTIME_HOURS,
       avg(DOWNTIME_HOURS) AS AVG_DOWNTIME_HOURS, count(DISTINCT MACHINE_ID) AS MACHINES
FROM machine_health GROUP BY ERROR_CODE, STATUS
"""


def daily_machine_status_hours(machine_health: DataFrame) -> DataFrame:
    """Daily fact per machine: entries by status and summed hours; undated rows left out."""
    return (
        machine_health.where(F.col("DATE").isNotNull())
        .groupBy("MACHINE_ID", "DATE")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_if(_status_is("Running")).cast("long").alias("RUNNING"),
            F.count_if(_status_is("Down")).cast("long").alias("DOWN"),
            F.count_if(_status_is("Maintenance")).cast("long").alias("MAINTENANCE"),
            F.count_if(_status_is("Error")).cast("long").alias("ERROR"),
            F.sum("UPTIME_HOURS").alias("UPTIME_HOURS"),
            F.sum("DOWNTIME_HOURS").alias("DOWNTIME_HOURS"),
        )
    )


DAILY_MACHINE_STATUS_HOURS_SQL = """
SELECT MACHINE_ID, DATE, count(*) AS ROWS,
       count(*) FILTER (WHERE STATUS = 'Running') AS RUNNING, count(*) FILTER (WHERE STATUS = 'Down') AS DOWN,
       count(*) FILTER (WHERE STATUS = 'Maintenance') AS MAINTENANCE, count(*) FILTER (WHERE STATUS = 'Error') AS ERROR,
       sum(UPTIME_HOURS) AS UPTIME_HOURS, sum(DOWNTIME_HOURS) AS DOWNTIME_HOURS
FROM machine_health WHERE DATE IS NOT NULL GROUP BY MACHINE_ID, DATE
"""


def weekly_uptime_trend(machine_health: DataFrame) -> DataFrame:
    """Uptime per machine and ISO week, with the change from the machine's previous week with rows.

    The window runs over the weekly aggregate, so a machine's partition holds one
    row per week whatever its entry count.
    """
    up, down = exact_sum("UPTIME_HOURS"), exact_sum("DOWNTIME_HOURS")
    weekly = (
        machine_health.where(F.col("DATE").isNotNull())
        .withColumn("WEEK_START", F.date_trunc("week", F.col("DATE")).cast("date"))
        .groupBy("MACHINE_ID", "WEEK_START")
        .agg(pct(up, up + down).alias("UPTIME_PCT"))
    )
    prev = F.lag("UPTIME_PCT").over(Window.partitionBy("MACHINE_ID").orderBy("WEEK_START"))
    return weekly.select(
        "MACHINE_ID", "WEEK_START", "UPTIME_PCT", prev.alias("PREV_UPTIME_PCT"),
        round2(F.col("UPTIME_PCT") - prev).alias("CHANGE_PCT"),
    )


WEEKLY_UPTIME_TREND_SQL = """
WITH weekly AS (
  SELECT MACHINE_ID, CAST(date_trunc('week', DATE) AS DATE) AS WEEK_START,
         round_even(sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 * 100, 0) / 100 AS UPTIME_PCT
  FROM machine_health WHERE DATE IS NOT NULL GROUP BY MACHINE_ID, CAST(date_trunc('week', DATE) AS DATE))
SELECT MACHINE_ID, WEEK_START, UPTIME_PCT,
       lag(UPTIME_PCT) OVER (PARTITION BY MACHINE_ID ORDER BY WEEK_START) AS PREV_UPTIME_PCT,
       round_even((UPTIME_PCT - lag(UPTIME_PCT) OVER (PARTITION BY MACHINE_ID ORDER BY WEEK_START)) * 100, 0) / 100 AS CHANGE_PCT
FROM weekly
"""


def health_slice_cube(machine_health: DataFrame) -> DataFrame:
    """Entries, hours and machines for every subset of (shift, location, status).

    Rows are first reduced to one per (shift, location, status, machine), so the
    cube expands that small pre-aggregate instead of every raw entry.
    """
    pre = machine_health.groupBy("SHIFT", "LOCATION", "STATUS", "MACHINE_ID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("UPTIME_HOURS").alias("u"), F.sum("DOWNTIME_HOURS").alias("d")
    )
    return pre.cube("SHIFT", "LOCATION", "STATUS").agg(
        F.grouping_id().cast("int").alias("GROUPING_ID"),
        F.sum("n").cast("long").alias("ROWS"),
        F.sum("u").alias("UPTIME_HOURS"),
        F.sum("d").alias("DOWNTIME_HOURS"),
        F.count_distinct("MACHINE_ID").alias("MACHINES"),
    ).select("GROUPING_ID", "SHIFT", "LOCATION", "STATUS", "ROWS", "UPTIME_HOURS", "DOWNTIME_HOURS", "MACHINES")


HEALTH_SLICE_CUBE_SQL = """
SELECT CAST(grouping(SHIFT, LOCATION, STATUS) AS INTEGER) AS GROUPING_ID, SHIFT, LOCATION, STATUS,
       count(*) AS ROWS, sum(UPTIME_HOURS) AS UPTIME_HOURS, sum(DOWNTIME_HOURS) AS DOWNTIME_HOURS,
       count(DISTINCT MACHINE_ID) AS MACHINES
FROM machine_health GROUP BY CUBE (SHIFT, LOCATION, STATUS)
"""


def downtime_anomalies(machine_health: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Machine days whose downtime exceeds the machine's daily mean by more than `sigmas` deviations."""
    daily = daily_machine_status_hours(machine_health).where(F.col("DOWNTIME_HOURS").isNotNull())
    per_machine = Window.partitionBy("MACHINE_ID")
    stats = daily.select(
        "MACHINE_ID", "DATE", "DOWNTIME_HOURS",
        F.avg("DOWNTIME_HOURS").over(per_machine).alias("MEAN_HOURS"),
        F.stddev_pop("DOWNTIME_HOURS").over(per_machine).alias("SD_HOURS"),
    )
    return stats.where(
        (F.col("SD_HOURS") > 0) & (F.col("DOWNTIME_HOURS") > F.col("MEAN_HOURS") + F.lit(sigmas) * F.col("SD_HOURS"))
    ).withColumn("Z_SCORE", (F.col("DOWNTIME_HOURS") - F.col("MEAN_HOURS")) / F.col("SD_HOURS"))


DOWNTIME_ANOMALIES_SQL = """
WITH daily AS (SELECT MACHINE_ID, DATE, sum(DOWNTIME_HOURS) AS dh FROM machine_health
               WHERE DATE IS NOT NULL GROUP BY MACHINE_ID, DATE HAVING sum(DOWNTIME_HOURS) IS NOT NULL),
stats AS (SELECT MACHINE_ID, DATE, dh AS DOWNTIME_HOURS, avg(dh) OVER (PARTITION BY MACHINE_ID) AS MEAN_HOURS,
                 stddev_pop(dh) OVER (PARTITION BY MACHINE_ID) AS SD_HOURS FROM daily)
SELECT *, (DOWNTIME_HOURS - MEAN_HOURS) / SD_HOURS AS Z_SCORE FROM stats
WHERE SD_HOURS > 0 AND DOWNTIME_HOURS > MEAN_HOURS + 3 * SD_HOURS
"""


def approx_daily_active_machines(machine_health: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of machines logging each day, and of those logging a fault."""
    fault_machine = F.when(F.col("STATUS").isin(*FAULT_STATUSES), F.col("MACHINE_ID"))
    return (
        machine_health.where(F.col("DATE").isNotNull())
        .groupBy("DATE")
        .agg(
            F.approx_count_distinct("MACHINE_ID", rsd).alias("MACHINES"),
            F.approx_count_distinct(fault_machine, rsd).alias("FAULT_MACHINES"),
        )
    )


APPROX_DAILY_ACTIVE_MACHINES_SQL = """
SELECT DATE, count(DISTINCT MACHINE_ID) AS MACHINES,
       count(DISTINCT CASE WHEN STATUS IN ('Down', 'Error') THEN MACHINE_ID END) AS FAULT_MACHINES
FROM machine_health WHERE DATE IS NOT NULL GROUP BY DATE
"""
