"""The five verification reports run after every refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import exact_avg, exact_sum, pct, round2


def table_row_counts(machine_health: DataFrame, production_output: DataFrame,
                     maintenance_workorders: DataFrame, quality_defects: DataFrame) -> DataFrame:
    """Row count of each stored table, repeated rows counted each time."""
    parts = [
        ("machine_health", machine_health),
        ("production_output", production_output),
        ("maintenance_workorders", maintenance_workorders),
        ("quality_defects", quality_defects),
    ]
    frames = [df.agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(F.lit(n).alias("TABLE_NAME"), "ROW_COUNT")
              for n, df in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'machine_health' AS TABLE_NAME, count(*) AS ROW_COUNT FROM machine_health
UNION ALL SELECT 'production_output', count(*) FROM production_output
UNION ALL SELECT 'maintenance_workorders', count(*) FROM maintenance_workorders
UNION ALL SELECT 'quality_defects', count(*) FROM quality_defects
"""


def uptime_by_machine(machine_health: DataFrame) -> DataFrame:
    """Uptime share per machine id and name, a ratio of the two sums; lowest uptime first."""
    up, down = exact_sum("UPTIME_HOURS"), exact_sum("DOWNTIME_HOURS")
    return (
        machine_health.groupBy("MACHINE_ID", "MACHINE_NAME")
        .agg(pct(up, up + down).alias("UPTIME_PCT"),
             F.count_if(F.col("STATUS") == "Down").cast("long").alias("DOWN_COUNT"))
        .orderBy(F.asc_nulls_first("UPTIME_PCT"), F.asc_nulls_first("MACHINE_ID"), F.asc_nulls_first("MACHINE_NAME"))
    )


UPTIME_BY_MACHINE_SQL = """
SELECT MACHINE_ID, MACHINE_NAME,
       round_even(sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 * 100, 0) / 100 AS UPTIME_PCT,
       CAST(count(*) FILTER (WHERE STATUS = 'Down') AS BIGINT) AS DOWN_COUNT
FROM machine_health GROUP BY MACHINE_ID, MACHINE_NAME
ORDER BY UPTIME_PCT ASC NULLS FIRST, MACHINE_ID ASC NULLS FIRST, MACHINE_NAME ASC NULLS FIRST
"""


def efficiency_by_line(production_output: DataFrame) -> DataFrame:
    """Unweighted mean of the per-row percentages and total failed units per line."""
    return production_output.groupBy("LINE_ID").agg(
        round2(exact_avg("EFFICIENCY_PCT")).alias("AVG_EFFICIENCY_PCT"),
        round2(exact_avg("PASS_RATE_PCT")).alias("AVG_PASS_RATE_PCT"),
        F.sum("UNITS_FAILED").cast("long").alias("TOTAL_FAILED"),
    )


EFFICIENCY_BY_LINE_SQL = """
SELECT LINE_ID, round_even(avg(EFFICIENCY_PCT) * 100, 0) / 100 AS AVG_EFFICIENCY_PCT,
       round_even(avg(PASS_RATE_PCT) * 100, 0) / 100 AS AVG_PASS_RATE_PCT,
       CAST(sum(UNITS_FAILED) AS BIGINT) AS TOTAL_FAILED
FROM production_output GROUP BY LINE_ID
"""


def workorders_by_status(maintenance_workorders: DataFrame) -> DataFrame:
    """Work-order rows and their total cost per status."""
    return maintenance_workorders.groupBy("STATUS").agg(
        F.count(F.lit(1)).alias("COUNT"), round2(exact_sum("COST_USD")).alias("TOTAL_COST")
    )


WORKORDERS_BY_STATUS_SQL = """
SELECT STATUS, count(*) AS COUNT, round_even(sum(COST_USD) * 100, 0) / 100 AS TOTAL_COST
FROM maintenance_workorders GROUP BY STATUS
"""


def top_defects(quality_defects: DataFrame, k: int = 5) -> DataFrame:
    """The k defect type and severity pairs with the most rows; ties by type, then severity."""
    return (
        quality_defects.groupBy("DEFECT_TYPE", "SEVERITY")
        .agg(F.count(F.lit(1)).alias("DEFECT_COUNT"), F.sum("UNITS_AFFECTED").cast("long").alias("UNITS_AFFECTED"))
        .orderBy(F.desc("DEFECT_COUNT"), F.asc_nulls_first("DEFECT_TYPE"), F.asc_nulls_first("SEVERITY"))
        .limit(k)
    )


TOP_DEFECTS_SQL = """
SELECT DEFECT_TYPE, SEVERITY, count(*) AS DEFECT_COUNT, CAST(sum(UNITS_AFFECTED) AS BIGINT) AS UNITS_AFFECTED
FROM quality_defects GROUP BY DEFECT_TYPE, SEVERITY
ORDER BY DEFECT_COUNT DESC, DEFECT_TYPE ASC NULLS FIRST, SEVERITY ASC NULLS FIRST LIMIT 5
"""
