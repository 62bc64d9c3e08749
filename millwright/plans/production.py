"""Production dashboard feeds and analyses over the stored production_output table."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.numbers import exact_avg, exact_sum, pct, round2


def both(a: str, b: str) -> Column:
    """True where both columns are non-null."""
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def _sum_long(c: str | Column, alias: str) -> Column:
    return F.sum(c).cast("long").alias(alias)


def daily_production(production_output: DataFrame) -> DataFrame:
    """Units produced and records per production date, oldest first, undated rows as one group."""
    return (
        production_output.groupBy("DATE")
        .agg(_sum_long("UNITS_PRODUCED", "UNITS_PRODUCED"), F.count(F.lit(1)).alias("RECORDS"))
        .orderBy(F.asc_nulls_first("DATE"))
    )


DAILY_PRODUCTION_SQL = """
SELECT DATE, CAST(sum(UNITS_PRODUCED) AS BIGINT) AS UNITS_PRODUCED, count(*) AS RECORDS
FROM production_output GROUP BY DATE ORDER BY DATE ASC NULLS FIRST
"""


def produced_vs_planned(production_output: DataFrame) -> DataFrame:
    """Planned and produced unit totals per line."""
    return production_output.groupBy("LINE_ID").agg(
        _sum_long("UNITS_PLANNED", "UNITS_PLANNED"), _sum_long("UNITS_PRODUCED", "UNITS_PRODUCED")
    )


PRODUCED_VS_PLANNED_SQL = """
SELECT LINE_ID, CAST(sum(UNITS_PLANNED) AS BIGINT) AS UNITS_PLANNED, CAST(sum(UNITS_PRODUCED) AS BIGINT) AS UNITS_PRODUCED
FROM production_output GROUP BY LINE_ID
"""


def production_card_columns() -> list[Column]:
    produced, failed = F.sum("UNITS_PRODUCED"), F.sum("UNITS_FAILED")
    return [
        produced.cast("long").alias("TOTAL_PRODUCED"),
        failed.cast("long").alias("TOTAL_FAILED"),
        round2(exact_avg("EFFICIENCY_PCT")).alias("AVG_EFFICIENCY_PCT"),
        pct(failed, produced).alias("FAILURE_RATE_PCT"),
    ]


def production_cards(production_output: DataFrame) -> DataFrame:
    """Units produced and failed, mean efficiency and failure rate."""
    return production_output.agg(*production_card_columns())


PRODUCTION_CARDS_SQL = """
SELECT CAST(sum(UNITS_PRODUCED) AS BIGINT) AS TOTAL_PRODUCED, CAST(sum(UNITS_FAILED) AS BIGINT) AS TOTAL_FAILED,
       round_even(avg(EFFICIENCY_PCT) * 100, 0) / 100 AS AVG_EFFICIENCY_PCT,
       round_even(CAST(sum(UNITS_FAILED) AS DOUBLE) / nullif(sum(UNITS_PRODUCED), 0) * 100 * 100, 0) / 100 AS FAILURE_RATE_PCT
FROM production_output
"""


def production_sliced(
    production_output: DataFrame,
    shifts: Sequence[str] = ("Night",),
    start: _dt.date | str = "2025-04-01",
    end: _dt.date | str = "2025-06-30",
) -> DataFrame:
    """Production cards over rows of the chosen shifts dated within [start, end]."""
    start_d = start if isinstance(start, _dt.date) else _dt.date.fromisoformat(start)
    end_d = end if isinstance(end, _dt.date) else _dt.date.fromisoformat(end)
    kept = production_output.where(F.col("SHIFT").isin(*shifts) & F.col("DATE").between(start_d, end_d))
    return kept.agg(
        *production_card_columns(),
        F.count_distinct("DATE").alias("DAYS"),
        F.count_distinct("LINE_ID").alias("LINES"),
    )


PRODUCTION_SLICED_SQL = """
SELECT CAST(sum(UNITS_PRODUCED) AS BIGINT) AS TOTAL_PRODUCED, CAST(sum(UNITS_FAILED) AS BIGINT) AS TOTAL_FAILED,
       round_even(avg(EFFICIENCY_PCT) * 100, 0) / 100 AS AVG_EFFICIENCY_PCT,
       round_even(CAST(sum(UNITS_FAILED) AS DOUBLE) / nullif(sum(UNITS_PRODUCED), 0) * 100 * 100, 0) / 100 AS FAILURE_RATE_PCT,
       count(DISTINCT DATE) AS DAYS, count(DISTINCT LINE_ID) AS LINES
FROM production_output WHERE SHIFT IN ('Night') AND DATE BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
"""


def _weighted_rates() -> list[Column]:
    p = F.sum(F.when(both("UNITS_PRODUCED", "UNITS_FAILED"), F.col("UNITS_PRODUCED")))
    f = F.sum(F.when(both("UNITS_PRODUCED", "UNITS_FAILED"), F.col("UNITS_FAILED")))
    return [pct(p - f, p).alias("PASS_RATE_PCT")]


def operator_performance(production_output: DataFrame) -> DataFrame:
    """Per operator: records, units, units-weighted pass rate and mean efficiency."""
    return production_output.groupBy("OPERATOR_ID").agg(
        F.count(F.lit(1)).alias("RECORDS"),
        _sum_long("UNITS_PRODUCED", "UNITS_PRODUCED"),
        _sum_long("UNITS_FAILED", "UNITS_FAILED"),
        *_weighted_rates(),
        round2(exact_avg("EFFICIENCY_PCT")).alias("AVG_EFFICIENCY_PCT"),
    )


OPERATOR_PERFORMANCE_SQL = """
SELECT OPERATOR_ID, count(*) AS RECORDS, CAST(sum(UNITS_PRODUCED) AS BIGINT) AS UNITS_PRODUCED,
       CAST(sum(UNITS_FAILED) AS BIGINT) AS UNITS_FAILED,
       round_even(CAST(sum(UNITS_PRODUCED) FILTER (WHERE UNITS_PRODUCED IS NOT NULL AND UNITS_FAILED IS NOT NULL)
                     - sum(UNITS_FAILED) FILTER (WHERE UNITS_PRODUCED IS NOT NULL AND UNITS_FAILED IS NOT NULL) AS DOUBLE)
                  / nullif(sum(UNITS_PRODUCED) FILTER (WHERE UNITS_PRODUCED IS NOT NULL AND UNITS_FAILED IS NOT NULL), 0) * 100 * 100, 0) / 100 AS PASS_RATE_PCT,
       round_even(avg(EFFICIENCY_PCT) * 100, 0) / 100 AS AVG_EFFICIENCY_PCT
FROM production_output GROUP BY OPERATOR_ID
"""


def first_pass_yield_by_product(production_output: DataFrame) -> DataFrame:
    """Per product type: units-weighted pass rate and efficiency."""
    pl = F.sum(F.when(both("UNITS_PLANNED", "UNITS_PRODUCED"), F.col("UNITS_PLANNED")))
    pr = F.sum(F.when(both("UNITS_PLANNED", "UNITS_PRODUCED"), F.col("UNITS_PRODUCED")))
    return production_output.groupBy("PRODUCT_TYPE").agg(
        F.count(F.lit(1)).alias("RECORDS"), *_weighted_rates(), pct(pr, pl).alias("EFFICIENCY_PCT")
    )


FIRST_PASS_YIELD_BY_PRODUCT_SQL = """
SELECT PRODUCT_TYPE, count(*) AS RECORDS,
       round_even(CAST(sum(UNITS_PRODUCED) FILTER (WHERE UNITS_PRODUCED IS NOT NULL AND UNITS_FAILED IS NOT NULL)
                     - sum(UNITS_FAILED) FILTER (WHERE UNITS_PRODUCED IS NOT NULL AND UNITS_FAILED IS NOT NULL) AS DOUBLE)
                  / nullif(sum(UNITS_PRODUCED) FILTER (WHERE UNITS_PRODUCED IS NOT NULL AND UNITS_FAILED IS NOT NULL), 0) * 100 * 100, 0) / 100 AS PASS_RATE_PCT,
       round_even(CAST(sum(UNITS_PRODUCED) FILTER (WHERE UNITS_PLANNED IS NOT NULL AND UNITS_PRODUCED IS NOT NULL) AS DOUBLE)
                  / nullif(sum(UNITS_PLANNED) FILTER (WHERE UNITS_PLANNED IS NOT NULL AND UNITS_PRODUCED IS NOT NULL), 0) * 100 * 100, 0) / 100 AS EFFICIENCY_PCT
FROM production_output GROUP BY PRODUCT_TYPE
"""


def monthly_production_rollup(production_output: DataFrame) -> DataFrame:
    """Units per month and line, month subtotals and a grand total, told apart by LEVEL."""
    dated = production_output.where(F.col("DATE").isNotNull()).withColumn("MONTH", F.trunc("DATE", "month"))
    level = F.grouping_id()
    rolled = dated.rollup("MONTH", "LINE_ID").agg(
        level.alias("gid"),
        F.count(F.lit(1)).alias("RECORDS"),
        _sum_long("UNITS_PLANNED", "UNITS_PLANNED"),
        _sum_long("UNITS_PRODUCED", "UNITS_PRODUCED"),
        _sum_long("UNITS_FAILED", "UNITS_FAILED"),
    )
    name = F.when(F.col("gid") == 0, "line").when(F.col("gid") == 1, "month").otherwise("all")
    return rolled.select(name.alias("LEVEL"), "MONTH", "LINE_ID", "RECORDS", "UNITS_PLANNED", "UNITS_PRODUCED", "UNITS_FAILED")


MONTHLY_PRODUCTION_ROLLUP_SQL = """
SELECT CASE grouping(MONTH, LINE_ID) WHEN 0 THEN 'line' WHEN 1 THEN 'month' ELSE 'all' END AS LEVEL,
       MONTH, LINE_ID, count(*) AS RECORDS, CAST(sum(UNITS_PLANNED) AS BIGINT) AS UNITS_PLANNED,
       CAST(sum(UNITS_PRODUCED) AS BIGINT) AS UNITS_PRODUCED, CAST(sum(UNITS_FAILED) AS BIGINT) AS UNITS_FAILED
FROM (SELECT *, CAST(date_trunc('month', DATE) AS DATE) AS MONTH FROM production_output WHERE DATE IS NOT NULL)
GROUP BY ROLLUP (MONTH, LINE_ID)
"""


def rolling_line_efficiency(production_output: DataFrame, days: int = 7) -> DataFrame:
    """Efficiency and pass rate per line over the `days` calendar days ending on each production date.

    Rows are summed per (line, date) first; the range window then runs over at
    most one row per calendar day of each line.
    """
    rows = production_output.where(F.col("DATE").isNotNull() & F.col("LINE_ID").isNotNull())
    daily = rows.groupBy("LINE_ID", "DATE").agg(
        F.sum(F.when(both("UNITS_PLANNED", "UNITS_PRODUCED"), F.col("UNITS_PLANNED"))).alias("pl"),
        F.sum(F.when(both("UNITS_PLANNED", "UNITS_PRODUCED"), F.col("UNITS_PRODUCED"))).alias("pr"),
        F.sum(F.when(both("UNITS_PRODUCED", "UNITS_FAILED"), F.col("UNITS_PRODUCED"))).alias("p"),
        F.sum(F.when(both("UNITS_PRODUCED", "UNITS_FAILED"), F.col("UNITS_FAILED"))).alias("f"),
    )
    w = Window.partitionBy("LINE_ID").orderBy(F.unix_date("DATE")).rangeBetween(-(days - 1), 0)
    pl, pr, p, f = (F.sum(c).over(w) for c in ("pl", "pr", "p", "f"))
    return daily.select(
        "LINE_ID", "DATE",
        F.count(F.lit(1)).over(w).cast("int").alias("DAYS_IN_WINDOW"),
        pct(pr, pl).alias("EFFICIENCY_7D_PCT"),
        pct(p - f, p).alias("PASS_RATE_7D_PCT"),
    )


ROLLING_LINE_EFFICIENCY_SQL = """
WITH daily AS (
  SELECT LINE_ID, DATE,
    sum(UNITS_PLANNED) FILTER (WHERE UNITS_PLANNED IS NOT NULL AND UNITS_PRODUCED IS NOT NULL) AS pl,
    sum(UNITS_PRODUCED) FILTER (WHERE UNITS_PLANNED IS NOT NULL AND UNITS_PRODUCED IS NOT NULL) AS pr,
    sum(UNITS_PRODUCED) FILTER (WHERE UNITS_PRODUCED IS NOT NULL AND UNITS_FAILED IS NOT NULL) AS p,
    sum(UNITS_FAILED) FILTER (WHERE UNITS_PRODUCED IS NOT NULL AND UNITS_FAILED IS NOT NULL) AS f
  FROM production_output WHERE DATE IS NOT NULL AND LINE_ID IS NOT NULL GROUP BY LINE_ID, DATE),
win AS (
  SELECT LINE_ID, DATE,
    count(*) OVER w AS n, sum(pl) OVER w AS pl, sum(pr) OVER w AS pr, sum(p) OVER w AS p, sum(f) OVER w AS f
  FROM daily WINDOW w AS (PARTITION BY LINE_ID ORDER BY DATE RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
SELECT LINE_ID, DATE, CAST(n AS INTEGER) AS DAYS_IN_WINDOW,
  round_even(CAST(pr AS DOUBLE) / nullif(pl, 0) * 100 * 100, 0) / 100 AS EFFICIENCY_7D_PCT,
  round_even(CAST(p - f AS DOUBLE) / nullif(p, 0) * 100 * 100, 0) / 100 AS PASS_RATE_7D_PCT
FROM win
"""


def approx_cycle_time_quantiles(production_output: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile cycle time per (line, product), from a mergeable sketch."""
    q = F.percentile_approx("CYCLE_TIME_MIN", [0.5, 0.95], accuracy)
    return (
        production_output.where(F.col("CYCLE_TIME_MIN").isNotNull())
        .groupBy("LINE_ID", "PRODUCT_TYPE")
        .agg(F.count(F.lit(1)).alias("RECORDS"), q.alias("q"))
        .select("LINE_ID", "PRODUCT_TYPE", "RECORDS", F.col("q")[0].alias("P50_MIN"), F.col("q")[1].alias("P95_MIN"))
    )
