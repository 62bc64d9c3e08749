"""Quality dashboard feeds and analyses over the stored quality_defects table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.numbers import exact_avg, exact_sum, pct, round2
from millwright.plans.shares import count_share, share_sql


def rework_cost(rows: Column, rework_rows: Column, rework_cost: Column) -> Column:
    """round2 of rework cost; 0 when rows exist but none is a rework."""
    return F.when((rows > 0) & (rework_rows == 0), F.lit(0.0)).otherwise(round2(rework_cost))


def defect_card_columns() -> list[Column]:
    rework = F.col("DISPOSITION") == "Rework"
    return [
        F.count(F.lit(1)).alias("TOTAL_DEFECTS"),
        F.sum("UNITS_AFFECTED").cast("long").alias("UNITS_AFFECTED"),
        round2(exact_sum("COST_USD")).alias("TOTAL_COST"),
        rework_cost(F.count(F.lit(1)), F.count_if(rework), exact_sum(F.when(rework, F.col("COST_USD")))).alias("REWORK_COST"),
    ]


def defect_cards(quality_defects: DataFrame) -> DataFrame:
    """Total defects, units affected, all defect cost and rework-only cost."""
    return quality_defects.agg(*defect_card_columns())


_DEFECT_CARDS_SQL = (
    "count(*) AS TOTAL_DEFECTS, CAST(sum(UNITS_AFFECTED) AS BIGINT) AS UNITS_AFFECTED, "
    "round_even(sum(COST_USD) * 100, 0) / 100 AS TOTAL_COST, "
    "CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE DISPOSITION = 'Rework') = 0 THEN 0.0 "
    "ELSE round_even(sum(COST_USD) FILTER (WHERE DISPOSITION = 'Rework') * 100, 0) / 100 END AS REWORK_COST"
)
DEFECT_CARDS_SQL = f"SELECT {_DEFECT_CARDS_SQL} FROM quality_defects"


def defects_by_type(quality_defects: DataFrame) -> DataFrame:
    return count_share(quality_defects, "DEFECT_TYPE", "DEFECTS")


DEFECTS_BY_TYPE_SQL = share_sql("quality_defects", "DEFECT_TYPE", "DEFECTS")


def defects_by_machine(quality_defects: DataFrame) -> DataFrame:
    return quality_defects.groupBy("MACHINE_ID").agg(
        F.count(F.lit(1)).alias("DEFECTS"), F.sum("UNITS_AFFECTED").cast("long").alias("UNITS_AFFECTED")
    )


DEFECTS_BY_MACHINE_SQL = """
SELECT MACHINE_ID, count(*) AS DEFECTS, CAST(sum(UNITS_AFFECTED) AS BIGINT) AS UNITS_AFFECTED
FROM quality_defects GROUP BY MACHINE_ID
"""


def defects_by_severity(quality_defects: DataFrame) -> DataFrame:
    """Rows and share per (severity, score), most severe first."""
    counts = quality_defects.groupBy("SEVERITY", "SEVERITY_SCORE").agg(F.count(F.lit(1)).alias("DEFECTS"))
    total = F.sum("DEFECTS").over(Window.partitionBy())
    return counts.select(
        "SEVERITY", "SEVERITY_SCORE", "DEFECTS", pct(F.col("DEFECTS"), total).alias("SHARE_PCT")
    ).orderBy(F.desc("SEVERITY_SCORE"), F.asc_nulls_first("SEVERITY"))


DEFECTS_BY_SEVERITY_SQL = """
SELECT SEVERITY, SEVERITY_SCORE, count(*) AS DEFECTS,
       round_even(CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS SHARE_PCT
FROM quality_defects GROUP BY SEVERITY, SEVERITY_SCORE ORDER BY SEVERITY_SCORE DESC, SEVERITY ASC NULLS FIRST
"""

HIGHLIGHT_DIMENSIONS = ("DEFECT_TYPE", "MACHINE_ID", "SEVERITY")


def _leader(value: Column, count: Column) -> Column:
    """Aggregate picking the non-null value with the most rows, ties to the smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct((-count).alias("neg"), value.alias("v"))))


def defect_highlights(quality_defects: DataFrame) -> DataFrame:
    """The leading defect type, machine and severity, each with its rows and share of all rows.

    Each row contributes one (dimension, value) pair per dimension; one
    aggregation counts the pairs and a second picks each dimension's leader.
    """
    pairs = quality_defects.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("DIMENSION"), F.col(d).cast("string").alias("VALUE"))
                            for d in HIGHLIGHT_DIMENSIONS])).alias("p")
    ).select("p.*")
    # A row of no defects per dimension keeps all three in the result of an empty table.
    none = quality_defects.sparkSession.createDataFrame([(d, None, 0) for d in HIGHLIGHT_DIMENSIONS], "DIMENSION string, VALUE string, n long")
    counts = pairs.groupBy("DIMENSION", "VALUE").agg(F.count(F.lit(1)).alias("n")).unionByName(none)
    best = counts.groupBy("DIMENSION").agg(_leader(F.col("VALUE"), F.col("n")).alias("best"), F.sum("n").alias("total"))
    defects = F.coalesce(-F.col("best.neg"), F.lit(0)).cast("long")
    return best.select(
        "DIMENSION", F.col("best.v").alias("VALUE"), defects.alias("DEFECTS"), pct(defects, F.col("total")).alias("SHARE_PCT")
    )


DEFECT_HIGHLIGHTS_SQL = """
WITH pairs AS (
  SELECT 'DEFECT_TYPE' AS DIMENSION, DEFECT_TYPE AS VALUE FROM quality_defects
  UNION ALL SELECT 'MACHINE_ID', MACHINE_ID FROM quality_defects
  UNION ALL SELECT 'SEVERITY', SEVERITY FROM quality_defects),
counts AS (SELECT DIMENSION, VALUE, count(*) AS n FROM pairs GROUP BY DIMENSION, VALUE),
ranked AS (SELECT DIMENSION, VALUE, n, sum(n) OVER (PARTITION BY DIMENSION) AS total,
  row_number() OVER (PARTITION BY DIMENSION ORDER BY (VALUE IS NULL), n DESC, VALUE) AS rn FROM counts)
SELECT DIMENSION, CASE WHEN VALUE IS NULL THEN NULL ELSE VALUE END AS VALUE,
  CAST(CASE WHEN VALUE IS NULL THEN 0 ELSE n END AS BIGINT) AS DEFECTS,
  round_even(CASE WHEN VALUE IS NULL THEN 0 ELSE n END / total * 100 * 100, 0) / 100 AS SHARE_PCT
FROM ranked WHERE rn = 1
"""


def defects_sliced(quality_defects: DataFrame) -> DataFrame:
    """Defect cards and the leading defect type for each production line.

    Rows are pre-aggregated per (line, defect type); the per-line cards and the
    leader then come from one aggregation over those few rows, with no join.
    """
    rework = F.col("DISPOSITION") == "Rework"
    pre = quality_defects.groupBy("LINE_ID", "DEFECT_TYPE").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("UNITS_AFFECTED").alias("units"),
        F.sum("COST_USD").alias("cost"),
        F.count_if(rework).alias("rework_n"),
        F.sum(F.when(rework, F.col("COST_USD"))).alias("rework_cost"),
    )
    per_line = pre.groupBy("LINE_ID").agg(
        F.sum("n").cast("long").alias("TOTAL_DEFECTS"),
        F.sum("units").cast("long").alias("UNITS_AFFECTED"),
        round2(F.sum("cost")).alias("TOTAL_COST"),
        rework_cost(F.sum("n"), F.sum("rework_n"), F.sum("rework_cost")).alias("REWORK_COST"),
        _leader(F.col("DEFECT_TYPE"), F.col("n")).alias("best"),
    )
    top = F.coalesce(-F.col("best.neg"), F.lit(0))
    return per_line.select(
        "LINE_ID", "TOTAL_DEFECTS", "UNITS_AFFECTED", "TOTAL_COST", "REWORK_COST",
        F.col("best.v").alias("TOP_DEFECT_TYPE"),
        F.when(F.col("best").isNotNull(), pct(top, F.col("TOTAL_DEFECTS"))).alias("TOP_DEFECT_SHARE_PCT"),
    )


DEFECTS_SLICED_SQL = f"""
WITH cards AS (SELECT LINE_ID, {_DEFECT_CARDS_SQL} FROM quality_defects GROUP BY LINE_ID),
types AS (SELECT LINE_ID, DEFECT_TYPE, count(*) AS n,
  row_number() OVER (PARTITION BY LINE_ID ORDER BY n DESC, DEFECT_TYPE) AS rn
  FROM quality_defects WHERE DEFECT_TYPE IS NOT NULL GROUP BY LINE_ID, DEFECT_TYPE)
SELECT c.*, t.DEFECT_TYPE AS TOP_DEFECT_TYPE,
  round_even(t.n / c.TOTAL_DEFECTS * 100 * 100, 0) / 100 AS TOP_DEFECT_SHARE_PCT
FROM cards c LEFT JOIN types t ON c.LINE_ID IS NOT DISTINCT FROM t.LINE_ID AND t.rn = 1
"""


def defect_pareto(quality_defects: DataFrame) -> DataFrame:
    """Defect types ranked by rows with their cumulative share; IN_TOP_80 marks the vital few."""
    counts = quality_defects.groupBy("DEFECT_TYPE").agg(F.count(F.lit(1)).alias("DEFECTS"))
    order = Window.orderBy(F.desc("DEFECTS"), F.asc_nulls_last("DEFECT_TYPE"))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("DEFECTS").over(Window.partitionBy())
    cumulative = F.sum("DEFECTS").over(running)
    ranked = counts.select(
        "DEFECT_TYPE", "DEFECTS", F.row_number().over(order).cast("int").alias("RANK"),
        cumulative.cast("long").alias("CUMULATIVE_DEFECTS"), total.alias("total"),
    )
    before = (F.col("CUMULATIVE_DEFECTS") - F.col("DEFECTS")) / F.col("total") * F.lit(100.0)
    return ranked.select(
        "DEFECT_TYPE", "DEFECTS", "RANK", "CUMULATIVE_DEFECTS",
        pct(F.col("CUMULATIVE_DEFECTS"), F.col("total")).alias("CUMULATIVE_PCT"),
        (before < 80).alias("IN_TOP_80"),
    )


DEFECT_PARETO_SQL = """
WITH counts AS (SELECT DEFECT_TYPE, count(*) AS DEFECTS FROM quality_defects GROUP BY DEFECT_TYPE),
r AS (SELECT DEFECT_TYPE, DEFECTS,
  CAST(row_number() OVER (ORDER BY DEFECTS DESC, DEFECT_TYPE ASC NULLS LAST) AS INTEGER) AS RANK,
  CAST(sum(DEFECTS) OVER (ORDER BY DEFECTS DESC, DEFECT_TYPE ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS CUMULATIVE_DEFECTS,
  sum(DEFECTS) OVER () AS total FROM counts)
SELECT DEFECT_TYPE, DEFECTS, RANK, CUMULATIVE_DEFECTS,
  round_even(CUMULATIVE_DEFECTS / total * 100 * 100, 0) / 100 AS CUMULATIVE_PCT,
  (CUMULATIVE_DEFECTS - DEFECTS) / total * 100 < 80 AS IN_TOP_80
FROM r
"""


def scrap_and_rework_cost(quality_defects: DataFrame) -> DataFrame:
    """Cost, units and rework hours per (product type, disposition)."""
    return quality_defects.groupBy("PRODUCT_TYPE", "DISPOSITION").agg(
        F.count(F.lit(1)).alias("DEFECTS"),
        F.sum("UNITS_AFFECTED").cast("long").alias("UNITS_AFFECTED"),
        round2(exact_sum("COST_USD")).alias("COST"),
        round2(exact_sum("REWORK_HOURS")).alias("REWORK_HOURS"),
    )


SCRAP_AND_REWORK_COST_SQL = """
SELECT PRODUCT_TYPE, DISPOSITION, count(*) AS DEFECTS, CAST(sum(UNITS_AFFECTED) AS BIGINT) AS UNITS_AFFECTED,
  round_even(sum(COST_USD) * 100, 0) / 100 AS COST, round_even(sum(REWORK_HOURS) * 100, 0) / 100 AS REWORK_HOURS
FROM quality_defects GROUP BY PRODUCT_TYPE, DISPOSITION
"""


def inspector_summary(quality_defects: DataFrame) -> DataFrame:
    """Per inspector: defects logged, critical share, units affected and days active."""
    critical = F.count_if(F.col("SEVERITY_SCORE") == 3)
    return quality_defects.groupBy("INSPECTOR_ID").agg(
        F.count(F.lit(1)).alias("DEFECTS"),
        critical.cast("long").alias("CRITICAL"),
        pct(critical, F.count(F.lit(1))).alias("CRITICAL_PCT"),
        F.sum("UNITS_AFFECTED").cast("long").alias("UNITS_AFFECTED"),
        F.count_distinct("DATE").alias("DAYS_ACTIVE"),
    )


INSPECTOR_SUMMARY_SQL = """
SELECT INSPECTOR_ID, count(*) AS DEFECTS, count(*) FILTER (WHERE SEVERITY_SCORE = 3) AS CRITICAL,
  round_even(count(*) FILTER (WHERE SEVERITY_SCORE = 3) / count(*) * 100 * 100, 0) / 100 AS CRITICAL_PCT,
  CAST(sum(UNITS_AFFECTED) AS BIGINT) AS UNITS_AFFECTED, count(DISTINCT DATE) AS DAYS_ACTIVE
FROM quality_defects GROUP BY INSPECTOR_ID
"""


def defect_audit_sample(quality_defects: DataFrame, k: int = 20, seed: int = 17, salt_buckets: int = 64) -> DataFrame:
    """Uniform sample of min(k, rows) stored rows per production line, without replacement.

    Each row gets a pseudo-random key hashed from the seed, its values and its
    occurrence number among identical rows, so the draw does not depend on
    partitioning and identical rows are separate draws. The k smallest keys of a
    line are taken in two exact steps: the k smallest within each of
    `salt_buckets` hash buckets of the line, then the k smallest of those
    candidates, so no task sorts a whole hot line.
    """
    cols = quality_defects.columns
    occurrence = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    keyed = quality_defects.withColumn("__occ", occurrence).withColumn(
        "__key", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("__occ"))
    )
    bucket = F.pmod(F.col("__key"), F.lit(salt_buckets))
    first = keyed.withColumn("__b", bucket).withColumn(
        "__r", F.row_number().over(Window.partitionBy("LINE_ID", "__b").orderBy("__key", "__occ"))
    ).where(F.col("__r") <= k)
    final = first.withColumn("__r2", F.row_number().over(Window.partitionBy("LINE_ID").orderBy("__key", "__b", "__occ")))
    return final.where(F.col("__r2") <= k).select(*cols)
