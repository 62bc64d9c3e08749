"""The stored tables as one linked model: four fact tables that share five dimensions.

A slicer on a dimension filters all dashboards alike. Every dimension has one member per value found in any stored table, and the
member UNKNOWN for rows without a value, so joining a fact table to its dimensions neither loses nor repeats rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.text import strip_space
from millwright.schemas import BY_NAME, TableSpec
from millwright.sources.store import TableStore

STAR = "star"
UNKNOWN = 0  # number of the member that stands for no value


def machine_key(machine_id: Column | str) -> Column:
    """Machine ids without outer white space and in upper case: spellings of one id are one machine."""
    return F.upper(strip_space(machine_id))


def dimension_columns(spec: TableSpec) -> dict[str, str]:
    """Column behind every dimension that a stored table has."""
    columns = {"date": spec.date_column, "shift": "SHIFT", "machine": "MACHINE_ID", "line": "LINE_ID", "product": "PRODUCT_TYPE"}
    return {d: c for d, c in columns.items() if c in spec.column_names}


def dimensions(spec: TableSpec) -> dict[str, Column]:
    """Value of every dimension that a stored table has."""
    return {d: machine_key(c) if d == "machine" else F.col(c) for d, c in dimension_columns(spec).items()}


def members(tables: dict[str, DataFrame], dimension: str) -> DataFrame:
    """VALUE of every member of a dimension; the date dimension has every day between its first and last."""
    values = reduce(DataFrame.union, [rows.select(dimensions(BY_NAME[name])[dimension].alias("VALUE")).distinct()
                                      for name, rows in tables.items() if dimension in dimensions(BY_NAME[name])])
    if dimension == "date":
        return values.agg(F.min("VALUE").alias("a"), F.max("VALUE").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("VALUE"))
    return values.where("VALUE is not null").distinct()


def build_star(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Write five dimension and four fact tables, publish them together, and return how facts use their dimensions."""
    versions, dims, report = {}, {}, []
    for name in ("date", "shift", "machine", "line", "product"):
        numbered = members(tables, name).select((F.monotonically_increasing_id() + 1).alias("KEY"), "VALUE")
        unknown = store.spark.range(1).select(F.lit(UNKNOWN).cast("long").alias("KEY"), F.lit(None).cast(numbered.schema["VALUE"].dataType).alias("VALUE"))
        table = f"{STAR}/dim_{name}"
        versions[table] = store.write(numbered.union(unknown), table, publish=False)
        dims[name] = store.read_version(table, versions[table])
    for table_name, rows in tables.items():
        own = dimensions(BY_NAME[table_name])
        facts = rows.withColumns({f"value_{d}": value for d, value in own.items()})
        for d in own:
            known = dims[d].where(F.col("KEY") != UNKNOWN).select(F.col("VALUE").alias(f"value_{d}"), F.col("KEY").alias(f"{d.upper()}_KEY"))
            facts = facts.join(known, f"value_{d}", "left")
        keys = [F.coalesce(f"{d.upper()}_KEY", F.lit(UNKNOWN).cast("long")).alias(f"{d.upper()}_KEY") for d in own]
        table = f"{STAR}/fact_{table_name}"
        versions[table] = store.write(facts.select(*rows.columns, *keys), table, publish=False)
        written = store.read_version(table, versions[table])
        for d in own:
            key = F.col(f"{d.upper()}_KEY")
            unknown_rows = F.coalesce(F.sum(F.when(F.col("KEY") == UNKNOWN, F.col("n"))), F.lit(0))
            used = written.groupBy(key.alias("KEY")).agg(F.count("*").alias("n")).agg(
                F.count_if(F.col("KEY") != UNKNOWN).alias("USED_MEMBERS"), unknown_rows.cast("long").alias("UNKNOWN_ROWS"))
            size = dims[d].where(F.col("KEY") != UNKNOWN).count()
            report.append(used.select(F.lit(table_name).alias("TABLE_NAME"), F.lit(d).alias("DIMENSION"), F.lit(size).cast("long").alias("MEMBERS"),
                                      "USED_MEMBERS", "UNKNOWN_ROWS"))
    store.publish_together(STAR, versions)
    return reduce(DataFrame.unionByName, report)


def machine_dimension(machine_health: DataFrame, maintenance_workorders: DataFrame, quality_defects: DataFrame) -> DataFrame:
    """One row per machine, with its usual name and location, its span of activity and its rows in each table.

    The usual name is the one on most rows, the smallest in a tie. Rows are counted per machine and name before names compete.
    """
    none = F.lit(None).cast("string")
    rows = reduce(DataFrame.union, [
        table.select(machine_key("MACHINE_ID").alias("MACHINE_KEY"), F.col("MACHINE_ID").alias("id"), name.alias("name"), place.alias("place"),
                     F.col(day).alias("day"), F.lit(source).alias("source"))
        for source, table, name, place, day in (("health", machine_health, F.col("MACHINE_NAME"), F.col("LOCATION"), "DATE"),
                                                ("orders", maintenance_workorders, F.col("MACHINE_NAME"), none, "REPORTED_DATE"),
                                                ("defects", quality_defects, none, none, "DATE"))]).where("MACHINE_KEY is not null")
    counted = rows.groupBy("MACHINE_KEY", "id", "name", "place", "source").agg(F.count("*").alias("n"), F.min("day").alias("a"), F.max("day").alias("b"))
    totals = counted.groupBy("MACHINE_KEY").agg(
        F.count_distinct("id").alias("ID_SPELLINGS"), F.min("a").alias("FIRST_DATE"), F.max("b").alias("LAST_DATE"),
        *[F.coalesce(F.sum(F.when(F.col("source") == s, F.col("n"))), F.lit(0)).alias(c)
          for s, c in (("health", "HEALTH_ROWS"), ("orders", "WORKORDER_ROWS"), ("defects", "DEFECT_ROWS"))])
    for column, alias in (("name", "MACHINE_NAME"), ("place", "LOCATION")):
        usual = (counted.where(F.col(column).isNotNull()).groupBy("MACHINE_KEY", column).agg(F.sum("n").alias("n"))
                 .groupBy("MACHINE_KEY").agg(F.min(F.struct((-F.col("n")).alias("n"), column))[column].alias(alias)))
        totals = totals.join(usual, "MACHINE_KEY", "left")
    return totals.select("MACHINE_KEY", "ID_SPELLINGS", "MACHINE_NAME", "LOCATION", "FIRST_DATE", "LAST_DATE", "HEALTH_ROWS", "WORKORDER_ROWS", "DEFECT_ROWS")


MACHINE_KEY_SQL = "upper(regexp_replace(MACHINE_ID, '^[\\p{Z}\\s\\x{0b}\\x1c-\\x1f\\x{85}]+|[\\p{Z}\\s\\x{0b}\\x1c-\\x1f\\x{85}]+$', '', 'g'))"

MACHINE_DIMENSION_SQL = f"""
WITH rows AS (
  SELECT {MACHINE_KEY_SQL} AS k, MACHINE_ID AS id, MACHINE_NAME AS name, LOCATION AS place, DATE AS day, 'h' AS s FROM machine_health
  UNION ALL SELECT {MACHINE_KEY_SQL}, MACHINE_ID, MACHINE_NAME, NULL, REPORTED_DATE, 'w' FROM maintenance_workorders
  UNION ALL SELECT {MACHINE_KEY_SQL}, MACHINE_ID, NULL, NULL, DATE, 'd' FROM quality_defects),
names AS (SELECT k, name, row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, name) AS r FROM rows WHERE name IS NOT NULL GROUP BY k, name),
places AS (SELECT k, place, row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, place) AS r FROM rows WHERE place IS NOT NULL GROUP BY k, place)
SELECT k AS MACHINE_KEY, count(DISTINCT id) AS ID_SPELLINGS, (SELECT name FROM names n WHERE n.k = rows.k AND r = 1) AS MACHINE_NAME,
  (SELECT place FROM places p WHERE p.k = rows.k AND r = 1) AS LOCATION, min(day) AS FIRST_DATE, max(day) AS LAST_DATE,
  count(*) FILTER (WHERE s = 'h') AS HEALTH_ROWS, count(*) FILTER (WHERE s = 'w') AS WORKORDER_ROWS, count(*) FILTER (WHERE s = 'd') AS DEFECT_ROWS
FROM rows WHERE k IS NOT NULL GROUP BY k
"""


def _star_sql() -> str:
    found = {(name, d): MACHINE_KEY_SQL if d == "machine" else c for name, spec in BY_NAME.items() for d, c in dimension_columns(spec).items()}
    parts = []
    for (name, d), value in found.items():
        everywhere = " UNION ".join(f"SELECT {v} AS v FROM {n}" for (n, other), v in found.items() if other == d)
        size = "datediff('day', min(v), max(v)) + 1" if d == "date" else "count(v)"
        parts.append(f"SELECT '{name}' AS TABLE_NAME, '{d}' AS DIMENSION, (SELECT coalesce({size}, 0) FROM ({everywhere})) AS MEMBERS, "
                     f"count(DISTINCT {value}) AS USED_MEMBERS, count(*) FILTER (WHERE {value} IS NULL) AS UNKNOWN_ROWS FROM {name}")
    return " UNION ALL ".join(parts)


STAR_SQL = _star_sql()
