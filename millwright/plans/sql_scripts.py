"""Scripts of SQL questions against the published stored tables.

A script is a text of SELECT statements separated by semicolons. It sees the tables machine_health, production_output,
maintenance_workorders and quality_defects, all from one publication, as views in a session of its own, so that it can neither
see nor disturb what else runs in the caller's. All statements are checked before the first one runs. Every result is kept whole.
"""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from millwright.plans.cleaners import AsOf
from millwright.plans.floor import FloorData
from millwright.schemas import TABLES
from millwright.sources.session import own_session
from millwright.sources.store import TableStore

RESULTS = "sql_scripts"

# The verification reports: rows per table, uptime by machine, efficiency by line, work orders by status, top defects.
VERIFICATION_SCRIPT = """
SELECT 'machine_health' AS TABLE_NAME, count(*) AS ROW_COUNT FROM machine_health
UNION ALL SELECT 'production_output', count(*) FROM production_output
UNION ALL SELECT 'maintenance_workorders', count(*) FROM maintenance_workorders
UNION ALL SELECT 'quality_defects', count(*) FROM quality_defects;

-- Lowest uptime first.
WITH machines AS (
  SELECT MACHINE_ID, MACHINE_NAME, count_if(STATUS = 'Down') AS DOWN_COUNT,
         CAST(sum(CAST(UPTIME_HOURS AS DECIMAL(38, 12))) AS DOUBLE) AS up, CAST(sum(CAST(DOWNTIME_HOURS AS DECIMAL(38, 12))) AS DOUBLE) AS down
  FROM machine_health GROUP BY MACHINE_ID, MACHINE_NAME)
SELECT MACHINE_ID, MACHINE_NAME, rint(try_divide(up, up + down) * 100 * 100) / 100 AS UPTIME_PCT, DOWN_COUNT
FROM machines ORDER BY UPTIME_PCT NULLS FIRST, MACHINE_ID NULLS FIRST, MACHINE_NAME NULLS FIRST;

WITH lines AS (
  SELECT LINE_ID, sum(UNITS_FAILED) AS TOTAL_FAILED,
         try_divide(CAST(sum(CAST(EFFICIENCY_PCT AS DECIMAL(38, 12))) AS DOUBLE), count(EFFICIENCY_PCT)) AS efficiency,
         try_divide(CAST(sum(CAST(PASS_RATE_PCT AS DECIMAL(38, 12))) AS DOUBLE), count(PASS_RATE_PCT)) AS passed
  FROM production_output GROUP BY LINE_ID)
SELECT LINE_ID, rint(efficiency * 100) / 100 AS AVG_EFFICIENCY_PCT, rint(passed * 100) / 100 AS AVG_PASS_RATE_PCT, TOTAL_FAILED FROM lines;

SELECT STATUS, count(*) AS COUNT, rint(CAST(sum(CAST(COST_USD AS DECIMAL(38, 12))) AS DOUBLE) * 100) / 100 AS TOTAL_COST
FROM maintenance_workorders GROUP BY STATUS;

SELECT DEFECT_TYPE, SEVERITY, count(*) AS DEFECT_COUNT, sum(UNITS_AFFECTED) AS UNITS_AFFECTED
FROM quality_defects GROUP BY DEFECT_TYPE, SEVERITY
ORDER BY DEFECT_COUNT DESC, DEFECT_TYPE NULLS FIRST, SEVERITY NULLS FIRST LIMIT 5;
"""

# Quoted text (a backslash keeps the next character), a comment, a semicolon, or any other character.
_PIECE = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|;|.""", re.S)
_QUESTION = re.compile(r"[\s(]*(select|with|values)\b", re.I)


class ScriptError(ValueError):
    """A statement of a script failed; `statement` is its position from 1."""

    def __init__(self, statement: int, reason: object):
        super().__init__(f"statement {statement} failed: {reason}")
        self.statement = statement


def split_statements(script: str) -> list[str]:
    """Statements of a script without comments; empty ones are left out."""
    found = [""]
    for piece in _PIECE.findall(script):
        if piece == ";":
            found.append("")
        elif not piece.startswith("--"):
            found[-1] += piece
    return [s.strip() for s in found if s.strip()]


def _writable(df: DataFrame) -> DataFrame:
    """Columns under names of their own, with text in place of columns that hold nothing but an untyped null."""
    names: list[str] = []
    for name in df.columns:
        taken, number, unique = {n.lower() for n in names}, 1, name
        while unique.lower() in taken:
            number += 1
            unique = f"{name}_{number}"
        names.append(unique)
    renamed = df.toDF(*names)
    return renamed.select(*[F.col("`" + f.name.replace("`", "``") + "`").cast("string" if isinstance(f.dataType, NullType) else f.dataType)
                            .alias(f.name) for f in renamed.schema])


def run_script(store: TableStore, script: str = VERIFICATION_SCRIPT, as_of: AsOf = None) -> DataFrame:
    """Answer every statement and keep its rows in the store; return its position, column names and number of rows.

    The result of statement n is the table `sql_scripts/n`. Results replace those of the last script, all at one moment, once
    every statement has succeeded. A statement that fails is named by its position.
    """
    session = own_session(store.spark)
    floor = FloorData(session, "", as_of, published=TableStore(session, store.root))
    for spec in TABLES:
        floor.stored(spec).createOrReplaceTempView(spec.name)
    answers, versions, rows = [], {}, []
    for number, statement in enumerate(split_statements(script), start=1):
        if not _QUESTION.match(statement):
            raise ScriptError(number, "only questions are allowed: SELECT, WITH or VALUES")
        try:
            answers.append(session.sql(statement))
        except PySparkException as error:
            raise ScriptError(number, error) from error
    for number, answer in enumerate(answers, start=1):
        table = f"{RESULTS}/{number}"
        try:
            versions[table] = store.write(_writable(answer), table, publish=False)
        except (PySparkException, Py4JJavaError) as error:
            raise ScriptError(number, error) from error
        rows.append((number, [c.upper() for c in answer.columns], store.read_version(table, versions[table]).count()))
    store.publish_together(RESULTS, versions, replace=True)
    return store.spark.createDataFrame(rows, "STATEMENT int, COLUMN_NAMES array<string>, ROW_COUNT bigint")


def script_result(store: TableStore, statement: int) -> DataFrame:
    """Rows that a statement of the last script gave."""
    table = f"{RESULTS}/{statement}"
    return store.read_version(table, store.published_together(RESULTS)[table])


# Reference SQL for DuckDB: what the verification script reports about its five results.
VERIFICATION_SCRIPT_SQL = """
SELECT 1 AS STATEMENT, ['TABLE_NAME', 'ROW_COUNT'] AS COLUMN_NAMES, 4 AS ROW_COUNT
UNION ALL SELECT 2, ['MACHINE_ID', 'MACHINE_NAME', 'UPTIME_PCT', 'DOWN_COUNT'], (SELECT count(*) FROM (SELECT DISTINCT MACHINE_ID, MACHINE_NAME FROM machine_health))
UNION ALL SELECT 3, ['LINE_ID', 'AVG_EFFICIENCY_PCT', 'AVG_PASS_RATE_PCT', 'TOTAL_FAILED'], (SELECT count(*) FROM (SELECT DISTINCT LINE_ID FROM production_output))
UNION ALL SELECT 4, ['STATUS', 'COUNT', 'TOTAL_COST'], (SELECT count(*) FROM (SELECT DISTINCT STATUS FROM maintenance_workorders))
UNION ALL SELECT 5, ['DEFECT_TYPE', 'SEVERITY', 'DEFECT_COUNT', 'UNITS_AFFECTED'],
  (SELECT least(count(*), 5) FROM (SELECT DISTINCT DEFECT_TYPE, SEVERITY FROM quality_defects))
"""
