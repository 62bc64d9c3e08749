"""Dashboard cards for any choice of slicer values, from stored partial results.

A dashboard's slicer can have several values ticked. The partial results hold, for each slicer value, what the cards need to be put
together for any choice: sums, counts, and the machines seen as bitmaps, because numbers of distinct machines cannot be added.
They have a row per slicer value (production: and day; machines: and 32,768 machine numbers), whatever the number of log rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import WIDE, pct, round2
from millwright.plans.dashboards import BOARDS_SQL, as_rows
from millwright.plans.quality import rework_cost
from millwright.sources.store import TableStore

PARTS = "selections"
SLICERS = {"health": "SHIFT", "production": "SHIFT", "maintenance": "PRIORITY", "quality": "LINE_ID"}


@dataclass(frozen=True)
class Selection:
    """Slicer values ticked on a dashboard, None among them for rows without a value; production can add a range of days."""

    dashboard: str
    values: Sequence[str | None]
    start: _dt.date | None = None
    end: _dt.date | None = None


DEFAULT = (
    Selection("health", ("Day", "Night")),
    Selection("health", ("Night", "Unknown")),
    Selection("production", ("Day", "Night"), _dt.date(2025, 4, 1), _dt.date(2025, 6, 30)),
    Selection("maintenance", ("High", "Critical", None)),
    Selection("quality", ("P00 Line 1", "P00 Line 3")),
)


def _parts(column: str, where: Column | None = None) -> list[Column]:
    """Sum of a double column, exact where it fits, and the number of its values."""
    c = F.col(column) if where is None else F.when(where, F.col(column))
    name = column if where is None else f"REWORK_{column}"
    return [F.try_sum(F.when(F.abs(c) < 1e25, c).try_cast(WIDE)).alias(name), F.count(c).alias(f"{name}_COUNT")]


def partial_results(tables: dict[str, DataFrame], machines: DataFrame) -> dict[str, DataFrame]:
    """The partial results of all dashboards. `machines` numbers every MACHINE_ID."""
    mh, po, mw, qd = (tables[n] for n in ("machine_health", "production_output", "maintenance_workorders", "quality_defects"))
    total = lambda *names: [F.sum(n).cast("long").alias(n) for n in names]
    rework = F.col("DISPOSITION") == "Rework"
    seen = mh.where("MACHINE_ID is not null").select("SHIFT", "MACHINE_ID").distinct().join(machines, "MACHINE_ID")
    bucket = F.bitmap_bucket_number("NUMBER").alias("BUCKET")
    return {
        "health": mh.groupBy("SHIFT").agg(F.sum("UPTIME_HOURS").alias("UPTIME_HOURS"), F.count("UPTIME_HOURS").alias("UPTIME_ROWS"),
                                          F.sum("DOWNTIME_HOURS").alias("DOWNTIME_HOURS")),
        "machines": seen.groupBy("SHIFT", bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("NUMBER")).alias("BITMAP")),
        "production": po.groupBy("SHIFT", "DATE").agg(*total("UNITS_PRODUCED", "UNITS_FAILED"), *_parts("EFFICIENCY_PCT")),
        "maintenance": mw.groupBy("PRIORITY").agg(F.count("*").alias("ROWS"), *total("OVERDUE_FLAG"),
                                                  F.count_if(F.col("STATUS") == "Completed").alias("COMPLETED"), *_parts("COST_USD")),
        "quality": qd.groupBy("LINE_ID").agg(F.count("*").alias("ROWS"), *total("UNITS_AFFECTED"), F.count_if(rework).alias("REWORKS"),
                                             *_parts("COST_USD"), *_parts("COST_USD", rework)),
    }


def store_partial_results(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Write the partial results and publish them together."""
    ids = tables["machine_health"].select("MACHINE_ID").where("MACHINE_ID is not null").distinct()
    numbers = f"{PARTS}/machine_numbers"
    versions = {numbers: store.write(ids.withColumn("NUMBER", F.monotonically_increasing_id()), numbers, publish=False)}
    for name, rows in partial_results(tables, store.read_version(numbers, versions[numbers])).items():
        versions[f"{PARTS}/{name}"] = store.write(rows, f"{PARTS}/{name}", publish=False)
    store.publish_together(PARTS, versions)


def _cards(parts: dict[str, DataFrame], selection: Selection) -> DataFrame:
    """One row with the cards of a selection."""
    slicer = F.col(SLICERS[selection.dashboard])
    ticked = slicer.isin([v for v in selection.values if v is not None])
    if None in selection.values:
        ticked = ticked | slicer.isNull()
    chosen = parts[selection.dashboard].where(ticked)
    if selection.start is not None:
        chosen = chosen.where(F.col("DATE") >= F.lit(selection.start))
    if selection.end is not None:
        chosen = chosen.where(F.col("DATE") <= F.lit(selection.end))
    total = lambda name: F.sum(name).cast("double")
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    if selection.dashboard == "health":
        machines = parts["machines"].where(ticked).groupBy("BUCKET").agg(F.bitmap_count(F.bitmap_or_agg("BITMAP")).alias("n"))
        number = machines.agg(count("n").alias("MACHINES"))
        hours = chosen.agg(F.try_divide(F.sum("UPTIME_HOURS"), F.sum("UPTIME_ROWS")).alias("AVG_UPTIME_HOURS"),
                           F.sum("DOWNTIME_HOURS").alias("TOTAL_DOWNTIME_HOURS"))
        return number.unionByName(hours, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in ("MACHINES", "AVG_UPTIME_HOURS", "TOTAL_DOWNTIME_HOURS")])
    if selection.dashboard == "production":
        return chosen.agg(F.sum("UNITS_PRODUCED").alias("TOTAL_PRODUCED"), F.sum("UNITS_FAILED").alias("TOTAL_FAILED"),
                          round2(F.try_divide(total("EFFICIENCY_PCT"), F.sum("EFFICIENCY_PCT_COUNT"))).alias("AVG_EFFICIENCY_PCT"),
                          pct(F.sum("UNITS_FAILED"), F.sum("UNITS_PRODUCED")).alias("FAILURE_RATE_PCT"))
    if selection.dashboard == "maintenance":
        return chosen.agg(count("ROWS").alias("TOTAL_ORDERS"), F.sum("OVERDUE_FLAG").alias("OVERDUE_ORDERS"), round2(total("COST_USD")).alias("TOTAL_COST"),
                          pct(F.sum("COMPLETED"), F.sum("ROWS")).alias("COMPLETION_PCT"))
    return chosen.agg(count("ROWS").alias("TOTAL_DEFECTS"), F.sum("UNITS_AFFECTED").alias("UNITS_AFFECTED"), round2(total("COST_USD")).alias("TOTAL_COST"),
                      rework_cost(count("ROWS"), count("REWORKS"), total("REWORK_COST_USD")).alias("REWORK_COST"))


def answer(store: TableStore, selections: Sequence[Selection] = DEFAULT) -> DataFrame:
    """SELECTION (position from 1), CARD and VALUE for every card of every selection, from the stored partial results alone."""
    versions = store.published_together(PARTS)
    parts = {table.removeprefix(f"{PARTS}/"): store.read_version(table, run_id) for table, run_id in versions.items()}
    cards = [_cards(parts, s).select(F.lit(i).alias("SELECTION"), "*") for i, s in enumerate(selections, start=1)]
    return reduce(DataFrame.unionByName, [as_rows(row, "SELECTION") for row in cards])


def selection_sql(selections: Sequence[Selection] = DEFAULT) -> str:
    """Reference SQL for DuckDB: the cards over the selected rows of the stored tables."""
    parts = []
    for number, s in enumerate(selections, start=1):
        table, sql, names = BOARDS_SQL[s.dashboard]
        slicer = SLICERS[s.dashboard]
        texts = ", ".join(f"'{v}'" for v in s.values if v is not None) or "NULL"
        where = f"({slicer} IN ({texts}){f' OR {slicer} IS NULL' if None in s.values else ''})"
        where += f" AND DATE >= DATE '{s.start}'" if s.start else ""
        where += f" AND DATE <= DATE '{s.end}'" if s.end else ""
        chosen = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {where})")
        parts += [f"SELECT {number} AS SELECTION, '{n}' AS CARD, CAST({n} AS DOUBLE) AS VALUE FROM ({chosen})" for n in names]
    return " UNION ALL ".join(parts)


DASHBOARD_SELECTIONS_SQL = selection_sql()
