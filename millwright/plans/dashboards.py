"""The data behind the four dashboards, built from the published stored tables in one run.

Every card and chart feed of a run comes from the same publication of the stored tables, and all are published together: a
dashboard sees the feeds of one run, also when a later run stops half-way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.plans import health, maintenance, production, quality
from millwright.sources.store import TableStore

FEEDS = "dashboards"


def as_rows(cards: DataFrame, *keys: str) -> DataFrame:
    """Cards of one row as rows of CARD and VALUE, after the given key columns."""
    names = [c for c in cards.columns if c not in keys]
    values = cards.select(*keys, *[F.col(c).cast("double").alias(c) for c in names])
    return values.unpivot(list(keys), names, "CARD", "VALUE")


def board_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cards of each dashboard, in one row."""
    return {
        "health": health.health_cards(tables["machine_health"]),
        "production": production.production_cards(tables["production_output"]),
        "maintenance": maintenance.workorder_cards(tables["maintenance_workorders"]),
        "quality": quality.defect_cards(tables["quality_defects"]),
    }


def cards(tables: dict[str, DataFrame]) -> DataFrame:
    """DASHBOARD, CARD and VALUE of all fifteen cards; counts of empty tables are 0, other values null."""
    return reduce(DataFrame.unionByName, [as_rows(row.select(F.lit(name).alias("DASHBOARD"), "*"), "DASHBOARD") for name, row in board_rows(tables).items()])


BOARD_TABLES = {"health": "machine_health", "production": "production_output", "maintenance": "maintenance_workorders", "quality": "quality_defects"}


def reconcile(stored: dict[str, DataFrame], extracts: dict[str, DataFrame]) -> DataFrame:
    """Every card over the stored tables and over the extracts, side by side, with the rows behind both.

    Extracts have the columns of the stored tables that the cards read, but nothing in them is cleaned.
    """
    def side(tables: dict[str, DataFrame], name: str) -> DataFrame:
        sizes = [tables[table].agg(F.count("*").alias(f"{name}_ROWS")).select(F.lit(board).alias("DASHBOARD"), "*") for board, table in BOARD_TABLES.items()]
        return cards(tables).withColumnRenamed("VALUE", f"{name}_VALUE").join(F.broadcast(reduce(DataFrame.unionByName, sizes)), "DASHBOARD")

    return (side(stored, "STORED").join(side(extracts, "EXTRACT"), ["DASHBOARD", "CARD"])
            .select("DASHBOARD", "CARD", "STORED_VALUE", "EXTRACT_VALUE", "STORED_ROWS", "EXTRACT_ROWS"))


def chart_feeds(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows behind every chart and table of the dashboards."""
    mh, po, mw, qd = (tables[n] for n in ("machine_health", "production_output", "maintenance_workorders", "quality_defects"))
    return {
        "uptime_hours_by_machine": health.uptime_hours_by_machine(mh),
        "health_status_share": health.health_status_share(mh),
        "daily_production": production.daily_production(po),
        "produced_vs_planned": production.produced_vs_planned(po),
        "workorder_status_share": maintenance.workorder_status_share(mw),
        "workorders_by_type": maintenance.workorders_by_type(mw),
        "workorder_detail": maintenance.workorder_detail(mw),
        "defects_by_type": quality.defects_by_type(qd),
        "defects_by_machine": quality.defects_by_machine(qd),
        "defects_by_severity": quality.defects_by_severity(qd),
        "defect_highlights": quality.defect_highlights(qd),
    }


def refresh_dashboards(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Write all cards and feeds, publish them together and return the cards as written."""
    feeds = {"cards": cards(tables), **chart_feeds(tables)}
    store.publish_together(FEEDS, {f"{FEEDS}/{name}": store.write(rows, f"{FEEDS}/{name}", publish=False) for name, rows in feeds.items()})
    return read_feed(store, "cards")


def read_feed(store: TableStore, name: str) -> DataFrame:
    """A feed of the last published run."""
    table = f"{FEEDS}/{name}"
    return store.read_version(table, store.published_together(FEEDS)[table])


# Reference SQL for DuckDB: the stored table, the query and the names of the cards of each dashboard.
BOARDS_SQL = {
    "health": ("machine_health", health.HEALTH_CARDS_SQL, ("MACHINES", "AVG_UPTIME_HOURS", "TOTAL_DOWNTIME_HOURS")),
    "production": ("production_output", production.PRODUCTION_CARDS_SQL, ("TOTAL_PRODUCED", "TOTAL_FAILED", "AVG_EFFICIENCY_PCT", "FAILURE_RATE_PCT")),
    "maintenance": ("maintenance_workorders", maintenance.WORKORDER_CARDS_SQL, ("TOTAL_ORDERS", "OVERDUE_ORDERS", "TOTAL_COST", "COMPLETION_PCT")),
    "quality": ("quality_defects", quality.DEFECT_CARDS_SQL, ("TOTAL_DEFECTS", "UNITS_AFFECTED", "TOTAL_COST", "REWORK_COST")),
}
CARDS_SQL = " UNION ALL ".join(f"SELECT '{board}' AS DASHBOARD, '{n}' AS CARD, CAST({n} AS DOUBLE) AS VALUE FROM ({sql})"
                               for board, (_, sql, names) in BOARDS_SQL.items() for n in names)
