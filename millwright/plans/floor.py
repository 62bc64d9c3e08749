"""Access to one folder of raw logs and the stored tables derived from them.

Everything here is lazy: a stored table is a plan over the raw log, computed
when a report that reads it runs. Jobs that persist tables use the table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.plans import cleaners
from millwright.plans.cleaners import AsOf
from millwright.schemas import (
    BY_NAME,
    MACHINE_HEALTH,
    MAINTENANCE_WORKORDERS,
    PRODUCTION_OUTPUT,
    QUALITY_DEFECTS,
    TableSpec,
)
from millwright.sources.raw import land, read_log
from millwright.sources.store import TableStore

STORED_TABLES = "stored_tables"  # the group in which the four stored tables are published


class FloorData:
    """Raw logs under source_dir, and their standardized and stored forms."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: AsOf = None, per_row: bool = False,
                 published: TableStore | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.per_row = per_row
        self.published = published
        self.versions = published.published_together(STORED_TABLES) if published else {}

    @staticmethod
    def spec(table: str | TableSpec) -> TableSpec:
        return table if isinstance(table, TableSpec) else BY_NAME[table]

    def raw(self, table: str | TableSpec) -> DataFrame:
        return read_log(self.spark, self.source_dir, self.spec(table).log)

    def landed(self, table: str | TableSpec) -> DataFrame:
        spec = self.spec(table)
        return land(self.raw(spec), spec)

    def standardized(self, table: str | TableSpec) -> DataFrame:
        spec = self.spec(table)
        resolver = cleaners.per_row() if self.per_row else cleaners.by_dictionary()
        return cleaners.standardized(self.landed(spec), spec, self.as_of, resolver)

    def stored(self, table: str | TableSpec) -> DataFrame:
        """The stored table: the published one if a store was given and has it, else derived from the raw log.

        Tables read through one FloorData come from the same publication. Whether a work order is overdue depends on the day
        of reading, so that flag is derived anew.
        """
        spec = self.spec(table)
        if self.published is None or not (spec.name in self.versions or self.published.exists(spec.name)):
            return cleaners.stored(self.standardized(spec), spec, cleaners.parts_for(self.raw(spec)))
        rows = self.published.read_version(spec.name, self.versions.get(spec.name) or self.published.current_run(spec.name))
        if spec is MAINTENANCE_WORKORDERS:
            rows = rows.withColumn("OVERDUE_FLAG", cleaners.overdue_flag(F.col("STATUS"), F.col("SCHEDULED_DATE"), self.as_of))
        return rows

    @property
    def machine_health(self) -> DataFrame:
        return self.stored(MACHINE_HEALTH)

    @property
    def production_output(self) -> DataFrame:
        return self.stored(PRODUCTION_OUTPUT)

    @property
    def maintenance_workorders(self) -> DataFrame:
        return self.stored(MAINTENANCE_WORKORDERS)

    @property
    def quality_defects(self) -> DataFrame:
        return self.stored(QUALITY_DEFECTS)
