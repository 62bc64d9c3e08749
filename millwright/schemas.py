"""Specs of the four stored tables: column order, Spark type and declared text length.

The raw logs carry the same columns minus the derived ones, with lower-case
headers, text dates and a trailing ``loaded_at`` landing timestamp that is never
stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

LOADED_AT = "loaded_at"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: DataType
    length: int | None = None  # declared VARCHAR length; None for unbounded text or non-text
    derived: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str  # stored table name
    log: str  # raw log name
    id_column: str
    columns: tuple[ColumnSpec, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def input_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if not c.derived]

    @property
    def date_column(self) -> str:
        """The day a row belongs to."""
        return DATE_COLUMNS[self.name][0]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def input_schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.input_columns])

    def jdbc_column_types(self) -> str:
        """Column types for the relational copy, as a createTableColumnTypes string."""
        parts = []
        for c in self.columns:
            if isinstance(c.dtype, StringType):
                sql = f"VARCHAR({c.length})" if c.length else "STRING"
            elif isinstance(c.dtype, IntegerType):
                sql = "INTEGER"
            elif isinstance(c.dtype, DoubleType):
                sql = "DOUBLE"
            else:
                sql = "DATE"
            parts.append(f"{c.name} {sql}")
        return ", ".join(parts)


S, D, F8, I = StringType(), DateType(), DoubleType(), IntegerType()

MACHINE_HEALTH = TableSpec(
    name="machine_health",
    log="machine_health_log",
    id_column="LOG_ID",
    columns=(
        ColumnSpec("LOG_ID", S, 20),
        ColumnSpec("MACHINE_ID", S, 10),
        ColumnSpec("MACHINE_NAME", S, 50),
        ColumnSpec("LOCATION", S, 20),
        ColumnSpec("DATE", D),
        ColumnSpec("SHIFT", S, 20),
        ColumnSpec("STATUS", S, 20),
        ColumnSpec("UPTIME_HOURS", F8),
        ColumnSpec("DOWNTIME_HOURS", F8),
        ColumnSpec("ERROR_CODE", S, 20),
        ColumnSpec("OPERATOR_ID", S, 10),
        ColumnSpec("NOTES", S),
    ),
)

PRODUCTION_OUTPUT = TableSpec(
    name="production_output",
    log="production_output_log",
    id_column="RECORD_ID",
    columns=(
        ColumnSpec("RECORD_ID", S, 20),
        ColumnSpec("DATE", D),
        ColumnSpec("SHIFT", S, 20),
        ColumnSpec("LINE_ID", S, 20),
        ColumnSpec("PRODUCT_TYPE", S, 30),
        ColumnSpec("UNITS_PLANNED", I),
        ColumnSpec("UNITS_PRODUCED", I),
        ColumnSpec("UNITS_FAILED", I),
        ColumnSpec("OPERATOR_ID", S, 10),
        ColumnSpec("CYCLE_TIME_MIN", F8),
        ColumnSpec("NOTES", S),
        ColumnSpec("PASS_RATE_PCT", F8, derived=True),
        ColumnSpec("EFFICIENCY_PCT", F8, derived=True),
    ),
)

MAINTENANCE_WORKORDERS = TableSpec(
    name="maintenance_workorders",
    log="maintenance_workorder_log",
    id_column="WO_ID",
    columns=(
        ColumnSpec("WO_ID", S, 10),
        ColumnSpec("MACHINE_ID", S, 10),
        ColumnSpec("MACHINE_NAME", S, 50),
        ColumnSpec("WO_TYPE", S, 20),
        ColumnSpec("PRIORITY", S, 20),
        ColumnSpec("REPORTED_DATE", D),
        ColumnSpec("SCHEDULED_DATE", D),
        ColumnSpec("COMPLETED_DATE", D),
        ColumnSpec("TECHNICIAN_ID", S, 10),
        ColumnSpec("PARTS_USED", S, 30),
        ColumnSpec("LABOR_HOURS", F8),
        ColumnSpec("STATUS", S, 20),
        ColumnSpec("ROOT_CAUSE", S, 50),
        ColumnSpec("COST_USD", F8),
        ColumnSpec("RESOLUTION_DAYS", I, derived=True),
        ColumnSpec("OVERDUE_FLAG", I, derived=True),
    ),
)

QUALITY_DEFECTS = TableSpec(
    name="quality_defects",
    log="quality_defect_log",
    id_column="DEFECT_ID",
    columns=(
        ColumnSpec("DEFECT_ID", S, 20),
        ColumnSpec("DATE", D),
        ColumnSpec("SHIFT", S, 20),
        ColumnSpec("LINE_ID", S, 20),
        ColumnSpec("MACHINE_ID", S, 10),
        ColumnSpec("PRODUCT_TYPE", S, 30),
        ColumnSpec("DEFECT_TYPE", S, 30),
        ColumnSpec("SEVERITY", S, 20),
        ColumnSpec("UNITS_AFFECTED", I),
        ColumnSpec("INSPECTOR_ID", S, 10),
        ColumnSpec("DISPOSITION", S, 20),
        ColumnSpec("REWORK_HOURS", F8),
        ColumnSpec("COST_USD", F8),
        ColumnSpec("NOTES", S),
        ColumnSpec("SEVERITY_SCORE", I, derived=True),
    ),
)

TABLES = (MACHINE_HEALTH, PRODUCTION_OUTPUT, MAINTENANCE_WORKORDERS, QUALITY_DEFECTS)
BY_NAME = {t.name: t for t in TABLES}
BY_LOG = {t.log: t for t in TABLES}

# Date columns of each raw log, as the stored names.
DATE_COLUMNS = {
    "machine_health": ("DATE",),
    "production_output": ("DATE",),
    "maintenance_workorders": ("REPORTED_DATE", "SCHEDULED_DATE", "COMPLETED_DATE"),
    "quality_defects": ("DATE",),
}

# Columns each cleaner title-cases, in the stored names.
LABEL_COLUMNS = {
    "machine_health": ("MACHINE_NAME", "STATUS", "LOCATION", "SHIFT"),
    "production_output": ("SHIFT", "LINE_ID", "PRODUCT_TYPE"),
    "maintenance_workorders": ("WO_TYPE", "PRIORITY", "STATUS", "MACHINE_NAME", "PARTS_USED"),
    "quality_defects": ("SHIFT", "LINE_ID", "PRODUCT_TYPE", "DEFECT_TYPE", "SEVERITY", "DISPOSITION"),
}
