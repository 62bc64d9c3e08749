"""Reading the raw logs and landing them under stored column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from millwright.functions.text import reader_null
from millwright.operators.headers import header_map
from millwright.schemas import LOADED_AT, TableSpec

RAW_LOGS = ("machine_health_log", "production_output_log", "maintenance_workorder_log", "quality_defect_log")


def read_log(spark: SparkSession, source_dir: str, log: str) -> DataFrame:
    """The raw log as landed: a Parquet file or folder named after the log under source_dir."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{log}.parquet")


def land(raw: DataFrame, spec: TableSpec, keep_loaded_at: bool = True) -> DataFrame:
    """Rename raw headers to stored names, null the reader tokens in text cells and type the columns.

    Columns bind by name: a stored input column missing from the log is null, and
    a log column that maps to no stored column is an error. Dates stay text here.
    """
    mapping = header_map(raw.columns, skip=(LOADED_AT,))
    wanted = {c.name: c for c in spec.input_columns}
    unknown = [raw_name for raw_name, name in mapping.items() if name not in wanted]
    if unknown:
        raise ValueError(f"{spec.log}: columns {unknown} do not belong to {spec.name}")
    by_stored = {name: raw_name for raw_name, name in mapping.items()}
    cols = []
    for name, c in wanted.items():
        if name not in by_stored:
            cols.append(F.lit(None).cast(c.dtype if name not in _DATE_NAMES else StringType()).alias(name))
            continue
        src = F.col(f"`{by_stored[name]}`")
        source_type = raw.schema[by_stored[name]].dataType
        if isinstance(source_type, StringType):
            src = reader_null(src)
        target = StringType() if name in _DATE_NAMES else c.dtype
        if isinstance(source_type, StringType) and isinstance(target, NumericType):
            # Spreadsheets write whole numbers as 12, 12.0 or 1.2E1 alike.
            src = src.try_cast("double").try_cast(target)
        elif source_type != target:
            src = src.cast(target)
        cols.append(src.alias(name))
    if keep_loaded_at and LOADED_AT in raw.columns:
        cols.append(F.col(LOADED_AT))
    return raw.select(*cols)


_DATE_NAMES = {"DATE", "REPORTED_DATE", "SCHEDULED_DATE", "COMPLETED_DATE"}
