"""CSV extracts for dashboard tools.

The dialect: header line, comma separators, double-quote quoting with doubled
quotes, dates as yyyy-MM-dd, null and NaN as empty fields, and values never
trimmed. Reading uses a fixed schema and fails on a line that does not fit it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def extract_ready(df: DataFrame) -> DataFrame:
    """NaN numbers become null so they are written as empty fields."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV extract folder with a fixed schema; a malformed line fails the job."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
