"""Count-and-share feeds: rows per value and their share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.numbers import pct


def count_share(df: DataFrame, key: str, count_name: str = "ROWS") -> DataFrame:
    """Rows per key value (null its own group) and round2 of their share of all rows.

    The total is a window over the aggregated rows only, one per distinct value.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(key, count_name, pct(F.col(count_name), total).alias("SHARE_PCT"))


def share_sql(table: str, key: str, count_name: str = "ROWS") -> str:
    return (
        f"SELECT {key}, count(*) AS {count_name}, "
        f"round_even(CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS SHARE_PCT "
        f"FROM {table} GROUP BY {key}"
    )
