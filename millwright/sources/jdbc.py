"""Loading stored tables into a relational database through Spark's JDBC sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.schemas import BY_NAME


def load_tables_jdbc(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> DataFrame:
    """Replace the database tables with the stored tables and report rows inserted per table.

    All tables are first dropped and recreated empty with their declared column
    types, and only then loaded, so a failed load never mixes old and new
    contents. Rows are appended by column name, in parallel over at most
    `num_partitions` connections, in JDBC batches of `batch_size`.
    """
    props = dict(properties or {})
    for name, df in tables.items():
        spec = BY_NAME[name]
        empty = spark.createDataFrame([], spec.schema)
        (empty.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", name)
         .option("createTableColumnTypes", spec.jdbc_column_types()).options(**props).save())
    counts = []
    for name, df in tables.items():
        rows = df.select(*BY_NAME[name].column_names)
        (rows.coalesce(num_partitions).write.format("jdbc").mode("append").option("url", url).option("dbtable", name)
         .option("batchsize", str(batch_size)).options(**props).save())
        counts.append(rows.agg(F.count(F.lit(1)).alias("ROWS_INSERTED")).select(F.lit(name).alias("TABLE_NAME"), "ROWS_INSERTED"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
