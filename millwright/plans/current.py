"""The stored current-state work-order table, kept by upserting landed versions.

The table is split into hash buckets of WO_ID. A merge reads only the buckets
its batch touches (partition pruning on folder paths), keeps the latest
version per work order and writes just those buckets as a new version; the
other buckets stay as they are. Merging is a maximum over a total order, so
batches may arrive in any order, late, or twice, and the table ends the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from millwright.plans import maintenance
from millwright.plans.cleaners import AsOf, overdue_flag
from millwright.schemas import MAINTENANCE_WORKORDERS
from millwright.sources.store import TableStore

CURRENT_TABLE = "workorder_current"
BUCKET = "WO_BUCKET"
DEFAULT_BUCKETS = 32


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_current(store: TableStore, table: str = CURRENT_TABLE, buckets: list[int] | None = None) -> DataFrame | None:
    """Current rows, optionally of some buckets only; None before the first merge."""
    paths = store.current_part_paths(table, BUCKET)
    if buckets is not None:
        wanted = {f"{BUCKET}={b}" for b in buckets}
        paths = [p for p in paths if p.rsplit("/", 1)[-1] in wanted]
    if not paths:
        return None
    return store.spark.read.parquet(*paths)


def merge_buckets(store: TableStore, table: str, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the buckets of a table that a batch touches by merge(their present rows or None, the batch).

    Buckets are written in parts of even size, so their number does not limit the number of tasks.

    The list of touched buckets is at most `buckets` small integers, the only
    value brought to the driver.
    """
    batch = batch.withColumn(BUCKET, bucket_of(F.col("WO_ID"), buckets))
    touched = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
    if touched:
        merged = merge(read_current(store, table, touched), batch.drop(BUCKET))
        out = merged.withColumn(BUCKET, bucket_of(F.col("WO_ID"), buckets))
        run_id = store.write(out.hint("rebalance", BUCKET), table, partition_by=[BUCKET], publish=False)
        store.publish(table, run_id, touched)


def merge_into_store(store: TableStore, versions: DataFrame, table: str = CURRENT_TABLE,
                     buckets: int = DEFAULT_BUCKETS, as_of: AsOf = None) -> DataFrame:
    """Upsert cleaned work-order versions into the stored current table; return the whole current table."""
    merge_buckets(store, table, versions, maintenance.merge_current, buckets)
    return current_table(store, table, as_of)


def current_table(store: TableStore, table: str = CURRENT_TABLE, as_of: AsOf = None) -> DataFrame:
    """The whole current-state table (empty before the first merge).

    Whether an order is overdue depends on the day of reading, so the flag is derived here and a stored one never counts.
    """
    rows = read_current(store, table)
    if rows is None:
        return store.spark.createDataFrame([], CURRENT_SCHEMA)
    rows = rows.withColumn("OVERDUE_FLAG", overdue_flag(F.col("STATUS"), F.col("SCHEDULED_DATE"), as_of))
    return rows.select(*MAINTENANCE_WORKORDERS.column_names, "LOADED_AT")


CURRENT_SCHEMA = MAINTENANCE_WORKORDERS.schema.add("LOADED_AT", TimestampNTZType())
