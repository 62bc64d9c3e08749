"""Incremental refresh of the stored machine_health table from newly landed raw rows.

The table is append-only: each run adds one batch holding only cleaned rows
(before the load scrub) that equal no row added before, and records a run entry
with its high-water mark and audit. A run reads raw rows landed after the
previous mark and up to its cut-off. The batch is published before the run
entry, so a run stopped in between is simply redone: it reads the same rows
again and the anti-join finds them all present.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.plans import cleaners
from millwright.plans.cleaners import KEEP, AsOf
from millwright.schemas import LOADED_AT, MACHINE_HEALTH
from millwright.sources.raw import land, read_log
from millwright.sources.store import TableStore

BATCHES = "incremental/machine_health/batches"
RUNS = "incremental/machine_health/runs"
ROW_HASH = "__row_hash"
RUN_SCHEMA = "RUN_ID string, HIGH_WATER_MARK timestamp_ntz, ROWS_READ bigint, ROWS_ADDED bigint, ROWS_SKIPPED bigint"


def high_water_mark(store: TableStore) -> _dt.datetime | None:
    runs = store.read_all(RUNS)
    if runs is None:
        return None
    return runs.agg(F.max("HIGH_WATER_MARK")).first()[0]


def _row_hash(cols: list[str]):
    return F.xxhash64(*[F.col(c) for c in cols])


def run_incremental_load(spark: SparkSession, source_dir: str, store: TableStore,
                         cutoff: _dt.datetime | None = None, as_of: AsOf = None) -> DataFrame:
    """One incremental run; returns the stored machine_health table after it."""
    spec = MACHINE_HEALTH
    cols = spec.column_names
    mark = high_water_mark(store)
    raw = read_log(spark, source_dir, spec.log)
    window = F.lit(True)
    if mark is not None:
        window = window & (F.col(LOADED_AT) > F.lit(mark))
    if cutoff is not None:
        window = window & (F.col(LOADED_AT) <= F.lit(cutoff))
    fresh = raw.where(window)
    read_stats = fresh.agg(F.count(F.lit(1)).alias("n"), F.max(LOADED_AT).alias("hi")).first()
    rows_read, newest = int(read_stats["n"]), read_stats["hi"]
    std = cleaners.standardized(land(fresh, spec), spec, as_of, cleaners.by_dictionary())
    candidates = std.where(F.col(KEEP)).select(*cols).dropDuplicates().withColumn(ROW_HASH, _row_hash(cols))
    existing = store.read_all(BATCHES)
    if existing is not None:
        # Equal hashes narrow the comparison; the null-safe test on every column decides.
        same = F.col(f"c.{ROW_HASH}") == F.col(f"e.{ROW_HASH}")
        for c in cols:
            same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"e.{c}"))
        candidates = candidates.alias("c").join(existing.alias("e"), same, "left_anti")
    batch_run = store.write(candidates, BATCHES, publish=False)
    added = store.read_version(BATCHES, batch_run).count()
    new_mark = cutoff if cutoff is not None else (newest or mark)
    entry = spark.createDataFrame([(batch_run, new_mark, rows_read, added, rows_read - added)], RUN_SCHEMA)
    entry_run = store.write(entry.coalesce(1), RUNS, publish=False)
    store.publish(BATCHES, batch_run)
    store.publish(RUNS, entry_run)
    return stored_incremental(store)


def stored_incremental(store: TableStore) -> DataFrame:
    """The incrementally built table, load scrub applied."""
    batches = store.read_all(BATCHES)
    if batches is None:
        return store.spark.createDataFrame([], MACHINE_HEALTH.schema)
    return cleaners.scrub(batches.select(*MACHINE_HEALTH.column_names), MACHINE_HEALTH)


def run_history(store: TableStore) -> DataFrame:
    """Audit of every committed run: rows read, added and skipped, with its high-water mark."""
    runs = store.read_all(RUNS)
    return runs if runs is not None else store.spark.createDataFrame([], RUN_SCHEMA)
