"""Streaming jobs: raw log files landing in a folder, processed in landing order.

Each job keeps its progress and state in a checkpoint folder of the table
store, so a stopped job resumes where it stopped: Spark replays an unfinished
batch from the checkpoint, and every sink here is idempotent or exactly-once
(file sinks with their commit log, or versioned table writes keyed by batch).

Streams clean rows with the per-row label and date rules; a micro-batch cannot
pause to size a dictionary the way batch jobs do.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from millwright.functions.numbers import exact_sum, pct
from millwright.functions.rows import row_hash
from millwright.plans import cleaners, current, maintenance
from millwright.plans.cleaners import KEEP, AsOf
from millwright.schemas import MACHINE_HEALTH, MAINTENANCE_WORKORDERS, PRODUCTION_OUTPUT, QUALITY_DEFECTS, TableSpec
from millwright.sources.raw import land
from millwright.sources.session import own_session
from millwright.sources.store import TableStore


# State on disk: a batch saves what it changed instead of the whole state, and rows are not looked up only to be counted.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw rows from files landing under `landing` (one sub-folder per drop), oldest files first."""
    schema = spark.read.parquet(f"{landing}/*").schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(f"{landing}/*")
    )


def _standardized(raw: DataFrame, spec: TableSpec, as_of: AsOf = None) -> DataFrame:
    return cleaners.standardized(land(raw, spec), spec, as_of, cleaners.per_row())


def _checkpoint(store: TableStore, name: str) -> str:
    return f"{store.root}/_streams/{name}/checkpoint"


def _once(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that equal no earlier one in any stored column; the state keeps a 128-bit hash of each."""
    seen = row_hash(spec.column_names)
    return rows.withColumns(seen).dropDuplicates(list(seen)).select(*spec.column_names)


def _disk_state(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state on disk, as it grows with the log."""
    session = own_session(spark)
    for name, value in DISK_STATE.items():
        session.conf.set(name, value)
    return session


def _run(query) -> None:
    """Wait for an available-now query to drain its source; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def machine_health_stream(spark: SparkSession, landing: str, store: TableStore, files_per_batch: int = 1) -> DataFrame:
    """Uptime per machine kept current from a machine-health landing folder.

    A cleaned row equal to one seen before, however long ago, counts once: the
    dedup state keys on a hash of all twelve stored columns. After each batch the whole
    per-machine result (one row per machine) is written as a new table version.
    """
    spec = MACHINE_HEALTH
    rows = _standardized(landing_stream(_disk_state(spark), landing, files_per_batch), spec)
    distinct = _once(rows.where(F.col(KEEP)), spec)
    per_machine = cleaners.scrub(distinct, spec).groupBy("MACHINE_ID", "MACHINE_NAME").agg(
        exact_sum("UPTIME_HOURS").alias("u"), exact_sum("DOWNTIME_HOURS").alias("d"),
        F.count_if(F.col("STATUS") == "Down").cast("long").alias("DOWN_COUNT"),
    )
    table = "streams/machine_uptime"

    def sink(batch: DataFrame, batch_id: int) -> None:
        u, d = F.col("u"), F.col("d")
        out = batch.select("MACHINE_ID", "MACHINE_NAME", pct(u, u + d).alias("UPTIME_PCT"), "DOWN_COUNT")
        store.write(out, table)

    query = (per_machine.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", _checkpoint(store, "machine_health_stream"))
             .trigger(availableNow=True).start())
    _run(query)
    return store.read(table)


def production_daily_stream(spark: SparkSession, landing: str, store: TableStore, late_days: int = 7,
                            files_per_batch: int = 1) -> DataFrame:
    """Daily production per line from a production landing folder, accepting rows up to `late_days` late.

    A row is too late when it lands more than `late_days` after midnight starting
    its date; too-late and undated rows go to a side table (an exactly-once file
    sink) and count nowhere else. Accepted rows that are equal in all thirteen
    stored columns count once.

    Accepted rows are kept in the store, with a hash to tell them apart. As none is older than `late_days`, a batch is compared with
    the rows of recent dates alone, and only the totals of these dates are made anew. A replayed batch finds its rows stored.
    """
    spec = PRODUCTION_OUTPUT
    deadline = F.col("DATE").cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_days))
    too_late = F.col("DATE").isNull() | (F.col("loaded_at") > deadline)
    raw = landing_stream(spark, landing, files_per_batch)
    late = _standardized(raw, spec).where(F.col(KEEP) & too_late).select(*spec.column_names, "loaded_at")
    late_query = (late.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{store.root}/streams/production_late_rows")
                  .option("checkpointLocation", _checkpoint(store, "production_late_rows"))
                  .trigger(availableNow=True).start())
    table, accepted = "streams/production_daily", "streams/production_accepted"
    seen = row_hash(spec.column_names)

    def sink(batch: DataFrame, batch_id: int) -> None:
        first_date = batch.agg(F.to_date(F.min("loaded_at") - F.make_dt_interval(F.lit(late_days)))).first()[0] or _dt.date.max
        recent = F.col("DATE") >= F.lit(first_date)
        rows = cleaners.standardized(land(batch, spec), spec, lk=cleaners.by_dictionary()).where(F.col(KEEP) & ~too_late)
        new = cleaners.scrub(rows.withColumns(seen), spec).select(*seen, "DATE", "LINE_ID", "UNITS_PRODUCED", "UNITS_FAILED").distinct()
        before = store.read_all(accepted)
        if before is not None:
            new = new.join(before.where(recent).select(*seen), list(seen), "left_anti")
        store.write(new, accepted)
        daily = store.read_all(accepted).where(recent).groupBy("DATE", "LINE_ID").agg(
            F.count(F.lit(1)).alias("RECORDS"),
            F.sum("UNITS_PRODUCED").cast("long").alias("UNITS_PRODUCED"),
            F.sum("UNITS_FAILED").cast("long").alias("UNITS_FAILED"),
        )
        if store.exists(table):
            daily = store.read(table).where(~recent).unionByName(daily)
        store.write(daily, table)

    query = (raw.writeStream.foreachBatch(sink)
             .option("checkpointLocation", _checkpoint(store, "production_daily_stream"))
             .trigger(availableNow=True).start())
    _run(query)
    _run(late_query)
    return store.read(table)


ALERT_EVENTS = "MACHINE_ID string, DATE date, ALERT_AT timestamp_ntz, CRITICAL_DEFECTS long, IS_ALERT boolean"
ALERT_DEFECTS = 3


class CriticalDefects(StatefulProcessor):
    """Per machine and day: a map with an entry for each critical defect id, their number and the time of the alert."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getMapState("known", "DEFECT_ID string", "landed timestamp_ntz")
        self.total = handle.getValueState("total", "defects long, alert_at timestamp_ntz")

    def handleInputRows(self, key, rows: Iterator[Row], timer_values) -> Iterator[Row]:
        landed: dict[str, _dt.datetime] = {}
        for row in rows:
            defect = row.DEFECT_ID or ""
            landed[defect] = min(row.loaded_at, landed.get(defect, row.loaded_at))
        count, alert_at = self.total.get() or (0, None)
        # Most machine-days are new or small: only those seen before look their ids up.
        new = sorted((at, defect) for defect, at in landed.items() if not (count and self.known.containsKey((defect,))))
        if not new:
            return
        for at, defect in new:
            self.known.updateValue((defect,), (at,))
        is_alert = count < ALERT_DEFECTS <= count + len(new)
        if is_alert:
            alert_at = new[ALERT_DEFECTS - count - 1][0]
        count += len(new)
        self.total.update((count, alert_at))
        if count >= ALERT_DEFECTS:
            yield Row(MACHINE_ID=key[0], DATE=key[1], ALERT_AT=alert_at, CRITICAL_DEFECTS=count, IS_ALERT=is_alert)


def critical_defect_alerts(spark: SparkSession, landing: str, store: TableStore, files_per_batch: int = 1) -> DataFrame:
    """Alert once when a machine collects three distinct critical defects on one day.

    Ids that landed before are entries of a keyed state map on disk, so no state
    value grows and a batch only looks up the ids that it brings. Alerts and later
    count updates go to an exactly-once file sink. The result pairs each alert with
    the machine-day's final count.
    """
    spec = QUALITY_DEFECTS
    rows = cleaners.scrub(_standardized(landing_stream(_disk_state(spark), landing, files_per_batch), spec), spec)
    critical = rows.where(
        (F.col("SEVERITY_SCORE") == 3) & F.col("MACHINE_ID").isNotNull() & F.col("DATE").isNotNull()
    ).select("MACHINE_ID", "DATE", "DEFECT_ID", "loaded_at")
    events = critical.groupBy("MACHINE_ID", "DATE").transformWithState(CriticalDefects(), ALERT_EVENTS, "append", "None")
    path = f"{store.root}/streams/critical_defect_events"
    query = (events.writeStream.format("parquet").outputMode("append").option("path", path)
             .option("checkpointLocation", _checkpoint(store, "critical_defect_alerts"))
             .trigger(availableNow=True).start())
    _run(query)
    return alerts_from_events(spark.read.parquet(path))


def alerts_from_events(events: DataFrame) -> DataFrame:
    """One row per alerted machine-day: when the alert fired and the final distinct count."""
    return events.groupBy("MACHINE_ID", "DATE").agg(
        F.min(F.when(F.col("IS_ALERT"), F.col("ALERT_AT"))).alias("ALERT_AT"),
        F.max("CRITICAL_DEFECTS").alias("CRITICAL_DEFECTS"),
    ).where(F.col("ALERT_AT").isNotNull())


def workorder_upsert_stream(spark: SparkSession, landing: str, store: TableStore, as_of: AsOf = None,
                            files_per_batch: int = 1) -> DataFrame:
    """Landed work-order versions upserted batch by batch into the stored current-state table.

    The merge keeps the maximum over a total order, so a batch replayed after a
    restart, or versions landing late, leave the same table.
    """
    raw = landing_stream(spark, landing, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spec = MAINTENANCE_WORKORDERS
        std = cleaners.standardized(land(batch, spec), spec, as_of, cleaners.by_dictionary())
        current.merge_into_store(store, maintenance.cleaned_versions(std))

    query = (raw.writeStream.foreachBatch(sink)
             .option("checkpointLocation", _checkpoint(store, "workorder_upsert_stream"))
             .trigger(availableNow=True).start())
    _run(query)
    return current.current_table(store, as_of=as_of)


# --------------------------------------------------------------------------
# Reference SQL for DuckDB: the final results the streams must reach once every
# row has landed.

MACHINE_HEALTH_STREAM_SQL = cleaners.with_stored_tables(
    "SELECT MACHINE_ID, MACHINE_NAME, "
    "round_even(sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 * 100, 0) / 100 AS UPTIME_PCT, "
    "CAST(count(*) FILTER (WHERE STATUS = 'Down') AS BIGINT) AS DOWN_COUNT FROM machine_health GROUP BY ALL"
)

PRODUCTION_DAILY_STREAM_SQL = (
    f"WITH s AS ({cleaners.standardized_production_output_sql()}), "
    "a AS (SELECT DISTINCT " + ", ".join(PRODUCTION_OUTPUT.column_names) + " FROM s WHERE NOT invalid AND DATE IS NOT NULL "
    "AND loaded_at <= CAST(DATE AS TIMESTAMP) + INTERVAL 7 DAY) "
    "SELECT DATE, LINE_ID, count(*) AS RECORDS, CAST(sum(UNITS_PRODUCED) AS BIGINT) AS UNITS_PRODUCED, "
    "CAST(sum(UNITS_FAILED) AS BIGINT) AS UNITS_FAILED FROM a GROUP BY ALL"
)

CRITICAL_DEFECT_ALERTS_SQL = (
    f"WITH s AS (SELECT {cleaners._scrub_select(QUALITY_DEFECTS)}, loaded_at FROM ({cleaners.standardized_quality_defects_sql()})), "
    "ids AS (SELECT MACHINE_ID, DATE, DEFECT_ID, min(loaded_at) AS first_at FROM s "
    "WHERE SEVERITY_SCORE = 3 AND MACHINE_ID IS NOT NULL AND DATE IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY MACHINE_ID, DATE ORDER BY first_at, DEFECT_ID) AS n, "
    "count(*) OVER (PARTITION BY MACHINE_ID, DATE) AS total FROM ids) "
    "SELECT MACHINE_ID, DATE, first_at AS ALERT_AT, total AS CRITICAL_DEFECTS FROM r WHERE n = 3"
)
