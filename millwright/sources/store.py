"""A folder of versioned tables in shared storage.

Every write goes to a fresh version folder and becomes current only when a
marker file for it is created, after the data is fully committed. Nothing is
ever deleted: a reader always sees a whole version, a job that stops part-way
leaves the previous version current, and a rerun simply publishes a new one.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKERS = "_published"
_PARTS = "__parts="


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: spark.checkpoint.dir, or the context's checkpoint folder."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def default_store_root(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/millwright"


def new_run_id() -> str:
    """Sortable, unique id of one write: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_store_root(spark)).rstrip("/")

    # Hadoop file system access from the driver: only metadata, never data.
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def publish(self, table: str, run_id: str, parts: list[int] | None = None) -> None:
        """Make a committed version current by creating its marker.

        `parts` names the bucket partitions a partial version replaces; without
        it the version replaces the whole table.
        """
        name = run_id if parts is None else f"{run_id}{_PARTS}{'-'.join(str(p) for p in sorted(parts))}"
        marker = f"{self.root}/{table}/{_MARKERS}/{name}"
        fs = self._fs(marker)
        if not fs.exists(self._path(self.version_path(table, run_id) + "/_SUCCESS")):
            raise RuntimeError(f"version {run_id} of {table} is not committed")
        fs.create(self._path(marker), True).close()

    def markers(self, table: str) -> list[str]:
        markers = f"{self.root}/{table}/{_MARKERS}"
        fs = self._fs(markers)
        path = self._path(markers)
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path))

    def published_runs(self, table: str) -> list[str]:
        """Every published whole version, oldest first (for append-only tables)."""
        return [m for m in self.markers(table) if _PARTS not in m]

    def read_all(self, table: str, fmt: str = "parquet") -> DataFrame | None:
        """The union of every published version of an append-only table; None if there is none."""
        runs = self.published_runs(table)
        if not runs:
            return None
        return self.spark.read.format(fmt).load([self.version_path(table, r) for r in runs])

    def current_run(self, table: str) -> str | None:
        runs = [m for m in self.markers(table) if _PARTS not in m]
        return runs[-1] if runs else None

    def current_part_paths(self, table: str, part_column: str) -> list[str]:
        """Folders holding the current rows of a bucketed table: per bucket, the latest version that wrote it."""
        latest: dict[int, str] = {}
        for m in self.markers(table):
            run, _, parts = m.partition(_PARTS)
            for p in parts.split("-") if parts else []:
                latest[int(p)] = run
        return [f"{self.version_path(table, run)}/{part_column}={p}" for p, run in sorted(latest.items())]

    def exists(self, table: str) -> bool:
        return self.current_run(table) is not None

    def current_path(self, table: str) -> str:
        run = self.current_run(table)
        if run is None:
            raise FileNotFoundError(f"no published version of {table} under {self.root}")
        return self.version_path(table, run)

    def write(
        self,
        df: DataFrame,
        table: str,
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
        publish: bool = True,
    ) -> str:
        """Write df as a new version of table; publish it unless told to wait. Returns the run id."""
        run_id = new_run_id()
        writer = df.write.format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.version_path(table, run_id))
        if publish:
            self.publish(table, run_id)
        return run_id

    def read(self, table: str, fmt: str = "parquet", schema=None, options: dict[str, str] | None = None) -> DataFrame:
        reader = self.spark.read.format(fmt).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.current_path(table))

    def publish_together(self, group: str, versions: dict[str, str], replace: bool = False) -> None:
        """Make committed versions of several tables current at one moment.

        A single file names the version of every table in the group. It is written aside and renamed into place, so a reader
        finds the old set or the new one, never a mixture. Tables that are not named keep their version, or leave the group if
        `replace` is set.
        """
        for table, run_id in versions.items():
            if not self._fs(self.root).exists(self._path(self.version_path(table, run_id) + "/_SUCCESS")):
                raise RuntimeError(f"version {run_id} of {table} is not committed")
        name = new_run_id()
        aside, marker = self._path(f"{self.root}/{group}/_written/{name}"), self._path(f"{self.root}/{group}/{_MARKERS}/{name}")
        fs = self._fs(self.root)
        out = fs.create(aside, True)
        out.write(bytearray(json.dumps(versions if replace else self.published_together(group) | versions).encode()))
        out.close()
        fs.mkdirs(marker.getParent())
        if not fs.rename(aside, marker):
            raise RuntimeError(f"could not publish {group}")

    def published_together(self, group: str) -> dict[str, str]:
        """The current version of every table in a group; empty before the first publication."""
        names = self.markers(group)
        if not names:
            return {}
        path = f"{self.root}/{group}/{_MARKERS}/{names[-1]}"
        stream = self._fs(path).open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def replace_folder(self, df: DataFrame, folder: str, fmt: str, options: dict[str, str]) -> str:
        """Write df as the only content of a plain folder, for readers that know nothing of versions; return its path.

        The new files are complete before the folder changes. What was there before moves aside and is kept.
        """
        parent, _, name = f"{self.root}/{folder}".rpartition("/")
        run_id = new_run_id()
        written, place = f"{parent}/_written/{name}-{run_id}", f"{parent}/{name}"
        df.write.format(fmt).options(**options).save(written)
        fs = self._fs(parent)
        if fs.exists(self._path(place)):
            fs.mkdirs(self._path(f"{parent}/_replaced"))
            if not fs.rename(self._path(place), self._path(f"{parent}/_replaced/{name}-{run_id}")):
                raise RuntimeError(f"could not move {place} aside")
        if not fs.rename(self._path(written), self._path(place)):
            raise RuntimeError(f"could not put {place} in place")
        return place

    def read_version(self, table: str, run_id: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.version_path(table, run_id))
