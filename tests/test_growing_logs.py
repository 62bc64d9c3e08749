"""What tasks keep in memory and look up while logs grow."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Row
from pyspark.sql import functions as F

from millwright.plans import cleaners, raw_checks
from millwright.plans.floor import FloorData
from millwright.schemas import MACHINE_HEALTH
from millwright.streaming import jobs as streams


def test_rows_are_compared_in_parts_that_follow_the_log(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(cleaners, "ROWS_TOGETHER", 700)
    floor = FloorData(spark, odd_dir)
    assert floor.machine_health.rdd.getNumPartitions() == 1 + floor.raw(MACHINE_HEALTH).count() // 700


def test_validation_groups_hashes_instead_of_texts(spark, odd_dir):
    landed = FloorData(spark, odd_dir).landed(MACHINE_HEALTH)
    counts = raw_checks._rule_counts(landed, "machine_health_log", {"missing_machine": F.col("MACHINE_ID").isNull()}, ("DATE",))
    keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", counts._jdf.queryExecution().executedPlan().toString())
    assert any(keys) and not any("LOG_ID" in k or "NOTES" in k for k in keys)


def test_state_on_disk_saves_changes_only(spark):
    session = streams._disk_state(spark)
    assert session.conf.get("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled") == "true"


class State:
    """Stands in for a keyed map and a single value of a stream's state, and counts lookups."""

    def __init__(self):
        self.entries, self.value, self.lookups = {}, None, 0

    def containsKey(self, key):
        self.lookups += 1
        return key in self.entries

    def updateValue(self, key, value):
        self.entries[key] = value

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_first_defects_of_a_machine_day_are_not_looked_up():
    job, day = streams.CriticalDefects(), dt.date(2025, 3, 7)
    job.known, job.total = State(), State()
    at = [dt.datetime(2025, 3, 7, h) for h in range(5)]
    land = lambda *rows: [(r.ALERT_AT, r.CRITICAL_DEFECTS, r.IS_ALERT)
                          for r in job.handleInputRows(("M1", day), iter([Row(DEFECT_ID=d, loaded_at=t) for d, t in rows]), None)]
    assert land(("a", at[1]), ("a", at[0]), (None, at[2])) == [] and job.known.lookups == 0
    assert land(("a", at[3]), ("b", at[3])) == [(at[3], 3, True)] and job.known.lookups == 2
    assert land(("b", at[4])) == []
    assert land(("c", at[4])) == [(at[3], 4, False)]
