"""The failure-risk model ranks later reviews well and never looks ahead."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from millwright.plans import analytics, jobs
from millwright.plans.floor import FloorData

SPLIT = "2025-09-01"


def ranking_quality(scores, labels) -> float:
    """Chance that a machine that broke down has the higher score; ties count half."""
    scores, labels = np.array(scores, float), np.array(labels, bool)
    up, down = scores[~labels], scores[labels]
    return float(((down[:, None] > up).mean() + (down[:, None] >= up).mean()) / 2)


@pytest.fixture(scope="module")
def examples(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    past = analytics.reviews(spark.read.parquet(f"{folder}/machine_outcomes.parquet"))
    return analytics.risk_features(FloorData(spark, folder).machine_health, jobs.current_workorders_frame(spark, folder), past).cache()


def test_later_reviews_are_ranked_better_than_by_fixed_weights(examples):
    model = analytics.fit_risk(examples.where(F.col("DATE") < F.date_sub(F.lit(SPLIT).cast("date"), analytics.OUTCOME_DAYS)))
    later = analytics.with_risk(model, examples.where((F.col("DATE") >= SPLIT) & F.col("went_down").isNotNull())).toPandas()
    fixed = (40 * later.fault_share_30 + 30 * later.downtime_share_30 + 10 * (later.open_orders / 3).clip(upper=1)
             + 10 * (later.overdue_orders / 3).clip(upper=1) + later.preventive_gap / 9)
    learned = ranking_quality(later.risk, later.went_down)
    assert learned > ranking_quality(fixed, later.went_down)
    assert learned > 0.6


def test_features_of_a_day_rest_on_earlier_days(spark):
    # Invented entries: a fault on the day itself and one day before, an order that ends later.
    day = dt.date(2025, 5, 10)
    back = lambda n: day - dt.timedelta(n)
    health = spark.createDataFrame([("m1", day, "Down", 0.0, 8.0), (" M1", back(1), "Down", 2.0, 6.0), ("M1", back(7), "Running", 8.0, 0.0),
                                    ("M1", back(8), "Error", 0.0, 8.0), ("M1", back(31), "Error", 0.0, 8.0), ("M1", None, "Error", 0.0, 8.0)],
                                   "MACHINE_ID string, DATE date, STATUS string, UPTIME_HOURS double, DOWNTIME_HOURS double")
    orders = spark.createDataFrame([
        ("M1", "Corrective", back(3), back(2), back(-1)), ("M1", "Emergency", day, back(5), None), ("M1", "Corrective", back(20), back(1), None),
        ("M1", "Preventive", back(30), back(29), back(12)), ("M1", "Preventive", back(9), None, back(-5)), ("M2", "Corrective", back(2), None, back(2))],
        "MACHINE_ID string, WO_TYPE string, REPORTED_DATE date, SCHEDULED_DATE date, COMPLETED_DATE date")
    rows = {r.machine: r for r in analytics.risk_features(health, orders, spark.createDataFrame([("M1", day), ("M2", day), (None, day)], "machine string, DATE date")).collect()}
    one = [rows["M1"][f] for f in analytics.FEATURES]
    assert one == pytest.approx([1 / 2, 2 / 3, 6 / 16, 14 / 24, 1, 2, 3, 1, 12])
    assert [rows["M2"][f] for f in analytics.FEATURES] == [0, 0, 0, 0, 1, 1, 0, 0, 90]
    assert len(rows) == 2


def test_every_known_machine_is_scored_once(spark, odd_dir):
    risk = jobs.machine_failure_risk(spark, odd_dir, "2025-06-01").collect()
    assert {r.SCORED_FOR for r in risk} == {dt.date(2025, 6, 2)}
    assert len({r.MACHINE_ID for r in risk}) == len(risk) > 0 and all(0 <= r.RISK_PCT <= 100 for r in risk)
    assert sorted({r.RISK_RANK for r in risk}) == list(range(1, len({r.RISK_PCT for r in risk}) + 1))
    early = jobs.machine_failure_risk(spark, odd_dir, "2025-01-20").collect()
    assert early and all(r.RISK_PCT is None for r in early)


def test_machines_are_scored_after_an_observed_write(spark, odd_dir):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": 3}
    assert all(r.RISK_PCT is not None for r in jobs.machine_failure_risk(spark, odd_dir, "2025-06-01").collect())


def test_risk_is_the_probability_of_the_fitted_model(examples):
    model = analytics.fit_risk(examples)
    rows = analytics.with_risk(model, examples).limit(50).collect()
    assert [r.risk for r in rows] == pytest.approx([model.stages[-1].predictProbability(Vectors.dense([r[f] for f in analytics.FEATURES]))[1] for r in rows])


def test_the_health_log_is_read_once(spark):
    # Invented entries and reviews.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "MACHINE_ID string, DATE date, STATUS string, UPTIME_HOURS double, DOWNTIME_HOURS double"
    health = spark.createDataFrame([(f"M{i % 2}", dt.date(2025, 5, 1 + i), "Down", 1.0, float(i % 2)) for i in range(10)], schema).mapInArrow(counted, schema)
    orders = spark.createDataFrame([], "MACHINE_ID string, WO_TYPE string, REPORTED_DATE date, SCHEDULED_DATE date, COMPLETED_DATE date")
    past = spark.createDataFrame([(f"M{i % 2}", dt.date(2025, 5, 3 + i), i % 2) for i in range(6)], "machine_id string, review_date date, went_down int")
    assert len(analytics.machine_failure_risk(health, orders, past, "2025-06-01").collect()) == 2
    assert read.value == 10
