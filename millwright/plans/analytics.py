"""Derived measures whose exact form the dashboards leave open: OEE per line and machine failure risk.

OEE per line multiplies availability, performance and quality. Availability
comes from the machines assigned to the line. Performance is produced over
planned units, capped at 100%; quality is the units-weighted pass rate.

Failure risk is the chance of a breakdown within three days. A logistic
regression learns it from past reviews of machines: the share of Down/Error
entries, the downtime share of hours, failure orders, open and overdue orders and
the days since the last preventive order, all as known on the day of the review.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millwright.functions.numbers import round2
from millwright.functions.text import reader_null, standard_label, strip_space
from millwright.plans.cleaners import AsOf, as_of_column
from millwright.plans.production import both
from millwright.plans.star import machine_key


def oee_by_line(machine_health: DataFrame, production_output: DataFrame, machine_lines: DataFrame) -> DataFrame:
    """Availability x performance x quality per production line.

    Availability is the uptime share of the machines that serve the line; a machine of two lines counts for both. Ids are
    compared without outer spaces and in upper case, line names in their standard spelling.
    """
    hours = machine_health.groupBy(F.upper(strip_space("MACHINE_ID")).alias("machine")).agg(
        F.sum("UPTIME_HOURS").alias("u"), F.sum("DOWNTIME_HOURS").alias("d"))
    serves = machine_lines.select(F.upper(strip_space("machine_id")).alias("machine"), standard_label("line_id").alias("line")).distinct()
    served = serves.join(hours, "machine").groupBy("line").agg(
        F.try_divide(F.sum("u"), F.coalesce(F.sum("u"), F.lit(0)) + F.coalesce(F.sum("d"), F.lit(0))).alias("availability"),
        F.count(F.lit(1)).alias("MACHINES"))
    pl = F.sum(F.when(both("UNITS_PLANNED", "UNITS_PRODUCED"), F.col("UNITS_PLANNED")))
    pr = F.sum(F.when(both("UNITS_PLANNED", "UNITS_PRODUCED"), F.col("UNITS_PRODUCED")))
    p = F.sum(F.when(both("UNITS_PRODUCED", "UNITS_FAILED"), F.col("UNITS_PRODUCED")))
    f = F.sum(F.when(both("UNITS_PRODUCED", "UNITS_FAILED"), F.col("UNITS_FAILED")))
    lines = (
        production_output.where(F.col("LINE_ID").isNotNull())
        .groupBy("LINE_ID")
        .agg(F.count(F.lit(1)).alias("RECORDS"),
             F.least(F.try_divide(pr.cast("double"), pl.cast("double")), F.lit(1.0)).alias("performance"),
             F.try_divide((p - f).cast("double"), p.cast("double")).alias("quality"))
    )
    joined = lines.join(served, F.col("LINE_ID") == F.col("line"), "left")
    oee = F.col("availability") * F.col("performance") * F.col("quality")
    return joined.select(
        "LINE_ID", "MACHINES", "RECORDS",
        round2(F.col("availability") * 100).alias("AVAILABILITY_PCT"),
        round2(F.col("performance") * 100).alias("PERFORMANCE_PCT"),
        round2(F.col("quality") * 100).alias("QUALITY_PCT"),
        round2(oee * 100).alias("OEE_PCT"),
    )


RECENT_DAYS = (7, 30)
PREVENTIVE_HORIZON_DAYS = 90
OUTCOME_DAYS = 3
MEASURES = ("entries", "faults", "up", "down", "failures")
FEATURES = [f"{name}_{days}" for name in ("fault_share", "downtime_share", "failure_orders") for days in RECENT_DAYS] + [
    "open_orders", "overdue_orders", "preventive_gap"]


def _changes(order: Column, day: Column, **values: Column | int) -> Column:
    """An entry of a machine's calendar on the given day, if the order has one there."""
    names = ("reported", "failures", "open", "overdue", "preventive")
    return F.when(order & day.isNotNull(), F.struct(day.alias("DATE"), *[F.lit(values.get(n, 0)).cast("long").alias(n) for n in names]))


def machine_calendar(machine_health: DataFrame, current_workorders: DataFrame) -> DataFrame:
    """Health entries and orders added up per machine and day; entries without a machine have days of their own."""
    c = F.col
    fault = c("STATUS").isin("Down", "Error")
    health = machine_health.select(machine_key("MACHINE_ID").alias("machine"), "DATE", F.lit(1).alias("entries"), fault.cast("int").alias("faults"),
                                   c("UPTIME_HOURS").alias("up"), c("DOWNTIME_HOURS").alias("down"))
    reported, completed = c("REPORTED_DATE"), c("COMPLETED_DATE")
    late = F.greatest(reported, F.date_add("SCHEDULED_DATE", 1))
    known, lasting = reported.isNotNull(), completed.isNull() | (completed > reported)
    is_late = known & c("SCHEDULED_DATE").isNotNull() & (completed.isNull() | (completed > late))
    entries = F.array(
        _changes(known, reported, reported=1),
        _changes(known & c("WO_TYPE").isin("Corrective", "Emergency"), reported, failures=1),
        _changes(known & lasting, reported, open=1), _changes(known & lasting, completed, open=-1),
        _changes(is_late, late, overdue=1), _changes(is_late, completed, overdue=-1),
        _changes(c("WO_TYPE") == "Preventive", completed, preventive=1))
    orders = (current_workorders.select(machine_key("MACHINE_ID").alias("machine"), F.explode(entries).alias("e")).where("e is not null").select("machine", "e.*"))
    return health.unionByName(orders, allowMissingColumns=True).where("DATE is not null").groupBy("machine", "DATE").agg(
        *[F.sum(n).alias(n) for n in (*MEASURES, "reported", "open", "overdue", "preventive")])


def risk_features(machine_health: DataFrame, current_workorders: DataFrame, days: DataFrame) -> DataFrame:
    """`days` (machine, DATE and any other columns) with what was known of each machine at the end of the day before."""
    return features_from(machine_calendar(machine_health, current_workorders), days)


def features_from(calendar: DataFrame, days: DataFrame) -> DataFrame:
    """The same from a machine calendar.

    Windows over the calendar give the last 7 and 30 days and the orders that were open or overdue, so no task holds a machine's
    raw entries and nothing later than a day counts for it.
    """
    c = F.col
    named = lambda rows: rows.where("machine is not null and DATE is not null")
    calendar = named(calendar)
    asked = named(days).select("machine", "DATE", F.struct(*days.columns).alias("asked"))
    by_day = Window.partitionBy("machine").orderBy(F.unix_date("DATE"))
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    recent = {(n, d): F.coalesce(F.sum(n).over(by_day.rangeBetween(-d, -1)), F.lit(0)) for n in MEASURES for d in RECENT_DAYS}
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    last = F.max(F.when(c("preventive") > 0, c("DATE"))).over(before)
    features = {f"fault_share_{d}": share(recent["faults", d], recent["entries", d]) for d in RECENT_DAYS}
    features |= {f"downtime_share_{d}": share(recent["down", d], recent["up", d] + recent["down", d]) for d in RECENT_DAYS}
    features |= {f"failure_orders_{d}": recent["failures", d].cast("double") for d in RECENT_DAYS}
    features |= {f"{n}_orders": F.coalesce(F.sum(n).over(before), F.lit(0)).cast("double") for n in ("open", "overdue")}
    features["preventive_gap"] = F.coalesce(F.least(F.datediff("DATE", last), F.lit(PREVENTIVE_HORIZON_DAYS)), F.lit(PREVENTIVE_HORIZON_DAYS)).cast("double")
    return calendar.unionByName(asked, allowMissingColumns=True).withColumns(features).where("asked is not null").select("asked.*", *FEATURES)


def fit_risk(examples: DataFrame) -> PipelineModel | None:
    """Logistic regression of went_down on the features; None without examples."""
    known = examples.where("went_down is not null")
    if known.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(labelCol="went_down", regParam=0.001)]).fit(known)


def with_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with `risk`, the estimated chance of a breakdown within the next days.

    The fitted weights are applied as columns. A fitted model also holds its session, and that cannot be sent to tasks once a
    write has been observed in it.
    """
    fitted = model.stages[-1]
    margin = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, fitted.coefficients.toArray().tolist()):
        margin = margin + F.lit(weight) * F.col(name)
    return rows.withColumn("risk", 1 / (1 + F.exp(-margin)))


def reviews(machine_outcomes: DataFrame) -> DataFrame:
    """Past reviews of machines as days to learn from."""
    return machine_outcomes.select(machine_key(reader_null("machine_id")).alias("machine"), F.col("review_date").alias("DATE"), "went_down")


def machine_failure_risk(machine_health: DataFrame, current_workorders: DataFrame, machine_outcomes: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Chance in percent that each machine breaks down in the coming days, what it rests on, and a rank (1 = most at risk).

    The model learns from reviews whose outcome was known on the reference day. Machines are scored for the day after the last
    health entry up to then, including those that only work orders name. Without any known outcome there is no score.
    """
    today = as_of_column(as_of)
    # Everything below reads this small table, so the logs are cleaned once.
    calendar = machine_calendar(machine_health, current_workorders).checkpoint()
    known = calendar.where(F.col("DATE") <= today)
    day = known.where("entries > 0").agg(F.coalesce(F.date_add(F.max("DATE"), 1), today)).first()[0]
    past = reviews(machine_outcomes).where(F.date_add("DATE", OUTCOME_DAYS) <= today)
    model = fit_risk(features_from(calendar, past))
    machines = known.where("machine is not null and (entries > 0 or reported > 0)").select("machine").distinct()
    rows = features_from(calendar, machines.withColumn("DATE", F.lit(day)))
    scored = with_risk(model, rows) if model else rows.withColumn("risk", F.lit(None).cast("double"))
    scored = scored.select(
        F.col("machine").alias("MACHINE_ID"), F.col("DATE").alias("SCORED_FOR"), round2(F.col("risk") * 100).alias("RISK_PCT"),
        round2(F.col("fault_share_30") * 100).alias("FAULT_ENTRY_PCT"), round2(F.col("downtime_share_30") * 100).alias("DOWNTIME_PCT"),
        F.col("failure_orders_30").cast("long").alias("FAILURE_ORDERS"), F.col("open_orders").cast("long").alias("OPEN_ORDERS"),
        F.col("overdue_orders").cast("long").alias("OVERDUE_ORDERS"),
        F.when(F.col("preventive_gap") < PREVENTIVE_HORIZON_DAYS, F.col("preventive_gap").cast("int")).alias("DAYS_SINCE_PREVENTIVE"))
    # Percentages with two places have 10,001 values at most, and only these are ranked.
    ranks = scored.select("RISK_PCT").distinct().select("RISK_PCT", F.dense_rank().over(Window.orderBy(F.desc("RISK_PCT"))).cast("int").alias("RISK_RANK"))
    return scored.join(F.broadcast(ranks), "RISK_PCT", "left").select(*scored.columns, "RISK_RANK")
