"""Jobs on the published tables: SQL scripts, dashboards, extracts, work-order history and reports from a store."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from millwright.plans import cleaners, dashboards, history, jobs, maintenance, refresh, reports, selections, sql_scripts, star
from millwright.plans.floor import STORED_TABLES, FloorData
from millwright.schemas import MACHINE_HEALTH, MAINTENANCE_WORKORDERS, TABLES
from millwright.sources.store import TableStore
from tests.compare import as_multiset, assert_same, duck

AS_OF = "2025-07-01"


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("published")))
    refresh.replace_stored_tables(store, FloorData(spark, odd_dir, AS_OF))
    return store


def test_statements_are_split_outside_quotes_and_comments():
    script = """
    -- first; not a statement
    SELECT 'a;b -- c' AS `odd;name`, "x;\\"y" ; ;;
    select 'it\\'s; fine', 'two''parts;' -- the end; of it
    ; -- nothing more
    """
    assert sql_scripts.split_statements(script) == ["SELECT 'a;b -- c' AS `odd;name`, \"x;\\\"y\"", "select 'it\\'s; fine', 'two''parts;'"]


def test_the_default_script_gives_the_verification_reports(spark, odd_dir, published):
    assert [r[0] for r in jobs.run_sql_script(spark, odd_dir, as_of=AS_OF, store=published).collect()] == [1, 2, 3, 4, 5]
    mh, po, mw, qd = (published.read(spec.name) for spec in TABLES)
    expected = [reports.table_row_counts(mh, po, mw, qd), reports.uptime_by_machine(mh), reports.efficiency_by_line(po),
                reports.workorders_by_status(mw), reports.top_defects(qd)]
    for number, report in enumerate(expected, start=1):
        result = sql_scripts.script_result(published, number)
        assert result.columns == report.columns
        assert as_multiset(result.collect()) == as_multiset(report.collect())


def test_scripts_keep_whole_results_of_any_shape(spark, odd_dir, published):
    script = "SELECT NULL AS n, Machine_ID, machine_id FROM Machine_Health; VALUES (1), (1); SELECT * FROM quality_defects WHERE false"
    rows = jobs.run_sql_script(spark, odd_dir, script, store=published).collect()
    count = published.read("machine_health").count()
    assert [(r.COLUMN_NAMES[:3], r.ROW_COUNT) for r in rows][:2] == [(["N", "MACHINE_ID", "MACHINE_ID"], count), (["COL1"], 2)]
    assert rows[2].ROW_COUNT == 0 and sql_scripts.script_result(published, 3).columns == published.read("quality_defects").columns
    assert jobs.run_sql_script(spark, odd_dir, " -- nothing\n;", store=published).collect() == []


@pytest.mark.parametrize("statement", ["SELECT nothing FROM machine_health", "SELECT raise_error('stop')", "DROP VIEW machine_health", "SELECT * FROM elsewhere"])
def test_a_failing_statement_is_named_and_earlier_results_stay(spark, odd_dir, published, statement):
    jobs.run_sql_script(spark, odd_dir, "SELECT 7 AS kept", store=published)
    with pytest.raises(sql_scripts.ScriptError, match="statement 2 failed"):
        jobs.run_sql_script(spark, odd_dir, f"SELECT 8 AS kept; {statement}", store=published)
    assert sql_scripts.script_result(published, 1).first()[0] == 7
    assert not spark.catalog.tableExists("machine_health")


def test_dashboards_come_from_one_publication(spark, odd_dir, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    first = as_multiset(jobs.dashboard_refresh(spark, odd_dir, AS_OF, store).collect())
    assert len(first) == 15
    rows = dashboards.read_feed(store, "defects_by_machine").count()
    # A run that stops before its end changes no feed, although the tables are new.
    empty = {spec.name: store.write(spark.createDataFrame([], spec.schema), spec.name, publish=False) for spec in TABLES}
    store.publish_together(STORED_TABLES, empty)
    with monkeypatch.context() as m:
        m.setattr(store, "publish_together", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.dashboard_refresh(spark, odd_dir, AS_OF, store)
    assert as_multiset(dashboards.read_feed(store, "cards").collect()) == first
    assert dashboards.read_feed(store, "defects_by_machine").count() == rows
    cards = {(r.DASHBOARD, r.CARD): r.VALUE for r in jobs.dashboard_refresh(spark, odd_dir, AS_OF, store).collect()}
    assert len(cards) == 15 and cards["maintenance", "TOTAL_ORDERS"] == 0 and cards["health", "AVG_UPTIME_HOURS"] is None
    assert dashboards.read_feed(store, "defects_by_machine").isEmpty()


def test_an_extract_folder_reads_back_with_its_own_columns(spark, odd_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for _ in range(2):
        extract = jobs.export_machine_health_csv(spark, odd_dir, store=store)
    plain = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch_dir}/extracts/machine_health")
    assert plain.columns == [c.name for c in MACHINE_HEALTH.input_columns]
    assert plain.count() == extract.count()


STORE_REPORTS = [jobs.workorder_cards, jobs.workorders_sliced, jobs.workorder_detail, jobs.productive_share, jobs.production_sliced,
                 jobs.machine_scorecard, jobs.slicer_options, jobs.conflicting_record_ids]


@pytest.mark.parametrize("job", STORE_REPORTS, ids=lambda job: job.__name__)
def test_reports_agree_with_and_without_stored_tables(spark, odd_dir, published, job):
    # The tables were stored with another day of reference, which must not matter.
    day = {"as_of": "2025-10-01"} if "as_of" in job.__code__.co_varnames else {}
    assert as_multiset(job(spark, odd_dir, store=published, **day).collect()) == as_multiset(job(spark, odd_dir, **day).collect())


@pytest.fixture(scope="module")
def versions(spark, odd_dir):
    return maintenance.cleaned_versions(FloorData(spark, odd_dir).standardized(MAINTENANCE_WORKORDERS)).cache()


def test_history_equals_reference_sql_and_any_order_of_batches(spark, odd_dir, versions, scratch_dir):
    assert_same(jobs.workorder_history(spark, odd_dir, TableStore(spark, f"{scratch_dir}/once")), duck(odd_dir), history.WORKORDER_HISTORY_SQL)
    whole = as_multiset(history.read_history(TableStore(spark, f"{scratch_dir}/once")).collect())
    store, batches = TableStore(spark, f"{scratch_dir}/batches"), [0, 1, 2]
    random.Random(2).shuffle(batches)
    for part in [*batches, 1]:
        history.merge_history(store, versions.where(F.pmod(F.xxhash64("WO_ID", "LOADED_AT", "STATUS"), F.lit(3)) == part))
    assert as_multiset(history.read_history(store).collect()) == whole


def test_a_late_row_splits_and_joins_periods(spark, scratch_dir):
    # Invented states of one order.
    store = TableStore(spark, scratch_dir)

    def land(*states):
        rows = spark.createDataFrame(states, "day int, STATUS string").select(
            F.lit("W1").alias("WO_ID"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in MAINTENANCE_WORKORDERS.schema if f.name not in ("WO_ID", "STATUS")],
            "STATUS", F.expr("timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, day)").alias("LOADED_AT"))
        return [(r.VERSION, r.STATUS, r.VALID_FROM.day, r.VALID_TO and r.VALID_TO.day) for r in history.merge_history(store, rows).orderBy("VERSION").collect()]

    assert land((1, "Open"), (5, "Open")) == [(1, "Open", 2, None)]
    assert land((3, "In Progress")) == [(1, "Open", 2, 4), (2, "In Progress", 4, 6), (3, "Open", 6, None)]
    assert land((3, "Completed"), (0, "Open")) == [(1, "Open", 1, 4), (2, "Completed", 4, 6), (3, "Open", 6, None)]


def test_ticking_every_value_gives_the_unsliced_cards(spark, odd_dir, published):
    tables = refresh.published_tables(spark, odd_dir, published, AS_OF)
    boards = {"health": "machine_health", "production": "production_output", "maintenance": "maintenance_workorders", "quality": "quality_defects"}
    every = [selections.Selection(b, [r[0] for r in tables[t].select(selections.SLICERS[b]).distinct().collect()] * 2) for b, t in boards.items()]
    none = selections.Selection("health", ["no such shift"])
    got = jobs.dashboard_selections(spark, odd_dir, [*every, none], AS_OF, published).collect()
    names = list(boards)
    whole = {(r.DASHBOARD, r.CARD): r.VALUE for r in dashboards.cards(tables).collect()}
    assert {(names[r.SELECTION - 1], r.CARD): pytest.approx(r.VALUE) for r in got if r.SELECTION < 5} == whole
    assert {r.CARD: r.VALUE for r in got if r.SELECTION == 5} == {"MACHINES": 0, "AVG_UPTIME_HOURS": None, "TOTAL_DOWNTIME_HOURS": None}


def test_changes_turn_one_refresh_into_another(spark, odd_dir, scratch_dir):
    store, times = TableStore(spark, scratch_dir), (dt.datetime(2025, 4, 1), dt.datetime(2025, 6, 1))
    forth = as_multiset(jobs.refresh_changes(spark, odd_dir, *times, store=store).collect())
    spec = MAINTENANCE_WORKORDERS
    landed = FloorData(spark, odd_dir).landed(spec)
    first, second = (cleaners.stored(cleaners.standardized(landed.where(F.col("loaded_at") <= F.lit(t)), spec, t.date()), spec) for t in times)
    changed = store.read_version(f"refresh_changes/{spec.name}", store.published_together("refresh_changes")[f"refresh_changes/{spec.name}"])
    rows = lambda kind: changed.where(F.col("CHANGE") == kind).drop("CHANGE")
    assert not rows("delete").isEmpty()
    assert as_multiset(first.exceptAll(rows("delete")).union(rows("add")).collect()) == as_multiset(second.collect())
    back = jobs.refresh_changes(spark, odd_dir, *times[::-1], store=store).collect()
    assert as_multiset((r[0], r[1], r[3], r[2]) for r in back) == forth
    assert jobs.refresh_changes(spark, odd_dir, times[0], times[0], store=store).isEmpty()


def test_facts_keep_their_rows_when_joined_to_their_dimensions(spark, odd_dir, published):
    jobs.star_schema(spark, odd_dir, AS_OF, published)
    versions = published.published_together(star.STAR)
    read = lambda name: published.read_version(f"{star.STAR}/{name}", versions[f"{star.STAR}/{name}"])
    for spec in TABLES:
        facts = read(f"fact_{spec.name}")
        for d in star.dimension_columns(spec):
            facts = facts.join(read(f"dim_{d}").select(F.col("KEY").alias(f"{d.upper()}_KEY"), F.col("VALUE").alias(f"{d}_value")), f"{d.upper()}_KEY")
        assert as_multiset(facts.select(*spec.column_names).collect()) == as_multiset(published.read(spec.name).select(*spec.column_names).collect())
        assert facts.where(~F.col("date_value").eqNullSafe(F.col(spec.date_column))).isEmpty()


def test_costs_per_disposition_cover_every_defect(spark, odd_dir, published):
    rows = jobs.scrap_and_rework_cost(spark, odd_dir, store=published).collect()
    assert sum(r.DEFECTS for r in rows) == published.read("quality_defects").count() > 0
