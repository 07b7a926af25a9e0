"""Reports on the whole program: worked examples on small rows, and laws over the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trimwise.operators import models, program
from trimwise.plans import queries
from trimwise.plans.pipeline import Pipeline
from trimwise.settings import QUICK, Settings

D = dt.date


def test_resent_lines(spark):
    a, b = ("a.csv", dt.datetime(2015, 1, 1)), ("b.csv", dt.datetime(2015, 2, 1))
    rows = [(*a, "x", 5.0), (*a, "x", 5.0), (*a, "y", None), (*b, "x", 5.0), (*b, "x", 5.0), (*b, "z", -1.0), (*b, "X", 5.0), (*b, "y", None)]
    t = spark.createDataFrame(rows, "source_file string, loaded_at timestamp, linename string, totalcost double")
    got = {r.source_file: tuple(r)[2:] for r in program.timesheet_resends(t).collect()}
    assert got == {"a.csv": (3, 1, 0, 5.0), "b.csv": (5, 1, 2, 10.0)}
    assert program.timesheet_resends(t.limit(0)).count() == 0


def test_plans_meet_cycles(spark):
    plans = spark.createDataFrame([("A", y, r) for y in (2010, 2015, 2020) for r in ("north", "south")] + [("B", 2012, "north")],
                                  "circuit string, sched_year int, region string")
    done = spark.createDataFrame([("A", y) for y in (2005, 2011, 2014, 2017)] + [("C", 2012)], "circuit string, year int")
    got = {tuple(r) for r in program.schedule_compliance(plans, done).collect()}
    assert got == {
        ("A", 2010, 2011, 1, "on time"), ("A", 2015, 2014, -1, "on time"), ("A", 2020, None, None, "open"),
        ("A", None, 2005, None, "unplanned"), ("A", None, 2017, None, "unplanned"), ("B", 2012, None, None, "missed"),
        ("C", None, 2012, None, "unplanned")}
    late = spark.createDataFrame([("B", 2014)], "circuit string, year int")
    assert [tuple(r) for r in program.schedule_compliance(plans.filter("circuit = 'B'"), late).collect()] == [("B", 2012, 2014, 2, "late")]


def test_every_plan_and_cycle_appears_once(spark, data_dir):
    p = Pipeline(spark, f"{data_dir}/sf0.01")
    got = program.schedule_compliance(p.cycle_schedule, p.cycle_history).cache()
    assert got.filter("sched_year IS NOT NULL").count() == p.cycle_schedule.select("circuit", "sched_year").distinct().count()
    assert got.filter("done_year IS NOT NULL").count() == p.cycle_history.count()
    assert got.count() == got.select("circuit", "sched_year", "done_year").distinct().count()


def test_outage_days_around_a_trim(spark):
    history = spark.createDataFrame([("A", 2015, 3), ("B", 2016, 1), ("C", 2015, None)], "circuit string, year int, trim_month int")
    days = [D(2014, 3, 1), D(2014, 3, 2), D(2015, 3, 1), D(2015, 3, 2), D(2015, 3, 2), D(2016, 3, 1)]
    extended = spark.createDataFrame([("A", d) for d in days], "circuit string, outage_date date")
    got = {tuple(r) for r in program.trim_outage_effect(history, extended).collect()}
    assert got == {("A", 2015, D(2015, 3, 1), 2, 2, True), ("B", 2016, D(2016, 1, 1), 0, 0, False)}
    assert not any(r.complete for r in program.trim_outage_effect(history, extended.limit(0)).collect())


def test_coverage_names_the_gap(spark):
    def named(*circuits):
        return spark.createDataFrame([(c,) for c in circuits], "circuit string")

    sources = {"in_work": named("001-001", "001-001", "002-001", "003-001", None), "in_register": named("001-001", "004-001")}
    history = named("001-001", "001-001", "003-001")
    ahead = spark.createDataFrame([("001-001", 2020), ("001-001", 2018)], "circuit string, next_year int")
    stations = spark.createDataFrame([("001",), ("001",)], "substation string")
    got = {tuple(r) for r in program.circuit_coverage(sources, history, ahead, stations).collect()}
    assert got == {
        ("001-001", True, True, True, 2, 2018, None), ("002-001", True, False, False, 0, None, "no cycle"),
        ("003-001", True, False, False, 1, None, "overdue"), ("004-001", False, True, False, 0, None, "no work")}


def test_budget_splits_cycle_and_spot_work(spark):
    work = spark.createDataFrame([("A", 2015, 10.0, 1.0), ("A", 2015, 5.0, None), ("A", 2016, 2.0, 1.0), ("B", 2015, 7.0, 3.0)],
                                 "circuit string, year int, total_cost double, total_hr double")
    selected = spark.createDataFrame([("A", 2015, True), ("A", 2016, False), ("B", 2015, True)], "circuit string, year int, is_cycle boolean")
    register = spark.createDataFrame([("A", "East", 5.0), ("A", "West", 4.0)], "circuit string, op_center string, customers double")
    ahead = spark.createDataFrame([("A", 2015, 2019), ("B", 2015, 2019)], "circuit string, year int, next_year int")
    forecast = spark.createDataFrame([("A", 2019, 1, 100.0, 9.0), ("A", 2015, 0, 15.0, 1.0)],
                                     "CIRCUIT_NM string, MTNS_YR int, PREDICTION_IND int, TOTAL_COST_AMT double, ALL_MAN_HRS double")
    got = {tuple(r) for r in program.program_budget(work, selected, register, ahead, forecast).collect()}
    assert got == {
        ("West", 2015, 1, 15.0, 0.0, 1.0, 0, 0.0, 0.0), ("West", 2016, 0, 0.0, 2.0, 1.0, 0, 0.0, 0.0),
        (None, 2015, 1, 7.0, 0.0, 3.0, 0, 0.0, 0.0), ("West", 2019, 0, 0.0, 0.0, 0.0, 1, 100.0, 9.0),
        (None, 2019, 0, 0.0, 0.0, 0.0, 1, 0.0, 0.0)}


def test_budget_accounts_for_all_work(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    spent = queries.program_budget(spark, folder).agg(F.sum("cycle_cost") + F.sum("spot_cost")).first()[0]
    assert spent == pytest.approx(queries.history_rows(spark, folder).agg(F.sum("total_cost")).first()[0])


@pytest.fixture(scope="module")
def past_cycles(spark):
    cols = models.FORECAST_FEATURES + list(models.TARGETS)
    rows = [(f"C{i}", 2010 + i % 7, *[float((i * (j + 3)) % 11) for j in range(len(cols))]) for i in range(42)]
    return spark.createDataFrame(rows, ["circuit", "year", *cols]).withColumn("year", F.col("year").cast("int")).cache()


SMALL = Settings(model=QUICK).model


def test_backtest_learns_nothing_from_the_held_out_year(past_cycles):
    train, test = past_cycles.filter("year < 2016"), past_cycles.filter("year = 2016")
    first = {r.target: r for r in models.forecast_backtest(train, test, SMALL, 42).collect()}
    assert set(first) == set(models.TARGETS) and all(r.n_train == 36 and r.n_test == 6 for r in first.values())
    t = "curr_total_cost"
    actual = [r[0] for r in test.select(t).collect()]
    assert first[t].actual_total == pytest.approx(sum(actual))
    changed = models.forecast_backtest(train, test.withColumn(t, F.lit(float("inf"))), SMALL, 42)
    row = changed.filter(F.col("target") == t).first()
    assert row.predicted_total == pytest.approx(first[t].predicted_total)
    assert row.actual_total == 0 and row.r2 is None


def test_backtest_without_rows(past_cycles):
    none = past_cycles.limit(0)
    untrained = models.forecast_backtest(none, past_cycles, SMALL, 42).collect()
    assert len(untrained) == 15 and all(r.n_test == 42 and r.predicted_total is None and r.r2 is None for r in untrained)
    untested = models.forecast_backtest(none, none, SMALL, 42).collect()
    assert all(r.actual_total == 0 and r.mean_abs_error is None for r in untested)
