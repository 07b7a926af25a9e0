"""Worked examples of the cycle, schedule, outage, weather, crew and ratio rules on small rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trimwise.functions.crews import lenient_class, slug, strict_class
from trimwise.functions.keys import feeder_key, timesheet_key
from trimwise.functions.numeric import ratio
from trimwise.operators import crews, cycles, outages, schedule, weather
from trimwise.operators.scoring import percentile_scores

D = dt.date


def _hist(spark, rows):
    return spark.createDataFrame(rows, "circuit string, year int, work_date date, total_cost double, no_of_trims double")


def test_carryover_examples(spark):
    rows = [("A", 2015, D(2015, 12, 20), 1.0, 1.0), ("A", 2016, D(2016, 1, 2), 1.0, 1.0),
            ("B", 2015, D(2015, 12, 20), 1.0, 1.0), ("B", 2016, D(2016, 1, 3), 1.0, 1.0),
            ("C", 2014, D(2014, 12, 30), 1.0, 1.0), ("C", 2015, D(2015, 1, 2), 1.0, 1.0),
            ("C", 2015, D(2015, 12, 30), 1.0, 1.0), ("C", 2016, D(2016, 1, 4), 1.0, 1.0)]
    got = {tuple(r) for r in cycles.carryover_merge(_hist(spark, rows)).collect()}
    assert got == {("A", 2015, 2016, D(2016, 1, 2)), ("C", 2014, 2016, D(2016, 1, 4)), ("C", 2015, 2016, D(2016, 1, 4))}


def _profile(spark, costs):
    return spark.createDataFrame([("A", y, c, 1.0, 2) for y, c in costs],
                                 "circuit string, year int, total_cost double, no_of_trims double, work_dates long")


def test_cycle_pairs_and_anchors(spark):
    p = _profile(spark, [(2008, 10.0), (2009, 50.0), (2012, 20.0), (2013, 60.0)])
    pairs = {(r.year, r.partner_year, r.pair_cost) for r in cycles.cycle_pairs(p).collect()}
    assert pairs == {(2008, 2013, 70.0), (2009, 2013, 110.0)}
    assert sorted(r.year for r in cycles.anchor_cycles(p).collect()) == [2008, 2009, 2013]
    p2 = _profile(spark, [(2008, 50.0), (2009, 10.0), (2012, 20.0), (2013, 60.0)])
    assert sorted(r.year for r in cycles.anchor_cycles(p2).collect()) == [2008, 2013]
    p3 = _profile(spark, [(2010, 50.0), (2013, 10.0)])
    assert cycles.anchor_cycles(p3).count() == 0


def _sched(spark, years):
    return spark.createDataFrame([("A", y, "north") for y in years], "circuit string, sched_year int, region string")


def test_backcast_and_cycle_length(spark):
    cases = {(2010, 2015): ([2005, 2000], 6), (2010, 2010, 2010, 2016, 2016): ([2004, 1998], 4), (2005, 2014): ([1996, 1987], 9)}
    hist = spark.createDataFrame([("A", 2010)], "circuit string, year int")
    for years, (added, length) in cases.items():
        b = schedule.backcast_schedule(_sched(spark, years))
        assert sorted(r.sched_year for r in b.filter("backcast").collect()) == sorted(added)
        assert b.filter("NOT backcast").count() == len(years)
        lens = schedule.cycle_length(b.filter("NOT backcast"), hist).collect()
        assert lens[0].cycle_length == length and lens[0].source == "schedule"


def test_trim_calendar_example(spark):
    hist = spark.createDataFrame([("A", 2008, 3), ("A", 2012, 5), ("A", 2016, 7)], "circuit string, year int, trim_month int")
    lengths = spark.createDataFrame([("A", 4)], "circuit string, cycle_length int")
    got = sorted(r.trim_date for r in schedule.trim_calendar(hist, lengths).collect())
    assert got == [D(y, 3, 1) for y in (1996, 2000, 2004, 2008)] + [D(y, 7, 1) for y in (2016, 2020, 2024, 2028)]


def test_outage_features_example(spark):
    by_year = spark.createDataFrame([("A", 2011, 1.0, 1), ("A", 2012, 1.0, 2), ("A", 2015, 1.0, 3), ("A", 2016, 1.0, 4)],
                                    "circuit string, year int, cmi double, outage_count long")
    cases = [((2012, 2016), 5.0), ((2008, 2011), 0.0), ((2007, 2013), None)]
    for (last, year), expected in cases:
        hist = spark.createDataFrame([("A", year)], "circuit string, year int")
        back = spark.createDataFrame([("A", last, False)], "circuit string, sched_year int, backcast boolean")
        r = outages.outage_features(hist, back, by_year).collect()[0]
        assert r.last_sched == last and r.otgs_snce_lst_trim == expected


def test_attribute_outages_and_curves(spark):
    cal = spark.createDataFrame([("A", D(2011, 3, 1)), ("A", D(2015, 3, 1))], "circuit string, trim_date date")
    ext = spark.createDataFrame([("A", D(2015, 3, 1), "1"), ("A", D(2015, 3, 2), "2"), ("A", D(2010, 1, 1), "3")],
                                "circuit string, outage_date date, oas_order_no string")
    got = {(r.outage_date, r.trim_date, r.days_since_trim) for r in outages.attribute_outages(ext, cal).collect()}
    assert got == {(D(2015, 3, 1), D(2011, 3, 1), 1461), (D(2015, 3, 2), D(2015, 3, 1), 1)}
    trim = D(2014, 1, 1)
    att = spark.createDataFrame([("A", trim + dt.timedelta(days=d), trim, d) for d in (15, 45, 75, 105)],
                                "circuit string, outage_date date, trim_date date, days_since_trim int")
    lengths = spark.createDataFrame([("A", 4)], "circuit string, cycle_length int")
    curve = outages.cumulative_outage_curves(att, spark.createDataFrame([("A", trim)], "circuit string, trim_date date"), lengths)
    vals = [r.cum_outages for r in curve.orderBy("month").collect()]
    assert len(vals) == 47 and vals[:4] == [1, 2, 2, 3] and set(vals[3:]) == {3}


def test_weather_rules(spark):
    obs = spark.createDataFrame(
        [("S", D(2016, 1, i + 1), 2016, t, p) for i, (t, p) in enumerate([(90.0, 0.0), (20.0, 0.0), (50.0, 0.33), (89.0, 0.32), (None, 0.0)])],
        "weather_stn string, obs_date date, year int, temperature_f double, precipitation_in double")
    flags = [r.inclement for r in weather.inclement_days(obs).orderBy("obs_date").collect()]
    assert flags == [1, 1, 1, 0, 0]
    precip = [0.5] * 16 + [0.6] + [0.0] * 15 + [0.6] + [0.0] * 40
    start = D(2016, 1, 1)
    rows = [("S", start + dt.timedelta(days=i), 2016, 50.0, p) for i, p in enumerate(precip)]
    w = spark.createDataFrame(rows, "weather_stn string, obs_date date, year int, temperature_f double, precipitation_in double")
    for m in weather.MEASURES:
        if m not in w.columns:
            w = w.withColumn(m, F.lit(1.0))
    intervals = spark.createDataFrame([("S", 2016)], "station string, year int")
    r = weather.weather_spells(intervals, w).collect()[0]
    assert r.drought_recent == 2 and r.freeze_runs == 0


def test_spells_in_overlapping_intervals(spark):
    # a dry run over New Year counts in each interval by its days within that interval's years
    first = D(2014, 12, 20)
    dry = [first + dt.timedelta(days=i) for i in range(30)]  # 12 days of 2014 and 18 of 2015
    rows = [("s", d, d.year, *[50.0] * 8, 0.0) for d in dry] + [("s", D(2015, 2, 1), 2015, *[50.0] * 8, 2.0)]
    w = spark.createDataFrame(rows, f"weather_stn string, obs_date date, year int, {', '.join(f'{m} double' for m in weather.MEASURES)}")
    intervals = spark.createDataFrame([("s", y) for y in range(2012, 2021)], "station string, year int")
    spells = weather.weather_spells(intervals, w)
    got = {r.year: (r.drought_recent, r.drought_prior) for r in spells.collect()}
    assert got == {2012: (0, 0), 2013: (0, 0), 2014: (0, 0), 2015: (1, 0), 2016: (1, 0), 2017: (1, 1), 2018: (0, 1), 2019: (0, 1), 2020: (0, 0)}
    # runs are numbered over the observations themselves, not over a copy of them for every interval
    plan = spells._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[plan.index("Window"):]


def test_interval_statistics_are_dealt_by_rows(spark, monkeypatch):
    monkeypatch.setattr(weather, "TASK_ROWS", 10)
    rows = [("s", D(2015, 1, 1) + dt.timedelta(days=i), 2015, *[float(i)] * 9) for i in range(45)]
    w = spark.createDataFrame(rows, f"weather_stn string, obs_date date, year int, {', '.join(f'{m} double' for m in weather.MEASURES)}")
    stats = weather.weather_interval_stats(spark.createDataFrame([("s", 2016)], "station string, year int"), w)
    assert "RepartitionByExpression" in (plan := stats._jdf.queryExecution().analyzed().toString()) and "], 5" in plan
    assert stats.first().humidity_p50 == 22.0

def test_crews_per_week_example(spark):
    rows = [("A", 2016, 2016, "20160104", 2.0, "bucket")] * 5 + [("A", 2016, 2016, "20160105", 3.0, "climbing")] * 3
    df = spark.createDataFrame(rows, "circuit string, year int, date_year int, date string, unit double, crew_type string")
    r = crews.crews_per_week(df).collect()[0]
    assert (r.curr_avg_crew_week_bckt, r.curr_avg_crew_week_clmbng, r.curr_avg_crew_week_othr) == (1.0, 0.5, 0.0)


def test_key_and_label_rules(spark):
    df = spark.createDataFrame([("12-3", "1234", "Climbing T"), ("123456", "A12345", "070"), ("1234567890", "12-345", " bucket "),
                                ("ab", None, "Back Yard Lift")], "a string, b string, c string")
    got = df.select(timesheet_key(F.col("a")).alias("t"), feeder_key(F.col("b")).alias("f"), slug(F.col("c")).alias("s"),
                    lenient_class(F.col("c")).alias("l"), strict_class(F.col("c")).alias("x")).collect()
    assert [tuple(r) for r in got] == [
        ("12-003", "001-234", "climbing_t", "climbing", "climbing"),
        ("123-456", "A12-345", "070", "bucket", "bucket"),
        (None, "000-000", "_bucket_", "other", None),
        ("ab-", None, "back_yard_lift", "other", None),
    ]


def test_ratio_rule(spark):
    df = spark.createDataFrame([(6.0, 3.0), (0.0, 0.0), (None, 3.0), (5.0, None), (5.0, 0.0), (-5.0, 0.0)], "n double, d double")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [2.0, 0.0, 0.0, 0.0, float("inf"), float("-inf")]


def test_percentile_score_example(spark):
    key = ("A", 2017, "bucket")
    peers = spark.createDataFrame([(*key, v) for v in (1.0, 2.0, 2.0, 3.0)], "circuit string, year int, crew_class string, efficiency double")
    scored = spark.createDataFrame([(*key, e) for e in (0.0, 2.0, 2.5, 3.0, 9.0)], "circuit string, year int, crew_class string, efficiency double")
    rows = percentile_scores(scored, peers).orderBy("efficiency").collect()
    scores = []
    for r in rows:
        low, high = r.below or 0, r.at_or_below or 0
        scores.append((low + high + (1 if high > low else 0)) * 50 / r.pool_n)
    assert scores == [0.0, 62.5, 75.0, 100.0, 100.0]
