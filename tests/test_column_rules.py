"""Small column rules: imputation, classes, crew hours, phases, brush, keys and pool sizes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from trimwise.functions.crews import strict_class
from trimwise.functions.keys import feeder_key, timesheet_key
from trimwise.functions.numeric import outage_class
from trimwise.operators import crews
from trimwise.operators.assets import line_phases, phase_orientation
from trimwise.operators.models import publish_work
from trimwise.operators.similarity import standardized


def test_median_imputation(spark):
    rows = [("A", 2000 + i, 1, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, float("inf"), None])]
    df = spark.createDataFrame(rows, "circuit string, year int, dup int, x double")
    vec = {r.year: r.v[0] for r in standardized(df, ["x"]).collect()}
    filled = [1.0, 2.0, 3.0, 4.0, 2.5, 2.5]
    mean = sum(filled) / 6
    sd = math.sqrt(sum((v - mean) ** 2 for v in filled) / 6)
    assert [round(vec[2000 + i], 12) for i in range(6)] == [round((v - mean) / sd, 12) for v in filled]


def test_outage_classes(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 2, 9, 10, 24, 25)], "c int")
    assert [r[0] for r in df.select(outage_class(F.col("c"))).collect()] == [1, 1, 2, 5, 6, 6, 7]


def test_crew_hours_split(spark):
    df = spark.createDataFrame([(0.5, 0.2, 0.1, 100.0)], "curr_bucket double, curr_climbing double, curr_other double, curr_total_hr double")
    for c in ["curr_trims_per_mi", "curr_rem_per_mi", "curr_brush_per_mi", "curr_trim_hr", "curr_rem_hr", "curr_brush_hr",
              "curr_avg_crew_week_bckt", "curr_avg_crew_week_clmbng", "curr_avg_crew_week_othr", "curr_total_cost"]:
        df = df.withColumn(c, F.lit(1.0))
    r = df.select(*publish_work(df, F.lit(1.0))).collect()[0]
    assert (r.BUCKET_CREW_HRS, r.MANUAL_CREW_HRS, r.OTHER_CREW_HRS) == (50.0, 40.0, 10.0)


def test_phases_orientation_and_keys(spark):
    df = spark.createDataFrame([("3PH,VERTICAL,ABC", "123-4", "1234567", "Mackenzie"),
                                ("2PH,DELTA,AB", "123456789", "1234", "Back Yard Lift"),
                                (None, "123456", "A12345", "070")], "p string, t string, f string, c string")
    got = [tuple(r) for r in df.select(line_phases(F.col("p")), phase_orientation(F.col("p")), timesheet_key(F.col("t")),
                                       feeder_key(F.col("f")), strict_class(F.col("c"))).collect()]
    assert got == [(3, "Vertical", "123-004", "000-000", "metro"), (2, "Other", None, "001-234", None),
                   (1, "Horizontal", "123-456", "A12-345", "bucket")]


def test_brush_correction(spark):
    from trimwise.operators.timesheets import scoring_lines

    rows = [("f.csv", dt.datetime(2016, 1, 1), "SOTT", "123-456", "T", "20160105", "1", "Bucket", "X",
             0.0, 0.0, b, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0) for b in (5.0, 21780.0)]
    from trimwise.sources.tables import ddl

    df = spark.createDataFrame(rows, ddl("timesheets"))
    cmap = spark.createDataFrame([], "circuit string, year int, target_year int")
    got = sorted((r.brush, r.brush_flag) for r in scoring_lines(df, cmap).collect())
    assert got == [(0.5, 1), (5.0, 0)]


def test_pool_size_rule():
    def size(reach):
        return 5 + 10 * math.ceil(max(reach - 5, 0) / 10)

    assert [size(r) for r in (1, 5, 6, 15, 16)] == [5, 5, 15, 15, 25]


def test_crew_carryover_keeps_dates(spark):
    rows = [("123-456", "20151220", 2015, 2.0, 10.0, "bucket", "a", "e", "w"),
            ("123-456", "20160102", 2016, 2.0, 10.0, "bucket", "a", "e", "w")]
    clean = spark.createDataFrame(rows, "circuit string, date string, year int, unit double, cost double, crew_type string, "
                                        "contractor string, equipment string, worktype string")
    moved = crews.crew_carryover_merge(clean).collect()
    assert [(r.year, r.target_year) for r in moved] == [(2015, 2016)]
    cycles = spark.createDataFrame([("123-456", 2016)], "circuit string, year int")
    rows2 = crews.crew_cycle_rows(clean, crews.crew_carryover_merge(clean), cycles)
    assert rows2.select("date").distinct().count() == 2
