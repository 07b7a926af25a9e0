"""Readers bind columns by header name across file layouts; sinks round-trip."""

from __future__ import annotations

import os
import tempfile

from trimwise.sources import sinks
from trimwise.sources.tables import column_name, read_cost_exports, read_weather_files


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_column_names():
    assert column_name("Max Gust SpeedMPH") == "max_gust_speed_mph"
    assert column_name(" Events") == "events"
    assert column_name("CloudCover") == "cloud_cover"
    assert column_name("PrecipitationIn") == "precipitation_in"
    assert column_name("Max Sea Level PressureIn") == "max_sea_level_pressure_in"


def test_cost_exports_with_different_column_orders(spark):
    d = tempfile.mkdtemp(prefix="exports-")
    # made-up export rows for the test; the second file lists its columns in another order
    _write(f"{d}/VM_COST_201401.csv", "ACTIVITY,LINENAME,TTO,LABDATE,TOTALCOST,TRIMHOURS\nSOTT,123-456,T1,20140102,100.5,3\n")
    _write(f"{d}/VM_COST_201402.csv", "TRIMHOURS,TOTALCOST,LABDATE,TTO,LINENAME,ACTIVITY\n4,200,20140203,T2,123-456,SOTT\n")
    _write(f"{d}/notes.csv", "x\n1\n")
    df = read_cost_exports(spark, d)
    got = sorted((r.source_file, r.linename, r.labdate, r.totalcost, r.trimhours) for r in df.collect())
    assert got == [("VM_COST_201401.csv", "123-456", "20140102", 100.5, 3.0), ("VM_COST_201402.csv", "123-456", "20140203", 200.0, 4.0)]
    assert df.filter("loaded_at IS NULL").count() == 0


def test_weather_files_with_different_date_headers(spark):
    d = tempfile.mkdtemp(prefix="wx-")
    # made-up observations; one station reports in central time, one in eastern time
    _write(f"{d}/station=ABC/2015.csv", "CST,Max TemperatureF,PrecipitationIn, Events\n2015-1-5,40,T,Rain\n")
    _write(f"{d}/station=XYZ/2015.csv", "EDT,Max TemperatureF,PrecipitationIn, Events, Max Gust SpeedMPH\n2015-7-4,91,0.4,,33\n")
    df = read_weather_files(spark, d)
    got = sorted((r.weather_stn, r.cst, r.edt, r.max_temperature_f, r.precipitation_in, r.max_gust_speed_mph) for r in df.collect())
    assert got == [("ABC", "2015-1-5", None, 40.0, "T", None), ("XYZ", None, "2015-7-4", 91.0, "0.4", 33.0)]


def test_publish_is_versioned_and_skips_complete_versions(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    p1 = sinks.publish(df, root, "t", "v1")
    p2 = sinks.publish(df.limit(1), root, "t", "v1")
    assert p1 == p2
    assert sinks.read_latest(spark, root, "t").count() == 2
    sinks.publish(df.limit(1), root, "t", "v2")
    assert sinks.read_latest(spark, root, "t").count() == 1
    assert sinks.publish(df, root, "t", "v1") == p1  # an earlier version becomes current again
    assert sinks.read_latest(spark, root, "t").count() == 2
    sinks.publish(df.limit(1), root, "t", "v2")
    assert sinks.read_latest(spark, root, "t").count() == 1
    j = sinks.write_json_lines(df, root, "j", "v1")
    assert sorted(r.k for r in spark.read.json(j).collect()) == [1, 2]
    c = sinks.publish(df, root, "c", "v1", fmt="csv")
    assert spark.read.option("header", True).csv(c).count() == 2
