"""Streaming ingest resumes after a stop without losing or double-counting rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from trimwise.operators.timesheets import timesheet_rollup
from trimwise.operators.weather import weather_ingest
from trimwise.sources.tables import read_parquet
from trimwise.streaming import ingest


def _split_exports(spark, folder, out, name, key):
    """Write the table as one Parquet folder per export file name, like monthly exports landing."""
    df = read_parquet(spark, f"{folder}/{name}.parquet", name)
    df.withColumn("__export", F.col(key)).repartition("__export").write.partitionBy("__export").parquet(out)
    return df


def test_timesheet_stream_resumes_and_equals_batch_rollup(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="ts-stream-")
    landing, root, ckpt = f"{work}/landing", f"{work}/tables", f"{work}/ckpt"
    df = _split_exports(spark, folder, f"{work}/staged", "timesheets", "source_file")
    # first run sees only the first half of the exports, then stops
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    local = fs.Path(work).getFileSystem(conf)
    local.mkdirs(fs.Path(landing))
    parts = sorted(st.getPath().getName() for st in local.listStatus(fs.Path(f"{work}/staged")) if st.isDirectory())
    n = len(parts)
    half = max(1, n // 2)

    def land(names):
        for p in names:
            for st in local.listStatus(fs.Path(f"{work}/staged/{p}")):
                if st.getPath().getName().endswith(".parquet"):
                    local.rename(st.getPath(), fs.Path(f"{landing}/{parts.index(p):05d}_{st.getPath().getName()}"))

    land(parts[:half])
    # several micro-batches in the first run, fewer in the second
    per_batch = max(1, half // 4)
    ingest.run_timesheet_stream(spark, landing, root, ckpt, files_per_batch=per_batch)
    first = ingest.read_rollup(spark, root).count()
    land(parts[half:])
    # rerun with the same checkpoint: only the new exports are read
    ingest.run_timesheet_stream(spark, landing, root, ckpt, files_per_batch=2 * per_batch)
    # and once more with nothing new: nothing changes
    ingest.run_timesheet_stream(spark, landing, root, ckpt)
    got = ingest.read_rollup(spark, root)
    expected = timesheet_rollup(df)
    assert first <= expected.count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.select(*got.columns).collect()])


def test_weather_stream_equals_batch_cleaning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="wx-stream-")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    ingest.run_weather_stream(spark, f"{folder}/weather_obs.parquet", out, ckpt)
    ingest.run_weather_stream(spark, f"{folder}/weather_obs.parquet", out, ckpt)
    got = spark.read.parquet(out)
    expected = weather_ingest(read_parquet(spark, f"{folder}/weather_obs.parquet", "weather_obs"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.select(*got.columns).collect()])


def test_timesheet_stream_keeps_rows_with_odd_dates(spark):
    """Texts made up for the test: slashes, blanks and free text where a date belongs."""
    work = tempfile.mkdtemp(prefix="odd-dates-")
    dates = ["20160105", "1/5/2016", "", None, "no date", "2016/01/05", "a=b", "20160105"]
    rows = spark.createDataFrame([("sott", "001-001", "w", d, 1.5) for d in dates], "activity string, linename string, tto string, labdate string, trimhours double")
    rows.coalesce(1).write.parquet(f"{work}/landing")
    ingest.run_timesheet_stream(spark, f"{work}/landing", f"{work}/tables", f"{work}/state")
    got = ingest.read_rollup(spark, f"{work}/tables")
    assert {(r.labdate, r.trimhours) for r in got.collect()} == {(d or ("0" if d is None else ""), 1.5 * dates.count(d)) for d in dates}
