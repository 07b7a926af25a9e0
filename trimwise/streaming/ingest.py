"""Incremental ingest of the timesheet and weather feeds with Structured Streaming.

Timesheets: a streaming aggregation keeps the rollup of every (line name, work order, labour date)
in Spark's checkpointed state store, with no watermark, so a row exported months after the work
still adds to its group. Each micro-batch emits only the groups it changed (update mode) and
upserts them into the rollup table. The table is split by labour year, and only the years a batch
touches are rewritten: each touched year gets a new complete version (its previous version minus
the changed keys, plus the changed rows), named by batch id, and readers take each year's newest
complete version, so a reader never sees a partial write. After a stop, Spark replays an
unfinished batch from the checkpoint with the same state and the same output; years already
written completely for that batch are skipped, so nothing is lost or counted twice.

Weather: cleaning is row by row, so the stream appends cleaned rows to a Parquet folder through
the file sink, whose commit log makes each batch's files visible exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trimwise.operators.timesheets import KEY_TEXT, timesheet_rollup
from trimwise.operators.weather import weather_ingest
from trimwise.sources import sinks
from trimwise.sources.tables import conform, ddl

ROLLUP_TABLE = "timesheet_rollup"


def _source(spark: SparkSession, path: str, name: str, files_per_batch: int | None) -> DataFrame:
    """Stream the Parquet files of folder ``path``; a single file is streamed from its folder."""
    reader = spark.readStream.schema(ddl(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = sinks._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return conform(reader.parquet(path), name)


def _year_of(labdate):
    """The year that leads a date text; all other texts share one part, whatever characters they hold."""
    year = F.regexp_extract(labdate, r"^[0-9]{4}", 0)
    return F.when(year != "", year).otherwise("other")


def upsert_rollup(table_root: str):
    """foreachBatch function that upserts a batch of changed groups into the rollup, rewriting
    only the labour years the batch touches."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{batch_id:012d}"
        changed = batch.withColumn("__part", _year_of(F.col("labdate"))).cache()
        # the touched years: at most one per calendar year in the data
        parts = sorted(r[0] for r in changed.select("__part").distinct().collect())
        for part in parts:
            name = f"{ROLLUP_TABLE}/part={part}"
            rows = changed.filter(F.col("__part") == part).drop("__part")
            current = sinks.latest_path(spark, table_root, name)
            if current is None:
                new = rows
            else:
                old = spark.read.parquet(current)
                new = old.join(rows.select(*KEY_TEXT), KEY_TEXT, "left_anti").unionByName(rows)
            sinks.publish(new, table_root, name, version)
        changed.unpersist()

    return upsert


def run_timesheet_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         files_per_batch: int | None = None, until_caught_up: bool = True):
    """Start (or resume) the timesheet rollup stream; with ``until_caught_up`` process everything
    available and stop. Returns the streaming query."""
    rollup = timesheet_rollup(_source(spark, source, "timesheets", files_per_batch))
    w = (rollup.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert_rollup(table_root)))
    w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
    q = w.start()
    if until_caught_up:
        q.awaitTermination()
    return q


def read_rollup(spark: SparkSession, table_root: str) -> DataFrame:
    """The current rollup: each labour year's newest complete version."""
    base = f"{table_root.rstrip('/')}/{ROLLUP_TABLE}"
    paths = []
    for d in sinks._list_dirs(spark, base):
        if d.startswith("part="):
            p = sinks.latest_path(spark, base, d)
            if p:
                paths.append(p)
    if not paths:
        raise FileNotFoundError(f"no rollup under {table_root}")
    return spark.read.parquet(*paths)


def run_weather_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None, until_caught_up: bool = True):
    """Start (or resume) the weather cleaning stream into the Parquet folder ``output``."""
    cleaned = weather_ingest(_source(spark, source, "weather_obs", files_per_batch))
    w = cleaned.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
    q = w.start(output)
    if until_caught_up:
        q.awaitTermination()
    return q
