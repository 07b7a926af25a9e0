"""Trim schedule: planned cycle years, the back-cast schedule, cycle lengths and the trim calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trimwise.functions.keys import schedule_key
from trimwise.functions.numeric import snap_cycle_length

CYCLE_WORK = "Cycle Maintenance"


def cycle_schedule(schedule: DataFrame) -> DataFrame:
    """Planned cycle-maintenance years per circuit from the regional plans; repeats stay."""
    yr = F.substring("duedate", 1, 4)
    out = schedule.filter(F.col("worktype") == CYCLE_WORK).select(
        schedule_key(F.col("linename")).alias("circuit"),
        F.when(yr.rlike("^[0-9]{4}$"), yr.cast("int")).alias("sched_year"),
        "region",
    )
    return out.filter(F.col("circuit").isNotNull() & F.col("sched_year").isNotNull())


def modal_gap(df: DataFrame, year_col: str, distinct: bool) -> DataFrame:
    """Per circuit: the most common gap between consecutive years (smallest on a tie) and the row count."""
    src = df.select("circuit", F.col(year_col).alias("y"))
    if distinct:
        src = src.distinct()
    w = Window.partitionBy("circuit").orderBy("y")
    gaps = src.withColumn("gap", F.col("y") - F.lag("y").over(w))
    return gaps.groupBy("circuit").agg(
        F.count(F.lit(1)).alias("n"), F.min("y").alias("first_year"), F.mode("gap", True).alias("gap")
    )


def backcast_schedule(sched: DataFrame) -> DataFrame:
    """Every schedule row plus two earlier cycle years per circuit, stepped back by its modal gap."""
    g = modal_gap(sched, "sched_year", distinct=True).filter("n >= 2 AND gap IS NOT NULL")
    added = g.select(
        "circuit",
        F.explode(F.array(F.col("first_year") - F.col("gap"), F.col("first_year") - 2 * F.col("gap"))).alias("sched_year"),
        F.lit(True).alias("backcast"),
    )
    return sched.select("circuit", "sched_year", F.lit(False).alias("backcast")).unionByName(added)


def cycle_length(backcast: DataFrame, history: DataFrame) -> DataFrame:
    """Each cycled circuit's cycle length: the snapped schedule gap, else the unsnapped gap of its cycles."""
    by_sched = modal_gap(backcast, "sched_year", distinct=False).filter("n >= 2").select(
        "circuit", snap_cycle_length(F.col("gap")).alias("sched_len")
    )
    by_cycles = modal_gap(history, "year", distinct=False).filter("n >= 2").select(
        "circuit", F.col("gap").alias("cycle_len")
    )
    circuits = history.select("circuit").distinct()
    j = circuits.join(by_sched, "circuit", "left").join(by_cycles, "circuit", "left")
    return j.select(
        "circuit",
        F.coalesce("sched_len", "cycle_len").cast("int").alias("cycle_length"),
        F.when(F.col("sched_len").isNotNull(), "schedule").when(F.col("cycle_len").isNotNull(), "cycles").alias("source"),
    )


def trim_calendar(history: DataFrame, lengths: DataFrame, steps: int = 4) -> DataFrame:
    """First cycle's trim month projected back and last cycle's forward by 0..steps-1 cycle lengths."""
    ends = history.groupBy("circuit").agg(
        F.min("year").alias("fy"), F.min_by("trim_month", "year").alias("fm"),
        F.max("year").alias("ly"), F.max_by("trim_month", "year").alias("lm"),
    )
    j = ends.join(lengths.filter(F.col("cycle_length").isNotNull()), "circuit")
    i = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("i")
    k = j.select("circuit", "fy", "fm", "ly", "lm", "cycle_length", i)
    back = k.filter(F.col("fm").isNotNull()).select(
        "circuit", F.make_date(F.col("fy") - F.col("i") * F.col("cycle_length"), F.col("fm"), F.lit(1)).alias("trim_date"))
    fwd = k.filter(F.col("lm").isNotNull()).select(
        "circuit", F.make_date(F.col("ly") + F.col("i") * F.col("cycle_length"), F.col("lm"), F.lit(1)).alias("trim_date"))
    return back.unionByName(fwd).distinct()
