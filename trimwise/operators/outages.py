"""Outage orders: yearly counts, extended outages, outages since the last scheduled trim, and the
attribution of outages to trims that feeds the reliability models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.functions.keys import feeder_key
from trimwise.functions.numeric import EXACT
from trimwise.operators.asof import asof_lookup

DAYS_PER_MONTH = 30


def outages_by_year(outages: DataFrame) -> DataFrame:
    """Customer minutes and order counts per circuit and year (all kinds; repeats count)."""
    kept = outages.filter(F.col("supply_fdr_curr").isNotNull() & F.col("year").isNotNull())
    return kept.groupBy(feeder_key(F.col("supply_fdr_curr")).alias("circuit"), "year").agg(
        F.sum(F.coalesce(F.col("mins_serv_out"), F.lit(0.0)).cast(EXACT)).cast("double").alias("cmi"),
        F.count("oas_order_no").alias("outage_count"),
    )


def extended_outages(outages: DataFrame) -> DataFrame:
    """Extended outages that put customers out, with circuit key and outage date; repeats stay."""
    d = F.try_to_date(F.substring("started", 1, 9), "ddMMMyyyy")
    kept = outages.filter((F.col("kind") == "EXTENDED") & (F.col("customers_out") > 0))
    out = kept.select(feeder_key(F.col("supply_fdr_curr")).alias("circuit"), d.alias("outage_date"), "oas_order_no")
    return out.filter(F.col("outage_date").isNotNull() & F.col("circuit").isNotNull())


def outage_features(history: DataFrame, backcast: DataFrame, by_year: DataFrame, floor_year: int = 2007) -> DataFrame:
    """Outages and customer minutes on each cycle's circuit from its last scheduled trim year
    (strictly before the cycle) up to, not including, the cycle year.

    Null when there is no such trim or it is at or before ``floor_year``; 0 when the range is valid
    but empty. The range is expanded to its years and equi-joined to the yearly counts.
    """
    cycles = history.select("circuit", "year")
    sched = backcast.select("circuit", "sched_year").distinct()
    with_last = asof_lookup(cycles, sched, ["circuit"], "year", "sched_year", ["sched_year"], strict=True) \
        .withColumnRenamed("sched_year", "last_sched")
    valid = F.col("last_sched").isNotNull() & (F.col("last_sched") > floor_year)
    spans = with_last.filter(valid).select(
        "circuit", F.col("year").alias("cycle_year"),
        F.explode(F.sequence(F.col("last_sched"), F.col("year") - 1)).alias("year"),
    )
    sums = spans.join(by_year, ["circuit", "year"], "left").groupBy("circuit", "cycle_year").agg(
        F.sum(F.coalesce(F.col("outage_count"), F.lit(0))).cast("double").alias("otgs"),
        F.sum(F.coalesce(F.col("cmi"), F.lit(0.0)).cast(EXACT)).cast("double").alias("cmi"),
    ).withColumnRenamed("cycle_year", "year")
    j = with_last.join(sums, ["circuit", "year"], "left")
    return j.select(
        "circuit", "year", "last_sched",
        F.when(valid, F.coalesce("otgs", F.lit(0.0))).alias("otgs_snce_lst_trim"),
        F.when(valid, F.coalesce("cmi", F.lit(0.0))).alias("cmi_snce_lst_trim"),
    )


def attribute_outages(extended: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each distinct (circuit, outage date) with the latest trim date strictly before it."""
    days = extended.select("circuit", "outage_date").distinct()
    j = asof_lookup(days, calendar, ["circuit"], "outage_date", "trim_date", ["trim_date"], strict=True)
    j = j.filter(F.col("trim_date").isNotNull())
    return j.select("circuit", "outage_date", "trim_date",
                    F.datediff("outage_date", "trim_date").alias("days_since_trim"))


def cumulative_outage_curves(attributed: DataFrame, calendar: DataFrame, lengths: DataFrame,
                             first_outage_year: int = 2014, as_of_year: int = 2017) -> DataFrame:
    """For each trim with outages, the running count of distinct outage months for months
    1 .. 12 x cycle length - 1 (month 0 counts).

    The curve is a running sum over a month spine of first-seen outage months, so no list of
    months is gathered per trim.
    """
    a = attributed.filter(F.year("outage_date") >= first_outage_year)
    trimmed_now = calendar.filter(F.year("trim_date") == as_of_year).select("circuit").distinct()
    recent = a.filter(F.year("outage_date") == as_of_year).join(trimmed_now, "circuit", "left_semi")
    a = a.join(recent.select("circuit", "outage_date"), ["circuit", "outage_date"], "left_anti")
    months = a.select(
        "circuit", "trim_date", F.bround(F.col("days_since_trim") / DAYS_PER_MONTH, 0).cast("int").alias("m")
    ).distinct()
    per_trim = months.groupBy("circuit", "trim_date").agg(F.count(F.lit(1)).alias("n_months"))
    spine = per_trim.join(lengths.filter(F.col("cycle_length").isNotNull()), "circuit").select(
        "circuit", "trim_date",
        F.explode(F.sequence(F.lit(1), 12 * F.col("cycle_length") - 1)).alias("month"),
    ).filter(F.col("month") >= 1)
    # count of distinct outage months <= month: months beyond the spine never count
    first_at = months.select("circuit", "trim_date", F.greatest(F.col("m"), F.lit(1)).alias("month"), F.lit(1).alias("k"))
    added = first_at.groupBy("circuit", "trim_date", "month").agg(F.sum("k").alias("k"))
    from pyspark.sql import Window

    w = Window.partitionBy("circuit", "trim_date").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    curve = spine.join(added, ["circuit", "trim_date", "month"], "left").select(
        "circuit", "trim_date", "month",
        F.sum(F.coalesce("k", F.lit(0))).over(w).cast("int").alias("cum_outages"),
    )
    return curve
