"""Maintenance cycles: carry-over, circuit-year profiles, cycle selection and cycle history.

A circuit's work is grouped by year. Work that runs over New Year is credited to the later year
(carry-over). Among the circuit-years, planned maintenance cycles are told apart from spot work by
pairing costly years at least four years apart and by the trim schedule. Every window here is
partitioned by circuit over per-circuit-year aggregates, so a window partition holds one row per
year of a circuit however many work rows that circuit has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trimwise.functions.numeric import EXACT, exact_sum
from trimwise.operators.timesheets import CYCLE_MEASURES

def by_year():
    return Window.partitionBy("circuit").orderBy("year")


def carryover_map(bounds: DataFrame, gap_days: int = 14, redate: bool = True) -> DataFrame:
    """Circuit-years credited to a later year.

    ``bounds`` has one row per (circuit, year) with ``first`` and ``last`` dates. Year y moves to
    y+1 when the circuit has work in y+1 starting under ``gap_days`` after y's last date; chains
    move to their end. With ``redate`` the moved rows take the first date of the target year.
    """
    nxt_year = F.lead("year").over(by_year())
    nxt_first = F.lead("first").over(by_year())
    b = bounds.withColumn(
        "moves",
        F.coalesce((nxt_year == F.col("year") + 1) & (F.datediff(nxt_first, F.col("last")) < gap_days), F.lit(False)),
    )
    ahead = by_year().rowsBetween(0, Window.unboundedFollowing)
    b = b.withColumn("target_year", F.first(F.when(~F.col("moves"), F.col("year")), ignorenulls=True).over(ahead))
    cols = ["circuit", "year", "target_year"]
    if redate:
        b = b.withColumn("new_date", F.first(F.when(~F.col("moves"), F.col("first")), ignorenulls=True).over(ahead))
        cols.append("new_date")
    return b.filter("moves").select(*cols)


def year_bounds(rows: DataFrame, date_col: str = "work_date") -> DataFrame:
    return rows.groupBy("circuit", "year").agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))


def carryover_merge(history: DataFrame, gap_days: int = 14) -> DataFrame:
    return carryover_map(year_bounds(history), gap_days, redate=True)


def apply_carryover(history: DataFrame, cmap: DataFrame) -> DataFrame:
    """Work rows with moved circuit-years credited to their target year and re-dated."""
    cols = history.columns
    j = history.join(cmap, ["circuit", "year"], "left")
    return j.select(
        *[
            F.coalesce("target_year", "year").alias("year") if c == "year"
            else F.coalesce("new_date", "work_date").alias("work_date") if c == "work_date"
            else F.col(c)
            for c in cols
        ]
    )


def trim_start_month(history: DataFrame) -> DataFrame:
    """Month of the earliest work date of each circuit-year, before carry-over."""
    return history.groupBy("circuit", "year").agg(F.month(F.min("work_date")).alias("start_month"))


def circuit_year_profile(applied: DataFrame) -> DataFrame:
    """Cost, trims and distinct work dates per credited circuit-year."""
    return applied.groupBy("circuit", "year").agg(
        exact_sum(F.col("total_cost")).alias("total_cost"),
        exact_sum(F.col("no_of_trims")).alias("no_of_trims"),
        F.countDistinct("work_date").alias("work_dates"),
    )


def _cycle_pairs_exact(profile: DataFrame) -> DataFrame:
    cost = F.col("total_cost").cast(EXACT)
    # Years at least four on; maximizing the pair's cost is maximizing the partner's cost.
    later = by_year().rangeBetween(4, Window.unboundedFollowing)
    best = F.max(F.struct(cost.alias("c"), F.col("year").alias("y"))).over(later)
    p = profile.select("circuit", "year", cost.alias("cost"), best.alias("best")).filter(F.col("best").isNotNull())
    return p.select(
        "circuit", "year", F.col("best.y").alias("partner_year"),
        (F.col("cost") + F.col("best.c")).alias("pair_cost_exact"),
    )


def cycle_pairs(profile: DataFrame) -> DataFrame:
    """For each circuit-year, the partner at least four years later with the largest combined cost."""
    return _cycle_pairs_exact(profile).select(
        "circuit", "year", "partner_year", F.col("pair_cost_exact").cast("double").alias("pair_cost")
    )


def anchor_cycles(profile: DataFrame) -> DataFrame:
    """Both ends of every pair whose cost equals or beats the best pair so far, by ascending year."""
    pairs = _cycle_pairs_exact(profile)
    so_far = F.max("pair_cost_exact").over(by_year().rowsBetween(Window.unboundedPreceding, 0))
    kept = pairs.withColumn("__best", so_far).filter(F.col("pair_cost_exact") >= F.col("__best"))
    return kept.select("circuit", F.explode(F.array("year", "partner_year")).alias("year")).distinct()


def select_cycles(profile: DataFrame, anchors: DataFrame, backcast: DataFrame) -> DataFrame:
    """Mark each circuit-year as anchored, promoted by the schedule, and finally cycle or not."""
    near = (
        backcast.select("circuit", F.explode(F.sequence(F.col("sched_year") - 1, F.col("sched_year") + 1)).alias("year"))
        .distinct().withColumn("near_sched", F.lit(True))
    )
    a = anchors.withColumn("anchored", F.lit(True))
    j = profile.join(a, ["circuit", "year"], "left").join(near, ["circuit", "year"], "left")
    anchored = F.coalesce("anchored", F.lit(False))
    promoted = ~anchored & F.coalesce("near_sched", F.lit(False)) & (F.col("work_dates") > 1) & (F.col("no_of_trims") > 0)
    single_empty = (F.col("no_of_trims") == 0) & (F.col("work_dates") == 1)
    return j.select(
        "circuit", "year", anchored.alias("anchored"), promoted.alias("promoted"),
        ((anchored | promoted) & ~single_empty).alias("is_cycle"),
    )


def lag_previous(df: DataFrame, cols: list[str], prefix_from: str = "curr_", prefix_to: str = "prev_") -> DataFrame:
    """Add ``prev_*`` columns: the values of the circuit's previous row by year (null for the first)."""
    return df.select(
        "*", *[F.lag(c).over(by_year()).alias(prefix_to + c[len(prefix_from):]) for c in cols]
    )


def cycle_history(applied: DataFrame, selected: DataFrame, start_month: DataFrame) -> DataFrame:
    """One row per cycle with its work totals and those of the circuit's previous cycle."""
    cycles = selected.filter("is_cycle").select("circuit", "year")
    rows = applied.join(cycles, ["circuit", "year"], "left_semi")
    totals = rows.groupBy("circuit", "year").agg(
        *[exact_sum(F.col(m)).alias("curr_" + m) for m in CYCLE_MEASURES],
        F.datediff(F.max("work_date"), F.min("work_date")).alias("curr_durtn_days"),
    )
    curr = ["curr_" + m for m in CYCLE_MEASURES] + ["curr_durtn_days"]
    out = lag_previous(totals, curr)
    out = out.withColumn("prev_trim_yr", F.lag("year").over(by_year()))
    out = out.withColumn("yrs_since_trim", F.col("year") - F.col("prev_trim_yr"))
    out = out.join(start_month.withColumnRenamed("start_month", "trim_month"), ["circuit", "year"], "left")
    return out.select("circuit", "year", *curr, *["prev_" + c[5:] for c in curr], "prev_trim_yr", "yrs_since_trim", "trim_month")


def previous_cycle_links(history: DataFrame) -> DataFrame:
    """Link table from each cycle to the circuit's previous cycle."""
    return history.select("circuit", "year", "prev_trim_yr")
