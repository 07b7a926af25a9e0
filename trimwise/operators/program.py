"""Reports on the trimming program as a whole: what was planned, done, spent and gained, and how complete the sources are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trimwise.functions.keys import feeder_key
from trimwise.functions.numeric import EXACT, exact_sum

EXPORT_COLUMNS = ["source_file", "loaded_at"]
MAJOR_DAY_YEARS = 5  # calendar years that a day's outage minutes are held against
MAJOR_DAY_DEVIATIONS = 2.5


def timesheet_resends(timesheets: DataFrame) -> DataFrame:
    """Per contractor export, the rows and cost that it repeats from itself or from an earlier export.

    Two rows hold the same line when all their columns but the export's own two are equal, nulls included. Repeats are
    counted per export before lines of different exports meet, so a line sent a million times is still a few rows.
    """
    line = [c for c in timesheets.columns if c not in EXPORT_COLUMNS]
    exports = timesheets.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded"))
    held = timesheets.groupBy("source_file", *line).agg(F.count(F.lit(1)).alias("__n"))
    dated = held.alias("h").join(exports.alias("e"), F.col("h.source_file").eqNullSafe(F.col("e.source_file"))) \
        .select("h.*", "e.first_loaded")
    by_export = Window.partitionBy(*line).orderBy("first_loaded", "source_file")
    sent = dated.withColumn("__resent", (F.row_number().over(by_export) > 1).cast("long"))
    repeats = F.col("__n") - 1 + F.col("__resent")
    cost = F.coalesce(F.col("totalcost"), F.lit(0.0)).cast(EXACT) * repeats.cast("decimal(18,0)")
    return sent.groupBy("source_file", "first_loaded").agg(
        F.sum("__n").alias("rows"),
        F.sum(F.col("__n") - 1).alias("double_rows"),
        F.sum("__resent").alias("resent_rows"),
        F.sum(cost).cast("double").alias("repeated_cost"),
    )


def schedule_compliance(schedule: DataFrame, history: DataFrame, as_of_year: int = 2017) -> DataFrame:
    """Every planned maintenance year and every cycle done, matched where they belong together.

    A cycle goes to the closest plan of its circuit that is at most one year after it, and a plan keeps the closest of its
    cycles; the earlier one wins a tie. Plans without a cycle are ``missed`` or still ``open``, cycles without a plan
    ``unplanned``. A circuit has at most one plan and one cycle a year, so matching them stays small.
    """
    plans = schedule.select("circuit", "sched_year").distinct()
    done = history.select("circuit", F.col("year").alias("done_year"))
    gap = F.abs(F.col("done_year") - F.col("sched_year"))
    nearest_plan = done.join(plans, "circuit").filter(F.col("sched_year") <= F.col("done_year") + 1) \
        .groupBy("circuit", "done_year").agg(F.min(F.struct(gap.alias("gap"), "sched_year")).alias("p")) \
        .select("circuit", "done_year", "p.*")
    kept = nearest_plan.groupBy("circuit", "sched_year").agg(F.min(F.struct("gap", "done_year")).alias("c")) \
        .select("circuit", "sched_year", "c.done_year")
    planned = plans.join(kept, ["circuit", "sched_year"], "left")
    unplanned = done.join(kept, ["circuit", "done_year"], "left_anti") \
        .select("circuit", F.lit(None).cast("int").alias("sched_year"), "done_year")
    delay = F.col("done_year") - F.col("sched_year")
    status = (F.when(F.col("sched_year").isNull(), "unplanned")
              .when(F.col("done_year").isNull(), F.when(F.col("sched_year") < as_of_year, "missed").otherwise("open"))
              .when(delay > 1, "late").otherwise("on time"))
    return planned.unionByName(unplanned).select(
        "circuit", "sched_year", "done_year", delay.alias("delay_years"), status.alias("status"))


def trim_outage_effect(history: DataFrame, extended: DataFrame) -> DataFrame:
    """Days with extended outages on a circuit in the year up to each trim and in the year after it.

    ``complete`` tells whether the outage records of all circuits span both years. Trims without a known month are left out.
    """
    trims = history.filter(F.col("trim_month").isNotNull()).select(
        "circuit", "year", F.make_date("year", "trim_month", F.lit(1)).alias("trim_date"))
    days = extended.select("circuit", "outage_date").distinct()
    before, after = F.add_months("trim_date", -12), F.add_months("trim_date", 12)
    day = F.col("outage_date")
    # a trim meets the outage days of the three calendar years around it alone
    spans = trims.withColumn("__y", F.explode(F.sequence(F.col("year") - 1, F.col("year") + 1)))
    counts = spans.join(days.withColumn("__y", F.year(day)), ["circuit", "__y"]).groupBy("circuit", "year").agg(
        F.count_if((day > before) & (day <= F.col("trim_date"))).alias("days_before"),
        F.count_if((day > F.col("trim_date")) & (day <= after)).alias("days_after"))
    first, last = extended.agg(F.min("outage_date")).scalar(), extended.agg(F.max("outage_date")).scalar()
    return trims.join(counts, ["circuit", "year"], "left").select(
        "circuit", "year", "trim_date",
        F.coalesce("days_before", F.lit(0)).cast("long").alias("days_before"),
        F.coalesce("days_after", F.lit(0)).cast("long").alias("days_after"),
        F.coalesce((before >= first) & (after <= last), F.lit(False)).alias("complete"))


def circuit_coverage(sources: dict[str, DataFrame], history: DataFrame, next_years: DataFrame, stations: DataFrame) -> DataFrame:
    """For every circuit that any of ``sources`` names, which of them know it, and its next trim or why it has none.

    ``sources`` maps the name of each flag column to a table with a ``circuit``; ``in_work`` has to be one of them.
    """
    def seen(df: DataFrame, source: str, next_year: Column = F.lit(None)) -> DataFrame:
        return df.select("circuit", F.lit(source).alias("source"), next_year.cast("int").alias("next_year"))

    parts = [seen(df, name) for name, df in sources.items()]
    parts += [seen(history, "cycle"), seen(next_years, "next", F.col("next_year"))]
    source = F.col("source")
    known = reduce(DataFrame.unionByName, parts).filter(F.col("circuit").isNotNull()).groupBy("circuit").agg(
        *[F.coalesce(F.bool_or(source == name), F.lit(False)).alias(name) for name in sources],
        F.count_if(source == "cycle").alias("cycles"), F.min("next_year").alias("next_year"))
    with_station = stations.select(F.col("substation").alias("__s")).distinct().withColumn("__has", F.lit(True))
    gap = F.when(F.col("next_year").isNull(),
                 F.when(~F.col("in_work"), "no work").when(F.col("cycles") == 0, "no cycle").otherwise("overdue"))
    return known.join(with_station, F.substring_index("circuit", "-", 1) == F.col("__s"), "left").select(
        "circuit", *sources, F.coalesce("__has", F.lit(False)).alias("has_station"), "cycles", "next_year", gap.alias("gap"))


def centres(register: DataFrame) -> DataFrame:
    """Operating centre and customers per circuit; of several register rows the one with the fewest customers, then the
    smallest centre, unknown values last."""
    first = F.min(F.struct(F.col("customers").isNull(), "customers", F.col("op_center").isNull(), "op_center"))
    return register.filter(F.col("circuit").isNotNull()).groupBy("circuit").agg(first.alias("r")) \
        .select("circuit", "r.op_center", "r.customers")


def program_budget(applied: DataFrame, selected: DataFrame, register: DataFrame, next_years: DataFrame,
                   forecast: DataFrame) -> DataFrame:
    """Cost and hours per operating centre and year: work done, split into planned cycles and spot work, and forecast trims.

    ``applied`` holds the work rows credited to their years, ``forecast`` the published work forecast. Work on circuits that
    are not registered is reported under a null centre, so that the costs add up to those of all work rows.
    """
    work = applied.groupBy("circuit", "year").agg(
        F.sum(F.col("total_cost").cast(EXACT)).alias("cost"), F.sum(F.col("total_hr").cast(EXACT)).alias("hours"))
    is_cycle = F.coalesce("is_cycle", F.lit(False))
    zero, none = F.lit(0).cast(EXACT), F.lit(0)
    done = work.join(selected.select("circuit", "year", "is_cycle"), ["circuit", "year"], "left").select(
        "circuit", "year", is_cycle.cast("int").alias("cycles"), F.when(is_cycle, F.col("cost")).alias("cycle_cost"),
        F.when(~is_cycle, F.col("cost")).alias("spot_cost"), F.col("hours").alias("actual_hours"),
        none.alias("forecast_trims"), zero.alias("forecast_cost"), zero.alias("forecast_hours"))
    amounts = forecast.filter("PREDICTION_IND = 1").groupBy(F.col("CIRCUIT_NM").alias("circuit"), F.col("MTNS_YR").alias("year")).agg(
        F.sum(F.col("TOTAL_COST_AMT").cast(EXACT)).alias("forecast_cost"),
        F.sum(F.col("ALL_MAN_HRS").cast(EXACT)).alias("forecast_hours"))
    trims = next_years.groupBy("circuit", F.col("next_year").alias("year")).agg(F.count(F.lit(1)).alias("forecast_trims"))
    ahead = trims.join(amounts, ["circuit", "year"], "left").select(
        "circuit", "year", none.alias("cycles"), zero.alias("cycle_cost"), zero.alias("spot_cost"), zero.alias("actual_hours"),
        "forecast_trims", "forecast_cost", "forecast_hours")
    both = done.unionByName(ahead).join(centres(register), "circuit", "left")

    def total(c: str, kind: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)

    return both.groupBy("op_center", "year").agg(
        total("cycles", "long"), total("cycle_cost", "double"), total("spot_cost", "double"), total("actual_hours", "double"),
        total("forecast_trims", "long"), total("forecast_cost", "double"), total("forecast_hours", "double"))


def reliability_indices(outages: DataFrame, register: DataFrame) -> DataFrame:
    """Outages (SAIFI) and outage minutes (SAIDI) per customer served, by operating centre and year, with and without major days.

    Revised orders count once, with their longest outage. A day is major if its customer minutes exceed what the logarithms
    of the five calendar years before it make plausible: their mean plus 2.5 standard deviations.
    """
    minutes, out = F.coalesce("mins_serv_out", F.lit(0.0)), F.col("customers_out")
    day = F.try_to_date(F.substring("started", 1, 9), "ddMMMyyyy")
    kept = outages.filter((F.col("kind") == "EXTENDED") & (out > 0)).select(
        "oas_order_no", (-minutes).alias("m"), (-out).alias("c"), day.alias("day"), feeder_key(F.col("supply_fdr_curr")).alias("circuit"))
    orders = kept.filter(F.col("day").isNotNull() & F.col("circuit").isNotNull()).groupBy("oas_order_no").agg(
        F.min(F.struct("m", "c", "day", "circuit")).alias("o")).select(
        "o.circuit", "o.day", F.year("o.day").alias("year"), (-F.col("o.c")).alias("customers_out"),
        (F.col("o.m") * F.col("o.c")).cast(EXACT).alias("minutes"))
    circuits = centres(register)
    served = circuits.groupBy(F.col("op_center").alias("__centre")).agg(
        F.coalesce(exact_sum(F.col("customers")), F.lit(0.0)).alias("served"))
    daily = orders.join(circuits, "circuit").groupBy("op_center", "year", "day").agg(
        F.count(F.lit(1)).alias("outages"), F.sum("customers_out").alias("customers_out"), F.sum("minutes").alias("minutes"))
    days = daily.groupBy("year", "day").agg(F.sum("minutes").cast("double").alias("minutes"))
    log = F.log("minutes")
    limits = days.filter("minutes > 0").select(
        log.alias("log"), F.explode(F.sequence(F.col("year") + 1, F.col("year") + MAJOR_DAY_YEARS)).alias("year")) \
        .groupBy("year").agg(F.exp(F.avg("log") + MAJOR_DAY_DEVIATIONS * F.stddev_samp("log")).alias("limit"))
    major = days.join(limits, "year").filter(F.col("minutes") > F.col("limit")).select("day", F.lit(True).alias("major"))
    normal = F.when(F.col("major").isNull(), F.col("minutes")).otherwise(F.lit(0).cast(EXACT))
    totals = daily.join(major, "day", "left").groupBy("op_center", "year").agg(
        F.sum("outages").alias("outages"), F.sum("customers_out").cast("double").alias("c"),
        F.sum("minutes").cast("double").alias("m"), F.sum(normal).cast("double").alias("n"))

    def per_customer(c: str, name: str) -> Column:
        return F.try_divide(F.col(c), F.col("served")).alias(name)

    return totals.join(served, F.col("op_center").eqNullSafe(F.col("__centre"))).select(
        "op_center", "year", "outages", "served", per_customer("c", "saifi"), per_customer("m", "saidi"),
        per_customer("n", "saidi_normal"))
