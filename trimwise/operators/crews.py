"""Crew labour and equipment lines: cleaning, carry-over, cost mix, crews per week, contractor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.functions.crews import CREW_CLASSES, lenient_class, slug, strict_class
from trimwise.functions.keys import crew_key
from trimwise.functions.numeric import EXACT, exact_sum
from trimwise.operators.cycles import by_year, carryover_map

# A plain decimal number, optionally signed, with optional exponent; 'N/A', '' and '$1,234.00' fail.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Crews-per-week classes: bucket, climbing and everything else.
WEEK_CLASSES = {"bckt": "bucket", "clmbng": "climbing"}
WEEK_OTHER = "othr"


def crew_records_clean(crew_lines: DataFrame) -> DataFrame:
    """Crew lines with activity exactly ``SOTT``, a short hyphenated name, numeric unit and cost
    and a known (strict) crew class."""
    unit = F.when(F.col("unit").rlike(DECIMAL_TEXT), F.col("unit").try_cast("double"))
    cost = F.when(F.col("cost").rlike(DECIMAL_TEXT), F.col("cost").try_cast("double"))
    kept = crew_lines.filter(
        (F.col("activity") == "SOTT") & (F.length("linename") < 9) & F.col("linename").contains("-")
    )
    out = kept.select(
        crew_key(F.col("linename")).alias("circuit"),
        "date",
        F.substring("date", 1, 4).try_cast("int").alias("year"),
        unit.alias("unit"),
        cost.alias("cost"),
        strict_class(F.col("crewtype")).alias("crew_type"),
        slug(F.col("contractor")).alias("contractor"),
        slug(F.col("equipment")).alias("equipment"),
        slug(F.col("worktype")).alias("worktype"),
    )
    return out.filter(
        F.col("unit").isNotNull() & F.col("cost").isNotNull() & F.col("crew_type").isNotNull()
    )


def crew_carryover_merge(clean: DataFrame, gap_days: int = 14) -> DataFrame:
    """Circuit-years of crew lines credited to a later year, judged on crew lines alone; dates stay."""
    d = F.when(F.col("date").rlike(r"^[0-9]{8}$"), F.try_to_date(F.col("date"), "yyyyMMdd"))
    bounds = clean.groupBy("circuit", "year").agg(F.min(d).alias("first"), F.max(d).alias("last"))
    return carryover_map(bounds, gap_days, redate=False)


def crew_cycle_rows(clean: DataFrame, crew_carry: DataFrame, cycles: DataFrame) -> DataFrame:
    """Crew lines credited to their (carried-over) year and kept when that circuit-year is a cycle."""
    j = clean.join(crew_carry, ["circuit", "year"], "left")
    credited = j.select(
        "circuit", F.coalesce("target_year", "year").alias("year"), F.col("year").alias("date_year"),
        "date", "unit", "cost", "crew_type", "contractor", "equipment", "worktype",
    )
    return credited.join(cycles.select("circuit", "year"), ["circuit", "year"], "left_semi")


def crew_cost_mix(rows: DataFrame) -> DataFrame:
    """Per crew cycle: each crew class's share of crew cost and the mean crew size, plus the previous
    crew cycle's values."""
    cost = F.col("cost").cast(EXACT)
    agg = rows.groupBy("circuit", "year").agg(
        F.sum(cost).cast("double").alias("__total"),
        *[F.sum(F.when(F.col("crew_type") == c, cost)).cast("double").alias(f"__{c}") for c in CREW_CLASSES],
        (exact_sum(F.col("unit")) / F.count("unit")).alias("curr_mean_unit"),
    )
    shares = [
        F.when(F.col("__total") != 0, F.coalesce(F.col(f"__{c}"), F.lit(0.0)) / F.col("__total")).alias(f"curr_{c}")
        for c in CREW_CLASSES
    ]
    curr = agg.select("circuit", "year", *shares, "curr_mean_unit")
    cols = [f"curr_{c}" for c in CREW_CLASSES] + ["curr_mean_unit"]
    return curr.select("*", *[F.lag(c).over(by_year()).alias("prev_" + c[5:]) for c in cols])


def crews_per_week(rows: DataFrame) -> DataFrame:
    """Average bucket, climbing and other crews per work date of each crew cycle."""
    cls = F.when(F.col("crew_type") == "bucket", "bckt").when(F.col("crew_type") == "climbing", "clmbng").otherwise(WEEK_OTHER)
    per_date = rows.groupBy("circuit", "year", cls.alias("cls"), "date").agg(
        F.count(F.lit(1)).alias("n"), (exact_sum(F.col("unit")) / F.count("unit")).alias("mean_unit"),
    )
    crews = per_date.filter(F.col("mean_unit").isNotNull() & (F.col("mean_unit") != 0)).select(
        "circuit", "year", "cls", F.bround(F.col("n") / F.col("mean_unit"), 0).alias("crews")
    )
    sums = crews.groupBy("circuit", "year").agg(
        *[F.sum(F.when(F.col("cls") == k, F.col("crews"))).alias(f"__{k}") for k in ("bckt", "clmbng", WEEK_OTHER)]
    )
    dates = rows.groupBy("circuit", "year").agg(F.countDistinct("date").alias("__dates"))
    j = dates.join(sums, ["circuit", "year"], "left")
    cols = [f"curr_avg_crew_week_{k}" for k in ("bckt", "clmbng", WEEK_OTHER)]
    curr = j.select(
        "circuit", "year",
        *[(F.coalesce(F.col(f"__{k}"), F.lit(0.0)) / F.col("__dates")).alias(f"curr_avg_crew_week_{k}")
          for k in ("bckt", "clmbng", WEEK_OTHER)],
    )
    return curr.select("*", *[F.lag(c).over(by_year()).alias("prev_" + c[5:]) for c in cols])


def cycle_contractor(rows: DataFrame) -> DataFrame:
    """Contractor of each crew cycle: on its first line, lines carried in from the year before last.

    Among lines of the first date a named contractor comes before a missing one.
    """
    carried_in = F.col("date_year") < F.col("year")
    order = F.struct(carried_in, F.col("date"), F.col("contractor").isNull(), F.col("contractor"))
    return rows.groupBy("circuit", "year").agg(F.min_by("contractor", order).alias("contractor"))


def crew_type_map(*labels: DataFrame) -> DataFrame:
    """Every distinct raw crew-type label with its slug and lenient and strict class."""
    u = None
    for df in labels:
        s = df.select("crewtype").filter(F.col("crewtype").isNotNull())
        u = s if u is None else u.unionByName(s)
    d = u.distinct()
    return d.select(
        "crewtype", slug(F.col("crewtype")).alias("slug"),
        lenient_class(F.col("crewtype")).alias("lenient"), strict_class(F.col("crewtype")).alias("strict"),
    )
