"""Timesheet exports: the SOTT rollup, dated work rows, and the lines used for crew scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.functions.crews import lenient_class
from trimwise.functions.keys import timesheet_key
from trimwise.functions.numeric import exact_sum

# The ten measures of a timesheet line, in export order.
RAW_MEASURES = [
    "nonprodhours", "noqtrspans", "brushacres", "noofremovals", "nooftrims",
    "qtrspanhours", "brushhours", "removalhours", "trimhours", "totalcost",
]
KEY_TEXT = ["linename", "tto", "labdate"]
SCORING_TEXT = ["crew_no_1", "crewtype", "pecontractor"]

# Work-row names of the measures kept for cycle history (non-productive hours are dropped).
HISTORY_NAMES = {
    "noqtrspans": "no_qtr_spans", "brushacres": "brush_acres", "noofremovals": "no_of_rem",
    "nooftrims": "no_of_trims", "qtrspanhours": "qsp_hr", "brushhours": "brush_hr",
    "removalhours": "rem_hr", "trimhours": "trim_hr", "totalcost": "total_cost",
}
# The ten cycle measures, in published order.
CYCLE_MEASURES = [
    "no_qtr_spans", "brush_acres", "no_of_rem", "no_of_trims", "qsp_hr",
    "brush_hr", "rem_hr", "trim_hr", "total_cost", "total_hr",
]

SQFT_PER_ACRE = 43560.0
BRUSH_SQFT_ABOVE = 5.0


def sott_lines(timesheets: DataFrame, text_cols: list[str] = KEY_TEXT) -> DataFrame:
    """Lines of SOTT work (activity lower-cased equal to ``sott``, not trimmed).

    In kept lines a missing value in ``text_cols`` becomes ``'0'`` and a missing measure becomes 0.
    """
    kept = timesheets.filter(F.lower("activity") == "sott")
    return kept.select(
        *[c for c in timesheets.columns if c not in text_cols + RAW_MEASURES],
        *[F.coalesce(F.col(c), F.lit("0")).alias(c) for c in text_cols],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RAW_MEASURES],
    )


def timesheet_rollup(timesheets: DataFrame) -> DataFrame:
    """Sum of the ten measures per exact (line name, work order, labour date).

    Sums are exact (decimal) so the result does not depend on row order or partitioning; Spark
    combines partial sums map-side, so the shuffle carries one row per key per task.
    """
    return sott_lines(timesheets).groupBy(*KEY_TEXT).agg(*[exact_sum(F.col(c)).alias(c) for c in RAW_MEASURES])


def parse_labdate(c):
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def history_rows(rollup: DataFrame) -> DataFrame:
    """Dated work rows keyed by circuit and labour year, with total hours."""
    d = parse_labdate(F.col("labdate"))
    kept = rollup.filter((F.length("linename") < 9) & d.isNotNull())
    return kept.select(
        timesheet_key(F.col("linename")).alias("circuit"),
        F.year(d).alias("year"),
        d.alias("work_date"),
        F.col("tto"),
        *[F.col(raw).alias(name) for raw, name in HISTORY_NAMES.items()],
        (F.col("qtrspanhours") + F.col("brushhours") + F.col("removalhours") + F.col("trimhours")).alias("total_hr"),
    )


def scoring_lines(timesheets: DataFrame, carryover: DataFrame) -> DataFrame:
    """Timesheet lines prepared for crew scoring, one per SOTT line (repeats stay).

    The year is the credited year after carry-over; brush above 5 is taken as square feet and
    converted to acres (and flagged); hours are productive hours only (quarter-span hours out).
    """
    lines = sott_lines(timesheets, KEY_TEXT + SCORING_TEXT)
    d = parse_labdate(F.col("labdate"))
    brush = F.col("brushacres")
    flagged = brush > BRUSH_SQFT_ABOVE
    base = lines.select(
        "linename", "pecontractor", "crewtype", "crew_no_1", "labdate",
        timesheet_key(F.col("linename")).alias("circuit"),
        F.year(d).alias("labour_year"),
        lenient_class(F.col("crewtype")).alias("crew_class"),
        "nooftrims", "noofremovals",
        F.when(flagged, brush / SQFT_PER_ACRE).otherwise(brush).alias("brush"),
        "trimhours", "removalhours", "brushhours",
        (F.col("trimhours") + F.col("removalhours") + F.col("brushhours")).alias("totalhours"),
        F.when(flagged, 1).otherwise(0).alias("brush_flag"),
    )
    cmap = carryover.select("circuit", F.col("year").alias("labour_year"), "target_year")
    out = base.join(cmap, ["circuit", "labour_year"], "left").select(
        "linename", "pecontractor", "crewtype", "crew_no_1", "labdate", "circuit",
        F.coalesce("target_year", "labour_year").alias("year"),
        "crew_class", "nooftrims", "noofremovals", "brush", "trimhours", "removalhours", "brushhours",
        "totalhours", "brush_flag", F.col("labour_year"),
    )
    return out.dropna(subset=[c for c in out.columns if c != "labour_year"])
