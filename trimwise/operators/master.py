"""The master feature table: one wide row per maintenance cycle that has a weather station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trimwise.functions.numeric import ratio
from trimwise.operators.weather import WEATHER_FEATURES

# Ratio name -> (numerator measure, denominator). "oh_mile" and "customers" come from the register.
RATIOS = {
    "cust_per_mi": ("customers", "oh_mile"),
    "trims_per_mi": ("no_of_trims", "oh_mile"),
    "rem_per_mi": ("no_of_rem", "oh_mile"),
    "brush_per_mi": ("brush_acres", "oh_mile"),
    "trim_hr_per_mi": ("trim_hr", "oh_mile"),
    "rem_hr_per_mi": ("rem_hr", "oh_mile"),
    "brush_hr_per_mi": ("brush_hr", "oh_mile"),
    "tot_hr_per_mi": ("__tot_hr", "oh_mile"),
    "trims_per_hr": ("no_of_trims", "trim_hr"),
    "rem_per_hr": ("no_of_rem", "rem_hr"),
    "brush_per_hr": ("brush_acres", "brush_hr"),
}
REGISTER_COLS = ["op_center", "customers", "oh_mile", "ug_mile", "voltage"]
GIS_COLS = ["line_phases", "orientation", "canopy_cover", "Horizontal", "Other", "Vertical"]


def _ratio_cols(prefix: str) -> list:
    out = []
    for name, (num, den) in RATIOS.items():
        if num == "__tot_hr":
            n = F.col(prefix + "brush_hr") + F.col(prefix + "trim_hr") + F.col(prefix + "rem_hr")
        elif num == "customers":
            n = F.col("customers")
        else:
            n = F.col(prefix + num)
        d = F.col(den) if den == "oh_mile" else F.col(prefix + den)
        out.append(ratio(n, d).alias(prefix + name))
    return out


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the eleven current and eleven previous ratios to rows holding history and register columns."""
    return df.select("*", *_ratio_cols("curr_"), *_ratio_cols("prev_"))


RATIO_COLS = [p + r for p in ("curr_", "prev_") for r in RATIOS]


def derived_ratios(history: DataFrame, register: DataFrame) -> DataFrame:
    """Cycle history left-joined to the register on circuit, with the 22 ratios."""
    j = history.join(register, "circuit", "left")
    return with_ratios(j).select("circuit", "year", *RATIO_COLS)


def master_table(history: DataFrame, register: DataFrame, gis: DataFrame, weather: DataFrame,
                 outages: DataFrame, cost_mix: DataFrame, crews_week: DataFrame, weather_join: str = "inner") -> DataFrame:
    """Cycle history with register, canopy, weather (inner), outage and crew features and ratios.
    With ``weather_join="left"``, cycles without a weather station stay.

    Dimension tables are one row per circuit (register may repeat a circuit, which repeats the
    cycle); the per-cycle tables join on (circuit, year). All joins are equi-joins on the cycle key,
    which Spark plans as broadcast or shuffle joins by measured size.
    """
    m = history.join(register, "circuit", "left").join(gis, "circuit", "left")
    m = m.join(weather, ["circuit", "year"], weather_join)
    m = m.join(outages.select("circuit", "year", "last_sched", "otgs_snce_lst_trim", "cmi_snce_lst_trim"), ["circuit", "year"], "left")
    m = m.join(cost_mix, ["circuit", "year"], "left").join(crews_week, ["circuit", "year"], "left")
    return with_ratios(m)


def latest_cycle(master: DataFrame, as_of_year: int = 2017) -> DataFrame:
    """Each circuit's latest master row among years other than ``as_of_year``.

    A circuit listed twice in the register has two rows per cycle; the one with fewer customers
    is taken (then the smaller op centre, for a total order).
    """
    w = Window.partitionBy("circuit").orderBy(
        F.col("year").desc(), F.col("customers").asc_nulls_last(), F.col("op_center").asc_nulls_last(),
        F.col("oh_mile").asc_nulls_last(),
    )
    return master.filter(F.col("year") != as_of_year).withColumn("__rn", F.row_number().over(w)) \
        .filter("__rn = 1").drop("__rn")


def split_train_test(master: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Repeatable random split decided by the seed and (circuit, year) alone.

    The draw is the MD5 of ``seed|circuit|year`` mapped to [0, 1), which any engine can repeat and
    which does not depend on partitioning, unlike ``randomSplit``.
    """
    from trimwise.functions.numeric import seeded_uniform

    u = seeded_uniform(seed, F.col("circuit"), F.col("year"))
    return master.select("circuit", "year", F.when(u < test_fraction, "test").otherwise("train").alias("split"))


def split_by_year(master: DataFrame, holdout_year: int = 2016) -> DataFrame:
    return master.select("circuit", "year", F.when(F.col("year") == holdout_year, "test").otherwise("train").alias("split"))


MASTER_KEY = ["circuit", "year"]
__all__ = ["derived_ratios", "master_table", "latest_cycle", "WEATHER_FEATURES", "RATIO_COLS"]
