"""Crew productivity scoring.

A crew-day is scored against crews that worked on similar circuits. For each cycle being scored
the pool of comparable cycles is found by ranking master cycles in centre order from the cycle's
previous cycle and taking the first 5, 15, 25, ... until their timesheet rows of the crew class
number at least 200. Standard hours per unit over the pool give every pool row an efficiency
(standard hours earned per hour worked), and a crew-day's score is the percentile of its own
efficiency among the pool's.

The pool size is not known in advance, so ranking runs with a limit that grows fourfold for only
the pools still short of 200 rows; no pool is ever cut short. Percentiles are counted with one
range-partitioned running count over each pool's efficiencies and the scored values, so scored
rows and pool rows are never paired one by one and a huge pool is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trimwise.functions.keys import substation_of
from trimwise.functions.numeric import EXACT, ratio
from trimwise.operators.ranking import running_total_in_groups
from trimwise.operators.similarity import SCORING_FEATURES, ranked_by_centre, standardized
from trimwise.session import cut_lineage

SCORED_CLASSES = ["bucket", "climbing"]
SCORING_COLUMNS = [
    "linename", "pecontractor", "crewtype", "crew_no_1", "labdate", "circuit", "year", "crew_class",
    "nooftrims", "noofremovals", "brush", "trimhours", "removalhours", "brushhours", "totalhours", "brush_flag",
]
POOL_KEY = ["circuit", "year", "crew_class"]


def crew_type_totals(scoring: DataFrame) -> DataFrame:
    """Units and hours per circuit-year for bucket and for climbing crews."""
    s = scoring.filter(F.col("crew_class").isin(*SCORED_CLASSES))

    def total(c):
        return F.sum(F.col(c).cast(EXACT)).cast("double")

    return s.groupBy("circuit", "year", "crew_class").agg(
        total("nooftrims").alias("trims"), total("noofremovals").alias("removals"), total("brush").alias("brush"),
        total("trimhours").alias("trim_hr"), total("removalhours").alias("rem_hr"),
        total("brushhours").alias("brush_hr"), total("totalhours").alias("total_hr"),
        F.count(F.lit(1)).alias("rows"),
    )


def scored_cycles(history: DataFrame, master_rows: DataFrame, as_of_year: int) -> DataFrame:
    """Cycles of ``as_of_year`` whose previous cycle is a master row, with that row's key.

    Columns: circuit, year, and ``ROW_KEY`` of the previous cycle as q_circuit, q_year, q_dup.
    """
    prev = master_rows.filter("dup = 1").select(
        F.col("circuit").alias("q_circuit"), F.col("year").alias("q_year"), F.col("dup").alias("q_dup"))
    cur = history.filter(F.col("year") == as_of_year).select("circuit", "year", "prev_trim_yr")
    return cur.join(prev, (cur.circuit == prev.q_circuit) & (cur.prev_trim_yr == prev.q_year)).select(
        "circuit", "year", "q_circuit", "q_year", "q_dup")


def peer_pool(master_rows: DataFrame, scored: DataFrame, totals: DataFrame, min_rows: int = 200,
              first_size: int = 5, step: int = 10, start_k: int = 64) -> DataFrame:
    """Pool of comparable cycles per scored cycle and crew class, by position from 1."""
    vec = cut_lineage(standardized(master_rows, SCORING_FEATURES, ["op_center"]))
    n_total = vec.count()
    queries = scored.select("q_circuit", "q_year", "q_dup").distinct()
    n_rows = totals.select(F.col("circuit").alias("c_circuit"), F.col("year").alias("c_year"), "crew_class", "rows")
    classes = F.explode(F.array(*[F.lit(c) for c in SCORED_CLASSES])).alias("crew_class")
    answers = []
    k = start_k
    remaining = queries
    while True:
        ranked = ranked_by_centre(vec, remaining.select(
            F.col("q_circuit").alias("circuit"), F.col("q_year").alias("year"), F.col("q_dup").alias("dup")), k)
        per_class = ranked.select("q_circuit", "q_year", "q_dup", "c_circuit", "c_year", (F.col("rank") + 1).alias("position"), classes)
        per_class = per_class.join(n_rows, ["c_circuit", "c_year", "crew_class"], "left")
        w = Window.partitionBy("q_circuit", "q_year", "q_dup", "crew_class").orderBy("position")
        per_class = per_class.withColumn("__cum", F.sum(F.coalesce("rows", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        reach = F.min(F.when(F.col("__cum") >= min_rows, F.col("position"))).over(Window.partitionBy("q_circuit", "q_year", "q_dup", "crew_class"))
        size = F.lit(first_size) + step * F.ceil(F.greatest(reach - first_size, F.lit(0)) / step)
        per_class = per_class.withColumn("__size", size)
        exhausted = k >= n_total
        settled = F.lit(True) if exhausted else (F.col("__size").isNotNull() & (F.col("__size") <= k))
        per_class = cut_lineage(per_class.withColumn("__settled", F.min(settled).over(Window.partitionBy("q_circuit", "q_year", "q_dup"))))
        done = per_class.filter("__settled").filter(F.col("__size").isNull() | (F.col("position") <= F.col("__size")))
        answers.append(done.select("q_circuit", "q_year", "q_dup", "crew_class", "c_circuit", "c_year", "position"))
        remaining = remaining.join(per_class.filter("__settled").select("q_circuit", "q_year", "q_dup").distinct(),
                                   ["q_circuit", "q_year", "q_dup"], "left_anti")
        if exhausted or remaining.isEmpty():
            break
        k *= 4
    pools = answers[0]
    for a in answers[1:]:
        pools = pools.unionByName(a)
    return scored.join(pools, ["q_circuit", "q_year", "q_dup"]).select(
        "circuit", "year", "crew_class", F.col("c_circuit").alias("peer_circuit"),
        F.col("c_year").alias("peer_year"), "position")


def standard_rates(pool: DataFrame, totals: DataFrame) -> DataFrame:
    """Hours per trim, per removal and per brush acre over each pool's cycles (0 with no units)."""
    members = pool.select(*POOL_KEY, "peer_circuit", "peer_year").distinct()
    t = totals.select(F.col("circuit").alias("peer_circuit"), F.col("year").alias("peer_year"), "crew_class",
                      "trims", "removals", "brush", "trim_hr", "rem_hr", "brush_hr")
    j = members.join(t, ["peer_circuit", "peer_year", "crew_class"], "left")

    def s(c):
        return F.sum(F.col(c).cast(EXACT))

    g = j.groupBy(*POOL_KEY).agg(*[s(c).alias(c) for c in ("trims", "removals", "brush", "trim_hr", "rem_hr", "brush_hr")])

    def per_unit(hours, units):
        return F.when(F.coalesce(F.col(units), F.lit(0)) == 0, F.lit(0.0)).otherwise(
            F.coalesce(F.col(hours), F.lit(0)).cast("double") / F.col(units).cast("double"))

    return g.select(*POOL_KEY, per_unit("trim_hr", "trims").alias("hr_per_trim"),
                    per_unit("rem_hr", "removals").alias("hr_per_rem"), per_unit("brush_hr", "brush").alias("hr_per_brush"))


def efficiency() -> F.Column:
    """Standard hours earned over productive hours, with the division rule of :func:`ratio`."""
    earned = (F.col("nooftrims") * F.col("hr_per_trim") + F.col("noofremovals") * F.col("hr_per_rem")
              + F.col("brush") * F.col("hr_per_brush"))
    return ratio(earned, F.col("totalhours"))


def peer_efficiency(pool: DataFrame, rates: DataFrame, scoring: DataFrame) -> DataFrame:
    """Efficiency of every timesheet row of each pool's cycles and crew class; repeats stay."""
    members = pool.select(*POOL_KEY, "peer_circuit", "peer_year").distinct()
    rows = scoring.select(F.col("circuit").alias("peer_circuit"), F.col("year").alias("peer_year"), "crew_class",
                          "nooftrims", "noofremovals", "brush", "totalhours")
    j = members.join(rows, ["peer_circuit", "peer_year", "crew_class"]).join(rates, POOL_KEY)
    return j.select(*POOL_KEY, "peer_circuit", "peer_year", efficiency().alias("efficiency"))


def percentile_scores(scored: DataFrame, peers: DataFrame) -> DataFrame:
    """``scored`` with ``pool_n``, ``below`` and ``at_or_below``: counts of the pool's efficiencies
    under and at or under each row's ``efficiency``.

    Pool values and the distinct scored values of each key are sorted together, pool values first
    among equals, and a running count of pool values gives each scored value its count at or
    below; subtracting the pool values equal to it gives the count below. The running count is
    range-partitioned, so a pool holding most of the rows is still spread over many tasks.
    """
    pool = peers.select(*POOL_KEY, F.col("efficiency").alias("__v"), F.lit(1).alias("__w"), F.lit(0).alias("__side"))
    probes = scored.select(*POOL_KEY, F.col("efficiency").alias("__v")).filter(F.col("__v").isNotNull()).distinct() \
        .select(*POOL_KEY, "__v", F.lit(0).alias("__w"), F.lit(1).alias("__side"))
    run = running_total_in_groups(pool.unionByName(probes), POOL_KEY, ["__v", "__side"], "__w")
    at_or_below = run.filter("__side = 1").select(*POOL_KEY, F.col("__v").alias("efficiency"),
                                                 F.col("__running").alias("at_or_below"))
    equal = pool.groupBy(*POOL_KEY, F.col("__v").alias("efficiency")).agg(F.count(F.lit(1)).alias("__eq"))
    sizes = peers.groupBy(*POOL_KEY).agg(F.count(F.lit(1)).alias("pool_n"))
    counts = at_or_below.join(equal, POOL_KEY + ["efficiency"], "left").join(sizes, POOL_KEY).select(
        *POOL_KEY, "efficiency", "pool_n", (F.col("at_or_below") - F.coalesce("__eq", F.lit(0))).alias("below"),
        "at_or_below")
    return scored.join(counts, POOL_KEY + ["efficiency"], "left")


def crew_productivity(scoring: DataFrame, rates: DataFrame, peers: DataFrame, nearest: DataFrame,
                      inclement: DataFrame, as_of_year: int) -> DataFrame:
    """Score each unflagged crew-day of ``as_of_year`` from 0 to 100 against its pool, with the
    inclement-weather flag of its circuit's nearest station."""
    rows = scoring.filter((F.col("brush_flag") == 0) & (F.col("year") == as_of_year))
    with_e = rows.join(rates, POOL_KEY, "left").withColumn(
        "efficiency", F.when(F.col("hr_per_trim").isNotNull(), efficiency()))
    counted = percentile_scores(with_e, peers)
    L, R, n = F.col("below"), F.col("at_or_below"), F.col("pool_n")
    L0, R0 = F.coalesce(L, F.lit(0)), F.coalesce(R, F.lit(0))
    score = (L0 + R0 + F.when(R0 > L0, 1).otherwise(0)) * 50.0 / n
    valid = (F.col("totalhours") != 0) & n.isNotNull() & (n > 0) & F.col("crew_class").isin(*SCORED_CLASSES)
    station = counted.select("*", substation_of(F.col("circuit")).alias("__sub")).join(
        nearest.select(F.col("substation").alias("__sub"), F.col("station").alias("__stn")), "__sub", "left")
    day = F.try_to_date(F.col("labdate"), "yyyyMMdd")
    flagged = station.withColumn("__day", day).join(
        inclement.select(F.col("weather_stn").alias("__stn"), F.col("obs_date").alias("__day"), "inclement"),
        ["__stn", "__day"], "left")
    weather_flag = F.when(F.year("__day") < as_of_year, F.lit(0)).otherwise(F.coalesce("inclement", F.lit(0)))
    return flagged.select(
        F.col("linename").alias("LINENAME"), F.col("pecontractor").alias("PECONTRACTOR"),
        F.col("crewtype").alias("CREWTYPE"), F.col("crew_no_1").alias("CREW_NO_1"), F.col("labdate").alias("LABDATE"),
        F.when(valid, score).alias("MO_PRODUCTIVITY_SCORE"), weather_flag.cast("int").alias("MO_WEATHER_TYPE_SCORE"),
    )
