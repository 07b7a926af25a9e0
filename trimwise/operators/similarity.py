"""Similar maintenance cycles.

Cycles are compared by Euclidean distance over a list of master-table features after two steps
fitted on all master rows: infinity becomes missing and missing becomes the column's exact median;
then each column is z-scored with its population standard deviation (a constant column gives 0).
The fitted medians, means and deviations are one number per feature, so they travel to the
executors as literals instead of being joined back.

A master row is identified by (circuit, year, dup): ``dup`` numbers the copies of a cycle that a
circuit listed twice in the register produces, 1 for the copy with the fewest customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trimwise.functions.keys import pack_cycle
from trimwise.functions.numeric import null_if_infinite, zero_if_missing
from trimwise.operators.neighbours import knn

# Crew-scoring features; the comparable-circuit lists are the first ten plus a few of the rest.
SHARED_FEATURES = [
    "curr_cust_per_mi", "curr_tot_hr_per_mi", "curr_bucket", "curr_climbing", "curr_helicopter",
    "curr_jarraff", "otgs_snce_lst_trim", "canopy_cover", "oh_mile", "yrs_since_trim",
]
TRIM_FEATURES = SHARED_FEATURES + ["curr_trims_per_mi", "curr_trim_hr_per_mi"]
REMOVAL_FEATURES = SHARED_FEATURES + ["curr_rem_per_mi", "curr_rem_hr_per_mi"]
BRUSH_FEATURES = SHARED_FEATURES + ["curr_brush_per_mi", "curr_brush_hr_per_mi", "curr_trims_per_hr"]
SCORING_FEATURES = SHARED_FEATURES + [
    "curr_trims_per_mi", "curr_trim_hr_per_mi", "curr_rem_per_mi", "curr_rem_hr_per_mi",
    "curr_brush_per_mi", "curr_brush_hr_per_mi", "curr_trims_per_hr",
]

ROW_KEY = ["circuit", "year", "dup"]


def number_copies(master: DataFrame) -> DataFrame:
    """Add ``dup``: 1 for the copy of a cycle with the fewest customers (then overhead and underground miles, voltage and centre), 2 for the next, ..."""
    w = Window.partitionBy("circuit", "year").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("customers", "oh_mile", "ug_mile", "voltage", "op_center")],
    )
    return master.withColumn("dup", F.row_number().over(w))


def standard_scores(master: DataFrame, features: list[str]) -> dict[str, Column]:
    """Each feature as an expression over ``master``: median-imputed and population-z-scored.

    One aggregate gives each feature's median and the count, mean and population variance of its
    known values; the mean and variance after imputation follow by combining the known values with
    a block of median values (the pairwise variance formula, which is exact and stable).
    """
    known = {f: null_if_infinite(F.col(f).cast("double")) for f in features}
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f, x in known.items():
        aggs += [F.median(x).alias("md_" + f), F.count(x).alias("k_" + f), F.avg(x).alias("m_" + f), F.var_pop(x).alias("v_" + f)]
    row = master.agg(*aggs).first()
    n = row["__n"]
    scores = {}
    for f, x in known.items():
        med, k, mk, vk = row["md_" + f], row["k_" + f], row["m_" + f], row["v_" + f]
        if not n or med is None:
            scores[f] = F.lit(0.0)
            continue
        filled = n - k
        mean = (k * mk + filled * med) / n
        m2 = k * vk + k * filled / n * (mk - med) ** 2
        sd = (m2 / n) ** 0.5
        scores[f] = F.lit(0.0) if sd == 0 else (F.coalesce(x, F.lit(med)) - F.lit(mean)) / F.lit(sd)
    return scores


def standardized(master: DataFrame, features: list[str], extra: list[str] | None = None, scores: dict[str, Column] | None = None) -> DataFrame:
    """``ROW_KEY`` + ``extra`` + ``v``, the vector of the features' :func:`standard_scores` (computed here unless given)."""
    scores = scores or standard_scores(master, features)
    return master.select(*ROW_KEY, *(extra or []), F.array(*[scores[f] for f in features]).alias("v"))


def _sides(vec: DataFrame, extra: list[str]):
    q = vec.select(*[F.col(c).alias("q_" + c) for c in ROW_KEY], *extra, "v")
    c = vec.select(*[F.col(c).alias("c_" + c) for c in ROW_KEY], *extra, "v")
    return q, c


def _is_self() -> Column:
    return (F.col("c_circuit") == F.col("q_circuit")) & (F.col("c_year") == F.col("q_year")) & (F.col("c_dup") == F.col("q_dup"))


QKEY = ["q_circuit", "q_year", "q_dup"]
CKEY = ["c_circuit", "c_year", "c_dup"]


def ranked_similar(vec: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest master rows of each query row, query itself first among ties.

    ``vec`` is :func:`standardized` over all master rows; ``queries`` holds ``ROW_KEY`` of the
    query rows. Returns ``QKEY`` + ``CKEY`` + distance + rank (from 0).
    """
    q, c = _sides(vec, [])
    q = q.join(queries.select(*[F.col(x).alias("q_" + x) for x in ROW_KEY]), QKEY, "left_semi")
    return knn(q, c, QKEY, CKEY, k, order=[_is_self().desc()])


def ranked_by_centre(vec: DataFrame, queries: DataFrame, k: int, error: float = 0.0) -> DataFrame:
    """The first ``k`` master rows of each query in centre order: candidates of the query's own
    operating centre by distance, then all others by distance (a null centre is never the same).

    ``vec`` must carry ``op_center``; with an ``error`` the search is approximate (see :func:`knn`). Returns ``QKEY`` + ``CKEY`` + distance + same_centre + rank.
    """
    q, c = _sides(vec, ["op_center"])
    q = q.join(queries.select(*[F.col(x).alias("q_" + x) for x in ROW_KEY]), QKEY, "left_semi")
    order = [_is_self().desc()]
    with_centre_q = q.filter(F.col("op_center").isNotNull())
    with_centre_c = c.filter(F.col("op_center").isNotNull())
    same = knn(with_centre_q, with_centre_c, QKEY, CKEY, k, group=["op_center"], order=order, error=error)
    same = same.withColumn("same_centre", F.lit(True))
    # how many same-centre rows each query has (at most k were kept)
    sizes = with_centre_c.groupBy("op_center").agg(F.count(F.lit(1)).alias("m"))
    qm = q.join(sizes, "op_center", "left").select(*QKEY, "op_center", "v", F.coalesce("m", F.lit(0)).alias("m"))
    short = qm.filter(F.col("m") < k)
    # the best k + m of all rows hold at least k rows of other centres
    widest = short.agg(F.max("m")).first()[0]
    if widest is None:
        return same
    near_all = knn(short.select(*QKEY, "v"), c.select(*CKEY, "v"), QKEY, CKEY, k + int(widest), order=order, error=error)
    centre_of = c.select(*CKEY, F.col("op_center").alias("c_centre"))
    others = near_all.join(centre_of, CKEY, "left").join(short.select(*QKEY, "op_center", "m"), QKEY) \
        .filter(~F.coalesce(F.col("c_centre") == F.col("op_center"), F.lit(False)))
    w = Window.partitionBy(*QKEY).orderBy("rank")
    others = others.withColumn("__j", F.row_number().over(w)).filter(F.col("__j") <= k - F.col("m")).select(
        *QKEY, *CKEY, "distance", F.lit(False).alias("same_centre"), (F.col("m") + F.col("__j") - 1).alias("rank"),
    )
    return same.unionByName(others)


def similar_cycles(master: DataFrame, features: list[str] = SCORING_FEATURES, k: int = 100) -> DataFrame:
    """For each master cycle, its ``k`` most similar master rows after itself (ranks 0 to k)."""
    m = number_copies(master)
    vec = standardized(m, features)
    queries = m.filter("dup = 1").select(*ROW_KEY)
    r = ranked_similar(vec, queries, k + 1)
    return r.select(F.col("q_circuit").alias("query_circuit"), F.col("q_year").alias("query_year"),
                    F.col("c_circuit").alias("circuit"), F.col("c_year").alias("year"), "distance", "rank")


def similar_cycles_by_centre(master: DataFrame, features: list[str] = SCORING_FEATURES, k: int = 100) -> DataFrame:
    """As :func:`similar_cycles`, with the query's own operating centre ranked first."""
    m = number_copies(master)
    vec = standardized(m, features, ["op_center"])
    queries = m.filter("dup = 1").select(*ROW_KEY)
    r = ranked_by_centre(vec, queries, k + 1)
    return r.select(F.col("q_circuit").alias("query_circuit"), F.col("q_year").alias("query_year"),
                    F.col("c_circuit").alias("circuit"), F.col("c_year").alias("year"), "distance",
                    "same_centre", "rank")


def comparable_circuits(master: DataFrame, latest: DataFrame, k: int = 100, error: float = 0.0) -> DataFrame:
    """Up to ``k`` comparable past cycles per circuit under the trim, removal and brush lists.

    ``latest`` holds the query rows (``ROW_KEY``). Each list ranks master rows in centre order
    with the query row itself left out; the three lists are put side by side by position.
    With an ``error``, neighbours are found approximately (see :func:`knn`).
    """
    m = number_copies(master)
    lists = {"Trim": TRIM_FEATURES, "Removal": REMOVAL_FEATURES, "Brush": BRUSH_FEATURES}
    scores = standard_scores(m, SCORING_FEATURES)  # holds the features of all three lists
    out = None
    for name, feats in lists.items():
        vec = standardized(m, feats, ["op_center"], scores)
        r = ranked_by_centre(vec, latest, k + 1, error).filter(~_is_self())
        w = Window.partitionBy(*QKEY).orderBy("rank")
        r = r.withColumn("Compare_Order", F.row_number().over(w)).filter(F.col("Compare_Order") <= k).select(
            *QKEY, "Compare_Order", F.col("c_circuit").alias(f"{name}_Circuit_Name"),
            F.col("c_year").alias(f"{name}_Circuit_Name_year"),
        )
        out = r if out is None else out.join(r, QKEY + ["Compare_Order"], "full")
    cols = []
    for n in lists:
        cols += [F.col(f"{n}_Circuit_Name"), F.col(f"{n}_Circuit_Name_year")]
    return out.select(
        "Compare_Order", pack_cycle(F.col("q_circuit"), F.col("q_year")).alias("Circuit_Name"),
        F.col("q_year").alias("yr"), *cols,
    )


def zero_filled(master: DataFrame, features: list[str]) -> DataFrame:
    """Feature columns with null and infinity set to 0."""
    return master.select(*[c for c in master.columns if c not in features],
                         *[zero_if_missing(F.col(f).cast("double")).alias(f) for f in features])
