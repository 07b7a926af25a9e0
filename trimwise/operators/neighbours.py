"""Exact k-nearest neighbours by Euclidean distance, without pairing every query with every candidate.

Queries and candidates carry a feature vector ``v`` (array of doubles). Each candidate belongs to the cell of its
nearest pivot, a candidate drawn by hash. A query first meets the nearest cells that together hold ``k`` candidates, which
bounds the distance of its k-th neighbour. It then meets just the cells that can hold anything within that
distance: a cell lies beyond the half-way plane between its pivot and the query's own, and within its radius. Both bounds use
all features. Large cells are dealt into parts, so no cell is the work of one task.

``group`` columns restrict candidates to the query's group (an equi-key such as operating centre).
Per query the ``k`` best are kept with a window limit that Spark applies before the shuffle, so
the exchange carries at most ``k`` rows per query per task. Distances are rounded to ``ROUND``
decimals before ranking so that ties do not depend on float summation order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trimwise.session import cut_lineage

ROUND = 9
SLACK = 1e-7  # above any rounding error of a bound
MAX_PIVOTS = 4096
PART_ROWS = 20_000  # candidates of a cell that one task compares
TASK_ROWS = 1_000  # candidates per task on average; sized by its input alone, a task would get far more pairs than it can compare
BROADCAST_GROUPS = 100
# Groups of at most this many times k candidates are compared in full (without any group, the
# candidate side is then small enough to broadcast).
SMALL_GROUP_FACTOR = 4


def unpacked(df: DataFrame, vector: str, size: int) -> DataFrame:
    """``df`` with a column for each of the ``size`` places of ``vector`` in its stead.

    Plain columns without nulls keep the code for a distance short; over arrays it grows too long for the JVM to compile."""
    places = [F.coalesce(F.get(vector, F.lit(i)), F.lit(math.nan)).alias(f"{vector}{i}") for i in range(size)]
    return df.select(*[c for c in df.columns if c != vector], *places)


def euclidean(a: str, b: str, size: int) -> Column:
    """Euclidean distance between two :func:`unpacked` vectors."""
    apart = [F.col(f"{a}{i}") - F.col(f"{b}{i}") for i in range(size)]
    return F.sqrt(sum((x * x for x in apart), F.lit(0.0)))


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` to each pivot."""
    out = np.zeros((len(x), len(pivots)))
    for i in range(pivots.shape[1]):
        out += (x[:, i, None] - pivots[:, i]) ** 2
    return np.sqrt(out)


def least_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Per row of ``x`` and pivot, a lower bound on the distance to any point that is nearest to that pivot."""
    d = distances(x, pivots)
    own = d.argmin(axis=1)
    apart = distances(pivots[own], pivots)
    ahead = d ** 2 - d[np.arange(len(x)), own, None] ** 2
    return np.divide(ahead, 2 * apart, out=np.zeros_like(d), where=apart > 0)


def _in_slices(size: int, rows: int = 256):
    return [slice(at, at + rows) for at in range(0, size, rows)]


def _cell_functions(pivots: np.ndarray, reach: int):
    """Column functions: a candidate's cell, a query's first cells, and the others within a distance."""

    @F.pandas_udf("cell int, radius double")
    def cell_of(v: pd.Series) -> pd.DataFrame:
        near = [distances(np.stack(v[part]), pivots) for part in _in_slices(len(v))]
        return pd.DataFrame({"cell": np.concatenate([d.argmin(axis=1) for d in near] or [[]]).astype(np.int32),
                             "radius": np.concatenate([d.min(axis=1) for d in near] or [[]])})

    @F.pandas_udf("array<int>")
    def first_cells(v: pd.Series, cells: pd.Series, sizes: pd.Series) -> pd.Series:
        out = []
        for part in _in_slices(len(v)):
            for d, own, n in zip(distances(np.stack(v[part]), pivots), cells[part], sizes[part]):
                order = np.argsort(d[own], kind="stable")
                out.append(own[order[: np.searchsorted(np.cumsum(n[order]), reach) + 1]])
        return pd.Series(out, dtype=object)

    @F.pandas_udf("array<int>")
    def other_cells(v: pd.Series, cells: pd.Series, radii: pd.Series, first: pd.Series, within: pd.Series) -> pd.Series:
        out = []
        for part in _in_slices(len(v)):
            x = np.stack(v[part])
            for d, least, own, radius, seen, limit in zip(distances(x, pivots), least_distances(x, pivots), cells[part], radii[part], first[part], within[part]):
                near = np.maximum(least[own], d[own] - radius) <= limit * (1 + SLACK) + SLACK
                out.append(np.setdiff1d(own[near], seen))
        return pd.Series(out, dtype=object)

    return cell_of, first_cells, other_cells


def knn(queries: DataFrame, candidates: DataFrame, qkey: list[str], ckey: list[str], k: int,
        group: list[str] | None = None, order: list[Column] | None = None, error: float = 0.0) -> DataFrame:
    """The ``k`` nearest candidates of every query.

    ``queries`` has columns ``qkey`` + ``group`` + ``v``; ``candidates`` has ``ckey`` + ``group`` +
    ``v`` (key names must differ between the sides, and all vectors have one length). ``order`` adds tie-breakers after the rounded
    distance (expressions over both sides' keys); the candidate key breaks any remaining tie.
    With an ``error`` above 0 the search is approximate and meets fewer cells: the distance at each rank is then at most
    1 + ``error`` times the exact one. Returns ``qkey`` + ``ckey`` + ``distance`` + ``rank`` (0-based) for the best ``k`` of each query
    (fewer when its group holds fewer candidates).
    """
    group = group or []
    tie = list(order or []) + [F.col(c).asc_nulls_first() for c in ckey]
    w_rank = Window.partitionBy(*qkey).orderBy(F.col("distance"), *tie)
    q = queries.select(*qkey, *group, F.col("v").alias("__qv"))
    c = candidates.select(*ckey, *group, F.col("v").alias("__cv"))

    def best(scored: DataFrame) -> DataFrame:
        return scored.withColumn("__rn", F.row_number().over(w_rank)).filter(F.col("__rn") <= k).select(*qkey, *ckey, "distance", (F.col("__rn") - 1).alias("rank"))

    def compared(pairs: DataFrame, most: Column | None = None) -> DataFrame:
        distance = euclidean("__qv", "__cv", width)
        if most is not None:  # what lies beyond the bound is dropped as it is met; only the rest is rounded and sorted
            pairs = pairs.filter(distance <= most + SLACK)
        return best(pairs.select(*qkey, *ckey, F.round(distance, ROUND).alias("distance")))

    sizes = c.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.max(F.size("__cv")).alias("width"))
    largest, total, groups, width = (x or 0 for x in sizes.agg(F.max("n"), F.sum("n"), F.count(F.lit(1)), F.max("width")).first())
    if largest <= SMALL_GROUP_FACTOR * k:
        # Small groups are compared in full: each query meets at most a few times k candidates.
        q, c = unpacked(q, "__qv", width), unpacked(c, "__cv", width)
        if group:
            return compared(q.join(c, group))
        # the whole candidate side is proven small here, so it is broadcast to every task
        return compared(q.withColumn("__all", F.lit(0)).join(F.broadcast(c.withColumn("__all", F.lit(0))), "__all"))

    drawn = c.select("__cv").distinct().orderBy(F.xxhash64("__cv"), "__cv").limit(min(MAX_PIVOTS, math.isqrt(total) + 1)).collect()
    pivots = np.unique(np.array([r[0] for r in drawn], dtype=float), axis=0)
    cell_of, first_cells, other_cells = _cell_functions(pivots, k)

    small = (lambda df: F.broadcast(df)) if groups <= BROADCAST_GROUPS else (lambda df: df)
    group, tasks = group + ["__g"], 1 + total // TASK_ROWS
    q, c = q.withColumn("__g", F.lit(0)), c.withColumn("__g", F.lit(0)).withColumn("__in", cell_of("__cv"))
    c = cut_lineage(c.select("*", F.col("__in.cell").alias("__cell"), F.col("__in.radius").alias("__radius")).drop("__in"))
    # at most one row per group and pivot
    cells = cut_lineage(c.groupBy(*group, "__cell").agg(F.count(F.lit(1)).alias("__n"), F.max("__radius").alias("__radius")))
    parts = cells.select(*group, "__cell", F.ceil(F.col("__n") / PART_ROWS).alias("__parts"))
    c = c.drop("__radius").join(small(parts), [*group, "__cell"]).withColumn("__part", F.pmod(F.xxhash64(*ckey), F.col("__parts"))).drop("__parts").repartition(tasks, *group, "__cell", "__part")
    c = unpacked(c, "__cv", width)
    listed = cells.groupBy(*group).agg(F.collect_list(F.struct("__cell", "__n", "__radius")).alias("__cells"))
    q = q.join(small(listed), group)

    def met(q: DataFrame, visited: Column, most: Column | None = None) -> DataFrame:
        bound = [] if most is None else [most.alias("__most")]
        q = unpacked(q.select(*qkey, *group, "__qv", *bound, F.explode(visited).alias("__cell")), "__qv", width).join(small(parts), [*group, "__cell"])
        q = q.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__parts") - 1))).drop("__parts").repartition(tasks, *group, "__cell", "__part")
        return compared(q.join(c, [*group, "__cell", "__part"]), F.col("__most") if bound else None)

    q = q.withColumn("__first", first_cells("__qv", "__cells.__cell", "__cells.__n"))
    near = cut_lineage(met(q, F.col("__first")))
    # the k-th distance so far; a query with fewer than k rows has met its whole group
    farthest = near.groupBy(*qkey).agg(F.max("distance").alias("__farthest"))
    within = F.col("__farthest") / (1 + error)
    others = met(q.join(farthest, qkey), other_cells("__qv", "__cells.__cell", "__cells.__radius", "__first", within), F.col("__farthest"))
    return best(near.drop("rank").unionByName(others.drop("rank")))
