"""The k-nearest search equals a brute-force search, and group ranks equal row numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trimwise.operators import neighbours
from trimwise.operators.neighbours import distances, knn, least_distances
from trimwise.operators.ranking import rank_in_groups


def _points(n, dims, seed, groups=1):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        v = [round(rng.gauss(0, 2), 1) for _ in range(dims)]
        out.append((i, f"g{i % groups}", v))
    # exact repeats make ties that only the key can break
    out += [(n + j, out[j][1], list(out[j][2])) for j in range(5)]
    return out


def _brute(points, k, grouped):
    best = {}
    for qi, qg, qv in points:
        cands = [(round(math.dist(qv, cv), 9), ci) for ci, cg, cv in points if not grouped or cg == qg]
        best[qi] = sorted(cands)[:k]
    return best


def _run(spark, points, k, grouped, **how):
    df = spark.createDataFrame(points, "id long, g string, v array<double>")
    q = df.select(F.col("id").alias("qid"), "g", "v")
    c = df.select(F.col("id").alias("cid"), "g", "v")
    out = knn(q, c, ["qid"], ["cid"], k, group=["g"] if grouped else None, **how)
    got = {}
    for r in out.orderBy("qid", "rank").collect():
        got.setdefault(r.qid, []).append((r.distance, r.cid))
    return got


@pytest.mark.parametrize("part_rows", [20_000, 5])
def test_knn_matches_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(neighbours, "PART_ROWS", part_rows)  # 5 deals most cells into parts
    pts = _points(300, 3, 1)
    assert _run(spark, pts, 4, False) == _brute(pts, 4, False)


def test_search_drops_what_is_too_far_before_sorting(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 50)
    pts = _points(300, 3, 5)
    assert _run(spark, pts, 4, False) == _brute(pts, 4, False)
    df = spark.createDataFrame(pts, "id long, g string, v array<double>")
    found = knn(df.select(F.col("id").alias("qid"), "v"), df.select(F.col("id").alias("cid"), "v"), ["qid"], ["cid"], 4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join" in line and "<= (__most" in line for line in plan.splitlines())
    assert "RepartitionByExpression" in plan and ", 7\n" in plan


def _correlated(n, seed):
    """Points with 17 features that follow five underlying factors, as cycle features do."""
    rng = np.random.default_rng(seed)
    return rng.standard_normal((n, 5)) @ rng.standard_normal((5, 17)) + 0.1 * rng.standard_normal((n, 17))


def test_cells_leave_most_candidates_out():
    points, k = _correlated(20_000, 4), 101
    pivots, queries = points[:142], points[-200:]
    cell = np.concatenate([distances(p, pivots).argmin(axis=1) for p in np.array_split(points, 20)])
    apart = distances(queries, points)
    kth = np.sort(apart, axis=1)[:, k - 1]
    least = least_distances(queries, pivots)
    assert (least[:, cell] <= apart + 1e-9).all()
    assert (least <= kth[:, None])[:, cell].mean() < 0.35


def test_approximate_search_finds_nine_in_ten(spark):
    pts = [(i, "g", v) for i, v in enumerate(_correlated(1000, 6).tolist())]
    got, exact = _run(spark, pts, 10, False, error=0.05), _brute(pts, 10, False)
    assert all(len(set(got[i]) & set(exact[i])) >= 9 for i in exact)
    assert all(g[0] <= 1.05 * e[0] + 1e-9 for i in exact for g, e in zip(got[i], exact[i]))


def test_knn_within_groups(spark):
    pts = _points(200, 2, 2, groups=3)
    assert _run(spark, pts, 5, True) == _brute(pts, 5, True)


def test_knn_small_groups_compare_in_full(spark):
    pts = _points(20, 2, 3)
    assert _run(spark, pts, 30, False) == _brute(pts, 30, False)


def test_rank_in_groups_matches_row_number_on_skewed_groups(spark):
    # one group holds most rows
    rows = [("hot" if i % 10 else f"g{i % 7}", i * 7919 % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, u long, id long")
    ranked = rank_in_groups(df, ["g"], ["u", "id"], partitions=6)
    w = Window.partitionBy("g").orderBy("u", "id")
    expected = df.withColumn("rn", F.row_number().over(w))
    j = ranked.join(expected, ["g", "u", "id"])
    assert j.count() == 3000
    assert j.filter(F.col("__rank") != F.col("rn")).count() == 0
