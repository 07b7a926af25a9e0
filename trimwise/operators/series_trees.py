"""Random forests over series of rows.

A trim's rows, one per month, share every feature but the month. Such a series passes a split on a shared feature as a whole
and is cut in two by a split on the last one, so in each node it is one stretch of rows. The labels of a stretch come from
running totals, and a tree costs about as much as one over the trims alone.

Splits are chosen as MLlib chooses them, among up to 31 thresholds a feature.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.functions.shipping import ship_with_tasks
from trimwise.operators.regression_trees import BINS, THRESHOLD_ROWS, drawn_features, thresholds, times_drawn
from trimwise.session import cut_lineage

TREES_PER_TASK = 5
TREES_PER_VOTE = 50


@dataclass
class Series:
    """Series with binned features: ``x`` holds a column per series, ``start`` and ``end`` its rows."""

    x: np.ndarray
    start: np.ndarray
    end: np.ndarray
    place: np.ndarray  # of each row: its series times BINS plus the bin of its last feature, ascending
    y: np.ndarray  # of each row: its label, or a 1 in the column of its class
    row: np.ndarray  # a number that names each row


def series_of(rows: DataFrame, features: list[str], label: str, keys: list[str]) -> DataFrame:
    """One row per series: a number that names it (``series``), the shared features, and its rows as ``steps`` (last feature, label)."""
    *shared, last = features
    named = rows.withColumn("series", F.xxhash64(*keys, *shared))
    return named.groupBy("series", *keys, *shared).agg(F.sort_array(F.collect_list(F.struct(F.col(last).alias("at"), F.col(label).alias("y")))).alias("steps")).select(
        "series", *shared, F.col("steps.at").alias("at"), F.col("steps.y").alias("y"))


def stretches_below(s: Series, at: tuple, feature: np.ndarray, cut: np.ndarray, left: np.ndarray) -> tuple:
    """The stretches ``at`` (series, first row, end, node) in the children of their nodes, which are all split."""
    series, a, b, node = at
    along = feature[node] == len(s.x)
    i, j = np.flatnonzero(~along), np.flatnonzero(along)
    whole = left[node[i]] + (s.x[feature[node[i]], series[i]] > cut[node[i]])
    middle = np.clip(np.searchsorted(s.place, series[j] * BINS + cut[node[j]], "right"), a[j], b[j])
    out = (np.concatenate([series[i], series[j], series[j]]), np.concatenate([a[i], a[j], middle]),
           np.concatenate([b[i], middle, b[j]]), np.concatenate([whole, left[node[j]], left[node[j]] + 1]))
    filled = out[2] > out[1]
    return tuple(c[filled] for c in out)


def best_splits(s: Series, at: tuple, sums: np.ndarray, totals: np.ndarray, drawn: np.ndarray, min_leaf: int) -> tuple:
    """For each node the feature and bin that lower the impurity most, and by how much in all its rows (below 0: none may).

    ``totals`` are running totals over the rows, ``sums`` those of each stretch: number of rows, then labels."""
    series, a, b, node = at
    nodes = len(drawn)
    feature, cut, gain = np.full(nodes, -1), np.zeros(nodes, dtype=np.int64), np.full(nodes, -1.0)
    for column in drawn.T:
        f = column[node]
        i, j = np.flatnonzero(f < len(s.x)), np.flatnonzero(f == len(s.x))
        slot, added = node[i] * BINS + s.x[f[i], series[i]], sums[i]
        if len(j):
            length = b[j] - a[j]
            rows = np.arange(length.sum()) + np.repeat(a[j] - np.cumsum(length) + length, length)
            slot = np.concatenate([slot, np.repeat(node[j], length) * BINS + s.place[rows] % BINS])
            added = np.concatenate([added, totals[rows + 1] - totals[rows]])
        # most bins of small nodes are empty, so only the others are added up
        used = np.bincount(slot, minlength=nodes * BINS) > 0
        slot, used = (np.cumsum(used) - 1)[slot], np.flatnonzero(used)
        below = np.cumsum([np.bincount(slot, v, len(used)) for v in added.T], axis=1)
        of = used // BINS
        first = np.flatnonzero(np.diff(of, prepend=-1))
        last = np.append(first[1:], len(of)) - 1
        before = np.where(first > 0, below[:, first - 1], 0.0)
        total = below[:, last] - before
        here = np.repeat(np.arange(len(first)), last - first + 1)
        below -= before[:, here]
        above = total[:, here] - below
        with np.errstate(divide="ignore", invalid="ignore"):
            kept = (below[1:] ** 2).sum(0) / below[0] + (above[1:] ** 2).sum(0) / above[0] - ((total[1:] ** 2).sum(0) / total[0])[here]
        kept = np.where((below[0] >= min_leaf) & (above[0] >= min_leaf), kept, -1.0)
        most = np.maximum.reduceat(kept, first)
        hit = np.flatnonzero(kept == most[here])
        hit = hit[np.flatnonzero(np.diff(here[hit], prepend=-1))]
        better = most > gain[of[first]]
        n = of[first][better]
        feature[n], cut[n], gain[n] = column[n], used[hit][better] % BINS, most[better]
    return feature, cut, gain


def grow_tree(s: Series, tree: int, seed: int, max_depth: int, wanted: int, min_leaf: int) -> tuple:
    """Grow a tree level by level. Returns its nodes, parents first: feature, bin, left child, gain, and totals (rows, labels, squares)."""
    w = times_drawn(s.row, tree, seed).astype(float)[:, None]
    if not w.any():
        w[:] = 1  # of a handful of rows, none may be drawn
    totals = np.zeros((len(w) + 1, s.y.shape[1] + 2))
    np.cumsum(np.hstack([w, w * s.y, w * (s.y**2).sum(1, keepdims=True)]), axis=0, out=totals[1:])
    rng, levels, made, size, depth = np.random.default_rng([seed, tree]), [], 1, 1, 0
    at = (np.arange(len(s.start)), s.start, s.end, np.zeros(len(s.start), dtype=np.int64))
    while size:
        sums = totals[at[2]] - totals[at[1]]
        drawn_in = sums[:, 0] > 0
        at, sums = tuple(c[drawn_in] for c in at), sums[drawn_in]
        node = np.stack([np.bincount(at[3], v, size) for v in sums.T])
        n = np.maximum(node[0], 1)
        spread = node[-1] - (node[1:-1] ** 2).sum(0) / n
        feature, cut, left, gain = np.full(size, -1), np.zeros(size, dtype=np.int64), np.full(size, -1), np.full(size, -1.0)
        # so little beside the squares is what rounding leaves of equal labels
        is_open = (node[0] >= 2 * min_leaf) & (spread > 1e-12 * node[-1]) & (depth < max_depth)
        if is_open.any():
            number, inside = np.cumsum(is_open) - 1, is_open[at[3]]
            some = (*[c[inside] for c in at[:3]], number[at[3][inside]])
            drawn = drawn_features(rng, int(is_open.sum()), len(s.x) + 1, wanted)
            f, c, g = best_splits(s, some, sums[inside, :-1], totals[:, :-1], drawn, min_leaf)
            won = g > 1e-12 * node[-1, is_open]
            split = np.flatnonzero(is_open)[won]
            feature[split], cut[split], gain[split] = f[won], c[won], g[won] / n[split]
            left[split] = np.arange(len(split)) * 2
        levels.append((feature, cut, np.where(left < 0, -1, left + made), gain, *node))
        inside = feature[at[3]] >= 0
        at = stretches_below(s, tuple(c[inside] for c in at), feature, cut, left)
        size = 2 * int((feature >= 0).sum())
        made, depth = made + size, depth + 1
    return tuple(np.concatenate(c) for c in zip(*levels))


def grow_trees(series: DataFrame, features: list[str], num_trees: int, classes: int, seed: int, max_depth: int, wanted: int, min_leaf: int) -> DataFrame:
    """The nodes of ``num_trees`` trees over :func:`series_of`, of classifiers if there are ``classes``.

    Each task grows a few trees. It holds a byte per series and feature and a few numbers per row."""
    *shared, last = features
    series = cut_lineage(series)
    points = series.select(*shared, F.explode("at").alias(last))
    sample = points.sample(min(1.0, THRESHOLD_ROWS / max(points.count(), 1)), seed).toPandas()
    cuts = [thresholds(sample[f].to_numpy()) for f in features]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.stack([np.searchsorted(c, b[f].to_numpy()) for f, c in zip(shared, cuts)]).astype(np.uint8)
                at, y = np.searchsorted(cuts[-1], np.concatenate(b["at"])).astype(np.uint8), np.concatenate(b["y"]).astype(float)
                size = b["at"].map(len).to_numpy(dtype=np.int64)
                yield pd.DataFrame([(b["series"].to_numpy().tobytes(), size.tobytes(), x.tobytes(), at.tobytes(), y.tobytes())], columns=columns)

    def grow(key, parts):
        name, size = (np.frombuffer(b"".join(parts[c]), np.int64) for c in ("name", "size"))
        x = np.concatenate([np.frombuffer(b, np.uint8).reshape(len(shared), -1) for b in parts["x"]], axis=1)
        at, y = np.frombuffer(b"".join(parts["at"]), np.uint8), np.frombuffer(b"".join(parts["y"]), float)
        end = np.cumsum(size)
        of = np.repeat(np.arange(len(size)), size)
        rows = name[of] + np.arange(len(of)) - (end - size)[of]
        y = (y[:, None] == np.arange(classes)).astype(float) if classes else y[:, None]
        s = Series(x, end - size, end, of * BINS + at, y, rows)
        out = []
        for t in range(key[0] * TREES_PER_TASK, min((key[0] + 1) * TREES_PER_TASK, num_trees)):
            feature, cut, left, gain, *totals = grow_tree(s, t, seed, max_depth, wanted, min_leaf)
            value = np.zeros(len(feature))
            for f in np.unique(feature[feature >= 0]):
                value[feature == f] = cuts[f][cut[feature == f]]
            out.append(pd.DataFrame({"tree": t, "id": np.arange(len(feature)), "feature": feature, "value": value, "left": left, "gain": gain}
                                    | {f"s{i}": v for i, v in enumerate(totals)}))
        return pd.concat(out)

    columns = ["name", "size", "x", "at", "y"]
    packed = cut_lineage(series.mapInPandas(pack, "name binary, size binary, x binary, at binary, y binary"))
    tasks = -(-num_trees // TREES_PER_TASK)
    dealt = packed.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), *columns)
    totals = ", ".join(f"s{i} double" for i in range((classes or 1) + 2))
    return dealt.repartition(tasks, "task").groupBy("task").applyInPandas(
        grow, f"tree int, id int, feature int, value double, left int, gain double, {totals}")


def votes(nodes: DataFrame, rows: DataFrame, features: list[str], num_trees: int) -> DataFrame:
    """``rows`` with the mean over all trees of the labels in the leaf that a row falls in (``votes``, for classifiers one share a class).

    ``nodes`` are those of :func:`grow_trees`. Each task takes the rows, packed as series, through some of the trees."""
    *shared, last = features
    found = nodes.filter("feature >= 0").groupBy("feature").agg(F.sort_array(F.collect_set("value")).alias("v")).collect()
    cuts = [np.array({r.feature: r.v for r in found}.get(f, []), dtype=float) for f in range(len(features))]
    width = len([c for c in nodes.columns if c[0] == "s"]) - 2
    named = rows.withColumn("series", F.xxhash64(*shared))
    series = named.groupBy("series").agg(*[F.first(f).alias(f) for f in shared], F.sort_array(F.collect_set(last)).alias("at"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.stack([np.searchsorted(c, b[f].to_numpy()) for f, c in zip(shared, cuts)]).astype(np.uint8)
                size = b["at"].map(len).to_numpy(dtype=np.int64)
                yield pd.DataFrame([(b["series"].to_numpy().tobytes(), size.tobytes(), x.tobytes(), np.concatenate(b["at"]).astype(float).tobytes())], columns=columns)

    def vote(trees, parts):
        shares = trees[[f"s{i + 1}" for i in range(width)]].to_numpy() / np.maximum(trees[["s0"]].to_numpy(), 1)
        feature, left, cut = trees["feature"].to_numpy(), trees["left"].to_numpy(), np.zeros(len(trees), dtype=np.int64)
        for f, c in enumerate(cuts):
            cut[feature == f] = np.searchsorted(c, trees["value"].to_numpy()[feature == f])
        roots = np.flatnonzero(trees["id"].to_numpy() == 0)
        out = []
        for p in parts.itertuples():
            size = np.frombuffer(p.size_, np.int64)
            end = np.cumsum(size)
            place = np.repeat(np.arange(len(size)), size) * BINS + np.searchsorted(cuts[-1], np.frombuffer(p.at, float))
            s = Series(np.frombuffer(p.x, np.uint8).reshape(len(shared), -1), end - size, end, place, None, None)
            total = np.zeros((len(place), width))
            for first, after in zip(roots, [*roots[1:], len(trees)]):
                f, c, below, share = (v[first:after] for v in (feature, cut, left, shares))
                at = (np.arange(len(size)), s.start, s.end, np.zeros(len(size), dtype=np.int64))
                begin, leaf = np.zeros(len(place), dtype=bool), np.zeros(len(place), dtype=np.int64)
                while len(at[0]):
                    done = f[at[3]] < 0
                    begin[at[1][done]], leaf[at[1][done]] = True, at[3][done]
                    at = stretches_below(s, tuple(v[~done] for v in at), f, c, below)
                total += share[leaf[begin]][np.cumsum(begin) - 1]
            out.append((p.name, total.tobytes()))
        return pd.DataFrame(out, columns=["name", "total"])

    def add_up(parts):
        names, size, at = np.frombuffer(parts["name"][0], np.int64), np.frombuffer(parts["size_"][0], np.int64), np.frombuffer(parts["at"][0], float)
        total = sum(np.frombuffer(b, float) for b in parts["total"]).reshape(-1, width) / num_trees
        return pd.DataFrame({"series": np.repeat(names, size), last: at, "votes": list(total)})

    columns = ["name", "size_", "x", "at"]
    packed = cut_lineage(series.mapInPandas(pack, "name binary, size_ binary, x binary, at binary"))
    tasks = -(-num_trees // TREES_PER_VOTE)
    dealt = packed.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), *columns)
    trees = nodes.withColumn("task", F.expr(f"int(tree div {TREES_PER_VOTE})")).repartition(tasks, "task")
    parts = trees.groupBy("task").cogroup(dealt.repartition(tasks, "task").groupBy("task")).applyInPandas(
        lambda a, b: vote(a.sort_values(["tree", "id"]), b), "name binary, total binary")
    voted = parts.join(packed.drop("x"), "name").groupBy("name").applyInPandas(add_up, f"series long, `{last}` double, votes array<double>")
    return named.join(voted, ["series", last]).drop("series")


ship_with_tasks(sys.modules[__name__])
