"""Many regression forests over one table, grown together.

A model search fits hundreds of trees over the same rows. Here all trees of all forests grow in the same few Spark jobs. As
long as a node holds many rows, its split is chosen from histograms that are counted where the rows lie and then added
up. A node of fewer rows is sent to one task, which grows the rest of that branch. So no task holds more than
``BRANCH_ROWS`` training rows of a tree, and the cost of deep trees goes with their rows, not with tasks times nodes.

Splits are chosen as MLlib chooses them, among up to 31 thresholds a feature, and finished forests are MLlib models.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trimwise.functions.shipping import ship_with_tasks
from trimwise.session import cut_lineage, scratch_path

BINS = 32  # of each feature, as in MLlib
THRESHOLD_ROWS = 10_000  # that thresholds are taken from, as in MLlib
BRANCH_ROWS = 20_000  # a node of more rows is split where the rows lie
ROWS_PER_BATCH = 10_000
TREES_PER_BATCH = 16
MODELS_AT_ONCE = 4
ROWS_PER_TASK = 1_000_000  # of all trees, when branches are grown
SMALL_TREE = 10_000  # a tree of few rows takes as long as one of about this many
POISSON_1 = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))  # how often a row is drawn into a tree's sample


@dataclass(frozen=True)
class Forest:
    """One forest to grow; rows of the fold ``held_out`` are predicted instead of learned from."""

    label: str
    num_trees: int
    max_depth: int
    features_per_split: int
    min_leaf: int
    bootstrap: bool
    held_out: int = -1


@dataclass
class Trunk:
    """The nodes of a tree that are split where the rows lie. The right child follows the left one."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    gain: list[float] = field(default_factory=lambda: [-1.0])
    stats: list[list[float] | None] = field(default_factory=lambda: [None])  # rows, sum and sum of squares, once counted

    def place(self, x: np.ndarray) -> np.ndarray:
        """The node that each row (column of ``x``) reaches."""
        feature, cut, left = np.array(self.feature), np.array(self.cut), np.array(self.left)
        at, rows = np.zeros(x.shape[1], dtype=np.int64), np.arange(x.shape[1])
        while (inner := feature[at] >= 0).any():
            at = np.where(inner, left[at] + (x[feature[at], rows] > cut[at]), at)
        return at

    def is_leaf(self, node: int) -> bool:
        return self.stats[node] is not None and self.feature[node] < 0


def thresholds(values: np.ndarray) -> np.ndarray:
    """Up to 31 thresholds between neighbouring values that cut them into parts of about equal size."""
    found, counts = np.unique(values, return_counts=True)
    cuts = np.arange(len(found) - 1)
    if len(found) > BINS:
        cuts = np.unique(np.searchsorted(np.cumsum(counts), len(values) * np.arange(1, BINS) / BINS))
        cuts = cuts[cuts < len(found) - 1]
    return (found[cuts] + found[cuts + 1]) / 2


def times_drawn(rows: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is drawn into the sample of ``tree``. This depends on the row's number, not on where it lies."""
    z = rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed * 1_000_003 + tree + 1) * 0xD1B54A32D192ED03 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    z ^= z >> np.uint64(31)
    return np.searchsorted(POISSON_1, (z >> np.uint64(11)) / 2.0**53).astype(np.uint8)


def drawn_features(rng: np.random.Generator, nodes: int, features: int, wanted: int) -> np.ndarray:
    """For each node, the features that its split may use."""
    return rng.random((nodes, features)).argsort(1)[:, :wanted]


def histograms(x: np.ndarray, rows: np.ndarray, node: np.ndarray, w: np.ndarray, y: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Number of rows and sum of labels by node, drawn feature and bin."""
    nodes, wanted = drawn.shape
    out, wy = np.empty((nodes, wanted, BINS, 2)), w * y
    for j in range(wanted):
        slot = node * BINS + x[drawn[node, j], rows]
        out[:, j, :, 0] = np.bincount(slot, w, nodes * BINS).reshape(nodes, BINS)
        out[:, j, :, 1] = np.bincount(slot, wy, nodes * BINS).reshape(nodes, BINS)
    return out


def best_splits(counted: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node, the drawn feature and bin whose split lowers the variance most, and by how much (below 0: none may)."""
    left = counted.cumsum(2)
    total = left[:, :1, -1:]
    left = left[:, :, :-1]
    right = total - left
    allowed = (left[..., 0] >= min_leaf) & (right[..., 0] >= min_leaf)
    with np.errstate(divide="ignore", invalid="ignore"):
        kept = left[..., 1] ** 2 / left[..., 0] + right[..., 1] ** 2 / right[..., 0] - total[..., 1] ** 2 / total[..., 0]
        gain = np.where(allowed, kept / total[..., 0], -1.0).reshape(len(counted), -1)
    best = gain.argmax(1)
    return best // (BINS - 1), best % (BINS - 1), gain[np.arange(len(best)), best]


def grow_branch(x: np.ndarray, y: np.ndarray, w: np.ndarray, forest: Forest, depth: int, rng: np.random.Generator):
    """Grow a branch level by level. Returns its nodes, parents first, and the prediction for each row; rows of weight 0 are only predicted."""
    levels, predicted = [], np.empty(len(y))
    rows, node, size, made = np.arange(len(y)), np.zeros(len(y), dtype=np.int64), 1, 1
    while size:
        wr, yr = w[rows], y[rows]
        count = np.bincount(node, wr, size)
        mean = np.bincount(node, wr * yr, size) / np.maximum(count, 1)
        off = yr - mean[node]
        variance = np.bincount(node, wr * off * off, size) / np.maximum(count, 1)
        predicted[rows] = mean[node]
        feature, cut, left, gain = np.full(size, -1), np.zeros(size, dtype=np.int64), np.full(size, -1), np.full(size, -1.0)
        # a variance this small beside the mean is what rounding leaves of equal labels
        open_nodes = np.flatnonzero((count >= 2 * forest.min_leaf) & (variance > 1e-24 * mean**2) & (depth < forest.max_depth))
        if len(open_nodes):
            number = np.full(size, -1)
            number[open_nodes] = np.arange(len(open_nodes))
            inside = number[node] >= 0
            drawn = drawn_features(rng, len(open_nodes), len(x), forest.features_per_split)
            counted = histograms(x, rows[inside], number[node[inside]], wr[inside], off[inside], drawn)
            j, at, lowered = best_splits(counted, forest.min_leaf)
            won = lowered > 1e-12 * variance[open_nodes]
            split = open_nodes[won]
            feature[split], cut[split], gain[split] = drawn[won, j[won]], at[won], lowered[won]
            left[split] = made + 2 * np.arange(len(split))
        levels.append((feature, cut, left, count, mean, variance, gain))
        inside = feature[node] >= 0
        rows, node = rows[inside], node[inside]
        node = left[node] - made + (x[feature[node], rows] > cut[node])
        size = 2 * int((feature >= 0).sum())
        made, depth = made + size, depth + 1
    return [np.concatenate(c) for c in zip(*levels)], predicted


class _Growth:
    """The trees of ``forests`` over ``rows``: features, labels, a ``fold`` and a number (``row``) that names each row."""

    def __init__(self, rows: DataFrame, features: list[str], forests: list[Forest], seed: int):
        rows = rows.select("row", "fold", *features, *sorted({f.label for f in forests}))
        self.features, self.forests, self.seed = features, forests, seed
        self.trees = [i for i, f in enumerate(forests) for _ in range(f.num_trees)]  # the forest of each tree
        n = rows.count()
        # a batch costs about the same for each tree, however few rows it has
        self.rows = rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, n // ROWS_PER_BATCH))
        self.tasks = 1 + len(self.trees) * (n + SMALL_TREE) // ROWS_PER_TASK
        sample = rows.select(*features).sample(min(1.0, THRESHOLD_ROWS / max(n, 1)), seed).toPandas()
        self.thresholds = [thresholds(sample[f].to_numpy()) for f in features]
        self.trunks = [Trunk() for _ in self.trees]
        waiting = {t: [0] for t in range(len(self.trees))} if n > BRANCH_ROWS else {}
        while waiting:
            waiting = self._split_large(waiting)

    def _samples(self):
        """A function from a batch of rows to each tree's sample of it: tree, bins, labels, weights, and which rows are held out."""
        features, forests, trees, seed, cuts = self.features, self.forests, self.trees, self.seed, self.thresholds

        def samples(batch: pd.DataFrame, wanted):
            x = np.stack([np.searchsorted(c, batch[f].to_numpy()) for f, c in zip(features, cuts)]).astype(np.uint8)
            fold, row = batch["fold"].to_numpy(), batch["row"].to_numpy()
            for t in wanted:
                forest = forests[trees[t]]
                y = batch[forest.label].to_numpy(dtype=float)
                known, held = ~np.isnan(y), fold == forest.held_out
                w = times_drawn(row, t, seed) if forest.bootstrap else np.ones(len(y), dtype=np.uint8)
                yield t, x, np.where(known, y, 0.0), w * (known & ~held), known & held

        return samples

    def _split_large(self, waiting: dict[int, list[int]]) -> dict[int, list[int]]:
        """Split the ``waiting`` nodes by tree; returns those of their children that are large too."""
        samples, trunks, forests, trees, seed = self._samples(), self.trunks, self.forests, self.trees, self.seed
        width = len(self.features)

        def drawn(t: int, node: int) -> np.ndarray:
            return drawn_features(np.random.default_rng([seed, t, node]), 1, width, forests[trees[t]].features_per_split)[0]

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for t, x, y, w, _ in samples(batch, waiting):
                    number = np.full(len(trunks[t].feature), -1)
                    number[waiting[t]] = np.arange(len(waiting[t]))
                    node = number[trunks[t].place(x)]
                    rows = np.flatnonzero((node >= 0) & (w > 0))
                    counted = histograms(x, rows, node[rows], w[rows], y[rows], np.stack([drawn(t, v) for v in waiting[t]]))
                    squares = np.bincount(node[rows], w[rows] * y[rows] ** 2, len(waiting[t]))
                    out += [(t, v, c.tobytes(), s) for v, c, s in zip(waiting[t], counted, squares)]
                yield pd.DataFrame(out, columns=["tree", "node", "counted", "squares"])

        def choose(key, parts):
            t, node = key
            counted = sum(np.frombuffer(c).reshape(1, -1, BINS, 2) for c in parts["counted"])
            j, cut, gain = best_splits(counted, forests[trees[t]].min_leaf)
            rows, total = counted[0, 0].sum(0)
            left = counted[0, j[0], :cut[0] + 1, 0].sum()
            return pd.DataFrame([(t, node, drawn(t, node)[j[0]], cut[0], gain[0], rows, total, parts["squares"].sum(), left)])

        found = self.rows.mapInPandas(count, "tree int, node int, counted binary, squares double").groupBy("tree", "node").applyInPandas(
            choose, "tree int, node int, feature int, cut int, gain double, rows double, total double, squares double, left double")
        large: dict[int, list[int]] = {}
        for r in found.orderBy("tree", "node").collect():
            trunk, forest = trunks[r.tree], forests[trees[r.tree]]
            trunk.stats[r.node] = [r.rows, r.total, r.squares]
            if trunk.depth[r.node] >= forest.max_depth or not r.gain > 1e-12 * r.squares / max(r.rows, 1):
                continue
            first, depth = len(trunk.feature), trunk.depth[r.node] + 1
            trunk.feature[r.node], trunk.cut[r.node], trunk.left[r.node], trunk.gain[r.node] = r.feature, r.cut, first, r.gain
            for child, rows in ((first, r.left), (first + 1, r.rows - r.left)):
                for column, value in ((trunk.feature, -1), (trunk.cut, 0), (trunk.left, -1), (trunk.depth, depth), (trunk.gain, -1.0), (trunk.stats, None)):
                    column.append(value)
                if rows > BRANCH_ROWS:
                    large.setdefault(r.tree, []).append(child)
        return large

    def branches(self, finish, schema: str) -> DataFrame:
        """``finish(tree, node, nodes, row numbers, labels, predictions)`` of every branch; the last three are of held-out rows."""
        samples, trunks, forests, trees, seed = self._samples(), self.trunks, self.forests, self.trees, self.seed
        width = len(self.features)

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                row, out = batch["row"].to_numpy(), []
                for t, x, y, w, held in samples(batch, range(len(trees))):
                    at, used = trunks[t].place(x), (w > 0) | held
                    if not used.any():
                        used[0] = True  # so that a tree whose sample is empty still gets its root
                    for node in np.unique(at[used]):
                        leaf = trunks[t].is_leaf(node)
                        here = np.flatnonzero((at == node) & (held if leaf else used))
                        # the held-out rows of a large leaf need no common task
                        out.append((t, node, int(row[0]) if leaf else -1, x[:, here].tobytes(), y[here].tobytes(), w[here].tobytes(), row[here].tobytes()))
                    if len(out) >= TREES_PER_BATCH:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=columns)

        def grow(key, parts):
            t, node, _ = key
            x = np.concatenate([np.frombuffer(b, np.uint8).reshape(width, -1) for b in parts["x"]], axis=1)
            y, w, row = (np.frombuffer(b"".join(parts[c]), kind) for c, kind in (("y", float), ("w", np.uint8), ("row", np.int64)))
            order = np.argsort(row)  # sums of labels then do not depend on the order of arrival
            x, y, w, row = x[:, order], y[order], w[order], row[order]
            if trunks[t].is_leaf(node):
                rows, total, _ = trunks[t].stats[node]
                nodes, predicted = None, np.full(len(y), total / max(rows, 1))
            else:
                nodes, predicted = grow_branch(x, y, w, forests[trees[t]], trunks[t].depth[node], np.random.default_rng([seed, t, node]))
            held = w == 0
            return finish(t, node, nodes, row[held], y[held], predicted[held])

        columns = ["tree", "node", "part", "x", "y", "w", "row"]
        sent = self.rows.mapInPandas(send, "tree int, node int, part long, x binary, y binary, w binary, row binary")
        return sent.repartition(self.tasks, "tree", "node", "part").groupBy("tree", "node", "part").applyInPandas(grow, schema)


def held_out_r2(rows: DataFrame, features: list[str], forests: list[Forest], seed: int) -> list[float]:
    """R squared of each forest over the rows that it holds out."""
    growth = _Growth(rows, features, forests, seed)
    trees = growth.trees

    def predictions(t, node, nodes, row, y, predicted):
        return pd.DataFrame({"forest": np.full(len(row), trees[t]), "row": row, "y": y, "p": predicted})

    each = growth.branches(predictions, "forest int, row long, y double, p double").groupBy("forest", "row").agg(
        F.first("y").alias("y"), F.avg("p").alias("p"))
    error = F.sum((F.col("p") - F.col("y")) ** 2)
    found = each.groupBy("forest").agg((1 - F.try_divide(error, F.var_pop("y") * F.count("y"))).alias("r2")).collect()
    r2 = {r.forest: r.r2 for r in found}
    return [float("nan") if r2.get(i) is None else r2[i] for i in range(len(forests))]


def grow_forests(rows: DataFrame, features: list[str], forests: list[Forest], seed: int) -> list[RandomForestRegressionModel]:
    """The forests as MLlib models over a vector column ``features``."""
    spark = rows.sparkSession
    growth = _Growth(rows, features, forests, seed)
    cuts, trunks, trees = growth.thresholds, growth.trunks, growth.trees

    def node_rows(t, node, nodes, *_):
        if nodes is None:
            return pd.DataFrame(columns=["tree", "node", "size", *NODE])
        feature, cut, left, count, mean, variance, gain = nodes
        value = [cuts[f][c] if f >= 0 else 0.0 for f, c in zip(feature, cut)]
        return pd.DataFrame([(t, node, len(feature), feature, value, left, count, mean, variance, gain)])

    NODE = ["feature", "value", "left", "count", "mean", "variance", "gain"]
    grown = cut_lineage(growth.branches(node_rows, "tree int, node int, size int, feature array<int>, value array<double>, left array<int>, "
                                        "count array<double>, mean array<double>, variance array<double>, gain array<double>"))
    # Node 0 of a branch stands in its place in the trunk. The others follow the trunk, branch by branch.
    free, places = [len(t.feature) for t in trunks], []
    for r in grown.select("tree", "node", "size").orderBy("tree", "node").collect():
        places.append((r.tree, r.node, free[r.tree] - 1))
        free[r.tree] += r.size - 1
    placed = grown.join(F.broadcast(spark.createDataFrame(places, "tree int, node int, shift int")), ["tree", "node"])
    nodes = placed.select("tree", "node", "shift", F.posexplode(F.arrays_zip(*NODE)).alias("i", "n")).select(
        "tree", F.when(F.col("i") == 0, F.col("node")).otherwise(F.col("i") + F.col("shift")).alias("id"), "n.feature", "n.value",
        F.when(F.col("n.left") >= 0, F.col("n.left") + F.col("shift")).otherwise(-1).alias("left"), "n.count", "n.mean", "n.variance", "n.gain")
    top = [(t, i, k.feature[i], float(cuts[k.feature[i]][k.cut[i]]) if k.feature[i] >= 0 else 0.0, k.left[i], n, s / n, max(q / n - (s / n) ** 2, 0.0), k.gain[i])
           for t, k in enumerate(trunks) for i, (n, s, q) in ((i, v) for i, v in enumerate(k.stats) if v)]
    nodes = nodes.unionByName(spark.createDataFrame(top, nodes.schema))
    blank = {n: _blank_forest(spark, n, len(features)) for n in {f.num_trees for f in forests}}
    first = np.cumsum([0] + [f.num_trees for f in forests]).tolist()

    def finish(i: int) -> RandomForestRegressionModel:
        own = nodes.filter(F.col("tree").between(first[i], first[i + 1] - 1)).withColumn("tree", F.col("tree") - first[i])
        return _with_nodes(blank[forests[i].num_trees], own, forests[i])

    with ThreadPoolExecutor(max_workers=MODELS_AT_ONCE) as pool:
        return list(pool.map(finish, range(len(forests))))


def _blank_forest(spark: SparkSession, num_trees: int, width: int) -> RandomForestRegressionModel:
    """An MLlib forest of ``num_trees`` trees without splits."""
    rows = spark.createDataFrame([(Vectors.dense([0.0] * width), 0.0)], ["features", "label"])
    return RandomForestRegressor(numTrees=num_trees, bootstrap=False, seed=0).fit(rows)


def _with_nodes(blank: RandomForestRegressionModel, nodes: DataFrame, forest: Forest) -> RandomForestRegressionModel:
    """``blank`` with the settings of ``forest`` and the given nodes, which take the place of its own in its saved form."""
    model = blank.copy({
        blank.labelCol: forest.label, blank.maxDepth: forest.max_depth, blank.featureSubsetStrategy: str(forest.features_per_split),
        blank.minInstancesPerNode: forest.min_leaf, blank.bootstrap: forest.bootstrap})
    folder = scratch_path(nodes.sparkSession, "forests", uuid.uuid4().hex)
    model.write().save(folder)
    inner, n, mean = F.col("feature") >= 0, F.col("count"), F.col("mean")
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(inner, F.array("value")).otherwise(F.array().cast("array<double>"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    data = F.struct(
        F.col("id").cast("int").alias("id"), mean.alias("prediction"), F.col("variance").alias("impurity"),
        F.array(n, n * mean, n * (F.col("variance") + mean * mean)).alias("impurityStats"), n.cast("long").alias("rawCount"), "gain",
        F.col("left").cast("int").alias("leftChild"), F.when(inner, F.col("left") + 1).otherwise(-1).cast("int").alias("rightChild"), split.alias("split"))
    nodes.select(F.col("tree").cast("int").alias("treeID"), data.alias("nodeData")).write.mode("overwrite").parquet(f"{folder}/data")
    return RandomForestRegressionModel.load(folder)


ship_with_tasks(sys.modules[__name__])
