"""Near-duplicate embeddings by collision counting on one-dimensional projections.

Vectors are projected on many random directions. Two vectors collide in a projection if one lies in the
window around the other; similar vectors collide in most. The number of collisions that all but a few similar
pairs reach follows from the similarity and the recall asked for, and pairs that reach it are verified.
To keep the work below all pairs, windows are opened only among vectors on the same side of zero in a
group of projections; there are as many groups as the recall needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.llm.graph import compare_groups, components, paired_blocks, smallest_linked, stored

PROJECTIONS, CELL_ROWS = 32, 64


def search_settings(rows: int, threshold: float, recall: float) -> tuple[int, int, float, int]:
    """Projections in a group, groups, half-width of a window, and collisions that a pair must reach."""
    bits = max(1, math.ceil(math.log2(max(rows, 2) / CELL_ROWS)))
    same_side = 1 - math.acos(threshold) / math.pi
    tables = math.ceil(math.log(1 - recall) / math.log1p(-min(same_side ** bits, 1 - 1e-9)))
    spread = math.sqrt(2 - 2 * threshold)  # of the difference of two projections at the threshold
    hit = math.erf(2 / math.sqrt(2))  # the window reaches two deviations
    least, missed = 0, 0.0
    while (missed := missed + math.comb(PROJECTIONS, least) * hit ** least * (1 - hit) ** (PROJECTIONS - least)) < (1 - recall) / 10:
        least += 1
    return bits, tables, 2 * spread, least


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def link_similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         threshold: float = 0.9, recall: float = 0.97, block: int = 4096) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their cosine in double precision is at least ``threshold``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable by links, and ``kept`` marks that vector. Each
    link is found with probability ``recall`` or more; none is reported below ``threshold``. Vectors that
    are null, empty, zero or hold null or non-finite numbers, and vectors of different sizes, do not link. Equal
    vectors are compared once. Other columns are ignored; ids must be unique integers.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    distinct = rows.filter(usable).groupBy("vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct)
    bits, tables, width, least = search_settings(count := distinct.count(), threshold, recall)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            size = column.value_lengths().to_numpy()
            for n in np.unique(size):
                rows = batch.filter(pa.array(size == n))
                v = rows.column("vector").flatten().to_numpy().reshape(-1, n)
                v = v / np.abs(v).max(axis=1, keepdims=True)
                v = v / np.linalg.norm(v, axis=1, keepdims=True)
                sides = (v @ _directions(n, bits * tables, 1) > 0).reshape(len(v), tables, bits)
                cells = sides @ (1 << np.arange(bits, dtype=np.int64)) + (int(n) << bits)
                yield pa.RecordBatch.from_arrays([
                    rows.column("rep"), rows.column("copies"), pa.array([x.tobytes() for x in v], pa.binary()),
                    pa.array(list(cells), pa.list_(pa.int64()))], ["rep", "copies", "unit", "cells"])

    def compare(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        ids, copies, table, within = rows["rep"], rows["copies"], rows["table"][0], rows["low"][0] == rows["high"][0]
        v = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(ids), -1)
        cells, own = np.stack(rows["cells"]), rows["block"] == rows["low"]
        places = (v @ _directions(v.shape[1], PROJECTIONS, 2)).astype(np.float32)
        left = np.arange(len(v)) if within else np.flatnonzero(own)
        right = left if within else np.flatnonzero(~own)
        links, a, b = np.zeros(len(v), np.int64), [np.zeros(0, int)], [np.zeros(0, int)]
        for at in range(0, len(left), 256):
            queries = left[at: at + 256]
            collisions = np.zeros((len(queries), len(right)), np.uint8)
            for p in range(PROJECTIONS):
                collisions += np.abs(places[queries, p, None] - places[None, right, p]) <= width
            i, j = np.nonzero(collisions >= least)
            i, j = queries[i], right[j]
            if within:
                i, j = i[i < j], j[i < j]
            for part in range(0, len(i), 100_000):
                x, y = i[part: part + 100_000], j[part: part + 100_000]
                near = np.einsum("ij,ij->i", v[x], v[y]) >= threshold
                x, y = x[near], y[near]
                new = ~(cells[x, :table] == cells[y, :table]).any(axis=1)  # a pair counts in its first group
                a.append(x[new])
                b.append(y[new])
        a, b = np.concatenate(a), np.concatenate(b)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = smallest_linked(ids, a, b)
        keep = (links > 0) | (root != ids)
        return {"a": ids[keep], "b": root[keep], "links": links[keep]}

    units = stored(distinct.mapInArrow(projected, "rep long, copies long, unit binary, cells array<long>"))
    met = paired_blocks(units.select("rep", F.posexplode("cells").alias("table", "cell")), ["table", "cell"], "rep", block)
    links = stored(compare_groups(met.join(units, "rep"), ["table", "cell"], compare, "a long, b long, links long", 1 + count * tables // 20_000))
    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    groups = distinct.join(components(links).withColumnRenamed("node", "rep"), "rep", "left").join(counts, "rep", "left")
    out = rows.withColumn("key", F.when(usable, F.col("vector"))).join(groups.withColumnRenamed("vector", "key"), "key", "left")
    component = F.coalesce("component", "rep", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))
