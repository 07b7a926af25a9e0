"""Links between rows: groups split into pairs of blocks, connected components, stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read again.

    It cuts the lineage, and the loss of an executor costs no more than the running step.
    """
    path = scratch_path(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def paired_blocks(rows: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """The rows of groups of two and more, so arranged that no task needs a whole large group.

    A group of over ``limit`` rows is dealt into blocks by the hash of ``member``, and each pair of
    blocks (``low`` <= ``high``) becomes a group of its own; ``block`` is the row's own block. Each pair of
    rows meets in exactly one of the groups (``keys``, ``low``, ``high``), if rows of one block are compared
    only where ``low`` = ``high``.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return (rows.join(sizes, keys)
            .withColumn("blocks", F.ceil(F.col("size") / limit))
            .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("size", "blocks", "other"))


def compare_groups(rows: DataFrame, keys: list[str], compare: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], schema: str, lots: int) -> DataFrame:
    """``compare`` applied to each group of :func:`paired_blocks`, given its columns as arrays.

    Most groups have few rows, so groups travel in ``lots`` lots by hash, and each lot is one call to Python.
    """
    rows = rows.withColumn("group", F.xxhash64(*keys, "low", "high"))

    def lot(_, table: pd.DataFrame) -> pd.DataFrame:
        table = table.iloc[np.argsort(table["group"].to_numpy(), kind="stable")]
        columns = {c: table[c].to_numpy() for c in table.columns}
        starts = np.flatnonzero(np.diff(columns["group"], prepend=columns["group"][0] - 1))
        out = [compare({c: v[a:b] for c, v in columns.items()}) for a, b in zip(starts, [*starts[1:], len(table)])]
        return pd.DataFrame({c: np.concatenate([x[c] for x in out]) for c in out[0]})

    return rows.groupBy(F.pmod("group", F.lit(lots)).alias("lot")).applyInPandas(lot, schema)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links ``a``-``b`` reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = np.minimum(new, new[new])
        if np.array_equal(new, root):
            return root
        root = new


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest id that the links between positions ``a`` and ``b`` reach."""
    if not len(a):
        return ids
    order = np.argsort(ids)
    place = np.argsort(order)
    return ids[order][local_roots(len(ids), place[a], place[b])][place]


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); the component is its smallest node.

    Alternating star contraction: each step points the neighbours of a node to the smallest among
    them, first the larger ones, then the smaller ones, until every node points straight to its
    component. A step is a grouped minimum and a join, so no node's neighbours are gathered.
    """
    now, before = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()), None
    while True:
        # every link is kept as (larger, smaller)
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        now = stored(small.filter("u <> v").distinct())
        state = now.agg(F.count(F.lit(1)), F.sum(F.col("v").cast("decimal(38,0)")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
