"""Near-duplicate documents: pairs whose sets of word n-grams have a high Jaccard similarity.

Candidates come from a MinHash forest. Each document has one short hash label per tree; sorted, the
labels of a tree form a prefix trie, and documents below one node share a prefix. Prefixes are as long as
they can be while a pair just at the threshold is still found with the chance asked for.
Candidates are then compared on their full n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.llm.graph import compare_groups, components, paired_blocks, smallest_linked, stored
from trimwise.llm.words import Words, mix, slices
from trimwise.llm.worker import tidy

TREES, DEPTH = 16, 8
LOT = 2000
_random = np.random.default_rng(20)
_XOR = _random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
_ODD = _random.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, and where each document's begin. A shorter text is one n-gram."""
    hashes, whole = words.windows(n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    for d in short:
        begin = words.first[d]
        hashes[begin] = mix(np.array([int(np.bitwise_xor.reduce(words.hashes[begin:words.first[d + 1]] * np.arange(1, 2 * words.counts[d], 2).astype(np.uint64)))], np.uint64))[0]
        whole[begin] = True
    counts = np.concatenate([[0], np.cumsum(whole)])[words.first]
    return hashes[whole], counts


def chance(similarity: float, depth: int) -> float:
    """Chance that a pair of this similarity shares a prefix of ``depth`` hashes in one tree at least."""
    return 1 - (1 - similarity ** depth) ** TREES


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix that finds a pair right at the threshold with a chance of ``recall``, or else the shortest."""
    return next((d for d in range(DEPTH, 1, -1) if chance(threshold, d) >= recall), 1)


def _signatures(n: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = Words(rows.column("text"))
                grams, first = ngrams(words, n)
                blank = np.diff(first) == 0
                full = np.flatnonzero(~blank)
                if not len(full):
                    yield pa.RecordBatch.from_arrays([rows.column("id"), pa.nulls(len(blank), pa.int64()), pa.nulls(len(blank), pa.binary())], ["id", "content", "sketch"])
                    continue
                begin = first[full]
                low = (grams >> np.uint64(32)).astype(np.uint32)
                sketch = np.empty((len(full), TREES * DEPTH), np.uint8)
                for k in range(TREES * DEPTH):
                    least = np.minimum.reduceat((low ^ _XOR[k]) * _ODD[k], begin)
                    sketch[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
                order = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
                placed = np.add.reduceat(mix(words.hashes + order.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), words.first[full])
                place = pa.array(np.cumsum(~blank) - 1, mask=blank)
                yield pa.RecordBatch.from_arrays([
                    rows.column("id"), pa.array(placed.view(np.int64)).take(place),
                    pa.array([bytes(x) for x in sketch], pa.binary()).take(place)], ["id", "content", "sketch"])

    return signed


def _alike(sketch: np.ndarray, own: np.ndarray, within: bool, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows whose sketches agree in ``least`` places, and in how many."""
    left = np.arange(len(own)) if within else np.flatnonzero(own)
    right = left if within else np.flatnonzero(~own)
    found = []
    step = max(1, 4_000_000 // (len(right) * sketch.shape[1] + 1))
    for at in range(0, len(left), step):
        rows = left[at: at + step]
        others = right[at:] if within else right
        same = np.count_nonzero(sketch[rows][:, None, :] == sketch[others][None, :, :], axis=2)
        i, j = np.nonzero(same >= least)
        a, b, s = rows[i], others[j], same[i, j]
        keep = a < b if within else slice(None)
        found.append((a[keep], b[keep], s[keep]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3


def _candidates(depth: int, threshold: float):
    def compare(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        tree, within, ids = rows["tree"][0], rows["low"][0] == rows["high"][0], rows["rep"]
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(ids), -1)
        a, b, _ = _alike(sketch, rows["block"] == rows["low"], within, int((threshold - 0.15) * sketch.shape[1]))
        new = np.ones(len(a), bool)
        for t in range(tree):  # a pair counts in the first tree where it meets
            new &= (sketch[a, t * DEPTH: t * DEPTH + depth] != sketch[b, t * DEPTH: t * DEPTH + depth]).any(axis=1)
        root = smallest_linked(ids, a[new], b[new])
        keep = root != ids
        return {"a": ids[keep], "b": root[keep]}

    return compare


def _verify(n: int, threshold: float):
    def compare(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        once = np.unique(rows["rep"], return_index=True)[1]
        rows = {c: v[once] for c, v in rows.items()}  # a repeated row brings its text twice
        ids, copies, own, within = rows["rep"], rows["copies"], rows["block"] == rows["low"], rows["low"][0] == rows["high"][0]
        grams, first = ngrams(Words(pa.array(rows["text"], pa.large_string())), n)
        doc = np.repeat(np.arange(len(ids)), np.diff(first))
        order = np.lexsort((doc, grams))
        grams, doc = grams[order], doc[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
        grams, doc = grams[new], doc[new]
        size = np.bincount(doc, minlength=len(ids))
        # for each distinct n-gram, the documents that hold it stand together from ``begin`` on
        _, begin, count = np.unique(grams, return_index=True, return_counts=True)
        group = np.repeat(np.arange(len(begin)), count)
        mine, starts = np.argsort(doc, kind="stable"), np.concatenate([[0], np.cumsum(size)])
        links, a, b = np.zeros(len(ids), np.int64), [np.zeros(0, int)], [np.zeros(0, int)]
        for i in range(len(ids)) if within else np.flatnonzero(own):
            g = group[mine[starts[i]: starts[i + 1]]]
            width = count[g]
            at = np.repeat(begin[g] - np.cumsum(width) + width, width) + np.arange(width.sum())
            both = np.bincount(doc[at], minlength=len(ids))
            linked = both >= threshold * (size[i] + size - both) - 1e-9
            linked &= np.arange(len(ids)) > i if within else ~own
            j = np.flatnonzero(linked)
            links[i] += copies[j].sum()
            links[j] += copies[i]
            a.append(np.full(len(j), i))
            b.append(j)
        return {"a": ids, "b": smallest_linked(ids, np.concatenate(a), np.concatenate(b)), "links": links}

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    threshold: float = 0.8, recall: float = 0.99, block: int = 1024) -> DataFrame:
    """One row per document: ``id_col``, ``class_id``, ``n_links`` and ``kept``.

    Documents link if the Jaccard similarity of their sets of ``n`` consecutive words is at least
    ``threshold``. ``n_links`` counts all other documents linked directly, copies included.
    ``class_id`` is the smallest id that can be reached by links, and ``kept`` marks that document.
    A text of fewer than ``n`` words counts as a single n-gram. A null, empty or blank text links
    with nothing. A repeated row counts as a copy and gives a row of its own; a row without an id links with nothing. Columns
    other than the two named are ignored; one id must not stand for different texts.

    A pair right at ``threshold`` is found with a chance of ``recall`` at least, whatever other pairs there are.
    Equal texts are compared once. Large groups are compared as pairs of blocks of ``block`` texts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(docs.mapInArrow(tidy(_signatures(n)), "id long, content long, sketch binary"))
    texts = stored(signed.filter("content IS NOT NULL AND id IS NOT NULL").groupBy("content").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch")))
    lots = 1 + texts.count() // LOT

    depth = prefix_length(threshold, recall)
    labels = texts.select("rep", F.posexplode(F.array(*[F.substring("sketch", t * DEPTH + 1, depth) for t in range(TREES)])).alias("tree", "prefix"))
    met = paired_blocks(labels, ["tree", "prefix"], "rep", 4 * block).join(texts.select("rep", "sketch"), "rep")
    edges = stored(compare_groups(met, ["tree", "prefix"], _candidates(depth, threshold), "a long, b long", lots))

    near = components(edges).withColumnRenamed("node", "rep").join(texts.select("rep", "copies"), "rep")
    near = paired_blocks(near, ["component"], "rep", block).join(docs.withColumnRenamed("id", "rep"), "rep")
    links = stored(compare_groups(near, ["component"], _verify(n, threshold), "a long, b long, links long", lots))
    classes = components(links).withColumnRenamed("node", "rep")
    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    texts = texts.select("content", "rep", "copies").join(classes, "rep", "left").join(counts, "rep", "left")
    alone = F.col("content").isNull() | F.col("id").isNull()
    rows = signed.select("id", "content")
    rows = rows.filter(~alone).join(texts, "content").unionByName(rows.filter(alone), allowMissingColumns=True)
    found = F.coalesce("component", "rep", "id")
    return rows.select(F.col("id").alias(id_col), found.alias("class_id"),
                       F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"), found.eqNullSafe(F.col("id")).alias("kept"))
