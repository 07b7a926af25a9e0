"""Compression of vectors into short codes: one codebook per part of the vector, one byte per part.

Components become integers, so every step is exact and reruns agree to the last bit. Inner products use the
float64 routines of BLAS: integers are split into limbs so small that no sum of products reaches 2**53, and the
products of the limbs are put together in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
ROWS = 8192  # compared with a codebook at once


def _limbs(m: np.ndarray, width: int) -> list[np.ndarray]:
    out = []
    while m.size and max(m.max(), -m.min()) >= 1 << width:
        out.append((m & ((1 << width) - 1)).astype(np.float64))
        m = m >> width
    return [*out, m.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact if the result fits 64 bits."""
    width = (53 - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, width)):
        for j, y in enumerate(_limbs(b, width)):
            if (i + j) * width < 64:
                out += (x @ y.T).astype(np.int64) << (i + j) * width
    return out


def nearest_entries(x: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x``, the first of the nearest rows of ``codebook`` and the squared distance to it."""
    distance = (codebook * codebook).sum(axis=1) - 2 * exact_products(x, codebook)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(x)), best] + (x * x).sum(axis=1)


def _quantised(batch: pa.RecordBatch, scale: int, dimensions: int | None = None) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows of ``batch`` with a usable vector, and their components as integers, one row each."""
    lists = batch.column("vector")
    length = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(lists).cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(length)
    wrong = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    good = (length > 0) & (wrong[ends] == wrong[ends - length])
    if dimensions:
        good &= length == dimensions
    whole = np.floor(values[np.repeat(good, length)] * scale)
    if len(whole) and np.abs(whole).max() ** 2 * 4 * length.max() >= 2.0 ** 62:
        raise ValueError("vectors have components so large that squared distances exceed 64 bits")
    return batch.filter(pa.array(good)), whole.astype(np.int64)


def _rows(vectors: DataFrame, vector_col: str, *others: str) -> DataFrame:
    return vectors.select(F.col(vector_col).alias("vector"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks as integers, by part, entry and position within the part.

    Each component x counts as floor(``scale`` * x). The vectors with the smallest ids are the first entries; each round
    moves an entry to the rounded-down mean of the parts nearest to it. Entries that nothing is nearest to stay.
    Vectors that are null or empty, hold null or non-finite components, or differ in length from the one with the smallest
    id are left out. Rows with the same id are taken in the order of their components. Without any vector there are no entries.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _quantised(batch, scale)
            size = pc.list_value_length(rows.column("vector")).to_numpy(zero_copy_only=False)
            x = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(x))
            yield pa.RecordBatch.from_arrays([rows.column("c0"), x], ["id", "x"])

    rows = _rows(vectors, vector_col, id_col)
    first = rows.mapInArrow(whole, f"id {rows.schema['c0'].dataType.simpleString()}, x array<long>")
    seeds = [r.x for r in first.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).collect()]
    if not seeds:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(seeds[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    seeds = [s for s in seeds if len(s) == size]
    books = np.array(seeds, np.int64).reshape(len(seeds), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(rows, books, scale)
    return books


def _moved(rows: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks after one round over all vectors."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)  # the last one counts
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = _quantised(batch.slice(at, ROWS), scale, parts * width)[1].reshape(-1, parts, width)
                for p in range(parts):
                    best, _ = nearest_entries(x[:, p], books[p])
                    np.add.at(sums[p], best, np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["cell", "total"])

    totals = rows.select("vector").mapInArrow(summed, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, total in totals:  # as many as the codebooks have numbers, whatever the table
        sums[cell] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def encode(vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
           keep: str = "label", scale: int = SCALE) -> DataFrame:
    """Per vector: ``id_col``, ``keep``, ``code`` (the index of the nearest entry of each part, two hex digits each) and
    ``error`` (squared distances summed over the parts). Vectors left out of the codebooks have no row; other columns are ignored."""
    parts, entries, width = codebooks.shape

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if entries else ():
            for at in range(0, batch.num_rows, ROWS):
                rows, x = _quantised(batch.slice(at, ROWS), scale, parts * width)
                found = [nearest_entries(x.reshape(-1, parts, width)[:, p], codebooks[p]) for p in range(parts)]
                code = np.stack([best for best, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                codes = pa.array([code[k: k + 2 * parts] for k in range(0, len(code), 2 * parts)], pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("c0"), rows.column("c1"), codes, pa.array(sum(d for _, d in found))], [id_col, keep, "code", "error"])

    rows = _rows(vectors, vector_col, id_col, keep)
    kinds = [rows.schema[c].dataType.simpleString() for c in ("c0", "c1")]
    return rows.mapInArrow(encoded, f"`{id_col}` {kinds[0]}, `{keep}` {kinds[1]}, code string, error long")


def decode(codes: list[str], codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vectors that ``codes`` stand for."""
    index = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(-1, len(codebooks))
    return np.concatenate([book[index[:, p]] for p, book in enumerate(codebooks)], axis=1) / scale


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, in order, as decimal text with commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
