"""Removal of passages that occur more than once in a corpus, word for word.

The search doubles the length from level to level. Of each window of 35 words, the part of half that length with
the smallest hash is looked up first; equal windows always choose equal parts. Windows whose part occurs once
cannot repeat and drop out; the others are extended to twice the part's length and looked up again. No level follows,
as every word of a longer repeat lies in a repeated window of 35 words.

A look-up deals packed hashes by value, after duplicates within a task are gone, so neither a passage found
in a third of all documents nor a very long document burdens one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.llm.graph import stored
from trimwise.llm.words import Words, slices

GROUP_BYTES = 8_000_000
_PACKED = "bucket int, homes binary, keys binary"


def _extreme(values: np.ndarray, n: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each value and the ``n`` - 1 after it, by doubling."""
    size = 1
    while size * 2 <= n:
        values = np.concatenate([pick(values[:-size], values[size:]), values[-size:]]) if len(values) > size else values
        size *= 2
    rest = n - size
    return np.concatenate([pick(values[:-rest], values[rest:]), values[-rest:]]) if 0 < rest < len(values) else values


def _smallest_part(words: Words, window: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the part at each word, smallest part hash of each window, and which windows are whole."""
    parts, _ = words.windows(part)
    whole = np.arange(len(parts)) + window <= np.repeat(words.first[1:], words.counts)
    return parts, _extreme(parts, window - part + 1, np.minimum), whole


def _pack(keys: np.ndarray, homes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of packed (key, home) pairs by bucket; of equal pairs, two are enough to tell a repeat."""
    order = np.lexsort((homes, keys))
    keys, homes = keys[order], homes[order]
    third = np.zeros(len(keys), bool)
    third[2:] = (keys[2:] == keys[:-2]) & (homes[2:] == homes[:-2])
    keys, homes = keys[~third], homes[~third].astype(np.int32)
    at = np.searchsorted((keys >> np.uint64(32)).astype(np.int64) * buckets >> 32, np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(at))
    if len(full):
        yield pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()), pa.array([homes[at[b]: at[b + 1]].tobytes() for b in full], pa.binary()),
            pa.array([keys[at[b]: at[b + 1]].tobytes() for b in full], pa.binary())], ["bucket", "homes", "keys"])


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _repeated(packed: DataFrame) -> DataFrame:
    """(home, keys): per home, its keys that occur at least twice in all of ``packed``."""

    def repeated(table: pa.Table) -> pa.Table:
        keys, homes = _joined(table["keys"], np.uint64), _joined(table["homes"], np.int32)
        order = np.argsort(keys, kind="stable")
        keys, homes = keys[order], homes[order]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[1:] == keys[:-1]
        twice = same[1:] | same[:-1]
        keys, homes = keys[twice], homes[twice]
        order = np.argsort(homes, kind="stable")
        keys, homes = keys[order], homes[order]
        home, at = np.unique(homes, return_index=True)
        ends = [*at[1:], len(keys)]
        return pa.table({"home": pa.array(home, pa.int32()), "keys": pa.array([np.unique(keys[a:b]).tobytes() for a, b in zip(at, ends)], pa.binary())})

    return packed.groupBy("bucket").applyInArrow(repeated, "home int, keys binary")


def _among(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[at] == values


def _kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """Per document, the kept words joined by one space."""
    length = (words.end - words.start)[kept]
    begin = np.cumsum(length + 1) - length - 1
    out = np.full(int((length + 1).sum()), 0x20, np.uint8)
    step = np.repeat(words.start[kept] - begin, length)
    at = np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)
    out[at] = words.data[at + step]
    words_before = np.concatenate([[0], np.cumsum(kept)])[words.first]
    edges = np.concatenate([begin, [len(out)]])[words_before]
    texts = [out[a: max(a, b - 1)].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return pa.array(texts, pa.binary()).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a run of ``window`` words that also starts anywhere else in ``docs``, the same
    document included; a repeated row counts as another document. Windows are judged on the input, so all copies of a passage go. ``kept_text``
    joins the other words by one space. Words are runs of anything but ASCII white space and stay unchanged. A
    null or blank text has no words and an empty ``kept_text``; a text shorter than ``window`` stays whole. Other
    columns are ignored.
    """
    part = (window + 1) // 2
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = 1 + size // GROUP_BYTES, 1 + size // (4 * GROUP_BYTES)
    docs = docs.withColumn("home", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = Words(rows.column("text"))
                own, least, whole = _smallest_part(words, window, part)
                least = np.where(whole, least, np.uint64(0))
                chosen = own == _extreme(least[::-1], window - part + 1, np.maximum)[::-1]
                homes = np.repeat(rows.column("home").to_numpy(), words.counts)
                yield from _pack(own[chosen], homes[chosen], buckets)

    def extended(key, texts: pa.Table, found: pa.Table) -> pa.Table:
        known, out = np.unique(_joined(found["keys"], np.uint64)), []
        for batch in texts.combine_chunks().to_batches() if len(known) else []:
            for rows in slices(batch, "text"):
                words = Words(rows.column("text"))
                _, least, whole = _smallest_part(words, window, part)
                out.append(words.windows(window)[0][whole & _among(least, known)])
        keys = np.concatenate(out) if out else np.zeros(0, np.uint64)
        return pa.Table.from_batches(_pack(keys, np.full(len(keys), key[0].as_py()), buckets), pa.schema([("bucket", pa.int32()), ("homes", pa.binary()), ("keys", pa.binary())]))

    def cleaned(key, texts: pa.Table, found: pa.Table) -> pa.Table:
        known, out = np.unique(_joined(found["keys"], np.uint64)), []
        for batch in texts.combine_chunks().to_batches():
            for rows in slices(batch, "text"):
                words = Words(rows.column("text"))
                hashes, whole = words.windows(window)
                hit = np.flatnonzero(whole & _among(hashes, known))
                cover = np.zeros(len(hashes) + 1, np.int64)
                cover[hit] += 1
                np.subtract.at(cover, hit + window, 1)
                kept = np.cumsum(cover[:-1]) == 0
                left = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
                out.append(pa.table({id_col: rows.column("id"), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(words.counts - left, pa.int64()), "kept_text": _kept_text(words, kept)}))
        return pa.concat_tables(out)

    id_type = docs.schema["id"].dataType.simpleString()
    short = stored(_repeated(docs.select("home", "text").mapInArrow(parts, _PACKED)))
    by_home = docs.groupBy("home")
    full = stored(_repeated(by_home.cogroup(short.groupBy("home")).applyInArrow(extended, _PACKED)))
    return by_home.cogroup(full.groupBy("home")).applyInArrow(cleaned, f"{id_col} {id_type}, n_words long, n_removed long, kept_text string")
