"""Tokenising documents and packing them into training sequences of a fixed length.

Packing is best-fit decreasing: the longest piece first, each into the fullest sequence that still has
room. Pieces of one length are interchangeable, so the plan needs only the number of pieces of each length,
a table no longer than the sequence length. The plan places them in runs, and each piece finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trimwise.llm.graph import stored
from trimwise.llm.worker import kept, tidy


class WordEncoder:
    """Token ids of words, 32 bits each, little-endian, for vocabularies whose tokens never span white space.

    Each word is encoded once and remembered, until the known ones take about ``limit`` bytes and it starts afresh.
    """

    def __init__(self, vocabulary: str, limit: int = 100_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(vocabulary), limit
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if self.size > self.limit:
            self.known, self.size = {}, 0
        new = list(set().union(*split).difference(self.known))
        codes = [c.ids for c in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        flat, at = np.fromiter(chain.from_iterable(codes), "<u4").tobytes(), 0
        self.size += len(flat) + sum(map(len, new)) + 180 * len(new)
        for word, code in zip(new, codes):
            self.known[word] = flat[at: at + 4 * len(code)]
            at += 4 * len(code)
        return [b"".join(map(self.known.__getitem__, t)) for t in split]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per piece of a document: ``id_col``, ``piece``, ``start``, ``length`` and ``ids`` (32-bit little-endian).

    A document is its token ids by the vocabulary file ``tokenizer`` (see :class:`WordEncoder`) and then
    ``end_id``; a null text counts as empty. Only documents of over ``capacity`` tokens are cut.
    """
    with open(tokenizer, encoding="utf-8") as f:
        text = f.read()
    vocabulary, key = docs.sparkSession.sparkContext.broadcast(text), hashlib.sha256(text.encode()).hexdigest()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = kept(key, lambda: WordEncoder(vocabulary.value)), np.uint32(end_id).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows, out = batch.slice(at, 100), []
                texts = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                for name, ids in zip(rows.column("id").to_pylist(), texts):
                    ids += end
                    for piece, begin in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[begin: begin + 4 * capacity]
                        out.append((name, piece, begin // 4, len(part) // 4, part))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (rows.column("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()))], [id_col, "piece", "start", "length", "ids"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(tidy(pieces), f"{id_col} {docs.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Sequences with room left, in a segment tree over the room: the tightest fit takes logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Room, first number and count of a run of sequences with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:  # up from right children, then to the next subtree on the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        run = self.runs[room].pop()
        self._mark(room)
        return room, *run

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node >>= 1
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces: (length, rank from, rank to, pieces per sequence, first sequence, offset)."""
    plan, space, sequences = [], OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = space.take(length)
            if not found:
                new = -(-left // (capacity // length))
                found, sequences = (capacity, sequences, new), sequences + new
            room, first, count = found
            each = min(room // length, left)
            used = min(count, left // each)
            plan.append((length, rank, rank + used * each, each, first, capacity - room))
            space.add(room - each * length, first, used)
            space.add(room, first + used, count - used)
            rank, left = rank + used * each, left - used * each
    return plan


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and its place there, without gaps.

    ``length`` must lie between 1 and ``capacity``. Other columns stay as they are. Which of several pieces of
    equal length gets which place is arbitrary. No rows in, no rows out.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task)), pa.array(nth)], [*batch.schema.names, "__task", "__nth"])

    # stored first: if Python code makes the pieces, numbering them in the same tasks would double the worker processes
    spark, pieces = pieces.sparkSession, stored(pieces)
    schema = StructType([*pieces.schema.fields, StructField("__task", LongType()), StructField("__nth", LongType())])
    pieces = stored(pieces.mapInArrow(tidy(numbered), schema))
    counts = stored(pieces.groupBy("length", "__task").agg(F.count(F.lit(1)).alias("__n")))
    plan = packing_plan({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("__n")).collect()}, capacity)
    places = spark.createDataFrame(plan, "length long, __from long, __to long, __each long, __first long, __used long")
    before = F.coalesce(F.sum("__n").over(Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = pieces.join(counts.select("length", "__task", before.alias("__before")), ["length", "__task"]).withColumn("__rank", F.col("__nth") + F.col("__before"))
    at = F.col("__rank") - F.col("__from")
    # the plan's size depends on the capacity, not on the number of pieces
    placed = ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to")))
    return placed.select(*[pieces[c] for c in pieces.columns if not c.startswith("__")],
                         (F.col("__first") + F.floor(at / F.col("__each"))).cast("long").alias("sequence_id"),
                         (F.col("__used") + at % F.col("__each") * pieces["length"]).cast("long").alias("offset"))
