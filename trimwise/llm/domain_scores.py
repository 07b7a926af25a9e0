"""Scores of how much a document resembles a target collection rather than the corpus as a whole.

Two bigram models, one of the target texts and one of all texts, share one vocabulary: the most frequent words, and
one word for all others. A document's score is the mean difference of their losses per token (cross-entropy
difference); the lower, the closer to the target. Documents are dealt into two halves by id, and each half is scored
by counts of the other, so a document never helps to predict itself.

Bigrams are counted exactly, in tables that grow with the corpus. Those of two very common words are few and go to every task.
All others travel to the task that counts them, which returns each document's share of the losses; as one of their two
words is not very common, none of them can fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trimwise.llm.graph import stored
from trimwise.llm.words import Words, mix, slices

VOCABULARY, COMMON, PRIOR = 1 << 17, 1024, 50.0
EDGE, OTHER = 0, 1  # numbers of the border of a document and of words outside the vocabulary
TASK_BIGRAMS = 3_000_000
SLICE_BYTES = 3_000_000  # of word numbers, a million words
KINDS = 4  # counts of the target and of all texts in the first half, then those in the second
COUNTS = ", ".join(f"n{k} long" for k in range(KINDS))


@dataclass
class Model:
    """Counts of words, and of bigrams of common words, by kind."""

    words: np.ndarray
    common: np.ndarray
    side: int  # words with smaller numbers are common ones

    def near(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first < self.side) & (second < self.side)

    def losses(self, first: np.ndarray, second: np.ndarray, half: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Losses in nats by the target and by the background model; ``pairs`` counts each bigram by kind."""
        out, size = [], self.words.shape[1]
        total = self.words.sum(axis=1)
        for kind in (0, 1):
            row = 2 * (1 - half) + kind
            single = (self.words[row, second] + 1) / (total[row] + size)
            out.append(-np.log((pairs[row, np.arange(len(row))] + PRIOR * single) / (self.words[row, first] + PRIOR)))
        return np.array(out)


def _sums() -> list[Column]:
    return [F.sum(f"n{k}").alias(f"n{k}") for k in range(KINDS)]


def _counted(keys: np.ndarray, half: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each key among them, and how often each occurs by kind."""
    distinct, at = np.unique(keys, return_inverse=True)
    kinds = [np.bincount(at, (half == h) & (target | whole), len(distinct)) for h in (0, 1) for whole in (False, True)]
    return distinct, at, np.array(kinds).astype(np.int64)


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Rows of stored word numbers, and of each bigram in them the first and second word and the document."""
    for batch in batches:
        for part in slices(batch, "numbers", SLICE_BYTES):
            texts = part.column("numbers").to_pylist()
            low = np.frombuffer(b"".join(t[: len(t) // 3 * 2] for t in texts), np.uint16).astype(np.int64)
            second = low | np.frombuffer(b"".join(t[len(t) // 3 * 2:] for t in texts), np.uint8).astype(np.int64) << 16
            yield part, (np.roll(second, 1), second, np.repeat(np.arange(len(texts)), [len(t) // 3 for t in texts]))


def _flags(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows.column("half").to_numpy(), rows.column("target").to_numpy(zero_copy_only=False)


def numbered(rows: DataFrame, vocabulary: int) -> tuple[DataFrame, int, int]:
    """``rows`` with word ``numbers`` in place of ``text``, three bytes each, EDGE after the last word; how many numbers there are, and all words.

    Numbers follow the frequency of words, so that common words have the smallest ones.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                distinct, n = np.unique(Words(part.column("text")).hashes.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n)], ["key", "n"])

    counts = stored(rows.mapInArrow(words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    counts = counts.withColumn("level", F.floor(F.log2("n") * 16))
    # a level is a step of frequency, and there are never more than a thousand
    levels = counts.groupBy("level").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).orderBy(F.col("level").desc()).collect()
    room = int((np.cumsum([r.words for r in levels]) <= vocabulary).sum())
    top = counts.filter(F.col("level") >= (levels[room - 1].level if room else 1 << 20)).toArrow().sort_by([("n", "descending"), ("key", "ascending")])
    hashes = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = rows.sparkSession.sparkContext.broadcast((hashes[order], order + 2))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found = Words(part.column("text"))
                at = np.minimum(np.searchsorted(known, found.hashes), max(len(known) - 1, 0))
                number = np.where(known[at] == found.hashes, numbers[at], OTHER) if len(known) else np.full(len(at), OTHER)
                used = found.counts > 0
                number = np.insert(number, found.first[1:][used], EDGE)
                low, high = number.astype(np.uint16).tobytes(), (number >> 16).astype(np.uint8).tobytes()
                ends = np.cumsum(np.where(used, found.counts + 1, 0)).tolist()
                packed = [low[2 * a: 2 * b] + high[a:b] for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("half"), pa.array(packed, pa.binary())], ["id", "half", "numbers"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(coded, f"id {kind}, half int, numbers binary"), len(hashes) + 2, sum(r.n for r in levels)


def train(rows: DataFrame, size: int, side: int) -> Model:
    """Counts of the ``size`` words and of bigrams of the first ``side`` of them in ``rows`` (``numbers``, ``half``, ``target``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (first, second, doc) in _numbers(batches):
            near = (first < side) & (second < side)
            key = np.concatenate([second, size + (first * side + second)[near]])
            distinct, _, counts = _counted(key, *(np.concatenate([x[doc], x[doc[near]]]) for x in _flags(part)))
            yield pa.RecordBatch.from_arrays([pa.array(distinct), *map(pa.array, counts)], ["key", *(f"n{k}" for k in range(KINDS))])

    # at most size + side * side rows, whatever the corpus
    found = rows.mapInArrow(counted, f"key long, {COUNTS}").groupBy("key").agg(*_sums()).toArrow()
    counts = np.zeros((KINDS, size + side * side), np.int64)
    for k in range(KINDS):
        counts[k, found["key"].to_numpy()] = found[f"n{k}"].to_numpy()
    return Model(counts[:, :size], counts[:, size:], side)


def score(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          vocabulary: int = VOCABULARY, common: int = COMMON, task_bigrams: int = TASK_BIGRAMS) -> DataFrame:
    """Per document: ``id_col``, ``n_tokens``, ``target_loss``, ``background_loss`` (nats per token) and ``score``, the first less the second.

    Target texts are those whose id is in the column ``id_col`` of ``targets``; the end of a document counts as a token too. A null or blank
    text has no tokens and null losses. Rows without an id or with the same id each get their own score. The
    vocabulary has ``vocabulary`` words at most (up to a million); equally frequent words are all in it or none is. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(id_col), F.lit(2)).cast("int").alias("half"))
    rows, width, words = numbered(rows, vocabulary)
    targets = targets.select(F.col(id_col).alias("id"), F.lit(True).alias("target")).distinct()
    # word numbers take far less room in a shuffle than texts
    rows = stored(rows.join(targets.hint("merge"), "id", "left").select("id", "half", F.coalesce("target", F.lit(False)).alias("target"), "numbers"))
    shared, tasks = rows.sparkSession.sparkContext.broadcast(train(rows, width, common)), 1 + words // task_bigrams
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"lot long, slice long, ids array<{kind}>, tokens binary, docs binary, low binary, high binary, losses binary"
    names = ["lot", "slice", "ids", "tokens", "docs", "low", "high", "losses"]

    def packed(*values) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), None, *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], t) for v, t in zip(values, types)], names)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = shared.value, TaskContext.get().partitionId() << 32
        for part, (first, second, doc) in _numbers(batches):
            number += 1
            half, target = _flags(part)
            near = model.near(first, second)
            known = model.common[:, (first * model.side + second)[near]]
            losses = [np.bincount(doc[near], x, part.num_rows) for x in model.losses(first[near], second[near], half[doc[near]], known)]
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
            yield packed(number % tasks, number, ids, np.bincount(doc, minlength=part.num_rows), None, None, None, np.array(losses))
            code = (first * width + second)[~near]
            lot = (mix(code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(lot, kind="stable")
            doc = (doc << 2 | half[doc] << 1 | target[doc])[~near][order].astype(np.uint32)
            code, lot = code[order], lot[order]
            begin = np.flatnonzero(np.diff(lot, prepend=-1))
            for a, b in zip(begin, np.append(begin[1:], len(order))):
                yield packed(lot[a].item(), number, pa.nulls(1, ids.type), None, doc[a:b], (code[a:b] & 0xFFFFFFFF).astype(np.uint32), (code[a:b] >> 32).astype(np.uint8), None)

    def judged(table: pa.Table) -> pa.Table:
        model, own = shared.value, pc.is_valid(table["tokens"])
        sent = table.filter(pc.invert(own))
        out = [table.filter(own)]
        if len(sent):
            docs, low, high = (np.frombuffer(b"".join(sent[c].to_pylist()), t).astype(np.int64) for c, t in (("docs", np.uint32), ("low", np.uint32), ("high", np.uint8)))
            code, half = high << 32 | low, docs >> 1 & 1
            _, at, counts = _counted(code, half, (docs & 1).astype(bool))
            losses = model.losses(code // width, code % width, half, counts[:, at])
            ends = np.cumsum([len(d) // 4 for d in sent["docs"].to_pylist()])
            for number, nothing, a, b in zip(sent["slice"].to_pylist(), sent["ids"], [0, *ends], ends):
                doc, place = np.unique(docs[a:b] >> 2, return_inverse=True)
                sums = np.array([np.bincount(place, x[a:b]) for x in losses], np.float32)
                out.append(pa.Table.from_batches([packed(0, number, pa.nulls(1, sent["ids"].type), None, doc.astype(np.uint32), None, None, sums)]))
        return pa.concat_tables([t.cast(table.schema) for t in out])

    def added(table: pa.Table) -> pa.Table:
        own = table.filter(pc.is_valid(table["tokens"]))
        n, losses = np.frombuffer(own["tokens"][0].as_py(), np.int64), np.frombuffer(own["losses"][0].as_py()).reshape(2, -1).copy()
        for doc, sums in zip(table["docs"].to_pylist(), table["losses"].to_pylist()):
            if doc is not None:
                losses[:, np.frombuffer(doc, np.uint32)] += np.frombuffer(sums, np.float32).reshape(2, -1)
        none = n == 0
        target, background = losses / np.maximum(n, 1)
        return pa.table({id_col: pc.list_flatten(own["ids"]), "n_tokens": n, **{c: pa.array(x, mask=none) for c, x in (("target_loss", target), ("background_loss", background), ("score", target - background))}})

    sums = rows.mapInArrow(dealt, schema).groupBy("lot").applyInArrow(judged, schema)
    return sums.groupBy("slice").applyInArrow(added, f"`{id_col}` {kind}, n_tokens long, target_loss double, background_loss double, score double")
