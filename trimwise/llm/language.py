"""Language identification by character language models with interpolated Kneser-Ney smoothing.

A model is learned for each language from labelled texts. Probabilities lie in sorted arrays of n-gram hashes.
A text gets the language whose model needs the fewest nats per character; a limit per language, calibrated
on the labelled texts, tells when not even the best model fits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trimwise.llm.words import mix, slices
from trimwise.llm.worker import kept, tidy

ORDER, DISCOUNT, UNKNOWN = 4, 0.75, "und"
FIT_DOCUMENTS = 2000
SLICE_BYTES = 500_000  # of text judged at once; each takes some 300 bytes of memory


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case form of each character, in 16 bits; whatever is no letter becomes a space.

    Letters above U+FFFF share the 6,400 codes that are kept for private use and so belong to no letter."""
    fold = lambda c: c if c < 1 << 16 else 0xE000 + c % 6400
    return np.array([fold(ord(chr(c).lower()[0])) if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts, each text after one space and runs of non-letters as one; where each begins."""
    joined = [np.frombuffer(f" {t or ''}".encode("utf-32-le", "replace"), np.uint32) for t in texts.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(j) for j in joined])])
    codes = np.concatenate(joined) if joined else np.zeros(0, np.uint32)
    codes = _letters()[codes]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    keep[bounds[:-1]] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def gram_hashes(columns: list[np.ndarray]) -> np.ndarray:
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for c in columns:
        out = mix((out ^ c.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15))
    return out


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique, at = np.unique(keys, return_inverse=True)
    return unique, np.bincount(at, values, len(unique)), np.bincount(at, minlength=len(unique))


class CharacterModels:
    """``languages`` and, for each n-gram length, log-probabilities and back-off weights of every model."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: per language, distinct n-grams of length ORDER (one row each) and how often each occurs."""
        self.languages = sorted(counts)
        if not counts:
            return
        self.size = len(np.unique(np.concatenate([g.ravel() for g, _ in counts.values()]))) + 1
        shape = len(self.languages)
        raw = []
        for name in self.languages:
            grams, weight = counts[name]
            levels = {}
            for n in range(ORDER, 0, -1):
                keys, first = np.unique(gram_hashes(list(grams.T)), return_index=True)
                order = np.argsort(gram_hashes(list(grams.T)), kind="stable")
                total = np.add.reduceat(weight[order], np.searchsorted(gram_hashes(list(grams.T))[order], keys))
                grams = grams[first]
                context = gram_hashes(list(grams.T)[:-1]) if n > 1 else np.zeros(len(grams), np.uint64)
                contexts, sums, kinds = _sums(context, total)
                at = np.searchsorted(contexts, context)
                levels[n] = (keys, np.maximum(total - DISCOUNT, 0) / sums[at], contexts, DISCOUNT * kinds / sums, grams)
                grams, weight = grams[:, 1:], np.ones(len(grams))  # shorter n-grams count distinct continuations
            raw.append(levels)
        self.levels: dict[int, tuple] = {}
        for n in range(1, ORDER + 1):
            every = np.concatenate([levels[n][4] for levels in raw])
            keys, first = np.unique(gram_hashes(list(every.T)), return_index=True)
            every = every[first]
            context = gram_hashes(list(every.T)[:-1]) if n > 1 else np.zeros(len(every), np.uint64)
            contexts = np.unique(context)
            shorter = np.exp(self.losses([c for c in every.T[1:]])) if n > 1 else np.full((len(every), shape), 1 / self.size)
            direct, back = np.zeros((len(keys), shape)), np.ones((len(contexts), shape))
            for k, levels in enumerate(raw):
                own, p, own_contexts, weight, _ = levels[n]
                direct[np.searchsorted(keys, own), k] = p
                back[np.searchsorted(contexts, own_contexts), k] = weight
            total = direct + back[np.searchsorted(contexts, context)] * shorter
            self.levels[n] = (keys, np.log(total).astype(np.float32), contexts, np.log(back).astype(np.float32))

    def losses(self, columns: list[np.ndarray]) -> np.ndarray:
        """Log-probability of the last column after the others, by each model."""
        out, todo = np.zeros((len(columns[0]), len(self.languages)), np.float32), np.arange(len(columns[0]))
        for n in range(len(columns), 0, -1):
            keys, log_p, contexts, log_back = self.levels[n]
            now = [c[todo] for c in columns[len(columns) - n:]]
            hashes = gram_hashes(now)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[at] == hashes
            out[todo[hit]] += log_p[at[hit]]
            todo, now = todo[~hit], [c[~hit] for c in now]
            if not len(todo):
                return out
            context = gram_hashes(now[:-1]) if n > 1 else np.zeros(len(todo), np.uint64)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[at] == context
            out[todo[known]] += log_back[at[known]]
        out[todo] -= np.log(self.size)
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text by each model, and the number of its letters."""
        codes, first = characters(texts)
        padded = np.concatenate([np.full(ORDER - 1, 32, np.uint32), codes])
        log_p = self.losses([padded[k: k + len(codes)] for k in range(ORDER)])
        sums = np.add.reduceat(log_p.astype(np.float64), first[:-1]) if len(texts) else log_p
        letters = np.add.reduceat((codes != 32).astype(np.int64), first[:-1]) if len(texts) else np.zeros(0, int)
        return -sums / np.diff(first)[:, None], letters


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
          documents: int = FIT_DOCUMENTS) -> CharacterModels:
    """Models from about ``documents`` whole texts per language, chosen by the hash of ``key_col``.

    Rows with a null text or language teach nothing; without any labelled text there are no languages, and all texts are ``und``."""
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(key_col), F.lit(1 << 20)).alias("draw"))
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return CharacterModels({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, documents / n)])
    rows = rows.filter(F.col("draw") < share[F.col("lang")] * (1 << 20)) if max(sizes.values()) > documents else rows

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for batch in batches for rows in slices(batch, "text", 8 * SLICE_BYTES)):
            for lang in batch.column("lang").unique().to_pylist():
                part = batch.filter(pc.equal(batch.column("lang"), lang))
                codes, _ = characters(part.column("text"))
                padded = np.concatenate([np.full(ORDER - 1, 32, np.uint32), codes]).astype(np.uint64)
                packed = sum(padded[k: k + len(codes)] << np.uint64(16 * k) for k in range(ORDER))
                grams, n = np.unique(packed, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = rows.select("lang", "text").mapInArrow(tidy(counted), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").cast("double").alias("n")).toPandas()
    unpacked = {lang: (np.stack([(part["gram"].to_numpy().view(np.uint64) >> np.uint64(16 * k)) & np.uint64(0xFFFF) for k in range(ORDER)], axis=1).astype(np.uint32), part["n"].to_numpy()) for lang, part in counts.groupby("lang")}
    models = CharacterModels(unpacked)
    fits = identify(rows.withColumn("id", F.lit(0)), models, "id").filter("letters >= 20").groupBy("lang_pred")
    fits = fits.agg(F.percentile_approx("nats", 0.999, 1000), F.stddev_pop("nats")).collect()
    models.limits = {r[0]: r[1] + 5 * r[2] + 0.5 for r in fits}
    return models


def identify(docs: DataFrame, models: CharacterModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``lang_pred``, ``score``, ``nats`` (per character), ``letters`` and ``rejected``.

    ``score`` is the probability of the language among those learned, judged as if at most 50 characters had been
    seen. Ties go to the language that sorts first. ``rejected`` marks texts that fit no model, by the limits found in training. A text that is null or has no
    letter gets ``und`` and score 0 and is rejected too. Without any model, every text is ``und``, and only those without letters are rejected. Other columns are ignored.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(models), uuid.uuid4().hex

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = kept(key, lambda: shared.value)
        names, limits = np.array(models.languages), getattr(models, "limits", {})
        limit = np.array([limits.get(x, np.inf) for x in models.languages])
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                if not models.languages:
                    codes, first = characters(rows.column("text"))
                    letters = np.diff(np.concatenate([[0], np.cumsum(codes != 32)])[first])
                    nothing = np.zeros(rows.num_rows)
                    yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array([UNKNOWN] * rows.num_rows), pa.array(nothing), pa.array(nothing), pa.array(letters), pa.array(letters == 0)],
                                                     [id_col, "lang_pred", "score", "nats", "letters", "rejected"])
                    continue
                nats, letters = models.cross_entropy(rows.column("text"))
                best = nats.argmin(axis=1)
                least = nats[np.arange(len(best)), best]
                weight = np.exp((least[:, None] - nats) * np.minimum(letters, 50)[:, None])
                none = letters == 0
                yield pa.RecordBatch.from_arrays([
                    rows.column("id"), pa.array(np.where(none, UNKNOWN, names[best])), pa.array(np.where(none, 0.0, 1 / weight.sum(axis=1))),
                    pa.array(least), pa.array(letters), pa.array(none | (letters >= 20) & (least > limit[best]))], [id_col, "lang_pred", "score", "nats", "letters", "rejected"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(tidy(identified), f"{id_col} {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double, nats double, letters long, rejected boolean")


def held_out(key: Column) -> Column:
    """True for the third of all keys that training never sees."""
    return F.crc32(key.cast("string")) % 3 == 1
