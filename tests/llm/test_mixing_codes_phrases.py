"""Source mixing, vector codes and collocations against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trimwise.llm import mixing, queries, vector_codes
from trimwise.llm.phrases import collocations, frequent_prefixes

DOCS = "doc_id long, text string, lang string, source string, n long, size string, start string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, 1, "clash", None) for i, text, lang, source in rows], DOCS)


# --- mixing ---

def _targets(sizes: dict, weights: list[float], share: float, repeats: int) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        out = {s: repeats * sizes[s] if s in full else rest * weight[s] / free for s in names}
        over = {s for s in names if s not in full and out[s] > repeats * sizes[s]}
        if not over:
            return out
        full |= over


def test_mix_meets_its_targets(spark, tmp_path):
    rng = random.Random(3)
    sources = ["a", "B", "é", "\U0001f600", "￮", None, "empty"]
    rows = [(i, " ".join("w" * rng.randint(1, 5) for _ in range(rng.choice([0, 3, 40, 900]))), "en", sources[min(5, int(rng.expovariate(0.7)))]) for i in range(300)]
    rows += [(7, rows[7][1], "en", rows[7][3]), (None, "no id\x0bhere too", "en", None), (900, None, "en", "a"), (901, " \n ", "en", "empty"), (902, "long " * 60_000, "en", "B")]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.source_mix(spark, str(tmp_path)).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id or -1, r["size"]) for r in got) == sorted((i or -1, count(t)) for i, t, *_ in rows)
    sizes: Counter = Counter()
    for _, text, _, source in rows:
        sizes[source] += count(text)
    expected = _targets(sizes, [3, 1, 2], 1.5, 2)
    taken = defaultdict(int)
    for r in got:
        assert r.taken <= 2 * r["size"]
        taken[(r.source_size, round(r.target, 3))] += r.taken
    assert sorted(taken) == sorted({(sizes[s], round(t, 3)) for s, t in expected.items()})
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    again = queries.source_mix(spark, str(tmp_path)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_mix_takes_every_block_before_any_again(spark):
    docs = _docs(spark, [(i, "w " * 700, "en", s) for i, s in enumerate("aaaabbbbbbbbbbbb")])
    streams, targets, spans = mixing.mix(docs, [1.0], share=1.5)
    assert {r.source: r.target for r in targets.collect()} == {"0a": 5600.0, "0b": 11200.0}
    times = Counter()
    for r in spans.collect():
        times.update((r.source, r.start + r.first_word + k) for k in range(r.words))
    assert {n for (s, _), n in times.items() if s == "0a"} == {2} and {n for (s, _), n in times.items() if s == "0b"} <= {1, 2}
    assert len(times) == streams.agg(F.sum("size")).first()[0]


def test_permutation_of_block_numbers(spark):
    for n in (1, 2, 7, 1000):
        numbers = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5).cast("long")).alias("x"))
        found = [r.x for r in numbers.collect()]
        assert sorted(found) == list(range(n))
    assert abs(np.corrcoef(found, range(1000))[0, 1]) < 0.15 and len({(b - a) % 1000 for a, b in zip(found, found[1:])}) > 500


def test_blocks_are_spread_over_shards(spark):
    targets = spark.createDataFrame([("a", mixing.BLOCK_WORDS * 6000, mixing.BLOCK_WORDS * 6000.0), ("b", mixing.BLOCK_WORDS * 3000, mixing.BLOCK_WORDS * 2000.0)], "source string, source_size long, target double")
    drawn = mixing.drawn_blocks(targets, shard_blocks=1000).groupBy("shard", "source").count().collect()
    assert len(drawn) == 18 and all(abs(r["count"] / (6000 / 9 if r.source == "a" else 2000 / 9) - 1) < 0.3 for r in drawn)


# --- vector codes ---

def test_exact_products_of_large_integers():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2 ** 29, 2 ** 29, (50, 7)), rng.integers(-2 ** 29, 2 ** 29, (20, 7))
    assert (vector_codes.exact_products(a, b).astype(object) == a.astype(object) @ b.T.astype(object)).all()


def _compressed(rows: list[tuple], parts=4, entries=256, rounds=4):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], [math.floor(1024 * x) for x in r[1]]))
    whole = [[math.floor(1024 * x) for x in r[1]] for r in kept]
    width = len(whole[0]) // parts
    cut = [[w[p * width: (p + 1) * width] for p in range(parts)] for w in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for v in cut:
                groups[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(books[p])]
    out = []
    for r, v in zip(kept, cut):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        out.append((r[0], "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), r[2]))
    labels = Counter()
    for _, _, error, label in out:
        labels[label] += error
    sha = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, code, error, labels[label], sha) for i, code, error, label in out)


@pytest.mark.parametrize("size, scale", [(40, 1.0), (400, 0.003), (330, 100_000.0)])
def test_vector_codes_equal_plain_arithmetic(spark, tmp_path, size, scale):
    rng = np.random.default_rng(size)
    rows = [(int(i) * 3 % 1009, (rng.normal(size=8) * scale).astype(np.float32).tolist(), int(rng.integers(3)) or None) for i in range(size)]
    rows += [(5000, None, 1), (5001, [None] * 8, 1), (5002, [float("nan")] * 8, 2), (5003, [float("inf")] + [0.0] * 7, 2), (5004, [], 1), rows[0], (0, rows[1][1], None)]
    spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, part int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.compressed_vectors(spark, str(tmp_path)).select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert sorted(map(tuple, got)) == _compressed(rows)


def test_codes_decode_to_near_vectors(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    books = vector_codes.learn_codebooks(vectors)
    coded = {r.vec_id: r for r in vector_codes.encode(vectors, books).collect()}
    for r in vectors.limit(50).collect():
        whole = np.floor(np.array(r.embedding, np.float64) * 1024)
        assert ((vector_codes.decode([coded[r.vec_id].code], books)[0] * 1024 - whole) ** 2).sum() == coded[r.vec_id].error


# --- collocations ---

def _collocations(rows, minimum, top, most=3):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, most + 1):
                f[lang or "und"].update(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        best = []
        for phrase, a in counts.items():
            if len(phrase) < 2 or a < minimum:
                continue
            if any(len(q) > len(phrase) and 100 * b >= 50 * a and any(q[i: i + len(phrase)] == phrase for i in range(len(q))) for q, b in counts.items() if b >= minimum):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.mark.parametrize("minimum, top, lot", [(3, 2000, None), (10, 15, 20_000)])
def test_collocations_equal_direct_counts(spark, monkeypatch, minimum, top, lot):
    if lot:  # many tasks share the suffixes
        monkeypatch.setattr("trimwise.llm.phrases.TASK_BYTES", lot)
    rng = random.Random(minimum)
    vocabulary = ["The", "the", "of", "é", "É", "x y", "\U0001f600", "￮", "a", "b", "new", "york", "a\x01", "a\x1f"]
    rows = []
    for i in range(150):
        words = [rng.choice(vocabulary[: rng.choice([3, 12])]) + rng.choice(["", "", "", ",", ".", "\n", "\t", "\x0b"]) for _ in range(rng.randint(0, 60))]
        rows.append((i, " ".join(words), rng.choice(["en", "en", "de", None, "und"]), None))
    rows += [(3, None, "en", None), (None, "", "en", None), (200, "new york city " * 3000, "fr", None), (201, "long" * 50_000, "fr", None)]
    got = collocations(_docs(spark, rows), minimum=minimum, top=top).collect()
    assert sorted(map(tuple, got)) == _collocations(rows, minimum, top)


@pytest.mark.parametrize("small", [0, 5000])
def test_frequent_prefixes_equal_direct_counts(monkeypatch, small):
    monkeypatch.setattr("trimwise.llm.phrases.SMALL", small)
    rng = np.random.default_rng(small)
    keys, weights = rng.integers(0, 30, (3, 5000)) ** 2 // 30, rng.integers(1, 4, 5000)
    keys[2][rng.random(5000) < 0.2] = -1
    counts = Counter()
    for *row, n in zip(*keys.tolist(), weights.tolist()):
        counts.update({tuple(row[:k]): n for k in (1, 2, 3) if row[k - 1] >= 0})
    found = frequent_prefixes(list(keys), weights, 40)
    assert sorted((tuple(k[row] for k in keys[:length]), n) for length, row, n in found) == sorted((p, n) for p, n in counts.items() if n >= 40)


def test_empty_tables(spark, tmp_path):
    docs = _docs(spark, [(1, "a b", "en", "s")]).filter("false")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (queries.source_mix, queries.compressed_vectors, queries.phrases):
        assert job(spark, str(tmp_path)).count() == 0
