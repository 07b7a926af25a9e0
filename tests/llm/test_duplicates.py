"""Near duplicates, repeated passages and similar vectors against direct comparisons of all rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from trimwise.llm.near_duplicates import chance, near_duplicates, prefix_length
from trimwise.llm.repeated_passages import remove_repeated_passages
from trimwise.llm.vector_duplicates import link_similar_vectors


def _varied_texts() -> list[tuple]:
    """Copies with more and more changed words, repeated texts, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    base = rng.choices(words, k=220)
    texts = [" ".join(base)] * 3
    for changes in [1, 1, 2, 2, 3, 4, 5, 6, 8, 12] * 4:
        copy = list(base)
        for at in rng.sample(range(len(copy)), changes):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(40)]
    texts += [None, "", "  \n ", "one two", "one  two", "one", "x" * 100_000, "same " * 50, "same " * 60]
    return [(i, t, "clash", None) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, block string, links string"


def _components(ids, linked) -> dict:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in linked[a]:
                if root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("block", [1024, 8])
def test_near_duplicates_match_all_pairs(spark, block):
    rows = _varied_texts()
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), block=block).collect()}
    grams = {}
    for i, text, *_ in rows:
        w = (text or "").split()
        grams[i] = {tuple(w[k: k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    linked = {a: [b for b in grams if a != b and grams[a] and grams[b] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])] for a in grams}
    root = _components(list(grams), linked)
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in linked.items()}
    assert {i: r.class_id for i, r in got.items()} == root
    assert all(r.kept == (r.class_id == i) for i, r in got.items())


@pytest.mark.parametrize("blocks_of_copies", [0, 1])
def test_pairs_at_the_threshold_are_found_beside_many_close_copies(spark, blocks_of_copies):
    """400 separate pairs at a similarity of 0.80 to 0.81, with and without a group of 300 very close copies."""
    assert all(chance(t, prefix_length(t, 0.99)) >= 0.99 for t in (0.7, 0.8, 0.9))
    texts = []
    for p in range(400):
        base = [f"p{p}w{i}" for i in range(204)]
        texts += [" ".join(base), " ".join(base[:182] + [f"q{p}w{i}" for i in range(22)])]
    close = [f"c{i}" for i in range(400)]
    texts += [" ".join(close[:399] + [f"end{i}"]) for i in range(300 * blocks_of_copies)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert got.filter("doc_id < 800 and n_links = 1").count() >= 2 * 0.98 * 400


def test_near_duplicates_of_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(4, text), (4, text), (7, text + " more"), (8, None), (8, None), (9, "other words"), (None, text)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(4, 4, 2, True), (4, 4, 2, True), (7, 4, 2, False), (8, 8, 0, True), (8, 8, 0, True), (9, 9, 0, True), (None, None, 0, True)])


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(3)
    words = [f"v{i}é" for i in range(500)]
    passage, short = rng.choices(words, k=60), rng.choices(words, k=34)
    texts = [None, "", " \t\n", "a " * 80, "b " * 35, " ".join(passage), " ".join(short), " ".join(short)]
    for _ in range(40):
        parts = [rng.choices(words, k=rng.randint(0, 90)), passage[rng.randint(0, 20):], rng.choices(words, k=5), short]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for p in rng.sample(parts, 3) for w in p))
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)).collect()}
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[k: k + 35]) for w in split for k in range(len(w) - 34))
    for i, w in enumerate(split):
        covered = {j for k in range(len(w) - 34) if seen[tuple(w[k: k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(covered)), i
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in covered)


@pytest.mark.parametrize("block", [4096, 20])
def test_similar_vectors_match_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 24))
    vectors = [(c * s + rng.standard_normal(24) * noise).tolist() for c in centres for s in (1.0, 3.0) for noise in (0.0, 0.1, 0.2, 0.35, 0.5)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.1]]
    got = {r.vec_id: r for r in link_similar_vectors(spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, links int"), recall=0.999, block=block).collect()}
    usable = {i: np.array(v, float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    linked = {i: [j for j in usable if i != j and i in usable and cosine(usable[i], usable[j])] for i in range(len(vectors))}
    found, all_links = sum(r.n_links for r in got.values()), sum(map(len, linked.values()))
    assert all(r.n_links <= len(linked[i]) for i, r in got.items())
    assert found >= 0.99 * all_links > 0
    if found == all_links:
        assert {i: r.component_id for i, r in got.items()} == _components(list(linked), linked)


def test_empty_tables(spark):
    texts = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(texts).count() == 0
    assert remove_repeated_passages(texts).count() == 0
    assert link_similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
