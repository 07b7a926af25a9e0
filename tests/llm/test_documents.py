"""Language, domain scores, benchmark questions, licences, secrets, archive records, packing and the pipeline."""

from __future__ import annotations

import gzip
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trimwise.llm import domain_scores, language, secret_scan
from trimwise.llm.contamination import benchmark_matches
from trimwise.llm.licenses import GUARANTEE, find_licenses, known_notices
from trimwise.llm.packing import pack, packing_plan, tokenized_pieces
from trimwise.llm.web_archive import derivatives, digest, plain_text, record_bytes, title_of

DOCS = "doc_id long, text string, word int, length string, hash string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "clash", None) for i, t in enumerate(texts)], DOCS)


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    models = language.train(docs.filter(~language.held_out(F.col("doc_id"))))
    test = docs.filter(language.held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    found = language.identify(test, models).join(test.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.98
    assert found.rejected.mean() < 0.01 and found.score.between(0, 1).all()
    odd = language.identify(_docs(spark, [None, "", " 12 !? ", "the and " * 200_000, "漢字" * 500]), models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:4]] == ["und", "und", "und", "en"]
    assert [r.rejected for r in odd] == [True, True, True, False, True]


def test_letters_of_every_plane(spark):
    texts = ["\U00020000\U00020001 \U0002a6d6", "\U0001e900\U0001e922", "\U0001d400\U0001d41a", "\U0001f600 \U0001f4a9", "abc"]
    docs = _docs(spark, texts).withColumn("lang", F.lit("xx"))
    assert [r.lang_pred for r in language.identify(docs, language.train(docs)).orderBy("doc_id").collect()] == ["xx", "xx", "xx", "und", "xx"]


def test_language_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    grams = np.unique(rng.integers(97, 103, (150, language.ORDER)).astype(np.uint32), axis=0)
    models = language.CharacterModels({"a": (grams, np.ones(len(grams))), "b": (grams[:40], np.full(40, 2.0))})
    alphabet = np.unique(grams)
    for context in ([97, 98, 99], [102, 102, 102], [5, 5, 5]):
        columns = [np.full(len(alphabet), c, np.uint32) for c in context] + [alphabet]
        total = np.exp(models.losses(columns)).sum(axis=0)
        assert np.all((total > 0.85) & (total <= 1.0001))  # the rest is left for unseen characters


def test_domain_scores_prefer_the_target(spark):
    rng = random.Random(2)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "xy"]
    texts = [" ".join(rng.choices(kinds[i % 2], k=60)) for i in range(200)] + [None, "  "]
    docs = _docs(spark, texts).withColumn("good", F.when(F.col("doc_id") < 100, F.col("doc_id") % 2 == 0))
    rows = domain_scores.score(docs, docs.filter("good")).orderBy("doc_id").collect()
    assert max(r.score for r in rows[:200:2]) < min(r.score for r in rows[1:200:2])
    assert [(r.n_tokens, r.score) for r in rows[200:]] == [(0, None)] * 2


@pytest.mark.parametrize("vocabulary, common, lot", [(1000, 40, 500), (30, 2, 10 ** 6)])
def test_domain_scores_equal_plain_models(spark, vocabulary, common, lot):
    rng = random.Random(common)
    texts = [" ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(rng.randint(0, 80))) for _ in range(120)] + [None, " \n", "w1 " * 5000, "w1", "w1"]
    docs = _docs(spark, texts).withColumn("good", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") % 3 == 0)).unionByName(_docs(spark, ["again"]).withColumn("good", F.lit(True)))
    rows = docs.select("doc_id", "text", "good", (F.pmod(F.xxhash64("doc_id"), F.lit(2))).alias("half")).collect()
    good = {r.doc_id for r in rows if r.good}
    words = [(r.text or "").split() for r in rows]
    n = Counter(w for ws in words for w in ws)
    levels = sorted({math.floor(16 * math.log2(c)) for c in n.values()}, reverse=True)
    known: set = set()
    for level in levels:
        more = known | {w for w, c in n.items() if math.floor(16 * math.log2(c)) == level}
        if len(more) > vocabulary:
            break
        known = more
    tokens = [["<edge>", *(w if w in known else "<other>" for w in ws), "<edge>"] if ws else [] for ws in words]
    single, pair = {}, {}
    for half in (0, 1):
        for model in ("target", "background"):
            chosen = [t for t, r in zip(tokens, rows) if r.half == half and (r.doc_id in good or model == "background")]
            single[half, model] = Counter(w for t in chosen for w in t[1:])
            pair[half, model] = Counter(x for t in chosen for x in zip(t, t[1:]))
    expected = []
    for r, t in zip(rows, tokens):
        losses = []
        for model in ("target", "background"):
            one, two = single[1 - r.half, model], pair[1 - r.half, model]
            p = {w: (one[w] + 1) / (one.total() + len(known) + 2) for w in t}
            losses.append(sum(-math.log((two[a, b] + 50 * p[b]) / (one[a] + 50)) for a, b in zip(t, t[1:])) / max(1, len(t) - 1))
        expected.append((r.doc_id, max(0, len(t) - 1), *([*losses, losses[0] - losses[1]] if t else [None] * 3)))
    got = domain_scores.score(docs, docs.filter("good"), vocabulary=vocabulary, common=common, task_bigrams=lot).collect()
    key = lambda r: (r[0], r[1])
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key), strict=True):
        assert tuple(a)[:2] == b[:2] and (b[2] is None and a[2:] == (None,) * 3 or np.allclose(a[2:], b[2:], atol=1e-5))


def test_benchmark_questions_with_other_values(spark):
    items = ["A train leaves the station with Anna at 9 and travels 120 km before Anna gets off again near the old mill",
             "short question", None, "which of these seven rivers is the longest one that flows north into the cold sea"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = items[0].replace("Anna", "Berta").replace("120 km", "75 miles").replace("at 9", "at 11")
    mixed = items[0].replace("Anna at", "Berta at")  # one name becomes two, so it is another question
    texts = ["some words before. " + items[0] + " and after", "filler words " * 9 + changed, mixed, None, "", items[3].upper(), items[0].upper(), "nothing of the kind here " * 5000]
    found = {(r.doc_id, r.item_id, r.changed) for r in benchmark_matches(_docs(spark, texts), benchmark).collect()}
    assert found == {(0, 0, False), (1, 0, True), (5, 3, False), (6, 0, False)}


def test_short_and_edited_benchmark_questions(spark):
    items = ["how many legs does a common garden spider have", "what colour is the sky", "a baker sells 3 loaves and 5 rolls every morning before the small shop by the river opens its doors",
             "which of these seven rivers is the longest one that flows north into the cold sea"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = items[3].split()
    edited = [" ".join(words[:8] + ["biggest"] + words[9:]), " ".join(words[:8] + ["very"] + words[8:]), " ".join(words[:8] + words[9:])]
    texts = ["w " * k + items[0] + " x" for k in range(4)] + ["w " * k + items[1] for k in range(4)] + [items[2].replace("3", "4").replace("5", "4")] + edited + ["what colour is the sea", " ".join(words[:9])]
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(_docs(spark, texts), benchmark).collect()}
    assert found == {*((k, 0) for k in range(4)), *((k, 1) for k in range(4, 8)), (8, 2), (9, 3), (10, 3), (11, 3)}


def test_questions_made_of_values_are_found_as_they_are(spark):
    items = ["Compute 12 34 56 78", "Mary Ann Smith met John Paul Jones in New York City"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["please " + items[0] + " now", "it is said that " + items[1], items[1], "Compute 1 2 3 4", "Rose Lee Brown saw Ed Max Stone in Old Cairo Town"]
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(_docs(spark, texts), benchmark).collect()} == {(0, 0), (1, 1), (2, 1)}


def test_licences_in_any_spelling(spark):
    assert GUARANTEE > 0.99
    texts = ["RELEASED under the   mit-license", "x " * 5000 + "Licensed under the Apache License, Version 2.0. " + "y " * 50, "a license to print money",
             None, "", "Was orer.\nThis work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."]
    found = {(r.doc_id, r.license, r.word) for r in find_licenses(_docs(spark, texts)).filter("containment = 1").collect()}
    assert found == {(0, "MIT", 0), (1, "Apache-2.0", 5000), (5, "GPL-3.0", 2), (6, "CC-BY-NC-4.0", 0)}


def test_licence_texts_and_file_headers(spark):
    """Usual wordings, with other names and line marks, as they stand in source files."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software."""
    gpl = """# This program is free software; you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation; either version 2 of the License, or
        # (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: * Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution."""
    name = " * Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    full = next(x for x in known_notices()["GPL-3.0"] if len(x) > 20_000)
    texts = ["Licensed under the MIT License", "a b c " + mit, gpl, bsd, bsd + name, isc, "some words " * 50 + full, mit + " between " * 300 + gpl, "the permission of the owner is granted to any person"]
    found = {(r.doc_id, r.license) for r in find_licenses(_docs(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "MIT"), (2, "GPL-2.0"), (3, "BSD-2-Clause"), (4, "BSD-3-Clause"), (5, "ISC"), (6, "GPL-3.0"), (7, "MIT"), (7, "GPL-2.0")}


def test_secrets_and_false_positives(spark):
    """All credentials here are made up for the test."""
    findings = secret_scan.example_findings(spark)
    held_out = F.xxhash64("value") % 4 == 0
    judged = secret_scan.train(findings.filter(~held_out)).transform(secret_scan.with_features(findings.filter(held_out)))
    assert judged.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0] > 0.95
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'set token = "{key}" here and token = "{key}" there', f"see commit {key} for more", None, "", "a" * 300_000, "order 4899123412341234", "plain words only"]
    docs = _docs(spark, texts)
    found = secret_scan.find_secrets(docs, secret_scan.train(findings)).cache()
    assert [(r.doc_id, r.value) for r in found.filter("is_secret").collect()] == [(0, key)] * 2
    assert {r.doc_id for r in found.collect()} == {0, 1, 5}
    cleaned = secret_scan.redact(docs, found)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == dict(enumerate(texts)) | {0: 'set token = "<secret>" here and token = "<secret>" there'}


def test_every_secret_of_a_run_without_white_space(spark):
    """All credentials here are made up for the test."""
    keys = ["9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "60303ae22b998861bce3b28f33eec1be758a213c", "fd61a03af4f77d870fc21e05e7e80678095c92d8"]
    texts = [f'{{"api_key":"{keys[0]}","user":"x","password":"{keys[1]}"}}', f"https://host1.example.com/v1/items?api_key={keys[2]}", f'secret_token=["{keys[0]}","{keys[1]}","{keys[2]}"]']
    docs = _docs(spark, texts)
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.example_findings(spark))).cache()
    assert {(r.doc_id, r.value) for r in found.collect()} >= {(0, keys[0]), (0, keys[1]), (1, keys[2]), *((2, k) for k in keys)}
    cleaned = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert not [k for k in keys for t in cleaned.values() if k in t]


def test_archive_records_link_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>One  <b>two</b></p><script>x</script><div>3 &lt; 4</div></body></html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Own: 1\r\n\r\n" + page.encode("latin-1")
    rows = [("<urn:a>", "http://a/", "2024-01-01T00:00:00Z", http, 7, "x"), ("<urn:b>", None, None, None, 8, None), (None, "http://c/", None, b"no headers", 9, None)]
    out = derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http binary, page_id int, block string")).collect()
    assert plain_text(page) == "One two\n3 < 4"
    metadata, conversion = (next(r for r in out if r.page_id == 7 and r.warc_type == k) for k in ("metadata", "conversion"))
    assert bytes(conversion.block) == b"One two\n3 < 4" and conversion.refers_to == metadata.refers_to == "<urn:a>"
    fields = dict(x.split(": ", 1) for x in bytes(metadata.block).decode().split("\r\n") if x)
    assert fields["source-header-x-own"] == "1" and fields["title"] == "A & B" and fields["conversion-record"] == conversion.record_id
    assert fields["source-block-digest"] == conversion.source_digest == digest(http)
    assert len(out) == 6 and all(r.content_length == len(r.block) and r.block_digest == digest(bytes(r.block)) for r in out)
    head, _, rest = record_bytes(conversion.asDict() | {"block": bytes(conversion.block)}).partition(b"\r\n\r\n")
    length = int(dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])["Content-Length"])
    assert head.startswith(b"WARC/1.1\r\n") and rest == bytes(conversion.block) + b"\r\n\r\n" and length == len(rest) - 4


def _response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def test_packed_web_pages_are_unpacked(spark):
    page = "<html><head><meta charset='latin-1'><title>caf\xe9</title></head><body>d\xe9j\xe0 vu</body></html>".encode("latin-1")
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    messages = [_response(page), _response(packed, "Content-Encoding: gzip"), _response(chunks, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
                _response(page, "Transfer-Encoding: chunked", "Content-Encoding: gzip"), _response(zlib.compress(page), "Content-Encoding: deflate"),
                _response(b"\x01\x02", "Content-Encoding: br"), _response("\ufeffd\xe9j\xe0 vu".encode("utf-16-le"))]
    rows = [(str(i), None, None, m) for i, m in enumerate(messages)]
    out = derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http binary"))
    texts = {r.refers_to: bytes(r.block).decode() for r in out.filter("warc_type = 'conversion'").collect()}
    assert texts == {str(i): "" if i == 5 else "d\xe9j\xe0 vu" for i in range(7)}
    assert "title: caf\xe9" in bytes(out.filter("warc_type = 'metadata' AND refers_to = '2'").first().block).decode()


@pytest.mark.parametrize("piece", ["<!--", "<script ", "<script>", "<title>", "<a", "<p ", "</script", "&lt "])
def test_pages_of_unclosed_tags_take_little_time(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    plain_text(page), title_of(page)
    assert time.process_time() - start < 2


def test_unclosed_parts_keep_the_rest_of_the_page():
    assert plain_text("<head><p>one<!-- x --> two<script>no</script><p>three 1 < 2") == "one two\nthree 1 < 2"


def _best_fit(lengths: list[int], capacity: int) -> int:
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - n)
    return len(room)


@pytest.mark.parametrize("seed", range(5))
def test_plan_equals_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 100), 7, 33, 100]) for _ in range(400)]
    plan = packing_plan({n: lengths.count(n) for n in set(lengths)}, 100)
    assert max(first + -(-(to - start) // each) for _, start, to, each, first, _ in plan) == _best_fit(lengths, 100)


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n ", "It's Ünder, a\tb. <|endoftext|>", "word " * 9000, "same text", "same text", "ΑΣ é ﬁ 12"]
    rows = pack(tokenized_pieces(_docs(spark, texts), path, capacity=64), 64).collect()
    encoder = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == encoder.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_empty_tables(spark, data_dir):
    docs = _docs(spark, ["some text"]).filter("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack(tokenized_pieces(docs, path)).count() == 0
    assert find_licenses(docs).count() == 0
    assert benchmark_matches(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert domain_scores.score(docs, docs).count() == 0
    models = language.train(docs.withColumn("lang", F.lit("en")))
    assert [r.lang_pred for r in language.identify(_docs(spark, ["abc"]), models).collect()] == ["und"]


def test_pipeline_stages_on_odd_rows(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_act_on_rows_without_id_and_on_repeated_rows(spark, tmp_path):
    """The credential here is made up for the test."""
    import corpus_pipeline

    question = "which of these seven rivers is the longest one that flows north into the cold sea"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i, t, 1) for i, t in [(3, text), (3, text), (None, text), (None, "so " + question), (None, f'set token = "{key}" here'), (5, "other words")]], "doc_id long, text string, n_chars int")
    rows = lambda stage: sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, str(tmp_path)).collect())
    assert [x for x in rows(corpus_pipeline.drop_near_duplicates) if x[1] == text] == [(3, text)]
    assert len(rows(corpus_pipeline.drop_near_duplicates)) == 4
    assert len(rows(corpus_pipeline.drop_benchmark_leaks)) == 5
    assert not [t for _, t in rows(corpus_pipeline.redact_secrets) if key in t]


def test_pipeline_keeps_a_corpus_without_labels(spark, tmp_path):
    import corpus_pipeline

    texts = [" ".join(f"{k}word{i}" for i in range(30)) for k in "abcde"] + [None, "12 34"]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, "what colour is the sky")], "item_id long, text string").write.parquet(f"{tmp_path}/some/benchmark.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.filter("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()} == set(range(5))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
