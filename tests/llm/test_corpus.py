"""Quality scores, archives, mixtures, neighbours, licences and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthfold.llm import license_scan, mixing, pivot_index, quality, queries, warc
from monthfold.session import new_workspace


def test_quality_of_held_out_documents(spark, sf01):
    scores = queries.quality_scores(spark, sf01).where("held_out")
    labels = queries.read(spark, sf01, "labels").where("quality is not null")
    rows = scores.join(labels, "doc_id").select("quality", "predicted").collect()
    good = [row.predicted for row in rows if row.quality == 1]
    bad = [row.predicted for row in rows if row.quality == 0]
    assert sum(good) / len(good) > 0.98
    assert 1 - sum(bad) / len(bad) > 0.9


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "a b", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (2, 5)], "doc_id long, quality int")
    rows = quality.score_documents(docs, quality.train(docs, labels)).collect()
    assert [row.score for row in rows] == [0.5] * 3
    assert quality.score_documents(docs.limit(0), np.zeros(1 << quality.BITS)).count() == 0


def test_archives_round_trip(spark):
    # Made up for this test: a URL that tries to add a header, copies, and missing values.
    rows = [
        (5, "http://a.example/x y\r\nEvil: 1", "<p>é</p>", 1), (3, None, "<p>é</p>", 2), (9, "http://b.example", None, 3),
        (8, "http://c.example", "", 4), (7, "http://d.example", "\r\n\r\nWARC/1.1\r\n" * 9, 5), (7, "http://d.example", "other", 6),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path long")
    index = warc.write_archives(pages, new_workspace(spark, "test"), "2026-01-01T00:00:00Z")
    found = {(r.page_id, bytes(r.payload or b"")): r for r in warc.read_records(index).collect()}
    assert len(found) == len(rows)
    first = {"<p>é</p>": 3, "": 8}
    for page, _, html, _ in rows:
        body = (html or "").encode()
        response = first.get(html or "", page)
        row = found[page, body if response == page else b""]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.payload_bytes == len(body)
        assert (row.record_type, row.refers_to) == (("response", None) if response == page else ("revisit", response))
    chosen = warc.read_records(index.where("page_id = 5"), payload=False).collect()
    assert [row.page_id for row in chosen] == [5]
    large = warc.write_archives(pages, new_workspace(spark, "test"), "2026-01-01T00:00:00Z", revisit_from=5)
    assert large.where("record_type = 'revisit'").count() == 1
    assert warc.write_archives(pages.limit(0), new_workspace(spark, "test"), "2026").count() == 0


def test_neighbouring_records_are_read_together():
    records = [("a", 0, 10), ("a", 10, 5), ("a", 20 + warc.MOST_GAP, 5), ("b", 0, 5), ("b", 5, warc.MOST_READ)]
    assert [members for *_, members in warc.ranges(records)] == [[0, 1], [2], [3], [4]]


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 10.0), ("a", "y", 100.0), ("a", "z", 100.0), ("b", "x", 1000.0), ("b", "y", 5.0), ("c", "x", 9.0)]
    table = spark.createDataFrame(leaves, "top string, leaf string, capacity double")
    rows = mixing.share_budget(table, ["top", "leaf"], {"a": 2.0, "a/z": 3.0, "c": 0.0}, 150).collect()
    shares = {(row.top, row.leaf): round(row.budget, 6) for row in rows}
    # a gets 100: x gives up 10 of its 20, which y and z share 1 to 3; b gets 50.
    assert shares == {("a", "x"): 10, ("a", "y"): 22.5, ("a", "z"): 67.5, ("b", "x"): 45, ("b", "y"): 5}
    rows = mixing.share_budget(table, ["top", "leaf"], {"c": 0.0}, 10_000).collect()
    assert sum(row.budget for row in rows) == 1215
    # Nothing below a has a weight, so b supplies the whole budget.
    rows = mixing.share_budget(table, ["top", "leaf"], {"a/x": 0.0, "a/y": 0.0, "a/z": 0.0, "c": 0.0}, 50).collect()
    assert {(row.top, row.leaf): row.budget for row in rows} == {("b", "x"): 45, ("b", "y"): 5}


def test_mixture_reaches_its_budgets(spark):
    rows = [(i, "x" * (i % 50), "big" if i % 10 else None, i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")
    tokens = mixing.estimated_tokens()
    levels = {"source": F.col("source")}
    total = docs.agg(F.sum(tokens)).first()[0]
    mixed = mixing.mix(docs, levels, {"": 1.0, "big": 2.0}, tokens, most_epochs=3).persist()
    sizes = {row.source: row.n for row in mixed.groupBy("source").agg(F.sum(tokens).alias("n")).collect()}
    small = docs.where("source is null").agg(F.sum(tokens)).first()[0]
    assert sizes[None] == 3 * small
    assert 0 <= sizes["big"] - (total - 3 * small) <= 14
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    again = mixing.mix(docs, levels, {"": 1.0, "big": 2.0}, tokens, most_epochs=3)
    assert again.exceptAll(mixed).isEmpty()
    assert mixing.mix(docs.limit(0), levels, {}, tokens).count() == 0


def test_neighbours_recall_and_ties(spark):
    dice = np.random.default_rng(2)
    vectors = dice.normal(size=(3000, 32))
    vectors[100:140] = vectors[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(9000, None, ""), (9050, [0.0] * 32, ""), (9100, [float("nan")] * 32, ""), (9150, [1.0, None], ""), (9200, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = pivot_index.nearest(table, table.where("vec_id % 50 = 0"), 5).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = {(row.query_id, row.rank): row for row in found}
    assert len(got) == len(found) == 60 * 5
    hits = 0
    for query in range(0, 3000, 50):
        scores = units @ units[query]
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores.round(12)))[:5]
        mine = [got[query, rank] for rank in range(1, 6)]
        assert all(abs(row.score - scores[row.vec_id]) < 1e-12 for row in mine)
        hits += len(set(best.tolist()) & {row.vec_id for row in mine})
    assert hits / 300 >= 0.9
    assert [got[50, rank].vec_id for rank in range(1, 6)] == [100, 101, 102, 103, 104]
    few = table.where("vec_id < 3")
    assert pivot_index.nearest(few, few, 5).count() == 6
    assert pivot_index.nearest(few.limit(0), few.limit(0), 5).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_neighbours_recall_on_small_tables(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = pivot_index.usable(queries.read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    rows = [row for row in table.collect() if len(row.vector) == 64]
    ids, units = np.array([row.id for row in rows]), np.array([row.vector for row in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found, hits, wanted = {}, 0, 0
    for row in queries.vector_neighbours(spark, data_dir).collect():
        found.setdefault(row.query_id, []).append(row.score)
    for query, scores in found.items():
        exact = np.sort((units @ units[ids == query][0])[ids != query])[::-1][:5]
        hits += sum(score >= exact[-1] - 1e-9 for score in scores)
        wanted += len(exact)
    assert hits / wanted >= 0.9


def test_licences_are_found_and_inherited(spark):
    rows = [
        (1, "a/LICENSE", "Some words\nReleased under the MIT License.", 0),
        (2, "a/b/c/code.py", "nothing here", 0),
        (3, "a/b/d/code.py", "# Licensed under the Apache License, Version 2.0.\nx = 1", 0),
        (4, "a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3.", 0),
        (5, "z/code.py", "the license of this dog is unclear to everybody here", 0),
        (6, None, None, 0), (7, "a/x.py", None, 0), (7, "a/x.py", None, 0), (8, "ab/x.py", "", 0),
        (9, "q/x.py", "Licensed under CC BY-NC 4.0.", 0),
    ]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string, license int")
    found = license_scan.scan_licenses(files).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: (row.license, row.found, row.inherited_from) for row in found} == {
        1: ("MIT", "own", None), 2: ("GPL-3.0", "inherited", "a/b"), 3: ("Apache-2.0", "own", None),
        4: ("GPL-3.0", "own", None), 5: (None, "none", None), 6: (None, "none", None),
        7: ("MIT", "inherited", "a"), 8: (None, "none", None), 9: ("CC-BY-NC-4.0", "own", None),
    }
    assert license_scan.scan_licenses(files.limit(0)).count() == 0


def plain_license_score(text: str) -> float:
    """The largest cosine between a notice-sized window around a cue word and a template, by plain counting."""
    templates = [re.findall(license_scan.TERM, said.lower()) for _, said in license_scan.notice_templates()]
    idf = {
        term: 1 + math.log((1 + len(templates)) / (1 + sum(term in other for other in templates)))
        for words in templates
        for term in words
    }
    unknown = 1 + math.log(1 + len(templates))

    def cosine(a, b):
        a, b = Counter(a), Counter(b)
        dot = sum(a[t] * b[t] * idf[t] ** 2 for t in a if t in b)
        # Terms that no template has count once each time they come.
        own = sum((n * idf[t]) ** 2 if t in idf else n * unknown**2 for t, n in a.items())
        return dot / math.sqrt(own * sum((n * idf[t]) ** 2 for t, n in b.items()))

    words = re.findall(license_scan.TERM, text.lower())
    cues = [i for i, word in enumerate(words) if re.search(license_scan.CUE_WORD, word)]
    shapes = {(i, len(said)) for said in templates for i, word in enumerate(said) if re.search(license_scan.CUE_WORD, word)}
    windows = [words[max(cue - before, 0) :][:size] for cue in cues for before, size in shapes]
    return max((cosine(window, said) for window in windows for said in templates), default=0.0)


def test_licence_scores_equal_plain_cosines_in_short_and_long_texts(spark):
    said = [notice for _, notice in license_scan.TEMPLATES[::5]]
    texts = [f"Some words before. {notice} and others after it." for notice in said]
    many = " ".join(f"the license of part{i} covers item{i % 7} and nothing else" for i in range(300))
    texts += [f"{many} {said[1]}", "version 2 of the License " * 50]
    files = spark.createDataFrame([(i, "", text) for i, text in enumerate(texts)], "doc_id int, path string, text string")
    found = {row.doc_id: row.score for row in license_scan.scan_licenses(files, least_score=0.0).collect()}
    assert found == {i: pytest.approx(plain_license_score(text), abs=1e-9) for i, text in enumerate(texts)}


def test_whole_licences_and_notices_within_text(spark):
    texts = dict(license_scan.license_texts())
    rows = [(name, f"{name}/LICENSE", f"Copyright 2020 A. Author\n{text}") for name, text in texts.items()]
    filler = "these words stand around the notice and say nothing of interest to anyone who reads them"
    rows += [
        ("MIT", "x/a.py", "# SPDX-License-Identifier: MIT\nx = 1"),
        ("Apache-2.0", "x/b.py", f"{filler} licensed under the Apache License, Version 2.0 and {filler}"),
        ("GPL-2.0", "x/c.c", " * the GNU General Public License as published by the\n * Free Software Foundation; either version 2\n * of the License"),
        (None, "y/LICENSE", f"The license of {filler}. " * 20),
    ]
    files = spark.createDataFrame(rows, "doc_id string, path string, text string")
    found = license_scan.scan_licenses(files).collect()
    assert {row.path: row.license for row in found} == {path: name for name, path, _ in rows}


@pytest.fixture
def odd_documents(spark, odd):
    docs = queries.read(spark, odd, "documents")
    return docs.withColumns({name: F.lit("x") for name in ("token_ids", "score", "epoch", "row", "component_id")})


def test_pipeline_stages_keep_columns(spark, odd, odd_documents):
    import corpus_pipeline

    docs, folder = odd_documents, new_workspace(spark, "test")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, odd)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == docs.columns, name
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        assert docs.count() > 0, name
    assert stage(spark, odd_documents.limit(0), odd).count() == 0


def test_one_row_of_every_group_stays(spark):
    import corpus_pipeline

    # Made up for this test: unlike texts of random words, some without an id, some landed twice.
    dice = np.random.default_rng(4)
    texts = [" ".join("".join(dice.choice(list("aeinrst"), 5)) for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[2]), (3, texts[3]), (3, texts[4])]
    rows += [(None, texts[5]), (None, texts[5]), (8, texts[0]), (1, texts[2])]
    want = sorted([(8, texts[0]), (None, texts[1]), (1, texts[2]), (3, texts[3]), (3, texts[4]), (None, texts[5])], key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = new_workspace(spark, "test")
    docs.write.parquet(folder)
    for given in (docs, spark.read.parquet(folder)):
        exact = corpus_pipeline.drop_copies(spark, given, "")
        assert sorted(map(tuple, exact.collect()), key=str) == want
    near = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(folder), "")
    assert sorted((row.text for row in near.collect())) == sorted(texts)


def test_pages_without_a_key_are_archived(spark):
    pages = spark.createDataFrame([(None, None, "<p>"), (4, None, "<p>"), (None, None, "<b>")], "page_id long, url string, html string")
    index = warc.write_archives(pages, new_workspace(spark, "warc"), date="2026-01-01T00:00:00Z")
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_records(index).collect()}
    assert len(got) == 2 + 1 and (None, 3, "revisit", 4) in got and (None, 3, "response", None) in got


def test_every_length_of_vectors_has_neighbours(spark):
    dice = np.random.default_rng(3)
    rows = [(i, dice.normal(size=2 if i % 20 == 0 else 8).tolist()) for i in range(200)] + [(None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = pivot_index.nearest(vectors, vectors.where("vec_id % 10 = 0"), 3).collect()
    assert len(found) == 20 * 3
    assert all((row.query_id % 20 == 0) == (row.vec_id % 20 == 0) for row in found)
