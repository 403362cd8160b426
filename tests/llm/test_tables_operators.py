"""URL rules, source mixing, nearest neighbours and components on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pickwise.llm import hamming_index, source_mix, url_filter
from pickwise.llm.components import connected_components


def test_url_verdicts(spark):
    cases = {
        "http://WWW.Example.org/es/x?q=1": ("www.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
        "https://casino-win.a.net/x": ("casino-win.a.net", "/x", None, "block"),
        "https://notexample.org": ("notexample.org", "", None, "allow"),
        "https://casinos.net/": ("casinos.net", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    rows = url_filter.filter_urls(pages, url_filter.SITE_RULES + url_filter.TOPIC_RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == list(cases.values())
    assert url_filter.filter_urls(pages.limit(0), url_filter.SITE_RULES).count() == 0


def test_rules_are_filed_under_words_that_end_inside_them():
    assert url_filter.rule_words("||example.org/en/1") == ["example", "org", "en"]
    assert url_filter.rule_words("^ads^*bar/") == ["ads"]


def test_targets_share_what_full_sources_leave():
    targets = source_mix.target_sizes({"a": 100, "b": 1000, None: 10, "c": 400})
    assert targets["a"] == 200 and targets[None] == 20
    assert abs(sum(targets.values()) - 1.5 * 1510) < 1e-6


def test_flow_takes_words_from_shared_documents_where_they_are_needed():
    # b has no documents of its own, so a must leave the shared ones to it.
    flow = source_mix.min_cost_flow({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100})
    assert flow == {("a",): 100, ("a", "b"): 100}
    assert source_mix.min_cost_flow({("a",): 100}, {"a": 500}) == {("a",): 200}


def test_mix_meets_every_target(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice(["x", "x", "x", "y", "z", None])) for i in range(800)]
    rows += [(900, None, "x"), (901, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in mixed) == sorted(r[0] for r in rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)
    for source in ("x", "y", "z", None, "empty"):
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    again = source_mix.mix_sources(docs.repartition(5)).collect()
    assert {(r["doc_id"], r["taken"]) for r in mixed} == {(r["doc_id"], r["taken"]) for r in again}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 32))
    x = centres[rng.integers(30, size=1500)] + 0.7 * rng.normal(size=(1500, 32))
    x[100:130] = x[100]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 32), (2020, [float("nan")] * 32), (2040, [None] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = hamming_index.nearest(vectors, F.col("id") % 20 == 0, k=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, pairs in got.items():
        scores = np.array([row @ x[q] for row in x])
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -np.round(scores, 9)))[:10]
        hits += len(set(best) & {v for v, _ in pairs})
        assert len(pairs) == 10 and all(abs(scores[v] - s) < 1e-9 for v, s in pairs)
    assert hits / len(got) / 10 >= 0.9
    assert hamming_index.nearest(vectors.where("vec_id >= 2000"), F.col("id") % 20 == 0).count() == 0
    few = hamming_index.nearest(vectors.where("vec_id < 3"), F.col("id") % 20 == 0).collect()
    assert {r["vec_id"] for r in few} == {1, 2}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 3), (200, 201), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in found} == want and len(found) == len(want)
