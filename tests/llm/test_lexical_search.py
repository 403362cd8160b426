"""Ranked search against scoring every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pickwise.llm import lexical_search as S


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def ranked(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    rows = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            if doc is None or not c:
                continue
            m = 10 + 90 * c.total() * n // length
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c), doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return rows


def made_up(n, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "été", "Été", "A1", "a1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(longest):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, longest))
        return "".join(w + rng.choice([" ", ", ", "\n", "_", "-"]) for w in words)

    docs = [(i, text(80)) for i in range(n)]
    docs += [(n + i, docs[i % 7][1]) for i in range(40)] + [(None, "w1 w2"), (9000, None), (9001, ""), (9002, "w3 w50 " * 5000)]
    items = [(i, text(25)) for i in range(12)] + [(50, None), (51, ""), (52, "unheard"), (53, docs[3][1])]
    return docs, items


@pytest.mark.parametrize("postings", [400, 1_000_000])
def test_search_equals_scoring_everything(spark, monkeypatch, postings):
    monkeypatch.setattr(S, "FIRST_READ", 4)
    docs, items = made_up(900, postings)
    texts = spark.createDataFrame([(*d, "x", 5) for d in docs], "doc_id long, text string, item_id string, score int").repartition(3)
    found = S.search(texts, spark.createDataFrame(items, "item_id long, text string"), block_bytes=300, segment_postings=postings)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == ranked(docs, items, 10) and len(set(got)) == len(got)


def test_search_ends_before_the_lists_do():
    rng = np.random.default_rng(1)
    n = 5000
    impacts = np.concatenate([np.sort(rng.integers(1, 1000, n)), rng.integers(1, 1000, n)])
    impacts[n - 12 : n] = impacts[2 * n - 12 :] = 5000
    segment = S.Segment.of(np.arange(n), np.tile(np.arange(n), 2), np.repeat([0, 1], n), impacts, 2)
    read = []
    segment.documents_of = type("Watched", (np.ndarray,), {"__getitem__": lambda self, at: read.append(at.stop) or np.asarray(self)[at]})(
        n * 2, segment.documents_of.dtype, segment.documents_of.tobytes()
    )
    found, scores = segment.best(np.array([0, 1]), 10, 1)
    assert list(found) == list(range(n - 12, n - 2)) and set(scores) == {10000}
    assert max(at for at in read if at <= n) < n / 10


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert S.search(none, items).count() == 0
    assert S.search(spark.createDataFrame([(1, "a")], none.schema), items.limit(0)).count() == 0
