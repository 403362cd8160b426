"""Phrases against counts taken word by word; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pickwise.llm import phrases


def pieces(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lowered)]


def counted(rows, longest=4):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for words in pieces(text):
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    return counts, totals


def strongest(rows, least, top):
    counts, totals = counted(rows)
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    found = {}
    for (lang, words), a in candidates.items():
        inside = any(
            other[0] == lang and len(other[1]) > len(words) and 100 * f >= 80 * a
            and any(other[1][i : i + len(words)] == words for i in range(len(other[1]) - len(words) + 1))
            for other, f in candidates.items()
        )
        if inside:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, n, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, rows in found.items()
        for n, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def made_up(seed):
    rng = random.Random(seed)
    words = ["New", "york", "city", "a", "b", "É", " x", "of", "the"]
    fixed = ["new York City hall", "the a the a the", "b b b b b b", "of the. City"]
    rows = []
    for i in range(400):
        text = "".join(
            rng.choice(fixed if rng.random() < 0.3 else words) + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n", "! "])
            for _ in range(rng.randint(0, 30))
        )
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    return rows + [("en", None), (None, None), ("fr", ""), ("en", "new york " * 3000)] + rows[:20]


@pytest.mark.parametrize("slices", [1, 3])
def test_strongest_phrases_equal_a_full_count(spark, slices):
    rows = made_up(slices)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count int, phrase string").repartition(5)
    frequent = phrases.frequent_phrases(docs, least=12, slices=slices)
    counts, totals = counted(rows)
    got = {(r["lang"], r["phrase"]): r["count"] for r in frequent.collect()}
    want = {(lang, " ".join(w)): n for (lang, w), n in counts.items() if n >= 12} | {(lang, None): n for lang, n in totals.items() if n}
    assert got == want and frequent.count() == len(want)
    assert {tuple(r) for r in phrases.collocations(frequent, top=15).collect()} == strongest(rows, 12, 15)


@pytest.mark.parametrize("cells", [8, 64, 256])
def test_phrases_that_share_cells_keep_their_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(phrases, "CELLS", cells)
    rows = made_up(cells)
    got = {(r["lang"], r["phrase"]): r["count"] for r in phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), least=12).collect()}
    counts, _ = counted(rows)
    assert {k: n for k, n in got.items() if k[1]} == {(lang, " ".join(w)): n for (lang, w), n in counts.items() if n >= 12}


def test_no_documents_have_no_phrases(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(phrases.frequent_phrases(none)).count() == 0
    assert phrases.collocations(phrases.frequent_phrases(none.unionByName(spark.createDataFrame([(None, None)], none.schema)))).count() == 0
