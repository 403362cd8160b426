"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pickwise.llm import bpe, fingerprints, language_id, line_dedup, near_dedup, secret_scan, suffix_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank int"


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def table(spark, texts):
    """Documents with null labels and an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, None, 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    shared = prose(rng, 40)
    base = prose(rng, 120)
    return [
        None,
        "",
        " \n\t\n ",
        "é",
        base,
        base,
        base.replace(" ", "  ", 1) + " tail",
        f"{prose(rng, 30)}\n{shared}\n{prose(rng, 20)}",
        f"{shared}\n{prose(rng, 25)}",
        "a" * 700,
        "line one of many words here\n" * 30,
        prose(rng, 20_000),
    ]


def test_winnowing_keeps_a_hash_of_every_shared_passage():
    rng = random.Random(1)
    passage = prose(rng, 20)[: fingerprints.GRAM + fingerprints.WINDOW - 1]
    for _ in range(50):
        a, b = (prose(rng, rng.randint(0, 30)) + passage + prose(rng, rng.randint(0, 30)) for _ in range(2))
        (ha, pa), (hb, pb) = fingerprints.winnow(a), fingerprints.winnow(b)
        shared = set(ha) & set(hb)
        assert shared
        at = dict(zip(ha, pa)), dict(zip(hb, pb))
        assert any(a[at[0][h] :][: fingerprints.GRAM] == b[at[1][h] :][: fingerprints.GRAM] for h in shared)


def test_winnowing_takes_the_rightmost_minimum_of_each_window():
    text = "abcabcabcabcabcabcxyzabcabcabcabc" * 3
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = list(fingerprints.gram_hashes(codes, 4) >> np.uint64(32))
    want = {max(i for i in range(s, s + 8) if hashes[i] == min(hashes[s : s + 8])) for s in range(len(hashes) - 7)}
    assert list(fingerprints.winnow(text, 4, 8)[1]) == sorted(want)


def test_likeness_of_odd_texts(spark, odd_texts):
    docs = table(spark, odd_texts).withColumn("other", F.col("text"))
    rows = fingerprints.compare_texts(docs, "text", ["other"]).collect()
    assert len(rows) == len(odd_texts) and all(r["other_likeness"] == 1 for r in rows)


def brute_line_dedup(texts, words=line_dedup.LEAST_WORDS):
    lines = [None if t is None else t.split("\n") for t in texts]
    spoken = [[i for i, x in enumerate(t or []) if x.strip()] for t in lines]
    cut = [set() for _ in texts]
    for length in range(1, max(map(len, spoken)) + 1):
        seen = set()
        for d, places in enumerate(spoken):
            for a in range(len(places) - length + 1):
                run = places[a : a + length]
                key = tuple(lines[d][i] for i in run)
                if key in seen and sum(len(x.split()) for x in key) >= words:
                    cut[d].update(run)
                seen.add(key)
    return [None if t is None else "\n".join(x for i, x in enumerate(t) if i not in cut[d]) for d, t in enumerate(lines)]


def test_line_dedup_equals_brute_force(spark, odd_texts):
    rng = random.Random(5)
    short = ["one", "two", "three", "", "a longer line of some six words"]
    texts = odd_texts + ["\n".join(rng.choices(short, k=rng.randint(1, 9))) for _ in range(60)]
    texts[4], texts[5] = "same row", "same row"
    found = line_dedup.delete_repeated_lines(table(spark, texts))
    got = {r["doc_id"]: r["text"] for r in found.collect()}
    assert got == dict(enumerate(brute_line_dedup(texts)))
    assert line_dedup.delete_repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_byte_dedup_equals_brute_force(spark, odd_texts):
    texts = odd_texts[:-1] + [odd_texts[-1][:5000] + odd_texts[4], "b" + "a" * 150 + "é" * 80]
    seen, want = set(), {}
    for d, text in enumerate(texts):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                covered[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        want[d] = bytes(x for x, c in zip(raw, covered) if not c)
    for wide in (suffix_dedup.WIDE, 1):
        found = suffix_dedup.remove_repeated(table(spark, texts), wide=wide).collect()
        assert {r["doc_id"]: bytes(r["kept"]) for r in found} == want
        assert all(r["n_bytes"] - r["n_removed"] == len(want[r["doc_id"]]) for r in found)
    assert suffix_dedup.remove_repeated(table(spark, texts).limit(0)).count() == 0


def test_near_duplicates_find_edited_copies_and_leave_others(spark, odd_texts):
    rng = random.Random(9)
    original = prose(rng, 300).split()
    copies = []
    for _ in range(40):
        words = list(original)
        for i in rng.sample(range(300), 4):
            words[i] = "edited" + str(rng.random())
        copies.append(" ".join(words))
    others = [prose(rng, 100) for _ in range(20)]
    texts = odd_texts + [" ".join(original)] + copies + others
    groups = {r["doc_id"]: (r["group"], r["copies"]) for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    first = len(odd_texts)
    assert {groups[i] for i in range(first, first + 41)} == {(first, 41)}
    assert all(groups[i] == (i, 1) for i in range(first + 41, len(texts)))
    assert [groups[i] for i in range(7)] == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 3), (4, 3), (4, 3)]
    assert near_dedup.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_chains_of_revisions_around_a_long_passage_stay_whole(spark):
    # Made-up revisions, each similar to the one before. All share a passage, so that buckets hold many families.
    rng = random.Random(0)
    passage = prose(rng, 160).split()
    texts = []
    for _ in range(50):
        words = prose(rng, 17).split() + passage
        for _ in range(5):
            for i in rng.sample(range(len(words)), 3):
                words[i] = "edited" + str(rng.random())
            texts.append(" ".join(words))
    others = [prose(rng, 12) for _ in range(550)]
    found = near_dedup.near_duplicates(table(spark, texts + others)).where("doc_id < 250").collect()
    assert {r["doc_id"]: r["group"] for r in found} == {i: i // 5 * 5 for i in range(250)}


def test_encoding_equals_the_library_and_decodes(odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.word_vocabulary_path()
    library, ours = tokenizers.Tokenizer.from_file(path), bpe.vocabulary(path)
    texts = [t or "" for t in odd_texts]
    texts += ["I'LL don't 's''s", "ΣΑΣ ΟΔΟΣ", "İstanbul", "x<|endoftext|>é", "a\x85b\xa0c　d", "日本 123 ½ 😀", "aaaa aaaaa"]
    for text, ids in zip(texts, ours.encode_texts(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert list(ids) == want
        assert ours.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_language_model_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 1
    found = language_id.identify(docs, language_id.fit(docs, ~held_out)).where(held_out & F.col("lang").isNotNull())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, odd_texts):
    labelled = table(spark, odd_texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx").otherwise("yy"))
    found = language_id.identify(labelled, language_id.fit(labelled, F.lit(True))).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found[:3]] == ["und"] * 3 and found[3]["lang_pred"] in ("xx", "yy")
    assert all(0 <= r["score"] <= 1 for r in found)
    unlabelled = table(spark, odd_texts)
    assert language_id.fit(unlabelled, F.lit(True)) is None
    assert {r["lang_pred"] for r in language_id.identify(unlabelled, None).collect()} == {"und"}


def test_secrets_by_owner(spark):
    # All credentials here are made up for the test.
    shared, own = "Qx7pT4mZ9aLs2Vb8Kd5Wf3", "Zk3wB8nR5tYc6Hj1Ux0Gq4Me"
    rows = [
        (1, f"use {shared} here", "a"),
        (2, f"use {shared} here", "b"),
        (3, f"my {own} key, password=hunter22", "a"),
        (4, None, None),
        (5, 'token: ab API_KEY = "abcdef" AKIA' + "A1" * 8 + " " + "0f" * 12, None),
        (5, "", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {(r["doc_id"], r["spans"]): r for r in secret_scan.scan_secrets(docs).collect()}
    assert set(found) == {
        (1, ""),
        (2, ""),
        (3, "owned:3:27,assign:33:50"),
        (4, ""),
        (5, "assign:10:27,access:29:49,hex:50:74"),
        (5, ""),
    }
    assert found[1, ""]["n_example"] == 1 and found[3, "owned:3:27,assign:33:50"]["n_live"] == 2


def test_a_key_in_many_documents_of_one_source_is_an_example(spark):
    # Both keys are made up for the test.
    example, own = "Qx7pT4mZ9aLs2Vb8Kd5Wf3", "Zk3wB8nR5tYc6Hj1Ux0Gq4Me"
    rows = [(i, f"page {i} with {example}", "a") for i in range(20)] + [(i, f"my {own} key", "a") for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["n_live"], r["n_example"], r["spans"]) for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {i: (0, 1, "") if i < 20 else (1, 0, "owned:3:27") for i in range(40)}


def test_vocabulary_folder_is_a_parameter():
    assert bpe.word_vocabulary_path("/some/folder") == os.path.join("/some/folder", "word_bpe_49k.json")


def test_token_ids_leave_a_worker_in_parts_of_bounded_text():
    texts = ["ab " * 700_000, None, "", "c " * 600_000, "d " * 600_000, "e", None]
    parts = [list(part["text"]) for part in bpe.text_batches(pd.DataFrame({"text": texts}))]
    assert [t for part in parts for t in part] == texts
    assert [len(part) for part in parts] == [1, 4, 2]
    assert list(bpe.text_batches(pd.DataFrame({"text": []}))) == []


def test_labelled_texts_go_back_in_parts_of_bounded_size():
    texts = ["1" * (language_id.PART_CHARS // 2), None] * 6
    frame = pd.DataFrame({"doc_id": range(12), "text": texts})
    parts = list(language_id.labelled_parts(frame, None, "text", ["doc_id", "text"]))
    assert max(part["text"].str.len().sum() for part in parts) <= language_id.PART_CHARS
    assert pd.concat(parts)["doc_id"].tolist() == list(range(12))
