"""Rows that repeat are one document: they are no copies of each other. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pickwise.llm import line_dedup, near_dedup, suffix_dedup


def documents(spark):
    rng = random.Random(12)

    def line():
        return " ".join(rng.choice(["north", "south", "river", "bridge", "stone", "field"]) + str(rng.randint(0, 99)) for _ in range(12))

    shared = "\n".join(line() for _ in range(4))
    rows = [(n, "\n".join([line(), line()] + ([shared] if n % 3 == 0 else []) + [line()])) for n in range(12)]
    rows += [(5, rows[3][1]), (None, rows[7][1] + "\n" + line()), (20, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize(
    "remove", [line_dedup.delete_repeated_lines, suffix_dedup.remove_repeated], ids=["lines", "bytes"]
)
def test_repeated_rows_change_no_result(spark, remove):
    docs = documents(spark)
    repeated = docs.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(9)))).drop("n").repartition(5)
    once = sorted(map(str, remove(docs).collect()))
    assert sorted(map(str, remove(repeated).collect())) == sorted(once * 9)


def test_only_texts_make_near_duplicate_groups(spark):
    docs = documents(spark).where("not doc_id <=> 3")  # what is left has no copies, but one key with two texts and a null key
    odd = docs.unionByName(docs.where("doc_id is null or doc_id = 7"))
    found = [(r["doc_id"], r["group"], r["copies"]) for r in near_dedup.near_duplicates(odd).collect()]
    assert sorted(found, key=str) == sorted(
        [(n, n, 1) for n in range(12) if n not in (3, 7)] + [(5, 5, 1), (20, 20, 1)] + [(7, 7, 2), (None, None, 2)] * 2, key=str
    )
    kept = near_dedup.one_of_each_group(odd.withColumn("n", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "n"]
    assert sorted(map(str, kept.drop("n").collect())) == sorted(map(str, docs.collect()))
