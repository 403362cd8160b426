"""Groups of near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its runs of ``SHINGLE`` words: a run weighs
its damped term frequency times its inverse document frequency, so
boilerplate that many documents share hardly makes two of them alike. Improved
consistent weighted sampling draws ``BANDS`` x ``ROWS`` runs from each set
such that two documents draw the same with the probability of their weighted
Jaccard similarity. Documents that agree on all draws of a band are
candidates, and candidates are compared exactly.

Equal texts are one text from the start. In a band's bucket texts are compared
with one member first, then with three more, then twelve, and so on. Similar
texts are joined into groups after each round, and only texts of different
groups are compared in the next: a comparison within a group can't change it.
The members met first are those that share buckets with the most texts: the
original that thousands of copies were edited from is like each of them, while
two copies need not be alike.

Texts around one long common passage can fill a bucket without being alike.
Where a bucket still holds several groups after ``BUCKET_ROUNDS`` rounds, its texts meet in new
buckets, by the rarest runs of a text, which is exact: every pair that is similar enough shares one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.components import connected_components
from pickwise.llm.tables import Steps, read_columns

SHINGLE = 5
SIMILARITY = 0.8

# At a similarity of 0.8 a pair shares one band of these at least with probability 0.9992.
BANDS, ROWS = 10, 3

# Rounds that meet up to 16 members of a bucket, before the texts left go by their rarest runs.
BUCKET_ROUNDS = 3

# Only runs in a larger share of all documents weigh less than others. A family of copies may make up that
# share itself; were its text to weigh less than the edits in each copy, the copies would no longer be alike.
COMMON = 1 / 3

# Document frequencies are counted by the low bits of a run's hash. Runs that share a cell add up,
# about one in 400 documents for texts of 600 words, far below ``COMMON`` at any corpus size.
CELLS = 1 << 18
BLOCK = 1 << 12

_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def shingle_hashes(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """A sorted 32-bit hash for every run of ``size`` words, repeats included.

    Words are separated by ASCII white space. A text of fewer words is one
    run; a null text or one without words has none.
    """
    data = np.frombuffer((text or "").encode(errors="replace"), np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint32)
    # Prefix sums of byte codes times powers of an odd number; the inverse power makes a word's hash free of its place.
    n = len(data)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[data] * _powers(_BASE, n))])
    words = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), n)[starts]
    words ^= words >> np.uint64(32)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0xBF58476D1CE4E5B9) + words[i : len(words) - size + 1 + i]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0x94D049BB133111EB)
    return np.sort((runs >> np.uint64(32)).astype(np.uint32))


class WeightedSampler:
    """Draws ``BANDS`` x ``ROWS`` samples of weighted sets, the same random numbers for the same element."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = 1 << 16
        self.r = rng.gamma(2, 1, size).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, size)).astype(np.float32)
        self.beta = rng.random(size).astype(np.float32)
        self.factors = rng.integers(1, 2**62, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash for each band of a set with positive ``weights``."""
        at = (((elements.astype(np.uint64) + np.uint64(1)) * self.factors) >> np.uint64(20)) & np.uint64(0xFFFF)
        at = at.astype(np.intp)
        r, beta = self.r[at], self.beta[at]
        steps = np.floor(np.log(weights).astype(np.float32) / r + beta)
        least = np.argmin(self.log_c[at] - r * (steps - beta) - r, axis=1)
        chosen = elements[least].astype(np.uint64) << np.uint64(16)
        chosen ^= steps[np.arange(len(least)), least].astype(np.int64).astype(np.uint64) & np.uint64(0xFFFF)
        out = np.arange(1, BANDS + 1, dtype=np.uint64)
        for row in chosen.reshape(BANDS, ROWS).T:
            out = (out ^ row) * np.uint64(_BASE)
            out ^= out >> np.uint64(29)
        return out.astype(np.int64)


def damped(counts: np.ndarray) -> np.ndarray:
    """Term frequencies of counts: 0 for 0, else 1 + ln(count), so that a line repeated for pages does not drown a text."""
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


def idf(frequency: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """The inverse document frequency of runs, the same for all found in ``COMMON`` of the documents or less."""
    return np.log1p(1 / np.maximum(frequency[elements % CELLS], COMMON))


def weighted_jaccard(a: np.ndarray, b: np.ndarray, frequency: np.ndarray) -> float:
    """The weighted Jaccard similarity of two sorted arrays of run hashes."""
    elements, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = damped(np.bincount(inverse[: len(a)], minlength=len(elements)))
    in_b = damped(np.bincount(inverse[len(a) :], minlength=len(elements)))
    w = idf(frequency, elements)
    return float((w * np.minimum(in_a, in_b)).sum() / (w * np.maximum(in_a, in_b)).sum())


def run_frequencies(texts: DataFrame) -> np.ndarray:
    """The share of documents that each cell of run hashes occurs in, counted over all of ``texts`` (column text).

    Every task counts into ``CELLS`` cells, and blocks of cells are added up across tasks.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, n = np.zeros(CELLS, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                cells[np.unique(shingle_hashes(text) % CELLS)] += 1
            n += len(frame)
        blocks = [b.tobytes() for b in cells.reshape(-1, BLOCK)]
        yield pd.DataFrame({"block": range(len(blocks)), "cells": blocks, "n": n})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, cells, n = 0, np.zeros(BLOCK, np.int64), 0
        for frame in frames:
            for block, part, more in frame.itertuples(index=False):
                cells += np.frombuffer(part, np.int64)
                n += more
        yield pd.DataFrame({"block": [block], "cells": [cells.tobytes()], "n": [n]})

    schema = "block int, cells binary, n long"
    rows = texts.select("text").mapInPandas(count, schema).groupBy("block").applyInPandas(add, schema).collect()
    if not rows:
        return np.zeros(CELLS, np.float32)
    cells = np.concatenate([np.frombuffer(r["cells"], np.int64) for r in sorted(rows, key=lambda r: r["block"])])
    return (cells / max(rows[0]["n"], 1)).astype(np.float32)


def signatures(docs: DataFrame, frequency: np.ndarray) -> DataFrame:
    """(key, digest, bands) of every document; no bands for a text without words."""
    kind = docs.schema["key"].dataType.simpleString()

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        for frame in frames:
            bands = []
            for text in frame["text"]:
                elements, counts = np.unique(shingle_hashes(text), return_counts=True)
                bands.append(sampler.bands(elements, damped(counts) * idf(frequency, elements)) if len(elements) else None)
            yield frame[["key", "digest"]].assign(bands=bands)

    read = docs.select("key", F.unhex(F.md5("text")).alias("digest"), "text")
    return read.mapInPandas(sign, f"key {kind}, digest binary, bands array<long>")


def run_vectors(texts: DataFrame, frequency: np.ndarray) -> DataFrame:
    """(key, runs, weight) of every text: its sorted run hashes in bytes, and the weight of the whole set."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            runs = [shingle_hashes(t) for t in frame["text"]]
            sets = [np.unique(r, return_counts=True) for r in runs]
            weight = [float((damped(n) * idf(frequency, e)).sum()) for e, n in sets]
            yield pd.DataFrame({"key": frame["key"], "runs": [r.tobytes() for r in runs], "weight": weight})

    return texts.mapInPandas(measure, f"key {texts.schema['key'].dataType.simpleString()}, runs binary, weight double")


def verified(pairs: DataFrame, vectors: DataFrame, frequency: np.ndarray, similarity: float) -> DataFrame:
    """``pairs`` (columns a, b) with ``alike``: whether their weighted Jaccard similarity is high enough."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            alike = [
                weighted_jaccard(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), frequency) >= similarity
                for x, y in zip(frame["runs_a"], frame["runs_b"])
            ]
            yield frame[["a", "b"]].assign(alike=alike)

    kind = pairs.schema["a"].dataType.simpleString()
    with_a = pairs.join(vectors.select(F.col("key").alias("a"), F.col("runs").alias("runs_a")), "a")
    both = with_a.join(vectors.select(F.col("key").alias("b"), F.col("runs").alias("runs_b")), "b")
    return both.select("a", "b", "runs_a", "runs_b").mapInPandas(compare, f"a {kind}, b {kind}, alike boolean")


def with_centrality(banded: DataFrame, steps: Steps) -> DataFrame:
    """Buckets (column band) of two texts or more with their ``size``, and ``central``: how many texts each text meets in all."""
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = steps.keep("shared", banded.join(sizes, "band"))
    central = shared.groupBy("key").agg(F.sum("size").alias("central"))
    return steps.keep("buckets", shared.join(central, "key"))


def unsettled(buckets: DataFrame, groups: DataFrame, steps: Steps) -> DataFrame:
    """The buckets that hold texts of several ``groups`` (node, component), with each text's ``group`` and ``open``.

    All texts but those of a bucket's largest group are open: two texts of different groups are never both closed.
    """
    known = groups.select(F.col("node").alias("key"), F.col("component").alias("known"))
    placed = buckets.drop("group", "open").join(known, "key", "left").withColumn("group", F.coalesce("known", "key")).drop("known")
    placed = steps.keep("placed", placed)
    sizes = placed.groupBy("band", "group").agg(F.struct(F.count(F.lit(1)), F.max("central")).alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("group", "n").alias("largest"), F.count(F.lit(1)).alias("groups"))
    mixed = placed.join(largest.where("groups > 1").drop("groups"), "band")
    return steps.keep("buckets", mixed.withColumn("open", F.col("group") != F.col("largest")).drop("largest"))


def joined_groups(
    buckets: DataFrame,
    groups: DataFrame,
    vectors: DataFrame,
    frequency: np.ndarray,
    similarity: float,
    steps: Steps,
    rounds: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``groups`` (node, component) joined wherever two texts of a bucket are similar, and the buckets not settled yet.

    In order of ``central``, round n compares the members of a bucket up to
    the 4^n-th with all after them, except those of their own group. A bucket
    is settled once all its texts are in one group or have met. Without
    ``rounds`` it ends when all buckets are.
    """
    order = Window.partitionBy("band").orderBy(F.desc("central"), "key")
    buckets = unsettled(buckets, groups, steps)
    n = 0
    while (rounds is None or n < rounds) and not buckets.isEmpty():
        leaders = (
            buckets.withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= 4**n)
            .where(F.col("n") > (4 ** (n - 1) if n else 0))
            .select("band", *(F.col(c).alias(f"leader_{c}") for c in ("key", "weight", "rest", "group", "central", "open")))
            .withColumnRenamed("leader_key", "leader")
        )
        leaders = steps.keep("leaders", leaders)
        # Two texts share no more than what either has left from the bucket's run on.
        most = F.least("rest", "leader_rest")
        near = most >= (similarity - 1e-6) * (F.col("weight") + F.col("leader_weight") - most)
        after = F.struct(-F.col("leader_central"), "leader") < F.struct(-F.col("central"), "key")
        # One of two texts of different groups is open. Apart, the two joins never pair the texts of a large group with each other.
        met = buckets.where("open").join(leaders, "band").where(near & after & (F.col("group") != F.col("leader_group")))
        closed = buckets.where("not open").join(leaders.where("leader_open"), "band").where(near & after)
        met = met.select("key", "leader").unionByName(closed.select("key", "leader"))
        pairs = met.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()
        alike = steps.keep("alike", verified(pairs, vectors, frequency, similarity).where("alike").select("a", "b"))
        # Who has met the last member of the bucket has met all.
        buckets = buckets.where(F.col("size") > 4**n)
        if not alike.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = steps.keep("groups", connected_components(known.unionByName(alike), steps))
            buckets = unsettled(buckets, groups, steps)
        n += 1
    return groups, buckets


def rarest_runs(vectors: DataFrame, frequency: np.ndarray, similarity: float) -> DataFrame:
    """(band, key, weight, rest): each text's rarest runs, as many as make up more than 1 - ``similarity`` of its weight.

    All texts take their runs in the same order. Two that share none of these
    runs share less than ``similarity`` of the weight of one of them, so every
    similar pair meets in a bucket, and what many texts share comes last.
    ``rest`` is the weight from the run on; at the first run that two texts
    share, it is the most they can have in common.
    """

    def select(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, runs in zip(frame["key"], frame["runs"]):
                elements, counts = np.unique(np.frombuffer(runs, np.uint32), return_counts=True)
                order = np.lexsort((elements, frequency[elements % CELLS]))
                total = np.cumsum((damped(counts) * idf(frequency, elements))[order])
                size = np.searchsorted(total, (1 - similarity) * total[-1], side="right") + 1
                rest = total[-1] - np.concatenate([[0], total[: size - 1]])
                yield pd.DataFrame(
                    {"band": elements[order[:size]].astype(np.int64), "key": key, "weight": total[-1], "rest": rest}
                )

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInPandas(select, f"band long, key {kind}, weight double, rest double")


def text_groups(docs: DataFrame, similarity: float, steps: Steps) -> tuple[DataFrame, DataFrame]:
    """The (key, digest) of every row of ``docs`` (key, text), and the group of every different text.

    A text has the columns digest, name (its smallest key), n (its rows),
    group (the smallest key of its group), copies (the rows of the group) and
    first, which is true for one text of each group, one with the smallest key.
    Null texts and texts without words have a null digest and no group.
    """
    frequency = run_frequencies(docs)
    signed = steps.keep("signed", signatures(docs, frequency))
    texts = signed.where(F.col("bands").isNotNull()).groupBy("digest").agg(
        F.min("key").alias("name"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("n")
    )
    # Texts are numbered for the search: keys may be null or stand for several texts.
    texts = steps.keep("texts", texts.withColumn("key", F.monotonically_increasing_id()))
    banded = texts.select(F.explode("bands").alias("band"), "key")
    shared = banded.groupBy("band").count().where("count > 1")
    met = texts.join(banded.join(shared, "band", "left_semi").select("key").distinct(), "key", "left_semi")
    met = met.select("key", F.col("digest").alias("met_digest"), F.col("name").alias("met_name"))
    read = docs.select(F.unhex(F.md5("text")).alias("digest"), F.col("key").alias("name"), "text")
    candidates = read.join(met, (F.col("digest") == F.col("met_digest")) & F.col("name").eqNullSafe(F.col("met_name")))
    vectors = steps.keep("vectors", run_vectors(candidates.select("key", "text"), frequency), buckets_of="key")
    weight = vectors.select("key", "weight", F.col("weight").alias("rest"))
    buckets = with_centrality(banded.join(weight, "key"), steps)

    alone = docs.sparkSession.createDataFrame([], "node long, component long")
    groups, left = joined_groups(buckets, alone, vectors, frequency, similarity, steps, BUCKET_ROUNDS)
    around = left.select("key").distinct()
    seekers = left.where("open").select("key").distinct()
    sought = rarest_runs(vectors.join(seekers, "key", "left_semi"), frequency, similarity).select("band").distinct()
    sought = steps.keep("sought", sought)
    runs = rarest_runs(vectors.join(around, "key", "left_semi"), frequency, similarity)
    rare = with_centrality(runs.join(sought, "band", "left_semi"), steps)
    groups, _ = joined_groups(rare, groups, vectors, frequency, similarity, steps)

    placed = texts.join(groups, texts["key"] == groups["node"], "left").select(
        "digest", "name", "n", F.coalesce("component", "key").alias("component")
    )
    order = F.struct(F.col("name").isNull(), "name", "digest")
    whole = placed.groupBy("component").agg(
        F.min("name").alias("group"), F.sum("n").alias("copies"), F.min(order)["digest"].alias("first")
    )
    grouped = placed.join(whole, "component").drop("component").withColumn("first", F.col("first") == F.col("digest"))
    grouped = steps.keep("grouped", grouped)
    steps.forget_all_but("signed", "grouped")
    return signed.select("key", F.when(F.col("bands").isNotNull(), F.col("digest")).alias("digest")), grouped


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate group of every document: ``key``, group (its smallest key), copies.

    ``copies`` is the number of rows in the group. Documents are in one group if
    a chain of texts that are similar enough connects them. Every row gives one
    row, repeated ones too. Only texts make a group: different texts of one key
    are different documents, and equal texts with null keys are copies. A group
    without any key has a null name. A null text, or one without words, is in
    no group: its row has its own key and 1 copy.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed, grouped = text_groups(docs, similarity, Steps(docs.sparkSession, "near-duplicates"))
    return signed.join(grouped, "digest", "left").select(
        F.col("key").alias(key), F.coalesce("group", "key").alias("group"), F.coalesce("copies", F.lit(1)).alias("copies")
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` from each near-duplicate group, with all its columns; one of the smallest key.

    Of repeated rows one stays. Null texts and texts without words are in no group and all stay.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    _, grouped = text_groups(named, similarity, Steps(docs.sparkSession, "near-duplicates"))
    first = grouped.where("first").select(F.col("digest").alias("_digest"), F.col("name").alias("_name"), F.col("n").alias("_n"))
    same = (F.unhex(F.md5(F.col(text))) == F.col("_digest")) & F.col(key).eqNullSafe(F.col("_name"))
    found = docs.join(first, same)
    # A text that occurs once can't repeat, so only few rows are shuffled to look for repeats.
    kept = found.where("_n = 1").unionByName(found.where("_n > 1").dropDuplicates(["_digest"])).select(docs.columns)
    return kept.unionByName(docs.where(~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(read_columns(spark, root, "documents", "doc_id", "text"))
