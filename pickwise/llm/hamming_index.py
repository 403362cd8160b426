"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated and cut to signs, which gives every vector a binary code
whose Hamming distance follows the angle between vectors. The rotations are
learned on a bounded sample so that signs lose as little as possible
(iterative quantisation). The code is split into substrings, and a table for
each substring files the vectors by its value. If two codes differ in at most
r of all bits, they differ in at most r / m in one of m substrings. So looking
up every value that near in every table retrieves every code within r, and
those are ranked by their exact inner product.

The search radius is learned too: on the sample it retrieves the given share
of the true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import read_columns, stored

# Vectors that the rotations and the radius are learned from.
SAMPLE = 4000
SUBSTRING_BITS = 16
ROTATIONS = 4

# Share of the sample's true neighbours that the radius must retrieve.
RECALL = 0.98

# Rows of one block of the index and of one block of queries; a task holds one of each.
INDEX_ROWS = 50_000
QUERY_ROWS = 2_000


@dataclass
class BinaryCodes:
    """The rotations of the code, the largest norm of the indexed vectors, and the search radius."""

    rotations: np.ndarray
    norm: float
    radius: int

    def encode(self, vectors: np.ndarray, indexed: bool) -> np.ndarray:
        """Codes as rows of 16-bit substrings.

        One more component brings every indexed vector to the same length,
        so that the largest inner product is the smallest angle; queries get a zero there.
        """
        length = np.linalg.norm(vectors, axis=1) / self.norm
        extra = np.sqrt(np.maximum(0, 1 - length**2)) if indexed else np.zeros(len(vectors))
        scaled = vectors / (self.norm if indexed else np.linalg.norm(vectors, axis=1, keepdims=True))
        bits = np.column_stack([scaled, extra]) @ self.rotations > 0
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint16)


def learned_rotation(sample: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """An orthogonal rotation that brings the sample close to its signs, from a random start."""
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, norm: float, neighbours: int, recall: float = RECALL, seed: int = 3) -> BinaryCodes:
    """Codes for vectors like ``sample`` whose radius retrieves ``recall`` of its ``neighbours`` nearest."""
    rng = np.random.default_rng(seed)
    lengths = np.linalg.norm(sample, axis=1) / norm
    padded = np.column_stack([sample / norm, np.sqrt(np.maximum(0, 1 - lengths**2))])
    rotations = np.column_stack([learned_rotation(padded, rng) for _ in range(ROTATIONS)])
    width = rotations.shape[1] // SUBSTRING_BITS * SUBSTRING_BITS
    if width:
        rotations = rotations[:, :width]
    else:
        rotations = rng.normal(size=(padded.shape[1], SUBSTRING_BITS))
    codes = BinaryCodes(rotations, norm, rotations.shape[1])
    queries = sample[:500]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
    a, b = codes.encode(queries, False), codes.encode(sample, True)
    distances = np.bitwise_count(a[:, None] ^ b[near]).sum(axis=2, dtype=np.int64)
    if distances.size:
        codes.radius = int(np.quantile(distances, recall, method="higher"))
    return codes


class SubstringTables:
    """The codes of one block of vectors, filed by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.tables.append((values, np.append(starts, len(column)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at a Hamming distance of ``radius`` or less."""
        found = np.zeros(len(self.codes), bool)
        for part, (values, starts, order) in zip(code, self.tables):
            # One of the substrings differs in no more than its share of the radius.
            probed = np.flatnonzero(np.bitwise_count(values ^ part) <= radius // len(code))
            if len(probed):
                sizes = starts[probed + 1] - starts[probed]
                offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found[order[np.repeat(starts[probed], sizes) + offsets]] = True
        places = np.flatnonzero(found)
        distance = np.bitwise_count(self.codes[places] ^ code).sum(axis=1, dtype=np.int64)
        return places[distance <= radius]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of the vectors that take part: not null, not zero, and all components finite."""
    v = F.col(vector).cast("array<double>")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(key).alias("id"), v.alias("v")).where(finite & F.exists(v, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query: query_id, rank, ``key``, score.

    Queries are the rows where ``is_query`` holds; every other row than the
    query's own is a candidate. Ties go to the smaller key. A query whose
    radius holds fewer than ``k`` vectors of a block is compared with the whole
    block, so nobody gets a shorter list than the table allows. Vectors that are
    null, zero, not finite or of another length than most take no part.
    """
    kept = usable(vectors.where(F.col(key).isNotNull()), key, vector)
    sizes = kept.groupBy(F.size("v").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).alias("norm")
    )
    common = sizes.orderBy(F.desc("n"), "size").first()
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"query_id {kind}, id {kind}, score double"
    spark = vectors.sparkSession
    if common is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{key}` {kind}, score double")
    kept = kept.where(F.size("v") == common["size"])
    drawn = kept.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    codes = learn_codes(np.array([r["v"] for r in drawn]), common["norm"], k)

    # Every block of queries meets every block of the index once.
    n_index, n_query = -(-common["n"] // INDEX_ROWS), -(-kept.where(is_query).count() // QUERY_ROWS)
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(n, 1)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    index = kept.select("id", "v", spread(n_index).cast("int").alias("part"), every(n_query).alias("block"))
    queries = kept.where(is_query).select("id", "v", every(n_index).alias("part"), spread(n_query).cast("int").alias("block"))

    def search(_, found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            found = found.sort_values("id")
            ids, x = found["id"].to_numpy(), np.stack(found["v"])
            tables = SubstringTables(codes.encode(x, True))
            q = np.stack(asked["v"])
            for query, v, code in zip(asked["id"], q, codes.encode(q, False)):
                places = tables.within(code, codes.radius)
                places = places[ids[places] != query]
                if len(places) < k:
                    places = np.flatnonzero(ids != query)
                # Summed row by row, so equal vectors have equal scores.
                scores = np.einsum("ij,j->i", x[places], v)
                best = np.lexsort((ids[places], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[places][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    met = queries.groupBy("part", "block")
    hits = index.groupBy("part", "block").cogroup(met).applyInPandas(lambda key_, a, b: search(key_, a, b), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    vectors = read_columns(spark, root, "embeddings", "vec_id", "embedding")
    return nearest(vectors, F.col("id") % 20 == 0)
