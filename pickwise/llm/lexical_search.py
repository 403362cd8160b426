"""Ranked search for the words of a text, stopped early by best positions.

Every document scores the sum of its terms' impacts. Tasks read whole texts
and build, for some thousand documents at a time, one impact list for each
query term: the documents that hold it, highest impact first. A search reads
its lists from the top, a few entries of each in turn, and looks every new
document up in all the other lists. Such a direct access also shows where the
document stands there, so each list knows its best position: the last one up
to which every entry has been seen. No unseen document can score more than the
impacts at the best positions together, and the search ends once that sum is
strictly below the lowest score that still counts; at equality a document of
a smaller id could follow.

Each task hands on its best documents for each query, and Spark ranks those.
Queries are searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import read_columns

RESULTS = 10

# Length counts for this many hundredths of a document's weight.
LENGTH_PERCENT = 90

# Bytes of query texts searched at once, and postings in the lists of one search.
BLOCK_BYTES = 1 << 24
SEGMENT_POSTINGS = 2_000_000

# Entries read from each list at first; every later round reads as many as all before it.
FIRST_READ = 32

# Bytes that are no ASCII letter or digit part terms; A-Z become a-z.
BREAKS = bytes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])
TERMS = bytes.maketrans(BREAKS + bytes(range(65, 91)), b" " * len(BREAKS) + bytes(range(97, 123)))

HITS = "item_id long, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or b"").translate(TERMS).split()


@dataclass
class Queries:
    """A block of queries: the number of every term, and the term numbers of each query."""

    numbers: dict[bytes, int]
    items: list[tuple[int | None, np.ndarray]]

    @classmethod
    def of(cls, rows: pa.Table) -> Queries:
        numbers: dict[bytes, int] = {}
        items: dict[int | None, set[int]] = {}
        for item, text in zip(rows["item_id"].to_pylist(), rows["text"].to_pylist()):
            items.setdefault(item, set()).update(numbers.setdefault(t, len(numbers)) for t in terms_of(text))
        return cls(numbers, [(item, np.array(sorted(terms), np.int64)) for item, terms in items.items()])


def _counting(numbers: dict[bytes, int]):
    """Counts over a task's documents: how many hold each query term (by number), all with a term (-1) and all terms (-2)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = terms_of(text)
                documents += bool(found)
                terms += len(found)
                holding.update(numbers.keys() & set(found))
        rows = {-1: documents, -2: terms} | {numbers[t]: n for t, n in holding.items()}
        yield pa.RecordBatch.from_pydict({"term": pa.array(rows.keys(), pa.int64()), "n": pa.array(rows.values(), pa.int64())})

    return run


@dataclass
class Segment:
    """Impact lists over some documents, for entry by rank and by document.

    Postings are in list order: by term, then impact descending. ``keys`` are
    document x terms + term in ascending order, and ``slots`` the places of
    those postings in list order.
    """

    documents: np.ndarray
    documents_of: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, documents: np.ndarray, local: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> Segment:
        order = np.lexsort((-impacts, terms))
        local, terms, impacts = local[order], terms[order], impacts[order]
        keys = local * n_terms + terms
        slots = np.argsort(keys)
        return cls(documents, local, impacts, np.searchsorted(terms, np.arange(n_terms + 1)), keys[slots], slots)

    def best(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(document ids, scores) of the query's ``k`` best documents, among those that score ``least`` or more and above 0."""
        n_terms = len(self.starts) - 1
        query = query[self.starts[query + 1] > self.starts[query]]
        starts, ends = self.starts[query], self.starts[query + 1]
        known = np.zeros(len(self.documents), bool)
        seen = np.zeros(len(self.impacts), bool)
        best = starts.copy()
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, depth = 0, FIRST_READ
        while len(query):
            fresh = np.concatenate([self.documents_of[min(s + read, e) : min(s + depth, e)] for s, e in zip(starts, ends)])
            fresh = np.unique(fresh[~known[fresh]])
            known[fresh] = True
            # Direct accesses: the new documents' places in all lists of the query.
            wanted = (fresh[:, None] * n_terms + query).ravel()
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            places = self.slots[at[hit]]
            seen[places] = True
            rows = np.flatnonzero(hit) // len(query)
            totals = np.zeros(len(fresh), np.int64)
            np.add.at(totals, rows, self.impacts[places])
            found, scores = _first(np.append(found, self.documents[fresh]), np.append(scores, totals), k, least)
            bound = 0
            for n, end in enumerate(ends):
                unseen = seen[best[n] : end].argmin() if best[n] < end else 0
                best[n] = end if best[n] == end or seen[best[n] + unseen] else best[n] + unseen
                # The entry before the first unseen one is the best position; an exhausted list has nothing left to give.
                bound += int(self.impacts[best[n] - 1]) if best[n] < end else 0
            if (best == ends).all() or bound < max(least, 1) or (len(scores) == k and bound < scores[-1]):
                break
            read, depth = depth, 2 * depth
        return found, scores


def _first(documents: np.ndarray, scores: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    keep = scores >= max(least, 1)
    documents, scores = documents[keep], scores[keep]
    order = np.lexsort((documents, -scores))[:k]
    return documents[order], scores[order]


@dataclass
class Found:
    """The best documents of one query so far."""

    documents: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def _searching(queries: Queries, weights: np.ndarray, documents: int, terms: int, k: int, postings: int):
    """Each task's ``k`` best documents for every query, from one segment of impact lists after another."""

    def search(ids: list, rows: list[np.ndarray], lengths: list[int], best: list[Found]) -> None:
        if not rows:
            return
        local = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        numbers, counts = np.concatenate(rows).T
        # Exact also where lengths times documents pass 64 bits.
        size = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // terms for n in lengths], np.int64)
        impacts = weights[numbers] * (1_000_000_000 * counts // (1000 * counts + 8 * size[local]))
        segment = Segment.of(np.array(ids, np.int64), local, numbers, impacts, len(weights))
        for n, (_, query) in enumerate(queries.items):
            before = best[n]
            least = int(before.scores[-1]) if len(before.scores) == k else 1
            found, scores = segment.best(query, k, least)
            best[n] = Found(*_first(np.append(before.documents, found), np.append(before.scores, scores), k, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Found() for _ in queries.items]
        ids, rows, lengths, size = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = terms_of(text)
                counts = Counter(found)
                held = [(queries.numbers[t], counts[t]) for t in queries.numbers.keys() & counts.keys()]
                if held and doc is not None:
                    ids.append(doc)
                    rows.append(np.array(held, np.int64))
                    lengths.append(len(found))
                    size += len(held)
                if size >= postings:
                    search(ids, rows, lengths, best)
                    ids, rows, lengths, size = [], [], [], 0
        search(ids, rows, lengths, best)
        for (item, _), hits in zip(queries.items, best):
            if len(hits.documents):
                columns = [pa.repeat(pa.scalar(item, pa.int64()), len(hits.documents)), pa.array(hits.documents), pa.array(hits.scores)]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, queries: Queries, k: int, postings: int) -> DataFrame:
    counts = docs.select("text").mapInArrow(_counting(queries.numbers), "term long, n long").groupBy("term").agg(F.sum("n")).toArrow()
    of = dict(zip(*(column.to_pylist() for column in counts.columns)))
    documents, terms = of.get(-1, 0), of.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * of.get(n, 0) + 1))) for n in range(len(queries.numbers))]
    return docs.mapInArrow(_searching(queries, np.array(weights, np.int64), documents, terms, k, postings), HITS)


def search(
    docs: DataFrame, items: DataFrame, k: int = RESULTS, block_bytes: int = BLOCK_BYTES, segment_postings: int = SEGMENT_POSTINGS
) -> DataFrame:
    """The ``k`` documents that score highest for each item, above 0: item_id, rank (from 1), doc_id, score.

    ``docs`` has the columns doc_id and text, ``items`` item_id and text. Equal
    scores go by ascending doc_id. Null and empty texts hold no term; documents
    without an id are counted but never found. Documents that repeat an id are
    found one by one; items that repeat one are searched together.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = items.select("item_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = docs.sparkSession.createDataFrame([], HITS)
    for n in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n)
        found = found.unionByName(_search_block(docs, Queries.of(block.toArrow()), k, segment_postings))
    order = (F.desc("score"), "doc_id")
    # First the best of every few tasks, so that no task ranks the hits of all others for one item.
    near = Window.partitionBy("item_id", "task").orderBy(*order)
    found = found.withColumn("task", F.spark_partition_id() % 64).withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored documents that match each benchmark item best."""
    return search(read_columns(spark, root, "documents", "doc_id", "text"), read_columns(spark, root, "benchmark", "item_id", "text"))
