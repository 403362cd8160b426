"""Phrases whose words stand together far more often than apart, found by dynamic itemset counting.

A phrase can only be frequent if the two phrases one word shorter inside it
are. The corpus is stored in slices, which are scanned in turn, over and over.
Every scan counts phrases of all lengths at once: as soon as both shorter
phrases have reached the least count, the longer one is counted too, from the
next slice on, until it has seen each slice once. So long phrases need not
wait for the shorter ones to be counted to the end, and most phrases that stay
rare are never counted.

Which phrases have reached the least count, and since which scan, is one byte
for each of ``CELLS`` hash values. Two phrases may share a value; then some
phrases are counted that need not be, which changes no count. The table is the
only thing that tasks are sent, and its size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import delete_folder, read_columns
from pickwise.session import new_work_dir

LEAST = 30
LONGEST = 4
SLICES = 2
CELLS = 1 << 24
NEVER = 255

# A phrase is part of a longer one if that has this many percent of its occurrences.
PART_PERCENT = 80
REPORTED = 2000
NO_LANGUAGE = "und"

# Texts are counted together up to this many bytes.
CHUNK_BYTES = 1 << 25

# A-Z become a-z, tabs become spaces, and the bytes .,;:!? and \n to \r end a piece.
ENDS = b".,;:!?\n\x0b\x0c\r"
NORMAL = bytes.maketrans(bytes(range(65, 91)) + b"\t" + ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(ENDS))

# ``mark`` is since x CELLS + cell: the scan that first counted the phrase, and its hash value.
COUNTS = "lang string, phrase string, mark long, count long"
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The words of the texts as numbers into the returned vocabulary, -1 at the end of every piece."""
    data = b"\n".join(texts).translate(NORMAL).replace(b"\n", b" \n ")
    parts = pc.split_pattern(pa.array([data], pa.large_binary()).cast(pa.large_string()), " ").flatten().dictionary_encode()
    numbers = parts.indices.to_numpy().astype(np.int64)
    vocabulary = parts.dictionary
    for mark in ("", "\n"):
        at = pc.index(vocabulary, pa.scalar(mark, vocabulary.type)).as_py()
        if at >= 0 and not mark:
            numbers = numbers[numbers != at]
        elif at >= 0:
            numbers[numbers == at] = -1
    return numbers, vocabulary


def active_phrases(
    lang: str, texts: list[bytes], reached: np.ndarray, step: int, slices: int, longest: int
) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that this scan counts, one batch for each length, and of all words under a null phrase."""
    words, vocabulary = words_of(texts)
    total = int((words >= 0).sum())
    if not total:
        return
    if step < slices:
        yield _batch(lang, pa.nulls(1, pa.string()), np.zeros(1, np.int64), np.array([total]))
    hashes = pd.util.hash_array(np.array(vocabulary.to_pylist(), object), categorize=False)
    hashes ^= pd.util.hash_array(np.array([lang], object), categorize=False)
    word_hashes, phrases, since = hashes, words, np.zeros(len(vocabulary), np.int64)
    for length in range(1, longest + 1):
        # Phrases of this length by their number, -1 where none is active; each was counted once a slice since it began.
        cells = (hashes & np.uint64(len(reached) - 1)).astype(np.int64)
        now = since > step - slices
        if now.any():
            places = np.flatnonzero(phrases >= 0)
            counts = np.bincount(phrases[places], minlength=len(since))
            first = np.zeros(len(since), np.int64)
            first[phrases[places[::-1]]] = places[::-1]
            now &= counts > 0
            starts = first[now]
            joined = pc.binary_join_element_wise(*(vocabulary.take(pa.array(words[starts + n])) for n in range(length)), pa.scalar(" ", pa.large_string()))
            yield _batch(lang, joined.cast(pa.string()), since[now] * len(reached) + cells[now], counts[now])
        if length == longest:
            return
        # A shared cell may be set before the phrase itself is counted; then its own start decides.
        known = np.maximum(reached[cells], since)
        left, right = phrases[:-1], phrases[1:]
        at = np.flatnonzero((left >= 0) & (right >= 0) & (np.maximum(known[left], known[right]) <= step))
        if not len(at):
            return
        numbers, pairs = pd.factorize(left[at] * len(since) + right[at])
        first, second = pairs // len(since), pairs % len(since)
        last_word = np.zeros(len(pairs), np.int64)
        last_word[numbers] = words[at + length]
        phrases = np.full(len(phrases) - 1, -1, np.int64)
        phrases[at] = numbers
        since = np.maximum(known[first], known[second])
        hashes = (hashes[first] * MIX ^ (hashes[first] >> np.uint64(29))) + word_hashes[last_word]


def _batch(lang: str, phrases: pa.Array, marks: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(pa.scalar(lang), len(phrases)), phrases, pa.array(marks), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "mark", "count"])


def _scan(reached: Broadcast, step: int, slices: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= CHUNK_BYTES:
                    for name, texts in held.items():
                        yield from active_phrases(name, texts, reached.value, step, slices, longest)
                    held, size = {}, 0
        for name, texts in held.items():
            yield from active_phrases(name, texts, reached.value, step, slices, longest)

    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, slices: int = SLICES) -> DataFrame:
    """Every phrase of up to ``longest`` words with ``least`` occurrences or more in texts of one language.

    ``docs`` has the columns lang and text. Columns: lang, phrase (null for
    all words of the language together), words, count. Null texts are empty, a
    null lang is ``und``, and repeated rows count each time. Phrases lie within
    a piece of text between punctuation marks or line ends; overlapping
    occurrences all count.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "phrases")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sliced = docs.select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), text.alias("text"), (F.monotonically_increasing_id() % slices).cast("int").alias("slice")
    )
    sliced.write.partitionBy("slice").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text binary, slice int").parquet(f"{folder}/texts")

    words = F.when(F.col("phrase").isNull(), 0).otherwise(F.size(F.split("phrase", " ")))
    reached = np.full(CELLS, NEVER, np.uint8)
    running = spark.createDataFrame([], COUNTS)
    step = newest = 0
    while step < newest + slices:
        sent = spark.sparkContext.broadcast(reached)
        scanned = texts.where(F.col("slice") == step % slices).select("lang", "text")
        counted = running.unionByName(scanned.mapInArrow(_scan(sent, step, slices, longest), COUNTS)).groupBy("lang", "phrase")
        counted = counted.agg(F.min("mark").alias("mark"), F.sum("count").alias("count"))
        counted.write.parquet(f"{folder}/counts-{step}")
        sent.destroy()
        counted = spark.read.schema(COUNTS).parquet(f"{folder}/counts-{step}")
        if step:
            delete_folder(spark, f"{folder}/counts-{step - 1}")
        frequent = (F.col("count") >= least) & F.col("phrase").isNotNull()
        shorter = counted.where(frequent & (words < longest)).select((F.col("mark") % CELLS).alias("cell"))
        cells = shorter.distinct().toArrow()["cell"].to_numpy()
        cells = cells[reached[cells] == NEVER]
        step += 1
        if len(cells):
            reached[cells] = newest = step
        ended = F.col("mark") < (step - slices + 1) * CELLS
        found = counted.where(ended & (frequent | F.col("phrase").isNull())).select("lang", "phrase", words.alias("words"), "count")
        found.write.mode("append").parquet(f"{folder}/found")
        running = counted.where(~ended)
    return spark.read.schema("lang string, phrase string, words int, count long").parquet(f"{folder}/found")


def _part(first: int | Column, n: int | Column) -> Column:
    """``n`` words of the split phrase ``w`` from position ``first``, counted from 1."""
    return F.array_join(F.slice("w", first, n), " ")


def collocations(frequent: DataFrame, top: int = REPORTED) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most, from the counts of ``frequent_phrases``.

    A phrase scores twice its count over the counts of its two parts, in
    millionths, at the cut where that is least. A phrase that mostly stands
    inside a longer one of the table is left out. Columns: lang, rank, phrase,
    a, l, r (counts of the phrase and its two parts), n (all words), score.
    """
    whole = F.col("a").cast("decimal(38,0)")
    counts = frequent.where("words > 0").select("lang", "phrase", "words", F.col("count").alias("a"))
    longer = counts.where("words > 1").withColumn("w", F.split("phrase", " "))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("of_part"))

    cuts = longer.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    cuts = cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("of_part").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("rest"), F.col("of_part").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 * cast(a as decimal(25,0)) div (cast(l as decimal(20,0)) + r) as long)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("least"))

    spans = longer.where("words > 2").select("lang", "w", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("n"))
    spans = spans.select("lang", "w", "a", "n", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("n") + 1)).alias("at"))
    around = spans.select("lang", _part(F.col("at"), F.col("n")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around").cast("decimal(30,0)") < PART_PERCENT * whole)
    )

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.select("lang", "phrase", "a", "least.l", "least.r", "least.score").withColumn("rank", F.row_number().over(order))
    totals = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    chosen = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return chosen.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the stored documents."""
    return collocations(frequent_phrases(read_columns(spark, root, "documents", "lang", "text")))
