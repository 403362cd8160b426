"""Deleting repeated runs of lines, by a suffix array over line ids.

Every document is a sequence of lines. A suffix is the sequence from one
line on, and suffixes are sorted by prefix doubling: knowing the rank of
every suffix by its first k lines, the pair (rank here, rank k lines on)
gives the rank by the first 2k lines. Lengths between powers of two are ranked
by two shorter lengths in the same way. Suffixes of equal rank share those
lines: they are an interval of the suffix array whose longest common prefix
is at least that long. The first member in document order stays, and the
lines are deleted at all later ones.

A run is deleted when it has at least ``LEAST_WORDS`` words. Every line that
takes part has a word, so every longer run is made up of runs of
``LEAST_WORDS`` lines, and all lengths up to that one are tested. Lines that occur once can't be in a repeated
run and leave after the first count, which is nearly all of them.

All steps are DataFrame operations. A line found in a large share of all
documents is counted within each task first, and joins meet it in partitions
that Spark splits at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import read_columns, stored

LEAST_WORDS = 5


def line_sequences(docs: DataFrame) -> DataFrame:
    """One row for every line with a word: doc, at (its place among such lines), line_no, words, and two line hashes."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("line_no")))
    spoken = F.filter(lines, lambda x: x["line"].rlike(r"\S"))
    return docs.select("doc", F.posexplode(spoken).alias("at", "found")).select(
        "doc",
        "at",
        F.col("found.line_no").alias("line_no"),
        F.regexp_count("found.line", F.lit(r"\S+")).alias("words"),
        F.xxhash64("found.line").alias("id"),
        F.hash("found.line").alias("check"),
    )


def ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Suffixes whose ``keys`` occur more than once, with the rank of the keys and their first place.

    Only one row for each distinct key is sorted. Ranks follow the order of
    the keys but leave gaps.
    """
    found = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "at")).alias("first"))
    order = found.where(F.col("n") > 1).drop("n").repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranks = stored(order.withColumn("place", F.monotonically_increasing_id()))
    return suffixes.join(ranks, list(keys)).drop(*keys).withColumnRenamed("place", "rank")


def later_copies(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc, line_no) of the lines to delete; takes doc, which orders the documents, and text."""
    lines = stored(line_sequences(docs))
    counts = lines.groupBy("id", "check").count().where(F.col("count") > 1).drop("count")
    # Repeated rows are one document; their lines must not meet each other.
    repeated = stored(lines.join(counts, ["id", "check"], "left_semi").dropDuplicates(["doc", "at"]))
    is_later = F.struct("doc", "at") > F.col("first")
    suffixes = stored(ranked(repeated.drop("line_no"), "id", "check"))
    runs = [suffixes.where(is_later & (F.col("words") >= least_words)).select("doc", "at", F.lit(1).alias("length"))]
    by_length = {1: suffixes}
    for length in range(2, least_words + 1):
        start = 1 << (length - 1).bit_length() - 1
        following = by_length[length - start].select(
            "doc", (F.col("at") - start).alias("at"), F.col("rank").alias("rank_on"), F.col("words").alias("words_on")
        )
        pairs = by_length[start].drop("first").join(following, ["doc", "at"])
        suffixes = stored(ranked(pairs, "rank", "rank_on"))
        # Where both parts have the words, both were found as shorter runs.
        new = (F.least("words", "words_on") < least_words) & (F.col("words") + F.col("words_on") >= least_words)
        runs.append(suffixes.where(is_later & new).select("doc", "at", F.lit(length).alias("length")))
        by_length[length] = suffixes.withColumn("words", F.col("words") + F.col("words_on")).drop("words_on")
    found = runs[0]
    for more in runs[1:]:
        found = found.unionByName(more)
    places = found.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")).distinct()
    return repeated.select("doc", "at", "line_no").join(places, ["doc", "at"], "left_semi").select("doc", "line_no")


def without_lines(text: Column, deleted: Column) -> Column:
    """``text`` without the lines at the sorted places ``deleted``, joined from the stretches between them."""
    # The struct holds the split lines, so that they are split once and not for every stretch.
    parts = F.array(F.struct(F.split(text, "\n").alias("lines"), deleted.alias("cut")))

    def kept(part: Column) -> Column:
        def stretch(end: Column, i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(part["cut"], i - 1) + 1)
            return F.slice(part["lines"], start + 1, end - start)

        ends = F.concat(part["cut"], F.array(F.size(part["lines"])))
        return F.array_join(F.flatten(F.transform(ends, stretch)), "\n")

    return F.element_at(F.transform(parts, kept), 1)


def delete_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, and ``lines_deleted``.

    The first copy is the one in the document of the smallest ``key``, and
    within a document the one nearer the start. Documents of equal key are
    told apart by their text; rows equal in both are one document and are cut
    alike. Lines without a word are never deleted. A text all of whose lines
    go becomes empty; a null text stays null.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("version"))
    cuts = (
        later_copies(docs.where(F.col(text).isNotNull()).select(doc.alias("doc"), F.col(text).alias("text")), least_words)
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list("line_no")).alias("_cut"))
        .withColumnRenamed("doc", "_doc")
    )
    joined = docs.withColumn("_doc", doc).join(cuts, "_doc", "left")
    cut = F.when(F.col("_cut").isNull(), F.col(text)).otherwise(without_lines(F.col(text), F.col("_cut")))
    columns = [cut.alias(c) if c == text else F.col(c) for c in docs.columns if c != "lines_deleted"]
    return joined.select(*columns, F.coalesce(F.size("_cut"), F.lit(0)).alias("lines_deleted"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document without the line runs that an earlier document or line already has."""
    return delete_repeated_lines(read_columns(spark, root, "documents", "doc_id", "text"))
