"""Mixing document sources to target sizes by min-cost flow.

A document may belong to several sources at once. Documents with the same
set of sources are interchangeable for the mix, so they are first summed up
by that set. Words then flow from the sets to the quotas of their sources:
the first use of a document is free and each further use costs more, so the
cheapest flow that fills the quotas repeats as little as it can. At last
each set's flow is dealt to its documents in a seeded order.

Only sums by source set pass through the driver, never documents.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import read_columns, stored

# Documents of a source set are dealt in this many ranges of their seeded order.
RANGES = 4096


def word_count(text):
    """How many runs of characters other than space, tab and line ends a text has; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: dict, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> dict:
    """Words wanted of each source.

    Sources in order of their name's code points, null last, take the
    ``weights`` in turn and share ``share`` of all words by them. No target
    exceeds ``repeats`` times its source's size; what is cut off is shared
    again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, [ord(c) for c in s or ""]))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > repeats * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def min_cost_flow(supplies: dict[tuple, int], quotas: dict, repeats: int = 2) -> dict[tuple, int]:
    """Words that each source set gives, so that quotas fill with the fewest repetitions.

    ``supplies`` maps a set of sources (a tuple) to its words. The n-th use
    of a set costs n - 1 a word. Flow is sent along cheapest augmenting
    paths; a path may take words back from a source and fill its quota from
    another set. Sets that share no source are solved apart.
    """
    sets_of = defaultdict(list)
    for p in supplies:
        for s in p:
            sets_of[s].append(p)
    used = dict.fromkeys(supplies, 0)
    sent: dict[tuple, int] = defaultdict(int)
    need = dict(quotas)
    done = set()
    for first in quotas:
        if first in done:
            continue
        part, queue = [first], deque([first])  # the sources connected with ``first``
        done.add(first)
        while queue:
            for p in sets_of[queue.popleft()]:
                for s in p:
                    if s not in done:
                        done.add(s)
                        part.append(s)
                        queue.append(s)
        for level in range(1, repeats + 1):
            # Every path to a set with words left at this level costs level - 1, the least there is.
            for start in part:
                while need.get(start, 0) > 0:
                    came = {start: None}
                    queue, end = deque([start]), None
                    while queue and end is None:
                        s = queue.popleft()
                        for p in sets_of[s]:
                            if used[p] < level * supplies[p]:
                                end = (p, s)
                                break
                            for other in p:
                                if other not in came and sent[p, other] > 0:
                                    came[other] = (p, s)
                                    queue.append(other)
                    if end is None:
                        break
                    path, (p, s) = [], end
                    amount = min(need[start], level * supplies[p] - used[p])
                    while came[s] is not None:
                        q, before = came[s]
                        path.append((q, s, before))
                        amount = min(amount, sent[q, s])
                        s = before
                    used[p] += amount
                    sent[end] += amount
                    for q, loses, gains in path:
                        sent[q, loses] -= amount
                        sent[q, gains] += amount
                    need[start] -= amount
    return used


def mix_documents(
    docs: DataFrame, sources: str, size: str, quotas: dict, repeats: int = 2, seed: int = 7, key: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``taken``: how many words of each document the mix takes, repetitions counted.

    ``sources`` is an array column, ``size`` the words of the document, and
    ``quotas`` maps each source to its target. A document of size n gives
    between 0 and ``repeats`` x n words. Within a set of sources every
    document gives its whole size as often as the flow covers the whole set;
    the rest goes to whole documents in the order of a seeded hash, and the
    document at the end of it gives a part. Repeated rows are dealt in a
    fixed order too; a document without a source in ``quotas`` gives nothing.

    A source with a large share of all rows is dealt in ``RANGES`` ranges of
    the hash: sums by range are added up first, and only the range where the
    flow ends is added up document by document.
    """
    pattern = F.to_json(F.array_sort(F.transform(F.array_distinct(sources), lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("-")))))
    order = F.xxhash64(F.col(key), F.lit(seed))
    dealt = docs.withColumns({"_set": pattern, "_order": order, "_range": F.pmod(F.shiftright(order, 20), F.lit(RANGES))})
    ranges = stored(dealt.groupBy("_set", "_range").agg(F.sum(size).alias("_words"), F.first(sources).alias("_sources")))
    sums = ranges.groupBy("_set").agg(F.sum("_words").alias("words"), F.first("_sources").alias("sources")).collect()
    supplies = {tuple(dict.fromkeys(r["sources"] or ())): r["words"] for r in sums}
    named = {tuple(dict.fromkeys(r["sources"] or ())): r["_set"] for r in sums}
    flow = min_cost_flow(supplies, {s: round(q) for s, q in quotas.items()}, repeats)
    spark = docs.sparkSession
    flows = spark.createDataFrame(
        [(named[p], int(words // max(supplies[p], 1)), int(words % max(supplies[p], 1))) for p, words in flow.items()],
        "_set string, _whole long, _rest long",
    )
    before = Window.partitionBy("_set").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(flows, "_set")
        .select("_set", "_range", "_whole", F.greatest(F.lit(0), F.least("_words", F.col("_rest") - F.col("_before"))).alias("_extra"), "_words")
    )
    joined = dealt.join(plan, ["_set", "_range"])
    ends = (F.col("_extra") > 0) & (F.col("_extra") < F.col("_words"))
    within = Window.partitionBy("_set", "_range").orderBy("_order", key, size).rowsBetween(Window.unboundedPreceding, -1)
    whole = joined.where(~ends).withColumn("_more", F.when(F.col("_extra") > 0, F.col(size)).otherwise(0))
    cut = joined.where(ends).withColumn(
        "_more", F.greatest(F.lit(0), F.least(F.col(size), F.col("_extra") - F.coalesce(F.sum(size).over(within), F.lit(0))))
    )
    taken = (F.col("_whole") * F.col(size) + F.col("_more")).cast("long")
    return whole.unionByName(cut).select(*docs.columns, taken.alias("taken"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **rule) -> DataFrame:
    """The mix of documents of one source each: ``key``, size, source, source_size, target, taken.

    Sizes are words of the whole text. ``rule`` goes to ``target_sizes``.
    A null source is a source of its own, a null text has size 0.
    """
    sized = stored(docs.select(F.col(key), F.col(source).alias("source"), word_count(text).alias("size")))
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_sizes(totals, **rule)
    mixed = mix_documents(sized.withColumn("sources", F.array("source")), "sources", "size", targets, key=key)
    facts = docs.sparkSession.createDataFrame(
        [(s, totals[s], float(targets[s])) for s in totals], "source string, source_size long, target double"
    )
    same = mixed["source"].eqNullSafe(facts["source"])
    return mixed.join(facts, same).select(key, "size", mixed["source"], "source_size", "target", "taken")


def taken_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **rule) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix of sources takes it in whole copies.

    The mix is that of ``mix_sources``. A row without words is taken never;
    rows with a null or repeated ``key`` are dealt like all others.
    """
    sized = docs.withColumns({"_length": word_count(text), "_origin": F.array(source)})
    totals = {r[0]: r[1] for r in sized.groupBy(source).agg(F.sum("_length")).collect()}
    mixed = mix_documents(sized, "_origin", "_length", target_sizes(totals, **rule), key=key)
    copies = mixed.where("_length > 0").withColumn("_copies", F.round(F.col("taken") / F.col("_length")).cast("int"))
    return copies.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every stored document a mix of all sources takes."""
    mixed = mix_sources(read_columns(spark, root, "documents", "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
