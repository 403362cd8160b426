"""Removing repeated byte strings by suffix arrays over shards that equal strings share.

A string of ``LENGTH`` bytes is removed wherever an earlier copy exists, in
the same document or another. Suffix arrays find such strings, but an array
over a whole corpus fits no machine, and arrays over slices of it miss the
copies in other slices. So texts are first cut into regions such that equal
strings fall into regions of the same name: every string is named after the
smallest hash among its runs of ``GRAM`` bytes, and neighbouring strings of the
same name form one region.

A region equal to an earlier one repeats it as a whole; a digest of its bytes
tells, so its text never travels. What is left to compare are the first
copies of different regions with the same name, the ends of shared passages.
Only their bytes go to the shard of their name.

A shard sorts its suffixes by their first 8 bytes and refines the order by
doubling (Larsson and Sadakane): only groups of suffixes that are still equal
are sorted again, by the rank of what follows. Groups left at ``LENGTH`` bytes
are the suffixes whose longest common prefix is at least that long.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.fingerprints import gram_hashes
from pickwise.llm.tables import read_columns, stored

LENGTH = 100
GRAM = 32

# Bytes of regions that one shard holds on average.
SHARD_BYTES = 1_000_000

# A name with more different regions than this would fill a shard by itself. Each string of its
# regions is then a region of its own, named after all its bytes, so that they spread over all shards.
WIDE = 5_000

# Regions that are handed on at once.
BATCH = 20_000


def regions(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, digest, start, stop) of the regions of a text; each string of ``length`` bytes lies in one of them."""
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = gram_hashes(data, GRAM)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, length - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    stops = np.append(starts[1:], len(least)) + length - 1
    names = hashes[(least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    # A region has fewer than 2 x length bytes, so ``length`` bytes from each end cover it.
    digests = (stops - starts).astype(np.uint64)
    for at in [*range(0, length - GRAM, GRAM), length - GRAM]:
        for run in (hashes[starts + at], hashes[stops - GRAM - at]):
            digests = (digests ^ run) * np.uint64(0x9E3779B97F4A7C15)
            digests ^= digests >> np.uint64(29)
    return names.view(np.int64), digests.view(np.int64), starts, stops


def string_groups(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A number for the first ``length`` bytes of every suffix, equal for equal bytes and in their order."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i : n + i]
    order = np.argsort(first)
    new = np.concatenate([[True], np.diff(first[order]) != 0])
    rank = np.zeros(n + length, np.int64)
    rank[n:] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    sorted_to = 8
    while sorted_to < length:
        step = min(sorted_to, length - sorted_to)
        open_ = np.flatnonzero(np.bincount(rank[:n], minlength=n)[rank[:n]] > 1)
        group, following = rank[open_], rank[open_ + step]
        order = np.argsort((group << 32) | (following + 1))
        group, following, open_ = group[order], following[order], open_[order]
        at = np.arange(len(open_))
        starts = np.concatenate([[True], group[1:] != group[:-1]])
        new = starts.copy()
        new[1:] |= following[1:] != following[:-1]
        # A group keeps its place in the order; its parts are numbered by where they begin in it.
        begin = np.maximum.accumulate(np.where(starts, at, 0))
        rank[open_] = group + np.maximum.accumulate(np.where(new, at, 0)) - begin
        sorted_to += step
    return rank[:n]


def later_strings(frame: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """(key, version, start, stop) of the stretches that later copies cover in the regions of one shard."""
    place = ["key", "version", "start"]
    frame = frame.drop_duplicates(place).sort_values(place, na_position="first", ignore_index=True)
    # A region equal to an earlier one is covered as a whole; only different regions need their suffixes sorted.
    copy = frame.duplicated("data")
    copies = frame.loc[copy, ["key", "version", "start"]]
    copies = copies.assign(stop=copies["start"] + frame.loc[copy, "data"].str.len())
    frame = frame[~copy].reset_index(drop=True)
    sizes = frame["data"].str.len().to_numpy()
    data = np.frombuffer(b"".join(frame["data"]), np.uint8)
    begins = np.cumsum(sizes) - sizes
    whole = np.ones(len(data), bool)  # a string starts here that lies in one region
    whole[(np.repeat(begins + sizes, length - 1) - np.tile(np.arange(1, length), len(sizes)))] = False
    places = np.flatnonzero(whole)
    group = string_groups(data, length)[places]
    # Regions are in document order, so the first place of a group is its first copy.
    _, first = np.unique(group, return_index=True)
    later = np.ones(len(places), bool)
    later[first] = False
    found = places[later]
    if not len(found):
        return copies
    region = np.searchsorted(begins, found, side="right") - 1
    new = np.concatenate([[True], (np.diff(found) != 1) | (np.diff(region) != 0)])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(found)) - 1
    out = frame.loc[region[heads], ["key", "version"]].reset_index(drop=True)
    offset = frame["start"].to_numpy()[region[heads]] - begins[region[heads]]
    return pd.concat([copies, out.assign(start=found[heads] + offset, stop=found[tails] + offset + length)])


def joined_runs(found: pd.DataFrame) -> pd.DataFrame:
    """Regions of each text that follow one another, joined to one stretch; ``place`` counts the regions of all texts."""
    new = (found["place"].diff() != 1) | (found["text"].diff() != 0)
    last = new.shift(-1, fill_value=True)
    return found[new].assign(stop=found.loc[last, "stop"].to_numpy())


def named_regions(docs: DataFrame, length: int) -> DataFrame:
    """(name, digest, key, version, start, stop, later) of all regions; takes key, version and text.

    ``later`` stretches repeat an earlier region of the same batch of texts.
    They are settled, and get names of their own, so a passage in very many
    documents is one row per batch under its name.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.drop_duplicates(["key", "version"]).sort_values(["key", "version"], na_position="first", ignore_index=True)
            found = [regions(np.frombuffer(t.encode(), np.uint8), length) for t in frame["text"]]
            columns = (np.concatenate(c) for c in zip(*found))
            out = pd.DataFrame(dict(zip(("name", "digest", "start", "stop"), columns)))
            out["text"] = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            out["place"] = np.arange(len(out))
            out["later"] = out.duplicated(["name", "digest"])
            copies = joined_runs(out[out["later"]])
            copies = copies.assign(name=copies["digest"] + copies["start"] * 0x5851F42D4C957F2D)
            out = pd.concat([out[~out["later"]], copies])
            texts = frame[["key", "version"]].iloc[out["text"]].reset_index(drop=True)
            yield texts.join(out[["name", "digest", "start", "stop", "later"]].reset_index(drop=True))

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInPandas(cut, f"key {kind}, version long, name long, digest long, start int, stop int, later boolean")


def repeated_stretches(docs: DataFrame, length: int = LENGTH, wide: int = WIDE) -> DataFrame:
    """(key, version, start, stop) of bytes with an earlier copy; takes key, version and text."""
    kind = docs.schema["key"].dataType.simpleString()

    def pieces_of(row) -> Iterator[tuple[int, int, bytes]]:
        raw = row.text.encode()
        for name, start, stop, split in zip(row.names, row.starts, row.stops, row.splits):
            if not split:
                yield name, start, raw[start:stop]
                continue
            for i in range(start, stop - length + 1):
                string = raw[i : i + length]
                yield int.from_bytes(blake2b(string, digest_size=8).digest(), "big", signed=True), i, string

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["name", "start", "data", "key", "version"]
        for frame in frames:
            pieces = []
            for row in frame.itertuples(index=False):
                for piece in pieces_of(row):
                    pieces.append((*piece, row.key, row.version))
                    if len(pieces) == BATCH:
                        yield pd.DataFrame(pieces, columns=columns)
                        pieces = []
            yield pd.DataFrame(pieces, columns=columns)

    same_name = Window.partitionBy("name")
    region = F.struct("digest", "key", "version", "start")
    spots = named_regions(docs, length).withColumn("before", F.lag(region).over(same_name.orderBy("digest", "key", "version", "start")))
    # Repeated rows are one document, whose regions are no copies of each other.
    spots = spots.where(~F.col("before").eqNullSafe(region))
    spots = spots.withColumn("later", F.col("later") | F.col("before.digest").eqNullSafe(F.col("digest"))).drop("before")
    spots = spots.withColumn("different", F.count_if(~F.col("later")).over(same_name))
    spots = stored(spots.where("later or different > 1").drop("digest"))

    first = spots.where("not later")
    total = first.select(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0
    found = F.struct("start", "stop", "name", (F.col("different") > wide).alias("split"))
    by_text = first.groupBy(F.col("key").alias("of"), F.col("version").alias("of_version")).agg(F.collect_list(found).alias("found"))
    same = docs["key"].eqNullSafe(by_text["of"]) & (docs["version"] == by_text["of_version"])
    fields = (F.col(f"found.{c}").alias(f"{c}s") for c in ("name", "start", "stop", "split"))
    texts = docs.join(by_text, same).select("key", "version", "text", *fields)
    pieces = texts.mapInPandas(read, f"name long, start int, data binary, key {kind}, version long")
    shard = F.pmod(F.xxhash64("name"), F.lit(int(total // SHARD_BYTES) + 1))
    schema = f"key {kind}, version long, start int, stop int"
    ends = pieces.groupBy(shard).applyInPandas(lambda frame: later_strings(frame, length), schema)
    return ends.unionByName(spots.where("later").select("key", "version", "start", "stop"))


def remove_repeated(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, wide: int = WIDE
) -> DataFrame:
    """Every document's bytes without strings of ``length`` bytes that also start earlier.

    Columns: ``key``, n_bytes, n_removed, n_spans (removed stretches) and kept,
    the remaining bytes. Earlier is a smaller key, or the same document nearer
    its start; documents of equal key go by a hash of their text, and rows equal
    in both are one document. A null text counts as empty.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    unique = texts.where(F.octet_length("text") >= length)
    spans = stored(
        repeated_stretches(unique, length, wide)
        .groupBy(F.col("key").alias("of"), F.col("version").alias("of_version"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    )

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for content, starts, stops in zip(frame["text"], frame["starts"], frame["stops"]):
                raw, kept, end, n = content.encode(), [], 0, 0
                for start, stop in zip(starts, stops) if starts is not None else ():
                    if start > end or not n:
                        kept.append(raw[end:start])
                        n += 1
                    end = max(end, stop)
                kept.append(raw[end:])
                rest = b"".join(kept)
                rows.append((len(raw), len(raw) - len(rest), n, rest))
            columns = ["n_bytes", "n_removed", "n_spans", "kept"]
            yield frame[["key"]].join(pd.DataFrame(rows, columns=columns, index=frame.index))

    same = texts["key"].eqNullSafe(spans["of"]) & (texts["version"] == spans["of_version"])
    joined = texts.join(spans, same, "left").select(
        "key", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")
    )
    cut = joined.mapInPandas(remove, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumnRenamed("key", key)


def trimmed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every stored document repeats earlier bytes, with a digest of what remains."""
    trimmed = remove_repeated(read_columns(spark, root, "documents", "doc_id", "text"))
    return trimmed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
