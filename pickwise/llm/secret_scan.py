"""Finding credentials in texts, and telling live ones from examples by who holds them.

Fixed patterns find credentials that announce themselves: assignments to a
secret-like name, cloud access keys and long hexadecimal strings. Other
random-looking tokens are credentials only sometimes: the key of a tutorial
is copied by many authors, a live one stays with its owner. So every
candidate is hashed and counted over the whole corpus by the distinct
repositories and owners that hold it. A random-looking token that one owner
alone holds, in a few repositories, is reported as a span of kind ``owned``;
one that several owners or many repositories share is an example and is not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import read_columns, stored

# The base patterns; a match counts when the part given by its group has the least length.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

# Random-looking tokens: long, with digits and letters of both cases, and many different characters.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
LEAST_ENTROPY = 3.5

# An owner puts a live credential into so many repositories at most; more hold copies of an example.
LIVE_REPOSITORIES = 3

KINDS = ("assign", "access", "hex", "owned")


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of the base patterns, leftmost and non-overlapping for each kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def looks_random(token: str) -> bool:
    """Whether a token mixes digits and both letter cases and has at least ``LEAST_ENTROPY`` bits a character."""
    if not (re.search("[0-9]", token) and re.search("[a-z]", token) and re.search("[A-Z]", token)):
        return False
    n = len(token)
    return -sum(c / n * math.log2(c / n) for c in Counter(token).values()) >= LEAST_ENTROPY


def random_tokens(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Random-looking tokens of ``text`` that overlap none of the spans ``taken``."""
    tokens = [("owned", *m.span(), m[0]) for m in TOKEN.finditer(text) if looks_random(m[0])]
    return [t for t in tokens if all(t[2] <= s[1] or s[2] <= t[1] for s in taken)]


def _joined(spans: list[tuple]) -> str:
    return ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in spans)


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = []
        for text in frame.pop("text"):
            base = base_spans(text)
            kinds = Counter(s[0] for s in base)
            candidates = [
                (kind, start, end, hashlib.blake2b(value.encode(), digest_size=16).digest())
                for kind, start, end, value in base + random_tokens(text, base)
            ]
            found.append((_joined(base), kinds["assign"], kinds["access"], kinds["hex"], candidates))
        columns = ["base", "n_assign", "n_access", "n_hex", "candidates"]
        yield frame.join(pd.DataFrame(found, columns=columns, index=frame.index))


def candidate_holders(candidates: DataFrame) -> DataFrame:
    """For each candidate hash the distinct repositories and owners that hold it.

    Takes columns digest, repository, owner, version (a hash of the text).
    Repositories that hold exact copies of one text count once. Repeats are removed within
    every task before the shuffle, so a secret copied into a large share of
    all documents arrives as one row per task and holder.
    """
    distinct = F.least(F.count_distinct("repository"), F.count_distinct("version"))
    by_owner = candidates.groupBy("digest", "owner").agg(distinct.alias("repositories"))
    return by_owner.groupBy("digest").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")
    )


def scan_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id"
) -> DataFrame:
    """The credentials of every document, as character spans.

    Columns: ``key``; n_assign, n_access, n_hex; base, the spans of the base
    patterns as ``kind:start:end`` joined by commas in order of start; spans,
    the same with the ``owned`` spans added; n_live and n_example, how many of
    the document's candidates are live, held by one owner in ``LIVE_REPOSITORIES`` or fewer, and how many are examples.

    One row comes out for each row that goes in, repeated rows included. A
    null or empty text has no spans; documents without an owner count as one
    owner together. Other columns are ignored.
    """
    rows = docs.select(
        F.col(key).alias("key"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.xxhash64(text).alias("version"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    schema = (
        f"key {docs.schema[key].dataType.simpleString()}, owner string, repository string, version long, base string, "
        "n_assign long, n_access long, n_hex long, "
        "candidates array<struct<kind:string,start:int,end:int,digest:binary>>"
    )
    # Stored without the texts, so that they are scanned once for both uses below.
    scanned = stored(rows.mapInPandas(_scan, schema).withColumn("row", F.monotonically_increasing_id()))
    spans = scanned.where(F.size("candidates") > 0).select("row", "owner", "repository", "version", F.inline("candidates"))
    holders = candidate_holders(spans)
    live = (F.col("owners") == 1) & (F.col("repositories") <= LIVE_REPOSITORIES)
    judged = (
        spans.join(holders, "digest")
        .groupBy("row")
        .agg(
            F.count_if(live).alias("n_live"),
            F.count_if(~live).alias("n_example"),
            F.array_sort(
                F.collect_list(
                    F.when(
                        (F.col("kind") != "owned") | live,
                        F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "kind", "end"),
                    )
                )
            ).alias("found"),
        )
    )
    spelled = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return scanned.join(judged, "row", "left").select(
        F.col("key").alias(key),
        "n_assign",
        "n_access",
        "n_hex",
        "base",
        F.coalesce(F.array_join(spelled, ","), F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials of every stored document, with a digest of the base spans to compare runs by."""
    found = scan_secrets(read_columns(spark, root, "documents", "doc_id", "text", "source"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live", "n_example"
    )
