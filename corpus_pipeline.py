"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept and returns
documents again; only the last returns token ids. ``run`` writes the result
of every stage as a table and reads it back, so a stage never repeats the
work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import near_dedup
from pickwise.llm.bpe import encode_documents, word_vocabulary_path
from pickwise.llm.language_id import UNDETERMINED, fit, identify
from pickwise.llm.line_dedup import delete_repeated_lines
from pickwise.llm.source_mix import taken_documents
from pickwise.llm.tables import read_columns
from pickwise.session import new_work_dir

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language, missing labels filled in; what is null or has no letter goes.

    A low score alone rejects nothing: prose with long tables or codes in it has one too.
    """
    found = identify(docs.select(*DOCUMENT), fit(docs, F.lit(True)))
    kept = found.where(F.col("lang_pred") != UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*DOCUMENT)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that stand earlier; a document with no word left is an earlier one's copy and goes."""
    cut = delete_repeated_lines(docs.select(*DOCUMENT)).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.where((F.col("lines_deleted") == 0) | F.col("text").rlike(r"\S")).select(*DOCUMENT)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id from each group of near-duplicates; of repeated rows one stays."""
    return near_dedup.one_of_each_group(docs.select(*DOCUMENT))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in whole copies."""
    return taken_documents(docs.select(*DOCUMENT))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with the text that they decode to."""
    return encode_documents(docs, word_vocabulary_path())


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the stored documents after all stages; each stage's table lies in a new work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_columns(spark, sf_dir, "documents", *DOCUMENT)
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{n}"
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
