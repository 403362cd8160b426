"""Text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at or below ``path``: file_name (its whole path), line_no from 1, line.

    Large files are read in blocks by several tasks. Lines are numbered within
    their block, and the counts of the blocks before it are added, so no task
    ever holds a whole file.
    """
    read = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = read.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").count()
    blocks = blocks.select("file_name", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("place")) + F.col("before")
    return lines.join(blocks, ["file_name", "block"]).select("file_name", number.cast("int").alias("line_no"), "line")
