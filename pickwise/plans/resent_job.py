"""Rating files that were delivered twice under different names: find them and take their ratings back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.plans.statistics_job import write_statistics
from pickwise.session import new_work_dir
from pickwise.sources import rating_table
from pickwise.sources.lines import load_rating_lines
from pickwise.sources.parsing_sql import LOAD_RATING_LINES_SQL
from pickwise.sources.tables import overwrite_table, read_source, read_table

# Files compared line by line as ordered lists.
UNDO_RESENT_FILES_SQL = f"""
WITH files AS (
  SELECT file_name, count(*) AS lines, list({{'n': line_no, 'line': line}} ORDER BY line_no) AS content
  FROM rating_drops GROUP BY file_name
), named AS (SELECT file_name, lines, min(file_name) OVER (PARTITION BY content) AS original FROM files)
SELECT file_name, lines, nullif(original, file_name) AS copy_of,
       CASE WHEN original <> file_name THEN coalesce(valid, 0) ELSE 0 END AS removed
FROM named LEFT JOIN (SELECT file_name, count(*) AS valid FROM ({LOAD_RATING_LINES_SQL}) GROUP BY file_name) USING (file_name)
"""


def resent_files(lines: DataFrame) -> DataFrame:
    """file_name, lines and copy_of for every file of ``lines`` (file_name, line_no, line).

    Copies have the same text at the same line numbers, invalid and blank lines
    included; ``copy_of`` is the one of them whose name comes first, null for
    itself. A file is told by the sums of 120 bits of a digest of each numbered
    line. Sums are added up before the shuffle, so a file of any length is no burden to one task.
    """
    digest = F.md5(F.concat_ws(":", "line_no", "line"))
    low, high = (F.sum(F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(19,0)")) for start in (1, 16))
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), low.alias("low"), high.alias("high"))
    first = files.groupBy("lines", "low", "high").agg(F.min("file_name").alias("original"))
    named = files.join(first, ["lines", "low", "high"])
    return named.select("file_name", "lines", F.expr("nullif(original, file_name)").alias("copy_of"))


def take_back_copies(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Take the ratings of resent files out of the warehouse's Rating table and rebuild the statistics from the rest.

    Returns file_name, lines, copy_of and removed, the valid lines of each
    copy. A second run finds the same copies and takes nothing more.
    """
    report = f"{new_work_dir(spark, 'resent')}/files"
    found = resent_files(lines)
    copies = lines.join(found.where("copy_of is not null"), "file_name", "left_semi")
    valid = load_rating_lines(copies).groupBy("file_name").agg(F.count(F.lit(1)).alias("valid"))
    removed = F.coalesce("valid", F.lit(0)).alias("removed")
    overwrite_table(found.join(valid, "file_name", "left").select("file_name", "lines", "copy_of", removed), report)
    files = read_table(spark, report)
    rating_table.withdraw_files(spark, lines, files.where("copy_of is not null").select("file_name"), f"{warehouse}/Rating")
    write_statistics(spark, rating_table.ratings(spark, f"{warehouse}/Rating"), warehouse)
    return files


def undo_resent_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the stored ratings and all rating files, then take back those that were delivered twice."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    drops = read_source(spark, root, "rating_drops")
    rating_table.start(spark, read_source(spark, root, "ratings"), f"{warehouse}/Rating")
    rating_table.add_files(spark, drops, f"{warehouse}/Rating")
    return take_back_copies(spark, drops, warehouse)
