"""The load jobs: text files into the Product, Rating and User tables.

``initial_load`` replaces all three tables from the text sources;
``incremental_rating_ingest`` appends newly dropped rating files to the
Rating table exactly once per file, across reruns and restarts. Both write
the versioned Rating table of ``sources.rating_table``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise import schemas
from pickwise.session import new_work_dir
from pickwise.sources import lines as L
from pickwise.sources import rating_table as R
from pickwise.sources.tables import read_source, read_table, write_clustered

def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed product rows of the valid catalog lines."""
    return L.load_products(read_source(spark, root, "catalog_lines"))


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """User rows of the valid account lines, without passwords."""
    return L.load_users(read_source(spark, root, "account_lines"))


def load_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rating rows of the valid rating lines."""
    return L.load_rating_lines(read_source(spark, root, "rating_drops"))


def rejected_source_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid line of the catalog, rating and account sources, for quarantine."""
    return L.rejected_lines(
        read_source(spark, root, "catalog_lines"),
        read_source(spark, root, "rating_drops"),
        read_source(spark, root, "account_lines"),
    )


def _load_source(checked: DataFrame, columns: list[str], source: str, rejected_path: str, write) -> None:
    """Write the valid rows of ``checked`` with ``write`` and its invalid lines as rejected.

    ``checked`` holds every line once with its parsed fields and ``valid``;
    it is persisted, so each source is read and parsed a single time.
    """
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write(checked.where(F.col("valid")).select(*columns))
        rejected = checked.where(~F.col("valid")).select(F.lit(source).alias("source"), "file_name", "line_no", "line")
        rejected.write.mode("overwrite").parquet(f"{rejected_path}/source={source}")
    finally:
        checked.unpersist()


def initial_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace Product, Rating and User from the text sources and report counts per table.

    Output columns: table_name, rows_written, lines_rejected. Product is
    clustered by productId, User by userId; Rating is written twice, clustered
    by userId and by productId, for lookups on either key. Rejected lines are
    set aside with file name and line number: those of ratings in the Rating
    table's versions, the others under ``_rejected``.
    """
    wh = warehouse or new_work_dir(spark, "warehouse")
    rejected_path = f"{wh}/_rejected"

    _load_source(
        L.checked_catalog(read_source(spark, root, "catalog_lines")),
        ["productId", "name", "imageUrl", "categories"],
        "catalog",
        rejected_path,
        lambda df: write_clustered(df, f"{wh}/Product", ["productId", "name"]),
    )

    R.replace_from_lines(spark, read_source(spark, root, "rating_drops"), f"{wh}/Rating")
    write_clustered(R.ratings(spark, f"{wh}/Rating"), f"{wh}/Rating_by_product", ["productId", "userId", "timestamp"])
    _load_source(
        L.checked_accounts(read_source(spark, root, "account_lines")),
        ["userId", "username", "password"],
        "accounts",
        rejected_path,
        lambda df: write_clustered(df, f"{wh}/User", ["userId", "username"]),
    )

    written = [
        ("Product", read_table(spark, f"{wh}/Product", schemas.PRODUCT).count()),
        ("Rating", R.ratings(spark, f"{wh}/Rating").count()),
        ("User", read_table(spark, f"{wh}/User", schemas.USER).count()),
    ]
    rejected = {
        r["source"]: r["n"]
        for r in spark.read.parquet(rejected_path).groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rejected["ratings"] = R.rejected_lines(spark, f"{wh}/Rating").count()
    source_of = {"Product": "catalog", "Rating": "ratings", "User": "accounts"}
    report = [(name, n, rejected.get(source_of[name], 0)) for name, n in written]
    return spark.createDataFrame(report, "table_name string, rows_written bigint, lines_rejected bigint")


def incremental_rating_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append newly dropped rating files to the Rating table, each file once; report per file.

    On the first run the Rating table starts from the stored ratings.
    Columns: file_name, lines, loaded, rejected.
    """
    table = f"{warehouse or new_work_dir(spark, 'warehouse')}/Rating"
    drops = read_source(spark, root, "rating_drops")
    R.start(spark, read_source(spark, root, "ratings"), table)
    R.add_files(spark, drops, table)
    return R.loaded_files(spark, table).join(drops.select("file_name").distinct(), "file_name", "left_semi")


def ratings_clustered_by_user(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the stored ratings range-clustered and sorted by userId, and read them back.

    A filter on one userId then reads only the files whose userId range
    holds it. productId is the second clustering key so that one very
    active user is spread over several files.
    """
    wh = warehouse or new_work_dir(spark, "warehouse")
    path = f"{wh}/ratings_by_user"
    write_clustered(read_source(spark, root, "ratings"), path, ["userId", "productId"])
    return read_table(spark, path, schemas.RATINGS)
