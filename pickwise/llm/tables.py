"""Reading the text, page and vector tables, and cutting lineage between the steps of an operator."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pickwise.session import checkpoint_root, new_work_dir


def read_columns(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a stored Parquet table; other columns are never read."""
    return spark.read.parquet(f"{root}/{table}.parquet").select(*columns)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs a read and
    not the work before it. Spark deletes the files once nothing refers to
    them when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling operator has written and no longer needs."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


class Steps:
    """The intermediate tables of one run of an operator, in a new work folder.

    Every table has a name. Once a newer table of the same name is complete,
    the older one is deleted, so a long search holds the rows of its last
    step on disk and not those of all steps.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_dir(spark, name)
        self.paths: dict[str, str] = {}

    def keep(self, name: str, df: DataFrame, buckets_of: str | None = None) -> DataFrame:
        """``df`` computed once and read back from storage.

        With ``buckets_of`` it lies in buckets of that column, one row for each
        value: joins on the column do not shuffle these rows again.
        """
        path = f"{self.folder}/{name}-{uuid4().hex[:8]}"
        if buckets_of is None:
            df.write.parquet(path)
            kept = self.spark.read.schema(df.schema).parquet(path)
        else:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer = df.repartition(n, buckets_of).dropDuplicates([buckets_of]).write.format("parquet")
            # Spark writes buckets for named tables only; the name is given up at once.
            table = f"stored_{uuid4().hex}"
            writer.bucketBy(n, buckets_of).sortBy(buckets_of).option("path", path).saveAsTable(table)
            kept = self.spark.table(table)
            self.spark.sql(f"DROP TABLE {table}")
        self.forget(name)
        self.paths[name] = path
        return kept

    def forget(self, *names: str) -> None:
        """Delete the tables of these names that were written."""
        for name in names:
            if name in self.paths:
                delete_folder(self.spark, self.paths.pop(name))

    def forget_all_but(self, *names: str) -> None:
        """Delete all tables but those that the operator's result is read from."""
        self.forget(*(name for name in list(self.paths) if name not in names))
