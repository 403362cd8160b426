"""Session helpers: building a session, locating shared storage.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage
(HDFS, S3, ...). Only a local-mode session without that setting gets a
fresh folder of its own under the system temp directory.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for; keyword arguments of ``build_session``
# override them.
SESSION_DEFAULTS = {
    # Re-plan at run time: split skewed join partitions, merge small ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffle partitions are merged towards this size, so a high initial
    # partition count serves both small and very large inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits of this size keep a task's input well inside executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Delete reliable checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "pickwise", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE stays on (skew-join splitting and partition coalescing at run time),
    the session time zone is UTC, Arrow is used for pandas exchange and the
    web UI is off. Keyword arguments set further options, with ``__`` for
    dots: ``build_session(spark__sql__shuffle__partitions="2000")``.
    """
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(SESSION_DEFAULTS)
    settings.update({key.replace("__", "."): value for key, value in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    On a cluster the folder must come from ``spark.checkpoint.dir``; a
    local-mode session without it gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="pickwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def free_unused_data(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached rows that nothing refers to any more.

    Spark learns that only from a garbage collection in the driver, and one
    with memory to spare may run none for a whole job of many model fits.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what the folder ``path`` holds; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write of the table at ``path`` has finished; one that was stopped leaves files but no success marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def source_path(root: str, name: str) -> str:
    """Path of the stored table ``name`` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a plain file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can read: folders as they are, a single file as a one-file glob.

    The file source lists folders; for a plain file it needs a glob, so
    ``.../t.parquet`` becomes ``.../t.parque[t]``.
    """
    if is_file(spark, path):
        return path[:-1] + f"[{path[-1]}]"
    return path
