"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: all timestamps are wall-clock labels."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir`` when it is set, otherwise the
    session's warehouse folder.  Callers that need a different place pass a
    path explicitly to the writing functions.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the tables derived from one input folder.

    Each input folder gets its own subfolder so that jobs over different inputs
    never share tables or stream checkpoints.
    """
    src = source_dir.rstrip("/")
    if "://" not in src:
        src = os.path.abspath(src)
    tag = hashlib.sha1(src.encode()).hexdigest()[:10]
    name = os.path.basename(src) or "input"
    return f"{work_root(spark)}/pedalflow/{name}-{tag}"


def table_path(spark: SparkSession, source_dir: str, table: str) -> str:
    return f"{dataset_root(spark, source_dir)}/{table}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reusing the configured folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = f"{work_root(spark)}/pedalflow/_lineage"
    sc.setCheckpointDir(root)
    return root


def ship_with_tasks(module) -> None:
    """Send the Python code of ``module`` with each task that runs it.

    Functions that run on executors (``mapInPandas``, ``applyInPandas``) are
    normally pickled by reference, which needs this package installed on
    every executor.  Registering the module for pickling by value makes the
    functions and the constants they use travel with the task instead.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [status.getPath().getName() for status in found]


def shared(df):
    """Compute ``df`` once for several consumers in one plan.

    Writes it to the session's checkpoint folder (reliable storage) and
    returns a frame reading it back, so branches that both need, say, the
    de-duplicated trips do not each repeat the de-duplication shuffle, and a
    lost executor does not replay it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
