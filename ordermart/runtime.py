"""Where jobs keep their working tables.

Jobs that store tables (load ledgers, check history, mart versions, stream
state) work under a folder the caller names. When a job is started with only a
session, it takes a fresh folder under the shared folder the cluster names in
spark.checkpoint.dir; local sessions without that setting get a temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: spark.checkpoint.dir, or the context's checkpoint dir.

    Sets a temporary local checkpoint dir only for a local-mode session that has none.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="ordermart-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/ordermart/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path's scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether path is a single file, through the Hadoop file system of the path's scheme."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


#: Folders that this process has made for its tables.
_made: set[str] = set()


def made_folder(path: str) -> str:
    """Note that this run makes the folder at path, which must not exist yet."""
    _made.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder made by this run, or a part of one; leaves any other alone and returns False."""
    if path not in _made and path.rsplit("/", 1)[0] not in _made:
        return False
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    return True
