"""Session helpers: where jobs keep their working tables."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Folders that this process has made.
_OWN_FOLDERS: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; it must be visible to every executor.
    Only a local-mode session without that setting gets a fresh temporary folder, which is
    then registered as the session's checkpoint folder too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="reelrank-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    folder = os.path.join(shared_dir(spark), "reelrank", f"{label}-{uuid.uuid4().hex[:12]}")
    _OWN_FOLDERS.add(folder)
    return folder


def folder_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def own_folder(spark: SparkSession, path: str) -> str:
    """Note that this process is about to make ``path``, so that ``drop_folder`` may delete it; an existing one is not noted."""
    if not folder_exists(spark, path):
        _OWN_FOLDERS.add(path)
    return path


def drop_folder(spark: SparkSession, path: str) -> bool:
    """Delete a working folder once nothing reads it any more; only one that this process made, or a part of one."""
    if not any(path == own or path.startswith(f"{own}/") for own in _OWN_FOLDERS):
        return False
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
    _OWN_FOLDERS.discard(path)
    return True


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def ship_with_tasks(module_name: str) -> None:
    """Send the module's functions to executors by value when they run in Python tasks.

    Executors then need only the third-party libraries (NumPy, pandas, PyArrow), not this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
