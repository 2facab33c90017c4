"""Folder checks on the cluster file system (HDFS, object stores or local).

Uses the Hadoop FileSystem of the session, so the same calls work for every
path scheme Spark can write to. Jobs only ever remove folders they created
themselves in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Written last into a finished folder: its absence marks a partial one.
COMPLETE_MARKER = "_complete"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def remove_created(spark: SparkSession, path: str) -> None:
    """Remove a folder this run wrote; callers pass only paths they created."""
    fs, hadoop_path = _fs_path(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def marker_path(folder: str) -> str:
    """The marker file of a folder."""
    return f"{folder.rstrip('/')}/{COMPLETE_MARKER}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create an empty marker file in one step: from then on readers see the folder."""
    fs, marker = _fs_path(spark, marker_path(folder))
    if not fs.createNewFile(marker):
        raise FileExistsError(f"{folder} is already marked as complete")


def complete_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Folders in ``parent`` whose names start with ``prefix`` and that are complete, by name."""
    fs, path = _fs_path(spark, parent)
    if not fs.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path))
    folders = [f"{parent.rstrip('/')}/{name}" for name in names if name.startswith(prefix)]
    return [folder for folder in folders if path_exists(spark, marker_path(folder))]


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
