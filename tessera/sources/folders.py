"""Listing folders in whatever store Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def folder_names(spark: SparkSession, folder: str, prefix: str, holding: str = "") -> list[str]:
    """Sorted names in ``folder`` that start with ``prefix`` and, if given, hold a file ``holding``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(prefix)]
    return sorted(str(p.getName()) for p in found if not holding or fs.exists(jvm.org.apache.hadoop.fs.Path(p, holding)))


def complete_folders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Sorted names of the folders that a finished Spark job has written."""
    return folder_names(spark, folder, prefix, "_SUCCESS")


def next_run(spark: SparkSession, folder: str) -> str:
    """A new folder below ``folder`` for one complete write; it sorts after all finished ones."""
    done = complete_folders(spark, folder, "run=")
    return f"{folder}/run={int(done[-1][4:16]) + 1 if done else 0:012d}-{uuid.uuid4().hex}"


def latest_run(spark: SparkSession, folder: str) -> str:
    """The newest finished write below ``folder``."""
    return f"{folder}/{complete_folders(spark, folder, 'run=')[-1]}"
