"""Publish several datasets together as numbered, immutable versions.

A location holds one folder of data per attempt and one small file per published version, which
names the attempt's folder. An attempt writes all its data first; creating the version's file is
the single step that publishes it. Readers look up a version's folder once and go on reading it,
whatever is published meanwhile. What a stopped attempt leaves behind has no number, so it is
never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


def _folder(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def published_versions(spark: SparkSession, location: str) -> dict[int, str]:
    """The data folder of every published version, by number in rising order."""
    fs, folder = _folder(spark, f"{location}/{PUBLISHED}")
    if not fs.exists(folder):
        return {}
    # A file still empty is just being written: its version is not published yet.
    numbers = sorted(int(status.getPath().getName()) for status in fs.listStatus(folder)
                     if status.getLen() and status.getPath().getName().isdigit())
    found = {}
    for number in numbers:
        stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, str(number)))
        try:
            found[number] = f"{location}/{stream.readUTF()}"
        finally:
            stream.close()
    return found


def publish(spark: SparkSession, location: str, write: Callable[[str], object]) -> int:
    """Publish what ``write`` stores in the folder it is given as the next version; returns its
    number.

    If ``write`` fails, nothing is published. If another writer takes the number first, this
    attempt fails and leaves the other's version as it is.
    """
    attempt = f"data-{uuid.uuid4().hex}"
    number = max(published_versions(spark, location), default=0) + 1
    write(f"{location}/{attempt}")
    fs, path = _folder(spark, f"{location}/{PUBLISHED}/{number}")
    stream = fs.create(path, False)  # fails if the number is taken
    try:
        stream.writeUTF(attempt)
    finally:
        stream.close()
    return number


def read_version(spark: SparkSession, location: str, dataset: str,
                 version: int | None = None) -> DataFrame:
    """A dataset as of a published version, the latest by default."""
    versions = published_versions(spark, location)
    if not versions or version is not None and version not in versions:
        raise ValueError(f"{location} has no version {'yet' if version is None else version}")
    return spark.read.parquet(f"{versions[version or max(versions)]}/{dataset}")
