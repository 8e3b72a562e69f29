"""Versioned result folders: replace the last run without ever exposing a partial one.

A store is a folder of versions ``v-<utc time>-<random>/``. A run writes
all its tables into a new version and, only when every table is complete,
creates the version's ``_COMMITTED`` marker (file creation is atomic on
HDFS, S3 and local disks). Readers open the newest committed version. A run
that fails or is stopped leaves an uncommitted version that no reader sees,
so the previous content stays readable, and a rerun simply commits a fresh
version. Several tables written as one version (itemsets and rules) are
replaced together.

Older versions are left in place for readers still using them; removing
them is retention housekeeping outside this library.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _new_version_name() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v-{now}-{uuid.uuid4().hex[:12]}"


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Names of committed versions under ``target``, oldest first."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return f"{target.rstrip('/')}/{versions[-1]}" if versions else None


def publish(
    tables: dict[str, DataFrame],
    target: str,
    fmt: str = "parquet",
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write ``tables`` as one new version of ``target`` and commit it."""
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    version = f"{target.rstrip('/')}/{_new_version_name()}"
    for name, df in tables.items():
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.save(f"{version}/{name}")
    fs, vpath = _fs(spark, version)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(vpath, _MARKER)
    fs.create(marker, False).close()
    return version


class Published:
    """One committed version of a store, so that all tables read from it belong together."""

    def __init__(self, spark: SparkSession, target: str, fmt: str = "parquet"):
        version = current_version(spark, target)
        if version is None:
            raise FileNotFoundError(f"no committed version under {target}")
        self._spark, self._version, self._fmt = spark, version, fmt

    @classmethod
    def newest(cls, spark: SparkSession, target: str) -> Published | None:
        """The newest version, or None before the first commit."""
        return cls(spark, target) if committed_versions(spark, target) else None

    def table(self, name: str) -> DataFrame:
        return self._spark.read.format(self._fmt).load(f"{self._version}/{name}")


def read_published(spark: SparkSession, target: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The ``table`` of the newest committed version of ``target``.

    To read several tables of one run, open a :class:`Published` once.
    """
    return Published(spark, target, fmt).table(table)


def replace_table(df: DataFrame, target: str, table: str = "data", fmt: str = "parquet") -> DataFrame:
    """Replace the content of a one-table store and return it read back."""
    publish({table: df}, target, fmt=fmt)
    return read_published(df.sparkSession, target, table, fmt=fmt)
