"""Session-level settings: where intermediate tables are staged.

Iterative jobs (the level-wise miner, incremental merges) write each level
to a shared folder and read it back. That cuts the lineage, so a lost
executor only recomputes the current level, and gives the optimizer real
file sizes for its join choices. The folder is the one the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def staging_root(spark: SparkSession) -> str:
    """Shared folder for staged tables, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A folder name under the staging root that no other run uses."""
    return f"{staging_root(spark)}/tillroll-stage/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh staging folder and return it read back.

    Unlike ``localCheckpoint`` the rows live in shared storage, so later
    stages survive executor loss; unlike ``checkpoint`` the plan runs once.
    """
    return stage_with_path(df, label)[0]


def stage_with_path(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """:func:`stage`, also returning the folder so the caller can discard it."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that :func:`stage_with_path` created in this run."""
    if "/tillroll-stage/" not in path:
        raise ValueError(f"not a staging folder: {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def default_store_root(spark: SparkSession) -> str:
    """Root under which jobs keep their stored results when no target is given."""
    return os.environ.get("TILLROLL_STORE") or f"{staging_root(spark)}/tillroll-store"


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest row count this library hints as a broadcast side.

    Derived from ``spark.sql.autoBroadcastJoinThreshold`` at roughly 64 bytes
    per row (the small sides are item ids or short arrays of them), so the
    cluster's own setting bounds every hinted broadcast.
    """
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b"))
    limit_bytes = _parse_bytes(raw)
    if limit_bytes <= 0:
        return 0
    return max(limit_bytes // 64, 1)


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30}


def _parse_bytes(text: str) -> int:
    """Parse a Spark byte size such as ``10485760b`` or ``10m``; -1 means off."""
    text = text.strip().lower()
    number = text.rstrip("kmgb")
    unit = text[len(number):]
    try:
        return int(number) * _UNITS.get(unit, 1)
    except ValueError:
        return 10 << 20


WIDE_ARRAY = 1000


def spread_wide_rows(df: DataFrame, array_col: str, width: int = WIDE_ARRAY) -> DataFrame:
    """Spread rows whose array is longer than ``width`` over all shuffle partitions.

    Exploding a row into pairs or longer combinations happens in the task
    that holds the row. Ordinary baskets are short and stay where they are;
    a rare very wide one (a receipt with thousands of distinct items) would
    otherwise put all its combinations in one task, so only those rows are
    redistributed round-robin before they are exploded.
    """
    wide = df.where(F.size(array_col) > width)
    narrow = df.where(F.size(array_col) <= width)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return narrow.unionByName(wide.repartition(partitions))
