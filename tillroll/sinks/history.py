"""A history table of results per data date.

The table is partitioned by ``as_of``. Writing one date uses dynamic
partition overwrite, so a rerun replaces exactly that date's partition and
leaves every other date as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_date(rows: DataFrame, history_path: str, date=None, date_col: str = "as_of") -> None:
    """Replace the history's rows of the dates present in ``rows``, and of ``date`` even if it has none.

    The partition of ``date`` also holds one row of nulls, so that an empty
    result has something to replace the old rows with. :func:`read_history`
    leaves it out.
    """
    if date is not None:
        types = {f.name: f.dataType for f in rows.schema}
        values = [F.lit(date if name == date_col else None).cast(kind).alias(name) for name, kind in types.items()]
        rows = rows.unionByName(rows.sparkSession.range(1).select(*values))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(history_path)
    )


def read_history(spark, history_path: str, date_col: str = "as_of", date=None) -> DataFrame:
    """History rows, optionally of one date (partition pruning keeps it to that folder)."""
    df = spark.read.parquet(history_path)
    if date is not None:
        df = df.where(F.col(date_col) == F.lit(date))
    return df.dropna("all", subset=[c for c in df.columns if c != date_col])
