"""Plain-text export of report lines for readers who do not query tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.store import publish, read_published


def export_lines(lines: DataFrame, target: str, column: str = "line") -> DataFrame:
    """Write one UTF-8 text line per row as a new version of ``target``; read it back.

    A line break inside a row becomes a blank.
    """
    one_line = F.regexp_replace(column, r"\R+", " ").alias(column)
    publish({"report": lines.select(one_line)}, target, fmt="text")
    return read_published(lines.sparkSession, target, "report", fmt="text").withColumnRenamed(
        "value", column
    )
