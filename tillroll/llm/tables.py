"""Reading the corpus tables, and text columns shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as keep it apart from the columns of ``docs``."""
    taken = {x.lower() for x in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty() -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words in a text (long)."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def fold(parts: int) -> Column:
    """Fold of a document, from 0: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
