"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import new_scratch_path
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.language import UNKNOWN, fit_languages, identify_languages
from tillroll.llm.mixing import mixed_documents
from tillroll.llm.packing import pack_documents
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts that are null or have no letter go.

    ``lang`` becomes the language found. It is learned from the documents' own labels;
    without any label, no text has a known language and all go.
    """
    found = identify_languages(docs, fit_languages(docs)).where(f"lang_pred != '{UNKNOWN}'")
    return found.withColumn("lang", found["lang_pred"]).select(docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_exact_duplicates(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, width=3, max_bits=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix at weights 5, 2 and 1 takes them."""
    return mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 1,024 words, as :func:`tillroll.llm.packing.pack_documents` returns them."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("mix", mixed_sources),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
