"""Jobs that apply the operators to a folder of corpus tables, with the parameters they are normally run with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.alignment import link_counts, load_bytes
from tillroll.llm.collocations import collocations
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.html_text import extract_pages
from tillroll.llm.language import fit_languages, identify_languages
from tillroll.llm.mixing import taken_words
from tillroll.llm.packing import pack_documents
from tillroll.llm.pieces import encoding_digests, load_pieces
from tillroll.llm.quality import fit_quality, score_quality, word_vectors
from tillroll.llm.sharding import shard_places
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.tables import fold, read_table
from tillroll.llm.url_rules import UNWANTED_WORDS, judge_urls, label_urls, mine_rules

#: Decisions made by hand for parts of the web.
LISTED_URLS = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that stands for its text."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 words."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2 and 1 takes of every document."""
    return taken_words(read_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its SimHash and its group of near copies."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=3, max_bits=2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds; the fifth is held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold(5) == 0
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to take each page, by the listed rules and by rules mined from what these and unwanted words block."""
    pages = read_table(spark, sf_dir, "pages")
    return judge_urls(pages, mine_rules(label_urls(pages, listed=LISTED_URLS)), LISTED_URLS, UNWANTED_WORDS)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from two of three folds; the other is held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = fold(3) == 1
    scores = score_quality(docs, fit_quality(docs, labels.where(~held_out), word_vectors(docs)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in 16 shards of equal bytes."""
    return shard_places(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, sf_dir, "pages"))


def phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read_table(spark, sf_dir, "documents"))


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document becomes in the piece vocabulary of ``TOKENIZER_DIR`` and back."""
    return encoding_digests(read_table(spark, sf_dir, "documents"), load_pieces())


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary match in every document."""
    return link_counts(read_table(spark, sf_dir, "documents"), load_bytes(), load_pieces())
