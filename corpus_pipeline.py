"""From raw documents to a training corpus.

Each stage works on all that the one before it kept, and its result is written
before the next one starts.  The order runs from cheap to costly: junk goes first,
boilerplate lines next, so that near duplicates are judged by what is their own;
then one document of each group stays, benchmark passages go, and the rest is
sampled to a balanced mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm import line_templates, phrase_index, similar_documents, source_mixture, text_quality
from petalflow.llm.scratch_tables import stored
from petalflow.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return text_quality.keep_good_quality(docs, read_table(spark, sf_dir, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those made of nothing else go."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")  # their names may be any
    cleaned = line_templates.drop_recurring_lines(docs.select("doc_id", "text", others))
    now = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.where("dropped_lines = 0 or trim(text) <> ''").select(
        *(now.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar_documents.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return phrase_index.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def balanced_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which no source, language or topic dominates, with its topics and tokens."""
    return source_mixture.sample_mixture(docs)


STAGES = [
    ("quality", good_quality),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("mixture", balanced_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
