"""Preparing the documents table for training: stages that each read what the one before it kept.

``STAGES`` lists the stages by name. Each takes ``(spark, docs, data_dir)`` and returns a DataFrame. All
but the last return the columns of ``docs``; the last adds how often each document is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm import decontam, mixing, pii, simhash, toxicity
from churnscope.llm.shared import read_corpus, stored

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; null and empty texts do. Rows are judged singly."""
    lexicon = toxicity.production_lexicon(spark, data_dir)
    return docs.where(toxicity.toxicity("text", lexicon) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not hold a notable share of benchmark text; null and empty texts hold none. Rows are judged singly."""
    found = decontam.with_overlaps(docs, read_corpus(spark, data_dir, "benchmark"), result_col="_overlap")
    return found.where(~decontam.is_contaminated("_overlap")).drop("_overlap")


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by pseudonyms."""
    return pii.pseudonymise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents chosen for the production mix; ``copies`` says how often each is used.

    A null language or source is a branch of its own. Repeated rows are taken or left together.
    """
    return mixing.mix(docs, mixing.document_levels(), mixing.MIX, default_weight=mixing.OTHER_WEIGHT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", pseudonymise),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
