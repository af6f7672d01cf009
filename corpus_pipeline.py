"""Prepare a corpus for training: from raw documents to a mix of sources, stage by stage.

Every stage takes (spark, documents, folder of the other tables) and returns the documents that it keeps,
with their columns; the last returns the mix, its blocks of text in their slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenbird.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from ovenbird.llm.jobs import table
from ovenbird.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are toxic with a probability of 0.7 or more; all labels may be learned from."""
    return toxicity.reject(docs, toxicity.train(docs, table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each class of near duplicates."""
    return near_dedup.drop_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of text, in slots that hold each source close to its target weight throughout."""
    return mixing.mix_texts(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
