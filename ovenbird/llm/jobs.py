"""The corpus operators over a folder of tables, one function of (spark, folder) for each job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm import decontamination, exact_dedup, known_secrets, language_model, licenses, mixing, near_dedup, pseudonyms, quality, secrets, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def crc_bucket(doc_id: Column, buckets: int) -> Column:
    """A document's fold, from its id alone; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(0))


def with_verdict(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of every document so that sources meet their target weights."""
    return mixing.mix_sources(spark, table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the row that stays of all with the same text."""
    return exact_dedup.mark_copies(spark, table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it occurs in the benchmark."""
    return decontamination.scan(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels."""
    documents, bucket = table(spark, folder, "documents"), crc_bucket(F.col("doc_id"), 3)
    machine = toxicity.train(documents, table(spark, folder, "labels").where(bucket != 1))
    return with_verdict(toxicity.score(documents, machine), bucket == 1, 0.7)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near duplicates."""
    return near_dedup.near_duplicates(spark, table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learned from four fifths of the labels."""
    documents, bucket = table(spark, folder, "documents"), crc_bucket(F.col("doc_id"), 5)
    network = quality.train(documents, table(spark, folder, "labels").where(bucket != 0))
    return with_verdict(quality.score(documents, network), bucket == 0, 0.3)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Strings that could be secrets, each with its probability, learned from those of known formats."""
    documents = table(spark, folder, "documents")
    return secrets.find_secrets(documents, known_secrets.labelled(documents))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def private_values(spark: SparkSession, folder: str, key: str = "a key for trials only") -> DataFrame:
    """Documents with pseudonyms for personal numbers and dates.  Use a secret ``key`` of your own."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), key)


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is by a language model of six sevenths of the documents."""
    training = crc_bucket(F.col("doc_id"), 7) != 2
    scores = language_model.score(spark, table(spark, folder, "documents"), training)
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
