"""Intermediate tables of the corpus operators, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenbird.session import work_dir


def saved(spark: SparkSession, df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps read the written rows, so nothing is computed twice and a lost executor costs only its
    own tasks.
    """
    path = work_dir(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
