"""Handing tables and reports to consumers as JSON Lines, and reading them back.

Timestamps are written in UTC with microseconds, nulls are written as nulls (not dropped), and
empty arrays stay empty arrays, so reading a file back with the declared schema gives the rows
that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines files into the folder ``path``, replacing an earlier run's files."""
    (
        df.write.mode("overwrite")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "false")
        .option("compression", "none")
        .json(path)
    )
    return path


def read_exported(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("mode", "FAILFAST")
        .json(path)
    )
