"""Moving tables between the lake and a relational database over JDBC.

Reads are split into ranges of a numeric key so that many tasks read in parallel; the bounds come
from one ``min``/``max`` query pushed to the database.  Writes use batched inserts from every task.
Array columns are stored as text (JSON) because most databases lack a portable array type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _to_storable(df: DataFrame) -> DataFrame:
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in df.schema.fields])


def _from_stored(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        *[F.from_json(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite", batch: int = 10_000) -> None:
    _to_storable(df).write.mode(mode).option("batchsize", batch).jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession, url: str, table: str, key: str, schema: T.StructType, partitions: int = 8, properties: dict | None = None
) -> DataFrame:
    """Read a table split into ``partitions`` ranges of ``key``; rows with a null key are read too."""
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        # Spark sends the first range as "key < b1 OR key IS NULL", so null keys are read as well.
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions, properties=props)
    return _from_stored(df, schema)
