"""Reading the shop tables with their declared schemas.

A table lives at ``<folder>/<name>.parquet`` (one file, or a folder of part files as Spark writes
it).  Reads always use the declared schema, so the scan prunes columns and pushes filters down to
Parquet, and nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SCHEMAS, SHOP_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds a type that cannot be read as declared."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return True  # lossless widening
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return True  # stored without zone: read as UTC
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _readable_as(stored.elementType, declared.elementType)
    return False


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or its stored type cannot be read as declared."""
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        if not _readable_as(have[f.name], f.dataType):
            raise SchemaMismatch(f"{name}.{f.name}: stored {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")


def scan_table(spark: SparkSession, folder: str, name: str, validate: bool = False) -> DataFrame:
    """Read one shop table with its declared schema (optionally checking the stored schema first)."""
    path = table_path(folder, name)
    declared = SCHEMAS[name]
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Tables:
    """Lazy access to the shop tables of one folder; each table is read once per instance.

    ``overrides`` replaces tables by DataFrames, e.g. the new versions written by a job.
    """

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    validate: bool = False
    counted: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.overrides:
            self.overrides[name] = scan_table(self.spark, self.folder, name, self.validate)
        return self.overrides[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def rows(self, *names: str) -> int:
        """Rows of the longest of these tables; each is counted once per instance."""
        for name in names:
            if name not in self.counted:
                self.counted[name] = self[name].count()
        return max(self.counted[name] for name in names)

    def with_tables(self, **new: DataFrame) -> "Tables":
        return Tables(self.spark, self.folder, {**self.overrides, **new}, self.validate)


def load_tables(spark: SparkSession, folder: str, validate: bool = False) -> Tables:
    return Tables(spark, folder, {}, validate)


def load_shop_tables(spark: SparkSession, folder: str, publish: bool = True) -> DataFrame:
    """Read all twelve shop tables with their declared schemas and publish them as views.

    Fails on a missing column or an unreadable type.  Returns one row per table with its row count,
    computed in a single Spark job over all tables.
    """
    counts = []
    for name in SHOP_TABLES:
        df = scan_table(spark, folder, name, validate=True)
        if publish:
            df.createOrReplaceTempView(name)
        counts.append(df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL of the loading report: row counts of every shop table.
LOAD_SHOP_TABLES_SQL = "\nUNION ALL\n".join(f"SELECT '{n}' AS \"table\", count(*) AS rows FROM {n}" for n in SHOP_TABLES)
