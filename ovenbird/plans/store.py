"""Writing job outputs and reading tables with a job's changes applied.

Jobs never modify their input folder.  A job run writes only what it changes into its own output
folder - rows added to a table (``<table>_added``) and new values of existing rows
(``<table>_changed``) - and ``overlay`` gives later jobs the tables as they are after the run.  Old
history is never rewritten, so a pass costs what it changes, and rerunning a run from the same
inputs overwrites its folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SCHEMAS
from ..sources.tables import Tables, table_path


# Columns that change tables carry next to the id.
CHANGED_COLUMNS = {
    "pizza_orders": ["delivery_status", "pizza_id", "dispatched_at"], "stock_doughs": ["pizza_id"], "stock_ingredients": ["pizza_id"],
}


def write_table(df: DataFrame, folder: str, name: str) -> str:
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def append_rows(df: DataFrame, folder: str, name: str) -> str:
    """Append rows to a table folder (new part files next to the existing ones)."""
    path = table_path(folder, name)
    df.write.mode("append").parquet(path)
    return path


def write_batch(df: DataFrame, folder: str, name: str, batch_id: int, column: str = "batch_id") -> str:
    """Write the rows of one batch as partition ``column=batch_id`` of a table.

    Only that partition is replaced, so replaying a batch rewrites exactly its own rows.
    """
    path = table_path(folder, name)
    (
        df.withColumn(column, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    return path


def exists(spark, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def earlier_rows(spark: SparkSession, folder: str, name: str, schema: str, column: str, before: int) -> DataFrame | None:
    """What earlier batches wrote to a table; the schema is given because batches that wrote no rows left no files."""
    path = table_path(folder, name)
    if not exists(spark, path):
        return None
    return spark.read.schema(f"{schema}, {column} bigint").parquet(path).where(F.col(column) < before)


def version_of(spark: SparkSession, path: str) -> str:
    """Size and time of the last change of a file or folder, which tell whether a job has seen it as it is."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{fs.getContentSummary(hpath).getLength()}@{fs.getFileStatus(hpath).getModificationTime()}"


def read_table(spark, folder: str, name: str, schema=None) -> DataFrame:
    path = table_path(folder, name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_changes(spark, path: str, table: str, columns: list[str], partition: str | None = None) -> DataFrame:
    """Rows of a change table with the column types of ``table``.

    The schema is given, not read from the files, because a step that changes nothing writes none.
    """
    fields = [SCHEMAS[table][c] for c in columns]
    if partition:
        fields.append(T.StructField(partition, T.LongType()))
    return spark.read.schema(T.StructType(fields)).parquet(path)


def overlay(t: Tables, run_dir: str, before: int | None = None, column: str = "step") -> Tables:
    """The tables as they are after the changes written in ``run_dir``.

    Added rows are appended first, then changed rows replace the columns they carry, matched by
    ``id``.  With ``before``, only partitions ``column < before`` are applied (the state a later
    step of a stream starts from); every id is changed at most once, because decisions and used
    units are final.
    """
    spark = t.spark
    new = {}
    for name, schema in SCHEMAS.items():
        df = t[name]
        changed_path = table_path(run_dir, f"{name}_changed")
        added_path = table_path(run_dir, f"{name}_added")
        if exists(spark, added_path):
            added = read_changes(spark, added_path, name, schema.fieldNames(), column if before is not None else None)
            if before is not None:
                added = added.where(F.col(column) < before)
            df = df.unionByName(added.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        if exists(spark, changed_path):
            cols = CHANGED_COLUMNS[name]
            ch = read_changes(spark, changed_path, name, ["id", *cols], column if before is not None else None)
            if before is not None:
                ch = ch.where(F.col(column) < before)
            renamed = ch.select("id", *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
            df = df.join(renamed, "id", "left").select(
                *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
            )
        if df is not t[name]:
            new[name] = df
    return t.with_tables(**new)


def compact(t: Tables, out_folder: str, tables=None) -> Tables:
    """Write the tables as they are now (base plus applied changes) as a new base version.

    Reading through many change folders adds one join per changed table and run; compacting now
    and then folds them into plain tables again.  ``out_folder`` must be a new folder: a table is
    never overwritten while it is being read.
    """
    spark = t.spark
    names = tables or list(SCHEMAS)
    for name in names:
        write_table(t[name], out_folder, name)
    return Tables(spark, out_folder, {n: spark.read.schema(SCHEMAS[n]).parquet(table_path(out_folder, n)) for n in names})
