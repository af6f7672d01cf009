"""Exact copies by progressive refinement: byte length, then a hash of the beginning, then of the whole text.

One pass keeps 16 bytes a document, from which the groups that share length and beginning follow.
Only texts in such groups are hashed whole, and only they are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm.storage import saved

PREFIX_CHARS = 256
SLOTS = 1 << 20  # at most so many rows say which groups survive, so they can be sent to every task


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _keys() -> list[Column]:
    return [F.octet_length(_text()).alias("bytes"), F.xxhash64(F.substring(_text(), 1, PREFIX_CHARS)).alias("prefix")]


def _slot(size: Column | str, prefix: Column | str) -> Column:
    return F.pmod(F.xxhash64(size, prefix), F.lit(SLOTS))


def surviving_slots(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Hash slots of the (length, beginning) pairs that more than one row has; never over ``SLOTS`` rows.

    Other texts can fall into the same slot.  They are then hashed whole as well, which costs time
    but changes no result.
    """
    sketch = saved(spark, documents.select(*_keys()), "dedup-sketch")
    lengths = sketch.groupBy("bytes").count().where("count > 1")
    pairs = sketch.join(lengths, "bytes", "left_semi").groupBy("bytes", "prefix").count().where("count > 1")
    return saved(spark, pairs.select(_slot("bytes", "prefix").alias("slot")).distinct(), "dedup-slots")


def copy_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Texts that occur more than once: text_sha256, keep_id (largest doc_id) and group_size."""
    slots = surviving_slots(spark, documents)
    return (
        documents.select("doc_id", _text().alias("text"), _slot(*_keys()).alias("slot"))
        .join(F.broadcast(slots), "slot", "left_semi")
        .groupBy(F.sha2("text", 256).alias("text_sha256"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def mark_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id stays; a null text equals an empty one, and a null
    doc_id is below all others.  Rows repeated with the same doc_id and text share the verdict.
    """
    groups = saved(spark, copy_groups(spark, documents), "dedup-groups")
    hashed = documents.select("doc_id", F.sha2(_text(), 256).alias("text_sha256")).join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return hashed.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def drop_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text, that with the largest doc_id.

    Each task first settles the copies that it holds, so a text with very many copies is shuffled
    once per task.  Texts without a possible copy aren't shuffled.
    """
    slots = F.broadcast(surviving_slots(spark, documents))
    packed = documents.select(_slot(*_keys()).alias("slot"), F.sha2(_text(), 256).alias("hash"), F.struct("*").alias("document"))
    single = packed.join(slots, "slot", "left_anti").select("document.*")
    settled = (
        packed.join(slots, "slot", "left_semi").groupBy("hash")
        .agg(F.max_by("document", F.struct("document.doc_id")).alias("document")).select("document.*")
    )
    return single.unionByName(settled)
