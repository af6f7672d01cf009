"""Conversations of any length, handled in sections of consecutive turn numbers.

A section is small enough for one row, so a conversation that holds most of a table is spread over
many tasks.  Nearly all conversations have one section and are finished where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm.storage import saved

SECTION = 4096  # turn numbers in a section; turns that share a number are in one section


def section_of(turn: Column, size: int = SECTION) -> Column:
    """Number of a turn's section; turns without a number are in the first."""
    return F.coalesce(F.floor(turn / F.lit(size)), F.lit(-(1 << 62))).cast("long")


def long_conversations(spark: SparkSession, conversations: DataFrame, size: int = SECTION) -> DataFrame:
    """conv_id of conversations with several sections, written so that later joins know its size."""
    section = section_of(F.col("turn"), size)
    several = conversations.groupBy("conv_id").agg(F.min(section).alias("low"), F.max(section).alias("high")).where("low < high")
    return saved(spark, several.select("conv_id"), "long-conversations")


def per_conversation(sections: DataFrame, long: DataFrame) -> DataFrame:
    """conv_id and ``parts``, the other columns of its sections in order.

    Sections of short conversations stay where they are, so only long ones are shuffled.
    """
    part = F.struct("section", *[c for c in sections.columns if c not in ("conv_id", "section")])
    short = sections.join(long, "conv_id", "left_anti").select("conv_id", F.array(part).alias("parts"))
    several = sections.join(long, "conv_id", "left_semi").groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return short.unionByName(several)
