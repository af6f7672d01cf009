"""Keep wide rows out of a shuffle when their key can't match.

The keys to be matched are hashed to a fixed number of slots, so the used slots can be sent to every
task however many keys there are.  Rows of unused slots are settled in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).alias("slot")


def _by_slot(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    packed = rows.select(_slot(key), F.struct("*").alias("row"))  # so that no column of the rows can be taken for the slot
    return packed.join(F.broadcast(keys.select(_slot(key)).distinct()), "slot", how).select("row.*")


def may_match(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` is in ``keys``, and few others while there are much fewer keys than slots."""
    return _by_slot(rows, keys, key, "left_semi")


def cannot_match(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that ``may_match`` leaves out."""
    return _by_slot(rows, keys, key, "left_anti")
