"""Dealing rows over tasks by how many there are.

Spark splits a shuffle into a set number of partitions and then merges those with few bytes.  Ids compress so well
that tens of millions of rows can end up in one task, which has to sort them all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each gets about ``ROWS_PER_TASK`` of ``rows``.

    Frames that are joined on ``keys`` need the same ``rows``, that of the longest, to meet without another shuffle.
    What fits one task is left to Spark.
    """
    if rows <= ROWS_PER_TASK:
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(rows / ROWS_PER_TASK)), *keys)
