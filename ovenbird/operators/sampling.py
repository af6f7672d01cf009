"""Repeatable random samples.

The random value of a row is a hash of the seed and the row's key (``functions.expressions.uniform``),
so a sample never depends on partitioning or re-execution and can be reproduced in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import random_between, uniform
from ..sources.tables import Tables


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (fewer if the input is smaller) with the smallest u, ties by key.

    Planned as a distributed top-k: each task keeps its best n rows, so only n x tasks rows move.
    """
    with_u = df.withColumn("u", uniform(seed, key))
    return with_u.orderBy(F.col("u"), F.col(key)).limit(n)


def sample_orders(t: Tables, n: int = 100, seed: int = 42) -> DataFrame:
    return sample_rows(t.pizza_orders.select(F.col("id").alias("order_id")), n, "order_id", seed)


def sample_per_group(df: DataFrame, group: str, key: str, lo: int, hi: int, seed: int = 42) -> DataFrame:
    """A random number k = random_between(lo, hi) of distinct rows per group, without replacement.

    k comes from the group's own hash, the ranking from the hash of group and row key, so groups do
    not all favour the same rows.  Filtering on the literal ``hi`` as well lets Spark cut each group
    to ``hi`` rows per task before the shuffle, so a hot group moves at most ``hi`` rows per task.
    """
    u_row = uniform(seed, group, key)
    k = random_between(lo, hi, uniform(seed, group))
    w = Window.partitionBy(group).orderBy(u_row, F.col(key))
    ranked = df.select(group, key).distinct().withColumn("_rank", F.row_number().over(w))
    return ranked.where((F.col("_rank") <= F.lit(hi)) & (F.col("_rank") <= k)).drop("_rank")


def sample_stock_units(t: Tables, lo: int = 2, hi: int = 6, seed: int = 42) -> DataFrame:
    """A random number of stock units per ingredient for a physical count audit."""
    units = t.stock_ingredients.select("ingredient_id", F.col("id").alias("unit_id"))
    return sample_per_group(units, "ingredient_id", "unit_id", lo, hi, seed)


# ---------------------------------------------------------------------------- reference SQL
# u(text) = first 8 hex digits of md5(text) as an unsigned integer, divided by 2^32.

SAMPLE_ORDERS_SQL = """
SELECT id AS order_id, CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
FROM pizza_orders ORDER BY u, id LIMIT 100
"""

SAMPLE_STOCK_UNITS_SQL = """
WITH u AS (
    SELECT DISTINCT ingredient_id, id AS unit_id,
           CAST(('0x' || substr(md5('42:' || CAST(ingredient_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS ug,
           CAST(('0x' || substr(md5('42:' || CAST(ingredient_id AS VARCHAR) || ':' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT)
               / 4294967296.0 AS ur
    FROM stock_ingredients
)
SELECT ingredient_id, unit_id FROM u
QUALIFY row_number() OVER (PARTITION BY ingredient_id ORDER BY ur, unit_id) <= CAST(floor(ug * 5 + 2) AS INTEGER)
"""
