"""Keeping a stored order list current by merging changed orders into it.

Rebuilding the order list re-reads every order and every line.  When only a few orders change,
the merge recomputes the rows of the changed order ids (semi-joins keep all other orders and lines out
of the grouping), drops their old rows from the stored table and adds the new ones.  The merged
table is written as a new version; rerunning the merge with the same changes gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.mutate import AS_DOCUMENTED, apply_status_changes
from ..operators.reports import order_details, with_lines_of
from ..sources.tables import Tables
from .store import write_table


def store_order_details(t: Tables, folder: str, name: str = "order_details") -> DataFrame:
    write_table(order_details(t), folder, name)
    return t.spark.read.parquet(f"{folder}/{name}.parquet")


def merge_by_key(stored: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Rows of ``stored`` whose key is not in ``fresh``, plus all rows of ``fresh`` (an upsert)."""
    return stored.join(fresh.select(key), key, "left_anti").unionByName(fresh.select(*stored.columns))


def refresh_order_details(
    t: Tables, stored: DataFrame, changes: DataFrame, now, out_folder: str, mode: str = AS_DOCUMENTED
) -> DataFrame:
    """Apply status changes ``(id, delivery_status)`` and upsert the affected order-list rows.

    Returns the merged table as written under ``out_folder``.
    """
    orders = apply_status_changes(t.pizza_orders, changes, now, mode)
    changed_ids = changes.select(F.col("id").alias("order_id")).distinct()
    changed = orders.join(changed_ids.withColumnRenamed("order_id", "id"), "id", "left_semi")
    fresh = order_details(with_lines_of(t, changed_ids).with_tables(pizza_orders=changed))
    write_table(merge_by_key(stored, fresh, "order_id"), out_folder, "order_details")
    return t.spark.read.parquet(f"{out_folder}/order_details.parquet")
