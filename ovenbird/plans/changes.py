"""Hand on only what changed in a table: find the changes between two versions, and apply them to a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row for each key whose row differs: the key, change, and the other columns as they are in ``new``.

    ``change`` is insert, update or delete; deletes have no other values.  Two nulls are equal, and text is compared as it is.
    Both versions have the same columns, and no key twice.
    """
    columns = [c for c in new.columns if c != key]
    before, after = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((old, "before"), (new, "after")))
    change = F.when(F.col("before").isNull(), INSERT).when(F.col("after").isNull(), DELETE).when(~F.col("before").eqNullSafe(F.col("after")), UPDATE)
    return before.join(after, key, "full").withColumn("change", change).where("change IS NOT NULL").select(key, "change", "after.*")


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``old`` brought up to date with what ``table_changes`` found."""
    return old.join(changes.select(key), key, "left_anti").select(*old.columns).unionByName(changes.where(F.col("change") != DELETE).select(*old.columns))
