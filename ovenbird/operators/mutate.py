"""Row updates on immutable tables: each operator returns the new version of a table.

Parquet has no UPDATE, so an update is a left join of the table with its changes followed by a
choice per column; the caller writes the result as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import dense_positions
from ..schemas import SCHEMAS

AS_DOCUMENTED = "as_documented"
AS_CODED = "as_coded"


class RepeatedChangeKey(ValueError):
    """A batch of changes names the same key more than once, so the update would be ambiguous."""


def reject_repeated_keys(changes: DataFrame, key: str) -> None:
    dup = changes.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").limit(1).collect()
    if dup:
        raise RepeatedChangeKey(f"changes repeat {key} {dup[0][key]}")


def update_by_key(df: DataFrame, changes: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Set ``cols`` of the rows whose ``key`` appears in ``changes`` (to null as well); others unchanged."""
    reject_repeated_keys(changes, key)
    ch = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_matched", F.lit(True))
    joined = df.join(ch, key, "left")
    hit = F.col("_matched").isNotNull()
    return joined.select(
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def apply_status_changes(orders: DataFrame, changes: DataFrame, now, mode: str = AS_DOCUMENTED) -> DataFrame:
    """Apply delivery-status changes ``(id, delivery_status)`` and stamp ``dispatched_at``.

    as_documented: dispatch time is set when a pending order gets a label or a label changes,
    kept when nothing changes, cleared when a label is withdrawn.
    as_coded: every assigned row is stamped with ``now`` when its *old* status was non-null and
    cleared otherwise (the original trigger tested the old row).
    Unassigned rows keep both columns.  Changes must not repeat an order id.
    """
    reject_repeated_keys(changes, "id")
    now_ts = F.lit(now).cast("timestamp")
    ch = changes.select("id", F.col("delivery_status").alias("_new"), F.lit(True).alias("_assigned"))
    x = orders.join(ch, "id", "left")
    old, new, assigned = F.col("delivery_status"), F.col("_new"), F.col("_assigned").isNotNull()
    if mode == AS_DOCUMENTED:
        stamp = (
            F.when(old.isNull() & new.isNotNull(), now_ts)
            .when(old.isNull() & new.isNull(), F.col("dispatched_at"))
            .when(new.isNull(), F.lit(None).cast("timestamp"))
            .when(old != new, now_ts)
            .otherwise(F.col("dispatched_at"))
        )
    elif mode == AS_CODED:
        stamp = F.when(old.isNotNull(), now_ts).otherwise(F.lit(None).cast("timestamp"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return x.select(
        *[
            F.when(assigned, new).otherwise(old).alias(c)
            if c == "delivery_status"
            else F.when(assigned, stamp).otherwise(F.col(c)).alias(c)
            if c == "dispatched_at"
            else F.col(c)
            for c in orders.columns
        ]
    )


# Column defaults of the shop tables: creation times default to the time of the write, supply
# targets to 10 units per dough and 12 units per ingredient.
DEFAULT_NOW_COLUMNS = {"pizzas": ("created_at",), "pizza_orders": ("created_at",)}
DEFAULT_QUANTITIES = {"supply_doughs": 10, "supply_ingredients": 12}


def apply_defaults(df: DataFrame, table: str, now) -> DataFrame:
    """Add the table's omitted columns with their defaults; a column given as null stays null."""
    schema = SCHEMAS[table]
    out = df
    for field in schema.fields:
        if field.name in df.columns:
            continue
        if field.name in DEFAULT_NOW_COLUMNS.get(table, ()):
            value = F.lit(now).cast("timestamp")
        elif field.name == "quantity" and table in DEFAULT_QUANTITIES:
            value = F.lit(DEFAULT_QUANTITIES[table]).cast("int")
        else:
            value = F.lit(None).cast(field.dataType)
        out = out.withColumn(field.name, value)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def assign_ids(new: DataFrame, existing: DataFrame, order_by: str, tie: str | None = None, id_col: str = "id") -> DataFrame:
    """Give new rows increasing ids above the largest existing id, in ``order_by`` order (then ``tie``).

    Positions come from the range-split ranking, so the numbering is spread over many tasks.
    """
    top = existing.agg(F.max(id_col)).first()[0] or 0
    keyed = new.withColumn("_id_key", F.col(order_by).cast("double") if order_by != "_id_key" else F.col(order_by))
    ranked = dense_positions(keyed, [], "_id_key", [tie] if tie else [], "_id_pos")
    return ranked.withColumn(id_col, (F.lit(top) + F.col("_id_pos")).cast("long")).drop("_id_key", "_id_pos")


def filter_project(df: DataFrame, where: dict | None = None, cols: dict | list | None = None) -> DataFrame:
    """Equality filter (``{column: value}``; None matches null) followed by a column choice or renaming."""
    out = df
    for c, v in (where or {}).items():
        out = out.where(F.col(c).isNull() if v is None else F.col(c) == F.lit(v))
    if isinstance(cols, dict):
        return out.select(*[F.col(src).alias(dst) for src, dst in cols.items()])
    if cols:
        return out.select(*cols)
    return out
