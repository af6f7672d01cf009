"""Declared schemas of the shop tables.

Keys are 64-bit (unit-level stock outgrows 32 bits), quantities 32-bit, times UTC timestamps with
microseconds.  Parquet reads every column back as nullable, so "required" is a rule checked by
``operators.quality.check_not_null``, not a guarantee of the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "doughs": _struct(("id", L), ("name", S), ("description", S)),
    "ingredients": _struct(("id", L), ("name", S), ("description", S)),
    "supply_doughs": _struct(("dough_id", L), ("quantity", I)),
    "supply_ingredients": _struct(("ingredient_id", L), ("quantity", I)),
    "patrons": _struct(("id", L), ("name", S), ("surname", S), ("email", S), ("phone", S), ("avatar_url", S)),
    "pizza_orders": _struct(
        ("id", L), ("client_id", L), ("pizza_id", L), ("created_at", TS), ("dispatched_at", TS), ("delivery_status", S)
    ),
    "order_doughs": _struct(("order_id", L), ("dough_id", L)),
    "order_ingredients": _struct(("order_id", L), ("ingredient_id", L)),
    "pizzas": _struct(("id", L), ("created_at", TS)),
    "stock_doughs": _struct(("id", L), ("dough_id", L), ("pizza_id", L)),
    "stock_ingredients": _struct(("id", L), ("ingredient_id", L), ("pizza_id", L)),
    "order_requests": _struct(
        ("request_id", L), ("client_id", L), ("dough_id", L), ("ingredient_ids", T.ArrayType(L, True)),
        ("created_at", TS), ("received_at", TS),
    ),
}

SHOP_TABLES = tuple(SCHEMAS)

# Columns the shop schema declares NOT NULL (besides each table's first column).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "doughs": ("id", "name", "description"),
    "ingredients": ("id", "name", "description"),
    "supply_doughs": ("dough_id", "quantity"),
    "supply_ingredients": ("ingredient_id", "quantity"),
    "patrons": ("id", "name", "surname", "email", "phone", "avatar_url"),
    "pizza_orders": ("id", "client_id"),
    "order_doughs": ("order_id", "dough_id"),
    "order_ingredients": ("order_id", "ingredient_id"),
    "pizzas": ("id",),
    "stock_doughs": ("id", "dough_id"),
    "stock_ingredients": ("id", "ingredient_id"),
}

# The shop's foreign keys: (table, column, referenced table).  Every reference is to the parent's id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("pizza_orders", "client_id", "patrons"),
    ("pizza_orders", "pizza_id", "pizzas"),
    ("stock_doughs", "pizza_id", "pizzas"),
    ("stock_ingredients", "pizza_id", "pizzas"),
    ("order_doughs", "order_id", "pizza_orders"),
    ("order_ingredients", "order_id", "pizza_orders"),
    ("order_doughs", "dough_id", "doughs"),
    ("stock_doughs", "dough_id", "doughs"),
    ("supply_doughs", "dough_id", "doughs"),
    ("order_ingredients", "ingredient_id", "ingredients"),
    ("stock_ingredients", "ingredient_id", "ingredients"),
    ("supply_ingredients", "ingredient_id", "ingredients"),
)

# Tables keyed by a generated id.
KEYED_TABLES = ("patrons", "pizzas", "doughs", "ingredients", "stock_doughs", "stock_ingredients", "pizza_orders")

# The two delivery labels; null means pending.
DELIVERED = "delivered"
NOT_DELIVERED = "not delivered"
STATUS_LABELS = (DELIVERED, NOT_DELIVERED)

# Dough and ingredient tables share one shape: (kind, catalog, stock, order lines, supply, item column).
KINDS = {
    "dough": ("doughs", "stock_doughs", "order_doughs", "supply_doughs", "dough_id"),
    "ingredient": ("ingredients", "stock_ingredients", "order_ingredients", "supply_ingredients", "ingredient_id"),
}
