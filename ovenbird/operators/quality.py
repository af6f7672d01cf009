"""Integrity checks that return violations as rows instead of rejecting writes.

A pipeline can count them, fail on chosen rules (``enforce``) or quarantine the offending rows
(``clean_orders``).  Every check is one pass over each table it reads; the per-order checks
aggregate line tables per order before joining them to orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import is_valid_status
from ..functions.partitions import deal
from ..schemas import DELIVERED, FOREIGN_KEYS, KEYED_TABLES, REQUIRED_COLUMNS, SCHEMAS
from ..sources.tables import Tables
from .inventory import union_all


SHORT_TABLE = 100_000  # rows of a referenced table that is sent to all tasks whole


class QualityError(RuntimeError):
    """Raised by ``enforce`` when a chosen rule has violations."""


def _first_col(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def check_not_null(t: Tables, tables=None) -> DataFrame:
    """One row per table row and null required column: (table, rule, column, key).

    Each table is scanned once: the names of its null required columns are gathered into an
    array and exploded.
    """
    frames = []
    for table in tables or REQUIRED_COLUMNS:
        cols = REQUIRED_COLUMNS[table]
        key = _first_col(table)
        nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        frames.append(
            t[table]
            .select(F.col(key).cast("string").alias("key"), F.explode(nulls).alias("column"))
            .select(F.lit(table).alias("table"), F.lit("not_null").alias("rule"), "column", "key")
        )
    return union_all(frames)


def check_status_enum(t: Tables) -> DataFrame:
    """Orders whose status is neither label; null (pending) passes, comparison is exact."""
    return t.pizza_orders.where(~is_valid_status("delivery_status")).select(
        F.lit("pizza_orders").alias("table"),
        F.lit("enum").alias("rule"),
        F.lit("delivery_status").alias("column"),
        F.col("id").cast("string").alias("key"),
        F.col("delivery_status").alias("value"),
    )


def check_foreign_keys(t: Tables, keys=FOREIGN_KEYS) -> DataFrame:
    """Rows whose non-null reference matches no parent id: (table, rule, column, key, value)."""
    frames = []
    for table, column, parent in keys:
        parent_ids = t[parent].select(F.col("id").alias(column)).where(F.col(column).isNotNull())
        children = t[table].select(*{_first_col(table): None, column: None}).where(F.col(column).isNotNull())
        if t.rows(parent) > SHORT_TABLE:
            parent_ids, children = (deal(x, t.rows(table, parent), column) for x in (parent_ids, children))
        orphans = children.join(parent_ids.distinct(), column, "left_anti")
        frames.append(
            orphans.select(
                F.lit(table).alias("table"),
                F.lit("foreign_key").alias("rule"),
                F.lit(column).alias("column"),
                F.col(_first_col(table)).cast("string").alias("key"),
                F.col(column).cast("long").alias("value"),
            )
        )
    return union_all(frames)


def check_primary_keys(t: Tables, tables=KEYED_TABLES) -> DataFrame:
    """Null or repeated ids: (table, rule, key, rows), one row per table and offending key value."""
    frames = []
    for table in tables:
        counts = deal(t[table].select("id"), t.rows(table), "id").groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
        frames.append(
            counts.where(F.col("id").isNull() | (F.col("rows") > 1)).select(
                F.lit(table).alias("table"),
                F.when(F.col("id").isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("rule"),
                F.col("id").cast("string").alias("key"),
                F.col("rows").cast("long").alias("rows"),
            )
        )
    return union_all(frames)


def order_line_counts(t: Tables) -> DataFrame:
    """Per order id of pizza_orders: dough_lines, ingredient_lines, distinct_ingredients (zeros kept)."""
    rows = t.rows("pizza_orders", "order_doughs", "order_ingredients")
    doughs = deal(t.order_doughs.select("order_id"), rows, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("dough_lines"))
    ingr = (
        deal(t.order_ingredients, rows, "order_id").groupBy("order_id", "ingredient_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("order_id")
        .agg(F.sum("_n").alias("ingredient_lines"), F.count(F.lit(1)).alias("distinct_ingredients"))
    )
    return (
        deal(t.pizza_orders.select(F.col("id").alias("order_id")), rows, "order_id")
        .join(doughs, "order_id", "left")
        .join(ingr, "order_id", "left")
        .select(
            "order_id",
            *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("dough_lines", "ingredient_lines", "distinct_ingredients")],
        )
    )


def check_order_shape(t: Tables, lo: int = 2, hi: int = 6) -> DataFrame:
    """Orders without exactly one dough line and lo..hi distinct ingredients."""
    c = order_line_counts(t)
    return c.where((F.col("dough_lines") != 1) | ~F.col("distinct_ingredients").between(lo, hi))


def _used_units(t: Tables, stock: str, item: str, rows: int) -> DataFrame:
    """Distinct used units per (pizza_id, item): (pizza_id, item, used).  ``rows`` is as in ``deal``."""
    return (
        deal(t[stock].where(F.col("pizza_id").isNotNull()).select("pizza_id", item, "id"), rows, "pizza_id")
        .distinct()
        .groupBy("pizza_id", item)
        .agg(F.count(F.lit(1)).alias("used"))
    )


def delivered_with_pizza(t: Tables) -> DataFrame:
    return t.pizza_orders.where((F.col("delivery_status") == DELIVERED) & F.col("pizza_id").isNotNull()).select(
        F.col("id").alias("order_id"), "pizza_id"
    )


def ingredient_usage(t: Tables) -> DataFrame:
    """Per delivered order with a pizza and per ingredient: asked (order rows) and used (distinct units).

    A pizza linked to several orders counts for each of them.
    """
    orders, rows = delivered_with_pizza(t), t.rows("pizza_orders", "order_ingredients", "stock_ingredients")
    asked = (
        deal(t.order_ingredients, rows, "order_id").join(deal(orders.select("order_id"), rows, "order_id"), "order_id", "left_semi")
        .groupBy("order_id", "ingredient_id")
        .agg(F.count(F.lit(1)).alias("asked"))
    )
    used = deal(orders, rows, "pizza_id").join(_used_units(t, "stock_ingredients", "ingredient_id", rows), "pizza_id", "inner").select(
        "order_id", "ingredient_id", "used"
    )
    both = ["order_id", "ingredient_id"]
    return deal(asked, rows, *both).join(deal(used, rows, *both), both, "full").select(
        "order_id",
        "ingredient_id",
        F.coalesce("asked", F.lit(0)).cast("long").alias("asked"),
        F.coalesce("used", F.lit(0)).cast("long").alias("used"),
    )


def perfect_orders(t: Tables) -> DataFrame:
    """Delivered orders with a pizza that used, for every ingredient, at least as many units as asked."""
    usage = ingredient_usage(t)
    short = usage.where(F.col("used") < F.col("asked")).select("order_id").distinct()
    return delivered_with_pizza(t).join(short, "order_id", "left_anti").select("order_id").distinct()


def audit_fulfilment(t: Tables, max_missing: int = 2) -> DataFrame:
    """Past fulfilment against the shop's rules: (order_id, pizza_id, rule)."""
    o = t.pizza_orders.select(F.col("id").alias("order_id"), "pizza_id", "delivery_status")
    delivered = F.col("delivery_status") == DELIVERED
    status_pizza = o.where(
        (delivered & F.col("pizza_id").isNull())
        | (F.col("pizza_id").isNotNull() & ~F.coalesce(delivered, F.lit(False)))
    ).select("order_id", "pizza_id", F.lit("status_pizza").alias("rule"))

    rows = t.rows("pizza_orders", "order_doughs", "order_ingredients", "pizzas", "stock_doughs", "stock_ingredients")
    with_pizza = deal(o.where(F.col("pizza_id").isNotNull()), rows, "pizza_id")
    shared_ids = with_pizza.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    pizza_shared = with_pizza.join(shared_ids.select("pizza_id"), "pizza_id", "left_semi").select(
        "order_id", "pizza_id", F.lit("pizza_shared").alias("rule")
    )

    served = deal(delivered_with_pizza(t), rows, "order_id")
    order_dough = deal(t.order_doughs, rows, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("dough_id").alias("_dough")
    )
    pizza_dough = (
        deal(t.stock_doughs.where(F.col("pizza_id").isNotNull()).select("pizza_id", "id", "dough_id"), rows, "pizza_id")
        .distinct()
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("_units"), F.min("dough_id").alias("_used_dough"), F.max("dough_id").alias("_max_dough"))
    )
    dough = (
        deal(served.join(order_dough, "order_id", "left"), rows, "pizza_id")
        .join(pizza_dough, "pizza_id", "left")
        .where(
            ~(
                (F.coalesce("_rows", F.lit(0)) == 1)
                & (F.coalesce("_units", F.lit(0)) == 1)
                & (F.col("_used_dough") == F.col("_dough"))
            )
        )
        .select("order_id", "pizza_id", F.lit("dough").alias("rule"))
    )

    per_order = deal(ingredient_usage(t), rows, "order_id").groupBy("order_id").agg(
        F.max((F.col("used") > F.col("asked")).cast("int")).alias("_unordered"),
        F.sum(F.greatest(F.col("asked") - F.col("used"), F.lit(0))).alias("_skipped"),
    )
    ingr = served.join(per_order, "order_id", "inner")
    unordered = ingr.where(F.col("_unordered") == 1).select("order_id", "pizza_id", F.lit("unordered").alias("rule"))
    skipped = ingr.where(F.col("_skipped") > max_missing).select("order_id", "pizza_id", F.lit("skipped").alias("rule"))

    linked = with_pizza.select(F.col("pizza_id").alias("id")).distinct()
    no_order = deal(t.pizzas.select("id"), rows, "id").join(linked, "id", "left_anti").select(
        F.lit(None).cast("long").alias("order_id"), F.col("id").alias("pizza_id"), F.lit("no_order").alias("rule")
    )
    return union_all([status_pizza, pizza_shared, dough, unordered, skipped, no_order])


def quality_report(t: Tables) -> DataFrame:
    """Violation counts per (table, rule, column) over all checks; only non-zero counts appear."""
    parts = [
        check_not_null(t).select("table", "rule", "column"),
        check_status_enum(t).select("table", "rule", "column"),
        check_foreign_keys(t).select("table", "rule", "column"),
        check_primary_keys(t).select("table", "rule", F.lit("id").alias("column")),
        check_order_shape(t).select(
            F.lit("pizza_orders").alias("table"), F.lit("order_shape").alias("rule"), F.lit(None).cast("string").alias("column")
        ),
        audit_fulfilment(t).select(
            F.lit("pizza_orders").alias("table"), "rule", F.lit(None).cast("string").alias("column")
        ),
    ]
    return union_all(parts).groupBy("table", "rule", "column").agg(F.count(F.lit(1)).cast("long").alias("violations"))


def enforce(report: DataFrame, rules) -> DataFrame:
    """Fail when any of ``rules`` has violations in a ``quality_report``; returns the report otherwise."""
    bad = report.where(F.col("rule").isin(list(rules)) & (F.col("violations") > 0)).limit(20).collect()
    if bad:
        detail = ", ".join(f"{r['table']}.{r['column']}:{r['rule']}={r['violations']}" for r in bad)
        raise QualityError(f"data-quality rules violated: {detail}")
    return report


def clean_orders(t: Tables) -> DataFrame:
    """Per order: ``clean`` and the sorted ``reasons`` it must be quarantined for."""
    o = t.pizza_orders
    patrons = t.patrons.select(F.col("id").alias("client_id")).where(F.col("client_id").isNotNull()).distinct()
    doughs = t.doughs.select(F.col("id").alias("dough_id"), F.lit(True).alias("_known_dough"))
    dough_lines = (
        t.order_doughs.join(doughs, "dough_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(F.coalesce("_known_dough", F.lit(False))).alias("_known"))
    )
    bad_ingr = (
        t.order_ingredients.join(t.ingredients.select(F.col("id").alias("ingredient_id")), "ingredient_id", "left_anti")
        .select("order_id")
        .distinct()
        .withColumn("_bad_ingr", F.lit(True))
    )
    x = (
        o.select(F.col("id").alias("order_id"), "client_id", "created_at", "delivery_status")
        .join(patrons.withColumn("_known_client", F.lit(True)), "client_id", "left")
        .join(dough_lines, "order_id", "left")
        .join(bad_ingr, "order_id", "left")
    )
    reasons = F.array(
        F.when(F.col("_known_client").isNull(), F.lit("client")),
        F.when(F.col("created_at").isNull(), F.lit("created_at")),
        F.when(~((F.coalesce("_rows", F.lit(0)) == 1) & F.coalesce("_known", F.lit(False))), F.lit("dough")),
        F.when(F.col("_bad_ingr").isNotNull(), F.lit("ingredient")),
        F.when(~is_valid_status("delivery_status"), F.lit("status")),
    )
    r = F.filter(reasons, lambda x: x.isNotNull())
    return x.select("order_id", (F.size(r) == 0).alias("clean"), F.sort_array(r).alias("reasons"))


def split_clean_orders(t: Tables, out_dir: str) -> DataFrame:
    """Write clean orders and quarantined orders (with their reasons) as two tables under ``out_dir``.

    Returns the verdicts as read back from both tables.
    """
    verdicts = clean_orders(t)
    orders = t.pizza_orders.join(verdicts.withColumnRenamed("order_id", "id"), "id", "inner").persist()
    orders.where("clean").drop("clean", "reasons").write.mode("overwrite").parquet(f"{out_dir}/clean_orders.parquet")
    orders.where("NOT clean").drop("clean").write.mode("overwrite").parquet(f"{out_dir}/quarantined_orders.parquet")
    orders.unpersist()
    spark = t.spark
    kept = spark.read.parquet(f"{out_dir}/clean_orders.parquet").select(
        F.col("id").alias("order_id"), F.lit(True).alias("clean"), F.array().cast("array<string>").alias("reasons")
    )
    held = spark.read.parquet(f"{out_dir}/quarantined_orders.parquet").select(
        F.col("id").alias("order_id"), F.lit(False).alias("clean"), "reasons"
    )
    return kept.unionByName(held)


# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the checks above, generated from the same rule tables.

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", 'not_null' AS rule, '{column}' AS \"column\", "
    f"CAST({_first_col(table)} AS VARCHAR) AS key FROM {table} WHERE {column} IS NULL"
    for table, cols in REQUIRED_COLUMNS.items()
    for column in cols
)

CHECK_STATUS_ENUM_SQL = """
SELECT 'pizza_orders' AS "table", 'enum' AS rule, 'delivery_status' AS "column", CAST(id AS VARCHAR) AS key,
       delivery_status AS value
FROM pizza_orders WHERE delivery_status NOT IN ('delivered', 'not delivered')
"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", 'foreign_key' AS rule, '{column}' AS \"column\", "
    f"CAST({_first_col(table)} AS VARCHAR) AS key, {column} AS value FROM {table} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
    for table, column, parent in FOREIGN_KEYS
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", CASE WHEN id IS NULL THEN 'null_key' ELSE 'repeated_key' END AS rule, "
    f"CAST(id AS VARCHAR) AS key, count(*) AS rows FROM {table} GROUP BY id HAVING id IS NULL OR count(*) > 1"
    for table in KEYED_TABLES
)

_LINE_COUNTS_CTE = """
d AS (SELECT order_id, count(*) AS n FROM order_doughs GROUP BY order_id),
i AS (SELECT order_id, count(*) AS n, count(DISTINCT ingredient_id) AS k FROM order_ingredients GROUP BY order_id),
shape AS (
    SELECT o.id AS order_id, CAST(coalesce(d.n, 0) AS INTEGER) AS dough_lines,
           CAST(coalesce(i.n, 0) AS INTEGER) AS ingredient_lines, CAST(coalesce(i.k, 0) AS INTEGER) AS distinct_ingredients
    FROM pizza_orders o LEFT JOIN d ON d.order_id = o.id LEFT JOIN i ON i.order_id = o.id
)"""

CHECK_ORDER_SHAPE_SQL = f"""
WITH {_LINE_COUNTS_CTE}
SELECT * FROM shape WHERE dough_lines <> 1 OR distinct_ingredients NOT BETWEEN 2 AND 6
"""

AUDIT_FULFILMENT_SQL = """
WITH o AS (SELECT id AS order_id, pizza_id, delivery_status FROM pizza_orders),
served AS (SELECT order_id, pizza_id FROM o WHERE delivery_status = 'delivered' AND pizza_id IS NOT NULL),
od AS (SELECT order_id, count(*) AS n, min(dough_id) AS dough_id FROM order_doughs GROUP BY order_id),
pd AS (
    SELECT pizza_id, count(*) AS n, min(dough_id) AS dough_id
    FROM (SELECT DISTINCT pizza_id, id, dough_id FROM stock_doughs WHERE pizza_id IS NOT NULL) x GROUP BY pizza_id
),
asked AS (SELECT order_id, ingredient_id, count(*) AS asked FROM order_ingredients GROUP BY 1, 2),
used AS (
    SELECT pizza_id, ingredient_id, count(DISTINCT id) AS used FROM stock_ingredients WHERE pizza_id IS NOT NULL GROUP BY 1, 2
),
pairs AS (
    SELECT s.order_id, a.ingredient_id, a.asked, 0 AS used FROM served s JOIN asked a ON a.order_id = s.order_id
    UNION ALL
    SELECT s.order_id, u.ingredient_id, 0, u.used FROM served s JOIN used u ON u.pizza_id = s.pizza_id
),
per AS (SELECT order_id, ingredient_id, sum(asked) AS asked, sum(used) AS used FROM pairs GROUP BY 1, 2),
agg AS (
    SELECT order_id, max(CASE WHEN used > asked THEN 1 ELSE 0 END) AS unordered,
           sum(greatest(asked - used, 0)) AS skipped
    FROM per GROUP BY order_id
),
shared AS (SELECT pizza_id FROM o WHERE pizza_id IS NOT NULL GROUP BY pizza_id HAVING count(*) > 1)
SELECT order_id, pizza_id, 'status_pizza' AS rule FROM o
WHERE (delivery_status = 'delivered' AND pizza_id IS NULL)
   OR (pizza_id IS NOT NULL AND (delivery_status IS NULL OR delivery_status <> 'delivered'))
UNION ALL
SELECT order_id, pizza_id, 'pizza_shared' FROM o WHERE pizza_id IN (SELECT pizza_id FROM shared)
UNION ALL
SELECT s.order_id, s.pizza_id, 'dough' FROM served s
LEFT JOIN od ON od.order_id = s.order_id LEFT JOIN pd ON pd.pizza_id = s.pizza_id
WHERE NOT (coalesce(od.n, 0) = 1 AND coalesce(pd.n, 0) = 1 AND coalesce(pd.dough_id = od.dough_id, false))
UNION ALL
SELECT s.order_id, s.pizza_id, 'unordered' FROM served s JOIN agg ON agg.order_id = s.order_id WHERE agg.unordered = 1
UNION ALL
SELECT s.order_id, s.pizza_id, 'skipped' FROM served s JOIN agg ON agg.order_id = s.order_id WHERE agg.skipped > 2
UNION ALL
SELECT NULL, id, 'no_order' FROM pizzas WHERE id NOT IN (SELECT pizza_id FROM o WHERE pizza_id IS NOT NULL)
"""

QUALITY_REPORT_SQL = f"""
WITH v AS (
    SELECT "table", rule, "column" FROM ({CHECK_NOT_NULL_SQL}) a
    UNION ALL SELECT "table", rule, "column" FROM ({CHECK_STATUS_ENUM_SQL}) b
    UNION ALL SELECT "table", rule, "column" FROM ({CHECK_FOREIGN_KEYS_SQL}) c
    UNION ALL SELECT "table", rule, 'id' FROM ({CHECK_PRIMARY_KEYS_SQL}) d
    UNION ALL SELECT 'pizza_orders', 'order_shape', NULL FROM ({CHECK_ORDER_SHAPE_SQL}) e
    UNION ALL SELECT 'pizza_orders', rule, NULL FROM ({AUDIT_FULFILMENT_SQL}) f
)
SELECT "table", rule, "column", count(*) AS violations FROM v GROUP BY 1, 2, 3
"""

CLEAN_ORDERS_SQL = """
WITH d AS (
    SELECT l.order_id, count(*) AS n, bool_and(g.id IS NOT NULL) AS known
    FROM order_doughs l LEFT JOIN doughs g ON g.id = l.dough_id GROUP BY l.order_id
),
bad AS (SELECT DISTINCT order_id FROM order_ingredients WHERE ingredient_id NOT IN (SELECT id FROM ingredients)),
r AS (
    SELECT o.id AS order_id, list_sort(list_filter([
        CASE WHEN o.client_id NOT IN (SELECT id FROM patrons WHERE id IS NOT NULL) THEN 'client' END,
        CASE WHEN o.created_at IS NULL THEN 'created_at' END,
        CASE WHEN NOT (coalesce(d.n, 0) = 1 AND coalesce(d.known, false)) THEN 'dough' END,
        CASE WHEN o.id IN (SELECT order_id FROM bad) THEN 'ingredient' END,
        CASE WHEN o.delivery_status NOT IN ('delivered', 'not delivered') THEN 'status' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM pizza_orders o LEFT JOIN d ON d.order_id = o.id
)
SELECT order_id, len(reasons) = 0 AS clean, reasons FROM r
"""
