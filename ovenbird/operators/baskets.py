"""What gets ordered together: topping pairs, frequent topping sets and whole recipes.

An order's topping set holds catalog ingredients only, so the pairs or subsets generated per order
are bounded by the catalog, never by the data size.  Counting uses partial aggregation, so a hot
pair is combined inside each task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.partitions import deal
from ..session import checkpoint_root
from ..sources.tables import Tables
from .inventory import union_all


def topping_sets(t: Tables) -> DataFrame:
    """Per order id of the line table: the distinct catalog ingredient ids (non-empty sets only)."""
    catalog = t.ingredients.select(F.col("id").alias("ingredient_id"))
    return (
        t.order_ingredients.join(catalog, "ingredient_id", "left_semi")
        .select("order_id", "ingredient_id")
        .distinct()
    )


def ingredient_pairs(t: Tables) -> DataFrame:
    """Orders holding each pair of toppings (a < b)."""
    sets = topping_sets(t).groupBy("order_id").agg(F.sort_array(F.collect_list("ingredient_id")).alias("s"))
    pairs = F.flatten(
        F.transform(
            "s",
            lambda x, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda y: F.struct(x.alias("a"), y.alias("b"))),
        )
    )
    exploded = sets.where(F.size("s") >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("ingredient_a"), F.col("p.b").alias("ingredient_b")).agg(
        F.count(F.lit(1)).cast("long").alias("orders")
    )


def frequent_ingredient_sets(t: Tables, min_support: float = 0.01, max_size: int | None = None) -> DataFrame:
    """All topping combinations contained in at least ceiling(min_support x N) order sets (Apriori).

    Equal sets are counted once, with their number of orders, and infrequent toppings are left out of them.  Level k then
    extends each frequent (k-1)-set by the later toppings of the set that it is in, without a join with the orders.
    """
    checkpoint_root(t.spark)
    per_order = topping_sets(t).groupBy("order_id").agg(F.sort_array(F.collect_list("ingredient_id")).alias("of"))
    sets = per_order.groupBy("of").agg(F.count(F.lit(1)).alias("n")).persist()
    need = max(1, math.ceil(min_support * (sets.agg(F.sum("n")).first()[0] or 0) - 1e-9))
    frequent = sets.select(F.explode("of").alias("i"), "n").groupBy("i").agg(F.sum("n").alias("orders")).where(F.col("orders") >= need)
    items = sorted(r.i for r in frequent.select("i").collect())  # at most the size of an order / min_support
    sets_of_frequent = sets.select(F.filter("of", lambda x: x.isin(items)).alias("of"), "n").groupBy("of").agg(F.sum("n").alias("n")).persist()
    levels = [frequent.select(F.array("i").alias("items"), F.lit(1).alias("size"), "orders")]
    current = sets_of_frequent.select("of", "n", F.explode(F.transform("of", lambda x: F.array(x))).alias("items"))
    counted, size = [], 1
    while max_size is None or size < max_size:
        size += 1
        later = F.filter("of", lambda x: x > F.element_at("items", -1))
        longer = current.select("of", "n", "items", F.explode(later).alias("i")).select("of", "n", F.concat("items", F.array("i")).alias("items"))
        counts = longer.groupBy("items").agg(F.sum("n").alias("orders")).where(F.col("orders") >= need).persist()
        counted.append(counts)
        if counts.isEmpty():
            break
        levels.append(counts.select("items", F.lit(size).alias("size"), "orders"))
        current = longer.join(counts.select("items"), "items", "left_semi")
    found = union_all(levels).select("items", F.col("size").cast("int").alias("size"), F.col("orders").cast("long").alias("orders")).checkpoint()
    for cached in (sets, sets_of_frequent, *counted):
        cached.unpersist()
    return found


def shrink_menu(t: Tables, max_missing: int = 2) -> DataFrame:
    """In which order toppings could leave the menu so that the most past orders could still be delivered.

    One topping leaves at a time: the one that loses the fewest deliverable orders, then the fewest perfect ones, then the one with the
    smallest id.  Returns step, ingredient_id, and the orders still deliverable and perfect after it.  An order is deliverable
    while at most ``max_missing`` of its units have left or were never on the menu.

    Orders with equal toppings are counted once; every step is then one small count per topping on the menu.
    """
    checkpoint_root(t.spark)
    menu = sorted(r.id for r in t.ingredients.select("id").distinct().collect())  # as long as the menu
    orders, rows = t.pizza_orders.select(F.col("id").alias("order_id")), t.rows("pizza_orders", "order_ingredients")
    units = deal(t.order_ingredients, rows, "order_id").join(deal(orders, rows, "order_id"), "order_id", "left_semi").groupBy("order_id", "ingredient_id").agg(F.count(F.lit(1)).alias("units"))
    asked = F.sort_array(F.collect_list(F.struct("ingredient_id", "units"))).alias("asked")
    kinds = units.groupBy("order_id").agg(asked).groupBy("asked").agg(F.count(F.lit(1)).alias("n")).persist()
    with_units = kinds.agg(F.sum("n")).first()[0] or 0
    without = orders.count() - with_units

    left, steps = list(menu), []
    while left:
        gone = F.aggregate(F.filter("asked", lambda x: ~x["ingredient_id"].isin(left)), F.lit(0).cast("long"), lambda a, x: a + x["units"])
        now = kinds.select("asked", "n", gone.alias("gone")).where(F.col("gone") <= max_missing)
        # one row for the whole (null) and one for each topping, with the orders that it would lose
        counts = now.select("n", "gone", F.explode(F.array_append("asked", F.lit(None))).alias("x")).groupBy("x.ingredient_id").agg(
            F.sum("n").alias("orders"), F.sum(F.when(F.col("gone") + F.col("x.units") > max_missing, F.col("n")).otherwise(0)).alias("lost"),
            F.sum(F.when(F.col("gone") == 0, F.col("n")).otherwise(0)).alias("perfect")).collect()
        found = {r.ingredient_id: r for r in counts}
        lost = lambda i: (found[i].lost, found[i].perfect) if i in found else (0, 0)
        worst = min(left, key=lambda i: (*lost(i), i))
        deliverable, perfect = (found[None].orders, found[None].perfect) if None in found else (0, 0)
        steps.append((len(steps) + 1, worst, without + deliverable - lost(worst)[0], without + perfect - lost(worst)[1]))
        left.remove(worst)
    kinds.unpersist()
    return t.spark.createDataFrame(steps, "step int, ingredient_id bigint, deliverable bigint, perfect bigint")


def recipes(t: Tables) -> DataFrame:
    """Per order of pizza_orders with exactly one dough line: (order_id, client_id, dough_id, ingredient_ids)."""
    dough = (
        t.order_doughs.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("dough_id").alias("dough_id"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    ingr = t.order_ingredients.groupBy("order_id").agg(F.sort_array(F.collect_list("ingredient_id")).alias("ingredient_ids"))
    return (
        t.pizza_orders.select(F.col("id").alias("order_id"), "client_id")
        .join(dough, "order_id", "inner")
        .join(ingr, "order_id", "left")
        .select("order_id", "client_id", "dough_id", F.coalesce("ingredient_ids", F.array().cast("array<bigint>")).alias("ingredient_ids"))
    )


def top_recipes(t: Tables, k: int = 20) -> DataFrame:
    """The k most ordered exact pizzas (dough plus full topping list with repeats)."""
    counts = recipes(t).groupBy("dough_id", "ingredient_ids").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    order = [F.col("orders").desc(), F.col("dough_id").asc(), F.col("ingredient_ids").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "dough_id", "ingredient_ids", "orders")


def client_favourites(t: Tables) -> DataFrame:
    """Each repeat client's most ordered exact pizza (ties: smallest dough, then smallest list)."""
    per_recipe = recipes(t).groupBy("client_id", "dough_id", "ingredient_ids").agg(F.count(F.lit(1)).alias("times"))
    best = per_recipe.groupBy("client_id").agg(
        F.sum("times").alias("_orders"),
        F.min(F.struct((-F.col("times")).alias("neg"), "dough_id", "ingredient_ids")).alias("_best"),
    )
    return best.where(F.col("_orders") >= 2).select(
        "client_id",
        F.col("_best.dough_id").alias("dough_id"),
        F.col("_best.ingredient_ids").alias("ingredient_ids"),
        (-F.col("_best.neg")).cast("long").alias("times"),
    )


# ---------------------------------------------------------------------------- reference SQL

INGREDIENT_PAIRS_SQL = """
WITH s AS (
    SELECT DISTINCT l.order_id, l.ingredient_id FROM order_ingredients l JOIN ingredients g ON g.id = l.ingredient_id
)
SELECT a.ingredient_id AS ingredient_a, b.ingredient_id AS ingredient_b, count(*) AS orders
FROM s a JOIN s b ON a.order_id = b.order_id AND a.ingredient_id < b.ingredient_id
GROUP BY 1, 2
"""

_RECIPES_CTE = """
d AS (SELECT order_id, min(dough_id) AS dough_id FROM order_doughs GROUP BY order_id HAVING count(*) = 1),
i AS (SELECT order_id, list(ingredient_id ORDER BY ingredient_id) AS ids FROM order_ingredients GROUP BY order_id),
r AS (
    SELECT o.id AS order_id, o.client_id, d.dough_id, coalesce(i.ids, CAST([] AS BIGINT[])) AS ingredient_ids
    FROM pizza_orders o JOIN d ON d.order_id = o.id LEFT JOIN i ON i.order_id = o.id
)"""

TOP_RECIPES_SQL = f"""
WITH {_RECIPES_CTE},
c AS (SELECT dough_id, ingredient_ids, count(*) AS orders FROM r GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY orders DESC, dough_id, ingredient_ids) AS rank, dough_id, ingredient_ids, orders
FROM c QUALIFY rank <= 20
"""

CLIENT_FAVOURITES_SQL = f"""
WITH {_RECIPES_CTE},
c AS (SELECT client_id, dough_id, ingredient_ids, count(*) AS times FROM r GROUP BY 1, 2, 3),
t AS (SELECT client_id, sum(times) AS total FROM c GROUP BY client_id)
SELECT c.client_id, c.dough_id, c.ingredient_ids, c.times
FROM c JOIN t ON t.client_id = c.client_id
WHERE t.total >= 2
QUALIFY row_number() OVER (PARTITION BY c.client_id ORDER BY c.times DESC, c.dough_id, c.ingredient_ids) = 1
"""
