"""Stock levels, supply targets and replenishment.

Doughs and ingredients have the same shape, so every operator is written once and run per kind.
Counts are aggregated *before* any join (the supply query joins units to targets and then counts;
here units are counted per item first, which turns the join into one between two tiny tables).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import prefix_sum
from ..schemas import KINDS
from ..sources.tables import Tables

DOCUMENTED = "as_documented"
AS_CODED = "as_coded"

# Rows generated per task when a count is expanded into unit rows.
EXPAND_CHUNK = 200_000


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def catalog_ids(t: Tables, kind: str) -> DataFrame:
    catalog = KINDS[kind][0]
    return t[catalog].select(F.col("id").alias("item_id")).where(F.col("item_id").isNotNull())


def free_units(t: Tables, kind: str, catalog_only: bool = True) -> DataFrame:
    """Distinct free units (pizza_id null) of one kind: (kind, item_id, unit_id)."""
    _, stock, _, _, item = KINDS[kind]
    units = (
        t[stock]
        .where(F.col("pizza_id").isNull())
        .select(F.col(item).alias("item_id"), F.col("id").alias("unit_id"))
        .where(F.col("unit_id").isNotNull())
    )
    if catalog_only:
        units = units.join(catalog_ids(t, kind), "item_id", "left_semi")
    return units.distinct().withColumn("kind", F.lit(kind))


def unit_counts(t: Tables, kind: str) -> DataFrame:
    """Per item of one kind: on_hand (distinct free unit ids) and used (distinct used unit ids)."""
    _, stock, _, _, item = KINDS[kind]
    return (
        t[stock]
        .select(F.col(item).alias("item_id"), F.col("id"), F.col("pizza_id").isNull().alias("_free"))
        .groupBy("item_id", "_free")
        .agg(F.countDistinct("id").alias("_n"))
        .groupBy("item_id")
        .agg(
            F.sum(F.when(F.col("_free"), F.col("_n")).otherwise(0)).cast("long").alias("on_hand"),
            F.sum(F.when(~F.col("_free"), F.col("_n")).otherwise(0)).cast("long").alias("used"),
        )
    )


def stock_on_hand(t: Tables) -> DataFrame:
    """Free and used units for every catalog item, zeros included; units of unknown items are not reported."""
    frames = []
    for kind, (catalog, *_rest) in KINDS.items():
        cat = t[catalog].select(F.col("id").alias("item_id"), "name")
        frames.append(
            cat.join(unit_counts(t, kind), "item_id", "left").select(
                F.lit(kind).alias("kind"),
                "item_id",
                "name",
                F.coalesce("on_hand", F.lit(0)).cast("long").alias("on_hand"),
                F.coalesce("used", F.lit(0)).cast("long").alias("used"),
            )
        )
    return union_all(frames)


def menu_availability(t: Tables) -> DataFrame:
    """Each catalog item flagged available when at least one of its units is free."""
    frames = []
    for kind, (catalog, stock, _, _, item) in KINDS.items():
        free_items = t[stock].where(F.col("pizza_id").isNull()).select(F.col(item).alias("item_id")).distinct()
        frames.append(
            t[catalog]
            .select(F.col("id").alias("item_id"), "name")
            .join(free_items.withColumn("available", F.lit(True)), "item_id", "left")
            .select(F.lit(kind).alias("kind"), "item_id", "name", F.coalesce("available", F.lit(False)).alias("available"))
        )
    return union_all(frames)


# ---------------------------------------------------------------------------- targets

def supply_targets(t: Tables) -> DataFrame:
    """All target rows of both kinds: (kind, item_id, target)."""
    frames = []
    for kind, (_, _, _, supply, item) in KINDS.items():
        frames.append(t[supply].select(F.lit(kind).alias("kind"), F.col(item).alias("item_id"), F.col("quantity").alias("target")))
    return union_all(frames)


def _catalog_flags(t: Tables) -> DataFrame:
    return union_all([catalog_ids(t, k).withColumn("kind", F.lit(k)) for k in KINDS]).withColumn("_known", F.lit(True))


def _free_counts(t: Tables, catalog_only: bool = True) -> DataFrame:
    return union_all(
        [free_units(t, k, catalog_only).groupBy("kind", "item_id").agg(F.count(F.lit(1)).cast("long").alias("on_hand")) for k in KINDS]
    )


def target_problems(t: Tables) -> DataFrame:
    """Targets the documented rules cannot use: (kind, item_id, problem) with 'conflict' or 'unknown_item'."""
    distinct = supply_targets(t).distinct()
    per_item = distinct.groupBy("kind", "item_id").agg(F.count(F.lit(1)).alias("_targets"))
    flagged = per_item.join(_catalog_flags(t), ["kind", "item_id"], "left")
    return flagged.select(
        "kind",
        "item_id",
        F.when(F.col("_known").isNull(), F.lit("unknown_item")).when(F.col("_targets") > 1, F.lit("conflict")).alias("problem"),
    ).where(F.col("problem").isNotNull())


def usable_targets(t: Tables) -> DataFrame:
    """The target of every catalog item that has exactly one, repeated rows aside: (kind, item_id, target)."""
    return (
        supply_targets(t).distinct()
        .withColumn("_targets", F.count(F.lit(1)).over(Window.partitionBy("kind", "item_id")))
        .where(F.col("_targets") == 1)
        .join(_catalog_flags(t), ["kind", "item_id"], "left_semi")
        .drop("_targets")
    )


def supply_deficit(t: Tables) -> DataFrame:
    """Units to reorder per item under the documented rules: deficit = greatest(target - on_hand, 0).

    Items without a usable target get no row.
    """
    return usable_targets(t).join(_free_counts(t), ["kind", "item_id"], "left").select(
        "kind",
        "item_id",
        "target",
        F.coalesce("on_hand", F.lit(0)).cast("long").alias("on_hand"),
        F.greatest(F.col("target") - F.coalesce("on_hand", F.lit(0)), F.lit(0)).cast("long").alias("deficit"),
    )


def supply_deficit_as_coded(t: Tables, include_unknown: bool = True) -> DataFrame:
    """Reorder quantities with the original arithmetic: targets grouped by (kind, item, quantity),
    ``matched`` = rows in the group x free units, deficit = greatest(target - matched, 0).

    Items missing from the catalog count like others; ``include_unknown=False`` leaves them out."""
    groups = supply_targets(t).groupBy("kind", "item_id", "target").agg(F.count(F.lit(1)).alias("_rows"))
    if not include_unknown:
        groups = groups.join(_catalog_flags(t), ["kind", "item_id"], "left_semi")
    free = F.coalesce("on_hand", F.lit(0))
    return groups.join(_free_counts(t, catalog_only=not include_unknown), ["kind", "item_id"], "left").select(
        "kind",
        "item_id",
        "target",
        (F.col("_rows") * free).cast("long").alias("matched"),
        F.greatest(F.col("target") - F.col("_rows") * free, F.lit(0)).cast("long").alias("deficit"),
    )


def supply_log(t: Tables) -> DataFrame:
    """One audit message per target group, as the supply routine announces each delivery.

    The message states the deficit; the routine adds one unit more than that.
    """
    d = supply_deficit_as_coded(t, include_unknown=False)
    noun = F.when(F.col("kind") == "dough", F.lit("doughs")).otherwise(F.lit("ingredients"))
    return d.select(
        "kind",
        "item_id",
        "target",
        "deficit",
        (F.col("deficit") + 1).cast("long").alias("units_added"),
        F.format_string("%d %s with id %d supplied!", F.col("deficit"), noun, F.col("item_id")).alias("message"),
    )


# ---------------------------------------------------------------------------- generating units

def expand_units(df: DataFrame, count_col: str, out: str = "unit_no", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per unit: each input row repeated ``count_col`` times with ``out`` = 1..n.

    Rows with n <= 0 give nothing (``sequence(1, 0)`` would be ``[1, 0]``).  Large counts are cut
    into chunks first and the chunks are spread over tasks, so no single task generates millions
    of rows.
    """
    n = F.col(count_col)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in df.columns if c != count_col]
    chunks = (
        df.where(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))))
        .repartition(tasks, F.col("_chunk"), *keys)
    )
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(n.cast("long"), (F.col("_chunk") + 1) * chunk)
    return chunks.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_chunk")


def new_unit_rows(t: Tables, additions: DataFrame, count_col: str = "units_added") -> dict[str, DataFrame]:
    """New free stock rows for ``additions`` (kind, item_id, [target], units_added), per stock table.

    New ids continue above the table's largest id, in order of (item_id, target, unit number).
    """
    out = {}
    for kind, (_, stock, _, _, item) in KINDS.items():
        adds = additions.where((F.col("kind") == kind) & (F.col(count_col) > 0))
        order_cols = ["item_id"] + (["target"] if "target" in adds.columns else [])
        # Units added before this row: item_id never decreases along the order, so it serves as the
        # range key and the running total runs per item, with only per-item totals in one window.
        adds = prefix_sum(adds, [], order_cols, count_col, "_start", "item_id")
        top = t[stock].agg(F.max("id")).first()[0] or 0
        units = expand_units(adds.select("item_id", "_start", count_col), count_col)
        out[stock] = units.select(
            (F.lit(top) + F.col("_start") + F.col("unit_no")).cast("long").alias("id"),
            F.col("item_id").cast("long").alias(item),
            F.lit(None).cast("long").alias("pizza_id"),
        )
    return out


def replenish_plan(t: Tables, mode: str = DOCUMENTED) -> DataFrame:
    """Rows added per target: (kind, item_id, target, on_hand|matched, units_added)."""
    if mode == DOCUMENTED:
        d = supply_deficit(t)
        return d.select("kind", "item_id", "target", "on_hand", F.col("deficit").alias("units_added"))
    if mode == AS_CODED:
        d = supply_deficit_as_coded(t, include_unknown=False)
        return d.select("kind", "item_id", "target", "matched", (F.col("deficit") + 1).cast("long").alias("units_added"))
    raise ValueError(f"unknown mode {mode!r}")


def replenish(t: Tables, mode: str = DOCUMENTED) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Top free stock up to the targets: the plan per target and the new unit rows per stock table."""
    plan = replenish_plan(t, mode)
    return plan, new_unit_rows(t, plan)


# ---------------------------------------------------------------------------- demand

def item_demand(t: Tables) -> DataFrame:
    """Per catalog item: units ordered, ordered by pending orders, used and free."""
    pending = t.pizza_orders.where(F.col("id").isNotNull() & F.col("delivery_status").isNull()).select(
        F.col("id").alias("order_id"), F.lit(True).alias("_pending")
    ).distinct()
    frames = []
    for kind, (catalog, _, lines, _, item) in KINDS.items():
        ordered = (
            t[lines]
            .select("order_id", F.col(item).alias("item_id"))
            .join(pending, "order_id", "left")
            .groupBy("item_id")
            .agg(
                F.count(F.lit(1)).cast("long").alias("ordered"),
                F.count_if(F.col("_pending").isNotNull()).cast("long").alias("pending_ordered"),
            )
        )
        frames.append(
            t[catalog]
            .select(F.col("id").alias("item_id"))
            .join(ordered, "item_id", "left")
            .join(unit_counts(t, kind), "item_id", "left")
            .select(
                F.lit(kind).alias("kind"),
                "item_id",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("ordered", "pending_ordered", "used")],
                F.coalesce("on_hand", F.lit(0)).cast("long").alias("free"),
            )
        )
    return union_all(frames)


# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the reports above, over views named like the shop tables.  Tests run
# them in a second engine and compare the rows with the DataFrame results.

_CATALOG_CTE = """
catalog AS (
    SELECT 'dough' AS kind, id AS item_id, name FROM doughs
    UNION ALL
    SELECT 'ingredient' AS kind, id AS item_id, name FROM ingredients
),
units AS (
    SELECT DISTINCT 'dough' AS kind, dough_id AS item_id, id, pizza_id IS NULL AS free FROM stock_doughs
    UNION ALL
    SELECT DISTINCT 'ingredient' AS kind, ingredient_id AS item_id, id, pizza_id IS NULL AS free FROM stock_ingredients
),
counts AS (
    SELECT kind, item_id,
           count(DISTINCT id) FILTER (WHERE free) AS on_hand,
           count(DISTINCT id) FILTER (WHERE NOT free) AS used
    FROM units GROUP BY kind, item_id
),
targets AS (
    SELECT 'dough' AS kind, dough_id AS item_id, quantity AS target FROM supply_doughs
    UNION ALL
    SELECT 'ingredient' AS kind, ingredient_id AS item_id, quantity AS target FROM supply_ingredients
)"""

STOCK_ON_HAND_SQL = f"""
WITH {_CATALOG_CTE}
SELECT c.kind, c.item_id, c.name, coalesce(n.on_hand, 0) AS on_hand, coalesce(n.used, 0) AS used
FROM catalog c LEFT JOIN counts n ON n.kind = c.kind AND n.item_id = c.item_id
"""

MENU_AVAILABILITY_SQL = f"""
WITH {_CATALOG_CTE}
SELECT c.kind, c.item_id, c.name, coalesce(n.on_hand, 0) > 0 AS available
FROM catalog c LEFT JOIN counts n ON n.kind = c.kind AND n.item_id = c.item_id
"""

SUPPLY_DEFICIT_SQL = f"""
WITH {_CATALOG_CTE},
usable AS (
    SELECT kind, item_id, min(target) AS target
    FROM (SELECT DISTINCT kind, item_id, target FROM targets) d
    GROUP BY kind, item_id HAVING count(*) = 1
)
SELECT u.kind, u.item_id, u.target, coalesce(n.on_hand, 0) AS on_hand,
       greatest(u.target - coalesce(n.on_hand, 0), 0) AS deficit
FROM usable u
JOIN catalog c ON c.kind = u.kind AND c.item_id = u.item_id
LEFT JOIN counts n ON n.kind = u.kind AND n.item_id = u.item_id
"""

SUPPLY_DEFICIT_AS_CODED_SQL = f"""
WITH {_CATALOG_CTE},
groups AS (SELECT kind, item_id, target, count(*) AS n FROM targets GROUP BY kind, item_id, target),
matched AS (
    SELECT g.kind, g.item_id, g.target, g.n * coalesce(k.on_hand, 0) AS matched
    FROM groups g
    LEFT JOIN counts k ON k.kind = g.kind AND k.item_id = g.item_id
)
SELECT kind, item_id, target, matched, greatest(target - matched, 0) AS deficit FROM matched
"""

SUPPLY_LOG_SQL = f"""
WITH {_CATALOG_CTE},
groups AS (SELECT kind, item_id, target, count(*) AS n FROM targets GROUP BY kind, item_id, target),
deficits AS (
    SELECT g.kind, g.item_id, g.target, greatest(g.target - g.n * coalesce(k.on_hand, 0), 0) AS deficit
    FROM groups g
    JOIN catalog c ON c.kind = g.kind AND c.item_id = g.item_id
    LEFT JOIN counts k ON k.kind = g.kind AND k.item_id = g.item_id
)
SELECT kind, item_id, target, deficit, deficit + 1 AS units_added,
       printf('%d %s with id %d supplied!', deficit, CASE kind WHEN 'dough' THEN 'doughs' ELSE 'ingredients' END, item_id) AS message
FROM deficits
"""

REPLENISH_STOCK_SQL = f"""
SELECT kind, item_id, target, on_hand, deficit AS units_added FROM ({SUPPLY_DEFICIT_SQL}) d
"""

REPLENISH_STOCK_AS_CODED_SQL = f"""
WITH {_CATALOG_CTE}
SELECT d.kind, d.item_id, d.target, d.matched, d.deficit + 1 AS units_added
FROM ({SUPPLY_DEFICIT_AS_CODED_SQL}) d JOIN catalog c ON c.kind = d.kind AND c.item_id = d.item_id
"""

ITEM_DEMAND_SQL = f"""
WITH {_CATALOG_CTE},
lines AS (
    SELECT 'dough' AS kind, dough_id AS item_id, order_id FROM order_doughs
    UNION ALL
    SELECT 'ingredient' AS kind, ingredient_id AS item_id, order_id FROM order_ingredients
),
pending AS (SELECT DISTINCT id FROM pizza_orders WHERE delivery_status IS NULL),
demand AS (
    SELECT kind, item_id, count(*) AS ordered,
           count(*) FILTER (WHERE order_id IN (SELECT id FROM pending)) AS pending_ordered
    FROM lines GROUP BY kind, item_id
)
SELECT c.kind, c.item_id, coalesce(d.ordered, 0) AS ordered, coalesce(d.pending_ordered, 0) AS pending_ordered,
       coalesce(n.used, 0) AS used, coalesce(n.on_hand, 0) AS free
FROM catalog c
LEFT JOIN demand d ON d.kind = c.kind AND d.item_id = c.item_id
LEFT JOIN counts n ON n.kind = c.kind AND n.item_id = c.item_id
"""


def free_stock(stock: DataFrame) -> DataFrame:
    """Units not yet used by any pizza."""
    return stock.where(F.col("pizza_id").isNull())


def join_targets_to_stock(targets: DataFrame, stock: DataFrame, item: str) -> DataFrame:
    """Targets with their free units counted per item (zero when none), counting before joining.

    The free-stock test is applied to the stock before the outer join: applied after it, items
    whose units are all used - the ones most in need of supply - would disappear.
    """
    counts = free_stock(stock).groupBy(item).agg(F.countDistinct("id").alias("on_hand"))
    return targets.join(counts, item, "left").withColumn("on_hand", F.coalesce("on_hand", F.lit(0)).cast("long"))
