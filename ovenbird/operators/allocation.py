"""Stock allocation: pending orders compete first come, first served for free units.

Rules
-----
* Pending orders (null status) are served by ``(created_at, id)``, null created_at last.
* Each order line asks for one unit; repeated lines ask for more.
* An order without exactly one dough line is ``malformed``.  The dough is mandatory
  (``no_dough``); up to ``max_missing`` ingredient units may be skipped (``too_many_missing``
  beyond that).  ``good_enough`` orders skipped something, ``perfect`` ones nothing; both are
  delivered and take their dough unit and every asked-for ingredient unit still available.
* Only delivered orders take stock; units are taken lowest id first.  Items missing from the
  catalog have no stock.

How it runs on a cluster
------------------------
A denied order takes nothing, so its units stay available to later orders and a single running
total over all demand is wrong.  The decisions are computed as a fixed point instead:

1. accept every order that could be made from all free stock on its own (the others never can);
   iterate only over such orders' lines on items whose free stock is smaller than their demand;
2. per item, ``before`` = units asked by *accepted* orders served earlier (a distributed prefix
   sum, bucketed by serving position so a hot item is spread over many tasks);
3. a line is short by ``greatest(need - greatest(on_hand - before, 0), 0)``;
4. accept an order when its dough is not short and its ingredients are short by at most
   ``max_missing`` (a window per order);
5. checkpoint and repeat until no decision changes.

An order's decision depends only on earlier decisions, so round r settles at least the first r
orders and the loop ends at the exact order-by-order answer; in practice it takes a handful of
rounds.  The driver only sees whether anything changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import serve_key
from ..functions.ranking import choose_buckets, dense_positions, prefix_sum, uniform_bucket
from ..schemas import DELIVERED, KINDS, NOT_DELIVERED
from ..session import checkpoint_root
from ..sources.tables import Tables
from .inventory import catalog_ids, free_units, union_all

MALFORMED, NO_DOUGH, TOO_MANY, GOOD_ENOUGH, PERFECT = "malformed", "no_dough", "too_many_missing", "good_enough", "perfect"
ROWS_PER_BUCKET = 200_000
# Rounds are kept in memory (spilling to disk) and the lineage is cut by a reliable checkpoint
# every few rounds and at the end.
CHECKPOINT_EVERY = 4


class NoConvergence(RuntimeError):
    """The fixed point did not settle within the round limit (cannot happen below orders + 1 rounds)."""


@dataclass
class Allocation:
    """Result of one allocation over all pending orders.

    ``orders``: order_id, created_at, serve_rank, wellformed, dough_id, outcome, n_missing,
    delivery_status, accepted.
    ``lines``: one row per (pending order, kind, item) with need, on_hand, before, short, take.
    ``units``: distinct free catalog units (kind, item_id, unit_id).
    """

    orders: DataFrame
    lines: DataFrame
    units: DataFrame | None
    pending: int
    buckets: int
    rounds: int
    rows_per_bucket: int = ROWS_PER_BUCKET
    cached: tuple = ()

    def release(self) -> None:
        """Drop the cached intermediate tables once the results are written."""
        for df in self.cached:
            df.unpersist()


def _pending(t: Tables) -> DataFrame:
    return t.pizza_orders.where(F.col("delivery_status").isNull() & F.col("id").isNotNull()).select(
        F.col("id").alias("order_id"), "created_at"
    )


def free_unit_counts(units: DataFrame) -> DataFrame:
    return units.groupBy("kind", "item_id").agg(F.count(F.lit(1)).cast("long").alias("on_hand"))


def _feasible_alone(lines: DataFrame, max_missing: int, by: tuple[str, ...]) -> DataFrame:
    """Starting guess: accept an order when it could be made from all free stock on its own.

    Competition only removes stock, so an order refused here is refused in the end as well; the
    guess starts the iteration from a tighter upper bound than "accept everything".
    """
    short = F.greatest(F.col("need") - F.col("on_hand"), F.lit(0))
    w = Window.partitionBy(*by, "order_id")
    dough_short = F.max(F.when(F.col("kind") == "dough", short)).over(w)
    n_missing = F.coalesce(F.sum(F.when(F.col("kind") == "ingredient", short)).over(w), F.lit(0))
    accept = F.col("wellformed") & F.coalesce(dough_short == 0, F.lit(False)) & (n_missing <= max_missing)
    return lines.withColumn("accepted", accept)


def _shortages(lines: DataFrame, buckets: int, by: tuple[str, ...]) -> DataFrame:
    """Per line: units asked earlier by accepted orders (``before``) and how short it is; per order:
    whether its dough is short and how many ingredient units are missing."""
    acc_need = F.when(F.col("accepted"), F.col("need")).otherwise(F.lit(0))
    x = prefix_sum(lines, [*by, "kind", "item_id"], ["serve_rank"], acc_need, "before", "_bucket", buckets=buckets)
    remaining = F.greatest(F.col("on_hand") - F.col("before"), F.lit(0))
    x = x.withColumn("short", F.greatest(F.col("need") - remaining, F.lit(0)))
    w = Window.partitionBy(*by, "order_id")
    return x.withColumn("dough_short", F.max(F.when(F.col("kind") == "dough", F.col("short"))).over(w)).withColumn(
        "n_missing", F.coalesce(F.sum(F.when(F.col("kind") == "ingredient", F.col("short"))).over(w), F.lit(0))
    )


def _round(lines: DataFrame, max_missing: int, buckets: int, by: tuple[str, ...]) -> DataFrame:
    """One step of the fixed point.  A missing dough line means the dough cannot run short."""
    x = _shortages(lines, buckets, by)
    accept = (
        F.col("wellformed") & (F.coalesce(F.col("dough_short"), F.lit(0)) == 0) & (F.col("n_missing") <= max_missing)
    )
    return x.withColumn("prev_accepted", F.col("accepted")).withColumn("accepted", accept)


def allocate(
    t: Tables,
    max_missing: int = 2,
    max_rounds: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    serve_by: str = "placement",
    on_hand: DataFrame | None = None,
) -> Allocation:
    """Decide every pending order against current free stock, as orders compete first come, first served.

    ``rows_per_bucket`` bounds the orders per (item, serving range) task of the running totals.
    ``serve_by`` is ``placement`` (the shop's rule: creation time, then id, null times last) or
    ``arrival`` (order id, which intake hands out in order of arrival).  ``on_hand`` (kind, item_id, on_hand) says how
    many units are free instead of the stock tables, which then aren't read.
    """
    if serve_by not in ("placement", "arrival"):
        raise ValueError(f"unknown serving order {serve_by!r}")
    spark = t.spark
    checkpoint_root(spark)
    pending = _pending(t)
    n_pending = pending.count()
    ranked = dense_positions(
        pending.withColumn("_key", serve_key("created_at") if serve_by == "placement" else F.col("order_id")),
        [],
        "_key",
        ["order_id"],
        "serve_rank",
        n_rows=n_pending,
        rows_per_bucket=rows_per_bucket,
    ).drop("_key")

    ids = pending.select("order_id")
    doughs = (
        t.order_doughs.join(ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_dough_rows"), F.min("dough_id").alias("dough_id"))
    )
    orders = (
        ranked.join(doughs, "order_id", "left")
        .withColumn("wellformed", F.coalesce(F.col("_dough_rows") == 1, F.lit(False)))
        .withColumn("dough_id", F.when(F.col("wellformed"), F.col("dough_id")))
        .drop("_dough_rows")
        .checkpoint()
    )

    ingredient_lines = (
        t.order_ingredients.join(ids, "order_id", "left_semi")
        .groupBy("order_id", "ingredient_id")
        .agg(F.count(F.lit(1)).cast("long").alias("need"))
        .select("order_id", F.lit("ingredient").alias("kind"), F.col("ingredient_id").alias("item_id"), "need")
    )
    dough_lines = orders.where("wellformed").select(
        "order_id", F.lit("dough").alias("kind"), F.col("dough_id").alias("item_id"), F.lit(1).cast("long").alias("need")
    )
    units = union_all([free_units(t, "dough"), free_units(t, "ingredient")]) if on_hand is None else None
    buckets = choose_buckets(n_pending, rows_per_bucket)
    lines = (
        dough_lines.unionByName(ingredient_lines)
        .join(orders.select("order_id", "serve_rank", "wellformed"), "order_id", "inner")
        .join(free_unit_counts(units) if on_hand is None else on_hand, ["kind", "item_id"], "left")
        .withColumn("on_hand", F.coalesce("on_hand", F.lit(0)).cast("long"))
        .withColumn("_bucket", uniform_bucket("serve_rank", n_pending, buckets))
    )
    decided, lines, rounds = compete(orders, lines, buckets, max_missing, max_rounds if max_rounds is not None else n_pending + 1)
    return Allocation(decided, lines, units, n_pending, buckets, rounds, rows_per_bucket)


def compete(
    orders: DataFrame, lines: DataFrame, buckets: int, max_missing: int, limit: int, by: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame, int]:
    """Decide orders from their lines (see the module's description): the decided orders, their lines and the rounds taken.

    Orders and stock of different values of ``by`` have nothing to do with each other, so several cases are decided at once.
    """
    item, order = [*by, "kind", "item_id"], [*by, "order_id"]
    lines = _feasible_alone(lines, max_missing, by).checkpoint()

    # Only lines that can change a decision are iterated: those of candidate orders (feasible on
    # their own - no other order can ever be accepted) on scarce items (candidate demand exceeds
    # free stock - any other item covers every candidate whatever the others do).
    candidate_need = lines.where("accepted").groupBy(*item).agg(
        F.sum("need").alias("_need"), F.max("on_hand").alias("_on_hand")
    )
    scarce = candidate_need.where(F.col("_need") > F.col("_on_hand")).select(*item)
    work = lines.where("accepted").join(scarce, item, "left_semi")

    rounds = 0
    previous = None
    while True:
        rounds += 1
        if rounds > max(limit, 1):
            raise NoConvergence(f"allocation did not settle in {limit} rounds")
        work = _round(work, max_missing, buckets, by).persist(StorageLevel.MEMORY_AND_DISK)
        changed = work.where(F.col("accepted") != F.col("prev_accepted")).count()
        if previous is not None:
            previous.unpersist()
        if rounds % CHECKPOINT_EVERY == 0 or changed == 0:
            cut = work.checkpoint()
            work.unpersist()
            work = cut
            previous = None
        else:
            previous = work
        if changed == 0:
            break

    # Settle every line once with the final decisions: refused are the candidates the iteration
    # refused and every order that was no candidate.
    refused = work.where(~F.col("accepted")).select(*order).distinct().withColumn("_refused", F.lit(True))
    final = (
        lines.join(refused, order, "left")
        .withColumn("accepted", F.col("accepted") & F.col("_refused").isNull())
        .drop("_refused")
    )
    lines = _shortages(final, buckets, by).checkpoint()

    lines = lines.withColumn(
        "take", F.when(F.col("accepted"), F.col("need") - F.col("short")).otherwise(F.lit(0)).cast("long")
    )
    per_order = lines.groupBy(*order).agg(
        F.max("dough_short").alias("dough_short"), F.max("n_missing").cast("int").alias("n_missing")
    )
    n_missing = F.coalesce(F.col("n_missing"), F.lit(0))
    outcome = (
        F.when(~F.col("wellformed"), F.lit(MALFORMED))
        .when(F.col("dough_short") > 0, F.lit(NO_DOUGH))
        .when(n_missing > max_missing, F.lit(TOO_MANY))
        .when(n_missing > 0, F.lit(GOOD_ENOUGH))
        .otherwise(F.lit(PERFECT))
    )
    decided = (
        orders.join(per_order, order, "left")
        .withColumn("outcome", outcome)
        .withColumn("n_missing", n_missing.cast("int"))
        .withColumn("accepted", F.col("outcome").isin(GOOD_ENOUGH, PERFECT))
        .withColumn("delivery_status", F.when(F.col("accepted"), F.lit(DELIVERED)).otherwise(F.lit(NOT_DELIVERED)))
        .drop("dough_short")
    )
    return decided, lines, rounds


# ---------------------------------------------------------------------------- derived results

def allocate_orders(t: Tables, max_missing: int = 2) -> DataFrame:
    """One row per pending order: (order_id, delivery_status, outcome, n_missing)."""
    a = allocate(t, max_missing)
    return a.orders.select("order_id", "delivery_status", "outcome", "n_missing")


def assign_units(a: Allocation) -> DataFrame:
    """The free units each delivered order takes, lowest unit id first: (kind, unit_id, order_id).

    A delivered order's ``take`` units of an item are the item's free units at positions
    ``before + 1 .. before + take``; positions come from a distributed ranking of unit ids, and the
    match is an equi-join on (kind, item, position).
    """
    takes = a.lines.where(F.col("take") > 0).select(
        "order_id", "kind", "item_id", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("take"))).alias("_pos")
    )
    ranked = dense_positions(a.units, ["kind", "item_id"], "unit_id", [], "_pos", rows_per_bucket=a.rows_per_bucket)
    return takes.join(ranked, ["kind", "item_id", "_pos"], "inner").select("kind", "unit_id", "order_id")


def pizza_numbers(a: Allocation) -> DataFrame:
    """Position of each delivered order among delivered orders in serving order: (order_id, pizza_no)."""
    o = a.orders.withColumn("_bucket", uniform_bucket("serve_rank", a.pending, a.buckets))
    numbered = prefix_sum(
        o, [], ["serve_rank"], F.col("accepted").cast("long"), "pizza_no", "_bucket", inclusive=True, buckets=a.buckets
    )
    return numbered.where("accepted").select("order_id", "pizza_no")


def outcome_summary(t: Tables, max_missing: int = 2) -> DataFrame:
    """Orders and missing units per outcome when pending orders are served against current stock."""
    a = allocate(t, max_missing)
    return a.orders.groupBy("outcome").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.sum("n_missing").cast("long").alias("missing_units")
    )


def shortage_by_item(t: Tables, max_missing: int = 2) -> DataFrame:
    """Per item asked by well-formed pending orders: units asked, granted and missing at each order's turn."""
    a = allocate(t, max_missing)
    return (
        a.lines.where("wellformed")
        .groupBy("kind", "item_id")
        .agg(
            F.sum("need").cast("long").alias("asked"),
            F.sum("take").cast("long").alias("granted"),
            F.sum("short").cast("long").alias("missing"),
        )
    )


def stockout_points(t: Tables, max_missing: int = 2) -> DataFrame:
    """For each item that runs short, the first well-formed pending order that found it missing."""
    a = allocate(t, max_missing)
    return (
        a.lines.where(F.col("wellformed") & (F.col("short") > 0))
        .groupBy("kind", "item_id")
        .agg(F.min_by("order_id", "serve_rank").alias("order_id"), F.min("serve_rank").cast("long").alias("serve_rank"))
    )


def assign_stock_units(t: Tables, max_missing: int = 2) -> DataFrame:
    a = allocate(t, max_missing)
    return assign_units(a)


def order_feasibility(t: Tables, max_missing: int = 2) -> DataFrame:
    """Whether each pending order could be made now, judged alone against all current free stock.

    Units of items missing from the catalog aren't stock, as in ``allocate``.
    """
    pending = _pending(t).select("order_id")
    free = free_unit_counts(union_all([free_units(t, "dough"), free_units(t, "ingredient")]))
    free_dough = free.where(F.col("kind") == "dough").select(F.col("item_id").alias("dough_id"), F.col("on_hand").alias("_dough_free"))
    free_ingr = free.where(F.col("kind") == "ingredient").select(F.col("item_id").alias("ingredient_id"), "on_hand")
    doughs = (
        t.order_doughs.join(pending, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("dough_id").alias("dough_id"))
        .join(free_dough, "dough_id", "left")
    )
    missing = (
        t.order_ingredients.join(pending, "order_id", "left_semi")
        .groupBy("order_id", "ingredient_id")
        .agg(F.count(F.lit(1)).alias("_need"))
        .join(free_ingr, "ingredient_id", "left")
        .groupBy("order_id")
        .agg(F.sum(F.greatest(F.col("_need") - F.coalesce("on_hand", F.lit(0)), F.lit(0))).alias("n_missing"))
    )
    x = pending.join(doughs, "order_id", "left").join(missing, "order_id", "left")
    n = F.coalesce("n_missing", F.lit(0)).cast("int")
    feasible = (F.coalesce("_rows", F.lit(0)) == 1) & (F.coalesce("_dough_free", F.lit(0)) > 0) & (n <= max_missing)
    return x.select("order_id", feasible.alias("feasible"), n.alias("n_missing"))


# Reference SQL of the order-alone feasibility check (the competing allocation has no SQL form; it is
# tested against a plain order-by-order loop).
ORDER_FEASIBILITY_SQL = """
WITH pending AS (SELECT id AS order_id FROM pizza_orders WHERE delivery_status IS NULL),
fd AS (SELECT dough_id, count(DISTINCT id) AS free FROM stock_doughs
       WHERE pizza_id IS NULL AND dough_id IN (SELECT id FROM doughs) GROUP BY dough_id),
fi AS (SELECT ingredient_id, count(DISTINCT id) AS free FROM stock_ingredients
       WHERE pizza_id IS NULL AND ingredient_id IN (SELECT id FROM ingredients) GROUP BY ingredient_id),
d AS (SELECT order_id, count(*) AS n, min(dough_id) AS dough_id FROM order_doughs GROUP BY order_id),
m AS (
    SELECT l.order_id, sum(greatest(l.n - coalesce(fi.free, 0), 0)) AS n_missing
    FROM (SELECT order_id, ingredient_id, count(*) AS n FROM order_ingredients GROUP BY 1, 2) l
    LEFT JOIN fi ON fi.ingredient_id = l.ingredient_id
    GROUP BY l.order_id
)
SELECT p.order_id,
       coalesce(d.n, 0) = 1 AND coalesce(fd.free, 0) > 0 AND coalesce(m.n_missing, 0) <= 2 AS feasible,
       CAST(coalesce(m.n_missing, 0) AS INTEGER) AS n_missing
FROM pending p
LEFT JOIN d ON d.order_id = p.order_id
LEFT JOIN fd ON fd.dough_id = d.dough_id
LEFT JOIN m ON m.order_id = p.order_id
"""


def late_order_impact(t: Tables, max_missing: int = 2) -> DataFrame:
    """Pending orders whose outcome depends on serving by placement time instead of arrival.

    Requests can reach the shop long after the client placed them; serving by placement time lets
    such late arrivals go ahead of orders that arrived earlier.  One row per pending order whose
    outcome differs between the two serving orders.
    """
    by_placement = allocate(t, max_missing).orders.select(
        "order_id", "created_at", F.col("serve_rank").alias("placement_rank"), F.col("outcome").alias("outcome")
    )
    by_arrival = allocate(t, max_missing, serve_by="arrival").orders.select(
        "order_id", F.col("serve_rank").alias("arrival_rank"), F.col("outcome").alias("outcome_by_arrival")
    )
    return (
        by_placement.join(by_arrival, "order_id", "inner")
        .where(F.col("outcome") != F.col("outcome_by_arrival"))
        .select("order_id", "created_at", "placement_rank", "arrival_rank", "outcome", "outcome_by_arrival")
    )


def restock_value(t: Tables, max_missing: int = 2) -> DataFrame:
    """Per catalog item, how many more pending orders would be delivered, and made perfect, if it alone never ran out.

    Only items that an order found missing can change anything.  For each of them all pending orders are decided
    again, all items together with the item as a further key.  A gain can be negative, because orders saved
    early use stock that later ones needed.
    """
    base = allocate(t, max_missing)
    found_missing = base.lines.where(F.col("wellformed") & (F.col("short") > 0)).select("kind", "item_id").distinct()
    catalog = union_all([catalog_ids(t, k).withColumn("kind", F.lit(k)) for k in KINDS])
    scarce = [F.struct(F.lit(r.kind).alias("kind"), F.lit(r.item_id).alias("item_id")) for r in found_missing.join(catalog, ["kind", "item_id"]).collect()]
    counts = [F.count_if("accepted").alias("delivered"), F.count_if(F.col("outcome") == PERFECT).alias("perfect")]
    if not scarce:
        return catalog.select("kind", "item_id", *[F.lit(0).cast("long").alias(c) for c in ("gained_delivered", "gained_perfect")])

    each_case = F.explode(F.array(*scarce)).alias("case")  # at most one case for each item on the menu
    orders = base.orders.where("wellformed").select("order_id", "serve_rank", "wellformed", each_case)
    endless = (F.col("kind") == F.col("case.kind")) & (F.col("item_id") == F.col("case.item_id"))
    lines = (
        base.lines.where("wellformed").select("order_id", "kind", "item_id", "need", "serve_rank", "wellformed", "on_hand", "_bucket", each_case)
        .withColumn("on_hand", F.when(endless, F.lit(1 << 60)).otherwise(F.col("on_hand")))
    )
    decided, _, _ = compete(orders, lines, base.buckets, max_missing, base.pending + 1, by=("case",))
    then = decided.groupBy("case").agg(*counts).select("case.*", "delivered", "perfect")
    now = base.orders.agg(*[c.alias(n) for c, n in zip(counts, ("delivered_now", "perfect_now"))]).first()
    gain = lambda c, before: F.coalesce(F.col(c) - before, F.lit(0)).cast("long").alias(f"gained_{c}")
    return catalog.join(then, ["kind", "item_id"], "left").select("kind", "item_id", gain("delivered", now.delivered_now), gain("perfect", now.perfect_now))
