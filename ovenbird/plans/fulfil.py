"""One whole fulfilment pass and one replenishment pass.

Fulfilment decides every pending order (``operators.allocation``), makes one pizza per delivered
order, marks the stock units each pizza uses and settles every decided order.  It writes only its
changes (``store.overlay`` applies them): the new pizzas, the new ``pizza_id`` of each used unit and
the new status, pizza and dispatch time of each settled order.  The changes are a pure function of
the input tables, so a pass interrupted half-way is simply run again and overwrites its folder with
the same rows - no unit is ever used twice.  A second pass over the result finds nothing pending
and changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.allocation import Allocation, allocate, assign_units, pizza_numbers
from ..operators.inventory import DOCUMENTED, replenish, target_problems
from ..sources.tables import Tables
from .store import overlay, write_table


@dataclass
class FulfilResult:
    settled: DataFrame  # order_id, delivery_status, pizza_id, dispatched_at of every order pending before
    allocation: Allocation
    run_dir: str
    tables: Tables  # the tables as they are after the pass


def largest_pizza_id(t: Tables) -> int:
    """The largest pizza id known anywhere: pizzas, orders and both stock tables."""
    parts = [
        t.pizzas.select(F.col("id").alias("p")),
        t.pizza_orders.select(F.col("pizza_id").alias("p")),
        t.stock_doughs.select(F.col("pizza_id").alias("p")),
        t.stock_ingredients.select(F.col("pizza_id").alias("p")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.max("p")).first()[0] or 0


def create_pizzas(a: Allocation, t: Tables, now) -> DataFrame:
    """One new pizza per delivered order: (order_id, pizza_id, created_at).

    Pizza ids continue above every pizza id known anywhere, in serving order.
    """
    top = largest_pizza_id(t)
    return pizza_numbers(a).select(
        "order_id", (F.lit(top) + F.col("pizza_no")).cast("long").alias("pizza_id"), F.lit(now).cast("timestamp").alias("created_at")
    )


def settle_orders(a: Allocation, pizzas: DataFrame, now) -> DataFrame:
    """New status, pizza link and dispatch time of every order decided by the allocation."""
    return a.orders.join(pizzas.select("order_id", "pizza_id"), "order_id", "left").select(
        F.col("order_id").alias("id"), "delivery_status", "pizza_id", F.lit(now).cast("timestamp").alias("dispatched_at")
    )


def fulfilment_changes(t: Tables, now, max_missing: int = 2) -> tuple[Allocation, dict[str, DataFrame]]:
    """The allocation and the change tables of one pass (nothing written yet)."""
    a = allocate(t, max_missing)
    pizzas = create_pizzas(a, t, now)
    units = assign_units(a).join(pizzas.select("order_id", "pizza_id"), "order_id", "inner")
    changes = {
        "pizza_orders_changed": settle_orders(a, pizzas, now),
        "pizzas_added": pizzas.select(F.col("pizza_id").alias("id"), "created_at"),
        "stock_doughs_changed": units.where(F.col("kind") == "dough").select(F.col("unit_id").alias("id"), "pizza_id"),
        "stock_ingredients_changed": units.where(F.col("kind") == "ingredient").select(F.col("unit_id").alias("id"), "pizza_id"),
    }
    return a, changes


def fulfil(t: Tables, now, run_dir: str, max_missing: int = 2) -> FulfilResult:
    """Run one fulfilment pass and write its changes under ``run_dir``."""
    a, changes = fulfilment_changes(t, now, max_missing)
    # Settled orders last: a folder with them present holds a complete pass.
    for name in ("pizzas_added", "stock_doughs_changed", "stock_ingredients_changed", "pizza_orders_changed"):
        write_table(changes[name], run_dir, name)
    a.release()
    settled = t.spark.read.parquet(f"{run_dir}/pizza_orders_changed.parquet").select(
        F.col("id").alias("order_id"), "delivery_status", "pizza_id", "dispatched_at"
    )
    return FulfilResult(settled, a, run_dir, overlay(t, run_dir))


@dataclass
class ReplenishResult:
    plan: DataFrame  # one row per usable target with the units added
    problems: DataFrame  # targets that were skipped, with the reason
    tables: Tables


def replenish_stock(t: Tables, run_dir: str, mode: str = DOCUMENTED) -> ReplenishResult:
    """Top free stock up to the targets by appending new free units; write plan, units and skipped targets."""
    plan, units = replenish(t, mode)
    write_table(plan, run_dir, "replenish_plan")
    write_table(target_problems(t), run_dir, "target_problems")
    for stock, df in units.items():
        write_table(df, run_dir, f"{stock}_added")
    spark = t.spark
    return ReplenishResult(
        spark.read.parquet(f"{run_dir}/replenish_plan.parquet"),
        spark.read.parquet(f"{run_dir}/target_problems.parquet"),
        overlay(t, run_dir),
    )
