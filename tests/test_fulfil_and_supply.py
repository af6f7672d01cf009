"""Fulfilment passes, replenishment golden cases and status changes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ovenbird.operators import inventory, quality
from ovenbird.operators.mutate import AS_CODED, AS_DOCUMENTED, RepeatedChangeKey, apply_status_changes, update_by_key
from ovenbird.plans.fulfil import fulfil, replenish_stock
from ovenbird.sources.tables import load_tables

from .builders import UTC, make_tables
from .test_allocation import GOLDEN_UNITS, golden_tables

NOW = dt.datetime(2026, 7, 1, tzinfo=UTC)


def test_fulfil_golden_pass_and_second_pass(spark, scratch):
    t = golden_tables(spark)
    first = fulfil(t, NOW, f"{scratch}/pass1")
    settled = {r.order_id: (r.delivery_status, r.pizza_id) for r in first.settled.collect()}
    assert settled == {
        1: ("delivered", 1), 2: ("not delivered", None), 3: ("delivered", 2), 4: ("not delivered", None),
        5: ("not delivered", None), 6: ("delivered", 3), 7: ("delivered", 4), 8: ("delivered", 5),
        9: ("not delivered", None),
    }
    after = first.tables
    used = {("dough", r.id): r.pizza_id for r in after.stock_doughs.where("pizza_id IS NOT NULL").collect()}
    used.update({("ingredient", r.id): r.pizza_id for r in after.stock_ingredients.where("pizza_id IS NOT NULL").collect()})
    pizza_of_order = {o: p for o, (s, p) in settled.items() if p is not None}
    assert used == {k: pizza_of_order[o] for k, o in GOLDEN_UNITS.items()}
    assert after.pizzas.count() == 5
    assert after.pizza_orders.where("delivery_status IS NULL").count() == 0
    assert after.pizza_orders.where(F.col("dispatched_at") == F.lit(NOW)).count() == 9

    second = fulfil(after, NOW, f"{scratch}/pass2")
    assert second.settled.count() == 0
    assert sorted(map(tuple, second.tables.stock_ingredients.collect())) == sorted(map(tuple, after.stock_ingredients.collect()))
    assert second.tables.pizzas.count() == 5


def test_fulfil_rerun_writes_the_same_rows(spark, scratch):
    t = golden_tables(spark)
    a = sorted(map(tuple, fulfil(t, NOW, f"{scratch}/run").settled.collect()))
    b = sorted(map(tuple, fulfil(t, NOW, f"{scratch}/run").settled.collect()))
    assert a == b


def test_fulfil_keeps_the_rules_on_real_tables(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    done = fulfil(t, NOW, f"{scratch}/pass")
    new_orders = done.settled.where("delivery_status = 'delivered'").select("order_id")
    audit = quality.audit_fulfilment(done.tables).join(new_orders, "order_id", "left_semi")
    assert audit.count() == 0
    units = done.tables.stock_ingredients.where("pizza_id IS NOT NULL")
    assert units.count() == units.select("id").distinct().count()


def _stock(pairs):
    return [(i + 1, item, pizza) for i, (item, pizza) in enumerate(pairs)]


def supply_case(spark, mode):
    # Made-up targets and stock covering each replenishment rule: never stocked, all used, partly used,
    # full, overstocked, no target, the same target twice, and two different targets.
    targets = [(1, 10), (2, 10), (3, 10), (4, 10), (5, 10), (7, 10), (7, 10), (8, 10), (8, 6)]
    stock = (
        [(2, 100)] * 5 + [(3, None)] * 4 + [(3, 101)] * 3 + [(4, None)] * 10 + [(5, None)] * 13
        + [(6, None)] * 2 + [(7, None)] * 4 + [(8, None)] * 4
    )
    t = make_tables(
        spark,
        doughs=[(1, "d", "d")],
        ingredients=[(i, f"i{i}", "x") for i in range(1, 9)],
        supply_ingredients=targets,
        stock_ingredients=_stock(stock),
    )
    plan, units = inventory.replenish(t, mode)
    return t, plan, units


def test_replenish_documented_golden(spark, scratch):
    t, plan, units = supply_case(spark, inventory.DOCUMENTED)
    got = {r.item_id: r.units_added for r in plan.where("kind = 'ingredient'").collect()}
    assert got == {1: 10, 2: 10, 3: 6, 4: 0, 5: 0, 7: 6}
    problems = {(r.item_id, r.problem) for r in inventory.target_problems(t).collect()}
    assert problems == {(8, "conflict")}
    new = units["stock_ingredients"].collect()
    assert len(new) == 32 and len({r.id for r in new}) == 32 and min(r.id for r in new) > 45
    done = replenish_stock(t, f"{scratch}/r1")
    again = replenish_stock(done.tables, f"{scratch}/r2")
    assert again.plan.agg(F.sum("units_added")).first()[0] == 0


def test_replenish_as_coded_golden(spark):
    _, plan, _ = supply_case(spark, inventory.AS_CODED)
    got = {(r.item_id, r.target): r.units_added for r in plan.where("kind = 'ingredient'").collect()}
    assert got == {(1, 10): 11, (2, 10): 11, (3, 10): 7, (4, 10): 1, (5, 10): 1, (7, 10): 3, (8, 10): 7, (8, 6): 3}


def test_new_unit_ids_follow_item_and_target_order(spark):
    t, _, _ = supply_case(spark, inventory.DOCUMENTED)
    top = t.stock_ingredients.agg(F.max("id")).first()[0]
    # Many items, several targets per item, zero and negative counts, rows given out of order.
    rows = [("ingredient", item, target, (item * 7 + target) % 5 - 1) for item in range(60, 0, -1) for target in (9, 3, 6)]
    additions = spark.createDataFrame(rows, "kind string, item_id long, target long, units_added long")
    got = {}
    for r in inventory.new_unit_rows(t, additions)["stock_ingredients"].collect():
        got.setdefault(r.ingredient_id, []).append(r.id)
    expected, next_id = {}, top + 1
    for _, item, target, n in sorted(rows, key=lambda r: (r[1], r[2])):
        if n > 0:
            expected.setdefault(item, []).extend(range(next_id, next_id + n))
            next_id += n
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_expand_units_skips_zero_and_negative(spark):
    df = spark.createDataFrame([(1, 0), (2, -3), (3, 4), (4, 450_001)], "k long, n long")
    out = inventory.expand_units(df, "n", chunk=100_000)
    counts = {r.k: r.c for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c"), F.max("unit_no")).collect()}
    assert counts == {3: 4, 4: 450_001}
    assert out.where("k = 4").select("unit_no").distinct().count() == 450_001


TRUTH = [
    # old status, assigned status, documented result, coded result ("keep" = unchanged, "now" = stamped)
    (None, "delivered", "now", None),
    (None, None, "keep", None),
    ("delivered", "not delivered", "now", "now"),
    ("delivered", "delivered", "keep", "now"),
    ("not delivered", None, None, "now"),
]


@pytest.mark.parametrize("mode", [AS_DOCUMENTED, AS_CODED])
def test_dispatch_truth_table(spark, mode):
    before = dt.datetime(2026, 6, 1, tzinfo=UTC)
    rows = [(i + 1, 1, None, before, before, old) for i, (old, *_r) in enumerate(TRUTH)] + [(99, 1, None, before, before, "x")]
    orders = spark.createDataFrame(rows, make_tables(spark).pizza_orders.schema)
    changes = spark.createDataFrame([(i + 1, new) for i, (_o, new, *_r) in enumerate(TRUTH)], "id long, delivery_status string")
    out = {r.id: (r.delivery_status, r.dispatched_at) for r in apply_status_changes(orders, changes, NOW, mode).collect()}
    for i, (_old, new, documented, coded) in enumerate(TRUTH):
        want = documented if mode == AS_DOCUMENTED else coded
        stamp = {"now": NOW, "keep": before, None: None}[want]
        got_status, got_time = out[i + 1]
        assert got_status == new
        assert (got_time.astimezone(UTC) if got_time else None) == stamp
    assert out[99][0] == "x" and out[99][1].astimezone(UTC) == before


def test_repeated_change_keys_are_rejected(spark):
    orders = spark.createDataFrame([(1, "a")], "id long, v string")
    changes = spark.createDataFrame([(1, "b"), (1, "c")], "id long, v string")
    with pytest.raises(RepeatedChangeKey):
        update_by_key(orders, changes, "id", ["v"])
    ok = update_by_key(orders, spark.createDataFrame([(1, None)], "id long, v string"), "id", ["v"])
    assert ok.first().v is None


def test_compacted_tables_equal_the_overlay(spark, scratch):
    from ovenbird.plans.store import compact

    done = fulfil(golden_tables(spark), NOW, f"{scratch}/pass")
    flat = compact(done.tables, f"{scratch}/v2")
    for name in ("pizza_orders", "pizzas", "stock_doughs", "stock_ingredients", "order_ingredients"):
        assert sorted(map(tuple, flat[name].collect())) == sorted(map(tuple, done.tables[name].collect()))


def test_refresh_merge_twice_gives_the_same_table(spark, data_root, scratch):
    from ovenbird.operators.reports import order_details
    from ovenbird.plans.reports_refresh import refresh_order_details, store_order_details

    t = load_tables(spark, os.path.join(data_root, "odd"))
    changes = t.pizza_orders.where("id % 7 = 0").select("id", F.lit("not delivered").alias("delivery_status"))
    stored = store_order_details(t, f"{scratch}/stored")
    once = refresh_order_details(t, stored, changes, NOW, f"{scratch}/m1")
    twice = refresh_order_details(t, once, changes, NOW, f"{scratch}/m2")
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    changed_orders = apply_status_changes(t.pizza_orders, changes, NOW)
    rebuilt = order_details(t.with_tables(pizza_orders=changed_orders))
    assert sorted(map(str, once.collect())) == sorted(map(str, rebuilt.select(*once.columns).collect()))


def test_only_lines_of_the_given_orders_are_grouped(spark):
    from ovenbird.operators.reports import daily_item_units, with_lines_of

    t = golden_tables(spark)
    first = t.order_doughs.agg(F.min("order_id").alias("order_id"))
    some = with_lines_of(t, first)
    for name in ("order_doughs", "order_ingredients"):
        want = t[name].where(F.col("order_id") == first.first().order_id)
        assert sorted(map(str, some[name].collect())) == sorted(map(str, want.collect()))
    units = sorted(map(str, daily_item_units(t).collect()))
    assert units and sorted(map(str, daily_item_units(t, since=0).collect())) == units
    assert daily_item_units(t, since=100_000).isEmpty()


def test_pizza_ids_follow_serving_order(spark, data_root, scratch):
    from .builders import collect_tables, serve_order_by_order

    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    data = collect_tables(t)
    outcome, _ = serve_order_by_order(data)
    pending = sorted(
        (r for r in data["pizza_orders"] if r[5] is None),
        key=lambda r: (r[3] is None, r[3].astimezone(UTC) if r[3] else None, r[0]),
    )
    top = max(
        [r[0] for r in data["pizzas"]]
        + [r[2] for r in data["pizza_orders"] if r[2] is not None]
        + [r[2] for r in data["stock_doughs"] if r[2] is not None]
        + [r[2] for r in data["stock_ingredients"] if r[2] is not None]
    )
    delivered = [r[0] for r in pending if outcome[r[0]][0] in ("perfect", "good_enough")]
    want = {oid: top + i for i, oid in enumerate(delivered, start=1)}
    got = {r.order_id: r.pizza_id for r in fulfil(t, NOW, f"{scratch}/p").settled.where("pizza_id IS NOT NULL").collect()}
    assert got == want


def test_original_arithmetic_counts_units_of_unknown_items(spark):
    # made-up shop: target 5 for a dough that isn't on the menu but has two free units
    t = make_tables(
        spark, doughs=[(1, "a", "a")], supply_doughs=[(999, 5), (1, 4), (1, 4)], stock_doughs=[(1, 999, None), (2, 999, None), (3, 1, None)],
    )
    got = {(r.item_id, r.target): (r.matched, r.deficit) for r in inventory.supply_deficit_as_coded(t).collect()}
    assert got == {(999, 5): (2, 3), (1, 4): (2, 2)}
    assert [r.item_id for r in inventory.supply_log(t).collect()] == [1]
