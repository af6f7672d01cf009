"""Allocation: the distributed fixed point equals serving orders one at a time."""

import os

import pytest
from pyspark.sql import functions as F

from ovenbird.operators import allocation
from ovenbird.sources.tables import load_tables

from .builders import T0, collect_tables, make_tables, serve_order_by_order


def golden_tables(spark):
    # Made-up shop state: all orders share one creation time, so ids decide the serving order.
    orders = [(i, 1, None, T0, None, None) for i in range(1, 10)]
    order_doughs = [(1, 1), (2, 1), (3, 1), (4, 1), (5, 3), (6, 2), (7, 2), (8, 2)]
    order_ingredients = [
        (1, 1), (1, 2), (2, 1), (2, 3), (2, 4), (3, 1), (3, 2), (3, 3), (4, 2), (4, 5),
        (5, 2), (5, 5), (6, 5), (6, 5), (6, 2), (7, 3), (7, 4), (9, 2),
    ]
    return make_tables(
        spark,
        doughs=[(1, "a", "a"), (2, "b", "b"), (3, "c", "c")],
        ingredients=[(i, f"i{i}", "x") for i in range(1, 6)],
        patrons=[(1, "n", "s", "e@x.y", "5550000000", "u")],
        pizza_orders=orders,
        order_doughs=order_doughs,
        order_ingredients=order_ingredients,
        stock_doughs=[(1, 1, None), (2, 1, None), (3, 2, None), (4, 2, None), (5, 2, None)],
        stock_ingredients=[(1, 1, None), (2, 2, None), (3, 2, None), (4, 2, None), (5, 2, None), (6, 5, None)],
    )


GOLDEN = {
    1: ("perfect", 0), 2: ("too_many_missing", 3), 3: ("good_enough", 2), 4: ("no_dough", 0),
    5: ("no_dough", 0), 6: ("good_enough", 1), 7: ("good_enough", 2), 8: ("perfect", 0), 9: ("malformed", 0),
}
GOLDEN_UNITS = {
    ("dough", 1): 1, ("ingredient", 1): 1, ("ingredient", 2): 1,
    ("dough", 2): 3, ("ingredient", 3): 3,
    ("dough", 3): 6, ("ingredient", 4): 6, ("ingredient", 6): 6,
    ("dough", 4): 7, ("dough", 5): 8,
}


def outcomes(a):
    return {r.order_id: (r.outcome, r.n_missing) for r in a.orders.collect()}


def units(a):
    return {(r.kind, r.unit_id): r.order_id for r in allocation.assign_units(a).collect()}


def test_golden_case(spark):
    a = allocation.allocate(golden_tables(spark))
    assert outcomes(a) == GOLDEN
    assert units(a) == GOLDEN_UNITS
    status = {r.order_id: r.delivery_status for r in a.orders.collect()}
    assert {o for o, s in status.items() if s == "delivered"} == {1, 3, 6, 7, 8}


def test_golden_case_in_many_buckets(spark):
    a = allocation.allocate(golden_tables(spark), rows_per_bucket=2)
    assert a.buckets > 1
    assert outcomes(a) == GOLDEN
    assert units(a) == GOLDEN_UNITS


@pytest.mark.parametrize("sf,rows_per_bucket", [("sf0.01", 200_000), ("sf0.01", 13), ("odd", 200_000), ("odd", 29)])
def test_matches_order_by_order(spark, data_root, sf, rows_per_bucket):
    t = load_tables(spark, os.path.join(data_root, sf))
    expected, expected_units = serve_order_by_order(collect_tables(t))
    a = allocation.allocate(t, rows_per_bucket=rows_per_bucket)
    assert outcomes(a) == expected
    assert units(a) == expected_units


def test_laws_and_derived_reports(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    a = allocation.allocate(t)
    assigned = allocation.assign_units(a)
    assert assigned.count() == assigned.select("kind", "unit_id").distinct().count()
    per_order = assigned.where(F.col("kind") == "dough").groupBy("order_id").count()
    delivered = a.orders.where("accepted").count()
    assert per_order.where("count = 1").count() == delivered == per_order.count()
    short = allocation.shortage_by_item(t).collect()
    assert all(r.granted <= r.asked for r in short)
    summary = {r.outcome: (r.orders, r.missing_units) for r in allocation.outcome_summary(t).collect()}
    expected, _ = serve_order_by_order(collect_tables(t))
    for outcome, (n, missing) in summary.items():
        mine = [v for v in expected.values() if v[0] == outcome]
        assert (n, missing) == (len(mine), sum(v[1] for v in mine))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_shortages_and_stockout_points_match_order_by_order(spark, data_root, sf):
    t = load_tables(spark, os.path.join(data_root, sf))
    stats = {}
    serve_order_by_order(collect_tables(t), details=stats)
    short = {(r.kind, r.item_id): (r.asked, r.granted, r.missing) for r in allocation.shortage_by_item(t).collect()}
    assert short == {k: (v["asked"], v["granted"], v["missing"]) for k, v in stats.items()}
    points = {(r.kind, r.item_id): (r.serve_rank, r.order_id) for r in allocation.stockout_points(t).collect()}
    assert points == {k: v["first"] for k, v in stats.items() if v["first"] is not None}


def test_result_does_not_depend_on_partitioning(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    before = outcomes(allocation.allocate(t))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = outcomes(allocation.allocate(t))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_late_order_impact_matches_both_serving_orders(spark, data_root, sf):
    t = load_tables(spark, os.path.join(data_root, sf))
    data = collect_tables(t)
    placed, _ = serve_order_by_order(data)
    arrived, _ = serve_order_by_order(data, by_arrival=True)
    want = {o: (placed[o][0], arrived[o][0]) for o in placed if placed[o][0] != arrived[o][0]}
    got = {r.order_id: (r.outcome, r.outcome_by_arrival) for r in allocation.late_order_impact(t).collect()}
    assert got == want and len(want) > 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_restock_value_matches_a_plain_loop_per_item(spark, data_root, sf):
    t = load_tables(spark, os.path.join(data_root, sf))
    data = collect_tables(t)

    def totals(tables):
        outcome = [o for o, _ in serve_order_by_order(tables)[0].values()]
        return outcome.count("perfect") + outcome.count("good_enough"), outcome.count("perfect")

    now, want = totals(data), {}
    for kind, stock, catalog in (("dough", "stock_doughs", "doughs"), ("ingredient", "stock_ingredients", "ingredients")):
        for item in [r[0] for r in data[catalog]]:
            plenty = [(10**9 + i, item, None) for i in range(2000)]  # more than all pending orders ask for
            then = totals({**data, stock: data[stock] + plenty})
            want[kind, item] = (then[0] - now[0], then[1] - now[1])
    got = {(r.kind, r.item_id): (r.gained_delivered, r.gained_perfect) for r in allocation.restock_value(t).collect()}
    assert got == want and (sf != "odd" or any(g != (0, 0) for g in got.values()))


def test_units_of_unknown_items_are_no_stock_for_feasibility(spark):
    # made-up shop whose stock names a dough and an ingredient that aren't on the menu
    t = make_tables(
        spark, doughs=[(1, "a", "a")], ingredients=[(1, "i", "x")],
        pizza_orders=[(i, 1, None, T0, None, None) for i in (1, 2, 3)], order_doughs=[(1, 1), (2, 999), (3, 1)], order_ingredients=[(1, 1)] + [(3, 999)] * 3,
        stock_doughs=[(1, 1, None), (2, 999, None)], stock_ingredients=[(1, 1, None)] + [(i, 999, None) for i in range(2, 6)],
    )
    got = {r.order_id: (r.feasible, r.n_missing) for r in allocation.order_feasibility(t).collect()}
    assert got == {1: (True, 0), 2: (False, 0), 3: (False, 3)}
