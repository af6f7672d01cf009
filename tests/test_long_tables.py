"""Tables longer than a task should sort are dealt over more tasks, with the same rows as a result."""

import pytest
from pyspark.sql import functions as F

from ovenbird.functions import partitions
from ovenbird.operators import baskets, quality, reports

from .builders import T0, make_tables

ORDERS = 1000


@pytest.fixture()
def shop(spark, monkeypatch):
    """Made-up orders of two toppings each, whose pizzas used one of them; no order's pizza is in the table of pizzas."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(quality, "SHORT_TABLE", 100)
    ids = range(1, ORDERS + 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # long tables aren't sent to all tasks
    yield make_tables(
        spark, ingredients=[(1, "basil", ""), (2, "corn", "")], pizzas=[(-i, T0) for i in ids],
        pizza_orders=[(i, None, ORDERS + i, T0, T0, "delivered") for i in ids],
        order_ingredients=[(i, k) for i in ids for k in (1, 2)], stock_ingredients=[(i, 1, ORDERS + i) for i in ids],
    )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_unmatched_references_of_long_tables(shop):
    found = quality.check_foreign_keys(shop)
    assert {(r.table, r.column): r["count"] for r in found.groupBy("table", "column").count().collect()} == {
        ("pizza_orders", "pizza_id"): ORDERS, ("stock_ingredients", "pizza_id"): ORDERS}
    assert most_in_a_task(found) < ORDERS / 4


def test_menu_of_long_tables(shop, monkeypatch):
    dealt = []
    monkeypatch.setattr(baskets, "deal", lambda *a: dealt.append(partitions.deal(*a)) or dealt[-1])
    assert [tuple(r) for r in baskets.shrink_menu(shop).collect()] == [(1, 1, ORDERS, 0), (2, 2, ORDERS, 0)]
    assert len(dealt) == 2 and all(most_in_a_task(df) < ORDERS / 2 for df in dealt)


def test_skipped_toppings_of_long_tables(shop):
    found = reports.skipped_ingredients(shop)
    assert sorted(tuple(r) for r in found.collect()) == [(i, 2, 1) for i in range(1, ORDERS + 1)]
    assert most_in_a_task(found) < ORDERS / 4


def test_audit_of_long_tables(shop):
    found = quality.audit_fulfilment(shop)
    assert {r.rule: r["count"] for r in found.groupBy("rule").count().collect()} == {"dough": ORDERS, "no_order": ORDERS}
    assert most_in_a_task(found) < ORDERS / 4


def test_quality_of_long_tables(shop):
    shapes = quality.check_order_shape(shop)
    assert shapes.count() == ORDERS and most_in_a_task(shapes) < ORDERS / 4
    twice = shop.with_tables(pizzas=shop.pizzas.unionAll(shop.pizzas))
    repeated = quality.check_primary_keys(twice)
    assert repeated.where("table = 'pizzas' AND rows = 2").count() == repeated.count() == ORDERS
    assert most_in_a_task(repeated) < ORDERS / 4
    found = {(r.table, r.rule, r.column): r.violations for r in quality.quality_report(shop).collect()}
    assert found["pizza_orders", "order_shape", None] == found["pizza_orders", "foreign_key", "pizza_id"] == found["pizza_orders", "dough", None] == ORDERS


def test_reconciliation_of_long_tables(shop):
    assert sorted(tuple(r) for r in reports.stock_reconciliation(shop).collect()) == [(1, ORDERS, ORDERS, 0, 0), (2, ORDERS, 0, ORDERS, 0)]
    assert most_in_a_task(quality.ingredient_usage(shop)) < ORDERS / 2


def test_tasks_of_long_tables_stay_small(spark):
    assert partitions.deal(spark.range(10), 3_000_000, "id").rdd.getNumPartitions() >= 12
