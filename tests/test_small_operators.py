"""Small building blocks: defaults, filters, targets joined to stock, ids, line folding."""

import datetime as dt

from ovenbird.operators.inventory import join_targets_to_stock
from ovenbird.operators.mutate import apply_defaults, assign_ids, filter_project
from ovenbird.operators.reports import collect_ingredients, explode_order_lines

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_defaults_fill_only_omitted_columns(spark):
    given = spark.createDataFrame([(1, 5, None)], "id long, client_id long, created_at timestamp")
    out = apply_defaults(given, "pizza_orders", NOW).first()
    assert out.created_at is None and out.delivery_status is None
    omitted = apply_defaults(spark.createDataFrame([(1, 5)], "id long, client_id long"), "pizza_orders", NOW).first()
    assert omitted.created_at.astimezone(dt.timezone.utc) == NOW
    target = apply_defaults(spark.createDataFrame([(3,)], "ingredient_id long"), "supply_ingredients", NOW).first()
    assert target.quantity == 12
    dough = apply_defaults(spark.createDataFrame([(3,)], "dough_id long"), "supply_doughs", NOW).first()
    assert dough.quantity == 10


def test_filter_project_and_ids(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 7), (3, "a", 9)], "k long, s string, p long")
    assert [r.x for r in filter_project(df, {"s": "a", "p": None}, {"k": "x"}).collect()] == [1]
    new = spark.createDataFrame([(30.0, "c"), (10.0, "a"), (20.0, "b")], "t double, name string")
    ids = {r.name: r.id for r in assign_ids(new, df.withColumnRenamed("k", "id"), "t").collect()}
    assert ids == {"a": 4, "b": 5, "c": 6}


def test_targets_keep_items_whose_units_are_all_used(spark):
    targets = spark.createDataFrame([(1, 10), (2, 10)], "ingredient_id long, quantity int")
    # Made-up units: item 1 has only used units, item 2 one free unit listed twice.
    stock = spark.createDataFrame([(1, 1, 50), (2, 1, 51), (3, 2, None), (3, 2, None)], "id long, ingredient_id long, pizza_id long")
    got = {r.ingredient_id: r.on_hand for r in join_targets_to_stock(targets, stock, "ingredient_id").collect()}
    assert got == {1: 0, 2: 1}


def test_fold_and_explode_are_inverse(spark):
    lines = spark.createDataFrame([(1, 5), (1, 2), (1, 5), (2, 3)], "order_id long, ingredient_id long")
    folded = collect_ingredients(lines)
    assert {r.order_id: r.ingredient_ids for r in folded.collect()} == {1: [2, 5, 5], 2: [3]}
    back = sorted(tuple(r) for r in explode_order_lines(folded).collect())
    assert back == sorted(tuple(r) for r in lines.collect())
    empty = spark.createDataFrame([(9, None), (8, [])], "order_id long, ingredient_ids array<bigint>")
    assert explode_order_lines(empty).count() == 0


def test_time_buckets_are_utc_whatever_the_session_zone(spark):
    from ovenbird.operators.reports import time_bucket

    ts = dt.datetime(2026, 3, 4, 23, 30, tzinfo=dt.timezone.utc)  # a Wednesday
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(*[time_bucket("ts", g).alias(g) for g in ("hour", "day", "week", "month")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.hour.astimezone(dt.timezone.utc) == dt.datetime(2026, 3, 4, 23, tzinfo=dt.timezone.utc)
    assert (row.day, row.week, row.month) == (dt.date(2026, 3, 4), dt.date(2026, 3, 2), dt.date(2026, 3, 1))


def test_enforce_fails_on_chosen_rules(spark):
    import os

    import pytest

    from ovenbird.operators.inventory import target_problems
    from ovenbird.operators.quality import QualityError, enforce, quality_report
    from ovenbird.sources.tables import load_tables

    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    report = quality_report(t)
    with pytest.raises(QualityError):
        enforce(report, ["enum"])
    assert enforce(report, ["no_such_rule"]) is report
    problems = {(r.kind, r.item_id): r.problem for r in target_problems(t).collect()}
    assert "unknown_item" in problems.values() and "conflict" in problems.values()
    assert problems.get(("ingredient", 404)) == "unknown_item"


def test_client_directory_quarantines_exactly_the_invalid(spark, scratch):
    import os

    from ovenbird.operators.clients import normalize_clients, write_client_directory
    from ovenbird.sources.tables import load_tables

    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    written = write_client_directory(t, scratch)
    kept = spark.read.parquet(f"{scratch}/clients.parquet")
    held = spark.read.parquet(f"{scratch}/clients_quarantine.parquet")
    assert kept.where("NOT valid").count() == 0 and held.where("valid").count() == 0
    assert kept.count() + held.count() == t.patrons.count() == written.count()
    assert held.count() == normalize_clients(t).where("NOT valid").count() > 0
