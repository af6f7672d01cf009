"""Jobs that continue from what earlier runs left: shop days, conforming tables, merged clients, changes, summaries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ovenbird.operators import clients, quality
from ovenbird.operators.reports import daily_kpis, order_details
from ovenbird.plans import conform, cycle, summaries
from ovenbird.plans.changes import apply_changes, table_changes
from ovenbird.plans.intake import ingest_once
from ovenbird.plans.store import overlay
from ovenbird.sources.tables import load_tables

from .builders import UTC, collect_tables, make_tables, serve_order_by_order


@pytest.fixture()
def odd(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "odd"))


def date_of(time):
    return time.astimezone(UTC).date()


def shop_days(data):
    """Every day's counts, by plain loops over requests, orders and units."""
    data, seen, result = {k: list(v) for k, v in data.items()}, set(), {}
    known = {name: {r[0] for r in data[name]} for name in ("patrons", "doughs", "ingredients")}
    for day in sorted({date_of(r[5]) for r in data["order_requests"]}):
        first, accepted, rejected = {}, 0, 0
        for r in sorted((r for r in data["order_requests"] if date_of(r[5]) <= day), key=lambda r: (r[5], r[0])):
            first.setdefault(r[0], r)
        for request, client, dough, toppings, created_at, _ in first.values():
            if request in seen:
                continue
            seen.add(request)
            if client not in known["patrons"] or dough not in known["doughs"] or not known["ingredients"].issuperset(toppings or []):
                rejected += 1
                continue
            accepted += 1
            order = max(r[0] for r in data["pizza_orders"]) + 1
            data["pizza_orders"].append((order, client, None, created_at, None, None))
            data["order_doughs"].append((order, dough))
            data["order_ingredients"] += [(order, i) for i in toppings or []]
        outcome, taken = serve_order_by_order(data)
        made = {o for o, (x, _) in outcome.items() if x in ("perfect", "good_enough")}
        data["pizza_orders"] = [(*r[:5], r[5] or ("delivered" if r[0] in made else "not delivered")) for r in data["pizza_orders"]]
        supplied = 0
        for kind, stock, supply, menu in (("dough", "stock_doughs", "supply_doughs", "doughs"), ("ingredient", "stock_ingredients", "supply_ingredients", "ingredients")):
            rows = [(unit, item, -1 if (kind, unit) in taken else pizza) for unit, item, pizza in data[stock]]
            targets = {}
            for item, target in data[supply]:
                targets.setdefault(item, set()).add(target)
            for item, target in targets.items():
                free = len({unit for unit, i, pizza in rows if i == item and pizza is None})
                n = max(0, min(target) - free) if len(target) == 1 and item in known[menu] else 0
                top = max(r[0] for r in rows)
                rows += [(top + i, item, None) for i in range(1, n + 1)]
                supplied += n
            data[stock] = rows
        result[day] = (accepted, rejected, len(made), len(outcome) - len(made), supplied)
    return result


def test_shop_days_equal_plain_loops_and_go_on_after_a_stop(spark, odd, scratch):
    want = shop_days(collect_tables(odd))
    first = min(want)
    until = odd.with_tables(order_requests=odd.order_requests.where(F.to_date("received_at") <= F.lit(first)))
    rows = lambda df: {r.day: tuple(r)[1:] for r in df.collect()}
    assert rows(cycle.catch_up_shop_days(until, scratch)) == {first: want[first]}
    written = os.path.join(scratch, "shop_days.parquet")
    before = {f: os.stat(os.path.join(written, f)).st_mtime_ns for f in os.listdir(written) if f.startswith("step")}
    assert rows(cycle.catch_up_shop_days(odd, scratch)) == want  # as after a stop: the first day is finished
    assert all(os.stat(os.path.join(written, f)).st_mtime_ns == time for f, time in before.items())
    after = overlay(odd, scratch)
    assert after.pizza_orders.where("delivery_status IS NULL").isEmpty()
    used = after.stock_ingredients.where("pizza_id IS NOT NULL").groupBy("id").agg(F.count_distinct("pizza_id").alias("n"))
    assert used.where("n > 1").isEmpty()


def test_intake_writes_nothing_twice(spark, odd, scratch):
    rows = sorted(map(str, ingest_once(odd, scratch).collect()))
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names)
    assert sorted(map(str, ingest_once(odd, scratch).collect())) == rows
    assert sorted(os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names) == files


def test_conforming_tables_pass_all_checks(spark, odd, scratch):
    kept, report = conform.conform_shop_tables(odd, scratch)
    for check in (quality.check_not_null, quality.check_status_enum, quality.check_foreign_keys, quality.check_primary_keys):
        assert check(kept).isEmpty()
    assert all(r.rows == r.kept + r.quarantined for r in report.collect())
    broken = conform.quarantined_rows(odd, scratch, "pizza_orders")
    assert broken.where("broken IS NULL").isEmpty() and not broken.where("broken = 'foreign_key:client_id'").isEmpty()


def test_quarantine_follows_references(spark, scratch):
    # made-up shop: a client without an email, their order and its line; and a repeated pizza
    t = make_tables(
        spark, doughs=[(1, "a", "a")], patrons=[(1, "n", "s", None, "5", "u"), (2, "n", "s", "e", "5", "u")],
        pizza_orders=[(1, 1, None, None, None, None), (2, 2, 7, None, None, "delivered"), (3, 2, None, None, None, "Delivered")],
        order_doughs=[(1, 1), (2, 1), (2, 1), (3, 1)], pizzas=[(7, None), (7, None)],
    )
    kept, report = conform.conform_shop_tables(t, scratch)
    assert {r.table: (r.kept, r.quarantined) for r in report.collect() if r.rows} == {
        "doughs": (1, 0), "patrons": (1, 1), "pizzas": (1, 1), "pizza_orders": (1, 2), "order_doughs": (2, 2)}
    assert [r.id for r in kept.pizza_orders.collect()] == [2]


def test_merged_clients_have_no_duplicates(spark, odd, scratch):
    merged = clients.merge_clients(odd, scratch)
    assert merged.agg(F.sum("n_merged")).first()[0] == odd.patrons.count()
    again = odd.with_tables(patrons=merged.select(*odd.patrons.columns))
    assert clients.duplicate_clients(again).isEmpty() and not clients.duplicate_clients(odd).isEmpty()
    moved = spark.read.parquet(f"{scratch}/pizza_orders.parquet")
    assert moved.count() == odd.pizza_orders.count()
    assert moved.join(spark.read.parquet(f"{scratch}/client_ids.parquet").select(F.col("id").alias("client_id")), "client_id").isEmpty()


def test_changes_bring_a_copy_up_to_date(spark, odd):
    details = order_details(odd)
    old = details.where("order_id % 7 <> 0")
    new = details.where("order_id % 6 <> 0").withColumn("dough_ids", F.when(F.col("order_id") % 5 == 0, F.array().cast("array<bigint>")).otherwise(F.col("dough_ids")))
    changes = table_changes(old, new, "order_id").persist()
    assert {r.change for r in changes.select("change").distinct().collect()} == {"insert", "update", "delete"}
    assert sorted(map(str, apply_changes(old, changes, "order_id").collect())) == sorted(map(str, new.collect()))
    assert table_changes(old, old, "order_id").isEmpty()


def test_period_kpis_from_summaries(spark, odd, scratch):
    summaries.store_daily_summaries(odd, scratch)
    stored = summaries.daily_summaries(spark, scratch)
    days = {r.day: r for r in daily_kpis(odd).collect() if r.day}
    orders = [r for r in odd.pizza_orders.collect() if r.created_at]
    found = summaries.kpis_of_periods(stored, summaries.trailing_periods(stored)).collect()
    assert len(found) == 2 * ((max(days) - min(days)).days + 1)
    for r in found[::17]:
        inside = [o for o in orders if r.first_day <= date_of(o.created_at) <= r.last_day]
        for c in summaries.COUNTS:
            assert r[c] == sum(d[c] for day, d in days.items() if r.first_day <= day <= r.last_day)
        exact = len({o.client_id for o in inside})
        assert abs(r.clients - exact) <= max(1, 0.05 * exact)
        seconds = sorted((o.dispatched_at - o.created_at).total_seconds() for o in inside if o.dispatched_at and o.delivery_status in ("delivered", "not delivered"))
        for p, value in ((0.5, r.p50_s), (0.95, r.p95_s)):
            low, high = sum(s < value - 1e-6 for s in seconds), sum(s <= value + 1e-6 for s in seconds)
            assert high > low and low - max(1, 0.02 * len(seconds)) <= p * len(seconds) <= high + max(1, 0.02 * len(seconds))


def test_one_day_is_summed_up_again_alone(spark, odd, scratch):
    summaries.store_daily_summaries(odd, scratch)
    day = dt.date(2026, 3, 1)
    others = odd.pizza_orders.where((F.to_date("created_at") != F.lit(day)) | (F.col("id") % 2 == 0))
    summaries.store_daily_summaries(odd.with_tables(pizza_orders=others), scratch, [day])
    got = {r.day: r.total for r in summaries.daily_summaries(spark, scratch).select("day", "total").collect()}
    want = {r.day: r.total for r in daily_kpis(odd.with_tables(pizza_orders=others)).collect() if r.day}
    assert got == want
