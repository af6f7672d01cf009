"""Reading, intake rules, exports, SQL registration and the shape of the physical plans."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ovenbird.operators import allocation, inventory, reports
from ovenbird.plans.intake import ingest_orders
from ovenbird.plans.sql_views import registered_view_counts
from ovenbird.plans.store import overlay
from ovenbird.sources.export import export_table, read_exported
from ovenbird.sources.tables import SchemaMismatch, load_shop_tables, load_tables, scan_table

from .builders import UTC, make_tables
from .compare import assert_same_rows, rows_of_spark


def test_missing_column_fails(spark, scratch):
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "name": ["x"]}), f"{scratch}/doughs.parquet")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, scratch, "doughs", validate=True)


def test_unreadable_type_fails(spark, scratch):
    pq.write_table(
        pa.table({"id": ["1"], "name": ["x"], "description": ["y"]}), f"{scratch}/doughs.parquet"
    )
    with pytest.raises(SchemaMismatch):
        scan_table(spark, scratch, "doughs", validate=True)


def test_load_counts_every_row(spark, data_root):
    rows = {r.table: r.rows for r in load_shop_tables(spark, os.path.join(data_root, "odd")).collect()}
    assert len(rows) == 12 and all(n > 0 for n in rows.values())
    assert spark.table("pizza_orders").count() == rows["pizza_orders"]


def test_intake_rules(spark, scratch):
    t0 = dt.datetime(2026, 6, 30, 10, tzinfo=UTC)
    later = t0 + dt.timedelta(minutes=5)
    # Made-up requests: good, null list, empty list, unknown client, null dough, unknown and null toppings,
    # and a replayed copy of the first one with different toppings that must be ignored.
    requests = [
        (1, 1, 1, [2, 5, 7], t0, t0),
        (2, 1, 1, None, None, t0 + dt.timedelta(seconds=1)),
        (3, 1, 1, [], t0, t0 + dt.timedelta(seconds=2)),
        (4, 99, 1, [2], t0, t0 + dt.timedelta(seconds=3)),
        (5, 1, None, [2], t0, t0 + dt.timedelta(seconds=4)),
        (6, 1, 1, [2, 42], t0, t0 + dt.timedelta(seconds=5)),
        (7, 1, 1, [2, None], t0, t0 + dt.timedelta(seconds=6)),
        (1, 1, 1, [3], t0, later),
    ]
    t = make_tables(
        spark,
        doughs=[(1, "d", "d")],
        ingredients=[(i, f"i{i}", "x") for i in range(1, 10)],
        patrons=[(1, "n", "s", "e@x.y", "5550000000", "u")],
        pizza_orders=[(10, 1, None, t0, None, "delivered")],
        order_requests=requests,
    )
    out = {r.request_id: (r.order_id, r.accepted, r.reason, r.n_lines) for r in ingest_orders(t, scratch).collect()}
    assert out == {
        1: (11, True, None, 3), 2: (12, True, None, 0), 3: (13, True, None, 0), 4: (None, False, "client", 0),
        5: (None, False, "dough", 0), 6: (None, False, "ingredient", 0), 7: (None, False, "ingredient", 0),
    }
    after = overlay(t, scratch)
    new = {r.id: (r.created_at, r.delivery_status) for r in after.pizza_orders.where("id > 10").collect()}
    assert set(new) == {11, 12, 13} and new[12][0] is None and all(s is None for _c, s in new.values())
    assert sorted(r.ingredient_id for r in after.order_ingredients.collect()) == [2, 5, 7]
    assert after.order_doughs.count() == 3
    again = {r.request_id: r.order_id for r in ingest_orders(t, scratch).collect()}
    assert again[1] == 11 and overlay(t, scratch).pizza_orders.count() == 4


def test_export_round_trip(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    details = reports.order_details(t)
    export_table(details, f"{scratch}/out")
    export_table(details, f"{scratch}/out")
    back = read_exported(spark, f"{scratch}/out", details.schema)
    cols = details.columns
    assert_same_rows(rows_of_spark(back, cols), rows_of_spark(details, cols))
    first = open([os.path.join(f"{scratch}/out", f) for f in os.listdir(f"{scratch}/out") if f.startswith("part")][0]).readline()
    assert '"dispatched_at":' in first


def test_sql_views_and_function(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    views = {r.view: r.rows for r in registered_view_counts(t).collect()}
    assert views["order_details"] == views["pizza_orders"]
    assert spark.sql("SELECT random_between(2, 6, 0.0D) AS a, random_between(2, 6, 0.999D) AS b").first() == (2, 6)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    for df in (reports.order_details(t), reports.order_kpis(t), inventory.supply_deficit(t), allocation.order_feasibility(t)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    lookup = _plan(reports.client_order_lookup(t, 1))
    assert "PushedFilters: [IsNotNull(client_id), EqualTo(client_id,1)]" in lookup
    free = _plan(inventory.stock_on_hand(t))
    assert "ReadSchema: struct<id:bigint,dough_id:bigint,pizza_id:bigint>" in free


def test_no_job_uses_row_python_udfs_or_cartesian_products(spark, data_root):
    from ovenbird import jobs

    folder = os.path.join(data_root, "sf0.001")
    names = [
        "stock_on_hand", "menu_availability", "supply_deficit", "supply_deficit_as_coded", "supply_log",
        "item_demand", "stock_reconciliation", "target_recommendation", "days_of_cover", "dispatch_sla",
        "demand_forecast", "allocate_orders", "assign_stock_units", "outcome_summary", "shortage_by_item",
        "stockout_points", "order_feasibility", "order_details", "order_ingredient_lists", "order_log",
        "latest_orders", "client_order_lookup", "pending_orders", "pizza_contents", "skipped_ingredients",
        "late_requests", "order_kpis", "daily_kpis", "kpis_by_dough", "dispatch_latency", "orders_over_time",
        "hourly_order_profile", "ingredient_trend", "approx_daily_clients", "approx_dispatch_percentiles",
        "approx_top_ingredients", "client_order_stats", "top_clients", "client_cohorts", "duplicate_clients",
        "client_segments", "client_favourites", "ingredient_pairs", "frequent_ingredient_sets", "top_recipes",
        "sample_orders", "sample_stock_units", "check_not_null", "check_status_enum", "check_foreign_keys",
        "check_primary_keys", "check_order_shape", "audit_fulfilment", "quality_report",
    ]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
