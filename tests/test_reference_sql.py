"""Each report equals its reference SQL, run by DuckDB over the same Parquet files."""

import os

import pytest

from ovenbird import jobs
from ovenbird.operators import allocation, baskets, clients, inventory, quality, reports, sampling
from ovenbird.plans import conform, intake, sql_views
from ovenbird.sources import tables

from .compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = {
    "load_shop_tables": (jobs.load_shop_tables, tables.LOAD_SHOP_TABLES_SQL),
    "intake_orders": (jobs.intake_orders, intake.INTAKE_ORDERS_SQL),
    "replenish_stock": (jobs.replenish_stock, inventory.REPLENISH_STOCK_SQL),
    "replenish_stock_as_coded": (jobs.replenish_stock_as_coded, inventory.REPLENISH_STOCK_AS_CODED_SQL),
    "export_order_details": (jobs.export_order_details, reports.ORDER_DETAILS_SQL),
    "stock_on_hand": (jobs.stock_on_hand, inventory.STOCK_ON_HAND_SQL),
    "supply_deficit": (jobs.supply_deficit, inventory.SUPPLY_DEFICIT_SQL),
    "supply_deficit_as_coded": (jobs.supply_deficit_as_coded, inventory.SUPPLY_DEFICIT_AS_CODED_SQL),
    "supply_log": (jobs.supply_log, inventory.SUPPLY_LOG_SQL),
    "menu_availability": (jobs.menu_availability, inventory.MENU_AVAILABILITY_SQL),
    "item_demand": (jobs.item_demand, inventory.ITEM_DEMAND_SQL),
    "stock_reconciliation": (jobs.stock_reconciliation, reports.STOCK_RECONCILIATION_SQL),
    "target_recommendation": (jobs.target_recommendation, reports.TARGET_RECOMMENDATION_SQL),
    "order_kpis": (jobs.order_kpis, reports.ORDER_KPIS_SQL),
    "daily_kpis": (jobs.daily_kpis, reports.DAILY_KPIS_SQL),
    "kpis_by_dough": (jobs.kpis_by_dough, reports.KPIS_BY_DOUGH_SQL),
    "dispatch_latency": (jobs.dispatch_latency, reports.DISPATCH_LATENCY_SQL),
    "orders_over_time": (jobs.orders_over_time, reports.ORDERS_OVER_TIME_SQL),
    "hourly_order_profile": (jobs.hourly_order_profile, reports.HOURLY_ORDER_PROFILE_SQL),
    "client_order_stats": (jobs.client_order_stats, reports.CLIENT_ORDER_STATS_SQL),
    "top_clients": (jobs.top_clients, reports.TOP_CLIENTS_SQL),
    "client_cohorts": (jobs.client_cohorts, reports.CLIENT_COHORTS_SQL),
    "pending_orders": (jobs.pending_orders, reports.PENDING_ORDERS_SQL),
    "order_feasibility": (jobs.order_feasibility, allocation.ORDER_FEASIBILITY_SQL),
    "order_details": (jobs.order_details, reports.ORDER_DETAILS_SQL),
    "order_ingredient_lists": (jobs.order_ingredient_lists, reports.ORDER_INGREDIENT_LISTS_SQL),
    "pizza_contents": (jobs.pizza_contents, reports.PIZZA_CONTENTS_SQL),
    "skipped_ingredients": (jobs.skipped_ingredients, reports.SKIPPED_INGREDIENTS_SQL),
    "order_log": (jobs.order_log, reports.ORDER_LOG_SQL),
    "latest_orders": (jobs.latest_orders, reports.LATEST_ORDERS_SQL),
    "client_order_lookup": (jobs.client_order_lookup, reports.CLIENT_ORDER_LOOKUP_SQL),
    "late_requests": (jobs.late_requests, reports.LATE_REQUESTS_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_status_enum": (jobs.check_status_enum, quality.CHECK_STATUS_ENUM_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "check_primary_keys": (jobs.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    "check_order_shape": (jobs.check_order_shape, quality.CHECK_ORDER_SHAPE_SQL),
    "audit_fulfilment": (jobs.audit_fulfilment, quality.AUDIT_FULFILMENT_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "clean_orders": (jobs.clean_orders, quality.CLEAN_ORDERS_SQL),
    "normalize_clients": (jobs.normalize_clients, clients.NORMALIZE_CLIENTS_SQL),
    "duplicate_clients": (jobs.duplicate_clients, clients.DUPLICATE_CLIENTS_SQL),
    "client_favourites": (jobs.client_favourites, baskets.CLIENT_FAVOURITES_SQL),
    "ingredient_pairs": (jobs.ingredient_pairs, baskets.INGREDIENT_PAIRS_SQL),
    "top_recipes": (jobs.top_recipes, baskets.TOP_RECIPES_SQL),
    "ingredient_trend": (jobs.ingredient_trend, reports.INGREDIENT_TREND_SQL),
    "sample_orders": (jobs.sample_orders, sampling.SAMPLE_ORDERS_SQL),
    "sample_stock_units": (jobs.sample_stock_units, sampling.SAMPLE_STOCK_UNITS_SQL),
    "days_of_cover": (jobs.days_of_cover, reports.DAYS_OF_COVER_SQL),
    "dispatch_sla": (jobs.dispatch_sla, reports.DISPATCH_SLA_SQL),
    "conform_shop_tables": (jobs.conform_shop_tables, conform.CONFORM_SHOP_TABLES_SQL),
    "merge_clients": (jobs.merge_clients, clients.MERGE_CLIENTS_SQL),
    "register_sql_views": (jobs.register_sql_views, sql_views.REGISTERED_VIEW_COUNTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_sql(duck(folder), sql, cols))


@pytest.mark.parametrize("name", ["orders_over_time", "daily_kpis", "hourly_order_profile", "client_cohorts",
                                  "ingredient_trend", "dispatch_sla", "target_recommendation"])
def test_day_and_hour_reports_are_utc_in_any_session_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    job, sql = CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, folder)
        got = rows_of_spark(df, df.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(got, rows_of_sql(duck(folder), sql, df.columns))
