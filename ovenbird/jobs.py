"""Named reports and jobs over a folder of shop tables.

Each function takes ``(spark, folder)`` - the folder holding ``<table>.parquet`` for the shop
tables - and returns a DataFrame.  Jobs that write (intake, fulfilment, replenishment, export,
the daily cycle) write into a fresh run folder under the session's shared checkpoint folder and
return what they wrote, read back.  Parameters use the shop's defaults; call the operators
directly for other values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .operators import allocation, approx, baskets, clients, forecast, inventory, quality, reports, sampling
from .plans import conform, cycle, fulfil as fulfil_plan, intake, sql_views, summaries
from .session import checkpoint_root, work_dir
from .sources import export, tables as tables_io
from .sources.tables import Tables, load_tables

# The shop's reference clock for "now": the end of the order history.
SHOP_NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, folder: str) -> Tables:
    return load_tables(spark, folder)


# ---------------------------------------------------------------------------- loading and intake

def load_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read all twelve tables with their declared schemas, publish them as views, count their rows."""
    return tables_io.load_shop_tables(spark, folder, publish=True)


def intake_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Turn raw order requests into pending orders and order lines; reject bad requests whole."""
    return intake.ingest_once(_t(spark, folder), f"{checkpoint_root(spark)}/ovenbird-runs/intake_orders")


# ---------------------------------------------------------------------------- stock

def stock_on_hand(spark, folder):
    """Free and used units for every dough and ingredient in the catalog."""
    return inventory.stock_on_hand(_t(spark, folder))


def menu_availability(spark, folder):
    """Whether each catalog item has at least one free unit, for the order form."""
    return inventory.menu_availability(_t(spark, folder))


def supply_deficit(spark, folder):
    """Units to reorder per item to reach its supply target (documented rules)."""
    return inventory.supply_deficit(_t(spark, folder))


def supply_deficit_as_coded(spark, folder):
    """Reorder quantities with the original supply arithmetic (repeated targets multiply stock)."""
    return inventory.supply_deficit_as_coded(_t(spark, folder))


def supply_log(spark, folder):
    """One audit message per supply target group, as each delivery is announced."""
    return inventory.supply_log(_t(spark, folder))


def replenish_stock(spark, folder):
    """Append new free units up to every usable target; report the units added per target."""
    r = fulfil_plan.replenish_stock(_t(spark, folder), work_dir(spark, "replenish_stock"), inventory.DOCUMENTED)
    return r.plan.select("kind", "item_id", "target", "on_hand", "units_added")


def replenish_stock_as_coded(spark, folder):
    """Append new free units with the original arithmetic (one extra unit per target group)."""
    r = fulfil_plan.replenish_stock(_t(spark, folder), work_dir(spark, "replenish_stock_as_coded"), inventory.AS_CODED)
    return r.plan.select("kind", "item_id", "target", "matched", "units_added")


def item_demand(spark, folder):
    """Units ordered, ordered by pending orders, used and free per catalog item."""
    return inventory.item_demand(_t(spark, folder))


def stock_reconciliation(spark, folder):
    """Per ingredient: units delivered orders asked for against units their pizzas used."""
    return reports.stock_reconciliation(_t(spark, folder))


def target_recommendation(spark, folder):
    """A supply target per item from the 95th percentile of its daily ordered units."""
    return reports.target_recommendation(_t(spark, folder))


def days_of_cover(spark, folder):
    """How many days free stock lasts at the last four weeks' demand, per item."""
    return reports.days_of_cover(_t(spark, folder), days=28)


def dispatch_sla(spark, folder):
    """Per day: decided orders and the share dispatched within 30 minutes."""
    return reports.dispatch_sla(_t(spark, folder), within_seconds=1800.0)


def demand_forecast(spark, folder):
    """Next week's daily units per item from the recent weekday pattern and trend."""
    return forecast.demand_forecast(_t(spark, folder))


# ---------------------------------------------------------------------------- allocation and fulfilment

def allocate_orders(spark, folder):
    """Decide every pending order as orders compete first come, first served for free stock."""
    return allocation.allocate_orders(_t(spark, folder))


def assign_stock_units(spark, folder):
    """The free units each delivered order takes, lowest unit id first."""
    return allocation.assign_stock_units(_t(spark, folder))


def outcome_summary(spark, folder):
    """Orders and missing units per allocation outcome."""
    return allocation.outcome_summary(_t(spark, folder))


def shortage_by_item(spark, folder):
    """Units asked, granted and missing per item when pending orders compete."""
    return allocation.shortage_by_item(_t(spark, folder))


def stockout_points(spark, folder):
    """The first pending order that found each item short."""
    return allocation.stockout_points(_t(spark, folder))


def late_order_impact(spark, folder):
    """Pending orders whose outcome differs when served by arrival instead of placement."""
    return allocation.late_order_impact(_t(spark, folder))


def restock_value(spark, folder):
    """What each item would gain in delivered and perfect orders if it never ran out."""
    return allocation.restock_value(_t(spark, folder))


def order_feasibility(spark, folder):
    """Whether each pending order could be made now, judged alone against all free stock."""
    return allocation.order_feasibility(_t(spark, folder))


def fulfil_orders(spark, folder):
    """Run one fulfilment pass and return the settled orders (status, pizza, dispatch time)."""
    result = fulfil_plan.fulfil(_t(spark, folder), SHOP_NOW, work_dir(spark, "fulfil_orders"))
    return result.settled


# ---------------------------------------------------------------------------- order list and exports

def order_details(spark, folder):
    """The order list: client, status, times, dough and ingredient lists per order."""
    return reports.order_details(_t(spark, folder))


def export_order_details(spark, folder):
    """Write the order list as JSON Lines and return what reads back."""
    t = _t(spark, folder)
    path = export.export_table(reports.order_details(t), work_dir(spark, "export_order_details") + "/order_details")
    details_schema = reports.order_details(t).schema
    return export.read_exported(spark, path, details_schema)


def order_ingredient_lists(spark, folder):
    """Each order's ingredient lines folded into one sorted list."""
    return reports.order_ingredient_lists(_t(spark, folder))


def order_log(spark, folder):
    """One audit line per order in the ordering routine's wording."""
    return reports.order_log(_t(spark, folder))


def latest_orders(spark, folder):
    """The newest page (20 orders) of the order list."""
    return reports.latest_orders(_t(spark, folder), n=20, offset=0)


def client_order_lookup(spark, folder):
    """All orders of client 1, as an equality filter pushed to the scan."""
    return reports.client_order_lookup(_t(spark, folder), client_id=1)


def pending_orders(spark, folder):
    """Orders awaiting a decision with the seconds they have waited."""
    return reports.pending_orders(_t(spark, folder), SHOP_NOW)


def pizza_contents(spark, folder):
    """Each pizza traced to its order and the stock units it used."""
    return reports.pizza_contents(_t(spark, folder))


def skipped_ingredients(spark, folder):
    """What delivered orders asked for but their pizzas left off."""
    return reports.skipped_ingredients(_t(spark, folder))


def late_requests(spark, folder):
    """Requests received more than ten minutes after the client placed them."""
    return reports.late_requests(_t(spark, folder), max_lag_seconds=600.0)


# ---------------------------------------------------------------------------- KPIs and time series

def order_kpis(spark, folder):
    """Headline KPIs: orders by status, perfect pizzas, delivery and perfect rates."""
    return reports.order_kpis(_t(spark, folder))


def daily_kpis(spark, folder):
    """The headline KPIs per day of placement."""
    return reports.daily_kpis(_t(spark, folder))


def kpis_by_dough(spark, folder):
    """The headline KPIs per requested dough."""
    return reports.kpis_by_dough(_t(spark, folder))


def dispatch_latency(spark, folder):
    """Count, mean, median, 95th percentile and maximum seconds to dispatch per status."""
    return reports.dispatch_latency(_t(spark, folder))


def orders_over_time(spark, folder):
    """Order counts per day and status, the dashboard chart."""
    return reports.orders_over_time(_t(spark, folder))


def hourly_order_profile(spark, folder):
    """Order counts per weekday and hour, for staffing."""
    return reports.hourly_order_profile(_t(spark, folder))


def ingredient_trend(spark, folder):
    """Units of each ingredient ordered per week."""
    return reports.ingredient_trend(_t(spark, folder))


def approx_daily_clients(spark, folder):
    """Approximate distinct clients per day from HLL sketches."""
    return approx.approx_daily_clients(_t(spark, folder))


def approx_dispatch_percentiles(spark, folder):
    """Approximate median and 95th percentile of dispatch latency in one pass."""
    return approx.approx_dispatch_percentiles(_t(spark, folder))


def approx_top_ingredients(spark, folder):
    """The ten most ordered ingredients from a small mergeable summary."""
    return approx.approx_top_ingredients(_t(spark, folder), k=10)


# ---------------------------------------------------------------------------- clients

def client_order_stats(spark, folder):
    """Per client: orders, delivered orders, first and last order time."""
    return reports.client_order_stats(_t(spark, folder))


def top_clients(spark, folder):
    """The ten clients with the most orders."""
    return reports.top_clients(_t(spark, folder), k=10)


def client_cohorts(spark, folder):
    """Monthly retention of clients by the month of their first order."""
    return reports.client_cohorts(_t(spark, folder))


def normalize_clients(spark, folder):
    """A cleaned client directory; invalid clients go to quarantine."""
    t = _t(spark, folder)
    return clients.write_client_directory(t, work_dir(spark, "normalize_clients"))


def duplicate_clients(spark, folder):
    """Clients registered more than once, matched on normalised email."""
    return clients.duplicate_clients(_t(spark, folder))


def client_segments(spark, folder):
    """Recency-frequency segments with each client's favourite ingredient."""
    return clients.client_segments(_t(spark, folder))


def client_favourites(spark, folder):
    """Each repeat client's most ordered exact pizza."""
    return baskets.client_favourites(_t(spark, folder))


# ---------------------------------------------------------------------------- baskets and samples

def ingredient_pairs(spark, folder):
    """How often each pair of toppings is ordered together."""
    return baskets.ingredient_pairs(_t(spark, folder))


def frequent_ingredient_sets(spark, folder):
    """Topping combinations in at least one percent of orders."""
    return baskets.frequent_ingredient_sets(_t(spark, folder), min_support=0.01)


def top_recipes(spark, folder):
    """The twenty most ordered exact pizzas."""
    return baskets.top_recipes(_t(spark, folder), k=20)


def sample_orders(spark, folder):
    """A repeatable uniform sample of exactly 100 orders."""
    return sampling.sample_orders(_t(spark, folder), n=100, seed=42)


def sample_stock_units(spark, folder):
    """A repeatable random number (2 to 6) of stock units per ingredient, for a stock count."""
    return sampling.sample_stock_units(_t(spark, folder), lo=2, hi=6, seed=42)


# ---------------------------------------------------------------------------- data quality

def check_not_null(spark, folder):
    """Nulls in required columns, as violation rows."""
    return quality.check_not_null(_t(spark, folder))


def check_status_enum(spark, folder):
    """Orders whose status is not one of the two labels."""
    return quality.check_status_enum(_t(spark, folder))


def check_foreign_keys(spark, folder):
    """References that name no row of the referenced table."""
    return quality.check_foreign_keys(_t(spark, folder))


def check_primary_keys(spark, folder):
    """Null or repeated ids in the keyed tables."""
    return quality.check_primary_keys(_t(spark, folder))


def check_order_shape(spark, folder):
    """Orders without exactly one dough and two to six distinct ingredients."""
    return quality.check_order_shape(_t(spark, folder), lo=2, hi=6)


def audit_fulfilment(spark, folder):
    """Past fulfilment checked against the shop's rules."""
    return quality.audit_fulfilment(_t(spark, folder))


def quality_report(spark, folder):
    """Violation counts per table, rule and column over all checks."""
    return quality.quality_report(_t(spark, folder))


def clean_orders(spark, folder):
    """Split orders into clean and quarantined (with reasons) and write both."""
    return quality.split_clean_orders(_t(spark, folder), work_dir(spark, "clean_orders"))


# ---------------------------------------------------------------------------- SQL and the daily cycle

def register_sql_views(spark, folder):
    """Register tables, main reports and random_between for SQL; count each view."""
    return sql_views.registered_view_counts(_t(spark, folder))


def daily_shop_cycle(spark, folder):
    """Intake, fulfilment, replenishment and report refresh in one run."""
    return cycle.daily_shop_cycle(_t(spark, folder), SHOP_NOW, work_dir(spark, "daily_shop_cycle"))


def shrink_menu(spark, folder):
    """The order in which toppings could leave the menu at the least loss of deliverable orders."""
    return baskets.shrink_menu(_t(spark, folder))


def conform_shop_tables(spark, folder):
    """Load the raw extracts into tables that keep every constraint; rows in, kept and quarantined per table."""
    return conform.conform_shop_tables(_t(spark, folder), work_dir(spark, "conform_shop_tables"))[1]


def merge_clients(spark, folder):
    """One record for each client registered more than once, with their orders moved to it."""
    return clients.merge_clients(_t(spark, folder), work_dir(spark, "merge_clients"))


def kpis_any_period(spark, folder):
    """KPIs of the 7 and 28 days up to every day, from stored daily summaries."""
    run = work_dir(spark, "kpis_any_period")
    summaries.store_daily_summaries(_t(spark, folder), run)
    stored = summaries.daily_summaries(spark, run)
    return summaries.kpis_of_periods(stored, summaries.trailing_periods(stored))


def catch_up_shop_days(spark, folder):
    """The shop cycle for each day of requests in turn; one row of counts per day."""
    return cycle.catch_up_shop_days(_t(spark, folder), work_dir(spark, "catch_up_shop_days"))


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """How many units of each dough and ingredient must be reordered."""
    return supply_deficit(spark, folder).orderBy("kind", "item_id")
