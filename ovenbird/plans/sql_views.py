"""Making the shop tables and main reports queryable by name from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.inventory import SUPPLY_DEFICIT_SQL, stock_on_hand, supply_deficit
from ..operators.reports import order_details
from ..schemas import SHOP_TABLES
from ..sources.tables import Tables

# floor(u * (hi - lo + 1) + lo) as an int: an integer between lo and hi (both inclusive) for u in [0, 1).
RANDOM_BETWEEN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION random_between(lo INT, hi INT, u DOUBLE)
RETURNS INT
RETURN CAST(floor(u * (hi - lo + 1) + lo) AS INT)
"""

REPORT_VIEWS = {
    "order_details": order_details,
    "stock_on_hand": stock_on_hand,
    "supply_deficit": supply_deficit,
}


def register_sql(t: Tables) -> list[str]:
    """Register one temporary view per shop table and per main report, and ``random_between``."""
    spark = t.spark
    names = []
    for name in SHOP_TABLES:
        t[name].createOrReplaceTempView(name)
        names.append(name)
    for name, report in REPORT_VIEWS.items():
        report(t).createOrReplaceTempView(name)
        names.append(name)
    spark.sql(RANDOM_BETWEEN_SQL)
    return names


def registered_view_counts(t: Tables) -> DataFrame:
    """Register everything and return (view, rows) as a SQL count over each view gives it."""
    names = register_sql(t)
    query = " UNION ALL ".join(f"SELECT '{n}' AS view, count(*) AS rows FROM {n}" for n in names)
    return t.spark.sql(query).select("view", F.col("rows").cast("long").alias("rows"))


def _registered_counts_sql() -> str:
    tables = [f"SELECT '{n}' AS view, count(*) AS rows FROM {n}" for n in SHOP_TABLES]
    reports = [
        "SELECT 'order_details' AS view, count(*) AS rows FROM pizza_orders",
        "SELECT 'stock_on_hand' AS view, (SELECT count(*) FROM doughs) + (SELECT count(*) FROM ingredients) AS rows",
        f"SELECT 'supply_deficit' AS view, count(*) AS rows FROM ({SUPPLY_DEFICIT_SQL}) d",
    ]
    return "\nUNION ALL\n".join(tables + reports)


# Reference SQL of the registration report: one row count per registered view.
REGISTERED_VIEW_COUNTS_SQL = _registered_counts_sql()
