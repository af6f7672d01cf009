"""Approximate answers from small mergeable summaries, for live dashboards.

* distinct clients per day: an HLL sketch per day (exact while the sketch is in its list mode);
* latency percentiles: Spark's quantile summary, one pass;
* heavy hitters: Spark's frequent-items sketch, of a fixed number of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..schemas import DELIVERED, NOT_DELIVERED
from ..sources.tables import Tables

HLL_LG_K = 14  # relative standard error about 0.8%
PERCENTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the rows
HEAVY_HITTER_COUNTERS = 10_000  # values tracked at once


def approx_daily_clients(t: Tables) -> DataFrame:
    o = t.pizza_orders.where(F.col("created_at").isNotNull())
    return o.groupBy(X.utc_date("created_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", HLL_LG_K)).cast("double").alias("clients")
    )


def approx_dispatch_percentiles(t: Tables) -> DataFrame:
    o = t.pizza_orders.where(
        F.col("delivery_status").isin(DELIVERED, NOT_DELIVERED) & F.col("created_at").isNotNull() & F.col("dispatched_at").isNotNull()
    ).select("delivery_status", X.seconds_between("created_at", "dispatched_at").alias("seconds"))
    q = F.percentile_approx("seconds", [0.5, 0.95], PERCENTILE_ACCURACY)
    return o.groupBy("delivery_status").agg(F.count(F.lit(1)).cast("long").alias("orders"), q.alias("_q")).select(
        "delivery_status", "orders", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s")
    )


def heavy_hitters(df: DataFrame, key: str, k: int = 10, m: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """The k most frequent values of ``key``, null among them, with estimated counts (exact for up to about ``m`` values)."""
    top = F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(m))
    return df.agg(top.alias("top")).select(F.inline("top")).select(F.col("item").alias(key), F.col("count").cast("double").alias("units"))


def approx_top_ingredients(t: Tables, k: int = 10) -> DataFrame:
    return heavy_hitters(t.order_ingredients, "ingredient_id", k)
