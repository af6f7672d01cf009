"""Answer KPIs for any period from one small stored summary per day.

Counts of days add up, but distinct clients and percentiles don't.  So a summary also holds two of Spark's sketches, which
merge: a HyperLogLog sketch of the clients and a KLL sketch of the dispatch times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.reports import kpi_counts, orders_with_perfect, with_lines_of
from ..schemas import DELIVERED, NOT_DELIVERED
from ..sources.tables import Tables, table_path

HLL_LG_K = 14  # standard error of distinct clients about 0.8%
KLL_K = 800  # rank error of percentiles about 0.4%
COUNTS = ("total", "pending", "delivered", "not_delivered", "invalid", "perfect")
SUMMARY_SCHEMA = ", ".join(f"{c} bigint" for c in COUNTS) + ", clients binary, seconds binary, day date"


def store_daily_summaries(t: Tables, folder: str, days: list[dt.date] | None = None) -> None:
    """Write the summary of each day on which orders were created, or only of ``days``; other days stay as they are."""
    if days is not None:
        orders = t.pizza_orders.where(X.utc_date("created_at").isin(days))
        t = with_lines_of(t, orders.select(F.col("id").alias("order_id"))).with_tables(pizza_orders=orders)
    decided = F.col("delivery_status").isin(DELIVERED, NOT_DELIVERED)
    summaries = orders_with_perfect(t).where("created_at IS NOT NULL").groupBy(X.utc_date("created_at").alias("day")).agg(
        *kpi_counts(), F.hll_sketch_agg("client_id", HLL_LG_K).alias("clients"),
        F.kll_sketch_agg_double(F.when(decided, X.seconds_between("created_at", "dispatched_at")), KLL_K).alias("seconds"))
    summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path(folder, "daily_summaries"))


def daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(table_path(folder, "daily_summaries"))


def trailing_periods(summaries: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """first_day and last_day of the periods of each length that end on each day from the first to the last summary."""
    span = summaries.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL")
    ends = span.select(F.explode(F.sequence("low", "high")).alias("last_day"))
    return ends.select(F.explode(F.array(*[F.date_sub("last_day", n - 1) for n in lengths])).alias("first_day"), "last_day")


def kpis_of_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period (first_day, last_day, both included): counts by status, distinct clients, median and 95th percentile of dispatch seconds.

    Counts are exact, the others estimates; percentiles are null where no order was dispatched.
    """
    days = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        F.hll_union_agg("clients").alias("clients"), F.kll_merge_agg_double("seconds").alias("seconds"))
    some = F.kll_sketch_get_n_double("seconds") > 0
    at = lambda p: F.when(some, F.kll_sketch_get_quantile_double("seconds", F.lit(p)))
    return merged.select(
        "first_day", "last_day", *COUNTS, F.coalesce(F.hll_sketch_estimate("clients"), F.lit(0)).cast("double").alias("clients"),
        at(0.5).alias("p50_s"), at(0.95).alias("p95_s"))
