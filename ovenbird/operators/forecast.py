"""Demand forecast per dough and ingredient for the week after the order history.

Model: seasonal naive with trend.  For each item and weekday, the mean daily units over the last
``weeks`` same weekdays, scaled by the growth of the last ``weeks`` weeks over the ``weeks`` before
(clamped to [0.5, 2]).  Days without orders count as zero; they need not be materialised because
the means divide sums by the fixed number of weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..sources.tables import Tables
from .reports import daily_item_units


def demand_forecast(t: Tables, weeks: int = 4, horizon_days: int = 7) -> DataFrame:
    """(kind, item_id, day, weekday, forecast_units) for each catalog item and each day of the next week."""
    last_day = t.pizza_orders.where(F.col("created_at").isNotNull()).agg(F.max(X.utc_day_number("created_at"))).first()[0]
    if last_day is None:
        return t.spark.createDataFrame([], "kind string, item_id bigint, day date, weekday int, forecast_units double")
    recent_start = last_day - 7 * weeks + 1
    prior_start = recent_start - 7 * weeks
    window = daily_item_units(t, since=prior_start).withColumn("_dn", F.datediff("day", F.lit(dt.date(1970, 1, 1))))
    recent = F.col("_dn") >= recent_start
    per_weekday = (
        window.where(recent)
        .groupBy("kind", "item_id", X.iso_weekday("day").alias("weekday"))
        .agg((F.sum("units") / F.lit(weeks)).alias("_mean"))
    )
    growth = window.groupBy("kind", "item_id").agg(
        F.sum(F.when(recent, F.col("units")).otherwise(0)).alias("_recent"),
        F.sum(F.when(~recent, F.col("units")).otherwise(0)).alias("_prior"),
    ).select(
        "kind",
        "item_id",
        F.when(F.col("_prior") > 0, F.least(F.greatest(F.col("_recent") / F.col("_prior"), F.lit(0.5)), F.lit(2.0)))
        .otherwise(F.lit(1.0))
        .alias("_growth"),
    )
    catalog = t.doughs.select(F.lit("dough").alias("kind"), F.col("id").alias("item_id")).unionByName(
        t.ingredients.select(F.lit("ingredient").alias("kind"), F.col("id").alias("item_id"))
    )
    start = dt.date(1970, 1, 1) + dt.timedelta(days=last_day + 1)
    days = [start + dt.timedelta(days=i) for i in range(horizon_days)]
    # The horizon is a fixed handful of dates: each catalog item gets one array element per date.
    horizon = F.array(*[F.lit(d) for d in days])
    future = catalog.select("kind", "item_id", F.explode(horizon).alias("day")).withColumn("weekday", X.iso_weekday("day"))
    return (
        future.join(per_weekday, ["kind", "item_id", "weekday"], "left")
        .join(growth, ["kind", "item_id"], "left")
        .select(
            "kind",
            "item_id",
            "day",
            "weekday",
            (F.coalesce("_mean", F.lit(0.0)) * F.coalesce("_growth", F.lit(1.0))).cast("double").alias("forecast_units"),
        )
    )
