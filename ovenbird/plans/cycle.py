"""The scheduled shop cycle: take in the requests, fulfil pending orders, replenish, refresh reports.

Each step reads the tables as the previous step left them (``store.overlay``) and writes its own
changes into its own sub-folder of the run, so a failed cycle is rerun from the start over the same
inputs with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.inventory import DOCUMENTED, new_unit_rows, replenish_plan
from ..operators.reports import order_details, order_kpis, with_lines_of
from ..schemas import DELIVERED, NOT_DELIVERED
from ..sources.tables import Tables, table_path
from .fulfil import fulfil, fulfilment_changes, replenish_stock
from .intake import ingest_batch, ingest_orders
from .store import earlier_rows, overlay, read_changes, write_batch, write_table


def daily_shop_cycle(t: Tables, now, run_dir: str, max_missing: int = 2, mode: str = DOCUMENTED, earlier_runs: tuple[str, ...] = ()) -> DataFrame:
    """Run the cycle and return a summary: (step, measure, value).

    Requests that a run in ``earlier_runs`` (their ``run_dir``) has decided aren't taken in again.
    """
    spark = t.spark
    decided = [f"{run}/intake/intake_decisions.parquet" for run in earlier_runs]
    taken = spark.read.schema("request_id bigint, order_id bigint").parquet(*decided) if decided else None
    intake = ingest_orders(t, f"{run_dir}/intake", taken=taken)
    after_intake = overlay(t, f"{run_dir}/intake")
    done = fulfil(after_intake, now, f"{run_dir}/fulfil", max_missing)
    stocked = replenish_stock(done.tables, f"{run_dir}/replenish", mode)
    write_table(order_details(stocked.tables), f"{run_dir}/reports", "order_details")
    write_table(order_kpis(stocked.tables), f"{run_dir}/reports", "order_kpis")

    measures = [
        intake.groupBy(F.lit("intake").alias("step"), F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("measure"))
        .agg(F.count(F.lit(1)).alias("value")),
        done.settled.groupBy(F.lit("fulfil").alias("step"), F.col("delivery_status").alias("measure")).agg(
            F.count(F.lit(1)).alias("value")
        ),
        stocked.plan.groupBy(F.lit("replenish").alias("step"), F.concat(F.col("kind"), F.lit("_units_added")).alias("measure")).agg(
            F.sum("units_added").alias("value")
        ),
        spark.read.parquet(f"{run_dir}/reports/order_details.parquet").select(
            F.lit("reports").alias("step"), F.lit("order_details_rows").alias("measure"), F.lit(1).alias("value")
        ).groupBy("step", "measure").agg(F.count(F.lit(1)).alias("value")),
    ]
    out = measures[0]
    for m in measures[1:]:
        out = out.unionByName(m)
    return out.select("step", "measure", F.col("value").cast("long").alias("value"))


DAYS_SCHEMA = "day date, accepted bigint, rejected bigint, delivered bigint, not_delivered bigint, units_supplied bigint"
STEPS = 3  # of a day: intake, fulfilment, replenishment


def catch_up_shop_days(t: Tables, folder: str, max_missing: int = 2, mode: str = DOCUMENTED) -> DataFrame:
    """Run the cycle for every day on which requests were received, each day on the tables that the last one left.

    Returns one row per day: accepted and rejected requests, delivered and not delivered orders, and units supplied.
    ``folder`` holds the chain of runs: the changes of every day as partitions of the change tables, the requests decided so
    far, and last the day's row, by which a later call knows that the day is finished.  So a call after a stop begins
    again with the day that was under way, and new requests only need another call.
    """
    spark = t.spark
    number = X.utc_day_number("received_at")
    days = sorted(r.n for r in t.order_requests.select(number.alias("n")).where("n IS NOT NULL").distinct().collect())
    for day in days:
        finished = earlier_rows(spark, folder, "shop_days", DAYS_SCHEMA, "step", (day + 1) * STEPS)
        if finished is None or finished.where(F.col("step") == day * STEPS).isEmpty():
            _shop_day(t, folder, day, t.order_requests.where(number <= day), max_missing, mode)
    rows = earlier_rows(spark, folder, "shop_days", DAYS_SCHEMA, "step", (days[-1] + 1) * STEPS if days else 0)
    return spark.createDataFrame([], DAYS_SCHEMA) if rows is None else rows.drop("step")


def _shop_day(t: Tables, folder: str, day: int, requests: DataFrame, max_missing: int, mode: str) -> None:
    spark, step = t.spark, day * STEPS
    date = dt.date(1970, 1, 1) + dt.timedelta(days=day)
    now = dt.datetime.combine(date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    taken_in = ingest_batch(overlay(t, folder, before=step), folder, requests, step, "step")

    allocation, changes = fulfilment_changes(overlay(t, folder, before=step + 1), now, max_missing)
    for name, df in changes.items():
        write_batch(df, folder, name, step + 1, "step")
    allocation.release()
    settled = read_changes(spark, table_path(folder, "pizza_orders_changed"), "pizza_orders", ["id", "delivery_status"], "step").where(F.col("step") == step + 1)

    plan = replenish_plan(overlay(t, folder, before=step + 2), mode).select("kind", "item_id", "target", "units_added")
    write_batch(plan, folder, "replenish_plan", step + 2, "step")
    plan = earlier_rows(spark, folder, "replenish_plan", "kind string, item_id bigint, target int, units_added bigint", "step", step + 3).where(F.col("step") == step + 2)
    for stock, df in new_unit_rows(overlay(t, folder, before=step + 2), plan.drop("step")).items():
        write_batch(df, folder, f"{stock}_added", step + 2, "step")

    after = overlay(t, folder, before=step + 3)
    ids = settled.select(F.col("id").alias("order_id"))  # every order that the day took in or decided is settled
    listed = with_lines_of(after, ids).with_tables(pizza_orders=after.pizza_orders.join(settled.select("id"), "id", "left_semi"))
    write_batch(order_details(listed), folder, "order_details", step, "step")
    write_batch(order_kpis(after), folder, "order_kpis", step, "step")

    accepted = taken_in.agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).first()
    decided = {r.delivery_status: r["count"] for r in settled.groupBy("delivery_status").count().collect()}
    supplied = plan.agg(F.sum("units_added")).first()[0] or 0
    row = (date, accepted.yes, accepted.no, decided.get(DELIVERED, 0), decided.get(NOT_DELIVERED, 0), supplied)
    write_batch(spark.createDataFrame([row], DAYS_SCHEMA), folder, "shop_days", step, "step")
