"""Order intake: raw requests become pending orders with one dough line and one line per topping.

A request id may arrive several times; the earliest received copy counts.  A copy is rejected
whole when its client, dough or any topping is null or unknown.  Accepted copies get new order ids
above the largest existing one, in order of (received_at, request_id).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import dense_positions
from ..sources.tables import Tables, table_path
from .store import earlier_rows, exists, version_of, write_batch, write_table

REQUEST_FIELDS = ("received_at", "created_at", "client_id", "dough_id", "ingredient_ids")
DECISION_COLUMNS = ("request_id", "order_id", "accepted", "reason", "n_lines", *REQUEST_FIELDS)
LAST_WRITTEN = "request_rejects"  # of the tables of a run


def first_copies(requests: DataFrame) -> DataFrame:
    """One row per request id: the copy with the earliest received_at (a full, deterministic ordering)."""
    best = requests.groupBy("request_id").agg(F.min(F.struct(*REQUEST_FIELDS)).alias("_r"))
    return best.select("request_id", *[F.col(f"_r.{c}").alias(c) for c in REQUEST_FIELDS])


def validate_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason`` ('client', 'dough', 'ingredient' - the first failing) and ``n_lines``."""
    clients = t.patrons.select(F.col("id").alias("client_id")).where(F.col("client_id").isNotNull()).distinct()
    doughs = t.doughs.select(F.col("id").alias("dough_id"))
    known = t.ingredients.select(F.col("id").alias("_ingredient"), F.lit(True).alias("_known"))
    elements = requests.select("request_id", F.explode("ingredient_ids").alias("_ingredient"))
    bad_lists = (
        elements.join(known, "_ingredient", "left")
        .where(F.col("_known").isNull())
        .select("request_id")
        .distinct()
        .withColumn("_bad_ingredient", F.lit(True))
    )
    x = (
        requests.join(clients.withColumn("_client_ok", F.lit(True)), "client_id", "left")
        .join(doughs.withColumn("_dough_ok", F.lit(True)), "dough_id", "left")
        .join(bad_lists, "request_id", "left")
    )
    reason = (
        F.when(F.col("_client_ok").isNull(), F.lit("client"))
        .when(F.col("_dough_ok").isNull(), F.lit("dough"))
        .when(F.col("_bad_ingredient").isNotNull(), F.lit("ingredient"))
    )
    return (
        x.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("n_lines", F.when(F.col("accepted"), F.coalesce(F.size("ingredient_ids"), F.lit(0))).otherwise(F.lit(0)))
        .withColumn("n_lines", F.greatest(F.col("n_lines"), F.lit(0)).cast("int"))
        .drop("_client_ok", "_dough_ok", "_bad_ingredient")
    )


def number_orders(accepted: DataFrame, first_id: int) -> DataFrame:
    """order_id = first_id + rank of (received_at, request_id) among the accepted requests."""
    keyed = accepted.withColumn("_key", F.unix_micros("received_at"))
    ranked = dense_positions(keyed, [], "_key", ["request_id"], "_rank")
    return ranked.withColumn("order_id", (F.lit(first_id) + F.col("_rank")).cast("long")).drop("_key", "_rank")


def intake_decisions(t: Tables, requests: DataFrame | None = None, last_order_id: int | None = None) -> DataFrame:
    """Per distinct request id: (request_id, order_id, accepted, reason, n_lines) plus the request fields."""
    requests = t.order_requests if requests is None else requests
    if last_order_id is None:
        last_order_id = t.pizza_orders.agg(F.max("id")).first()[0] or 0
    # Not cached: the numbering pass and the write each recompute this batch's checks, which keeps a
    # long-running stream from piling up cached batches.
    checked = validate_requests(t, first_copies(requests))
    accepted = number_orders(checked.where("accepted"), last_order_id)
    rejected = checked.where(~F.col("accepted")).withColumn("order_id", F.lit(None).cast("long"))
    return accepted.unionByName(rejected)


def intake_outputs(decisions: DataFrame) -> dict[str, DataFrame]:
    """New rows for pizza_orders, order_doughs and order_ingredients, and the quarantined requests."""
    ok = decisions.where("accepted")
    return {
        "pizza_orders_added": ok.select(
            F.col("order_id").alias("id"),
            "client_id",
            F.lit(None).cast("long").alias("pizza_id"),
            "created_at",
            F.lit(None).cast("timestamp").alias("dispatched_at"),
            F.lit(None).cast("string").alias("delivery_status"),
        ),
        "order_doughs_added": ok.select("order_id", "dough_id"),
        "order_ingredients_added": ok.select("order_id", F.explode("ingredient_ids").alias("ingredient_id")),
        "request_rejects": decisions.where(~F.col("accepted")).select(
            "request_id", "reason", "client_id", "dough_id", "ingredient_ids", "created_at", "received_at"
        ),
    }


def ingest_orders(t: Tables, out_dir: str, requests: DataFrame | None = None, taken: DataFrame | None = None) -> DataFrame:
    """Run intake over a batch of requests and write its new rows under ``out_dir``.

    Returns the decisions as read back from the written result.  A rerun overwrites the same
    folder with the same rows, so nothing is written twice.  Requests whose ids are in ``taken``,
    the decisions of earlier runs, are left out.
    """
    last = None
    if taken is not None:
        requests = (t.order_requests if requests is None else requests).join(taken.select("request_id"), "request_id", "left_anti")
        if "order_id" in taken.columns:  # their orders need not be in the tables yet
            last = max(x or 0 for x in (taken.agg(F.max("order_id")).first()[0], t.pizza_orders.agg(F.max("id")).first()[0]))
    decisions = intake_decisions(t, requests, last)
    write_table(decisions.select(*DECISION_COLUMNS), out_dir, "intake_decisions")
    written = t.spark.read.parquet(f"{out_dir}/intake_decisions.parquet")
    for name, df in intake_outputs(written).items():
        write_table(df, out_dir, name)
    return read_decisions(t.spark, out_dir)


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "intake_decisions")).select("request_id", "order_id", "accepted", "reason", "n_lines")


def ingest_batch(t: Tables, out_dir: str, requests: DataFrame, batch: int, column: str, last_order_id: int | None = None) -> DataFrame:
    """Intake of one batch of requests in a chain of batches, written as partition ``column=batch`` of each table.

    Requests that an earlier batch has decided are ignored.  New order ids continue from ``last_order_id``, or from the
    largest one there is.  A replayed batch writes the same partition again.  Returns its decisions as written.
    """
    spark = t.spark
    seen = earlier_rows(spark, out_dir, "intake_decisions", "request_id bigint, order_id bigint", column, batch)
    if seen is not None:
        requests = requests.join(seen.select("request_id").distinct(), "request_id", "left_anti")
    decisions = intake_decisions(t, requests, last_order_id).select(*DECISION_COLUMNS)
    write_batch(decisions, out_dir, "intake_decisions", batch, column)
    written = spark.read.schema(decisions.schema.add(column, "long")).parquet(table_path(out_dir, "intake_decisions")).where(F.col(column) == batch).drop(column)
    for name, df in intake_outputs(written).items():
        write_batch(df, out_dir, name, batch, column)
    return written


def ingest_once(t: Tables, root: str) -> DataFrame:
    """``ingest_orders`` under ``root``, in a folder named for the tables as they are now.

    A rerun over the same tables finds the finished run and writes nothing; one that was stopped is run again.
    """
    paths = [table_path(t.folder, name) for name in ("order_requests", "patrons", "doughs", "ingredients", "pizza_orders")]
    versions = ";".join(f"{path} {version_of(t.spark, path)}" for path in paths)
    folder = f"{root}/{hashlib.sha256(versions.encode()).hexdigest()[:32]}"
    if exists(t.spark, f"{table_path(folder, LAST_WRITTEN)}/_SUCCESS"):
        return read_decisions(t.spark, folder)
    return ingest_orders(t, folder)


# Reference SQL of intake over the whole request table.
INTAKE_ORDERS_SQL = """
WITH r AS (
    SELECT * FROM order_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, created_at NULLS FIRST, client_id NULLS FIRST,
                                                                 dough_id NULLS FIRST) = 1
),
cat AS (SELECT list(id) AS ids FROM ingredients),
v AS (
    SELECT r.request_id, r.received_at, r.ingredient_ids,
           CASE WHEN r.client_id IS NULL OR r.client_id NOT IN (SELECT id FROM patrons WHERE id IS NOT NULL) THEN 'client'
                WHEN r.dough_id IS NULL OR r.dough_id NOT IN (SELECT id FROM doughs) THEN 'dough'
                WHEN len(list_filter(coalesce(r.ingredient_ids, CAST([] AS BIGINT[])),
                                     lambda x: x IS NULL OR NOT list_contains(cat.ids, x))) > 0 THEN 'ingredient'
           END AS reason
    FROM r, cat
)
SELECT request_id,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM pizza_orders)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, request_id) END AS order_id,
       reason IS NULL AS accepted, reason,
       CAST(CASE WHEN reason IS NULL THEN coalesce(len(ingredient_ids), 0) ELSE 0 END AS INTEGER) AS n_lines
FROM v
"""
