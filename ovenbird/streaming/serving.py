"""Fulfilment as orders arrive: every order is decided once, in order of arrival, against the stock left then.

A batch needs little of what came before: how many units of each item are free, how many have been used, and the last
ids given out.  This state is a row per item on the menu, written after every batch under the batch's number, so a
batch that is replayed after a stop begins from the same state and writes the same rows.  Which units an order
takes follows from their positions in the order of use, without reading the stock tables again.

Supply events cut a batch into pieces.  Decisions go by order id alone, so they don't depend on where
batches or pieces begin.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ranking import dense_positions, prefix_sum
from ..operators.allocation import allocate, free_unit_counts, pizza_numbers
from ..operators.inventory import catalog_ids, expand_units, free_units, union_all, usable_targets
from ..plans.fulfil import largest_pizza_id
from ..plans.intake import REQUEST_FIELDS, ingest_batch, intake_outputs
from ..plans.store import exists, write_batch, write_table
from ..schemas import KINDS, SCHEMAS
from ..sources.tables import Tables, table_path
from .jobs import start_query

SHOP_EVENTS_SCHEMA = (
    "kind string, ts timestamp, request_id bigint, client_id bigint, dough_id bigint, "
    "ingredient_ids array<bigint>, created_at timestamp, received_at timestamp"
)
OUTCOMES_SCHEMA = "order_id bigint, delivery_status string, outcome string, pizza_id bigint, step int, dispatched_at timestamp"
POSITIONS_SCHEMA = "kind string, item_id bigint, position bigint, unit_id bigint"
ITEMS_SCHEMA = "kind string, item_id bigint, free bigint, served bigint"
PIECES_PER_BATCH = 1_000_000_000  # far more than the supply events that a batch can hold
ITEM = ["kind", "item_id"]
LINES = ("order_doughs", "order_ingredients")  # rows that name an order id not given out yet count once it is


@dataclass
class Counters:
    """The last ids given out, and the supply events so far."""

    order: int
    pizza: int
    dough: int
    ingredient: int
    supplies: int = 0


@dataclass
class State:
    items: DataFrame  # kind, item_id, free (units left) and served (units used so far)
    counters: Counters


def _save_state(spark: SparkSession, folder: str, name: str, state: State) -> State:
    """Write a state and return it as read back; the counters, written last, show that it is complete."""
    items = write_table(state.items.select("kind", "item_id", "free", "served").coalesce(1), f"{folder}/state/{name}", "items")
    write_table(spark.createDataFrame([vars(state.counters)], "order long, pizza long, dough long, ingredient long, supplies long"), f"{folder}/state/{name}", "counters")
    return State(spark.read.schema(ITEMS_SCHEMA).parquet(items), state.counters)


def _saved_state(spark: SparkSession, folder: str, name: str) -> State | None:
    counters, items = (table_path(f"{folder}/state/{name}", n) for n in ("counters", "items"))
    if not exists(spark, f"{counters}/_SUCCESS"):
        return None
    return State(spark.read.schema(ITEMS_SCHEMA).parquet(items), Counters(**spark.read.parquet(counters).first().asDict()))


def _written(spark: SparkSession, folder: str, name: str, schema: str, piece: int) -> DataFrame:
    return spark.read.schema(f"{schema}, piece bigint").parquet(table_path(folder, name)).where(F.col("piece") == piece).drop("piece")


def _serve(t: Tables, folder: str, piece: int, name: str, state: State, serve_by: str, now, max_missing: int) -> State:
    """Decide the pending orders of ``t`` from ``state``, write what they change and return the state after them."""
    spark = t.spark
    a = allocate(t, max_missing, serve_by=serve_by, on_hand=state.items.select(*ITEM, F.col("free").alias("on_hand")))
    decided = a.orders.join(pizza_numbers(a), "order_id", "left").select(
        "order_id", "delivery_status", "outcome", (F.col("pizza_no") + state.counters.pizza).cast("long").alias("pizza_id"),
        F.lit(state.counters.supplies).cast("int").alias("step"), F.lit(now).cast("timestamp").alias("dispatched_at"))
    write_batch(decided, folder, "outcomes", piece, "piece")
    decided = _written(spark, folder, "outcomes", OUTCOMES_SCHEMA, piece)
    made = decided.where("pizza_id IS NOT NULL")

    takes = a.lines.where("take > 0").join(made.select("order_id", "pizza_id"), "order_id").join(state.items, ITEM)
    first = F.col("served") + F.col("before") + 1
    used = takes.select("kind", "item_id", "pizza_id", F.explode(F.sequence(first, first + F.col("take") - 1)).alias("position"))
    positions = spark.read.schema(f"{POSITIONS_SCHEMA}, piece bigint").parquet(table_path(folder, "positions")).where(F.col("piece") < piece)
    units = used.join(positions, [*ITEM, "position"]).persist()
    for kind, (_, stock, *_) in KINDS.items():
        write_batch(units.where(F.col("kind") == kind).select(F.col("unit_id").alias("id"), "pizza_id"), folder, f"{stock}_changed", piece, "piece")
    units.unpersist()
    write_batch(made.select(F.col("pizza_id").alias("id"), F.col("dispatched_at").alias("created_at")), folder, "pizzas_added", piece, "piece")
    write_batch(decided.select(F.col("order_id").alias("id"), "delivery_status", "pizza_id", "dispatched_at"), folder, "pizza_orders_changed", piece, "piece")

    taken = a.lines.groupBy(*ITEM).agg(F.sum("take").alias("taken"))
    left = state.items.join(taken, ITEM, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    items = left.select(*ITEM, (F.col("free") - F.col("taken")).alias("free"), (F.col("served") + F.col("taken")).alias("served"))
    last_pizza = max(state.counters.pizza, made.agg(F.max("pizza_id")).first()[0] or 0)
    return _save_state(spark, folder, name, State(items, replace(state.counters, pizza=last_pizza)))


def _supply(t: Tables, folder: str, piece: int, name: str, state: State) -> State:
    """Append units up to every target, to be used after those there are."""
    spark, counters = t.spark, replace(state.counters, supplies=state.counters.supplies + 1)
    short = state.items.join(usable_targets(t), ITEM).where("target > free").withColumn("added", (F.col("target") - F.col("free")).cast("long"))
    short = prefix_sum(short, ["kind"], ["item_id"], "added", "before", "item_id")
    short = spark.read.parquet(write_table(short.withColumn("next", F.col("free") + F.col("served")), f"{folder}/state/{name}", "supplied"))
    units = expand_units(short.select(*ITEM, "next", "before", "added"), "added")
    for kind, (_, stock, _, _, item) in KINDS.items():
        last = getattr(counters, kind)
        mine = units.where(F.col("kind") == kind).withColumn("id", (last + F.col("before") + F.col("unit_no")).cast("long"))
        write_batch(mine.select("id", F.col("item_id").alias(item), F.lit(None).cast("long").alias("pizza_id")), folder, f"{stock}_added", piece, "piece")
    ids = F.when(F.col("kind") == "dough", counters.dough).otherwise(counters.ingredient)
    write_batch(units.select(*ITEM, (F.col("next") + F.col("unit_no")).alias("position"), (ids + F.col("before") + F.col("unit_no")).cast("long").alias("unit_id")), folder, "positions", piece, "piece")
    added = {r.kind: r.n for r in short.groupBy("kind").agg(F.sum("added").alias("n")).collect()}
    counters = replace(counters, dough=counters.dough + added.get("dough", 0), ingredient=counters.ingredient + added.get("ingredient", 0))
    items = state.items.join(short.select(*ITEM, "added"), ITEM, "left").select(*ITEM, (F.col("free") + F.coalesce("added", F.lit(0))).alias("free"), "served")
    return _save_state(spark, folder, name, State(items, counters))


def _begin(t: Tables, folder: str, now, max_missing: int) -> None:
    """Rank the free units of every item in the order of use, and decide the orders that were pending before the stream."""
    units = union_all([free_units(t, kind) for kind in KINDS])
    write_batch(dense_positions(units, ITEM, "unit_id", [], "position").select(*ITEM, "position", "unit_id"), folder, "positions", -2, "piece")
    free = free_unit_counts(_written(t.spark, folder, "positions", POSITIONS_SCHEMA, -2))
    menu = union_all([catalog_ids(t, kind).withColumn("kind", F.lit(kind)) for kind in KINDS])
    items = menu.join(free, ITEM, "left").select(*ITEM, F.coalesce("on_hand", F.lit(0)).alias("free"), F.lit(0).cast("long").alias("served"))
    largest = lambda name: t[name].agg(F.max("id")).first()[0] or 0
    counters = Counters(largest("pizza_orders"), largest_pizza_id(t), largest("stock_doughs"), largest("stock_ingredients"))
    for lines in LINES:
        write_table(t[lines].where(F.col("order_id") > counters.order), f"{folder}/state", f"{lines}_ahead")
    _serve(t, folder, -1, "start", State(items, counters), "placement", now, max_missing)


def stream_fulfil(
    t: Tables, events: DataFrame, out_dir: str, checkpoint: str, max_missing: int = 2, processing_time: str | None = None, now=None
) -> StreamingQuery:
    """Decide orders as they arrive, taking supply in between.

    ``events`` carries order requests (``kind = 'order'``) and supply events (``kind = 'supply'``), both stamped with
    ``ts``, in that order.  Orders pending in ``t`` are decided first, as of ``now``.  A supply event comes before the orders of
    its instant.  Changes are written as partitions of the change tables, which ``store.overlay`` applies.
    """
    spark = t.spark
    if _saved_state(spark, out_dir, "start") is None:
        _begin(t, out_dir, now, max_missing)

    def take_in(part: DataFrame, piece: int, state: State) -> tuple[Tables, Counters]:
        """Turn requests into orders; the tables with these alone, and the counters after them."""
        written = ingest_batch(t, out_dir, part, piece, "piece", state.counters.order)
        new = intake_outputs(written)
        last = written.agg(F.max("order_id")).first()[0] or state.counters.order
        lines = {n: new[f"{n}_added"].unionByName(spark.read.schema(SCHEMAS[n]).parquet(table_path(f"{out_dir}/state", f"{n}_ahead"))) for n in LINES}
        return t.with_tables(pizza_orders=new["pizza_orders_added"], **lines), replace(state.counters, order=last)

    def process(batch: DataFrame, batch_id: int) -> None:
        state = _saved_state(spark, out_dir, "start" if batch_id == 0 else f"batch-{batch_id - 1}")
        piece = batch_id * PIECES_PER_BATCH
        marks = [r.ts for r in batch.where("kind = 'supply'").select("ts").distinct().orderBy("ts").collect()]
        orders = batch.where("kind = 'order'").persist()
        for begin, end in zip([None, *marks], [*marks, None]):
            if begin is not None:
                state = _supply(t, out_dir, piece, f"piece-{piece}", state)
                piece += 1
            part = orders.where((F.lit(begin).isNull() | (F.col("ts") >= F.lit(begin))) & (F.lit(end).isNull() | (F.col("ts") < F.lit(end))))
            last = part.agg(F.max("ts")).first()[0]
            if last is not None:
                new, counters = take_in(part.select("request_id", *REQUEST_FIELDS), piece, state)
                state = _serve(new, out_dir, piece, f"piece-{piece}", replace(state, counters=counters), "arrival", last, max_missing)
                piece += 1
        _save_state(spark, out_dir, f"batch-{batch_id}", state)
        orders.unpersist()

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return start_query(writer, processing_time)


def outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every order decided so far: order_id, delivery_status, outcome, pizza_id, step (supply events before it) and dispatched_at."""
    return spark.read.schema(OUTCOMES_SCHEMA).parquet(table_path(out_dir, "outcomes"))
