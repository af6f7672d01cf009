"""Reports over orders, clients and stock: the order list, KPIs, latency and time series.

Line tables are aggregated per order before they meet the orders table, and small catalogs are
joined last, so every join is either between two pre-aggregated sides or against a table the
adaptive planner can broadcast after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions.ranking import dense_positions
from ..schemas import DELIVERED, KINDS, NOT_DELIVERED
from ..sources.tables import Tables
from .inventory import union_all, unit_counts
from .quality import ingredient_usage, perfect_orders

def empty_longs():
    return F.array().cast("array<bigint>")


def empty_strings():
    return F.array().cast("array<string>")


# ---------------------------------------------------------------------------- order list

def order_lines_folded(t: Tables) -> DataFrame:
    """Per order id found in the line tables: sorted dough_ids, ingredient_ids and ingredient_names."""
    names = t.ingredients.select(F.col("id").alias("ingredient_id"), F.col("name").alias("_name"))
    ingr = (
        t.order_ingredients.join(names, "ingredient_id", "left")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(F.struct("ingredient_id", "_name"))).alias("_items"))
        .select(
            "order_id",
            F.transform("_items", lambda x: x["ingredient_id"]).alias("ingredient_ids"),
            F.transform(F.filter("_items", lambda x: x["_name"].isNotNull()), lambda x: x["_name"]).alias("ingredient_names"),
        )
    )
    dough = t.order_doughs.groupBy("order_id").agg(F.sort_array(F.collect_list("dough_id")).alias("dough_ids"))
    return dough.join(ingr, "order_id", "full")


def with_lines_of(t: Tables, order_ids: DataFrame) -> Tables:
    """The tables with only the order lines of ``order_ids``, so that no others are grouped."""
    return t.with_tables(**{name: t[name].join(order_ids, "order_id", "left_semi") for name in ("order_doughs", "order_ingredients")})


def order_details(t: Tables) -> DataFrame:
    """One row per order: client name, status, times, dough and ingredient lists."""
    clients = t.patrons.select(F.col("id").alias("client_id"), X.full_name("name", "surname").alias("client_name"))
    return (
        t.pizza_orders.select(F.col("id").alias("order_id"), "client_id", "delivery_status", "created_at", "dispatched_at")
        .join(clients, "client_id", "left")
        .join(order_lines_folded(t), "order_id", "left")
        .select(
            "order_id",
            "client_id",
            "client_name",
            "delivery_status",
            "created_at",
            "dispatched_at",
            F.coalesce("dough_ids", empty_longs()).alias("dough_ids"),
            F.coalesce("ingredient_ids", empty_longs()).alias("ingredient_ids"),
            F.coalesce("ingredient_names", empty_strings()).alias("ingredient_names"),
        )
    )


def order_ingredient_lists(t: Tables) -> DataFrame:
    """Each order's ingredient lines folded into one ascending list (empty, not null, when none)."""
    lists = t.order_ingredients.groupBy("order_id").agg(F.sort_array(F.collect_list("ingredient_id")).alias("ingredient_ids"))
    return (
        t.pizza_orders.select(F.col("id").alias("order_id"))
        .join(lists, "order_id", "left")
        .select("order_id", F.coalesce("ingredient_ids", empty_longs()).alias("ingredient_ids"))
        .withColumn("n_units", F.size("ingredient_ids"))
    )


def order_log(t: Tables) -> DataFrame:
    """One audit line per order in the wording the ordering routine announces new orders with."""
    folded = order_lines_folded(t)
    joined = t.pizza_orders.select(F.col("id").alias("order_id"), "client_id").join(folded, "order_id", "left")
    as_text = lambda c: F.array_join(F.coalesce(F.col(c), empty_longs()).cast("array<string>"), ",")
    message = F.format_string(
        "Client with id %s just ordered a pizza! (Dough: %s; Ingredients: %s)",
        F.col("client_id").cast("string"),
        as_text("dough_ids"),
        as_text("ingredient_ids"),
    )
    return joined.select("order_id", message.alias("message"))


def latest_orders(t: Tables, n: int = 20, offset: int = 0) -> DataFrame:
    """The newest page of the order list: ranks offset+1 .. offset+n by (created_at desc, id desc), nulls last."""
    o = t.pizza_orders.select(F.col("id").alias("order_id"), "client_id", "created_at", "delivery_status")
    order = [F.col("created_at").desc_nulls_last(), F.col("order_id").desc()]
    top = o.orderBy(*order).limit(offset + n)  # planned as a distributed top-k
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("rank") > offset).select("rank", "order_id", "client_id", "created_at", "delivery_status")


def client_order_lookup(t: Tables, client_id: int = 1) -> DataFrame:
    """All orders of one client (an equality filter, pushed down to the scan)."""
    return t.pizza_orders.where(F.col("client_id") == F.lit(client_id)).select(
        F.col("id").alias("order_id"), "created_at", "delivery_status", "pizza_id"
    )


def pending_orders(t: Tables, now) -> DataFrame:
    """Orders awaiting a decision, with whole seconds waited (rounded down) at ``now``."""
    waited = F.floor((F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("created_at")) / F.lit(1_000_000))
    return t.pizza_orders.where(F.col("delivery_status").isNull()).select(
        F.col("id").alias("order_id"), "client_id", "created_at", waited.cast("long").alias("age_seconds")
    )


# ---------------------------------------------------------------------------- KPIs

def kpi_counts(perfect_flag: str = "_perfect"):
    s = F.col("delivery_status")
    delivered = F.count_if(s == DELIVERED)
    denied = F.count_if(s == NOT_DELIVERED)
    return [
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(s.isNull()).cast("long").alias("pending"),
        delivered.cast("long").alias("delivered"),
        denied.cast("long").alias("not_delivered"),
        F.count_if(s.isNotNull() & ~s.isin(DELIVERED, NOT_DELIVERED)).cast("long").alias("invalid"),
        F.count_if(F.col(perfect_flag)).cast("long").alias("perfect"),
    ]


def _with_rates(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "delivery_rate", F.try_divide(F.col("delivered").cast("double"), (F.col("delivered") + F.col("not_delivered")).cast("double"))
    ).withColumn("perfect_rate", F.try_divide(F.col("perfect").cast("double"), F.col("delivered").cast("double")))


def orders_with_perfect(t: Tables) -> DataFrame:
    perfect = perfect_orders(t).withColumn("_perfect", F.lit(True))
    return (
        t.pizza_orders.withColumnRenamed("id", "order_id")
        .join(perfect, "order_id", "left")
        .withColumn("_perfect", F.coalesce("_perfect", F.lit(False)))
    )


def order_kpis(t: Tables, by=()) -> DataFrame:
    """Headline KPIs (counts by status, perfect pizzas, delivery and perfect rates), optionally grouped."""
    o = orders_with_perfect(t)
    if by:
        return _with_rates(o.groupBy(*by).agg(*kpi_counts()))
    return _with_rates(o.agg(*kpi_counts()))


def daily_kpis(t: Tables) -> DataFrame:
    """The headline KPIs per UTC day of order creation (null day for orders without a time)."""
    o = orders_with_perfect(t).withColumn("day", X.utc_date("created_at"))
    return _with_rates(o.groupBy("day").agg(*kpi_counts()))


def kpis_by_dough(t: Tables) -> DataFrame:
    """The headline KPIs per requested dough; orders without exactly one dough line share a null row."""
    one = t.order_doughs.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"), F.min("dough_id").alias("_d"))
    dough = one.select("order_id", F.when(F.col("_n") == 1, F.col("_d")).alias("dough_id"))
    o = orders_with_perfect(t).join(dough, "order_id", "left")
    return _with_rates(o.groupBy("dough_id").agg(*kpi_counts()))


# ---------------------------------------------------------------------------- dispatch latency

def _latencies(t: Tables) -> DataFrame:
    return t.pizza_orders.where(
        F.col("delivery_status").isin(DELIVERED, NOT_DELIVERED) & F.col("created_at").isNotNull() & F.col("dispatched_at").isNotNull()
    ).select(F.col("id").alias("order_id"), "delivery_status", X.utc_date("created_at").alias("day"), X.seconds_between("created_at", "dispatched_at").alias("seconds"))


def exact_percentiles(df: DataFrame, group: list[str], value: str, tie: str, probs: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks, per group.

    Rows are ranked within their group by a distributed two-level ranking.  One join picks the rows at
    all needed ranks; no group is ever gathered into one task.
    """
    place = {name: (F.col("_n") - 1) * F.lit(p) for name, p in probs.items()}
    low = {name: (F.floor(h) + 1).cast("long") for name, h in place.items()}
    high = {name: (F.ceil(h) + 1).cast("long") for name, h in place.items()}
    ranks = F.array_distinct(F.array(*low.values(), *high.values()))
    needed = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).select(*group, "_n", F.explode(ranks).alias("_pos"))
    found = needed.join(dense_positions(df, group, value, [tie], "_pos").select(*group, "_pos", value), [*group, "_pos"])

    def at(rank):
        return F.max(F.when(F.col("_pos") == rank, F.col(value)))

    return found.groupBy(*group, "_n").agg(
        *[(at(low[n]) + (h - F.floor(h)) * (at(high[n]) - at(low[n]))).alias(n) for n, h in place.items()]
    )


def dispatch_latency(t: Tables) -> DataFrame:
    """Seconds from placement to dispatch per final status: count, mean, median, p95 and max."""
    lat = _latencies(t)
    basic = lat.groupBy("delivery_status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.avg("seconds").alias("mean_s"), F.max("seconds").alias("max_s")
    )
    pct = exact_percentiles(lat, ["delivery_status"], "seconds", "order_id", {"median_s": 0.5, "p95_s": 0.95})
    return basic.join(pct.drop("_n"), "delivery_status", "left").select(
        "delivery_status", "orders", "mean_s", "median_s", "p95_s", "max_s"
    )


# ---------------------------------------------------------------------------- time series

def time_bucket(ts, grain: str):
    """Start of the UTC hour, day, ISO week (Monday) or month holding a timestamp."""
    if grain == "hour":
        hours = F.floor(F.unix_micros(X.col(ts)) / F.lit(X.MICROS_PER_HOUR))
        return F.timestamp_micros((hours * F.lit(X.MICROS_PER_HOUR)).cast("long"))
    day = X.utc_date(ts)
    if grain == "day":
        return day
    if grain == "week":
        return X.iso_week_start(day)
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unknown grain {grain!r}")


def orders_over_time(t: Tables, grain: str = "day") -> DataFrame:
    """Order counts per UTC time bucket (hour, day, week or month) and status label: the dashboard chart."""
    o = t.pizza_orders.where(F.col("created_at").isNotNull())
    name = "day" if grain == "day" else grain
    return o.groupBy(time_bucket("created_at", grain).alias(name), X.status_label().alias("status")).agg(
        F.count(F.lit(1)).cast("long").alias("orders")
    )


def hourly_order_profile(t: Tables) -> DataFrame:
    """Order counts by ISO weekday and UTC hour of creation."""
    o = t.pizza_orders.where(F.col("created_at").isNotNull())
    return o.groupBy(
        X.iso_weekday(X.utc_date("created_at")).alias("weekday"), X.utc_hour("created_at").alias("hour")
    ).agg(F.count(F.lit(1)).cast("long").alias("orders"))


def ingredient_trend(t: Tables) -> DataFrame:
    """Units of each catalog ingredient ordered per ISO week (Monday, UTC) of order creation."""
    orders = t.pizza_orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), X.iso_week_start(X.utc_date("created_at")).alias("week")
    )
    lines = t.order_ingredients.join(t.ingredients.select(F.col("id").alias("ingredient_id")), "ingredient_id", "left_semi")
    return (
        lines.groupBy("order_id", "ingredient_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(orders, "order_id", "inner")
        .groupBy("week", "ingredient_id")
        .agg(F.sum("_n").cast("long").alias("units"))
    )


def daily_item_units(t: Tables, since: int | None = None) -> DataFrame:
    """Units ordered per (kind, catalog item, UTC day) on days with at least one unit.

    With ``since``, a day number, only orders from that day on count, and only their lines are grouped.
    """
    placed = t.pizza_orders.where(F.col("created_at").isNotNull())
    if since is not None:
        placed = placed.where(F.col("created_at") >= F.timestamp_seconds(F.lit(since * 86400)))
        t = with_lines_of(t, placed.select(F.col("id").alias("order_id")))
    orders = placed.select(F.col("id").alias("order_id"), X.utc_date("created_at").alias("day"))
    frames = []
    for kind, (catalog, _, lines, _, item) in KINDS.items():
        per_order = (
            t[lines]
            .join(t[catalog].select(F.col("id").alias(item)), item, "left_semi")
            .groupBy("order_id", item)
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        frames.append(
            per_order.join(orders, "order_id", "inner")
            .groupBy(F.col(item).alias("item_id"), "day")
            .agg(F.sum("_n").cast("long").alias("units"))
            .withColumn("kind", F.lit(kind))
        )
    return union_all(frames)


def target_recommendation(t: Tables, p: float = 0.95) -> DataFrame:
    """A supply target per catalog item: ceiling of the p-percentile of its daily ordered units.

    Days run from the first to the last order date; days without units count as 0.  Only days
    with units are materialised: the zeros are all at the bottom of the sorted values, so the
    percentile is read from the non-zero days shifted by the number of zero days.
    """
    span = t.pizza_orders.where(F.col("created_at").isNotNull()).agg(
        (F.max(X.utc_day_number("created_at")) - F.min(X.utc_day_number("created_at")) + 1).alias("days")
    )
    days = span.first()["days"] or 0
    catalog = union_all(
        [t[c].select(F.lit(k).alias("kind"), F.col("id").alias("item_id")) for k, (c, *_r) in KINDS.items()]
    )
    daily = daily_item_units(t)
    w = Window.partitionBy("kind", "item_id").orderBy("units", "day")  # at most one row per day of the span per item
    ranked = daily.withColumn("_pos", F.row_number().over(w))
    nonzero = daily.groupBy("kind", "item_id").agg(F.count(F.lit(1)).alias("_nz"))
    h = F.lit((days - 1) * p) if days > 0 else F.lit(None).cast("double")
    base = catalog.join(nonzero, ["kind", "item_id"], "left").select(
        "kind", "item_id", (F.lit(days) - F.coalesce("_nz", F.lit(0))).alias("_zeros"), h.alias("_h")
    )
    # 1-based positions in the full sorted list of daily values, and their positions among non-zero days.
    base = base.withColumn("_lo", F.floor("_h") + 1).withColumn("_hi", F.ceil("_h") + 1)
    val = lambda pos: F.when(F.col(pos) <= F.col("_zeros"), F.lit(0))
    base = base.withColumn("_lo_nz", F.col("_lo") - F.col("_zeros")).withColumn("_hi_nz", F.col("_hi") - F.col("_zeros"))
    lo = ranked.select("kind", "item_id", F.col("_pos").alias("_lo_nz"), F.col("units").alias("_vlo"))
    hi = ranked.select("kind", "item_id", F.col("_pos").alias("_hi_nz"), F.col("units").alias("_vhi"))
    x = base.join(lo, ["kind", "item_id", "_lo_nz"], "left").join(hi, ["kind", "item_id", "_hi_nz"], "left")
    vlo = F.coalesce(val("_lo"), F.col("_vlo")).cast("double")
    vhi = F.coalesce(val("_hi"), F.col("_vhi")).cast("double")
    p95 = vlo + (F.col("_h") - F.floor("_h")) * (vhi - vlo)
    return x.select("kind", "item_id", p95.alias("p95_daily"), F.ceil(p95).cast("long").alias("target"))


# ---------------------------------------------------------------------------- clients

def client_order_stats(t: Tables) -> DataFrame:
    """Per patron: orders, delivered orders, first and last order time (patrons without orders included)."""
    per_client = t.pizza_orders.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("delivery_status") == DELIVERED).cast("long").alias("delivered"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    return (
        t.patrons.select(F.col("id").alias("client_id"))
        .join(per_client, "client_id", "left")
        .select(
            "client_id",
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
            "first_order_at",
            "last_order_at",
        )
    )


def top_clients(t: Tables, k: int = 10) -> DataFrame:
    """The k clients with most orders (client ids as recorded), ranked by orders desc then id."""
    counts = t.pizza_orders.groupBy("client_id").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    order = [F.col("orders").desc(), F.col("client_id").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "client_id", "orders")


def client_cohorts(t: Tables) -> DataFrame:
    """Monthly retention: distinct clients per first-order month and months since then."""
    months = (
        t.pizza_orders.where(F.col("created_at").isNotNull())
        .select("client_id", F.trunc(X.utc_date("created_at"), "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (
        months.join(first, "client_id", "inner")
        .groupBy("cohort_month", offset.cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).cast("long").alias("clients"))
    )


# ---------------------------------------------------------------------------- pizzas and stock use

def pizza_contents(t: Tables) -> DataFrame:
    """Each pizza traced to its order(s) and the stock units it consumed."""
    orders = t.pizza_orders.where(F.col("pizza_id").isNotNull()).groupBy("pizza_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("id").alias("order_id")
    )
    dough_units = (
        t.stock_doughs.where(F.col("pizza_id").isNotNull())
        .select("pizza_id", "id")
        .distinct()
        .groupBy("pizza_id")
        .agg(F.sort_array(F.collect_list("id")).alias("dough_unit_ids"))
    )
    ingr_units = (
        t.stock_ingredients.where(F.col("pizza_id").isNotNull())
        .select("pizza_id", "id", "ingredient_id")
        .dropDuplicates(["pizza_id", "id"])
        .groupBy("pizza_id")
        .agg(
            F.sort_array(F.collect_list("id")).alias("ingredient_unit_ids"),
            F.sort_array(F.collect_list("ingredient_id")).alias("ingredient_ids"),
        )
    )
    return (
        t.pizzas.select(F.col("id").alias("pizza_id"))
        .join(orders, "pizza_id", "left")
        .join(dough_units, "pizza_id", "left")
        .join(ingr_units, "pizza_id", "left")
        .select(
            "pizza_id",
            "order_id",
            F.coalesce("n_orders", F.lit(0)).cast("int").alias("n_orders"),
            F.coalesce("dough_unit_ids", empty_longs()).alias("dough_unit_ids"),
            F.coalesce("ingredient_unit_ids", empty_longs()).alias("ingredient_unit_ids"),
            F.coalesce("ingredient_ids", empty_longs()).alias("ingredient_ids"),
        )
    )


def skipped_ingredients(t: Tables) -> DataFrame:
    """What delivered orders asked for but their pizzas left off: (order_id, ingredient_id, skipped)."""
    u = ingredient_usage(t)
    return u.where(F.col("asked") > F.col("used")).select(
        "order_id", "ingredient_id", (F.col("asked") - F.col("used")).cast("int").alias("skipped")
    )


def stock_reconciliation(t: Tables) -> DataFrame:
    """Per catalog ingredient: units asked by delivered orders vs units their pizzas used."""
    u = ingredient_usage(t).groupBy("ingredient_id").agg(
        F.sum("asked").alias("asked"),
        F.sum("used").alias("used"),
        F.sum(F.greatest(F.col("asked") - F.col("used"), F.lit(0))).alias("skipped"),
        F.sum(F.greatest(F.col("used") - F.col("asked"), F.lit(0))).alias("extra"),
    )
    return (
        t.ingredients.select(F.col("id").alias("ingredient_id"))
        .join(u, "ingredient_id", "left")
        .select("ingredient_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("asked", "used", "skipped", "extra")])
    )


def late_requests(t: Tables, max_lag_seconds: float = 600.0) -> DataFrame:
    """Requests received more than ``max_lag_seconds`` after the client placed them."""
    r = t.order_requests.where(F.col("created_at").isNotNull()).select("request_id", "received_at", "created_at").distinct()
    lag = X.seconds_between("created_at", "received_at")
    return r.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > F.lit(max_lag_seconds))


# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the reports above, over views named like the shop tables.  Tests run
# them in a second engine and compare the rows with the DataFrame results.

_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"
_LABEL = (
    "CASE WHEN delivery_status IS NULL THEN 'pending' "
    "WHEN delivery_status IN ('delivered', 'not delivered') THEN delivery_status ELSE 'invalid' END"
)
_CLIENT_NAME = "CASE WHEN p.surname IS NULL THEN trim(p.name) ELSE trim(p.name) || ' ' || trim(p.surname) END"

_USAGE_CTE = """
served AS (SELECT id AS order_id, pizza_id FROM pizza_orders WHERE delivery_status = 'delivered' AND pizza_id IS NOT NULL),
asked AS (SELECT order_id, ingredient_id, count(*) AS asked FROM order_ingredients GROUP BY order_id, ingredient_id),
used AS (
    SELECT pizza_id, ingredient_id, count(DISTINCT id) AS used
    FROM stock_ingredients WHERE pizza_id IS NOT NULL GROUP BY pizza_id, ingredient_id
),
short AS (
    SELECT DISTINCT s.order_id FROM served s
    JOIN asked a ON a.order_id = s.order_id
    LEFT JOIN used u ON u.pizza_id = s.pizza_id AND u.ingredient_id = a.ingredient_id
    WHERE coalesce(u.used, 0) < a.asked
),
o AS (
    SELECT p.*, coalesce(p.delivery_status = 'delivered' AND p.pizza_id IS NOT NULL
                         AND p.id NOT IN (SELECT order_id FROM short), false) AS perfect
    FROM pizza_orders p
)"""

_KPI_COLUMNS = """
    count(*) AS total,
    count(*) FILTER (WHERE delivery_status IS NULL) AS pending,
    count(*) FILTER (WHERE delivery_status = 'delivered') AS delivered,
    count(*) FILTER (WHERE delivery_status = 'not delivered') AS not_delivered,
    count(*) FILTER (WHERE delivery_status NOT IN ('delivered', 'not delivered')) AS invalid,
    count(*) FILTER (WHERE perfect) AS perfect"""

_RATES = (
    "CAST(delivered AS DOUBLE) / nullif(delivered + not_delivered, 0) AS delivery_rate, "
    "CAST(perfect AS DOUBLE) / nullif(delivered, 0) AS perfect_rate"
)

ORDER_KPIS_SQL = f"""
WITH {_USAGE_CTE},
k AS (SELECT {_KPI_COLUMNS} FROM o)
SELECT *, {_RATES} FROM k
"""

DAILY_KPIS_SQL = f"""
WITH {_USAGE_CTE},
k AS (SELECT {_UTC_DAY.format(c="created_at")} AS day, {_KPI_COLUMNS} FROM o GROUP BY 1)
SELECT *, {_RATES} FROM k
"""

KPIS_BY_DOUGH_SQL = f"""
WITH {_USAGE_CTE},
d AS (SELECT order_id, CASE WHEN count(*) = 1 THEN min(dough_id) END AS dough_id FROM order_doughs GROUP BY order_id),
k AS (SELECT d.dough_id, {_KPI_COLUMNS} FROM o LEFT JOIN d ON d.order_id = o.id GROUP BY 1)
SELECT *, {_RATES} FROM k
"""

DISPATCH_LATENCY_SQL = """
WITH l AS (
    SELECT delivery_status, (epoch_us(dispatched_at) - epoch_us(created_at)) / 1e6 AS s
    FROM pizza_orders
    WHERE delivery_status IN ('delivered', 'not delivered') AND created_at IS NOT NULL AND dispatched_at IS NOT NULL
)
SELECT delivery_status, count(*) AS orders, avg(s) AS mean_s, quantile_cont(s, 0.5) AS median_s,
       quantile_cont(s, 0.95) AS p95_s, max(s) AS max_s
FROM l GROUP BY delivery_status
"""

ORDERS_OVER_TIME_SQL = f"""
SELECT {_UTC_DAY.format(c="created_at")} AS day, {_LABEL} AS status, count(*) AS orders
FROM pizza_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

HOURLY_ORDER_PROFILE_SQL = """
SELECT isodow(timezone('UTC', created_at)) AS weekday, hour(timezone('UTC', created_at)) AS hour, count(*) AS orders
FROM pizza_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

INGREDIENT_TREND_SQL = f"""
SELECT CAST(date_trunc('week', {_UTC_DAY.format(c="o.created_at")}) AS DATE) AS week, l.ingredient_id, count(*) AS units
FROM order_ingredients l
JOIN pizza_orders o ON o.id = l.order_id
JOIN ingredients g ON g.id = l.ingredient_id
WHERE o.created_at IS NOT NULL
GROUP BY 1, 2
"""

CLIENT_ORDER_STATS_SQL = """
SELECT p.id AS client_id, count(o.id) AS orders,
       count(o.id) FILTER (WHERE o.delivery_status = 'delivered') AS delivered,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
FROM patrons p LEFT JOIN pizza_orders o ON o.client_id = p.id
GROUP BY p.id
"""

TOP_CLIENTS_SQL = """
SELECT row_number() OVER (ORDER BY orders DESC, client_id) AS rank, client_id, orders
FROM (SELECT client_id, count(*) AS orders FROM pizza_orders GROUP BY client_id) c
QUALIFY rank <= 10
"""

CLIENT_COHORTS_SQL = f"""
WITH m AS (
    SELECT DISTINCT client_id, date_trunc('month', {_UTC_DAY.format(c="created_at")}) AS month
    FROM pizza_orders WHERE created_at IS NOT NULL
),
f AS (SELECT client_id, min(month) AS cohort FROM m GROUP BY client_id)
SELECT CAST(f.cohort AS DATE) AS cohort_month,
       CAST((year(m.month) - year(f.cohort)) * 12 + month(m.month) - month(f.cohort) AS INTEGER) AS month_offset,
       count(*) AS clients
FROM m JOIN f ON f.client_id = m.client_id
GROUP BY 1, 2
"""

PENDING_ORDERS_SQL = """
SELECT id AS order_id, client_id, created_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) / 1e6) AS BIGINT) AS age_seconds
FROM pizza_orders WHERE delivery_status IS NULL
"""

_ORDER_LISTS_CTE = """
d AS (SELECT order_id, list(dough_id ORDER BY dough_id) AS dough_ids FROM order_doughs GROUP BY order_id),
i AS (
    SELECT l.order_id,
           list(l.ingredient_id ORDER BY l.ingredient_id, g.name) AS ingredient_ids,
           list(g.name ORDER BY l.ingredient_id, g.name) FILTER (WHERE g.name IS NOT NULL) AS ingredient_names
    FROM order_ingredients l LEFT JOIN ingredients g ON g.id = l.ingredient_id
    GROUP BY l.order_id
)"""

ORDER_DETAILS_SQL = f"""
WITH {_ORDER_LISTS_CTE}
SELECT o.id AS order_id, o.client_id, CASE WHEN p.id IS NULL THEN NULL ELSE {_CLIENT_NAME} END AS client_name,
       o.delivery_status, o.created_at, o.dispatched_at,
       coalesce(d.dough_ids, CAST([] AS BIGINT[])) AS dough_ids,
       coalesce(i.ingredient_ids, CAST([] AS BIGINT[])) AS ingredient_ids,
       coalesce(i.ingredient_names, CAST([] AS VARCHAR[])) AS ingredient_names
FROM pizza_orders o
LEFT JOIN patrons p ON p.id = o.client_id
LEFT JOIN d ON d.order_id = o.id
LEFT JOIN i ON i.order_id = o.id
"""

ORDER_INGREDIENT_LISTS_SQL = f"""
WITH {_ORDER_LISTS_CTE}
SELECT o.id AS order_id, coalesce(i.ingredient_ids, CAST([] AS BIGINT[])) AS ingredient_ids,
       CAST(len(coalesce(i.ingredient_ids, CAST([] AS BIGINT[]))) AS INTEGER) AS n_units
FROM pizza_orders o LEFT JOIN i ON i.order_id = o.id
"""

ORDER_LOG_SQL = f"""
WITH {_ORDER_LISTS_CTE}
SELECT o.id AS order_id,
       'Client with id ' || CAST(o.client_id AS VARCHAR) || ' just ordered a pizza! (Dough: '
       || array_to_string(coalesce(d.dough_ids, CAST([] AS BIGINT[])), ',') || '; Ingredients: '
       || array_to_string(coalesce(i.ingredient_ids, CAST([] AS BIGINT[])), ',') || ')' AS message
FROM pizza_orders o LEFT JOIN d ON d.order_id = o.id LEFT JOIN i ON i.order_id = o.id
"""

LATEST_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS rank,
       id AS order_id, client_id, created_at, delivery_status
FROM pizza_orders QUALIFY rank <= 20
"""

CLIENT_ORDER_LOOKUP_SQL = """
SELECT id AS order_id, created_at, delivery_status, pizza_id FROM pizza_orders WHERE client_id = 1
"""

LATE_REQUESTS_SQL = """
SELECT DISTINCT request_id, received_at, created_at, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag_seconds
FROM order_requests
WHERE created_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 600
"""

PIZZA_CONTENTS_SQL = """
WITH o AS (SELECT pizza_id, count(*) AS n, min(id) AS order_id FROM pizza_orders WHERE pizza_id IS NOT NULL GROUP BY pizza_id),
d AS (
    SELECT pizza_id, list(id ORDER BY id) AS ids
    FROM (SELECT DISTINCT pizza_id, id FROM stock_doughs WHERE pizza_id IS NOT NULL) x GROUP BY pizza_id
),
i AS (
    SELECT pizza_id, list(id ORDER BY id) AS ids, list(ingredient_id ORDER BY ingredient_id) AS ings
    FROM (SELECT DISTINCT pizza_id, id, ingredient_id FROM stock_ingredients WHERE pizza_id IS NOT NULL) x GROUP BY pizza_id
)
SELECT z.id AS pizza_id, o.order_id, CAST(coalesce(o.n, 0) AS INTEGER) AS n_orders,
       coalesce(d.ids, CAST([] AS BIGINT[])) AS dough_unit_ids,
       coalesce(i.ids, CAST([] AS BIGINT[])) AS ingredient_unit_ids,
       coalesce(i.ings, CAST([] AS BIGINT[])) AS ingredient_ids
FROM pizzas z LEFT JOIN o ON o.pizza_id = z.id LEFT JOIN d ON d.pizza_id = z.id LEFT JOIN i ON i.pizza_id = z.id
"""

SKIPPED_INGREDIENTS_SQL = f"""
WITH {_USAGE_CTE}
SELECT s.order_id, a.ingredient_id, CAST(a.asked - coalesce(u.used, 0) AS INTEGER) AS skipped
FROM served s JOIN asked a ON a.order_id = s.order_id
LEFT JOIN used u ON u.pizza_id = s.pizza_id AND u.ingredient_id = a.ingredient_id
WHERE a.asked > coalesce(u.used, 0)
"""

STOCK_RECONCILIATION_SQL = f"""
WITH {_USAGE_CTE},
pairs AS (
    SELECT s.order_id, a.ingredient_id, a.asked, 0 AS used FROM served s JOIN asked a ON a.order_id = s.order_id
    UNION ALL
    SELECT s.order_id, u.ingredient_id, 0 AS asked, u.used FROM served s JOIN used u ON u.pizza_id = s.pizza_id
),
per AS (SELECT order_id, ingredient_id, sum(asked) AS asked, sum(used) AS used FROM pairs GROUP BY 1, 2)
SELECT g.id AS ingredient_id, coalesce(sum(per.asked), 0) AS asked, coalesce(sum(per.used), 0) AS used,
       coalesce(sum(greatest(per.asked - per.used, 0)), 0) AS skipped,
       coalesce(sum(greatest(per.used - per.asked, 0)), 0) AS extra
FROM ingredients g LEFT JOIN per ON per.ingredient_id = g.id
GROUP BY g.id
"""

TARGET_RECOMMENDATION_SQL = f"""
WITH span AS (
    SELECT min({_UTC_DAY.format(c="created_at")}) AS d0, max({_UTC_DAY.format(c="created_at")}) AS d1
    FROM pizza_orders WHERE created_at IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
catalog AS (SELECT 'dough' AS kind, id AS item_id FROM doughs UNION ALL SELECT 'ingredient', id FROM ingredients),
lines AS (
    SELECT 'dough' AS kind, dough_id AS item_id, order_id FROM order_doughs
    UNION ALL
    SELECT 'ingredient', ingredient_id, order_id FROM order_ingredients
),
per AS (
    SELECT l.kind, l.item_id, {_UTC_DAY.format(c="o.created_at")} AS day, count(*) AS units
    FROM lines l JOIN pizza_orders o ON o.id = l.order_id WHERE o.created_at IS NOT NULL GROUP BY 1, 2, 3
),
grid AS (
    SELECT c.kind, c.item_id, d.day, coalesce(p.units, 0) AS units
    FROM catalog c CROSS JOIN days d
    LEFT JOIN per p ON p.kind = c.kind AND p.item_id = c.item_id AND p.day = d.day
)
SELECT kind, item_id, quantile_cont(units, 0.95) AS p95_daily, CAST(ceil(quantile_cont(units, 0.95)) AS BIGINT) AS target
FROM grid GROUP BY kind, item_id
"""


def collect_ingredients(lines: DataFrame) -> DataFrame:
    """Fold ingredient lines into one ascending list per order: (order_id, ingredient_ids)."""
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_list("ingredient_id")).alias("ingredient_ids"))


def explode_order_lines(df: DataFrame, list_col: str = "ingredient_ids") -> DataFrame:
    """One (order_id, ingredient_id) row per list element; null or empty lists give none."""
    return df.select("order_id", F.explode(list_col).alias("ingredient_id"))


# ---------------------------------------------------------------------------- planning and service level

def days_of_cover(t: Tables, days: int = 28) -> DataFrame:
    """How many days current free stock lasts at recent demand, per catalog item.

    avg_daily_units is the item's ordered units over the last ``days`` UTC days of order history
    (ending on the last order date) divided by ``days``; days_of_cover = free / avg_daily_units,
    null when there was no demand.
    """
    last = t.pizza_orders.where(F.col("created_at").isNotNull()).agg(F.max(X.utc_day_number("created_at"))).first()[0]
    if last is None:
        last = 0
    demand = (
        daily_item_units(t, since=last - days + 1)
        .groupBy("kind", "item_id")
        .agg((F.sum("units") / F.lit(float(days))).alias("avg_daily_units"))
    )
    frames = []
    for kind, (catalog, *_r) in KINDS.items():
        frames.append(
            t[catalog].select(F.lit(kind).alias("kind"), F.col("id").alias("item_id"))
            .join(unit_counts(t, kind), "item_id", "left")
            .select("kind", "item_id", F.coalesce("on_hand", F.lit(0)).cast("long").alias("free"))
        )
    stock = union_all(frames)
    avg = F.coalesce(F.col("avg_daily_units"), F.lit(0.0))
    return stock.join(demand, ["kind", "item_id"], "left").select(
        "kind",
        "item_id",
        "free",
        avg.alias("avg_daily_units"),
        F.when(avg > 0, F.col("free") / avg).alias("days_of_cover"),
    )


def dispatch_sla(t: Tables, within_seconds: float = 1800.0) -> DataFrame:
    """Per UTC day of placement: decided orders with both times, how many were dispatched within
    ``within_seconds`` (and not before placement), and that share."""
    ok = (F.col("seconds") >= 0) & (F.col("seconds") <= F.lit(within_seconds))
    return _latencies(t).groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("decided"), F.count_if(ok).cast("long").alias("within_sla")
    ).withColumn("sla_rate", F.col("within_sla").cast("double") / F.col("decided").cast("double"))


DAYS_OF_COVER_SQL = f"""
WITH last AS (SELECT max({_UTC_DAY.format(c="created_at")}) AS d FROM pizza_orders WHERE created_at IS NOT NULL),
catalog AS (SELECT 'dough' AS kind, id AS item_id FROM doughs UNION ALL SELECT 'ingredient', id FROM ingredients),
lines AS (
    SELECT 'dough' AS kind, dough_id AS item_id, order_id FROM order_doughs
    UNION ALL
    SELECT 'ingredient', ingredient_id, order_id FROM order_ingredients
),
demand AS (
    SELECT l.kind, l.item_id, count(*) / 28.0 AS avg_daily_units
    FROM lines l JOIN pizza_orders o ON o.id = l.order_id, last
    WHERE o.created_at IS NOT NULL AND {_UTC_DAY.format(c="o.created_at")} > last.d - 28
    GROUP BY 1, 2
),
free AS (
    SELECT 'dough' AS kind, dough_id AS item_id, count(DISTINCT id) AS free FROM stock_doughs WHERE pizza_id IS NULL GROUP BY 2
    UNION ALL
    SELECT 'ingredient', ingredient_id, count(DISTINCT id) FROM stock_ingredients WHERE pizza_id IS NULL GROUP BY 2
)
SELECT c.kind, c.item_id, coalesce(f.free, 0) AS free, coalesce(d.avg_daily_units, 0.0) AS avg_daily_units,
       CASE WHEN coalesce(d.avg_daily_units, 0) > 0 THEN coalesce(f.free, 0) / d.avg_daily_units END AS days_of_cover
FROM catalog c
LEFT JOIN demand d ON d.kind = c.kind AND d.item_id = c.item_id
LEFT JOIN free f ON f.kind = c.kind AND f.item_id = c.item_id
"""

DISPATCH_SLA_SQL = f"""
WITH l AS (
    SELECT {_UTC_DAY.format(c="created_at")} AS day, (epoch_us(dispatched_at) - epoch_us(created_at)) / 1e6 AS s
    FROM pizza_orders
    WHERE delivery_status IN ('delivered', 'not delivered') AND created_at IS NOT NULL AND dispatched_at IS NOT NULL
)
SELECT day, count(*) AS decided, count(*) FILTER (WHERE s >= 0 AND s <= 1800) AS within_sla,
       CAST(count(*) FILTER (WHERE s >= 0 AND s <= 1800) AS DOUBLE) / count(*) AS sla_rate
FROM l GROUP BY day
"""
