"""Client directory: normalisation, duplicate detection and behavioural segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..plans.store import write_table
from ..sources.tables import Tables


def normalized_email(email="email"):
    """Trimmed and lower-cased; null unless it has exactly one '@' with non-empty sides and no blank."""
    e = F.lower(F.trim(F.col(email)))
    parts = F.split(e, "@", -1)
    ok = (F.size(parts) == 2) & (F.length(parts[0]) > 0) & (F.length(parts[1]) > 0) & ~e.rlike(r"\s")
    return F.when(ok, e)


def normalized_phone(phone="phone"):
    """Digits only; an 11-digit number starting with 1 drops it; null unless 10 digits remain."""
    d = F.regexp_replace(F.col(phone), r"[^0-9]", "")
    d = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return F.when(F.length(d) == 10, d)


def normalize_clients(t: Tables) -> DataFrame:
    p = t.patrons
    out = p.select(
        "id",
        X.full_name("name", "surname").alias("full_name"),
        normalized_email().alias("email"),
        normalized_phone().alias("phone"),
        "surname",
        "avatar_url",
    )
    valid = F.col("email").isNotNull() & F.col("phone").isNotNull() & F.col("surname").isNotNull() & F.col("avatar_url").isNotNull()
    return out.select("id", "full_name", "email", "phone", valid.alias("valid"))


def write_client_directory(t: Tables, out_dir: str) -> DataFrame:
    """Write valid clients to the directory and invalid ones to quarantine; returns what was written."""
    clients = normalize_clients(t)
    clients.where("valid").write.mode("overwrite").parquet(f"{out_dir}/clients.parquet")
    clients.where("NOT valid").write.mode("overwrite").parquet(f"{out_dir}/clients_quarantine.parquet")
    spark = t.spark
    return spark.read.parquet(f"{out_dir}/clients.parquet").unionByName(spark.read.parquet(f"{out_dir}/clients_quarantine.parquet"))


def duplicate_clients(t: Tables) -> DataFrame:
    """Patrons sharing a normalised email with another patron, mapped to the smallest id of the group."""
    keyed = t.patrons.select("id", X.email_key("email").alias("email_key")).where(F.col("email_key").isNotNull())
    groups = keyed.groupBy("email_key").agg(F.min("id").alias("canonical_id"), F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return keyed.join(groups.drop("_n"), "email_key", "inner").select("id", "canonical_id", "email_key")


def client_segments(t: Tables, as_of=None) -> DataFrame:
    """Recency-frequency segments with each client's favourite topping.

    recency_days counts days from the client's last order to ``as_of`` (default: the last order in
    the data); frequency is the number of orders.  Segments, first that applies:
    ``new`` (first order within 30 days), ``loyal`` (frequency at or above the 75th percentile and
    ordered within 30 days), ``at_risk`` (frequency at or above the median, no order for 60 days),
    ``lapsed`` (no order for 90 days), ``regular`` otherwise, and ``never_ordered``.
    """
    o = t.pizza_orders.where(F.col("created_at").isNotNull())
    if as_of is None:
        as_of = o.agg(F.max("created_at")).first()[0]
    stats = o.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("created_at").alias("_first"), F.max("created_at").alias("_last")
    )
    fav = (
        t.order_ingredients.join(o.select(F.col("id").alias("order_id"), "client_id"), "order_id")
        .groupBy("client_id", "ingredient_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("client_id")
        .agg(F.min(F.struct((-F.col("_n")).alias("neg"), "ingredient_id")).alias("_fav"))
        .select("client_id", F.col("_fav.ingredient_id").alias("favourite_ingredient_id"))
    )
    p50, p75 = stats.agg(F.percentile_approx("orders", 0.5, 10_000), F.percentile_approx("orders", 0.75, 10_000)).first()
    days = lambda a, b: F.floor((F.unix_micros(a) - F.unix_micros(b)) / F.lit(X.MICROS_PER_DAY)).cast("int")
    x = (
        t.patrons.select(F.col("id").alias("client_id"))
        .join(stats, "client_id", "left")
        .join(fav, "client_id", "left")
        .withColumn("_as_of", F.lit(as_of).cast("timestamp"))
        .withColumn("recency_days", days(F.col("_as_of"), F.col("_last")))
        .withColumn("tenure_days", days(F.col("_as_of"), F.col("_first")))
    )
    f = F.coalesce("orders", F.lit(0))
    segment = (
        F.when(F.col("orders").isNull(), F.lit("never_ordered"))
        .when(F.col("tenure_days") <= 30, F.lit("new"))
        .when((f >= F.lit(p75 or 0)) & (F.col("recency_days") <= 30), F.lit("loyal"))
        .when((f >= F.lit(p50 or 0)) & (F.col("recency_days") > 60), F.lit("at_risk"))
        .when(F.col("recency_days") > 90, F.lit("lapsed"))
        .otherwise(F.lit("regular"))
    )
    return x.select(
        "client_id", f.cast("long").alias("orders"), "recency_days", "favourite_ingredient_id", segment.alias("segment")
    )


# ---------------------------------------------------------------------------- reference SQL

NORMALIZE_CLIENTS_SQL = """
WITH n AS (
    SELECT id,
           CASE WHEN surname IS NULL THEN trim(name) ELSE trim(name) || ' ' || trim(surname) END AS full_name,
           lower(trim(email)) AS e,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           surname, avatar_url
    FROM patrons
),
m AS (
    SELECT *,
           CASE WHEN len(string_split(e, '@')) = 2 AND len(string_split(e, '@')[1]) > 0
                     AND len(string_split(e, '@')[2]) > 0 AND NOT regexp_matches(e, '\\s') THEN e END AS email,
           CASE WHEN len(digits) = 11 AND digits LIKE '1%' THEN substr(digits, 2) ELSE digits END AS d10
    FROM n
)
SELECT id, full_name, email, CASE WHEN len(d10) = 10 THEN d10 END AS phone,
       coalesce(email IS NOT NULL AND len(d10) = 10 AND surname IS NOT NULL AND avatar_url IS NOT NULL, false) AS valid
FROM m
"""

DUPLICATE_CLIENTS_SQL = """
WITH k AS (SELECT id, lower(trim(email)) AS email_key FROM patrons WHERE email IS NOT NULL AND trim(email) <> ''),
g AS (SELECT email_key, min(id) AS canonical_id FROM k GROUP BY email_key HAVING count(*) >= 2)
SELECT k.id, g.canonical_id, k.email_key FROM k JOIN g ON g.email_key = k.email_key
"""


# ---------------------------------------------------------------------------- merging

CLIENT_FIELDS = ("name", "surname", "email", "phone", "avatar_url")


def merge_clients(t: Tables, out_dir: str) -> DataFrame:
    """Merge clients registered more than once into one each, under the smallest id, and move their orders to it.

    Clients belong together as in ``duplicate_clients``.  Each field is that of the smallest id that has one.  Writes the
    merged clients (``patrons``), all orders with surviving client ids (``pizza_orders``) and the ids that were merged
    into another (``client_ids``: id, client_id).  Returns the clients with n_merged, the rows merged, and n_orders.
    """
    spark, email = t.spark, X.email_key("email")
    group = F.struct(email.alias("email"), F.when(email.isNull(), F.col("id")).alias("alone"))
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c].alias(c) for c in CLIENT_FIELDS]
    merged = t.patrons.groupBy(group.alias("group")).agg(F.min("id").alias("id"), *first, F.count(F.lit(1)).alias("n_merged"))
    clients = write_table(merged.drop("group"), out_dir, "patrons")

    moved = duplicate_clients(t).where("id <> canonical_id").select("id", F.col("canonical_id").alias("client_id")).distinct()
    moved = spark.read.parquet(write_table(moved, out_dir, "client_ids"))
    new_ids = moved.select(F.col("id").alias("client_id"), F.col("client_id").alias("_survivor"))
    orders = t.pizza_orders.join(new_ids, "client_id", "left").withColumn("client_id", F.coalesce("_survivor", "client_id"))
    orders = spark.read.parquet(write_table(orders.select(*t.pizza_orders.columns), out_dir, "pizza_orders"))

    per_client = orders.groupBy(F.col("client_id").alias("id")).agg(F.count(F.lit(1)).alias("n_orders"))
    return spark.read.parquet(clients).join(per_client, "id", "left").select("id", *CLIENT_FIELDS, "n_merged", F.coalesce("n_orders", F.lit(0)).alias("n_orders"))


MERGE_CLIENTS_SQL = """
WITH keyed AS (
    SELECT *, CASE WHEN trim(email) <> '' THEN lower(trim(email)) END AS k FROM patrons
),
survivor AS (
    SELECT *, CASE WHEN k IS NULL THEN id ELSE min(id) OVER (PARTITION BY k) END AS client FROM keyed
),
orders AS (
    SELECT s.client, count(*) AS n FROM pizza_orders o JOIN survivor s ON s.id = o.client_id GROUP BY s.client
)
SELECT s.client AS id,
       arg_min(name, id) FILTER (WHERE name IS NOT NULL) AS name, arg_min(surname, id) FILTER (WHERE surname IS NOT NULL) AS surname,
       arg_min(email, id) FILTER (WHERE email IS NOT NULL) AS email, arg_min(phone, id) FILTER (WHERE phone IS NOT NULL) AS phone,
       arg_min(avatar_url, id) FILTER (WHERE avatar_url IS NOT NULL) AS avatar_url,
       count(*) AS n_merged, coalesce(any_value(o.n), 0) AS n_orders
FROM survivor s LEFT JOIN orders o ON o.client = s.client
GROUP BY s.client
"""
