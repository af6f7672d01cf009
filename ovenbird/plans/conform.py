"""Load raw extracts into tables that keep every constraint of the shop's schema.

Tables are loaded parents first, and references are checked against the rows kept of the parent.  So a row that
depends on a quarantined one is quarantined too: an order with its client, and the order's lines with the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import is_valid_status
from ..operators.inventory import union_all
from ..schemas import FOREIGN_KEYS, KEYED_TABLES, REQUIRED_COLUMNS, SCHEMAS
from ..sources.tables import Tables, table_path

# Every table comes after those that it refers to.
PARENTS_FIRST = (
    "doughs", "ingredients", "patrons", "pizzas", "pizza_orders", "order_doughs", "order_ingredients", "stock_doughs", "stock_ingredients",
    "supply_doughs", "supply_ingredients",
)


def _own_fault(table: str) -> Column:
    """The first constraint that a row breaks by itself, as rule:column; null if none."""
    faults = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED_COLUMNS[table]]
    if table == "pizza_orders":
        faults.append(F.when(~is_valid_status("delivery_status"), F.lit("enum:delivery_status")))
    return F.coalesce(*faults)


def _checked(t: Tables, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """The rows of a table with ``broken``, the first constraint that each breaks."""
    rows = t[table].withColumn("broken", _own_fault(table))
    for child, column, parent in FOREIGN_KEYS:
        if child == table:
            ids = kept[parent].select(F.col("id").alias(column), F.lit(True).alias("_found"))
            orphan = F.col(column).isNotNull() & F.col("_found").isNull()
            rows = rows.join(ids, column, "left").withColumn("broken", F.coalesce("broken", F.when(orphan, F.lit(f"foreign_key:{column}")))).drop("_found")
    if table in KEYED_TABLES:
        # The first of the sound rows of an id stays; a broken one must not take its place.
        first = F.row_number().over(Window.partitionBy("id").orderBy(F.col("broken").isNotNull(), *SCHEMAS[table].fieldNames()))
        rows = rows.withColumn("_first", first).withColumn("broken", F.coalesce("broken", F.when(F.col("_first") > 1, F.lit("repeated_key:id")))).drop("_first")
    return rows.select(*SCHEMAS[table].fieldNames(), "broken", F.col("broken").isNotNull().alias("quarantined"))


def conform_shop_tables(t: Tables, folder: str) -> tuple[Tables, DataFrame]:
    """Write each table to ``folder``, its rows parted into kept and quarantined ones; return the kept tables and a report.

    The report has one row per table: its rows, and how many were kept and quarantined.  Values are never changed.  Of several
    rows with one id at most one is kept.  Quarantined rows say which constraint they break (``quarantined_rows``).
    """
    kept, counts = {}, []
    for table in PARENTS_FIRST:
        path = table_path(folder, table)
        _checked(t, table, kept).write.mode("overwrite").partitionBy("quarantined").parquet(path)
        kept[table] = _stored(t, folder, table).where("NOT quarantined").select(*SCHEMAS[table].fieldNames())
        counts.append(_stored(t, folder, table).agg(
            F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("quarantined")).alias("kept"), F.count_if("quarantined").alias("quarantined")))
    return t.with_tables(**kept), union_all(counts)


def _stored(t: Tables, folder: str, table: str) -> DataFrame:
    """A written table; the schema is given because one without rows has no files."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table])
    return t.spark.read.schema(f"{fields}, broken string, quarantined boolean").parquet(table_path(folder, table))


def quarantined_rows(t: Tables, folder: str, table: str) -> DataFrame:
    """The quarantined rows of a table, with the constraint that each breaks in ``broken``."""
    return _stored(t, folder, table).where("quarantined").drop("quarantined")


def _conform_sql() -> str:
    """Kept rows table by table.  Repeated ids count once, whichever of their rows is kept."""
    parts, counts = [], []
    for table in PARENTS_FIRST:
        sound = [f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS[table]]
        sound += [f"({c} IS NULL OR {c} IN (SELECT id FROM kept_{parent}))" for child, c, parent in FOREIGN_KEYS if child == table]
        if table == "pizza_orders":
            sound.append("(delivery_status IS NULL OR delivery_status IN ('delivered', 'not delivered'))")
        once = " QUALIFY row_number() OVER (PARTITION BY id) = 1" if table in KEYED_TABLES else ""
        parts.append(f"kept_{table} AS (SELECT * FROM {table} WHERE {' AND '.join(sound)}{once})")
        n, k = f"(SELECT count(*) FROM {table})", f"(SELECT count(*) FROM kept_{table})"
        counts.append(f"SELECT '{table}' AS \"table\", {n} AS rows, {k} AS kept, {n} - {k} AS quarantined")
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL\n".join(counts)


CONFORM_SHOP_TABLES_SQL = _conform_sql()
