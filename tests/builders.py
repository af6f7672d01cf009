"""Small shop tables built in memory for tests, and plain-Python versions of the allocation rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from ovenbird.schemas import SCHEMAS, SHOP_TABLES
from ovenbird.sources.tables import Tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 30, 12, 0, tzinfo=UTC)


def make_tables(spark, **rows) -> Tables:
    """Tables from lists of tuples; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SHOP_TABLES}
    return Tables(spark, "/nonexistent", frames)


def collect_tables(t: Tables) -> dict[str, list]:
    return {name: [tuple(r) for r in t[name].collect()] for name in SHOP_TABLES}


def serve_order_by_order(data: dict[str, list], max_missing: int = 2, details: dict | None = None, by_arrival: bool = False):
    """The allocation rules applied one order at a time, the plain way.

    Returns {order_id: (outcome, n_missing)} and {(kind, unit_id): order_id}.  When ``details`` is
    a dict, it receives per item (kind, item_id) of well-formed orders: asked, granted and missing
    units, and the first (serve_rank, order_id) that found the item short.
    """
    catalog = {"dough": {r[0] for r in data["doughs"]}, "ingredient": {r[0] for r in data["ingredients"]}}
    free = {"dough": {}, "ingredient": {}}
    for kind, table in (("dough", "stock_doughs"), ("ingredient", "stock_ingredients")):
        for unit_id, item, pizza in set(data[table]):
            if pizza is None and item in catalog[kind]:
                free[kind].setdefault(item, set()).add(unit_id)
    free = {k: {i: sorted(v) for i, v in d.items()} for k, d in free.items()}
    doughs, ingredients = {}, {}
    for o, d in data["order_doughs"]:
        doughs.setdefault(o, []).append(d)
    for o, i in data["order_ingredients"]:
        ingredients.setdefault(o, []).append(i)
    pending = [r for r in data["pizza_orders"] if r[5] is None]
    far = dt.datetime.max.replace(tzinfo=UTC)

    def when(r):
        return r[3].astimezone(UTC) if r[3] is not None else far

    pending.sort(key=(lambda r: r[0]) if by_arrival else (lambda r: (r[3] is None, when(r), r[0])))
    outcome, taken = {}, {}
    stats = details if details is not None else {}

    def note(key, asked, short, rank, oid):
        entry = stats.setdefault(key, {"asked": 0, "granted": 0, "missing": 0, "first": None})
        entry["asked"] += asked
        entry["missing"] += short
        if short > 0 and entry["first"] is None:
            entry["first"] = (rank, oid)

    for rank, r in enumerate(pending, start=1):
        oid = r[0]
        need = Counter(ingredients.get(oid, []))
        missing = sum(max(n - len(free["ingredient"].get(i, [])), 0) for i, n in need.items())
        ds = doughs.get(oid, [])
        if len(ds) == 1:
            note(("dough", ds[0]), 1, 0 if free["dough"].get(ds[0]) else 1, rank, oid)
            for i, n in need.items():
                note(("ingredient", i), n, max(n - len(free["ingredient"].get(i, [])), 0), rank, oid)
        if len(ds) != 1:
            outcome[oid] = ("malformed", missing)
            continue
        if not free["dough"].get(ds[0]):
            outcome[oid] = ("no_dough", missing)
            continue
        if missing > max_missing:
            outcome[oid] = ("too_many_missing", missing)
            continue
        outcome[oid] = ("good_enough" if missing else "perfect", missing)
        taken[("dough", free["dough"][ds[0]].pop(0))] = oid
        stats[("dough", ds[0])]["granted"] += 1
        for i, n in need.items():
            units = free["ingredient"].get(i, [])
            for _ in range(min(n, len(units))):
                taken[("ingredient", units.pop(0))] = oid
                stats[("ingredient", i)]["granted"] += 1
    return outcome, taken
