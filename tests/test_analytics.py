"""Sketches within their error bounds, frequent sets and forecasts against brute force, samples."""

import datetime as dt
import itertools
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ovenbird.functions.expressions import random_between, uniform
from ovenbird.operators import approx, baskets, forecast
from ovenbird.sources.tables import load_tables

from .compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_daily_clients_within_bounds(spark, folder):
    t = load_tables(spark, folder)
    got = {r.day: r.clients for r in approx.approx_daily_clients(t).collect()}
    exact = dict(
        duck(folder)
        .sql("SELECT CAST(timezone('UTC', created_at) AS DATE), count(DISTINCT client_id) FROM pizza_orders "
             "WHERE created_at IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_dispatch_percentiles_rank_error(spark, folder):
    t = load_tables(spark, folder)
    values = {}
    for status, s in duck(folder).sql(
        "SELECT delivery_status, (epoch_us(dispatched_at) - epoch_us(created_at)) / 1e6 FROM pizza_orders "
        "WHERE delivery_status IN ('delivered', 'not delivered') AND created_at IS NOT NULL AND dispatched_at IS NOT NULL"
    ).fetchall():
        values.setdefault(status, []).append(s)
    for r in approx.approx_dispatch_percentiles(t).collect():
        v = sorted(values[r.delivery_status])
        n = len(v)
        assert r.orders == n
        for p, got in ((0.5, r.p50_s), (0.95, r.p95_s)):
            ranks = [i for i, x in enumerate(v) if math.isclose(x, got, abs_tol=1e-6)]
            assert ranks, "not an observed value"
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitters_guarantee(spark, folder):
    t = load_tables(spark, folder)
    counts = Counter(r[0] for r in duck(folder).sql("SELECT ingredient_id FROM order_ingredients").fetchall())
    total = sum(counts.values())
    got = {r.ingredient_id: r.units for r in approx.approx_top_ingredients(t, k=10).collect()}
    assert len(got) == min(10, len(counts))
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.005 * total
    kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    for item, n in counts.items():
        if n > kth + 0.01 * total:
            assert item in got


def test_frequent_sets_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, folder)
    con = duck(folder)
    sets = {}
    for o, i in con.sql(
        "SELECT DISTINCT order_id, ingredient_id FROM order_ingredients WHERE ingredient_id IN (SELECT id FROM ingredients)"
    ).fetchall():
        sets.setdefault(o, set()).add(i)
    need = math.ceil(0.01 * len(sets))
    support = Counter()
    for s in sets.values():
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(sorted(s), k):
                support[combo] += 1
    expected = {c: n for c, n in support.items() if n >= need}
    got = {tuple(r["items"]): (r["size"], r["orders"]) for r in baskets.frequent_ingredient_sets(t, 0.01).collect()}
    assert {c: v[1] for c, v in got.items()} == expected
    assert all(v[0] == len(c) for c, v in got.items())


def test_demand_forecast_matches_plain_computation(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = load_tables(spark, folder)
    got = {(r.kind, r.item_id, r.day): r.forecast_units for r in forecast.demand_forecast(t, weeks=4).collect()}
    con = duck(folder)
    last = con.sql("SELECT max(CAST(timezone('UTC', created_at) AS DATE)) FROM pizza_orders").fetchall()[0][0]
    rows = con.sql(
        "SELECT 'ingredient', l.ingredient_id, CAST(timezone('UTC', o.created_at) AS DATE) FROM order_ingredients l "
        "JOIN pizza_orders o ON o.id = l.order_id JOIN ingredients g ON g.id = l.ingredient_id WHERE o.created_at IS NOT NULL "
        "UNION ALL SELECT 'dough', l.dough_id, CAST(timezone('UTC', o.created_at) AS DATE) FROM order_doughs l "
        "JOIN pizza_orders o ON o.id = l.order_id JOIN doughs g ON g.id = l.dough_id WHERE o.created_at IS NOT NULL"
    ).fetchall()
    recent0 = last - dt.timedelta(days=27)
    prior0 = recent0 - dt.timedelta(days=28)
    for (kind, item, day), value in got.items():
        same = [d for k, i, d in rows if k == kind and i == item and d >= recent0 and d.isoweekday() == day.isoweekday()]
        recent = sum(1 for k, i, d in rows if k == kind and i == item and d >= recent0)
        prior = sum(1 for k, i, d in rows if k == kind and i == item and prior0 <= d < recent0)
        growth = min(max(recent / prior, 0.5), 2.0) if prior else 1.0
        assert value == pytest.approx(len(same) / 4 * growth)
    assert len({d for _k, _i, d in got}) == 7 and min(d for _k, _i, d in got) == last + dt.timedelta(days=1)


def test_uniform_and_random_between(spark):
    row = spark.range(1).select(
        uniform(42, F.lit(7)).alias("u"),
        random_between(2, 6, F.lit(0.0)).alias("lo"),
        random_between(2, 6, F.lit(0.999)).alias("hi"),
    ).first()
    assert row.u == 1409445407 / 2**32
    assert (row.lo, row.hi) == (2, 6)
    md5 = duckdb.sql("SELECT CAST(('0x' || substr(md5('42:7'), 1, 8)) AS BIGINT)").fetchall()[0][0]
    assert md5 == 1409445407


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_menu_shrinks_by_the_least_loss(spark, data_root, sf):
    t = load_tables(spark, os.path.join(data_root, sf))
    lines = {r.id: [] for r in t.pizza_orders.select("id").collect()}
    for r in t.order_ingredients.collect():
        if r.order_id in lines:
            lines[r.order_id].append(r.ingredient_id)
    left, want = {r.id for r in t.ingredients.collect()}, []

    def after(menu):
        missing = [sum(i not in menu for i in asked) for asked in lines.values()]
        return sum(m <= 2 for m in missing), missing.count(0)

    while left:
        best = min(left, key=lambda i: (*[-n for n in after(left - {i})], i))
        left.remove(best)
        want.append((len(want) + 1, best, *after(left)))
    assert sorted(map(tuple, baskets.shrink_menu(t).collect())) == want
