"""The daily cycle keeps the shop consistent; client segments follow their rules."""

import datetime as dt
import os
from collections import Counter

import numpy as np

from ovenbird.operators import clients, inventory
from ovenbird.plans.cycle import daily_shop_cycle
from ovenbird.plans.intake import ingest_orders
from ovenbird.plans.store import overlay
from ovenbird.sources.tables import load_tables

from .compare import duck

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_daily_cycle_leaves_nothing_pending_and_stock_at_target(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    summary = {(r.step, r.measure): r.value for r in daily_shop_cycle(t, NOW, scratch).collect()}
    requests = t.order_requests.select("request_id").distinct().count()
    assert summary[("intake", "accepted")] + summary.get(("intake", "rejected"), 0) == requests
    after = overlay(overlay(overlay(t, f"{scratch}/intake"), f"{scratch}/fulfil"), f"{scratch}/replenish")
    assert after.pizza_orders.where("delivery_status IS NULL").count() == 0
    decided = summary.get(("fulfil", "delivered"), 0) + summary.get(("fulfil", "not delivered"), 0)
    pending_before = t.pizza_orders.where("delivery_status IS NULL").count() + summary[("intake", "accepted")]
    assert decided == pending_before
    deficits = {(r.kind, r.item_id): r.deficit for r in inventory.supply_deficit(after).collect()}
    assert all(v == 0 for v in deficits.values())
    assert summary[("reports", "order_details_rows")] == after.pizza_orders.count()


def test_next_cycle_takes_no_request_in_again(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    first = ingest_orders(t, f"{scratch}/one/intake")
    assert first.where("accepted").count() > 0
    after = overlay(t, f"{scratch}/one/intake")
    again = {r.step for r in daily_shop_cycle(after, NOW, f"{scratch}/two", earlier_runs=(f"{scratch}/one",)).collect()}
    assert "intake" not in again and "fulfil" in again


def test_client_segments_follow_their_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = load_tables(spark, folder)
    got = {r.client_id: r for r in clients.client_segments(t).collect()}
    con = duck(folder)
    orders = con.sql("SELECT id, client_id, created_at FROM pizza_orders WHERE created_at IS NOT NULL").fetchall()
    lines = con.sql("SELECT order_id, ingredient_id FROM order_ingredients").fetchall()
    as_of = max(o[2] for o in orders)
    per = {}
    for oid, cid, ts in orders:
        per.setdefault(cid, []).append((oid, ts))
    counts = np.array(sorted(len(v) for v in per.values()))
    p50 = np.quantile(counts, 0.5, method="inverted_cdf")
    p75 = np.quantile(counts, 0.75, method="inverted_cdf")
    order_client = {oid: cid for oid, cid, _ts in orders}
    fav = {}
    for oid, ing in lines:
        if oid in order_client:
            fav.setdefault(order_client[oid], Counter())[ing] += 1
    days = lambda a, b: int((a - b).total_seconds() // 86400)
    for pid in [r[0] for r in con.sql("SELECT id FROM patrons").fetchall()]:
        row = got[pid]
        if pid not in per:
            assert (row.segment, row.orders) == ("never_ordered", 0)
            continue
        mine = per[pid]
        recency = days(as_of, max(ts for _o, ts in mine))
        tenure = days(as_of, min(ts for _o, ts in mine))
        n = len(mine)
        if tenure <= 30:
            want = "new"
        elif n >= p75 and recency <= 30:
            want = "loyal"
        elif n >= p50 and recency > 60:
            want = "at_risk"
        elif recency > 90:
            want = "lapsed"
        else:
            want = "regular"
        assert (row.orders, row.recency_days, row.segment) == (n, recency, want)
        if pid in fav:
            top = max(fav[pid].values())
            assert row.favourite_ingredient_id == min(i for i, c in fav[pid].items() if c == top)
