"""Worked cases of stockout causes and transfers; all rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import builders as b
from shelfwise.operators import shortages, stock

D = b.day


def test_causes_of_stockouts(spark):
    empty = {"A": [3, 4, 6, 10], "B": [5], "C": [5], "X": [2]}
    held = {"A": [1, 2, 7], "B": [4], "C": [4]}
    snaps = b.snapshots(spark, *[dict(product_id=p, date=D(d), units_on_hand=u, stockout=int(u == 0))
                                 for days, u in ((empty, 0), (held, 5), ({"A": [3]}, 0)) for p in days for d in days[p]])
    orders = b.orders(spark, *[dict(order_id=f"O{i}", product_id=p, order_date=D(o), lead_time_expected=lead, arrival_date=D(a))
                               for i, (p, o, lead, a) in enumerate([("A", 1, 2, 5), ("A", 10, 1, 12), ("B", 4, 7, 11), ("C", 1, 2, 5)])])
    products = b.products(spark, *[dict(product_id=p, base_demand_daily=2, unit_price=b.money(10)) for p in "ABC"])
    rows = shortages.stockout_causes(snaps, orders, products)
    found = {(r.product_id, r.first_day): (r.last_day, r.stockout_days, r.lost_revenue, r.cause) for r in rows.collect()}
    # A has no snapshot on day 5; its order of day 10 was placed when the shelf was empty; C's order arrived that day.
    assert found == {("A", D(3)): (D(6), 3, 60, "late delivery"), ("A", D(10)): (D(10), 1, 20, "no order"),
                     ("B", D(5)): (D(5), 1, 20, "late order"), ("C", D(5)): (D(5), 1, 20, "no order"), ("X", D(2)): (D(2), 1, 0, "no order")}
    assert sum(r[2] for r in found.values()) == stock.lost_revenue(snaps, products).first()[0]
    assert shortages.stockout_causes(snaps.limit(0), orders, products).count() == 0


def test_transfers_fill_largest_shortages_first(spark):
    rows = [("P", "A", 1, 24), ("P", "B", 1, 19), ("P", "C", 0, 99), ("P", "C", 1, 5), ("P", "C", 1, 5), ("P", "D", 1, 10), ("P", "E", 0, 90), ("P", "E", 1, None), ("Q", "A", 1, 0)]
    snaps = b.snapshots(spark, *[dict(product_id=p, warehouse_id=w, date=D(1 + d), units_on_hand=u) for p, w, d, u in rows])
    found = shortages.stock_transfer_plan(snaps, b.products(spark, dict(product_id="P", reorder_point_units=15)))
    assert sorted(map(tuple, found.collect())) == [("P", "A", "C", 9), ("P", "B", "C", 1), ("P", "B", "D", 3)]


def test_transfers_move_all_that_can_move(spark):
    rng = random.Random(2)
    stocked = {(f"P{p}", f"W{w}"): rng.randint(0, 30) for p in range(60) for w in range(rng.randint(1, 7))}
    snaps = b.snapshots(spark, *[dict(product_id=p, warehouse_id=w, date=D(1), units_on_hand=u) for (p, w), u in stocked.items()])
    products = b.products(spark, *[dict(product_id=f"P{p}", reorder_point_units=15) for p in range(60)])
    moved, ends = defaultdict(int), (set(), set())
    for product, sender, receiver, units in shortages.stock_transfer_plan(snaps, products).collect():
        moved[product] += units
        ends[0].add((product, sender))
        ends[1].add((product, receiver))
    assert not ends[0] & ends[1]
    for p in {p for p, _ in stocked}:
        excess = [u - 15 for (q, _), u in stocked.items() if q == p]
        assert moved[p] == min(sum(e for e in excess if e > 0), -sum(e for e in excess if e < 0))
