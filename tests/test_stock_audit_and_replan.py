"""Worked cases of stock reconciliation, pooling and purchase planning; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import builders as b
from shelfwise.operators import ledger, replan, stock_audit

D = b.day


def test_reconciliation_worked_case(spark):
    opening = b.opening(spark, dict(product_id="A", opening_units=10), dict(product_id="B", opening_units=4))
    sales = b.sales(spark, dict(date=D(2), product_id="A", units_sold=3))
    led = ledger.rebuild_snapshots(opening, sales, b.orders(spark), b.products(spark), D(1), D(5))
    recorded = [("A", 1, 10), ("A", 2, 7), ("A", 2, 7), ("A", 3, 9), ("A", 4, None), ("A", 5, 4), ("A", 6, 99), ("C", 2, 1)]
    snaps = b.snapshots(spark, *[dict(product_id=p, date=D(d), units_on_hand=u) for p, d, u in recorded])
    rows = {r.product_id: r for r in stock_audit.stock_reconciliation(led, snaps, D(1), D(5)).collect()}
    assert tuple(rows["A"])[2:8] == (4, 1, 2, D(3), 3, -3)
    assert [tuple(d) for d in rows["A"].differences] == [(D(3), 7, 9), (D(5), 7, 4)]
    for silent in "BC":
        assert tuple(rows[silent])[2:8] == (0, 5, 0, None, None, None) and rows[silent].differences == []


def test_compared_and_missing_days_fill_the_span(spark):
    rng = random.Random(6)
    opening = b.opening(spark, *[dict(product_id=f"P{i}", opening_units=i) for i in range(20)])
    led = ledger.rebuild_snapshots(opening, b.sales(spark), b.orders(spark), b.products(spark), D(1), D(30))
    snaps = b.snapshots(spark, *[dict(product_id=f"P{rng.randint(0, 25)}", date=D(rng.randint(-5, 40)), units_on_hand=rng.choice([None, 3, 7])) for _ in range(400)])
    rows = stock_audit.stock_reconciliation(led, snaps.dropDuplicates(["product_id", "date"]), D(1), D(30)).collect()
    assert len(rows) >= 20 and all(r.days_compared + r.days_missing == 30 and r.days_different <= r.days_compared for r in rows)


def test_pooling_example(spark):
    opening = b.opening(spark, dict(product_id="A", warehouse_id="W1", opening_units=5), dict(product_id="A", warehouse_id="W2", opening_units=0),
                        dict(product_id="B", opening_units=1))
    sales = b.sales(spark, dict(date=D(1), product_id="A", warehouse_id="W1", units_sold=2), dict(date=D(1), product_id="A", warehouse_id="W2", units_sold=2),
                    dict(date=D(1), product_id="A", warehouse_id="W3", units_sold=50), dict(date=D(2), product_id="B", units_sold=4))
    rows = stock_audit.stock_pooling_benefit(opening, sales, b.orders(spark), b.products(spark, dict(product_id="A")), D(1), D(3)).collect()
    assert sorted(tuple(r) for r in rows) == [("A", 2, 0, 2, 20), ("B", 3, 3, 0, None)]


def test_pooling_never_loses_more(spark):
    rng = random.Random(12)
    keys = [(f"P{i}", f"W{w}") for i in range(60) for w in range(rng.randint(1, 4))]
    opening = b.opening(spark, *[dict(product_id=p, warehouse_id=w, opening_units=rng.randint(0, 20)) for p, w in keys])
    sales = b.sales(spark, *[dict(date=D(rng.randint(1, 20)), product_id=p, warehouse_id=w, units_sold=rng.randint(1, 9)) for p, w in keys for _ in range(6)])
    orders = b.orders(spark, *[dict(order_id=f"O{i}", product_id=p, warehouse_id=w, arrival_date=D(rng.randint(1, 25)), units_ordered=rng.randint(1, 15))
                               for i, (p, w) in enumerate(keys)])
    rows = stock_audit.stock_pooling_benefit(opening, sales, orders, b.products(spark), D(1), D(20)).collect()
    single = {p for p, _ in keys if sum(q == p for q, _ in keys) == 1}
    assert all(r.avoidable_units >= 0 and (r.avoidable_units == 0 or r.product_id not in single) for r in rows)
    lost = {r.product_id: r.units_lost for r in ledger.lost_sales(ledger.rebuild_snapshots(opening, sales, orders, b.products(spark), D(1), D(20)))
            .groupBy("product_id").sum("units_lost").withColumnRenamed("sum(units_lost)", "units_lost").collect()}
    assert {r.product_id: r.units_lost for r in rows} == lost


def planned(spark, orders, quotes, snapshots=(), products=(dict(product_id="A"),)):
    """The plan of made-up orders from three suppliers: A far and cheap to ship, B near, C like B."""
    suppliers = b.suppliers(spark, dict(supplier_id="SUP-A", lead_time_days=40, volume_discount_pct=0.1, shipping_cost_per_kg=b.money(1)),
                            dict(supplier_id="SUP-B", lead_time_days=5, moq_units=1, volume_discount_threshold_units=10_000),
                            dict(supplier_id="SUP-C", lead_time_days=5, moq_units=1, volume_discount_threshold_units=10_000))
    chosen = replan.purchase_replan(b.orders(spark, *orders), b.products(spark, *products), suppliers,
                                    b.quotes(spark, *[dict(product_id=p, supplier_id=s, unit_cost=b.money(c)) for p, s, c in quotes]), b.snapshots(spark, *snapshots))
    return replan.share_shipments(chosen)


def test_lead_time_counts_only_when_stock_has_run_out(spark):
    orders = [dict(order_id="1", product_id="A", order_date=D(1)), dict(order_id="2", product_id="A", order_date=D(2))]
    empty = [dict(product_id="A", date=D(2), units_on_hand=0, stockout=1), dict(product_id="A", date=D(1), units_on_hand=1)]
    rows = {r.order_id: r for r in planned(spark, orders, [("A", "SUP-A", 5), ("A", "SUP-C", 6), ("A", "SUP-B", 6)], [*empty, empty[0]]).collect()}
    # Of the equal SUP-B and SUP-C the smaller id is taken.
    assert rows["1"].supplier_id == "SUP-A" and rows["2"].supplier_id == "SUP-B"
    assert (rows["2"].goods_cost, rows["2"].planned_shipping) == (600, 250)


def test_units_rise_to_the_minimum_and_to_a_near_discount(spark):
    units = {"1": 10, "2": 169, "3": 170, "4": 250}
    orders = [dict(order_id=i, product_id="A", order_date=D(int(i)), units_ordered=n) for i, n in units.items()]
    rows = {r.order_id: (r.planned_units, r.goods_cost) for r in planned(spark, orders, [("A", "SUP-A", 2)]).collect()}
    assert rows == {"1": (50, 100), "2": (169, 338), "3": (200, 360), "4": (250, 450)}


def test_own_supplier_joins_without_a_quote_and_unknown_products_stay(spark):
    orders = [dict(order_id="1", product_id="A", supplier_id="SUP-B"), dict(order_id="2", product_id="A", supplier_id="SUP-C"),
              dict(order_id="3", product_id="Z", supplier_id="SUP-B"), dict(order_id="4", product_id="N", supplier_id="SUP-?", order_date=D(9))]
    rows = {r.order_id: r for r in planned(spark, orders, [("A", "SUP-B", 9), ("Z", "SUP-A", 1)], products=[dict(product_id="A"), dict(product_id="N")]).collect()}
    # SUP-B quoted 9, so its catalog cost of 6 does not count; SUP-C has not quoted.
    assert (rows["1"].supplier_id, rows["1"].goods_cost) == ("SUP-B", 900) and (rows["2"].supplier_id, rows["2"].goods_cost) == ("SUP-C", 600)
    for kept in "34":
        assert (rows[kept].planned_units, rows[kept].goods_cost) == (100, 1000)
    # Orders 1 and 3 ship together from SUP-B: the larger charge of 250 is paid once.
    assert [rows[i].planned_shipping for i in "1234"] == [250, 250, 0, 100]


def test_equal_charges_are_paid_by_the_smallest_order(spark):
    orders = [dict(order_id=i, product_id="A", order_date=D(1)) for i in ("9", "10", "2")]
    plan = planned(spark, [*orders, orders[0]], [("A", "SUP-B", 3)])
    assert {r.order_id: r.planned_shipping for r in plan.collect()} == {"9": 0, "10": 250, "2": 0}
    assert [tuple(r) for r in replan.combined_orders(plan).collect()] == [(D(1), "SUP-B", 3, 300, 900, 250)]
