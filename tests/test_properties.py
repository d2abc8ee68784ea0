"""Randomised checks against plain-Python step-by-step versions.

Each test builds many random keys in one DataFrame (one Spark job per check)
and compares every key with a direct day-by-day computation.  All rows are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

import builders as b
from shelfwise.operators import backtest, demand, ledger

START = dt.date(2023, 1, 1)
DAYS = 40
END = START + dt.timedelta(days=DAYS - 1)


def _random_keys(seed: int, n: int):
    rng = random.Random(seed)
    keys = []
    for k in range(n):
        demand_by_day = {d: rng.choice([0, 0, 1, 2, 3, 5, 8, 13]) for d in range(DAYS)}
        orders = []
        for o in range(rng.randint(0, 4)):
            placed = rng.randint(-10, DAYS - 1)
            lead = rng.randint(0, 12)
            orders.append((f"O{k}-{o}", placed, placed + lead, rng.randint(1, 30)))
        keys.append(dict(pid=f"P{k:04d}", opening=rng.randint(0, 20), demand=demand_by_day, orders=orders))
    return keys


def _python_ledger(key):
    on_hand, rows = key["opening"], []
    for d in range(DAYS):
        receipts = sum(u for _, _, arr, u in key["orders"] if arr == d)
        on_order = sum(u for _, placed, arr, u in key["orders"] if placed <= d < arr)
        available = on_hand + receipts
        served = min(available, key["demand"][d])
        on_hand = available - served
        rows.append((on_hand, on_order, key["demand"][d] - served))
    return rows


def _frames(spark, keys):
    def day(i: int) -> dt.date:
        return START + dt.timedelta(days=i)

    opening = b.opening(spark, *[dict(product_id=k["pid"], opening_units=k["opening"]) for k in keys])
    sales_rows = []
    for k in keys:
        for d, u in k["demand"].items():
            if u:
                # Split a day's demand over two lines, and resend the first line once in a while.
                first = u // 2
                if first:
                    sales_rows.append(dict(date=day(d), product_id=k["pid"], units_sold=first))
                sales_rows.append(dict(date=day(d), product_id=k["pid"], units_sold=u - first,
                                       recorded_at=dt.datetime(2023, 1, 1, 13)))
                if first and d % 7 == 0:
                    sales_rows.append(dict(date=day(d), product_id=k["pid"], units_sold=first))
    sales = b.sales(spark, *sales_rows)
    orders = b.orders(spark, *[dict(order_id=oid, product_id=k["pid"], order_date=day(p), arrival_date=day(a),
                                    units_ordered=u)
                               for k in keys for oid, p, a, u in k["orders"]])
    products = b.products(spark, *[dict(product_id=k["pid"]) for k in keys])
    return opening, sales, orders, products


def test_ledger_matches_day_by_day(spark):
    keys = _random_keys(7, 250)
    opening, sales, orders, products = _frames(spark, keys)
    led = ledger.rebuild_snapshots(opening, sales, orders.unionByName(orders.limit(5)), products, START, END)
    got = {}
    for r in led.select("product_id", "date", "units_on_hand", "units_on_order", "lost").collect():
        got[(r.product_id, (r.date - START).days)] = (r.units_on_hand, r.units_on_order, r.lost)
    assert len(got) == len(keys) * DAYS
    for k in keys:
        for d, want in enumerate(_python_ledger(k)):
            assert got[(k["pid"], d)] == want, (k["pid"], d)


def _python_policy(opening, demand_by_day, rp, units, lead):
    stock, open_units, arrival, orders, stockouts = opening, 0, None, [], 0
    for d in range(DAYS):
        if arrival is not None and arrival <= d:
            stock += open_units
            open_units, arrival = 0, None
        stock = max(0, stock - demand_by_day[d])
        if rp is not None and stock <= rp and arrival is None:
            orders.append(d)
            open_units, arrival = units, d + lead
        stockouts += stock == 0
    return orders, stockouts


def _python_lost(opening, demand_by_day, rp, units, lead):
    stock, open_units, arrival, demanded, lost = opening, 0, None, 0, 0
    for d in range(DAYS):
        if arrival is not None and arrival <= d:
            stock += open_units
            open_units, arrival = 0, None
        demanded += demand_by_day[d]
        lost += max(0, demand_by_day[d] - stock)
        stock = max(0, stock - demand_by_day[d])
        if rp is not None and stock <= rp and arrival is None:
            open_units, arrival = units, d + lead
    return demanded, lost


def test_backtest_matches_day_by_day(spark):
    rng = random.Random(11)
    keys = _random_keys(11, 200)
    opening, sales, _, _ = _frames(spark, keys)
    products, suppliers, terms = [], [], {}
    for i, k in enumerate(keys):
        known = i % 10 != 0  # every tenth key has an unknown supplier and never orders
        sup = f"S{i % 7}" if known else "S-UNKNOWN"
        products.append(dict(product_id=k["pid"], supplier_id=sup, reorder_point_units=rng.randint(0, 15),
                             base_demand_daily=rng.randint(1, 4), supply_days_target=rng.randint(2, 9)))
    for s in range(7):
        suppliers.append(dict(supplier_id=f"S{s}", lead_time_days=rng.randint(1, 9), moq_units=rng.randint(1, 30)))
    for p in products:
        sup = next((s for s in suppliers if s["supplier_id"] == p["supplier_id"]), None)
        size = max(p["base_demand_daily"] * p["supply_days_target"], sup["moq_units"]) if sup else None
        terms[p["product_id"]] = (p["reorder_point_units"] if sup else None, size,
                                  sup["lead_time_days"] if sup else None)
    prod_df, sup_df = b.products(spark, *products), b.suppliers(spark, *suppliers)
    policy = backtest.reorder_policy_backtest(opening, sales, prod_df, sup_df, START, END)
    got = {}
    for r in policy.collect():
        got.setdefault(r.product_id, []).append(((r.order_date - START).days, (r.arrival_date - START).days,
                                                 r.units_ordered))
    sweep_keys = backtest.replay(backtest.policy_keys(opening, prod_df, sup_df), sales, START, END).collect()
    stockouts = {r.product_id: r.stockout_rows for r in sweep_keys}
    lost = {r.product_id: (r.units_demanded, r.units_lost) for r in sweep_keys}
    for k in keys:
        rp, size, lead = terms[k["pid"]]
        want_days, want_stockouts = _python_policy(k["opening"], k["demand"], rp, size, lead)
        assert sorted(got.get(k["pid"], [])) == [(d, d + lead, size) for d in want_days], k["pid"]
        assert stockouts[k["pid"]] == want_stockouts, k["pid"]
        assert lost[k["pid"]] == _python_lost(k["opening"], k["demand"], rp, size, lead), k["pid"]


def test_allocation_matches_largest_remainder(spark):
    rng = random.Random(5)
    units_rows, weight_rows, cases = [], [], {}
    for p in range(150):
        pid = f"P{p}"
        ws = {f"W{w}": rng.choice([0, 1, 2, 5, 40]) for w in range(rng.randint(1, 5))}
        if sum(ws.values()) == 0:
            ws["W0"] = 1
        weight_rows += [(pid, w, v) for w, v in ws.items()]
        units = rng.randint(0, 50)
        units_rows.append((START, pid, units))
        total = sum(ws.values())
        base = {w: units * v // total for w, v in ws.items()}
        left = units - sum(base.values())
        order = sorted(ws, key=lambda w: (-(units * ws[w] % total), w))
        for w in order[:left]:
            base[w] += 1
        cases[pid] = {w: u for w, u in base.items() if u > 0}
    units_df = spark.createDataFrame(units_rows, "date date, product_id string, expected_units long")
    weights = spark.createDataFrame(weight_rows, "product_id string, warehouse_id string, weight long")
    got = {}
    for r in demand.allocate_units(units_df, weights).collect():
        got.setdefault(r.product_id, {})[r.warehouse_id] = r.planned_units
    for pid, want in cases.items():
        assert got.get(pid, {}) == want, pid
    assert demand.allocate_units(units_df, weights).agg(F.sum("planned_units")).collect()[0][0] == \
        sum(u for _, _, u in units_rows)


def test_number_orders_matches_a_plain_sort(spark):
    from shelfwise.operators import procurement

    rng = random.Random(3)
    rows = []
    for i in range(700):
        rows.append(dict(order_id=f"PO-{rng.randint(0, 10**6):07d}-{i}", order_date=START + dt.timedelta(days=rng.randint(0, 9)),
                         product_id=rng.choice(["A", "B", "C"]), warehouse_id=rng.choice(["W1", "W2"])))
    rows += rows[:25]  # resent copies count once
    orders = b.orders(spark, *rows)
    unique = {r["order_id"]: r for r in rows}
    expected = sorted(unique.values(), key=lambda r: (r["order_date"], r["product_id"], r["warehouse_id"], r["order_id"]))
    want = {r["order_id"]: i + 1 for i, r in enumerate(expected)}
    for parts in (1, 5, 13):
        got = {r.order_id: (r.seq, r.new_order_id) for r in procurement.number_orders(orders, parts).collect()}
        assert {k: v[0] for k, v in got.items()} == want
        assert all(v[1] == f"PO-{v[0]:05d}" for v in got.values())
