"""Policy comparison and supplier disruption against a plain day-by-day replay, on made-up keys."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

import builders as b
from shelfwise.operators import policies

START = dt.date(2024, 1, 1)
DAYS = 120
END = START + dt.timedelta(days=DAYS - 1)


def random_keys(seed: int, count: int) -> list[dict]:
    """Made-up stocked keys with their terms; some are of unknown products or suppliers."""
    rng = random.Random(seed)
    keys = []
    for k in range(count):
        busy = rng.choice([0, 1, 4])
        keys.append(dict(product=f"P{k:03d}", known=k % 17 != 3, supplier=["SUP-A", "SUP-B", "SUP-C", "SUP-X", None][k % 5],
                         opening=rng.randint(0, 80), demand=[rng.choice([0, 0, 1, 2, 3, 9]) * busy for _ in range(DAYS)],
                         base=rng.randint(0, 5), target=rng.randint(1, 30), point=rng.randint(0, 30), price=b.money(rng.randint(1, 90)),
                         cost=b.money(rng.randint(1, 5000) / 100)))
    return keys


TERMS = {"SUP-A": dict(lead_time_days=7, moq_units=20, volume_discount_threshold_units=50, volume_discount_pct=0.05),
         "SUP-B": dict(lead_time_days=15, moq_units=45, volume_discount_threshold_units=50, volume_discount_pct=0.125),
         "SUP-C": dict(lead_time_days=1, moq_units=1, volume_discount_threshold_units=1000, volume_discount_pct=0.1)}


def tables(spark, keys):
    opening = b.opening(spark, *[dict(product_id=k["product"], opening_units=k["opening"]) for k in keys])
    sales = b.sales(spark, *[dict(date=START + dt.timedelta(days=d), product_id=k["product"], units_sold=u)
                             for k in keys for d, u in enumerate(k["demand"]) if u])
    products = b.products(spark, *[dict(product_id=k["product"], supplier_id=k["supplier"], base_demand_daily=k["base"], supply_days_target=k["target"],
                                        reorder_point_units=k["point"], unit_price=k["price"], unit_cost=k["cost"]) for k in keys if k["known"]])
    return opening, sales, products, b.suppliers(spark, *[dict(supplier_id=s, **t) for s, t in TERMS.items()])


def replay(key: dict, dynamic: bool = False, held: tuple[int, int] | None = None) -> dict:
    """One key's orders, stockout days, lost units and delayed orders, day by day."""
    terms = TERMS.get(key["supplier"]) if key["known"] else None
    stock, due, orders, out, lost, delayed = key["opening"], None, [], 0, 0, 0
    if terms:
        units, threshold = max(key["base"] * key["target"], terms["moq_units"]), terms["volume_discount_threshold_units"]
        if dynamic and threshold > units >= Decimal("0.85") * threshold:
            units = threshold
    for day, wanted in enumerate(key["demand"]):
        if due == day:
            stock, due = stock + units, None
        lost += max(0, wanted - stock)
        stock = max(0, stock - wanted)
        out += stock == 0
        if not terms or due is not None:
            continue
        point = key["point"]
        if dynamic and day >= 29:
            last = key["demand"][day - 29:day + 1]
            point = round(statistics.fmean(last) * terms["lead_time_days"] + 1.645 * statistics.stdev(last), 9)
        if stock <= point:
            due = day + terms["lead_time_days"]
            if held and held[0] <= due <= held[1]:
                due, delayed = held[1] + 1, delayed + 1
            orders.append((day, due, units))
    return dict(orders=orders, out=out, lost=lost, delayed=delayed)


def cost(key: dict, units: int) -> Decimal:
    terms = TERMS[key["supplier"]]
    off = Decimal(str(terms["volume_discount_pct"])) if units >= terms["volume_discount_threshold_units"] else 0
    return (units * key["cost"] * (1 - off)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def test_policy_comparison_matches_a_plain_replay(spark):
    keys = random_keys(3, 150)
    opening, sales, products, suppliers = tables(spark, keys)
    replayed = policies.replay_policies(opening, sales, products, suppliers, START, END).cache()
    listed = {(r.policy, r.product_id, (r.order_date - START).days): r for r in policies.policy_orders(replayed).collect()}
    for row in policies.policy_comparison(replayed, products).collect():
        runs = [(k, replay(k, row.policy == "dynamic")) for k in keys]
        orders = [(k, o) for k, r in runs for o in r["orders"]]
        assert row.orders == len(orders) and row.spend == sum(cost(k, o[2]) for k, o in orders)
        assert row.discount_pct == pytest.approx(100 * sum(o[2] >= TERMS[k["supplier"]]["volume_discount_threshold_units"] for k, o in orders) / len(orders))
        assert row.stockout_rate_pct == pytest.approx(100 * sum(r["out"] for _, r in runs) / (DAYS * len(keys)))
        assert row.units_lost == sum(r["lost"] for _, r in runs)
        assert row.lost_revenue == sum(r["lost"] * k["price"] for k, r in runs if k["known"])
        for k, (day, due, units) in orders:
            found = listed.pop((row.policy, k["product"], day))
            assert (found.units_ordered, (found.arrival_date - START).days, found.total_cost) == (units, due, cost(k, units))
    assert not listed
    replayed.unpersist()


def test_a_point_that_follows_demand_saves_a_key_whose_demand_has_grown(spark):
    # From day 41 on ten units a day are wanted; seven days' supply is 70, far above the fixed point of 15.
    key = dict(product="P1", known=True, supplier="SUP-A", opening=100, demand=[1] * 40 + [10] * 80, base=20, target=10, point=15,
               price=b.money(10), cost=b.money(5))
    opening, sales, products, suppliers = tables(spark, [key])
    fixed, moving = sorted(policies.policy_comparison(policies.replay_policies(opening, sales, products, suppliers, START, END), products).collect())
    assert (fixed.policy, moving.policy) == ("baseline", "dynamic")
    assert (fixed.units_lost, moving.units_lost) == (replay(key)["lost"], replay(key, dynamic=True)["lost"]) == (150, 40)
    assert (fixed.lost_revenue, moving.lost_revenue) == (1500, 400)


def test_both_policies_are_listed_without_stock(spark):
    opening, sales, products, suppliers = tables(spark, random_keys(1, 3))
    rows = policies.policy_comparison(policies.replay_policies(opening.limit(0), sales, products, suppliers, START, END), products).collect()
    assert sorted(tuple(r) for r in rows) == [("baseline", 0, 0, None, None, 0, 0), ("dynamic", 0, 0, None, None, 0, 0)]


def test_supplier_disruption_matches_a_plain_replay(spark):
    keys = random_keys(5, 150)
    opening, sales, products, suppliers = tables(spark, keys)
    first, days = START + dt.timedelta(days=40), 21
    found = policies.supplier_disruption_test(opening, sales, products, suppliers, first, days, START, END).collect()
    assert {r.supplier_id for r in found} == set(TERMS)
    for row in found:
        own = [k for k in keys if k["known"] and k["supplier"] == row.supplier_id]
        pairs = [(k, replay(k), replay(k, held=(40, 61))) for k in own]
        assert tuple(row)[1:] == (len(own), sum(d["delayed"] for _, _, d in pairs), sum(d["lost"] - u["lost"] for _, u, d in pairs),
                                  sum((d["lost"] - u["lost"]) * k["price"] for k, u, d in pairs))
    # Suppliers do not affect each other: one alone gives the same row.
    alone = policies.supplier_disruption_test(opening, sales, products, suppliers.filter("supplier_id = 'SUP-B'"), first, days, START, END).collect()
    assert alone == [r for r in found if r.supplier_id == "SUP-B"] and alone[0].delayed_orders > 0
