"""Hand-worked cases for boundaries, rounding and ordering rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import builders as b
from shelfwise.operators import backtest, catalog, demand, ledger, procurement, revenue, scenarios, stock


def test_product_policy_rounds_half_even(spark):
    p = b.products(spark,
                   dict(product_id="A", supply_days_target=15, base_demand_daily=3, reorder_point_multiplier=0.5,
                        unit_price=b.money(100), unit_cost=b.money("62.50")),
                   dict(product_id="B", supply_days_target=25), dict(product_id="C", supply_days_target=35),
                   dict(product_id="D", supply_days_target=45),
                   dict(product_id="Z", unit_price=b.money(0)))
    rows = {r.product_id: r for r in catalog.product_policy(p).collect()}
    assert [rows[k].safety_stock_days for k in "ABCD"] == [8, 12, 18, 22]
    assert rows["A"].reorder_point_units == 22
    assert rows["A"].margin_pct == 37.5
    assert rows["Z"].margin_pct is None


def test_catalog_entries_prefix_name_and_price(spark):
    p = b.products(spark,
                   dict(product_id="1", category="Laptops ", tier="Standard", unit_price=b.money(1000)),
                   dict(product_id="2", category="laptops", tier="Premium", unit_price=b.money(5)),
                   dict(product_id="3", category="Laptop-Bags", tier="Budget", unit_price=b.money(40)),
                   dict(product_id="4", category="Laptop-Bags", tier="Standard", unit_price=b.money("50.01")),
                   dict(product_id="5", category="Mice", tier="Deluxe"))
    rows = {r.product_id: r for r in catalog.catalog_entries(p).collect()}
    assert rows["1"].sku_prefix == rows["3"].sku_prefix == "LAP"
    assert rows["2"].list_price == Decimal("1300.00")
    assert rows["3"].display_name == "Laptop Bags Budget"
    assert rows["3"].list_price == Decimal("40.01")  # 50.01 x 0.8 = 40.008
    assert rows["5"].list_price is None


def test_month_factor_boost_and_damping(spark):
    p = b.products(spark, dict(product_id="L", category="Laptops"), dict(product_id="M", category="Mice"),
                   dict(product_id="N", category="Monitors"))
    f = demand.category_day_factors(p, b.events(spark, dict(date=dt.date(2030, 1, 1), category="ALL")),
                                    dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    got = {(r.category, r.date.month): r.month_factor for r in f.filter("day(date) = 1").collect()}
    assert abs(got[("laptops", 8)] - 1.32) < 1e-12
    assert abs(got[("mice", 11)] - 1.15) < 1e-12
    assert abs(got[("monitors", 1)] - 0.75) < 1e-12


def test_event_factor_overlap(spark):
    p = b.products(spark, dict(product_id="L", category="Laptops"), dict(product_id="M", category="Mice"))
    ev = b.events(spark, dict(date=dt.date(2023, 11, 24), category="ALL", multiplier=2.5, duration_days=4),
                  dict(date=dt.date(2023, 11, 27), category="Laptops", multiplier=2.0, duration_days=1),
                  dict(date=dt.date(2023, 11, 27), category="Laptops", multiplier=2.0, duration_days=1))
    f = demand.category_day_factors(p, ev, dt.date(2023, 11, 23), dt.date(2023, 11, 29))
    got = {(r.category, r.date.day): r.event_factor for r in f.collect()}
    want = {23: 1.0, 24: 2.5, 27: 3.875, 28: 2.45, 29: 1.0}
    for d, v in want.items():
        assert abs(got[("laptops", d)] - v) < 1e-12
    assert abs(got[("mice", 27)] - 1.9375) < 1e-12


def test_demand_plan_split_keeps_totals(spark):
    p = b.products(spark, dict(product_id="P", category="Monitors", base_demand_daily=7))
    op = b.opening(spark, dict(product_id="P", warehouse_id="W1", opening_units=0),
                   dict(product_id="P", warehouse_id="W2", opening_units=0),
                   dict(product_id="P", warehouse_id="W3", opening_units=0))
    ev = b.events(spark, dict(date=dt.date(2030, 1, 1), category="ALL"))
    span = (dt.date(2023, 1, 1), dt.date(2023, 3, 31))
    plan = demand.demand_plan(p, ev, op, *span).collect()
    expected = {r.date: r.expected_units for r in demand.expected_demand(p, ev, *span).collect()}
    for d, units in expected.items():
        got = sorted((r.warehouse_id, r.planned_units) for r in plan if r.date == d)
        q, rem = divmod(units, 3)
        want = [(w, q + (i < rem)) for i, w in enumerate(("W1", "W2", "W3")) if q + (i < rem) > 0]
        assert got == want


def test_allocate_units_largest_remainder(spark):
    units = spark.createDataFrame([(b.day(1), "P", 7), (b.day(2), "P", 1)],
                                  "date date, product_id string, expected_units long")
    weights = spark.createDataFrame([("P", "W1", 40), ("P", "W2", 35), ("P", "W3", 25)],
                                    "product_id string, warehouse_id string, weight long")
    got = {(r.date, r.warehouse_id): r.planned_units for r in demand.allocate_units(units, weights).collect()}
    assert (got[(b.day(1), "W1")], got[(b.day(1), "W2")], got[(b.day(1), "W3")]) == (3, 2, 2)
    assert [k for k in got if k[0] == b.day(2)] == [(b.day(2), "W1")]


def _ledger_case(spark):
    op = b.opening(spark, dict(product_id="P", opening_units=5))
    s = b.sales(spark, *[dict(date=b.day(i + 1), product_id="P", units_sold=u)
                         for i, u in enumerate([3, 4, 2, 1, 6])])
    po = b.orders(spark, dict(order_id="O1", product_id="P", order_date=b.day(1), arrival_date=b.day(4),
                              units_ordered=7))
    p = b.products(spark, dict(product_id="P", reorder_point_units=2))
    return op, s, po, p


def test_inventory_ledger_example(spark):
    op, s, po, p = _ledger_case(spark)
    led = ledger.rebuild_snapshots(op, s, po, p, b.day(1), b.day(5)).orderBy("date").collect()
    assert [r.units_on_hand for r in led] == [2, 0, 0, 6, 0]
    assert [r.lost for r in led] == [0, 2, 2, 0, 0]
    assert [r.units_on_order for r in led] == [7, 7, 7, 0, 0]
    assert [r.stockout for r in led] == [0, 1, 1, 0, 1]
    totals = ledger.lost_sales(ledger.rebuild_snapshots(op, s, po, p, b.day(1), b.day(5))).collect()[0]
    assert (totals.units_lost, totals.days_unmet, totals.stockout_days) == (4, 2, 3)
    assert totals.units_demanded == 16 and totals.units_served == 12


def test_ledger_conserves_units(spark, sf0001):
    from shelfwise.sources.tables import Tables
    t = Tables(spark, sf0001)
    led = ledger.rebuild_snapshots(t.opening, t.sales, t.orders, t.products)
    per_key = ledger.lost_sales(led).join(
        led.groupBy("product_id", "warehouse_id").agg({"receipts": "sum"}).withColumnRenamed("sum(receipts)", "rec"),
        ["product_id", "warehouse_id"])
    last = led.filter(led.date == dt.date(2024, 12, 31)).select("product_id", "warehouse_id", "units_on_hand")
    keys = ledger.stocked_keys(t.opening)
    law = per_key.join(last, ["product_id", "warehouse_id"]).join(keys, ["product_id", "warehouse_id"])
    bad = law.filter("opening_units + rec - units_served != units_on_hand").count()
    assert bad == 0 and law.count() == keys.count()


def test_backtest_example(spark):
    op = b.opening(spark, dict(product_id="P", opening_units=5))
    s = b.sales(spark, *[dict(date=b.day(i + 1), product_id="P", units_sold=u)
                         for i, u in enumerate([3, 4, 2, 1, 6])])
    p = b.products(spark, dict(product_id="P", reorder_point_units=2, base_demand_daily=1, supply_days_target=7,
                               unit_cost=b.money("10.01")))
    sup = b.suppliers(spark, dict(supplier_id="SUP-A", lead_time_days=3, moq_units=1,
                                  volume_discount_threshold_units=7, volume_discount_pct=0.05))
    orders = backtest.reorder_policy_backtest(op, s, p, sup, b.day(1), b.day(5)).orderBy("order_date").collect()
    assert [r.order_date for r in orders] == [b.day(1), b.day(5)]
    assert orders[0].arrival_date == b.day(4) and orders[0].units_ordered == 7
    assert orders[0].volume_discount_applied and orders[0].total_cost == Decimal("66.57")  # 7 x 9.5095
    policy = backtest.reorder_policy_backtest(op, s, p, sup, b.day(1), b.day(5))
    snaps = backtest.backtest_snapshots(op, s, p, policy, b.day(1), b.day(5)).orderBy("date").collect()
    assert [r.units_on_hand for r in snaps] == [2, 0, 0, 6, 0]
    assert [r.units_on_order for r in snaps] == [7, 7, 7, 0, 7]


def test_backtest_unknown_product_never_orders(spark):
    op = b.opening(spark, dict(product_id="X", opening_units=0))
    s = b.sales(spark, dict(date=b.day(1), product_id="X", units_sold=3))
    p = b.products(spark, dict(product_id="P"))
    sup = b.suppliers(spark, dict(supplier_id="SUP-A"))
    assert backtest.reorder_policy_backtest(op, s, p, sup, b.day(1), b.day(5)).count() == 0


def test_sweep_counts_orders_and_stockouts(spark):
    op = b.opening(spark, dict(product_id="P", opening_units=5))
    s = b.sales(spark, *[dict(date=b.day(i + 1), product_id="P", units_sold=u)
                         for i, u in enumerate([3, 4, 2, 1, 6])])
    p = b.products(spark, dict(product_id="P", base_demand_daily=1, supply_days_target=7))
    sup = b.suppliers(spark, dict(supplier_id="SUP-A", lead_time_days=3, moq_units=1))
    rows = {r.multiplier: r for r in backtest.reorder_policy_sweep(op, s, p, sup, (0.0, 0.2), b.day(1),
                                                                     b.day(5)).collect()}
    # m = 0.2 gives reorder point round(1 x 15 x 0.2) = 3: orders on days 1 and 5 as in the example.
    assert rows[0.2].orders == 2 and rows[0.2].stockout_rows == 3
    # m = 0 orders only when empty: day 2 (arrives day 5).
    assert rows[0.0].orders == 1


def test_alerts_and_triggers_at_equality(spark):
    snaps = b.snapshots(spark, dict(date=b.day(1), product_id="P", units_on_hand=1, reorder_point=15),
                        dict(date=b.day(2), product_id="P", units_on_hand=15, reorder_point=15))
    p = b.products(spark, dict(product_id="P", reorder_point_units=15))
    assert stock.reorder_alerts(snaps, p).count() == 0
    assert stock.reorder_triggers(snaps).count() == 2


def test_lost_revenue_example(spark):
    snaps = b.snapshots(spark, dict(date=b.day(1), product_id="P", warehouse_id="W1", stockout=1, units_on_hand=0),
                        dict(date=b.day(1), product_id="P", warehouse_id="W2", stockout=1, units_on_hand=0),
                        dict(date=b.day(1), product_id="P", warehouse_id="W2", stockout=1, units_on_hand=0),
                        dict(date=b.day(1), product_id="Q", warehouse_id="W2", stockout=1, units_on_hand=0))
    p = b.products(spark, dict(product_id="P", base_demand_daily=10, unit_price=b.money(5)))
    assert stock.lost_revenue(snaps, p).collect()[0][0] == Decimal("100.00")


def test_event_lift_example(spark):
    start = dt.date(2023, 11, 24)
    rows = [dict(date=start - dt.timedelta(days=k), product_id="P", units_sold=10) for k in range(1, 15)]
    rows += [dict(date=start + dt.timedelta(days=k), product_id="P", units_sold=20) for k in range(5)]
    s = b.sales(spark, *rows)
    lift = scenarios.event_demand_lift(s).collect()[0]
    assert lift.lift == 2.5 and lift.lift_per_day == 2.0
    snaps = b.snapshots(spark, dict(date=start + dt.timedelta(days=1), product_id="P", stockout=1, units_on_hand=0))
    loss = scenarios.event_stockout_loss(s, snaps).collect()[0]
    assert loss.loss == 0.0 and str(loss.loss) == "0.0"


def test_period_activity_category_filter(spark):
    s = b.sales(spark, dict(date=b.day(1), product_id="L", units_sold=2),
                dict(date=b.day(1), product_id="L", units_sold=2),
                dict(date=b.day(1), product_id="M", units_sold=5),
                dict(date=b.day(2), product_id="X", units_sold=1))
    snaps = b.snapshots(spark, dict(date=b.day(2), product_id="L", units_on_hand=0, stockout=1),
                        dict(date=b.day(2), product_id="L", warehouse_id="W2", units_on_hand=None, stockout=1))
    p = b.products(spark, dict(product_id="L", category=" laptops"), dict(product_id="M", category="Mice"))
    rows = {(r.date, r.product_id): r for r in
            scenarios.period_activity(s, snaps, p, b.day(1), b.day(2), category="Laptops").collect()}
    assert set(rows) == {(b.day(1), "L"), (b.day(2), "L")}
    assert rows[(b.day(1), "L")].units_sold == 2 and rows[(b.day(1), "L")].stock_on_hand is None
    assert rows[(b.day(2), "L")].units_sold == 0 and rows[(b.day(2), "L")].stock_on_hand == 0
    assert rows[(b.day(2), "L")].stockout_rows == 2
    everything = scenarios.period_activity(s, snaps, p, b.day(1), b.day(2)).collect()
    assert {(r.date, r.product_id) for r in everything} == {(b.day(1), "L"), (b.day(1), "M"), (b.day(2), "L"),
                                                            (b.day(2), "X")}


def test_near_miss_band(spark):
    po = b.orders(spark, *[dict(order_id=f"O{u}", units_ordered=u, total_cost=b.money(10 * u))
                           for u in (159, 160, 199, 200)])
    sup = b.suppliers(spark, dict(supplier_id="SUP-A"))
    got = {r.order_id: r.savings for r in procurement.discount_near_misses(po, sup).collect()}
    assert set(got) == {"O160", "O199"}
    assert abs(got["O160"] - 80.0) < 1e-9 and abs(got["O199"] - 99.5) < 1e-9
    hist = {r.bucket: r.orders for r in procurement.near_miss_histogram(spark, po, sup).collect()}
    assert len(hist) == 20 and hist[1] == 1 and hist[20] == 1 and sum(hist.values()) == 2


def test_consolidation_waste_example(spark):
    po = b.orders(spark, *[dict(order_id=f"O{i}", shipping_cost=b.money(x)) for i, x in enumerate((625, 500, 240))],
                  dict(order_id="O0", shipping_cost=b.money(625)))
    row = procurement.consolidation_waste(po).collect()[0]
    assert (row.orders, row.total_shipping, row.waste) == (3, Decimal("1365.00"), Decimal("740.00"))


def test_switch_savings_example(spark):
    po = b.orders(spark, dict(order_id="O", product_id="P", supplier_id="SUP-A", units_ordered=100,
                              total_cost=b.money(1000), lead_time_actual=14))
    sup = b.suppliers(spark, dict(supplier_id="SUP-A"), dict(supplier_id="SUP-B", lead_time_days=7),
                      dict(supplier_id="SUP-C", lead_time_days=22), dict(supplier_id="SUP-D", lead_time_days=14))
    q = b.quotes(spark, dict(product_id="P", supplier_id="SUP-B", unit_cost=b.money("9.40")),
                 dict(product_id="P", supplier_id="SUP-C", unit_cost=b.money("9.00")),
                 dict(product_id="P", supplier_id="SUP-D", unit_cost=b.money("9.50")),
                 dict(product_id="P", supplier_id="SUP-A", unit_cost=b.money("1.00")))
    rows = procurement.supplier_switch_savings(po, q, sup).collect()
    assert [(r.alt_supplier_id, r.savings) for r in rows] == [("SUP-B", Decimal("60.00"))]


def test_reprice_exact_cents(spark):
    po = b.orders(spark, dict(order_id="O", product_id="P", units_ordered=200, unit_cost=b.money("9.51"),
                              total_cost=b.money("1901.90"), shipping_cost=b.money("500.00"),
                              total_cost_with_shipping=b.money("2401.90"), volume_discount_applied=True))
    p = b.products(spark, dict(product_id="P", unit_cost=b.money("10.01"), weight_kg=1.0))
    sup = b.suppliers(spark, dict(supplier_id="SUP-A"))
    r = procurement.reprice_orders(po, p, sup).collect()[0]
    assert (r.calc_unit_cost, r.calc_total_cost, r.matches) == (Decimal("9.51"), Decimal("1901.90"), True)


def test_moving_average_rows(spark):
    s = b.sales(spark, *[dict(date=b.day(i), product_id="P", units_sold=1, unit_price=b.money(i))
                         for i in range(1, 9)])
    got = [r.moving_avg for r in revenue.revenue_moving_average(s).orderBy("date").collect()]
    assert got == [None] * 6 + [4.0, 5.0]


def test_number_orders_padding_and_order(spark):
    po = b.orders(spark, dict(order_id="Z", order_date=b.day(2), product_id="A"),
                  dict(order_id="Y", order_date=b.day(1), product_id="B"),
                  dict(order_id="X", order_date=b.day(1), product_id="B"),
                  dict(order_id="X", order_date=b.day(1), product_id="B"))
    got = sorted((r.seq, r.order_id, r.new_order_id) for r in procurement.number_orders(po, 3).collect())
    assert got == [(1, "X", "PO-00001"), (2, "Y", "PO-00002"), (3, "Z", "PO-00003")]


def test_monthly_summary_flags_once(spark):
    s = b.sales(spark, dict(date=dt.date(2023, 1, 5), product_id="P", units_sold=1),
                dict(date=dt.date(2023, 2, 5), product_id="P", units_sold=1),
                dict(date=dt.date(2023, 3, 5), product_id="P", units_sold=3))
    rows = revenue.monthly_revenue_summary(s).collect()
    for flag in ("is_first", "is_last", "is_peak", "is_low"):
        assert sum(r[flag] for r in rows) == 1
    low = [r.month for r in rows if r.is_low][0]
    assert low == dt.date(2023, 1, 1)


def test_opportunity_rollup_shares_and_goal(spark):
    from shelfwise.plans import reports

    summaries = spark.createDataFrame(
        [("a", "cost_savings", 30.0, 3, 10.0), ("b", "lost_revenue", 70.0, 1, 70.0), ("c", "cost_savings", 0.0, 0, None)],
        "scenario string, type string, amount double, affected bigint, mean_value double")
    po = b.orders(spark, dict(order_id="O1", total_cost=b.money(400)), dict(order_id="O2", total_cost=b.money(600)))
    rows = {r.scenario: r for r in reports.opportunity_rollup(summaries, po, goal_share=0.3).collect()}
    assert rows["a"].share_pct == 30.0 and rows["b"].share_pct == 70.0 and rows["c"].share_pct == 0.0
    assert all(r.total_opportunity == 100.0 and r.improvement_potential_pct == 10.0 for r in rows.values())
    assert rows["a"].goal == 30.0
    assert sum(r.share_pct for r in rows.values()) == 100.0


def test_with_event_factor_on_any_rows(spark):
    ev = b.events(spark, dict(date=dt.date(2023, 11, 24), category="ALL", multiplier=2.5, duration_days=4),
                  dict(date=dt.date(2023, 11, 27), category="Laptops", multiplier=2.0, duration_days=1))
    rows = spark.createDataFrame(
        [(dt.date(2023, 11, d), c, i) for i, (d, c) in enumerate([(23, "Laptops"), (24, "laptops "), (27, "Laptops"),
                                                                    (28, "Laptops"), (29, "Laptops"), (27, "Mice"),
                                                                    (27, "Mice")])],
        "date date, category string, row_id int")
    got = {r.row_id: r.event_factor for r in demand.with_event_factor(rows, ev).collect()}
    want = [1.0, 2.5, 3.875, 2.45, 1.0, 1.9375, 1.9375]
    assert len(got) == 7 and all(abs(got[i] - w) < 1e-12 for i, w in enumerate(want))


def test_days_of_cover_keeps_quiet_keys(spark):
    snaps = b.snapshots(spark, dict(date=b.day(60), product_id="P", units_on_hand=56),
                        dict(date=b.day(60), product_id="Q", units_on_hand=10),
                        dict(date=b.day(59), product_id="Q", units_on_hand=99))
    # P sells 2 a day in the 28 days to day 60; Q sold only long before its window.
    rows = [dict(date=b.day(d), product_id="P", units_sold=2) for d in range(33, 61)]
    rows += [dict(date=b.day(5), product_id="Q", units_sold=9)]
    p = b.products(spark, dict(product_id="P", supplier_id="SUP-A"), dict(product_id="Q", supplier_id="SUP-A"))
    sup = b.suppliers(spark, dict(supplier_id="SUP-A", lead_time_days=30))
    got = {r.product_id: r for r in stock.days_of_cover(snaps, b.sales(spark, *rows), p, sup).collect()}
    assert got["P"].mean_daily_demand == 2.0 and got["P"].days_of_cover == 28.0 and got["P"].short is True
    assert got["Q"].mean_daily_demand == 0.0 and got["Q"].days_of_cover is None and got["Q"].units_on_hand == 10
