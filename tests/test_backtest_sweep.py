"""The reorder-point sweep agrees with separate backtests at each setting."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import backtest
from shelfwise.sources.tables import Tables


def test_sweep_equals_backtests(spark, sf0001):
    t = Tables(spark, sf0001)
    multipliers = (0.3, 0.6)
    sweep = {r.multiplier: r for r in
             backtest.reorder_policy_sweep(t.opening, t.sales, t.products, t.suppliers, multipliers).collect()}
    for m in multipliers:
        products = t.products.withColumn(
            "reorder_point_units",
            F.bround(F.col("base_demand_daily") * 15 * F.lit(m).cast("decimal(18,6)"), 0).cast("long"))
        orders = backtest.reorder_policy_backtest(t.opening, t.sales, products, t.suppliers)
        snaps = backtest.backtest_snapshots(t.opening, t.sales, products, orders)
        got = orders.agg(F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("spend")).collect()[0]
        stockouts = snaps.filter("units_on_hand = 0").count()
        assert sweep[m].orders == got.n
        assert sweep[m].spend == got.spend
        assert sweep[m].stockout_rows == stockouts
        assert abs(sweep[m].stockout_rate_pct - 100.0 * stockouts / snaps.count()) < 1e-9


def test_fill_rate_equals_ledger_losses(spark, sf0001):
    t = Tables(spark, sf0001)
    rates = {r.multiplier: r for r in
             backtest.policy_fill_rate(t.opening, t.sales, t.products, t.suppliers, (0.4,)).collect()}
    products = t.products.withColumn(
        "reorder_point_units",
        F.bround(F.col("base_demand_daily") * 15 * F.lit(0.4).cast("decimal(18,6)"), 0).cast("long"))
    orders = backtest.reorder_policy_backtest(t.opening, t.sales, products, t.suppliers)
    snaps = backtest.backtest_snapshots(t.opening, t.sales, products, orders)
    led = snaps.agg(F.sum("demand").alias("d"), F.sum("lost").alias("l")).collect()[0]
    r = rates[0.4]
    assert (r.units_demanded, r.units_lost, r.units_served) == (led.d, led.l, led.d - led.l)
    assert abs(r.fill_rate_pct - 100.0 * (led.d - led.l) / led.d) < 1e-9
