"""Stockout risk: ranking beside stock over base demand, no knowledge of the future, and small made-up cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import builders as b
from shelfwise.operators import risk
from shelfwise.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ranks_better_than_stock_over_base_demand(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    t = Tables(spark, folder)
    found = risk.stockout_risk(t.snapshots, t.sales, t.products, t.suppliers, t.events).cache()
    assert found.filter("risk is null or risk < 0 or risk > 1").isEmpty()
    assert found.count() == found.select("date", "product_id", "warehouse_id").distinct().count()
    days = F.try_divide(F.col("units_on_hand").cast("double"), F.col("base_demand_daily"))
    plain = (t.unique("inventory_snapshots").filter((F.col("units_on_hand") > 0) & F.col("date").between(F.lit(risk.FIRST_DAY), F.lit(risk.LAST_DAY)))
             .join(t.products, "product_id").select("date", "product_id", "warehouse_id", F.coalesce(-days, F.lit(-1e18)).alias("plain")))
    assert plain.count() == found.count()
    assert risk.ranking_quality(found, t.snapshots) > risk.ranking_quality(plain, t.snapshots, "plain") + 0.01
    found.unpersist()


def made_up(spark, last: dt.date):
    """Keys that sell steadily and are refilled every 20 or 50 days; those refilled late run empty."""
    start, snaps, sold = dt.date(2024, 6, 1), [], []
    for p in range(12):
        stock, gap = 40, 20 if p % 2 else 50
        for d in range((last - start).days + 1):
            stock = stock + 42 if d % gap == gap - 1 else stock
            units = min(stock, 2)
            stock -= units
            day = start + dt.timedelta(days=d)
            snaps.append(dict(date=day, product_id=f"P{p}", units_on_hand=stock, stockout=int(stock == 0)))
            if units:
                sold.append(dict(date=day, product_id=f"P{p}", units_sold=units))
    return (b.snapshots(spark, *snaps), b.sales(spark, *sold), b.products(spark, *[dict(product_id=f"P{p}") for p in range(11)]),
            b.suppliers(spark, dict(supplier_id="SUP-A")), b.events(spark))


def test_later_rows_change_neither_model_nor_earlier_risks(spark):
    snaps, sales, *rest = made_up(spark, dt.date(2024, 12, 31))
    day = dt.date(2024, 10, 5)

    def risks(until):
        cut = F.col("date") <= F.lit(until)
        found = risk.stockout_risk(snaps.filter(cut), sales.filter(cut), *rest).filter(F.col("date") <= F.lit(day))
        return {(r.date, r.product_id): r.risk for r in found.collect()}

    whole = risks(dt.date(2024, 12, 31))
    assert whole and whole == pytest.approx(risks(day))
    assert {p for _, p in whole} <= {f"P{p}" for p in range(11)}


def test_no_stockouts_to_learn_from(spark):
    snaps, sales, *rest = made_up(spark, dt.date(2024, 12, 31))
    late = F.col("date") > F.lit(risk.LEARN_UNTIL)
    rows = risk.stockout_risk(snaps.filter(late), sales, *rest).filter("date = '2024-10-20'").join(snaps, ["date", "product_id", "warehouse_id"]).collect()
    by_stock = [r.risk for r in sorted(rows, key=lambda r: r.units_on_hand)]
    assert rows and by_stock == sorted(by_stock, reverse=True)
    assert risk.stockout_risk(snaps.limit(0), sales, *rest).count() == 0
