"""Data checks that pass and fail on made-up rows, and worked cases of stock values and splits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import day, money, orders, products, sales, snapshots, suppliers
from shelfwise.operators import demand, ledger, stock


def test_turnover_averages_per_warehouse(spark):
    held = [dict(product_id="A", date=day(1), units_on_hand=10), dict(product_id="A", date=day(2), units_on_hand=20),
            dict(product_id="A", date=day(1), units_on_hand=5, warehouse_id="WH-2"),
            dict(product_id="A", date=day(3), units_on_hand=None)]
    sold = dict(product_id="A", date=day(5), units_sold=50, unit_cost=money(2))
    row = stock.inventory_turnover(snapshots(spark, *held, held[0]), sales(spark, sold, sold),
                                   products(spark, dict(product_id="A", unit_cost=money(2)))).first()
    assert (row.year, row.mean_stock_value, row.cost_of_sales, row.turnover) == (2023, 40.0, 100, 2.5)


@pytest.mark.parametrize("scale", [1, 3])
def test_fixed_shares(spark, monkeypatch, scale):
    """Ten units at 0.40, 0.35 and 0.25 are 4, 4 and 2, whatever the shares' scale."""
    shares = spark.createDataFrame([("A", 0.40 * scale), ("B", 0.35 * scale), ("C", 0.25 * scale), ("D", 0.0)],
                                   "warehouse_id string, share double")
    units = spark.createDataFrame([(day(1), "P", 10)], "date date, product_id string, expected_units long")
    monkeypatch.setattr(demand, "expected_demand", lambda *_: units)
    rows = demand.demand_plan_fixed_shares(None, None, shares).collect()
    assert {r.warehouse_id: r.planned_units for r in rows} == {"A": 4, "B": 4, "C": 2}


def test_default_opening_stock(spark):
    warehouses = spark.createDataFrame([("W1",), ("W2",)], "warehouse_id string")
    rows = ledger.default_opening_stock(products(spark, dict(product_id="A"), dict(product_id="B", base_demand_daily=3)), warehouses)
    assert sorted(map(tuple, rows.collect())) == [("A", "W1", 20), ("A", "W2", 20), ("B", "W1", 30), ("B", "W2", 30)]


def tasks_with_rows(df):
    return df.groupBy(F.spark_partition_id()).count().count()


@pytest.mark.parametrize("orders", [0, 1])
def test_days_of_few_keys_are_made_by_many_tasks(spark, orders):
    """A key is a short row with many days, so the number of tasks must not follow from the keys' size."""
    opening = spark.createDataFrame([(f"P{i}", "W", 5) for i in range(40)], "product_id string, warehouse_id string, opening_units long")
    placed = spark.createDataFrame([("O", "P1", "W", day(1), day(3), 7)][:orders], "order_id string, product_id string, warehouse_id string, "
                                   "order_date date, arrival_date date, units_ordered long")
    rows = ledger.units_on_order(opening, placed, day(1), day(9))
    assert rows.count() == 360
    assert tasks_with_rows(rows) > 4


def test_expected_units_of_few_products_are_made_by_many_tasks(spark):
    catalog = products(spark, *[dict(product_id=f"P{i}") for i in range(40)])
    events = spark.createDataFrame([], "date date, type string, category string, multiplier double, duration_days int, description string")
    assert tasks_with_rows(demand.expected_demand(catalog, events, day(1), day(9))) > 4
