"""Small hand-made tables under the declared schemas.

All rows are made up for the tests.  Each builder fills unspecified columns
with plain defaults so a test states only what it is about.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import (
    EXTERNAL_EVENTS,
    INVENTORY_SNAPSHOTS,
    OPENING_STOCK,
    PRODUCTS,
    PURCHASE_ORDERS,
    SALES_RECORDS,
    SUPPLIER_QUOTES,
    SUPPLIERS,
)

D0 = dt.date(2023, 1, 1)


def day(n: int) -> dt.date:
    """Day n of the span, counting 2023-01-01 as day 1."""
    return D0 + dt.timedelta(days=n - 1)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def _frame(spark: SparkSession, schema, defaults: dict, rows: list[dict]) -> DataFrame:
    data = []
    for r in rows:
        full = {**defaults, **r}
        data.append(tuple(full.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema)


def products(spark, *rows) -> DataFrame:
    defaults = dict(name="Thing", category="Mice", tier="Standard", unit_price=money(10), unit_cost=money(6),
                    margin_pct=40.0, supplier_id="SUP-A", base_demand_daily=2, weight_kg=1.0,
                    supply_days_target=10, reorder_point_multiplier=0.5, safety_stock_days=5,
                    reorder_point_units=15)
    return _frame(spark, PRODUCTS, defaults, list(rows))


def suppliers(spark, *rows) -> DataFrame:
    defaults = dict(name="Supplier", location="Here", lead_time_days=14, lead_time_std_dev=2, moq_units=50,
                    moq_value=money(1000), payment_terms="Net-30", reliability_score=0.94,
                    volume_discount_threshold_units=200, volume_discount_pct=0.05,
                    shipping_cost_per_kg=money("2.50"), accepts_rush_orders=False, rush_order_fee_pct=None)
    return _frame(spark, SUPPLIERS, defaults, list(rows))


def sales(spark, *rows) -> DataFrame:
    defaults = dict(warehouse_id="WH-1", unit_price=money(10), unit_cost=money(6), customer_type="Retail-Chain",
                    recorded_at=dt.datetime(2023, 1, 1, 12, 0))
    out = []
    for r in rows:
        full = {**defaults, **r}
        units, price, cost = full["units_sold"], full["unit_price"], full["unit_cost"]
        full.setdefault("revenue", money(units * price))
        full.setdefault("cost", money(units * cost))
        full.setdefault("profit", money(units * price - units * cost))
        out.append(full)
    return _frame(spark, SALES_RECORDS, {}, out)


def snapshots(spark, *rows) -> DataFrame:
    defaults = dict(warehouse_id="WH-1", units_on_hand=10, units_on_order=0, reorder_point=5, stockout=0)
    return _frame(spark, INVENTORY_SNAPSHOTS, defaults, list(rows))


def orders(spark, *rows) -> DataFrame:
    defaults = dict(warehouse_id="WH-1", supplier_id="SUP-A", order_date=day(1), units_ordered=100,
                    unit_cost=money(10), total_cost=money(1000), shipping_cost=money(100),
                    total_cost_with_shipping=money(1100), volume_discount_applied=False, lead_time_expected=14,
                    lead_time_actual=14, arrival_date=day(15), on_time=True)
    return _frame(spark, PURCHASE_ORDERS, defaults, list(rows))


def quotes(spark, *rows) -> DataFrame:
    return _frame(spark, SUPPLIER_QUOTES, {}, list(rows))


def opening(spark, *rows) -> DataFrame:
    return _frame(spark, OPENING_STOCK, dict(warehouse_id="WH-1"), list(rows))


def events(spark, *rows) -> DataFrame:
    defaults = dict(type="Sale", multiplier=1.0, duration_days=1, description="made-up event")
    return _frame(spark, EXTERNAL_EVENTS, defaults, list(rows))
