"""Declared schemas of the nine source tables.

Every reader casts to these types so that operators never depend on how a
file happened to encode a column (CSV strings, pandas nanosecond timestamps,
float money).  Money is DECIMAL(18,2); rates and factors are DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("unit_cost", MONEY),
        T.StructField("margin_pct", T.DoubleType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("base_demand_daily", T.LongType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("supply_days_target", T.IntegerType()),
        T.StructField("reorder_point_multiplier", T.DoubleType()),
        T.StructField("safety_stock_days", T.IntegerType()),
        T.StructField("reorder_point_units", T.LongType()),
    ]
)

SUPPLIERS = T.StructType(
    [
        T.StructField("supplier_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("lead_time_std_dev", T.IntegerType()),
        T.StructField("moq_units", T.LongType()),
        T.StructField("moq_value", MONEY),
        T.StructField("payment_terms", T.StringType()),
        T.StructField("reliability_score", T.DoubleType()),
        T.StructField("volume_discount_threshold_units", T.LongType()),
        T.StructField("volume_discount_pct", T.DoubleType()),
        T.StructField("shipping_cost_per_kg", MONEY),
        T.StructField("accepts_rush_orders", T.BooleanType()),
        T.StructField("rush_order_fee_pct", T.DoubleType()),
    ]
)

WAREHOUSES = T.StructType(
    [
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("max_units", T.LongType()),
        T.StructField("max_value_usd", MONEY),
        T.StructField("max_weight_kg", T.LongType()),
        T.StructField("cost_per_unit_per_month", MONEY),
        T.StructField("utilization_target_pct", T.IntegerType()),
        T.StructField("handling_cost_per_unit", MONEY),
        T.StructField("serves_regions", T.StringType()),
    ]
)

EXTERNAL_EVENTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("multiplier", T.DoubleType()),
        T.StructField("duration_days", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

SALES_RECORDS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("unit_cost", MONEY),
        T.StructField("revenue", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("customer_type", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

INVENTORY_SNAPSHOTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("units_on_hand", T.LongType()),
        T.StructField("units_on_order", T.LongType()),
        T.StructField("reorder_point", T.LongType()),
        T.StructField("stockout", T.IntegerType()),
    ]
)

PURCHASE_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("units_ordered", T.LongType()),
        T.StructField("unit_cost", MONEY),
        T.StructField("total_cost", MONEY),
        T.StructField("shipping_cost", MONEY),
        T.StructField("total_cost_with_shipping", MONEY),
        T.StructField("volume_discount_applied", T.BooleanType()),
        T.StructField("lead_time_expected", T.IntegerType()),
        T.StructField("lead_time_actual", T.IntegerType()),
        T.StructField("arrival_date", T.DateType()),
        T.StructField("on_time", T.BooleanType()),
    ]
)

SUPPLIER_QUOTES = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("unit_cost", MONEY),
    ]
)

OPENING_STOCK = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("opening_units", T.LongType()),
    ]
)

# The nine source tables in load order, with their declared schemas.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "suppliers": SUPPLIERS,
    "warehouses": WAREHOUSES,
    "external_events": EXTERNAL_EVENTS,
    "sales_records": SALES_RECORDS,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
    "purchase_orders": PURCHASE_ORDERS,
    "supplier_quotes": SUPPLIER_QUOTES,
    "opening_stock": OPENING_STOCK,
}

# Planned share of each warehouse in demand; kept beside the source tables where a plan needs it.
WAREHOUSE_SHARES = T.StructType([T.StructField("warehouse_id", T.StringType()), T.StructField("share", T.DecimalType(9, 4))])

# Columns whose equal values mark rows as copies of one another.  Dropping
# duplicates on these keys is cheaper than hashing whole rows and gives the
# same result for these tables.
COPY_KEYS: dict[str, list[str]] = {
    "inventory_snapshots": ["date", "product_id", "warehouse_id"],
    "purchase_orders": ["order_id"],
    "supplier_quotes": ["product_id", "supplier_id"],
    "opening_stock": ["product_id", "warehouse_id"],
}

# Columns whose equal values make rows count once: the copy key where the
# table has one, every column for the keyless sales feed.  Stored tables are
# bucketed on these so de-duplication needs no shuffle.
DEDUP_COLUMNS: dict[str, list[str]] = {
    "sales_records": [f.name for f in SALES_RECORDS.fields],
    **COPY_KEYS,
}
