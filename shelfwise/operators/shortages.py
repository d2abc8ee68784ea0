"""Why shelves ran empty, and which shortages stock in other warehouses can fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_SUM, unique_rows
from shelfwise.operators.ledger import KEY
from shelfwise.operators.stock import is_stockout, snapshot_rows


def stockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Longest unbroken runs of stockout snapshots per product and warehouse: first_day, last_day, stockout_days.

    Days without a snapshot do not break a run.
    """
    empty = F.coalesce(is_stockout(), F.lit(False))
    # Snapshots with stock seen so far number the runs between them.
    run = F.count_if(~empty).over(Window.partitionBy(*KEY).orderBy("date"))
    return (snapshot_rows(snapshots).select(*KEY, "date", empty.alias("empty"), run.alias("run")).where("empty")
            .groupBy(*KEY, "run").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("stockout_days"))
            .drop("run"))


def stockout_causes(snapshots: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every stockout episode with its lost revenue and its cause.

    An order under way when the shelf ran empty makes it a 'late delivery' if it
    was due by then and a 'late order' if not; without one it is 'no order'.
    An order placed on the first empty day itself came too late to count.
    Unknown products lose no revenue.
    """
    due = F.date_add("order_date", F.col("lead_time_expected"))
    placed = unique_rows(orders, ["order_id"]).select(*KEY, "order_date", "arrival_date", due.alias("due_date"))
    episodes = stockout_episodes(snapshots)
    under_way = (episodes.select(*KEY, "first_day").join(placed, KEY)
                 .where("order_date < first_day and first_day < arrival_date")
                 .groupBy(*KEY, "first_day").agg(F.coalesce(F.bool_or(F.col("due_date") <= F.col("first_day")), F.lit(False)).alias("overdue")))
    cause = F.when(F.col("overdue"), "late delivery").when(~F.col("overdue"), "late order").otherwise("no order")
    lost = F.col("stockout_days") * F.col("base_demand_daily") * F.col("unit_price")
    return (episodes.join(under_way, [*KEY, "first_day"], "left")
            .join(products.select("product_id", "base_demand_daily", "unit_price"), "product_id", "left")
            .select(*KEY, "first_day", "last_day", "stockout_days", F.coalesce(lost, F.lit(0)).cast(MONEY_SUM).alias("lost_revenue"), cause.alias("cause")))


STOCKOUT_CAUSES_SQL = """
WITH s AS (SELECT DISTINCT product_id, warehouse_id, date, stockout FROM inventory_snapshots),
n AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date)
              - row_number() OVER (PARTITION BY product_id, warehouse_id, stockout ORDER BY date) AS run FROM s),
e AS (SELECT product_id, warehouse_id, min(date) AS first_day, max(date) AS last_day, count(*) AS stockout_days
      FROM n WHERE stockout = 1 GROUP BY product_id, warehouse_id, run)
SELECT e.*, CAST(coalesce(stockout_days * p.base_demand_daily * p.unit_price, 0) AS DECIMAL(38,2)) AS lost_revenue,
       CASE WHEN EXISTS (FROM purchase_orders o WHERE o.product_id = e.product_id AND o.warehouse_id = e.warehouse_id AND o.order_date < first_day
                         AND o.arrival_date > first_day AND o.order_date + o.lead_time_expected <= first_day) THEN 'late delivery'
            WHEN EXISTS (FROM purchase_orders o WHERE o.product_id = e.product_id AND o.warehouse_id = e.warehouse_id AND o.order_date < first_day
                         AND o.arrival_date > first_day) THEN 'late order'
            ELSE 'no order' END AS cause
FROM e LEFT JOIN products p USING (product_id)
"""


def stock_transfer_plan(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Transfers between a product's warehouses that fill shortages from surpluses, largest first on both sides.

    Surplus and shortage are the latest stock above and below the product's
    reorder point.  Laid end to end, surpluses and shortages are two rulers of
    units; a transfer is where a piece of one overlaps a piece of the other.
    """
    latest = (snapshots.groupBy(*KEY).agg(F.max(F.struct("date", "units_on_hand")).alias("latest"))
              .join(products.select("product_id", "reorder_point_units"), "product_id")
              .select(*KEY, (F.col("latest.units_on_hand") - F.col("reorder_point_units")).alias("excess")).where("excess <> 0"))
    # A window holds one product's warehouses.
    side = Window.partitionBy("product_id", F.col("excess") > 0).orderBy(F.abs("excess").desc(), "warehouse_id")
    end = F.sum(F.abs("excess")).over(side.rowsBetween(Window.unboundedPreceding, 0))
    pieces = latest.select(*KEY, "excess", end.alias("end"), (end - F.abs("excess")).alias("begin"))
    surplus, shortage = (pieces.where(side_of).select("product_id", F.col("warehouse_id").alias(f"{name}_warehouse_id"),
                                                      F.col("begin").alias(f"{name}_begin"), F.col("end").alias(f"{name}_end"))
                         for side_of, name in (("excess > 0", "from"), ("excess < 0", "to")))
    units = F.least("from_end", "to_end") - F.greatest("from_begin", "to_begin")
    return (surplus.join(shortage, "product_id").select("product_id", "from_warehouse_id", "to_warehouse_id", units.alias("units"))
            .where("units > 0"))


STOCK_TRANSFER_PLAN_SQL = """
WITH l AS (SELECT product_id, warehouse_id, units_on_hand FROM (SELECT DISTINCT product_id, warehouse_id, date, units_on_hand FROM inventory_snapshots)
           QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date DESC) = 1),
x AS (SELECT product_id, warehouse_id, units_on_hand - reorder_point_units AS excess FROM l JOIN products USING (product_id)),
unit AS (SELECT product_id, warehouse_id, excess > 0 AS over,
                row_number() OVER (PARTITION BY product_id, excess > 0 ORDER BY abs(excess) DESC, warehouse_id, i) AS place
         FROM (SELECT *, unnest(range(abs(excess))) AS i FROM x WHERE excess <> 0))
SELECT s.product_id, s.warehouse_id AS from_warehouse_id, r.warehouse_id AS to_warehouse_id, count(*) AS units
FROM unit s JOIN unit r ON s.product_id = r.product_id AND s.place = r.place AND s.over AND NOT r.over
GROUP BY ALL
"""
