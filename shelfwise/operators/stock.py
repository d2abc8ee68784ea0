"""Stockout and reorder reports over end-of-day inventory snapshots.

Snapshots are keyed by (date, product_id, warehouse_id) and rows equal on
that key are copies, so repeats are dropped by key rather than by hashing the
whole row.  Filters come before that: copies are identical, and a filter on
the stored rows reaches the scan.  Every report aggregates per product or warehouse before joining
the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_SUM, as_double, count_where, share_pct, unique_rows

SNAPSHOT_KEY = ["date", "product_id", "warehouse_id"]


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshots with repeated copies counted once."""
    return unique_rows(snapshots, SNAPSHOT_KEY)


def is_stockout() -> F.Column:
    """A snapshot recorded as a stockout."""
    return F.col("stockout") == 1


def stockout_rate(snapshots: DataFrame) -> DataFrame:
    """Count and percent of snapshots with stockout = 1, as recorded."""
    return (snapshot_rows(snapshots)
            .agg(count_where(is_stockout()).alias("stockout_rows"), F.count(F.lit(1)).alias("total_rows"))
            .withColumn("stockout_rate_pct", share_pct("stockout_rows", "total_rows")))


STOCKOUT_RATE_SQL = """
SELECT count(*) FILTER (WHERE stockout = 1) AS stockout_rows, count(*) AS total_rows,
       100.0 * count(*) FILTER (WHERE stockout = 1) / NULLIF(count(*), 0) AS stockout_rate_pct
FROM (SELECT DISTINCT * FROM inventory_snapshots)
"""


def stockout_rows_per_product(snapshots: DataFrame) -> DataFrame:
    """Stockout snapshot rows per product id (all products, known or not)."""
    return (snapshot_rows(snapshots.filter(is_stockout()))
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("stockout_rows")))


def lost_revenue(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Sum over stockout rows of base demand x list price; unknown products add 0."""
    per_product = stockout_rows_per_product(snapshots)
    priced = per_product.join(products.select("product_id", "base_demand_daily", "unit_price"), "product_id")
    lost = F.col("stockout_rows") * F.col("base_demand_daily") * F.col("unit_price")
    return priced.agg(F.coalesce(F.sum(lost), F.lit(0)).cast(MONEY_SUM).alias("estimated_lost_revenue"))


LOST_REVENUE_SQL = """
SELECT CAST(coalesce(sum(p.base_demand_daily * p.unit_price), 0) AS DECIMAL(38,2)) AS estimated_lost_revenue
FROM (SELECT DISTINCT * FROM inventory_snapshots) i JOIN products p USING (product_id)
WHERE i.stockout = 1
"""


def lost_revenue_observed(snapshots: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """As ``lost_revenue`` with each product's mean units per sales line as demand."""
    observed = (unique_rows(sales).groupBy("product_id")
                .agg(F.avg(as_double("units_sold")).alias("mean_units")))
    per_product = stockout_rows_per_product(snapshots)
    lost = (F.col("stockout_rows") * F.col("mean_units") * as_double("unit_price"))
    return (per_product.join(observed, "product_id")
            .join(products.select("product_id", "unit_price"), "product_id")
            .agg(F.coalesce(F.sum(lost), F.lit(0.0)).alias("estimated_lost_revenue")))


LOST_REVENUE_OBSERVED_SQL = """
WITH o AS (SELECT product_id, avg(CAST(units_sold AS DOUBLE)) AS mean_units
           FROM (SELECT DISTINCT * FROM sales_records) GROUP BY product_id)
SELECT coalesce(sum(o.mean_units * CAST(p.unit_price AS DOUBLE)), 0.0) AS estimated_lost_revenue
FROM (SELECT DISTINCT * FROM inventory_snapshots) i JOIN o USING (product_id) JOIN products p USING (product_id)
WHERE i.stockout = 1
"""


def stockouts_by_warehouse(snapshots: DataFrame) -> DataFrame:
    """Snapshots, stockout snapshots and stockout percent per warehouse."""
    return (snapshot_rows(snapshots).groupBy("warehouse_id")
            .agg(F.count(F.lit(1)).alias("snapshots"), count_where(is_stockout()).alias("stockouts"))
            .withColumn("stockout_pct", share_pct("stockouts", "snapshots")))


STOCKOUTS_BY_WAREHOUSE_SQL = """
SELECT warehouse_id, count(*) AS snapshots, count(*) FILTER (WHERE stockout = 1) AS stockouts,
       100.0 * count(*) FILTER (WHERE stockout = 1) / count(*) AS stockout_pct
FROM (SELECT DISTINCT * FROM inventory_snapshots) GROUP BY warehouse_id
"""


def stockouts_by_month(snapshots: DataFrame) -> DataFrame:
    """Snapshots, stockout snapshots and stockout percent per month and warehouse.

    Shows when stockouts cluster (season, events, supplier trouble) rather
    than only where.
    """
    return (snapshot_rows(snapshots)
            .groupBy(F.trunc("date", "month").alias("month"), "warehouse_id")
            .agg(F.count(F.lit(1)).alias("snapshots"), count_where(is_stockout()).alias("stockouts"))
            .withColumn("stockout_pct", share_pct("stockouts", "snapshots")))


STOCKOUTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, warehouse_id, count(*) AS snapshots,
       count(*) FILTER (WHERE stockout = 1) AS stockouts,
       100.0 * count(*) FILTER (WHERE stockout = 1) / count(*) AS stockout_pct
FROM (SELECT DISTINCT * FROM inventory_snapshots) GROUP BY 1, 2
"""


def warehouse_utilization(snapshots: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock held against capacity per warehouse and month, with the cost of holding it.

    Daily units per warehouse (sum of non-null units on hand over its
    snapshots) are reduced per month to the mean and peak, compared with the
    warehouse's max_units (utilisation percent), counted as days above the
    utilisation target, and priced at cost_per_unit_per_month spread over the
    month's days.  Snapshots are first reduced to one row per warehouse-day,
    so the warehouse join sees a few rows per day.
    """
    daily = (snapshot_rows(snapshots).groupBy("warehouse_id", "date")
             .agg(F.coalesce(F.sum("units_on_hand"), F.lit(0)).alias("units")))
    caps = warehouses.select("warehouse_id", "max_units", "utilization_target_pct",
                             "cost_per_unit_per_month")
    month = F.trunc("date", "month")
    day_cost = F.col("units") * as_double("cost_per_unit_per_month") / F.dayofmonth(F.last_day("date"))
    over = F.col("units") * 100 > F.col("max_units") * F.col("utilization_target_pct")
    return (daily.join(caps, "warehouse_id")
            .groupBy("warehouse_id", month.alias("month"), "max_units")
            .agg(F.count(F.lit(1)).alias("days"), F.avg(as_double("units")).alias("mean_units"),
                 F.max("units").alias("peak_units"), count_where(over).alias("days_over_target"),
                 F.sum(day_cost).alias("holding_cost"))
            .select("warehouse_id", "month", "days", "mean_units", "peak_units",
                    share_pct("mean_units", "max_units").alias("mean_utilization_pct"),
                    share_pct("peak_units", "max_units").alias("peak_utilization_pct"),
                    "days_over_target", "holding_cost"))


WAREHOUSE_UTILIZATION_SQL = """
WITH d AS (SELECT warehouse_id, date, coalesce(sum(units_on_hand), 0) AS units
           FROM (SELECT DISTINCT * FROM inventory_snapshots) GROUP BY 1, 2)
SELECT d.warehouse_id, CAST(date_trunc('month', d.date) AS DATE) AS month, count(*) AS days,
       avg(CAST(d.units AS DOUBLE)) AS mean_units, CAST(max(d.units) AS BIGINT) AS peak_units,
       100.0 * avg(CAST(d.units AS DOUBLE)) / NULLIF(any_value(w.max_units), 0) AS mean_utilization_pct,
       100.0 * CAST(max(d.units) AS DOUBLE) / NULLIF(any_value(w.max_units), 0) AS peak_utilization_pct,
       count(*) FILTER (WHERE d.units * 100 > w.max_units * w.utilization_target_pct) AS days_over_target,
       sum(d.units * CAST(w.cost_per_unit_per_month AS DOUBLE) / day(last_day(d.date))) AS holding_cost
FROM d JOIN warehouses w USING (warehouse_id)
GROUP BY 1, 2
"""


def stockouts_by_product(snapshots: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """Top k known products by stockout warehouse-days, with lost revenue at list price."""
    per_product = (snapshot_rows(snapshots).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("total_days"),
                        count_where(is_stockout()).alias("stockout_days"),
                        F.avg(as_double("units_on_hand")).alias("avg_inventory"))
                   .filter(F.col("stockout_days") > 0))
    potential = as_double("unit_price") * F.col("base_demand_daily")
    top = (per_product.join(products.select("product_id", "category", "unit_price", "base_demand_daily"),
                            "product_id")
           .orderBy(F.desc("stockout_days"), "product_id").limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("stockout_days"), "product_id"))
    return top.select(rank.alias("rank"), "product_id", "category", "total_days", "stockout_days",
                      share_pct("stockout_days", "total_days").alias("stockout_pct"), "avg_inventory",
                      potential.alias("daily_revenue_potential"),
                      (F.col("stockout_days") * potential).alias("lost_revenue"))


STOCKOUTS_BY_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stockout_days DESC, product_id) AS INTEGER) AS rank, *
FROM (SELECT i.product_id, p.category, count(*) AS total_days,
             count(*) FILTER (WHERE i.stockout = 1) AS stockout_days,
             100.0 * count(*) FILTER (WHERE i.stockout = 1) / count(*) AS stockout_pct,
             avg(CAST(i.units_on_hand AS DOUBLE)) AS avg_inventory,
             CAST(p.unit_price AS DOUBLE) * p.base_demand_daily AS daily_revenue_potential,
             count(*) FILTER (WHERE i.stockout = 1) * CAST(p.unit_price AS DOUBLE) * p.base_demand_daily
               AS lost_revenue
      FROM (SELECT DISTINCT * FROM inventory_snapshots) i JOIN products p USING (product_id)
      GROUP BY i.product_id, p.category, p.unit_price, p.base_demand_daily
      HAVING count(*) FILTER (WHERE i.stockout = 1) > 0)
ORDER BY stockout_days DESC, product_id LIMIT 20
"""


def top_stockout_products(snapshots: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most stockout rows; catalog fields joined after the limit."""
    top = stockout_rows_per_product(snapshots).orderBy(F.desc("stockout_rows"), "product_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("stockout_rows"), "product_id"))
    ranked = top.select(rank.alias("rank"), "product_id", "stockout_rows")
    return (ranked.join(products.select("product_id", "name", "category"), "product_id", "left")
            .select("rank", "product_id", "stockout_rows", "name", "category"))


TOP_STOCKOUT_PRODUCTS_SQL = """
WITH t AS (SELECT product_id, count(*) AS stockout_rows
           FROM (SELECT DISTINCT * FROM inventory_snapshots) WHERE stockout = 1
           GROUP BY product_id ORDER BY stockout_rows DESC, product_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.stockout_rows DESC, t.product_id) AS INTEGER) AS rank,
       t.product_id, t.stockout_rows, p.name, p.category
FROM t LEFT JOIN products p USING (product_id)
"""


def inventory_turnover(snapshots: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and year: the value of the stock held on average and how often it was sold.

    Units are averaged per warehouse over its recorded days, then added up,
    so days without a snapshot do not lower them.
    """
    held = (snapshot_rows(snapshots.filter(F.col("units_on_hand").isNotNull()))
            .groupBy("product_id", "warehouse_id", F.year("date").alias("year")).agg(F.avg("units_on_hand").alias("units"))
            .groupBy("product_id", "year").agg(F.sum("units").alias("units")))
    sold = unique_rows(sales).groupBy("product_id", F.year("date").alias("year")).agg(F.sum("cost").alias("cost"))
    value = as_double("unit_cost") * F.col("units")
    cost = F.coalesce("cost", F.lit(0)).cast(MONEY_SUM)
    return (held.join(products.select("product_id", "unit_cost"), "product_id").join(sold, ["product_id", "year"], "left")
            .select("product_id", "year", value.alias("mean_stock_value"), cost.alias("cost_of_sales"),
                    F.try_divide(as_double(cost), value).alias("turnover")))


INVENTORY_TURNOVER_SQL = """
WITH h AS (SELECT product_id, year, sum(units) AS units
           FROM (SELECT product_id, warehouse_id, year(date) AS year, avg(units_on_hand) AS units
                 FROM (SELECT DISTINCT * FROM inventory_snapshots) WHERE units_on_hand IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
s AS (SELECT product_id, year(date) AS year, sum(cost) AS cost FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1, 2)
SELECT product_id, CAST(year AS INTEGER) AS year, CAST(unit_cost AS DOUBLE) * units AS mean_stock_value,
       CAST(coalesce(cost, 0) AS DECIMAL(38,2)) AS cost_of_sales,
       CAST(coalesce(cost, 0) AS DOUBLE) / NULLIF(CAST(unit_cost AS DOUBLE) * units, 0) AS turnover
FROM h JOIN products USING (product_id) LEFT JOIN s USING (product_id, year)
"""


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot per (product, warehouse).

    ``max_by`` is an aggregate, so it combines map-side: each task keeps one
    row per key before the shuffle, however many days a key has.  Copies of a
    key-day are identical, so no prior de-duplication is needed.
    """
    latest = F.max_by(F.struct("units_on_hand", "units_on_order", "reorder_point", "stockout"), "date")
    return (snapshots.groupBy("product_id", "warehouse_id")
            .agg(F.max("date").alias("date"), latest.alias("s"))
            .select("product_id", "warehouse_id", "date", "s.*"))


def reorder_alerts(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Keys whose latest stock is strictly below the product's reorder point."""
    latest = latest_snapshots(snapshots).filter(F.col("units_on_hand").isNotNull())
    return alerts_from_latest(latest, products)


def alerts_from_latest(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Alert rows from one latest snapshot per key (shared with the streaming job)."""
    dims = products.select("product_id", "name", "supplier_id", "reorder_point_units")
    return (latest.join(dims, "product_id")
            .filter(F.col("units_on_hand") < F.col("reorder_point_units"))
            .select("product_id", "warehouse_id", "name", "supplier_id", "units_on_hand",
                    "reorder_point_units",
                    (F.col("reorder_point_units") - F.col("units_on_hand")).alias("shortage_units")))


REORDER_ALERTS_SQL = """
WITH l AS (SELECT product_id, warehouse_id, units_on_hand
           FROM (SELECT DISTINCT * FROM inventory_snapshots)
           QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date DESC) = 1)
SELECT l.product_id, l.warehouse_id, p.name, p.supplier_id, l.units_on_hand, p.reorder_point_units,
       p.reorder_point_units - l.units_on_hand AS shortage_units
FROM l JOIN products p USING (product_id)
WHERE l.units_on_hand IS NOT NULL AND l.units_on_hand < p.reorder_point_units
"""


def reorder_triggers(snapshots: DataFrame) -> DataFrame:
    """Key-days at or below the reorder point with nothing on order."""
    due = (F.col("units_on_hand") <= F.col("reorder_point")) & (F.col("units_on_order") == 0)
    return (snapshot_rows(snapshots.filter(due))
            .select("date", "product_id", "warehouse_id", "units_on_hand", "reorder_point"))


REORDER_TRIGGERS_SQL = """
SELECT DISTINCT date, product_id, warehouse_id, units_on_hand, reorder_point
FROM inventory_snapshots
WHERE units_on_hand IS NOT NULL AND units_on_hand <= reorder_point AND units_on_order = 0
"""


def days_of_cover(snapshots: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame,
                  window_days: int = 28) -> DataFrame:
    """Days the latest stock of each key lasts at its recent demand, against the supplier's lead time.

    Per (product, warehouse): the latest snapshot's units on hand divided by
    the key's mean daily units sold over the ``window_days`` calendar days
    ending on that snapshot's date (days without sales count as zero).
    ``short`` marks keys whose cover is below the contract lead time of the
    product's supplier: stock runs out before a new order could arrive.
    Sales are reduced to key-days and snapshots to one row per key before
    they meet; the range condition sits on top of an equi-join on the key.
    """
    latest = latest_snapshots(snapshots).select("product_id", "warehouse_id",
                                                F.col("date").alias("as_of"), "units_on_hand")
    daily = (unique_rows(sales).groupBy("product_id", "warehouse_id", "date")
             .agg(F.sum("units_sold").alias("units"))
             .select(F.col("product_id").alias("d_product"), F.col("warehouse_id").alias("d_warehouse"),
                     F.col("date").alias("d_date"), "units"))
    # The window is part of the join condition, so a key without sales in it is kept (with zero demand).
    on = ((F.col("product_id") == F.col("d_product")) & (F.col("warehouse_id") == F.col("d_warehouse"))
          & (F.col("d_date") <= F.col("as_of")) & (F.col("d_date") > F.date_sub("as_of", window_days)))
    recent = (latest.join(daily, on, "left")
              .groupBy("product_id", "warehouse_id", "as_of", "units_on_hand")
              .agg((F.coalesce(F.sum("units"), F.lit(0)) / F.lit(float(window_days))).alias("mean_daily_demand")))
    leads = (products.select("product_id", "supplier_id")
             .join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id")
             .select("product_id", "lead_time_days"))
    cover = F.try_divide(as_double("units_on_hand"), F.col("mean_daily_demand"))
    return (recent.join(leads, "product_id", "left")
            .select("product_id", "warehouse_id", "as_of", "units_on_hand", "mean_daily_demand",
                    cover.alias("days_of_cover"), "lead_time_days",
                    (cover < F.col("lead_time_days")).alias("short")))


DAYS_OF_COVER_SQL = """
WITH l AS (SELECT product_id, warehouse_id, date AS as_of, units_on_hand
           FROM (SELECT DISTINCT * FROM inventory_snapshots)
           QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date DESC) = 1),
d AS (SELECT product_id, warehouse_id, date, sum(units_sold) AS units
      FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1, 2, 3),
r AS (SELECT l.product_id, l.warehouse_id, l.as_of, l.units_on_hand,
             coalesce(sum(d.units), 0) / 28.0 AS mean_daily_demand
      FROM l LEFT JOIN d ON d.product_id = l.product_id AND d.warehouse_id = l.warehouse_id
                        AND d.date <= l.as_of AND d.date > l.as_of - 28
      GROUP BY 1, 2, 3, 4),
lead AS (SELECT p.product_id, s.lead_time_days FROM products p JOIN suppliers s USING (supplier_id))
SELECT r.product_id, r.warehouse_id, r.as_of, r.units_on_hand, r.mean_daily_demand,
       CAST(r.units_on_hand AS DOUBLE) / NULLIF(r.mean_daily_demand, 0) AS days_of_cover, lead.lead_time_days,
       CAST(r.units_on_hand AS DOUBLE) / NULLIF(r.mean_daily_demand, 0) < lead.lead_time_days AS short
FROM r LEFT JOIN lead USING (product_id)
"""
