"""Failure scenarios of the reorder policy: event lifts, disruptions, opportunities.

Window filters (event and prior periods) reach the Parquet scan, and the
sales feed is reduced to one row per product-day before any per-product
statistics, so the work after the first shuffle is proportional to
products x days in the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    MONEY_SUM,
    as_double,
    money_sum,
    no_negative_zero,
    norm_text,
    unique_rows,
)
from shelfwise.operators.procurement import (
    CONSOLIDATION_WASTE_SQL,
    DISCOUNT_NEAR_MISSES_SQL,
    SUPPLIER_SWITCH_SAVINGS_SQL,
    consolidation_waste,
    discount_near_misses,
    supplier_switch_candidates,
)
from shelfwise.operators.stock import snapshot_rows

SPIKE_START = dt.date(2023, 11, 24)
SPIKE_DURATION = 4
SPIKE_LOOKBACK = 14
DISRUPTION_CATEGORY = "Laptops"
DISRUPTION_START = dt.date(2024, 3, 10)
DISRUPTION_DURATION = 21
DISRUPTION_LOOKBACK = 21

SCENARIOS = ("demand_spike", "supply_disruption", "discount_near_miss", "shipment_consolidation",
             "supplier_switching")


def _d(value) -> F.Column:
    return F.lit(value).cast("date")


def period_activity(sales: DataFrame, snapshots: DataFrame, products: DataFrame, start, end,
                    category: str | None = None) -> DataFrame:
    """Units and revenue sold, stock held and stockout rows per (date, product) in range.

    Both facts are reduced and unioned into a single aggregation instead of a
    full outer join.
    """
    in_range = F.col("date").between(_d(start), _d(end))
    s = (unique_rows(sales).filter(in_range)
         .select("date", "product_id", "units_sold", "revenue",
                 F.lit(None).cast("long").alias("units_on_hand"), F.lit(0).alias("is_stockout"),
                 F.lit(False).alias("snap")))
    i = (snapshot_rows(snapshots).filter(in_range)
         .select("date", "product_id", F.lit(None).cast("long").alias("units_sold"),
                 F.lit(None).cast("decimal(18,2)").alias("revenue"), "units_on_hand",
                 (F.col("stockout") == 1).cast("int").alias("is_stockout"), F.lit(True).alias("snap")))
    out = (s.unionByName(i).groupBy("date", "product_id")
           .agg(F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
                F.coalesce(money_sum("revenue"), F.lit(0).cast(MONEY_SUM)).alias("revenue"),
                F.sum("units_on_hand").alias("stock_on_hand"),
                F.sum("is_stockout").cast("long").alias("stockout_rows")))
    if category is not None:
        # Filtered after the reduction to product-days, so a hot product never
        # meets the catalog join as raw lines.
        out = out.join(category_products(products, category).select("product_id"), "product_id", "left_semi")
    return out.select("date", "product_id", "units_sold", "revenue", "stock_on_hand", "stockout_rows")


PERIOD_ACTIVITY_SQL = """
WITH s AS (SELECT date, product_id, sum(units_sold) AS units_sold, sum(revenue) AS revenue
           FROM (SELECT DISTINCT * FROM sales_records)
           WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1, 2),
i AS (SELECT date, product_id, sum(units_on_hand) AS stock_on_hand, count(*) FILTER (WHERE stockout = 1) AS so
      FROM (SELECT DISTINCT * FROM inventory_snapshots)
      WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1, 2)
SELECT date, product_id, CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(i.stock_on_hand AS BIGINT) AS stock_on_hand,
       CAST(coalesce(i.so, 0) AS BIGINT) AS stockout_rows
FROM s FULL OUTER JOIN i USING (date, product_id)
"""


def event_periods(events: DataFrame, lookback: int = SPIKE_LOOKBACK) -> DataFrame:
    """Each distinct event's days, tagged as 'event' (date..date+duration) or 'prior'."""
    ev = unique_rows(events).select(F.col("date").alias("event_date"), F.col("type").alias("event_type"),
                                    "category", "duration_days", "description")
    during = ev.select("*", F.lit("event").alias("period"),
                       F.explode(F.sequence("event_date", F.date_add("event_date", F.col("duration_days")),
                                            F.expr("INTERVAL 1 DAY"))).alias("date"))
    before = ev.select("*", F.lit("prior").alias("period"),
                       F.explode(F.sequence(F.date_sub("event_date", lookback), F.date_sub("event_date", 1),
                                            F.expr("INTERVAL 1 DAY"))).alias("date"))
    return during.unionByName(before)


def daily_revenue_by_date(sales: DataFrame) -> DataFrame:
    """Revenue per date with lines, resent lines once."""
    return unique_rows(sales).groupBy("date").agg(money_sum("revenue").alias("daily_revenue"))


def revenue_by_event(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Daily revenue beside every event active that day; quiet days get null event fields."""
    active = (event_periods(events).filter(F.col("period") == "event")
              .select("date", "event_type", F.col("description").alias("event_description")))
    return (daily_revenue_by_date(sales).join(active, "date", "left")
            .select("date", "daily_revenue", "event_type", "event_description"))


REVENUE_BY_EVENT_SQL = """
WITH d AS (SELECT date, CAST(sum(revenue) AS DECIMAL(38,2)) AS daily_revenue
           FROM (SELECT DISTINCT * FROM sales_records) GROUP BY date),
e AS (SELECT DISTINCT * FROM external_events)
SELECT d.date, d.daily_revenue, e.type AS event_type, e.description AS event_description
FROM d LEFT JOIN e ON d.date BETWEEN CAST(e.date AS DATE) AND CAST(e.date AS DATE) + e.duration_days
"""


def event_impact(sales: DataFrame, events: DataFrame, lookback: int = SPIKE_LOOKBACK) -> DataFrame:
    """Percent change of mean daily revenue during each event against the prior days."""
    # Events that differ in duration alone share their common days, which count once.
    periods = event_periods(events, lookback).select("event_date", "event_type", "category",
                                                     "period", "date").distinct()
    joined = daily_revenue_by_date(sales).join(periods, "date")
    means = (joined.groupBy("event_date", "event_type", "category")
             .agg(F.avg(F.when(F.col("period") == "event", as_double("daily_revenue"))).alias("event_mean"),
                  F.avg(F.when(F.col("period") == "prior", as_double("daily_revenue"))).alias("prior_mean")))
    keys = unique_rows(events).select(F.col("date").alias("event_date"), F.col("type").alias("event_type"),
                                      "category").distinct()
    impact = (F.try_divide(F.col("event_mean"), F.col("prior_mean")) - 1) * 100
    return (keys.join(means, ["event_date", "event_type", "category"], "left")
            .select("event_date", "event_type", "category", "event_mean", "prior_mean",
                    impact.alias("impact_pct")))


EVENT_IMPACT_SQL = """
WITH d AS (SELECT date, sum(revenue) AS r FROM (SELECT DISTINCT * FROM sales_records) GROUP BY date),
e AS (SELECT DISTINCT CAST(date AS DATE) AS event_date, type AS event_type, category, duration_days
      FROM external_events)
SELECT *, (event_mean / NULLIF(prior_mean, 0) - 1) * 100 AS impact_pct
FROM (SELECT e.event_date, e.event_type, e.category,
             (SELECT avg(CAST(r AS DOUBLE)) FROM d
              WHERE d.date BETWEEN e.event_date AND e.event_date + e.duration_days) AS event_mean,
             (SELECT avg(CAST(r AS DOUBLE)) FROM d
              WHERE d.date BETWEEN e.event_date - 14 AND e.event_date - 1) AS prior_mean
      FROM e)
"""


def window_daily(sales: DataFrame, start, duration: int, lookback: int) -> DataFrame:
    """Per product and date in the prior or event window: units and revenue, tagged."""
    first = F.date_sub(_d(start), lookback)
    last = F.date_add(_d(start), duration)
    return (unique_rows(sales).filter(F.col("date").between(first, last))
            .groupBy("product_id", "date")
            .agg(F.sum("units_sold").alias("units"), money_sum("revenue").alias("revenue"))
            .withColumn("in_event", F.col("date") >= _d(start)))


def window_stats(sales: DataFrame, start, duration: int, lookback: int) -> DataFrame:
    """Per product: prior daily means and event-window totals of units and revenue."""
    ev, pr = F.col("in_event"), ~F.col("in_event")
    return (window_daily(sales, start, duration, lookback).groupBy("product_id")
            .agg(F.avg(F.when(pr, as_double("units"))).alias("prior_daily_units"),
                 F.avg(F.when(pr, as_double("revenue"))).alias("prior_daily_revenue"),
                 F.sum(F.when(ev, F.col("units"))).alias("event_units"),
                 F.sum(F.when(ev, as_double("revenue"))).alias("event_revenue"),
                 F.count(F.when(ev, F.lit(1))).alias("event_days")))


def event_demand_lift(sales: DataFrame, start=SPIKE_START, duration: int = SPIKE_DURATION,
                      lookback: int = SPIKE_LOOKBACK) -> DataFrame:
    """Per product with sales in both windows: lift against prior mean daily units.

    ``lift`` divides the event window's units (duration + 1 days) by
    duration prior days' worth; ``lift_per_day`` compares daily means.
    """
    stats = window_stats(sales, start, duration, lookback).filter(
        F.col("prior_daily_units").isNotNull() & F.col("event_units").isNotNull())
    lift = F.try_divide(F.col("event_units").cast("double"), F.col("prior_daily_units") * duration)
    per_day = F.try_divide(F.col("event_units") / F.col("event_days"), F.col("prior_daily_units"))
    return stats.select("product_id", "prior_daily_units", "prior_daily_revenue", "event_units",
                        "event_revenue", lift.alias("lift"), per_day.alias("lift_per_day"))


EVENT_DEMAND_LIFT_SQL = """
WITH d AS (SELECT product_id, date, sum(units_sold) AS units, sum(revenue) AS revenue,
                  date >= DATE '2023-11-24' AS ev
           FROM (SELECT DISTINCT * FROM sales_records)
           WHERE date BETWEEN DATE '2023-11-10' AND DATE '2023-11-28' GROUP BY 1, 2),
s AS (SELECT product_id, avg(CAST(units AS DOUBLE)) FILTER (WHERE NOT ev) AS prior_daily_units,
             avg(CAST(revenue AS DOUBLE)) FILTER (WHERE NOT ev) AS prior_daily_revenue,
             CAST(sum(units) FILTER (WHERE ev) AS BIGINT) AS event_units,
             CAST(sum(revenue) FILTER (WHERE ev) AS DOUBLE) AS event_revenue,
             count(*) FILTER (WHERE ev) AS event_days
      FROM d GROUP BY product_id)
SELECT product_id, prior_daily_units, prior_daily_revenue, event_units, event_revenue,
       event_units / (prior_daily_units * 4) AS lift, (event_units / event_days) / prior_daily_units AS lift_per_day
FROM s WHERE prior_daily_units IS NOT NULL AND event_units IS NOT NULL
"""


def event_stockout_loss(sales: DataFrame, snapshots: DataFrame, start=SPIKE_START,
                        duration: int = SPIKE_DURATION, lookback: int = SPIKE_LOOKBACK) -> DataFrame:
    """Spike revenue lost by products that stocked out in the event window."""
    # Reduced to distinct product ids (combined map-side) before the semi join,
    # so a product with many empty warehouse-days is one row, not many.
    out = (snapshots
           .filter((F.col("stockout") == 1) & F.col("date").between(_d(start), F.date_add(_d(start), duration)))
           .select("product_id").distinct())
    lifted = event_demand_lift(sales, start, duration, lookback).join(out, "product_id", "left_semi")
    loss = F.bround(F.col("prior_daily_revenue") * duration * F.col("lift") - F.col("event_revenue"), 2)
    return lifted.select("product_id", "lift", "event_revenue", no_negative_zero(loss).alias("loss"))


EVENT_STOCKOUT_LOSS_SQL = f"""
WITH l AS ({EVENT_DEMAND_LIFT_SQL})
SELECT product_id, lift, event_revenue,
       round_even(prior_daily_revenue * 4 * lift - event_revenue, 2) + 0.0 AS loss
FROM l WHERE product_id IN (SELECT product_id FROM inventory_snapshots
                            WHERE stockout = 1 AND date BETWEEN DATE '2023-11-24' AND DATE '2023-11-28')
"""


def category_products(products: DataFrame, category: str) -> DataFrame:
    """Products of one category, compared trimmed and case-insensitively."""
    return products.filter(norm_text("category") == category.strip().lower())


def disruption_demand(sales: DataFrame, products: DataFrame, category: str = DISRUPTION_CATEGORY,
                      start=DISRUPTION_START, duration: int = DISRUPTION_DURATION,
                      lookback: int = DISRUPTION_LOOKBACK) -> DataFrame:
    """For one category: mean daily units and revenue before a disruption, totals during it."""
    prods = category_products(products, category).select("product_id")
    # Category membership is applied to per-product statistics, not raw lines.
    stats = window_stats(sales, start, duration, lookback).join(prods, "product_id", "left_semi")
    return stats.select("product_id", "prior_daily_units", "prior_daily_revenue",
                        F.col("event_units").alias("during_units"), F.col("event_revenue").alias("during_revenue"))


DISRUPTION_DEMAND_SQL = """
WITH d AS (SELECT product_id, date, sum(units_sold) AS units, sum(revenue) AS revenue,
                  date >= DATE '2024-03-10' AS ev
           FROM (SELECT DISTINCT * FROM sales_records)
           WHERE date BETWEEN DATE '2024-02-18' AND DATE '2024-03-31'
             AND product_id IN (SELECT product_id FROM products WHERE lower(trim(category)) = 'laptops')
           GROUP BY 1, 2)
SELECT product_id, avg(CAST(units AS DOUBLE)) FILTER (WHERE NOT ev) AS prior_daily_units,
       avg(CAST(revenue AS DOUBLE)) FILTER (WHERE NOT ev) AS prior_daily_revenue,
       CAST(sum(units) FILTER (WHERE ev) AS BIGINT) AS during_units,
       CAST(sum(revenue) FILTER (WHERE ev) AS DOUBLE) AS during_revenue
FROM d GROUP BY product_id
"""


def disruption_loss(snapshots: DataFrame, products: DataFrame, category: str = DISRUPTION_CATEGORY,
                    start=DISRUPTION_START, duration: int = DISRUPTION_DURATION) -> DataFrame:
    """Category products out of stock during a disruption, priced at base demand."""
    prods = category_products(products, category).select("product_id", "base_demand_daily", "unit_price")
    empty = (F.col("stockout") == 1) & F.col("date").between(_d(start), F.date_add(_d(start), duration))
    counts = (snapshot_rows(snapshots.filter(empty))
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("stockout_rows")))
    return (counts.join(prods, "product_id")
            .select("product_id", "stockout_rows",
                    (F.col("stockout_rows") * F.col("base_demand_daily") * as_double("unit_price")).alias("loss")))


DISRUPTION_LOSS_SQL = """
SELECT i.product_id, count(*) AS stockout_rows,
       count(*) * any_value(p.base_demand_daily) * CAST(any_value(p.unit_price) AS DOUBLE) AS loss
FROM (SELECT DISTINCT * FROM inventory_snapshots) i JOIN products p USING (product_id)
WHERE lower(trim(p.category)) = 'laptops' AND i.stockout = 1
  AND i.date BETWEEN DATE '2024-03-10' AND DATE '2024-03-31'
GROUP BY i.product_id
"""


def scenario_items(sales: DataFrame, snapshots: DataFrame, orders: DataFrame, products: DataFrame,
                   suppliers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every item of the five scenarios as (scenario, item, amount, supplier_id)."""
    spike = event_stockout_loss(sales, snapshots).select(
        F.lit("demand_spike").alias("scenario"), F.col("product_id").alias("item"),
        F.col("loss").alias("amount"), F.lit(None).cast("string").alias("supplier_id"))
    disruption = disruption_loss(snapshots, products).select(
        F.lit("supply_disruption").alias("scenario"), F.col("product_id").alias("item"),
        F.col("loss").alias("amount"), F.lit(None).cast("string").alias("supplier_id"))
    near = discount_near_misses(orders, suppliers).select(
        F.lit("discount_near_miss").alias("scenario"), F.col("order_id").alias("item"),
        F.col("savings").alias("amount"), "supplier_id")
    waste = consolidation_waste(orders).select(
        F.lit("shipment_consolidation").alias("scenario"),
        F.concat(F.date_format("order_date", "yyyy-MM-dd"), F.lit("|"), F.col("supplier_id")).alias("item"),
        as_double("waste").alias("amount"), "supplier_id")
    switch = supplier_switch_candidates(orders, quotes, suppliers).select(
        F.lit("supplier_switching").alias("scenario"), F.col("order_id").alias("item"),
        as_double("savings").alias("amount"), "supplier_id")
    return spike.unionByName(disruption).unionByName(near).unionByName(waste).unionByName(switch)


def top_opportunities(items: DataFrame, k: int = 10) -> DataFrame:
    """The k largest items of each scenario; ties by smallest item.

    ``row_number() <= k`` per scenario lets Spark limit each partition before
    the shuffle, so only k rows per scenario and task move.
    """
    rank = F.row_number().over(Window.partitionBy("scenario").orderBy(F.desc("amount"), "item"))
    return (items.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("scenario", F.col("rank").cast("int").alias("rank"), "item", "amount"))


def supplier_savings_by_supplier(orders: DataFrame, suppliers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Near-miss, consolidation and switching savings per current supplier."""
    near = discount_near_misses(orders, suppliers).select(
        "supplier_id", F.col("savings").alias("near_miss_savings"),
        F.lit(0.0).alias("consolidation_waste"), F.lit(0.0).alias("switch_savings"))
    waste = consolidation_waste(orders).select(
        "supplier_id", F.lit(0.0).alias("near_miss_savings"), as_double("waste").alias("consolidation_waste"),
        F.lit(0.0).alias("switch_savings"))
    switch = supplier_switch_candidates(orders, quotes, suppliers).select(
        "supplier_id", F.lit(0.0).alias("near_miss_savings"), F.lit(0.0).alias("consolidation_waste"),
        as_double("savings").alias("switch_savings"))
    parts = ("near_miss_savings", "consolidation_waste", "switch_savings")
    summed = (near.unionByName(waste).unionByName(switch).groupBy("supplier_id")
              .agg(*[F.sum(c).alias(c) for c in parts]))
    return (summed.filter((F.col("near_miss_savings") != 0) | (F.col("consolidation_waste") != 0)
                          | (F.col("switch_savings") != 0))
            .withColumn("total", F.col("near_miss_savings") + F.col("consolidation_waste")
                        + F.col("switch_savings")))


# Every scenario item with its amount, as SQL over the same tables.
SCENARIO_ITEMS_SQL = f"""
SELECT 'demand_spike' AS scenario, product_id AS item, loss AS amount, CAST(NULL AS VARCHAR) AS supplier_id
FROM ({EVENT_STOCKOUT_LOSS_SQL})
UNION ALL SELECT 'supply_disruption', product_id, loss, NULL FROM ({DISRUPTION_LOSS_SQL})
UNION ALL SELECT 'discount_near_miss', order_id, savings, supplier_id FROM ({DISCOUNT_NEAR_MISSES_SQL})
UNION ALL SELECT 'shipment_consolidation', strftime(order_date, '%Y-%m-%d') || '|' || supplier_id,
                 CAST(waste AS DOUBLE), supplier_id FROM ({CONSOLIDATION_WASTE_SQL})
UNION ALL SELECT 'supplier_switching', w.order_id, CAST(w.savings AS DOUBLE), o.supplier_id
          FROM ({SUPPLIER_SWITCH_SAVINGS_SQL}) w
          JOIN (SELECT DISTINCT order_id, supplier_id FROM purchase_orders) o USING (order_id)
"""

TOP_OPPORTUNITIES_SQL = f"""
SELECT scenario, CAST(rank AS INTEGER) AS rank, item, amount
FROM (SELECT scenario, item, amount,
             row_number() OVER (PARTITION BY scenario ORDER BY amount DESC, item) AS rank
      FROM ({SCENARIO_ITEMS_SQL}))
WHERE rank <= 10
"""

SUPPLIER_SAVINGS_BY_SUPPLIER_SQL = f"""
WITH i AS ({SCENARIO_ITEMS_SQL})
SELECT supplier_id,
       coalesce(sum(amount) FILTER (WHERE scenario = 'discount_near_miss'), 0.0) AS near_miss_savings,
       coalesce(sum(amount) FILTER (WHERE scenario = 'shipment_consolidation'), 0.0) AS consolidation_waste,
       coalesce(sum(amount) FILTER (WHERE scenario = 'supplier_switching'), 0.0) AS switch_savings,
       coalesce(sum(amount) FILTER (WHERE scenario = 'discount_near_miss'), 0.0)
       + coalesce(sum(amount) FILTER (WHERE scenario = 'shipment_consolidation'), 0.0)
       + coalesce(sum(amount) FILTER (WHERE scenario = 'supplier_switching'), 0.0) AS total
FROM i WHERE scenario IN ('discount_near_miss', 'shipment_consolidation', 'supplier_switching')
GROUP BY supplier_id
HAVING sum(amount) FILTER (WHERE scenario = 'discount_near_miss') <> 0
    OR sum(amount) FILTER (WHERE scenario = 'shipment_consolidation') <> 0
    OR sum(amount) FILTER (WHERE scenario = 'supplier_switching') <> 0
"""
