"""Inventory ledger: stock rebuilt per stocked (product, warehouse) and day.

Per key, the day order is arrivals, then sales (served up to the stock on
hand; unmet demand is lost, never back-ordered), then the end-of-day
snapshot.  Stock floored at zero looks sequential but has a closed form:
with ``S`` the running sum of opening + receipts - demand and
``m = min(0, running min of S)``, the stock on hand is ``S - m`` and ``-m``
is the demand lost so far.  Both are running window aggregates over one
key's days, so the whole ledger is a single shuffle by key with no Python.

Sales and orders are first reduced to one row per key-day (map-side
combine), so a hot product never floods one task: a key holds at most one
row per day of the span, whatever the sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day_range, days_between
from shelfwise.functions.columns import spread, unique_rows
from shelfwise.operators.demand import SPAN_END, SPAN_START

KEY = ["product_id", "warehouse_id"]


def stocked_keys(opening: DataFrame) -> DataFrame:
    """The stocked (product, warehouse) keys with their opening units."""
    return unique_rows(opening, KEY).select(*KEY, "opening_units")


def daily_demand(sales: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Units sold per key and day in [start, end], resent lines once."""
    return (unique_rows(sales).filter(F.col("date").between(F.lit(start), F.lit(end)))
            .groupBy(*KEY, "date").agg(F.sum("units_sold").alias("demand")))


def order_events(orders: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Receipts and changes of units on order per key and day.

    An order is on order on days order_date <= day < arrival_date, so it adds
    its units on max(order_date, start) and removes them on its arrival; it
    is received on its arrival date.  Orders placed before ``start`` count.
    """
    first = F.greatest(F.col("order_date"), F.lit(start).cast("date"))
    placed = (orders.filter((first <= F.lit(end)) & (first < F.col("arrival_date")))
              .select(*KEY, first.alias("date"), F.lit(0).cast("long").alias("receipts"),
                      F.col("units_ordered").alias("on_order_change")))
    arrived = (orders.filter(F.col("arrival_date").between(F.lit(start), F.lit(end)))
               .select(*KEY, F.col("arrival_date").alias("date"), F.col("units_ordered").alias("receipts"),
                       F.when((F.col("order_date") < F.col("arrival_date"))
                              & (F.col("arrival_date") > F.lit(start)), -F.col("units_ordered"))
                       .otherwise(F.lit(0)).cast("long").alias("on_order_change")))
    return (placed.unionByName(arrived).groupBy(*KEY, "date")
            .agg(F.sum("receipts").alias("receipts"), F.sum("on_order_change").alias("on_order_change")))


def movement_grid(keys: DataFrame, demand: DataFrame, events: DataFrame,
                  start=SPAN_START, end=SPAN_END, by=("warehouse_id", "product_id"), copies: int = 1) -> DataFrame:
    """Dense key x day grid of opening units, receipts, demand and on-order change.

    One shuffle by key brings each key and its daily sums together and also
    serves the ledger's windows downstream.  Only after it does a key grow into
    its days (no join against a calendar), so the grid itself is never shuffled
    and every task makes its share of it, which is the same however many keys there are.
    ``by`` may name a part of the key, to have all keys that share it in one partition,
    and ``copies`` is how many rows the caller makes there of each row of the grid.
    """
    zero = F.lit(0).cast("long")
    extra = [c for c in keys.columns if c not in (*KEY, "opening_units")]
    stock = keys.select(*KEY, "opening_units", *extra, F.lit(None).cast("date").alias("date"),
                        zero.alias("receipts"), zero.alias("demand"), zero.alias("on_order_change"),
                        F.lit(True).alias("stocked"))
    null_cols = [F.lit(None).cast(keys.schema[c].dataType).alias(c) for c in ("opening_units", *extra)]
    dem = demand.select(*KEY, *null_cols, "date", zero.alias("receipts"), "demand",
                        zero.alias("on_order_change"), F.lit(False).alias("stocked"))
    ev = events.select(*KEY, *null_cols, "date", "receipts", zero.alias("demand"), "on_order_change",
                       F.lit(False).alias("stocked"))
    days = F.when(F.col("stocked"), day_range(start, end)).otherwise(F.array("date"))
    # Keys may come dealt by KEY in few partitions; in the other order of columns they are dealt anew.
    return (spread(stock.unionByName(dem).unionByName(ev), *by, rows=copies * keys.count() * days_between(start, end))
            .withColumn("date", F.explode(days))
            .groupBy(*KEY, "date")
            .agg(F.max("opening_units").alias("opening_units"),
                 *[F.max(c).alias(c) for c in extra],
                 F.sum("receipts").alias("receipts"), F.sum("demand").alias("demand"),
                 F.sum("on_order_change").alias("on_order_change"),
                 F.max("stocked").alias("stocked"))
            .filter("stocked").drop("stocked"))


def default_opening_stock(products: DataFrame, warehouses: DataFrame, cover_days: int = 10) -> DataFrame:
    """Opening stock of ``cover_days`` of base demand for every product at every warehouse.

    For users who have no opening_stock table.  The few warehouse ids come as
    one array, a scalar subquery, and are exploded per product.
    """
    ids = warehouses.agg(F.collect_set("warehouse_id")).scalar()
    return (products.withColumn("ids", ids)
            .select("product_id", F.explode("ids").alias("warehouse_id"),
                    (F.col("base_demand_daily") * cover_days).cast("long").alias("opening_units")))


DEFAULT_OPENING_STOCK_SQL = """
SELECT p.product_id, w.warehouse_id, CAST(p.base_demand_daily * 10 AS BIGINT) AS opening_units FROM products p, warehouses w
"""


def stock_movements(opening: DataFrame, sales: DataFrame, orders: DataFrame,
                    start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Opening stock, receipts and demand per stocked key and day, zero-filled."""
    grid = movement_grid(stocked_keys(opening), daily_demand(sales, start, end),
                         order_events(unique_rows(orders, ["order_id"]), start, end), start, end)
    return grid.select("date", *KEY, "opening_units", "receipts", "demand")


STOCK_MOVEMENTS_SQL = """
WITH k AS (SELECT DISTINCT product_id, warehouse_id, opening_units FROM opening_stock),
g AS (SELECT k.*, CAST(d.date AS DATE) AS date
      FROM k, generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d(date)),
s AS (SELECT product_id, warehouse_id, date, sum(units_sold) AS demand
      FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1, 2, 3),
r AS (SELECT product_id, warehouse_id, arrival_date AS date, sum(units_ordered) AS receipts
      FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY 1, 2, 3)
SELECT g.date, g.product_id, g.warehouse_id, g.opening_units,
       CAST(coalesce(r.receipts, 0) AS BIGINT) AS receipts, CAST(coalesce(s.demand, 0) AS BIGINT) AS demand
FROM g LEFT JOIN s USING (product_id, warehouse_id, date) LEFT JOIN r USING (product_id, warehouse_id, date)
"""


def units_on_order(opening: DataFrame, orders: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Units ordered on or before each day and not yet arrived, per stocked key."""
    keys = stocked_keys(opening)
    events = order_events(unique_rows(orders, ["order_id"]), start, end)
    no_demand = keys.sparkSession.createDataFrame([], "product_id string, warehouse_id string, date date, "
                                                      "demand long")
    grid = movement_grid(keys, no_demand, events, start, end)
    running = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("date", *KEY, F.sum("on_order_change").over(running).alias("units_on_order"))


UNITS_ON_ORDER_SQL = """
WITH k AS (SELECT DISTINCT product_id, warehouse_id FROM opening_stock),
g AS (SELECT k.*, CAST(d.date AS DATE) AS date
      FROM k, generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d(date)),
o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT g.date, g.product_id, g.warehouse_id, CAST(coalesce(sum(o.units_ordered), 0) AS BIGINT) AS units_on_order
FROM g LEFT JOIN o ON o.product_id = g.product_id AND o.warehouse_id = g.warehouse_id
     AND o.order_date <= g.date AND g.date < o.arrival_date
GROUP BY 1, 2, 3
"""


def ledger_from_grid(grid: DataFrame) -> DataFrame:
    """Closed-form ledger over a movement grid partitioned by key.

    Adds units_on_hand, units_on_order, lost (units unmet that day) and
    stockout.  Two window passes share one partitioning and ordering.
    """
    running = Window.partitionBy(*KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    by_key = Window.partitionBy(*KEY).orderBy("date")
    level = (grid
             .withColumn("level", F.col("opening_units")
                         + F.sum(F.col("receipts") - F.col("demand")).over(running))
             .withColumn("units_on_order", F.sum("on_order_change").over(running)))
    floored = level.withColumn("lost_to_date", -F.least(F.lit(0).cast("long"),
                                                        F.min("level").over(running)))
    return (floored
            .withColumn("units_on_hand", F.col("level") + F.col("lost_to_date"))
            .withColumn("lost", F.col("lost_to_date")
                        - F.coalesce(F.lag("lost_to_date").over(by_key), F.lit(0).cast("long")))
            .withColumn("stockout", (F.col("units_on_hand") == 0).cast("int")))


def ledger_grid(opening: DataFrame, sales: DataFrame, orders: DataFrame, products: DataFrame,
                start=SPAN_START, end=SPAN_END, demand: DataFrame | None = None) -> DataFrame:
    """Movement grid with each key's reorder point (joined to keys, not to days).

    ``demand`` may carry precomputed ``daily_demand`` rows to share them
    between several ledgers over the same sales.
    """
    keys = (stocked_keys(opening)
            .join(products.select("product_id", F.col("reorder_point_units").alias("reorder_point")),
                  "product_id", "left"))
    if demand is None:
        demand = daily_demand(sales, start, end)
    return movement_grid(keys, demand, order_events(orders, start, end), start, end)


def inventory_ledger(opening: DataFrame, sales: DataFrame, orders: DataFrame, products: DataFrame,
                     start=SPAN_START, end=SPAN_END, demand: DataFrame | None = None) -> DataFrame:
    """End-of-day stock rebuilt from opening stock, sales as demand and arrivals.

    ``orders`` needs product_id, warehouse_id, order_date, arrival_date and
    units_ordered; recorded purchase orders are de-duplicated by the caller
    (see ``rebuild_snapshots``), policy orders are used as they are.
    """
    led = ledger_from_grid(ledger_grid(opening, sales, orders, products, start, end, demand))
    return led.select("date", *KEY, "units_on_hand", "units_on_order", "reorder_point", "receipts",
                      "demand", "stockout", "lost")


def rebuild_snapshots(opening: DataFrame, sales: DataFrame, orders: DataFrame, products: DataFrame,
                      start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The ledger over recorded purchase orders (resent copies once)."""
    return inventory_ledger(opening, sales, unique_rows(orders, ["order_id"]), products, start, end)


INVENTORY_LEDGER_SQL = f"""
WITH RECURSIVE mv AS (SELECT *, CAST(date - DATE '2023-01-01' AS INTEGER) AS i FROM ({STOCK_MOVEMENTS_SQL})),
led AS (
  SELECT product_id, warehouse_id, i, CAST(greatest(0, opening_units + receipts - demand) AS BIGINT) AS on_hand
  FROM mv WHERE i = 0
  UNION ALL
  SELECT m.product_id, m.warehouse_id, m.i, CAST(greatest(0, l.on_hand + m.receipts - m.demand) AS BIGINT)
  FROM led l JOIN mv m ON m.product_id = l.product_id AND m.warehouse_id = l.warehouse_id AND m.i = l.i + 1),
uo AS ({UNITS_ON_ORDER_SQL})
SELECT mv.date, mv.product_id, mv.warehouse_id, led.on_hand AS units_on_hand, uo.units_on_order,
       p.reorder_point_units AS reorder_point, mv.receipts, mv.demand,
       CAST(CASE WHEN led.on_hand = 0 THEN 1 ELSE 0 END AS INTEGER) AS stockout
FROM mv JOIN led USING (product_id, warehouse_id, i) JOIN uo USING (product_id, warehouse_id, date)
LEFT JOIN products p USING (product_id)
"""


def lost_sales(ledger: DataFrame) -> DataFrame:
    """Per key: units demanded, served and lost, days with unmet demand, stockout days.

    Grouping by the key the ledger is already partitioned on adds no shuffle.
    """
    return (ledger.groupBy(*KEY)
            .agg(F.sum("demand").alias("units_demanded"),
                 (F.sum("demand") - F.sum("lost")).alias("units_served"),
                 F.sum("lost").alias("units_lost"),
                 F.count_if(F.col("lost") > 0).alias("days_unmet"),
                 F.count_if(F.col("units_on_hand") == 0).alias("stockout_days")))


LOST_SALES_SQL = f"""
WITH RECURSIVE mv AS (SELECT *, CAST(date - DATE '2023-01-01' AS INTEGER) AS i FROM ({STOCK_MOVEMENTS_SQL})),
led AS (
  SELECT product_id, warehouse_id, i, demand,
         CAST(least(demand, opening_units + receipts) AS BIGINT) AS served,
         CAST(greatest(0, opening_units + receipts - demand) AS BIGINT) AS on_hand
  FROM mv WHERE i = 0
  UNION ALL
  SELECT m.product_id, m.warehouse_id, m.i, m.demand,
         CAST(least(m.demand, l.on_hand + m.receipts) AS BIGINT),
         CAST(greatest(0, l.on_hand + m.receipts - m.demand) AS BIGINT)
  FROM led l JOIN mv m ON m.product_id = l.product_id AND m.warehouse_id = l.warehouse_id AND m.i = l.i + 1)
SELECT product_id, warehouse_id, CAST(sum(demand) AS BIGINT) AS units_demanded,
       CAST(sum(served) AS BIGINT) AS units_served, CAST(sum(demand - served) AS BIGINT) AS units_lost,
       count(*) FILTER (WHERE demand > served) AS days_unmet, count(*) FILTER (WHERE on_hand = 0) AS stockout_days
FROM led GROUP BY 1, 2
"""


def ledger_lost_revenue(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Units the ledger could not serve per product and month, at list price."""
    monthly = (ledger.filter(F.col("lost") > 0)
               .groupBy("product_id", F.trunc("date", "month").alias("month"))
               .agg(F.sum("lost").alias("units_lost")))
    return (monthly.join(products.select("product_id", "unit_price"), "product_id", "left")
            .select("product_id", "month", "units_lost",
                    (F.col("units_lost") * F.col("unit_price")).cast("decimal(38,2)").alias("lost_revenue")))


LEDGER_LOST_REVENUE_SQL = f"""
WITH RECURSIVE mv AS (SELECT *, CAST(date - DATE '2023-01-01' AS INTEGER) AS i FROM ({STOCK_MOVEMENTS_SQL})),
led AS (
  SELECT product_id, warehouse_id, i, date, demand,
         CAST(least(demand, opening_units + receipts) AS BIGINT) AS served,
         CAST(greatest(0, opening_units + receipts - demand) AS BIGINT) AS on_hand
  FROM mv WHERE i = 0
  UNION ALL
  SELECT m.product_id, m.warehouse_id, m.i, m.date, m.demand,
         CAST(least(m.demand, l.on_hand + m.receipts) AS BIGINT),
         CAST(greatest(0, l.on_hand + m.receipts - m.demand) AS BIGINT)
  FROM led l JOIN mv m ON m.product_id = l.product_id AND m.warehouse_id = l.warehouse_id AND m.i = l.i + 1),
lm AS (SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(demand - served) AS BIGINT) AS units_lost
       FROM led GROUP BY 1, 2 HAVING sum(demand - served) > 0)
SELECT lm.product_id, lm.month, lm.units_lost, CAST(lm.units_lost * p.unit_price AS DECIMAL(38,2)) AS lost_revenue
FROM lm LEFT JOIN products p USING (product_id)
"""
