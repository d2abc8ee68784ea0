"""Recorded stock held against the rebuilt ledger, and the ledger pooled over warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_SUM, spread, unique_rows
from shelfwise.operators.demand import SPAN_END, SPAN_START
from shelfwise.operators.ledger import (INVENTORY_LEDGER_SQL, KEY, STOCK_MOVEMENTS_SQL, daily_demand, ledger_from_grid,
                                        movement_grid, order_events, stocked_keys)


def stock_reconciliation(ledger: DataFrame, snapshots: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Where and since when recorded stock departs from the rebuilt one, per product and warehouse.

    A day counts as compared when both values are known.  ``differences`` lists
    the differing days with both values; it holds at most one entry per day.
    """
    rows = snapshots.count()
    in_span = snapshots.filter(F.col("date").between(F.lit(start), F.lit(end)))
    recorded = (unique_rows(spread(in_span, *KEY, "date", rows=rows), [*KEY, "date"])
                .select(*KEY, "date", F.col("units_on_hand").alias("recorded")))
    both = ledger.select(*KEY, "date", F.col("units_on_hand").alias("rebuilt")).join(recorded, [*KEY, "date"], "full")
    gap = F.col("recorded") - F.col("rebuilt")
    compared = gap.isNotNull()
    days = F.datediff(F.lit(end), F.lit(start)) + 1
    return (spread(both, *KEY, rows=rows).groupBy(*KEY)
            .agg(F.count_if(compared).alias("days_compared"), F.count_if(gap != 0).alias("days_different"),
                 F.min(F.when(gap != 0, F.col("date"))).alias("first_difference"), F.max(F.abs(gap)).alias("largest_gap"),
                 F.max(F.when(compared, F.struct("date", gap.alias("gap")))).alias("last"),
                 F.array_sort(F.collect_list(F.when(gap != 0, F.struct("date", "rebuilt", "recorded")))).alias("differences"))
            .select(*KEY, "days_compared", (days - F.col("days_compared")).cast("long").alias("days_missing"), "days_different",
                    "first_difference", "largest_gap", F.col("last.gap").alias("last_gap"), "differences"))


STOCK_RECONCILIATION_SQL = f"""
WITH l AS (SELECT product_id, warehouse_id, date, units_on_hand AS rebuilt FROM ({INVENTORY_LEDGER_SQL})),
s AS (SELECT DISTINCT product_id, warehouse_id, date, units_on_hand AS recorded FROM inventory_snapshots
      WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'),
b AS (SELECT *, recorded - rebuilt AS gap FROM l FULL JOIN s USING (product_id, warehouse_id, date))
SELECT product_id, warehouse_id, count(gap) AS days_compared, 731 - count(gap) AS days_missing,
       count(*) FILTER (WHERE gap <> 0) AS days_different, min(date) FILTER (WHERE gap <> 0) AS first_difference,
       max(abs(gap)) AS largest_gap, arg_max(gap, date) AS last_gap
FROM b GROUP BY 1, 2
"""


def stock_pooling_benefit(opening: DataFrame, sales: DataFrame, orders: DataFrame, products: DataFrame,
                          start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per product, the lost sales that stock in its other warehouses could have covered.

    The ledger runs over each warehouse and, in the same pass, over all
    warehouses of a product as if they were one (without a warehouse id).
    """
    # All days of a product are in one partition, so its warehouses are added up without another shuffle.
    grid = movement_grid(stocked_keys(opening), daily_demand(sales, start, end),
                         order_events(unique_rows(orders, ["order_id"]), start, end), start, end, by=["product_id"], copies=2)
    levels = (grid.withColumn("pooled", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("warehouse_id", F.when(~F.col("pooled"), F.col("warehouse_id")))
              .groupBy(*KEY, "date", "pooled")
              .agg(*[F.sum(c).alias(c) for c in ("opening_units", "receipts", "demand", "on_order_change")]))
    lost = ledger_from_grid(levels).groupBy("product_id").agg(
        F.sum(F.when(F.col("warehouse_id").isNotNull(), F.col("lost")).otherwise(0)).alias("units_lost"),
        F.sum(F.when(F.col("warehouse_id").isNull(), F.col("lost")).otherwise(0)).alias("units_lost_pooled"))
    avoidable = F.col("units_lost") - F.col("units_lost_pooled")
    return (lost.join(products.select("product_id", "unit_price"), "product_id", "left")
            .select("product_id", "units_lost", "units_lost_pooled", avoidable.alias("avoidable_units"),
                    (avoidable * F.col("unit_price")).cast(MONEY_SUM).alias("avoidable_revenue")))


STOCK_POOLING_BENEFIT_SQL = f"""
WITH RECURSIVE m AS (SELECT *, CAST(date - DATE '2023-01-01' AS INTEGER) AS i FROM ({STOCK_MOVEMENTS_SQL})),
mv AS (SELECT product_id, warehouse_id, i, opening_units, receipts, demand FROM m
       UNION ALL SELECT product_id, NULL, i, sum(opening_units), sum(receipts), sum(demand) FROM m GROUP BY ALL),
led AS (
  SELECT product_id, warehouse_id, i, greatest(0, opening_units + receipts - demand) AS on_hand, greatest(0, demand - opening_units - receipts) AS lost
  FROM mv WHERE i = 0
  UNION ALL
  SELECT m.product_id, m.warehouse_id, m.i, greatest(0, l.on_hand + m.receipts - m.demand), greatest(0, m.demand - l.on_hand - m.receipts)
  FROM led l JOIN mv m ON m.product_id = l.product_id AND m.warehouse_id IS NOT DISTINCT FROM l.warehouse_id AND m.i = l.i + 1),
t AS (SELECT product_id, CAST(coalesce(sum(lost) FILTER (WHERE warehouse_id IS NOT NULL), 0) AS BIGINT) AS units_lost,
             CAST(coalesce(sum(lost) FILTER (WHERE warehouse_id IS NULL), 0) AS BIGINT) AS units_lost_pooled FROM led GROUP BY 1)
SELECT t.*, units_lost - units_lost_pooled AS avoidable_units, CAST((units_lost - units_lost_pooled) * p.unit_price AS DECIMAL(38,2)) AS avoidable_revenue
FROM t LEFT JOIN products p USING (product_id)
"""
