"""Recorded purchases planned again: the best supplier, near discounts taken, one shipment per supplier and day.

The best supplier of a product depends only on its quotes and on whether stock
has run out, so it is chosen twice per product, not once per order.  An order's
own supplier joins the choice when it has not quoted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_SUM, exact, unique_rows
from shelfwise.operators.ledger import KEY
from shelfwise.operators.policies import near_discount_units

COST_WEIGHT, LEAD_WEIGHT, RELIABILITY_WEIGHT = Decimal("0.6"), Decimal("0.3"), Decimal("0.1")
TERMS = ["lead_time_days", "reliability_score", "moq_units", "volume_discount_threshold_units", "volume_discount_pct", "shipping_cost_per_kg"]


def supplier_rank(cost: Column, urgent: Column, supplier_id: Column, terms: list[str]) -> Column:
    """Sorts candidates: the smallest is the best, equal ones by supplier; carries the cost and the ``terms``."""
    delay = F.when(urgent, F.col("lead_time_days")).otherwise(0) * F.lit(LEAD_WEIGHT)
    penalty = cost * F.lit(COST_WEIGHT) + delay - exact("reliability_score") * F.lit(RELIABILITY_WEIGHT)
    return F.struct(penalty.cast("decimal(38,8)").alias("penalty"), supplier_id.alias("supplier_id"), cost.alias("cost"), *terms)


def half_even_cents(amount: Column) -> Column:
    """Rounded half-even to cents, as a sum-sized amount."""
    return F.bround(amount, 2).cast(MONEY_SUM)


def purchase_replan(orders: DataFrame, products: DataFrame, suppliers: DataFrame, quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every order with its planned supplier, units, goods cost and shipping.

    Candidates are the known suppliers that quote the product, and the order's
    own at catalog cost if it does not.  The choice weighs cost, reliability and,
    when the ordered stock had run out that day, lead time.  Orders of unknown
    products or without candidates stay as recorded.  Of the orders that one
    supplier ships on one day, only the one with the largest charge pays it.
    """
    terms = suppliers.select("supplier_id", *TERMS)
    offers = unique_rows(quotes, ["product_id", "supplier_id"]).select("product_id", "supplier_id", F.col("unit_cost").alias("offer")).join(terms, "supplier_id")
    best = [F.min(supplier_rank(F.col("offer"), F.lit(urgent), F.col("supplier_id"), TERMS)).alias(name)
            for urgent, name in ((False, "calm_best"), (True, "urgent_best"))]
    offers = offers.groupBy("product_id").agg(*best, F.collect_set("supplier_id").alias("quoting"))
    catalog = (products.select("product_id", F.col("unit_cost").alias("catalog_cost"), "weight_kg", F.lit(True).alias("known"))
               .join(offers, "product_id", "left"))

    empty = (unique_rows(snapshots.filter("stockout = 1").select(F.col("date").alias("order_date"), *KEY))
             .withColumn("urgent", F.lit(True)))
    rows = (unique_rows(orders, ["order_id"])
            .select("order_id", "order_date", *KEY, "supplier_id", "units_ordered", "total_cost", "shipping_cost")
            .join(empty, ["order_date", *KEY], "left").join(catalog, "product_id", "left").join(terms, "supplier_id", "left"))
    urgent = F.coalesce("urgent", F.lit(False))
    quoted = F.when(urgent, F.col("urgent_best")).otherwise(F.col("calm_best"))
    may_supply = F.col("known") & F.col("lead_time_days").isNotNull() & ~F.coalesce(F.array_contains("quoting", F.col("supplier_id")), F.lit(False))
    own = F.when(may_supply, supplier_rank(F.col("catalog_cost"), urgent, F.col("supplier_id"), TERMS))
    chosen = rows.withColumn("best", F.when(F.col("known"), F.least(quoted, own)))

    units = near_discount_units(F.greatest("units_ordered", "best.moq_units"), F.col("best.volume_discount_threshold_units"))
    planned = chosen.withColumn("planned_units", F.coalesce(units, F.col("units_ordered")))
    count = F.col("planned_units").cast("decimal(12,0)")
    discount = F.when(F.col("planned_units") >= F.col("best.volume_discount_threshold_units"), F.col("best.volume_discount_pct")).otherwise(0.0)
    goods = count * F.col("best.cost") * (1 - discount.cast("decimal(7,6)"))
    charge = F.col("weight_kg").cast("decimal(12,4)") * count * F.col("best.shipping_cost_per_kg").cast("decimal(10,2)")
    return planned.select("order_id", "order_date", F.coalesce("best.supplier_id", "supplier_id").alias("supplier_id"), "planned_units",
                          F.coalesce(half_even_cents(goods), F.col("total_cost")).cast(MONEY_SUM).alias("goods_cost"),
                          F.coalesce(half_even_cents(charge), F.col("shipping_cost")).cast(MONEY_SUM).alias("charge"))


def share_shipments(plan: DataFrame) -> DataFrame:
    """The plan with shipping paid once per day and supplier: the largest charge, of equal ones that of the smallest order id."""
    payers = (plan.groupBy("order_date", "supplier_id").agg(F.min(F.struct((-F.col("charge")).alias("less"), "order_id")).alias("payer"))
              .select(F.col("payer.order_id").alias("order_id"), F.lit(True).alias("pays")))
    return (plan.join(payers, "order_id", "left")
            .select("order_id", "order_date", "supplier_id", "planned_units", "goods_cost",
                    F.when(F.col("pays"), F.col("charge")).otherwise(0).cast(MONEY_SUM).alias("planned_shipping")))


def combined_orders(plan: DataFrame) -> DataFrame:
    """One order per day and supplier with the totals of the orders it replaces."""
    return (plan.groupBy("order_date", "supplier_id")
            .agg(F.count("*").alias("orders"), F.sum("planned_units").alias("units"), F.sum("goods_cost").cast(MONEY_SUM).alias("goods_cost"),
                 F.sum("planned_shipping").cast(MONEY_SUM).alias("shipping")))


PURCHASE_REPLAN_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
s AS (SELECT *, CAST(CAST(reliability_score AS VARCHAR) AS DECIMAL(18,6)) AS rel,
             CAST(CAST(volume_discount_pct AS VARCHAR) AS DECIMAL(7,6)) AS pct FROM suppliers),
q AS (SELECT DISTINCT product_id, supplier_id, unit_cost FROM supplier_quotes),
e AS (SELECT DISTINCT date, product_id, warehouse_id FROM inventory_snapshots WHERE stockout = 1),
c AS (SELECT o.order_id, q.supplier_id, q.unit_cost AS cost FROM o JOIN q USING (product_id)
      UNION ALL
      SELECT o.order_id, o.supplier_id, p.unit_cost FROM o JOIN products p USING (product_id)
      WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.product_id = o.product_id AND q.supplier_id = o.supplier_id)),
r AS (SELECT o.order_id, o.order_date, o.units_ordered, s.*, c.cost, CAST(CAST(p.weight_kg AS VARCHAR) AS DECIMAL(12,4)) AS kg,
             row_number() OVER (PARTITION BY o.order_id
               ORDER BY 0.6 * c.cost + CASE WHEN e.date IS NULL THEN 0 ELSE 0.3 * s.lead_time_days END - 0.1 * s.rel, s.supplier_id) AS rk
      FROM o JOIN c USING (order_id) JOIN s ON s.supplier_id = c.supplier_id JOIN products p USING (product_id)
           LEFT JOIN e ON e.date = o.order_date AND e.product_id = o.product_id AND e.warehouse_id = o.warehouse_id),
u AS (SELECT *, greatest(units_ordered, moq_units) AS n0, volume_discount_threshold_units AS thr FROM r WHERE rk = 1),
v AS (SELECT *, CASE WHEN n0 < thr AND n0 * 100 >= thr * 85 THEN thr ELSE n0 END AS n FROM u),
plan AS (SELECT o.order_id, o.order_date, coalesce(v.supplier_id, o.supplier_id) AS supplier_id, coalesce(v.n, o.units_ordered) AS planned_units,
                coalesce(round_even(CAST(v.n AS DECIMAL(12,0)) * CAST(v.cost AS DECIMAL(12,2)) * CASE WHEN v.n >= v.thr THEN 1 - v.pct ELSE 1 END, 2), o.total_cost) AS goods_cost,
                coalesce(round_even(v.kg * CAST(v.n AS DECIMAL(12,0)) * CAST(v.shipping_cost_per_kg AS DECIMAL(10,2)), 2), o.shipping_cost) AS charge
         FROM o LEFT JOIN v USING (order_id))
SELECT order_id, order_date, supplier_id, CAST(planned_units AS BIGINT) AS planned_units, CAST(goods_cost AS DECIMAL(38,2)) AS goods_cost,
       CAST(CASE WHEN row_number() OVER (PARTITION BY order_date, supplier_id ORDER BY charge DESC, order_id) = 1 THEN charge ELSE 0 END
            AS DECIMAL(38,2)) AS planned_shipping
FROM plan
"""
