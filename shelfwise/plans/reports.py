"""Multi-table reports: headline KPIs, exploration findings, scenarios, data overview.

Each report is one lazy plan.  One-row aggregates from different tables are
combined by a union and a final aggregate (never a cross join), and repeated
sub-plans (the de-duplicated facts) are shared by Spark's exchange reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_double, count_where, share_pct, unique_rows
from shelfwise.operators import procurement, quality, revenue, scenarios, stock
from shelfwise.sources.tables import Tables


def one_row(*frames: DataFrame) -> DataFrame:
    """Side by side columns of several one-row frames, without a cross join."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    cols = []
    for frame in frames:
        cols.extend(frame.columns)
    return out.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def baseline_metrics(snapshots: DataFrame, sales: DataFrame, orders: DataFrame,
                     products: DataFrame) -> DataFrame:
    """The ten headline KPIs of stock, sales and purchasing in one row."""
    so = stock.stockout_rate(snapshots).select(F.col("stockout_rows").alias("stockout_days"),
                                               "stockout_rate_pct")
    sa = revenue.sales_totals(sales).select(as_double("total_revenue").alias("total_revenue"),
                                            as_double("total_profit").alias("total_profit"))
    po = procurement.procurement_totals(orders).select(
        F.col("orders").alias("total_orders"), as_double("spend").alias("total_procurement"),
        F.col("mean_order_value").alias("avg_order_value"), "on_time_pct", "discount_capture_pct")
    lost = stock.lost_revenue(snapshots, products).select(
        as_double("estimated_lost_revenue").alias("estimated_lost_revenue"))
    return one_row(so, sa, po, lost)


BASELINE_METRICS_REPORT_SQL = """
WITH i AS (SELECT DISTINCT * FROM inventory_snapshots), s AS (SELECT DISTINCT * FROM sales_records),
o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT (SELECT count(*) FROM i WHERE stockout = 1) AS stockout_days,
       (SELECT 100.0 * count(*) FILTER (WHERE stockout = 1) / NULLIF(count(*), 0) FROM i) AS stockout_rate_pct,
       (SELECT CAST(sum(revenue) AS DOUBLE) FROM s) AS total_revenue,
       (SELECT CAST(sum(profit) AS DOUBLE) FROM s) AS total_profit,
       (SELECT count(*) FROM o) AS total_orders,
       (SELECT CAST(sum(total_cost) AS DOUBLE) FROM o) AS total_procurement,
       (SELECT CAST(sum(total_cost) AS DOUBLE) / NULLIF(count(*), 0) FROM o) AS avg_order_value,
       (SELECT 100.0 * count(*) FILTER (WHERE on_time) / NULLIF(count(*), 0) FROM o) AS on_time_pct,
       (SELECT 100.0 * count(*) FILTER (WHERE volume_discount_applied) / NULLIF(count(*), 0) FROM o)
         AS discount_capture_pct,
       (SELECT CAST(coalesce(sum(p.base_demand_daily * p.unit_price), 0) AS DOUBLE)
        FROM i JOIN products p USING (product_id) WHERE i.stockout = 1) AS estimated_lost_revenue
"""


def key_findings(sales: DataFrame, products: DataFrame, snapshots: DataFrame, orders: DataFrame,
                 this_year: int = 2024) -> DataFrame:
    """One row: growth, peak-to-low ratio, top category, stockout spread, purchasing KPIs."""
    lines = unique_rows(sales)
    yearly = lines.agg(
        F.sum(F.when(F.year("date") == this_year, F.col("revenue"))).alias("cur"),
        F.sum(F.when(F.year("date") == this_year - 1, F.col("revenue"))).alias("prev"))
    growth = yearly.select(((F.try_divide(as_double("cur"), as_double("prev")) - 1) * 100).alias("yoy_growth_pct"))
    season = revenue.seasonality_extremes(sales).select("peak_to_low_ratio")
    top_cat = revenue.category_revenue(sales, products).agg(
        F.min_by("category", F.struct((-F.col("revenue")).alias("r"), F.col("category").alias("c")))
        .alias("top_category"))
    per_product = stock.stockout_rows_per_product(snapshots)
    spread = per_product.agg(
        F.count(F.lit(1)).alias("products_with_stockouts"),
        F.min_by("product_id", F.struct((-F.col("stockout_rows")).alias("n"), F.col("product_id").alias("p")))
        .alias("worst_stockout_product"))
    rate = stock.stockout_rate(snapshots).select("stockout_rate_pct")
    po = procurement.procurement_totals(orders).select("on_time_pct", "discount_capture_pct")
    return one_row(growth, season, top_cat, spread, rate, po)


EXPLORATION_KEY_FINDINGS_SQL = """
WITH s AS (SELECT DISTINCT * FROM sales_records), i AS (SELECT DISTINCT * FROM inventory_snapshots),
o AS (SELECT DISTINCT * FROM purchase_orders),
d AS (SELECT date, sum(revenue) AS r FROM s GROUP BY date),
m AS (SELECT month(date) AS m, avg(CAST(r AS DOUBLE)) AS mean FROM d GROUP BY 1),
c AS (SELECT lower(trim(p.category)) AS category, sum(s.revenue) AS r FROM s JOIN products p USING (product_id) GROUP BY 1),
so AS (SELECT product_id, count(*) AS n FROM i WHERE stockout = 1 GROUP BY 1)
SELECT (CAST((SELECT sum(revenue) FROM s WHERE year(date) = 2024) AS DOUBLE)
        / CAST((SELECT sum(revenue) FROM s WHERE year(date) = 2023) AS DOUBLE) - 1) * 100 AS yoy_growth_pct,
       (SELECT max(mean) / min(mean) FROM m) AS peak_to_low_ratio,
       (SELECT category FROM c ORDER BY r DESC, category LIMIT 1) AS top_category,
       (SELECT count(*) FROM so) AS products_with_stockouts,
       (SELECT product_id FROM so ORDER BY n DESC, product_id LIMIT 1) AS worst_stockout_product,
       (SELECT 100.0 * count(*) FILTER (WHERE stockout = 1) / count(*) FROM i) AS stockout_rate_pct,
       (SELECT 100.0 * count(*) FILTER (WHERE on_time) / count(*) FROM o) AS on_time_pct,
       (SELECT 100.0 * count(*) FILTER (WHERE volume_discount_applied) / count(*) FROM o) AS discount_capture_pct
"""


def scenario_summaries(spark: SparkSession, sales: DataFrame, snapshots: DataFrame, orders: DataFrame,
                       products: DataFrame, suppliers: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per failure scenario: type, amount, affected items and mean value.

    The demand-spike mean is the mean lift over every product with a lift;
    an empty scenario has amount 0, affected 0 and a null mean.
    """
    items = scenarios.scenario_items(sales, snapshots, orders, products, suppliers, quotes)
    per = items.groupBy("scenario").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("affected"),
                                        F.avg("amount").alias("mean_value"))
    mean_lift = scenarios.event_demand_lift(sales).agg(F.avg("lift")).scalar()
    kinds = spark.createDataFrame(
        [(s, "lost_revenue" if s in ("demand_spike", "supply_disruption") else "cost_savings")
         for s in scenarios.SCENARIOS], "scenario string, type string")
    rows = kinds.join(per, "scenario", "left")
    affected = F.coalesce("affected", F.lit(0)).cast("long")
    mean_value = F.when(affected > 0, F.when(F.col("scenario") == "demand_spike", mean_lift)
                        .otherwise(F.col("mean_value")))
    return rows.select("scenario", "type", F.coalesce("amount", F.lit(0.0)).alias("amount"),
                       affected.alias("affected"), mean_value.alias("mean_value"))


def opportunity_rollup(summaries: DataFrame, orders: DataFrame, goal_share: float | None = None) -> DataFrame:
    """Each scenario's share of the total opportunity, and the total against spend.

    The total is a window over the handful of scenario rows; spend joins as
    a marker row rather than through a cross join.  With ``goal_share`` (for
    example 0.30) a ``goal`` column gives that share of the total as a
    savings target.
    """
    spend = procurement.procurement_totals(orders).select(F.lit("__spend").alias("scenario"),
                                                         as_double("spend").alias("spend"))
    marked = summaries.unionByName(spend, allowMissingColumns=True)
    everything = Window.partitionBy()
    real = F.col("type").isNotNull()
    combined = marked.select("*",
                             F.sum(F.when(real, F.col("amount"))).over(everything).alias("total_opportunity"),
                             F.max("spend").over(everything).alias("total_spend"))
    out = (combined.filter(real)
           .select("scenario", "type", "amount", "affected", "mean_value",
                   share_pct("amount", "total_opportunity").alias("share_pct"), "total_opportunity",
                   share_pct("total_opportunity", "total_spend").alias("improvement_potential_pct")))
    if goal_share is not None:
        out = out.withColumn("goal", F.col("total_opportunity") * F.lit(goal_share))
    return out


def opportunity_summary(summaries: DataFrame, sales: DataFrame, orders: DataFrame, goal_share: float = 0.3) -> DataFrame:
    """One row: what the scenarios could save, against spend and revenue, and the loss that may remain."""
    def of_type(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount"))), F.lit(0.0)).alias(kind)

    row = one_row(summaries.agg(F.sum("amount").alias("total_opportunity"), of_type("lost_revenue"), of_type("cost_savings")),
                  procurement.procurement_totals(orders).select("spend"), revenue.sales_totals(sales).select("total_revenue"))
    return row.select("total_opportunity", "lost_revenue", "cost_savings",
                      share_pct("total_opportunity", "spend").alias("pct_of_procurement"),
                      share_pct("total_opportunity", "total_revenue").alias("pct_of_revenue"),
                      (F.col("total_opportunity") * goal_share).alias("goal"))


def failure_scenarios(spark: SparkSession, sales: DataFrame, snapshots: DataFrame, orders: DataFrame,
                      products: DataFrame, suppliers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Five priced failure scenarios with their shares and the total opportunity against spend."""
    return opportunity_rollup(scenario_summaries(spark, sales, snapshots, orders, products, suppliers, quotes),
                              orders)


FAILURE_SCENARIOS_REPORT_SQL = f"""
WITH i AS ({scenarios.SCENARIO_ITEMS_SQL}),
kinds AS (SELECT * FROM (VALUES ('demand_spike', 'lost_revenue'), ('supply_disruption', 'lost_revenue'),
                                ('discount_near_miss', 'cost_savings'), ('shipment_consolidation', 'cost_savings'),
                                ('supplier_switching', 'cost_savings')) v(scenario, type)),
per AS (SELECT scenario, sum(amount) AS amount, count(*) AS affected, avg(amount) AS mean_value
        FROM i GROUP BY scenario),
lift AS (SELECT avg(lift) AS mean_lift FROM ({scenarios.EVENT_DEMAND_LIFT_SQL})),
s AS (SELECT k.scenario, k.type, coalesce(per.amount, 0.0) AS amount, coalesce(per.affected, 0) AS affected,
             CASE WHEN coalesce(per.affected, 0) = 0 THEN NULL
                  WHEN k.scenario = 'demand_spike' THEN (SELECT mean_lift FROM lift)
                  ELSE per.mean_value END AS mean_value
      FROM kinds k LEFT JOIN per USING (scenario)),
t AS (SELECT sum(amount) AS total FROM s),
p AS (SELECT CAST(sum(total_cost) AS DOUBLE) AS spend FROM (SELECT DISTINCT * FROM purchase_orders))
SELECT s.scenario, s.type, s.amount, CAST(s.affected AS BIGINT) AS affected, s.mean_value,
       100.0 * s.amount / NULLIF(t.total, 0) AS share_pct, t.total AS total_opportunity,
       100.0 * t.total / NULLIF(p.spend, 0) AS improvement_potential_pct
FROM s, t, p
"""


OPPORTUNITY_SUMMARY_SQL = f"""
WITH s AS ({FAILURE_SCENARIOS_REPORT_SQL}), t AS (
  SELECT sum(amount) AS total_opportunity, sum(amount) FILTER (WHERE type = 'lost_revenue') AS lost_revenue,
         sum(amount) FILTER (WHERE type = 'cost_savings') AS cost_savings FROM s)
SELECT *, 100.0 * total_opportunity / (SELECT CAST(sum(total_cost) AS DOUBLE) FROM (SELECT DISTINCT * FROM purchase_orders))
            AS pct_of_procurement,
       100.0 * total_opportunity / (SELECT CAST(sum(revenue) AS DOUBLE) FROM (SELECT DISTINCT * FROM sales_records))
            AS pct_of_revenue, 0.3 * total_opportunity AS goal
FROM t
"""


def dataset_summary(tables: Tables) -> DataFrame:
    """Table sizes as stored, money totals, rates and checks passed, in one row."""
    def count_of(name: str, alias: str) -> DataFrame:
        return tables.raw(name).agg(F.count(F.lit(1)).alias(alias))

    sales, snaps, orders = tables.sales, tables.snapshots, tables.orders
    st = revenue.sales_totals(sales).select(as_double("total_revenue").alias("revenue"),
                                            as_double("total_profit").alias("profit"), "mean_daily_revenue")
    po = procurement.procurement_totals(orders).select(as_double("spend").alias("spend"), "on_time_pct",
                                                       "mean_order_units")
    rate = stock.stockout_rate(snaps).select("stockout_rate_pct")
    checks = (quality.run_checks(sales, snaps, orders, tables.suppliers, tables.products)
              .agg(count_where(F.col("counts_as_pass")).cast("int").alias("checks_passed")))
    row = one_row(count_of("products", "products"), count_of("suppliers", "suppliers"),
                  count_of("warehouses", "warehouses"), count_of("sales_records", "sales_lines"),
                  count_of("inventory_snapshots", "snapshots"), count_of("purchase_orders", "orders"),
                  st, po, rate, checks)
    return row.select("products", "suppliers", "warehouses", "sales_lines", "snapshots", "orders", "revenue",
                      "profit", "spend", "mean_daily_revenue", "stockout_rate_pct", "on_time_pct",
                      "mean_order_units", "checks_passed")


DATASET_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM sales_records), i AS (SELECT DISTINCT * FROM inventory_snapshots),
o AS (SELECT DISTINCT * FROM purchase_orders),
checks AS (
  SELECT coalesce((SELECT count(*) FROM i WHERE units_on_hand IS NULL OR units_on_hand < 0) = 0, false) AS c1,
         coalesce((SELECT min(date) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
                          AND max(date) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' FROM s), false) AS c2,
         true AS c3,
         coalesce((SELECT avg(CASE WHEN stockout = 1 THEN 1.0 ELSE 0.0 END) > 0.02
                          AND avg(CASE WHEN stockout = 1 THEN 1.0 ELSE 0.0 END) < 0.20 FROM i), false) AS c4,
         coalesce((SELECT count(*) = 0 FROM (
                     SELECT o.supplier_id, avg(CASE WHEN o.on_time THEN 1.0 ELSE 0.0 END) AS share,
                            any_value(p.reliability_score) AS r
                     FROM o JOIN suppliers p USING (supplier_id) GROUP BY 1) WHERE abs(share - r) > 0.15), false) AS c5,
         coalesce((SELECT regr_slope(y, x) > 0 FROM (
                     SELECT y, CAST(row_number() OVER (ORDER BY m) - 1 AS DOUBLE) AS x
                     FROM (SELECT date_trunc('month', date) AS m, CAST(sum(revenue) AS DOUBLE) AS y FROM s GROUP BY 1))),
                  false) AS c6,
         coalesce((SELECT count(*) = 0 FROM (SELECT order_id FROM purchase_orders GROUP BY 1 HAVING count(*) > 1)),
                  false) AS c7,
         coalesce((SELECT count(DISTINCT product_id) FROM s) >= 0.95 * (SELECT count(*) FROM products), false) AS c8)
SELECT (SELECT count(*) FROM products) AS products, (SELECT count(*) FROM suppliers) AS suppliers,
       (SELECT count(*) FROM warehouses) AS warehouses, (SELECT count(*) FROM sales_records) AS sales_lines,
       (SELECT count(*) FROM inventory_snapshots) AS snapshots, (SELECT count(*) FROM purchase_orders) AS orders,
       (SELECT CAST(sum(revenue) AS DOUBLE) FROM s) AS revenue, (SELECT CAST(sum(profit) AS DOUBLE) FROM s) AS profit,
       (SELECT CAST(sum(total_cost) AS DOUBLE) FROM o) AS spend,
       (SELECT CAST(sum(revenue) AS DOUBLE) / count(DISTINCT date) FROM s) AS mean_daily_revenue,
       (SELECT 100.0 * count(*) FILTER (WHERE stockout = 1) / count(*) FROM i) AS stockout_rate_pct,
       (SELECT 100.0 * count(*) FILTER (WHERE on_time) / count(*) FROM o) AS on_time_pct,
       (SELECT avg(CAST(units_ordered AS DOUBLE)) FROM o) AS mean_order_units,
       CAST(c1::INTEGER + c2::INTEGER + c3::INTEGER + c4::INTEGER + c5::INTEGER + c6::INTEGER + c7::INTEGER
            + c8::INTEGER AS INTEGER) AS checks_passed
FROM checks
"""
