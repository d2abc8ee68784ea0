"""Purchasing reports and savings opportunities over purchase orders.

Orders are keyed by ``order_id`` (rows equal on it are copies).  Supplier
terms are a small dimension joined by a size-checked broadcast; the catalog
and quotes grow with the data and are left to Spark's join planning (AQE
turns a small side into a broadcast at run time and splits skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.tables import shared_dir
from shelfwise.functions.columns import (
    MONEY_SUM,
    as_double,
    cents,
    count_where,
    exact,
    money_sum,
    ratio,
    share_pct,
    unique_rows,
)


def order_rows(orders: DataFrame) -> DataFrame:
    """Purchase orders with resent copies counted once."""
    return unique_rows(orders, ["order_id"])


def procurement_totals(orders: DataFrame) -> DataFrame:
    """Orders, spend, mean value and size, on-time and discount shares."""
    return (order_rows(orders)
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum("total_cost").alias("spend"),
                 F.avg(as_double("units_ordered")).alias("mean_order_units"),
                 count_where(F.col("on_time")).alias("n_on_time"),
                 count_where(F.col("volume_discount_applied")).alias("n_discount"))
            .select("orders", "spend", ratio("spend", "orders").alias("mean_order_value"),
                    "mean_order_units",
                    share_pct("n_on_time", "orders").alias("on_time_pct"),
                    share_pct("n_discount", "orders").alias("discount_capture_pct")))


PROCUREMENT_TOTALS_SQL = """
SELECT count(*) AS orders, CAST(sum(total_cost) AS DECIMAL(38,2)) AS spend,
       CAST(sum(total_cost) AS DOUBLE) / NULLIF(count(*), 0) AS mean_order_value,
       avg(CAST(units_ordered AS DOUBLE)) AS mean_order_units,
       100.0 * count(*) FILTER (WHERE on_time) / NULLIF(count(*), 0) AS on_time_pct,
       100.0 * count(*) FILTER (WHERE volume_discount_applied) / NULLIF(count(*), 0) AS discount_capture_pct
FROM (SELECT DISTINCT * FROM purchase_orders)
"""


def monthly_purchasing(orders: DataFrame) -> DataFrame:
    """Orders, units, spend, mean value and discount share per order month."""
    return (order_rows(orders)
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units_ordered").alias("units"),
                 money_sum("total_cost").alias("spend"),
                 count_where(F.col("volume_discount_applied")).alias("n_discount"))
            .select("month", "orders", "units", "spend", ratio("spend", "orders").alias("mean_order_value"),
                    share_pct("n_discount", "orders").alias("discount_pct")))


MONTHLY_PURCHASING_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       CAST(sum(units_ordered) AS BIGINT) AS units, CAST(sum(total_cost) AS DECIMAL(38,2)) AS spend,
       CAST(sum(total_cost) AS DOUBLE) / count(*) AS mean_order_value,
       100.0 * count(*) FILTER (WHERE volume_discount_applied) / count(*) AS discount_pct
FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY 1
"""


def supplier_scorecard(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Contract terms beside delivered performance, per supplier with orders."""
    delivered = (order_rows(orders).groupBy("supplier_id")
                 .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_cost").alias("spend"),
                      F.avg(as_double("lead_time_actual")).alias("mean_actual_lead"),
                      F.avg(as_double("lead_time_expected")).alias("mean_expected_lead"),
                      count_where(F.col("on_time")).alias("n_on_time"),
                      count_where(F.col("volume_discount_applied")).alias("n_discount"),
                      F.avg(as_double("shipping_cost")).alias("mean_shipping")))
    terms = suppliers.select("supplier_id", F.col("lead_time_days").alias("contract_lead"),
                             F.col("reliability_score").alias("reliability"))
    return (delivered.join(terms, "supplier_id", "left")
            .select("supplier_id", "contract_lead", "reliability", "orders", "spend", "mean_actual_lead",
                    "mean_expected_lead", share_pct("n_on_time", "orders").alias("on_time_pct"),
                    share_pct("n_discount", "orders").alias("discount_pct"), "mean_shipping"))


SUPPLIER_SCORECARD_SQL = """
SELECT o.supplier_id, s.lead_time_days AS contract_lead, s.reliability_score AS reliability,
       count(*) AS orders, CAST(sum(o.total_cost) AS DECIMAL(38,2)) AS spend,
       avg(CAST(o.lead_time_actual AS DOUBLE)) AS mean_actual_lead,
       avg(CAST(o.lead_time_expected AS DOUBLE)) AS mean_expected_lead,
       100.0 * count(*) FILTER (WHERE o.on_time) / count(*) AS on_time_pct,
       100.0 * count(*) FILTER (WHERE o.volume_discount_applied) / count(*) AS discount_pct,
       avg(CAST(o.shipping_cost AS DOUBLE)) AS mean_shipping
FROM (SELECT DISTINCT * FROM purchase_orders) o LEFT JOIN suppliers s USING (supplier_id)
GROUP BY o.supplier_id, s.lead_time_days, s.reliability_score
"""


def lead_time_variability(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Delivered lead-time spread per supplier beside the contract terms.

    Per supplier with orders: contract lead and stated standard deviation,
    mean and sample standard deviation of the recorded actual lead, the
    longest lead, and the share of orders that took longer than the contract
    lead.  Planning safety stock on the stated spread is optimistic wherever
    the delivered spread is wider.
    """
    terms = suppliers.select("supplier_id", F.col("lead_time_days").alias("contract_lead"),
                             F.col("lead_time_std_dev").alias("stated_std_dev"))
    late = F.col("lead_time_actual") > F.col("contract_lead")
    return (order_rows(orders).join(terms, "supplier_id", "left")
            .groupBy("supplier_id", "contract_lead", "stated_std_dev")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(as_double("lead_time_actual")).alias("mean_actual_lead"),
                 F.stddev_samp(as_double("lead_time_actual")).alias("actual_std_dev"),
                 F.max("lead_time_actual").alias("max_actual_lead"),
                 count_where(late).alias("n_late"))
            .select("supplier_id", "contract_lead", "stated_std_dev", "orders", "mean_actual_lead",
                    "actual_std_dev", "max_actual_lead",
                    F.when(F.col("contract_lead").isNotNull(), share_pct("n_late", "orders")).alias("late_pct")))


LEAD_TIME_VARIABILITY_SQL = """
SELECT o.supplier_id, any_value(s.lead_time_days) AS contract_lead, any_value(s.lead_time_std_dev) AS stated_std_dev,
       count(*) AS orders, avg(CAST(o.lead_time_actual AS DOUBLE)) AS mean_actual_lead,
       stddev_samp(CAST(o.lead_time_actual AS DOUBLE)) AS actual_std_dev, max(o.lead_time_actual) AS max_actual_lead,
       CASE WHEN any_value(s.supplier_id) IS NULL THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE o.lead_time_actual > s.lead_time_days) / count(*) END AS late_pct
FROM (SELECT DISTINCT * FROM purchase_orders) o LEFT JOIN suppliers s USING (supplier_id)
GROUP BY o.supplier_id
"""


def reliability_gaps(orders: DataFrame, suppliers: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Known suppliers whose on-time share departs from stated reliability by > tolerance points."""
    card = supplier_scorecard(orders, suppliers).filter(F.col("reliability").isNotNull())
    stated = F.col("reliability") * 100.0
    return (card.select("supplier_id", "on_time_pct", stated.alias("stated_pct"),
                        (F.col("on_time_pct") - stated).alias("gap"))
            .filter(F.abs("gap") > tolerance))


RELIABILITY_GAPS_SQL = """
WITH c AS (SELECT o.supplier_id, 100.0 * count(*) FILTER (WHERE o.on_time) / count(*) AS on_time_pct,
                  100.0 * any_value(s.reliability_score) AS stated_pct
           FROM (SELECT DISTINCT * FROM purchase_orders) o JOIN suppliers s USING (supplier_id)
           GROUP BY o.supplier_id)
SELECT supplier_id, on_time_pct, stated_pct, on_time_pct - stated_pct AS gap
FROM c WHERE abs(on_time_pct - stated_pct) > 5
"""


def cost_breakdown(orders: DataFrame, assumed_rate: float = 0.05) -> DataFrame:
    """Goods, shipping and landed cost, discounted share and a rough savings estimate."""
    return (order_rows(orders)
            .agg(money_sum("total_cost").alias("product_cost"),
                 money_sum("shipping_cost").alias("shipping_cost"),
                 money_sum("total_cost_with_shipping").alias("landed_cost"),
                 count_where(F.col("volume_discount_applied")).alias("discounted_orders"),
                 F.count(F.lit(1)).alias("orders"),
                 F.avg(as_double("total_cost")).alias("mean_cost"))
            .select("product_cost", "shipping_cost", "landed_cost", "discounted_orders",
                    share_pct("discounted_orders", "orders").alias("discounted_share_pct"),
                    (F.col("discounted_orders") * F.col("mean_cost") * F.lit(assumed_rate))
                    .alias("estimated_savings")))


COST_BREAKDOWN_SQL = """
SELECT CAST(sum(total_cost) AS DECIMAL(38,2)) AS product_cost,
       CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS shipping_cost,
       CAST(sum(total_cost_with_shipping) AS DECIMAL(38,2)) AS landed_cost,
       count(*) FILTER (WHERE volume_discount_applied) AS discounted_orders,
       100.0 * count(*) FILTER (WHERE volume_discount_applied) / NULLIF(count(*), 0) AS discounted_share_pct,
       count(*) FILTER (WHERE volume_discount_applied) * avg(CAST(total_cost AS DOUBLE)) * 0.05
         AS estimated_savings
FROM (SELECT DISTINCT * FROM purchase_orders)
"""


def supplier_days(orders: DataFrame) -> DataFrame:
    """Per (order date, supplier): orders, shipping, largest charge, cost, units."""
    return (order_rows(orders).groupBy("order_date", "supplier_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum("shipping_cost").alias("shipping"),
                 F.max("shipping_cost").alias("max_shipping"),
                 money_sum("total_cost").alias("cost"),
                 F.sum("units_ordered").alias("units")))


def consolidation_candidates(orders: DataFrame) -> DataFrame:
    """Supplier-days with at least two distinct orders that could ship together."""
    return (supplier_days(orders).filter(F.col("orders") >= 2)
            .select("order_date", "supplier_id", "orders", "shipping", "cost", "units"))


CONSOLIDATION_CANDIDATES_SQL = """
SELECT order_date, supplier_id, count(*) AS orders, CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS shipping,
       CAST(sum(total_cost) AS DECIMAL(38,2)) AS cost, CAST(sum(units_ordered) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY 1, 2 HAVING count(*) >= 2
"""


def consolidation_waste(orders: DataFrame) -> DataFrame:
    """Shipping on multi-order supplier-days beyond the largest single charge.

    ``sum - max`` replaces ranking the charges, so the whole report is one
    partially aggregated ``groupBy``.
    """
    return (supplier_days(orders).filter(F.col("orders") >= 2)
            .select("order_date", "supplier_id", "orders", F.col("shipping").alias("total_shipping"),
                    (F.col("shipping") - F.col("max_shipping")).cast(MONEY_SUM).alias("waste")))


CONSOLIDATION_WASTE_SQL = """
SELECT order_date, supplier_id, count(*) AS orders, CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS total_shipping,
       CAST(sum(shipping_cost) - max(shipping_cost) AS DECIMAL(38,2)) AS waste
FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY 1, 2 HAVING count(*) >= 2
"""


def number_orders(orders: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Sequential numbers PO-00001, ... in order of date, product, warehouse, order id.

    A distributed ranking: orders are range-partitioned and sorted on the
    ordering key, each partition's row count becomes an offset (one small row
    per partition), and a row's number is its partition offset plus its
    position inside the partition.  No single task sees all orders.
    """
    keys = ["order_date", "product_id", "warehouse_id", "order_id"]
    base = order_rows(orders).select(*keys)
    n = num_partitions or base.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = (base.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys)
               .withColumn("part", F.spark_partition_id())
               .withColumn("pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    # Positions must be read from one materialisation of the sorted order:
    # a reliable checkpoint in the shared folder pins it before the two uses.
    shared_dir(base.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    offsets = sizes.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("offset"))
    # One row per partition: a proven bound, so the broadcast is safe.
    numbered = ordered.join(F.broadcast(offsets), "part")
    seq = F.coalesce(F.col("offset"), F.lit(0)) + F.col("pos") + 1
    return numbered.select("order_id", seq.alias("seq"),
                           F.concat(F.lit("PO-"), F.lpad(seq.cast("string"),
                                                         F.greatest(F.lit(5), F.length(seq.cast("string"))),
                                                         "0")).alias("new_order_id"))


NUMBER_ORDERS_SQL = """
SELECT order_id, seq,
       'PO-' || lpad(CAST(seq AS VARCHAR), CAST(greatest(5, length(CAST(seq AS VARCHAR))) AS INTEGER), '0')
         AS new_order_id
FROM (SELECT order_id, row_number() OVER (ORDER BY order_date, product_id, warehouse_id, order_id) AS seq
      FROM (SELECT DISTINCT * FROM purchase_orders))
"""


def reprice_orders(orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Recompute discount, unit cost, goods cost and shipping from catalog and terms.

    Rates and weights are carried as exact decimals so the half-even rounding
    to cents acts on the exact amount (200 x 10.01 x 0.95 = 1901.90).
    """
    terms = suppliers.select("supplier_id", "volume_discount_threshold_units",
                             "volume_discount_pct", "shipping_cost_per_kg")
    cat = products.select("product_id", F.col("unit_cost").alias("catalog_cost"), "weight_kg")
    joined = order_rows(orders).join(cat, "product_id").join(terms, "supplier_id")
    discount = F.col("units_ordered") >= F.col("volume_discount_threshold_units")
    unit = F.col("catalog_cost") * F.when(discount, F.lit(1) - exact("volume_discount_pct")).otherwise(F.lit(1))
    total = F.col("units_ordered") * unit
    shipping = exact("weight_kg") * F.col("units_ordered") * F.col("shipping_cost_per_kg")
    out = joined.select(
        "order_id", discount.alias("discount"), cents(unit).alias("calc_unit_cost"),
        cents(total).alias("calc_total_cost"), cents(shipping).alias("calc_shipping"),
        cents(total + shipping).alias("calc_total_with_shipping"),
        "unit_cost", "total_cost", "shipping_cost", "total_cost_with_shipping", "volume_discount_applied")
    matches = ((F.col("calc_unit_cost") == F.col("unit_cost"))
               & (F.col("calc_total_cost") == F.col("total_cost"))
               & (F.col("calc_shipping") == F.col("shipping_cost"))
               & (F.col("calc_total_with_shipping") == F.col("total_cost_with_shipping"))
               & (F.col("discount") == F.col("volume_discount_applied")))
    return out.select("order_id", "discount", "calc_unit_cost", "calc_total_cost", "calc_shipping",
                      "calc_total_with_shipping", F.coalesce(matches, F.lit(False)).alias("matches"))


REPRICE_ORDERS_SQL = """
WITH j AS (
  SELECT o.*, p.unit_cost AS catalog_cost, CAST(CAST(p.weight_kg AS VARCHAR) AS DECIMAL(18,6)) AS w,
         s.volume_discount_threshold_units AS thr,
         CAST(CAST(s.volume_discount_pct AS VARCHAR) AS DECIMAL(18,6)) AS pct, s.shipping_cost_per_kg AS rate,
         o.units_ordered >= s.volume_discount_threshold_units AS discount
  FROM (SELECT DISTINCT * FROM purchase_orders) o JOIN products p USING (product_id)
       JOIN suppliers s ON s.supplier_id = o.supplier_id),
u AS (SELECT *, catalog_cost * CASE WHEN discount THEN 1 - pct ELSE 1 END AS unit,
             w * units_ordered * rate AS ship FROM j)
SELECT order_id, discount,
       CAST(round_even(unit, 2) AS DECIMAL(18,2)) AS calc_unit_cost,
       CAST(round_even(units_ordered * unit, 2) AS DECIMAL(18,2)) AS calc_total_cost,
       CAST(round_even(ship, 2) AS DECIMAL(18,2)) AS calc_shipping,
       CAST(round_even(units_ordered * unit + ship, 2) AS DECIMAL(18,2)) AS calc_total_with_shipping,
       coalesce(round_even(unit, 2) = unit_cost AND round_even(units_ordered * unit, 2) = total_cost
                AND round_even(ship, 2) = shipping_cost
                AND round_even(units_ordered * unit + ship, 2) = total_cost_with_shipping
                AND discount = volume_discount_applied, false) AS matches
FROM u
"""


def arrival_schedule(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Actual lead, arrival date and lateness per order; on_time as recorded."""
    terms = suppliers.select("supplier_id", F.col("lead_time_days").alias("contract_lead"))
    lead = F.coalesce(F.col("lead_time_actual"), F.greatest(F.lit(1), F.col("contract_lead")))
    return (order_rows(orders).join(terms, "supplier_id", "left")
            .withColumn("lead_actual", lead)
            .withColumn("calc_arrival", F.date_add("order_date", F.col("lead_actual")))
            .select("order_id", "contract_lead", "lead_actual", "calc_arrival",
                    F.greatest(F.lit(0), F.col("lead_actual") - F.col("lead_time_expected")).alias("late_days"),
                    "on_time",
                    F.coalesce(F.col("calc_arrival") == F.col("arrival_date"), F.lit(False))
                    .alias("arrival_matches")))


ARRIVAL_SCHEDULE_SQL = """
SELECT order_id, contract_lead, lead_actual, CAST(order_date + lead_actual AS DATE) AS calc_arrival,
       greatest(0, lead_actual - lead_time_expected) AS late_days, on_time,
       coalesce(CAST(order_date + lead_actual AS DATE) = arrival_date, false) AS arrival_matches
FROM (SELECT o.*, s.lead_time_days AS contract_lead,
             coalesce(o.lead_time_actual, greatest(1, s.lead_time_days)) AS lead_actual
      FROM (SELECT DISTINCT * FROM purchase_orders) o LEFT JOIN suppliers s USING (supplier_id))
"""


def order_sizing(opening: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Standard order quantity per stocked key: max(base demand x supply days, MOQ)."""
    keys = unique_rows(opening, ["product_id", "warehouse_id"]).select("product_id", "warehouse_id")
    terms = suppliers.select("supplier_id", "moq_units", "volume_discount_threshold_units")
    cat = products.select("product_id", "supplier_id", "base_demand_daily", "supply_days_target")
    units = F.greatest(F.col("base_demand_daily") * F.col("supply_days_target"), F.col("moq_units"))
    return (keys.join(cat, "product_id").join(terms, "supplier_id")
            .select("product_id", "warehouse_id", "supplier_id", units.cast("long").alias("order_units"),
                    (units >= F.col("volume_discount_threshold_units")).alias("discounted")))


ORDER_SIZING_SQL = """
SELECT k.product_id, k.warehouse_id, p.supplier_id,
       CAST(greatest(p.base_demand_daily * p.supply_days_target, s.moq_units) AS BIGINT) AS order_units,
       greatest(p.base_demand_daily * p.supply_days_target, s.moq_units) >= s.volume_discount_threshold_units
         AS discounted
FROM (SELECT DISTINCT product_id, warehouse_id FROM opening_stock) k
JOIN products p USING (product_id) JOIN suppliers s ON s.supplier_id = p.supplier_id
"""


def near_miss_candidates(orders: DataFrame, suppliers: DataFrame, band: float = 0.8) -> DataFrame:
    """Undiscounted orders with band x threshold <= units < threshold (exact decimals)."""
    terms = suppliers.select("supplier_id", F.col("volume_discount_threshold_units").alias("threshold"),
                             "volume_discount_pct")
    lower = F.lit(band).cast("decimal(18,6)") * F.col("threshold")
    return (order_rows(orders.filter(~F.col("volume_discount_applied"))).join(terms, "supplier_id")
            .filter((F.col("units_ordered") >= lower)
                    & (F.col("units_ordered") < F.col("threshold"))))


def discount_near_misses(orders: DataFrame, suppliers: DataFrame, band: float = 0.8) -> DataFrame:
    """Orders that missed a volume discount by a small margin, with the savings forgone."""
    return near_miss_candidates(orders, suppliers, band).select(
        "order_id", "supplier_id", "units_ordered",
        ratio("units_ordered", "threshold").alias("threshold_ratio"),
        (F.col("threshold") - F.col("units_ordered")).alias("units_short"),
        (as_double("total_cost") * F.col("volume_discount_pct")).alias("savings"))


DISCOUNT_NEAR_MISSES_SQL = """
SELECT o.order_id, o.supplier_id, o.units_ordered,
       CAST(o.units_ordered AS DOUBLE) / s.volume_discount_threshold_units AS threshold_ratio,
       s.volume_discount_threshold_units - o.units_ordered AS units_short,
       CAST(o.total_cost AS DOUBLE) * s.volume_discount_pct AS savings
FROM (SELECT DISTINCT * FROM purchase_orders) o JOIN suppliers s USING (supplier_id)
WHERE NOT o.volume_discount_applied AND o.units_ordered >= 0.8 * s.volume_discount_threshold_units
  AND o.units_ordered < s.volume_discount_threshold_units
"""


def near_miss_histogram(spark: SparkSession, orders: DataFrame, suppliers: DataFrame,
                        band: float = 0.8) -> DataFrame:
    """Near-miss orders per one-percent band of threshold ratio, empty bands included.

    The band index is integer arithmetic: floor(100 x units / threshold).
    """
    low = int(round(band * 100))
    buckets = 100 - low
    counts = (near_miss_candidates(orders, suppliers, band)
              .select((F.expr("(units_ordered * 100) div threshold") - (low - 1)).cast("int").alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("orders")))
    all_buckets = spark.range(1, buckets + 1).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(F.broadcast(counts), "bucket", "left")
            .select("bucket", (F.col("bucket") + (low - 1)).alias("lower_pct"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))


NEAR_MISS_HISTOGRAM_SQL = """
WITH m AS (SELECT CAST((100 * o.units_ordered) // s.volume_discount_threshold_units - 79 AS INTEGER) AS bucket
           FROM (SELECT DISTINCT * FROM purchase_orders) o JOIN suppliers s USING (supplier_id)
           WHERE NOT o.volume_discount_applied AND o.units_ordered >= 0.8 * s.volume_discount_threshold_units
             AND o.units_ordered < s.volume_discount_threshold_units)
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(b.bucket + 79 AS INTEGER) AS lower_pct, count(m.bucket) AS orders
FROM range(1, 21) b(bucket) LEFT JOIN m ON m.bucket = b.bucket GROUP BY b.bucket
"""


def supplier_alternatives_wide(orders: DataFrame, quotes: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each order beside every other known supplier's quote for its product.

    An equi-join on product id (at most a few quotes per product), never a
    cross product.  Keeps the order's supplier and cost for later filters.
    """
    q = (unique_rows(quotes, ["product_id", "supplier_id"])
         .select("product_id", F.col("supplier_id").alias("alt_supplier_id"),
                 F.col("unit_cost").alias("quote_cost")))
    leads = suppliers.select(F.col("supplier_id").alias("alt_supplier_id"),
                             F.col("lead_time_days").alias("alt_lead"))
    o = order_rows(orders).select("order_id", "product_id", "supplier_id", "units_ordered", "total_cost",
                                  F.col("lead_time_actual").alias("actual_lead"))
    alt_cost = (F.col("quote_cost") * F.col("units_ordered")).cast(MONEY_SUM)
    return (o.join(q, "product_id").join(leads, "alt_supplier_id")
            .filter(F.col("alt_supplier_id") != F.col("supplier_id"))
            .select("order_id", "supplier_id", "total_cost", "alt_supplier_id",
                    alt_cost.alias("alternative_cost"),
                    (F.col("total_cost") - alt_cost).cast(MONEY_SUM).alias("savings"),
                    "alt_lead", "actual_lead"))


def supplier_alternatives(orders: DataFrame, quotes: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per (order, other supplier's quote): alternative cost, savings and leads."""
    return supplier_alternatives_wide(orders, quotes, suppliers).select(
        "order_id", "alt_supplier_id", "alternative_cost", "savings", "alt_lead", "actual_lead")


SUPPLIER_ALTERNATIVES_SQL = """
SELECT o.order_id, q.supplier_id AS alt_supplier_id,
       CAST(q.unit_cost * o.units_ordered AS DECIMAL(38,2)) AS alternative_cost,
       CAST(o.total_cost - q.unit_cost * o.units_ordered AS DECIMAL(38,2)) AS savings,
       s.lead_time_days AS alt_lead, o.lead_time_actual AS actual_lead
FROM (SELECT DISTINCT * FROM purchase_orders) o
JOIN (SELECT DISTINCT * FROM supplier_quotes) q ON q.product_id = o.product_id AND q.supplier_id <> o.supplier_id
JOIN suppliers s ON s.supplier_id = q.supplier_id
"""


def supplier_switch_candidates(orders: DataFrame, quotes: DataFrame, suppliers: DataFrame,
                               min_saving: float = 0.05, max_gap: int = 7) -> DataFrame:
    """Best qualifying alternative per order, keeping the order's current supplier.

    The per-order ranking runs over at most a few quotes per order, and Spark
    turns ``row_number() = 1`` into a group limit applied before the shuffle.
    """
    wide = supplier_alternatives_wide(orders, quotes, suppliers)
    keep = ((F.col("savings") > F.lit(min_saving).cast("decimal(18,6)") * F.col("total_cost"))
            & (F.abs(F.col("alt_lead") - F.col("actual_lead")) <= max_gap))
    best = Window.partitionBy("order_id").orderBy(F.desc("savings"), "alt_supplier_id")
    return (wide.filter(keep).withColumn("rn", F.row_number().over(best)).filter("rn = 1").drop("rn"))


def supplier_switch_savings(orders: DataFrame, quotes: DataFrame, suppliers: DataFrame,
                            min_saving: float = 0.05, max_gap: int = 7) -> DataFrame:
    """Per order, the best cheaper supplier: savings > 5 % and lead within 7 days."""
    return supplier_switch_candidates(orders, quotes, suppliers, min_saving, max_gap).select(
        "order_id", "alt_supplier_id", "savings")


SUPPLIER_SWITCH_SAVINGS_SQL = """
SELECT order_id, alt_supplier_id, savings FROM (
  SELECT o.order_id, q.supplier_id AS alt_supplier_id,
         CAST(o.total_cost - q.unit_cost * o.units_ordered AS DECIMAL(38,2)) AS savings,
         row_number() OVER (PARTITION BY o.order_id
                            ORDER BY o.total_cost - q.unit_cost * o.units_ordered DESC, q.supplier_id) AS rn
  FROM (SELECT DISTINCT * FROM purchase_orders) o
  JOIN (SELECT DISTINCT * FROM supplier_quotes) q ON q.product_id = o.product_id AND q.supplier_id <> o.supplier_id
  JOIN suppliers s ON s.supplier_id = q.supplier_id
  WHERE o.total_cost - q.unit_cost * o.units_ordered > 0.05 * o.total_cost
    AND abs(s.lead_time_days - o.lead_time_actual) <= 7)
WHERE rn = 1
"""
