"""Catalog derivations: SKU fields, pricing policy and catalog profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY, as_double, exact, norm_text

# List-price factor per product tier.
TIER_FACTORS = {"Budget": 0.8, "Standard": 1.0, "Premium": 1.3}


def tier_factor(tier: F.Column, factors: dict[str, float] = TIER_FACTORS) -> F.Column:
    """The tier's price factor as an exact decimal; null for other tiers."""
    expr = F.lit(None).cast("decimal(18,6)")
    for name, factor in factors.items():
        expr = F.when(tier == name, F.lit(factor).cast("decimal(18,6)")).otherwise(expr)
    return expr


def catalog_entries(products: DataFrame, factors: dict[str, float] = TIER_FACTORS) -> DataFrame:
    """SKU prefix, display name and tier-adjusted list price per product.

    The category base price is the mean price of the category's Standard
    products.  It is a per-category aggregate joined back on the category,
    so no window ever holds a whole category.
    """
    cat = F.trim("category")
    keyed = products.select("product_id", "tier", "unit_price", cat.alias("cat"),
                            norm_text("category").alias("cat_key"))
    base = (keyed.filter(F.col("tier") == "Standard").groupBy("cat_key")
            .agg(F.sum("unit_price").alias("base_sum"), F.count("unit_price").alias("base_n")))
    price = F.try_divide(F.col("base_sum") * tier_factor(F.col("tier"), factors), F.col("base_n"))
    # One row per category: broadcast after a size check, so a large category
    # never becomes one skewed shuffle partition of the catalog.
    return (keyed.join(base, "cat_key", "left")
            .select("product_id",
                    F.upper(F.substring("cat", 1, 3)).alias("sku_prefix"),
                    F.concat_ws(" ", F.regexp_replace("cat", "-", " "), F.col("tier")).alias("display_name"),
                    F.bround(price, 2).cast(MONEY).alias("list_price")))


CATALOG_ENTRIES_SQL = """
WITH k AS (SELECT *, trim(category) AS cat, lower(trim(category)) AS cat_key FROM products),
b AS (SELECT cat_key, sum(unit_price) AS base_sum, count(unit_price) AS base_n
      FROM k WHERE tier = 'Standard' GROUP BY cat_key)
SELECT product_id, upper(substr(cat, 1, 3)) AS sku_prefix,
       replace(cat, '-', ' ') || ' ' || tier AS display_name,
       CAST(round_even(CAST(base_sum * CASE tier WHEN 'Budget' THEN 0.8 WHEN 'Standard' THEN 1.0
                                             WHEN 'Premium' THEN 1.3 END AS DECIMAL(38,10)) / base_n, 2)
            AS DECIMAL(18,2)) AS list_price
FROM k LEFT JOIN b USING (cat_key)
"""


def product_policy(products: DataFrame, cover_days: int = 15) -> DataFrame:
    """Margin, safety-stock days and reorder point recomputed per product.

    Half-even rounding acts on exact decimals (base 3 x 15 x 0.5 = 22.5 -> 22).
    """
    margin = F.try_divide((F.col("unit_price") - F.col("unit_cost")) * 100, F.col("unit_price"))
    safety = F.bround(F.col("supply_days_target").cast("decimal(18,1)") * F.lit(0.5).cast("decimal(2,1)"), 0)
    reorder = F.bround(F.col("base_demand_daily") * F.lit(cover_days) * exact("reorder_point_multiplier"), 0)
    return products.select("product_id", as_double(F.bround(margin, 1)).alias("margin_pct"),
                           safety.cast("int").alias("safety_stock_days"),
                           reorder.cast("long").alias("reorder_point_units"))


PRODUCT_POLICY_SQL = """
SELECT product_id,
       CAST(round_even(CAST((unit_price - unit_cost) * 100 AS DECIMAL(38,10)) / NULLIF(unit_price, 0), 1)
            AS DOUBLE) AS margin_pct,
       CAST(round_even(CAST(supply_days_target AS DECIMAL(18,1)) * 0.5, 0) AS INTEGER) AS safety_stock_days,
       CAST(round_even(base_demand_daily * 15 * CAST(CAST(reorder_point_multiplier AS VARCHAR) AS DECIMAL(18,6)), 0)
            AS BIGINT) AS reorder_point_units
FROM products
"""


def catalog_profile(products: DataFrame) -> DataFrame:
    """Counts, price range and mean margin by category, tier, supplier and overall.

    One scan and one grouping-sets aggregation; ``grouping_id`` tells a real
    null supplier apart from the rolled-up total.
    """
    src = products.select(norm_text("category").alias("category"), "tier", "supplier_id",
                          "unit_price", "margin_pct")
    agg = (src.groupingSets([["category"], ["tier"], ["supplier_id"], []], "category", "tier", "supplier_id")
           .agg(F.count(F.lit(1)).alias("products"), F.min("unit_price").alias("min_price"),
                F.max("unit_price").alias("max_price"), F.avg(as_double("unit_price")).alias("mean_price"),
                F.avg("margin_pct").alias("mean_margin_pct"),
                F.grouping("category").alias("g_cat"), F.grouping("tier").alias("g_tier"),
                F.grouping("supplier_id").alias("g_sup")))
    dimension = (F.when(F.col("g_cat") == 0, "category").when(F.col("g_tier") == 0, "tier")
                 .when(F.col("g_sup") == 0, "supplier").otherwise("all"))
    value = (F.when(F.col("g_cat") == 0, F.col("category")).when(F.col("g_tier") == 0, F.col("tier"))
             .when(F.col("g_sup") == 0, F.col("supplier_id")))
    return agg.select(dimension.alias("dimension"), value.alias("value"), "products", "min_price",
                      "max_price", "mean_price", "mean_margin_pct")


CATALOG_PROFILE_SQL = """
SELECT 'category' AS dimension, lower(trim(category)) AS value, count(*) AS products, min(unit_price) AS min_price,
       max(unit_price) AS max_price, avg(CAST(unit_price AS DOUBLE)) AS mean_price, avg(margin_pct) AS mean_margin_pct
FROM products GROUP BY 2
UNION ALL
SELECT 'tier', tier, count(*), min(unit_price), max(unit_price), avg(CAST(unit_price AS DOUBLE)), avg(margin_pct)
FROM products GROUP BY 2
UNION ALL
SELECT 'supplier', supplier_id, count(*), min(unit_price), max(unit_price), avg(CAST(unit_price AS DOUBLE)),
       avg(margin_pct)
FROM products GROUP BY 2
UNION ALL
SELECT 'all', NULL, count(*), min(unit_price), max(unit_price), avg(CAST(unit_price AS DOUBLE)), avg(margin_pct)
FROM products
"""
