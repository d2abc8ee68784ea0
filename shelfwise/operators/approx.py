"""Approximate demand statistics with bounded memory per group.

``percentile_approx`` keeps a fixed-size quantile sketch per product and
``approx_count_distinct`` a HyperLogLog++ register array per group; both
merge map-side, so a hot product or warehouse costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import unique_rows


def approx_demand_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: selling days and approximate p50, p90, p99 of daily units.

    With ``accuracy`` a, each returned value is an observed daily total whose
    rank is within days / a of the exact rank.
    """
    daily = (unique_rows(sales).groupBy("product_id", "date")
             .agg(F.sum("units_sold").alias("units")))
    q = F.percentile_approx("units", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("product_id").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
            .select("product_id", "days", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def approx_products_sold(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products sold per warehouse and month (relative sd ``rsd``).

    Repeated lines cannot change a distinct count, so no de-duplication
    shuffle is needed.
    """
    return (sales.groupBy("warehouse_id", F.trunc("date", "month").alias("month"))
            .agg(F.approx_count_distinct("product_id", rsd).alias("products_sold")))


# Exact distinct counts, to check the approximate ones against.
PRODUCTS_SOLD_EXACT_SQL = """
SELECT warehouse_id, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT product_id) AS products_sold
FROM sales_records GROUP BY 1, 2
"""
