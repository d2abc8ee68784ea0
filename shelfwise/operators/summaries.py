"""Daily sales summaries that can be merged, and profiles of any period from them.

A summary holds, per warehouse and day, the number of lines, a sketch of the
products sold (HyperLogLog) and one of the line sizes (KLL).  Sketches merge
without losing accuracy, so a profile of any period reads a row per day, never
the sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day_range
from shelfwise.functions.columns import unique_rows
from shelfwise.operators.demand import SPAN_END, SPAN_START

# A standard error of 0.8 % for distinct products.
PRODUCT_SKETCH_BITS = 14
# Ranks of line sizes are off by less than 0.5 % of the lines.
SIZE_SKETCH_ITEMS = 800
PROFILE_DAYS = 28


def daily_sales_summaries(sales: DataFrame) -> DataFrame:
    """One summary per warehouse and day; resent lines count once."""
    return (unique_rows(sales).groupBy("warehouse_id", "date")
            .agg(F.count("*").alias("lines"), F.hll_sketch_agg("product_id", PRODUCT_SKETCH_BITS).alias("products"),
                 F.kll_sketch_agg_bigint("units_sold", SIZE_SKETCH_ITEMS).alias("sizes")))


def _profile(lines: Column, products: Column, sizes: Column) -> list[Column]:
    """The columns of a profile from merged summaries."""
    return [lines.alias("lines"), F.hll_sketch_estimate(products).alias("products_sold"),
            *[F.kll_sketch_get_quantile_bigint(sizes, F.lit(q)).alias(name) for q, name in ((0.5, "median_units"), (0.95, "p95_units"))]]


def period_sales_profile(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines, distinct products and usual line sizes per warehouse in [first, last]."""
    merged = (summaries.filter(F.col("date").between(F.lit(first), F.lit(last))).groupBy("warehouse_id")
              .agg(F.sum("lines").alias("n"), F.hll_union_agg("products").alias("p"), F.kll_merge_agg_bigint("sizes").alias("s")))
    return merged.select("warehouse_id", *_profile(F.col("n"), F.col("p"), F.col("s")))


def rolling_sales_profile(summaries: DataFrame, days: int = PROFILE_DAYS, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The profile of the ``days`` days ending each date of [start, end], per warehouse with lines in them."""
    reach = summaries.filter(F.col("date").between(F.date_sub(F.lit(start), days - 1), F.lit(end)))
    dates = reach.select("warehouse_id").distinct().select("warehouse_id", F.explode(day_range(start, end)).alias("date"))
    window = Window.partitionBy("warehouse_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    merged = (dates.join(reach, ["warehouse_id", "date"], "full")
              .select("warehouse_id", "date", F.sum("lines").over(window).alias("n"), F.hll_union_agg("products").over(window).alias("p"),
                      F.kll_merge_agg_bigint("sizes").over(window).alias("s"))
              .filter((F.col("n") > 0) & F.col("date").between(F.lit(start), F.lit(end))))
    return merged.select("warehouse_id", "date", *_profile(F.col("n"), F.col("p"), F.col("s")))
