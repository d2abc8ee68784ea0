"""Revenue reports over the sales feed.

Every operator counts identical resent lines once.  The sales feed is the
largest table, so each report first reduces it with a partially aggregated
``groupBy`` (map-side combine) and only then touches dimensions or ordered
windows; unpartitioned windows only ever see one row per day or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    MONEY_SUM,
    as_double,
    money_sum,
    norm_text,
    unique_rows,
)


def sales_lines(sales: DataFrame) -> DataFrame:
    """Sales lines with identical resent lines counted once."""
    return unique_rows(sales)


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and line count per date with at least one line."""
    return (
        sales_lines(sales)
        .groupBy("date")
        .agg(money_sum("revenue").alias("revenue"),
             F.sum("units_sold").alias("units"),
             F.count(F.lit(1)).alias("lines"))
    )


DAILY_REVENUE_SQL = """
SELECT date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS lines
FROM (SELECT DISTINCT * FROM sales_records) s
GROUP BY date
"""


def yoy_growth(sales: DataFrame) -> DataFrame:
    """Revenue per calendar year and growth over the previous calendar year."""
    yearly = (sales_lines(sales)
              .groupBy(F.year("date").alias("year"))
              .agg(money_sum("revenue").alias("revenue")))
    # One row per year: the ordered window runs on a handful of rows.
    by_year = Window.orderBy("year")
    prev_year = F.lag("year").over(by_year)
    prev_rev = F.lag("revenue").over(by_year)
    growth = F.when(prev_year == F.col("year") - 1,
                    (F.try_divide(as_double("revenue"), as_double(prev_rev)) - 1) * 100)
    return yearly.select("year", "revenue", growth.alias("growth_pct"))


YOY_GROWTH_SQL = """
WITH y AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
           FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1)
SELECT a.year, a.revenue,
       (CAST(a.revenue AS DOUBLE) / NULLIF(CAST(b.revenue AS DOUBLE), 0) - 1) * 100 AS growth_pct
FROM y a LEFT JOIN y b ON b.year = a.year - 1
"""


def monthly_profile(sales: DataFrame) -> DataFrame:
    """Mean daily revenue per (year, month) over days with sales."""
    return (daily_revenue(sales)
            .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.avg(as_double("revenue")).alias("mean_daily_revenue")))


MONTHLY_PROFILE_SQL = """
WITH d AS (SELECT date, sum(revenue) AS revenue FROM (SELECT DISTINCT * FROM sales_records) GROUP BY date)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(CAST(revenue AS DOUBLE)) AS mean_daily_revenue
FROM d GROUP BY 1, 2
"""


def month_of_year_means(sales: DataFrame) -> DataFrame:
    """Mean daily revenue per month of year, years pooled."""
    return (daily_revenue(sales)
            .groupBy(F.month("date").alias("month"))
            .agg(F.avg(as_double("revenue")).alias("mean")))


def seasonality_extremes(sales: DataFrame) -> DataFrame:
    """Peak and low month of year by mean daily revenue, and their ratio."""
    m = month_of_year_means(sales)
    # Ties go to the lower month: order by (mean, -month) for the peak and
    # (mean, month) for the low.
    return (m.agg(F.max_by("month", F.struct("mean", (-F.col("month")).alias("m"))).alias("peak_month"),
                  F.max("mean").alias("peak_mean"),
                  F.min_by("month", F.struct("mean", "month")).alias("low_month"),
                  F.min("mean").alias("low_mean"))
            .withColumn("peak_to_low_ratio", F.try_divide("peak_mean", "low_mean")))


SEASONALITY_EXTREMES_SQL = """
WITH d AS (SELECT date, sum(revenue) AS revenue FROM (SELECT DISTINCT * FROM sales_records) GROUP BY date),
m AS (SELECT CAST(month(date) AS INTEGER) AS month, avg(CAST(revenue AS DOUBLE)) AS mean FROM d GROUP BY 1),
p AS (SELECT month, mean FROM m ORDER BY mean DESC, month LIMIT 1),
l AS (SELECT month, mean FROM m ORDER BY mean, month LIMIT 1)
SELECT p.month AS peak_month, p.mean AS peak_mean, l.month AS low_month, l.mean AS low_mean,
       p.mean / NULLIF(l.mean, 0) AS peak_to_low_ratio
FROM p, l
"""


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month (first day of the month)."""
    return (sales_lines(sales)
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(money_sum("revenue").alias("revenue")))


def monthly_revenue_summary(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month with first, last, peak and low months flagged."""
    monthly = monthly_revenue(sales)
    whole = Window.partitionBy()  # one row per month: a tiny frame
    peak = F.row_number().over(Window.orderBy(F.desc("revenue"), "month"))
    low = F.row_number().over(Window.orderBy("revenue", "month"))
    return monthly.select(
        "month", "revenue",
        (F.col("month") == F.min("month").over(whole)).alias("is_first"),
        (F.col("month") == F.max("month").over(whole)).alias("is_last"),
        (peak == 1).alias("is_peak"),
        (low == 1).alias("is_low"),
    )


MONTHLY_REVENUE_SUMMARY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
           FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1)
SELECT month, revenue,
       month = min(month) OVER () AS is_first,
       month = max(month) OVER () AS is_last,
       row_number() OVER (ORDER BY revenue DESC, month) = 1 AS is_peak,
       row_number() OVER (ORDER BY revenue, month) = 1 AS is_low
FROM m
"""


def sales_by_warehouse(sales: DataFrame) -> DataFrame:
    """Units and revenue per warehouse id as written in the lines."""
    return (sales_lines(sales).groupBy("warehouse_id")
            .agg(F.sum("units_sold").alias("units"), money_sum("revenue").alias("revenue")))


SALES_BY_WAREHOUSE_SQL = """
SELECT warehouse_id, CAST(sum(units_sold) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM sales_records) GROUP BY warehouse_id
"""


def revenue_per_product(sales: DataFrame) -> DataFrame:
    """Per product: revenue, units, profit, selling days and unweighted mean price.

    Aggregated before any join so the catalog join sees one row per product.
    """
    return (sales_lines(sales).groupBy("product_id")
            .agg(money_sum("revenue").alias("revenue"),
                 F.sum("units_sold").alias("units"),
                 money_sum("profit").alias("profit"),
                 F.count_distinct("date").alias("selling_days"),
                 F.avg(as_double("unit_price")).alias("mean_price")))


def category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per normalised category; unknown products left out."""
    per_product = (sales_lines(sales).groupBy("product_id")
                   .agg(money_sum("revenue").alias("revenue"), F.sum("units_sold").alias("units")))
    cats = products.select("product_id", norm_text("category").alias("category"))
    return (per_product.join(cats, "product_id")
            .groupBy("category")
            .agg(money_sum("revenue").alias("revenue"), F.sum("units").alias("units")))


CATEGORY_REVENUE_SQL = """
SELECT lower(trim(p.category)) AS category, CAST(sum(s.revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(s.units_sold) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM sales_records) s JOIN products p USING (product_id)
GROUP BY 1
"""


def top_products(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k known products with the highest revenue; ties by product id."""
    per_product = (sales_lines(sales).groupBy("product_id")
                   .agg(money_sum("revenue").alias("revenue")))
    top = (per_product.join(products.select("product_id", "name", "category"), "product_id")
           .orderBy(F.desc("revenue"), "product_id").limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "product_id"))
    return top.select(rank.alias("rank"), "product_id", "name", "category", "revenue")


TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, name, category, revenue
FROM (SELECT s.product_id, p.name, p.category, CAST(sum(s.revenue) AS DECIMAL(38,2)) AS revenue
      FROM (SELECT DISTINCT * FROM sales_records) s JOIN products p USING (product_id)
      GROUP BY 1, 2, 3)
ORDER BY revenue DESC, product_id LIMIT 5
"""


def product_performance(sales: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """Top k known products by revenue with tier, units, profit, days and mean price."""
    dims = products.select("product_id", "name", "category", "tier")
    top = (revenue_per_product(sales).join(dims, "product_id")
           .orderBy(F.desc("revenue"), "product_id").limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "product_id"))
    return top.select(rank.alias("rank"), "product_id", "name", "category", "tier", "revenue",
                      "units", "profit", "selling_days", "mean_price")


PRODUCT_PERFORMANCE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, *
FROM (SELECT s.product_id, p.name, p.category, p.tier,
             CAST(sum(s.revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(s.units_sold) AS BIGINT) AS units,
             CAST(sum(s.profit) AS DECIMAL(38,2)) AS profit, count(DISTINCT s.date) AS selling_days,
             avg(CAST(s.unit_price AS DOUBLE)) AS mean_price
      FROM (SELECT DISTINCT * FROM sales_records) s JOIN products p USING (product_id)
      GROUP BY 1, 2, 3, 4)
ORDER BY revenue DESC, product_id LIMIT 20
"""


def revenue_moving_average(sales: DataFrame, n: int = 7) -> DataFrame:
    """Trailing mean of the last n daily-revenue rows (rows, not calendar days).

    The window is ordered over all dates, so it runs after the reduction to
    one row per date (a few hundred rows a year), never over sales lines.
    """
    frame = Window.orderBy("date").rowsBetween(-(n - 1), 0)
    avg = F.when(F.count(F.lit(1)).over(frame) == n, F.avg(as_double("revenue")).over(frame))
    return daily_revenue(sales).select("date", "revenue", avg.alias("moving_avg"))


REVENUE_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
           FROM (SELECT DISTINCT * FROM sales_records) GROUP BY date)
SELECT date, revenue,
       CASE WHEN count(*) OVER w = 7 THEN avg(CAST(revenue AS DOUBLE)) OVER w END AS moving_avg
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def sales_totals(sales: DataFrame) -> DataFrame:
    """Lines, revenue, profit, mean per line and per selling day, date range."""
    return (sales_lines(sales)
            .agg(F.count(F.lit(1)).alias("lines"),
                 money_sum("revenue").alias("total_revenue"),
                 money_sum("profit").alias("total_profit"),
                 F.count_distinct("date").alias("days"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"))
            .select("lines", "total_revenue", "total_profit",
                    F.try_divide(as_double("total_revenue"), as_double("lines")).alias("mean_revenue_per_line"),
                    F.try_divide(as_double("total_revenue"), as_double("days")).alias("mean_daily_revenue"),
                    "first_date", "last_date"))


SALES_TOTALS_SQL = """
SELECT count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS mean_revenue_per_line,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT date) AS mean_daily_revenue,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM sales_records)
"""


def sales_financials(sales: DataFrame) -> DataFrame:
    """Recomputed revenue, cost and profit of every stored line, with a match flag.

    A pure projection: no shuffle, repeats kept as stored.
    """
    units = F.col("units_sold")
    calc_revenue = (units * F.col("unit_price")).cast(MONEY_SUM)
    calc_cost = (units * F.col("unit_cost")).cast(MONEY_SUM)
    calc_profit = (calc_revenue - calc_cost).cast(MONEY_SUM)
    matches = ((F.col("revenue") == calc_revenue) & (F.col("cost") == calc_cost)
               & (F.col("profit") == calc_profit))
    return sales.select("date", "product_id", "warehouse_id", "units_sold",
                        calc_revenue.alias("calc_revenue"), calc_cost.alias("calc_cost"),
                        calc_profit.alias("calc_profit"),
                        F.coalesce(matches, F.lit(False)).alias("amounts_match"))


SALES_FINANCIALS_SQL = """
SELECT date, product_id, warehouse_id, units_sold,
       CAST(units_sold * unit_price AS DECIMAL(38,2)) AS calc_revenue,
       CAST(units_sold * unit_cost AS DECIMAL(38,2)) AS calc_cost,
       CAST(units_sold * unit_price - units_sold * unit_cost AS DECIMAL(38,2)) AS calc_profit,
       coalesce(revenue = units_sold * unit_price AND cost = units_sold * unit_cost
                AND profit = units_sold * unit_price - units_sold * unit_cost, false) AS amounts_match
FROM sales_records
"""


def revenue_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units by month, category and warehouse with subtotals.

    Lines are first reduced to (product, warehouse, month), so the catalog
    join and the rollup's expand run on aggregated rows.  ``grouping_id``
    separates a subtotal from a real null category of unknown products.
    """
    reduced = (sales_lines(sales)
               .groupBy("product_id", "warehouse_id", F.trunc("date", "month").alias("month"))
               .agg(money_sum("revenue").alias("revenue"), F.sum("units_sold").alias("units")))
    cats = products.select("product_id", norm_text("category").alias("category"))
    rolled = (reduced.join(cats, "product_id", "left")
              .rollup("month", "category", "warehouse_id")
              .agg(money_sum("revenue").alias("revenue"), F.sum("units").alias("units"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "month", "category", "warehouse_id",
                         "revenue", "units")


REVENUE_ROLLUP_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', s.date) AS DATE) AS month, lower(trim(p.category)) AS category,
                  s.warehouse_id, s.revenue, s.units_sold
           FROM (SELECT DISTINCT * FROM sales_records) s LEFT JOIN products p USING (product_id))
SELECT 3 AS level, month, category, warehouse_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units FROM s GROUP BY month, category, warehouse_id
UNION ALL
SELECT 2, month, category, NULL, CAST(sum(revenue) AS DECIMAL(38,2)), CAST(sum(units_sold) AS BIGINT)
FROM s GROUP BY month, category
UNION ALL
SELECT 1, month, NULL, NULL, CAST(sum(revenue) AS DECIMAL(38,2)), CAST(sum(units_sold) AS BIGINT)
FROM s GROUP BY month
UNION ALL
SELECT 0, NULL, NULL, NULL, CAST(sum(revenue) AS DECIMAL(38,2)), CAST(sum(units_sold) AS BIGINT) FROM s
"""


def revenue_by_customer_type(sales: DataFrame) -> DataFrame:
    """Lines, units, revenue and revenue share per customer type.

    Types are compared trimmed and lower-cased (the feed has upper-cased and
    padded spellings); lines without a type form their own null group.
    """
    per_type = (sales_lines(sales).groupBy(norm_text("customer_type").alias("customer_type"))
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("units_sold").alias("units"),
                     money_sum("revenue").alias("revenue")))
    # One row per customer type: the total is a window over a handful of rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_type.select("customer_type", "lines", "units", "revenue",
                           F.try_divide(as_double("revenue") * 100.0, as_double(total)).alias("revenue_share_pct"))


REVENUE_BY_CUSTOMER_TYPE_SQL = """
SELECT lower(trim(customer_type)) AS customer_type, count(*) AS lines, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       100.0 * CAST(sum(revenue) AS DOUBLE) / CAST(sum(sum(revenue)) OVER () AS DOUBLE) AS revenue_share_pct
FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1
"""
