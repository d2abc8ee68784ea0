"""Daily demand forecast per product from sales history and the demand calendar.

The model is multiplicative: units(p, d) = level(p) x F(category(p), d) x
W(category(p), weekday(d)), where F is the product of the calendar's month,
weekday, trend and event factors.  The level is fitted per product by the
ratio estimator sum(actual) / sum(F) from its first sale to the cutoff, and W
corrects the calendar's weekday profile from the same history.  All history
counts; a day's weight halves with every ``HALF_LIFE_DAYS`` of age.  The sums
of F come from the small factor table, so training needs only the sparse
daily sums, never a dense grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import norm_text, unique_rows
from shelfwise.operators.demand import day_factors

CUTOFF = dt.date(2024, 9, 30)
HORIZON_END = dt.date(2024, 12, 31)
HALF_LIFE_DAYS = 180


def _weight(cutoff: dt.date, half_life: float) -> Column:
    return F.pow(F.lit(2.0), -F.datediff(F.lit(cutoff), F.col("date")) / F.lit(float(half_life)))


def fit_levels(daily: DataFrame, factors: DataFrame) -> DataFrame:
    """Per product of ``daily`` (product_id, category, date, units, weight): its fitted demand level.

    ``factors`` has the factor ``f`` and weight per category and day up to the cutoff.
    """
    since = Window.partitionBy("category").orderBy(F.desc("date"))
    exposure = factors.select("category", F.col("date").alias("first"), F.sum(F.col("f") * F.col("weight")).over(since).alias("exposure"))
    return (daily.groupBy("product_id", "category").agg(F.min("date").alias("first"), F.sum(F.col("units") * F.col("weight")).alias("units"))
            .join(exposure, ["category", "first"])
            .select("product_id", "category", F.coalesce(F.try_divide("units", "exposure"), F.lit(0.0)).alias("level")))


def weekday_corrections(daily: DataFrame, factors: DataFrame) -> DataFrame:
    """Per category and weekday: units sold per unit of factor, relative to the whole week."""
    sold = daily.groupBy("category", "date").agg(F.sum("units").alias("units"))
    by_day = (factors.join(sold, ["category", "date"], "left").groupBy("category", F.weekday("date").alias("weekday"))
              .agg(F.sum(F.coalesce("units", F.lit(0)) * F.col("weight")).alias("units"), F.sum(F.col("f") * F.col("weight")).alias("f")))
    week = Window.partitionBy("category")
    return by_day.select("category", "weekday", F.try_divide(F.col("units") * F.sum("f").over(week),
                                                             F.col("f") * F.sum("units").over(week)).alias("correction"))


def demand_forecast(sales: DataFrame, products: DataFrame, events: DataFrame, cutoff=CUTOFF,
                    horizon_end=HORIZON_END, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Forecast units per product and day from the day after the cutoff to the horizon end."""
    categories = products.select("product_id", norm_text("category").alias("category"))
    # Reduced to product-days before meeting the catalog, so a hot product reaches the join as one row per day.
    daily = (unique_rows(sales.filter(F.col("date") <= F.lit(cutoff))).groupBy("product_id", "date")
             .agg(F.sum("units_sold").alias("units")).join(categories, "product_id")
             .withColumn("weight", _weight(cutoff, half_life)))
    grid = daily.groupBy(F.col("category").alias("_cat")).agg(F.min("date").alias("date")).select(
        "_cat", F.explode(F.sequence("date", F.lit(horizon_end), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    factor = F.col("month_factor") * F.col("weekday_factor") * F.col("trend_factor") * F.col("event_factor")
    factors = day_factors(grid, events).select("category", "date", factor.alias("f"), _weight(cutoff, half_life).alias("weight"))
    known = factors.filter(F.col("date") <= F.lit(cutoff))
    ahead = (factors.filter(F.col("date") > F.lit(cutoff)).withColumn("weekday", F.weekday("date"))
             .join(weekday_corrections(daily, known), ["category", "weekday"], "left")
             .select("category", "date", (F.col("f") * F.coalesce("correction", F.lit(1.0))).alias("f")))
    return (fit_levels(daily, known).join(ahead, "category")
            .select("product_id", "date", F.greatest(F.lit(0.0), F.col("level") * F.col("f")).alias("forecast_units")))


def forecast_accuracy(forecast: DataFrame, sales: DataFrame, season_days: int = 364) -> DataFrame:
    """Weighted absolute percentage error of the forecast and of the seasonal naive forecast.

    Actuals are units per product-day over all warehouses (0 without lines);
    the seasonal naive forecast is the actual ``season_days`` earlier.
    """
    daily = unique_rows(sales).groupBy("product_id", "date").agg(F.sum("units_sold").alias("units"))
    actual = daily.select("product_id", "date", F.col("units").cast("double").alias("actual"))
    naive = daily.select("product_id", F.date_add("date", season_days).alias("date"),
                         F.col("units").cast("double").alias("naive"))
    joined = (forecast.join(actual, ["product_id", "date"], "left").join(naive, ["product_id", "date"], "left")
              .fillna(0.0, ["actual", "naive"]))
    return joined.agg(
        F.try_divide(F.sum(F.abs(F.col("forecast_units") - F.col("actual"))), F.sum("actual")).alias("wape"),
        F.try_divide(F.sum(F.abs(F.col("naive") - F.col("actual"))), F.sum("actual")).alias("naive_wape"))
