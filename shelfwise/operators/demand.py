"""Demand planning: calendar and event factors, expected demand, warehouse split.

Factors are computed once per (category, day), a table whose size is set by
the number of categories and days, not by data volume, and joined to products
afterwards.  Events are expanded to the days they cover (a short interval per
event), which turns the interval join into an equi-join on the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import (
    EVENT_DECAY,
    GROWTH,
    TREND_ORIGIN,
    day_range,
    month_factor,
    trend_factor,
    weekday_factor,
)
from shelfwise.functions.columns import exact, norm_text, spread, unique_rows

SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2024, 12, 31)


def event_days(events: DataFrame, decay: float = EVENT_DECAY) -> DataFrame:
    """One row per event and covered day: its category list and contribution.

    An event covers date .. date + duration_days; on day k of it the factor is
    multiplier x (1 - decay x k / duration).  Identical event rows count once.
    """
    ev = unique_rows(events).select(
        "multiplier", "duration_days", "date",
        F.transform(F.split("category", ","), lambda c: F.lower(F.trim(c))).alias("cats"))
    exploded = ev.select("*", F.posexplode(F.sequence(
        "date", F.date_add("date", F.col("duration_days")), F.expr("INTERVAL 1 DAY"))).alias("k", "day"))
    fade = F.when(F.col("k") == 0, F.lit(0.0)).otherwise(F.col("k") / F.col("duration_days"))
    return exploded.select("day", "cats",
                           (F.col("multiplier") * (F.lit(1.0) - F.lit(decay) * fade)).alias("contrib"))


def with_event_factor(df: DataFrame, events: DataFrame, date_col: str = "date",
                      category_col: str = "category", decay: float = EVENT_DECAY) -> DataFrame:
    """``df`` with an ``event_factor`` column for its date and category.

    Overlapping events multiply; a row no event covers gets 1.  The factor is
    computed once per distinct (category, day) pair, a set bounded by
    categories x days, small enough for Spark to broadcast it to the rows.
    """
    pairs = df.select(norm_text(category_col).alias("_cat"), F.col(date_col).alias("_day")).distinct()
    factors = pair_event_factors(pairs, events, decay)
    keyed = df.withColumn("_cat", norm_text(category_col)).withColumn("_day", F.col(date_col))
    return keyed.join(factors, ["_cat", "_day"], "left").drop("_cat", "_day")


def pair_event_factors(pairs: DataFrame, events: DataFrame, decay: float = EVENT_DECAY) -> DataFrame:
    """Event factor per (``_cat``, ``_day``) pair: the product of the covering events' contributions.

    An event covers a pair when the day lies in its span and its category
    list holds ALL or the (normalised) category.  Events are expanded to their
    days, so this is an equi-join on the day.
    """
    ev = event_days(events, decay)
    applies = F.array_contains("cats", F.lit("all")) | F.array_contains("cats", F.col("_cat"))
    return (pairs.join(ev, (pairs["_day"] == ev["day"]) & applies, "left")
            .groupBy("_cat", "_day")
            .agg(F.coalesce(F.product("contrib"), F.lit(1.0)).alias("event_factor")))


def category_day_factors(products: DataFrame, events: DataFrame, start=SPAN_START, end=SPAN_END,
                         origin: dt.date = TREND_ORIGIN, growth: float = GROWTH) -> DataFrame:
    """Month, weekday, trend and event factors per normalised category and day."""
    cats = products.select(norm_text("category").alias("_cat")).distinct()
    return day_factors(cats.select("_cat", F.explode(day_range(start, end)).alias("_day")), events, origin, growth)


def day_factors(grid: DataFrame, events: DataFrame, origin: dt.date = TREND_ORIGIN,
                growth: float = GROWTH) -> DataFrame:
    """The demand factors of each (``_cat``, ``_day``) pair of ``grid``, as category and date."""
    with_events = (pair_event_factors(grid, events)
                   .select(F.col("_cat").alias("category"), F.col("_day").alias("date"), "event_factor"))
    d, c = F.col("date"), F.col("category")
    return with_events.select("category", "date",
                              month_factor(d, c).alias("month_factor"),
                              weekday_factor(d).alias("weekday_factor"),
                              trend_factor(d, origin, growth).alias("trend_factor"),
                              "event_factor")


CATEGORY_DAY_FACTORS_SQL = """
WITH cats AS (SELECT DISTINCT lower(trim(category)) AS category FROM products),
grid AS (SELECT c.category, CAST(d.date AS DATE) AS date
         FROM cats c, generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d(date)),
ev AS (SELECT DISTINCT * FROM external_events),
evd AS (SELECT CAST(CAST(e.date AS DATE) + CAST(k AS INTEGER) AS DATE) AS day,
               list_transform(string_split(e.category, ','), lambda x: lower(trim(x))) AS cats,
               e.multiplier * (1.0 - 0.3 * CASE WHEN k = 0 THEN 0.0 ELSE k / e.duration_days END) AS contrib
        FROM ev e, range(0, e.duration_days + 1) r(k)),
f AS (SELECT g.category, g.date, coalesce(product(evd.contrib), 1.0) AS event_factor
      FROM grid g LEFT JOIN evd ON evd.day = g.date
           AND (list_contains(evd.cats, 'all') OR list_contains(evd.cats, g.category))
      GROUP BY g.category, g.date),
m AS (SELECT *, [0.75, 0.80, 0.90, 0.95, 1.00, 0.85, 0.80, 1.10, 1.15, 1.05, 1.40, 1.30][month(date)]::DOUBLE AS mf
      FROM f)
SELECT category, date,
       CASE WHEN category IN ('laptops', 'tablets', 'laptop-bags') AND month(date) IN (8, 9) THEN mf * 1.2
            WHEN category IN ('keyboards', 'mice', 'usb-c-cables') THEN 0.9 + (mf - 0.9) * 0.5
            ELSE mf END AS month_factor,
       [1.05, 1.10, 1.08, 1.06, 0.95, 0.35, 0.30][isodow(date)]::DOUBLE AS weekday_factor,
       pow(1.3, (date - DATE '2023-01-01') / 365.25) AS trend_factor,
       event_factor
FROM m
"""


def expected_units(products: DataFrame, factors: DataFrame) -> DataFrame:
    """Per product and day: max(0, half-even round of base x all factors), zeros dropped."""
    prods = products.select("product_id", "base_demand_daily", norm_text("category").alias("category"))
    raw = (F.col("base_demand_daily") * F.col("month_factor") * F.col("weekday_factor")
           * F.col("trend_factor") * F.col("event_factor"))
    units = F.greatest(F.lit(0), F.bround(raw, 0)).cast("long")
    # A product is a short row that grows into its days; the factors hold a row per category and day.
    return (spread(prods, "product_id").join(F.broadcast(factors), "category")
            .select("date", "product_id", units.alias("expected_units"))
            .filter(F.col("expected_units") > 0))


def expected_demand(products: DataFrame, events: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Expected units per product and day from base demand and all factors."""
    return expected_units(products, category_day_factors(products, events, start, end))


EXPECTED_DEMAND_SQL = f"""
WITH fac AS ({CATEGORY_DAY_FACTORS_SQL}),
u AS (SELECT f.date, p.product_id,
             CAST(greatest(0, round_even(p.base_demand_daily * f.month_factor * f.weekday_factor
                                         * f.trend_factor * f.event_factor, 0)) AS BIGINT) AS expected_units
      FROM products p JOIN fac f ON f.category = lower(trim(p.category)))
SELECT * FROM u WHERE expected_units > 0
"""


def stocked_warehouses(opening: DataFrame) -> DataFrame:
    """The distinct stocked (product, warehouse) keys."""
    return unique_rows(opening, ["product_id", "warehouse_id"]).select("product_id", "warehouse_id")


def allocate_units(units: DataFrame, weights: DataFrame) -> DataFrame:
    """Split each (date, product) total over the product's warehouses by integer weights.

    ``units`` has date, product_id, expected_units; ``weights`` has
    product_id, warehouse_id and a non-negative integer ``weight``.  Each
    warehouse gets floor(units x weight / W) with W the product's total
    weight; the units left over go one each to the largest remainders, ties
    by warehouse_id.  Integer arithmetic keeps the split exact, so every
    product-day keeps its total.

    A product's weights are gathered into one small array (a product is
    stocked in at most as many warehouses as exist) and joined to its days.
    """
    per_product = (weights.groupBy("product_id")
                   .agg(F.collect_list(F.struct(F.col("warehouse_id").alias("w"),
                                                F.col("weight").cast("long").alias("weight"))).alias("ws"),
                        F.sum(F.col("weight").cast("long")).alias("total"))
                   .filter(F.col("total") > 0))
    return split_units(units.join(per_product, "product_id"))


def split_units(units: DataFrame) -> DataFrame:
    """Split ``expected_units`` of each row over ``ws``, an array of warehouses (w) and weights adding up to ``total``."""
    # Remainders are negated so the natural struct order puts the largest
    # remainder first and breaks ties by warehouse id.
    shares = F.expr("""
        array_sort(transform(ws, x -> named_struct(
            'neg_rest', -((expected_units * x.weight) % total),
            'w', x.w,
            'base', (expected_units * x.weight) div total)))""")
    leftover = F.expr("expected_units - aggregate(shares, 0L, (acc, y) -> acc + y.base)")
    planned = F.expr("""
        transform(shares, (x, i) -> named_struct(
            'warehouse_id', x.w, 'planned_units', x.base + IF(i < leftover, 1L, 0L)))""")
    return (units.select("date", "product_id", "expected_units", "total", shares.alias("shares"))
            .select("date", "product_id", "shares", leftover.alias("leftover"))
            .select("date", "product_id", F.inline(planned))
            .filter(F.col("planned_units") > 0))


def demand_plan(products: DataFrame, events: DataFrame, opening: DataFrame,
                start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Expected units split evenly over each product's stocked warehouses.

    Equal weights: each warehouse gets floor(units / n) and the remainder
    goes one unit each to the first warehouses by id.
    """
    weights = stocked_warehouses(opening).withColumn("weight", F.lit(1))
    return allocate_units(expected_demand(products, events, start, end), weights)


def sales_mix_weights(opening: DataFrame, sales: DataFrame) -> DataFrame:
    """Weights per stocked key: units the key sold over the history (resent lines once).

    Products that sold nothing at their stocked warehouses get equal weights.
    """
    sold = (unique_rows(sales).groupBy("product_id", "warehouse_id")
            .agg(F.sum("units_sold").alias("sold")))
    keyed = stocked_warehouses(opening).join(sold, ["product_id", "warehouse_id"], "left")
    total = F.sum(F.coalesce("sold", F.lit(0))).over(Window.partitionBy("product_id"))
    return keyed.select("product_id", "warehouse_id",
                        F.when(total > 0, F.coalesce("sold", F.lit(0))).otherwise(F.lit(1)).cast("long")
                        .alias("weight"))


def capacity_weights(opening: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Weights per stocked key: the warehouse's max_units (0 for warehouses not in the table).

    Products none of whose warehouses is known get equal weights.
    """
    caps = warehouses.select("warehouse_id", F.col("max_units").alias("cap"))
    keyed = stocked_warehouses(opening).join(caps, "warehouse_id", "left")
    total = F.sum(F.coalesce("cap", F.lit(0))).over(Window.partitionBy("product_id"))
    return keyed.select("product_id", "warehouse_id",
                        F.when(total > 0, F.coalesce("cap", F.lit(0))).otherwise(F.lit(1)).cast("long")
                        .alias("weight"))


def demand_plan_by_capacity(products: DataFrame, events: DataFrame, opening: DataFrame, warehouses: DataFrame,
                            start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Expected units split over stocked warehouses in proportion to their capacity (max_units)."""
    return allocate_units(expected_demand(products, events, start, end), capacity_weights(opening, warehouses))


def demand_plan_by_sales_mix(products: DataFrame, events: DataFrame, opening: DataFrame, sales: DataFrame,
                             start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Expected units split over stocked warehouses in proportion to their past sales of the product."""
    return allocate_units(expected_demand(products, events, start, end), sales_mix_weights(opening, sales))


DEMAND_PLAN_SQL = f"""
WITH e AS ({EXPECTED_DEMAND_SQL}),
w AS (SELECT product_id, warehouse_id,
             row_number() OVER (PARTITION BY product_id ORDER BY warehouse_id) AS pos,
             count(*) OVER (PARTITION BY product_id) AS n
      FROM (SELECT DISTINCT product_id, warehouse_id FROM opening_stock))
SELECT e.date, e.product_id, w.warehouse_id,
       CAST(e.expected_units // w.n + CASE WHEN w.pos <= e.expected_units % w.n THEN 1 ELSE 0 END AS BIGINT)
         AS planned_units
FROM e JOIN w USING (product_id)
WHERE e.expected_units // w.n + CASE WHEN w.pos <= e.expected_units % w.n THEN 1 ELSE 0 END > 0
"""


def _weighted_plan_sql(raw_weights: str) -> str:
    """SQL of the expected-demand split by weights; ``raw_weights`` yields (product_id, warehouse_id, raw)
    for every stocked key, and products whose raw weights sum to 0 fall back to equal weights."""
    return f"""
WITH e AS ({EXPECTED_DEMAND_SQL}),
k AS (SELECT DISTINCT product_id, warehouse_id FROM opening_stock),
rw AS ({raw_weights}),
w0 AS (SELECT product_id, warehouse_id, coalesce(raw, 0) AS raw,
              sum(coalesce(raw, 0)) OVER (PARTITION BY product_id) AS t FROM rw),
w AS (SELECT product_id, warehouse_id, CAST(CASE WHEN t > 0 THEN raw ELSE 1 END AS BIGINT) AS weight,
             sum(CASE WHEN t > 0 THEN raw ELSE 1 END) OVER (PARTITION BY product_id) AS tw FROM w0),
s AS (SELECT e.date, e.product_id, w.warehouse_id, e.expected_units,
             (e.expected_units * w.weight) // w.tw AS base, (e.expected_units * w.weight) % w.tw AS rest
      FROM e JOIN w USING (product_id)),
r AS (SELECT *, expected_units - sum(base) OVER (PARTITION BY product_id, date) AS leftover,
             row_number() OVER (PARTITION BY product_id, date ORDER BY rest DESC, warehouse_id) AS rk FROM s)
SELECT date, product_id, warehouse_id, CAST(base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT)
         AS planned_units
FROM r WHERE base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END > 0
"""


DEMAND_PLAN_BY_SALES_MIX_SQL = _weighted_plan_sql("""
    SELECT k.product_id, k.warehouse_id, sold.sold AS raw
    FROM k LEFT JOIN (SELECT product_id, warehouse_id, sum(units_sold) AS sold
                      FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1, 2) sold
         USING (product_id, warehouse_id)""")

DEMAND_PLAN_BY_CAPACITY_SQL = _weighted_plan_sql("""
    SELECT k.product_id, k.warehouse_id, w.max_units AS raw
    FROM k LEFT JOIN warehouses w USING (warehouse_id)""")


def demand_plan_fixed_shares(products: DataFrame, events: DataFrame, shares: DataFrame,
                             start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Expected units split over all warehouses with a share above 0, by these planned shares.

    Shares are taken as exact decimals, so they serve as whole-number weights and
    equal quotas tie.  The one array of weights is a scalar subquery.
    """
    if not isinstance(shares.schema["share"].dataType, T.DecimalType):
        shares = shares.withColumn("share", exact("share"))
    scale = 10 ** shares.schema["share"].dataType.scale
    weights = shares.filter("share > 0").select(F.col("warehouse_id").alias("w"), (F.col("share") * scale).cast("long").alias("weight"))
    split = weights.agg(F.struct(F.collect_list(F.struct("w", "weight")).alias("ws"), F.sum("weight").alias("total"))).scalar()
    units = expected_demand(products, events, start, end).withColumn("split", split)
    return split_units(units.select("date", "product_id", "expected_units", "split.*").filter("total > 0"))


DEMAND_PLAN_FIXED_SHARES_SQL = _weighted_plan_sql("""
    SELECT p.product_id, s.warehouse_id, CAST(s.share * 10000 AS BIGINT) AS raw
    FROM products p, warehouse_shares s WHERE s.share > 0""")


def plan_vs_actual(products: DataFrame, events: DataFrame, sales: DataFrame, start=SPAN_START,
                   end=SPAN_END) -> DataFrame:
    """Expected units against units sold per product and month, with the plan's bias.

    Both sides are reduced to product-months before they meet (expected
    demand per product-day and sales lines each aggregate first), so the
    full outer join sees one row per product and month.  Only catalog
    products and dates in the span count.
    """
    planned = (expected_demand(products, events, start, end)
               .groupBy("product_id", F.trunc("date", "month").alias("month"))
               .agg(F.sum("expected_units").alias("planned_units")))
    sold = (unique_rows(sales).filter(F.col("date").between(F.lit(start), F.lit(end)))
            .groupBy("product_id", F.trunc("date", "month").alias("month"))
            .agg(F.sum("units_sold").alias("units_sold"))
            .join(products.select("product_id"), "product_id", "left_semi"))
    both = planned.join(sold, ["product_id", "month"], "full")
    planned_units = F.coalesce("planned_units", F.lit(0)).cast("long")
    units_sold = F.coalesce("units_sold", F.lit(0)).cast("long")
    return both.select("product_id", "month", planned_units.alias("planned_units"), units_sold.alias("units_sold"),
                       (units_sold - planned_units).alias("difference"),
                       F.try_divide(units_sold.cast("double"), planned_units.cast("double")).alias("sold_to_plan"))


PLAN_VS_ACTUAL_SQL = f"""
WITH p AS (SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(expected_units) AS planned
           FROM ({EXPECTED_DEMAND_SQL}) GROUP BY 1, 2),
s AS (SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(units_sold) AS sold
      FROM (SELECT DISTINCT * FROM sales_records)
      WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
        AND product_id IN (SELECT product_id FROM products)
      GROUP BY 1, 2)
SELECT product_id, month, CAST(coalesce(planned, 0) AS BIGINT) AS planned_units,
       CAST(coalesce(sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sold, 0) - coalesce(planned, 0) AS BIGINT) AS difference,
       CAST(coalesce(sold, 0) AS DOUBLE) / NULLIF(CAST(coalesce(planned, 0) AS DOUBLE), 0) AS sold_to_plan
FROM p FULL OUTER JOIN s USING (product_id, month)
"""
