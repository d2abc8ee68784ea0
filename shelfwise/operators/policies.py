"""Reorder policies compared and tested on the same recorded demand.

Both operators run the replay of ``backtest`` more than once per stocked key in
a single pass: the key's days are gathered once and paired with each variant.
``policy_comparison`` lets the reorder point follow recent demand,
``supplier_disruption_test`` holds deliveries back for a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_SUM
from shelfwise.operators.backtest import demand_grid, is_discounted, order_cost, policy_keys, priced_orders, replay, replay_days
from shelfwise.operators.demand import SPAN_END, SPAN_START
from shelfwise.operators.ledger import KEY, daily_demand

POLICIES = ("baseline", "dynamic")
WINDOW_DAYS = 30
SERVICE_FACTOR = 1.645
NEAR_DISCOUNT_PCT = 85


def near_discount_units(units: F.Column, threshold: F.Column, near_pct: int = NEAR_DISCOUNT_PCT) -> F.Column:
    """An order's units, raised to the discount threshold when they reach at least ``near_pct`` percent of it."""
    return F.when((units < threshold) & (units * 100 >= threshold * near_pct), threshold).otherwise(units)


def demand_driven_days(keys: DataFrame, demand: DataFrame, start=SPAN_START, end=SPAN_END, window_days: int = WINDOW_DAYS,
                       service_factor: float = SERVICE_FACTOR) -> DataFrame:
    """Each key's days with demand and the reorder point that recent demand gives.

    The point is mean x lead time + ``service_factor`` x sample standard
    deviation of the daily demand over the ``window_days`` days ending that day.
    Stock is a whole number, so the point is kept rounded down; before a full
    window it is null.
    """
    grid = demand_grid(keys.select(*KEY, "opening_units", "lead_time_days").distinct(), demand, start, end)
    recent = Window.partitionBy(*KEY).orderBy("date").rowsBetween(1 - window_days, 0)
    total, squares = F.sum("demand").over(recent), F.sum(F.col("demand") * F.col("demand")).over(recent)
    spread = F.sqrt((squares * window_days - total * total) / F.lit(float(window_days * (window_days - 1))))
    # The small term keeps a point that is a whole number from falling below it by a rounding error.
    point = F.floor(total * F.col("lead_time_days") / F.lit(float(window_days)) + spread * F.lit(service_factor) + F.lit(1e-9))
    full = F.count("*").over(recent) == window_days
    return (grid.withColumn("point", F.when(full, point)).groupBy(*KEY)
            .agg(F.array_sort(F.collect_list(F.struct("date", "demand", "point"))).alias("days")))


def replay_policies(opening: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame, start=SPAN_START, end=SPAN_END,
                    service_factor: float = SERVICE_FACTOR) -> DataFrame:
    """The present reorder policy and the demand-driven one, one row per stocked key and policy.

    The demand-driven policy takes the product's own reorder point until a full
    window of demand is known, and raises orders that nearly earn the volume
    discount.
    """
    keys = policy_keys(opening, products, suppliers)
    raised = near_discount_units(F.col("order_units"), F.col("volume_discount_threshold_units"))
    both = (keys.withColumn("policy", F.explode(F.array(*map(F.lit, POLICIES))))
            .withColumn("order_units", F.when(F.col("policy") == "dynamic", raised).otherwise(F.col("order_units"))))
    days = demand_driven_days(keys, daily_demand(sales, start, end), start, end, service_factor=service_factor)
    return replay_days(both, days, lambda day: F.when((F.col("policy") == "dynamic") & day["point"].isNotNull(), day["point"])
                       .otherwise(F.col("reorder_point")))


def policy_orders(replayed: DataFrame) -> DataFrame:
    """Every order of both policies, priced."""
    return priced_orders(replayed, ["policy"])


def policy_comparison(replayed: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, spend, discounts, stockouts and lost revenue of each policy of ``replay_policies``.

    A key's orders all have one size and price, so its spend is their number times one order's cost.
    """
    n = F.size("orders")
    prices = products.select("product_id", "unit_price")
    found = (replayed.join(prices, "product_id", "left").groupBy("policy")
             .agg(F.sum(n).alias("orders"), F.sum(n * order_cost()).alias("spend"), F.sum(F.when(is_discounted(), n).otherwise(0)).alias("discounted"),
                  F.sum("stockout_rows").alias("stockouts"), F.sum("key_days").alias("key_days"), F.sum("units_lost").alias("units_lost"),
                  F.sum(F.col("units_lost") * F.col("unit_price")).alias("lost_revenue")))
    names = replayed.sparkSession.createDataFrame([(p,) for p in POLICIES], "policy string")
    zero = F.lit(0)
    return names.join(found, "policy", "left").select(
        "policy", F.coalesce("orders", zero).cast("long").alias("orders"), F.coalesce("spend", zero).cast(MONEY_SUM).alias("spend"),
        F.try_divide(F.col("discounted") * 100.0, F.col("orders")).alias("discount_pct"),
        F.try_divide(F.col("stockouts") * 100.0, F.col("key_days")).alias("stockout_rate_pct"),
        F.coalesce("units_lost", zero).cast("long").alias("units_lost"), F.coalesce("lost_revenue", zero).cast(MONEY_SUM).alias("lost_revenue"))


DISRUPTION_START = dt.date(2024, 3, 10)
DISRUPTION_DAYS = 21


def supplier_disruption_test(opening: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame,
                             disruption_start: dt.date = DISRUPTION_START, duration: int = DISRUPTION_DAYS,
                             start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per supplier, what would be lost if its deliveries stopped for ``duration`` days under the reorder policy.

    An order due in the window, both ends included, comes on the day after it.
    Units and revenue lost are those of the disturbed replay minus those of the
    undisturbed one; a late order also shifts later ones, so they may be negative.
    """
    last = disruption_start + dt.timedelta(days=duration)

    def held(due: F.Column) -> F.Column:
        return due.between(F.lit(disruption_start), F.lit(last))

    known = policy_keys(opening, products, suppliers).join(suppliers.select("supplier_id"), "supplier_id", "left_semi")
    both = known.withColumn("disturbed", F.explode(F.array(F.lit(False), F.lit(True))))
    replayed = replay(both, sales, start, end,
                      arrives=lambda due: F.when(F.col("disturbed") & held(due), F.lit(last + dt.timedelta(days=1))).otherwise(due))
    moved = F.size(F.filter("orders", lambda o: held(F.date_add(o["order_date"], F.col("lead")))))
    extra = F.when(F.col("disturbed"), F.col("units_lost")).otherwise(-F.col("units_lost"))
    prices = products.select("product_id", "unit_price")
    return (replayed.join(prices, "product_id", "left").groupBy("supplier_id")
            .agg(F.count_if("disturbed").alias("stocked_keys"),
                 F.sum(F.when(F.col("disturbed"), moved).otherwise(0)).cast("long").alias("delayed_orders"),
                 F.sum(extra).cast("long").alias("extra_units_lost"),
                 F.coalesce(F.sum(extra * F.col("unit_price")), F.lit(0)).cast(MONEY_SUM).alias("extra_lost_revenue")))
