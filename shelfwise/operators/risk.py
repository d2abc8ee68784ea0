"""How likely each stocked product-warehouse is to run empty within two weeks, learned from stock history.

Three things decide it: how long the stock lasts at the key's own recent demand,
carried forward with the demand calendar; whether an order is open; and how many
days of its lead time are left.  Past snapshots are condensed into counts per
rounded value of these before a logistic regression is fitted, so fitting costs
the same however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import norm_text, spread, unique_rows
from shelfwise.operators.demand import category_day_factors
from shelfwise.operators.ledger import KEY, daily_demand

LEARN_UNTIL = dt.date(2024, 9, 30)
FIRST_DAY, LAST_DAY = dt.date(2024, 10, 1), dt.date(2024, 12, 17)
HORIZON_DAYS = 14
RECENT_DAYS = 28
# An order open for longer than this counts as this old.
LONGEST_ORDER_DAYS = 60
USUAL_LEAD_DAYS = 14
# Until a key has sold for a while, its demand leans on the product's base demand over the usual three warehouses.
PRIOR_DAYS, WAREHOUSES = 14, 3
TERMS = ["cover", "shortfall", "ordered", "days_left"]


def stock_outlook(snapshots: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame, events: DataFrame,
                  start: dt.date, end: dt.date) -> DataFrame:
    """What was known about each snapshot of a known product with stock in [start, end], and whether it ran empty soon after.

    Only snapshots and sales dated in the range and up to LONGEST_ORDER_DAYS
    before it are read.  ``cover`` is the logarithm of stock over expected demand
    of the coming HORIZON_DAYS, ``days_left`` what remains of the lead time of an
    open order.
    """
    since = start - dt.timedelta(days=LONGEST_ORDER_DAYS)
    known = snapshots.filter(F.col("date").between(F.lit(since), F.lit(end)))
    rows = known.count()
    states = (unique_rows(spread(known, *KEY, "date", rows=rows), [*KEY, "date"])
              .select(*KEY, "date", "units_on_hand", "units_on_order", "stockout", F.lit(0).cast("long").alias("sold")))
    sold = daily_demand(sales, since, end).select(*KEY, "date", *[F.lit(None).cast(states.schema[c].dataType).alias(c)
                                                                  for c in ("units_on_hand", "units_on_order", "stockout")], F.col("demand").alias("sold"))
    by_day = Window.partitionBy(*KEY).orderBy(F.unix_date("date"))
    recent, past = by_day.rangeBetween(1 - RECENT_DAYS, 0), by_day.rangeBetween(-LONGEST_ORDER_DAYS, 0)
    # A key has at most a row of either kind per day, so a product is never too much for one task.
    days = (spread(states.unionByName(sold), "product_id", rows=2 * rows)
            .withColumn("recent_units", F.sum("sold").over(recent))
            .withColumn("in_stock", F.try_divide(F.count_if(F.col("stockout") == 0).over(recent).cast("double"), F.count("stockout").over(recent)))
            .withColumn("free", F.max(F.when(F.col("units_on_order") == 0, F.col("date"))).over(past))
            .withColumn("empties", F.coalesce(F.max("stockout").over(by_day.rangeBetween(1, HORIZON_DAYS)), F.lit(0)))
            .filter((F.col("units_on_hand") > 0) & F.col("date").between(F.lit(start), F.lit(end))))

    factor = F.col("month_factor") * F.col("weekday_factor") * F.col("trend_factor") * F.col("event_factor")
    year = Window.partitionBy("category").orderBy(F.unix_date("date"))
    calendar = category_day_factors(products, events, since - dt.timedelta(days=RECENT_DAYS), end + dt.timedelta(days=HORIZON_DAYS)).select(
        "category", "date", F.sum(factor).over(year.rangeBetween(1 - RECENT_DAYS, 0)).alias("recent_factor"),
        F.sum(factor).over(year.rangeBetween(1, HORIZON_DAYS)).alias("coming_factor"))
    catalog = (products.select("product_id", "supplier_id", norm_text("category").alias("category"), "base_demand_daily")
               .join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left").drop("supplier_id"))
    level = ((F.col("recent_units") + F.col("base_demand_daily") * (PRIOR_DAYS / WAREHOUSES))
             / (F.greatest(F.col("in_stock") * F.col("recent_factor"), F.lit(1.0)) + PRIOR_DAYS))
    cover = F.log((F.col("units_on_hand") + 0.5) / (level * F.col("coming_factor") + 0.5))
    lead = F.coalesce("lead_time_days", F.lit(USUAL_LEAD_DAYS))
    age = F.coalesce(F.datediff("date", "free"), F.lit(LONGEST_ORDER_DAYS))
    ordered = F.col("units_on_order") > 0
    # The calendar holds a row per category and day.
    return (days.join(catalog, "product_id").join(F.broadcast(calendar), ["category", "date"])
            .select("date", *KEY, cover.alias("cover"), ordered.cast("int").alias("ordered"),
                    F.when(ordered, F.greatest(lead - age, F.lit(0))).otherwise(0).alias("days_left"), "empties"))


def shortfall() -> Column:
    """The part of ``cover`` below zero, which lets risk level off where stock lasts for longer than the horizon."""
    return F.least("cover", F.lit(0.0))


def fit_risk(outlook: DataFrame) -> tuple[float, list[float]] | None:
    """Intercept and weights of TERMS; None when no snapshot, or every one, was followed by an empty shelf."""
    counts = (outlook.groupBy(F.round("cover", 1).alias("cover"), "ordered", "days_left", "empties").agg(F.count("*").cast("double").alias("times"))
              .withColumn("shortfall", shortfall()).coalesce(1).persist())
    try:
        if counts.select("empties").distinct().count() < 2:
            return None
        rows = VectorAssembler(inputCols=TERMS, outputCol="features").transform(counts)
        model = LogisticRegression(labelCol="empties", weightCol="times", regParam=1e-5, maxIter=100).fit(rows)
        return model.intercept, model.coefficients.toArray().tolist()
    finally:
        counts.unpersist()


def stockout_risk(snapshots: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame, events: DataFrame,
                  learn_until: dt.date = LEARN_UNTIL, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """The risk from 0 to 1 that a key with stock runs empty within HORIZON_DAYS, per snapshot in [first, last].

    The model learns from snapshots and sales up to ``learn_until``, what
    followed them included; a day's risk uses only what was known that day.
    Without stockouts to learn from, risk falls with the time the stock lasts.
    """
    begin = snapshots.filter(F.col("date") <= F.lit(learn_until)).agg(F.min("date")).first()[0]
    until = learn_until - dt.timedelta(days=HORIZON_DAYS)
    known = snapshots.filter(F.col("date") <= F.lit(learn_until)), sales.filter(F.col("date") <= F.lit(learn_until))
    model = None
    if begin is not None and begin <= until:
        model = fit_risk(stock_outlook(*known, products, suppliers, events, begin, learn_until).filter(F.col("date") <= F.lit(until)))
    intercept, weights = model or (0.0, [-1.0, 0.0, 0.0, 0.0])
    score = sum((F.col(c) * w for c, w in zip(TERMS, weights)), F.lit(intercept))
    return (stock_outlook(snapshots, sales, products, suppliers, events, first, last).withColumn("shortfall", shortfall())
            .select("date", *KEY, (1 / (1 + F.exp(-score))).alias("risk")))


def ranking_quality(risk: DataFrame, snapshots: DataFrame, score: str = "risk") -> float | None:
    """Share of pairs, one followed by an empty shelf within HORIZON_DAYS and one not, in which the first has the higher score.

    Equal scores count half; None without such pairs.
    """
    empty = (unique_rows(snapshots.filter("stockout = 1").select(*KEY, "date"))
             .select(*KEY, F.explode(F.expr(f"sequence(date_sub(date, {HORIZON_DAYS}), date_sub(date, 1))")).alias("date")).distinct().withColumn("bad", F.lit(1)))
    levels = (risk.join(empty, [*KEY, "date"], "left").groupBy(score)
              .agg(F.count("bad").alias("bad"), (F.count("*") - F.count("bad")).alias("good")))
    below = F.sum("good").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1))
    total = levels.select("bad", "good", F.coalesce(below, F.lit(0)).alias("below")).agg(
        F.sum(F.col("bad") * (F.col("below") + F.col("good") / 2)), F.sum("bad") * F.sum("good")).first()
    return total[0] / total[1] if total[1] else None
