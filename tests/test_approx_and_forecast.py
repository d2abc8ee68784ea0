"""Approximate statistics stay within their stated error; the forecast beats seasonal naive."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from oracle import duck
from shelfwise.operators import approx, forecast
from shelfwise.sources.tables import Tables


def test_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    est = {r.product_id: r for r in approx.approx_demand_quantiles(t.sales).collect()}
    daily = (t.sales.dropDuplicates().groupBy("product_id", "date").agg(F.sum("units_sold").alias("u"))
             .groupBy("product_id").agg(F.sort_array(F.collect_list("u")).alias("v")).collect())
    assert len(daily) == len(est)
    for row in daily:
        values, e = row.v, est[row.product_id]
        n = len(values)
        assert e.days == n
        for q, got in ((0.5, e.p50), (0.9, e.p90), (0.99, e.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row.product_id, q, got)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_products_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    est = {(r.warehouse_id, r.month): r.products_sold for r in approx.approx_products_sold(t.sales).collect()}
    exact = duck(sf001).sql(approx.PRODUCTS_SOLD_EXACT_SQL).fetchall()
    assert exact and len(est) == len(exact)
    for warehouse, month, n in exact:
        assert abs(est[(warehouse, month)] - n) <= 0.05 * n


def test_forecast_beats_seasonal_naive(spark, sf001):
    t = Tables(spark, sf001)
    f = forecast.demand_forecast(t.sales, t.products, t.events)
    acc = forecast.forecast_accuracy(f, t.sales).collect()[0]
    assert acc.wape <= acc.naive_wape
    assert f.filter("forecast_units < 0").count() == 0
    days = f.select("date").distinct().count()
    assert days == 92


def test_forecast_ignores_lines_after_cutoff(spark, sf001):
    t = Tables(spark, sf001)
    before = t.sales.filter("date <= DATE'2024-09-30'")
    a = forecast.demand_forecast(t.sales, t.products, t.events)
    b = forecast.demand_forecast(before, t.products, t.events)
    diff = a.join(b.withColumnRenamed("forecast_units", "g"), ["product_id", "date"], "full")
    assert diff.filter("forecast_units IS NULL OR g IS NULL OR abs(forecast_units - g) > 1e-9").count() == 0
