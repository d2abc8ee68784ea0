"""Incremental loading and stored daily summaries, on made-up sales."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import builders as b
from shelfwise.operators import summaries
from shelfwise.sources import deliveries


def deliver(spark, folder, name, *lines):
    """One made-up delivery: (sale date, product, revenue, arrival date)."""
    rows = [dict(date=date, product_id=p, units_sold=1, unit_price=b.money(price), recorded_at=dt.datetime.combine(at, dt.time(12))) for date, p, price, at in lines]
    b.sales(spark, *rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_deliveries_touch_only_their_months(spark, scratch):
    folder, store = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    jan, feb, mar = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5)
    assert deliveries.load_new_deliveries(spark, folder, store).count() == 0
    deliver(spark, folder, "2024-01", (jan, "A", 60, jan), (jan, "B", 40, jan), (jan, "B", 40, jan))
    deliver(spark, folder, "2024-02", (jan, "A", 5, feb), (feb, "A", 80, feb))
    first = [tuple(r) for r in deliveries.load_new_deliveries(spark, folder, store).orderBy("load_month", "sale_month").collect()]
    month = [d.replace(day=1) for d in (jan, feb, mar)]
    assert first == [(month[0], month[0], 2, 0, 100), (month[1], month[0], 1, 100, 105), (month[1], month[1], 1, 0, 80)]

    # A third delivery rewrites March and February; January's files are not opened and an old delivery is not read again.
    deliver(spark, folder, "2024-03", (feb, "C", 1, mar), (mar, "C", 2, mar))
    deliver(spark, folder, "2024-04-empty")
    opened = []
    read = deliveries._read_months
    try:
        deliveries._read_months = lambda s, where, versions: opened.append([v.sale_month for v in versions]) or read(s, where, versions)
        rows = deliveries.load_new_deliveries(spark, folder, store)
        assert opened == [[month[1]], []]
    finally:
        deliveries._read_months = read
    assert {tuple(r) for r in rows.collect()} == {*first, (month[2], month[1], 1, 80, 81), (month[2], month[2], 1, 0, 2)}
    again = deliveries.load_new_deliveries(spark, folder, store)
    assert again.count() == 5 and deliveries.load_record(spark, store).count() == 6
    assert sorted((r.date, r.product_id, r.revenue) for r in deliveries.stored_sales(spark, store).collect()) == [
        (jan, "A", Decimal(5)), (jan, "A", Decimal(60)), (jan, "B", Decimal(40)), (feb, "A", Decimal(80)), (feb, "C", Decimal(1)), (mar, "C", Decimal(2))]


def test_profiles_from_summaries_keep_their_errors(spark):
    rng = random.Random(3)
    start = dt.date(2023, 1, 1)
    lines = [(start + dt.timedelta(days=int(abs(rng.gauss(0, 40))) - 10), f"W{rng.choice([1, 1, 1, 2])}", f"P{int(rng.expovariate(0.002))}", int(rng.paretovariate(1)))
             for _ in range(20_000)]
    sales = spark.createDataFrame([(*line, i) for i, line in enumerate(lines)], "date date, warehouse_id string, product_id string, units_sold long, line int")
    stored = summaries.daily_sales_summaries(sales.unionByName(sales.limit(500))).cache()
    end = start + dt.timedelta(days=99)

    def check(row, first, last):
        window = [line for line in lines if line[1] == row.warehouse_id and first <= line[0] <= last]
        assert row.lines == len(window)
        assert abs(row.products_sold - len({line[2] for line in window})) <= 0.05 * len({line[2] for line in window})
        sizes = [line[3] for line in window]
        for q, value in ((0.5, row.median_units), (0.95, row.p95_units)):
            assert value in sizes and sum(s < value for s in sizes) <= (q + 0.02) * len(sizes) and sum(s <= value for s in sizes) >= (q - 0.02) * len(sizes)

    rows = summaries.rolling_sales_profile(stored, 28, start, end).collect()
    for row in rows:
        check(row, row.date - dt.timedelta(days=27), row.date)
    dates = {(line[1], line[0] + dt.timedelta(days=k)) for line in lines for k in range(28)}
    assert {(r.warehouse_id, r.date) for r in rows} == {(w, d) for w, d in dates if start <= d <= end}
    first, last = start + dt.timedelta(days=3), start + dt.timedelta(days=60)
    periods = summaries.period_sales_profile(stored, first, last).collect()
    assert len(periods) == 2
    for row in periods:
        check(row, first, last)
    stored.unpersist()


def test_a_load_compares_only_lines_of_its_own_days(spark, scratch):
    """Made-up deliveries: the second repeats a stored line of its day and brings one for the same month."""
    folder, store = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    sold = dt.date(2024, 1, 5)
    for name, lines in (("1", [("A", 5), ("B", 9)]), ("2", [("B", 9), ("C", 9)])):
        rows = [dict(date=sold, product_id=p, units_sold=1, unit_price=b.money(10), recorded_at=dt.datetime(2024, 1, day, 12)) for p, day in lines]
        b.sales(spark, *rows).write.parquet(os.path.join(folder, name))
    record = deliveries.load_new_deliveries(spark, folder, store).orderBy("revenue_after").collect()
    assert [(r.lines_added, r.revenue_before, r.revenue_after) for r in record] == [(2, 0, 20), (2, 20, 30)]
    newest = spark.read.parquet(os.path.join(store, "sales", "load=2"))
    assert {(r.product_id, r.brought) for r in newest.collect()} == {("A", False), ("B", True), ("C", True)}
