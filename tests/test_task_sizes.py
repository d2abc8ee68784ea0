"""Large tables get more partitions, so that the rows of one task do not grow with them."""

from __future__ import annotations

import datetime as dt
import re

import builders as b
from pyspark.sql import functions as F

from shelfwise.functions import columns
from shelfwise.operators import backtest, ledger, revenue, risk, stock_audit
from shelfwise.sources import tables


def test_the_stock_grid_has_partitions_for_its_rows(spark, monkeypatch):
    monkeypatch.setattr(columns, "PARTITION_ROWS", 100)
    opening = b.opening(spark, *[dict(product_id=f"P{i}", warehouse_id="W", opening_units=5) for i in range(20)])
    moves = ledger.stock_movements(opening, b.sales(spark), b.orders(spark), dt.date(2024, 1, 1), dt.date(2024, 2, 19))
    assert moves.rdd.getNumPartitions() == 10 and moves.count() == 1000


def test_a_task_of_a_large_table_gets_half_a_million_rows(spark):
    assert columns.spread(spark.range(10), "id", rows=12_000_000).rdd.getNumPartitions() == 24


def test_copies_in_a_large_table_meet_before_they_are_dropped(spark, sf0001, monkeypatch):
    plain = tables.Tables(spark, sf0001)
    want = revenue.sales_totals(plain.sales).collect()
    monkeypatch.setattr(tables, "PARTITION_ROWS", 500)
    monkeypatch.setattr(columns, "PARTITION_ROWS", 500)
    dealt = tables.Tables(spark, sf0001)
    assert dealt.sales.rdd.getNumPartitions() == max(8, -(-plain.raw("sales_records").count() // 500))
    assert revenue.sales_totals(dealt.sales).collect() == want


def test_stock_audits_are_the_same_in_many_partitions(spark, sf0001, monkeypatch):
    t = tables.Tables(spark, sf0001)

    def results():
        led = ledger.rebuild_snapshots(t.opening, t.sales, t.orders, t.products)
        outlook = risk.stock_outlook(t.snapshots, t.sales, t.products, t.suppliers, t.events, dt.date(2024, 10, 1), dt.date(2024, 10, 31))
        frames = stock_audit.stock_reconciliation(led, t.snapshots), stock_audit.stock_pooling_benefit(t.opening, t.sales, t.orders, t.products), outlook
        return [sorted(map(str, frame.collect())) for frame in frames], frames[0].rdd.getNumPartitions()

    want, _ = results()
    monkeypatch.setattr(columns, "PARTITION_ROWS", 200)
    got, parts = results()
    assert got == want and parts > 8


def test_policy_replays_keep_the_partitions_of_their_days(spark, monkeypatch):
    monkeypatch.setattr(columns, "PARTITION_ROWS", 100)
    keys = [f"P{i}" for i in range(20)]
    opening = b.opening(spark, *[dict(product_id=p, warehouse_id="W", opening_units=5) for p in keys])
    products = b.products(spark, *[dict(product_id=p) for p in keys])
    terms = backtest.policy_keys(opening, F.broadcast(products), F.broadcast(b.suppliers(spark, {})))
    replayed = backtest.replay(terms, b.sales(spark), dt.date(2024, 1, 1), dt.date(2024, 2, 19))
    assert replayed.rdd.getNumPartitions() == 10 and replayed.count() == 20


def test_pooling_adds_up_warehouses_where_their_days_are(spark, monkeypatch):
    """A shuffle of days by product would go to the session's few partitions, however many days there are."""
    monkeypatch.setattr(columns, "PARTITION_ROWS", 100)
    opening = b.opening(spark, *[dict(product_id=f"P{i}", warehouse_id=w, opening_units=5) for i in range(20) for w in "AB"])
    pooled = stock_audit.stock_pooling_benefit(opening, b.sales(spark), b.orders(spark), F.broadcast(b.products(spark)),
                                               dt.date(2024, 1, 1), dt.date(2024, 2, 19))
    assert pooled.rdd.getNumPartitions() == 40 and pooled.count() == 20
    plan = pooled._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(product_id#\d+, date#\d+, \d+\)", plan)
