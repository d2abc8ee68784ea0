"""Streaming jobs: final tables equal the batch results, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from builders import money, sales
from oracle import compare, duck
from shelfwise.operators import revenue, stock
from shelfwise.sources.tables import Tables
from shelfwise.streaming import feeds


def _split_feed(src: str, dest: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in recorded_at order (the order lines reach the feed)."""
    table = pq.read_table(src)
    order = pc.sort_indices(table, sort_keys=[("recorded_at", "ascending")]) if "recorded_at" in \
        table.column_names else pc.sort_indices(table, sort_keys=[("date", "ascending")])
    table = table.take(order)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _run(query) -> None:
    query.awaitTermination()


def test_ingest_survives_restart(spark, sf0001, scratch):
    feed_all = os.path.join(scratch, "all")
    parts = _split_feed(os.path.join(sf0001, "sales_records.parquet"), feed_all, 6)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    sales_t, quarantine, ckpt = (os.path.join(scratch, n) for n in ("sales", "quarantine", "ckpt"))
    for p in parts[:3]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    _run(feeds.ingest_sales_stream(spark, feed, sales_t, quarantine, ckpt, files_per_batch=1))
    for p in parts[3:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    _run(feeds.ingest_sales_stream(spark, feed, sales_t, quarantine, ckpt, files_per_batch=1))
    _run(feeds.ingest_sales_stream(spark, feed, sales_t, quarantine, ckpt, files_per_batch=1))
    got = feeds.read_ingested(spark, sales_t)
    problems = compare(got, duck(sf0001), feeds.VALID_SALES_SQL)
    assert not problems, problems
    bad = feeds.read_ingested(spark, quarantine)
    all_rows = spark.read.parquet(os.path.join(sf0001, "sales_records.parquet"))
    assert got.count() + bad.distinct().count() == all_rows.distinct().count()


def test_ingest_replayed_batch_is_idempotent(spark, sf0001, scratch):
    feed = os.path.join(scratch, "feed")
    _split_feed(os.path.join(sf0001, "sales_records.parquet"), feed, 2)
    sales_t, quarantine, ckpt = (os.path.join(scratch, n) for n in ("sales", "quarantine", "ckpt"))
    _run(feeds.ingest_sales_stream(spark, feed, sales_t, quarantine, ckpt, files_per_batch=1))
    first = Counter(map(tuple, feeds.read_ingested(spark, sales_t).collect()))
    # Forget the last commit, as if the job died after writing batch 1: the batch is replayed.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(feeds.ingest_sales_stream(spark, feed, sales_t, quarantine, ckpt, files_per_batch=1))
    assert Counter(map(tuple, feeds.read_ingested(spark, sales_t).collect())) == first


def test_daily_revenue_stream_equals_batch(spark, sf0001, scratch):
    feed = os.path.join(scratch, "feed")
    _split_feed(os.path.join(sf0001, "sales_records.parquet"), feed, 5)
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    _run(feeds.daily_revenue_stream(spark, feed, table, ckpt, files_per_batch=2))
    _run(feeds.daily_revenue_stream(spark, feed, table, ckpt, files_per_batch=2))
    problems = compare(feeds.read_daily_revenue(spark, table), duck(sf0001), revenue.DAILY_REVENUE_SQL)
    assert not problems, problems


def test_alert_stream_equals_batch(spark, sf0001, scratch):
    feed = os.path.join(scratch, "feed")
    _split_feed(os.path.join(sf0001, "inventory_snapshots.parquet"), feed, 4)
    table, ckpt = os.path.join(scratch, "stock"), os.path.join(scratch, "ckpt")
    _run(feeds.reorder_alert_stream(spark, feed, table, ckpt, files_per_batch=1))
    problems = compare(feeds.read_alerts(spark, table, Tables(spark, sf0001).products), duck(sf0001),
                       stock.REORDER_ALERTS_SQL)
    assert not problems, problems
    # The newest state holds one row per key, not one per key and batch.
    assert feeds.read_stock_state(spark, table).groupBy("product_id", "warehouse_id").count().where("count > 1").isEmpty()


def _late_feed(spark, feed: str) -> list:
    """Four files of made-up lines: one a year ahead first, then late ones, and a copy resent months later."""
    def line(n, date, recorded):
        return dict(product_id=f"P{n}", date=date, units_sold=n, recorded_at=dt.datetime.combine(recorded, dt.time(12)))

    ahead = line(1, dt.date(2025, 6, 1), dt.date(2024, 6, 1))
    late = line(2, dt.date(2024, 4, 2), dt.date(2024, 6, 1))
    later = line(3, dt.date(2023, 1, 5), dt.date(2024, 1, 1))
    wrong = dict(line(4, dt.date(2024, 6, 1), dt.date(2024, 2, 1)), profit=money(1))
    untyped = dict(line(5, dt.date(2024, 6, 2), dt.date(2024, 6, 2)), customer_type=None)
    files = [[ahead, untyped], [late, wrong, late], [later, ahead], [wrong, later, untyped]]
    for n, rows in enumerate(files):
        sales(spark, *rows).coalesce(1).write.parquet(os.path.join(feed, f"part={n}"))
    return [ahead, late, later, untyped]


def test_streams_keep_lines_however_late(spark, scratch):
    feed = os.path.join(scratch, "feed")
    valid = _late_feed(spark, feed)
    paths = [os.path.join(scratch, n) for n in ("sales", "quarantine", "ckpt", "daily", "ckpt2")]
    pattern = os.path.join(feed, "part=*")
    _run(feeds.ingest_sales_stream(spark, pattern, *paths[:3], files_per_batch=1))
    got = feeds.read_ingested(spark, paths[0])
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, sales(spark, *valid).collect()))
    assert [r.product_id for r in feeds.read_ingested(spark, paths[1]).collect()] == ["P4"]
    _run(feeds.daily_revenue_stream(spark, pattern, *paths[3:], files_per_batch=1))
    assert {r.date: (r.units, r.lines) for r in feeds.read_daily_revenue(spark, paths[3]).collect()} == {
        dt.date(2025, 6, 1): (1, 1), dt.date(2024, 4, 2): (2, 1), dt.date(2023, 1, 5): (3, 1),
        dt.date(2024, 6, 1): (4, 1), dt.date(2024, 6, 2): (5, 1)}


def test_streams_equal_batch_in_any_file_order(spark, data_root, scratch):
    """The feed in its stored order, which is not the order of arrival, with a stop and restart."""
    odd = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(odd, "sales_records.parquet"))
    feed, step = os.path.join(scratch, "feed"), -(-table.num_rows // 4)
    os.makedirs(feed)
    paths = [os.path.join(scratch, n) for n in ("sales", "quarantine", "ckpt", "daily", "ckpt2")]
    for first in (0, 2):
        for n in (first, first + 1):
            pq.write_table(table.slice(n * step, step), os.path.join(feed, f"{n}.parquet"))
        _run(feeds.ingest_sales_stream(spark, feed, *paths[:3], files_per_batch=1))
        _run(feeds.daily_revenue_stream(spark, feed, *paths[3:], files_per_batch=1))
    problems = compare(feeds.read_ingested(spark, paths[0]), duck(odd), feeds.VALID_SALES_SQL)
    problems = problems or compare(feeds.read_daily_revenue(spark, paths[3]), duck(odd), revenue.DAILY_REVENUE_SQL)
    assert not problems, problems


def test_nanosecond_feed(spark, sf0001, scratch):
    table = pq.read_table(os.path.join(sf0001, "sales_records.parquet"))
    i = table.schema.get_field_index("recorded_at")
    table = table.set_column(i, "recorded_at", table.column(i).cast(pa.timestamp("ns", tz="UTC")))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    pq.write_table(table, os.path.join(feed, "0.parquet"), version="2.6")
    paths = [os.path.join(scratch, n) for n in ("sales", "quarantine", "ckpt")]
    _run(feeds.ingest_sales_stream(spark, feed, *paths))
    problems = compare(feeds.read_ingested(spark, paths[0]), duck(sf0001), feeds.VALID_SALES_SQL)
    assert not problems, problems


def test_live_ledger_is_the_same_however_the_feeds_are_cut(spark, sf0001, scratch):
    from shelfwise.operators import ledger
    from shelfwise.streaming import live_ledger

    t = Tables(spark, sf0001)
    parts = {}
    for name, column in (("sales_records", "recorded_at"), ("purchase_orders", "order_date")):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        table = table.take(pc.sort_indices(table, sort_keys=[(column, "ascending")]))
        folder, step = os.path.join(scratch, name), -(-table.num_rows // 3)
        os.makedirs(folder)
        parts[name] = [(os.path.join(folder, f"part-{i}.parquet"), table.slice(i * step, step)) for i in range(3)]
    feeds_at = [os.path.join(scratch, name) for name in parts]
    # First two thirds of the sales and no orders, then the rest after a restart, then nothing new.
    for wave in ([*parts["sales_records"][:2]], [parts["sales_records"][2], *parts["purchase_orders"]], []):
        for path, rows in wave:
            pq.write_table(rows, path)
        _run(live_ledger.inventory_ledger_stream(spark, *feeds_at, t.opening, t.products, os.path.join(scratch, "ledger"), os.path.join(scratch, "ckpt"), 1))
    got = live_ledger.read_ledger(spark, os.path.join(scratch, "ledger"), t.products)
    want = ledger.rebuild_snapshots(t.opening, t.sales, t.orders, t.products).select(got.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_live_ledger_holds_no_sales_lines_in_memory(spark, sf0001, scratch):
    """Its state grows with keys and orders, however many lines are sold."""
    from shelfwise.streaming import live_ledger

    t = Tables(spark, sf0001)
    query = live_ledger.inventory_ledger_stream(spark, *[feeds._feed_path(sf0001, n) for n in ("sales_records", "purchase_orders")], t.opening, t.products,
                                                os.path.join(scratch, "ledger"), os.path.join(scratch, "ckpt"))
    _run(query)
    held = max(sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress)
    assert 0 < held <= t.opening.count() + t.orders.count() < t.sales.count()
