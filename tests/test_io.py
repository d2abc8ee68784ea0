"""Sources and sinks: Parquet over CSV, skipped tables, rerunnable loads, JSON reports, SQL."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import pytest

from shelfwise.plans import jobs, reports
from shelfwise.sources import io
from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.sources.tables import Tables


def test_ingest_prefers_parquet_and_skips_missing(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    shutil.copy(os.path.join(sf0001, "products.parquet"), src)
    shutil.copy(os.path.join(sf0001, "suppliers.parquet"), src)
    # The same suppliers as CSV must lose to the Parquet file; events only exist as CSV.
    raw = Tables(spark, sf0001)
    raw.suppliers.write.csv(os.path.join(src, "suppliers.csv"), header=True)
    raw.events.write.csv(os.path.join(src, "external_events.csv"), header=True)
    out = os.path.join(scratch, "out")
    first = {r.table_name: r for r in io.ingest_tables(spark, src, out).collect()}
    assert set(first) == {"products", "suppliers", "external_events"}
    assert first["suppliers"].source_format == "parquet"
    assert first["external_events"].source_format == "csv"
    assert first["external_events"].row_count == raw.events.count()
    stored = spark.table("external_events")
    assert stored.schema == TABLE_SCHEMAS["external_events"]
    assert stored.filter("date IS NULL").count() == 0
    again = {r.table_name: r.row_count for r in io.ingest_tables(spark, src, out).collect()}
    assert again == {k: v.row_count for k, v in first.items()}
    assert spark.read.csv(os.path.join(out, "csv", "products"), header=True).count() == raw.products.count()


def test_ingest_keeps_repeats(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    rows = {r.table_name: r.row_count for r in io.ingest_tables(spark, odd, scratch).collect()}
    t = Tables(spark, odd)
    assert rows["sales_records"] == t.sales.count() > t.sales.distinct().count()


def test_report_round_trip(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    row = reports.baseline_metrics(t.snapshots, t.sales, t.orders, t.products)
    path = io.save_report(row, os.path.join(scratch, "kpis"))
    back = io.read_report(spark, path, row.schema)
    assert back.collect() == row.collect()


def test_run_sql_binds_parameters(spark, sf0001):
    t = Tables(spark, sf0001)
    got = io.run_sql(spark, t, "SELECT count(*) AS n FROM sales_records WHERE date < :d", d=dt.date(2023, 6, 1))
    assert got.collect()[0].n == t.sales.filter("date < DATE'2023-06-01'").count()


def test_table_counts_count_every_row(spark, data_root):
    odd = os.path.join(data_root, "odd")
    counts = {r.table_name: r.row_count for r in jobs.table_counts(spark, odd).collect()}
    assert len(counts) == 9
    assert counts["purchase_orders"] == spark.read.parquet(os.path.join(odd, "purchase_orders.parquet")).count()


def test_bucketed_store_removes_the_dedup_shuffle(spark, sf0001, scratch):
    from shelfwise.operators import revenue, stock
    from shelfwise.sources.tables import StoredTables

    db = "supply_test_" + os.path.basename(scratch).replace("-", "_")
    rows = {r.table_name: r.row_count for r in io.ingest_tables(spark, sf0001, scratch, database=db,
                                                                 buckets=4).collect()}
    raw = Tables(spark, sf0001)
    stored = StoredTables(spark, db)
    assert rows["sales_records"] == raw.sales.count()

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    fast, slow = revenue.daily_revenue(stored.sales), revenue.daily_revenue(raw.sales)
    assert exchanges(fast) == exchanges(slow) - 1
    assert sorted(fast.collect()) == sorted(slow.collect())
    snaps_fast, snaps_slow = stock.stockouts_by_warehouse(stored.snapshots), stock.stockouts_by_warehouse(raw.snapshots)
    assert exchanges(snaps_fast) == exchanges(snaps_slow) - 1
    assert sorted(snaps_fast.collect()) == sorted(snaps_slow.collect())


def test_buckets_follow_the_number_of_rows(spark, sf0001, scratch, monkeypatch):
    """Snapshots compress to a few bytes a row, but a task that sorts a bucket holds them whole."""
    db = "supply_rows_" + os.path.basename(scratch).replace("-", "_")
    monkeypatch.setattr(io, "BUCKET_ROWS", 10_000, raising=False)
    rows = io.ingest_tables(spark, sf0001, scratch, names=("inventory_snapshots",), database=db).first().row_count
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {db}.inventory_snapshots").collect()}
    assert int(details["Num Buckets"]) == -(-rows // 10_000) > 1


def test_nanosecond_timestamps_from_pandas(spark, sf0001, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from shelfwise.sources.tables import read_table

    # The sales feed rewritten as pandas does by default: recorded_at in nanoseconds.
    table = pq.read_table(os.path.join(sf0001, "sales_records.parquet"))
    i = table.schema.get_field_index("recorded_at")
    table = table.set_column(i, "recorded_at", table.column(i).cast(pa.timestamp("ns", tz="UTC")))
    pq.write_table(table, os.path.join(scratch, "sales_records.parquet"), version="2.6")
    got = read_table(spark, scratch, "sales_records")
    want = Tables(spark, sf0001).sales
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_listing_probe(spark, sf0001):
    from shelfwise.sources.tables import listed

    assert listed(spark, os.path.join(sf0001, "products.parquet"))
    assert not listed(spark, os.path.join(sf0001, "no_such_table.parquet"))


def test_reports_over_stored_tables_equal_raw(spark, data_root, scratch):
    from shelfwise.operators import ledger, procurement, stock
    from shelfwise.plans import reports
    from shelfwise.sources.tables import StoredTables

    odd = os.path.join(data_root, "odd")
    db = "supply_odd_" + os.path.basename(scratch).replace("-", "_")
    io.ingest_tables(spark, odd, scratch, database=db, buckets=3)
    raw, stored = Tables(spark, odd), StoredTables(spark, db)
    for build in (lambda t: reports.baseline_metrics(t.snapshots, t.sales, t.orders, t.products),
                  lambda t: procurement.consolidation_waste(t.orders),
                  lambda t: stock.reorder_alerts(t.snapshots, t.products),
                  lambda t: ledger.lost_sales(ledger.rebuild_snapshots(t.opening, t.sales, t.orders, t.products))):
        # Compared as multisets of collected rows (small results).
        assert Counter(map(tuple, build(raw).collect())) == Counter(map(tuple, build(stored).collect()))


def test_csv_columns_are_matched_by_name(spark, scratch):
    """Reordered and extra columns keep their values apart; a missing one is null."""
    from shelfwise.sources.schemas import TABLE_SCHEMAS
    from shelfwise.sources.tables import read_csv

    path = os.path.join(scratch, "opening_stock.csv")
    with open(path, "w") as out:
        out.write("warehouse_id,note,product_id\nWH-EAST,x,USB-00000001\n")
    row = read_csv(spark, path, TABLE_SCHEMAS["opening_stock"]).first()
    assert (row.product_id, row.warehouse_id, row.opening_units) == ("USB-00000001", "WH-EAST", None)


def test_sql_over_the_tables_that_exist(spark, sf0001, scratch):
    shutil.copy(os.path.join(sf0001, "sales_records.parquet"), scratch)
    got = io.run_sql(spark, Tables(spark, scratch), "SELECT count(*) AS n FROM sales_records")
    assert got.first().n == Tables(spark, sf0001).sales.count()
    with pytest.raises(FileNotFoundError):
        io.run_sql(spark, Tables(spark, os.path.join(scratch, "nothing")), "SELECT 1")


def test_a_bucket_is_one_file_and_a_rerun_replaces_it(spark, sf0001, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    Tables(spark, sf0001).sales.repartition(6).write.parquet(os.path.join(src, "sales_records.parquet"))
    db = "supply_files_" + os.path.basename(scratch).replace("-", "_")
    for _ in range(2):
        io.ingest_tables(spark, src, out, database=db, buckets=4)
        files = [f for f in os.listdir(os.path.join(out, "parquet", "sales_records")) if f.endswith(".parquet")]
        assert len(files) == 4
