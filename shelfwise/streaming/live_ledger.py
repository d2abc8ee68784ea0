"""The stock ledger kept current from sales lines and purchase orders read as streams.

Sales lines are first stored once each, however often they are resent; the
stored table, not memory, knows which lines have been seen.  New lines and orders
then run through one query that keeps, per product and warehouse, the movements
of every day of the span as compressed state.  New rows are added to the days they
belong to, however late they come, and the ledger from the first changed day on
is written again.  Sums do not depend on the order of rows, so neither the cut
into batches nor which feed is ahead changes the result.

The table holds a folder per micro-batch; of several versions of a day the newest
counts.  A batch replayed after a failure writes its own folder again.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from shelfwise.operators.demand import SPAN_END, SPAN_START
from shelfwise.operators.ledger import KEY, rebuild_snapshots, stocked_keys
from shelfwise.sources.schemas import PURCHASE_ORDERS, SALES_RECORDS
from shelfwise.sources.tables import Tables, run_dir
from shelfwise.streaming.feeds import _batch_path, _feed_path, read_batches, read_feed, write_new_lines

LEDGER = T.StructType([T.StructField("date", T.DateType()), *[T.StructField(c, T.StringType()) for c in KEY],
                       *[T.StructField(c, T.LongType()) for c in ("units_on_hand", "units_on_order", "receipts", "demand")],
                       T.StructField("stockout", T.IntegerType())])
RECEIPTS, DEMAND, ON_ORDER = range(3)


def movements(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct sales lines and orders as rows of one kind, resent orders left out: a line has a ``date`` only, an order also an ``order_date``."""
    lines = sales.select(*KEY, F.lit(None).cast("date").alias("order_date"), "date", F.col("units_sold").alias("units"))
    placed = orders.dropDuplicates(["order_id"]).select(*KEY, "order_date", F.col("arrival_date").alias("date"), F.col("units_ordered").alias("units"))
    return lines.unionByName(placed)


def ledger_updates(start: dt.date, end: dt.date) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """A function that adds a key's new rows to its state and gives its ledger from the first changed day on."""
    days = np.arange(np.datetime64(start, "D"), np.datetime64(end, "D") + 1)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        moved = np.frombuffer(zlib.decompress(state.get[0]), dtype=np.int64).reshape(3, -1).copy() if state.exists else np.zeros((3, len(days)), dtype=np.int64)
        before, opening = moved.copy(), 0

        def add(kind: int, day: np.ndarray, units: np.ndarray) -> None:
            inside = (day >= 0) & (day < len(days))
            np.add.at(moved[kind], day[inside], units[inside])

        for rows in batches:
            opening = int(rows["opening_units"].iloc[0])
            day = (rows["date"].to_numpy("datetime64[D]") - days[0]).astype(np.int64)
            units, is_order = rows["units"].to_numpy(np.int64), rows["order_date"].notna().to_numpy()
            add(DEMAND, day[~is_order], units[~is_order])
            add(RECEIPTS, day[is_order], units[is_order])
            # An order placed before the span is on order from its first day.
            placed = np.maximum((rows["order_date"][is_order].to_numpy("datetime64[D]") - days[0]).astype(np.int64), 0)
            open_then = placed < day[is_order]
            add(ON_ORDER, placed[open_then], units[is_order][open_then])
            add(ON_ORDER, day[is_order][open_then], -units[is_order][open_then])
        state.update((zlib.compress(moved.tobytes(), 1),))
        changed = np.flatnonzero((moved != before).any(axis=0))
        if len(changed):
            level = opening + np.cumsum(moved[RECEIPTS] - moved[DEMAND])
            on_hand = level - np.minimum(np.minimum.accumulate(level), 0)
            yield pd.DataFrame({"date": days.astype("datetime64[s]"), "product_id": key[0], "warehouse_id": key[1], "units_on_hand": on_hand,
                                "units_on_order": np.cumsum(moved[ON_ORDER]), "receipts": moved[RECEIPTS], "demand": moved[DEMAND],
                                "stockout": (on_hand == 0).astype(np.int32)}).iloc[changed[0]:]

    return update


def inventory_ledger_stream(spark: SparkSession, sales_feed: str, orders_feed: str, opening: DataFrame, products: DataFrame, table: str,
                            checkpoint: str, files_per_batch: int | None = None, start=SPAN_START, end=SPAN_END):
    """Store the new sales lines, then start the ledger's stream, which runs until all lines and orders are processed.

    Both steps resume from ``checkpoint``.  The lines are kept under
    ``<table>/lines`` and the ledger's batches under ``<table>/days``.
    Before the first batch the table holds the opening stock, unmoved, so keys
    without sales or orders have their days too.
    """
    lines, days = f"{table}/lines", f"{table}/days"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_new_lines(batch, lines, batch_id)

    (read_feed(spark, sales_feed, SALES_RECORDS, files_per_batch).writeStream.foreachBatch(store)
     .option("checkpointLocation", f"{checkpoint}/lines").trigger(availableNow=True).start().awaitTermination())
    sales, orders = (read_feed(spark, path, schema, files_per_batch) for path, schema in ((_batch_path(lines, "*"), SALES_RECORDS), (orders_feed, PURCHASE_ORDERS)))
    none = [spark.createDataFrame([], schema) for schema in (SALES_RECORDS, PURCHASE_ORDERS)]
    rebuild_snapshots(opening, *none, products, start, end).select(LEDGER.fieldNames()).write.mode("overwrite").parquet(_batch_path(days, -1))

    rows = movements(sales, orders).join(stocked_keys(opening), KEY)
    changed = rows.groupBy(*KEY).applyInPandasWithState(ledger_updates(start, end), LEDGER, "moved binary", "append", "NoTimeout")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(days, batch_id))

    return changed.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/days").trigger(availableNow=True).start()


def read_ledger(spark: SparkSession, table: str, products: DataFrame) -> DataFrame:
    """The current ledger: the newest version of every key's day, with the product's reorder point."""
    values = [c for c in LEDGER.fieldNames() if c not in (*KEY, "date")]
    newest = (read_batches(spark, f"{table}/days", LEDGER).groupBy(*KEY, "date").agg(F.max_by(F.struct(*values), "batch").alias("v")).select(*KEY, "date", "v.*"))
    points = products.select("product_id", F.col("reorder_point_units").alias("reorder_point"))
    return newest.join(points, "product_id", "left").select("date", *KEY, "units_on_hand", "units_on_order", "reorder_point", "receipts", "demand", "stockout")


def streaming_inventory_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales lines and purchase orders through the live stock ledger; return the ledger."""
    t, base = Tables(spark, folder), run_dir(spark, "live_ledger")
    inventory_ledger_stream(spark, _feed_path(folder, "sales_records"), _feed_path(folder, "purchase_orders"), t.opening, t.products,
                            f"{base}/ledger", f"{base}/_checkpoint").awaitTermination()
    return read_ledger(spark, f"{base}/ledger", t.products)
