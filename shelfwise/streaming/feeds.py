"""Structured Streaming jobs over the sales feed and end-of-day snapshots.

Sinks are folders written per micro-batch with ``foreachBatch``: batch ``n``
always overwrites ``<table>/batch=n`` and looks only at the folders before its
own.  A batch replayed after a failure has the same input (its offsets are
logged before it runs), so rewriting its folder is idempotent; together with
the checkpoint this gives exactly-once tables without a transactional table
format.

No line is ever too late.  A resent line is an identical row, so it carries
the same ``recorded_at``: lines are laid out by their day of arrival, and each
batch is compared with the earlier lines of its own arrival days only.  The
written tables are the streams' whole memory; no watermark drops anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from shelfwise.functions.columns import MONEY_SUM, money_sum
from shelfwise.operators.stock import alerts_from_latest
from shelfwise.sources.schemas import INVENTORY_SNAPSHOTS, SALES_RECORDS
from shelfwise.sources.tables import Tables, conform, physical_schema, run_dir


def read_feed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
              ) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a glob), cast to ``schema`` as batch reads are."""
    try:
        physical, nanos = physical_schema(spark, path)
    except AnalysisException:
        # No file has arrived yet, so there is no file schema to read.
        physical, nanos = schema, frozenset()
    reader = spark.readStream.schema(physical)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    timestamps = frozenset(f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType))
    return conform(reader.parquet(path), schema, nanos & timestamps)


def valid_line() -> F.Column:
    """A sales line is valid when its keys are present, units positive and amounts consistent."""
    units = F.col("units_sold")
    revenue = units * F.col("unit_price")
    cost = units * F.col("unit_cost")
    ok = (F.col("date").isNotNull() & F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
          & (units > 0) & (F.col("revenue") == revenue) & (F.col("cost") == cost)
          & (F.col("profit") == revenue - cost))
    return F.coalesce(ok, F.lit(False))


VALID_SALES_SQL = """
SELECT DISTINCT * FROM sales_records
WHERE date IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL AND units_sold > 0
  AND revenue = units_sold * unit_price AND cost = units_sold * unit_cost
  AND profit = units_sold * unit_price - units_sold * unit_cost
"""


def _batch_path(table: str, batch_id: int | str) -> str:
    return f"{table.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a sink as one DataFrame (with its ``batch`` column)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException:
        # No batch has been written yet: the sink folder does not exist.
        return spark.createDataFrame([], full)


LINE_STORE = T.StructType(SALES_RECORDS.fields + [T.StructField("arrival_day", T.LongType())])


def write_new_lines(lines: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Store the distinct ``lines`` that no earlier batch of ``table`` holds, and return them read back.

    Files are laid out by arrival day, and only the days that occur in ``lines``
    are asked for, so Parquet statistics skip the rest of the table.  Days are
    counted in UTC, so they do not move with the session's time zone.  Identical
    lines meet in the layout's own shuffle and are dropped there.  A day's lines
    of a product lie together, since their ids and prices then take little space.
    """
    spark = lines.sparkSession
    dated = lines.withColumn("arrival_day", F.floor(F.unix_seconds("recorded_at") / 86400))
    earlier = read_batches(spark, table, LINE_STORE).filter(F.col("batch") < batch_id).drop("batch")
    if not earlier.isEmpty():
        days = [row.arrival_day for row in dated.select("arrival_day").distinct().collect()]  # bounded by the calendar
        same_days = F.col("arrival_day").isin([d for d in days if d is not None]) | F.col("arrival_day").isNull()
        dated = dated.subtract(earlier.filter(same_days))
    (dated.repartitionByRange("arrival_day", "recorded_at", "product_id", "warehouse_id").dropDuplicates()
     .sortWithinPartitions("arrival_day", "product_id", "warehouse_id", "date").write.mode("overwrite").parquet(_batch_path(table, batch_id)))
    return read_batches(spark, table, LINE_STORE).filter(F.col("batch") == batch_id).select(lines.columns)


def ingest_sales_stream(spark: SparkSession, feed: str, sales_table: str, quarantine_table: str,
                        checkpoint: str, files_per_batch: int | None = None):
    """Start the ingest stream; it runs until all available feed files are processed.

    Each distinct line is stored once, however late it or its copies arrive:
    valid lines in ``sales_table`` and invalid ones in ``quarantine_table``.
    Restarting with the same checkpoint resumes after the last committed batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_new_lines(batch.filter(valid_line()), sales_table, batch_id)
        write_new_lines(batch.filter(~valid_line()), quarantine_table, batch_id)

    return (read_feed(spark, feed, SALES_RECORDS, files_per_batch).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The sales table written by the ingest stream."""
    return read_batches(spark, table, LINE_STORE).select(SALES_RECORDS.fieldNames())


def daily_revenue_stream(spark: SparkSession, feed: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None):
    """Start the stream that keeps revenue, units and lines per sales date current.

    Each batch stores the lines not seen before under ``<table>/lines`` and
    their sums per sales date under ``<table>/days``; readers add the sums up.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = write_new_lines(batch, f"{table}/lines", batch_id)
        (new.groupBy("date")
         .agg(money_sum("revenue").alias("revenue"), F.sum("units_sold").alias("units"),
              F.count(F.lit(1)).alias("lines"))
         .write.mode("overwrite").parquet(_batch_path(f"{table}/days", batch_id)))

    return (read_feed(spark, feed, SALES_RECORDS, files_per_batch).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


DAILY_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("revenue", MONEY_SUM),
                             T.StructField("units", T.LongType()), T.StructField("lines", T.LongType())])


def read_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The daily revenue table: the sums of all batches added up per sales date."""
    return (read_batches(spark, f"{table}/days", DAILY_SCHEMA).groupBy("date")
            .agg(money_sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("lines").alias("lines")))


STOCK_STATE = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("warehouse_id", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("units_on_hand", T.LongType())])


def read_stock_state(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest state of the alert stream (``before`` a batch, if given): each key's latest snapshot."""
    states = read_batches(spark, table, STOCK_STATE)
    if before is not None:
        states = states.filter(F.col("batch") < before)
    newest = states.agg(F.max("batch")).first()[0]
    return states.filter(F.col("batch") == F.lit(newest)).drop("batch")


def reorder_alert_stream(spark: SparkSession, feed: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None):
    """Start the stream that keeps the latest snapshot of every (product, warehouse).

    Each batch writes the whole state anew, one row per key, so reading it
    costs the same however long the stream has run.  Earlier states stay for
    readers that still use them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = read_stock_state(batch.sparkSession, table, before=batch_id)
        (batch.select(seen.columns).unionByName(seen).groupBy("product_id", "warehouse_id")
         .agg(F.max_by(F.struct("date", "units_on_hand"), "date").alias("s"))
         .select("product_id", "warehouse_id", "s.*")
         .write.mode("overwrite").parquet(_batch_path(table, batch_id)))

    return (read_feed(spark, feed, INVENTORY_SNAPSHOTS, files_per_batch).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, table: str, products: DataFrame) -> DataFrame:
    """The current reorder alerts: keys whose latest stock is below the product's reorder point."""
    return alerts_from_latest(read_stock_state(spark, table), products)


# Jobs over a folder of source tables -------------------------------------------

def _feed_path(folder: str, name: str) -> str:
    """The table that batch jobs read, as a pattern: a stream takes a single file only by pattern."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def streaming_sales_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole sales feed into a de-duplicated sales table; return the table."""
    base = run_dir(spark, "sales_ingest")
    q = ingest_sales_stream(spark, _feed_path(folder, "sales_records"), f"{base}/sales",
                            f"{base}/quarantine", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_ingested(spark, f"{base}/sales")


def streaming_daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole sales feed into the daily revenue table; return the table."""
    base = run_dir(spark, "daily_revenue_stream")
    q = daily_revenue_stream(spark, _feed_path(folder, "sales_records"), f"{base}/daily", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_daily_revenue(spark, f"{base}/daily")


def streaming_reorder_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all snapshots through the alert state; return the current alerts."""
    base = run_dir(spark, "reorder_alert_stream")
    q = reorder_alert_stream(spark, _feed_path(folder, "inventory_snapshots"), f"{base}/stock", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_alerts(spark, f"{base}/stock", Tables(spark, folder).products)
