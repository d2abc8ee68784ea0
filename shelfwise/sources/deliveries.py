"""Sales files loaded once each, as they are delivered.

A store folder holds the sales table and a record of the deliveries loaded.  A
load writes a new version of every sale month it brings lines for and then notes
these months in the record, which names the current version of each.  A load
that fails half-way has noted nothing and is simply done again.  Other months
are neither read nor written.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import MONEY_SUM
from shelfwise.sources.schemas import SALES_RECORDS
from shelfwise.sources.tables import read_parquet

# A sales line as it is stored, with the day on which it arrived (UTC).
STORED_LINES = T.StructType([*SALES_RECORDS, T.StructField("arrival_day", T.DateType())])

RECORD = T.StructType([T.StructField("load", T.LongType()), T.StructField("delivery", T.StringType()), T.StructField("load_month", T.DateType()),
                       T.StructField("sale_month", T.DateType()), T.StructField("lines_added", T.LongType()),
                       T.StructField("revenue_before", MONEY_SUM), T.StructField("revenue_after", MONEY_SUM)])


def deliveries(spark: SparkSession, folder: str) -> list[str]:
    """The deliveries in ``folder`` in order of their names: its files and subfolders, by a file listing."""
    root = folder.rstrip("/") + "/"
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder)
    except AnalysisException:
        return []
    name = F.split(F.element_at(F.split("path", F.lit("\\Q" + root + "\\E")), -1), "/")[0]
    return sorted(row.name for row in files.select(name.alias("name")).distinct().collect())


def load_record(spark: SparkSession, store: str) -> DataFrame:
    """What each load changed: lines added and revenue before and after per sale month (none for an empty delivery)."""
    try:
        return spark.read.schema(RECORD).parquet(f"{store}/record")
    except AnalysisException:
        return spark.createDataFrame([], RECORD)


def _versions(record: list[Row]) -> dict[dt.date, Row]:
    """The newest note of each sale month."""
    return {row.sale_month: row for row in sorted(record, key=lambda r: r.load) if row.sale_month}


def _read_months(spark: SparkSession, store: str, versions: list[Row]) -> DataFrame:
    """The stored lines of these versions of months; nothing else is opened."""
    paths = [f"{store}/sales/load={row.load}/month={row.sale_month}" for row in versions]
    return spark.read.schema(STORED_LINES).parquet(*paths) if paths else spark.createDataFrame([], STORED_LINES)


def stored_sales(spark: SparkSession, store: str) -> DataFrame:
    """The sales table: the newest version of every month."""
    return _read_months(spark, store, list(_versions(load_record(spark, store).collect()).values())).drop("arrival_day")


def load_delivery(spark: SparkSession, folder: str, delivery: str, store: str) -> None:
    """Add one delivery's lines to the months they were sold in; identical lines are stored once.

    Copies of a line arrive on the same day, so only stored lines that arrived on
    days of this delivery are compared with its lines; the others of a rewritten
    month are copied as they are.
    """
    record = load_record(spark, store).collect()
    number, versions = 1 + max((row.load for row in record), default=0), _versions(record)
    month = F.trunc("date", "month").alias("month")
    arrival = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    lines = read_parquet(spark, f"{folder.rstrip('/')}/{delivery}", SALES_RECORDS).filter("date is not null")
    brought = {row.month: row for row in lines.groupBy(month).agg(F.min(arrival).alias("first"), F.max(arrival).alias("last")).collect()}
    old = {m: versions[m] for m in brought if m in versions}
    before = _read_months(spark, store, list(old.values()))
    notes = []
    if brought:
        first, last = min(row.first for row in brought.values()), max(row.last for row in brought.values())
        day = F.col("arrival_day")
        near = before.filter(day.between(F.lit(first), F.lit(last)) | day.isNull()).withColumn("brought", F.lit(False))
        far = before.filter((day < F.lit(first)) | (day > F.lit(last))).withColumn("brought", F.lit(False))
        names = SALES_RECORDS.fieldNames()
        fresh = (lines.withColumn("brought", F.lit(True)).unionByName(near.drop("arrival_day"))
                 .repartition("date", "product_id", "warehouse_id").groupBy(*names).agg(F.max("brought").alias("brought")).withColumn("arrival_day", arrival))
        target = f"{store}/sales/load={number}"
        fresh.unionByName(far).withColumn("month", month).write.mode("overwrite").partitionBy("month").parquet(target)
        stored = spark.read.schema(T.StructType([*STORED_LINES, T.StructField("brought", T.BooleanType()), T.StructField("month", T.DateType())])).parquet(target)
        after = {row.month: row for row in stored.groupBy("month").agg(F.count_if("brought").alias("lines"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")).collect()}
        notes = [(number, delivery, first.replace(day=1), m, after[m].lines, old[m].revenue_after if m in old else Decimal(0), after[m].revenue) for m in sorted(brought)]
    notes = notes or [(number, delivery, None, None, 0, None, None)]
    spark.createDataFrame(notes, RECORD).drop("load").coalesce(1).write.mode("overwrite").parquet(f"{store}/record/load={number}")


def load_new_deliveries(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load the deliveries of ``folder`` that ``store`` has not loaded before, one after another; returns the whole record."""
    loaded = {row.delivery for row in load_record(spark, store).select("delivery").distinct().collect()}
    for delivery in deliveries(spark, folder):
        if delivery not in loaded:
            load_delivery(spark, folder, delivery, store)
    return load_record(spark, store).filter("sale_month is not null").select("load_month", "sale_month", "lines_added", "revenue_before", "revenue_after")
