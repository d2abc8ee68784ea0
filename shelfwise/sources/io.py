"""Loading, storing and reporting: the jobs' sources and sinks.

``ingest_tables`` loads a folder of raw files into stored Parquet tables
(rerunnable: every write overwrites), ``save_report``/``read_report`` keep
small result frames as JSON, and ``run_sql`` runs a user's SQL with bound
parameters over the registered tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schemas import DEDUP_COLUMNS, TABLE_SCHEMAS
from shelfwise.sources.tables import Tables, find_source, read_csv, read_parquet


def write_table(df: DataFrame, folder: str, name: str, formats=("parquet", "csv")) -> dict[str, str]:
    """Overwrite ``df`` as ``<folder>/<format>/<name>`` in each format; returns the paths."""
    paths = {}
    for fmt in formats:
        path = f"{folder.rstrip('/')}/{fmt}/{name}"
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.format(fmt).save(path)
        paths[fmt] = path
    return paths


def store_table(spark: SparkSession, df: DataFrame, database: str, name: str, folder: str) -> DataFrame:
    """Write ``df`` as the catalog table ``database.name`` stored under ``folder`` (overwriting).

    Returns the stored table read back, which also cuts the lineage of ``df``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder.rstrip('/')}/catalog'")
    (df.write.mode("overwrite").format("parquet").option("path", f"{folder.rstrip('/')}/{name}")
     .saveAsTable(f"{database}.{name}"))
    return spark.table(f"{database}.{name}")


# Rows of a stored table's bucket.  One task sorts a whole bucket in memory, whatever little space its rows take once compressed.
BUCKET_ROWS = 2_000_000


def ingest_tables(spark: SparkSession, source: str, target: str, names=tuple(TABLE_SCHEMAS),
                  database: str | None = None, buckets: int | None = None) -> DataFrame:
    """Load each table (Parquet wins over CSV, missing ones skipped) into stored tables.

    Each table is cast to its declared schema, written as Parquet (the
    stored table) and as headered CSV, both overwriting earlier runs, and
    every row is kept.  Without ``database`` a stored table is registered as
    a temporary view of its own name.  With ``database`` it becomes a catalog
    table ``database.name`` (see ``StoredTables``), and each fact table is
    bucketed on the columns that identify its copies, so every later report
    de-duplicates it without a shuffle.  A table gets ``buckets`` buckets, or
    one for each ``BUCKET_ROWS`` of its rows, each written as one file.
    Returns one row per loaded table with the rows stored and the source
    format; a folder without any table is an error.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{target.rstrip('/')}/catalog'")
    rows = []
    for name in names:
        found = find_source(source, name, spark)
        if found is None:
            continue
        path, fmt = found
        schema = TABLE_SCHEMAS[name]
        df = read_parquet(spark, path, schema) if fmt == "parquet" else read_csv(spark, path, schema)
        stored_path = f"{target.rstrip('/')}/parquet/{name}"
        if database:
            keys = DEDUP_COLUMNS.get(name)
            if keys:
                count = buckets or -(-df.count() // BUCKET_ROWS) or 1
                writer = df.repartition(count, *keys).write.bucketBy(count, *keys)
            else:
                writer = df.write
            writer.mode("overwrite").format("parquet").option("path", stored_path).saveAsTable(f"{database}.{name}")
            stored = spark.table(f"{database}.{name}")
        else:
            write_table(df, target, name, formats=("parquet",))
            stored = spark.read.schema(schema).parquet(stored_path)
            stored.createOrReplaceTempView(name)
        write_table(stored, target, name, formats=("csv",))
        rows.append((name, stored.count(), fmt))
    if not rows:
        raise FileNotFoundError(f"no table found in {source}")
    return spark.createDataFrame(rows, "table_name string, row_count bigint, source_format string")


def table_counts(tables: Tables, names=tuple(TABLE_SCHEMAS)) -> DataFrame:
    """Row count of each stored table, every row counted."""
    parts = [tables.raw(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"),
                                                                          "row_count")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Rows as stored per table (every table present as Parquet).
TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_SCHEMAS)

# What a load of a folder of Parquet files reports.
INGEST_PARQUET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, 'parquet' AS source_format FROM {name}"
    for name in TABLE_SCHEMAS)


def register_tables(tables: Tables, names=tuple(TABLE_SCHEMAS)) -> None:
    """Register each table that is there as a temporary view under its own name."""
    present = [name for name in names if tables.has(name)]
    if not present:
        raise FileNotFoundError(f"no table found in {tables.folder}")
    for name in present:
        tables.raw(name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: Tables, text: str, **params) -> DataFrame:
    """Run ``text`` over the registered tables with named parameters (``:name``)."""
    register_tables(tables)
    return spark.sql(text, args=params or None)


def save_report(df: DataFrame, path: str) -> str:
    """Write a small report frame as JSON lines (one file), overwriting."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON report back under the schema it was written with."""
    return spark.read.schema(schema).json(path)
