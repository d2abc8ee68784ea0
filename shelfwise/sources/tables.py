"""Reading the source tables under their declared schemas.

``Tables`` binds a folder holding ``<name>.parquet`` (or ``<name>.csv``) files
to lazily read DataFrames.  Nothing is collected; every accessor returns a
plan that Spark prunes and pushes filters into.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import PARTITION_ROWS, spread, unique_rows
from shelfwise.sources.schemas import COPY_KEYS, TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType, nanos: frozenset[str] = frozenset()) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name.

    Strings become dates by ISO text; columns named in ``nanos`` hold
    nanoseconds since the epoch (Parquet ``TIMESTAMP(NANOS)`` read as longs)
    and become microsecond timestamps.
    """
    cols = []
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        if isinstance(field.dataType, T.DateType) and isinstance(present[field.name], T.StringType):
            src = F.to_date(F.trim(src))
        elif field.name in nanos and isinstance(field.dataType, T.TimestampType):
            src = F.timestamp_micros(F.expr(f"`{field.name}` div 1000"))
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(cols)


def _exists(path: str, spark: SparkSession | None = None) -> bool:
    """Whether a path exists here or, by a Spark file listing, on the cluster's default or named file system."""
    if path.startswith("file:"):
        return os.path.exists("/" + path[len("file:"):].lstrip("/"))
    if "://" not in path and os.path.exists(path):
        return True
    return "://" in path if spark is None else listed(spark, path)


def listed(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file listing finds ``path`` (any file system Spark can read)."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(0).collect()
        return True
    except AnalysisException:
        return False


def find_source(folder: str, name: str, spark: SparkSession | None = None) -> tuple[str, str] | None:
    """(path, format) of a table in ``folder``: Parquet wins over CSV."""
    for fmt, ext in (("parquet", ".parquet"), ("csv", ".csv")):
        path = f"{folder.rstrip('/')}/{name}{ext}"
        if _exists(path, spark):
            return path, fmt
    return None


# Physical schemas of Parquet sources already read in this process, with the
# columns that hold nanosecond timestamps.  Inferring a schema runs a small
# Spark job per read; jobs that read the same table many times reuse it.
_FILE_SCHEMAS: dict[str, tuple[T.StructType, frozenset[str]]] = {}

_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def physical_schema(spark: SparkSession, path: str) -> tuple[T.StructType, frozenset[str]]:
    """The file schema of a Parquet table, and its nanosecond-timestamp columns.

    Files written by pandas may store ``TIMESTAMP(NANOS)``, which Spark does
    not read as timestamps.  Such a schema is inferred with those columns as
    longs (the setting is restored at once); reading under that explicit
    schema needs no setting.
    """
    if path in _FILE_SCHEMAS:
        return _FILE_SCHEMAS[path]
    try:
        found = (spark.read.parquet(path).schema, frozenset())
    except Exception as exc:
        if "TIMESTAMP(NANOS" not in str(exc):
            raise
        before = spark.conf.get(_NANOS_AS_LONG, None)
        spark.conf.set(_NANOS_AS_LONG, "true")
        try:
            as_longs = spark.read.parquet(path).schema
        finally:
            if before is None:
                spark.conf.unset(_NANOS_AS_LONG)
            else:
                spark.conf.set(_NANOS_AS_LONG, before)
        longs = frozenset(f.name for f in as_longs.fields if isinstance(f.dataType, T.LongType))
        found = (as_longs, longs)
    _FILE_SCHEMAS[path] = found
    return found


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table cast to ``schema`` (its physical schema is inferred once per path)."""
    physical, nanos = physical_schema(spark, path)
    timestamps = frozenset(f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType))
    return conform(spark.read.schema(physical).parquet(path), schema, nanos & timestamps)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV; under ``schema`` when given, matched by column name, else with inferred types."""
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True)
    return conform(spark.read.csv(path, header=True), schema)


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A table of ``folder`` (Parquet, else CSV) under ``schema`` or its declared one."""
    found = find_source(folder, name, spark)
    if found is None:
        raise FileNotFoundError(f"no parquet or csv for table {name!r} in {folder}")
    path, fmt = found
    schema = schema or TABLE_SCHEMAS[name]
    return read_parquet(spark, path, schema) if fmt == "parquet" else read_csv(spark, path, schema)


class Tables:
    """The source tables of one folder, read lazily under declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._raw: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as stored: every row, repeats included."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.folder, name)
        return self._raw[name]

    def has(self, name: str) -> bool:
        """Whether the table is there."""
        return name in self._raw or find_source(self.folder, name, self.spark) is not None

    def unique(self, name: str) -> DataFrame:
        """The table with identical repeated rows counted once."""
        return unique_rows(self.raw(name), COPY_KEYS.get(name))

    def dealt(self, name: str) -> DataFrame:
        """A fact table, every row, with copies in the same partition where the table is large.

        De-duplication begins in the task that holds the rows.  Files may pack
        very many rows into little space, so there it would hash far more of
        them at once than in a partition of limited size.
        """
        raw = self.raw(name)
        if name not in self._rows:
            self._rows[name] = raw.count()
        rows = self._rows[name]
        return spread(raw, "date", "product_id", "warehouse_id", rows=rows) if rows > PARTITION_ROWS else raw

    # Short names for the tables as stored, the sales feed dealt for its de-duplication.
    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def suppliers(self) -> DataFrame:
        return self.raw("suppliers")

    @property
    def warehouses(self) -> DataFrame:
        return self.raw("warehouses")

    @property
    def events(self) -> DataFrame:
        return self.raw("external_events")

    @property
    def sales(self) -> DataFrame:
        return self.dealt("sales_records")

    @property
    def snapshots(self) -> DataFrame:
        return self.raw("inventory_snapshots")

    @property
    def orders(self) -> DataFrame:
        return self.raw("purchase_orders")

    @property
    def quotes(self) -> DataFrame:
        return self.raw("supplier_quotes")

    @property
    def opening(self) -> DataFrame:
        return self.raw("opening_stock")


class StoredTables(Tables):
    """The source tables as catalog tables ``database.name`` written by ``ingest_tables``.

    They already carry the declared schemas.  When they were stored bucketed
    on their de-duplication columns, Spark reads each bucket as one partition
    and the de-duplication of every report runs without a shuffle.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)
        self.database = database

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self.spark.table(f"{self.database}.{name}")
        return self._raw[name]

    def dealt(self, name: str) -> DataFrame:
        """The table as stored: its buckets hold the copies together."""
        return self.raw(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the session knows it.  Only a local
    session without that setting gets a fresh local folder; on a cluster the
    setting is required, since executors cannot share a machine-local folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session exposes only its configuration.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared folder for one run's outputs."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
