"""Helpers shared by the corpus operations: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    The rows are then fixed: a lost executor costs no recomputation, and
    values such as generated row numbers cannot change between uses.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def body(text: str | Column = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def pick_rows(docs: DataFrame, chosen: DataFrame, digest: Column) -> DataFrame:
    """One row of ``docs``, with all its columns, for each (doc_id, digest) of ``chosen``.

    ``digest`` is computed from the text, so rows that repeat a doc_id with
    another text are told apart.  Rows that repeat both are rare; only those
    are shuffled again to leave one of each.
    """
    rows = docs.select("doc_id", digest.alias("digest"), F.struct("*").alias("row"))
    repeated = stored(rows.groupBy("doc_id", "digest").count().where("count > 1").withColumnsRenamed({"doc_id": "id", "digest": "code"}),
                      "repeated-rows")
    chosen = chosen.toDF("id", "code")
    chosen = (chosen.join(repeated, chosen["id"].eqNullSafe(repeated["id"]) & (chosen["code"] == repeated["code"]), "left")
              .select(chosen["id"], chosen["code"], F.col("count").isNotNull().alias("again")))
    found = rows.join(chosen, rows["doc_id"].eqNullSafe(chosen["id"]) & (rows["digest"] == chosen["code"]))
    return (found.where("not again").unionByName(found.where("again").dropDuplicates(["doc_id", "digest"]))
            .select("row.*"))
