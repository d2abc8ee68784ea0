"""A sample of labelled documents for fitting small classifiers, bounded by its number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import body, stored


def fold(parts: int) -> Column:
    """A document's fold from 0 to ``parts`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """At most ``rows_per_class`` whole texts of either label (0 and 1), drawn by a hash of their ids.

    Returns the columns body and label, stored.  Texts of any length take part;
    they stay on the cluster.  Rows that repeat an id count on their own.
    """
    order = F.xxhash64("doc_id")
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("int").alias("label")).distinct())
    # First about twice the bound by a threshold on the hash, so that no task has to sort all labels.
    drawn = None
    for row in known.groupBy("label").count().collect():
        near = known.where((F.col("label") == row["label"]) & (F.pmod(order, F.lit(1 << 30)) <= (1 << 31) * rows_per_class // row["count"]))
        near = near.orderBy(order, "doc_id").limit(rows_per_class)
        drawn = near if drawn is None else drawn.unionByName(near)
    if drawn is None:
        return docs.sparkSession.createDataFrame([], "body binary, label int")
    texts = docs.select("doc_id", body().alias("body")).join(F.broadcast(drawn), "doc_id")
    return stored(texts.select("body", "label"), "labelled-texts")
