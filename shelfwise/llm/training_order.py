"""Token sequences in a fixed random order of training, in shards of fixed stride.

Every sequence gets a global slot from a keyed permutation, so the order is
random, repeatable and needs no sort of random numbers.  A shard holds a fixed
number of consecutive slots and a record a fixed number of bytes: slot n is
record ``n % stride`` of shard ``n // stride``.  A reader resumes at any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored
from shelfwise.llm.shingles import constants, mixed
from shelfwise.llm.tokens import END_OF_DOCUMENT, encoder

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
ROUNDS = 4
# Ids are written in two bytes.
MOST_ID = (1 << 16) - 1


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of ``places`` under a permutation of 0 to ``size`` - 1.

    A Feistel network permutes the next power of four; a result beyond ``size``
    is permuted again until it falls inside, which keeps the map one-to-one.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = constants(ROUNDS, key)
    slots = np.asarray(places).astype(np.uint64)
    todo = np.arange(len(slots))
    while len(todo):
        left, right = slots[todo] >> half, slots[todo] & mask
        for k in keys:
            left, right = right, left ^ (mixed(right * np.uint64(0x9E3779B97F4A7C15) + k) & mask)
        slots[todo] = (left << half) | right
        todo = todo[slots[todo] >= size]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, tokens: int) -> DataFrame:
    """Each document's ids and end mark in pieces of at most ``tokens``, two little-endian bytes an id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            owners, pieces, parts = [], [], []
            for owner, text in enumerate(batch.column("text")):
                ids = np.append(np.frombuffer(encode(text.as_py()), dtype="<u4"), END_OF_DOCUMENT)
                if ids.max() > MOST_ID:
                    raise ValueError(f"two bytes hold ids up to {MOST_ID}; the vocabulary has larger ones")
                ids = ids.astype("<u2").tobytes()
                for piece, start in enumerate(range(0, len(ids), 2 * tokens)):
                    owners.append(owner)
                    pieces.append(piece)
                    parts.append(ids[start:start + 2 * tokens])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners, pa.int32())), pa.array(pieces, pa.int32()),
                                              pa.array(parts, pa.binary())], names=["doc_id", "piece", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, ids binary")


def training_order(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS, stride: int = SHARD_SEQUENCES, key: int = 1) -> DataFrame:
    """All sequences with their slots, partitioned by shard and sorted by slot.

    Columns: shard, slot, doc_id, piece, length (ids before the padding), ids
    (``tokens`` ids of two bytes, padded with 0).  Null and empty texts give
    their end mark alone; rows that repeat a doc_id are separate documents.
    """
    rows = stored(token_sequences(docs, vocabulary, tokens), "sequences")
    numbered = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    before = F.sum("count").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = stored(numbered.groupBy("file").count().select("file", "count", F.coalesce(before, F.lit(0)).alias("before")), "sequence-files")
    size = files.agg(F.sum("count")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(places: pd.Series) -> pd.Series:
        return pd.Series(permuted(places.to_numpy(), size, key))

    placed = (numbered.join(files, "file").withColumn("slot", slot(F.col("before") + F.col("row")))
              .withColumn("shard", F.floor(F.col("slot") / stride)))
    # One task per shard, so that a task's rows do not grow with the table.
    return (placed.repartitionByRange(max(1, -(-size // stride)), "shard").sortWithinPartitions("shard", "slot")
            .select("shard", "slot", "doc_id", "piece", (F.octet_length("ids") / 2).cast("int").alias("length"),
                    F.rpad("ids", 2 * tokens, F.lit(b"\0")).alias("ids")))


def write_shards(order: DataFrame, path: str) -> DataFrame:
    """Write one file per shard, in order of slots, and return the table read back.

    A task that is run again replaces its own output only.
    """
    order.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return order.sparkSession.read.schema(order.schema).parquet(path).select(order.columns)


def resume(shards: DataFrame, slot: int, stride: int = SHARD_SEQUENCES) -> DataFrame:
    """The sequences from ``slot`` on, reading no shard before its own."""
    return shards.where((F.col("shard") >= slot // stride) & (F.col("slot") >= slot))
