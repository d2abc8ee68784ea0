"""Shards of nearly equal size from a k-d tree over document metadata.

The documents are split again and again along the metadata dimension in which
they spread widest, at the weighted median of their sizes, so that a shard
holds documents alike in source, language and length.  Medians come from
distributed histograms: only bucket sums, at most 4,096 a node, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import body, stored

DIMENSIONS = ("source", "lang", "length")
BUCKETS = 4096
# Equal metadata is split by a hash of the document, in this many steps and parts of steps.
TIES = 1024
# Ranges in which the rows of a shard are numbered.
RANGES = 256


def _crossings(rows: DataFrame, place: Column, goals: dict[int, float]) -> dict[int, tuple[int, int, int]]:
    """For each part the place where its running size reaches its goal, the size before it and the size at it."""
    sums = rows.groupBy("leaf", place.alias("place")).agg(F.sum("size").alias("size")).orderBy("leaf", "place").collect()
    found: dict[int, tuple[int, int, int]] = {}
    run: dict[int, int] = {}
    for leaf, at, size in sums:
        before = run.get(leaf, 0)
        run[leaf] = before + size
        if leaf not in found and run[leaf] >= goals[leaf]:
            found[leaf] = (at, before, size)
    return found


def split_evenly(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (with a size and a key in each dimension) with the number of their shard."""
    widths = {0: shards}  # shards that a part still becomes, by the number of its first shard
    rows = rows.withColumn("leaf", F.lit(0))
    while any(n > 1 for n in widths.values()):
        parts = [leaf for leaf, n in widths.items() if n > 1]
        spread = [f(F.floor(F.col(d) / TIES)) for d in DIMENSIONS for f in (F.max, F.min)]
        stats = {r[0]: r[1:] for r in rows.groupBy("leaf").agg(F.sum("size"), *spread).collect()}
        chosen, goals = [], {}
        for leaf in parts:
            size, *ends = stats.get(leaf, [0] * (1 + 2 * len(DIMENSIONS)))
            extents = [high - low for high, low in zip(ends[::2], ends[1::2])]
            chosen.append((leaf, extents.index(max(extents)) + 1))
            goals[leaf] = size * (widths[leaf] // 2) / widths[leaf]
        keyed = rows.join(_small(rows, chosen, "leaf int, dimension int"), "leaf", "left")
        keyed = keyed.withColumn("key", F.element_at(F.array(*DIMENSIONS), F.coalesce("dimension", F.lit(1))))
        split = keyed.where("dimension is not null")
        coarse = _crossings(split, F.floor(F.col("key") / TIES), goals)
        inside = _small(rows, [(leaf, at) for leaf, (at, *_) in coarse.items()], "leaf int, bucket long")
        goals = {leaf: goals[leaf] - before for leaf, (_, before, _) in coarse.items()}
        fine = _crossings(split.join(inside, "leaf").where(F.floor(F.col("key") / TIES) == F.col("bucket")), F.col("key") % TIES, goals)
        cuts = []
        for leaf in parts:
            half, cut = widths[leaf] // 2, 0
            if leaf in fine:
                at, before, size = fine[leaf]
                # What lies at the goal goes to the side that is then closer to it.
                cut = coarse[leaf][0] * TIES + at + (goals[leaf] - before > size / 2)
            cuts.append((leaf, int(cut), half))
            widths[leaf + half] = widths[leaf] - half
            widths[leaf] = half
        moved = F.when(F.col("key") >= F.col("cut"), F.col("leaf") + F.col("half")).otherwise(F.col("leaf"))
        rows = stored(keyed.join(_small(rows, cuts, "leaf int, cut long, half int"), "leaf", "left")
                      .select("doc_id", "size", "text_crc32", *DIMENSIONS, moved.cast("int").alias("leaf")), "shard-parts")
    return rows.withColumnRenamed("leaf", "shard")


def _small(rows: DataFrame, values: list[tuple], schema: str) -> DataFrame:
    """A table with at most one row per shard, sent to every task."""
    return F.broadcast(rows.sparkSession.createDataFrame(values, schema))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Every document's shard and its place there, the shards' sizes being nearly equal.

    Give the number of ``shards`` or the ``target_bytes`` of one.  A size is
    the text's bytes (none for null) plus 8.  Returns one row per input row:
    doc_id, size, text_crc32, law ('bytes'), shard, slot (from 0 without
    gaps), grown_shard (null: a further shard would move documents).  Null
    metadata is a value of its own; equal rows are spread by their ids.
    """
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(TIES))
    coded = {name: F.pmod(F.xxhash64(F.lit(name), F.coalesce(name, F.lit(""))), F.lit(BUCKETS)) for name in ("source", "lang")}
    coded["length"] = F.least(F.floor(F.log2("size") * 96), F.lit(BUCKETS - 1))
    rows = stored(docs.select("doc_id", "source", "lang", (F.octet_length(body()) + 8).cast("long").alias("size"), F.crc32(body()).alias("text_crc32"))
                  .select("doc_id", "size", "text_crc32", *[(coded[d] * TIES + tie).cast("long").alias(d) for d in DIMENSIONS]), "shard-keys")
    if shards is None:
        total, = rows.agg(F.sum("size")).first()
        shards = max(1, math.ceil((total or 0) / target_bytes))
    part = F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(RANGES))
    placed = stored(split_evenly(rows, shards).select("doc_id", "size", "text_crc32", "shard", part.alias("part")), "shards")
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("shard", "part").count().select("shard", "part", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (placed.withColumn("place", place).join(stored(starts, "shard-starts"), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("place") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
