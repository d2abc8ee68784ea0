"""Exact deduplication by naming blocks of text with integers.

A text is cut into blocks of fixed size.  Equal blocks get the same integer,
different blocks different ones, by sorting.  Adjacent names are then paired
and the pairs named in the same way, until one name is left for each document.
Two documents share that name exactly when their texts are identical: no hash
decides, so none can collide.

Only DataFrame functions run here.  A value that very many documents share is
named apart and joined back from a small table, so no task receives all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import body, pick_rows, stored

BLOCK_BYTES = 4096
# Values are sorted in this many groups; a name carries its group, so names are unique.
GROUPS = 1 << 16
# The most frequent values, named apart.  Any other value has at most one in COMMON of the rows.
COMMON = 1000
COMMON_ROWS = 32


def with_names(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by ``name``: one integer (never 0) for each distinct combination of their values."""
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    top = hashed.groupBy("_hash").count().orderBy(F.desc("count")).limit(COMMON).collect()
    common = F.col("_hash").isin([r["_hash"] for r in top if r["count"] > COMMON_ROWS])
    group = F.pmod("_hash", F.lit(GROUPS))
    rank = F.dense_rank().over(Window.partitionBy(group).orderBy(*columns))
    named = hashed.where(~common).withColumn("name", rank.cast("long") * GROUPS + group)
    # At most COMMON hashes are common, so this table and its one-partition sort stay small.
    few = (hashed.where(common).select(*columns).distinct()
           .withColumn("name", -F.dense_rank().over(Window.orderBy(*columns)).cast("long")))
    joined = hashed.where(common).join(F.broadcast(few), columns)
    return named.unionByName(joined).drop("_hash", *columns)


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per distinct (doc_id, text): doc_id, text_sha256, copies, and level and name, equal for equal texts only."""
    cut = F.expr(f"transform(sequence(0, greatest(octet_length(_body) - 1, 0) div {block_bytes}), "
                 f"i -> substring(_body, cast(i as int) * {block_bytes} + 1, {block_bytes}))")
    blocks = (docs.select("doc_id", body().alias("_body"))
              .select("doc_id", F.sha2("_body", 256).alias("text_sha256"), cut.alias("_blocks"))
              .select("doc_id", "text_sha256", F.size("_blocks").alias("width"), F.posexplode("_blocks").alias("pos", "block")))
    key = ["doc_id", "text_sha256", "width", "pos"]
    rows = stored(with_names(blocks, ["block"]).groupBy(*key)
                  .agg(F.max("name").alias("name"), F.count("*").alias("copies")), "block-names")
    level, done = 0, None
    while True:
        single = rows.where("width = 1").select("doc_id", "text_sha256", "copies", F.lit(level).alias("level"), "name")
        done = single if done is None else done.unionByName(single)
        wide = rows.where("width > 1")
        if wide.isEmpty():
            return done
        even = F.col("pos") % 2 == 0
        pairs = (wide.groupBy("doc_id", "text_sha256", F.ceil(F.col("width") / 2).cast("int").alias("width"),
                              F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.max(F.when(even, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(0)).alias("right"),
                      F.max("copies").alias("copies")))
        rows = stored(with_names(pairs, ["left", "right"]), "pair-names")
        level += 1


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of documents with identical texts; of each, the row with the largest doc_id stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256.  A null text counts as empty, and empty texts form a group.
    Of rows that repeat both doc_id and text one is kept; a null doc_id stays
    only when its group has no other.  Other input columns are ignored; an
    empty table gives an empty result.
    """
    names = stored(document_names(docs, block_bytes), "document-names")
    groups = stored(names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
                    .where("group_size > 1"), "duplicate-groups")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (names.join(groups, ["level", "name"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256",
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    return pick_rows(docs, kept, F.sha2(body(), 256))
