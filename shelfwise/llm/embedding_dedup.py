"""Near-duplicate embeddings by a neighbour graph that is refined until no new link appears (NN-descent).

The graph starts from a forest: each tree cuts a label by random planes through
its centre until a leaf holds a few thousand vectors, and the vectors of a leaf
are compared by exact cosine products.  A pair that several trees bring
together counts in the first of them only.  Then neighbours of neighbours are
compared, with longer lists each time, until a turn finds no new link.

An audit sets the number of trees: it plants partners just at the threshold
beside a sample of the vectors and measures how often planes separate them.  So
links are found however rare they are, and the work grows little faster than a
label.  A label that fits one leaf is compared completely.

A group of many near copies has a link for each pair of them.  So only counts
of links leave a task, with a few neighbours of each vector for the graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import merge_components
from shelfwise.llm.shared import stored

SIMILARITY = 0.93
# Vectors that a leaf is to hold; labels up to this size are not cut.
LEAF = 4096
# Expected share of links at the threshold that no tree finds.
MISSED = 1e-4
AUDITED = 2000
AUDIT_PLANES = 512
# Length of the neighbour lists in the first turn.
NEIGHBOURS = 8
# Numbers in a block of vectors, and cosines held at a time.
BLOCK_VALUES = 1 << 21
TILE = 1 << 22


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    # Dividing by the largest part first keeps the sum of squares finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def connect(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after joining the components of each ``a`` and ``b``; a root is the smallest member."""
    while True:
        first, second = roots[a], roots[b]
        if (first == second).all():
            return roots
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def block_links(unit: np.ndarray, copies: np.ndarray, leaves: np.ndarray, tree: int, asking: int, heard: int,
                similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of each vector, copies included, the first vector it is connected with, and some linked pairs.

    The first ``asking`` vectors are compared with those from ``heard`` on; each pair counts once,
    and not at all if it shares a leaf of a tree before ``tree``.
    """
    links, roots = np.zeros(len(unit), dtype=np.int64), np.arange(len(unit))
    near = [np.empty((2, 0), dtype=np.int64)]
    step = max(1, TILE // len(unit))
    for start in range(0, asking, step):
        begin = max(start, heard)
        a, b = np.nonzero(unit[start:min(start + step, asking)] @ unit[begin:].T >= similarity)
        a, b = a + start, b + begin
        a, b = a[a < b], b[a < b]
        for earlier in range(tree):
            apart = leaves[a, earlier] != leaves[b, earlier]
            a, b = a[apart], b[apart]
        if len(a):
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots = connect(roots, a, b)
            # Pairs are in the order of a: the first few of each go into the graph.
            early = np.arange(len(a)) - np.searchsorted(a, a) < NEIGHBOURS
            near.append(np.stack([a[early], b[early]]))
    return links, roots, *np.concatenate(near, axis=1)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def unit_vector(vectors: pd.Series) -> pd.Series:
    """Each vector at length 1."""
    return vectors.map(lambda v: unit_rows(pa.array([v]))[0])


def trees_needed(unit: np.ndarray, centres: np.ndarray, similarity: float, depth: int, missed: float = MISSED) -> int:
    """Trees of ``depth`` planes after which a share of at most ``missed`` of the links at the threshold is not found.

    Beside each given vector a partner at exactly that cosine is planted, and random planes show how often the two are parted.
    """
    rng = np.random.default_rng(17)
    aside = rng.standard_normal(unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = similarity * unit + np.sqrt(max(0.0, 1 - similarity ** 2)) * aside
    planes = rng.standard_normal((unit.shape[1], AUDIT_PLANES))
    together = (((unit - centres) @ planes > 0) == ((partner - centres) @ planes > 0)).mean(axis=1) ** depth
    trees = 1
    while ((1 - together) ** trees).mean() > missed:
        trees += 1
    return trees


def _forest(vectors: DataFrame, similarity: float, leaf: int) -> tuple[DataFrame, bool]:
    """``vectors`` with the leaf that each tree puts them in, and whether any label was cut."""
    depth = F.ceil(F.log2(F.col("count") / leaf)).cast("int")
    large = stored(vectors.groupBy("label", "width").count().where(F.col("count") > leaf).select("label", "width", depth.alias("depth")), "large-labels")
    if large.isEmpty():
        return vectors.withColumn("leaves", F.array(F.lit(0).cast("long"))), False
    centre = vector_to_array(Summarizer.mean(array_to_vector("unit")))
    inside = vectors.join(large, ["label", "width"])
    centres = stored(inside.select("label", "width", "depth", unit_vector("embedding").alias("unit"))
                     .groupBy("label", "width", "depth").agg(centre.alias("centre")), "label-centres")
    sample = (vectors.join(centres, ["label", "width"]).select("node", "width", "embedding", "centre")
              .orderBy(F.xxhash64("node")).limit(AUDITED).toPandas())
    parts = [(unit_rows(pa.array(s["embedding"])), np.stack(s["centre"])) for _, s in sample.groupby("width")]
    trees = {r.depth: max(trees_needed(*part, similarity, r.depth) for part in parts) for r in centres.select("depth").distinct().collect()}

    @F.pandas_udf("array<long>")
    def leaves(embedding: pd.Series, centre: pd.Series, depth: pd.Series) -> pd.Series:
        found = pd.Series([np.zeros(1, np.int64)] * len(embedding), index=embedding.index)
        widths = embedding.map(len)
        for (levels, width), rows in depth.dropna().groupby([depth.dropna().astype(int), widths]):
            count = trees[levels]
            planes = np.random.default_rng([levels, width]).standard_normal((width, count * levels))
            sides = (unit_rows(pa.array(embedding[rows.index])) - np.stack(centre[rows.index])) @ planes > 0
            codes = sides.reshape(len(rows), count, levels) @ (1 << np.arange(levels)) + (np.arange(count) << 40)
            found[rows.index] = pd.Series(list(codes), index=rows.index)
        return found

    placed = vectors.join(centres, ["label", "width"], "left").withColumn("leaves", leaves("embedding", "centre", "depth"))
    return stored(placed.drop("centre", "depth"), "forest"), True


def _links(placed: DataFrame, similarity: float, block_values: int) -> DataFrame:
    """(node, links, other, near) from comparing the vectors of each leaf.

    ``links`` counts a vector's links there, ``other`` is one it is connected with, ``near`` are a few linked ones.
    """
    leaf = ["label", "width", "leaf"]
    members = placed.select("*", F.posexplode("leaves").alias("tree", "leaf"))
    parts = F.ceil(F.col("count") * F.col("width") / block_values)
    sizes = stored(members.groupBy(*leaf).count().select(*leaf, "count", parts.alias("parts")), "leaf-sizes")
    size = sizes.agg(F.sum("count")).first()[0] or 0
    # Few leaves need more than one block, those of many near copies for example.
    rows = (members.join(sizes.where("parts > 1").drop("count"), leaf, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
            .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("met")))
    # Small leaves share a task's call.
    pair = F.xxhash64("label", "leaf", F.least("part", "met"), F.greatest("part", "met"))
    meeting = F.when(F.col("parts") > 1, pair).otherwise(F.pmod(F.xxhash64("label", "leaf"), F.lit(size // 1024 + 1)))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("label", "leaf", "least", "greatest", "part", "node")]).combine_chunks()
        unit = unit_rows(group.column("embedding"))
        node, copies, part, tree, *pairs = (group.column(c).to_numpy() for c in ("node", "copies", "part", "tree", "label", "leaf", "least", "greatest"))
        ends = np.flatnonzero(np.append(np.any([np.diff(p) != 0 for p in pairs], axis=0), True)) + 1
        links, other, start = np.empty(len(node), np.int64), np.empty(len(node), np.int64), 0
        near = [[] for _ in node]
        for end in ends.tolist():
            here = slice(start, end)
            least, greatest = pairs[2][start], pairs[3][start]
            asking = np.count_nonzero(part[here] == least)
            leaves = group.column("leaves").slice(start, end - start).combine_chunks().flatten().to_numpy().reshape(end - start, -1)
            links[here], roots, a, b = block_links(unit[here], copies[here], leaves, tree[start], asking, asking if least < greatest else 0, similarity)
            other[here] = node[here][roots]
            if leaves.shape[1] > 1:
                for one, two in zip((a + start).tolist(), node[b + start].tolist()):
                    near[one].append(two)
            start = end
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked], "other": other[linked],
                         "near": pa.array([near[i] for i in linked], pa.list_(pa.int64()))})

    return (rows.select("node", "copies", "embedding", "label", "width", "leaf", "leaves", "tree", "part", F.least("part", "met").alias("least"),
                        F.greatest("part", "met").alias("greatest"), meeting.alias("meeting"))
            .groupBy("meeting", "width").applyInArrow(compare, "node long, links long, other long, near array<long>"))


@F.pandas_udf(T.DoubleType())
def cosine(first: pd.Series, second: pd.Series) -> pd.Series:
    """Cosines of pairs of vectors, in double precision."""
    return pd.Series([float(np.prod(unit_rows(pa.array([a, b])), axis=0).sum()) for a, b in zip(first, second)], dtype="float64")


def refine(placed: DataFrame, graph: DataFrame, similarity: float, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Linked pairs (a, b) that share no leaf, found by comparing neighbours of neighbours until a turn finds none.

    ``graph`` holds linked pairs.  A turn reads ``neighbours`` of each vector, drawn by a hash; the next reads twice as many.
    """
    one, two = (placed.select(F.col("node").alias(c), F.col("copies").alias(f"copies_{c}"), F.col("embedding").alias(f"embedding_{c}"),
                              F.col("leaves").alias(f"leaves_{c}")) for c in "ab")
    found = stored(graph.limit(0).select("a", "b", F.lit(0).cast("long").alias("copies_a"), F.lit(0).cast("long").alias("copies_b")), "refined-links")
    while True:
        known = graph.unionByName(found.select("a", "b"))
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("a", "b"), "b"))
        lists = stored(both.withColumn("rank", rank).where(F.col("rank") <= neighbours).select(F.col("a").alias("middle"), "b"), "neighbour-lists")
        pairs = lists.withColumnRenamed("b", "a").join(lists, "middle").where("a < b").select("a", "b").distinct().join(found, ["a", "b"], "left_anti")
        fresh = stored(pairs.join(one, "a").join(two, "b").where(~F.arrays_overlap("leaves_a", "leaves_b"))
                       .where(cosine("embedding_a", "embedding_b") >= similarity).select("a", "b", "copies_a", "copies_b"), "refined-links")
        if fresh.isEmpty():
            return found
        found, neighbours = found.unionByName(fresh), neighbours * 2


def near_duplicate_vectors(table: DataFrame, similarity: float = SIMILARITY, block_values: int = BLOCK_VALUES, leaf: int = LEAF) -> DataFrame:
    """Vectors of equal label linked by a cosine of ``similarity`` or more, and the groups that links connect.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id of the group), kept (true for
    the row with that id).  Vectors that are null, empty or zero, that hold
    null or non-finite parts, or that have no label link with nothing; nor do
    vectors of different lengths.  Of rows that repeat a vec_id one is kept.
    Labels of more than ``leaf`` vectors are searched through the neighbour
    graph, which may miss about one in 10,000 links right at the threshold.
    """
    usable = ("label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) "
              "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = stored(table.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.col("label").cast("long").alias("label"),
                               "embedding", F.coalesce(F.expr(usable), F.lit(False)).alias("usable")), "vectors")
    same = rows.where("usable").groupBy("label", "embedding").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    vectors = stored(same.withColumn("width", F.size("embedding")), "distinct-vectors")
    placed, cut = _forest(vectors, similarity, leaf)
    links = stored(_links(placed, similarity, block_values), "links")
    if cut:
        more = refine(placed, links.select(F.col("node").alias("a"), F.explode("near").alias("b")), similarity)
        ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("copies_b").alias("links"), F.col("b").alias("other")),
                                 F.struct(F.col("b").alias("node"), F.col("copies_a").alias("links"), F.col("a").alias("other"))))
        links = links.drop("near").unionByName(more.select(ends.alias("end")).select("end.*"))
    labels = merge_components(stored(vectors.select("node", F.col("node").alias("root")), "labels"),
                              links.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = stored(links.groupBy("node").agg(F.sum("links").alias("links")), "link-counts")
    nodes = stored(labels.join(counts, "node", "left").join(vectors.select("node", "copies", "label", "embedding"), "node"), "vector-groups")
    groups = rows.join(nodes.drop("copies"), ["label", "embedding"], "left").where("usable").select("row", "node")
    known = groups.join(nodes.select("node", "root", "copies", F.coalesce("links", F.lit(0)).alias("links")), "node").drop("node")
    placed = stored(rows.select("row", "vec_id").join(known, "row", "left")
                    .select("row", "vec_id", F.coalesce("root", "row").alias("root"),
                            F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links")), "placed-vectors")
    order = F.struct(F.col("vec_id").isNull().alias("missing"), "vec_id", "row")
    heads = stored(placed.groupBy("root").agg(F.min(order).alias("head"), F.count("*").alias("size")).where("size > 1").drop("size"), "heads")
    head = F.coalesce("head", order)
    return placed.join(heads, "root", "left").select("vec_id", "n_links", head["vec_id"].alias("component_id"), (head["row"] == F.col("row")).alias("kept"))
