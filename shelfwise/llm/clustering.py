"""Clusters of whole-number vectors by exact k-means with a bounded neighbour search.

Each vector remembers its nearest and second-nearest centroid, an upper bound
on the distance to the first and a lower bound on that to every other one.
While the bounds, moved along with the centroids, prove the nearest unchanged,
no distance is computed.  Otherwise the search starts from the closer of the two
remembered centroids and visits the others by their distance from it.  It ends
where the triangle inequality rules out all further ones, and each better find
brings that end nearer.

Bounds are kept as doubles with a margin for rounding and only rule centroids
out.  The distances that decide are compared as whole numbers, so results do
not depend on the order of rows or on partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored

# Squared distances of vectors within this limit fit 64 bits up to 8,192 dimensions.
MOST_COMPONENT = 1 << 24
# Added to upper bounds and taken from lower ones; far above the rounding errors of the doubles used.
MARGIN = 1e-6

STATE = "vec_id {id}, vector array<int>, nearest int, second int, upper double, lower double, distance long"


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """The usable vectors with each component x as floor(scale * x)."""
    within = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST_COMPONENT, F.lit(False)))
    return (embeddings.where(F.size("embedding").eqNullSafe(dimensions) & within)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids, joined to the seed, have the smallest hashes."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    rows = vectors.orderBy(F.sha2(name, 256), "vector").limit(clusters).select("vector").collect()
    return np.array([row.vector for row in rows], dtype=np.int64)


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def search(vectors: np.ndarray, centroids: np.ndarray, nearest: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each vector with their squared distances; ties go to the smaller number.

    ``nearest`` and ``second`` are guesses to start from.
    """
    count = len(centroids)
    between = np.sqrt(np.array([squared(centroids, c) for c in centroids], dtype=np.float64))
    order = np.argsort(between, axis=1, kind="stable")
    a, b = squared(vectors, centroids[nearest]), squared(vectors, centroids[second])
    swap = (b < a) | ((b == a) & (second < nearest))
    best, other = np.where(swap, second, nearest), np.where(swap, nearest, second)
    low, next_low = np.where(swap, b, a), np.where(swap, a, b)
    if count == 1:
        return best, other, low, np.full(len(vectors), np.iinfo(np.int64).max)
    start, other_start, reach = best.copy(), other.copy(), np.sqrt(low.astype(np.float64))
    left = np.arange(len(vectors))
    for rank in range(count):
        # A centroid further from the start than this is further from the vector than the two best so far.
        ball = reach[left] + np.sqrt(next_low[left].astype(np.float64)) + MARGIN
        candidate = order[start[left], rank]
        inside = between[start[left], candidate] <= ball
        left, candidate = left[inside], candidate[inside]
        if not len(left):
            break
        new = (candidate != start[left]) & (candidate != other_start[left])
        rows, found = left[new], candidate[new]
        distance = squared(vectors[rows], centroids[found])
        first = (distance < low[rows]) | ((distance == low[rows]) & (found < best[rows]))
        after = ~first & ((distance < next_low[rows]) | ((distance == next_low[rows]) & (found < other[rows])))
        r = rows[first]
        other[r], next_low[r] = best[r], low[r]
        best[r], low[r] = found[first], distance[first]
        r = rows[after]
        other[r], next_low[r] = found[after], distance[after]
    return best, other, low, next_low


def assign(vectors: DataFrame, centroids: np.ndarray, moved: np.ndarray | None = None, measured: bool = False) -> DataFrame:
    """Every vector with its nearest centroid and bounds.

    ``moved`` holds how far each centroid went since the last assignment;
    without it, all vectors are searched.  ``measured`` also gives every
    vector's exact squared distance to its centroid, else it is null.
    """
    count = len(centroids)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            points = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(rows, -1)
            if moved is None:
                nearest, second = np.zeros(rows, dtype=np.int64), np.full(rows, min(1, count - 1))
                upper, lower = np.full(rows, np.inf), np.zeros(rows)
            else:
                nearest, second = (batch.column(c).to_numpy().astype(np.int64) for c in ("nearest", "second"))
                upper = batch.column("upper").to_numpy() + moved[nearest] + MARGIN
                # Any centroid but the nearest may have come closer by the largest move among the others.
                furthest = np.argsort(moved)[::-1]
                others = np.where(nearest == furthest[0], moved[furthest[1]] if count > 1 else 0.0, moved[furthest[0]])
                lower = batch.column("lower").to_numpy() - others - MARGIN
            unsure = np.flatnonzero(upper >= lower)
            upper[unsure] = np.sqrt(squared(points[unsure], centroids[nearest[unsure]]).astype(np.float64)) + MARGIN
            unsure = unsure[upper[unsure] >= lower[unsure]]
            if len(unsure):
                best, other, low, next_low = search(points[unsure], centroids, nearest[unsure], second[unsure])
                nearest[unsure], second[unsure] = best, other
                upper[unsure] = np.sqrt(low.astype(np.float64)) + MARGIN
                lower[unsure] = np.sqrt(next_low.astype(np.float64)) - MARGIN
            distance = pa.array(squared(points, centroids[nearest])) if measured else pa.nulls(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(nearest.astype(np.int32)), pa.array(second.astype(np.int32)),
                 pa.array(upper), pa.array(lower), distance],
                names=["vec_id", "vector", "nearest", "second", "upper", "lower", "distance"])

    return vectors.mapInArrow(step, STATE.format(id=vectors.schema["vec_id"].dataType.simpleString()))


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the whole-number mean of its vectors, rounded down; those without vectors stay."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    new = centroids.copy()
    for row in state.groupBy("nearest").agg(F.count("*").alias("n"), *sums).collect():
        new[row.nearest] = [row[f"s{i}"] // row.n for i in range(centroids.shape[1])]
    return new


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Exact k-means clusters of the embeddings as whole-number vectors.

    Vectors with another number of components than ``dimensions``, or with a
    component that is null, not finite or 2**24 and more after scaling, are left
    out.  ``rounds`` times every vector goes to its nearest centroid and the
    centroids move to their vectors' means; then vectors are assigned once more.
    Repeated rows count as vectors of their own; with fewer vectors than
    ``clusters``, each starts a cluster.

    Returns one row per vector: vec_id, cluster, distance (squared),
    cluster_inertia, inertia and centroid_sha256.
    """
    vectors = stored(whole_vectors(embeddings, dimensions, scale), "whole-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    session = embeddings.sparkSession
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")),
                              F.lit("").alias("centroid_sha256"))
    state = stored(assign(vectors, centroids, measured=not rounds), "assigned-vectors")
    for turn in range(rounds):
        new = moved_centroids(state, centroids)
        moved = np.sqrt(np.einsum("ij,ij->i", new - centroids, new - centroids).astype(np.float64))
        centroids = new
        state = stored(assign(state, centroids, moved, measured=turn == rounds - 1), "assigned-vectors")

    sums = {row.nearest: row.total for row in state.groupBy("nearest").agg(F.sum("distance").alias("total")).collect()}
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    summary = session.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), text) for i, text in enumerate(texts)],
                                      "cluster int, cluster_inertia long, inertia long, centroid string")
    return (state.select("vec_id", F.col("nearest").alias("cluster"), "distance").join(F.broadcast(summary), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")))
