"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent from 0
(all sources alike) to 1 (as they come).  Bisection finds the smallest exponent
that keeps within a repetition limit and a target entropy.  The weights are
realised as an order of training in blocks of a fixed token budget: in each
block every source has its weight, and its documents follow a permutation of
their own, begun anew when all have been used.

Only DataFrame functions run here, and no source is gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import body, stored

MOST_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
# A source's permutation is summed in this many ranges, so a large source is spread over tasks.
RANGES = 4096
_STEPS = 9


def mixing_exponent(totals: DataFrame, most_repeats: float, most_entropy: float | None = None) -> float:
    """The smallest exponent whose mix repeats no source more than ``most_repeats`` times and stays within the entropy.

    ``totals`` has one row per source with its ``tokens``.  Each pass divides
    the interval by ten and tests the inner points in one aggregation.
    """
    low, high = 0.0, 1.0
    bounds = totals.agg(F.min("tokens"), F.max("tokens")).first()
    if not bounds[0]:
        return 1.0
    spread = math.log(bounds[1] / bounds[0])

    def allowed(exponent: float, mass: float, logs: float) -> bool:
        entropy = math.log(mass) - exponent * logs / mass
        return (1 - exponent) * spread <= math.log(most_repeats) + 1e-12 and (most_entropy is None or entropy <= most_entropy)

    for _ in range(8):
        points = [low + (high - low) * k / (_STEPS + 1) for k in range(_STEPS + 1)]
        log = F.log(F.col("tokens") / bounds[1])
        sums = totals.agg(*[f(F.exp(log * p)) if f is F.sum else F.sum(log * F.exp(log * p))
                            for p in points for f in (F.sum, None)]).first()
        fits = [allowed(p, sums[2 * k], sums[2 * k + 1]) for k, p in enumerate(points)]
        if fits[0]:
            return points[0]
        first = fits.index(True) if True in fits else len(points)
        low, high = points[first - 1], points[first] if first < len(points) else high
    return high


def document_uses(repeats: Column, at: Column, least: int) -> Column:
    """How often a document at ``at`` (0 to 1) in its source's permutation is used, ``least`` times or more.

    It is used in turn t when t passes and its place come before the source's repeats.
    """
    return F.greatest(F.ceil(repeats - at - 1e-9), F.lit(least)).cast("int")


def mix_sources(docs: DataFrame, most_repeats: float = MOST_REPEATS, most_entropy: float | None = None,
                token_budget: int | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """The order of training: one row for each use of a document.

    Columns: doc_id, text_hash, source, tokens (words and an end mark), turn
    (earlier uses), weight (of the source), block, position (from 0 in its
    block).  Without ``token_budget`` the budget is the smallest that uses every
    document at least once; with a smaller one, sources above their weight
    give only a part of their permutation.  Null sources form one source, null
    texts count as empty, rows that repeat others are documents of their own.
    """
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+"))
    order = F.xxhash64(F.xxhash64(body()), "doc_id", F.lit(seed))
    sized = stored(docs.select("doc_id", F.xxhash64(body()).alias("text_hash"), F.coalesce("source", F.lit("")).alias("source"),
                               (words + 1).cast("long").alias("tokens"), order.alias("order"))
                   .withColumn("range", F.pmod("order", F.lit(RANGES))), "document-sizes")
    ranges = stored(sized.groupBy("source", "range").agg(F.sum("tokens").alias("range_tokens")), "range-sizes")
    totals = stored(ranges.groupBy("source").agg(F.sum("range_tokens").alias("tokens")), "source-sizes")
    exponent = mixing_exponent(totals, most_repeats, most_entropy)
    largest, = totals.agg(F.max("tokens")).first()
    mass, = totals.agg(F.sum(F.pow(F.col("tokens") / F.lit(largest or 1), F.lit(exponent)))).first()
    budget = float(token_budget or (largest or 0) * (mass or 0))
    blocks = max(1, math.ceil(budget / block_tokens))
    weight = F.pow(F.col("source_tokens") / F.lit(largest or 1), F.lit(exponent)) / F.lit(mass or 1.0)
    before = F.sum("range_tokens").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(ranges.withColumn("before", F.coalesce(before, F.lit(0)))
                    .join(totals.withColumnRenamed("tokens", "source_tokens"), "source")
                    .withColumn("weight", weight).withColumn("repeats", F.col("weight") * budget / F.col("source_tokens"))
                    .drop("range_tokens"), "range-starts")
    inside = F.sum("tokens").over(Window.partitionBy("source", "range").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("inside", F.coalesce(inside, F.lit(0))).join(starts, ["source", "range"])
              .withColumn("at", (F.col("before") + F.col("inside")) / F.col("source_tokens")))
    uses = document_uses(F.col("repeats"), F.col("at"), least=0 if token_budget else 1)
    used = (placed.where(uses > 0).withColumn("turn", F.explode(F.sequence(F.lit(0), uses - 1)))
            .withColumn("block", F.least(F.floor((F.col("turn") + F.col("at")) / F.col("repeats") * blocks), F.lit(blocks - 1)).cast("long")))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("order", "turn"), "doc_id")
    return used.select("doc_id", "text_hash", "source", "tokens", "turn", "weight", "block",
                       (F.row_number().over(shuffled) - 1).alias("position"))


def mixed_documents(docs: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``docs`` with each row as often as the mix uses it, all columns unchanged."""
    uses = mix_sources(docs, most_repeats).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.count("*").alias("uses"), F.count_if(F.col("turn") == 0).alias("rows"))
    rows = docs.select("doc_id", F.xxhash64(body()).alias("text_hash"), F.struct("*").alias("row"))
    found = rows.join(uses, rows["doc_id"].eqNullSafe(uses["id"]) & (rows["text_hash"] == uses["hash"]))
    return found.withColumn("use", F.explode(F.sequence(F.lit(1), F.ceil(F.col("uses") / F.col("rows"))))).select("row.*")
