"""Toxicity scores from a linear classifier over character n-grams.

A feature is the presence of an n-gram anywhere in the text.  Its value is the
n-gram's naive Bayes log-count ratio (how much more often toxic texts have it),
and a logistic regression weighs these values.  Texts are counted and scored
whole, on the executors; only the n-grams that tell most come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.labelled import fold, labelled_sample
from shelfwise.llm.shared import body
from shelfwise.llm.shingles import constants

SAMPLE_PER_CLASS = 5000
LENGTHS = (5, 7)
TABLE_BITS = 21
FEATURES = 6_000
LEAST_TEXTS = 4
SLICE_BYTES = 1 << 20

_STEPS = (constants(max(LENGTHS), 53) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def grams(raw: bytes) -> Iterator[np.ndarray]:
    """Table places of a text's n-grams, one array for each length and slice of the text; A-Z count as lower case."""
    text = b" " + raw + b" "
    for start in range(0, len(text), SLICE_BYTES):
        codes = _LOWER[np.frombuffer(text[start:start + SLICE_BYTES + max(LENGTHS) - 1], dtype=np.uint8)]
        for length in LENGTHS:
            if len(codes) >= length:
                total = np.full(len(codes) - length + 1, length, dtype=np.uint32)
                for k in range(length):
                    total += codes[k:k + len(total)] * _STEPS[k]
                yield ((total ^ (total >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)


def present(raw: bytes) -> np.ndarray:
    """The distinct table places of a text's n-grams."""
    return np.unique(np.concatenate([*grams(raw), np.empty(0, np.uint32)]))


def telling_grams(sample: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and log-count ratios of the FEATURES n-grams with the most evidence, in order of place.

    Evidence is the ratio and how many texts support it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << TABLE_BITS), dtype=np.int32)
        for batch in batches:
            for raw, label in zip(batch.column("body"), batch.column("label").to_pylist()):
                counts[label, present(raw.as_py())] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(counts[k, used]) for k in (0, 1))], names=["place", "clean", "toxic"])

    both = sample.mapInArrow(count, "place int, clean int, toxic int").groupBy("place").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    texts = F.col("clean") + F.col("toxic")
    best = (both.where(texts >= LEAST_TEXTS).select("place", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(texts)).alias("strength"))
            .orderBy(F.desc("strength"), "place").limit(FEATURES).toPandas().sort_values("place"))
    return best["place"].to_numpy(np.int64), best["ratio"].to_numpy(np.float64)


class GramClassifier:
    """Weights of the n-grams kept in training; the score is a logistic function of their sum."""

    def __init__(self, sample: DataFrame):
        self.places, self.weights, self.bias = np.empty(0, np.int64), np.empty(0), 0.0
        counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
        if len(counts) < 2:
            self.bias = 4.0 if 1 in counts else -4.0 if counts else 0.0
            return
        self.places, ratio = telling_grams(sample, counts[0], counts[1])
        if len(self.places):
            self._fit(*self._features(sample), ratio)

    def _features(self, sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
        """For each text of the sample the numbers of the kept n-grams it has, and whether it is toxic."""
        number = self.table(np.arange(1, len(self.places) + 1))

        @F.pandas_udf("array<int>")
        def kept(texts: pd.Series) -> pd.Series:
            found = (number[present(raw)] for raw in texts)
            return pd.Series([row[row > 0].astype(np.int32) - 1 for row in found])

        rows = sample.select(kept("body").alias("features"), "label").toPandas()
        return list(rows["features"]), rows["label"].to_numpy() == 1

    def _fit(self, rows: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> None:
        """Logistic regression on ratio-scaled features by gradient steps with momentum, both classes weighing the same."""
        owner, feature = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows).astype(np.int64)
        norm = np.bincount(owner, weights=ratio[feature] ** 2, minlength=len(rows)).max() + 1
        share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
        w, speed, bias, bias_speed = np.zeros(len(ratio)), np.zeros(len(ratio)), 0.0, 0.0
        for _ in range(steps):
            z = np.bincount(owner, weights=(w * ratio)[feature], minlength=len(rows)) + bias
            error = share * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic)
            slope = np.bincount(feature, weights=error[owner], minlength=len(ratio)) * ratio + penalty * w / len(rows)
            speed, bias_speed = 0.9 * speed - 40 / norm * slope, 0.9 * bias_speed - error.sum()
            w, bias = w + speed, bias + bias_speed
        # A score of one half lies midway between the highest clean and the lowest toxic texts of the sample.
        z = np.bincount(owner, weights=(w * ratio)[feature], minlength=len(rows))
        self.weights, self.bias = w * ratio, -(np.quantile(z[~toxic], 0.999) + np.quantile(z[toxic], 0.01)) / 2

    def table(self, values: np.ndarray) -> np.ndarray:
        """``values`` of the kept n-grams at their table places, 0 elsewhere."""
        table = np.zeros(1 << TABLE_BITS, dtype=np.float32)
        table[self.places] = values
        return table

    def scores(self, texts: Iterator[bytes], table: np.ndarray) -> list[float]:
        """The probability of each text being toxic; ``table`` holds the weights."""
        out = []
        for raw in texts:
            hits = [g[table[g] != 0] for g in grams(raw)]
            found = np.unique(np.concatenate(hits)) if hits else np.empty(0, np.int64)
            out.append(float(1 / (1 + np.exp(-np.clip(table[found].sum(dtype=np.float64) + self.bias, -30, 30)))))
        return out


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: int = 0, folds: int = 5) -> DataFrame:
    """Every document's probability of being toxic.

    Trained on at most 5,000 labelled texts of either kind whose fold is not
    ``held_out``.  Returns one row per input row, repeated ones too: doc_id,
    held_out, score, predicted (1 from a score of 0.5).  Null texts count as
    empty and get the score of a text without known n-grams; without labels
    every score is 0.5.
    """
    model = GramClassifier(labelled_sample(docs, labels.where(fold(folds) != held_out), "toxic", SAMPLE_PER_CLASS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table(model.weights)
        for batch in batches:
            found = model.scores((raw.as_py() for raw in batch.column("body")), table)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.float64())],
                                             names=["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), body().alias("body"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
