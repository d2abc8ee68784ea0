"""Quality scores by the votes of the most similar labelled texts.

A text is described by its words, by how its characters follow one another
(letters by case, digits, white space, kinds of punctuation) and by how often
it repeats words.  A singular value decomposition of these counts over a
labelled sample gives short latent vectors, in which texts whose words occur in
similar company lie close together.  The sample's vectors go to every
task, which compares them with each of its documents by exact cosine products,
a block at a time; the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.labelled import fold, labelled_sample
from shelfwise.llm.shared import body
from shelfwise.llm.shingles import word_hashes

SAMPLE_PER_CLASS = 2000
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 512
KEEP_SCORE = 0.7

# Character classes: 0 other controls, 1 space, 2 line break, 3 a-z, 4 A-Z, 5 digits, 6 bytes beyond ASCII,
# 7 full stop and comma, 8 other sentence marks, 9 quotes and brackets, 10 to 15 single kinds of symbols.
_CLASSES = np.zeros(256, dtype=np.uint16)
for _code, _members in enumerate([" \t", "\r\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "",
                                  ".,", ":;?-", "'\"()[]{}<>", "|", "!", "#", "$%", "&*", "/\\=_+@~^`"], start=1):
    _CLASSES[[ord(c) for c in _members]] = _code
_CLASSES[128:] = 6
_TERMS = 16 ** 3
_REPEATS = 8
# Words are counted in this many places, chosen by their hashes.
_WORDS = 2048
_COLUMNS = _TERMS + _REPEATS + _WORDS


def term_counts(raw: bytes) -> np.ndarray:
    """Relative counts of a text's runs of three character classes, of its repeated words and of its words."""
    counts = np.zeros(_COLUMNS, dtype=np.float64)
    for start in range(0, len(raw), 1 << 20):
        kinds = _CLASSES[np.frombuffer(raw[start:start + (1 << 20) + 2], dtype=np.uint8)]
        counts[:_TERMS] += np.bincount(kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:], minlength=_TERMS) if len(kinds) > 2 else 0
    counts /= max(counts.sum(), 1)
    words = word_hashes(raw)
    if len(words) > 1:
        # Shares of words that equal the word one, two or more places before.
        for k, gap in enumerate((1, 2, 3, 4)):
            counts[_TERMS + k] = np.count_nonzero(words[gap:] == words[:-gap]) / len(words)
    if len(words):
        counts[_TERMS + _REPEATS:] = np.bincount((words % _WORDS).astype(np.int64), minlength=_WORDS) / len(words)
    return np.sqrt(counts)


class SparseCounts:
    """Rows of term counts by their places other than zero, made dense only a block at a time."""

    def __init__(self, counts: pa.Table):
        places, values = (counts.column(name).combine_chunks() for name in ("places", "counts"))
        self.ends = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.used, self.places = np.unique(places.flatten().to_numpy(), return_inverse=True)
        self.values = values.flatten().to_numpy()
        rows = np.repeat(np.arange(len(places)), np.diff(self.ends))
        self.mean = np.zeros(len(self.used), dtype=np.float32)
        for first in range(0, len(self.used), BLOCK):
            here = (self.places >= first) & (self.places < first + BLOCK)
            columns = np.zeros((min(BLOCK, len(self.used) - first), len(places)), dtype=np.float32)
            columns[self.places[here] - first, rows[here]] = self.values[here]
            self.mean[first:first + BLOCK] = columns.mean(axis=1)

    def blocks(self) -> Iterator[np.ndarray]:
        """Up to ``BLOCK`` rows at a time, less the mean of all."""
        for first in range(0, len(self.ends) - 1, BLOCK):
            ends = self.ends[first:first + BLOCK + 1]
            block = np.zeros((len(ends) - 1, len(self.used)), dtype=np.float32)
            block[np.repeat(np.arange(len(block)), np.diff(ends)), self.places[ends[0]:ends[-1]]] = self.values[ends[0]:ends[-1]]
            yield block - self.mean


def leading_axes(terms: SparseCounts, count: int, turns: int = 8) -> np.ndarray:
    """The first right singular vectors of the centred rows of ``terms`` as columns, by subspace iteration."""
    axes = np.random.default_rng(3).standard_normal((len(terms.used), min(2 * count, len(terms.used))))
    for _ in range(turns):
        turned = np.zeros_like(axes)
        for block in terms.blocks():
            turned += block.T @ (block @ axes)
        axes, _ = np.linalg.qr(turned)
    _, _, turned = np.linalg.svd(np.concatenate([block @ axes for block in terms.blocks()]), full_matrices=False)
    return axes @ turned[:count].T


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; zero rows stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class NeighbourVote:
    """Latent vectors of labelled texts, and scores by their votes."""

    def __init__(self, sample: pa.Table):
        self.labels = sample.column("label").to_numpy().astype(np.float64)
        if not len(self.labels):
            return
        terms = SparseCounts(sample)
        self.used, self.mean = terms.used, terms.mean
        self.axes = leading_axes(terms, DIMENSIONS)
        self.vectors = unit_rows(np.concatenate([block @ self.axes for block in terms.blocks()]))

    def latent(self, terms: np.ndarray) -> np.ndarray:
        """Unit latent vectors of rows of term counts."""
        return unit_rows((terms - self.mean) @ self.axes)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The share of label 1 among each text's nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = self.latent(np.array([term_counts(t)[self.used] for t in texts])) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6)
        return (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)


@F.pandas_udf(T.StructType([T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.FloatType()))]))
def listed_terms(texts: pd.Series) -> pd.DataFrame:
    """The term counts of each text that are not zero, with their places."""
    rows = [term_counts(raw) for raw in texts]
    places = [np.flatnonzero(row).astype(np.int32) for row in rows]
    return pd.DataFrame({"places": places, "counts": [row[at].astype(np.float32) for row, at in zip(rows, places)]})


def quality_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A column function from texts as bytes to quality scores, fitted on at most 2,000 labelled texts of either kind."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS).select(listed_terms("body").alias("terms"), "label")
    model = NeighbourVote(sample.select("terms.*", "label").toArrow())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [model.scores(list(texts.iloc[start:start + BLOCK])) for start in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate(blocks) if blocks else np.empty(0))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: int = 2, folds: int = 4) -> DataFrame:
    """Every document's quality from 0 to 1, learnt from labels whose fold is not ``held_out``.

    Returns one row per input row: doc_id, held_out, score, predicted (1 from
    a score of 0.7).  Null texts count as empty; without labels every score is 0.5.
    """
    score = quality_scorer(docs, labels.where(fold(folds) != held_out))
    return (docs.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), score(body()).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below 0.7, all columns unchanged; without labels all stay."""
    known = labels.where(F.col("quality").isin(0, 1))
    return docs if known.isEmpty() else docs.where(quality_scorer(docs, known)(body()) >= KEEP_SCORE)
