"""Documents that repeat passages of benchmark items, found by winnowing.

A window is a run of ten consecutive words of an item, or the whole item if it
has fewer.  Its fingerprint is the smallest hash among its runs of five words.
Equal windows have equal fingerprints, wherever they stand, so looking up the
fingerprint of every window of a document misses none.

The benchmark's fingerprints are marked in a bitmap of fixed size, which every
task holds.  Only document windows whose fingerprint is marked are read in full
and joined with the benchmark's windows on fingerprint and content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import body, stored
from shelfwise.llm.shingles import constants, mixed

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Size of the bitmap of fingerprints, as a power of two: 2**26 bits take 8 MB.
BITMAP_BITS = 26
# Long texts are read in pieces of about this many bytes.
PIECE_BYTES = 1 << 20
MOST_CACHED_WORDS = 500_000

# Letters in lower case, digits and bytes beyond ASCII stay; all else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_STEPS = constants(GRAM_WORDS, 53)

SPANS = "array<struct<start: long, length: int, print: long, content: binary>>"


class WordHashes(dict):
    """64-bit hashes by word, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """The hashes of a list of words."""
        if len(self) > MOST_CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def word_pieces(raw: bytes, overlap: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """A text's words piece by piece: place of the piece's first word, number of new words, all its words.

    Each piece begins with the last ``overlap`` words of the one before, so
    every run of up to ``overlap`` + 1 words lies whole in some piece.
    """
    begin, first, fresh, words = 0, 0, 0, []
    while begin < len(raw):
        end = begin + PIECE_BYTES
        while end < len(raw) and _WORD_BYTES[raw[end]] != 32:
            end += 1
        new = raw[begin:end].translate(_WORD_BYTES).split()
        words, fresh, begin = words + new, fresh + len(new), end
        if len(words) > overlap or end >= len(raw):
            yield first, fresh, words
            gone = max(0, len(words) - overlap)
            words, first, fresh = words[gone:], first + gone, 0


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of each window of ``length`` words: the smallest hash of its runs of words."""
    gram = min(GRAM_WORDS, length)
    if len(hashes) < length:
        return np.empty(0, dtype=np.uint64)
    total = np.full(len(hashes) - gram + 1, gram, dtype=np.uint64)
    for k in range(gram):
        total += hashes[k:k + len(total)] * _STEPS[k]
    total = mixed(total)
    low = total[:len(hashes) - length + 1].copy()
    for k in range(1, length - gram + 1):
        np.minimum(low, total[k:k + len(low)], out=low)
    return low


def content(words: list[bytes]) -> bytes:
    """Identifies a run of words."""
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (item, length, print, content) of all windows of the benchmark's items."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for item, raw in zip(batch.column("item"), batch.column("body")):
                for first, _, words in word_pieces(raw.as_py(), window - 1):
                    length = window if first else min(window, len(words))
                    if not 0 < length <= len(words):
                        continue
                    prints = fingerprints(known.of(words), length)
                    yield pa.RecordBatch.from_pydict({
                        "item": [item.as_py()] * len(prints), "length": pa.array([length] * len(prints), pa.int32()),
                        "print": prints.astype(np.int64),
                        "content": pa.array([content(words[i:i + length]) for i in range(len(prints))], pa.binary())})

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), body().alias("body"))
    return rows.mapInArrow(windows, "item string, length int, print long, content binary").distinct()


def fingerprint_bitmap(windows: DataFrame) -> np.ndarray:
    """The benchmark's fingerprints as a bitmap; its size does not depend on their number."""
    place = F.col("print").bitwiseAND((1 << BITMAP_BITS) - 1)
    cells = (windows.select(F.shiftright(place, 3).cast("int").alias("cell"), F.expr("shiftleft(1, cast(print & 7 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").cast("short").alias("bits"))).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def window_finder(bitmap: np.ndarray, lengths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from texts to their words' number and their windows with a marked fingerprint."""
    overlap = max(lengths, default=1) - 1

    def marked(words: list[bytes], known: WordHashes, first: int) -> list[dict]:
        spans, hashes = [], known.of(words)
        for length in lengths:
            prints = fingerprints(hashes, length)
            place = prints & np.uint64((1 << BITMAP_BITS) - 1)
            hit = np.flatnonzero((bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
            spans += [{"start": first + i, "length": length, "print": p, "content": content(words[i:i + length])}
                      for i, p in zip(hit.tolist(), prints[hit].astype(np.int64).tolist())]
        return spans

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int32()), ("print", pa.int64()), ("content", pa.binary())]))
        for batch in batches:
            rows, counts, spans = [], [], []
            for row, raw in enumerate(batch.column("body")):
                total, last = 0, []
                for first, new, words in word_pieces(raw.as_py(), overlap):
                    if last:
                        # A long text's earlier windows go out as rows of their own, without a count.
                        rows.append(row)
                        counts.append(None)
                        spans.append(last)
                    total, last = total + new, marked(words, known, first)
                rows.append(row)
                counts.append(total)
                spans.append(last)
            taken = batch.select(["doc_id", "text_hash"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(counts, pa.int64()), pa.array(spans, kind)],
                                             names=["doc_id", "text_hash", "n_words", "spans"])

    return find


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document stands in ``benchmark`` items, and in which.

    Returns one row per input row: doc_id, n_words, n_hit (words inside a run
    that is also a window of an item), n_items, items_sha256 (of the items' ids,
    sorted as text and joined by commas) and contaminated (n_hit > 0).  Null and
    empty texts have no words.  Rows of the benchmark that share an id are one
    item; items without an id count as one with an empty id.  Other columns
    than doc_id, item_id and text are not read.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    rows = docs.select("doc_id", F.xxhash64(body()).alias("text_hash"), body().alias("body"))
    found = stored(rows.mapInArrow(window_finder(fingerprint_bitmap(windows), lengths),
                                   f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, n_words long, spans {SPANS}"),
                   "document-windows")

    # Windows that stand in the same items share one list of them.
    lists = (windows.groupBy("print", "content").agg(F.array_sort(F.collect_set("item")).alias("items"))
             .withColumn("list", F.md5(F.to_json("items"))))
    hits = (found.select("doc_id", "text_hash", F.inline("spans"))
            .join(lists.select("print", "content", "list"), ["print", "content"]))
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    hit_docs = stored(hits.withColumn("new", F.greatest(end - covered, F.lit(0)))
                      .groupBy("doc_id", "text_hash")
                      .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("list")).alias("found"))
                      .withColumn("lists", F.md5(F.array_join("found", ","))), "contaminated-documents")

    # Documents that hit the same lists share one union of them.
    unions = (hit_docs.select("lists", "found").dropDuplicates(["lists"]).select("lists", F.explode("found").alias("list"))
              .join(lists.select("list", "items").dropDuplicates(["list"]), "list")
              .select("lists", F.explode("items").alias("item")).groupBy("lists").agg(F.array_sort(F.collect_set("item")).alias("items"))
              .select("lists", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")))
    hit_docs = hit_docs.join(unions, "lists").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "n_hit", "n_items", "items_sha256")

    every = found.where("n_words is not null")
    none = F.lit(0).cast("long")
    return (every.join(hit_docs, every["doc_id"].eqNullSafe(hit_docs["id"]) & (every["text_hash"] == hit_docs["hash"]), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
                    F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated")))
