"""Packing of tokenised documents into as few training sequences as possible.

Pieces are dealt into groups of about as many tokens and packed in each by best
fit, longest first.  A lower bound from dual feasible functions certifies how
many sequences any packing needs, of a group and of all pieces.  Groups above
their bound and sequences with wide gaps give up their pieces, which are dealt
anew and packed again, until the total meets the bound, what is left fits in
one group, or packing again saves no sequence.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored
from shelfwise.llm.tokens import END_OF_DOCUMENT, encoder

SEQUENCE_TOKENS = 4096
# A group holds the tokens of this many full sequences.
GROUP_SEQUENCES = 256
# A sequence is settled when at most one in WIDE of its places is free.
WIDE = 128
PLACED = "doc_id {id}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, again boolean"


def token_pieces(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and end mark, cut into pieces of at most ``tokens``: where they lie and their checksum."""
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            rows, owners = [], []
            for owner, text in enumerate(batch.column("text")):
                ids = encode(text.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[start:start + 4 * tokens]
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
                    owners.append(owner)
            piece, start, length, crc = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin and offset of each piece by best fit decreasing, and how full each bin is."""
    bins, offsets, filled = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    gaps: list[int] = []  # the distinct free amounts, ascending, with the bins that have each
    by_gap: dict[int, list[int]] = {}
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect.bisect_left(gaps, length)
        if at < len(gaps):
            gap = gaps[at]
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[at]
        else:
            gap, chosen = size, len(filled)
            filled.append(0)
        bins[item], offsets[item] = chosen, filled[chosen]
        filled[chosen] += length
        left = gap - length
        if left and left not in by_gap:
            bisect.insort(gaps, left)
            by_gap[left] = []
        if left:
            by_gap[left].append(chosen)
    return bins, offsets, np.array(filled, dtype=np.int64)


def least_bins(counts: np.ndarray, size: int) -> int:
    """A lower bound on the bins for ``counts[n]`` pieces of each length n.

    For every limit up to half a bin, pieces longer than the bin less the limit
    count as a whole bin and pieces shorter than the limit as nothing; no
    packing can use fewer bins than these values add up to.
    """
    lengths = np.arange(size + 1)
    totals = np.concatenate(([0], np.cumsum(counts * lengths)))
    numbers = np.concatenate(([0], np.cumsum(counts)))
    limit = np.arange(size // 2 + 1)
    whole = numbers[-1] - numbers[size - limit + 1]
    middle = totals[size - limit + 1] - totals[limit]
    return int((whole + -(-middle // size)).max())


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: a gapless place in a sequence of at most ``size`` tokens."""
    kind = pieces.schema["doc_id"].dataType.simpleString()
    by_length = pieces.groupBy("length").count().collect()  # at most ``size`` rows
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in by_length:
        counts[row["length"]] = row["count"]
    needed, tokens = least_bins(counts, size), int((counts * np.arange(size + 1)).sum())
    if not tokens:
        return pieces.selectExpr("*", "0L as sequence_id", "0L as offset")
    # ``before`` is the last packing of the pieces that are packed again, into ``most`` sequences.
    done, used, before, most, turn = [], 0, None, 0, 0
    while True:
        groups = -(-tokens // (size * GROUP_SEQUENCES))

        def pack(group: pa.Table) -> pa.Table:
            group = group.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
            lengths = group.column("length").to_numpy()
            bins, offsets, filled = best_fit(lengths, size)
            above = len(filled) > least_bins(np.bincount(lengths, minlength=size + 1), size)
            first = (turn << 50) + (group.column("group")[0].as_py() << 24)
            out = group.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            for name, values in (("sequence_id", first + bins), ("offset", offsets), ("again", above | (filled[bins] < size - size // WIDE))):
                out = out.append_column(name, pa.array(values))
            return out

        dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups)))
        packed = stored(dealt.groupBy("group").applyInArrow(pack, PLACED.format(id=kind)), "packed")
        total, left, tokens = packed.agg(F.count_if(F.col("offset") == 0), F.count_if(F.col("again") & (F.col("offset") == 0)),
                                         F.sum(F.when(F.col("again"), F.col("length")).otherwise(0))).first()
        if before is not None and total >= most:
            done.append(before)
            break
        if used + total <= needed or groups == 1 or not left:
            done.append(packed)
            break
        done.append(packed.where("not again"))
        before, most, used, turn = packed.where("again"), left, used + total - left, turn + 1
        pieces = before.drop("sequence_id", "offset", "again")
    return reduce(DataFrame.unionByName, done).drop("again")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents packed into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  Only documents longer than a sequence are cut.  A
    null or empty text is its end mark alone; rows that repeat a doc_id are
    packed separately; other columns are ignored.
    """
    return pack_pieces(stored(token_pieces(docs, vocabulary, size), "token-pieces"), size)
