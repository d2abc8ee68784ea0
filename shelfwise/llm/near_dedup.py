"""Near-duplicate documents by a multi-index search over MinHash signatures.

A signature holds 40 symbols of 16 bits; two texts agree in a symbol with about
their Jaccard similarity.  It is cut into 10 chunks of 4 symbols.  When two
signatures differ in at most 19 symbols, some chunk has at most one error, so
the two share the key made of that chunk without the wrong symbol.  Indexing
each document under all 40 such keys therefore finds every pair within that
distance.  At the threshold of 0.75 a pair shares no key about once in 600,000.

Links are confirmed on the full shingle sets.  Documents under one key are not
all paired.  In a few merging rounds each is compared with one leader of the
key, which joins large groups of copies at a cost in proportion to their size.
A closing pass then compares what still lies in different components under a
common key, so every candidate pair is either compared or already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import merge_components
from shelfwise.llm.shared import body, pick_rows, stored
from shelfwise.llm.shingles import constants, mixed, overlap, shingle_set

CHUNKS, CHUNK_SYMBOLS = 10, 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
SIMILARITY_PCT = 75
# A digest keeps four bits of 96 minima, the signature's among them.  Texts at the threshold
# differ in 22.5 of them on average; 44 lies five standard deviations above.
FUNCTIONS = 96
DIGEST = [f"d{i}" for i in range(FUNCTIONS // 16)]
MOST_DIFFERENT = 44
# Texts compared with one another in one call.
BLOCK = 64

_FLIPS = constants(FUNCTIONS, 37)
_FACTORS = constants(FUNCTIONS, 41)
_BLOCK = 2048
_NIBBLES = np.arange(0, 64, 4, dtype=np.uint64)

SKETCH = ("node long, doc_id {id}, text_hash long, n_shingles long, set_hash binary, "
          + "".join(f"{c} long, " for c in DIGEST) + "keys array<long>")


def text_hash() -> Column:
    """Tells the texts of rows with the same doc_id apart."""
    return F.xxhash64(body())


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of the fixed hash functions."""
    low = np.full(len(_FLIPS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        part = (shingles[start:start + _BLOCK] ^ _FLIPS[:, None]) * _FACTORS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return mixed(low)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """The 40 keys of a signature: each chunk with each of its symbols left out."""
    chunks = (symbols & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = []
    for gone in range(CHUNK_SYMBOLS):
        a, b, c = (chunks[:, k] for k in range(CHUNK_SYMBOLS) if k != gone)
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(gone)
        keys.append((place << np.uint64(48)) | (a << np.uint64(32)) | (b << np.uint64(16)) | c)
    return np.concatenate(keys).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set hash, digest and index keys of each text."""
    for batch in batches:
        sizes, names, digests, keys, ends = [], [], [], [], [0]
        for raw in batch.column("body"):
            found = shingle_set(raw.as_py())
            sizes.append(len(found))
            names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            low = minima(found) if len(found) else np.zeros(len(_FLIPS), dtype=np.uint64)
            digests.append(((low & np.uint64(15)).reshape(-1, 16) << _NIBBLES).sum(axis=1, dtype=np.uint64))
            if len(found):
                keys.append(index_keys(low[:SYMBOLS]))
            ends.append(ends[-1] + SYMBOLS * bool(len(found)))
        columns = np.array(digests, dtype=np.uint64).reshape(-1, len(DIGEST)).T.astype(np.int64).copy()
        flat = np.concatenate(keys) if keys else np.empty(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(names, pa.binary()), *map(pa.array, columns),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
            names=["node", "doc_id", "text_hash", "n_shingles", "set_hash", *DIGEST, "keys"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    recent: dict[int, np.ndarray] = {}

    def shingles(node: int, raw: pa.Scalar) -> np.ndarray:
        if node not in recent:
            if len(recent) >= 64:
                recent.clear()
            recent[node] = shingle_set(raw.as_py())
        return recent[node]

    for batch in batches:
        keep = []
        a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
        for i, (x, y) in enumerate(zip(a, b)):
            left, right = shingles(x, batch.column("body_a")[i]), shingles(y, batch.column("body_b")[i])
            shared = overlap(left, right)
            if 100 * shared >= SIMILARITY_PCT * (len(left) + len(right) - shared):
                keep.append(i)
        yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))


def sketches(docs: DataFrame) -> DataFrame:
    """One stored row per document: its row number ``node``, shingle count, digests and index keys."""
    rows = docs.select(F.monotonically_increasing_id().alias("node"), "doc_id",
                       text_hash().alias("text_hash"), body().alias("body"))
    return stored(rows.mapInArrow(_sketch, SKETCH.format(id=docs.schema["doc_id"].dataType.simpleString())), "sketches")


def _similar_digests(a: str, b: str) -> str:
    """SQL: whether set sizes and digests allow two documents to be linked."""
    terms = []
    for c in DIGEST:
        # Fold each group of four bits onto its lowest, which is then set where the digests differ.
        twos = f"(({a}.{c} ^ {b}.{c}) | shiftrightunsigned({a}.{c} ^ {b}.{c}, 2))"
        terms.append(f"bit_count(({twos} | shiftrightunsigned({twos}, 1)) & {0x1111111111111111})")
    return (f"least({a}.n, {b}.n) * 100 >= greatest({a}.n, {b}.n) * {SIMILARITY_PCT} and "
            f"{' + '.join(terms)} <= {MOST_DIFFERENT}")


def _linked_components(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, root) for the documents of ``sets`` (distinct shingle sets) that share an index key with another."""
    postings = sets.select(F.explode("keys").alias("key"), "node")
    shared = stored(postings.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
                    .where("least < most").select("key"), "shared-keys")
    digests = sets.select("node", F.col("n_shingles").alias("n"), *DIGEST)
    members = stored(postings.join(shared, "key").join(digests, "node"), "members")
    labels = stored(members.select("node", F.col("node").alias("root")).distinct(), "labels")
    sources = sets.join(labels, "node", "left_semi").select("node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    texts = docs.select("doc_id", text_hash().alias("text_hash"), body().alias("body"))
    texts = stored(sources.join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
                   .select("node", "body"), "candidate-texts")

    labels = _merge_with_leaders(members, labels, texts, F.col("node"))
    members = _open_members(members, labels)
    common = _common_shingles(members, texts)
    # Now the document with the most common shingles leads: the one that edited copies are closest to.
    members = members.drop("root").join(common, "node", "left").withColumn("common", F.coalesce("common", "n"))
    labels = _merge_with_leaders(members, labels, texts, -F.col("common"))
    members = _open_members(members, labels)
    digests = stored(labels.join(digests, "node").join(common, "node", "left").withColumn("common", F.coalesce("common", "n")), "last-digests")
    return merge_components(labels, _links_between_components(members.select("key", "node"), digests, texts))


def _merge_with_leaders(members: DataFrame, labels: DataFrame, texts: DataFrame, rank: Column) -> DataFrame:
    """Labels after comparing each member with its key's leader: the first by ``rank`` in the key's smallest component."""
    now = _open_members(members, labels)
    leader = F.min(F.struct("root", rank.alias("rank"), "node", "n", *DIGEST))
    leaders = stored(now.groupBy("key").agg(leader.alias("leader")).select("key", "leader.*"), "leaders")
    pairs = now.alias("m").join(leaders.alias("l"), F.expr(f"m.key = l.key and m.root <> l.root and {_similar_digests('m', 'l')}"))
    return merge_components(labels, _links(pairs.select(F.col("m.node").alias("a"), F.col("l.node").alias("b")), texts))


def _shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (node, root, shingle) for each distinct shingle, a few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            sets = [shingle_set(raw.as_py()) for raw in part.column("body")]
            sizes = [len(s) for s in sets]
            node, root = (np.repeat(part.column(c).to_numpy(), sizes) for c in ("node", "root"))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root), pa.array(np.concatenate(sets).astype(np.int64))],
                                             names=["node", "root", "shingle"])


def _common_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, common): how many shingles of an open document occur in another component.

    The others are in no intersection that is still to be computed, so this
    number bounds it.  That settles edited copies of one text that share most
    of their words, but too few to be linked, without comparing them.
    """
    roots = members.select("node", "root").distinct()
    held = texts.join(roots, "node").mapInArrow(_shingles_of, "node long, root long, shingle long")
    held = stored(held, "open-shingles")
    shared = stored(held.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most"))
                    .where("least < most").select("shingle"), "shared-shingles")
    counts = held.join(shared, "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("common"))
    return stored(roots.join(counts, "node", "left").select("node", F.coalesce("common", F.lit(0)).alias("common")), "common-shingles")


def _open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members with their roots, under keys that still hold more than one component."""
    now = members.join(labels, "node")
    still = stored(now.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"))
                   .where("least < most").select("key"), "open-keys")
    return stored(now.join(still, "key"), "open-members")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar, confirmed on full shingle sets."""
    both = (stored(pairs.distinct(), "pairs")
            .join(texts.select(F.col("node").alias("a"), F.col("body").alias("body_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("body").alias("body_b")), "b"))
    return stored(both.select("a", "b", "body_a", "body_b").mapInArrow(_confirm, "a long, b long"), "links")


def _compare_blocks(group: pa.Table) -> pa.Table:
    """For each asking document, the first document of the component it asks about that it is similar to."""
    sets = [shingle_set(raw.as_py()) for raw in group.column("body")]
    node, root, asks = (group.column(c).to_pylist() for c in ("node", "root", "asks"))
    heard: dict[int, list[int]] = {}
    for i, asking in enumerate(asks):
        if not asking:
            heard.setdefault(root[i], []).append(i)
    links = []
    for i, asking in enumerate(asks):
        for j in heard.get(root[i], ()) if asking else ():
            least, most = sorted((len(sets[i]), len(sets[j])))
            if 100 * least >= SIMILARITY_PCT * most:
                shared = overlap(sets[i], sets[j])
                if 100 * shared >= SIMILARITY_PCT * (least + most - shared):
                    links.append((node[i], node[j]))
                    break
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between_components(members: DataFrame, digests: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that meet under a key, enough to join all that are connected.

    Each document of the smaller component is compared with the whole larger
    one, a block of texts against a block, so no pair becomes a row.
    """
    most = "least(m.common, p.common)"
    possible = f"100 * {most} >= {SIMILARITY_PCT} * (m.n + p.n - {most}) and {_similar_digests('m', 'p')}"
    linkable = digests.where(f"100 * common >= {SIMILARITY_PCT} * n")
    sizes = digests.groupBy("root").agg(F.count("*").alias("size"))
    nodes = stored(linkable.join(stored(sizes, "component-sizes"), "root"), "sized-digests")
    now = stored(members.join(nodes, "node"), "sized-members")
    # A key names each component once, however many documents it has there.
    present = stored(now.groupBy("key", "root", "size").agg(F.min(F.struct("node", "n", "common", *DIGEST)).alias("one"))
                     .select("key", "root", "size", "one.*"), "present-components")
    meets = stored(now.alias("m").join(present.alias("p"), F.expr(
        f"m.key = p.key and (m.size < p.size or m.size = p.size and m.root < p.root) and (p.size > 1 or {possible})"))
        .select("m.node", F.col("p.root").alias("root"), F.col("p.size").alias("size")).distinct(), "component-meetings")

    batches = meets.count() // BLOCK + 1
    parts = stored(meets.groupBy("root", "size").count()
                   .select("root", F.ceil(F.col("count") / BLOCK).alias("rows"), F.ceil(F.col("size") / BLOCK).alias("columns")), "block-counts")

    def each(column: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))

    def own(column: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(column))

    asking = meets.select("node", "root").join(parts, "root").select("node", "root", own("rows").alias("row"), each("columns").alias("column"), "rows", "columns", F.lit(True).alias("asks"))
    heard = nodes.select("node", "root").join(parts, "root").select("node", "root", each("rows").alias("row"), own("columns").alias("column"), "rows", "columns", F.lit(False).alias("asks"))
    # Components of one block share a call with others.
    block = F.when((F.col("rows") > 1) | (F.col("columns") > 1), F.xxhash64("root", "row", "column")).otherwise(F.pmod(F.xxhash64("root"), F.lit(batches)))
    both = asking.unionByName(heard).select("node", "root", "asks", block.alias("block"))
    return stored(both.join(texts, "node").groupBy("block").applyInArrow(_compare_blocks, "a long, b long"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by five-word shingle sets with a Jaccard similarity of 0.75 or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of the group), kept (true for one row of each group, with
    that doc_id), text_hash.  Texts that are null, empty or without
    words have no shingles and link with nothing; texts of fewer than five
    words link when all their words are equal.  Rows that repeat a doc_id are
    separate documents; null ids sort last.  Other input columns are ignored.
    """
    found = sketches(docs)
    classes = stored(found.where("n_shingles > 0").groupBy("set_hash")
                     .agg(F.min("node").alias("first"), F.count("*").alias("size")).where("size > 1").select("set_hash", "first"), "equal-sets")
    class_of = found.join(classes, "set_hash", "left").withColumn("first", F.coalesce("first", "node"))
    sets = stored(class_of.where("first = node and n_shingles > 0").drop("first", "set_hash"), "distinct-sets")
    labels = _linked_components(docs, sets)
    members = stored(class_of.select("node", "doc_id", "n_shingles", "text_hash", "first")
                     .join(labels.select(F.col("node").alias("first"), "root"), "first", "left")
                     .select("node", "doc_id", "n_shingles", "text_hash", F.coalesce("root", "first").alias("root")), "near-groups")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node")
    heads = stored(members.groupBy("root").agg(F.min(order).alias("head"), F.count("*").alias("size"))
                   .where("size > 1").select("root", "head"), "near-heads")
    head = F.coalesce("head", order)
    return (members.join(heads, "root", "left")
            .select("doc_id", "n_shingles", head["doc_id"].alias("component_id"), (head["node"] == F.col("node")).alias("kept"), "text_hash"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    Of rows that repeat both doc_id and text one is left.
    """
    return pick_rows(docs, near_duplicates(docs).where("kept").select("doc_id", "text_hash"), text_hash())
