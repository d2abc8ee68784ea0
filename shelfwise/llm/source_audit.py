"""How the sources of each language differ in their use of words.

Texts are cut into terms and counted inside each task with whole-column Arrow
functions; only counts per source and term leave it.  Terms that enough of a
language's documents use are kept, and every source gets a smoothed share for
each of them.  The shares are then dealt by term into blocks.  Each block holds a
table of sources by terms of bounded size and adds its part to the distance
between every two sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored

# Everything but letters separates terms; characters beyond ASCII count as letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SHARE_UNITS = 1_000_000_000
SMOOTHING = 5
# Rows of partial counts that a task gathers before it hands them on.
MOST_PARTIAL_ROWS = 1_000_000
# Texts are cut into terms in slices of about this many bytes.
SLICE_BYTES = 16 << 20
# Cells (sources x terms) of one block's table.
BLOCK_CELLS = 4_000_000

COUNTS = "lang string, source string, term string, uses long, docs long"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts together take about SLICE_BYTES; one text is never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        limit = (ends[start - 1] if start else 0) + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit)))
        yield batch.slice(start, stop - start)
        start = stop


def count_terms(part: pa.RecordBatch) -> pa.Table:
    """Uses and documents of each term by language and source; each group also has a row without a term."""
    groups = pa.table({"lang": part.column("lang"), "source": part.column("source")})
    listed = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), SEPARATORS)
    terms = listed.flatten().dictionary_encode()
    per_doc = (pa.table({"doc": pc.list_parent_indices(listed), "code": terms.indices})
               .group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")]))
    rows = groups.take(per_doc["doc"])
    counted = pa.table({"lang": rows["lang"], "source": rows["source"], "code": per_doc["code"], "uses": per_doc["count_all"]})
    counted = (counted.group_by(["lang", "source", "code"], use_threads=False).aggregate([("uses", "sum"), ([], "count_all")])
               .rename_columns(["lang", "source", "code", "uses", "docs"]))
    found = pa.table({"lang": counted["lang"], "source": counted["source"], "term": terms.dictionary.take(counted["code"].combine_chunks()),
                      "uses": counted["uses"], "docs": counted["docs"]})
    found = found.filter(pc.not_equal(found["term"], ""))
    seen = groups.group_by(["lang", "source"], use_threads=False).aggregate([])
    none = pa.array(np.zeros(len(seen), dtype=np.int64))
    bare = pa.table({"lang": seen["lang"], "source": seen["source"], "term": pa.nulls(len(seen), pa.string()), "uses": none, "docs": none})
    return pa.concat_tables([found, bare])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts, merged while they fit the bound."""
    kinds = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("uses", pa.int64()), ("docs", pa.int64())])

    def merged(tables: list[pa.Table]) -> pa.Table:
        return (pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False)
                .aggregate([("uses", "sum"), ("docs", "sum")]).rename_columns(kinds.names))

    held, size = [], 0
    for batch in batches:
        for part in _slices(batch):
            held.append(count_terms(part).cast(kinds))
            size += len(held[-1])
            if size > MOST_PARTIAL_ROWS:
                held = [merged(held)]
                size = len(held[0])
                if size > MOST_PARTIAL_ROWS // 2:
                    yield from held[0].to_batches(max_chunksize=100_000)
                    held, size = [], 0
    if held:
        yield from merged(held).to_batches(max_chunksize=100_000)


def term_counts(docs: DataFrame) -> DataFrame:
    """Uses and documents per language, source and term, with one row without a term for each source."""
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    return (docs.select(text, lang, source).mapInArrow(_partial_counts, COUNTS)
            .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))


def share(uses: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a source's words in billionths, rounded down, plus one; exact at any count."""
    whole = F.call_function("div", (uses + SMOOTHING).cast("decimal(27,0)") * SHARE_UNITS, (total + terms * SMOOTHING).cast("decimal(27,0)"))
    return whole.cast("long") + 1


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms each source uses more than its language.

    Terms are runs of letters without the case of A-Z; null texts, languages
    and sources count as empty.  A language keeps the terms that at least
    ``least_docs`` of its documents use.  With count uses of a term, N uses of
    kept terms and V kept terms, the share is 1 + floor(1e9 * (count + 5) / (N + 5 V)).

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source of the language with the sum of differences of shares over all
    kept terms; part ``term`` has the ``top_terms`` kept terms whose share in the
    source exceeds that in the language the most.  Ties rank by item.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(counts.where("term is not null").groupBy("lang", "term")
                  .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("lang_uses")).where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    uses = counts.join(kept, ["lang", "term"])
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    zero = F.lit(0).cast("long")
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = stored(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                     .select("lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("terms", zero).alias("terms"),
                             F.coalesce("lang_total", zero).alias("lang_total")), "source-totals")
    shares = stored(uses.join(sources, ["lang", "source"])
                    .select("lang", "source", "term", share(F.col("uses"), F.col("total"), F.col("terms")).alias("share"),
                            share(F.col("lang_uses"), F.col("lang_total"), F.col("terms")).alias("lang_share")), "term-shares")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    over = (shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                      (F.col("share") - F.col("lang_share")).alias("value"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))
    pairs = source_distances(shares, sources).withColumn("rank", F.row_number().over(best))
    return over.unionByName(pairs.select(over.columns))


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed difference of shares between every two sources of a language."""
    # One row per source and block, with the source's share of terms it does not use.
    blocks = F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / BLOCK_CELLS).cast("int")
    blocks = F.greatest(blocks, F.lit(1))
    unused = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    listed = stored(sources.select("lang", "source", unused.alias("share"), blocks.alias("blocks")), "source-blocks")
    bases = listed.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                          F.lit(None).cast("string").alias("term"), "share")
    sizes = listed.select("lang", "blocks").distinct()
    cells = shares.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "share")

    def distances(table: pa.Table) -> pa.Table:
        base = table.filter(pc.is_null(table["term"]))
        used = table.filter(pc.is_valid(table["term"]))
        names = base["source"].combine_chunks()
        terms = used["term"].combine_chunks().dictionary_encode()
        grid = np.repeat(base["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
        grid[pc.index_in(used["source"], names).to_numpy(), terms.indices.to_numpy()] = used["share"].to_numpy()
        apart = np.array([np.abs(grid - row).sum(axis=1) for row in grid])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = table["lang"][0].as_py()
        return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                         "value": apart[one, other]})

    return (bases.unionByName(cells).groupBy("lang", "block").applyInArrow(distances, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
