"""The corpus operations against brute-force versions, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import embedding_dedup, exact_dedup, html_text, jobs, labelled, mixing, near_dedup, packing, quality, sharding, toxicity, training_order
from shelfwise.llm.html_text import visible_text
from shelfwise.llm.tokens import TextEncoder, vocabulary_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, name string, row string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, near copies, repeated rows, nulls and columns named like internal ones."""
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, None), (5, ""), (6, " \n"), (7, "One two"), (8, "one  TWO"),
             (9, " ".join(words(2, 30_000))), (10, "x" * 9000), (10, "x" * 9000), (11, "x" * 8999 + "y"), (None, "é ü\x1c ß"), (12, " ".join(words(3, 150)))]
    return spark.createDataFrame([(i, t, None, "a" if i == 1 else None, None, "n", "r") for i, t in texts], DOCS)


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(docs, nothing):
    rows = exact_dedup.exact_duplicates(docs, block_bytes=64).collect()
    source = docs.select("doc_id", F.coalesce("text", F.lit(""))).collect()
    assert len(rows) == len(source)
    for row in rows:
        same = [i for i, t in source if hashlib.sha256(t.encode()).hexdigest() == row.text_sha256]
        assert row.group_size == len(same) and row.keep_id == max((i for i in same if i is not None), default=None)
    assert sum(r.kept for r in rows) == len({t for _, t in source})
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len({t for _, t in source})
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    rows = near_dedup.near_duplicates(docs).collect()
    groups = {(r.doc_id, r.component_id) for r in rows}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (9, 9), (10, 10), (11, 11), (None, None), (12, 12)}
    assert sum(r.kept for r in rows) == 10
    assert {r.doc_id: r.n_shingles for r in rows}[7] == 1 and {r.doc_id: r.n_shingles for r in rows}[4] == 0
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 10
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_a_large_group_of_edited_copies(spark):
    base, rng = words(5, 120), random.Random(6)
    texts = [[w if rng.random() > rng.choice([0.0, 0.02, 0.06]) else f"e{i}" for w in base] for i in range(150)]
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    root = list(range(150))
    for _ in range(150):
        new = [min([root[i], *(root[j] for j in range(150) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))]) for i in range(150)]
        if new == root:
            break
        root = new
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table).collect()} == dict(enumerate(root))


def test_token_ids_equal_the_tokenizers():
    encode = TextEncoder(vocabulary_path())
    for text in ["It'S I'LL, don't. İstanbul étude ſ K 12³½", "<|endoftext|>a b,", "日本,語 x y", "a\x00b\x1cc", "ΣΑΣ σας.", "é. É ŉ ǰ", " , .. a,. "]:
        assert encode.encode(text) == encode.words.whole(text)


def test_token_ids_of_random_words_in_many_scripts():
    rng = random.Random(8)
    encode = TextEncoder(vocabulary_path())
    scripts = ["abcXYZ", "éÉİıŞşĞÇñ\u0301\u0307", "कखग\u093c\u093e\u094d", "אבג\u05b8", "ابج\u064b", "ΑΣςσά", "иЙё\u0306", "ไทย\u0e31", "日本語", "한국\u1100\u1161", "ﬁŉǰẞ", "09²½"]
    every = "".join(scripts)
    for _ in range(20_000):
        letters = rng.choice([*scripts, every])
        word = "".join(rng.choices(letters, k=rng.randint(1, 6))) + rng.choice(["", ".", ",", "!", ".,"])
        assert encode.encode(word) == encode.words.whole(word), ascii(word)
    for text in ("TÜRKİYE CUMHURİYETİ,", "ŞİRKETİ.", "क़,"):
        assert encode.encode(text) == encode.words.whole(text)


def test_pieces_of_packed_documents_hold_the_tokenizers_ids(docs):
    whole = TextEncoder(vocabulary_path()).words.whole
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in packing.pack_documents(docs, vocabulary_path()).collect():
        ids = np.append(np.frombuffer(whole(texts[r.doc_id]), dtype="<u4"), np.uint32(1)).astype("<u4")
        assert r.start == 4096 * r.piece and r.length == min(4096, len(ids) - r.start)
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())


def test_packing(docs, nothing):
    pieces = sorted(packing.pack_documents(docs, vocabulary_path()).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends: dict[int, int] = {}
    for r in pieces:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in pieces) // 4096)
    assert [r.length for r in pieces if r.doc_id in (4, 5, 6)] == [1, 1, 1]
    assert packing.pack_documents(nothing, vocabulary_path()).count() == 0


def test_short_pieces_fill_their_sequences(spark):
    for count, length, size in ((20_000, "1L", 4096), (40_000, "id % 13 + 1", 64)):
        pieces = spark.range(count).selectExpr("id as doc_id", "0 as piece", "0L as start", f"{length} as length", "id as ids_crc32")
        packed = packing.pack_pieces(pieces, size).groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.expr("offset + length")).alias("end"))
        ends = packed.collect()
        assert all(r.filled == r.end <= size for r in ends)
        assert sum(r.filled for r in ends) == pieces.agg(F.sum("length")).first()[0]
        assert len(ends) == -(-sum(r.filled for r in ends) // size)


def test_bin_bound_is_never_above_a_packing():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 21, rng.integers(1, 40))
        assert packing.least_bins(np.bincount(lengths, minlength=21), 20) <= len(packing.best_fit(lengths, 20)[2])
    assert packing.least_bins(np.bincount([11] * 5, minlength=21), 20) == 5


def test_source_mix(spark, docs, nothing):
    rows = [(i, f"w{i} " * 9, "big" if i < 800 else "mid" if i < 1000 else "small") for i in range(1100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(table, most_repeats=2.0, block_tokens=1000).collect()
    used = {s: sum(r.tokens for r in mix if r.source == s) for s in ("big", "mid", "small")}
    assert used["big"] == 8000 and used["small"] == 2000 and 2000 < used["mid"] < 4000
    assert {r.doc_id for r in mix} == set(range(1100))
    first = [r for r in mix if r.block == 0]
    assert sorted(r.position for r in first) == list(range(len(first)))
    assert abs(sum(r.tokens for r in first if r.source == "big") / sum(r.tokens for r in first) - used["big"] / sum(used.values())) < 0.05
    assert mixing.mix_sources(docs).count() >= docs.count() and mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_the_last_document_of_a_huge_source_is_used(spark):
    last = F.lit(1 - 5e-10)
    uses = spark.range(1).select(*(mixing.document_uses(F.lit(r), last, least) for r, least in ((1.0, 1), (2.0, 1), (0.5, 0)))).first()
    assert tuple(uses) == (1, 1, 0)


def test_shards(spark, docs, nothing):
    rows = [(i, "x" * (i % 97), "en", "hot" if i % 3 else "cold") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.shard_documents(table, shards=7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert sharding.shard_documents(docs, target_bytes=50_000).count() == docs.count()
    assert sharding.shard_documents(nothing, shards=4).count() == 0


def test_training_order(docs, nothing):
    for size in (1, 2, 5, 1000):
        assert sorted(training_order.permuted(np.arange(size), size, 7)) == list(range(size))
    rows = training_order.training_order(docs, vocabulary_path(), tokens=64, stride=100).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and {len(r.ids) for r in rows} == {128}
    encode = TextEncoder(vocabulary_path())
    ids = b"".join(r.ids[:2 * r.length] for r in sorted((r for r in rows if r.doc_id == 9), key=lambda r: r.piece))
    text = docs.where("doc_id = 9").first().text
    assert np.frombuffer(ids, "<u2")[:-1].tolist() == np.frombuffer(encode.encode(text), "<u4").tolist()
    assert training_order.training_order(nothing, vocabulary_path()).count() == 0


def test_resuming_from_written_shards(docs, nothing, scratch):
    order = training_order.training_order(docs, vocabulary_path(), tokens=64, stride=100)
    shards = training_order.write_shards(order, f"{scratch}/shards")
    rows = sorted(order.collect(), key=lambda r: r.slot)
    assert len(rows) > 300 and sorted(shards.collect(), key=lambda r: r.slot) == rows
    assert sorted(training_order.resume(shards, 150, stride=100).collect(), key=lambda r: r.slot) == rows[150:]
    for shard in range(-(-len(rows) // 100)):
        file, = (f for f in os.listdir(f"{scratch}/shards/shard={shard}") if f.endswith(".parquet"))
        slots = pq.ParquetFile(f"{scratch}/shards/shard={shard}/{file}").read(["slot"]).column("slot").to_pylist()
        assert slots == [r.slot for r in rows[100 * shard:100 * shard + 100]]
    assert training_order.write_shards(training_order.training_order(nothing, vocabulary_path()), f"{scratch}/none").count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((300, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(1000 + i, (base[0] + 0.05 * rng.standard_normal(16)).tolist(), 0) for i in range(40)] + [(2000 + i, base[1].tolist(), 1) for i in range(5)]
    odd = [(3000, None, 0), (3001, [0.0] * 16, 0), (3002, [float("nan")] * 16, 0), (3003, base[0].tolist(), None), (3004, [1.0, None], 0), (3005, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    assert [found[r[0]].n_links for r in rows] == links.tolist()
    assert found[1039].component_id == 0 and found[2004].component_id == 1
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)
    assert {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, block_values=500).collect()} == found


def test_rare_links_among_many_vectors(spark):
    rng = np.random.default_rng(8)
    unit = rng.standard_normal((12_000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.standard_normal((300, 64))
    aside -= (aside * unit[:300]).sum(axis=1, keepdims=True) * unit[:300]
    near = 0.94 * unit[:300] + np.sqrt(1 - 0.94 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(12_300), "embedding": [*unit, *near], "label": np.zeros(12_300, np.int64)}))
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert found == {i: (int(i < 300 or i >= 12_000), i - 12_000 if i >= 12_000 else i) for i in range(12_300)}


def test_neighbour_graph_finds_what_comparing_all_finds(spark):
    rng = np.random.default_rng(4)
    groups = np.repeat(rng.standard_normal((60, 24)), 12, axis=0) + 0.22 * rng.standard_normal((720, 24))
    rows = np.concatenate((groups, rng.standard_normal((900, 24)))) + 0.5
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(1620), "embedding": [*rows], "label": np.arange(1620) // 12 % 3 // 2}))
    whole, cut, blocks = ([(r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table, **sizes).orderBy("vec_id").collect()]
                          for sizes in ({}, {"leaf": 100}, {"leaf": 100, "block_values": 1200}))
    assert sum(links for _, links, _ in whole) > 1000
    assert sum(links for _, links, _ in cut) >= 0.999 * sum(links for _, links, _ in whole)
    assert cut == blocks and all(a[1] >= b[1] for a, b in zip(whole, cut))


def test_neighbours_of_neighbours_are_linked(spark):
    # Vectors in a row, of which only adjacent ones share a leaf; others are similar all the same.
    angles = [0.0, 0.1, 0.2, 0.3, 1.2]
    placed = spark.createDataFrame([(i, 1 + i, [float(np.cos(a)), float(np.sin(a))], [i, i + 1]) for i, a in enumerate(angles)],
                                   "node long, copies long, embedding array<double>, leaves array<long>")
    graph = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (3, 4)], "a long, b long")
    found = embedding_dedup.refine(placed, graph, 0.93).select("a", "b", "copies_a", "copies_b")
    assert sorted(map(tuple, found.collect())) == [(0, 2, 1, 3), (0, 3, 1, 4), (1, 3, 2, 4)]


def test_quality_tells_words_apart(spark):
    # Made-up texts, alike in spelling and punctuation; only their words differ.
    rng = random.Random(1)
    kinds = (["really", "things", "stuff", "amazing", "great", "basically"], ["river", "valley", "stone", "bridge", "market", "harvest"])
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=60)) + ".") for i in range(120)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    held = quality.quality_scores(texts, labels).where("held_out").collect()
    assert len(held) > 10 and all(r.predicted == r.doc_id % 2 for r in held)


def test_the_quality_fit_holds_no_dense_table(spark, monkeypatch):
    # Made-up texts of random words.
    monkeypatch.setattr(quality, "BLOCK", 16)
    texts = spark.createDataFrame([(i, " ".join(words(i, 40))) for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000)], "doc_id long, quality int")
    tracemalloc.start()
    try:
        quality.quality_scorer(texts, labels)
        assert tracemalloc.get_traced_memory()[1] < 1000 * quality._COLUMNS * 4
    finally:
        tracemalloc.stop()


def test_scores_on_held_out_labels(spark, data_root, docs):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label, least in ((jobs.document_quality, "quality", 0.95), (jobs.document_toxicity, "toxic", 0.9)):
        held = job(spark, folder).where("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    none = labels.limit(0)
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity_scores(docs, none).collect()} == {0.5}


def test_labelled_texts_of_any_length_are_learnt_from(spark):
    # Made-up texts: what marks label 1 stands only at the end of texts of 60 kB, and across the edge of a slice.
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["calm", "river", "stone"], k=12_000)) + (" zqxj vkzq!! ##" * 40 if i % 2 else "")) for i in range(24)]
    docs = spark.createDataFrame([*rows, (99, None), (99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(24)] + [(5, 1, 1), (None, 1, 1), (500, 1, None)], "doc_id long, quality int, toxic int")
    assert labelled.labelled_sample(docs, labels, "toxic", 5).groupBy("label").count().orderBy("label").collect() == [(0, 5), (1, 5)]
    for scores in (toxicity.toxicity_scores(docs, labels), quality.quality_scores(docs, labels)):
        found = scores.collect()
        assert len(found) == 26 and all((r.score > 0.5) == r.doc_id % 2 for r in found if r.doc_id < 24)
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == quality.quality_scores(docs.limit(0), labels).count() == 0


def test_slices_add_no_characters(monkeypatch):
    raw = " ".join(words(4, 300)).encode()
    whole = toxicity.present(raw)
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 50)
    assert (toxicity.present(raw) == whole).all()


def test_visible_text():
    page = ("<title>x</title><p>Hi <b>there</b>&amp;<p>two<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table>"
            "<div hidden>no</div><script>no</script><pre>a\n  b</pre>")
    assert visible_text(page) == "Hi there&\n\ntwo\n\n- a\n- b\n  1. c\n\nName       N\nlong name  1\n\na\n  b"
    assert visible_text(None) == visible_text("<!-- only -->") == ""
    assert visible_text("<div>" * 5000 + "deep") == "deep"


def test_tables_keep_every_cell_under_its_column():
    assert visible_text("<table><tr><th colspan=2>Wide<th>N<tr><td>aaa<td>bb<td>1</table>") == "Wide     N\naaa  bb  1"
    assert visible_text("<table><tr><td rowspan=2>all<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>") == "all  b  c\n     d  e\nf    g  h"
    long = "word " * 15 + "end"
    assert visible_text(f"<table><tr><td>Text<td>N<tr><td>{long}<td>1<tr><td>b<td>2</table>") == f"Text  N\n{long}\n      1\nb     2"
    assert visible_text("<table><tr><td colspan=0 rowspan=x>a<td colspan=99999999999>b<td>c</table>") == "a  b  c"


def test_lists_start_where_they_say():
    assert visible_text("<ol start=5><li>e<li>f</ol><ol start=x><li>a</ol>") == "5. e\n6. f\n\n1. a"


def test_what_a_reader_does_not_see():
    assert visible_text("<dialog>no</dialog><dialog open>yes</dialog>") == "yes"
    assert visible_text("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>") == "yes"
    assert visible_text("<div style='display:none'>no <b style='visibility:visible'>no</b></div>") == ""
    css = "<style>/* .seen {display:none} */ .ad, p.off, #x { color: red; display : none } @media print { .seen { display: none } } b i {display:none}</style>"
    assert visible_text(css + "<p class='big ad'>no<p class=off>no<div class=off>yes</div><div id=x>no</div><p class=seen>and <b><i>this") == "yes\n\nand this"


def test_time_does_not_depend_on_depth():
    begin = time.process_time()
    assert visible_text("<div>" * 100_000 + "deep") == "deep"
    assert time.process_time() - begin < 20


def test_page_texts(spark):
    rows = [(1, "u", "<p>a", "t"), (1, "u", "<p>a", "t"), (None, None, None, None), (2, "u", "", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert [tuple(r) for r in html_text.page_texts(pages).collect()] == [(1, "u", "a"), (1, "u", "a"), (None, None, ""), (2, "u", "")]
    assert html_text.page_texts(pages.limit(0)).count() == 0


def test_text_of_formulas_and_drawings():
    formula = ("<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
               "<annotation encoding='tex'>no</annotation></semantics></math> holds")
    assert visible_text(formula) == "So x= 1 2 holds"
    drawing = "<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d='M0 0'/><text>Inlet</text><text>Pump</text></svg>"
    assert visible_text(f"<p>See {drawing}there") == "See Inlet Pump there"
    assert visible_text("<desc>shown</desc>") == "shown"


def test_pages_that_leave_out_the_end_of_the_head():
    assert visible_text("<html><head><title>x</title><p>Text") == "Text"
    assert visible_text("<head>\n<meta charset=utf-8><style>p {}</style>\n<script>no</script> Plain <b>text</b>") == "Plain text"
    assert visible_text("<head><title>x</title><noscript><p>no</noscript></head><body>Text") == "Text"
    assert visible_text("<head><html><head><title>x</title>Text") == "Text"
