"""Decontamination, clustering and source audit against brute-force versions on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import clustering, decontamination, source_audit

DOCS = "doc_id long, text string, lang string, source string, print string, list string, term string, items string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.choice([2, 3]))) for _ in range(count)]


def expected_overlap(texts: dict, items: list[tuple], window: int = 10) -> dict:
    """Hit words, items and their digest by comparing every run of words with every item's windows."""
    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = collections.defaultdict(set)
    for item, text in items:
        found = cut(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows[tuple(found[i:i + size])].add("" if item is None else str(item))
    out = {}
    for key, text in texts.items():
        found, hit, names = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                same = windows.get(tuple(found[i:i + size]))
                if same:
                    hit |= set(range(i, i + size))
                    names |= same
        out[key] = (len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    return out


def test_contamination(spark):
    rng = random.Random(4)
    base = words(rng, 60)
    items = [(1, " ".join(base[:25])), (2, " ".join(base[10:30]).upper()), (10, " ".join(base[:12])), (3, "Only Four Words here"), (4, None),
             (5, ""), (None, " ".join(base[40:55])), (6, "ünï-code 12 34"), (7, " ".join(words(rng, 40))), (7, "second text of item seven")]
    texts = {1: " ".join(words(rng, 30) + base[5:20] + words(rng, 9)), 2: " ".join(base), 3: "--".join(base[10:20]), 4: " ".join(base[10:19]),
             5: None, 6: "", 7: "só only four, WORDS: here. Ünï code 12 34", 8: "ÜNÏ code 12 34 Ünï", 9: " ".join(words(rng, 500)),
             10: " ".join(words(rng, 4000) + base[:30] + words(rng, 3000) + base[:30]), 11: "!!", 12: "x" * 5000}
    rows = [(i, t, None, None, "p", "l", "t", "i") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[2], *rows[0][2:])], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = expected_overlap(texts, items)
    expected[None] = expected[2]
    rows = decontamination.contamination(docs, bench).collect()
    assert len(rows) == len(texts) + 2
    assert all(tuple(r)[1:] == expected[r.doc_id] for r in rows)
    assert decontamination.contamination(docs.limit(0), bench).count() == 0
    clean = decontamination.contamination(docs, bench.limit(0)).collect()
    assert len(clean) == len(texts) + 2 and not any(r.contaminated or r.n_items for r in clean)


def test_long_texts_are_read_in_pieces(monkeypatch):
    base = words(random.Random(5), 400)
    batch = pa.RecordBatch.from_pylist([{"doc_id": 1, "text_hash": 2, "body": " ".join(base).encode()}, {"doc_id": 2, "text_hash": 3, "body": b""}])
    every = decontamination.window_finder(np.full(1 << (decontamination.BITMAP_BITS - 3), 255, dtype=np.uint8), [4, 10])

    def found():
        rows = [r for part in every(iter([batch])) for r in part.to_pylist()]
        assert [r["n_words"] for r in rows if r["n_words"] is not None] == [400, 0]
        return {(s["start"], s["length"], s["print"], s["content"]) for r in rows for s in r["spans"]}

    whole = found()
    assert len(whole) == 397 + 391
    monkeypatch.setattr(decontamination, "PIECE_BYTES", 100)
    assert found() == whole


def test_pieces_hold_every_run_of_words():
    rng = random.Random(9)
    for overlap in (0, 3, 9):
        for text in (b"", b" ", b"one", " ".join(words(rng, 300)).encode(), b"a " * 500, b"b" * 400 + b" c d"):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(decontamination, "PIECE_BYTES", 50)
                pieces = list(decontamination.word_pieces(text, overlap))
            every = text.split()
            assert sum(new for _, new, _ in pieces) == len(every)
            assert all(every[first:first + len(found)] == found for first, _, found in pieces)
            runs = {(first + i) for first, _, found in pieces for i in range(len(found) - overlap)}
            assert runs == set(range(len(every) - overlap)) or len(every) <= overlap


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, dimensions: int) -> dict:
    """k-means over all distances, in Python's whole numbers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = collections.defaultdict(list)
        for _, v in kept:
            members[near(v)[1]].append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if members[k] else c for k, c in enumerate(centroids)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    spread = collections.Counter()
    for _, k, d in found:
        spread[k] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return collections.Counter((i, k, d, spread[k], sum(spread.values()), digests[k]) for i, k, d in found)


@pytest.mark.parametrize("size,clusters,rounds,grid", [(400, 16, 3, False), (400, 16, 6, True), (5, 16, 3, False), (60, 1, 2, False), (300, 7, 0, False)])
def test_clusters(spark, size, clusters, rounds, grid):
    rng = np.random.default_rng(size + clusters)
    middles = rng.normal(size=(9, 4))
    vectors = middles[rng.integers(0, 9, size)] + rng.normal(scale=0.3, size=(size, 4))
    if grid:
        # Few distinct values, so that many distances tie.
        vectors = np.round(vectors)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(9001, None), (9002, []), (9003, [1.0, None, 0.0, 0.0]), (9004, [float("nan"), 0.0, 0.0, 0.0]), (9005, [float("inf"), 0.0, 0.0, 0.0]),
           (9006, [0.0] * 5), (9007, [0.0] * 4), rows[0], (9008, rows[1][1])]
    table = spark.createDataFrame([(i, v, "a", 0) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster string, nearest int")
    found = clustering.cluster_vectors(table.repartition(5), clusters, rounds, dimensions=4).collect()
    assert collections.Counter(map(tuple, found)) == plain_clusters(rows + odd, clusters, rounds, 4)


def test_no_clusters_without_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert clustering.cluster_vectors(none).count() == 0 and clustering.cluster_vectors(none.limit(0)).count() == 0


def plain_divergence(rows: list[tuple], least: int, top: int) -> set:
    """The audit's rows by counting in Python."""
    uses, docs, groups = collections.Counter(), collections.Counter(), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for term, count in collections.Counter(terms).items():
            uses[lang, source, term] += count
            docs[lang, term] += 1
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (l, t), n in docs.items() if l == lang and n >= least]
        names = [s for l, s in groups if l == lang]

        def shares(chosen):
            count = {t: sum(uses[lang, s, t] for s in chosen) for t in kept}
            total = sum(count.values()) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // total for t in kept}

        whole, single = shares(names), {s: shares([s]) for s in names}
        for s in names:
            pairs = [(-sum(abs(single[s][t] - single[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(whole[t] - single[s][t], t.encode()) for t in kept if uses[lang, s, t] and single[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                out |= {(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(sorted(found)[:most], 1)}
    return out


def test_source_divergence(spark, monkeypatch):
    rng = random.Random(2)
    sources = ["a", "b", "c", None, "", "é"]
    rows = []
    for i in range(300):
        source = rng.choice(sources)
        text = " ".join(rng.choices(["The", "the,cat", "Éa", "éa", "x1y", "z\x00q", f"own{source}", "rare" + "abcdefghij"[i % 10]], k=rng.randint(0, 20)))
        rows.append((text, rng.choice(["en", "de", None, ""]), source))
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("12 34", "xx", "numbers"), ("once", "yy", "z"), ("word " * 3000, "en", "a"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, "t", 1) for r in rows], "text string, lang string, source string, term string, uses int").repartition(4)
    expected = plain_divergence(rows, 5, 4)
    assert {tuple(r) for r in source_audit.source_divergence(table, 5, 4).collect()} == expected
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", 7)
    assert {tuple(r) for r in source_audit.source_divergence(table, 5, 4).collect()} == expected
    assert source_audit.source_divergence(table.limit(0)).count() == 0


def test_partial_counts_are_whole_at_any_bound(monkeypatch):
    rows = [(f"w{chr(97 + i % 7)} x y {'z' * (i % 5)}", "en", str(i % 3)) for i in range(200)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("text", "lang", "source"), r)) for r in rows[k:k + 50]]) for k in range(0, 200, 50)]

    def totals():
        found = collections.Counter()
        for part in source_audit._partial_counts(iter(batches)):
            for r in part.to_pylist():
                found[r["lang"], r["source"], r["term"]] += r["uses"] + 1000 * r["docs"]
        return found

    whole = totals()
    monkeypatch.setattr(source_audit, "MOST_PARTIAL_ROWS", 5)
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 30)
    assert totals() == whole and whole["en", "0", None] == 0
