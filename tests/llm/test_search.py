"""Lexical search, nearest vectors and vector clusters against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from brute_force import ALPHANUMERIC_WORD, lower
from pyspark.sql import functions as F

from tidemark.llm import centroids, curve_search, lexical_search, queries

C = F.col
VECTORS = "vec_id long, embedding array<float>, key string, rank int, id long, vector int"


def made_up_texts():
    """Random texts with ties, copies, empty ones, a very long one and one without a space."""
    rng = random.Random(5)
    words = ["The", "of", *("".join(rng.choices("abcdeéß7", k=rng.randint(1, 4))) for _ in range(120))]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(70)]
    return [*texts, *texts[:20], *texts[:20], None, "", " .,! ", " ".join(rng.choices(words, k=9000)), "the,of;" * 3000]


def bm25(docs, items, top):
    terms = {i: Counter(re.findall(ALPHANUMERIC_WORD, lower(t))) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in terms.items()}
    total, length = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    holding = Counter(w for c in terms.values() for w in c)
    asked: dict = {}
    for i, t in items:
        asked.setdefault(i, set()).update(re.findall(ALPHANUMERIC_WORD, lower(t)))
    out = []
    for item, words in asked.items():
        scores = []
        for i, c in terms.items():
            usual = 50 + 50 * sizes[i] * total // length
            score = 0
            for w in words & c.keys():
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * usual))
            scores.append((-score, i))
        out += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(x for x in scores if x[0])[:top], 1)]
    return out


def test_lexical_search(spark, monkeypatch):
    # Small tiles, slices and blocks, so that every boundary is crossed.
    for name, size in (("ITEMS", 2), ("DOCUMENTS", 7), ("WORDS", 5), ("POSTINGS", 30)):
        monkeypatch.setattr(lexical_search, name, size)
    texts = list(enumerate(made_up_texts()))
    items = [(1, texts[0][1]), (2, "the of"), (2, "a b é"), (None, "of"), (3, None), (4, "unheard zzzzz"), (5, " ".join(t for _, t in texts[:9]))]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts], "doc_id long, text string, score int, words int").repartition(4)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    got = {tuple(r) for r in lexical_search.rank(docs, asked, top=12).collect()}
    assert got == set(bm25(texts, items, 12))


def test_lexical_search_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r.doc_id for r in lexical_search.rank(docs, items).orderBy("rank").collect()] == [1, 1, None]
    assert lexical_search.rank(docs.limit(0), items).count() == lexical_search.rank(docs, items.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[range(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = curve_search.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def odd_vectors(rng, count, dimensions):
    """Random vectors of small whole numbers, a third of them equal, and every kind that takes no part."""
    rows = [(i, rng.integers(-3, 4, dimensions).tolist()) for i in range(count)]
    rows = [(i, [1.0] * dimensions if i % 3 == 1 else v) for i, v in rows]
    bad = [None, [], [0.0] * dimensions, [1.0] * (dimensions - 1), [None] + [1.0] * (dimensions - 1)]
    bad += [[x] + [1.0] * (dimensions - 1) for x in (math.nan, math.inf, -math.inf)]
    return rows, [(count + i, v) for i, v in enumerate(bad)]


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v], "k", 1, 2, 3) for i, v in rows], VECTORS).repartition(3)


@pytest.mark.parametrize("block", [40, 16_384])
def test_nearest_vectors_exactly_when_windows_hold_all(spark, monkeypatch, block):
    monkeypatch.setattr(curve_search, "BLOCK", block)
    good, bad = odd_vectors(np.random.default_rng(2), 300, 6)
    table = vector_table(spark, [*good, *bad, (None, [1.0] * 6), good[4], good[5]])
    found = curve_search.search(table, C("vec_id") % 20 == 0, k=7, recall=1.0, dimensions=6)
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    good = [(i, np.array(v)) for i, v in good if any(v)]
    right = 0
    for q, v in good:
        if q % 20 == 0:
            want = sorted((-float(v @ w), i) for i, w in good if i != q)[:7]
            ranks, ids, scores = zip(*sorted(got.pop(q)), strict=True)
            assert ranks == tuple(range(1, 8)) and list(scores) == sorted(scores, reverse=True)
            right += len(set(ids) & {i for _, i in want})
            if block > 300:  # one block holds every vector
                assert [(-s, i) for s, i in zip(scores, ids, strict=True)] == want
    assert not got and right >= 0.9 * 7 * 15


def test_recall_of_nearest_vectors(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows}
    ids, matrix = np.array(list(vectors)), np.stack(list(vectors.values()))
    found = {}
    for r in queries.nearest_vectors(spark, f"{data_dir}/sf0.1").collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for q in (i for i in ids if i % 20 == 0):
        scores = matrix @ vectors[q]
        order = [i for i in np.argsort(-scores) if ids[i] != q][:20]
        hits += sum(int(ids[i]) in found[q] for i in order)
        assert all(s == pytest.approx(float(vectors[q] @ vectors[i]), abs=1e-12) for i, s in found[q].items())
    assert hits / (20 * len(found)) >= 0.9


def test_few_vectors(spark):
    table = vector_table(spark, [(0, [1, 2]), (20, [1, 2]), (3, [0, 5])])
    found = curve_search.search(table, C("vec_id") % 20 == 0, dimensions=2).orderBy("query_id", "rank")
    assert [tuple(r) for r in found.collect()] == [(0, 1, 3, 10.0), (0, 2, 20, 5.0), (20, 1, 3, 10.0), (20, 2, 0, 5.0)]
    for rows in ([(0, [1, 2])], [(0, None)]):
        assert curve_search.search(vector_table(spark, rows), C("vec_id") == 0, dimensions=2).count() == 0


@pytest.mark.parametrize(("count", "size", "dimensions", "span"), [(500, 7, 5, 6), (300, 1, 3, 4), (400, 40, 3, 9), (200, 8, 64, 900)])
def test_walk_finds_nearest_centroid(count, size, dimensions, span):
    rng = np.random.default_rng(count)
    points, centres = rng.integers(-span, span, (count, dimensions)), rng.integers(-span, span, (size, dimensions))
    centres[-1] = centres[0]
    number, distance = centroids.nearest(points, centroids.sorted_lists(centres))
    want = ((points[:, None] - centres) ** 2).sum(axis=-1)
    assert (number == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()


def test_distances_fit_in_64_bits():
    edge = np.full((1, 64), centroids.largest_component(64) - 1)
    _, distance = centroids.nearest(edge, centroids.sorted_lists(-edge))
    assert int(distance[0]) == 64 * (2 * int(edge[0, 0])) ** 2


def test_clusters(spark):
    good, bad = odd_vectors(np.random.default_rng(4), 200, 5)
    good = [(i, [x / 7 for x in v]) for i, v in good] + [(999, [0.0] * 5)]
    table = vector_table(spark, [*good, *(b for b in bad if b[1] != [0.0] * 5), (1000, [2.0**40] * 5)])
    found = {r.vec_id: r for r in centroids.cluster(table, clusters=6, rounds=4, dimensions=5).collect()}
    points = {i: [math.floor(float(np.float32(x)) * 1024) for x in v] for i, v in good}
    start = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:6]
    centres = [points[i] for i in start]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(centres)) for i, p in points.items()}

    for _ in range(4):
        near = assign()
        for n in range(6):
            own = [points[i] for i, x in near.items() if x[1] == n]
            centres[n] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centres[n]
    near = assign()
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == near
    for i, (_, n) in near.items():
        assert found[i].cluster_inertia == sum(d for d, m in near.values() if m == n)
        assert found[i].inertia == sum(d for d, _ in near.values())
        assert found[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()


def test_clusters_of_few_vectors(spark):
    two = vector_table(spark, [(1, [1, 2]), (1, [1, 2]), (None, [3, 4])])
    assert [r.distance for r in centroids.cluster(two, dimensions=2).collect()] == [0, 0, 0]
    assert centroids.cluster(two.limit(0), dimensions=2).count() == 0
