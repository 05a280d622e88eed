"""Repeated word windows, source audits and centroid clusters against brute force.

All texts, sources and vectors below are made up for these tests.
"""

import collections
import hashlib
import itertools
import math
import pickle
import random
import re

import numpy as np
import pytest
from pyspark import cloudpickle

from agoralog.llm import from_folder, repeated_windows, rolling, source_audit, zone_clusters

SYLLABLES = "ka to mi ren dol sa vu pel or thi na gru".split()
CLASHING = ("id", "key", "word", "n", "single", "range", "group", "value", "term", "total", "order", "point", "at")


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def crowded(frame):
    """``frame`` with extra columns whose names the operators use inside."""
    return frame.selectExpr("*", *[f"'{name}' AS {name}" for name in CLASHING])


def without_repeats(texts, words):
    split = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    seen = collections.Counter(tuple(w[i : i + words]) for w in split for i in range(len(w) - words + 1))
    for w in split:
        gone = set()
        for i in range(len(w) - words + 1):
            if seen[tuple(w[i : i + words])] > 1:
                gone.update(range(i, i + words))
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("words", [1, 2, 12])
def test_repeated_windows_match_brute_force(spark, words):
    rng = random.Random(words)
    shared = [prose(rng, 25) for _ in range(3)]
    texts = ["\t".join([prose(rng, rng.randint(0, 40)), *rng.sample(shared, rng.randint(0, 2)), prose(rng, 3)]) for _ in range(40)]
    texts += [texts[0], texts[0] + "\n", "same " * 60, "", None, " \n\v ", "é" * 40, "One", "one", " ".join([prose(rng, 20_000), shared[0]])]
    docs = crowded(spark.createDataFrame(list(enumerate(texts)) + [(7, texts[7]), (None, "no id")], "doc_id long, text string"))
    found = repeated_windows.remove_repeated_windows(docs, words=words).collect()
    want = collections.Counter(zip([*range(len(texts)), 7, None], without_repeats([*texts, texts[7], "no id"], words)))
    assert collections.Counter((r.id, (r.n_words, r.n_removed, r.kept)) for r in found) == want


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    rng = random.Random(5)
    texts = [prose(rng, 200) for _ in range(20)]
    texts += [texts[3] + " more", prose(rng, 5) + " " + texts[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeated_windows, "RANGE", 64)
    monkeypatch.setattr(repeated_windows, "_width", lambda source, most: 128)
    found = {r.id: (r.n_words, r.n_removed, r.kept) for r in repeated_windows.remove_repeated_windows(docs, words=20).collect()}
    assert found == dict(enumerate(without_repeats(texts, 20)))


def test_tasks_carry_no_tables_of_powers():
    rolling.Rolling(np.zeros(1 << 20, np.uint8), 77)
    assert rolling._POWERS and len(cloudpickle.dumps(rolling.Rolling)) < 100_000
    assert pickle.loads(cloudpickle.dumps(rolling._POWERS)) == {}


def audited(rows, least_docs, top):
    fold = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    docs, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in [(a or "", b or "", c or "") for a, b, c in rows]:
        terms = [t.translate(fold) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: {t: c[t] for t in kept} for (a, s), c in counts.items() if a == lang}

        def shares(count):
            return {t: 1 + 10**9 * (n + 5) // (sum(count.values()) + 5 * len(kept)) for t, n in count.items()}

        whole = shares({t: sum(c[t] for c in own.values()) for t in kept})
        for source, count in own.items():
            p = shares(count)
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o) for o, q in ((o, shares(c)) for o, c in own.items() if o != source)]
            terms = [(whole[t] - p[t], t) for t in kept if count[t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                yield from ((lang, source, part, item, -value, i) for i, (value, item) in enumerate(found, 1))


def test_source_audit_matches_brute_force(spark):
    rng = random.Random(6)
    vocabulary = [prose(rng, 1) for _ in range(150)] + ["Éa", "éa", "日本", "don't", "x1y"]
    rows = []
    for i in range(300):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "ü", "z", None])
        weights = [1 + ((j * 7 + len(source or "")) % 11) ** 2 for j in range(len(vocabulary))]
        rows.append((lang, source, " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 60))).title() if i % 3 else None))
    rows += [("empty", "only", None), ("empty", "other", "words in one text"), rows[0], rows[0]]
    docs = crowded(spark.createDataFrame(rows, "lang string, source string, text string")).repartition(5)
    found = sorted(tuple(r) for r in source_audit.audit_sources(docs, least_docs=5, top=8).collect())
    assert found == sorted(audited(rows, 5, 8))


def test_skyband_holds_every_point_that_few_others_dominate():
    rng = np.random.default_rng(7)
    count, total, rank = rng.integers(0, 30, 1500), rng.integers(0, 30, 1500), rng.permutation(1500)
    beats = (count[:, None] >= count) & (total[:, None] <= total) & (rank[:, None] < rank)
    assert sorted(source_audit.skyband(count, total, rank, 10)) == np.flatnonzero(beats.sum(axis=0) < 10).tolist()


def test_shares_are_exact():
    rng = random.Random(8)
    for _ in range(2000):
        total = rng.randint(1, 10 ** rng.randint(1, 14))
        count = rng.randint(0, total)
        assert source_audit.share(np.array([count]), total)[0] == 10**9 * count // total


def clustered(points, k, rounds):
    centroids = points[:k].copy()
    for turn in range(rounds + 1):
        away = np.square(points[:, None] - centroids).sum(axis=2)
        number = away.argmin(axis=1)
        if turn < rounds:
            for i in set(number.tolist()):
                mine = points[number == i]
                centroids[i] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    return number, away.min(axis=1), centroids


@pytest.mark.parametrize("scale", [256, 1 << 20])
def test_clusters_match_brute_force(spark, scale):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 8))
    vectors = [(i, v.tolist()) for i, v in enumerate((centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 8)) * 0.1).astype(np.float32))]
    vectors += [(700 + i, vectors[5][1]) for i in range(300)]
    bad = [(2000, None), (2001, [1.0]), (2002, [None] + [1.0] * 7), (2003, [math.nan] * 8), (2004, [math.inf] * 8), (2005, [])]
    frame = crowded(spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")).repartition(4)
    found = zone_clusters.cluster_vectors(frame, k=15, rounds=3, dims=8, scale=scale)
    order = sorted(vectors, key=lambda v: hashlib.sha256(str(v[0]).encode()).hexdigest())
    points = np.floor(np.array([v for _, v in order], np.float64) * scale).astype(np.int64)
    number, distance, centroids = clustered(points, 15, 3)
    want = {i: (int(a), int(b)) for (i, _), a, b in zip(order, number, distance)}
    assert {r.id: (r.cluster, r.distance) for r in found.vectors.collect()} == want
    for row in found.centroids.collect():
        mine = distance[number == row.cluster]
        assert (row.centroid, row.size, row.inertia) == (centroids[row.cluster].tolist(), len(mine), int(mine.sum()))


def test_the_curve_visits_neighbours_in_turn():
    for bits, axes in ((3, 2), (2, 3), (1, 5)):
        places = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        at = zone_clusters.hilbert(places, bits)
        assert sorted(at) == list(range(len(places)))
        assert (np.abs(np.diff(places[np.argsort(at)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(10)
    points, centroids = rng.integers(-50, 50, (1000, 4)), rng.integers(-50, 50, (30, 4))
    away = np.square(points[:, None] - centroids).sum(axis=2)
    number, distance = zone_clusters.nearest_centroids(points[np.argsort(points[:, 0])], centroids, zone=10)
    order = np.argsort(points[:, 0])
    assert (number == away.argmin(axis=1)[order]).all() and (distance == away.min(axis=1)[order]).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert repeated_windows.remove_repeated_windows(docs).count() == 0
    assert source_audit.audit_sources(docs).count() == 0
    found = zone_clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.vectors.count() == found.centroids.count() == 0


def test_columns_over_a_folder(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    found = from_folder.texts_without_repeated_windows(spark, odd).collect()
    want = dict(zip(texts, without_repeats(texts.values(), 35)))
    assert len(found) >= len(want) and all(
        (r.n_words, r.n_removed, r.kept_sha256) == (*want[r.doc_id][:2], hashlib.sha256(want[r.doc_id][2].encode()).hexdigest()) for r in found
    )
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "source", "text").collect()
    assert sorted(tuple(r) for r in from_folder.source_divergence(spark, odd).collect()) == sorted(audited(rows, 30, 50))
    vectors = [r for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r.embedding and len(r.embedding) == 64]
    vectors = [r for r in vectors if all(x is not None and math.isfinite(x) for x in r.embedding)]
    vectors.sort(key=lambda r: hashlib.sha256(f"2:{r.vec_id}".encode()).hexdigest())
    number, distance, centroids = clustered(np.floor(256 * np.array([r.embedding for r in vectors], np.float64)).astype(np.int64), 40, 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = {
        (r.vec_id, int(n), int(d), int(distance[number == n].sum()), int(distance.sum()), digests[n])
        for r, n, d in zip(vectors, number, distance)
    }
    assert {tuple(r) for r in from_folder.vector_clusters(spark, odd).collect()} == want
